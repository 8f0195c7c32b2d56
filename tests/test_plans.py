"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import pytest

from groupaudit.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "name",
    ["review_queue", "review_queue_with_status", "training_weights", "group_parity", "audit_risk_report",
     "rereview_queue", "workflow_summary", "adjudicate_submissions", "latest_reviews"],
)
def test_no_python_in_relational_jobs(spark, medium_tables, capsys, name):
    text = plan_text(getattr(jobs, name)(spark, medium_tables), capsys)
    assert not any(node in text for node in PYTHON_NODES)


def test_queue_filters_reach_both_scans_and_counts_are_broadcast(spark, medium_tables, capsys):
    text = plan_text(jobs.review_queue(spark, medium_tables), capsys)
    assert text.count("EqualTo(split,train)") >= 2
    assert "BroadcastHashJoin" in text
    assert "partial_count" in text


def test_latest_review_is_a_partial_aggregate_not_a_window(spark, medium_tables, capsys):
    text = plan_text(jobs.latest_reviews(spark, medium_tables), capsys)
    assert "partial_max_by" in text and "Window" not in text


def test_lookup_reads_only_paths(spark, medium_tables, capsys):
    text = plan_text(jobs.image_lookup(spark, medium_tables), capsys)
    assert "ReadSchema: struct<path:string>" in text and "content" not in text


def test_cases_read_only_declared_columns(spark, medium_tables, capsys):
    text = plan_text(jobs.clean_demographics(spark, medium_tables), capsys)
    assert "anatom_site" not in text and "lesion_id" not in text


def test_checked_broadcast_falls_back_to_a_shuffle_join(spark, capsys):
    from groupaudit.functions.joins import checked_broadcast

    big = spark.range(0, 5000).withColumnRenamed("id", "k")
    small = spark.range(0, 50).withColumnRenamed("id", "k").selectExpr("k", "1 AS v")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in plan_text(big.join(checked_broadcast(small), "k"), capsys)
        assert "BroadcastHashJoin" not in plan_text(big.join(checked_broadcast(small, max_bytes=10), "k"), capsys)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_single_split_archive_is_decoded_in_several_tasks(spark):
    from groupaudit.operators.images import spread_for_decoding

    one = spark.range(0, 100).coalesce(1)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    held = spread_for_decoding(one).rdd.glom().map(len).collect()
    assert len(held) == partitions and max(held) <= 2 * 100 // partitions


def test_truth_is_shuffled_once(spark, small_tables):
    from groupaudit.plans import jobs

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = jobs.cases(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # One exchange for each side of the join.
    assert plan.count("Exchange hashpartitioning") == 2

"""Jobs without reference SQL, checked on the real tables against brute-force or exact versions."""

from __future__ import annotations

import json
import math

from pyspark.sql import functions as F

from groupaudit.operators.cases import clean_demographics
from groupaudit.plans import jobs
from groupaudit.sources.tables import read_table


def test_age_quantiles_are_within_rank_error(spark, medium_tables):
    demo = clean_demographics(read_table(spark, medium_tables, "lesion_metadata")).filter(F.col("age").isNotNull())
    ages = {}
    for r in demo.select("split", "sex_clean", "age").collect():
        ages.setdefault((r.split, r.sex_clean), []).append(r.age)
    got = jobs.approx_age_quantiles(spark, medium_tables).collect()
    assert {(r.split, r.sex_clean) for r in got} == set(ages)
    for r in got:
        values = sorted(ages[(r.split, r.sex_clean)])
        n = len(values)
        assert r.n == n
        for p, estimate in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.9, r.q90)):
            exact_rank = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
            assert ranks, (p, estimate)
            assert min(abs(k - exact_rank) for k in ranks) <= 0.01 * n + 1


def test_distinct_cases_per_day_are_within_error(spark, medium_tables):
    log = read_table(spark, medium_tables, "label_reviews").filter(F.col("reviewed_at").isNotNull())
    exact = {
        r.d: (r.cases, r.reviews)
        for r in log.groupBy(F.to_date(F.col("reviewed_at")).alias("d")).agg(
            F.count_distinct("image").alias("cases"), F.count_distinct("review_seq").alias("reviews")
        ).collect()
    }
    total = log.agg(F.count_distinct("image").alias("c"), F.count_distinct("review_seq").alias("r")).first()
    exact[None] = (total.c, total.r)
    got = {r.review_day: (r.cases_estimate, r.reviews) for r in jobs.approx_reviewed_cases_daily(spark, medium_tables).collect()}
    assert set(got) == set(exact)
    for day, (cases, reviews) in exact.items():
        estimate, counted = got[day]
        assert counted == reviews
        assert abs(estimate - cases) <= (2 if cases < 40 else 0.05 * cases), day


def test_queue_json_records_carry_every_page_column(spark, medium_tables):
    page = {r.position: r.asDict() for r in jobs.queue_page(spark, medium_tables).collect()}
    records = {r.position: json.loads(r.record) for r in jobs.export_queue_json(spark, medium_tables).collect()}
    assert set(records) == set(page)
    for position, record in records.items():
        assert set(record) == set(page[position])
        for key, value in page[position].items():
            if isinstance(value, float):
                assert math.isclose(record[key], value, rel_tol=1e-12)
            else:
                assert record[key] == value


def test_training_sample_sizes_follow_the_rules(spark, medium_tables):
    frame = jobs._frame(spark, medium_tables)
    per_label = {r.final_diagnosis: r["count"] for r in frame.groupBy("final_diagnosis").count().collect()}
    rows = jobs.training_sample(spark, medium_tables).collect()
    total = sum(per_label.values())
    kept = total if total <= 6500 else None
    if kept is not None:
        assert len(rows) == kept
    validation = sum(1 for r in rows if r.part == "validation")
    assert validation == min(1500, max(1, len(rows) // 4))
    assert len({r.image for r in rows}) == len(rows)
    assert {r.image for r in rows} <= {r.image for r in frame.collect()}


def test_capped_sample_on_the_largest_tables(spark, medium_tables):
    rows = jobs.capped_class_sample(spark, medium_tables.replace("sf0.01", "sf0.1")).collect()
    frame = jobs._frame(spark, medium_tables.replace("sf0.01", "sf0.1"))
    per_label = {r.final_diagnosis: r["count"] for r in frame.groupBy("final_diagnosis").count().collect()}
    if sum(per_label.values()) > 6500:
        kept = sum(min(n, 812) for n in per_label.values())
        assert len(rows) == min(kept, 6500)
    assert len({r.image for r in rows}) == len(rows)


def test_threshold_grid_agrees_with_the_queue_at_default_thresholds(spark, medium_tables):
    grid = {(r.representation_threshold, r.rare_combo_threshold): r for r in jobs.queue_threshold_sensitivity(spark, medium_tables).collect()}
    row = grid[(0.8, 25)]
    queue = jobs.review_queue(spark, medium_tables).groupBy("review_reason").count().collect()
    per_reason = {r.review_reason: r["count"] for r in queue}
    assert row.queue_rows == sum(per_reason.values())
    assert row.missing_rows == per_reason.get("missing age or sex metadata", 0)
    assert row.underrepresented_rows == per_reason.get("underrepresented age x sex group", 0)
    assert row.rare_rows == per_reason.get("rare diagnosis within age x sex group", 0)

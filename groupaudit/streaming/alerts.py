"""Alerts for queued cases that wait too long for their first review, while both logs stream in.

Each case keeps its earliest entry and the reviews that may be its first. An
event-time timer goes off when its time is up, so an alert needs no further row
of the case. Rows that arrive late are never dropped: they change what the case
keeps, and an alert that no longer holds is withdrawn. Only changes are published,
numbered per case, so a replayed micro-batch adds nothing.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from datetime import timedelta

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from groupaudit.operators.reviews import latest_by_key
from groupaudit.session import new_output_path
from groupaudit.sources.tables import simple_schema
from groupaudit.streaming.jobs import change_sink, published_changes, run_to_end, table_stream

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_WAIT = timedelta(days=7)

#: Times are microseconds since 1970; ``first_review`` is null while there is none, ``overdue`` false for a withdrawn alert.
ALERTS = simple_schema("image string, version long, entered long, first_review long, overdue boolean")
CLOCK = simple_schema("clock string, at timestamp")

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class ReviewWait(StatefulProcessor):
    """Follows the wait of one case for its first review and tells when it becomes or ceases to be overdue."""

    def __init__(self, max_wait: int):
        self.max_wait = max_wait

    def init(self, handle) -> None:
        self.handle = handle
        self.case = handle.getValueState("case", "entered long, reviews array<long>, version long, told_entered long, told_review long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        before = self.case.get() or (None, [], 0, None, None)
        known, reviews = before[0], set(before[1])
        entered = known
        for row in rows:
            if not row.entry:
                reviews.add(row.at)
            elif entered is None or row.at < entered:
                entered = row.at
        if entered is not None:
            # An earlier entry may still arrive, but never one for which a review after the first counts.
            first = self.first_review(entered, reviews)
            reviews = {at for at in reviews if first is None or at <= first}
            # A case that was reviewed in time can only become overdue by an earlier entry.
            if entered != known and self.too_late(entered, first) and self.due_ms(entered) > timerValues.getCurrentWatermarkInMs():
                self.handle.registerTimer(self.due_ms(entered))
        yield from self.tell(key, before, entered, sorted(reviews), timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        case = self.case.get()
        yield from self.tell(key, case, case[0], list(case[1]), timerValues)

    def close(self) -> None:
        pass

    def first_review(self, entered: int, reviews) -> int | None:
        return min((at for at in reviews if at >= entered), default=None)

    def too_late(self, entered: int, first: int | None) -> bool:
        return first is None or first > entered + self.max_wait

    def due_ms(self, entered: int) -> int:
        """Timers know milliseconds; one early is soon enough for any time within the last of them."""
        return (entered + self.max_wait) // 1000 - 1

    def tell(self, key, before, entered, reviews, timer_values) -> Iterator[Row]:
        """Keep the case if it has changed, and give a row if its alert is new, has changed or is withdrawn."""
        known, old_reviews, version, *told = before
        now = [None, None]
        if entered is not None and self.due_ms(entered) <= timer_values.getCurrentWatermarkInMs():
            first = self.first_review(entered, reviews)
            if self.too_late(entered, first):
                now = [entered, first]
        changed = now != told
        if changed or entered != known or reviews != list(old_reviews):
            self.case.update((entered, reviews, version + changed, *now))
        if changed:
            yield Row(image=key[0], version=version + 1, entered=now[0], first_review=now[1], overdue=now[0] is not None)


def overdue_alert_stream(
    spark: SparkSession, source_dir: str, out_dir: str, max_wait: timedelta = MAX_WAIT, max_files_per_trigger: int | None = None
) -> None:
    """Follow queue entries and reviews; publish alerts to ``alert_changes`` and the latest time seen to ``clock_changes``."""

    def events() -> DataFrame:
        entries = table_stream(spark, source_dir, "queue_entries", max_files_per_trigger).select("image", F.col("entered_at").alias("at"), F.lit(True).alias("entry"))
        reviews = table_stream(spark, source_dir, "label_reviews", max_files_per_trigger).select("image", F.col("reviewed_at").alias("at"), F.lit(False).alias("entry"))
        return entries.union(reviews).filter("at is not null")

    # The latest time seen drives the timers; the number that replaces the time has no watermark, so no row is too late.
    rows = events().withWatermark("at", "0 seconds").select("image", F.unix_micros("at").alias("at"), "entry")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ALERTS)
    alerts = rows.groupBy("image").transformWithState(
        ReviewWait(max_wait // timedelta(microseconds=1)), outputStructType=schema, outputMode="Update", timeMode="EventTime"
    )
    clock = events().groupBy(F.lit("now").alias("clock")).agg(F.max("at").alias("at"))
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.set(provider, ROCKSDB)
    try:
        started = [change_sink(alerts, "image", "version", ALERTS, out_dir, "alert_changes"), change_sink(clock, "clock", "at", CLOCK, out_dir, "clock_changes")]
    finally:
        # A query keeps the settings it was started with.
        spark.conf.set(provider, before)
    run_to_end(*started)


def current_overdue_alerts(spark: SparkSession, out_dir: str, max_wait: timedelta = MAX_WAIT) -> DataFrame:
    """The alerts that hold after the micro-batches committed so far."""
    newest = latest_by_key(published_changes(spark, out_dir, "alert_changes", ALERTS), "image", "version", ALERTS.names)
    now = published_changes(spark, out_dir, "clock_changes", CLOCK).agg(F.unix_micros(F.max("at"))).first()[0]
    due = F.col("entered") + max_wait // timedelta(microseconds=1)
    until = F.coalesce("first_review", F.lit(now).cast("long"))
    return newest.filter(F.col("overdue") & (due <= F.lit(now))).select(
        "image",
        F.timestamp_micros("entered").alias("entered_at"),
        F.timestamp_micros(due).alias("due_at"),
        F.timestamp_micros("first_review").alias("first_review_at"),
        ((until - due) / 3_600_000_000).alias("hours_overdue"),
    )


def overdue_review_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queued cases that got no review within a week, kept current as entries and reviews arrive."""
    out = new_output_path(spark, "overdue_review_alerts")
    overdue_alert_stream(spark, tables_dir, out)
    return current_overdue_alerts(spark, out)

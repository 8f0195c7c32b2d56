"""Overdue alerts: raised by time alone, withdrawn by late rows, the same after restarts and in any order."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from groupaudit.sources.tables import SCHEMAS
from groupaudit.streaming import alerts

START = datetime(2026, 3, 1, tzinfo=timezone.utc)


def day(n: float) -> datetime:
    return START + timedelta(days=n)


def put(spark, folder, name, number, rows):
    fields = SCHEMAS[name]
    complete = [tuple(row.get(f.name) for f in fields) for row in rows]
    spark.createDataFrame(complete, fields).coalesce(1).write.parquet(f"{folder}/{name}-{number}.parquet")


def entry(number, image, at):
    return {"entry_id": number, "image": image, "entered_at": at}


def review(number, image, at):
    return {"review_seq": number, "image": image, "reviewed_at": at}


def shown(spark, out):
    rows = alerts.current_overdue_alerts(spark, out).collect()
    return {r.image: (r.first_review_at is not None, round(r.hours_overdue / 24, 6)) for r in rows}


def test_alerts_follow_both_streams_across_restarts(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    put(spark, source, "queue_entries", 0, [entry(1, "A", day(0)), entry(2, "B", day(1)), entry(2, "B", day(1)), entry(3, "none", None)])
    put(spark, source, "label_reviews", 0, [review(1, "A", day(-1)), review(2, "B", day(2)), review(3, "C", day(3)), review(4, "D", None)])
    alerts.overdue_alert_stream(spark, source, out)
    assert shown(spark, out) == {}

    # Only another case moves the clock; A's week is over.
    put(spark, source, "queue_entries", 1, [entry(4, "E", day(10))])
    alerts.overdue_alert_stream(spark, source, out)
    assert shown(spark, out) == {"A": (False, 3.0)}

    # A is reviewed late; C turns out to have entered before its review, and B long before its own.
    put(spark, source, "label_reviews", 1, [review(5, "A", day(9))])
    put(spark, source, "queue_entries", 2, [entry(5, "C", day(2)), entry(6, "B", day(-8))])
    alerts.overdue_alert_stream(spark, source, out)
    assert shown(spark, out) == {"A": (True, 2.0), "B": (True, 3.0)}

    # A review in time that was delivered late withdraws the alert.
    put(spark, source, "label_reviews", 2, [review(6, "A", day(5)), review(7, "Z", day(17))])
    alerts.overdue_alert_stream(spark, source, out)
    assert shown(spark, out) == {"B": (True, 3.0), "E": (False, 0.0)}
    alerts.overdue_alert_stream(spark, source, out)
    assert shown(spark, out) == {"B": (True, 3.0), "E": (False, 0.0)}


def test_cases_reviewed_in_time_need_no_timer_and_repeated_rows_no_write():
    from types import SimpleNamespace

    stored, timers = [], []
    state = SimpleNamespace(get=lambda: stored[-1] if stored else None, exists=lambda: bool(stored), update=stored.append)
    waits = alerts.ReviewWait(timedelta(days=7) // timedelta(microseconds=1))
    waits.init(SimpleNamespace(getValueState=lambda *_: state, registerTimer=timers.append))
    clock = SimpleNamespace(getCurrentWatermarkInMs=lambda: 0)
    hour = 3_600_000_000
    rows = [SimpleNamespace(at=5 * hour, entry=False), SimpleNamespace(at=hour, entry=True)]
    for _ in range(2):
        assert list(waits.handleInputRows(("A",), iter(rows), clock)) == []
    assert stored == [(hour, [5 * hour], 0, None, None)] and not timers
    stored.clear()
    assert list(waits.handleInputRows(("B",), iter(rows[1:]), clock)) == [] and len(timers) == 1

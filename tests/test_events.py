"""Policy-meeting flags on hand-worked dates, made up for the test."""

from __future__ import annotations

from datetime import date, datetime

from tidewater.operators.events import event_blackout_flags


def test_moved_meeting_and_missing_blackout(spark):
    meetings = spark.createDataFrame([
        (1, date(2024, 3, 5), date(2024, 3, 6), date(2024, 2, 28), datetime(2024, 1, 1)),
        (1, date(2024, 3, 19), date(2024, 3, 20), date(2024, 3, 14), datetime(2024, 2, 1)),  # moved by two weeks
        (2, date(2024, 4, 7), date(2024, 4, 8), None, datetime(2024, 1, 1)),  # Sunday to Monday: two weeks
    ], "meeting_id bigint, starts_on date, ends_on date, blackout_from date, announced_at timestamp")
    expected = {
        date(2024, 3, 5): (False, False),
        date(2024, 3, 13): (False, False),
        date(2024, 3, 14): (False, True),
        date(2024, 3, 18): (True, True),
        date(2024, 3, 19): (True, False),
        date(2024, 3, 22): (True, False),
        date(2024, 4, 1): (True, False),
        date(2024, 4, 12): (True, False),
        date(2024, 4, 15): (False, False),
    }
    days = spark.createDataFrame([(7, d) for d in expected], "book_id bigint, trade_date date")
    rows = event_blackout_flags(days, meetings).collect()
    assert len(rows) == len(expected)
    assert {r.trade_date: (r.is_meeting_week, r.is_blackout) for r in rows} == expected

"""Flags of days near policy meetings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import DATE


def meeting_days(meetings: DataFrame) -> DataFrame:
    """One row per day in a meeting's Monday-to-Sunday week or in the blackout before a meeting.

    Of each meeting only the latest announcement counts. The result has at most one row per
    calendar day, however many meetings there are.
    """
    latest = meetings.groupBy("meeting_id").agg(
        F.max_by(F.struct("starts_on", "ends_on", "blackout_from"), "announced_at").alias("m")).select("m.*")
    weeks = latest.filter("starts_on <= ends_on").select(
        F.explode(F.expr("sequence(trunc(starts_on, 'week'), date_add(trunc(ends_on, 'week'), 6))")).alias(DATE),
        F.lit(True).alias("is_meeting_week"), F.lit(False).alias("is_blackout"))
    blackouts = latest.filter("blackout_from < starts_on").select(
        F.explode(F.expr("sequence(blackout_from, date_sub(starts_on, 1))")).alias(DATE),
        F.lit(False).alias("is_meeting_week"), F.lit(True).alias("is_blackout"))
    return weeks.union(blackouts).groupBy(DATE).agg(
        F.bool_or("is_meeting_week").alias("is_meeting_week"), F.bool_or("is_blackout").alias("is_blackout"))


def event_blackout_flags(book_dates: DataFrame, meetings: DataFrame) -> DataFrame:
    """Each book-date with ``is_meeting_week`` and ``is_blackout``, false where no meeting is near."""
    flag = lambda name: F.coalesce(name, F.lit(False)).alias(name)
    return book_dates.join(meeting_days(meetings), DATE, "left").select(*book_dates.columns, flag("is_meeting_week"), flag("is_blackout"))

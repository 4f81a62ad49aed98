"""Yield curve: latest-revision cleaning, day-by-day upsert, business-day panel.

Curve points are revised (a later ``published_at`` with another rate) and repeated.
The clean curve keeps, per ``(obs_date, series)`` with the series name trimmed and
upper-cased, the revision published last. A NULL rate in that revision stays NULL:
it does not fall back to an older revision. The curve is a small dimension (a few
series over business days) and does not grow with the number of books.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import nan_to_null, running
from tidewater.sources.marks import upsert_by_day

CURVE_KEY = ["obs_date", "series"]


def normalize_series(c: str = "series"):
    return F.upper(F.trim(F.col(c)))


def latest_revisions(curve: DataFrame) -> DataFrame:
    """One row per ``(obs_date, series)``: the latest publication, NaN rates as NULL."""
    normalized = curve.withColumn("series", normalize_series())
    latest = normalized.groupBy(*CURVE_KEY).agg(F.max(F.struct("published_at", "rate_pct")).alias("v"))
    return latest.select(
        "obs_date", "series",
        nan_to_null("v.rate_pct").alias("rate_pct"),
        F.col("v.published_at").alias("published_at"),
    )


def upsert_curve(spark: SparkSession, raw: DataFrame, table: str = "curve_upserted",
                 days_per_commit: int | None = None) -> DataFrame:
    """Merge curve publications into the stored clean curve one publication day at a time."""
    return upsert_by_day(spark, raw, table, CURVE_KEY, "obs_date", "published_at",
                         latest_revisions, days_per_commit)


def calendar_days(start: dt.date, end: dt.date, name: str = "cal_date"):
    """Every day from ``start`` to ``end``, both inclusive, as an exploded column."""
    return F.explode(F.sequence(F.lit(start), F.lit(end))).alias(name)


def is_weekday(c: str):
    # dayofweek: 1 = Sunday ... 7 = Saturday
    return F.dayofweek(c).between(2, 6)


def curve_panel(clean: DataFrame) -> DataFrame:
    """The clean curve spread over business days from its first to its last observation.

    Each series carries its latest non-NULL rate on or before the day forward, with
    no limit on the gap; days before a series' first rate have no row. The span's two
    end dates are the only values brought to the driver.
    """
    lo, hi = clean.agg(F.min("obs_date"), F.max("obs_date")).collect()[0]
    if lo is None:
        return clean.sparkSession.createDataFrame([], "cal_date date, series string, rate_pct double")
    series = clean.select("series").distinct()
    # Weekend observations count for the days after them, so weekends go only after the fill.
    days = series.select("series", calendar_days(lo, hi))
    rates = clean.filter(F.col("rate_pct").isNotNull()).select(
        F.col("obs_date").alias("cal_date"), "series", "rate_pct")
    filled = (days.join(rates, ["cal_date", "series"], "left")
              .withColumn("rate_pct", F.last("rate_pct", ignorenulls=True)
                          .over(running(Window.partitionBy("series").orderBy("cal_date")))))
    return filled.filter(F.col("rate_pct").isNotNull() & is_weekday("cal_date"))

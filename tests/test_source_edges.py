"""Hand-worked edge cases of the sources, rolling windows and regime weights. All rows are made up."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from tidewater.operators import allocation, windows
from tidewater.sources import curve, return_files
from tidewater.sources.marks import upsert_marks

DAY = dt.date(2024, 3, 4)
MARKS = ("book_id bigint, instrument_id bigint, trade_date date, close double, adj_close double,"
         " volume bigint, vendor string, received_at timestamp")


def mark(instrument: int, price: float, hour: int) -> tuple:
    return 1, instrument, DAY, price, price, 10, "v", dt.datetime(2024, 3, 4, hour, tzinfo=dt.timezone.utc)


def test_late_rows_of_an_applied_day_are_merged(spark):
    table = f"edge/{uuid.uuid4().hex}"
    first = [mark(1, 10.0, 9)]
    late = [mark(1, 11.0, 20), mark(2, 5.0, 20)]
    prices = lambda df: sorted((r.instrument_id, r.adj_close) for r in df.collect())
    assert prices(upsert_marks(spark, spark.createDataFrame(first, MARKS), table)) == [(1, 10.0)]
    both = spark.createDataFrame(first + late, MARKS)
    assert prices(upsert_marks(spark, both, table)) == [(1, 11.0), (2, 5.0)]
    assert prices(upsert_marks(spark, both, table)) == [(1, 11.0), (2, 5.0)]


def test_quiet_window_after_a_volatile_history(spark):
    quiet = [100.0, 100.0005, 99.9995, 100.0005]
    prices = [20.0 + i for i in range(80)] + quiet
    rows = [(1, 1, DAY + dt.timedelta(i), p) for i, p in enumerate(prices)]
    df = spark.createDataFrame(rows, "book_id bigint, instrument_id bigint, trade_date date, price double")
    got = windows.rolling_zscore(df, "price", 4).orderBy("trade_date").collect()[-1]["z"]
    mean = sum(quiet) / 4
    deviation = (sum((x - mean) ** 2 for x in quiet) / 3) ** 0.5
    assert got == pytest.approx((quiet[-1] - mean) / deviation, rel=1e-9)


def test_constant_window_has_no_score(spark):
    rows = [(1, 1, DAY + dt.timedelta(i), p) for i, p in enumerate([3.0, 0.1, 0.1, 0.1, 0.1])]
    df = spark.createDataFrame(rows, "book_id bigint, instrument_id bigint, trade_date date, price double")
    assert windows.rolling_zscore(df, "price", 4).orderBy("trade_date").collect()[-1]["z"] is None


def test_weekend_rate_counts_on_monday(spark):
    friday = dt.date(2024, 3, 1)
    rows = [(friday, "A", 1.0), (friday + dt.timedelta(1), "A", 2.0), (friday + dt.timedelta(4), "A", 3.0)]
    panel = curve.curve_panel(spark.createDataFrame(rows, "obs_date date, series string, rate_pct double"))
    assert sorted((r.cal_date.day, r.rate_pct) for r in panel.collect()) == [(1, 1.0), (4, 2.0), (5, 3.0)]


def test_tabs_around_return_fields_are_trimmed(spark):
    lines = spark.createDataFrame([(1, 1, "date,ret"), (1, 2, "2020-01-03,\t0.02"), (1, 3, "2020-01-06,x")],
                                  "book_id bigint, line_no int, line string")
    good, bad = return_files.parse_return_lines(lines)
    assert [(r.line_no, r.ret) for r in good.collect()] == [(2, 0.02)]
    assert [r.line_no for r in bad.collect()] == [3]


def test_defensive_weights_apply_on_risk_off_dates_only(spark):
    off = DAY + dt.timedelta(1)
    weights = spark.createDataFrame([(1, i, d, 0.5) for i in (1, 2) for d in (DAY, off)],
                                    "book_id bigint, instrument_id bigint, trade_date date, weight double")
    regime = spark.createDataFrame([(1, DAY, True), (1, off, False)], "book_id bigint, trade_date date, risk_on boolean")
    assets = spark.createDataFrame([(1, 1, 0, None, 0.3), (1, 2, 1, None, None)],
                                   "book_id bigint, instrument_id bigint, asset_ord int, weight_cap double, defensive_weight double")
    got = {(r.instrument_id, r.trade_date): r.weight for r in allocation.regime_override(weights, regime, assets).collect()}
    assert got == {(1, DAY): 0.5, (2, DAY): 0.5, (1, off): 0.3, (2, off): 0.0}

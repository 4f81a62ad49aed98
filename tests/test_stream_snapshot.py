"""The live snapshot's bounded recompute against the recompute over the whole history."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tidewater.config import BacktestConfig
from tidewater.streaming.marks_stream import momentum_stream, snapshot_from_clean, snapshot_from_recent

D0 = dt.date(2024, 1, 1)
CLEAN = "book_id bigint, instrument_id bigint, trade_date date, adj_close double"
BASKET = "book_id bigint, instrument_id bigint, asset_ord int, weight_cap double, defensive_weight double"
# small windows so that short made-up series reach past the recompute window
CFG = BacktestConfig(windows=(6,), z_lookback=4)


def rows(spark, book, inst, prices):
    return [(book, inst, D0 + dt.timedelta(days=i), p) for i, p in enumerate(prices) if p is not None]


def snapshot(df):
    return {(r["book_id"], r["instrument_id"], r["trade_date"]): r["mom"] for r in df.collect()}


def same(a, b):
    assert a.keys() == b.keys()
    for k in a:
        x, y = a[k], b[k]
        assert (x is None and y is None) or (x is not None and y is not None and math.isclose(x, y, abs_tol=1e-9)), k


@pytest.mark.parametrize("flat_tail", [0, 25])
def test_recent_window_matches_whole_history(spark, flat_tail):
    wobble = [100 + 3 * math.sin(i * 1.7) + i * 0.1 for i in range(60)]
    # book 1: a long varying history, then a flat tail whose momentum is NULL (forces the full recompute)
    b1 = rows(spark, 1, 10, wobble + [wobble[-1]] * flat_tail) + rows(spark, 1, 11, [None] * 50 + wobble[:10])
    # book 2: shorter than the window, with a gap
    b2 = rows(spark, 2, 10, wobble[:8] + [None] + wobble[8:15])
    clean = spark.createDataFrame(b1 + b2, CLEAN)
    basket = spark.createDataFrame([(1, 10, 0, None, None), (1, 11, 1, None, None), (2, 10, 0, None, None)], BASKET)
    same(snapshot(snapshot_from_recent(clean, basket, CFG)), snapshot(snapshot_from_clean(clean, basket, CFG)))


def test_recent_window_on_tables(spark, data_dir):
    from tidewater.sources.marks import latest_versions
    from tidewater.sources.schemas import read_table
    root = f"{data_dir}/sf0.01"
    clean = latest_versions(read_table(spark, root, "marks"))
    basket = read_table(spark, root, "book_assets")
    same(snapshot(snapshot_from_recent(clean, basket)), snapshot(snapshot_from_clean(clean, basket)))


def test_snapshot_of_a_book_restated_to_null_disappears(spark, tmp_path):
    from tidewater.sources.schemas import MARKS

    def land(books, price, hour):
        made = [(b, 10, D0 + dt.timedelta(i), price(i), price(i), 1, "a", dt.datetime(2024, 6, 1, hour)) for b in books for i in range(30)]
        spark.createDataFrame(made, MARKS).coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
        return {r["book_id"] for r in momentum_stream(spark, str(tmp_path / "landing"), basket, "restated_live", cfg=CFG).collect()}

    basket = spark.createDataFrame([(1, 10, 0, None, None), (2, 10, 0, None, None)], BASKET)
    assert land([1, 2], lambda i: 100 + 3 * math.sin(i * 1.7), 8) == {1, 2}
    assert land([1], lambda i: None, 9) == {2}


def test_batches_by_size_do_not_follow_the_number_of_files(spark, tmp_path, monkeypatch):
    from tidewater.sources.schemas import MARKS
    from tidewater.streaming import marks_stream

    made = [(1, 10, D0 + dt.timedelta(i), 100 + i % 5, 100 + i % 5, 1, "a", dt.datetime(2024, 6, 1)) for i in range(30)]
    marks = spark.createDataFrame([(*row[:3], float(row[3]), float(row[4]), *row[5:]) for row in made], MARKS)
    marks.repartition(6).write.parquet(str(tmp_path / "landing"))
    basket = spark.createDataFrame([(1, 10, 0, None, None)], BASKET)
    merge, batches = marks_stream.merge_into, []
    monkeypatch.setattr(marks_stream, "merge_into", lambda *args: (batches.append(1), merge(*args)))
    got = momentum_stream(spark, str(tmp_path / "landing"), basket, "sized_live", cfg=CFG, bytes_per_batch=1 << 20)
    assert len(batches) == 1
    same(snapshot(got), snapshot(snapshot_from_clean(marks, basket, CFG)))

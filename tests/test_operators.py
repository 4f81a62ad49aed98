"""Hand-worked cases for the operators, on small rows built here (NULLs included)."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.config import BacktestConfig
from tidewater.operators import allocation, panel, performance, signals, windows
from tidewater.plans.pipeline import Pipeline

D0 = dt.date(2024, 1, 1)
GRID = "book_id bigint, instrument_id bigint, trade_date date, asset_ord int, price double"


def series(spark, prices, book=1, inst=10, ord_=0):
    rows = [(book, inst, D0 + dt.timedelta(days=i), ord_, p) for i, p in enumerate(prices)]
    return spark.createDataFrame(rows, GRID)


def column(df, name):
    return [r[name] for r in df.orderBy("book_id", "instrument_id", "trade_date").collect()]


def approx(values, expected, tol=1e-6):
    assert len(values) == len(expected)
    for v, e in zip(values, expected):
        if e is None:
            assert v is None
        else:
            assert v is not None and abs(v - e) < tol, (values, expected)


def test_rolling_zscore_lookback_four(spark):
    df = windows.rolling_zscore(series(spark, [1.0, 2.0, 4.0, 4.0, 4.0, 4.0]), "price", 4)
    approx(column(df, "z"), [None, 0.707107, 1.091089, 0.833333, 0.5, None])


def test_window_tasks_follow_the_number_of_rows(spark):
    books = [series(spark, [float(i + 1) for i in range(20)], inst=inst) for inst in range(40)]
    grid = spark.createDataFrame([row for book in books for row in book.collect()], GRID)
    dealt = windows.by_series(grid, rows_per_task=20)
    assert dealt.rdd.getNumPartitions() >= 40
    sizes = [len({r["instrument_id"] for r in part}) for part in dealt.rdd.glom().collect()]
    assert sum(sizes) == 40 and max(sizes) < 10


def test_rolling_windows_sort_each_series_once(spark):
    sharpe = windows.rolling_sharpe(windows.log_returns(series(spark, [1.0, 2.0, 3.0])), (20, 60, 120))
    plan = sharpe._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1


def test_momentum_takes_ratios_and_scores_in_one_pass(spark):
    plan = signals.momentum_cells(series(spark, [1.0, 2.0, 3.0]))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FlatMapGroupsInArrow") == 1


def test_moments_of_each_window(spark):
    quiet = [1e6, -1e6, None, *[1 + i % 3 * 1e-6 for i in range(12)], None, 5.0, 5.0, 5.0, 5.0]
    x = np.array(quiet, float)
    count, mean, deviation = windows.moments(x, 4)
    for i in range(len(x)):
        known = [v for v in quiet[max(i - 3, 0):i + 1] if v is not None]
        assert count[i] == len(known)
        assert mean[i] == pytest.approx(np.mean(known), rel=1e-12)
        assert deviation[i] == pytest.approx(np.std(known, ddof=1), rel=1e-6) if len(known) > 1 else np.isnan(deviation[i])
    assert deviation[-1] == 0


def test_log_returns_leave_gaps(spark):
    df = windows.log_returns(series(spark, [100.0, 110.0, None, 121.0]))
    approx(column(df, "log_ret"), [None, 0.095310, None, None])


def test_simple_returns_fill_forward(spark):
    df = windows.simple_returns(series(spark, [100.0, 110.0, None, 121.0]))
    approx(column(df, "ret"), [None, 0.1, 0.0, 0.1])


def test_forward_returns_do_not_fill(spark):
    df = windows.forward_returns(series(spark, [100.0, 110.0, None, 121.0]), 2)
    approx(column(df, "fwd_ret"), [None, 0.1, None, None])


def test_rolling_sharpe_constant_window_is_null(spark):
    prices = [100.0] * 30
    df = windows.rolling_sharpe(windows.log_returns(series(spark, prices)), (20,))
    vals = column(df, "sharpe_20")
    assert all(v is None for v in vals)


def test_gap_limited_fill(spark):
    df = panel.gap_limited_fill(series(spark, [1.0, None, None, None, 5.0, None]), max_gap=2)
    approx(column(df, "price"), [1.0, 1.0, 1.0, None, 5.0, 5.0])


def test_panel_gaps(spark):
    out = panel.panel_gaps(series(spark, [None, 1.0, None, None, 2.0, None])).collect()[0]
    assert (out.n_rows, out.n_null, out.longest_gap) == (6, 4, 2)
    assert out.first_price_date == D0 + dt.timedelta(days=1)
    assert out.last_price_date == D0 + dt.timedelta(days=4)


def test_densify_and_drop_empty_dates(spark):
    prices = spark.createDataFrame(
        [(1, 10, D0, 1.0), (1, 11, D0 + dt.timedelta(days=1), 2.0), (1, 10, D0 + dt.timedelta(days=2), None)],
        "book_id bigint, instrument_id bigint, trade_date date, price double")
    assets = spark.createDataFrame(
        [(1, 10, 0, None, None, dt.datetime(2020, 1, 1)), (1, 11, 1, None, None, dt.datetime(2020, 1, 1)),
         (1, 11, 1, None, None, dt.datetime(2020, 1, 1))],
        "book_id bigint, instrument_id bigint, asset_ord int, weight_cap double, defensive_weight double, added_at timestamp")
    grid = panel.densify(prices, assets)
    assert grid.count() == 4  # two priced dates x two members; the all-NULL date is gone
    kept = panel.drop_empty_dates(prices, "price")
    assert kept.count() == 2


def test_momentum_labels_hurdle(spark):
    grid = series(spark, [100.0, 110.0, 105.0, 105.0, 120.0])
    mom = grid.select("book_id", "instrument_id", "trade_date", "asset_ord").withColumn(
        "mom", F.element_at(F.array(*[F.lit(x) for x in [0.5, 0.5, -0.5, 0.005, 0.5]]),
                            F.datediff("trade_date", F.lit(D0)) + 1))
    zero = signals.momentum_labels(mom, grid, BacktestConfig(horizon=1, hurdle=0.0))
    assert column(zero, "label") == [1, 0, 0, 1, 0]
    cfg = BacktestConfig(horizon=1, hurdle=0.01)
    assert column(signals.label_cells(mom, grid, cfg), "label") == [1, 0, 0, None, 0]
    # the only label of the fourth date is NULL, so that book-date is dropped
    assert column(signals.momentum_labels(mom, grid, cfg), "label") == [1, 0, 0, 0]


def test_majority_label(spark):
    labels = spark.createDataFrame([(1, 1, D0, 1), (1, 2, D0, 0), (1, 3, D0, None),
                                    (2, 1, D0, 1), (2, 2, D0, 1), (2, 3, D0, 0)],
                                   "book_id bigint, instrument_id bigint, trade_date date, label int")
    out = {r.book_id: r.label for r in signals.majority_label(labels).collect()}
    assert out == {1: 0, 2: 1}


def test_prob_to_multiplier(spark):
    ps = [-0.1, 0.45, 0.475, 0.5, 0.55, 1.2, None]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(ps)], "i int, p double")
    out = [r.m for r in df.select("i", allocation.prob_to_multiplier(F.col("p")).alias("m")).orderBy("i").collect()]
    approx(out, [0.3, 0.3, 0.6, 0.9, 1.5, 1.5, None])


def cross_section(spark, values, name):
    rows = [(1, 10 + i, D0, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"book_id bigint, instrument_id bigint, trade_date date, {name} double")


def test_risk_parity_weights(spark):
    score = cross_section(spark, [1.0, -1.0, 2.0, None], "score")
    vol = cross_section(spark, [0.1, 0.2, None, 0.1], "vol")
    approx(column(allocation.risk_parity_weights(score, vol), "weight"), [0.588235, -0.294118, 0.117647, 0.0])


def test_gate_overlay(spark):
    base = cross_section(spark, [0.5, 0.3, 0.2], "weight")
    sig = cross_section(spark, [2.0, -1.0, None], "signal")
    approx(column(allocation.gate_overlay(base, sig), "weight"), [0.85, 0.09, 0.0])
    none_positive = cross_section(spark, [-1.0, 0.0, None], "signal")
    approx(column(allocation.gate_overlay(base, none_positive), "weight"), [0.5, 0.3, 0.2])


def five_assets(spark):
    caps = [0.40, 0.50, 0.50, 0.50, 0.15]
    assets = spark.createDataFrame(
        [(1, 10 + i, i, c, None, dt.datetime(2020, 1, 1)) for i, c in enumerate(caps)],
        "book_id bigint, instrument_id bigint, asset_ord int, weight_cap double, defensive_weight double, added_at timestamp")
    roles = spark.createDataFrame([(1, 13, 13, 11)], "book_id bigint, cash_instrument_id bigint, "
                                  "regime_cash_instrument_id bigint, benchmark_instrument_id bigint")
    return assets, roles


@pytest.mark.parametrize("weights,expected,flags", [
    ([0.6, 0.1, -0.3, 0.0, 0.0], [0.4, 0.1, -0.3, 0.8, 0.0], (True, True, False)),
    ([0.4, 0.5, 0.5, 0.0, 0.0], [0.283688, 0.354610, 0.354610, 0.007092, 0.0], (False, True, True)),
    ([0.3, 0.5, 0.0, 0.2, 0.0], [0.3, 0.5, 0.0, 0.2, 0.0], (False, False, False)),
])
def test_constraints(spark, weights, expected, flags):
    assets, roles = five_assets(spark)
    w = cross_section(spark, weights, "weight")
    cfg = BacktestConfig(cash_floor=0.01)
    done = allocation.constrain(w, assets, roles, cfg)
    approx(column(done, "weight"), expected)
    f = allocation.risk_flags(done, cfg).collect()[0]
    assert (f.capped_asset, f.cash_floor, f.leverage_capped) == flags
    # the step-by-step operators give the same weights
    steps = allocation.cash_sweep(allocation.gross_leverage_cap(allocation.cash_floor(
        allocation.asset_caps(w, assets, cfg), roles, cfg)), roles)
    approx(column(steps, "weight"), expected)


def test_held_weights_and_strategy_returns(spark):
    grid = series(spark, [100.0, 110.0, 121.0, 133.1])
    weights = series(spark, [1.0, None, 0.5, None]).withColumnRenamed("price", "weight").filter(
        F.col("weight").isNotNull())
    held = performance.held_weights(grid, weights)
    approx(column(held, "held"), [0.0, 1.0, 0.0, 0.5])
    strat = performance.strategy_returns(held, windows.simple_returns(grid))
    approx([r.ret for r in strat.orderBy("trade_date").collect()], [0.0, 0.1, 0.0, 0.05])


def book_series(spark, rets):
    rows = [(1, D0 + dt.timedelta(days=i), r) for i, r in enumerate(rets)]
    return spark.createDataFrame(rows, "book_id bigint, trade_date date, ret double")


def test_equity_and_drawdown(spark):
    eq = performance.equity_curve(book_series(spark, [0.0, 0.1, -0.5, -1.5]))
    approx([r.equity for r in eq.orderBy("trade_date").collect()], [20000, 22000, 11000, 110], 1e-6)
    dd = performance.drawdown(eq)
    approx([r.drawdown for r in dd.orderBy("trade_date").collect()], [0.0, 0.0, -0.5, -0.995])


def test_trade_tickets(spark):
    rows = [(1, 10, D0, 0.5), (1, 11, D0, 0.5), (1, 10, D0 + dt.timedelta(days=1), 0.5),
            (1, 12, D0 + dt.timedelta(days=1), 0.5)]
    w = spark.createDataFrame(rows, "book_id bigint, instrument_id bigint, trade_date date, weight double")
    out = sorted((r.trade_date, r.instrument_id, r.trade) for r in performance.trade_tickets(w).collect())
    d1 = D0 + dt.timedelta(days=1)
    assert out == [(D0, 10, 0.5), (D0, 11, 0.5), (d1, 11, -0.5), (d1, 12, 0.5)]


BASKET = "book_id bigint, instrument_id bigint, asset_ord int, weight_cap double, defensive_weight double"


def test_pivot_by_basket_position_round_trips(spark):
    # two books with different baskets; book 2 repeats a basket row and has a NULL cell
    basket = spark.createDataFrame([(1, 10, 0, None, None), (1, 11, 1, None, None),
                                    (2, 11, 0, None, None), (2, 12, 1, None, None),
                                    (2, 12, 1, None, None), (2, 13, 2, None, None)], BASKET)
    d1 = D0 + dt.timedelta(days=1)
    long = spark.createDataFrame([(1, 10, D0, 0, 1.0), (1, 11, D0, 1, 2.0), (1, 10, d1, 0, None),
                                  (2, 11, D0, 0, 3.0), (2, 13, D0, 2, 4.0), (2, 12, d1, 1, 5.0)], GRID)
    wide = panel.panel_pivot(long, "price", basket)
    assert wide.columns == ["book_id", "trade_date", "a0", "a1", "a2"]
    rows = {(r["book_id"], r["trade_date"]): (r["a0"], r["a1"], r["a2"]) for r in wide.collect()}
    assert rows == {(1, D0): (1.0, 2.0, None), (1, d1): (None, None, None),
                    (2, D0): (3.0, None, 4.0), (2, d1): (None, 5.0, None)}
    header = {(r["book_id"], r["column"]): r["instrument_id"] for r in panel.pivot_header(basket).collect()}
    assert header == {(1, "a0"): 10, (1, "a1"): 11, (2, "a0"): 11, (2, "a1"): 12, (2, "a2"): 13}
    back = panel.panel_unpivot(wide, "price", basket)
    expected = {(r["book_id"], r["instrument_id"], r["trade_date"], r["price"])
                for r in long.filter(F.col("price").isNotNull()).collect()}
    got = [(r["book_id"], r["instrument_id"], r["trade_date"], r["price"]) for r in back.collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_pivot_of_a_large_basket_continues_on_sheets(spark):
    basket = spark.createDataFrame([(1, 10 + k, k, None, None) for k in range(250)] + [(2, 11, 0, None, None)], BASKET)
    long = spark.createDataFrame([(1, 10 + k, D0, k, float(k)) for k in range(250)] + [(2, 11, D0, 0, 7.0)], GRID)
    wide = panel.panel_pivot(long, "price", basket)
    assert wide.columns == ["book_id", "trade_date", "sheet", *[f"a{k}" for k in range(100)]]
    rows = {(r["book_id"], r["sheet"]): list(r)[3:] for r in wide.collect()}
    assert rows == {(1, 0): [float(k) for k in range(100)], (1, 1): [float(k) for k in range(100, 200)],
                    (1, 2): [float(k) for k in range(200, 250)] + [None] * 50, (2, 0): [7.0] + [None] * 99}
    header = {(r["book_id"], r["sheet"], r["column"]): r["instrument_id"] for r in panel.pivot_header(basket).collect()}
    assert len(header) == 251 and header[1, 2, "a49"] == 259
    back = [tuple(r) for r in panel.panel_unpivot(wide, "price", basket).collect()]
    assert sorted(back) == sorted((r["book_id"], r["instrument_id"], r["trade_date"], r["price"]) for r in long.collect())


def test_another_blend_shares_all_tables_before_the_score(spark):
    base = Pipeline(spark, "unused")
    shared = ["grid", "momentum", "carry", "labels", "returns", "vol"]
    for name in shared:
        setattr(base, name, spark.range(1))
    base.score = spark.range(1)
    other = base.blended(w_mom=1.0, w_carry=0.0)
    assert all(getattr(other, name) is getattr(base, name) for name in shared)
    assert "score" not in vars(other) and (other.cfg.w_mom, other.cfg.w_carry) == (1.0, 0.0)

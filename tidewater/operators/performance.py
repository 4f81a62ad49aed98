"""Performance: held weights, strategy and benchmark returns, equity, drawdown, volatility.

Per-instrument steps partition by ``(book_id, instrument_id)``; book-level steps work
on one row per book-date, so a book's window partition is its calendar (bounded by
days, not by the number of instruments). The only cross-instrument reduction, the
daily strategy return, is a group-by with map-side pre-aggregation.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.config import DEFAULT, BacktestConfig
from tidewater.functions.columns import (BOOK, BOOK_DATE, DATE, INSTRUMENT, KEY, PAIR, book_window,
                                         clip, running, series_window, trailing)


def floored(c, cfg: BacktestConfig = DEFAULT):
    return clip(c, lower=cfg.return_floor)


def held_weights(grid: DataFrame, weights: DataFrame) -> DataFrame:
    """Target weights put on the price grid (absent as 0, not carried) and lagged one grid row."""
    target = F.coalesce(F.col("weight"), F.lit(0.0))
    return (grid.select(*KEY).join(weights.select(*KEY, "weight"), KEY, "left")
            .withColumn("_target", target)
            .select(*KEY, F.coalesce(F.lag("_target").over(series_window()), F.lit(0.0)).alias("held")))


def strategy_returns(held: DataFrame, returns: DataFrame, cfg: BacktestConfig = DEFAULT) -> DataFrame:
    """Per grid book-date: ``sum(held * ret)`` with a NULL return as 0, floored; no costs."""
    df = held.join(returns.select(*KEY, "ret"), KEY, "left")
    daily = df.groupBy(*BOOK_DATE).agg(F.sum(F.col("held") * F.coalesce(F.col("ret"), F.lit(0.0))).alias("ret"))
    return daily.select(*BOOK_DATE, floored(F.col("ret"), cfg).alias("ret"))


def benchmark_returns(returns: DataFrame, roles: DataFrame, cfg: BacktestConfig = DEFAULT,
                      floor: bool = True) -> DataFrame:
    """The simple return of each book's benchmark instrument on its grid rows (NULL kept)."""
    bench = roles.select(BOOK, F.col("benchmark_instrument_id").alias(INSTRUMENT))
    r = F.col("ret")
    return (returns.join(bench, PAIR, "left_semi")
            .select(*BOOK_DATE, (floored(r, cfg) if floor else r).alias("bench_ret")))


def returns_vs_benchmark(strategy: DataFrame, returns: DataFrame, roles: DataFrame,
                         cfg: BacktestConfig = DEFAULT) -> DataFrame:
    """Strategy and benchmark daily returns side by side, on book-dates present in both."""
    return (strategy.select(*BOOK_DATE, F.col("ret").alias("strat_ret"))
            .join(benchmark_returns(returns, roles, cfg), BOOK_DATE, "inner"))


def compounded(r: str, capital: float) -> F.Column:
    """``capital * running product of (1 + r)`` in date order; a NULL return gives NULL on its row only."""
    return F.when(F.col(r).isNotNull(), F.lit(capital) * F.product(F.lit(1.0) + F.col(r)).over(running(book_window())))


def equity_curve(strategy: DataFrame, cfg: BacktestConfig = DEFAULT) -> DataFrame:
    """Strategy equity from ``capital``, compounding floored daily returns."""
    df = strategy.withColumn("_r", floored(F.col("ret"), cfg))
    return df.select(*BOOK_DATE, compounded("_r", cfg.capital).alias("equity"))


def drawdown(equity: DataFrame) -> DataFrame:
    """Equity over its running peak, minus one (the peak starts at the first equity value)."""
    peak = F.max("equity").over(running(book_window()))
    return equity.select(*BOOK_DATE, (F.col("equity") / peak - 1).alias("drawdown"))


def strategy_volatility(strategy: DataFrame, cfg: BacktestConfig = DEFAULT) -> DataFrame:
    """Annualised sample deviation of the daily strategy return over the book's last ``vol_lookback`` dates."""
    frame = trailing(book_window(), cfg.vol_lookback)
    r = F.col("ret")
    vol = F.when(F.count(r).over(frame) >= cfg.vol_lookback,
                 F.stddev_samp(r).over(frame) * math.sqrt(cfg.annualization))
    return strategy.select(*BOOK_DATE, vol.alias("vol"))


def buy_and_hold_equity(returns: DataFrame, cfg: BacktestConfig = DEFAULT) -> DataFrame:
    """Per member: ``capital`` compounded by its floored simple returns (NULL as 0), flat before it prices."""
    r = floored(F.coalesce(F.col("ret"), F.lit(0.0)), cfg)
    growth = F.product(F.lit(1.0) + r).over(running(series_window()))
    return returns.select(*KEY, (F.lit(cfg.capital) * growth).alias("equity"))


def performance_table(grid: DataFrame, weights: DataFrame, returns: DataFrame, roles: DataFrame,
                      cfg: BacktestConfig = DEFAULT) -> DataFrame:
    """One row per grid book-date: strategy and benchmark returns and equity, drawdown, volatility."""
    strat = strategy_returns(held_weights(grid, weights), returns, cfg)
    bench = benchmark_returns(returns, roles, cfg)
    w = running(book_window())
    vol_frame = trailing(book_window(), cfg.vol_lookback)
    df = strat.join(bench, BOOK_DATE, "left").withColumnRenamed("ret", "strat_ret")
    eq = F.when(F.col("strat_ret").isNotNull(), F.lit(cfg.capital) * F.product(1 + F.col("strat_ret")).over(w))
    beq = F.when(F.col("bench_ret").isNotNull(), F.lit(cfg.capital) * F.product(1 + F.col("bench_ret")).over(w))
    vol = F.when(F.count("strat_ret").over(vol_frame) >= cfg.vol_lookback,
                 F.stddev_samp("strat_ret").over(vol_frame) * math.sqrt(cfg.annualization))
    df = df.select(*BOOK_DATE, "strat_ret", "bench_ret", eq.alias("equity"), beq.alias("bench_equity"), vol.alias("vol"))
    return df.select(*BOOK_DATE, "strat_ret", "bench_ret", "equity", "bench_equity",
                     (F.col("equity") / F.max("equity").over(w) - 1).alias("drawdown"), "vol")


def rebased_equity(file_returns: DataFrame, returns: DataFrame, roles: DataFrame,
                   start: str | dt.date = "2020-01-01", capital: float = 20000.0) -> DataFrame:
    """Saved strategy returns and the benchmark compounded from ``capital`` over shared dates from ``start``.

    ``file_returns`` holds one ``ret`` per ``(book_id, trade_date)``. Benchmark returns
    are the unfloored simple returns computed on the full grid before the cut, so the
    first point already includes one day's return.
    """
    bench = benchmark_returns(returns, roles, floor=False)
    both = (file_returns.select(*BOOK_DATE, F.col("ret").alias("strategy"))
            .join(bench.withColumnRenamed("bench_ret", "benchmark"), BOOK_DATE, "inner")
            .filter(F.col(DATE) >= F.lit(start).cast("date")))
    lines = both.unpivot(BOOK_DATE, ["strategy", "benchmark"], "line", "r")
    w = running(book_window().partitionBy(BOOK, "line").orderBy(DATE))
    eq = F.when(F.col("r").isNotNull(), F.lit(capital) * F.product(1 + F.col("r")).over(w))
    return lines.select(*BOOK_DATE, "line", eq.alias("equity"))


def _previous_weight_date(weights: DataFrame) -> DataFrame:
    dates = weights.select(*BOOK_DATE).distinct()
    return dates.withColumn("_next", F.lead(DATE).over(book_window()))


def trade_tickets(weights: DataFrame) -> DataFrame:
    """Trades from the previous weight date's targets to today's, per book and instrument.

    Missing weights count as 0, the first date trades from zeros, zero trades are
    omitted. Each weight row is both a target on its date and the current holding on
    the book's next weight date; a full outer join on the key pairs them.
    """
    nxt = _previous_weight_date(weights)
    targets = weights.select(*KEY, F.col("weight").alias("target"))
    currents = (weights.join(nxt, BOOK_DATE).filter(F.col("_next").isNotNull())
                .select(BOOK, INSTRUMENT, F.col("_next").alias(DATE), F.col("weight").alias("current")))
    df = targets.join(currents, KEY, "full_outer")
    df = df.select(*KEY, F.coalesce("current", F.lit(0.0)).alias("current"),
                   F.coalesce("target", F.lit(0.0)).alias("target"))
    return df.withColumn("trade", F.col("target") - F.col("current")).filter(F.col("trade") != 0)


def turnover(weights: DataFrame) -> DataFrame:
    """Per weight book-date, ``sum(abs(target - current))`` over instruments."""
    return trade_tickets(weights).groupBy(*BOOK_DATE).agg(F.sum(F.abs("trade")).alias("turnover"))


def turnover_cost(report: DataFrame, weights: DataFrame, rate: float = 0.0005) -> DataFrame:
    """Daily turnover (0 on days without weights) and ``strat_ret - rate * turnover``."""
    df = report.select(*BOOK_DATE, "strat_ret").join(turnover(weights), BOOK_DATE, "left")
    t = F.coalesce(F.col("turnover"), F.lit(0.0))
    return df.select(*BOOK_DATE, t.alias("turnover"), (F.col("strat_ret") - F.lit(rate) * t).alias("net_ret"))


def drawdown_stop(report: DataFrame, stop: float = -0.10) -> DataFrame:
    """Flag book-dates whose drawdown is below ``stop`` (a NULL drawdown is not flagged)."""
    return report.select(*BOOK_DATE, "drawdown",
                         F.coalesce(F.col("drawdown") < stop, F.lit(False)).alias("dd_stop"))

"""Named jobs: each takes ``(spark, root)``, reads the raw tables under ``root`` and returns a DataFrame.

``root`` is a folder holding ``marks.parquet``, ``book_assets.parquet``,
``instruments.parquet``, ``curve_rates.parquet`` and ``return_files.parquet``. Jobs
that own tables (clean marks, weights, flags, models, reports) write them under the
session's output root (see ``tidewater.workspace``) and return what they wrote.
Every job runs over the whole input; none samples, caps or filters by id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import reduce, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import workspace
from tidewater.config import DEFAULT, BacktestConfig
from tidewater.functions.columns import BOOK, BOOK_DATE, DATE, KEY
from tidewater.operators import allocation, events, gate, panel, performance, rebalancing, risk, segments, signals, sweep, windows
from tidewater.operators.gate import FOLD
from tidewater.plans import pipeline as pl
from tidewater.plans.pipeline import Pipeline
from tidewater.plans.point_in_time import known_momentum
from tidewater.sources import curve, marks, return_files
from tidewater.sources.export import export_tables
from tidewater.sources.schemas import read_table

WALK_FORWARD_START = "2018-01-01"
WALK_FORWARD_END = "2026-06-30"
WALK_FORWARD_STEP = 12
# segment bounds of the stacked-segment tables: the walk-forward runner's defaults
SEGMENT_START = "2010-01-01"
SEGMENT_END = "2025-01-01"
SEGMENT_STEP = 12
REBASE_START = "2020-01-01"
# settings that are compared with each other, in all combinations
SWEEP_ALPHAS = [0.0, 0.35, 0.7, 1.0]
SWEEP_VOL_LOOKBACKS = [21, 63, 126]
SWEEP_REGIME_THRESHOLDS = [-0.25, -0.10, 0.0]
SLICE_START = "2020-01-01"
SLICE_ASSET_CLASS = "govt_bond"

CLEAN_MARK_COLUMNS = KEY + ["close", "adj_close", "volume", "vendor", "received_at"]


def in_small_tasks(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let the queries of a job use tasks of few rows. The job must return a stored table, as later queries don't."""
    @wraps(job)
    def run(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with workspace.settings(spark, workspace.SMALL_TASKS):
            return job(spark, *args, **kwargs)

    return run


# ---- ingest ---------------------------------------------------------------

def marks_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Batch-load raw marks into the clean latest-version table (plus its quarantine)."""
    return marks.ingest(read_table(spark, root, "marks")).select(*CLEAN_MARK_COLUMNS)


def _table_of(root: str, name: str) -> str:
    """Name of a stored table that belongs to one source folder."""
    return f"{name}/{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"


def marks_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge raw marks into the stored clean table by arrival day; re-runs change nothing."""
    return marks.upsert_marks(spark, read_table(spark, root, "marks"), _table_of(root, "marks_upserted")).select(*CLEAN_MARK_COLUMNS)


def marks_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily data-quality counts per vendor."""
    return marks.quality_report(read_table(spark, root, "marks"))


def curve_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Clean yield curve: the latest revision per date and series, written as a table."""
    clean = curve.latest_revisions(read_table(spark, root, "curve_rates"))
    return workspace.write_table(clean, "curve_clean")


def curve_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge curve publications by publication day; re-runs change nothing."""
    out = curve.upsert_curve(spark, read_table(spark, root, "curve_rates"), _table_of(root, "curve_upserted"))
    return out.select("obs_date", "series", "rate_pct", "published_at")


def curve_panel(spark: SparkSession, root: str) -> DataFrame:
    """The clean curve on business days, last rate carried forward."""
    return curve.curve_panel(curve.latest_revisions(read_table(spark, root, "curve_rates")))


def returns_file_scan(spark: SparkSession, root: str) -> DataFrame:
    """Dated returns parsed from saved return files; invalid lines go to quarantine."""
    return return_files.scan_return_files(read_table(spark, root, "return_files"))


# ---- panel ----------------------------------------------------------------

def price_scan(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).prices


def panel_densify(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).grid


def drop_empty_dates(spark: SparkSession, root: str) -> DataFrame:
    return panel.drop_empty_dates(Pipeline(spark, root).prices, "price")


def forward_fill(spark: SparkSession, root: str) -> DataFrame:
    return panel.forward_fill(Pipeline(spark, root).grid).select(*KEY, "price")


def gap_limited_fill(spark: SparkSession, root: str, max_gap: int = 5) -> DataFrame:
    return panel.gap_limited_fill(Pipeline(spark, root).grid, max_gap).select(*KEY, "price")


def panel_gaps(spark: SparkSession, root: str) -> DataFrame:
    return panel.panel_gaps(Pipeline(spark, root).grid)


def event_blackout_flags(spark: SparkSession, root: str) -> DataFrame:
    """Each book's price dates, flagged if in a policy-meeting week or in the blackout before a meeting."""
    p = Pipeline(spark, root)
    dates = p.prices.filter("price is not null").select(*BOOK_DATE).distinct().join(p.book_assets, BOOK, "left_semi")
    return events.event_blackout_flags(dates.select(*BOOK_DATE), read_table(spark, root, "policy_meetings"))


def panel_slice(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    chosen = p.instruments.filter(F.col("asset_class") == SLICE_ASSET_CLASS)
    return panel.panel_slice(p.grid, SLICE_START, chosen)


def panel_pivot(spark: SparkSession, root: str) -> DataFrame:
    """The dense price panel as a wide table: one row per book-date, one column per basket position."""
    p = Pipeline(spark, root)
    return panel.panel_pivot(p.grid, "price", p.book_assets)


def panel_unpivot(spark: SparkSession, root: str) -> DataFrame:
    """The wide price export turned back into long rows without NULL cells."""
    p = Pipeline(spark, root)
    wide = panel.panel_pivot(p.grid, "price", p.book_assets)
    return panel.panel_unpivot(wide, "price", p.book_assets)


def panel_align(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return panel.panel_align(p.grid.select(*KEY, "price"), p.carry, "carry")


# ---- windows --------------------------------------------------------------

def instrument_prices(spark: SparkSession, root: str) -> DataFrame:
    """One price per instrument and date over all books, and how far their marks lie apart."""
    return panel.consensus_prices(Pipeline(spark, root).prices)


def log_returns(spark: SparkSession, root: str) -> DataFrame:
    return windows.log_returns(Pipeline(spark, root).grid).select(*KEY, "log_ret")


def simple_returns(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).returns.select(*KEY, "ret")


def forward_returns(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return windows.forward_returns(p.grid, p.cfg.horizon).select(*KEY, "fwd_ret")


def rolling_zscore(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return windows.rolling_zscore(p.grid, "price", p.cfg.z_lookback).select(*KEY, "z")


def rolling_sharpe(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    out = windows.rolling_sharpe(windows.log_returns(p.grid), p.cfg.windows)
    return out.select(*KEY, *[windows.sharpe_column(w) for w in p.cfg.windows])


def rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).vol.select(*KEY, "vol")


# ---- signals --------------------------------------------------------------

@in_small_tasks
def momentum(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).momentum.select(*KEY, "mom")


def point_in_time_momentum(spark: SparkSession, root: str) -> DataFrame:
    """Each month-end's momentum as known that day, beside the momentum from all later corrections."""
    p = Pipeline(spark, root)
    known = known_momentum(p.raw_marks, p.book_assets, p.cfg)
    return known.join(p.momentum.select(*KEY, F.col("mom").alias("mom_final")), KEY, "left").select("decision_date", *KEY, "mom_known", "mom_final")


def carry_proxy(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).carry


@in_small_tasks
def blended_score(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).score.select(*KEY, "score")


@in_small_tasks
def momentum_labels(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).labels.select(*KEY, "label")


@in_small_tasks
def training_set(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).training.select(*KEY, "asset_ord", "score", "label")


@in_small_tasks
def majority_label(spark: SparkSession, root: str) -> DataFrame:
    return workspace.checkpoint(signals.majority_label(Pipeline(spark, root).labels))


@in_small_tasks
def breadth(spark: SparkSession, root: str) -> DataFrame:
    return workspace.checkpoint(signals.breadth(Pipeline(spark, root).momentum))


@in_small_tasks
def regime_flag(spark: SparkSession, root: str) -> DataFrame:
    return workspace.checkpoint(Pipeline(spark, root).regime)


@in_small_tasks
def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return workspace.checkpoint(signals.latest_snapshot(Pipeline(spark, root).momentum).select(*KEY, "mom"))


def asset_roles(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).roles


# ---- allocation -----------------------------------------------------------

@in_small_tasks
def risk_parity_weights(spark: SparkSession, root: str) -> DataFrame:
    return workspace.checkpoint(Pipeline(spark, root).base_weights)


def _stand_in_overlay(p: Pipeline) -> DataFrame:
    return allocation.gate_overlay(p.base_weights, p.stand_in_signal, p.cfg)


@in_small_tasks
def gate_overlay(spark: SparkSession, root: str) -> DataFrame:
    """Overlay with the gate taken as a constant multiplier of one."""
    return workspace.checkpoint(_stand_in_overlay(Pipeline(spark, root)))


@in_small_tasks
def regime_override(spark: SparkSession, root: str) -> DataFrame:
    """Overlay weights, replaced by the members' defensive weights on risk-off dates."""
    p = Pipeline(spark, root)
    return workspace.checkpoint(allocation.regime_override(_stand_in_overlay(p), p.regime, p.book_assets))


@in_small_tasks
def asset_caps(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return workspace.checkpoint(allocation.asset_caps(_stand_in_overlay(p), p.book_assets, p.cfg))


@in_small_tasks
def cash_floor(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    capped = allocation.asset_caps(_stand_in_overlay(p), p.book_assets, p.cfg)
    return workspace.checkpoint(allocation.cash_floor(capped, p.roles, p.cfg))


@in_small_tasks
def gross_leverage_cap(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    floored = allocation.cash_floor(allocation.asset_caps(_stand_in_overlay(p), p.book_assets, p.cfg), p.roles, p.cfg)
    return workspace.checkpoint(allocation.gross_leverage_cap(floored))


@in_small_tasks
def cash_sweep(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    floored = allocation.cash_floor(allocation.asset_caps(_stand_in_overlay(p), p.book_assets, p.cfg), p.roles, p.cfg)
    return workspace.checkpoint(allocation.cash_sweep(allocation.gross_leverage_cap(floored), p.roles))


def _stand_in_constrained(p: Pipeline) -> DataFrame:
    return p.weights_from(p.stand_in_signal)


@in_small_tasks
def constrained_weights(spark: SparkSession, root: str) -> DataFrame:
    """Target weights of the stand-in chain, written as the target weights table."""
    out = _stand_in_constrained(Pipeline(spark, root)).select(*KEY, "weight")
    return workspace.write_table(out, "target_weights")


@in_small_tasks
def risk_flags(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return workspace.write_table(allocation.risk_flags(_stand_in_constrained(p), p.cfg), "risk_flags")


@in_small_tasks
def prob_to_multiplier(spark: SparkSession, root: str) -> DataFrame:
    """Multiplier on every training row for the stand-in probability ``sigmoid(score)``."""
    p = Pipeline(spark, root)
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("score")))
    df = p.training.withColumn("prob", prob)
    return workspace.checkpoint(df.select(*KEY, "prob", allocation.prob_to_multiplier(F.col("prob"), p.cfg).alias("mult")))


# ---- gate -----------------------------------------------------------------

@in_small_tasks
def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    return workspace.checkpoint(gate.standardize(Pipeline(spark, root).training, [BOOK]).select(*KEY, "z"))


@in_small_tasks
def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return workspace.checkpoint(gate.stratified_folds(p.training, [BOOK], p.cfg.n_folds).select(*KEY, "label", FOLD))


@in_small_tasks
def gate_fit(spark: SparkSession, root: str) -> DataFrame:
    """Coefficient and intercept per book and fold, written as the fitted model table."""
    models = Pipeline(spark, root).gate_models.select(BOOK, FOLD, "coef", "intercept")
    return workspace.write_table(models, "gate_models")


@in_small_tasks
def gate_calibrate(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).gate_models.select(BOOK, FOLD, "cal_a", "cal_b")


@in_small_tasks
def gate_model_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored gate of all known labels, with its scaler and calibration.

    Models are fitted only if those of the same training rows and settings aren't stored yet.
    Today's recommendation is made from the stored table and written beside it.
    """
    p = Pipeline(spark, root)
    models = pl.recommendation_models(p)
    workspace.write_table(pl.latest_recommendation(p, models), "recommendation")
    return models


@in_small_tasks
def gate_predict(spark: SparkSession, root: str) -> DataFrame:
    return workspace.checkpoint(Pipeline(spark, root).gate_probability.select(*KEY, "prob"))


@in_small_tasks
def gated_signal(spark: SparkSession, root: str) -> DataFrame:
    out = Pipeline(spark, root).gated_signal.select(*KEY, "mult", "signal")
    return workspace.write_table(out, "gated_signal")


@in_small_tasks
def realized_vol_feature(spark: SparkSession, root: str) -> DataFrame:
    """Probability of each training row from a gate on score and volatility; writes the model table."""
    scored, models = pl.score_and_volatility_gate(Pipeline(spark, root))
    workspace.write_table(models, "gate_models_score_and_volatility")
    return workspace.checkpoint(scored.select(*KEY, "vol", "prob"))


@in_small_tasks
def gate_validation(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-sample quality of the gate's probabilities per yearly segment and book."""
    return pl.gate_validation(Pipeline(spark, root), segments.month_end_schedule(spark, WALK_FORWARD_START, WALK_FORWARD_END, WALK_FORWARD_STEP))


# ---- pipelines ------------------------------------------------------------

def _backtest(p: Pipeline, write: bool = True) -> DataFrame:
    p.validate()
    constrained = workspace.checkpoint(p.weights_from(p.gated_signal.select(*KEY, "signal")))
    weights = constrained.select(*KEY, "weight")
    if write:
        workspace.write_table(allocation.risk_flags(constrained, p.cfg), "backtest_risk_flags")
        workspace.write_table(p.gated_signal.select(*KEY, "mult", "signal"), "backtest_gated_signal")
        workspace.write_table(p.gate_models, "backtest_models")
        weights = workspace.write_table(weights, "backtest_weights")
    return weights


@in_small_tasks
def backtest_weights(spark: SparkSession, root: str) -> DataFrame:
    """In-sample backtest: gated, regime-adjusted, constrained weights (plus flags, signal, models)."""
    return _backtest(Pipeline(spark, root))


def _report(p: Pipeline, weights: DataFrame, prefix: str | None = "performance") -> DataFrame:
    report = p.performance(weights)
    if prefix is None:
        return report
    report = workspace.write_table(report, f"{prefix}_daily")
    for metric in ["strat_ret", "bench_ret", "equity", "bench_equity", "drawdown", "vol"]:
        workspace.write_table(report.select(*BOOK_DATE, metric), f"{prefix}_{metric}")
    workspace.write_table(performance.buy_and_hold_equity(p.returns, p.cfg), f"{prefix}_buy_and_hold")
    return report


@in_small_tasks
def performance_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily performance of the backtest weights; one table per metric and buy-and-hold equity."""
    p = Pipeline(spark, root)
    return _report(p, _backtest(p))


@in_small_tasks
def latest_recommendation(spark: SparkSession, root: str) -> DataFrame:
    """Today's recommended weights per book; the gate is refitted only when its training rows changed."""
    p = Pipeline(spark, root)
    return workspace.checkpoint(pl.latest_recommendation(p, pl.recommendation_models(p)))


@in_small_tasks
def walk_forward(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-sample walk-forward weights, stitched; writes models and the performance report."""
    p = Pipeline(spark, root)
    sched = segments.month_end_schedule(spark, WALK_FORWARD_START, WALK_FORWARD_END, WALK_FORWARD_STEP)
    weights = workspace.write_table(pl.walk_forward(p, sched), "walk_forward_weights")
    _report(p, weights.select(*KEY, "weight"), "walk_forward_performance")
    return weights


def ablation_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Final equity and worst drawdown per book for the full backtest, no gate and no carry."""
    base = Pipeline(spark, root)
    base.vol = workspace.checkpoint(base.vol.select(*KEY, "vol"))
    no_carry = base.blended(w_mom=1.0, w_carry=0.0)
    variants = {
        "baseline": base.performance(_backtest(base, write=False)),
        "no_gate": base.performance(_stand_in_constrained(base).select(*KEY, "weight")),
        "no_carry": no_carry.performance(_backtest(no_carry, write=False)),
    }
    compared = [daily.groupBy(BOOK).agg(F.max_by("equity", DATE).alias("final_equity"), F.min("drawdown").alias("max_drawdown"), F.count(F.lit(1)).alias("n_days"))
                .select(F.lit(name).alias("variant"), BOOK, "final_equity", "max_drawdown", "n_days") for name, daily in variants.items()]
    return reduce(DataFrame.unionByName, compared)


def parameter_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Return, risk and drawdown per book for all combinations of overlay share, volatility lookback and regime threshold.

    The gate is fitted once: none of these settings changes its training rows.
    """
    p = Pipeline(spark, root)
    p.validate()
    signal = workspace.checkpoint(p.gated_signal.select(*KEY, "signal"))
    daily = sweep.daily_returns(p.score, signal, p.returns, p.book_assets, p.roles,
                                SWEEP_ALPHAS, SWEEP_VOL_LOOKBACKS, SWEEP_REGIME_THRESHOLDS, p.cfg)
    return sweep.compare_settings(daily, p.cfg)


# ---- performance pieces (on the stand-in constrained weights) -------------

@in_small_tasks
def held_weights(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return workspace.checkpoint(performance.held_weights(p.grid, _stand_in_constrained(p).select(*KEY, "weight")))


def _stand_in_strategy(p: Pipeline) -> DataFrame:
    held = performance.held_weights(p.grid, _stand_in_constrained(p).select(*KEY, "weight"))
    return performance.strategy_returns(held, p.returns, p.cfg)


@in_small_tasks
def strategy_returns(spark: SparkSession, root: str) -> DataFrame:
    return workspace.checkpoint(_stand_in_strategy(Pipeline(spark, root)))


@in_small_tasks
def returns_vs_benchmark(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return workspace.checkpoint(performance.returns_vs_benchmark(_stand_in_strategy(p), p.returns, p.roles, p.cfg))


@in_small_tasks
def equity_curve(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return workspace.checkpoint(performance.equity_curve(_stand_in_strategy(p), p.cfg))


@in_small_tasks
def drawdown(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return workspace.checkpoint(performance.drawdown(performance.equity_curve(_stand_in_strategy(p), p.cfg)))


@in_small_tasks
def strategy_volatility(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return workspace.checkpoint(performance.strategy_volatility(_stand_in_strategy(p), p.cfg))


def buy_and_hold_equity(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return performance.buy_and_hold_equity(p.returns, p.cfg)


def rebased_equity(spark: SparkSession, root: str) -> DataFrame:
    """Saved strategy returns and the book's benchmark, compounded from 20,000 since the start date."""
    p = Pipeline(spark, root)
    good, _ = return_files.parse_return_lines(read_table(spark, root, "return_files"))
    saved = return_files.latest_line_per_date(good)
    return performance.rebased_equity(saved, p.returns, p.roles, REBASE_START, p.cfg.capital)


@in_small_tasks
def trade_tickets(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return workspace.checkpoint(performance.trade_tickets(_backtest(p, write=False)))


@in_small_tasks
def turnover_cost(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    weights = _backtest(p, write=False)
    return workspace.checkpoint(performance.turnover_cost(p.performance(weights), weights))


@in_small_tasks
def turnover_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Backtest weights that are traded only when that turns over more than a tenth of the book."""
    return workspace.checkpoint(rebalancing.rebalance_beyond(_backtest(Pipeline(spark, root), write=False), threshold=0.10))


@in_small_tasks
def risk_contributions(spark: SparkSession, root: str) -> DataFrame:
    """Share of each backtest weight in its book's volatility."""
    p = Pipeline(spark, root)
    return workspace.checkpoint(risk.risk_contributions(_backtest(p, write=False), p.returns, p.cfg))


@in_small_tasks
def drawdown_stop(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return workspace.checkpoint(performance.drawdown_stop(p.performance(_backtest(p, write=False))))


# ---- segments and export --------------------------------------------------

def _stacked(p: Pipeline) -> DataFrame:
    sched = segments.month_end_schedule(p.spark, SEGMENT_START, SEGMENT_END, SEGMENT_STEP)
    return segments.stack_segments(_stand_in_constrained(p).select(*KEY, "weight"), sched)


@in_small_tasks
def stack_segments(spark: SparkSession, root: str) -> DataFrame:
    return workspace.checkpoint(_stacked(Pipeline(spark, root)))


@in_small_tasks
def stitch_segments(spark: SparkSession, root: str) -> DataFrame:
    return workspace.checkpoint(segments.stitch_segments(_stacked(Pipeline(spark, root))).select(*KEY, "segment_id", "weight"))


def report_export(spark: SparkSession, root: str) -> DataFrame:
    """Write every metric table and stacked segment table as a CSV folder named by the table."""
    p = Pipeline(spark, root)
    weights = _backtest(p)
    report = p.performance(weights)
    sched = segments.month_end_schedule(spark, SEGMENT_START, SEGMENT_END, SEGMENT_STEP)
    tables = {f"{m}": report.select(*BOOK_DATE, m) for m in
              ["strat_ret", "bench_ret", "equity", "bench_equity", "drawdown", "vol"]}
    tables["buy_and_hold_equity"] = performance.buy_and_hold_equity(p.returns, p.cfg)
    stacked = {
        "prices": p.grid.select(*KEY, "price"),
        "weights": weights,
        "gated_signal": p.gated_signal.select(*KEY, "mult", "signal"),
        "risk_flags": allocation.risk_flags(p.weights_from(p.gated_signal.select(*KEY, "signal")), p.cfg),
    }
    for name, df in stacked.items():
        tables[f"{name}_full"] = segments.stack_segments(df, sched)
    return export_tables(spark, tables, workspace.table_path(spark, "reports"))

"""Signals: momentum, carry, the blended score, labels and cross-section summaries.

Momentum is a multi-window rolling Sharpe ratio of log returns, each window
z-scored through time and averaged. Carry is the z-scored yield of the curve series
each instrument maps to. The blended score mixes them 0.8 / 0.2. Labels say whether
momentum's sign agreed with the forward return's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater import workspace
from tidewater.config import DEFAULT, BacktestConfig
from tidewater.functions.columns import (BOOK, BOOK_DATE, DATE, INSTRUMENT, KEY, PAIR,
                                         bounded_broadcast, keep_groups, ratio, running)
from tidewater.operators.panel import drop_empty_dates, members
from tidewater.operators.windows import by_series, forward_returns, log_returns, rolling_sharpe_zscores, rolling_zscore

NO_SERIES = ""


def momentum(grid: DataFrame, cfg: BacktestConfig = DEFAULT) -> DataFrame:
    """Multi-window standardized momentum, book-dates with no value dropped."""
    return drop_empty_dates(momentum_cells(grid, cfg), "mom")


def momentum_cells(grid: DataFrame, cfg: BacktestConfig = DEFAULT) -> DataFrame:
    """Multi-window standardized momentum per grid row: ``book_id, instrument_id, trade_date, asset_ord, mom``.

    For each window ``w`` the rolling Sharpe ratio is z-scored over ``z_lookback``
    rows; ``mom`` is the sum of the non-NULL z-scores divided by the number of
    windows (so warm-up values shrink), NULL when all are NULL. ``momentum`` then drops
    the book-dates where every member's momentum is NULL. Pass a stored grid: its rows are counted.
    """
    scores = {w: f"_z{w}" for w in cfg.windows}
    df = rolling_sharpe_zscores(log_returns(by_series(grid)).select(*KEY, "asset_ord", "log_ret"), scores, cfg.z_lookback)
    zs = [F.col(name) for name in scores.values()]
    total = sum((F.coalesce(z, F.lit(0.0)) for z in zs[1:]), F.coalesce(zs[0], F.lit(0.0)))
    mom = F.when(F.coalesce(*zs).isNotNull(), total / F.lit(float(len(zs))))
    return df.select(*KEY, "asset_ord", mom.alias("mom"))


def _carry_panel(clean_curve: DataFrame) -> DataFrame:
    """Every curve series on every carry calendar date, each gap filled from the latest earlier rate.

    The calendar is the set of dates with any curve row. The series names (a handful)
    are the only values brought to the driver; the pseudo-series ``''`` is a constant 0.
    """
    names = sorted(r[0] for r in clean_curve.select("series").distinct().collect())
    calendar = clean_curve.select(F.col("obs_date").alias(DATE)).distinct()
    cells = calendar.select(DATE, F.explode(F.array(*[F.lit(n) for n in names + [NO_SERIES]])).alias("series"))
    rates = clean_curve.select(F.col("obs_date").alias(DATE), "series", "rate_pct")
    w = running(Window.partitionBy("series").orderBy(DATE))
    return (cells.join(rates, [DATE, "series"], "left")
            .withColumn("rate_pct", F.when(F.col("series") == NO_SERIES, F.lit(0.0))
                        .otherwise(F.last("rate_pct", ignorenulls=True).over(w))))


def carry_proxy(clean_curve: DataFrame, book_assets: DataFrame, instruments: DataFrame,
                cfg: BacktestConfig = DEFAULT) -> DataFrame:
    """Standardized carry, book-dates with no value dropped."""
    return drop_empty_dates(carry_cells(clean_curve, book_assets, instruments, cfg), "carry")


def carry_cells(clean_curve: DataFrame, book_assets: DataFrame, instruments: DataFrame,
                cfg: BacktestConfig = DEFAULT) -> DataFrame:
    """Standardized carry per book member on the curve calendar: ``book_id, instrument_id, trade_date, carry``.

    ``raw = rate of the member's series * carry_sign`` (a member with no series, or
    one never published, is a constant 0); gaps take the latest earlier rate; carry is
    the rolling z-score of raw over ``z_lookback`` calendar rows. The windows run on
    the small per-(series, sign) panel; members then pick their column with a
    broadcast join whose build side is bounded by the curve, not by the books.
    """
    published = clean_curve.select(F.col("series").alias("_series")).distinct()
    mem = (members(book_assets).select(BOOK, INSTRUMENT)
           .join(instruments.select(INSTRUMENT, "curve_series", "carry_sign"), INSTRUMENT, "left")
           .withColumn("_series", F.upper(F.trim("curve_series")))
           .join(bounded_broadcast(published.withColumn("_known", F.lit(True))), "_series", "left")
           .withColumn("series", F.when(F.col("_known"), F.col("_series")).otherwise(F.lit(NO_SERIES)))
           .withColumn("carry_sign", F.coalesce(F.col("carry_sign"), F.lit(1)))
           .select(BOOK, INSTRUMENT, "series", "carry_sign"))
    signs = workspace.checkpoint(mem.select("series", "carry_sign").distinct())
    panel = _carry_panel(clean_curve).join(bounded_broadcast(signs), "series")
    raw = panel.withColumn("_raw", F.col("rate_pct") * F.col("carry_sign"))
    zpanel = workspace.checkpoint(
        rolling_zscore(raw, "_raw", cfg.z_lookback, out="carry", partition=["series", "carry_sign"])
        .select("series", "carry_sign", DATE, "carry"))
    # build side: (curve series x signs) x curve calendar days, checked before broadcasting
    return mem.join(bounded_broadcast(zpanel), ["series", "carry_sign"]).select(*KEY, "carry")


def blended_score(mom: DataFrame, carry: DataFrame, cfg: BacktestConfig = DEFAULT) -> DataFrame:
    """Blended score, book-dates with no value dropped."""
    return drop_empty_dates(score_cells(mom, carry, cfg), "score")


def score_cells(mom: DataFrame, carry: DataFrame, cfg: BacktestConfig = DEFAULT) -> DataFrame:
    """``w_mom * mom + w_carry * carry`` on momentum's rows (carry missing or NULL counts 0).

    When a book's carry shares some instruments with its momentum, the book's other
    instruments are dropped; when it shares none (or carry is empty) all are kept.
    Book-dates whose scores are all NULL are dropped.

    Carry repeats the few series of the curve for all members, so its files are tiny. It is joined by a
    sort, as their size would let the whole panel be broadcast.
    """
    shared = mom.select(*PAIR).distinct().join(carry.select(*PAIR).distinct(), PAIR, "left_semi")
    flagged = (mom.join(shared.withColumn("_shared", F.lit(True)), PAIR, "left")
               .join(shared.select(BOOK).distinct().withColumn("_book_shares", F.lit(True)), BOOK, "left"))
    kept = flagged.filter(F.col("_shared").isNotNull() | F.col("_book_shares").isNull())
    return (kept.join(carry.select(*KEY, "carry").hint("merge"), KEY, "left")
            .withColumn("score", F.lit(cfg.w_mom) * F.col("mom")
                        + F.lit(cfg.w_carry) * F.coalesce(F.col("carry"), F.lit(0.0)))
            .select(*KEY, "asset_ord", "mom", "score"))


def momentum_labels(mom: DataFrame, grid: DataFrame, cfg: BacktestConfig = DEFAULT) -> DataFrame:
    """Momentum labels, book-dates with no label dropped."""
    return drop_empty_dates(label_cells(mom, grid, cfg), "label")


def label_cells(mom: DataFrame, grid: DataFrame, cfg: BacktestConfig = DEFAULT) -> DataFrame:
    """1 when the sign of the ``horizon``-row forward return equals momentum's sign, else 0.

    An unknown forward return gives 0 (so the last ``horizon`` rows are 0). With a
    positive hurdle the label is NULL where momentum is NULL or ``abs(mom) <= hurdle``.
    Book-dates whose labels are all NULL are dropped.
    """
    fwd = forward_returns(grid.select(*KEY, "price"), cfg.horizon).select(*KEY, "fwd_ret")
    agree = F.coalesce(F.signum("fwd_ret") == F.signum("mom"), F.lit(False)).cast("int")
    if cfg.hurdle > 0:
        label = F.when(F.col("mom").isNotNull() & (F.abs("mom") > cfg.hurdle), agree)
    else:
        label = agree
    return mom.join(fwd, KEY, "left").select(*KEY, "asset_ord", "mom", label.alias("label"))


def training_set(score: DataFrame, labels: DataFrame) -> DataFrame:
    """Keys carrying both a non-NULL blended score and a non-NULL label."""
    return (score.filter(F.col("score").isNotNull()).select(*KEY, "asset_ord", "mom", "score")
            .join(labels.filter(F.col("label").isNotNull()).select(*KEY, "label"), KEY, "inner"))


def majority_label(labels: DataFrame) -> DataFrame:
    """Per book-date, 1 when the mean of the non-NULL labels is strictly above one half."""
    return labels.groupBy(*BOOK_DATE).agg(
        F.coalesce(F.avg("label") > 0.5, F.lit(False)).cast("int").alias("label"))


def breadth(mom: DataFrame) -> DataFrame:
    """Share of a book-date's non-NULL momentum values that are positive."""
    return mom.groupBy(*BOOK_DATE).agg(
        ratio(F.sum((F.col("mom") > 0).cast("double")), F.count("mom").cast("double")).alias("breadth"))


def regime_flag(score: DataFrame, cfg: BacktestConfig = DEFAULT) -> DataFrame:
    """Per book-date: mean non-NULL score and ``risk_on = mean > regime_threshold`` (false if NULL)."""
    return (score.groupBy(*BOOK_DATE).agg(F.avg("score").alias("avg_score"))
            .withColumn("risk_on", F.coalesce(F.col("avg_score") > cfg.regime_threshold, F.lit(False))))


def latest_snapshot(panel: DataFrame) -> DataFrame:
    """Each book's whole cross-section on its latest date."""
    last = panel.groupBy(BOOK).agg(F.max(DATE).alias(DATE))
    return keep_groups(panel, last, BOOK_DATE)

"""Weights: inverse-volatility base, gate overlay, regime override and the constraint steps.

Every step is a projection plus, at most, one cross-section aggregate per book-date.
Cross-section aggregates are computed with ``with_group_stats`` (group-by with
map-side pre-aggregation, joined back), never with a window over the book-date, so
a book with a huge basket never lands in one task.

The constraint steps run once each, in order: caps, cash floor, gross leverage cap,
cash sweep. They are not an optimiser; results may still break a cap or the floor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.config import DEFAULT, BacktestConfig
from tidewater.functions.columns import BOOK, BOOK_DATE, INSTRUMENT, KEY, PAIR, clip, ratio, with_group_stats
from tidewater.operators.panel import members


def prob_to_multiplier(p: Column, cfg: BacktestConfig = DEFAULT) -> Column:
    """Exposure multiplier: ``mult_max`` at or above ``prob_high``, ``mult_min`` at or below
    ``prob_low``, a linear ramp between; ``p`` is clipped to [0, 1]; NULL stays NULL."""
    q = clip(p, 0.0, 1.0)
    span = max(cfg.prob_high - cfg.prob_low, 1e-6)
    ramp = cfg.mult_min + (q - cfg.prob_low) / span * (cfg.mult_max - cfg.mult_min)
    return (F.when(q >= cfg.prob_high, F.lit(cfg.mult_max))
            .when(q <= cfg.prob_low, F.lit(cfg.mult_min))
            .otherwise(ramp))


def risk_parity_weights(score: DataFrame, vol: DataFrame, cfg: BacktestConfig = DEFAULT) -> DataFrame:
    """Signed inverse-volatility weights whose absolute values sum to one per book-date.

    ``r = score / (vol + eps)``, or ``score`` itself when vol is unknown; weight is
    ``r / sum(abs(r))``; a NULL score or a zero total gives 0.
    """
    inv = F.coalesce(ratio(F.lit(1.0), F.col("vol") + cfg.eps), F.lit(1.0))
    df = (score.select(*KEY, "score")
          .join(vol.select(*KEY, "vol"), KEY, "left")
          .withColumn("_r", F.col("score") * inv))
    df = with_group_stats(df, BOOK_DATE, _tot=F.sum(F.abs("_r")))
    return df.select(*KEY, F.coalesce(ratio(F.col("_r"), F.col("_tot")), F.lit(0.0)).alias("weight"))


def gate_overlay(base: DataFrame, signal: DataFrame, cfg: BacktestConfig = DEFAULT) -> DataFrame:
    """Tilt base weights toward positive signals.

    Base rows are kept when their book-date and their book-instrument both occur among
    the signal rows. ``pos`` is the signal clipped below at 0 (NULL kept) and ``S`` its
    book-date sum. Where ``S > 0``: ``(1 - alpha) * base + alpha * pos / S``, a NULL pos
    giving 0; elsewhere the base weight. Not renormalised.
    """
    dates = signal.select(*BOOK_DATE).distinct()
    pairs = signal.select(*PAIR).distinct()
    df = (base.select(*KEY, F.col("weight").alias("_base"))
          .join(dates, BOOK_DATE, "left_semi")
          .join(pairs, PAIR, "left_semi")
          .join(signal.select(*KEY, "signal"), KEY, "left")
          .withColumn("_pos", clip(F.col("signal"), lower=0.0)))
    df = with_group_stats(df, BOOK_DATE, _s=F.sum("_pos"))
    tilted = F.lit(1.0 - cfg.alpha) * F.col("_base") + F.lit(cfg.alpha) * F.col("_pos") / F.col("_s")
    weight = F.when(F.col("_s") > 0, F.coalesce(tilted, F.lit(0.0))).otherwise(F.coalesce(F.col("_base"), F.lit(0.0)))
    return df.select(*KEY, weight.alias("weight"))


def regime_override(weights: DataFrame, regime: DataFrame, book_assets: DataFrame) -> DataFrame:
    """On risk-off book-dates every weight becomes the member's defensive weight (unset is 0)."""
    defensive = members(book_assets).select(*PAIR, "defensive_weight")
    df = (weights.join(regime.select(*BOOK_DATE, "risk_on"), BOOK_DATE, "left")
          .join(defensive, PAIR, "left"))
    off = F.col("risk_on") == F.lit(False)
    w = F.when(off, F.coalesce(F.col("defensive_weight"), F.lit(0.0))).otherwise(F.col("weight"))
    return df.select(*KEY, w.alias("weight"))


def _with_caps(weights: DataFrame, book_assets: DataFrame, cfg: BacktestConfig) -> DataFrame:
    caps = members(book_assets).select(*PAIR, "weight_cap")
    cap = F.coalesce(F.col("weight_cap"), F.lit(cfg.default_cap))
    w = F.col("weight")
    clipped = clip(w, lower=-cap, upper=cap)
    return (weights.join(caps, PAIR, "left")
            .withColumn("capped", w.isNull() | (clipped != w))
            .withColumn("weight", clipped)
            .drop("weight_cap"))


def _with_cash(weights: DataFrame, roles: DataFrame) -> DataFrame:
    cash = roles.select(BOOK, "cash_instrument_id")
    return (weights.join(cash, BOOK, "left")
            .withColumn("_is_cash", F.coalesce(F.col(INSTRUMENT) == F.col("cash_instrument_id"), F.lit(False)))
            .drop("cash_instrument_id"))


def asset_caps(weights: DataFrame, book_assets: DataFrame, cfg: BacktestConfig = DEFAULT) -> DataFrame:
    """Clip each weight to plus or minus its cap (``default_cap`` when unset); flag changed or NULL inputs."""
    return _with_caps(weights.select(*KEY, "weight"), book_assets, cfg).select(*KEY, "weight", "capped")


def _floor(df: DataFrame, cfg: BacktestConfig) -> DataFrame:
    raised = F.col("_is_cash") & (F.col("weight") < cfg.cash_floor)
    return (df.withColumn("raised", F.coalesce(raised, F.lit(False)))
            .withColumn("weight", F.when(F.col("raised"), F.lit(cfg.cash_floor)).otherwise(F.col("weight"))))


def cash_floor(weights: DataFrame, roles: DataFrame, cfg: BacktestConfig = DEFAULT) -> DataFrame:
    """Raise the book's cash weight to ``cash_floor``; other rows and books without cash are unchanged."""
    df = _floor(_with_cash(weights.select(*KEY, "weight"), roles), cfg)
    return df.select(*KEY, "weight", "raised")


def gross_leverage_cap(weights: DataFrame) -> DataFrame:
    """Divide a book-date's weights by ``max(sum(abs(weight)), 1)``."""
    df = with_group_stats(weights.select(*KEY, "weight"), BOOK_DATE, _g=F.sum(F.abs("weight")))
    return df.select(*KEY, (F.col("weight") / F.greatest(F.col("_g"), F.lit(1.0))).alias("weight"))


def cash_sweep(weights: DataFrame, roles: DataFrame) -> DataFrame:
    """Add ``max(1 - signed sum, 0)`` of the book-date to the cash row, if the book has one."""
    df = with_group_stats(_with_cash(weights.select(*KEY, "weight"), roles), BOOK_DATE, _sum=F.sum("weight"))
    top_up = F.greatest(F.lit(1.0) - F.coalesce(F.col("_sum"), F.lit(0.0)), F.lit(0.0))
    w = F.when(F.col("_is_cash"), F.col("weight") + top_up).otherwise(F.col("weight"))
    return df.select(*KEY, w.alias("weight"))


def constrain(weights: DataFrame, book_assets: DataFrame, roles: DataFrame,
              cfg: BacktestConfig = DEFAULT) -> DataFrame:
    """Caps, cash floor, leverage cap and cash sweep, once each, with one book-date aggregate.

    After the floor, the gross ``G = sum(abs(w))`` and the signed sum ``S = sum(w)`` are
    taken together; the leverage step divides by ``max(G, 1)``, so the signed sum the
    sweep needs is ``S / max(G, 1)`` and no second aggregate is required. Keeps the
    step flags ``capped`` and ``raised`` and the gross ``_gross`` for the risk flags.
    """
    df = _floor(_with_cash(_with_caps(weights.select(*KEY, "weight"), book_assets, cfg), roles), cfg)
    df = with_group_stats(df, BOOK_DATE, _gross=F.sum(F.abs("weight")), _net=F.sum("weight"))
    scale = F.greatest(F.col("_gross"), F.lit(1.0))
    scaled = F.col("weight") / scale
    top_up = F.greatest(F.lit(1.0) - F.coalesce(F.col("_net"), F.lit(0.0)) / scale, F.lit(0.0))
    final = F.when(F.col("_is_cash"), scaled + top_up).otherwise(scaled)
    return df.select(*KEY, final.alias("weight"), "capped", "raised", "_gross")


def constrained_weights(weights: DataFrame, book_assets: DataFrame, roles: DataFrame,
                        cfg: BacktestConfig = DEFAULT) -> DataFrame:
    return constrain(weights, book_assets, roles, cfg).select(*KEY, "weight")


def risk_flags(constrained: DataFrame, cfg: BacktestConfig = DEFAULT) -> DataFrame:
    """Per book-date: did a cap bite (or a weight arrive NULL), did the floor bite, was leverage cut."""
    return constrained.groupBy(*BOOK_DATE).agg(
        F.bool_or("capped").alias("capped_asset"),
        F.bool_or("raised").alias("cash_floor"),
        F.coalesce(F.max("_gross") > 1 + cfg.leverage_tolerance, F.lit(False)).alias("leverage_capped"))

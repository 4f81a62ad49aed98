"""The daily pipeline from raw marks and curve to signals, gate, weights and performance.

``Pipeline`` holds the raw tables of one folder and exposes every intermediate table
as a lazily built DataFrame. Nothing runs until a job asks for a result; shared
intermediates are plain DataFrames, so Spark reuses exchanges within one query.
Jobs that run several actions (the gate fits) checkpoint the inputs of those
actions first.

Stage order keeps shuffles few: all per-instrument windows (partitioned by book and
instrument) run before the per-book-date reductions, and per-book series run last.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import workspace
from tidewater.config import DEFAULT, BacktestConfig
from tidewater.functions.columns import BOOK, BOOK_DATE, DATE, KEY, PAIR, book_window
from tidewater.operators import allocation, gate, panel, performance, signals, windows
from tidewater.operators.roles import asset_roles
from tidewater.operators.segments import stitch_segments
from tidewater.operators.validation import probability_quality
from tidewater.sources import curve, marks
from tidewater.sources.schemas import read_table

SEGMENTS_AT_ONCE = 4
# A stored gate: all that scoring needs, a row per book and fold.
MODEL_COLUMNS = ["book_id", "fold", "score_mean", "score_std", "coef", "intercept", "cal_a", "cal_b"]
MODELS = "book_id bigint, fold int, " + ", ".join(f"{c} double" for c in MODEL_COLUMNS[2:])

REQUIRED = {
    "marks": ["book_id", "instrument_id", "trade_date", "adj_close", "received_at"],
    "book_assets": ["book_id", "instrument_id", "asset_ord", "weight_cap", "defensive_weight"],
    "instruments": ["instrument_id", "ticker", "curve_series", "carry_sign", "asset_class"],
    "curve_rates": ["obs_date", "series", "rate_pct", "published_at"],
}


class Pipeline:
    """All tables of the signal, gate, allocation and performance chain for one folder."""

    def __init__(self, spark: SparkSession, root: str, cfg: BacktestConfig = DEFAULT):
        self.spark = spark
        self.root = root
        self.cfg = cfg

    def blended(self, w_mom: float, w_carry: float) -> Pipeline:
        """This pipeline with other weights in the blended score. All that comes before the score is shared."""
        other = Pipeline(self.spark, self.root, self.cfg.with_(w_mom=w_mom, w_carry=w_carry))
        for name in ("grid", "momentum", "carry", "labels", "returns", "vol"):
            setattr(other, name, getattr(self, name))
        return other

    # ---- raw tables (schema-checked) ------------------------------------
    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def raw_marks(self) -> DataFrame:
        return self.raw("marks")

    @cached_property
    def book_assets(self) -> DataFrame:
        return self.raw("book_assets")

    @cached_property
    def instruments(self) -> DataFrame:
        return self.raw("instruments")

    @cached_property
    def raw_curve(self) -> DataFrame:
        return self.raw("curve_rates")

    def validate(self) -> None:
        """Every table the chain reads carries the columns it needs."""
        for name, cols in REQUIRED.items():
            df = getattr(self, {"marks": "raw_marks", "curve_rates": "raw_curve"}.get(name, name))
            missing = [c for c in cols if c not in df.columns]
            if missing:
                raise ValueError(f"{name} lacks required columns {missing}")

    # ---- clean inputs ----------------------------------------------------
    @cached_property
    def clean_marks(self) -> DataFrame:
        return marks.latest_versions(self.raw_marks)

    @cached_property
    def clean_curve(self) -> DataFrame:
        return curve.latest_revisions(self.raw_curve)

    @cached_property
    def prices(self) -> DataFrame:
        """Latest adjusted closes, scanned with only the columns the price needs."""
        return panel.price_scan(marks.latest_prices(self.raw_marks), self.book_assets, self.cfg.start)

    @cached_property
    def stored_prices(self) -> DataFrame:
        """The price scan materialised once: the grid reads it three times."""
        return workspace.checkpoint(self.prices)

    @cached_property
    def grid(self) -> DataFrame:
        grid = workspace.checkpoint(panel.densify(self.stored_prices, self.book_assets))
        workspace.discard(self.__dict__.pop("stored_prices"))
        return grid

    @cached_property
    def roles(self) -> DataFrame:
        return asset_roles(self.book_assets, self.instruments)

    # ---- signals ---------------------------------------------------------
    # Each signal is materialised once before its empty-date filter (a self-join)
    # and once after it, so downstream steps never recompute the windows.
    @staticmethod
    def _filtered(cells: DataFrame, value: str) -> DataFrame:
        cells = workspace.checkpoint(cells)
        kept = workspace.checkpoint(panel.drop_empty_dates(cells, value))
        workspace.discard(cells)
        return kept

    @cached_property
    def momentum(self) -> DataFrame:
        return self._filtered(signals.momentum_cells(self.grid, self.cfg), "mom")

    @cached_property
    def carry(self) -> DataFrame:
        return self._filtered(signals.carry_cells(self.clean_curve, self.book_assets, self.instruments, self.cfg), "carry")

    @cached_property
    def score(self) -> DataFrame:
        return self._filtered(signals.score_cells(self.momentum, self.carry, self.cfg), "score")

    @cached_property
    def labels(self) -> DataFrame:
        return self._filtered(signals.label_cells(self.momentum, self.grid, self.cfg), "label")

    @cached_property
    def training(self) -> DataFrame:
        return workspace.checkpoint(signals.training_set(self.score, self.labels))

    @cached_property
    def returns(self) -> DataFrame:
        return windows.simple_returns(windows.by_series(self.grid))

    @cached_property
    def vol(self) -> DataFrame:
        return windows.rolling_volatility(self.returns, self.cfg.vol_lookback, self.cfg.annualization)

    @cached_property
    def regime(self) -> DataFrame:
        return signals.regime_flag(self.score, self.cfg)

    @cached_property
    def base_weights(self) -> DataFrame:
        return allocation.risk_parity_weights(self.score, self.vol, self.cfg)

    # ---- gate ------------------------------------------------------------
    @cached_property
    def gate_rows(self) -> DataFrame:
        """Training rows with their standardized score and fold, materialised once."""
        rows = gate.stratified_folds(gate.standardize(self.training, [BOOK]), [BOOK], self.cfg.n_folds)
        return workspace.checkpoint(rows)

    @cached_property
    def gate_models(self) -> DataFrame:
        """Coefficients and calibration per book and fold."""
        return workspace.checkpoint(gate.fit(self.gate_rows, [BOOK], self.cfg))

    @cached_property
    def gate_probability(self) -> DataFrame:
        return gate.predict(self.gate_rows, self.gate_models, [BOOK], self.cfg)

    @cached_property
    def gated_signal(self) -> DataFrame:
        return gated(self.gate_probability, self.cfg)

    # ---- weights ---------------------------------------------------------
    def weights_from(self, signal: DataFrame) -> DataFrame:
        """Overlay, regime override and constraints for a given signal; keeps step flags."""
        overlay = allocation.gate_overlay(self.base_weights, signal, self.cfg)
        regime = allocation.regime_override(overlay, self.regime, self.book_assets)
        return allocation.constrain(regime, self.book_assets, self.roles, self.cfg)

    @cached_property
    def stand_in_signal(self) -> DataFrame:
        """The training rows' score as signal: the gate taken as a constant multiplier of one."""
        return self.training.select(*KEY, F.col("score").alias("signal"))

    def performance(self, weights: DataFrame) -> DataFrame:
        return performance.performance_table(self.grid, weights, self.returns, self.roles, self.cfg)


# Two gate features, standardized, with the names of their coefficients.
SCORE_AND_VOL = {"z": "coef_score", "z_vol": "coef_vol"}


def score_and_volatility_gate(p: Pipeline) -> tuple[DataFrame, DataFrame]:
    """A gate on the blended score and the realised volatility: its scored training rows, and its models.

    Rows without a volatility are left out. The models carry the mean and deviation of both features,
    so they can score other rows.
    """
    rows = workspace.checkpoint(p.training.join(p.vol.select(*KEY, "vol").filter("vol IS NOT NULL"), KEY))
    scales = {"z": "score", "z_vol": "vol"}
    stats = {z: workspace.checkpoint(gate.scaler(rows, [BOOK], value)) for z, value in scales.items()}
    for z, value in scales.items():
        rows = gate.apply_scaler(rows, stats[z], [BOOK], value, z)
    rows = workspace.checkpoint(gate.stratified_folds(rows, [BOOK], p.cfg.n_folds))
    models = gate.fit(rows, [BOOK], p.cfg, SCORE_AND_VOL)
    for z, value in scales.items():
        models = models.join(stats[z].select(BOOK, F.col("_mu").alias(f"{value}_mean"), F.col("_sd").alias(f"{value}_std")), BOOK)
    models = workspace.checkpoint(models)
    return gate.predict(rows, models, [BOOK], p.cfg, SCORE_AND_VOL), models


def gated(prob_rows: DataFrame, cfg: BacktestConfig = DEFAULT) -> DataFrame:
    """``mult`` from the probability (1 when unknown) and ``signal = score * mult``."""
    mult = F.coalesce(allocation.prob_to_multiplier(F.col("prob"), cfg), F.lit(1.0))
    return prob_rows.withColumn("mult", mult).withColumn("signal", F.col("score") * F.col("mult"))


def rows_with_known_label(train: DataFrame, grid: DataFrame, horizon: int) -> DataFrame:
    """Training rows whose book has at least ``horizon`` later grid dates, with ``label_end``.

    ``label_end`` is the book's grid date ``horizon`` rows later: the day the label
    becomes known. The book's grid dates are one row per date, so the window is small.
    """
    dates = grid.select(*BOOK_DATE).distinct()
    ends = dates.withColumn("label_end", F.lead(DATE, horizon).over(book_window()))
    return train.join(ends, BOOK_DATE, "inner")


def stored_models(train: DataFrame, cfg: BacktestConfig, table: str) -> DataFrame:
    """The gate of ``train`` with its scaler, a row per book and fold; fitted only if it isn't stored yet.

    The models lie under a digest of the training rows and the settings, so changed data or settings
    get new models, and a fit that was cut off is done again.
    """
    spark = train.sparkSession
    rows = train.select(*KEY, "asset_ord", "score", "label")
    contents = rows.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*rows.columns))).first()
    digest = hashlib.sha256(repr((cfg, *contents)).encode()).hexdigest()[:16]
    path = workspace.table_path(spark, f"{table}/{digest}")
    if workspace.read_if_exists(spark, f"{path}/finished") is None:
        stats = workspace.checkpoint(gate.scaler(rows, [BOOK]))
        folds = workspace.checkpoint(gate.stratified_folds(gate.apply_scaler(rows, stats, [BOOK]), [BOOK], cfg.n_folds))
        scales = stats.select(BOOK, F.col("_mu").alias("score_mean"), F.col("_sd").alias("score_std"))
        gate.fit(folds, [BOOK], cfg).join(scales, BOOK).select(*MODEL_COLUMNS).write.mode("overwrite").parquet(f"{path}/models")
        spark.range(1).write.mode("overwrite").parquet(f"{path}/finished")
    return spark.read.schema(MODELS).parquet(f"{path}/models")


def score_with(models: DataFrame, rows: DataFrame, groups: list[str], cfg: BacktestConfig) -> DataFrame:
    """``rows`` with ``prob`` from stored models, which bring the scaler they were fitted with."""
    stats = models.select(*groups, F.col("score_mean").alias("_mu"), F.col("score_std").alias("_sd")).distinct()
    return gate.predict(gate.apply_scaler(rows, stats, groups), models, groups, cfg)


def recommendation_models(p: Pipeline, table: str = "gate_models_known") -> DataFrame:
    """The stored gate that has learned from every label known so far."""
    known = rows_with_known_label(p.training, p.grid, p.cfg.horizon).filter(F.col("label_end").isNotNull())
    return stored_models(workspace.checkpoint(known), p.cfg, table)


def latest_recommendation(p: Pipeline, models: DataFrame) -> DataFrame:
    """Today's weights per book, scored by ``models`` without fitting anything.

    Scores the blended-score rows of the book's latest score date whose momentum clears the
    hurdle; then overlay, regime override and constraints on that date only, rounded half-even to
    4 places.
    """
    cfg = p.cfg
    last = p.score.groupBy(BOOK).agg(F.max(DATE).alias(DATE))
    today = (p.score.join(last, BOOK_DATE, "left_semi")
             .filter(F.col("mom").isNotNull() & (F.abs("mom") > cfg.hurdle) & F.col("score").isNotNull()))
    signal = gated(score_with(models, today, [BOOK], cfg), cfg).select(*KEY, "signal")
    base = p.base_weights.join(last, BOOK_DATE, "left_semi")
    overlay = allocation.gate_overlay(base, signal, cfg)
    regime = allocation.regime_override(overlay, p.regime, p.book_assets)
    final = allocation.constrained_weights(regime, p.book_assets, p.roles, cfg)
    return final.select(*KEY, F.bround("weight", 4).alias("weight"))


def fit_segments(labelled: DataFrame, schedule: DataFrame, cfg: BacktestConfig, table: str) -> DataFrame:
    """Models of all segments, each trained on the rows whose ``label_end`` is on or before its start.

    Each segment is saved as soon as it is fitted, so a run after a stop fits only the rest. A few
    segments are fitted at the same time, as each fit is a chain of short jobs.
    """
    def models(segment) -> DataFrame:
        known = labelled.filter(F.col("label_end") <= F.lit(segment["seg_start"]))
        return stored_models(known, cfg, f"{table}/{segment['segment_id']}").withColumn("segment_id", F.lit(segment["segment_id"]))

    # The schedule has one row per segment.
    with ThreadPoolExecutor(SEGMENTS_AT_ONCE) as pool:
        return reduce(DataFrame.unionByName, pool.map(models, schedule.orderBy("segment_id").collect()))


def score_segments(p: Pipeline, schedule: DataFrame, model_table: str = "walk_forward_models") -> DataFrame:
    """Training rows inside a segment, scored by the segment's own gate: adds ``segment_id, seg_start, prob``.

    For segment ``(seg_start, seg_end]`` the gate trains on rows whose label was known
    by ``seg_start`` (its ``label_end`` on or before it) and scores rows dated inside
    the segment, so no row uses a model that saw its future.
    """
    sched = F.broadcast(schedule.select("segment_id", "seg_start", "seg_end"))
    labelled = workspace.checkpoint(rows_with_known_label(p.training, p.grid, p.cfg.horizon))
    models = workspace.checkpoint(fit_segments(labelled, schedule, p.cfg, model_table))
    inside = (p.training
              .join(sched, (p.training[DATE] > sched["seg_start"]) & (p.training[DATE] <= sched["seg_end"]), "inner")
              .filter(F.abs("mom") > p.cfg.hurdle))
    return score_with(models, inside, ["segment_id", BOOK], p.cfg).drop("seg_end")


def walk_forward(p: Pipeline, schedule: DataFrame, model_table: str = "walk_forward_models") -> DataFrame:
    """Out-of-sample walk-forward: one gate per segment and book, stitched weights.

    Output: ``book_id, instrument_id, trade_date, segment_id, weight``.
    """
    cfg = p.cfg
    signal = workspace.checkpoint(gated(score_segments(p, schedule, model_table), cfg).select(*KEY, "segment_id", "signal"))
    seg_dates = signal.select(*BOOK_DATE, "segment_id").distinct()
    base = p.base_weights.join(seg_dates, BOOK_DATE, "inner")
    overlay = _segment_overlay(base, signal, cfg)
    regime = allocation.regime_override(overlay.drop("segment_id"), p.regime, p.book_assets)
    weights = allocation.constrained_weights(regime, p.book_assets, p.roles, cfg)
    tagged = weights.join(seg_dates, BOOK_DATE, "inner")
    return stitch_segments(tagged).select(*KEY, "segment_id", "weight")


def gate_validation(p: Pipeline, schedule: DataFrame, model_table: str = "walk_forward_models") -> DataFrame:
    """How right the walk-forward gates were on dates they had not seen, per segment and book.

    Rows whose forward return isn't known yet have no outcome and are left out.
    """
    known = windows.forward_returns(p.grid.select(*KEY, "price"), p.cfg.horizon).filter("fwd_ret IS NOT NULL").select(*KEY)
    scored = score_segments(p, schedule, model_table).filter("prob IS NOT NULL").join(known, KEY, "left_semi")
    return probability_quality(workspace.checkpoint(scored.select("seg_start", BOOK, "prob", "label")), ["seg_start", BOOK])


def _segment_overlay(base: DataFrame, signal: DataFrame, cfg: BacktestConfig) -> DataFrame:
    """Gate overlay with the segment as part of every key (pairs count within a segment)."""
    keyed = base.withColumn(BOOK, F.col(BOOK))
    pairs = signal.select(*PAIR, "segment_id").distinct()
    kept = keyed.join(pairs, PAIR + ["segment_id"], "left_semi")
    out = allocation.gate_overlay(kept.drop("segment_id"), signal.drop("segment_id"), cfg)
    return out.join(base.select(*BOOK_DATE, "segment_id").distinct(), BOOK_DATE, "inner")

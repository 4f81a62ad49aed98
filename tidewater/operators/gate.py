"""The gate: a calibrated elastic-net logistic model that predicts whether momentum is right.

Per model group (a book, or a book within a walk-forward segment):

1. ``standardize``: centre a feature and divide by its population deviation (1 if 0).
2. ``stratified_folds``: cut each label class, in ``(trade_date, asset_ord)`` order, into
   five contiguous blocks, larger blocks first.
3. ``fit``: for each held-out fold, minimise on the other folds
   ``sum(logloss) + l1 * sum(|w|) + l2 * sum(w^2)`` (intercept unpenalised); then fit
   ``sigmoid(a * margin + c)`` on the held-out fold's margins with Platt's soft targets
   ``(n1 + 1) / (n1 + 2)`` and ``1 / (n0 + 2)``, unpenalised.
4. ``predict``: average the five calibrated fold models.

A fit takes Newton steps from sums over its rows: the loss, its slope and its curvature. Most
groups are small enough for one task, which fits all of their models in one go. The rows of
a larger group stay spread over the cluster: each step is then a Spark job that adds up the sums
of all partitions, and only these sums reach the driver. Both ways share the same steps and
reach the same optimum.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.config import DEFAULT, BacktestConfig
from tidewater.functions.columns import DATE

FOLD = "fold"
# Standardized features and the names of their coefficients.
SCORE_ONLY = {"z": "coef"}
# A group of more rows is fitted by the whole cluster.
ROWS_IN_ONE_TASK = 1_000_000


def scaler(train: DataFrame, groups: list[str], value: str = "score") -> DataFrame:
    """Per group: mean and population deviation of ``value`` (a zero deviation becomes 1)."""
    stats = train.groupBy(*groups).agg(F.avg(value).alias("_mu"), F.stddev_pop(value).alias("_sd"))
    return stats.withColumn("_sd", F.when(F.col("_sd") == 0, F.lit(1.0)).otherwise(F.col("_sd")))


def apply_scaler(rows: DataFrame, stats: DataFrame, groups: list[str], value: str = "score",
                 out: str = "z") -> DataFrame:
    return (rows.join(stats, groups, "left")
            .withColumn(out, (F.col(value) - F.col("_mu")) / F.col("_sd"))
            .drop("_mu", "_sd"))


def standardize(train: DataFrame, groups: list[str], value: str = "score", out: str = "z") -> DataFrame:
    """``(value - mean) / population deviation`` per group, fitted on ``train`` itself."""
    return apply_scaler(train, scaler(train, groups, value), groups, value, out)


def stratified_folds(train: DataFrame, groups: list[str], n_folds: int = 5) -> DataFrame:
    """Fold number 0..n-1 per row: contiguous blocks within ``groups`` and label, larger blocks first.

    The position of a row in its class is the number of class rows on earlier dates
    (a running sum over per-date counts, one row per date) plus its rank by
    ``asset_ord`` within its date, so no task ever sorts a whole class.
    """
    cls = groups + ["label"]
    per_date = train.groupBy(*cls, DATE).agg(F.count(F.lit(1)).alias("_nd"))
    per_date = (per_date
                .withColumn("_before", F.coalesce(F.sum("_nd").over(
                    Window.partitionBy(*cls).orderBy(DATE).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                .withColumn("_n", F.sum("_nd").over(Window.partitionBy(*cls))))
    ranked = (train.join(per_date.drop("_nd"), cls + [DATE], "left")
              .withColumn("_i", F.col("_before") - 1 + F.row_number().over(
                  Window.partitionBy(*cls, DATE).orderBy("asset_ord"))))
    q = F.floor(F.col("_n") / n_folds)
    r = F.col("_n") % n_folds
    head = r * (q + 1)
    fold = F.when(F.col("_i") < head, F.floor(F.col("_i") / (q + 1))).otherwise(
        r + F.floor((F.col("_i") - head) / F.greatest(q, F.lit(1))))
    return ranked.withColumn(FOLD, fold.cast("int")).drop("_before", "_n", "_i")


def _sums(x: np.ndarray, target: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Log-loss of a point with its slope and curvature, end to end; ``x`` has a leading column of ones."""
    margin = x @ point
    chance = 1 / (1 + np.exp(-margin))
    loss = (np.maximum(margin, 0) + np.log1p(np.exp(-np.abs(margin))) - target * margin).sum()
    return np.r_[loss, x.T @ (chance - target), ((x * (chance * (1 - chance))[:, None]).T @ x).ravel()]


class Newton:
    """Proximal Newton steps of one logistic fit: an unpenalised intercept, then the coefficients.

    ``take`` receives the sums at ``point`` and moves on: halfway back to the best point if the
    objective rose, else to the minimum of the local quadratic with its penalties, which coordinate
    descent finds (Friedman, Hastie and Tibshirani 2010).
    """

    def __init__(self, width: int, cfg: BacktestConfig, l1: float = 0.0, l2: float = 0.0) -> None:
        self.point, self.best, self.lowest, self.done, self.steps = np.zeros(width + 1), None, np.inf, False, 0
        self.l1, self.l2 = np.r_[0, np.full(width, l1)], np.r_[0, np.full(width, l2)]
        self.tolerance, self.most = cfg.newton_tolerance, cfg.max_newton_steps

    def take(self, sums: np.ndarray) -> None:
        n = len(self.point)
        slope, bend = sums[1:n + 1], sums[n + 1:].reshape(n, n)
        objective = sums[0] + self.l1 @ np.abs(self.point) + self.l2 @ self.point ** 2
        if objective > self.lowest + 1e-12 * abs(self.lowest):
            after = (self.point + self.best) / 2
        else:
            self.best, self.lowest = self.point, objective
            after = self._minimum(slope, bend)
        moved = np.abs(after - self.best).max()
        self.steps += 1
        self.done = moved <= self.tolerance * (1 + np.abs(self.best).max())
        if not self.done and self.steps >= self.most:
            raise RuntimeError(f"a gate model has not converged after {self.most} Newton steps")
        self.point = after

    def _minimum(self, slope: np.ndarray, bend: np.ndarray) -> np.ndarray:
        """Minimum of ``slope * d + d * bend * d / 2`` plus the penalties of the new point."""
        at = self.point.copy()
        curve = np.maximum(bend.diagonal() + 2 * self.l2, 1e-300)
        for _ in range(10_000):
            before = at.copy()
            for j in range(len(at)):
                rest = slope[j] + bend[j] @ (at - self.point) - bend[j, j] * at[j]
                at[j] = -np.sign(rest) * max(abs(rest) - self.l1[j], 0) / curve[j]
            if np.abs(at - before).max() <= 1e-15 * (1 + np.abs(at).max()):
                break
        return at


def _ones(*columns: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(columns[0])), *columns])


def _soft_targets(label: np.ndarray, n1: float, n0: float) -> np.ndarray:
    return np.where(label == 1, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))


def _scaled_back(point: np.ndarray, centre: float, spread: float) -> tuple[float, float]:
    """``cal_a`` and ``cal_b`` for plain margins, from a fit on centred and scaled ones."""
    slope = point[1] / spread if len(point) > 1 else 0.0
    return slope, point[0] - slope * centre


def _fit_group(x: np.ndarray, label: np.ndarray, fold: np.ndarray, cfg: BacktestConfig) -> list[tuple]:
    """Fold, coefficients, intercept and calibration of each model of one group."""
    out = []
    for f in range(cfg.n_folds):
        held, train = fold == f, fold != f
        n1 = label[train].sum()
        if min(n1, train.sum() - n1) < cfg.min_class_rows:
            continue
        model = Newton(x.shape[1] - 1, cfg, cfg.l1_penalty, cfg.l2_penalty)
        rows, marks = x[train], label[train]
        while not model.done:
            model.take(_sums(rows, marks, model.point))
        margin, marks = x[held] @ model.point, label[held]
        centre, spread = (margin.mean(), margin.std()) if held.any() else (0.0, 0.0)
        flat = not model.point[1:].any() or spread <= 1e-14 * abs(centre)
        sigmoid = Newton(0 if flat else 1, cfg)
        rows = _ones(margin)[:, :1] if flat else _ones((margin - centre) / spread)
        targets = _soft_targets(marks, marks.sum(), len(marks) - marks.sum())
        while held.any() and not sigmoid.done:
            sigmoid.take(_sums(rows, targets, sigmoid.point))
        scale = _scaled_back(sigmoid.point, centre, spread) if held.any() else (None, None)
        out.append((f, *model.point[1:], model.point[0], *scale))
    return out


def _over_cluster(rows: DataFrame, groups: list[str], features: list[str], problems: dict[tuple, list], prepare, width: int) -> dict[tuple, np.ndarray]:
    """Sums of each problem ``(group, fold)`` over all rows of large groups, from one Spark job.

    ``prepare(x, label, fold, f, about)`` gives what one task adds for a fold, where ``about`` is what
    ``problems`` holds for it. The driver receives one row of ``width`` numbers for each problem.
    """
    numbers = {key: i for i, key in enumerate(problems)}

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = {}
        for batch in batches:
            for group, part in batch.groupby(groups):
                x, label, fold = _ones(*[part[c].to_numpy() for c in features]), part["label"].to_numpy(), part[FOLD].to_numpy()
                for f, about in ((key[1], about) for key, about in problems.items() if key[0] == group):
                    total[group, f] = total.get((group, f), 0) + prepare(x, label, fold, f, about)
        for key, sums in total.items():
            yield pd.DataFrame({"problem": numbers[key], "place": range(len(sums)), "total": sums})

    found = rows.mapInPandas(add, "problem int, place int, total double").groupBy("problem", "place").agg(F.sum("total").alias("total"))
    out = np.zeros((len(problems), width))
    for row in found.toLocalIterator():
        out[row["problem"], row["place"]] = row["total"]
    return dict(zip(problems, out))


def _fit_large(rows: DataFrame, groups: list[str], large: list[tuple], features: list[str], cfg: BacktestConfig) -> list[tuple]:
    """The models of groups that are too large for one task; see ``_fit_group`` for the steps."""
    d = len(features)
    every = {(group, f): None for group in large for f in range(cfg.n_folds)}

    def train(on, problems):
        """Take all problems to their optimum, one Spark job for each common step."""
        while active := {key: about for key, about in problems.items() if not about[0].done}:
            n = len(next(iter(active.values()))[0].point)
            for key, sums in _over_cluster(rows, groups, features, active, on, 1 + n + n * n).items():
                active[key][0].take(sums)

    counts = _over_cluster(rows, groups, features, every, lambda x, label, fold, f, _: np.array(
        [label[fold != f].sum(), (fold != f).sum(), label[fold == f].sum(), (fold == f).sum()], float), 4)
    kept = {key: (Newton(d, cfg, cfg.l1_penalty, cfg.l2_penalty),) for key, (n1, n, _, _) in counts.items() if min(n1, n - n1) >= cfg.min_class_rows}
    train(lambda x, label, fold, f, about: _sums(x[fold != f], label[fold != f], about[0].point), kept)
    middle = {key: about[0].point for key, about in kept.items() if counts[key][3]}
    first = _over_cluster(rows, groups, features, middle, lambda x, label, fold, f, point: np.array([(x[fold == f] @ point).sum()]), 1)
    middle = {key: (point, first[key][0] / counts[key][3]) for key, point in middle.items()}
    second = _over_cluster(rows, groups, features, middle, lambda x, label, fold, f, about: np.array([((x[fold == f] @ about[0] - about[1]) ** 2).sum()]), 1)
    scaled = {key: (point, centre, (second[key][0] / counts[key][3]) ** 0.5) for key, (point, centre) in middle.items()}
    flat = {key for key, (point, centre, spread) in scaled.items() if not point[1:].any() or spread <= 1e-14 * abs(centre)}

    def held_out(x, label, fold, f, about):
        sigmoid, point, centre, spread, n1, n0 = about
        margin = x[fold == f] @ point
        part = _ones((margin - centre) / spread) if len(sigmoid.point) > 1 else _ones(margin)[:, :1]
        return _sums(part, _soft_targets(label[fold == f], n1, n0), sigmoid.point)

    sigmoids = {key: (Newton(0 if key in flat else 1, cfg), *about, counts[key][2], counts[key][3] - counts[key][2]) for key, about in scaled.items()}
    for which in (flat, sigmoids.keys() - flat):
        train(held_out, {key: sigmoids[key] for key in sigmoids if key in which})
    out = []
    for (group, f), (model,) in kept.items():
        scale = _scaled_back(sigmoids[group, f][0].point, *scaled[group, f][1:]) if (group, f) in scaled else (None, None)
        out.append((*group, f, *model.point[1:].tolist(), float(model.point[0]), *(None if x is None else float(x) for x in scale)))
    return out


def fit(rows: DataFrame, groups: list[str], cfg: BacktestConfig = DEFAULT, features: Mapping[str, str] = SCORE_ONLY,
        rows_in_one_task: int = ROWS_IN_ONE_TASK) -> DataFrame:
    """One calibrated model per group and held-out fold: ``groups..., fold``, the coefficients,
    ``intercept``, ``cal_a`` and ``cal_b``.

    ``rows`` carries ``groups``, ``fold``, ``label`` and the standardized ``features``, which name their
    coefficients; pass a stored table, as it is read more than once. A group-fold whose training rows
    hold fewer than ``min_class_rows`` of either class gets no model. The calibration is NULL where
    a fold holds no rows, and ``cal_a`` is 0 where all margins are equal.
    """
    x = list(features)
    rows = rows.select(*groups, FOLD, "label", *x)
    numbers = ", ".join(f"{name} double" for name in [*features.values(), "intercept", "cal_a", "cal_b"])
    schema = ", ".join([*(f"{g} {rows.schema[g].dataType.simpleString()}" for g in groups), f"{FOLD} int", numbers])

    def fit_all(part: pd.DataFrame) -> pd.DataFrame:
        group = part[groups].iloc[0].tolist()
        found = _fit_group(_ones(*[part[c].to_numpy() for c in x]), part["label"].to_numpy(), part[FOLD].to_numpy(), cfg)
        return pd.DataFrame([(*group, *model) for model in found], columns=[*groups, FOLD, *features.values(), "intercept", "cal_a", "cal_b"])

    # At most one large group for each ``rows_in_one_task`` rows.
    large = rows.groupBy(*groups).count().filter(F.col("count") > rows_in_one_task).select(*groups)
    keys = [tuple(row) for row in large.collect()]
    if not keys:
        return rows.groupBy(*groups).applyInPandas(fit_all, schema)
    large = rows.sparkSession.createDataFrame(keys, large.schema)
    whole = _fit_large(rows.join(F.broadcast(large), groups, "left_semi"), groups, keys, x, cfg)
    small = rows.join(F.broadcast(large), groups, "left_anti").groupBy(*groups).applyInPandas(fit_all, schema)
    return small.unionByName(rows.sparkSession.createDataFrame(whole, schema))


def margin(model, features: Mapping[str, str] = SCORE_ONLY):
    """Log-odds of a row from a struct with the coefficients and the intercept."""
    return sum((model[coef] * F.col(x) for x, coef in features.items()), model["intercept"])


def predict(rows: DataFrame, models: DataFrame, groups: list[str], cfg: BacktestConfig = DEFAULT,
            features: Mapping[str, str] = SCORE_ONLY) -> DataFrame:
    """Mean calibrated probability over a group's fold models; NULL unless all folds have one.

    The fold models of a group are gathered into one small array (``n_folds``
    entries) and joined to the rows by group, so scoring is a projection.
    """
    packed = models.filter(F.col("cal_b").isNotNull()).groupBy(*groups).agg(
        F.collect_list(F.struct(*features.values(), "intercept", "cal_a", "cal_b")).alias("_models"))
    one = lambda total, m: total + F.lit(1.0) / (F.lit(1.0) + F.exp(-(m["cal_a"] * margin(m, features) + m["cal_b"])))
    prob = F.when(F.size("_models") == cfg.n_folds, F.aggregate("_models", F.lit(0.0), one) / F.lit(float(cfg.n_folds)))
    return rows.join(packed, groups, "left").withColumn("prob", prob).drop("_models")

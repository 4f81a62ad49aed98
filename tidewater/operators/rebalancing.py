"""Hold a book's weights until moving to the day's target would turn over more than a threshold.

The weights held on a day are the target of the last rebalancing day. So the path of a book is a list of
days, and each day's decision needs one number: the distance between its target and that of the day last
taken. A usual book finds its path in one task. The instruments of a very large one are dealt
over many tasks, which add up their share of the distances between all pairs of days; how many those are
is bounded by the calendar.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater import workspace
from tidewater.functions.columns import BOOK, BOOK_DATE, DATE, INSTRUMENT, KEY, PAIR
from tidewater.operators.panel import salted_grid

# A larger book finds its path from the distances that several tasks add up.
CELLS_IN_ONE_TASK = 5_000_000
# Turnovers within this distance of the threshold count as equal to it.
TOLERANCE = 1e-9
DECISIONS = "book_id bigint, day int, kept int, turnover double, rebalanced boolean"


def _path(days: int, distance, threshold: float) -> pd.DataFrame:
    """Walk a book's days; ``distance(kept, day)`` compares a day's target with the last one taken (-1: zero weights)."""
    kept, rows = -1, []
    for day in range(days):
        turnover = distance(kept, day)
        rebalanced = turnover > threshold + TOLERANCE
        kept = day if rebalanced else kept
        rows.append((day, kept, turnover, rebalanced))
    return pd.DataFrame(rows, columns=["day", "kept", "turnover", "rebalanced"])


def _targets(part: pd.DataFrame) -> np.ndarray:
    """Targets of a book's instruments (columns) on each of its days, after a first row of zero weights."""
    column, names = pd.factorize(part[INSTRUMENT])
    table = np.zeros((int(part["days"].iloc[0]) + 1, len(names)))
    table[part["day"].to_numpy() + 1, column] = part["target"].to_numpy()
    return table


def rebalance_beyond(weights: DataFrame, threshold: float = 0.10, cells_in_one_task: int = CELLS_IN_ONE_TASK) -> DataFrame:
    """Weights that follow their daily targets only when the turnover exceeds ``threshold``.

    ``weights`` holds a target ``weight`` per book, instrument and date, NULL and missing ones as 0. Output: a
    row for each weight date and instrument of a book with ``target``, the held ``weight``, the tested
    ``turnover`` and whether the book was ``rebalanced``. Turnover is the summed distance between the
    day's targets and the weights held before it, which start at zero.
    """
    dates = weights.select(*BOOK_DATE).distinct()
    dates = dates.select(*BOOK_DATE, (F.row_number().over(Window.partitionBy(BOOK).orderBy(DATE)) - 1).alias("day"))
    targets = workspace.checkpoint(weights.join(dates, BOOK_DATE).select(*PAIR, "day", F.coalesce("weight", F.lit(0.0)).alias("target")))
    members = targets.select(*PAIR).distinct()
    sizes = (dates.groupBy(BOOK).agg(F.count(F.lit(1)).alias("days")).join(members.groupBy(BOOK).agg(F.count(F.lit(1)).alias("n")), BOOK)
             .select(BOOK, "days", F.ceil(F.col("days") * F.col("n") / cells_in_one_task).cast("int").alias("parts")))
    sized = targets.join(sizes, BOOK)

    def alone(part: pd.DataFrame) -> pd.DataFrame:
        table = _targets(part)
        path = _path(len(table) - 1, lambda kept, day: np.abs(table[day + 1] - table[kept + 1]).sum(), threshold)
        return path.assign(**{BOOK: part[BOOK].iloc[0]})[[BOOK, *path.columns]]

    def distances(part: pd.DataFrame) -> pd.DataFrame:
        table = _targets(part)
        return pd.concat([pd.DataFrame({BOOK: part[BOOK].iloc[0], "kept": kept - 1, "day": np.arange(kept, len(table) - 1),
                                        "distance": np.abs(table[kept + 1:] - table[kept]).sum(1)}) for kept in range(len(table) - 1)])

    def from_distances(part: pd.DataFrame) -> pd.DataFrame:
        days = int(part["day"].max()) + 1
        table = np.zeros((days + 1, days))
        table[part["kept"] + 1, part["day"]] = part["distance"]
        path = _path(days, lambda kept, day: table[kept + 1, day], threshold)
        return path.assign(**{BOOK: part[BOOK].iloc[0]})[[BOOK, *path.columns]]

    usual = sized.filter("parts <= 1").groupBy(BOOK).applyInPandas(alone, DECISIONS)
    shares = (sized.filter("parts > 1").withColumn("part", F.pmod(F.hash(INSTRUMENT), F.col("parts")))
              .groupBy(BOOK, "part").applyInPandas(distances, "book_id bigint, kept int, day int, distance double"))
    large = shares.groupBy(BOOK, "kept", "day").agg(F.sum("distance").alias("distance")).groupBy(BOOK).applyInPandas(from_distances, DECISIONS)
    decisions = workspace.checkpoint(usual.unionByName(large)).join(dates, [BOOK, "day"])
    cells = salted_grid(dates.select(*BOOK_DATE), members, cells_in_one_task).join(decisions, BOOK_DATE)
    held = targets.select(*PAIR, F.col("day").alias("kept"), F.col("target").alias("weight"))
    zero = lambda c: F.coalesce(c, F.lit(0.0)).alias(c)
    return cells.join(targets, [*PAIR, "day"], "left").join(held, [*PAIR, "kept"], "left").select(
        *KEY, zero("target"), zero("weight"), "turnover", "rebalanced")

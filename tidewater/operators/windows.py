"""Per-instrument time-series windows over grid rows.

Every function partitions by ``(book_id, instrument_id)`` and orders by
``trade_date``: one window partition is one instrument's history in one book, whose
length is bounded by the calendar, so partitions stay small however many books and
instruments there are. Frames are row-based and end at the current row (except the
forward return, which looks ahead). Stacked windows with the same partitioning share
one exchange and one sort. Standard deviations are sample (n - 1) deviations.

Rolling means and deviations depend on the rows of their window alone, whatever the series did
before. NumPy takes them from all windows of one series at a time. Differences of running sums would
be less work, but they lose the small deviations of a quiet window after a volatile history.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidewater.functions.columns import DATE, PAIR, ratio, running, series_window

ROWS_PER_TASK = 100_000


def by_series(grid: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``grid`` dealt by series into tasks of about ``rows_per_task`` rows, for the windows over it.

    Windows hold the sorted rows of a task, so the size of a task must follow from its rows, not from
    the few bytes that they take on disk. Pass a stored table, as its rows are counted first.
    """
    tasks = max(grid.sparkSession.sparkContext.defaultParallelism, math.ceil(grid.count() / rows_per_task))
    return grid.repartition(tasks, *PAIR)


def with_rolling(df: DataFrame, columns: dict[str, tuple[str, Callable[[np.ndarray], np.ndarray]]],
                 partition: list[str] | None = None) -> DataFrame:
    """``df`` with new columns, each from a value and a function of its whole series in order of dates.

    A value may be one of the new columns before it. NULL is NaN in the functions, both ways.
    """
    schema = StructType([*df.schema.fields, *[StructField(name, DoubleType()) for name in columns]])

    def add(series: pa.Table) -> pa.Table:
        series = series.sort_by(DATE)
        for name, (value, rolled) in columns.items():
            x = series.column(value).cast(pa.float64()).to_numpy()
            series = series.append_column(name, pa.array(rolled(x), pa.float64(), from_pandas=True))
        return series

    return df.groupBy(*(partition or PAIR)).applyInArrow(add, schema)


def moments(x: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count, mean and sample deviation of the known values among the last ``n``, at each place of a series.

    The deviation is NaN with fewer than two values and exactly 0 for equal ones, as all values are taken
    relative to the latest.
    """
    latest = x[np.maximum.accumulate(np.where(np.isnan(x), 0, np.arange(len(x))))]
    apart = np.lib.stride_tricks.sliding_window_view(np.r_[np.full(n - 1, np.nan), x], n) - latest[:, None]
    missing = np.isnan(apart)
    apart[missing] = 0
    count = n - missing.sum(axis=1)
    with np.errstate(invalid="ignore", divide="ignore"):
        mean = apart.sum(axis=1) / count
        apart -= mean[:, None]
        apart[missing] = 0
        squares = np.einsum("ij,ij->i", apart, apart)
        return count, latest + mean, np.sqrt(np.where(count > 1, squares / (count - 1), np.nan))


def _quotient(over: np.ndarray, under: np.ndarray, known: np.ndarray) -> np.ndarray:
    """``over / under`` where ``known`` and not divided by 0, else NaN."""
    return np.divide(over, under, out=np.full(len(over), np.nan), where=known & (under > 0))


def log_returns(grid: DataFrame, value: str = "price", out: str = "log_ret") -> DataFrame:
    """``ln(p) - ln(previous p)`` without filling: one missing price gives two NULL returns."""
    lp = F.log(F.col(value))
    return grid.withColumn(out, lp - F.lag(lp).over(series_window()))


def simple_returns(grid: DataFrame, value: str = "price", out: str = "ret", fill: bool = True) -> DataFrame:
    """``p / previous p - 1`` on forward-filled prices (so a gap returns 0 on the missing day)."""
    w = series_window()
    p = F.last(value, ignorenulls=True).over(running(w)) if fill else F.col(value)
    return (grid.withColumn("_p", p)
            .withColumn(out, ratio(F.col("_p"), F.lag("_p").over(w)) - 1)
            .drop("_p"))


def forward_returns(grid: DataFrame, horizon: int = 21, value: str = "price", out: str = "fwd_ret") -> DataFrame:
    """``p[t + h] / p[t] - 1`` on raw prices; NULL when either is NULL or fewer than h rows follow."""
    return grid.withColumn(out, ratio(F.lead(value, horizon).over(series_window()), F.col(value)) - 1)


def _zscore(lookback: int) -> Callable[[np.ndarray], np.ndarray]:
    def of(x: np.ndarray) -> np.ndarray:
        count, mean, deviation = moments(x, lookback)
        return _quotient(x - mean, deviation, count >= lookback // 4)
    return of


def rolling_zscore(df: DataFrame, value: str, lookback: int = 252, out: str = "z",
                   partition: list[str] | None = None) -> DataFrame:
    """``(x - mean) / std`` over the last ``lookback`` rows, needing ``lookback // 4`` values.

    NULL when the current value is NULL, when too few values are in the window, or when the deviation
    is zero.
    """
    return with_rolling(df, {out: (value, _zscore(lookback))}, partition)


def sharpe_column(w: int) -> str:
    return f"sharpe_{w}"


def _sharpe(w: int) -> Callable[[np.ndarray], np.ndarray]:
    def of(x: np.ndarray) -> np.ndarray:
        count, mean, deviation = moments(x, w)
        return _quotient(mean, deviation, count >= max(5, w // 2))
    return of


def rolling_sharpe(df: DataFrame, windows=(20, 60, 120), value: str = "log_ret") -> DataFrame:
    """Mean over sample deviation of ``value`` on the last ``w`` rows, needing ``max(5, w // 2)`` values."""
    return with_rolling(df, {sharpe_column(w): (value, _sharpe(w)) for w in windows})


def rolling_sharpe_zscores(df: DataFrame, scores: dict[int, str], lookback: int = 252, value: str = "log_ret") -> DataFrame:
    """Rolling Sharpe ratios and their rolling z-scores, from one pass over each series.

    ``scores`` maps the length of each Sharpe window to its z-score's name.
    """
    ratios = {sharpe_column(w): (value, _sharpe(w)) for w in scores}
    return with_rolling(df, ratios | {out: (sharpe_column(w), _zscore(lookback)) for w, out in scores.items()})


def rolling_volatilities(df: DataFrame, lookbacks: dict[int, str], annualization: int = 252, value: str = "ret") -> DataFrame:
    """Annualised sample deviation of ``value`` over full windows; ``lookbacks`` maps their lengths to column names."""
    def volatility(lookback: int) -> Callable[[np.ndarray], np.ndarray]:
        def of(x: np.ndarray) -> np.ndarray:
            count, _, deviation = moments(x, lookback)
            return np.where(count >= lookback, deviation * math.sqrt(annualization), np.nan)
        return of

    return with_rolling(df, {out: (value, volatility(n)) for n, out in lookbacks.items()})


def rolling_volatility(df: DataFrame, lookback: int = 63, annualization: int = 252,
                       value: str = "ret", out: str = "vol") -> DataFrame:
    """Sample deviation of ``value`` over a full window of ``lookback`` non-NULL rows, annualised."""
    return rolling_volatilities(df, {lookback: out}, annualization, value)

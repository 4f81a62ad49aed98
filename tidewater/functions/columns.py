"""Column expressions and window specs shared by the operators.

All helpers return JVM-side ``Column`` expressions so they stay inside whole-stage
codegen. Missing values are SQL NULL everywhere: NaN is turned into NULL where raw
data enters, and arithmetic keeps NULL the way a missing cell propagates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BOOK = "book_id"
INSTRUMENT = "instrument_id"
DATE = "trade_date"
KEY = [BOOK, INSTRUMENT, DATE]
BOOK_DATE = [BOOK, DATE]
PAIR = [BOOK, INSTRUMENT]


def series_window(*partition: str):
    """One instrument of one book through time (grid rows ordered by date)."""
    cols = list(partition) or PAIR
    return Window.partitionBy(*cols).orderBy(DATE)


def book_window():
    """One book through time: book-level daily series."""
    return Window.partitionBy(BOOK).orderBy(DATE)


def trailing(window, n: int):
    """The last ``n`` rows up to and including the current one."""
    return window.rowsBetween(1 - n, Window.currentRow)


def running(window):
    """All rows up to and including the current one."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def usable_price(c: Column | str) -> Column:
    """A positive price, else NULL (NaN, zero and negatives go)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c) & (c > 0), c)


def nan_to_null(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def clip(c: Column, lower: Column | float | None = None, upper: Column | float | None = None) -> Column:
    """Clip that keeps NULL (unlike ``greatest``/``least``, which skip it)."""
    out = c
    if lower is not None:
        lo = lower if isinstance(lower, Column) else F.lit(float(lower))
        out = F.when(out < lo, lo).otherwise(out)
    if upper is not None:
        hi = upper if isinstance(upper, Column) else F.lit(float(upper))
        out = F.when(out > hi, hi).otherwise(out)
    return out


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` with NULL for a zero or NULL denominator."""
    return F.try_divide(num, den)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def with_group_stats(df: DataFrame, keys: list[str], **aggs: Column) -> DataFrame:
    """Attach per-group aggregates to every row of ``df``.

    A group-by with map-side partial aggregation followed by an equi-join back on
    the keys. Unlike a window over the same keys, no task ever has to hold one whole
    group: a hot group is pre-aggregated before the shuffle and the join back is
    split by adaptive skew handling, while the aggregate side is small (one row per
    group) and is broadcast by adaptive execution whenever its measured size allows.
    """
    stats = df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in aggs.items()])
    return df.join(stats, keys, "left")


# largest row count a table may have to be broadcast to every task by name
BROADCAST_MAX_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` hinted for a broadcast join when it holds at most ``max_rows`` rows, else unchanged.

    Counting is one action over ``df``, so call it on small or already materialised
    tables. Beyond the bound the join stays a shuffle join (which adaptive execution
    may still turn into a broadcast if the measured size turns out small).
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def keep_groups(df: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    return df.join(groups.select(*keys).distinct(), keys, "left_semi")

"""The daily price panel: scan, dense grid, empty-date removal, fills, gaps and reshapes.

A panel is a long table keyed by ``(book_id, instrument_id, trade_date)``. The dense
grid has one row for every member of a book on every date the book has any price,
with a NULL price where the member has none. All per-instrument rolling windows run
over grid rows (not calendar days), so a missing price is a NULL row, never an
absent one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import (BOOK, BOOK_DATE, DATE, INSTRUMENT, KEY, PAIR,
                                         keep_groups, running, series_window, usable_price)

GRID_ROWS_PER_TASK = 2_000_000
MAX_SALT = 4096


def members(book_assets: DataFrame) -> DataFrame:
    """Distinct basket members with their settings (repeats of a pair are identical)."""
    return book_assets.dropDuplicates(PAIR).select(
        BOOK, INSTRUMENT, "asset_ord", "weight_cap", "defensive_weight")


def price_scan(clean_marks: DataFrame, book_assets: DataFrame, start: str | dt.date = "2007-01-01") -> DataFrame:
    """Clean adjusted close per key from ``start`` on, for pairs listed in ``book_assets``.

    The feed carries an adjusted field, so the price is ``adj_close`` as chosen by the
    latest version; it is not filled from ``close``. The start filter is on a grouping
    key of the latest-version aggregate, so Catalyst pushes it into the Parquet scan.
    """
    pairs = book_assets.select(BOOK, INSTRUMENT).distinct()
    return (clean_marks
            .filter(F.col(DATE) >= F.lit(start).cast("date"))
            .join(pairs, PAIR, "left_semi")
            .select(*KEY, usable_price("adj_close").alias("price")))


def consensus_prices(prices: DataFrame) -> DataFrame:
    """One price per instrument and date over all books: ``price`` (the exact median), ``n_books``, ``spread``.

    ``spread`` is the highest price over the lowest, minus 1. Equal prices are counted before the
    shuffle, so an instrument that most books hold costs as many rows a date as it has distinct prices.
    """
    day = [INSTRUMENT, DATE]
    levels = prices.filter(F.col("price").isNotNull()).groupBy(*day, "price").agg(F.count(F.lit(1)).alias("_n"))
    ordered = Window.partitionBy(*day)
    counted = levels.select(*day, "price", F.sum("_n").over(running(ordered.orderBy("price"))).alias("_upto"), F.sum("_n").over(ordered).alias("_all"))
    middle = lambda place: F.min(F.when(F.col("_upto") >= F.floor(place), F.col("price")))
    return counted.groupBy(*day).agg(
        ((middle((F.col("_all") + 1) / 2) + middle(F.col("_all") / 2 + 1)) / 2).alias("price"), F.max("_all").alias("n_books"),
        (F.max("price") / F.min("price") - 1).alias("spread"))


def salted_grid(book_dates: DataFrame, mem: DataFrame, rows_per_task: int) -> DataFrame:
    """Every member of a book crossed with every date of that book, split into even tasks.

    The grid of one book is members x dates rows, and one master book may hold a large
    share of all rows. Each book gets ``ceil(members * dates / rows_per_task)`` salt
    values: its dates are hashed over them and its members are repeated once per
    value, so an equi-join on ``(book_id, salt)`` spreads a big book's grid over many
    tasks while a small book stays in one.
    """
    n_dates = book_dates.groupBy(BOOK).agg(F.count(F.lit(1)).alias("_nd"))
    n_mem = mem.groupBy(BOOK).agg(F.count(F.lit(1)).alias("_nm"))
    salts = n_dates.join(n_mem, BOOK).select(
        BOOK,
        F.least(F.lit(MAX_SALT), F.greatest(F.lit(1), F.ceil(F.col("_nd") * F.col("_nm") / F.lit(rows_per_task))))
        .cast("int").alias("_ns"))
    dates_s = (book_dates.join(salts, BOOK)
               .withColumn("_salt", F.pmod(F.hash(DATE), F.col("_ns"))).drop("_ns"))
    mem_s = (mem.join(salts, BOOK)
             .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_ns") - 1))).drop("_ns"))
    return dates_s.join(mem_s, [BOOK, "_salt"]).drop("_salt")


def densify(prices: DataFrame, book_assets: DataFrame, rows_per_task: int = GRID_ROWS_PER_TASK) -> DataFrame:
    """Conform each book's prices to its basket: the dense grid.

    Output ``book_id, instrument_id, trade_date, asset_ord, price``: every distinct
    member on every date on which at least one member has a non-NULL price.
    """
    mem = members(book_assets).select(BOOK, INSTRUMENT, "asset_ord")
    book_dates = prices.filter(F.col("price").isNotNull()).select(BOOK, DATE).distinct()
    grid = salted_grid(book_dates, mem, rows_per_task)
    return grid.join(prices, KEY, "left").select(*KEY, "asset_ord", "price")


def drop_empty_dates(df: DataFrame, value: str) -> DataFrame:
    """Drop book-dates on which every row's ``value`` is NULL; NULL cells elsewhere stay."""
    alive = df.groupBy(*BOOK_DATE).agg(F.count(value).alias("_n")).filter(F.col("_n") > 0)
    return keep_groups(df, alive, BOOK_DATE).select(*df.columns)


def forward_fill(df: DataFrame, value: str = "price", out: str | None = None) -> DataFrame:
    """Carry the last non-NULL value forward over grid rows; leading NULLs stay."""
    return df.withColumn(out or value, F.last(value, ignorenulls=True).over(running(series_window())))


def gap_limited_fill(df: DataFrame, max_gap: int = 5, value: str = "price") -> DataFrame:
    """Fill a NULL from the last earlier value only when it lies at most ``max_gap`` grid rows back."""
    w = series_window()
    rn = F.row_number().over(w)
    return (df.withColumn("_rn", rn)
            .withColumn("_src_rn", F.last(F.when(F.col(value).isNotNull(), F.col("_rn")), ignorenulls=True)
                        .over(running(w)))
            .withColumn("_src", F.last(value, ignorenulls=True).over(running(w)))
            .withColumn(value, F.when(F.col(value).isNotNull(), F.col(value))
                        .when(F.col("_rn") - F.col("_src_rn") <= max_gap, F.col("_src")))
            .drop("_rn", "_src_rn", "_src"))


def panel_gaps(grid: DataFrame, value: str = "price") -> DataFrame:
    """Per book and instrument: grid rows, NULL rows, longest NULL run, first and last priced date.

    Runs of NULLs are found with the difference of two row numbers (gaps and islands),
    then counted with aggregates; only one shuffle by pair is needed.
    """
    w = series_window()
    missing = F.col(value).isNull()
    runs = (grid.withColumn("_rn", F.row_number().over(w))
            .withColumn("_rn_state", F.row_number().over(Window.partitionBy(*PAIR, missing.alias("_m")).orderBy(DATE)))
            .withColumn("_run", F.col("_rn") - F.col("_rn_state")))
    run_len = (runs.filter(missing).groupBy(*PAIR, "_run").agg(F.count(F.lit(1)).alias("_len"))
               .groupBy(*PAIR).agg(F.max("_len").alias("_longest")))
    stats = grid.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(missing.cast("long")).alias("n_null"),
        F.min(F.when(~missing, F.col(DATE))).alias("first_price_date"),
        F.max(F.when(~missing, F.col(DATE))).alias("last_price_date"))
    return (stats.join(run_len, PAIR, "left")
            .select(*PAIR, "n_rows", "n_null",
                    F.coalesce(F.col("_longest"), F.lit(0)).cast("long").alias("longest_gap"),
                    "first_price_date", "last_price_date"))


def panel_slice(grid: DataFrame, start: str | dt.date, instruments: DataFrame) -> DataFrame:
    """Rows on or after ``start`` whose instrument is in ``instruments`` (ids no book holds are ignored)."""
    ids = instruments.select(INSTRUMENT).distinct()
    return (grid.filter(F.col(DATE) >= F.lit(start).cast("date"))
            .join(ids, INSTRUMENT, "left_semi")
            .select(*KEY, "price"))


def panel_align(grid: DataFrame, other: DataFrame, value: str) -> DataFrame:
    """Keep grid rows whose book-date and book-instrument both occur in ``other``; attach its value."""
    dates = other.select(*BOOK_DATE).distinct()
    pairs = other.select(*PAIR).distinct()
    return (grid.join(dates, BOOK_DATE, "left_semi")
            .join(pairs, PAIR, "left_semi")
            .join(other.select(*KEY, value), KEY, "left"))


POSITION_PREFIX = "a"
SHEET = "sheet"
# Position columns of a wide table; larger baskets are continued on further sheets.
SHEET_COLUMNS = 100


def position_column(asset_ord: int) -> str:
    return f"{POSITION_PREFIX}{asset_ord}"


def pivot_width(book_assets: DataFrame) -> int:
    """Number of positions in the largest basket: one aggregate over the basket table (a dimension)."""
    top = book_assets.agg(F.max("asset_ord")).first()[0]
    return 0 if top is None else int(top) + 1


def _positions(book_assets: DataFrame, sheet_columns: int) -> DataFrame:
    """Each member's sheet, and its place among the position columns of that sheet."""
    return members(book_assets).select(*PAIR, F.floor(F.col("asset_ord") / sheet_columns).cast("int").alias(SHEET),
                                       (F.col("asset_ord") % sheet_columns).alias("_place"))


def pivot_header(book_assets: DataFrame, sheet_columns: int = SHEET_COLUMNS) -> DataFrame:
    """Which instrument each position column of a book's wide rows holds: ``book_id, sheet, column, instrument_id``."""
    return _positions(book_assets, sheet_columns).select(
        BOOK, SHEET, F.concat(F.lit(POSITION_PREFIX), F.col("_place").cast("string")).alias("column"), INSTRUMENT)


def panel_pivot(panel: DataFrame, value: str, book_assets: DataFrame, sheet_columns: int = SHEET_COLUMNS) -> DataFrame:
    """Long to wide per book: one row per book-date, one column per member of the book.

    Column ``a<k>`` of a book's rows holds the member at basket position ``k``
    (``asset_ord``); ``pivot_header`` names the instrument behind each column. All books
    share the same position columns. A position a book does not use, or a member without
    a cell on a date, is NULL.

    A table has ``sheet_columns`` position columns at most, as the plan of a query grows with its
    columns. If a basket is larger, every row also has a ``sheet``: sheet ``s`` holds the positions
    from ``s * sheet_columns`` on, and only books with such positions have rows there. The group-by
    pre-aggregates map-side and spreads a large book's dates over many tasks.
    """
    width = pivot_width(book_assets)
    keys = BOOK_DATE if width <= sheet_columns else [*BOOK_DATE, SHEET]
    columns = range(min(width, sheet_columns))
    placed = panel.select(*KEY, value).join(_positions(book_assets, sheet_columns), PAIR, "inner")
    wide = placed.groupBy(*keys).pivot("_place", list(columns)).agg(F.first(value))
    return wide.select(*keys, *[F.col(str(k)).alias(position_column(k)) for k in columns])


def panel_unpivot(wide: DataFrame, value: str, book_assets: DataFrame, sheet_columns: int = SHEET_COLUMNS) -> DataFrame:
    """Wide to long, dropping NULL cells: the inverse of ``panel_pivot`` on non-NULL cells.

    Each position column goes back to its instrument through the book's basket.
    """
    cols = [c for c in wide.columns if c.startswith(POSITION_PREFIX) and c[1:].isdigit()]
    if SHEET not in wide.columns:
        wide = wide.withColumn(SHEET, F.lit(0))
    long = (wide.unpivot([*BOOK_DATE, SHEET], cols, "_col", value)
            .filter(F.col(value).isNotNull())
            .withColumn("_place", F.substring("_col", 2, 20).cast("int")))
    return long.join(_positions(book_assets, sheet_columns), [BOOK, SHEET, "_place"], "inner").select(BOOK, INSTRUMENT, DATE, value)

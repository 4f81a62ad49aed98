"""Structured Streaming ingest of marks and a live momentum snapshot.

Marks arrive as Parquet files in a landing folder. A file-source stream picks them
up in arrival order and every micro-batch is merged into the month-partitioned clean
table with the same latest-version merge as the batch upsert. The merge is
idempotent, so a micro-batch replayed after a crash or a restart changes nothing:
with the stream's checkpoint folder the sink is effectively exactly-once, and the
table after the stream equals the batch load of all rows.

The momentum stream additionally recomputes, for the books a micro-batch touched,
their momentum and rewrites those books' latest cross-section (a book-partitioned
table), so a late or restated mark updates the snapshot of its book. The recompute
reads only each book's recent grid dates (those a latest momentum value depends on,
with a margin), so a micro-batch costs the same however long the history grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater import workspace
from tidewater.config import DEFAULT, BacktestConfig
from tidewater.functions.columns import BOOK, DATE, KEY
from tidewater.operators import panel, signals
from tidewater.sources.marks import PARTITION, latest_versions, merge_into, quarantined
from tidewater.sources.schemas import MARKS


def marks_source(spark: SparkSession, landing: str, files_per_batch: int = 1, bytes_per_batch: int | None = None) -> DataFrame:
    """A stream over the Parquet files of ``landing`` with the declared marks schema.

    ``bytes_per_batch`` takes the place of ``files_per_batch`` if given. Prefer it where every batch has a
    high fixed cost: how many files hold the same marks depends on the job that wrote them.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if bytes_per_batch is None else ("maxBytesPerTrigger", bytes_per_batch)
    return spark.readStream.schema(MARKS).option(*limit).parquet(landing)


def _run(stream: DataFrame, handler, checkpoint_location: str) -> None:
    query = (stream.writeStream
             .foreachBatch(handler)
             .option("checkpointLocation", checkpoint_location)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def ingest_marks_stream(spark: SparkSession, landing: str, table: str = "marks_stream_clean",
                        files_per_batch: int = 1) -> DataFrame:
    """Consume every file now in ``landing`` into the clean table; resumable from its checkpoint.

    Returns the clean table. The quarantine side table (chosen rows without any
    usable price) is rewritten from the clean table after the run.
    """
    path = workspace.table_path(spark, table)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_into(spark, path, batch, KEY, "trade_date", latest_versions)

    _run(marks_source(spark, landing, files_per_batch), handle, workspace.table_path(spark, f"{table}_stream_state"))
    clean = spark.read.parquet(path).drop(PARTITION)
    workspace.write_table(quarantined(clean), f"{table}_quarantine")
    return clean


def snapshot_from_clean(clean: DataFrame, book_assets: DataFrame, cfg: BacktestConfig = DEFAULT) -> DataFrame:
    """Latest momentum cross-section per book computed from a clean marks table."""
    prices = panel.price_scan(clean, book_assets, cfg.start)
    grid = workspace.checkpoint(panel.densify(prices, book_assets))
    mom = signals.momentum(grid, cfg)
    return signals.latest_snapshot(mom).select(*KEY, "mom")


def momentum_context_rows(cfg: BacktestConfig = DEFAULT) -> int:
    """Earlier grid rows a date's momentum reads: the z-score lookback over the longest
    Sharpe window over one-row log returns."""
    return (cfg.z_lookback - 1) + (max(cfg.windows) - 1) + 1


def snapshot_from_recent(clean: DataFrame, book_assets: DataFrame, cfg: BacktestConfig = DEFAULT) -> DataFrame:
    """``snapshot_from_clean`` computed on each book's last grid dates only.

    Each book keeps its last ``2 * (context + 1)`` grid dates. Its snapshot from that
    window is exact when the snapshot date has at least ``context`` earlier grid rows
    inside the window (every value on it then reads the same rows as on the full
    history, and every later date, all-NULL in both, is complete too), or when the
    book has no more dates than the window. Any other book is recomputed from its
    whole history.
    """
    context = momentum_context_rows(cfg)
    keep = 2 * (context + 1)
    prices = panel.price_scan(clean, book_assets, cfg.start)
    back = (prices.filter(F.col("price").isNotNull()).select(BOOK, DATE).distinct()
            .withColumn("_back", F.row_number().over(Window.partitionBy(BOOK).orderBy(F.col(DATE).desc()))))
    back = workspace.checkpoint(back.filter(F.col("_back") <= keep))
    cut = back.filter(F.col("_back") == keep).select(BOOK, F.col(DATE).alias("_cut"))
    recent = (prices.join(cut, BOOK, "left")
              .filter(F.col("_cut").isNull() | (F.col(DATE) >= F.col("_cut"))).drop("_cut"))
    grid = workspace.checkpoint(panel.densify(recent, book_assets))
    snap = workspace.checkpoint(signals.latest_snapshot(signals.momentum(grid, cfg)).select(*KEY, "mom"))
    snap_dates = snap.select(BOOK, DATE).distinct().join(back, [BOOK, DATE], "left").join(cut, BOOK, "left")
    exact = snap_dates.filter(F.col("_cut").isNull() | (F.col("_back") <= keep - context)).select(BOOK)
    redo = back.select(BOOK).distinct().join(exact, BOOK, "left_anti")
    full = snapshot_from_clean(clean.join(redo, BOOK, "left_semi"), book_assets.join(redo, BOOK, "left_semi"), cfg)
    return snap.join(exact, BOOK, "left_semi").unionByName(full)


def momentum_stream(spark: SparkSession, landing: str, book_assets: DataFrame,
                    table: str = "momentum_live", files_per_batch: int = 1,
                    cfg: BacktestConfig = DEFAULT, bytes_per_batch: int | None = None) -> DataFrame:
    """Keep each book's latest momentum cross-section current as marks stream in.

    Each micro-batch is merged into the stream's clean marks table; then the books it
    touched get their latest momentum recomputed from their recent clean history
    (``snapshot_from_recent``), and their partitions of the snapshot table are replaced.
    A book whose restated marks leave it without momentum is no longer in the result.
    """
    marks_path = workspace.table_path(spark, f"{table}_marks")
    snap_path = workspace.table_path(spark, table)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_into(spark, marks_path, batch, KEY, "trade_date", latest_versions)
        books = batch.select(BOOK).distinct()
        clean = spark.read.parquet(marks_path).drop(PARTITION).join(books, BOOK, "left_semi")
        snap = workspace.checkpoint(snapshot_from_recent(clean, book_assets.join(books, BOOK, "left_semi"), cfg))
        # A row without an instrument replaces the old snapshot of a book that has none any more.
        snap = snap.unionByName(books.join(snap, BOOK, "left_anti"), allowMissingColumns=True)
        (snap.withColumn("book", F.col(BOOK)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("book").parquet(snap_path))

    _run(marks_source(spark, landing, files_per_batch, bytes_per_batch), handle, workspace.table_path(spark, f"{table}_stream_state"))
    return spark.read.parquet(snap_path).drop("book").filter("instrument_id IS NOT NULL")

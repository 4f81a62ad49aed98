"""End-of-day marks: latest-version cleaning, quarantine, day-by-day upsert, quality counts.

Raw marks arrive with repeats (identical rows), restatements (a later ``received_at``
for the same key with other prices) and unusable prices (NULL, NaN, zero). The clean
table keeps, per ``(book_id, instrument_id, trade_date)``, the version with the latest
``received_at``; its NaN or non-positive prices become NULL, but the key stays.

Choosing the latest version is ``max(struct(received_at, ...))`` per key: an
associative, commutative and idempotent merge. That one property gives

- order independence (the batch result ignores row order and repeats),
- exact incremental upserts (merging day batches in order equals one batch load),
- idempotent re-runs (merging a batch twice changes nothing),

and lets Spark pre-aggregate before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater import workspace
from tidewater.functions.columns import KEY, usable_price, utc_date

CLEAN_COLUMNS = KEY + ["close", "adj_close", "volume", "vendor", "received_at"]
PARTITION = "trade_month"


def latest_versions(marks: DataFrame) -> DataFrame:
    """One row per key: the version with the latest ``received_at``, prices cleaned.

    Works on raw marks and on any union of clean tables and raw batches alike,
    because cleaning is idempotent.
    """
    payload = F.struct("received_at", "close", "adj_close", "volume", "vendor")
    latest = marks.groupBy(*KEY).agg(F.max(payload).alias("v"))
    return latest.select(
        *KEY,
        usable_price("v.close").alias("close"),
        usable_price("v.adj_close").alias("adj_close"),
        F.col("v.volume").alias("volume"),
        F.col("v.vendor").alias("vendor"),
        F.col("v.received_at").alias("received_at"),
    )


def latest_prices(marks: DataFrame, value: str = "adj_close") -> DataFrame:
    """One row per key: the latest version's ``value``, cleaned; nothing else.

    The same choice as ``latest_versions`` for a single price column. ``max_by`` keeps
    the price of the row with the latest ``received_at`` (a NULL or NaN price
    included), and because its buffer is a fixed-width pair it runs as a hash
    aggregate with partial aggregation before the shuffle. The scan reads only the
    key, ``received_at`` and ``value``. Rows equal in key and ``received_at`` are
    copies, so the latest version is unique.
    """
    latest = marks.groupBy(*KEY).agg(F.max_by(value, "received_at").alias(value))
    return latest.select(*KEY, usable_price(value).alias(value))


def quarantined(clean: DataFrame) -> DataFrame:
    """Chosen rows that carry no usable price at all (both close and adj_close NULL)."""
    return clean.filter(F.col("close").isNull() & F.col("adj_close").isNull())


def ingest(marks: DataFrame, table: str = "marks_clean") -> DataFrame:
    """Batch load: write the clean table and its quarantine side output, return the clean table."""
    clean = workspace.checkpoint(latest_versions(marks))
    workspace.write_table(quarantined(clean), f"{table}_quarantine")
    return workspace.write_table(clean, table)


# ---------------------------------------------------------------------------
# day-by-day upsert into a month-partitioned table


def _month(c: str = "trade_date"):
    return (F.year(c) * 100 + F.month(c)).cast("int")


def merge_into(spark: SparkSession, path: str, batch: DataFrame,
               key: list[str], order_col: str, merge) -> None:
    """Upsert ``batch`` into the partitioned table at ``path``.

    Only the partitions the batch touches are read, merged and rewritten (dynamic
    partition overwrite); the merged rows are checkpointed first so the rewrite never
    reads the files it replaces.
    """
    batch = batch.withColumn(PARTITION, _month(order_col))
    touched = [r[0] for r in batch.select(PARTITION).distinct().collect()]
    stored = workspace.read_if_exists(spark, path)
    if stored is not None and touched:
        current = stored.filter(F.col(PARTITION).isin(touched))
        both = current.unionByName(batch.select(*current.columns))
    else:
        both = batch
    merged = merge(both.drop(PARTITION)).withColumn(PARTITION, _month(order_col))
    merged = workspace.checkpoint(merged)
    (merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION).parquet(path))


def _day_contents(raw: DataFrame, time_col: str) -> DataFrame:
    """Per arrival day, how many rows it has and a digest of them that ignores their order."""
    return (raw.groupBy(utc_date(time_col).alias("batch_day"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.bit_xor(F.xxhash64(*raw.columns)).alias("digest")))


def upsert_by_day(spark: SparkSession, raw: DataFrame, table: str, key: list[str],
                  order_col: str, time_col: str, merge, days_per_commit: int | None = None) -> DataFrame:
    """Apply ``raw`` to the stored ``table`` as a sequence of arrival-day batches.

    Batches are the UTC calendar days of ``time_col``, applied in day order. What each
    applied day held is recorded in ``<table>_batches``; a day is skipped only while it
    still holds the same rows, so a row that arrives late for an applied day is merged.
    The merge keeps the latest version, so applying a day again changes nothing else.
    Consecutive pending days may share one commit (``days_per_commit``; ``None`` puts all
    pending days in one commit): the merge is associative, so the table after a commit
    equals the table after applying its days one at a time.
    """
    path = workspace.table_path(spark, table)
    log_path = workspace.table_path(spark, f"{table}_batches")
    contents = _day_contents(raw, time_col)
    log = workspace.read_if_exists(spark, log_path)
    if log is not None:
        contents = contents.join(log.select(*contents.columns), contents.columns, "left_anti")
    # One row per calendar day.
    pending = sorted(tuple(r) for r in contents.collect())
    step = days_per_commit or max(len(pending), 1)
    commit = 0 if log is None else (log.agg(F.max("commit_id")).collect()[0][0] or 0)
    for i in range(0, len(pending), step):
        chunk = pending[i:i + step]
        batch = raw.filter(utc_date(time_col).isin([day for day, *_ in chunk]))
        merge_into(spark, path, batch, key, order_col, merge)
        commit += 1
        spark.createDataFrame([(*held, commit) for held in chunk],
                              "batch_day date, n_rows bigint, digest bigint, commit_id bigint") \
            .withColumn("applied_at", F.current_timestamp()) \
            .write.mode("append").parquet(log_path)
    return spark.read.parquet(path).drop(PARTITION)


def upsert_marks(spark: SparkSession, raw: DataFrame, table: str = "marks_upserted",
                 days_per_commit: int | None = None) -> DataFrame:
    """Merge raw marks into the stored clean table one arrival day at a time."""
    return upsert_by_day(spark, raw, table, KEY, "trade_date", "received_at",
                         latest_versions, days_per_commit)


# ---------------------------------------------------------------------------
# quality counts


def quality_report(marks: DataFrame) -> DataFrame:
    """Per vendor and trade date: raw rows, repeats, superseded versions, late rows, bad prices.

    One shuffle by key: versions (key plus ``received_at``) and each key's latest
    version are both computed inside the key partitioning.
    """
    bad = F.col("adj_close").isNull() | F.isnan("adj_close") | (F.col("adj_close") <= 0)
    late = F.datediff(utc_date("received_at"), F.col("trade_date")) > 1
    versions = (marks.repartition(*KEY)
                .groupBy(*KEY, "received_at")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.first("vendor").alias("vendor"),
                     F.sum(bad.cast("long")).alias("n_bad")))
    versions = versions.withColumn("latest", F.max("received_at").over(Window.partitionBy(*KEY)))
    return (versions.withColumn("late", late)
            .groupBy("vendor", "trade_date")
            .agg(F.sum("n").cast("long").alias("n_rows"),
                 F.sum(F.col("n") - 1).cast("long").alias("n_repeats"),
                 F.sum((F.col("received_at") < F.col("latest")).cast("long")).alias("n_superseded"),
                 F.sum(F.when(F.col("late"), F.col("n")).otherwise(0)).cast("long").alias("n_late"),
                 F.sum("n_bad").cast("long").alias("n_bad_price")))

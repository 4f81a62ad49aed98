"""Shuffle a corpus into shards with a two-pass external shuffle.

Pass one scatters the records into buckets by a seeded hash of their key; the number of buckets
follows from the size of the corpus, so that a bucket fits in a task's memory. Pass two puts the
records of each bucket in a seeded Fisher-Yates order and writes them. Bucket after bucket, this
is one random order of all records, which is cut into shards whose row counts differ by one at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater import workspace

BUCKET_BYTES = 64 << 20
ROW_BYTES = 16


def row_size(text: Column) -> Column:
    """Bytes a record counts for: its text in UTF-8 and a fixed overhead."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def _shuffled(batches: Iterator[pa.RecordBatch], schema: pa.Schema, seed: int, total: int, shards: int,
              ) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by bucket; give out each bucket in its Fisher-Yates order with shard and slot."""
    held: list[pa.RecordBatch] = []

    def release() -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(held)
        bucket, before = rows["_bucket"][0].as_py(), rows["_before"][0].as_py()
        order = np.random.default_rng([seed, bucket]).permutation(len(rows))
        place = before + np.arange(len(rows))
        shard = place * shards // total
        first = -(-shard * total // shards)
        rows = rows.take(pa.array(order)).drop_columns(["_bucket", "_before"])
        rows = rows.append_column("shard", pa.array(shard, pa.int32())).append_column("slot", pa.array(place - first, pa.int64()))
        yield from rows.cast(schema).to_batches(max_chunksize=4096)

    for batch in batches:
        buckets = batch.column("_bucket").to_numpy()
        cuts = [0, *(np.flatnonzero(buckets[1:] != buckets[:-1]) + 1).tolist(), len(buckets)]
        for lo, hi in zip(cuts, cuts[1:]):
            if lo == hi:
                continue
            if held and held[0].column("_bucket")[0].as_py() != buckets[lo]:
                yield from release()
                held = []
            held.append(batch.slice(lo, hi - lo))
    if held:
        yield from release()


def shuffle_into_shards(docs: DataFrame, path: str, shards: int = 40, seed: int = 0, key: str = "doc_id",
                        text: str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write ``docs`` to ``path`` as Parquet folders ``shard=0 ...`` and return the written table.

    The columns are those of ``docs``, then ``slot`` (a record's place in its shard, without gaps
    from 0) and ``shard``. The order depends on the rows, the seed and the bucket size alone, so a
    task that runs again writes the same rows. Rows of equal key share a bucket, in any order
    between equal rows; rows without a key are dealt by their text. An empty table gives an empty
    result. Columns of ``docs`` that are named ``shard`` or ``slot`` get an underscore behind their name.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    spark = docs.sparkSession
    docs = docs.toDF(*[f"{c}_" if c.lower() in ("shard", "slot") else c for c in docs.columns])
    size = docs.agg(F.sum(row_size(F.col(text))).alias("bytes"), F.count(F.lit(1)).alias("rows")).first()
    schema = T.StructType([*docs.schema.fields, T.StructField("shard", T.IntegerType()), T.StructField("slot", T.LongType())])
    if not size["rows"]:
        return spark.createDataFrame([], schema)
    buckets = -(-size["bytes"] // bucket_bytes)
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.when(F.col(key).isNull(), F.col(text))), F.lit(buckets))
    counts = workspace.checkpoint(docs.groupBy(bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_rows")))
    # One row for each bucket of many megabytes: short enough for a running sum and a broadcast.
    before = counts.select("_bucket", F.expr("sum(_rows) over (order by _bucket) - _rows").alias("_before"))
    arrow = to_arrow_schema(schema)
    total = size["rows"]
    (docs.withColumn("_bucket", bucket).join(F.broadcast(before), "_bucket")
     .repartitionById(int(buckets), F.col("_bucket").cast("int"))
     .sortWithinPartitions("_bucket", key, F.xxhash64(F.col(text)))
     .mapInArrow(lambda batches: _shuffled(batches, arrow, seed, total, shards), schema)
     .sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
    return spark.read.schema(schema).parquet(path)

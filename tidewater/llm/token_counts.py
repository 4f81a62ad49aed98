"""Count tokens per document in flat token files that have no index.

A flat file is a plain row of unsigned integers in which an end id closes each document. Blocks of
the files are searched side by side; a document that crosses blocks is put together afterwards
from running sums over the blocks, of which there are few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import workspace
from tidewater.llm.pieces import shared_filesystem

BLOCK_IDS = 8 << 20


def count_tokens(spark: SparkSession, folder: str, end_id: int, dtype: str = "<u2", block_ids: int = BLOCK_IDS) -> DataFrame:
    """One row per document of the files in ``folder``.

    Columns: ``file``, ``document`` (its number in the file, from 0), ``start`` (ids before it in
    the file), ``n_tokens`` (with the end id) and ``complete``, false for ids at the end of a file
    that no end id closes. Empty files have no documents. Bytes after the last whole id are an error.
    """
    width = np.dtype(dtype).itemsize
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select(F.col("path").alias("file"), "length")
    blocks = workspace.checkpoint(files.filter("length > 0").select(
        "file", "length", F.posexplode(F.expr(f"sequence(0L, length - 1, {block_ids * width}L)")).alias("block", "offset")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                if row["length"] % width:
                    raise ValueError(f"{row['file']} does not hold whole ids of {width} bytes")
                source, where = shared_filesystem(row["file"])
                with source.open_input_file(where) as data:
                    data.seek(row["offset"])
                    ids = np.frombuffer(data.read(block_ids * width), dtype)
                ends = np.flatnonzero(ids == end_id) + 1 + row["offset"] // width
                yield pa.record_batch([[row["file"]], [row["block"]], [row["length"] // width], pa.array([ends], pa.list_(pa.int64()))],
                                      names=["file", "block", "ids", "ends"])

    found = workspace.checkpoint(blocks.repartition(max(1, blocks.count()), "file", "block")
                                 .mapInArrow(search, "file string, block bigint, ids bigint, ends array<bigint>"))
    earlier = "over (partition by file order by block rows between unbounded preceding and 1 preceding)"
    before = found.select("file", "block", F.size("ends").alias("n"), F.expr("try_element_at(ends, -1)").alias("last")).select(
        "file", "block", F.expr(f"coalesce(sum(n) {earlier}, 0L)").alias("documents"), F.expr(f"coalesce(max(last) {earlier}, 0L)").alias("open"))
    closed = found.join(before, ["file", "block"]).select(
        "file", "documents", F.expr("concat(array(open), ends)").alias("edges"), F.posexplode("ends").alias("i", "end")).select(
        "file", (F.col("documents") + F.col("i")).alias("document"), F.get("edges", F.col("i")).alias("start"), "end", F.lit(True).alias("complete"))
    rest = found.groupBy("file").agg(F.sum(F.size("ends")).alias("document"), F.coalesce(F.max(F.array_max("ends")), F.lit(0)).alias("start"), F.first("ids").alias("end"))
    rest = rest.filter("start < end").withColumn("complete", F.lit(False))
    return closed.unionByName(rest).select("file", "document", "start", (F.col("end") - F.col("start")).alias("n_tokens"), "complete")

"""Where jobs write their tables, and how they cut lineage.

A job writes the tables it owns (clean marks, weights, risk flags, models, reports)
under one output root. The root is taken from the session:

1. ``spark.tidewater.output.dir`` if set;
2. else ``<spark.checkpoint.dir>/tidewater`` if a checkpoint folder is configured;
3. else ``<spark.sql.warehouse.dir>/tidewater``.

On a cluster both the checkpoint and the warehouse folder are shared storage named
by the cluster's configuration; nothing here falls back to a machine-local scratch
folder. Lineage is cut by writing a stage table into ``spark.checkpoint.dir`` (never
``localCheckpoint``), so a lost executor only costs a re-read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "spark.tidewater.output.dir"
# Each query's shuffle files are deleted when it ends, not whenever the driver next collects garbage.
FREED_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
# Panel rows shrink to a few bytes in a shuffle, so tasks of the usual 64 MB would sort tens of millions of them.
# Such tasks join by hash. Sorts would add up instead: a chain of joins runs in one task, where each of its sorts
# holds at least a page of up to 64 MB, however few rows there are.
SMALL_TASKS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
               "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
               "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "8m"}

_stage_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key)
    except Exception:
        return None
    return value or None


def output_root(spark: SparkSession) -> str:
    explicit = _conf(spark, OUTPUT_CONF)
    if explicit:
        return explicit.rstrip("/")
    ckpt = _conf(spark, "spark.checkpoint.dir")
    if ckpt:
        return ckpt.rstrip("/") + "/tidewater"
    return (_conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse").rstrip("/") + "/tidewater"


def table_path(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/{name}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the session's ``spark.checkpoint.dir``; only when none is set, one under the output root."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    configured = _conf(spark, "spark.checkpoint.dir")
    sc.setCheckpointDir(configured or f"{output_root(spark)}/_checkpoints")


@contextmanager
def settings(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Run the enclosed queries with other session settings, then restore those from before."""
    before = {key: _conf(spark, key) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet stage table in the checkpoint folder and read it back.

    One job computes and writes the rows; the returned DataFrame has a short lineage
    and, unlike an RDD checkpoint, is a file scan, so later steps still get column
    pruning and filter pushdown. Each call writes a fresh folder under the
    application's checkpoint folder, which :func:`discard` deletes.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    path = f"{spark.sparkContext.getCheckpointDir().rstrip('/')}/stages/{uuid.uuid4().hex}"
    with settings(spark, FREED_SHUFFLES):
        df.write.parquet(path)
    stage = spark.read.schema(df.schema).parquet(path)
    _stage_paths[stage] = path
    return stage


def discard(*stages: DataFrame) -> None:
    """Delete stage tables that :func:`checkpoint` returned, once no later query reads them."""
    for stage in stages:
        sc = stage.sparkSession.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(_stage_paths.pop(stage))
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is none; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def write_table(df: DataFrame, name: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet under the output root and return the table read back."""
    spark = df.sparkSession
    path = table_path(spark, name)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)

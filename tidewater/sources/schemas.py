"""Declared schemas of the raw tables and a reader that enforces them.

Raw tables are read with a declared schema, never with inference. Before reading,
the schema stored in the files is compared with the declared one (a metadata-only
check): a missing column or a column of another type rejects the input with
``SchemaMismatch`` instead of silently reading NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """The files at a path do not carry the declared columns and types."""


MARKS = T.StructType([
    T.StructField("book_id", T.LongType()),
    T.StructField("instrument_id", T.LongType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("vendor", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

CURVE_RATES = T.StructType([
    T.StructField("obs_date", T.DateType()),
    T.StructField("series", T.StringType()),
    T.StructField("rate_pct", T.DoubleType()),
    T.StructField("published_at", T.TimestampType()),
])

BOOK_ASSETS = T.StructType([
    T.StructField("book_id", T.LongType()),
    T.StructField("instrument_id", T.LongType()),
    T.StructField("asset_ord", T.IntegerType()),
    T.StructField("weight_cap", T.DoubleType()),
    T.StructField("defensive_weight", T.DoubleType()),
    T.StructField("added_at", T.TimestampType()),
])

INSTRUMENTS = T.StructType([
    T.StructField("instrument_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("long_name", T.StringType()),
    T.StructField("asset_class", T.StringType()),
    T.StructField("curve_series", T.StringType()),
    T.StructField("carry_sign", T.IntegerType()),
    T.StructField("currency", T.StringType()),
    T.StructField("listed_on", T.DateType()),
    T.StructField("delisted_on", T.DateType()),
])

BOOKS = T.StructType([
    T.StructField("book_id", T.LongType()),
    T.StructField("book_name", T.StringType()),
    T.StructField("base_ccy", T.StringType()),
    T.StructField("opened_on", T.DateType()),
    T.StructField("mandate", T.StringType()),
])

RETURN_FILES = T.StructType([
    T.StructField("book_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

POLICY_MEETINGS = T.StructType([
    T.StructField("meeting_id", T.LongType()),
    T.StructField("starts_on", T.DateType()),
    T.StructField("ends_on", T.DateType()),
    T.StructField("blackout_from", T.DateType()),
    T.StructField("announced_at", T.TimestampType()),
])

SCHEMAS = {
    "marks": MARKS,
    "curve_rates": CURVE_RATES,
    "book_assets": BOOK_ASSETS,
    "instruments": INSTRUMENTS,
    "books": BOOKS,
    "return_files": RETURN_FILES,
    "policy_meetings": POLICY_MEETINGS,
}

_TIMESTAMPS = (T.TimestampType, T.TimestampNTZType)


def _compatible(found: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, _TIMESTAMPS):
        return isinstance(found, _TIMESTAMPS)
    return found == declared


def check_schema(found: T.StructType, declared: T.StructType, where: str) -> None:
    present = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in present:
            problems.append(f"missing column {field.name}")
        elif not _compatible(present[field.name], field.dataType):
            problems.append(f"{field.name} is {present[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``schema`` after checking the files match it."""
    check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def table_file(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table of the folder ``root`` (``<root>/<name>.parquet``), schema-checked."""
    return read_parquet(spark, table_file(root, name), SCHEMAS[name])

"""Prepare a corpus for training: filter, deduplicate, decontaminate, mask and encode.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is written before the next
stage reads it. All stages but the last return the columns of ``documents``. ``folder`` holds the
input tables, of which decontamination reads ``benchmark``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import workspace
from tidewater.llm import byte_bpe, decontamination, jaccard_join, personal_data, quality_rules


def _free(docs: DataFrame, name: str) -> str:
    """A column name that ``docs`` does not use, whatever the case of its letters."""
    while name.lower() in (c.lower() for c in docs.columns):
        name += "_"
    return name


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    verdict = _free(docs, "verdict")
    return quality_rules.apply_rules(docs, into=verdict).filter(F.col(verdict).kept).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Ids may be null, which come last, or repeated: a row is known by its id and the hash of its text.
    Texts without words are no duplicates of each other.
    """
    has_words = F.coalesce(F.col("text").rlike(r"[^ \t\n\x0B\f\r]"), F.lit(False))
    text_hash = _free(docs, "text_hash")
    worded = docs.filter(has_words).withColumn(text_hash, F.xxhash64("text"))
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.col(text_hash).alias("hash"))
    linked = jaccard_join.link_similar(worded.select(row.alias("row"), "text"), "row")
    dropped = linked.filter("row != component_id").select("row.id", "row.hash").distinct()
    kept = worded.join(dropped, worded["doc_id"].eqNullSafe(dropped["id"]) & (worded[text_hash] == dropped["hash"]), "left_anti")
    return kept.dropDuplicates(["doc_id", text_hash]).select(docs.columns).union(docs.filter(~has_words))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = _free(docs, "overlaps")
    return decontamination.find_overlaps(docs, benchmark, into=found).filter(F.size(found) == 0).select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text."""
    model = personal_data.train(docs)
    spans = _free(docs, "spans")
    found = docs.withColumn(spans, personal_data.find_spans(F.col("text"), model))
    masked = found.withColumn("text", personal_data.mask_spans(F.col("text"), F.col(spans)))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, packed as little-endian unsigned 32-bit integers."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return docs.select("doc_id", byte_bpe.encode_text(F.col("text"), ranks).alias("ids")).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_similar),
    ("decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each stage's output is written and reread."""
    workspace.ensure_checkpoint_dir(spark)
    root = f"{spark.sparkContext.getCheckpointDir().rstrip('/')}/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

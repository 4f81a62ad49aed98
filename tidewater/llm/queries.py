"""The corpus operators applied to a folder of tables.

Each function takes ``(spark, folder)``, where the folder holds ``documents.parquet`` and, where a
query needs them, ``benchmark.parquet``, ``labels.parquet`` or ``embeddings.parquet``. It applies its
operator to every whole row and returns one compact row for each.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import workspace
from tidewater.llm import (byte_bpe, centroid_clustering, decontamination, jaccard_join, language_id, personal_data,
                           quality_classifier, quality_rules, sharding, substring_dedup, token_alignment, token_files)

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
MANY_LANGUAGES = "byte_bpe_multi_50k.tiktoken"
END_ID = 2


def _tokenizer(name: str) -> str:
    """Path of a public tokenizer's file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def _fresh_path(spark: SparkSession, name: str) -> str:
    """A new folder on the storage that the driver and all executors share."""
    workspace.ensure_checkpoint_dir(spark)
    return f"{spark.sparkContext.getCheckpointDir().rstrip('/')}/{name}/{uuid.uuid4().hex}"


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for each document."""
    docs = _documents(spark, folder).select("doc_id", "text", "source")
    q = F.col("quality")
    return quality_rules.apply_rules(docs).select(
        "doc_id", *[q[m].alias(m) for m in quality_rules.MEASURES],
        q.failed.alias("base_failed"), q.kept.alias("kept"), q.bad_host.alias("bad_host"))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Each document and benchmark item that it contains, with the share of the item's words."""
    docs = _documents(spark, folder).select("doc_id", "text")
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    found = decontamination.find_overlaps(docs, benchmark).select("doc_id", F.explode("overlaps").alias("o"))
    return found.select("doc_id", F.col("o.item").alias("item_id"), F.col("o.share").alias("share"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and list of the personal data in each document."""
    docs = _documents(spark, folder).select("doc_id", "text")
    model = personal_data.train(docs)
    spans = F.col("spans")
    listed = lambda of: F.concat_ws(",", F.transform(of, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))
    base = F.filter(spans, lambda s: s.pattern)

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return docs.select("doc_id", personal_data.find_spans(F.col("text"), model).alias("spans")).select(
        "doc_id", *[count(kind) for kind in personal_data.KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(spans).alias("spans"))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each document after the corpus was shuffled into 40 shards of equal row counts."""
    docs = _documents(spark, folder)
    text = F.coalesce(F.col("text"), F.lit(""))
    return sharding.shuffle_into_shards(docs, _fresh_path(spark, "shards"), shards=40).select(
        "doc_id", sharding.row_size(F.col("text")).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document's ids, read back from the files written for it."""
    docs = _documents(spark, folder).select("doc_id", "text")
    files = token_files.write_token_files(docs, _fresh_path(spark, "tokens"), _tokenizer(WORD_TOKENIZER), END_ID)
    return token_files.read_token_files(files)


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's byte-level token ids, and the digest of the decoded bytes."""
    token = F.col("token")
    return _documents(spark, folder).select("doc_id", byte_bpe.encode_and_decode(F.col("text"), _tokenizer(BYTE_RANKS)).alias("token")).select(
        "doc_id", (F.octet_length(token.ids) / 4).cast("long").alias("n_tokens"),
        F.sha2(token.ids, 256).alias("ids_sha256"), F.sha2(token.decoded, 256).alias("decoded_sha256"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document, from a model of those whose key's checksum is not 2 modulo 4."""
    docs = _documents(spark, folder).select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.train(docs.filter(~held_out), _tokenizer(MANY_LANGUAGES))
    return docs.select("doc_id", held_out.alias("held_out"), language_id.predict(F.col("text"), model).alias("p")).select(
        "doc_id", "held_out", F.col("p.language").alias("lang_pred"), F.col("p.score").alias("score"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Size and connected component of each document under 85 percent of common four-word shingles."""
    return jaccard_join.link_similar(_documents(spark, folder).select("doc_id", "text"), words=4, percent=85)


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 100-byte strings that occur earlier."""
    left = substring_dedup.remove_repeats(_documents(spark, folder).select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is good, from a model of labels whose key's checksum is not 1 modulo 3."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = _documents(spark, folder).select("doc_id", "text", quality_classifier.size_range(F.col("n_chars")).alias("length"))
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").filter(~held_out)
    model = quality_classifier.train(docs, labels, "doc_id", "quality", metadata=("length",))
    return docs.select("doc_id", held_out.alias("held_out"), quality_classifier.score(F.col("text"), model, ("length",)).alias("score")).select(
        "*", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of each embedding after ten rounds from eight centroids, with its distance and the sums of distances."""
    vectors = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
    assigned, centroids = centroid_clustering.cluster(vectors, dimensions=64, k=8, rounds=10, seed=3, key="vec_id", vector="embedding")
    sums = {row["cluster"]: row["inertia"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = spark.createDataFrame([(c, inertia, sum(sums.values()), centroids.digest(c)) for c, inertia in sums.items()],
                                  "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in each document, and how common its links are."""
    return token_alignment.align(_documents(spark, folder).select("doc_id", "text"), _tokenizer(BYTE_TOKENIZER), _tokenizer(PIECE_MODEL))

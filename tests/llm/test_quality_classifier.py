"""The factorisation machine against its sum over all pairs, and its accuracy on held-out texts.

All texts are made up for the test.
"""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidewater.llm import quality_classifier as qc

SCHEMA = "doc_id bigint, text string, score string, hash string, n_chars bigint"
ODD = [None, "", " \n\t", "x", "word " * 50_000, "\n" * 1000, "$" * 5000, "\U0001F600 　 中文"]


def texts(n: int) -> list[tuple[str, int]]:
    """Plain sentences, and the same kind of words spoiled by symbols or repeated lines."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(800)]
    out = []
    for i in range(n):
        line = rng.choices(words, k=rng.randint(8, 60))
        good = i % 4 != 0
        if not good:
            line = [w + "$$$" for w in line] if i % 8 else ["\n".join([" ".join(line[:4])] * 9)]
        out.append((" ".join(line), int(good)))
    return out


def test_score_is_the_sum_over_all_pairs():
    rng = np.random.default_rng(1)
    f = qc.features(pa.array(["one two two three", None, "A B\nA B"]), np.arange(6, dtype=np.uint64).reshape(3, 2))
    model = qc.QualityModel(0.3, rng.normal(size=(qc.width(), 1 + qc.FACTORS)))
    for row, score in enumerate(model.scores(f)):
        part = slice(f.bounds[row], f.bounds[row + 1])
        ids, x = f.ids[part], f.values[part].astype(float)
        assert len(set(ids)) == len(ids)
        w, v = model.parameters[ids, 0], model.parameters[ids, 1:]
        total = 0.3 + w @ x + sum(v[i] @ v[j] * x[i] * x[j] for i, j in combinations(range(len(ids)), 2))
        assert score == pytest.approx(1 / (1 + np.exp(-total)), rel=1e-5)


def test_held_out_accuracy_and_odd_rows(spark):
    made = texts(900)
    rows = [(i, t, "x", "y", len(t)) for i, (t, _) in enumerate(made)]
    rows += [(2000 + i, t, "x", "y", None) for i, t in enumerate(ODD)] + [(None, "null key", None, None, 3), (0, made[0][0], None, None, 4)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("length", qc.size_range(F.col("n_chars")))
    labels = spark.createDataFrame([(i, good) for i, (_, good) in enumerate(made) if i % 3 != 1] + [(5000, 1), (None, 0), (3, None)], "doc_id bigint, good int")
    model = qc.train(docs, labels, "doc_id", "good", metadata=("length",), sample=500)
    scored = docs.select("doc_id", qc.score(F.col("text"), model, ("length",)).alias("p")).collect()
    assert len(scored) == len(rows) and all(0 <= r.p <= 1 for r in scored)
    held = [(r.p >= 0.5) == made[r.doc_id][1] for r in scored if r.doc_id is not None and r.doc_id < 900 and r.doc_id % 3 == 1]
    assert np.mean(held) > 0.97
    again = qc.train(docs.repartition(7), labels, "doc_id", "good", metadata=("length",), sample=500)
    assert np.array_equal(again.parameters, model.parameters)


def test_no_labels_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "text", None, None, 4)], SCHEMA)
    labels = spark.createDataFrame([], "doc_id bigint, good int")
    model = qc.train(docs, labels, "doc_id", "good")
    assert model is None and docs.select(qc.score(F.col("text"), model)).collect()[0][0] == 0.5
    one = qc.train(docs, spark.createDataFrame([(1, 1)], labels.schema), "doc_id", "good")
    assert docs.limit(0).select(qc.score(F.col("text"), one)).collect() == []

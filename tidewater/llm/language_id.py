"""Language identification with unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A word can be cut
into pieces in many ways; a forward pass adds up the probability of all of them, so no single
segmentation has to be right. The piece probabilities are fitted by expectation maximisation on a
bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater import workspace
from tidewater.llm import texts as tx
from tidewater.llm.pieces import Trie, read_ranks

SAMPLE = 10_000
# A rare language keeps about this many documents of the sample at least, or all that it has.
LEAST_PER_LANGUAGE = 200
ROUNDS = 2
UNKNOWN = "und"
# A longer word is scored in stretches of this many bytes, which keeps its probability above zero.
STRETCH = 48


@lru_cache(2)
def vocabulary(path: str) -> tuple[Trie, int]:
    """The trie of a rank file's pieces, single bytes included, and the number of ids."""
    ranks = read_ranks(path)
    return Trie(ranks), max(ranks.values()) + 1


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Stretches of the words of all texts, A-Z in lower case, and the text of each."""
    b = tx.as_bytes(texts)
    b.data = tx.ASCII_LOWER[b.data]
    inside = ~tx.WHITE[b.data]
    starts, ends, text = b.spans(inside)
    cuts = -(-(ends - starts) // STRETCH)
    nth = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
    starts = np.repeat(starts, cuts) + nth * STRETCH
    ends = np.minimum(starts + STRETCH, np.repeat(ends, cuts))
    return tx.packed(b, starts, ends, inside), np.repeat(text, cuts)


def forward(trie: Trie, words: list[bytes], chance: np.ndarray) -> tuple:
    """Summed probability of all segmentations of every prefix, for each language (columns)."""
    found, bounds = trie.matches(words)
    total = np.zeros((bounds[-1] + 1, chance.shape[1]))
    first = np.zeros(bounds[-1] + 1, bool)
    first[bounds] = True
    for step in found.by_end():
        start, end = found.start[step], found.end[step]
        before = np.where(first[start][:, None], 1.0, total[start - 1])
        order = np.argsort(end, kind="stable")
        cut = np.flatnonzero(np.r_[True, np.diff(end[order]) > 0])
        total[end[order][cut] - 1] = np.add.reduceat((before * chance[found.piece[step]])[order], cut)
    return found, bounds, total, first


def expected_pieces(trie: Trie, words: list[bytes], counts: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Expected number of uses of each piece (rows) by each language (columns) in counted words."""
    found, bounds, ahead, first = forward(trie, words, chance)
    weight = np.zeros((bounds[-1] + 1, chance.shape[1]))
    filled = np.flatnonzero(np.diff(bounds))
    weight[bounds[1:][filled] - 1] = counts[filled] / ahead[bounds[1:][filled] - 1]
    uses = np.zeros_like(chance)
    for step in reversed(list(found.by_end())):
        start, end, piece = found.start[step], found.end[step], found.piece[step]
        through = weight[end - 1] * chance[piece]
        inner = ~first[start]
        np.add.at(weight, start[inner] - 1, through[inner])
        np.add.at(uses, piece, through * np.where(first[start][:, None], 1.0, ahead[start - 1]))
    return uses


@dataclass
class LanguageModel:
    """Languages and the probability of each vocabulary piece (rows) in each of them (columns)."""

    languages: list[str]
    chance: np.ndarray
    vocabulary: str

    def word_scores(self, words: list[bytes]) -> list[bytes]:
        trie, _ = vocabulary(self.vocabulary)
        _, bounds, total, _ = forward(trie, words, self.chance)
        scores = np.log(np.maximum(total[bounds[1:] - 1], 1e-300)).tobytes()
        size = 8 * len(self.languages)
        return [scores[i * size:(i + 1) * size] for i in range(len(words))]


def _expect(shared: Broadcast) -> Callable:
    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        trie, _ = vocabulary(model.vocabulary)
        uses = np.zeros_like(model.chance)
        for batch in batches:
            label = pc.index_in(batch.column("label"), pa.array(model.languages)).to_numpy()
            for at, run in tx.numbered_runs(batch.column("text")):
                words, text = _words(run)
                coded = words.dictionary_encode()
                seen, k = coded.dictionary.to_pylist(), len(model.languages)
                counts = np.bincount(coded.indices.to_numpy() * k + label[at + text], minlength=len(seen) * k).reshape(-1, k)
                for lo in range(0, len(seen), 16_000):
                    uses += expected_pieces(trie, seen[lo:lo + 16_000], counts[lo:lo + 16_000], model.chance)
        piece, language = np.nonzero(uses)
        yield pa.record_batch([pa.array(piece, pa.int32()), pa.array(language, pa.int32()), pa.array(uses[piece, language])], names=["piece", "language", "uses"])

    return expect


def train(labelled: DataFrame, ranks: str, text: str = "text", label: str = "lang", key: str = "doc_id",
          sample: int = SAMPLE, rounds: int = ROUNDS) -> LanguageModel | None:
    """Fit the piece probabilities on about ``sample`` labelled documents, chosen by a hash of ``key`` and text.

    Rare languages are sampled at a higher rate, so that none is missing from the model.
    Rows with a null label or text are left out; without any other there is no model. Only sums per
    piece and language reach the driver, so their number is bounded by the vocabulary.
    """
    rows = labelled.filter(F.col(label).isNotNull() & F.col(text).isNotNull())
    rows = rows.select(F.col(label).cast("string").alias("label"), F.col(text).alias("text"), F.xxhash64(F.lit("sample"), key, text).alias("hash"))
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if not counts:
        return None
    usual = -(-sum(counts.values()) // sample)
    steps = rows.sparkSession.createDataFrame(
        [(name, max(1, min(usual, n // LEAST_PER_LANGUAGE))) for name, n in counts.items()], "label string, step bigint")
    chosen = workspace.checkpoint(rows.join(F.broadcast(steps), "label").filter("pmod(hash, step) = 0").select("label", "text").repartition(24))
    languages = [row[0] for row in chosen.select("label").distinct().orderBy("label").collect()]
    _, size = vocabulary(ranks)
    model = LanguageModel(languages, np.full((size, max(1, len(languages))), 1 / size), ranks)
    for _ in range(rounds if languages else 0):
        shared = chosen.sparkSession.sparkContext.broadcast(model)
        sums = chosen.mapInArrow(_expect(shared), "piece int, language int, uses double").groupBy("piece", "language").agg(F.sum("uses").alias("uses")).toArrow()
        uses = np.full(model.chance.shape, 0.01)
        uses[sums["piece"].to_numpy(), sums["language"].to_numpy()] += sums["uses"].to_numpy()
        model = LanguageModel(languages, uses / uses.sum(0), ranks)
    return model if languages else None


_scorers: dict[int, tx.Memo] = {}


def predict(text: Column, model: LanguageModel | None) -> Column:
    """Struct of the most probable ``language`` of a text and its ``score``, the share of that language.

    A text that is null or has no letter gets ``und`` and 0, as does every text without a model.
    Languages are taken as equally frequent; of equal ones the first in alphabetical order wins.
    """
    if model is None:
        return F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"))
    spark_model = SparkContext.getOrCreate().broadcast(model)

    def score(run: pa.Array) -> pa.Array:
        shared = spark_model.value
        memo = _scorers.get(id(shared))
        if memo is None:
            _scorers.clear()
            memo = _scorers[id(shared)] = tx.Memo(shared.word_scores)
        words, of = _words(run)
        k = len(shared.languages)
        values = tx.values_of(memo(words), "<f8")[0].reshape(-1, k)
        total = np.stack([np.bincount(of, values[:, i], len(run)) for i in range(k)], 1)
        total = np.exp(total - total.max(1, keepdims=True))
        best = total.argmax(1)
        known = pc.fill_null(pc.match_substring_regex(run, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        names = np.where(known, np.array(shared.languages, object)[best], UNKNOWN)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.where(known, total.max(1) / total.sum(1), 0.0))], names=["language", "score"])

    def languages(texts: pa.Array) -> pa.Array:
        return tx.in_runs(score, texts, pa.struct([("language", pa.string()), ("score", pa.float64())]), tx.MEMO_RUN_BYTES)

    return tx.computed(languages, "struct<language:string,score:double>", text)

"""Text quality by a factorisation machine over hashed words, structure statistics and metadata.

A text is a sparse vector: its words by hash, one feature for the range in which each structure
statistic lies, and one for each metadata value. Every feature has a weight and a short factor
vector, and each pair of features adds the product of its factors. The sum over all pairs takes
linear time, since twice that sum is the square of the sum less the sum of squares.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm import texts as tx

WORD_BITS = 15
FACTORS = 8
# Labelled documents that a model is fitted on, at most.
SAMPLE = 6_000
EPOCHS = 12
GROUP = 64
RATE = 0.1
# Penalty on squared weights and factors in each step.
PENALTY = 1e-4

STATISTICS = ("words", "word length", "capitals", "digits", "symbols", "marks", "other letters", "line words",
              "repeated lines", "distinct words")
LEVELS = 24

_CAPITAL, _DIGIT, _SYMBOL, _MARK = (np.isin(np.arange(256), [*set_]) for set_ in (
    range(65, 91), range(48, 58), b"#*$%&|<>{}[]\\^~=_", b".,;:!?'\"()-"))


@dataclass
class Features:
    """Sparse rows end to end: feature ``ids`` with their ``values``, cut at ``bounds``."""

    ids: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def rows(self, which: np.ndarray) -> "Features":
        sizes = np.diff(self.bounds)[which]
        bounds = np.r_[0, np.cumsum(sizes)]
        at = np.repeat(self.bounds[:-1][which] - bounds[:-1], sizes) + np.arange(bounds[-1])
        return Features(self.ids[at], self.values[at], bounds)


def _share_level(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """0 for none, then one level for each doubling of the share from 0.1 percent up."""
    share = part / np.maximum(whole, 1)
    return np.where(share > 0, np.clip(np.floor(np.log2(np.maximum(share, 1e-9) * 1000)) + 2, 1, LEVELS - 1), 0)


def _size_level(size: np.ndarray) -> np.ndarray:
    return np.minimum(np.floor(np.log2(size + 1)), LEVELS - 1)


def features(texts: pa.Array, metadata: np.ndarray) -> Features:
    """The features of whole texts; ``metadata`` has a row of hashes for each text. A null text is empty."""
    b = tx.as_bytes(texts)
    n = len(b)
    starts, ends, of = b.words()
    lower = tx.ASCII_LOWER[b.data]
    words = tx.span_hashes(lower, starts, ends) >> np.uint64(64 - WORD_BITS)
    seen, times = np.unique((of.astype(np.uint64) << np.uint64(WORD_BITS)) | words, return_counts=True)
    text = (seen >> np.uint64(WORD_BITS)).astype(np.int64)
    weight = 1 + np.log(times)
    weight /= np.sqrt(np.bincount(text, weight ** 2, n))[text]

    line_starts, line_ends, line_of = b.spans(b.data != tx.NEWLINE)
    lines = tx.span_hashes(b.data, line_starts, line_ends)
    order = np.lexsort((lines, line_of))
    again = (np.diff(lines[order].view(np.int64)) == 0) & (np.diff(line_of[order]) == 0)
    size, n_words, n_lines = np.diff(b.bounds), np.bincount(of, minlength=n), np.bincount(line_of, minlength=n)
    letters = np.bincount(of, ends - starts, n)
    levels = np.stack([
        _size_level(n_words),
        _size_level(4 * letters / np.maximum(n_words, 1)),
        *[_share_level(b.per_text(table[b.data]), size) for table in (_CAPITAL, _DIGIT, _SYMBOL, _MARK)],
        _share_level(b.per_text(b.data >= 128), size),
        _size_level(n_words / np.maximum(n_lines, 1)),
        _share_level(np.bincount(line_of[order][1:][again], minlength=n), n_lines),
        _share_level(np.bincount(text, minlength=n), n_words)], 1).astype(np.int64)
    structure = (1 << WORD_BITS) + np.arange(len(STATISTICS)) * LEVELS + levels
    known = (1 << WORD_BITS) + len(STATISTICS) * LEVELS
    extra = known + (metadata % np.uint64(width() - known)).astype(np.int64)
    fixed = np.c_[structure, extra]

    sizes = np.bincount(text, minlength=n) + fixed.shape[1]
    bounds = np.r_[0, np.cumsum(sizes)]
    ids, values = np.zeros(bounds[-1], np.int32), np.full(bounds[-1], fixed.shape[1] ** -0.5, np.float32)
    at = (bounds[:-1, None] + np.arange(fixed.shape[1])).ravel()
    is_word = np.ones(bounds[-1], bool)
    is_word[at] = False
    ids[at], ids[is_word] = fixed.ravel(), (seen & np.uint64((1 << WORD_BITS) - 1)).astype(np.int32)
    values[is_word] = weight
    return Features(ids, values, bounds)


def width() -> int:
    """Number of features: hashed words, structure levels, and 1,024 metadata values."""
    return (1 << WORD_BITS) + len(STATISTICS) * LEVELS + 1024


@dataclass
class QualityModel:
    """A constant, and for each feature its weight and its factors (columns)."""

    constant: float
    parameters: np.ndarray

    def margins(self, f: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-odds of each row, with the weighted parameters and the factor sums behind them.

        The products of all pairs add up to half of the squared sum less the sum of squares.
        """
        terms = self.parameters[f.ids] * f.values[:, None]
        sums = np.add.reduceat(terms, f.bounds[:-1], 0)
        squares = np.add.reduceat((terms[:, 1:] ** 2).sum(1), f.bounds[:-1])
        return self.constant + sums[:, 0] + ((sums[:, 1:] ** 2).sum(1) - squares) / 2, terms, sums

    def scores(self, f: Features) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margins(f)[0].astype(np.float64)))


def fit(f: Features, labels: np.ndarray, epochs: int = EPOCHS, seed: int = 11) -> QualityModel:
    """Fit by gradient steps on small groups of rows, with a step size for each parameter."""
    rng = np.random.default_rng(seed)
    start = np.c_[np.zeros(width()), rng.normal(0, 0.05, (width(), FACTORS))].astype(np.float32)
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = QualityModel(float(np.log(share / (1 - share))), start)
    squared = np.full(start.shape, 1e-2, np.float32)
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), GROUP):
            chosen = order[at:at + GROUP]
            part = f.rows(chosen)
            margin, terms, sums = model.margins(part)
            miss = np.repeat(1 / (1 + np.exp(-margin)) - labels[chosen], np.diff(part.bounds)) * part.values
            slope = np.repeat(sums, np.diff(part.bounds), 0) - terms
            slope[:, 0] = 1
            touched, place = np.unique(part.ids, return_inverse=True)
            order_, step = np.argsort(place, kind="stable"), slope * miss[:, None]
            cuts = np.searchsorted(place[order_], np.arange(len(touched)))
            total = np.add.reduceat(step[order_], cuts, 0) + PENALTY * GROUP * model.parameters[touched]
            squared[touched] += total ** 2
            model.parameters[touched] -= RATE * total / np.sqrt(squared[touched])
    return model


def _hashed(metadata: tuple[str, ...]) -> Column:
    """One hash for each metadata column, by its name and value; numbers count by their power of two."""
    return F.array(*[F.xxhash64(F.lit(name), F.col(name)) for name in metadata]) if metadata else F.array().cast("array<bigint>")


def size_range(number: Column) -> Column:
    """The power of two below a number, as a metadata value: near sizes count as the same."""
    return F.floor(F.log2(F.greatest(number.cast("double"), F.lit(0.0)) + 1)).cast("int")


def _metadata(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().view(np.uint64).reshape(len(column), -1) if len(column) else np.zeros((0, 0), np.uint64)


def train(documents: DataFrame, labels: DataFrame, key: str, label: str, text: str = "text",
          metadata: tuple[str, ...] = (), sample: int = SAMPLE) -> QualityModel | None:
    """Fit a model on at most ``sample`` labelled documents, chosen by a hash of their key.

    ``labels`` holds ``key`` and ``label`` (1 for good texts, 0 for bad ones). Null labels and labels
    without a document are left out; a document with both labels counts as one of each. Without any
    labelled document there is no model. The sample's features are gathered in one task, whose size
    the sample bounds, and the model's parameters reach the driver.
    """
    marked = labels.select(F.col(key).alias("key"), F.col(label).cast("double").alias("label")).dropna().distinct()
    chosen = F.broadcast(marked.orderBy(F.xxhash64("key"), "key", "label").limit(sample))
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"), _hashed(metadata).alias("metadata"))
    rows = rows.join(chosen, "key").select(F.xxhash64("key", "text").alias("hash"), "label", "text", "metadata")

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, run in tx.numbered_runs(batch.column("text"), tx.RUN_BYTES):
                f = features(run, _metadata(batch.column("metadata").slice(at, len(run))))
                ids, values = (pa.ListArray.from_arrays(pa.array(f.bounds, pa.int32()), pa.array(x)) for x in (f.ids, f.values))
                yield pa.record_batch([batch.column("hash").slice(at, len(run)), batch.column("label").slice(at, len(run)), ids, values],
                                      names=["hash", "label", "ids", "values"])

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if parts:
            table = pa.Table.from_batches(parts).combine_chunks()
            ids, values = (table[name].combine_chunks() for name in ("ids", "values"))
            f = Features(ids.flatten().to_numpy(), values.flatten().to_numpy(), np.r_[0, np.cumsum(ids.value_lengths().to_numpy())])
            model = fit(f, table["label"].to_numpy())
            yield pa.record_batch([pa.array([model.constant]), pa.array([model.parameters.tobytes()], pa.binary())], names=["constant", "parameters"])

    sparse = rows.mapInArrow(vectors, "hash bigint, label double, ids array<int>, values array<float>")
    # Repeated keys can match more rows than there are labels.
    found = sparse.orderBy("hash", "label").limit(sample).mapInArrow(fitted, "constant double, parameters binary").collect()
    if not found:
        return None
    return QualityModel(found[0]["constant"], np.frombuffer(found[0]["parameters"], np.float32).reshape(width(), -1).copy())


def score(text: Column, model: QualityModel | None, metadata: tuple[str, ...] = ()) -> Column:
    """Probability that a text is good, from its whole text and the metadata columns of the model.

    A null text counts as empty; empty texts are scored by their structure and metadata. Without a
    model every text gets 0.5.
    """
    if model is None:
        return F.lit(0.5)
    shared = SparkContext.getOrCreate().broadcast(model)

    def scores(texts: pa.Array, hashes: pa.Array) -> pa.Array:
        parts = [shared.value.scores(features(run, _metadata(hashes.slice(at, len(run))))) for at, run in tx.numbered_runs(texts, tx.RUN_BYTES)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return tx.computed(scores, "double", text, _hashed(metadata))

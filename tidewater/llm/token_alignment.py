"""Align the tokens of two tokenizers, as needed to carry labels or probabilities between models.

Both tokenizers encode a whole text. Where both have a token that ends at the same byte, right before
a token that starts with a space, the text is cut: these anchors split it into short windows of
token ids. The same few windows make up most texts, so each distinct one is aligned once. Within
a window, the tokens between two neighbouring common ends form a group, and all of its tokens are linked.

Links are counted over the corpus by the documents that hold them. Each run of documents passes on
a distinct link once, so a frequent link takes no more rows than there are runs.
"""

from __future__ import annotations

import hashlib
import math
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater import workspace
from tidewater.llm import texts as tx

MEMO_BYTES = 48 << 20
# A run of documents is one large row, with all of its links.
RUNS_PER_TASK = 8
# The mark that piece models write for a space.
SPACE_MARK = "▁"
MEASURES = ["n_a", "n_b", "n_groups", "n_links"]


def byte_letters() -> dict[str, int]:
    """The byte behind each letter of byte-level vocabularies: printable ones are their own letter."""
    own = [b for b in range(256) if chr(b).isprintable() and b not in (32, 173)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the ranges that start at ``starts``, end to end."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


@dataclass
class Tokens:
    """The tokens of one tokenizer in a run of texts, end to end: ids and the byte at which each ends."""

    ids: np.ndarray
    ends: np.ndarray
    spaced: np.ndarray


class TokenPair:
    """Byte-level tokens (A) and pieces of a sentence model (B) of the same texts.

    No token of either kind reaches across a space between two other characters. So a text has the
    ids of its stretches between such spaces, and each distinct stretch is encoded once.
    """

    def __init__(self, byte_tokenizer: str, piece_model: str) -> None:
        self.a = Tokenizer.from_file(byte_tokenizer)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        letters = byte_letters()
        names = self.a.get_vocab()
        self.a_bytes = [b""] * (max(names.values()) + 1)
        for name, i in names.items():
            self.a_bytes[i] = bytes(letters[c] for c in name) if all(c in letters for c in name) else name.encode()
        self.b_bytes = [bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace(SPACE_MARK, " ").encode()
                        for i, name in ((i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size()))]
        self.a_size, self.b_size = (np.array([len(x) for x in names]) for names in (self.a_bytes, self.b_bytes))
        self.a_spaced, self.b_spaced = (np.array([x[:1] == b" " for x in names]) for names in (self.a_bytes, self.b_bytes))
        a_text, b_text = ([str(i) for i in range(len(names))] for names in (self.a_bytes, self.b_bytes))
        self.words = pa.array([i + end for texts, ends in ((a_text, ",|"), (b_text, ",;")) for end in ends for i in texts], pa.large_binary())
        self.kinds = [pa.array(names, pa.large_binary()) for names in (self.a_bytes, self.b_bytes)]
        self.stretches, self.windows = tx.Memo(self._encode, MEMO_BYTES), tx.Memo(self._align, MEMO_BYTES)

    def _encode(self, stretches: list[bytes]) -> list[bytes]:
        """For each stretch, which starts with a space: numbers of A and B tokens, then the ids of both.

        Where the bytes of either kind differ from the stretch, both numbers are 0.
        """
        texts = [s.decode() for s in stretches]
        a = [self.a.encode(text, add_special_tokens=False).ids for text in texts]
        # The piece model adds the first space itself.
        b = self.b.encode([text[1:] for text in texts], num_threads=1)
        same = np.ones(len(texts), bool)
        given = tx.as_bytes(pa.array(stretches, pa.large_binary()))
        for found, names in zip((a, b), self.kinds):
            bounds = np.r_[0, np.cumsum([len(ids) for ids in found])]
            made = tx.as_bytes(names.take(pa.array(np.fromiter(chain.from_iterable(found), np.int64, bounds[-1]))))
            starts, sizes = made.bounds[bounds[:-1]], np.diff(made.bounds[bounds])
            same &= sizes == np.diff(given.bounds)
            which = np.flatnonzero(same)
            differ = made.data[_ranges(starts[which], sizes[which])] != given.data[_ranges(given.bounds[:-1][which], sizes[which])]
            same[np.repeat(which, sizes[which])[differ]] = False
        return [array("I", [len(x), len(y), *x, *y] if ok else [0, 0]).tobytes() for x, y, ok in zip(a, b, same.tolist())]

    def _align(self, windows: list[bytes]) -> list[bytes]:
        """For each window of ids, packed as by ``_encode``: numbers of groups and links, the links, and the groups as text.

        Both kinds of tokens cover the same bytes of each window, so all windows can be read end to end.
        """
        packed = np.frombuffer(b"".join(windows), "<u4").astype(np.int64)
        at = np.r_[0, np.cumsum([len(w) // 4 for w in windows])]
        n_a, n_b = packed[at[:-1]], packed[at[:-1] + 1]
        a, b = packed[_ranges(at[:-1] + 2, n_a)], packed[_ranges(at[1:] - n_b, n_b)]
        a_ends, b_ends = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        common = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(common, a_ends), np.searchsorted(common, b_ends)
        a_first, b_first = (np.searchsorted(group, np.arange(len(common) + 1)) for group in (a_group, b_group))
        partners = np.diff(b_first)[a_group]
        links = np.repeat(a, partners) << 32 | b[_ranges(b_first[a_group], partners)]
        # Each group reads as its A tokens and then its B tokens, with the mark behind each token.
        words = np.zeros(len(a) + len(b), np.int64)
        a_last, b_last = (np.r_[np.diff(group) > 0, True] for group in (a_group, b_group))
        words[np.arange(len(a)) + b_first[a_group]] = a + a_last * len(self.a_size)
        words[np.arange(len(b)) + a_first[b_group + 1]] = b + b_last * len(self.b_size) + 2 * len(self.a_size)
        text = tx.as_bytes(self.words.take(pa.array(words)))
        a_cuts, b_cuts = np.r_[0, np.cumsum(n_a)], np.r_[0, np.cumsum(n_b)]
        text_cuts, link_cuts = text.bounds[a_cuts + b_cuts].tolist(), np.r_[0, np.cumsum(partners)][a_cuts]
        groups = np.diff(np.searchsorted(a_first, a_cuts))
        heads = np.c_[groups, np.diff(link_cuts)].astype("<u8").tobytes()
        link_bytes, text_bytes, link_cuts = links.astype("<u8").tobytes(), text.data.tobytes(), (8 * link_cuts).tolist()
        return [heads[16 * i:16 * i + 16] + link_bytes[link_cuts[i]:link_cuts[i + 1]] + text_bytes[text_cuts[i]:text_cuts[i + 1]]
                for i in range(len(windows))]

    def encode(self, texts: pa.Array) -> tuple[Tokens, Tokens, np.ndarray]:
        """Both kinds of tokens of all texts, each with a space before it, and the bounds of the texts in bytes.

        Texts that are null or empty have no tokens, nor has a text whose bytes either kind changes.
        """
        b = tx.as_bytes(texts)
        sizes = np.diff(b.bounds)
        bounds = np.r_[0, np.cumsum(sizes + (sizes > 0))]
        data = np.full(bounds[-1], 32, np.uint8)
        data[_ranges(bounds[1:] - sizes, sizes)] = b.data
        after = np.r_[data[1:], 32].astype(np.uint8)
        before = np.r_[32, data[:-1]].astype(np.uint8)
        # The next character must be no white space of any script, nor the mark that means a space.
        solid = ((after > 32) & (after < 127)) | ((after > 0xC2) & ~np.isin(after, [0xE1, 0xE2, 0xE3]))
        cut = (data == 32) & (before != 32) & (before != 0x81) & solid
        cut[bounds[:-1][sizes > 0]] = True
        starts = np.flatnonzero(cut)
        stretches = tx.packed(tx.Bytes(data, bounds), starts, np.r_[starts[1:], len(data)].astype(np.int64), np.ones(len(data), bool))
        packed, at = tx.values_of(self.stretches(stretches), "<u4")
        n_a, n_b = packed[at[:-1]].astype(np.int64), packed[at[:-1] + 1].astype(np.int64)
        text = np.searchsorted(bounds, starts, "right") - 1
        changed = np.bincount(text[n_a == 0], minlength=len(sizes)) > 0
        n_a[changed[text]] = n_b[changed[text]] = 0
        kinds = []
        for first, n, size, spaced in ((at[:-1] + 2, n_a, self.a_size, self.a_spaced), (at[1:] - n_b, n_b, self.b_size, self.b_spaced)):
            ids = packed[_ranges(first, n)]
            length = size[ids]
            inside = np.cumsum(length) - length
            begun = np.cumsum(n) - n
            # Bytes of a stretch count from its start in the run of texts.
            held = np.flatnonzero(n)
            ends = inside + length + np.repeat(starts[held] - inside[begun[held]], n[held])
            kinds.append(Tokens(ids, ends, spaced[ids]))
        return *kinds, bounds

    def split(self, a: Tokens, b: Tokens, bounds: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Cut both rows of tokens at anchors: the packed windows, and the place in bytes where each ends."""
        before = [np.r_[t.spaced[1:], True] | np.isin(t.ends, bounds) for t in (a, b)]
        anchors = np.intersect1d(a.ends[before[0]], b.ends[before[1]], assume_unique=True)
        cuts = [np.r_[0, np.searchsorted(t.ends, anchors, "right")] for t in (a, b)]
        n_a, n_b = np.diff(cuts[0]), np.diff(cuts[1])
        at = np.r_[0, np.cumsum(2 + n_a + n_b)]
        packed = np.zeros(at[-1], "<u4")
        packed[at[:-1]], packed[at[:-1] + 1] = n_a, n_b
        packed[_ranges(at[:-1] + 2, n_a)] = a.ids
        packed[_ranges(at[1:] - n_b, n_b)] = b.ids
        return pa.Array.from_buffers(pa.large_binary(), len(anchors), [None, pa.py_buffer(4 * at), pa.py_buffer(packed)]), anchors


@lru_cache(1)
def token_pair(byte_tokenizer: str, piece_model: str) -> TokenPair:
    return TokenPair(byte_tokenizer, piece_model)


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def align_run(pair: TokenPair, texts: pa.Array) -> dict[str, np.ndarray | list]:
    """Measures and distinct links of each text of a run.

    ``links`` are the run's distinct links and ``held`` the number of its texts with each. Text ``i`` has
    the links ``place[bounds[i]:bounds[i + 1]]``, each ``times`` times.
    """
    a, b, starts = pair.encode(texts)
    windows, ends = pair.split(a, b, starts)
    n = len(texts)
    text = np.searchsorted(starts, ends) - 1
    values, places = pair.windows.distinct(windows)
    known, places = tx.as_bytes(pa.array(values, pa.large_binary())), places.to_numpy()
    begun = known.bounds[:-1]
    heads = known.data[_ranges(begun, np.full(len(values), 16))].view("<i8").reshape(-1, 2)
    linked = known.data[_ranges(begun + 16, 8 * heads[:, 1])].view("<i8")
    found, names = np.unique(linked, return_inverse=True)
    size = heads[places, 1]
    link = names[_ranges((np.cumsum(heads[:, 1]) - heads[:, 1])[places], size)]
    seen, times = np.unique(np.repeat(text, size) * len(found) + link, return_counts=True)
    written = begun + 16 + 8 * heads[:, 1]
    length = (known.bounds[1:] - written)[places]
    listed = memoryview(known.data[_ranges(written[places], length)])
    of, place = np.divmod(seen, max(len(found), 1))
    cuts = np.r_[0, np.cumsum(length)][np.searchsorted(text, np.arange(n + 1))]
    return {
        "n_a": np.diff(np.searchsorted(a.ends, starts, "right")), "n_b": np.diff(np.searchsorted(b.ends, starts, "right")),
        "n_groups": np.bincount(text, heads[places, 0], n).astype(np.int64), "n_links": np.bincount(text, heads[places, 1], n).astype(np.int64),
        "groups_sha256": [hashlib.sha256(listed[lo:hi - 1]).hexdigest() if hi > lo else "" for lo, hi in zip(cuts[:-1].tolist(), cuts[1:].tolist())],
        "links": found, "held": np.bincount(place, minlength=len(found)),
        "bounds": np.searchsorted(of, np.arange(n + 1)), "place": place, "times": times}


def align(documents: DataFrame, byte_tokenizer: str, piece_model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Align the tokens of each document and rate its links by their frequency in the corpus.

    One row for each row of ``documents``: its ``key``; the numbers of tokens, groups and links;
    ``n_best``, its links that no other link of the same A token beats in documents; ``count_sum``, the
    documents that hold a link, summed over its links; and a digest of its groups. Texts that are
    null or empty, or that a tokenizer changes, have zeros and an empty digest. Keys may be null or
    repeated, since rows are told apart by their place; other columns are ignored. A long text is
    aligned whole, so a worker needs room for the tokens of the longest one.
    """
    kind = documents.schema[key].dataType.simpleString()

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = token_pair(byte_tokenizer, piece_model)
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at, run in tx.numbered_runs(batch.column("text"), tx.RUN_BYTES):
                r = align_run(pair, run)
                n, one = len(run), np.array([0, len(run)])
                keys = batch.column("key").slice(at, n)
                yield pa.record_batch({
                    "run": pa.array([number]), "key": pa.ListArray.from_arrays(pa.array(one, pa.int32()), keys),
                    **{name: _lists(r[name], one) for name in MEASURES}, "groups_sha256": pa.array([r["groups_sha256"]]),
                    **{name: _lists(r[name], np.array([0, len(r[name])])) for name in ("links", "held")},
                    **{name: _lists(r[name].astype(np.int32), np.array([0, len(r[name])])) for name in ("bounds", "place", "times")}})
                number += 1

    measures = ", ".join(f"{name} array<bigint>" for name in MEASURES)
    stored = workspace.checkpoint(documents.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        runs, f"run bigint, key array<{kind}>, {measures}, groups_sha256 array<string>, links array<bigint>, held array<bigint>, "
              "bounds array<int>, place array<int>, times array<int>"))
    links = stored.select("run", F.posexplode(F.arrays_zip("links", "held")).alias("at", "of")).select(
        "run", "at", F.col("of.links").alias("link"), F.col("of.held").alias("held"))
    counts = links.groupBy("link").agg(F.sum("held").alias("count"))
    # One A token has at most as many links as B has ids.
    most = F.max("count").over(Window.partitionBy(F.shiftright("link", 32)))
    rated = counts.select("link", "count", (F.col("count") == most).alias("best"))
    # Tasks follow from the number of runs, so none holds more of them however large the corpus is.
    tasks = max(documents.sparkSession.sparkContext.defaultParallelism, math.ceil(stored.count() / RUNS_PER_TASK))
    rated = links.select("run", "at", "link").join(rated, "link").select("run", "at", "count", "best").repartition(tasks, "run").groupBy("run").agg(
        F.sort_array(F.collect_list(F.struct("at", "count", "best"))).alias("rated"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                r = {name: batch.column(name).slice(i, 1).flatten() for name in batch.schema.names if name != "run"}
                bounds, place, times = (r[name].to_numpy() for name in ("bounds", "place", "times"))
                count = r["rated"].field("count").to_numpy() if len(place) else np.zeros(0, np.int64)
                best = r["rated"].field("best").to_numpy(zero_copy_only=False) if len(place) else np.zeros(0, bool)
                total = [np.r_[0, np.cumsum(times * x[place])] for x in (best.astype(np.int64), count)]
                n_best, count_sum = (pa.array(t[bounds[1:]] - t[bounds[:-1]], pa.int64()) for t in total)
                yield pa.record_batch([r["key"], *[r[name] for name in MEASURES], n_best, count_sum, r["groups_sha256"]],
                                      names=["key", *MEASURES, "n_best", "count_sum", "groups_sha256"])

    measures = ", ".join(f"{name} bigint" for name in MEASURES)
    whole = stored.drop("links", "held").repartition(tasks, "run").join(rated, "run", "left")
    out = whole.mapInArrow(rows, f"key {kind}, {measures}, n_best bigint, count_sum bigint, groups_sha256 string")
    return out.withColumnRenamed("key", key)

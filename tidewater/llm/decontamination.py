"""Find benchmark passages in documents with spaced-seed hashing.

A mask such as ``11011011`` hashes eight consecutive words but ignores those under a 0, so a
passage still collides with its copy after some words were replaced. The seeds of the benchmark
are looked up at every word of every document; around each hit, the document and the benchmark
item are laid side by side and the words that agree are counted.

Scripts that put no spaces between words, such as Chinese, Japanese and Thai, are read character by
character; a character counts as part of a word. Items too short for seeds are looked up whole.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm import texts as tx

MASKS = ("11011011", "10110111", "11101101")
SPAN = len(MASKS[0])
MIN_SHARE = 0.6
# So many agreeing words in one passage are a copy, however long the rest of the item is.
MIN_PASSAGE = 13
# A word counts as overlap if most words around it, itself included, agree as well.
AROUND, AGREE = 5, 3
# Pieces of a copy belong to one passage if at most this many words were inserted or dropped between them.
SHIFT = 5
# The benchmark is searched in blocks of this many words: about 60 MB in each task.
BLOCK_WORDS = 1_000_000
# Scripts without spaces: the first two bytes of their characters (from, to) and a character's part of a word.
UNSPACED = ((0xE380, 0xEA00, 0.5), (0xEFA4, 0xEFAC, 0.5), (0xF0A0, 0xF0B4, 0.5),  # Han and kana
            (0xE0B8, 0xE0C0, 0.25), (0xE180, 0xE183, 0.25), (0xE19E, 0xE1A0, 0.25))  # Thai, Lao, Tibetan, Burmese, Khmer
UNSPACED_CHARACTER = re.compile("[\u0e00-\u0fff\u1000-\u10bf\u1780-\u17ff\u3000-\u9fff\uf900-\ufaff\U00020000-\U00033fff]")


def seeds(words: np.ndarray, text: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the words under the 1s of ``mask`` for every window within a text, and its first word."""
    count = len(words) - len(mask) + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.full(count, int(mask, 2), np.uint64)
    for k, bit in enumerate(mask):
        if bit == "1":
            total = tx.mix(total + words[k:count + k]) if k == 0 else total * np.uint64(0x9E3779B97F4A7C15) + words[k:count + k]
    first = np.flatnonzero(text[:count] == text[len(mask) - 1:])
    return tx.mix(total[first]), first


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, A-Z in lower case, the text each belongs to and what it counts.

    A character of a script without spaces is a word here, which counts as a part of one.
    """
    b = tx.as_bytes(texts)
    b.data = tx.ASCII_LOWER[b.data]
    starts, ends, text = b.words()
    lead = np.flatnonzero(b.data[:-2] >= 0xE0)
    code = b.data[lead].astype(np.int64) << 8 | b.data[lead + 1]
    part = np.select([(lo <= code) & (code < hi) for lo, hi, _ in UNSPACED], [p for *_, p in UNSPACED], 0.0)
    lead, part = lead[part > 0], part[part > 0]
    if not len(lead):
        return tx.span_hashes(b.data, starts, ends), text, np.ones(len(starts))
    cut = np.zeros(len(b.data) + 1, bool)
    cut[lead] = cut[np.minimum(lead + 3 + (b.data[lead] >= 0xF0), len(b.data))] = True
    cut[starts] = False
    cut = np.flatnonzero(cut[:-1] & ~tx.WHITE[b.data])
    starts, ends = np.sort(np.r_[starts, cut]), np.sort(np.r_[ends, cut])
    counts = np.ones(len(starts))
    counts[np.searchsorted(starts, lead)] = part
    return tx.span_hashes(b.data, starts, ends), b.text_of(starts), counts


def longest_passage(agree: np.ndarray, counts: np.ndarray) -> float:
    """Most agreeing words in one stretch of an item; single replaced words do not end a stretch."""
    dense = np.convolve(agree, np.ones(AROUND, int), "same") >= AGREE
    edges = np.flatnonzero(np.diff(np.r_[0, dense, 0]))
    total = np.r_[0, np.cumsum(agree * counts)]
    return float((total[edges[1::2]] - total[edges[::2]]).max(initial=0.0))


@dataclass
class Index:
    """A block of the benchmark: its items' words, its sorted seeds and, by length, its short items' sorted hashes."""

    ids: pa.Array
    words: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray
    seeds: np.ndarray
    at: np.ndarray
    near: np.ndarray
    short: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, ids: pa.Array, texts: pa.Array) -> Index:
        words, text, counts = hashed_words(texts)
        length = np.bincount(text, minlength=len(texts))
        is_short = np.bincount(text, counts, minlength=len(texts)) < SPAN
        short = {}
        for n in np.unique(length[is_short & (length > 0)]).tolist():
            whole, first = tx.gram_hashes(words, text, n)
            of = text[first]
            own = is_short[of] & (length[of] == n)
            by = np.argsort(whole[own])
            short[n] = whole[own][by], of[own][by]
        found = [seeds(words, text, mask) for mask in MASKS]
        keys, at = (np.concatenate(x) for x in zip(*found))
        keys, at = keys[~is_short[text[at]]], at[~is_short[text[at]]]
        order = np.argsort(keys)
        near = np.zeros(1 << 20, bool)
        near[keys >> np.uint64(44)] = True
        return cls(ids, words, counts, np.searchsorted(text, np.arange(len(ids) + 1)), keys[order], at[order], near, short)

    def hits(self, words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a word of the documents and a word of the benchmark at which a seed agrees."""
        here, there = [], []
        for mask in MASKS:
            keys, first = seeds(words, text, mask)
            maybe = self.near[keys >> np.uint64(44)]
            keys, first = keys[maybe], first[maybe]
            lo, hi = np.searchsorted(self.seeds, keys, "left"), np.searchsorted(self.seeds, keys, "right")
            n = hi - lo
            here.append(np.repeat(first, n))
            there.append(self.at[np.repeat(lo - np.cumsum(n) + n, n) + np.arange(n.sum())])
        return np.concatenate(here), np.concatenate(there)

    def whole_items(self, words: np.ndarray, text: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of a text and a short item whose words it has in a row."""
        out = set()
        for n, (known, items) in self.short.items():
            keys, first = tx.gram_hashes(words, text, n)
            lo, hi = np.searchsorted(known, keys, "left"), np.searchsorted(known, keys, "right")
            for doc, a, b in set(zip(*(x[lo < hi].tolist() for x in (text[first], lo, hi)))):
                out.update((doc, i) for i in items[a:b].tolist())
        return out

    def overlaps(self, texts: pa.Array) -> list[list[tuple[int, float, float]]]:
        """For each text, the items found in it, the share of their words that it has and those in the longest passage."""
        words, text, _ = hashed_words(texts)
        ends = np.searchsorted(text, np.arange(len(texts)), "right")
        begins = np.searchsorted(text, np.arange(len(texts)), "left")
        here, there = self.hits(words, text)
        item = np.searchsorted(self.bounds, there, "right") - 1
        covered: dict[tuple[int, int], np.ndarray] = {key: np.ones(1, bool) for key in self.whole_items(words, text)}
        longest: dict[tuple[int, int], float] = {}
        last, place = (-1, -1, 0), np.zeros(0, bool)
        for doc, i, start in np.unique(np.stack([text[here], item, here - (there - self.bounds[item])], 1), axis=0):
            own = self.words[self.bounds[i]:self.bounds[i + 1]]
            lo, hi = max(start, begins[doc]), min(start + len(own), ends[doc])
            agree = np.zeros(len(own), bool)
            agree[lo - start:hi - start] = words[lo:hi] == own[lo - start:hi - start]
            agree &= np.convolve(agree, np.ones(AROUND, int), "same") >= AGREE
            key = int(doc), int(i)
            covered[key] = covered[key] | agree if key in covered else agree
            place = place | agree if last[:2] == key and start - last[2] <= SHIFT else agree
            last = *key, start
            if np.count_nonzero(place) > longest.get(key, 0):
                longest[key] = max(longest.get(key, 0), longest_passage(place, self.counts[self.bounds[i]:self.bounds[i + 1]]))
        out: list[list[tuple[int, float, float]]] = [[] for _ in range(len(texts))]
        for (doc, i), agree in sorted(covered.items()):
            out[doc].append((i, float(agree.mean()), longest.get((doc, i), 0)))
        return out


def _blocks(benchmark: DataFrame, item_id: str, text: str, block_words: int) -> Iterator[Index]:
    ids, texts, size = [], [], 0
    kind = benchmark.select(item_id).limit(0).toArrow().schema.field(0).type
    for row in benchmark.select(F.col(item_id).alias("id"), F.col(text).alias("text")).toLocalIterator():
        ids.append(row["id"])
        texts.append(row["text"])
        size += len((row["text"] or "").split()) + len(UNSPACED_CHARACTER.findall(row["text"] or ""))
        if size >= block_words:
            yield Index.of(pa.array(ids, kind), pa.array(texts, pa.string()))
            ids, texts, size = [], [], 0
    if ids:
        yield Index.of(pa.array(ids, kind), pa.array(texts, pa.string()))


def _lookup(shared: Broadcast, min_share: float, min_passage: int) -> Callable[[pa.Array], pa.Array]:
    def overlaps(texts: pa.Array) -> pa.Array:
        index = shared.value
        found = [[(i, s) for i, s, n in row if s >= min_share or n >= min_passage] for run in tx.runs(texts) for row in index.overlaps(run)]
        flat = [x for row in found for x in row]
        entries = pa.StructArray.from_arrays(
            [index.ids.take(pa.array([i for i, _ in flat], pa.int64())), pa.array([s for _, s in flat], pa.float64())],
            names=["item", "share"])
        return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum([len(row) for row in found])], pa.int32()), entries)

    return overlaps


def find_overlaps(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", min_share: float = MIN_SHARE, into: str = "overlaps",
                  block_words: int = BLOCK_WORDS, min_passage: int = MIN_PASSAGE) -> DataFrame:
    """``docs`` with an array column of the benchmark items found in each text.

    An entry has the item's id (``item``) and the ``share`` of its words that the text has in
    place. An item is found if that is ``min_share`` at least, or if ``min_passage`` of its words
    agree in one passage. Case of A-Z is ignored; words inserted or dropped in a copy split it
    into pieces, whose words add up. Null and blank texts have no overlaps. Items of
    fewer than eight words are found where all their words stand in a row, so an item of one common
    word is found in most texts; whether that matters is for the benchmark's owner to say.
    Repeated items are reported each. A larger benchmark takes more blocks, not more memory.
    """
    item_type = f"array<struct<item:{benchmark.schema[item_id].dataType.simpleString()},share:double>>"
    columns = [
        tx.computed(_lookup(docs.sparkSession.sparkContext.broadcast(index), min_share, min_passage), item_type, F.col(text))
        for index in _blocks(benchmark, item_id, item_text, block_words)]
    return docs.withColumn(into, reduce(F.concat, columns) if columns else F.array().cast(item_type))

"""Byte-level BPE encoding by dynamic programming over prefixes.

Whatever follows, the BPE encoding of a byte prefix ends in one certain token. It is the only
token that ends there and forms a valid pair with the last token of the shorter prefix before it.
Storing that token for every prefix gives the encoding by walking back from the end. It makes
appending exact, and an edit changes only the entries near it.

A pair of tokens is valid if BPE leaves them as they are. That is decided by undoing their merges
along the border, latest first, and looking for a merge across it that would have come earlier.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column

from tidewater.llm import texts as tx
from tidewater.llm.pieces import Lookup, Trie, read_ranks

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NEVER = np.int64(1) << 40


def last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[int, int]:
    """The two tokens whose merge makes ``token``; a single byte is its own two parts."""
    parts = [token[i:i + 1] for i in range(len(token))]
    while len(parts) > 2:
        at = min(range(len(parts) - 1), key=lambda i: ranks.get(parts[i] + parts[i + 1], len(ranks)))
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return ranks[parts[0]], ranks[parts[-1]]


class Codec:
    """Encoder and decoder of one rank file."""

    def __init__(self, path: str, split: str = SPLIT) -> None:
        ranks = read_ranks(path)
        self.split = regex.compile(split)
        self.size = max(ranks.values()) + 1
        self.trie = Trie(ranks)
        self.longest = max(map(len, ranks))
        parts = np.array([last_merge(token, ranks) for token in ranks])
        ids = np.fromiter(ranks.values(), np.int64)
        self.left, self.right, self.length = (np.zeros(self.size, np.int64) for _ in range(3))
        self.left[ids], self.right[ids] = parts.T
        self.length[ids] = [len(token) for token in ranks]
        merged = self.length[ids] > 1
        self.merge = Lookup((parts[:, 0] * self.size + parts[:, 1])[merged].astype(np.uint64), ids[merged])
        vocabulary = [b""] * self.size
        for token, i in ranks.items():
            vocabulary[i] = token
        self.vocabulary = pa.array(vocabulary, pa.large_binary())
        self.memo = tx.Memo(self.encode_pieces)

    def valid(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether BPE keeps each pair of neighbouring tokens."""
        ok = np.ones(len(a), bool)
        live, limit = np.arange(len(a)), np.full(len(a), _NEVER)
        while len(live):
            across = self.merge(a * self.size + b)
            broken = (across >= 0) & (across < limit)
            ok[live[broken]] = False
            from_a = a > b
            whole_a, whole_b = self.right[a] == a, self.left[b] == b
            done = broken | (whole_a & whole_b)
            from_a = np.where(from_a, ~whole_a, whole_b)
            limit = np.where(from_a, a, b + 1)
            a, b = np.where(from_a, self.right[a], a), np.where(from_a, b, self.left[b])
            go = ~done
            live, a, b, limit = live[go], a[go], b[go], limit[go]
        return ok

    def last_tokens(self, strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The last token of every prefix of each string, laid end to end, and the strings' bounds."""
        found, bounds = self.trie.matches(strings)
        first = np.zeros(bounds[-1] + 1, bool)
        first[bounds] = True
        last = np.full(bounds[-1], -1, np.int64)
        for step in found.by_end():
            start, end, token = found.start[step], found.end[step], found.piece[step]
            ok = first[start]
            inner = np.flatnonzero(~ok)
            ok[inner] = self.valid(last[start[inner] - 1], token[inner])
            last[end[ok] - 1] = token[ok]
        return last, bounds

    def encode_pieces(self, strings: list[bytes]) -> list[bytes]:
        """Token ids of each string, packed as little-endian unsigned 32-bit integers."""
        last, bounds = self.last_tokens(strings)
        string, at, rounds = np.arange(len(strings)), bounds[1:], []
        while True:
            more = at > bounds[string]
            string, at = string[more], at[more]
            if not len(string):
                break
            token = last[at - 1]
            rounds.append((string, token))
            at = at - self.length[token]
        if not rounds:
            return [b""] * len(strings)
        string, token = (np.concatenate(x[::-1]) for x in zip(*rounds))
        packed = token[np.argsort(string, kind="stable")].astype("<u4").tobytes()
        cuts = (4 * np.r_[0, np.cumsum(np.bincount(string, minlength=len(strings)))]).tolist()
        return [packed[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Packed token ids of whole texts, split by the pattern first; a null text has none."""
        pieces = [self.split.findall(text) if text else [] for text in texts.to_pylist()]
        flat = pa.array([p for found in pieces for p in found], pa.string()).cast(pa.binary())
        ids, bounds = tx.values_of(self.memo(flat), "<u4")
        cuts = 4 * bounds[np.r_[0, np.cumsum([len(found) for found in pieces])].astype(np.int64)]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(cuts), pa.py_buffer(ids)])

    def decode(self, packed: pa.Array) -> pa.Array:
        """The bytes of packed token ids."""
        ids, bounds = tx.values_of(packed, "<u4")
        b = tx.as_bytes(self.vocabulary.take(pa.array(ids)))
        return pa.Array.from_buffers(pa.large_binary(), len(packed), [None, pa.py_buffer(b.bounds[bounds]), pa.py_buffer(np.ascontiguousarray(b.data))])


class Prefixes:
    """A growing or edited byte string with the last token of each of its prefixes.

    The bytes are one piece: they are not split by a pattern.
    """

    def __init__(self, codec: Codec, data: bytes = b"") -> None:
        self.codec, self.data, self.last = codec, b"", []
        self.replace(0, 0, data)

    def append(self, data: bytes) -> None:
        self.replace(len(self.data), len(self.data), data)

    def replace(self, start: int, end: int, data: bytes) -> None:
        """Put ``data`` in the place of ``[start, end)`` and renew the entries that this changes.

        An entry depends on the bytes and entries of one longest token before it. Once that many
        entries after the edit have come out as they were, all later ones stay.
        """
        old, shift = self.last, len(data) - (end - start)
        self.data = self.data[:start] + data + self.data[end:]
        self.last = old[:start]
        same = 0
        for at in range(start, len(self.data)):
            self.last.append(self._token(at + 1))
            settled = at - shift
            same = same + 1 if at >= start + len(data) and old[settled] == self.last[at] else 0
            if same >= self.codec.longest:
                self.last += old[settled + 1:]
                break

    def _token(self, end: int) -> int:
        begin = max(0, end - self.codec.longest)
        found, _ = self.codec.trie.matches([self.data[i:end] for i in range(begin, end)])
        widths = np.r_[0, np.cumsum(np.arange(end - begin, 0, -1))]
        whole = np.isin(found.start, widths) & np.isin(found.end, widths)
        whole &= np.searchsorted(widths, found.end) - np.searchsorted(widths, found.start) == 1
        token = found.piece[whole]
        start = end - self.codec.length[token]
        ok = start == 0
        inner = np.flatnonzero(~ok)
        ok[inner] = self.codec.valid(np.array([self.last[i - 1] for i in start[inner]], np.int64), token[inner])
        return int(token[ok][0])

    def tokens(self) -> list[int]:
        out, at = [], len(self.data)
        while at:
            out.append(self.last[at - 1])
            at -= int(self.codec.length[out[-1]])
        return out[::-1]


@lru_cache(2)
def codec(path: str) -> Codec:
    return Codec(path)


def encode_text(text: Column, ranks: str) -> Column:
    """Binary column of the text's token ids, each a little-endian unsigned 32-bit integer.

    ``ranks`` is the path of the rank file, readable on every executor. Null and empty texts
    give an empty value.
    """
    def encode(texts: pa.Array) -> pa.Array:
        return tx.in_runs(codec(ranks).encode, texts, pa.binary())

    return tx.computed(encode, "binary", text)


def encode_and_decode(text: Column, ranks: str) -> Column:
    """Struct of the text's packed token ``ids`` and the ``decoded`` bytes of these ids, from one Python step."""
    kind = pa.struct([("ids", pa.binary()), ("decoded", pa.binary())])

    def both(run: pa.Array) -> pa.Array:
        ids = codec(ranks).encode(run)
        return pa.StructArray.from_arrays([ids.cast(pa.binary()), codec(ranks).decode(ids).cast(pa.binary())], fields=list(kind))

    return tx.computed(lambda texts: tx.in_runs(both, texts, kind), "struct<ids:binary,decoded:binary>", text)


def decode_ids(ids: Column, ranks: str) -> Column:
    """The bytes that packed token ids stand for, as a binary column; null counts as no ids."""
    def decode(packed: pa.Array) -> pa.Array:
        return tx.in_runs(codec(ranks).decode, packed, pa.binary())

    return tx.computed(decode, "binary", ids)

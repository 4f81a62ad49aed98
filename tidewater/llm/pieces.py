"""Find every piece of a fixed vocabulary inside many short byte strings at once."""

from __future__ import annotations

import base64
from dataclasses import dataclass

import numpy as np
from pyarrow import fs

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def read_ranks(path: str) -> dict[bytes, int]:
    """Pieces and their ids from a rank file: a base64 piece and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


class Lookup:
    """Numbers by 64-bit key, for whole arrays of keys; absent keys give -1."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(keys)
        self.keys, self.values = keys[order].astype(np.uint64), values[order]
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.slot(self.keys)] = True

    @staticmethod
    def slot(keys: np.ndarray) -> np.ndarray:
        return (keys * _SPREAD) >> np.uint64(42)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        keys = keys.astype(np.uint64)
        out = np.full(len(keys), -1, np.int64)
        near = np.flatnonzero(self.maybe[self.slot(keys)])
        at = np.searchsorted(self.keys, keys[near])
        at[at == len(self.keys)] = 0
        hit = self.keys[at] == keys[near]
        out[near[hit]] = self.values[at[hit]]
        return out


@dataclass
class Matches:
    """Occurrences of pieces in strings laid end to end, ordered by how far into a string they end."""

    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    steps: np.ndarray

    def by_end(self):
        """Slices of the occurrences that end after 1, 2, ... bytes of their string."""
        return (slice(a, b) for a, b in zip(self.steps, self.steps[1:]) if a < b)


class Trie:
    """The pieces of a vocabulary as a trie that all positions of a text walk together."""

    def __init__(self, pieces: dict[bytes, int]) -> None:
        # The first two steps, which every position takes, read a dense table.
        nodes = {b"": 0}
        keys, children = [], []
        for piece in sorted(pieces, key=len):
            for n in range(1, len(piece) + 1):
                if piece[:n] not in nodes:
                    nodes[piece[:n]] = len(nodes)
                    keys.append(nodes[piece[:n - 1]] << 8 | piece[n - 1])
                    children.append(nodes[piece[:n]])
        self.shallow = np.full(257 << 8, -1, np.int64)
        near = [i for i, key in enumerate(keys) if key < len(self.shallow)]
        self.shallow[[keys[i] for i in near]] = [children[i] for i in near]
        self.next = Lookup(np.array(keys, np.uint64), np.array(children, np.int64))
        self.piece = np.full(len(nodes), -1, np.int64)
        self.piece[[nodes[p] for p in pieces]] = list(pieces.values())

    def matches(self, strings: list[bytes]) -> tuple[Matches, np.ndarray]:
        """All occurrences of pieces, and the bounds of the strings laid end to end."""
        bounds = np.r_[0, np.cumsum([len(s) for s in strings])].astype(np.int64)
        data = np.frombuffer(b"".join(strings), np.uint8).astype(np.int64)
        stop = np.repeat(bounds[1:], np.diff(bounds))
        begin = np.repeat(bounds[:-1], np.diff(bounds))
        at, node, length = np.arange(len(data)), np.zeros(len(data), np.int64), 0
        found = []
        while len(at):
            step = node << 8 | data[at + length]
            node = self.shallow[step] if length < 2 and step.max() < len(self.shallow) else self.next(step)
            length += 1
            alive = node >= 0
            at, node = at[alive], node[alive]
            piece = self.piece[node]
            hit = piece >= 0
            found.append((at[hit], at[hit] + length, piece[hit]))
            inside = at + length < stop[at]
            at, node = at[inside], node[inside]
        start, end, piece = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, np.int64)] * 3
        depth = end - begin[start] if len(start) else end
        order = np.argsort(depth, kind="stable")
        steps = np.r_[0, np.cumsum(np.bincount(depth))] if len(depth) else np.zeros(1, int)
        return Matches(start[order], end[order], piece[order], steps), bounds


def shared_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI or an absolute path, as Spark writes them."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)

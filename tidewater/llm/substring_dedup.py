"""Remove long byte strings that occur earlier in the corpus, with a hash-compared suffix sort.

Suffixes that share their first ``LENGTH`` bytes are neighbours in suffix order. To sort them on
many machines, each string of that length is filed under one anchor: of all its ``GRAM``-byte
substrings, the one with the smallest hash. Equal strings have equal anchors at equal places, so
only suffixes around an anchor that occurs twice are sorted, together with the others of that
anchor. The sort is a mergesort that compares two suffixes by their longest common extension,
found by binary search over prefix hashes. Neighbours that seem equal are compared byte by byte.

A passage that many documents share has anchors in all of them. Their strings are dealt by the place of
the anchor within the string, and by the bytes around it that all strings with such a place share. So
they are sorted in many tasks, and only among strings that agree in most of their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater import workspace
from tidewater.llm import texts as tx

LENGTH = 100
GRAM = 32
# Suffixes sorted at once in a task, unless one anchor has more.
CONTEXTS = 50_000
# The strings of an anchor with more contexts are dealt into up to so many parts.
PARTS = 8


def anchors(b: tx.Bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all strings of ``LENGTH`` bytes within a text.

    Gives each anchor's hash, its place, and the first and last start of the strings filed under it.
    """
    n, width = len(b.data), LENGTH - GRAM + 1
    room = np.maximum(np.diff(b.bounds) - LENGTH + 1, 0)
    starts = np.repeat(b.bounds[:-1] - np.cumsum(room) + room, room) + np.arange(room.sum())
    if not len(starts):
        return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
    at = np.arange(n - GRAM + 1)
    grams = tx.span_hashes(b.data, at, at + GRAM)
    bits = np.uint64(int(n).bit_length())
    ranked = (grams >> bits << bits) | at.astype(np.uint64)
    blocks = np.full(-(-len(ranked) // width) * width, np.iinfo(np.uint64).max)
    blocks[:len(ranked)] = ranked
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    chosen = (np.minimum(behind[starts], ahead[starts + width - 1]) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.r_[True, (chosen[1:] != chosen[:-1]) | (starts[1:] != starts[:-1] + 1)])
    last = np.r_[first[1:], len(starts)] - 1
    return grams[chosen[first]], chosen[first], starts[first], starts[last]


class Extensions:
    """Longest common extensions of suffixes of one byte string, from prefix hashes."""

    def __init__(self, data: np.ndarray) -> None:
        self.data = np.r_[data, np.zeros(LENGTH, np.uint8)]
        self.up, self.down = tx.powers(1 << max(16, len(self.data).bit_length()))
        self.prefix = np.r_[np.uint64(0), np.cumsum(tx.BYTE_VALUES[self.data] * self.up[:len(self.data)])]

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.prefix[a + length] - self.prefix[a]) * self.down[a] == (self.prefix[b + length] - self.prefix[b]) * self.down[b]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal bytes at the start of both suffixes, ``LENGTH`` at most."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), LENGTH)
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.equal(a, b, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def compare(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """-1, 0 or 1 as the first ``LENGTH`` bytes of suffix ``a`` order before, like or after ``b``."""
        out = np.zeros(len(a), np.int64)
        differ = np.flatnonzero(~self.equal(a, b, LENGTH))
        a, b = a[differ], b[differ]
        n = self.common(a, b)
        out[differ] = np.sign(self.data[a + n].astype(np.int64) - self.data[b + n])
        return out


def sort_suffixes(text: Extensions, starts: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Order of ``starts`` in which the suffixes of each group are sorted; equal ones keep their order.

    ``group`` must ascend. All groups are merged side by side, in runs of doubling width.
    """
    order = np.arange(len(starts))
    begin = np.searchsorted(group, group)
    end = np.searchsorted(group, group, "right")
    width = 1
    while True:
        at = np.flatnonzero(end - begin > width)
        if not len(at):
            return order
        run = (at - begin[at]) // width
        other = begin[at] + (run ^ 1) * width
        low, high = np.zeros(len(at), np.int64), np.clip(end[at] - other, 0, width)
        right = (run & 1).astype(bool)
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            sign = text.compare(starts[order[other[open_] + middle]], starts[order[at[open_]]])
            before = (sign < 0) | ((sign == 0) & right[open_])
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
        place = begin[at] + run // 2 * 2 * width + (at - begin[at]) % width + low
        merged = order.copy()
        merged[place] = order[at]
        order, width = merged, 2 * width


def _spans(names: pa.Array, begin: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([names, pa.array(begin), pa.array(end)], names=["name", "begin", "end"])


def merge_copies(contexts: pa.Table) -> tuple[pa.Table, pa.RecordBatch]:
    """The first of all equal contexts, and the parts of texts that the others cover.

    All strings of a later copy occur in the first one, so it needs no sort. Rows come in the order
    of anchor, document and place, and those left keep it.
    """
    contexts = contexts.combine_chunks()
    first, place = contexts["first"].to_numpy(), contexts["place"].to_numpy()
    text = contexts["context"].combine_chunks()
    b = tx.as_bytes(text)
    size = np.diff(b.bounds)
    key = tx.mix(contexts["anchor"].to_numpy().view(np.uint64)) + tx.span_hashes(b.data, b.bounds[:-1], b.bounds[1:]) + (place - first).astype(np.uint64)
    _, original, of = np.unique(key, return_index=True, return_inverse=True)
    copy = original[of] != np.arange(len(key))
    later = np.flatnonzero(copy)
    same = [a == c for at in range(0, len(later), 10_000) for a, c in zip(*(text.take(pa.array(rows[at:at + 10_000])).to_pylist() for rows in (later, original[of[later]])))]
    copy[later] = same
    return contexts.filter(pa.array(~copy)), _spans(contexts["name"].combine_chunks().filter(pa.array(copy)), first[copy], (first + size)[copy])


def repeated(contexts: pa.Table) -> pa.RecordBatch:
    """Parts of texts covered by strings that occur earlier, from whole groups of equal anchors.

    Rows come in the order of anchor, document and place, without copies.
    """
    anchor = contexts["anchor"].to_numpy()
    first, place = contexts["first"].to_numpy(), contexts["place"].to_numpy()
    b = tx.as_bytes(contexts["context"].combine_chunks())
    size = np.diff(b.bounds)
    rows = np.arange(len(size))

    count = size[rows] - LENGTH + 1
    row = np.repeat(rows, count)
    step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    starts, back = b.bounds[row] + step, (place - first)[row] - step
    order = np.lexsort((row, back, anchor[row]))
    row, starts, back, step = row[order], starts[order], back[order], step[order]
    group = np.cumsum(np.r_[0, (np.diff(anchor[row]) != 0) | (np.diff(back) != 0)]) if len(row) else row
    extensions = Extensions(b.data)
    order = sort_suffixes(extensions, starts, group)
    a, c = order[:-1], order[1:]
    same = np.flatnonzero((group[a] == group[c]) & extensions.equal(starts[a], starts[c], LENGTH)) if len(order) else order
    ahead = np.arange(LENGTH)
    for at in range(0, len(same), 100_000):
        part = same[at:at + 100_000]
        real = (b.data[starts[a[part]][:, None] + ahead] == b.data[starts[c[part]][:, None] + ahead]).all(1)
        same[at:at + 100_000] = np.where(real, part, -1)
    later = c[same[same >= 0]]

    found = np.sort(np.r_[row[later] * (1 << 32) + step[later]])
    cut = np.r_[True, np.diff(found) != 1] if len(found) else np.zeros(0, bool)
    lo, hi = found[cut], found[np.r_[cut[1:], True]] if len(found) else found
    owner = lo >> 32
    names = contexts["name"].combine_chunks().take(pa.array(owner))
    return _spans(names, first[owner] + (lo & 0xFFFFFFFF), first[owner] + (hi & 0xFFFFFFFF) + LENGTH)


def _resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated parts of texts from contexts in the order of their anchors.

    Copies are merged as they come, so an anchor takes the memory of its different contexts.
    """
    held, rows, most = [], 0, CONTEXTS
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= most:
            table, copies = merge_copies(pa.Table.from_batches(held))
            yield copies
            anchor = table["anchor"].to_numpy()
            whole = int(np.searchsorted(anchor, anchor[-1]))
            if whole:
                yield repeated(table.slice(0, whole))
            held, rows = table.slice(whole).to_batches(), len(table) - whole
            most = max(CONTEXTS, 2 * rows)
    if rows:
        table, copies = merge_copies(pa.Table.from_batches(held))
        yield copies
        yield repeated(table)


def _anchor_hashes(texts: pa.Array) -> pa.Array:
    def hashes(run: pa.Array) -> pa.Array:
        b = tx.as_bytes(run)
        grams, place, _, _ = anchors(b)
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(place, b.bounds), pa.int32()), pa.array(grams.view(np.int64)))

    return tx.in_runs(hashes, texts, pa.list_(pa.int64()))


def dealt(b: tx.Bytes, anchor: np.ndarray, place: np.ndarray, lo: np.ndarray, hi: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, ...]:
    """The strings of each anchor in its number of parts, by the number of bytes ahead of the anchor.

    Gives the anchor's row, the part's name, and the first and last start of its strings. Equal strings
    come into parts of the same name.
    """
    width = LENGTH - GRAM + 1
    of = np.repeat(np.arange(len(parts)), parts)
    step = -(-width // parts[of])
    least = (np.arange(len(of)) - np.repeat(np.cumsum(parts) - parts, parts)) * step
    most = np.minimum(least + step, width) - 1
    first, last = np.maximum(lo[of], place[of] - most), np.minimum(hi[of], place[of] - least)
    some = first <= last
    of, least, most, first, last = (x[some] for x in (of, least, most, first, last))
    name = anchor[of]
    split = np.flatnonzero(parts[of] > 1)
    if len(split):
        at = place[of[split]]
        shared = tx.span_hashes(b.data, at - least[split], at - most[split] + LENGTH)
        name[split] = tx.mix(name[split] + least[split].astype(np.uint64)) + shared
    return of, name, first, last


_CONTEXT = pa.struct([("anchor", pa.int64()), ("place", pa.int64()), ("first", pa.int64()), ("context", pa.binary())])


def _contexts(texts: pa.Array, wanted: pa.Array) -> pa.Array:
    """The bytes around the wanted anchors of each text, given by their numbers and numbers of parts."""
    out = []
    for at, run in tx.numbered_runs(texts, tx.RUN_BYTES):
        b = tx.as_bytes(run)
        grams, place, lo, hi = anchors(b)
        before = np.searchsorted(place, b.bounds)
        rows = wanted.slice(at, len(run))
        text = np.repeat(np.arange(len(run)), rows.value_lengths().to_numpy())
        number, parts = (x.to_numpy() for x in rows.flatten().flatten())
        chosen = number + before[text]
        of, name, first, last = dealt(b, grams[chosen], place[chosen], lo[chosen], hi[chosen], parts)
        base, data = b.bounds[text[of]], b.data.tobytes()
        flat = pa.StructArray.from_arrays([
            pa.array(name.view(np.int64)), pa.array(place[chosen[of]] - base), pa.array(first - base),
            pa.array([data[i:j + LENGTH] for i, j in zip(first.tolist(), last.tolist())], pa.binary())], fields=list(_CONTEXT))
        out.append(pa.ListArray.from_arrays(pa.array(np.searchsorted(text[of], np.arange(len(run) + 1)), pa.int32()), flat))
    return pa.concat_arrays(out) if out else pa.array([], pa.list_(_CONTEXT))


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Bytes left of each text, and how many bytes and unbroken runs went."""
    kept, removed, runs = [], [], []
    for text, parts in zip(texts, spans.to_pylist()):
        data, out, at, n = (text.as_py() or "").encode(), [], 0, 0
        for begin, end in sorted((p["begin"], min(p["end"], len(data))) for p in parts or ()):
            n += begin > at or not n
            out.append(data[at:begin])
            at = max(at, end)
        kept.append(b"".join([*out, data[at:]]))
        removed.append(len(data) - len(kept[-1]))
        runs.append(n)
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())], names=["kept", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: the key, ``n_bytes``, and ``kept``, ``n_removed`` and ``n_spans``.

    A byte goes if a string of 100 bytes that covers it also starts earlier: in a document with a
    smaller key or further ahead in the same one. ``kept`` has the remaining bytes, which may begin
    or end inside a character. Rows that repeat a key and a text are one document; null keys come
    last, and a null text is empty. Shorter texts stay whole.
    """
    ordered = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"))
    rows = docs.select(ordered.alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    name = F.xxhash64("text", F.octet_length("text"))
    listed = workspace.checkpoint(rows.select("id", name.alias("name"), F.octet_length("text").alias("size"), tx.computed(_anchor_hashes, "array<bigint>", F.col("text")).alias("anchors")))
    # Of equal texts only the first can keep a byte, so the others are not searched.
    originals = workspace.checkpoint(listed.filter(f"size >= {LENGTH}").groupBy("name").agg(F.min("id").alias("id"), F.first("anchors").alias("anchors")))
    first = originals.select("name", F.col("id").alias("first"))
    listed_once = workspace.checkpoint(listed.select("id", "name", "size").distinct().join(first, "name"))
    workspace.discard(listed)
    filed = originals.select("name", F.posexplode("anchors").alias("number", "anchor"))
    parts = F.least(F.ceil(F.col("n") / CONTEXTS), F.lit(PARTS)).cast("int").alias("parts")
    twice = filed.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("anchor", parts)
    wanted = filed.join(twice, "anchor").groupBy("name").agg(F.sort_array(F.collect_list(F.struct("number", "parts"))).alias("wanted"))
    wanted = workspace.checkpoint(wanted.join(originals.select("name", "id"), "name"))
    workspace.discard(originals)
    context = tx.computed(_contexts, "array<struct<anchor:bigint,place:bigint,first:bigint,context:binary>>", F.col("text"), F.col("wanted"))
    contexts = (rows.withColumn("name", name).join(wanted, ["id", "name"]).dropDuplicates(["name"])
                .select("id", "name", F.explode(context).alias("c")).select("id", "name", "c.*"))
    parts = (contexts.repartition("anchor").sortWithinPartitions("anchor", "id", "place").drop("id")
             .mapInArrow(_resolve, "name bigint, begin bigint, end bigint"))
    spans = workspace.checkpoint(parts.groupBy("name").agg(F.collect_set(F.struct("begin", "end")).alias("spans")))
    workspace.discard(wanted)

    spans = (listed_once.join(spans, "name", "left")
             .select("id", "name", F.when(F.col("id") != F.col("first"), F.array(F.struct(F.lit(0).cast("long").alias("begin"), F.col("size").cast("long").alias("end"))))
                     .otherwise(F.col("spans")).alias("spans")).filter("spans is not null"))
    cut = tx.computed(_cut, "struct<kept:binary,n_removed:bigint,n_spans:bigint>", F.col("text"), F.col("spans"))
    return (rows.withColumn("name", name).join(spans, ["id", "name"], "left")
            .select(F.col("id.key").alias(key), F.octet_length("text").cast("long").alias("n_bytes"), cut.alias("cut")).select(key, "n_bytes", "cut.*"))

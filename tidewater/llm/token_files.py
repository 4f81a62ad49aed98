"""Token ids in Arrow stream files of equal-length sequences and masks.

The ids of all documents, each with an end id, are one long row in the order of ``doc_id``. It is
cut into sequences of equal length, stored as fixed-size lists beside a mask that is false for the
padding at the end of a file. All record batches of a file have one layout and no compression, so a
memory-mapped file gives any sequence as a view, without copying or parsing. A second stream beside
each file lists its documents.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater import workspace
from tidewater.llm import texts as tx
from tidewater.llm.pieces import shared_filesystem

LENGTH = 2048
BATCH = 256
# Parts of words whose ids are kept at once.
KEPT_PARTS = 200_000
# A word of lower-case Latin letters and the marks behind it are always separate pieces.
PLAIN = re.compile(r"([a-zß-öø-ÿ]+)([.,!?$%&*#:;]*)")


class WordEncoder:
    """Ids of whole texts by a ``tokenizers`` file whose pieces never cross white space.

    Such a text has the ids of its words end to end, so each distinct word is encoded once.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.size = self.tokenizer.get_vocab_size()
        self.letters: dict[str, str] = {}
        self.parts: dict[str, bytes] = {}
        self.memo = tx.Memo(self.encode_words)

    def _letter(self, letter: str) -> str:
        """A character as the tokenizer's model sees it."""
        if letter not in self.letters:
            [(seen, _)] = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(letter))
            self.letters[letter] = seen
        return self.letters[letter]

    def _part(self, part: str) -> bytes:
        if part not in self.parts:
            if len(self.parts) > KEPT_PARTS:
                self.parts.clear()
            seen = "".join(map(self._letter, part))
            self.parts[part] = np.array([t.id for t in self.tokenizer.model.tokenize(seen)], "<u4").tobytes()
        return self.parts[part]

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        out = []
        for word in words:
            text = word.decode()
            plain = PLAIN.fullmatch(text.lower())
            if plain:
                out.append(self._part(plain[1]) + (self._part(plain[2]) if plain[2] else b""))
            else:
                out.append(np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes())
        return out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end and the bounds of each text; a null text has none."""
        b = tx.as_bytes(texts)
        b.data = tx.ASCII_LOWER[b.data]
        inside = ~tx.WHITE[b.data]
        starts, ends, _ = b.spans(inside)
        ids, bounds = tx.values_of(self.memo(tx.packed(b, starts, ends, inside)), "<u4")
        return ids, bounds[np.searchsorted(starts, b.bounds)]


@lru_cache(2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


class SequenceWriter:
    """Writes a row of ids, as it arrives, to a stream file of equal-length sequences."""

    def __init__(self, path: str, dtype: np.dtype, length: int = LENGTH, batch: int = BATCH) -> None:
        self.length, self.batch, self.dtype = length, batch, np.dtype(dtype)
        files, where = shared_filesystem(path)
        files.create_dir(where.rpartition("/")[0], recursive=True)
        self.ids_type = pa.list_(pa.from_numpy_dtype(self.dtype), length)
        self.mask_type = pa.list_(pa.bool_(), length)
        self.sink = files.open_output_stream(where)
        self.schema = pa.schema([("ids", self.ids_type), ("mask", self.mask_type)])
        self.stream = pa.ipc.new_stream(self.sink, self.schema)
        self.held, self.count = [], 0

    def add(self, ids: np.ndarray) -> None:
        self.held.append(ids.astype(self.dtype))
        self.count += len(ids)
        whole = self.length * self.batch
        if self.count >= whole:
            row = np.concatenate(self.held)
            cut = len(row) // whole * whole
            for at in range(0, cut, whole):
                self._write(row[at:at + whole], whole)
            self.held, self.count = [row[cut:]], len(row) - cut

    def _write(self, ids: np.ndarray, real: int) -> None:
        mask = pa.array(np.arange(len(ids)) < real)
        self.stream.write_batch(pa.record_batch([
            pa.FixedSizeListArray.from_arrays(pa.array(ids), type=self.ids_type),
            pa.FixedSizeListArray.from_arrays(mask, type=self.mask_type)], schema=self.schema))

    def close(self) -> None:
        if self.count:
            row = np.concatenate(self.held)
            self._write(np.r_[row, np.zeros(-len(row) % self.length, self.dtype)], len(row))
        self.stream.close()
        self.sink.close()


class Sequences:
    """Random access to the sequences of a stream file; arrays are views of the mapped file."""

    def __init__(self, path: str) -> None:
        files, where = shared_filesystem(path)
        local = files.type_name == "local"
        self.source = pa.memory_map(where) if local else files.open_input_file(where)
        self.batches = list(pa.ipc.open_stream(self.source))
        self.length = self.batches[0].schema.field("ids").type.list_size if self.batches else LENGTH
        self.rows = self.batches[0].num_rows if self.batches else 1

    def __len__(self) -> int:
        return sum(b.num_rows for b in self.batches)

    def _flat(self, batch: int, column: str) -> pa.Array:
        return self.batches[batch].column(column).values

    def sequence(self, i: int) -> np.ndarray:
        batch, row = divmod(i, self.rows)
        return self._flat(batch, "ids").slice(row * self.length, self.length).to_numpy()

    def mask(self, i: int) -> pa.Array:
        batch, row = divmod(i, self.rows)
        return self._flat(batch, "mask").slice(row * self.length, self.length)

    def ids(self, start: int, count: int) -> np.ndarray:
        """Ids ``[start, start + count)`` of the file: a view unless they cross record batches."""
        size, parts = self.rows * self.length, []
        while count:
            batch, at = divmod(start, size)
            parts.append(self._flat(batch, "ids").slice(at, count).to_numpy())
            start, count = start + len(parts[-1]), count - len(parts[-1])
        return parts[0] if len(parts) == 1 else np.concatenate(parts or [np.zeros(0, np.uint16)])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id",
                      text: str = "text", length: int = LENGTH) -> DataFrame:
    """Encode ``docs`` into stream files under ``path`` and return one row per file.

    Files hold ranges of ``key`` in ascending order (nulls first; rows of equal key by the hash of
    their text). Each row of the result has the ``file``, its ``documents`` stream, the number of
    ids and ``start``, the ids of all files before it. A task that runs again writes new files, and
    only those of the attempt that counted are listed. A null or empty text is just its end id;
    an empty table gives no rows.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(tokenizer), TaskContext.get().partitionId()
        dtype = np.uint16 if max(encoder.size, end_id + 1) <= 1 << 16 else np.uint32
        name, writer, listing, total = f"{path}/part-{part:06d}-{uuid.uuid4().hex}", None, None, 0
        for batch in batches:
            for run_start, run in tx.numbered_runs(batch.column("text")):
                ids, bounds = encoder.encode(run)
                ids = np.insert(ids, bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
                if writer is None:
                    writer = SequenceWriter(f"{name}.ids.arrow", dtype, length)
                    files, where = shared_filesystem(f"{name}.documents.arrow")
                    sink = files.open_output_stream(where)
                    listing = pa.ipc.new_stream(sink, pa.schema([("key", batch.schema.field("key").type), ("start", pa.int64()), ("n_tokens", pa.int64())]))
                writer.add(ids)
                listing.write_batch(pa.record_batch([
                    batch.column("key").slice(run_start, len(run)), pa.array(total + bounds[:-1]), pa.array(np.diff(bounds))],
                    names=["key", "start", "n_tokens"]))
                total += len(ids)
        if writer is not None:
            writer.close()
            listing.close()
            sink.close()
            yield pa.record_batch([[part], [f"{name}.ids.arrow"], [f"{name}.documents.arrow"], [total]], names=["part", "file", "documents", "n_tokens"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    files = workspace.checkpoint(
        rows.repartitionByRange("key").sortWithinPartitions("key", F.xxhash64("text"))
        .mapInArrow(write, "part bigint, file string, documents string, n_tokens bigint"))
    # One row per file: short enough for a running sum.
    start = F.expr("coalesce(sum(n_tokens) over (order by part rows between unbounded preceding and 1 preceding), 0)")
    return files.withColumn("start", start)


def read_token_files(files: DataFrame, key: str = "doc_id", key_type: str = "bigint") -> DataFrame:
    """One row per document of the written ``files``, read back from them.

    Columns: the key, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``
    (of the ids as little-endian unsigned 32-bit integers).
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sequences = Sequences(row["file"])
                source, where = shared_filesystem(row["documents"])
                with source.open_input_file(where) as listing:
                    for documents in pa.ipc.open_stream(listing):
                        starts, counts = (documents.column(c).to_numpy() for c in ("start", "n_tokens"))
                        crc = [zlib.crc32(sequences.ids(a, n).astype("<u4")) for a, n in zip(starts.tolist(), counts.tolist())]
                        yield pa.record_batch([documents.column("key"), pa.array(starts + row["start"]), pa.array(counts), pa.array(crc, pa.int64())],
                                              names=[key, "start", "n_tokens", "ids_crc32"])

    # The list of files is small; one file a task.
    spread = files.repartitionById(max(1, files.count()), F.col("part").cast("int"))
    return spread.mapInArrow(read, f"`{key}` {key_type}, start bigint, n_tokens bigint, ids_crc32 bigint")

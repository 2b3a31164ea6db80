"""Token ids of a corpus in Arrow files that readers map into memory.

The ids of all documents, each closed by an end token, run on in order of document id and are cut
into sequences of equal length. A file holds batches of these sequences as two columns of fixed-size
lists: `ids`, 16 bits wide if the vocabulary allows, and `mask`, false where the last sequence of a
file is filled up. Any sequence is thus found by its number alone and read without a copy.

Every task writes files of its own under a new name; the returned index names those of tasks that
succeeded, so a task that is run again does no harm. A null text counts as empty: its document is
an end token. Documents with a null id come first. Repeated rows are documents of their own.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brasserie.llm.frames import small_side, stored
from brasserie.llm.tokenizing import encoder, release

SEQUENCE_LENGTH = 2048
BATCH_SEQUENCES = 128
FILE_BYTES = 16 << 20
MIN_FILES = 12


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a location and the path in it, for local paths and for URIs."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)


class SequenceWriter:
    """Writes ids that run on to one file of equal-length sequences."""

    def __init__(self, uri: str, dtype: np.dtype, length: int):
        files, path = file_system(uri)
        self.length, self.dtype, self.left, self.written = length, dtype, np.empty(0, dtype), 0
        types = [pa.list_(pa.from_numpy_dtype(dtype), length), pa.list_(pa.bool_(), length)]
        self.schema = pa.schema(list(zip(["ids", "mask"], types, strict=True)))
        files.create_dir(path.rpartition("/")[0], recursive=True)
        self.file = files.open_output_stream(path)
        self.writer = pa.ipc.new_file(self.file, self.schema)

    def _write(self, ids: np.ndarray, n_real: int) -> None:
        mask = np.arange(len(ids)) < n_real
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), type=kind) for x, kind in zip((ids, mask), self.schema.types, strict=True)]
        self.writer.write_batch(pa.record_batch(columns, schema=self.schema))

    def add(self, ids: np.ndarray) -> None:
        self.left = np.append(self.left, ids.astype(self.dtype))
        self.written += len(ids)
        size = self.length * BATCH_SEQUENCES
        full = len(self.left) // size * size
        for at in range(0, full, size):
            self._write(self.left[at : at + size], size)
        self.left = self.left[full:]

    def close(self) -> None:
        if len(self.left):
            self._write(np.append(self.left, np.zeros(-len(self.left) % self.length, self.dtype)), len(self.left))
        self.writer.close()
        self.file.close()


class SequenceFile:
    """Sequences of one file by number, and runs of ids by place; local files are memory-mapped."""

    def __init__(self, uri: str):
        files, path = file_system(uri)
        source = pa.memory_map(path) if isinstance(files, fs.LocalFileSystem) else files.open_input_file(path)
        reader = pa.ipc.open_file(source)
        self.length = reader.schema.field("ids").type.list_size
        self.batches = [reader.get_batch(i) for i in range(reader.num_record_batches)]

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.Array]:
        """Ids and mask of a sequence; both are views of the file."""
        batch, row = self.batches[number // BATCH_SEQUENCES], number % BATCH_SEQUENCES
        return self._ids(number // BATCH_SEQUENCES)[row * self.length : (row + 1) * self.length], batch.column("mask")[row].values

    def _ids(self, batch: int) -> np.ndarray:
        return self.batches[batch].column("ids").flatten().to_numpy()

    def run(self, start: int, stop: int) -> np.ndarray:
        """The ids from place `start` to `stop` of the file."""
        size = self.length * BATCH_SEQUENCES
        parts = [self._ids(i)[max(0, start - i * size) : stop - i * size] for i in range(start // size, -(-stop // size))]
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


def write(docs: DataFrame, folder: str, definition: str, end_id: int, key: str = "doc_id", text: str = "text", length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Write all documents below `folder` and return where each one's ids are.

    `definition` is the text of a tokenizer file. The result has doc_id, file, place (in the file),
    start (the ids of all documents before it) and n_tokens, which counts the end token.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    ordered = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("tie"))
    ordered = ordered.repartitionByRange(max(MIN_FILES, -(-size // FILE_BYTES)), "doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoder(definition)
        dtype = np.dtype(np.uint16 if max(tokenizer.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else np.uint32)
        part, file, writer = TaskContext.get().partitionId(), f"{folder}/{uuid.uuid4().hex}.arrow", None
        for batch in batches:
            if not batch.num_rows:
                continue
            writer = writer or SequenceWriter(file, dtype, length)
            place, counts = writer.written, []
            for ids, bounds in tokenizer.encode(batch.column("text")):
                writer.add(np.insert(ids, bounds[1:], end_id))
                counts.append(np.diff(bounds) + 1)
            n = np.concatenate(counts)
            places = place + np.append(0, np.cumsum(n))[:-1]
            yield pa.record_batch([batch.column("doc_id"), pa.array([part] * len(n), pa.int32()), pa.array([file] * len(n)), pa.array(places), pa.array(n)], ["doc_id", "part", "file", "place", "n_tokens"])
        if writer:
            writer.close()
            release()

    index = stored(ordered.mapInArrow(write_part, f"doc_id {docs.schema[key].dataType.simpleString()}, part int, file string, place long, n_tokens long"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return index.join(small_side(stored(parts)), "part").select("doc_id", "file", "place", (F.col("before") + F.col("place")).alias("start"), "n_tokens")


@lru_cache(maxsize=2)
def _opened(uri: str) -> SequenceFile:
    return SequenceFile(uri)


def read(index: DataFrame) -> DataFrame:
    """Read the ids of the documents of an index back, as little-endian 32-bit integers in `ids`."""

    def read_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                where = zip(*(rows.column(x).to_pylist() for x in ("file", "place", "n_tokens")), strict=True)
                ids = [_opened(file).run(place, place + n).astype("<u4").tobytes() for file, place, n in where]
                yield pa.record_batch([*(rows.column(x) for x in ("doc_id", "start", "n_tokens")), pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return index.mapInArrow(read_part, f"doc_id {index.schema['doc_id'].dataType.simpleString()}, start long, n_tokens long, ids binary")

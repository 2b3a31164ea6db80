"""Questions about hashes that all chunks of a corpus ask one another.

A corpus is dealt into chunks of some megabytes of text. Each chunk sends every distinct hash it
holds once, sorted and packed, to the bucket that owns that range of hashes; the buckets send packed
answers back. So a passage that a third of all documents share costs a bucket one entry per chunk,
and nothing is broadcast or gathered on the driver.

Every chunk writes to every bucket. Chunks therefore grow with the square root of the corpus (from 4
MB to about 0.5 GB of text for 100 TB), which keeps the number of messages in proportion to it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 4 << 20
MIN_CHUNKS = 48
CHUNK_GROWTH = 40
MESSAGE = "chunk int, bucket int, keys binary, numbers binary"


def dealt(docs: DataFrame, key: str, text: str) -> tuple[DataFrame, int, int]:
    """Documents with their chunk in `_chunk`, the number of chunks, and the bits of a sketch cell.

    The cells are at least eight times as many as the texts have bytes.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    n = max(MIN_CHUNKS, math.ceil(size / max(CHUNK_BYTES, CHUNK_GROWTH * math.sqrt(size))))
    chunk = F.pmod(F.xxhash64(F.col(key), F.col(text)), F.lit(n)).cast("int")
    return docs.withColumn("_chunk", chunk), n, min(64, max(32, int(size).bit_length() + 3))


def pack(values: np.ndarray) -> bytes:
    """Sorted 64-bit values as differences, split by byte so that their zeros compress."""
    return np.diff(values, prepend=values.dtype.type(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def pack_numbers(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values, np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_numbers(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def messages(chunk: int, keys: np.ndarray, numbers: np.ndarray, bits: int, buckets: int) -> pa.Table:
    """One row for each bucket that owns some of the sorted `keys` of `bits` bits.

    `numbers` holds one number a key, or several rows of them.
    """
    edges = np.array([(i << bits) // buckets for i in range(buckets)] , np.uint64)
    cuts = np.append(np.searchsorted(keys, edges), len(keys))
    full = [(i, slice(cuts[i], cuts[i + 1])) for i in range(buckets) if cuts[i] < cuts[i + 1]]
    small = numbers.dtype == np.uint8
    return pa.table(
        {
            "chunk": pa.array([chunk] * len(full), pa.int32()),
            "bucket": pa.array([i for i, _ in full], pa.int32()),
            "keys": pa.array([pack(keys[at]) for _, at in full], pa.binary()),
            "numbers": pa.array([numbers[at].tobytes() if small else pack_numbers(numbers[..., at]) for _, at in full], pa.binary()),
        }
    )


def estimate(asked: DataFrame) -> DataFrame:
    """Merge the chunks' sketches and tell every chunk how often its cells were counted in all.

    `asked` has sorted cells in `keys` and their counts, up to 255, in `numbers`. The answer to a
    row has in `numbers` one byte a cell: the number of bits of the sum, so 2 or more says that the
    cell was counted at least twice. Since hashes share cells, a sum is never below the true count.
    """

    def merge(table: pa.Table) -> pa.Table:
        keys = [unpack(x) for x in table["keys"].to_pylist()]
        counts = [np.frombuffer(x, np.uint8) for x in table["numbers"].to_pylist()]
        cells, at = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(at, np.concatenate(counts), minlength=len(cells))
        codes = np.split(np.frexp(totals)[1].astype(np.uint8)[at], np.cumsum([len(x) for x in keys])[:-1])
        return table.select(["chunk", "bucket"]).append_column("numbers", pa.array([x.tobytes() for x in codes], pa.binary()))

    return asked.groupBy("bucket").applyInArrow(merge, "chunk int, bucket int, numbers binary")


def estimates(table: pa.Table) -> np.ndarray:
    """All answers of a chunk in the order of its sorted cells."""
    table = table.sort_by("bucket")
    return np.frombuffer(b"".join(table["numbers"].to_pylist()), np.uint8)

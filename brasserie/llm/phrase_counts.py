"""Lossless compact counters for numbers of up to 64 bits: counting quotient filters.

A key is first permuted, by steps that can all be undone, so that keys spread evenly. Its top bits, the
quotient, say which run it belongs to; the rest, the remainder, is kept in full. A filter holds the length
of every run, the sorted remainders and their counts, each in as few bytes as its largest value takes. So
it loses nothing, and filters over the same keys merge like sorted lists.

Chunks of a corpus send one filter to every bucket, which owns a range of permuted keys. The bucket merges
them, gives every key that is frequent enough a number, and tells each chunk the numbers of its keys.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

FACTORS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
FILTER = "chunk int, bucket int, size int, runs binary, remainders binary, counts binary"
ANSWER = "chunk int, bucket int, size int, ids binary, speaks binary, keys binary, counts binary"
KEY = "id long, key long, n long"
EVERYONE = -1


def _mask(bits: int) -> np.uint64:
    return np.uint64((1 << bits) - 1)


def permuted(keys: np.ndarray, bits: int) -> np.ndarray:
    """Spread keys of `bits` bits over all numbers of as many bits, one to one."""
    half = np.uint64((bits + 1) // 2)
    keys = keys * np.uint64(FACTORS[0]) & _mask(bits)
    return (keys ^ (keys >> half)) * np.uint64(FACTORS[1]) & _mask(bits)


def restored(keys: np.ndarray, bits: int) -> np.ndarray:
    """The keys that `permuted` was given."""
    half = np.uint64((bits + 1) // 2)
    inverse = [np.uint64(pow(factor, -1, 1 << 64)) for factor in FACTORS]
    keys = keys * inverse[1] & _mask(bits)
    return (keys ^ (keys >> half)) * inverse[0] & _mask(bits)


def packed(values: np.ndarray) -> bytes:
    """Numbers in as few bytes each as the largest takes, first bytes first."""
    width = -(-int(values.max(initial=0)).bit_length() // 8)
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def unpacked(data: bytes, n: int) -> np.ndarray:
    """The n numbers of `packed`."""
    out = np.zeros((n, 8), np.uint8)
    if n:
        out[:, : len(data) // n] = np.frombuffer(data, np.uint8).reshape(-1, n).T
    return out.view("<u8").ravel()


def quotient_bits(n: int, bits: int) -> int:
    return min(bits, max(n.bit_length() - 1, 0))


def filters(chunk: int, keys: np.ndarray, counts: np.ndarray, bits: int, buckets_log2: int) -> pa.Table:
    """One filter for each bucket that owns some of the sorted permuted `keys`."""
    inner = bits - buckets_log2
    cuts = np.append(np.searchsorted(keys, np.arange(1 << buckets_log2, dtype=np.uint64) << np.uint64(inner)), len(keys))
    rows = []
    for bucket in np.flatnonzero(np.diff(cuts)).tolist():
        own = keys[cuts[bucket] : cuts[bucket + 1]] & _mask(inner)
        quotient = quotient_bits(len(own), inner)
        rest = np.uint64(inner - quotient)
        runs = np.bincount((own >> rest).astype(np.int64), minlength=1 << quotient) if quotient else np.array([len(own)])
        rows.append((chunk, bucket, len(own), packed(runs), packed(own & _mask(inner - quotient)), packed(counts[cuts[bucket] : cuts[bucket + 1]])))
    kinds = (pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
    names = ("chunk", "bucket", "size", "runs", "remainders", "counts")
    return pa.table({name: pa.array([row[i] for row in rows], kind) for i, (name, kind) in enumerate(zip(names, kinds, strict=True))})


def content(bucket: int, size: int, runs: bytes, remainders: bytes, bits: int, buckets_log2: int) -> np.ndarray:
    """The sorted permuted keys of a filter."""
    inner = bits - buckets_log2
    quotient = quotient_bits(size, inner)
    top = np.repeat(np.arange(1 << quotient, dtype=np.uint64), unpacked(runs, 1 << quotient).astype(np.int64))
    high = top << np.uint64(inner - quotient) if quotient else np.zeros(size, np.uint64)
    return high + unpacked(remainders, size) + np.uint64(bucket << inner)


def merged(sent: DataFrame, bits: int, buckets_log2: int, least: int) -> DataFrame:
    """Answers to all filters, and for each bucket one row with its frequent keys under chunk EVERYONE.

    Keys counted at least `least` times in all get an id from 1 on. An answer has in `ids` the ids of the
    chunk's keys in order, 0 for rare ones, and in `speaks` whether the chunk is the first with that key.
    """

    def merge(table: pa.Table) -> pa.Table:
        bucket, sizes = table["bucket"][0].as_py(), table["size"].to_pylist()
        parts = zip(sizes, table["runs"].to_pylist(), table["remainders"].to_pylist(), strict=True)
        keys = np.concatenate([content(bucket, *part, bits, buckets_log2) for part in parts])
        counts = np.concatenate([unpacked(x, n) for x, n in zip(table["counts"].to_pylist(), sizes, strict=True)])
        order = np.argsort(keys, kind="stable")
        new = np.ones(len(keys), bool)
        new[1:] = keys[order][1:] != keys[order][:-1]
        first = np.flatnonzero(new)
        totals = np.add.reduceat(counts[order], first)
        frequent = totals >= least
        ids = np.where(frequent, (np.cumsum(frequent) - 1 << buckets_log2) + bucket + 1, 0)
        of_key, speaks = np.empty(len(keys), np.int64), np.zeros(len(keys), np.uint8)
        of_key[order] = ids[np.cumsum(new) - 1]
        speaks[order[first[frequent]]] = 1
        ends = np.cumsum(sizes)[:-1]
        answers = [(packed(x), packed(y), None, None) for x, y in zip(np.split(of_key, ends), np.split(speaks, ends), strict=True)]
        known = (packed(ids[frequent]), None, packed(restored(keys[order][first[frequent]], bits)), packed(totals[frequent]))
        columns = list(zip(*answers, known, strict=True))
        chunks = pa.array([*table["chunk"].to_pylist(), EVERYONE], pa.int32())
        whole = {"chunk": chunks, "bucket": pa.array([bucket] * len(chunks), pa.int32()), "size": pa.array([*sizes, int(frequent.sum())], pa.int32())}
        return pa.table(whole | {name: pa.array(column, pa.binary()) for name, column in zip(("ids", "speaks", "keys", "counts"), columns, strict=True)})

    return sent.groupBy("bucket").applyInArrow(merge, ANSWER)


def ids_of(answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """For all keys of a chunk in order: their ids, and whether the chunk speaks for them."""
    answers = answers.sort_by("bucket")
    read = lambda name: [unpacked(x, n) for x, n in zip(answers[name].to_pylist(), answers["size"].to_pylist(), strict=True)]
    return tuple(np.concatenate(read(name) or [np.empty(0, np.uint64)]) for name in ("ids", "speaks"))


def frequent_keys(answers: DataFrame) -> DataFrame:
    """Rows (id, key, n) of all frequent keys."""

    def rows(batches):
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.record_batch([pa.array(unpacked(row[name], row["size"]).view(np.int64)) for name in ("ids", "keys", "counts")], ["id", "key", "n"])

    return answers.where(answers["chunk"] == EVERYONE).select("size", "ids", "keys", "counts").mapInArrow(rows, KEY)

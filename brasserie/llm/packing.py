"""Packing of documents into sequences of a fixed number of tokens.

A sequence has three capacities: tokens, documents and attention cost (the sum of squared lengths).
A piece goes to the sequence with room in all three where it leaves the least: the one with the
smallest weighted norm of what is left. Pieces are placed in order of length, longest first.

What a piece needs depends on its length alone, and a length is at most the capacity. So the plan is
made from the number of pieces of each length, for whole groups of equal sequences at once. It has a
few thousand rows however large the corpus is. Pieces then find their sequence by their rank among
those of the same length.

Only documents longer than a sequence are cut: into full sequences, and a first piece with the rest.
Empty documents have a length of their own, that of their end token. Repeated rows are packed as
documents of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brasserie.llm.frames import in_small_batches, stored, with_running_total
from brasserie.llm.tokenizing import encoder, release

PART_ROWS = 50_000


@dataclass(frozen=True)
class Capacity:
    """What a sequence can hold, and how much each measure counts in choosing a sequence.

    By default documents and attention cost never bind before tokens do, so that the number of
    sequences is as small as it can be.
    """

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 0.01, 0.1)


def plan(counts: dict[int, int], capacity: Capacity = Capacity()) -> list[tuple[int, int, int, int, int, int]]:
    """Vector best fit for `counts` pieces of each length.

    Returns rows (length, rank, n, each, sequence, offset): the n pieces of that length from rank on
    fill the sequences from `sequence` on, `each` pieces to a sequence, from `offset` in it.
    """
    total = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    weights = np.array(capacity.weights) / total**2
    first, size, left = np.empty(0, np.int64), np.empty(0, np.int64), np.empty((0, 3))
    out, opened = [], 0
    for length in sorted((x for x, n in counts.items() if n), reverse=True):
        need, n, rank = np.array([length, 1, length * length], float), counts[length], 0
        if (need > total).any():
            raise ValueError(f"a piece of {length} tokens exceeds the capacity of a sequence")
        while n:
            fits = np.flatnonzero((left >= need).all(axis=1)) if len(left) else []
            if len(fits):
                group = fits[np.argmin(((left[fits] - need) ** 2) @ weights)]
            else:
                group = len(first)
                each = int((total // need).min())
                first, size, left = np.append(first, opened), np.append(size, -(-n // each)), np.vstack([left, total])
                opened += int(size[-1])
            each = int((left[group] // need).min())
            offset = capacity.tokens - int(left[group][0])
            full = min(int(size[group]), n // each)
            if not full:
                each, full = n, 1
            out.append((length, rank, full * each, each, int(first[group]), offset))
            if full < size[group]:
                first, size, left = np.append(first, first[group] + full), np.append(size, size[group] - full), np.vstack([left, left[group]])
            size[group] = full
            left[group] -= each * need
            rank, n = rank + full * each, n - full * each
        open_still = left[:, 0] > 0
        first, size, left = first[open_still], size[open_still], left[open_still]
    return out


def cut(docs: DataFrame, definition: str, end_id: int, key: str = "doc_id", text: str = "text", tokens: int = Capacity.tokens) -> DataFrame:
    """Encode documents, close each with the end token and cut those longer than a sequence.

    `definition` is the text of a tokenizer file. The result has doc_id, piece, start, length and
    `ids`, little-endian 32-bit integers.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for ids, bounds in encoder(definition).encode(batch.column("text")):
                n = len(bounds) - 1
                data = np.insert(ids, bounds[1:], end_id).astype("<u4").tobytes()
                ends = bounds + np.arange(n + 1)
                count = -(-np.diff(ends) // tokens)
                owner = np.repeat(np.arange(n), count)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
                stop = ends[owner + 1] - (count[owner] - 1 - piece) * tokens
                begin = np.maximum(stop - tokens, ends[owner])
                yield pa.record_batch(
                    [
                        batch.column("doc_id").slice(at, n).take(pa.array(owner)),
                        pa.array(piece, pa.int32()),
                        pa.array(begin - ends[owner], pa.int64()),
                        pa.array(stop - begin, pa.int64()),
                        pa.array([data[4 * a : 4 * b] for a, b in zip(begin.tolist(), stop.tolist(), strict=True)], pa.binary()),
                    ],
                    ["doc_id", "piece", "start", "length", "ids"],
                )
                at += n
        release()

    named = in_small_batches(docs).select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    return named.mapInArrow(pieces, f"doc_id {docs.schema[key].dataType.simpleString()}, piece int, start long, length long, ids binary")


def packed(pieces: DataFrame, capacity: Capacity = Capacity()) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces, which have their number of tokens in `length`."""
    kept = stored(pieces.drop("sequence_id", "offset").withColumn("_row", F.monotonically_increasing_id()))
    counts = {x.length: x["count"] for x in kept.groupBy("length").count().collect()}  # at most one row for each length
    parts = max(64, sum(counts.values()) // PART_ROWS)
    dealt = kept.withColumn("_deal", F.pmod(F.xxhash64("_row"), F.lit(parts)))
    ranked = with_running_total(dealt, "length", "_deal", ["_row"], F.lit(1), "_rank")
    schema = "_length long, _from long, _n long, _each long, _sequence long, _offset long"
    runs = F.broadcast(pieces.sparkSession.createDataFrame(plan(counts, capacity), schema))
    here = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_from") + F.col("_n"))
    nth = F.col("_rank") - F.col("_from")
    return ranked.join(runs, here).select(
        *pieces.drop("sequence_id", "offset").columns,
        (F.col("_sequence") + F.floor(nth / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + nth % F.col("_each") * F.col("length")).alias("offset"),
    )


def sequences(pieces: DataFrame) -> DataFrame:
    """The ids of every sequence, from packed pieces that still have their `ids`."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.aggregate(ordered, F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"])).alias("ids"))

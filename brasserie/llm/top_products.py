"""Exact search for the vectors with the largest inner products.

Components are turned into integers, so scores are exact. Vectors are dealt out in order of length,
longest first, and rotated to the axes along which the corpus varies most (the singular vectors of
all vectors). The longest ones give every query a first bound for its k-th score, which rises as
better vectors turn up. Where a query's length times that of the next vector stays below its bound,
no later vector can do better. For the rest, the product over the first few axes is computed; by the
Cauchy-Schwarz inequality the remaining axes can add no more than the product of what is left of both
lengths. Only vectors that can still reach the bound are scored in full.

Queries go to the tasks in groups of at most GROUP_QUERIES, each of which passes over all vectors.

Null vectors and those with null or non-finite components take no part. A shorter vector counts as
filled up with zeros. An id that comes up several times counts once, with its smallest vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brasserie.llm.frames import stored

SCALE = 1024
HEAD_AXES = 16
BLOCK_ROWS = 2048
PART_ROWS = 100_000
LONGEST_ROWS = 2048
GROUP_QUERIES = 20_000
_SLACK = 1e-6


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Rows (vec_id, v) with components as integers and the squared length of the vector."""
    component = F.transform(F.col(vector), lambda x: x.cast("double"))
    finite = F.forall(component, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    whole = F.transform(component, lambda x: F.floor(x * SCALE))
    rows = vectors.where(F.col(vector).isNotNull() & F.col(key).isNotNull()).where(finite).select(F.col(key).cast("long").alias("vec_id"), whole.alias("v"))
    once = rows.groupBy("vec_id").agg(F.min("v").alias("v"))
    return once.withColumn("length", F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of one width."""
    n = column.value_lengths().to_numpy(zero_copy_only=False)
    place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    out = np.zeros((len(n), width), np.int64)
    out[np.repeat(np.arange(len(n)), n), place] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Singular vectors of all vectors, by decreasing singular value, from their summed products."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = _matrix(batch.column("v"), width).astype(float)
            total += x.T @ x
        yield pa.record_batch([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["cell", "value"])

    cells = vectors.select("v").mapInArrow(products, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").toPandas()
    if not len(cells):
        return np.eye(width)
    return np.linalg.eigh(cells["value"].to_numpy().reshape(width, width))[1][:, ::-1]


class Search:
    """The best vectors so far of a group of queries."""

    def __init__(self, ids: np.ndarray, exact: np.ndarray, turn: np.ndarray, k: int):
        self.ids, self.exact, self.turn, self.k = ids, exact, turn, k
        self.rotated = exact @ turn
        self.length = np.sqrt((self.rotated**2).sum(axis=1))
        self.rest = np.sqrt((self.rotated[:, HEAD_AXES:] ** 2).sum(axis=1))
        self.bounds = np.full(len(ids), -np.inf)
        self.found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in ids]

    def look(self, ids: np.ndarray, exact: np.ndarray) -> None:
        """Take in vectors of similar length."""
        rotated = exact @ self.turn
        length = np.sqrt((rotated**2).sum(axis=1))
        active = np.flatnonzero(self.length * length.max(initial=0) * (1 + _SLACK) + _SLACK >= self.bounds)
        rest = np.sqrt((rotated[:, HEAD_AXES:] ** 2).sum(axis=1))
        reach = self.rotated[active, :HEAD_AXES] @ rotated[:, :HEAD_AXES].T
        reach += self.rest[active, None] * rest + _SLACK * (1 + self.length[active, None] * length)
        row, column = np.nonzero((reach >= self.bounds[active, None]) & (self.ids[active, None] != ids))
        for i, at in zip(active, np.split(column, np.searchsorted(row, np.arange(1, len(active)))), strict=False):
            if len(at):
                other, score = np.append(self.found[i][0], ids[at]), np.append(self.found[i][1], exact[at] @ self.exact[i])
                order = np.lexsort((other, -score))[: self.k]
                self.found[i] = other[order], score[order]
                if len(order) == self.k:
                    self.bounds[i] = max(self.bounds[i], score[order[-1]])

    def rows(self) -> pa.RecordBatch:
        n = [len(ids) for ids, _ in self.found]
        columns = [np.repeat(self.ids, n), *(np.concatenate([x[i] for x in self.found] or [np.empty(0, np.int64)]) for i in (0, 1))]
        return pa.record_batch([pa.array(x.astype(np.int64)) for x in columns], ["query_id", "vec_id", "score"])


def top_products(vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each vector that `is_query` selects, the k others with the largest inner products.

    `is_query` is a condition on the column `vec_id`. Ties go to the smaller id. The result has
    query_id, rank, vec_id and score.
    """
    rows = stored(usable(vectors, key, vector))
    width, n, n_queries = rows.agg(F.greatest(F.max(F.size("v")), F.lit(1)), F.count("*"), F.count(F.when(is_query, 1))).first()
    turn = axes(rows, width)
    parts = max(12, n // PART_ROWS)
    by_length = stored(rows.repartitionByRange(parts, F.desc("length"), "vec_id").sortWithinPartitions(F.desc("length"), "vec_id").select("vec_id", "v"))
    longest = rows.orderBy(F.desc("length"), "vec_id").limit(LONGEST_ROWS).select("vec_id", "v").toArrow().combine_chunks()

    def searched(group: int, groups: int) -> DataFrame:
        asked = rows.where(is_query & (F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group)).select("vec_id", "v").toArrow().combine_chunks()
        one = lambda table: (table["vec_id"].to_numpy(), _matrix(pa.concat_arrays(table["v"].chunks or [pa.array([], table["v"].type)]), width))
        first = Search(*one(asked), turn, k)
        first.look(*one(longest))
        sent = rows.sparkSession.sparkContext.broadcast((first.ids, first.exact, first.bounds))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, exact, bounds = sent.value
            own = Search(ids, exact, turn, k)
            own.bounds = bounds.copy()
            for batch in batches:
                for at in range(0, batch.num_rows, BLOCK_ROWS):
                    block = batch.slice(at, BLOCK_ROWS)
                    own.look(block.column("vec_id").to_numpy(), _matrix(block.column("v"), width))
            yield own.rows()

        return by_length.mapInArrow(search, "query_id long, vec_id long, score long")

    groups = max(1, -(-n_queries * 5 // (GROUP_QUERIES * 4)))
    found = reduce(DataFrame.union, [searched(i, groups) for i in range(groups)])
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

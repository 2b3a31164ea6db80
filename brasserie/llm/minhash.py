"""Groups of near-duplicate documents by MinHash signatures, with every link confirmed on whole sets.

A document's set holds its distinct runs of a few words (two by default), lower-cased; a shorter text is
one run. Two documents are linked if their sets share at least a given percentage of their union (80 by
default), and a group is what links connect.

- Documents with equal sets form a class, of which only the one with the smallest id goes on.
- A signature is cut into bands. Classes that agree on a whole band are candidates. A pair that is just
  similar enough agrees on none of the 30 bands with a probability of 7 in a million.
- Candidates and their candidates form a cloud, which is dealt into blocks of a bounded size. Two blocks
  meet in a task. A document is compared with all that it isn't connected to by then.
- Signatures are compared batch by batch. After each batch, the values that agree so far give a posterior
  for the true similarity, and a pair goes once it would be similar enough with a probability below MISS.
- Survivors are confirmed or refused on their whole sets at once. A task returns no more links than connect
  its documents, so a group of copies is never spelled out as pairs.

Null and empty texts have no set and no links. Rows with one id count as one document. Rows without an id
take no part and get no group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brasserie.llm.components import components
from brasserie.llm.frames import small_side, stored
from brasserie.llm.similar_sets import shingles
from brasserie.llm.text_arrays import mix, slices

SHINGLE = 2
PERCENT = 80
BANDS = 30
BAND_VALUES = 5
BATCH = 25
MISS = 1e-7
BLOCK = 2_000
BLOCK_RUNS = 2_000_000
_SLICE_RUNS = 1 << 15
_SEEDS = mix(np.arange(1, BANDS * BAND_VALUES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def fewest_matches(percent: int = PERCENT, miss: float = MISS) -> list[tuple[int, int]]:
    """Per batch: values compared so far, and how many must agree for a pair to stay.

    Any similarity is as likely as any other beforehand. With m of n values agreeing, a similarity of at
    least t then has the probability that at most m of n + 1 trials succeed, each with probability t.
    """
    t, out = percent / 100, []
    for n in range(BATCH, BANDS * BAND_VALUES + 1, BATCH):
        below, m = 0.0, 0
        while (below := below + math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)) < miss:
            m += 1
        out.append((n, m))
    return out


def signature(row: np.ndarray, run: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of n texts as 16-bit values, and a key for each of their bands; `row` is sorted."""
    values, keys = np.zeros((n, len(_SEEDS)), np.uint16), np.zeros((n, BANDS), np.uint64)
    edges = np.searchsorted(row, np.arange(n + 1))
    full = np.flatnonzero(np.diff(edges))
    at = 0
    while at < len(full):
        to = max(at + 1, int(np.searchsorted(edges[full], edges[full[at]] + _SLICE_RUNS)))
        own, begin = full[at:to], edges[full[at]]
        part, starts = run[begin : edges[own[-1] + 1]], edges[own] - begin
        for i, seed in enumerate(_SEEDS):
            least = np.minimum.reduceat((part ^ (seed >> np.uint64(7))) * seed, starts)
            values[own, i] = mix(least) >> np.uint64(48)
            band = i // BAND_VALUES
            keys[own, band] = mix(keys[own, band] + least + np.uint64(i + 1))
        at = to
    return values, keys


def marked(docs: DataFrame, shingle: int) -> DataFrame:
    """One row for each document: size and two hashes of its set, and its band keys."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text"), 4 << 20):
                rows = batch.slice(part.first, len(part))
                row, run = shingles(pa.chunked_array([rows.column("text")]), shingle)
                size = np.bincount(row, minlength=len(part))
                ends = np.cumsum(size)
                marks = [np.append(np.uint64(0), np.cumsum(mix(run ^ np.uint64(x)), dtype=np.uint64)) for x in (1, 2)]
                marks = [pa.array((x[ends] - x[ends - size]).view(np.int64)) for x in marks]
                keys = signature(row, run, len(part))[1].view(np.int64).ravel()
                bands = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1, dtype=np.int32) * BANDS), pa.array(keys))
                yield pa.record_batch([rows.column("doc_id"), pa.array(size.astype(np.int64)), *marks, bands], ["doc_id", "n", "mark_1", "mark_2", "bands"])

    return stored(docs.mapInArrow(mark, "doc_id long, n long, mark_1 long, mark_2 long, bands array<long>"))


def clouds(classes: DataFrame) -> DataFrame:
    """Documents that share a band with others, directly or through further ones: (doc_id, cloud, blocks)."""
    entries = classes.select("doc_id", F.explode("bands").alias("band"))
    heads = entries.groupBy("band").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last")).where("head < last").select("band", "head")
    found = components(entries.join(heads, "band").where("doc_id != head").select(F.col("head").alias("a"), F.col("doc_id").alias("b")))
    sized = stored(found.join(classes.select("doc_id", "n"), F.col("node") == F.col("doc_id")).select("doc_id", "n", F.col("component").alias("cloud")))
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n") / BLOCK_RUNS)).cast("int").alias("blocks")
    return stored(sized.join(sized.groupBy("cloud").agg(blocks), "cloud").select("doc_id", "cloud", "blocks").distinct())


def _alike(own: np.ndarray, others: np.ndarray, limits: list[tuple[int, int]]) -> np.ndarray:
    """Which signatures stay when compared with `own` batch by batch."""
    stay, agree, done = np.arange(len(others)), 0, 0
    for n, least in limits:
        agree = agree + (others[stay, done:n] == own[done:n]).sum(axis=1)
        kept = agree >= least
        stay, agree, done = stay[kept], agree[kept], n
    return stay


def _linked(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    every = np.sort(np.concatenate([x, y]))
    both = int((every[1:] == every[:-1]).sum())
    return 100 * both >= percent * (len(every) - both)


def links_within(docs: DataFrame, clouds: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links (a, b) that connect the documents of each cloud as all its links do."""
    limits = fewest_matches(percent)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text"), 4 << 20):
                rows = batch.slice(part.first, len(part))
                row, run = shingles(pa.chunked_array([rows.column("text")]), shingle)
                edges = np.searchsorted(row, np.arange(len(part) + 1))
                found = [x.tobytes() for x in signature(row, run, len(part))[0]], [run[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
                yield pa.record_batch([*rows.drop_columns("text").columns, *(pa.array(x, pa.binary()) for x in found)], ["doc_id", "cloud", "blocks", "signature", "runs"])

    def meet(table: pa.Table) -> pa.Table:
        ids, block = table["doc_id"].to_numpy(), table["block"].to_numpy()
        values = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(len(table), -1)
        runs = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["runs"]]
        size, group, links = np.array([len(x) for x in runs]), np.arange(len(table)), []
        first, second = table["first"][0].as_py(), table["second"][0].as_py()
        right = np.flatnonzero(block == second)
        for i in np.flatnonzero(block == first):
            near = 100 * np.minimum(size[i], size[right]) >= percent * np.maximum(size[i], size[right])
            other = right[near & (group[right] != group[i]) & ((right > i) | (first != second))]
            for j in other[_alike(values[i], values[other], limits)].tolist():
                if group[j] != group[i] and _linked(runs[i], runs[j], percent):
                    links.append((ids[i], ids[j]))
                    group[group == group[j]] = group[i]
        return pa.table({name: pa.array([x[side] for x in links], pa.int64()) for side, name in enumerate("ab")})

    named = docs.join(small_side(clouds), "doc_id").select("doc_id", "cloud", "blocks", "text").mapInArrow(sets, "doc_id long, cloud long, blocks int, signature binary, runs binary")
    dealt = named.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = dealt.select("cloud", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "block", "doc_id", "signature", "runs")
    return met.groupBy("cloud", "first", "second").applyInArrow(meet, "a long, b long")


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id), the latter the smallest id of the document's group."""
    named = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signed = marked(named, shingle)
    marks = ["n", "mark_1", "mark_2"]
    firsts = stored(signed.where("n > 0 AND doc_id IS NOT NULL").groupBy(*marks).agg(F.min("doc_id").alias("first_id")))
    # Equal ids of rows with different texts connect these texts' classes.
    same = signed.select("doc_id", *marks).join(firsts, marks).where("doc_id != first_id").select(F.col("first_id").alias("a"), F.col("doc_id").alias("b"))
    classes = signed.join(firsts, marks).where("doc_id = first_id")
    groups = components(links_within(named, clouds(classes), shingle, percent).union(same))
    found = signed.select("doc_id", F.col("n").alias("n_shingles")).join(groups, F.col("doc_id") == F.col("node"), "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))

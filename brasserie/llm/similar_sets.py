"""Groups of near-duplicate documents by the Jaccard similarity of their word shingles.

A document's set holds its distinct runs of a few words (four by default), lower-cased; a shorter text
is one run. Two documents are linked if their sets share at least a given percentage of their union (85
by default), and a group is what links connect. The result is exact, up to equal 64-bit hashes of
different runs.

- Chunks of the corpus first estimate how many documents hold each run. A set with more runs of its
  own than a link allows is done.
- Documents with equal sets form a class, of which only the one with the smallest id goes on.
- Small sets list their subsets of the exact size that a link takes, for each size that the other set
  may have; sets with a common subset are linked.
- Large sets enter their rarest runs, one more than a link may miss, in inverted lists. Every set of a
  list is compared with the one that has the list's run earliest among its own; then, only in lists
  whose sets are not all connected by now, with all sets that it is not connected to.
- The boundary between small and large sets is the size for which both together cost least.

Null and empty texts have no set and no links. Rows with one id count as one document. Rows without an
id take no part and get no group.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brasserie.llm.chunks import MESSAGE, dealt, estimate, estimates, messages
from brasserie.llm.components import components
from brasserie.llm.frames import in_small_batches, stored
from brasserie.llm.text_arrays import mix, slices, tokens, windows

SHINGLE = 4
PERCENT = 85
MAX_MISSED = 2
LIST_BLOCK = 20_000
SIGNATURE = "doc_id long, n long, mark_1 long, mark_2 long, small array<struct<key: long, low: boolean>>, runs array<struct<run: long, place: int, weight: long>>, members binary"


def shared(a, b, percent: int = PERCENT):
    """How many runs sets of sizes a and b must share to be linked."""
    return -(-percent * (a + b) // (100 + percent))


def largest_small(percent: int = PERCENT) -> int:
    """The largest size of which a link may miss MAX_MISSED runs at most; subsets of larger sets are too many."""
    return -(-100 * (MAX_MISSED + 1) // max(100 - percent, 1)) - 1


def shingles(column: pa.ChunkedArray, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, hash) pairs of a column, in order."""
    rows, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for part in slices(column):
        words = tokens(part, lower=True)
        count = np.bincount(words.row, minlength=len(part))
        row, value = [], []
        for length in range(1, size + 1):
            first, found = windows(words, length)
            own = words.row[first]
            kept = slice(None) if length == size else count[own] == length
            row.append(own[kept])
            value.append(found[kept] + np.uint64(length))
        row, value = np.concatenate(row), np.concatenate(value)
        order = np.lexsort((value, row))
        row, value = row[order], value[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
        rows.append(row[new] + part.first)
        hashes.append(value[new])
    return np.concatenate(rows), np.concatenate(hashes)


def small_keys(members: np.ndarray, alone: int, percent: int = PERCENT) -> list[tuple[int, bool]]:
    """Hashes of the subsets by which a small set finds others; `alone` of its runs, the first, are no one else's.

    The flag tells whether the set is the smaller of the two sizes that a key stands for.
    """
    n, out = len(members), []
    spread = [int(x) for x in mix(members * np.uint64(0x9E3779B97F4A7C15))]
    rest = sum(spread[alone:])
    for other in range(-(-percent * n // 100), 100 * n // percent + 1):
        need = shared(n, other, percent)
        if need > min(n, other) or n - alone < need:
            continue
        for left_out in combinations(spread[alone:], n - alone - need):
            key = (rest - sum(left_out) + 1_000_003 * min(n, other) + 998_244_353 * max(n, other)) % (1 << 64)
            out.append((key - (1 << 64) if key >> 63 else key, n <= other))
    return out


def signatures(docs: DataFrame, key: str, text: str, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """One row for each document: size and hashes of its set, and what it needs to find others."""
    parts, n_chunks, bits = dealt(docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")), "doc_id", "text")
    shift, most = np.uint64(64 - bits), largest_small(percent)

    def count(chunk: tuple, table: pa.Table) -> pa.Table:
        cells, n = np.unique(shingles(table["text"], shingle)[1] >> shift, return_counts=True)
        return messages(chunk[0].as_py(), cells, np.minimum(n, 255).astype(np.uint8), bits, n_chunks)

    def sign(_: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        row, run = shingles(table["text"], shingle)
        cells, place = np.unique(run >> shift, return_inverse=True)
        weight = estimates(answers)[place].astype(np.int64)
        size = np.bincount(row, minlength=len(table))
        ends = np.cumsum(size)
        order = np.lexsort((run, weight, row))
        nth = np.arange(len(row)) - (ends - size)[row]
        listed = (nth <= size[row] - -(-percent * size[row] // 100)) & (weight[order] > 1)
        n_listed = np.bincount(row[listed], minlength=len(table))
        marks = [np.append(np.uint64(0), np.cumsum(mix(run ^ np.uint64(x)), dtype=np.uint64)) for x in (1, 2)]
        marks = [(x[ends] - x[ends - size]).view(np.int64) for x in marks]
        keys, lows, n_keys, members = [np.empty(0, np.int64)], [np.empty(0, bool)], [0], []
        for end, n, found in zip(ends.tolist(), size.tolist(), n_listed.tolist(), strict=True):
            own = order[end - n : end] if found else None
            subsets = small_keys(run[own], int((weight[own] == 1).sum()), percent) if found and n <= most else []
            n_keys.append(len(subsets))
            keys.append(np.array([key for key, _ in subsets], np.int64))
            lows.append(np.array([low for _, low in subsets], bool))
            members.append(run[end - n : end].tobytes() if found else None)
        small = pa.StructArray.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(lows))], ["key", "low"])
        runs = pa.StructArray.from_arrays([pa.array(run[order][listed].view(np.int64)), pa.array(nth[listed].astype(np.int32)), pa.array(np.left_shift(1, weight[order][listed]))], ["run", "place", "weight"])
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "n": pa.array(size.astype(np.int64)),
                "mark_1": pa.array(marks[0]),
                "mark_2": pa.array(marks[1]),
                "small": pa.ListArray.from_arrays(pa.array(np.cumsum(n_keys).astype(np.int32)), small),
                "runs": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_listed)).astype(np.int32)), runs),
                "members": pa.array(members, pa.binary()),
            }
        )

    chunks = parts.groupBy("_chunk")
    known = estimate(chunks.applyInArrow(count, MESSAGE))
    return stored(chunks.cogroup(known.groupBy("chunk")).applyInArrow(sign, SIGNATURE))


def boundary(signed: DataFrame, percent: int = PERCENT) -> int:
    """The largest size of a small set: that with the least subsets and list comparisons in all."""
    runs = F.aggregate("runs", F.lit(0).cast("long"), lambda total, x: total + x["weight"])
    costs = {x.n: x for x in signed.where(F.col("n").between(1, largest_small(percent))).groupBy("n").agg(F.sum(F.size("small")).alias("small"), F.sum(runs).alias("large")).collect()}
    cost = lambda limit: sum(x.small for n, x in costs.items() if n <= limit) + sum(x.large for n, x in costs.items() if n >= shared_from(limit, percent))
    return min(range(largest_small(percent) + 1), key=cost)


def shared_from(limit: int, percent: int = PERCENT) -> int:
    """The smallest size that can be linked to a set larger than `limit`."""
    return -(-percent * (limit + 1) // 100)


def small_links(signed: DataFrame, limit: int) -> DataFrame:
    """Links among sets of at most `limit` runs: all sets with a key to one of the smaller size."""
    keys = signed.where(F.col("n") <= limit).select("doc_id", F.explode("small").alias("x")).select("doc_id", "x.*")
    smallest = keys.groupBy("key").agg(F.min(F.when(F.col("low"), F.col("doc_id"))).alias("a"), F.count("*").alias("n")).where("a IS NOT NULL AND n > 1")
    return keys.join(smallest, "key").select("a", F.col("doc_id").alias("b")).where("a != b").distinct()


def linked(pairs: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Pairs (a, b) whose sets are similar enough."""

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(left, right, strict=True):
            x, y = (np.frombuffer(z.as_buffer(), np.uint64) for z in (x, y))
            both = np.sort(np.concatenate([x, y]))
            out.append(int((both[1:] == both[:-1]).sum()) >= shared(len(x), len(y), percent))
        return pa.array(out, pa.bool_())

    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("members").alias(f"set_{name}"))
    return pairs.join(side("b"), "b").join(side("a"), "a").where(similar("set_a", "set_b")).select("a", "b").distinct()


def _may_link(n, place, other_n, other_place, percent: int):
    """Whether two sets can be linked if the run at these places is the first that they share."""
    left, other_left = n - place, other_n - other_place
    return F.least(left, other_left) >= F.ceil(percent * (n + other_n) / F.lit(100 + percent))


def first_pairs(lists: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Every set of a list with the one that has the run earliest."""
    heads = lists.groupBy("run").agg(F.min(F.struct("place", "doc_id", "n")).alias("head"))
    pairs = lists.join(heads, "run").where(F.col("doc_id") != F.col("head.doc_id"))
    near = _may_link(F.col("n"), F.col("place"), F.col("head.n"), F.col("head.place"), percent)
    return pairs.where(near).select(F.least("doc_id", "head.doc_id").alias("a"), F.greatest("doc_id", "head.doc_id").alias("b")).distinct()


def open_pairs(lists: DataFrame, groups: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Pairs of sets of a list that are not connected yet and may be linked.

    A long list is split into blocks, and a task gets two of them at a time.
    """
    grouped = lists.join(groups, F.col("doc_id") == F.col("node"), "left").withColumn("group", F.coalesce("component", "doc_id")).drop("node", "component")
    mixed = grouped.groupBy("run").agg(F.count("*").alias("length"), F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    blocks = F.ceil(F.col("length") / LIST_BLOCK).cast("int")
    dealt_out = grouped.join(mixed, "run").withColumns({"blocks": blocks, "block": F.pmod(F.xxhash64("doc_id"), blocks).cast("int")})
    met = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt_out = dealt_out.withColumn("other", met).select("run", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "block", "doc_id", "n", "place", "group")

    def meet(table: pa.Table) -> pa.Table:
        x = {name: table[name].to_numpy() for name in ("first", "second", "block", "doc_id", "n", "place", "group")}
        left, right = np.flatnonzero(x["block"] == x["first"]), np.flatnonzero(x["block"] == x["second"])
        found = [np.empty((0, 2), np.int64)]
        for i in left:
            need = shared(x["n"][i], x["n"][right], percent)
            near = np.minimum(x["n"][i] - x["place"][i], (x["n"] - x["place"])[right]) >= need
            other = right[near & (x["group"][i] != x["group"][right])]
            found.append(np.column_stack([np.minimum(x["doc_id"][i], x["doc_id"][other]), np.maximum(x["doc_id"][i], x["doc_id"][other])]))
        pairs = np.unique(np.concatenate(found), axis=0)
        return pa.table({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})

    return dealt_out.groupBy("run", "first", "second").applyInArrow(meet, "a long, b long").distinct()


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id), the latter the smallest id of the document's group.

    Sets hold runs of `shingle` words and are linked from `percent` of their union on.
    """
    signed = signatures(in_small_batches(docs), key, text, shingle, percent)
    marks = ["n", "mark_1", "mark_2"]
    classes = stored(signed.where("n > 0 AND doc_id IS NOT NULL").groupBy(*marks).agg(F.min("doc_id").alias("first_id")))
    limit = boundary(signed, percent)
    slim = signed.where(F.size("runs") > 0).select("doc_id", *marks, "small", "runs").join(classes, marks).where("doc_id = first_id")
    links = small_links(slim, limit)

    entries = slim.where(F.col("n") >= shared_from(limit, percent)).select("doc_id", "n", F.explode("runs").alias("x")).select("doc_id", "n", "x.run", "x.place").distinct()
    several = entries.groupBy("run").agg(F.count("*").alias("length")).where("length > 1").select("run")
    lists = stored(entries.join(several, "run"))
    sets = signed.where("members IS NOT NULL").select("doc_id", "members")
    pairs = stored(first_pairs(lists, percent))
    links = stored(links.union(linked(pairs, sets, percent)))
    more = open_pairs(lists, components(links), percent).join(pairs, ["a", "b"], "left_anti")
    # Equal ids of rows with different texts connect these texts' classes.
    same = classes.join(signed.select("doc_id", *marks), marks).where("doc_id != first_id").select(F.col("first_id").alias("a"), F.col("doc_id").alias("b"))
    groups = components(links.union(linked(more, sets, percent)).union(same))
    found = signed.select("doc_id", F.col("n").alias("n_shingles")).join(groups, F.col("doc_id") == F.col("node"), "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))

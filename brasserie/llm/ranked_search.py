"""Ranked search for the documents that suit each of many texts best, by the words they share.

Documents are indexed in pieces of a few megabytes of text. Within a piece, every term of a query has
a list of documents by falling impact, and the Best Position Algorithm reads these lists:

- A document met in one list is looked up in all others at once, which gives its score and the places
  that it takes in their lists.
- A list's best position is the end of the run of places seen so far without a gap, whether by reading
  or by look-up. No unseen document can have more impact there than the first place after it.
- Reading stops when the sum of these impacts is strictly below the k-th best score, so that equal
  scores are all seen.

A first share of the pieces gives each query a score that its k-th result has at least. In all others a
query then starts from that bound, and mostly ends with the first look at its lists.

Terms are runs of ASCII letters and digits and of characters beyond ASCII, with A-Z lower-cased. The
weight of a term is floor(1000 * ln((2N + 2) / (2 df + 1))); all other steps are whole numbers. Null and
empty texts have no terms: such documents are never found, such queries find nothing. Rows without an id
take no part. Repeated documents are documents of their own; rows with one query id are one query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brasserie.llm.frames import stored
from brasserie.llm.text_arrays import slices, tokens

PIECE_BYTES = 4 << 20
BLOCK_QUERIES = 256
BROADCAST_TERMS = 500_000
FIRST_DEPTH = 16
_BETWEEN = ~np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
_INDEX = "piece long, n_docs long, n_terms long, ids binary, sizes binary, terms binary, ends binary, places binary, counts binary"


def _distinct(row: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (term, text) pairs in order, and how often each comes up."""
    order = np.lexsort((row, term))
    row, term = row[order], term[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (term[1:] != term[:-1])
    first = np.flatnonzero(new)
    return term[first], row[first], np.diff(np.append(first, len(row)))


def index(docs: DataFrame, key: str = "doc_id", text: str = "text", piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Pieces of an inverted index: sorted term hashes, the texts that hold each and how often."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for part in slices(batch.column(1), piece_bytes):
                words = tokens(part, _BETWEEN, lower=True)
                term, row, count = _distinct(words.row, words.hash)
                sizes = np.bincount(words.row, minlength=len(part))
                last = np.flatnonzero(np.append(term[1:] != term[:-1], True)) if len(term) else np.empty(0, np.int64)
                found = ids[part.first : part.first + len(part)], sizes, term[last], last + 1, row.astype(np.uint32), count.astype(np.uint32)
                yield pa.record_batch(
                    [pa.array([int((sizes > 0).sum())]), pa.array([int(sizes.sum())]), *(pa.array([x.tobytes()], pa.binary()) for x in found)],
                    ["n_docs", "n_terms", "ids", "sizes", "terms", "ends", "places", "counts"],
                )

    known = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long"), F.col(text))
    made = known.mapInArrow(pieces, _INDEX.removeprefix("piece long, "))
    return stored(made.select(F.monotonically_increasing_id().alias("piece"), "*"))


def query_terms(queries: DataFrame, key: str, text: str) -> DataFrame:
    """Distinct (query, term) pairs; terms are hashes."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                words = tokens(part, _BETWEEN, lower=True)
                yield pa.record_batch([batch.column(0).take(pa.array(words.row + part.first)), pa.array(words.hash.view(np.int64))], ["query", "term"])

    known = queries.where(F.col(key).isNotNull()).select(F.col(key).alias("query"), F.col(text).alias("text"))
    return known.mapInArrow(found, f"query {queries.schema[key].dataType.simpleString()}, term long").distinct()


def document_counts(pieces: DataFrame, terms: DataFrame) -> DataFrame:
    """How many documents hold each of the given terms: (term, df)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashes, ends in zip(batch.column("terms"), batch.column("ends"), strict=True):
                df = np.diff(np.frombuffer(ends.as_buffer(), np.int64), prepend=0)
                yield pa.record_batch([pa.array(np.frombuffer(hashes.as_buffer(), np.int64)), pa.array(df)], ["term", "df"])

    held = pieces.select("terms", "ends").mapInArrow(count, "term long, df long")
    return held.join(terms.select("term").distinct(), "term").groupBy("term").agg(F.sum("df").alias("df"))


class Lists:
    """Lists of documents by falling impact for all query terms that a piece holds."""

    def __init__(self, piece: dict, terms: np.ndarray, weights: np.ndarray, n_docs: int, n_terms: int):
        read = lambda name, kind: np.frombuffer(piece[name], kind)
        self.ids, sizes, known, ends = read("ids", np.int64), read("sizes", np.int64), read("terms", np.int64), read("ends", np.int64)
        # Terms were sorted as unsigned numbers.
        at = np.searchsorted(known.view(np.uint64), terms.view(np.uint64))
        here = np.flatnonzero(np.append(known, 0)[at] == terms) if len(known) else np.empty(0, np.int64)
        here = here[at[here] < len(known)]
        at = at[here]
        begins = ends[at] - np.diff(ends, prepend=0)[at]
        self.length = ends[at] - begins
        self.start = np.cumsum(self.length) - self.length
        self.number = np.full(len(terms), -1)
        self.number[here] = np.arange(len(here))
        owner = np.repeat(np.arange(len(here)), self.length)
        source = np.arange(len(owner)) + (begins - self.start)[owner]
        self.doc, tf = read("places", np.uint32)[source].astype(np.int64), read("counts", np.uint32)[source].astype(np.int64)
        norm = 10 + 90 * sizes[self.doc] * n_docs // max(n_terms, 1)
        self.impact = weights[here][owner] * (1_000_000_000 * tf // (1000 * tf + 8 * norm))
        self.place = owner * len(self.ids) + self.doc  # rising, for look-ups
        self.order = np.lexsort((-self.impact, owner))
        self.rank = np.empty(len(owner), np.int64)
        self.rank[self.order] = np.arange(len(owner)) - self.start[owner]

    def best(self, terms: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best documents for a query, without those below `floor`."""
        lists = self.number[terms]
        lists = lists[lists >= 0]
        start, length = self.start[lists], self.length[lists]
        at = np.cumsum(length) - length  # where each list begins among the query's places
        seen, position = np.zeros(int(length.sum()), bool), np.zeros(len(lists), np.int64)
        met, scores = np.zeros(len(self.ids), bool), np.zeros(len(self.ids), np.int64)
        depth, kth = FIRST_DEPTH, floor
        while True:
            unread = position < length
            bound = self.impact[self.order[(start + position)[unread]]].sum()
            if bound < max(kth, 1):
                break
            span = np.minimum(length, np.maximum(depth, position)) - position
            places = np.repeat(start + position - (np.cumsum(span) - span), span) + np.arange(span.sum())
            new = np.unique(self.doc[self.order[places]])
            new = new[~met[new]]
            met[new] = True
            wanted = lists[:, None] * len(self.ids) + new
            entry = np.minimum(np.searchsorted(self.place, wanted), len(self.place) - 1)
            hit = self.place[entry] == wanted
            scores[new] = np.where(hit, self.impact[entry], 0).sum(axis=0)
            seen[(at[:, None] + self.rank[entry])[hit]] = True
            for i in np.flatnonzero(unread):
                rest = seen[at[i] + position[i] : at[i] + length[i]]
                gap = int(rest.argmin())
                position[i] += len(rest) if rest[gap] else gap
            found = scores[met]
            if len(found) >= k:
                kth = max(floor, int(np.partition(found, len(found) - k)[len(found) - k]))
            depth *= 2
        found = np.flatnonzero(met & (scores >= max(kth, 1)))
        found = found[np.lexsort((self.ids[found], -scores[found]))][:k]
        return self.ids[found], scores[found]


def _met(pieces: DataFrame, blocks: DataFrame, n_blocks: int, small: bool) -> DataFrame:
    """Every piece with every block of queries; many queries are copied to as many places as needed."""
    pieces = pieces.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    if small:
        return pieces.join(F.broadcast(blocks), "block")
    copies = 64
    spread = blocks.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    return pieces.withColumn("copy", F.pmod(F.xxhash64("piece"), F.lit(copies)).cast("int")).join(spread, ["block", "copy"])


def ranked(docs: DataFrame, queries: DataFrame, query: str, k: int = 10, key: str = "doc_id", text: str = "text", query_text: str = "text", piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """The k documents with the highest scores above 0 for every query: (query, rank, doc_id, score).

    Equal scores are ranked by rising doc_id.
    """
    pieces = index(docs, key, text, piece_bytes)
    n_pieces, n_docs, n_terms = pieces.agg(F.count("*"), F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    terms = stored(query_terms(queries, query, query_text))
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("df") + 1))).cast("long")
    weighed = terms.join(document_counts(pieces, terms), "term").select("query", "term", weight.alias("weight"))
    asked = stored(weighed.groupBy("query").agg(F.collect_list(F.struct("term", "weight")).alias("terms")))
    n_queries, n_asked = asked.agg(F.count("*"), F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()
    n_blocks = max(1, math.ceil(n_queries / BLOCK_QUERIES))
    schema = f"query {queries.schema[query].dataType.simpleString()}, doc_id long, score long"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                asked = row.column("queries").flatten()
                names, floors, lists = (asked.field(x) for x in ("query", "floor", "terms"))
                of_query = lists.flatten()
                own, place = np.unique(of_query.field("term").to_numpy(), return_inverse=True)
                weights = np.zeros(len(own), np.int64)
                weights[place] = of_query.field("weight").to_numpy()
                piece = {name: row.column(name)[0].as_buffer() for name in ("ids", "sizes", "terms", "ends", "places", "counts")}
                here = Lists(piece, own, weights, n_docs, n_terms)
                ends = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
                found = [here.best(place[a:b], k, floor) for a, b, floor in zip(ends[:-1], ends[1:], floors.to_pylist(), strict=True)]
                owner = np.repeat(np.arange(len(found)), [len(x) for x, _ in found])
                columns = [np.concatenate([x[j] for x in found]) if found else np.empty(0, np.int64) for j in (0, 1)]
                yield pa.record_batch([names.take(pa.array(owner)), *map(pa.array, columns)], ["query", "doc_id", "score"])

    def results(some: DataFrame, asked: DataFrame) -> DataFrame:
        block = F.pmod(F.xxhash64("query"), F.lit(n_blocks)).cast("int").alias("block")
        blocks = asked.groupBy(block).agg(F.collect_list(F.struct("query", "floor", "terms")).alias("queries"))
        return _met(some, blocks, n_blocks, n_asked <= BROADCAST_TERMS).drop("n_docs", "n_terms").mapInArrow(search, schema)

    first = F.pmod(F.xxhash64("piece"), F.lit(max(1, math.isqrt(n_pieces)))) == 0
    by_score = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
    top = lambda found: found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    early = stored(top(results(pieces.where(first), asked.withColumn("floor", F.lit(0).cast("long")))).select("query", "doc_id", "score", "rank"))
    floors = early.where(F.col("rank") == k).select("query", F.col("score").alias("floor"))
    bounded = asked.join(floors, "query", "left").withColumn("floor", F.coalesce("floor", F.lit(0)))
    late = results(pieces.where(~first), bounded)
    return top(early.drop("rank").union(late)).select(F.col("query").alias(query), "rank", "doc_id", "score")

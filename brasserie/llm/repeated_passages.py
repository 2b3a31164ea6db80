"""Removal of passages that an earlier document already has.

A window is a run of 13 consecutive words. A word goes if a window that covers it also starts in a
document with a smaller id; windows are judged on the texts as they came in. So the first document
with a passage keeps it, and a passage repeated within one document stays.

Two passes find these windows. In the first, every chunk of the corpus counts its windows in a
count-min sketch; the merged sketches overestimate how many chunks hold a window, never the
reverse. In the second, only windows that may be in several chunks are grouped by their full hash of
128 bits, with the smallest document id of each chunk. So many bits tell all windows of hundreds of
terabytes apart; with 64, some documents would lose words that no other one has.

A null or empty text has no words. Documents with equal ids take nothing from one another. A null
id counts as larger than any other.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from brasserie.llm.chunks import MESSAGE, dealt, estimate, estimates, messages, pack, pack_numbers, unpack, unpack_numbers
from brasserie.llm.text_arrays import covered, slices, tokens, windows

WINDOW = 13
_LAST = np.iinfo(np.int64).max
_SECOND = 0xA24BAED4963EE407


def distinct(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of hashes, sorted by the first one, and the place of every pair among them."""
    order = np.argsort(first)
    one, two = first[order], second[order]
    if np.any((one[1:] == one[:-1]) & (two[1:] != two[:-1])):
        order = np.lexsort((second, first))
        one, two = first[order], second[order]
    new = np.ones(len(order), bool)
    new[1:] = (one[1:] != one[:-1]) | (two[1:] != two[:-1])
    place = np.empty(len(order), np.int64)
    place[order] = np.cumsum(new) - 1
    return one[new], two[new], place


def places(first: np.ndarray, second: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Where the pairs (one, two) stand among distinct pairs sorted by `first`, which hold them all."""
    at = np.searchsorted(first, one)
    while (other := second[at] != two).any():
        at[other] += 1
    return at


class _Windows:
    """Windows of a chunk's texts: distinct hashes in two halves, and per window its place among them."""

    def __init__(self, table: pa.Table, key: str, text: str, size: int):
        ids = table[key].cast(pa.int64()).fill_null(_LAST).to_numpy()
        value, more, owner = [], [], []
        for part in slices(table[text]):
            words = tokens(part)
            first, found = windows(words, size)
            value.append(found)
            more.append(windows(words, size, _SECOND)[1])
            owner.append(ids[part.first + words.row[first]])
        self.owner = np.concatenate(owner or [np.empty(0, np.int64)])
        none = [np.empty(0, np.uint64)]
        self.hashes, self.second, self.place = distinct(np.concatenate(value or none), np.concatenate(more or none))
        self.smallest = np.full(len(self.hashes), _LAST)
        np.minimum.at(self.smallest, self.place, self.owner)


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Documents with `n_words`, `n_removed` and `kept_text`, the words left joined by one space."""
    docs = docs.drop("n_words", "n_removed", "kept_text", "_chunk")
    parts, n, bits = dealt(docs, key, text)
    shift = np.uint64(64 - bits)

    def count(chunk: tuple, table: pa.Table) -> pa.Table:
        cells = np.unique(_Windows(table, key, text, window).hashes >> shift)
        return messages(chunk[0].as_py(), cells, np.ones(len(cells), np.uint8), bits, n)

    def ask(chunk: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        own = _Windows(table, key, text, window)
        cells = own.hashes >> shift
        shared = estimates(answers)[np.cumsum(np.diff(cells, prepend=cells[:1]) > 0)] > 1 if len(cells) else np.empty(0, bool)
        return messages(chunk[0].as_py(), own.hashes[shared], np.stack([own.smallest[shared], own.second[shared].view(np.int64)]), 64, n)

    def answer(table: pa.Table) -> pa.Table:
        keys = [unpack(x) for x in table["keys"].to_pylist()]
        smallest, second = np.concatenate([unpack_numbers(x).reshape(2, -1) for x in table["numbers"].to_pylist()], axis=1)
        hashes, _, at = distinct(np.concatenate(keys), second.view(np.uint64))
        first = np.full(len(hashes), _LAST)
        np.minimum.at(first, at, smallest)
        cuts = np.cumsum([len(x) for x in keys])[:-1]
        earlier = np.split(first[at] < smallest, cuts)
        found = [(pack(x[z]), pack_numbers(y[z])) for x, y, z in zip(keys, np.split(second, cuts), earlier, strict=True)]
        return pa.table({"chunk": table["chunk"], "hashes": pa.array([x for x, _ in found], pa.binary()), "second": pa.array([y for _, y in found], pa.binary())})

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = table.drop_columns("_chunk")
        own = _Windows(table, key, text, window)
        gone = np.zeros(len(own.hashes), bool)
        for one, two in zip(answers["hashes"].to_pylist(), answers["second"].to_pylist(), strict=True):
            gone[places(own.hashes, own.second, unpack(one), unpack_numbers(two).view(np.uint64))] = True
        gone = gone[own.place] | (own.owner > own.smallest[own.place])
        n_words, n_removed, texts, at = [], [], [], 0
        for part in slices(table[text]):
            words = tokens(part)
            first, _ = windows(words, window)
            removed = covered(first[gone[at : at + len(first)]], window, len(words.row))
            at += len(first)
            ends = np.searchsorted(words.row, np.arange(len(part) + 1))
            totals = np.append(0, np.cumsum(removed))[ends]
            n_words.append(np.diff(ends))
            n_removed.append(np.diff(totals))
            data = part.data.tobytes()
            for i in range(len(part)):
                left = data[part.bounds[i] : part.bounds[i + 1]].split()
                if n_removed[-1][i]:
                    left = compress(left, ~removed[ends[i] : ends[i + 1]])
                texts.append(b" ".join(left))
        counts = [pa.array(np.concatenate(x or [np.empty(0, np.int64)]), pa.int64()) for x in (n_words, n_removed)]
        return table.append_column("n_words", counts[0]).append_column("n_removed", counts[1]).append_column("kept_text", pa.array(texts, pa.binary()).cast(pa.string()))

    chunks = parts.groupBy("_chunk")
    shared = estimate(chunks.applyInArrow(count, MESSAGE))
    asked = chunks.cogroup(shared.groupBy("chunk")).applyInArrow(ask, MESSAGE)
    earlier = asked.groupBy("bucket").applyInArrow(answer, "chunk int, hashes binary, second binary")
    added = [StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept_text", StringType())]
    return chunks.cogroup(earlier.groupBy("chunk")).applyInArrow(cut, StructType([*docs.schema.fields, *added]))

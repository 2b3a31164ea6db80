"""Phrases whose words come up together far more often than each part would suggest.

Texts are lower-cased (A-Z), split into pieces at punctuation and line ends, and these into words. Every
language is a corpus of its own; a null language counts as `und`. A candidate is a phrase of two to five
words that comes up at least 100 times. Cut in two after any of its words, with l and r the counts of its
parts and n all words of the language, it scores floor(1000 * a * n / (l * r)), and the cut with the lowest
score counts. A candidate goes if a longer one holds it and comes up as often.

Phrases are counted one length after the other. Words that are frequent enough get a number; a phrase is
packed into 64 bits as the number of its first words and that of its last. It is only counted where both
its first and its last words are frequent phrases. Counters are counting quotient filters, merged across
the chunks of the corpus, so counts are exact.

A null or empty text has no words. Repeated rows count every time. At most 2**32 phrases of one length can
be frequent; more raise an error.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brasserie.llm.chunks import dealt
from brasserie.llm.frames import stored
from brasserie.llm.phrase_counts import EVERYONE, FILTER, filters, frequent_keys, ids_of, merged, packed, permuted, unpacked
from brasserie.llm.text_arrays import covered, mix, slices, tokens

MIN_COUNT = 100
MAX_WORDS = 5
TOP = 2000
UNKNOWN = "und"
HASH_BITS = 64
_ENDS_PIECE = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
_BETWEEN = _ENDS_PIECE | np.isin(np.arange(256), [0x20, 0x09])
_UPPER = np.isin(np.arange(256), range(0x41, 0x5B))
NUMBERED = "chunk int, size long, words binary, phrases binary, totals array<struct<lang: string, n: long>>, spoken array<struct<id: long, lang: string, word: string>>"


class _Words:
    """All words of a chunk: the language and hash of each, and whether it begins a piece."""

    def __init__(self, table: pa.Table):
        langs = table["lang"].combine_chunks().dictionary_encode()
        self.langs = langs.dictionary.to_pylist()
        self.codes = langs.indices.to_numpy()
        seeds = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "little") for x in self.langs], np.uint64)
        self.parts, lang, key, begins = [], [np.empty(0, np.int64)], [np.empty(0, np.uint64)], [np.empty(0, bool)]
        for part in slices(table["text"]):
            part.data = part.data + _UPPER[part.data].astype(np.uint8) * np.uint8(32)
            words = tokens(part, _BETWEEN)
            piece = np.append(0, np.cumsum(_ENDS_PIECE[part.data]))[words.start]
            new = np.ones(len(piece), bool)
            new[1:] = (piece[1:] != piece[:-1]) | (words.row[1:] != words.row[:-1])
            own = self.codes[words.row + part.first]
            self.parts.append((part, words))
            lang.append(own)
            key.append(mix(words.hash ^ seeds[own]) if len(own) else np.empty(0, np.uint64))
            begins.append(new)
        self.lang, self.begins = np.concatenate(lang), np.concatenate(begins)
        self.keys, self.place, self.counts = np.unique(permuted(np.concatenate(key), HASH_BITS), return_inverse=True, return_counts=True)

    def spellings(self, spoken: np.ndarray) -> list[tuple[str, str]]:
        """Language and text of the words with the given places among the distinct ones."""
        first = np.full(len(self.keys), len(self.place))
        np.minimum.at(first, self.place, np.arange(len(self.place)))
        at, out, begin = first[spoken], [None] * len(spoken), 0
        for part, words in self.parts:
            for i in np.flatnonzero((at >= begin) & (at < begin + len(words.row))).tolist():
                word = at[i] - begin
                out[i] = self.langs[self.lang[at[i]]], part.data[words.start[word] : words.end[word]].tobytes().decode()
            begin += len(words.row)
        return out


def _phrases_at(words: np.ndarray, phrases: np.ndarray, length: int) -> np.ndarray:
    """Where a phrase of `length` words begins whose first and last length - 1 words are frequent."""
    n = max(len(words) - length + 1, 0)
    return np.flatnonzero((phrases[:n] > 0) & (phrases[1 : n + 1] > 0))


def _packed_phrases(words: np.ndarray, phrases: np.ndarray, length: int, bits: tuple[int, int]) -> tuple[np.ndarray, ...]:
    """Places of possible phrases; their distinct permuted keys, which of them each is, and their counts."""
    at = _phrases_at(words, phrases, length)
    keys = permuted((phrases[at] << np.uint64(bits[1])) + words[at + length - 1], sum(bits))
    return at, *np.unique(keys, return_inverse=True, return_counts=True)


def numbered(docs: DataFrame, key: str, text: str, lang: str, least: int) -> tuple[DataFrame, DataFrame, int]:
    """Chunks as rows of word numbers, 0 for a rare word or the end of a piece; frequent words; bits of a bucket."""
    parts, n_chunks, _ = dealt(docs.select(F.col(key).alias("id"), F.coalesce(F.col(lang), F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text")), "id", "text")
    log2 = (n_chunks - 1).bit_length()

    def count(chunk: tuple, table: pa.Table) -> pa.Table:
        words = _Words(table)
        return filters(chunk[0].as_py(), words.keys, words.counts, HASH_BITS, log2)

    def number(chunk: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        words = _Words(table)
        ids, speaks = ids_of(answers)
        spoken = np.flatnonzero(speaks)
        own = ids[words.place]
        out = np.insert(own, np.flatnonzero(words.begins), 0)
        out = out[(out > 0) | (np.append(out[1:], 0) > 0)]
        totals = np.bincount(words.lang, minlength=len(words.langs)).tolist()
        named = [{"id": i, "lang": lang, "word": word} for i, (lang, word) in zip(ids[spoken].tolist(), words.spellings(spoken), strict=True)]
        row = {"chunk": chunk[0].as_py(), "size": len(out), "words": packed(out), "phrases": packed(out), "totals": [{"lang": x, "n": n} for x, n in zip(words.langs, totals, strict=True)], "spoken": named}
        kinds = [("chunk", pa.int32()), ("size", pa.int64()), ("words", pa.binary()), ("phrases", pa.binary())]
        kinds += [("totals", pa.list_(pa.struct([("lang", pa.string()), ("n", pa.int64())]))), ("spoken", pa.list_(pa.struct([("id", pa.int64()), ("lang", pa.string()), ("word", pa.string())])))]
        return pa.Table.from_pylist([row], pa.schema(kinds))

    chunks = parts.groupBy("_chunk")
    answers = stored(merged(chunks.applyInArrow(count, FILTER), HASH_BITS, log2, least))
    found = stored(chunks.cogroup(answers.where(F.col("chunk") != EVERYONE).groupBy("chunk")).applyInArrow(number, NUMBERED))
    return found, frequent_keys(answers).select("id", "n"), log2


def longer(chunks: DataFrame, length: int, bits: tuple[int, int], log2: int, least: int) -> tuple[DataFrame, DataFrame]:
    """Chunks with the numbers of their frequent phrases of `length` words; these phrases as (id, first, last, n).

    `bits` are those of the numbers of shorter phrases and of words.
    """
    log2 = min(log2, sum(bits))

    def count(batches):
        for batch in batches:
            for row in batch.to_pylist():
                _, keys, _, counts = _packed_phrases(unpacked(row["words"], row["size"]), unpacked(row["phrases"], row["size"]), length, bits)
                yield from filters(row["chunk"], keys, counts, sum(bits), log2).to_batches()

    def number(table: pa.Table, answers: pa.Table) -> pa.Table:
        row = table.select(["chunk", "size", "words", "phrases"]).to_pylist()[0]
        words = unpacked(row["words"], row["size"])
        at, _, place, _ = _packed_phrases(words, unpacked(row["phrases"], row["size"]), length, bits)
        phrases = np.zeros(len(words), np.uint64)
        phrases[at] = ids_of(answers)[0][place]
        used = covered(np.flatnonzero(phrases), length, len(words))
        kept = used | np.append(False, used[:-1])
        words = np.where(used, words, 0)[kept]
        return pa.table({"chunk": table["chunk"], "size": [len(words)], "words": pa.array([packed(words)], pa.binary()), "phrases": pa.array([packed(phrases[kept])], pa.binary())})

    rows = chunks.select("chunk", "size", "words", "phrases")
    answers = stored(merged(rows.mapInArrow(count, FILTER), sum(bits), log2, least))
    replies = answers.where(F.col("chunk") != EVERYONE)
    asked = rows.join(replies.select("chunk").distinct(), "chunk", "left_semi")
    found = stored(asked.groupBy("chunk").cogroup(replies.groupBy("chunk")).applyInArrow(number, "chunk int, size long, words binary, phrases binary"))
    split = [F.shiftrightunsigned("key", bits[1]).alias("first"), F.col("key").bitwiseAND((1 << bits[1]) - 1).alias("last")]
    return found, frequent_keys(answers).select("id", *split, "n")


def _id_bits(known: DataFrame) -> int:
    bits = int(known.agg(F.coalesce(F.max("id"), F.lit(1))).first()[0]).bit_length()
    if bits > 32:
        raise ValueError("more than 2**32 phrases of one length are frequent; raise the least count")
    return bits


def frequent_phrases(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", least: int = MIN_COUNT, max_words: int = MAX_WORDS) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to `max_words` words that come up at least `least` times, and the words of each language.

    The first has lang, `words` (a list) and n, the second lang and n.
    """
    chunks, counts, log2 = numbered(docs, key, text, lang, least)
    totals = chunks.select(F.explode("totals").alias("x")).groupBy("x.lang").agg(F.sum("x.n").alias("n"))
    words = stored(chunks.select(F.explode("spoken").alias("x")).select("x.*").join(counts, "id"))
    word_bits = bits = _id_bits(words)
    known = words.select("id", "lang", F.array("word").alias("words"), "n")
    levels = [known]
    for length in range(2, max_words + 1):
        chunks, found = longer(chunks, length, (bits, word_bits), log2, least)
        ending = words.select(F.col("id").alias("last"), "word")
        known = known.select(F.col("id").alias("first"), "lang", "words")
        known = stored(found.join(known, "first").join(ending, "last").select("id", "lang", F.concat("words", F.array("word")).alias("words"), "n"))
        bits = _id_bits(known)
        levels.append(known)
    every = levels[0]
    for level in levels[1:]:
        every = every.union(level)
    return every.select("lang", "words", "n"), totals


def collocations(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", least: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP) -> DataFrame:
    """The `top` phrases of every language: (lang, rank, phrase, a, l, r, n, score)."""
    found, totals = frequent_phrases(docs, key, text, lang, least, max_words)
    joined = lambda words: F.array_join(words, " ")
    known = found.select("lang", joined("words").alias("phrase"), "words", F.col("n").alias("a"))
    candidates = known.where(F.size("words") > 1)
    inner = lambda begin: candidates.where(F.size("words") > 2).select("lang", joined(F.slice("words", begin, F.size("words") - 1)).alias("phrase"), "a")
    left = candidates.join(inner(1).union(inner(2)), ["lang", "phrase", "a"], "left_anti")

    cut = left.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cut = cut.withColumns({"first": joined(F.slice("words", F.lit(1), F.col("k"))), "rest": joined(F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")))})
    part = lambda name, count: known.select("lang", F.col("phrase").alias(name), F.col("a").alias(count))
    counted = cut.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(totals, "lang")
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    scored = counted.withColumns({"above": 1000 * exact("a") * exact("n"), "below": exact("l") * exact("r")}).withColumn("score", F.expr("above div below"))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("x"))
    by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.select("lang", "phrase", "a", "x.l", "x.r", "n", "x.score").withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")

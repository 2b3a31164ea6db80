"""Languages of documents, taken as mixtures.

Each language has a model of three-byte groups within words, learnt from labelled texts. A word's
likelihood under a language is that of its groups. Expectation-maximisation finds the proportions of
languages that explain a document's words best. Starting from all languages, the least one is dropped
again and again; of the sets on the way, the one with the best likelihood less a penalty for each
language (Schwarz's criterion) counts. The language with the largest proportion is the prediction.

Texts that are null or have no letter are undetermined (`und`, score 0). Labelled rows with a null
text or label teach nothing. Without any labelled text every document is undetermined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brasserie.llm.text_arrays import Slice, slices

GRAM_BITS = 16
SMOOTHING = 0.5
ROUNDS = 5
UNDETERMINED = "und"

_BYTE = np.arange(256)
_LETTER = np.isin(_BYTE | 32, range(97, 123)) | (_BYTE >= 0x80)
_FOLDED = np.where(_LETTER & (_BYTE < 0x80), _BYTE | 32, np.where(_LETTER, _BYTE, 0)).astype(np.uint32)


def grams(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed three-byte groups around every letter byte, where each word begins among them, and its text."""
    folded = np.zeros(len(part.data) + 2, np.uint32)
    folded[1:-1] = _FOLDED[part.data]
    accented = (part.data[:-1] == 0xC3) & (part.data[1:] >= 0x80) & (part.data[1:] < 0x9F)
    folded[2:-1][accented] += 32
    middle = folded[1:-1]
    value = (folded[:-2] << np.uint32(16)) | (middle << np.uint32(8)) | folded[2:]
    inside = middle > 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[part.bounds[:-1][np.diff(part.bounds) > 0]] |= inside[part.bounds[:-1][np.diff(part.bounds) > 0]]
    places = np.flatnonzero(inside)
    first = np.flatnonzero(begins)
    hashed = (value[places] * np.uint32(2654435769)) >> np.uint32(32 - GRAM_BITS)
    return hashed, np.searchsorted(places, first), np.searchsorted(part.bounds, first, side="right") - 1


@dataclass
class Languages:
    names: list[str]
    log_shares: np.ndarray  # one row of log probabilities for each hashed group, one column a language


def learn(docs: DataFrame, text: str = "text", lang: str = "lang") -> Languages:
    """Count the groups of all labelled texts. The counts have one row for each language and hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column("lang").to_pylist(), object)
            for part in slices(batch.column("text")):
                found, first, row = grams(part)
                owner = names[part.first + np.repeat(row, np.diff(np.append(first, len(found))))]
                for name in set(names[part.first : part.first + len(part)]):
                    totals.setdefault(name, np.zeros(1 << GRAM_BITS, np.int64))
                    totals[name] += np.bincount(found[owner == name], minlength=1 << GRAM_BITS)
        for name, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.record_batch([pa.array([name] * len(seen), pa.string()), pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["lang", "gram", "n"])

    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    found = labelled.mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(set(found["lang"]))
    totals = np.full((1 << GRAM_BITS, len(names)), SMOOTHING)
    np.add.at(totals, (found["gram"].to_numpy(int), found["lang"].map({x: i for i, x in enumerate(names)}).to_numpy(int)), found["n"].to_numpy())
    return Languages(names, np.log(totals / totals.sum(axis=0)).astype(np.float32))


def proportions(likelihood: np.ndarray, first: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """Shares of languages in texts whose words, from `first` on, have rows of log likelihoods."""
    n = np.diff(np.append(first, len(likelihood)))
    text = np.repeat(np.arange(len(first)), n)
    best = likelihood.max(axis=1, keepdims=True)
    weight = np.exp(likelihood - best)
    shares = np.full((len(first), likelihood.shape[1]), 1 / likelihood.shape[1], np.float32)
    chosen, chosen_score = shares, np.full(len(first), -np.inf)
    for size in range(likelihood.shape[1], 0, -1):
        for _ in range(ROUNDS if size > 1 else 1):
            part = weight * shares[text]
            total = part.sum(axis=1, keepdims=True) + np.float32(1e-30)
            shares = np.add.reduceat(part / total, first) / n[:, None]
            shares /= shares.sum(axis=1, keepdims=True) + np.float32(1e-30)
        fit = np.log((weight * shares[text]).sum(axis=1) + np.float32(1e-30)) + best[:, 0]
        score = np.add.reduceat(fit, first) - size * penalty
        better = score > chosen_score
        chosen, chosen_score = np.where(better[:, None], shares, chosen), np.where(better, score, chosen_score)
        least = np.where(shares > 0, shares, np.inf).argmin(axis=1)
        shares = shares.copy()
        shares[np.arange(len(shares)), least] = 0
        shares /= np.maximum(shares.sum(axis=1, keepdims=True), np.float32(1e-30))
    return chosen


def predicted(text: Column, model: Languages) -> Column:
    """struct(lang, score): the main language of a text and its proportion."""

    @F.arrow_udf("lang string, score double")
    def predict(column: pa.Array) -> pa.Array:
        lang, score = np.full(len(column), UNDETERMINED, object), np.zeros(len(column))
        for part in slices(column):
            found, first, row = grams(part)
            if not len(first) or not model.names:
                continue
            likelihood = np.add.reduceat(model.log_shares[found], first)
            begin = np.flatnonzero(np.diff(row, prepend=-1))
            penalty = 0.5 * np.log(np.diff(np.append(begin, len(row))) + 1)
            shares = proportions(likelihood, begin, penalty)
            at = part.first + row[begin]
            lang[at] = np.array(model.names, object)[shares.argmax(axis=1)]
            score[at] = shares.max(axis=1)
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(np.clip(score, 0, 1))], ["lang", "score"])

    none = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(text.rlike(r"\p{L}"), predict(text)).otherwise(none)

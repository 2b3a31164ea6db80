"""Toxicity of documents by a chain of linear classifiers.

The categories of a chain are predicted one after the other. Each has a logistic model over the words
(and beginnings of words) that tell it apart best, and over the probabilities of the categories before
it. In training those come from models that did not see the document, so a later model learns to
trust them as far as they can be trusted on new texts.

The chain is fitted on a bounded number of labelled documents, `SAMPLE`, taken in the order of a hash
of their ids; every document is then judged by its whole text. A null text has no words. Rows with a
null label or text teach nothing, and a category without labelled rows has probability 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brasserie.llm.text_arrays import slices, span_hashes, tokens

SAMPLE = 8_000
FEATURES = 1024
MIN_DEVIATIONS = 4.5
PENALTY = 1e-4
FOLDS = 3
STEPS = 150
_BITS = 20
_PREFIX_BYTES = 4
_NO_LETTER = (np.arange(256) < 0x80) & ~np.isin(np.arange(256) | 32, range(97, 123))


def text_features(column: pa.Array | pa.ChunkedArray, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs of a column: hashed lower-case runs of letters
    and their first bytes.

    `wanted` marks the features to keep.
    """
    rows, found = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for part in slices(column):
        words = tokens(part, _NO_LETTER, lower=True)
        lower = part.data + ((part.data - np.uint8(65)) < 26).astype(np.uint8) * np.uint8(32)
        stems = span_hashes(lower, words.start, np.minimum(words.start + _PREFIX_BYTES, words.end)) * np.uint64(3)
        value = (np.concatenate([words.hash, stems]) >> np.uint64(64 - _BITS)).astype(np.int64)
        row = np.concatenate([words.row, words.row]) + part.first
        if wanted is not None:
            row, value = row[wanted[value]], value[wanted[value]]
        pair = np.unique((row << _BITS) | value)
        rows.append(pair >> _BITS)
        found.append(pair & ((1 << _BITS) - 1))
    return np.concatenate(rows), np.concatenate(found)


@dataclass
class Linear:
    """Weights of selected features (0 for all others) and of the earlier probabilities."""

    weights: np.ndarray
    earlier: np.ndarray
    bias: float

    def probabilities(self, n: int, row: np.ndarray, feature: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        score = np.bincount(row, self.weights[feature], minlength=n) + earlier @ self.earlier + self.bias
        return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def fit(n: int, row: np.ndarray, feature: np.ndarray, earlier: np.ndarray, label: np.ndarray, known: np.ndarray) -> Linear:
    """Logistic regression with a quadratic penalty on the documents marked in `known`."""
    inside = known[row]
    row, feature = row[inside], feature[inside]
    total, positive = known.sum(), (label & known).sum()
    weights = np.zeros(1 << _BITS, np.float32)
    if not 0 < positive < total:
        return Linear(weights, np.zeros(earlier.shape[1]), 30.0 if positive else -30.0)
    seen = np.bincount(feature, minlength=1 << _BITS)
    with_label = np.bincount(feature, label[row], minlength=1 << _BITS)
    share = seen / total
    spread = np.sqrt((share * (1 - share) + 1e-9) * (1 / positive + 1 / (total - positive)))
    apart = np.abs(with_label / positive - (seen - with_label) / (total - positive)) / spread
    chosen = np.argsort(-apart, kind="stable")[:FEATURES]
    chosen = chosen[apart[chosen] >= MIN_DEVIATIONS]
    column = np.full(1 << _BITS, -1)
    column[chosen] = np.arange(len(chosen))
    used = column[feature] >= 0
    row, place = row[used], column[feature[used]]
    w, squares = np.zeros(len(chosen) + earlier.shape[1] + 1), np.full(len(chosen) + earlier.shape[1] + 1, 1e-8)
    w[-1] = np.log(positive / (total - positive))
    for _ in range(STEPS):
        score = np.bincount(row, w[place], minlength=n) + earlier @ w[len(chosen) : -1] + w[-1]
        error = np.where(known, 1 / (1 + np.exp(-np.clip(score, -30, 30))) - label, 0)
        slope = np.concatenate([np.bincount(place, error[row], minlength=len(chosen)), error @ earlier, [error.sum()]]) / total
        slope[:-1] += PENALTY * w[:-1]
        squares += slope**2
        w -= 0.3 * slope / np.sqrt(squares)
    weights[chosen] = w[: len(chosen)]
    return Linear(weights, w[len(chosen) : -1], float(w[-1]))


def fit_chain(texts: pa.ChunkedArray, labels: list[np.ndarray]) -> list[Linear]:
    """One model for each category; later ones learn from out-of-fold probabilities of earlier ones."""
    n = len(texts)
    row, feature = text_features(texts)
    fold, earlier, chain = np.arange(n) % FOLDS, np.empty((n, 0)), []
    for i, label in enumerate(labels):
        chain.append(fit(n, row, feature, earlier, label, np.ones(n, bool)))
        if i + 1 < len(labels):
            held_out = np.zeros(n)
            for k in range(FOLDS):
                model = fit(n, row, feature, earlier, label, fold != k)
                held_out[fold == k] = model.probabilities(n, row, feature, earlier)[fold == k]
            earlier = np.column_stack([earlier, held_out])
    return chain


def learn(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...], key: str = "doc_id", text: str = "text", sample: int = SAMPLE) -> list[Linear]:
    """Fit a chain over the 0/1 columns `categories` of `labels`, in that order."""
    known = labels.select(F.col(key).alias("_key"), *(F.col(x).cast("int").alias(f"_{x}") for x in categories)).dropna()
    some = known.distinct().orderBy(F.xxhash64("_key"), *known.columns).limit(sample)
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).where("_text IS NOT NULL").join(F.broadcast(some), "_key").orderBy(F.xxhash64("_key", "_text")).limit(sample).toArrow()
    return fit_chain(rows["_text"], [rows[f"_{x}"].to_numpy() == 1 for x in categories])


def predicted(text: Column, chain: list[Linear], categories: tuple[str, ...]) -> Column:
    """Probability of every category, as a struct of doubles."""
    wanted = np.any([model.weights != 0 for model in chain], axis=0)
    kept = np.flatnonzero(wanted)
    slim = [(model.weights[kept], model.earlier, model.bias) for model in chain]

    @F.arrow_udf(", ".join(f"{x} double" for x in categories))
    def predict(column: pa.Array) -> pa.Array:
        n = len(column)
        inside = np.zeros(1 << _BITS, bool)
        inside[kept] = True
        row, feature = text_features(column, inside)
        place, earlier = np.searchsorted(kept, feature), np.empty((n, 0))
        for weights, before, bias in slim:
            earlier = np.column_stack([earlier, Linear(weights, before, bias).probabilities(n, row, place, earlier)])
        return pa.StructArray.from_arrays([pa.array(x) for x in earlier.T], list(categories))

    return predict(text)

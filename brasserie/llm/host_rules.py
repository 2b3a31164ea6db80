"""Quality rules that judge documents by their own text and by the host they come from.

Each document is measured and held against rules. A host's share of failing documents is shrunk
towards what is usual among hosts, by a beta prior fitted to all hosts, so that a host with few
documents is not condemned for one of them. A document's own evidence grows with its symbols up to one
half, which it has from a tenth as many symbols as words on. Its risk is that evidence plus, for the
part left open, its host's shrunk share. Documents whose risk reaches a limit are rejected: by default
all with too many symbols, those near that number if their host often fails, and everything from a
host that mostly fails.

A null text counts as empty and fails for its length. Documents without a host are judged alone.
Repeated rows are judged like any others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brasserie.llm.frames import small_side, stored, with_columns
from brasserie.llm.text_arrays import Slice, covered, slices, tokens, windows

REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MAX_SYMBOL_PERCENT = 10
RISK_LIMIT = 0.5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_LINE_FEED = np.arange(256) == 10
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80


def _first_seen(row: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Whether each (text, hash) pair comes up for the first time."""
    order = np.lexsort((value, row))
    same = (row[order][1:] == row[order][:-1]) & (value[order][1:] == value[order][:-1])
    first = np.ones(len(row), bool)
    first[order[1:]] = ~same
    return first


def _repeated(row: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Which (text, hash) pairs come up twice or more, the first time included."""
    key = value + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    ordered = np.sort(key)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    return np.isin(key, twice) if len(twice) else np.zeros(len(key), bool)


def measure(part: Slice) -> list[np.ndarray]:
    """The COUNTS of every text of a slice."""
    n = len(part)
    words = tokens(part)
    per_text = lambda row, weights=None: np.bincount(row, weights, minlength=n).astype(np.int64)
    characters = np.append(0, np.cumsum(_STARTS_CHARACTER[part.data]))
    symbols = np.append(0, np.cumsum(_SYMBOL[part.data]))

    lines = tokens(part, _LINE_FEED)
    has_word = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    line_row, line_hash = lines.row[has_word], lines.hash[has_word]

    first, value = windows(words, REPEAT_WINDOW)
    repeated = covered(first[_repeated(words.row[first], value)], REPEAT_WINDOW, len(words.row))
    return [
        per_text(words.row),
        per_text(words.row, characters[words.end] - characters[words.start]),
        symbols[part.bounds[1:]] - symbols[part.bounds[:-1]],
        per_text(line_row[~_first_seen(line_row, line_hash)]),
        per_text(words.row[repeated]),
    ]


def text_counts(text: Column) -> Column:
    """Counts of a text as a struct of longs.

    n_words; word_chars: code points in words; n_symbols: characters of `#*$%&|<>`; n_dup_lines:
    lines with a word that equal an earlier line; n_repeat_words: words in runs of eight words that
    the text holds twice or more.
    """

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNTS))
    def count(column: pa.Array) -> pa.Array:
        found = [measure(part) for part in slices(column)]
        columns = [np.concatenate([x[i] for x in found]) if found else np.empty(0, np.int64) for i in range(len(COUNTS))]
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in columns], list(COUNTS))

    # A filter on the counts would otherwise be pushed below them and count every text again.
    return count.asNondeterministic()(text)


def host_rates(failures: DataFrame) -> DataFrame:
    """Per host: documents, failing documents and their shrunk share.

    The prior's mean and strength follow from the mean and variance of the hosts' shares, less the
    variance that their numbers of documents alone would cause.
    """
    hosts = stored(failures.where("host IS NOT NULL").groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("k")))
    share = F.col("k") / F.col("n")
    prior = hosts.agg(
        F.avg(share).alias("mean"),
        F.greatest(F.var_pop(share) - F.avg(share * (1 - share) / F.col("n")), F.lit(1e-6)).alias("variance"),
    ).select("mean", F.greatest(F.col("mean") * (1 - F.col("mean")) / F.col("variance") - 1, F.lit(1.0)).alias("strength"))
    mean, strength = prior.select("mean").scalar(), prior.select("strength").scalar()
    return hosts.select("host", "n", "k", ((F.col("k") + mean * strength) / (F.col("n") + strength)).alias("host_rate"))


def judge(docs: DataFrame, text: str = "text", host: str = "source", risk_limit: float = RISK_LIMIT) -> DataFrame:
    """Add the counts, `base_failed`, `host_rate` and `kept` to every document."""
    measured = with_columns(docs, {"_counts": text_counts(F.col(text))})
    counts = {name: F.col(f"_counts.{name}") for name in COUNTS}
    base_failed = (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"])
    symbols_failed = 100 * counts["n_symbols"] > MAX_SYMBOL_PERCENT * counts["n_words"]
    failed = base_failed | symbols_failed
    rates = stored(host_rates(measured.select(F.col(host).alias("host"), failed.alias("failed"))).select(F.col("host").alias("_host"), F.col("host_rate").alias("_rate")))
    judged = measured.join(small_side(rates), F.col(host) == F.col("_host"), "left")
    rate = F.coalesce(F.col("_rate"), F.lit(0.0))
    own = F.least(F.lit(0.5), 50 * counts["n_symbols"] / F.greatest(MAX_SYMBOL_PERCENT * counts["n_words"], F.lit(1)))
    kept = ~base_failed & (own + (1 - own) * rate < risk_limit)
    return with_columns(judged, counts | {"base_failed": base_failed, "kept": kept, "host_rate": F.col("_rate")}).drop("_counts", "_host", "_rate")

"""Phrase mining, ranked search and signature-based near duplicates against brute force; rows are made up for the test."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from brasserie.llm import collocations, minhash, phrase_counts, ranked_search

SCHEMA = "doc_id long, text string, lang string, n int, score string, block int, `group` int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _frame(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, lang, 1, "x", 2, 3) for i, text, lang in rows], SCHEMA)


def _texts():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeÉ", k=rng.randint(1, 4))) for _ in range(120)]
    some = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", "  ", " ", "\t", ", ", ".\n", "\x0b"]) for _ in range(n))
    texts = [some(rng.randint(0, 60)) for _ in range(150)]
    texts += ["Ab cd a Ab cd a Ab cd a"] * 6 + [some(9_000), None, "", " \n.,", "one", "a a a a a a", "É é É"]
    return [(i, t, [None, "en", "und", "fr"][i % 4]) for i, t in enumerate(texts)]


def _phrases(rows, least, max_words, top):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, max_words + 1):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        known = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        held = lambda p: any(f[q] >= f[p] and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q in known if len(q) > len(p))
        best = []
        for p, a in known.items():
            if not held(p):
                score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(best)[:top])]
    return sorted(out)


@pytest.mark.parametrize("least, max_words, top", [(4, 5, 40), (2, 3, 2000), (10**6, 5, 10)])
def test_phrases_are_those_of_plain_counting(spark, least, max_words, top):
    rows = _texts()
    got = collocations.collocations(_frame(spark, rows), least=least, max_words=max_words, top=top).collect()
    assert sorted(map(tuple, got)) == _phrases(rows, least, max_words, top)


@given(st.dictionaries(st.integers(0, 2**20 - 1), st.integers(1, 2**40), max_size=60), st.sampled_from([20, 37, 64]))
def test_filters_lose_nothing(counts, bits):
    keys = np.array(list(counts), np.uint64)
    mixed = phrase_counts.permuted(keys, bits)
    order = np.argsort(mixed)
    found = {}
    for row in phrase_counts.filters(0, mixed[order], np.array(list(counts.values()), np.uint64)[order], bits, 3).to_pylist():
        own = phrase_counts.content(row["bucket"], row["size"], row["runs"], row["remainders"], bits, 3)
        found |= zip(phrase_counts.restored(own, bits).tolist(), phrase_counts.unpacked(row["counts"], row["size"]).tolist(), strict=True)
    assert found == counts


def _ranked(docs, queries, k):
    terms = {i: Counter(TERM.findall((t or "").translate(LOWER))) for i, t, _ in docs if i is not None}
    n_docs, n_terms = sum(1 for t in terms.values() if t), sum(t.total() for t in terms.values())
    df = Counter(w for t in terms.values() for w in t)
    out = []
    for item, text in queries:
        scores = Counter()
        for w in set(TERM.findall((text or "").translate(LOWER))) & set(df):
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1)))
            for i, t in terms.items():
                if t[w]:
                    scores[i] += weight * (1_000_000_000 * t[w] // (1000 * t[w] + 8 * (10 + 90 * t.total() * n_docs // n_terms)))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        out += [(item, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    return sorted(out)


@pytest.mark.parametrize("k, piece_bytes", [(10, 1 << 22), (3, 400), (1, 2000)])
def test_search_finds_the_best_by_full_scores(spark, k, piece_bytes):
    docs = [*_texts(), (None, "ab cd", "en")]
    queries = [(7, "Ab CD, a"), (8, None), (9, "..."), (10, "É"), (11, "nowhere"), (12, docs[3][1]), (13, docs[156][1][:900]), (14, "a-b.c_d")]
    asked = spark.createDataFrame(queries, "item_id int, text string")
    got = ranked_search.ranked(_frame(spark, docs).repartition(5), asked, "item_id", k, piece_bytes=piece_bytes).collect()
    assert sorted(map(tuple, got)) == _ranked(docs, queries, k)


def test_many_queries_meet_all_pieces(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_QUERIES", 4)
    monkeypatch.setattr(ranked_search, "BROADCAST_TERMS", 0)
    docs = _texts()
    queries = [(i, t) for i, t, _ in docs[:20]]
    got = ranked_search.ranked(_frame(spark, docs), spark.createDataFrame(queries, "q long, text string"), "q", 4, piece_bytes=700).collect()
    assert sorted(map(tuple, got)) == _ranked(docs, queries, 4)


def _copies():
    """Chains and clouds of near copies, equal sets, short and odd texts."""
    rng = random.Random(11)
    some = lambda n: [rng.choice("abcdefghij") + str(rng.randrange(90)) for _ in range(n)]
    base, texts = some(150), []
    for n in (0, 1, 3, 6, 9, 12, 16, 20) * 4:
        texts.append(" ".join("new" + str(rng.random()) if i in set(rng.sample(range(150), n)) else w for i, w in enumerate(base)))
    chain = some(60)
    for _ in range(12):
        texts.append(" ".join(chain))
        chain = [*chain[3:], *some(3)]
    texts += ["A b c d e", "a B c d e f", "b a", "a b", "one", "ONE", "x y x y x", "y x y x", None, "", " \x0b ", " ".join(some(9_000)), " ".join(base).upper()]
    rng.shuffle(texts)
    return list(enumerate(texts))


def _groups(rows, shingle, percent):
    sets = {}
    for i, text in rows:
        words = WORD.findall((text or "").translate(LOWER))
        sets[i] = {tuple(words[at : at + shingle]) for at in range(max(1, len(words) - shingle + 1))} if words else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("shingle, percent, block", [(2, 80, 2_000), (2, 80, 3), (5, 90, 2_000)])
def test_near_copies_are_those_of_all_pairs(spark, monkeypatch, shingle, percent, block):
    monkeypatch.setattr(minhash, "BLOCK", block)
    rows = _copies()
    got = minhash.near_copies(_frame(spark, [*((i, t, None) for i, t in rows), (None, "a b", None), (*rows[5], None)]), shingle=shingle, percent=percent).collect()
    assert len(got) == len(rows) + 2
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == _groups(rows, shingle, percent)


def test_batches_drop_only_hopeless_pairs():
    """The chance that a pair at the limit is dropped stays small, and unlike pairs go at the first batch."""
    limits = minhash.fewest_matches(80, 1e-7)
    rng = np.random.default_rng(1)
    agree = lambda similarity: [(rng.random((20_000, n)) < similarity).sum(axis=1) for n, _ in limits[:1]][0]
    assert (agree(0.8) < limits[0][1]).mean() < 1e-3
    assert (agree(0.1) < limits[0][1]).mean() > 0.9


def test_empty_tables_have_empty_results(spark):
    none = _frame(spark, [])
    asked = spark.createDataFrame([(1, "a")], "item_id long, text string")
    results = [collocations.collocations(none), minhash.near_copies(none), ranked_search.ranked(none, asked, "item_id"), ranked_search.ranked(_frame(spark, _texts()), asked.limit(0), "item_id")]
    assert [df.count() for df in results] == [0] * 4

"""Operators over documents against brute-force versions, on small rows made up for the test."""

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from brasserie.llm import host_rules, language, mixing, packing, repeated_passages, similar_sets, token_files, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts():
    """Copies, near copies, shared passages, and odd texts: null, empty, blank, very long, repeated rows."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(600)]
    some = lambda n: " ".join(rng.choices(words, k=n))
    base, passage = some(180), some(30)
    near = [" ".join(w if i not in {rng.randrange(180) for _ in range(k)} else "changed" for i, w in enumerate(base.split())) for k in (0, 1, 2, 3, 4, 6, 9)]
    short = ["a b c d e f g h", "a b c d e f g h i", "A b  c\td e f g h", "one", "one", "one two three", "one two", *(some(n) for n in range(5, 24))]
    texts = [base, *near, *short, *(t + " extra" for t in short[-12:]), some(40) + " " + passage, passage + "\n" + some(50), "x y \x0b z", None, "", " \n ", some(20_000), "Éa\nÉa\nb\n\n"]
    return [(i, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 5}", 1) for i, t in _texts()]
    return spark.createDataFrame([*rows, (None, "no id here", None, None, None)], SCHEMA).checkpoint()


def test_passages_of_earlier_documents_go(docs):
    first, texts = {}, {i: WORD.findall(t or "") for i, t in _texts()}
    for i, words in texts.items():
        for at in range(len(words) - 12):
            first.setdefault(tuple(words[at : at + 13]), i)
    got = {r.doc_id: r for r in repeated_passages.without_repeats(docs).collect()}
    assert len(got) == len(texts) + 1
    for i, words in texts.items():
        gone = [False] * len(words)
        for at in range(len(words) - 12):
            if first[tuple(words[at : at + 13])] < i:
                gone[at : at + 13] = [True] * 13
        assert (got[i].n_words, got[i].n_removed) == (len(words), sum(gone))
        assert got[i].kept_text == " ".join(w for w, x in zip(words, gone) if not x)


def test_hashes_that_agree_in_one_half_stay_apart():
    first = np.array([5, 3, 5, 5, 9, 3, 5], np.uint64)
    second = np.array([2, 7, 1, 2, 2, 7, 8], np.uint64)
    one, two, place = repeated_passages.distinct(first, second)
    assert list(zip(one.tolist(), two.tolist())) == [(3, 7), (5, 1), (5, 2), (5, 8), (9, 2)]
    assert place.tolist() == [2, 0, 1, 2, 4, 0, 3]
    assert repeated_passages.places(one, two, first, second).tolist() == place.tolist()


@pytest.mark.parametrize("shingle, percent, limit", [(4, 85, None), (4, 85, 0), (4, 85, 19), (5, 80, None), (5, 80, 0), (5, 80, 14)])
def test_near_duplicates_are_those_of_all_pairs(docs, monkeypatch, shingle, percent, limit):
    sets = {}
    for i, t in _texts():
        words = WORD.findall(re.sub("[A-Z]", lambda x: x[0].lower(), t or ""))
        sets[i] = {tuple(words[at : at + shingle]) for at in range(max(1, len(words) - shingle + 1))} if words else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    if limit is not None:
        monkeypatch.setattr(similar_sets, "boundary", lambda *_: limit)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets.similar_groups(docs, shingle=shingle, percent=percent).collect() if r.doc_id is not None}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_quality_counts_and_host_verdicts(spark):
    line = "these are eight quite different plain english words"
    texts = [line + " and some more of them that nobody has ever seen before today", f"{line} {line} {line}", "$$ a#b\nsame line\nsame line\n\n \n", None]
    rows = [(i, t, None, "good", None) for i, t in enumerate(texts)] + [(10 + i, texts[0] if i % 20 == 0 else "bad", None, "bad", None) for i in range(60)]
    rows += [(100 + i, texts[0], None, f"h{i % 9}" if i % 10 else "good", None) for i in range(90)]
    got = {r.doc_id: r for r in host_rules.judge(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (got[1].n_words, got[1].n_repeat_words, got[1].base_failed) == (24, 24, True)
    assert (got[2].n_symbols, got[2].n_dup_lines, got[2].word_chars) == (3, 1, 21)
    assert (got[3].n_words, got[3].kept) == (0, False)
    assert got[0].kept and got[100].kept
    assert not got[10].base_failed and not got[10].kept


def test_symbols_count_together_with_the_host(spark):
    clean = " ".join(f"word{i}" for i in range(30))
    noisy = clean + " " + "#$%&" * 10
    rows = [(i, noisy if i % 10 == 0 else clean, None, "usual", None) for i in range(100)]
    rows += [(100 + i, noisy if i % 5 < 2 else clean, None, "worse", None) for i in range(100)]
    rows += [(200, noisy, None, None, None), (201, clean, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = lambda **limit: {r.doc_id for r in host_rules.judge(docs, **limit).where("kept").collect()}
    good, usual = {i for i, text, *_ in rows if text == clean}, {i for i in range(0, 100, 10)}
    assert kept() == good
    assert kept(risk_limit=0.6) == good | usual | {200}


def test_hosts_decide_on_texts_near_the_limit(spark):
    clean = " ".join(f"word{i}" for i in range(50))
    near, noisy = clean + " $$$$", clean + " " + "#$%&" * 10
    rows = [(i, noisy if host and i % 5 < 2 else clean, None, f"h{host}", None) for host in (0, 1) for i in range(host * 100, host * 100 + 100)]
    docs = spark.createDataFrame([*rows, (200, near, None, "h0", None), (201, near, None, "h1", None), (202, near, None, None, None)], SCHEMA)
    kept = {r.doc_id for r in host_rules.judge(docs).where("kept").collect()}
    assert kept == {i for i, text, *_ in rows if text == clean} | {200, 202}


def test_words_between_bars_fail_for_their_symbols(spark):
    words = [f"word{i}" for i in range(40)]
    texts = [" | ".join(words), " ".join(words), " ".join(words) + " | & | &"]
    rows = [(i, text, None, "usual", None) for i, text in enumerate([*texts, *texts[1:2] * 20])]
    got = {r.doc_id: r for r in host_rules.judge(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (got[0].n_words, got[0].n_symbols, got[0].base_failed) == (79, 39, False)
    assert [got[i].kept for i in range(3)] == [False, True, True]


def test_mix_meets_targets_and_repeats_itself(docs):
    got = mixing.mixed(docs, block_words=16).collect()
    again = mixing.mixed(docs.repartition(5), block_words=16).collect()
    assert Counter(map(str, got)) == Counter(map(str, again)) and len(got) == docs.count()
    taken = defaultdict(int)
    for r in got:
        assert r.taken <= 3 * r.size
        taken[r.source_size, r.target] += r.taken
    assert all(abs(n - target) <= 1 for (_, target), n in taken.items())
    assert sum(target for _, target in taken) == pytest.approx(sum(r.size for r in got))


def test_every_stretch_of_the_mix_has_the_targets_shares(spark):
    docs = spark.createDataFrame([(i, "w " * (20 + i % 41), "abc"[i % 7 % 3]) for i in range(400)], "doc_id long, text string, source string")
    pieces = mixing.pieces(docs, block_words=16).where("slot IS NOT NULL").collect()
    targets, stretches = {r.source: r.target for r in pieces}, defaultdict(lambda: defaultdict(int))
    for r in pieces:
        stretches[r.slot // 100][r.source] += r.taken
    del stretches[max(stretches)]
    assert len(stretches) >= 8
    for words in stretches.values():
        assert all(abs(words[x] / sum(words.values()) - target / sum(targets.values())) < 0.04 for x, target in targets.items())
    slots = sorted((slot, r.doc_id) for r in mixing.mixed(docs).collect() for slot in r.slots)
    assert [r.doc_id for r in mixing.in_proportion(docs).collect()] == [i for _, i in slots]


def test_token_files_and_packed_sequences_hold_all_ids(spark, docs, scratch, tokenizer_file):
    definition = tokenizer_file("word_bpe_49k.json")
    plain = Tokenizer.from_str(definition)
    want = {i: [*plain.encode(t or "", add_special_tokens=False).ids, 2] for i, t in _texts()}
    known = docs.where("doc_id IS NOT NULL")
    back = token_files.read(token_files.write(known, scratch + "/tokens", definition, 2, length=64)).orderBy("start").collect()
    assert [r.doc_id for r in back] == sorted(want)
    assert all(np.frombuffer(r.ids, "<u4").tolist() == want[r.doc_id] for r in back)
    file = token_files.SequenceFile(token_files.write(known.limit(1), scratch + "/one", definition, 2, length=64).first().file)
    ids, mask = file[0]
    assert len(ids) == len(mask) == 64 and not ids.flags.owndata

    pieces = packing.packed(packing.cut(known, definition, 2, tokens=2048)).collect()
    ids, filled = defaultdict(bytes), defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.piece)):
        assert p.start * 4 == len(ids[p.doc_id])
        ids[p.doc_id] += p.ids
        filled[p.sequence_id].append((p.offset, p.length))
    assert {i: zlib.crc32(x) for i, x in ids.items()} == {i: zlib.crc32(np.array(x, "<u4").tobytes()) for i, x in want.items()}
    for parts in filled.values():
        ends = [offset + length for offset, length in sorted(parts)]
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_packing_keeps_to_every_capacity():
    counts = {600: 5, 300: 9, 7: 40}
    runs = packing.plan(counts, packing.Capacity(tokens=1000, documents=4, attention=500_000))
    bins = defaultdict(list)
    for length, rank, n, each, sequence, offset in runs:
        for i in range(n):
            bins[sequence + i // each].append(length)
    assert Counter(x for b in bins.values() for x in b) == counts
    assert all(sum(b) <= 1000 and len(b) <= 4 and sum(x * x for x in b) <= 500_000 for b in bins.values())


def test_language_of_new_texts(spark):
    rng = random.Random(1)
    syllables = {"en": ["the", "ing", "and", "tion"], "fr": ["eau", "oi", "que", "é"]}
    text = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(n))
    rows = [(i, text(lang, 30), lang) for i, lang in enumerate(["en", "fr"] * 20)] + [(98, None, "en"), (99, "so", None)]
    model = language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = [("en", text("en", 40)), ("fr", text("fr", 40)), ("en", text("en", 60) + " " + text("fr", 20)), ("und", None), ("und", "12 - 3"), ("und", "")]
    got = spark.createDataFrame(new, "want string, text string").select("want", language.predicted(F.col("text"), model).alias("p")).collect()
    assert [r.p.lang for r in got] == [r.want for r in got]
    assert 0.6 < got[2].p.score < 0.9 and got[3].p.score == 0


def test_toxicity_of_new_documents(spark):
    """Words that stand for insults are made up."""
    rng = random.Random(2)
    words = ["".join(rng.choices("aeioubcdfg", k=5)) for _ in range(300)]
    bad = lambda: rng.choice(["zorkig", "zorkel", "vump"])
    text = lambda toxic: " ".join([*rng.choices(words, k=60), *(bad() for _ in range(3 * toxic))])
    docs = spark.createDataFrame([(i, text(i % 4 == 0)) for i in range(800)] + [(None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), int(i % 4 == 0)) for i in range(600)] + [(5, None, 1)], "doc_id long, quality int, toxic int")
    chain = toxicity.learn(docs, labels, ("quality", "toxic"))
    got = docs.where("doc_id >= 600 OR doc_id IS NULL").select("doc_id", toxicity.predicted(F.col("text"), chain, ("quality", "toxic")).alias("p")).collect()
    assert sum((r.p.toxic > 0.5) == (r.doc_id is not None and r.doc_id % 4 == 0) for r in got) >= len(got) - 4


def test_empty_tables_and_clashing_columns(spark, tokenizer_file, scratch):
    none = spark.createDataFrame([], SCHEMA)
    definition = tokenizer_file("word_bpe_49k.json")
    results = [repeated_passages.without_repeats(none), similar_sets.similar_groups(none), host_rules.judge(none), mixing.mixed(none), mixing.in_proportion(none)]
    results += [packing.packed(packing.cut(none, definition, 2)), token_files.read(token_files.write(none, scratch, definition, 2))]
    assert [df.count() for df in results] == [0] * len(results)
    one = spark.createDataFrame([(1, "a b", "s", 5, "x", True)], "doc_id long, text string, source string, n_words int, kept_text string, kept boolean")
    assert repeated_passages.without_repeats(one).first().n_words == 2 and host_rules.judge(one).first().kept is False
    assert similar_sets.similar_groups(one).count() == mixing.mixed(one).count() == packing.packed(packing.cut(one, definition, 2)).count() == 1

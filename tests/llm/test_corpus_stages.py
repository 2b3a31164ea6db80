"""Stages of the corpus pipeline on small rows made up for the test."""

import zlib

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from brasserie.llm import packing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def _rows(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in texts], SCHEMA)


def test_near_copies_from_four_fifths_on_go(spark):
    """A changed word in the middle costs five of 45 runs of five words: 40 of 50 are shared."""
    words = [f"w{i}" for i in range(49)]
    near = [*words[:20], "changed", *words[21:]]
    less = [*words[:10], "other", *words[11:30], "changed", *words[31:]]
    docs = _rows(spark, [(1, " ".join(words)), (2, " ".join(near)), (3, " ".join(less))])
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {1, 3}


def test_packed_documents_make_whole_sequences(spark, tokenizer_file):
    texts = {i: " ".join(f"w{i * j}" for j in range(300 * i)) for i in range(1, 6)}
    pieces = corpus_pipeline.pack(spark, _rows(spark, texts.items()), "").checkpoint()
    sequences = {r.sequence_id: r.ids for r in packing.sequences(pieces).collect()}
    found = dict.fromkeys(texts, b"")
    for p in sorted(pieces.collect(), key=lambda p: (p.doc_id, p.start)):
        ids = sequences[p.sequence_id][4 * p.offset : 4 * (p.offset + p.length)]
        assert zlib.crc32(ids) == p.ids_crc32
        found[p.doc_id] += ids
    plain = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json"))
    assert found == {i: np.array([*plain.encode(t, add_special_tokens=False).ids, 0], "<u4").tobytes() for i, t in texts.items()}


def test_different_texts_with_one_id_stay(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    docs = _rows(spark, [(1, one), (1, one), (1, two), (2, two + " more"), (3, three), (3, one + " more"), (0, three + " more")])
    left = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(left) == sorted([(1, one), (1, two), (0, three + " more")])

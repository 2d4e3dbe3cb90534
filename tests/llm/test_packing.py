"""Packing of documents into sequences, on texts made up for the tests."""

import math
import os
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dimspark.llm import packing
from dimspark.llm.packing import crossover, packed, token_pieces
from dimspark.llm.subwords import encoder

FILE = Path(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_vocabulary = pytest.mark.skipif(not FILE.is_file(), reason="TOKENIZER_DIR names no vocabulary")


@needs_vocabulary
def test_ids_equal_those_of_the_tokenizer():
    tokenizer = Tokenizer.from_file(str(FILE))
    tokenizer.encode_special_tokens = True
    encode, rnd = encoder(FILE.read_text("utf-8")), random.Random(2)
    parts = [" ", " ", "\n", "\t", "'s", "'", "The", "é", "12", "²", "_", ",", "Ω", "中", "\x85", "\xa0", "́", "😀", "<|endoftext|>", "ll"]
    for text in ["", "a " * 5000, *("".join(rnd.choices(parts, k=rnd.randrange(40))) for _ in range(3000))]:
        assert encode(text) == tokenizer.encode(text, add_special_tokens=False).ids


@needs_vocabulary
def test_pieces_make_up_the_documents(spark):
    docs = [(1, "one two three " * 30, "x"), (2, None, "y"), (3, "", None), (3, "", None), (None, "short", "z"), (4, "word " * 14, "a")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, length string").drop("length").withColumn("_first", F.lit("kept"))
    vocabulary = FILE.read_text("utf-8")
    pieces = [row.asDict() for row in token_pieces(frame, vocabulary, size=16).collect()]
    assert all(p["_first"] == "kept" and p["length"] * 4 == len(p["ids"]) for p in pieces)
    for doc_id, text, _ in docs:
        own = sorted((p for p in pieces if p["doc_id"] == doc_id), key=lambda p: p["piece"])
        own = own[:1] if doc_id == 3 else own
        ids = [*encoder(vocabulary)(text or ""), 2]
        assert np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist() == ids
        assert [p["start"] for p in own] == np.cumsum([0, *(p["length"] for p in own)])[:-1].tolist()
        assert all(p["length"] == 16 for p in own[1:]) and len(own) == math.ceil(len(ids) / 16)


def test_rows_fill_few_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK", 300)  # several blocks, so that islands and both passes matter
    rnd = random.Random(3)
    rows = [(i, rnd.choice([1, 7, 100]) if rnd.random() < 0.2 else rnd.randrange(1, 101), "clash") for i in range(1500)] + [(9, 60, None)] * 5
    found = packed(spark.createDataFrame(rows, "id long, length long, _row string"), size=100).collect()
    assert sorted((r.id, r.length) for r in found) == sorted(r[:2] for r in rows)
    sequences = {}
    for row in found:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 100
    assert len(sequences) <= 1.01 * math.ceil(sum(r[1] for r in rows) / 100) + 1


def test_no_rows(spark):
    assert packed(spark.createDataFrame([], "length long, offset_of string")).count() == 0


def test_crossover_keeps_every_piece_and_takes_full_sequences():
    chance = np.random.default_rng(4)
    lengths = chance.integers(1, 50, 200)
    groupings = packing.evolve(lengths, [], 50, chance)
    for _ in range(50):
        child = crossover(groupings[0], groupings[1], lengths, 50, chance)
        assert len(child) == 200 and np.bincount(child, lengths).max() <= 50
    assert packing.worth(groupings[0], lengths) >= packing.worth(groupings[-1], lengths)

"""Operators that compare texts across the corpus, against brute-force versions.

All texts are made up for the tests.
"""

import collections
import hashlib
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from dimspark.llm import contamination, mixing, ngram_scores, repeated_passages, set_join
from dimspark.llm.components import components

SCHEMA = "doc_id long, text string, source string, component_id string"


def corpus(seed: int, n: int = 120) -> list[tuple]:
    """Random texts with edited copies, exact copies, a passage that many share, and odd rows."""
    rnd = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["É", "K", "Wörter", "THE"]
    passage = [rnd.choice(words) for _ in range(60)]
    texts = [None, "", "  \n", "one", "ONE", "two words", "two words"]
    for _ in range(n):
        kind = rnd.random()
        if kind < 0.4 and len(texts) > 10:
            old = (rnd.choice(texts[7:]) or "").split(" ")
            for _ in range(rnd.choice([0, 1, 2, 5])):
                old[rnd.randrange(len(old))] = rnd.choice(words)
            texts.append(" ".join(old))
        else:
            text = [rnd.choice(words) for _ in range(rnd.choice([3, 30, 80, 200]))]
            texts.append(" ".join(text + passage * (kind > 0.8)))
    texts.append("again and again " * 400)
    rows = [(i * 3, text, f"s{rnd.randrange(4)}", "clash") for i, text in enumerate(texts)]
    return rows + [rows[20], (None, texts[21], None, None), (7, None, None, None)]


@pytest.fixture(scope="module", params=[1, 2])
def rows(request):
    return corpus(request.param)


def same(found, expected):
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def alphanumeric(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("block", [2_000_000, 3_000])
def test_near_duplicates(spark, rows, block, monkeypatch):
    monkeypatch.setattr(set_join, "BLOCK", block)  # the small one cuts families into many blocks
    sets = []
    for row in rows:
        words = split(row[1])
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    root, links = list(range(len(rows))), [0] * len(rows)

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if i != j and a and 100 * len(a & b) >= 85 * len(a | b):
                links[i] += 1
                root[find(i)] = find(j)
    least = {}
    for i, row in enumerate(rows):
        if row[0] is not None:
            least[find(i)] = min(least.get(find(i), row[0]), row[0])
    expected = [(row[0], len(sets[i]), least.get(find(i)), links[i]) for i, row in enumerate(rows)]
    found = set_join.linked_documents(spark.createDataFrame(rows, SCHEMA)).drop("row", "keeper")
    same([tuple(r) for r in found.collect()], expected)


def test_components_of_a_long_path(spark):
    path = spark.range(40).select(((F.col("id") * 17) % 41).alias("a"), ((F.col("id") * 17 + 17) % 41).alias("b"))
    spark.conf.get("spark.checkpoint.dir")
    set_join.ensure_checkpoint_dir(spark)
    assert {tuple(r) for r in components(path).collect()} == {(i, 0) for i in range(41)}


@pytest.mark.parametrize("group", [100_000, 7])
def test_repeated_passages(spark, rows, group, monkeypatch):
    monkeypatch.setattr(repeated_passages, "GROUP", group)  # a small one deals frequent starts to several tasks
    distinct = {(row[0], row[1]) for row in rows}
    windows = collections.defaultdict(set)
    for row in distinct:
        words = split(row[1])
        for i in range(len(words) - 49):
            windows[tuple(words[i : i + 50])].add(row)
    expected = []
    for row in rows:
        words, hit = split(row[1]), set()
        for i in range(len(words) - 49):
            if len(windows[tuple(words[i : i + 50])]) > 1:
                hit |= set(range(i, i + 50))
        expected.append((row[0], len(words), len(hit)))
    found = repeated_passages.with_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    same([(r.doc_id, r.n_words, sum(p.last - p.first + 1 for p in r.passages)) for r in found], expected)


def test_contamination(spark, rows):
    texts = [row[1] for row in rows if row[1] and len(row[1]) > 300][:6]
    items = [(f"i{n}", text[40:260]) for n, text in enumerate(texts)]
    items += [("short", "Two, words!"), ("none", "?!"), ("null", None), ("i0", items[0][1]), (None, "é wörter"), ("x", "É k")]
    windows = collections.defaultdict(set)
    for name, text in items:
        words = alphanumeric(text)
        for i in range(max(1, len(words) - 9)) if words else ():
            windows[tuple(words[i : i + 10])].add(name or "")
    expected = []
    for row in rows:
        words, hit, names = alphanumeric(row[1]), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if found := windows.get(tuple(words[i : i + size])):
                    hit |= set(range(i, i + size))
                    names |= found
        expected.append((row[0], len(words), len(hit), sorted(names)))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = contamination.with_contamination(spark.createDataFrame(rows, SCHEMA), benchmark).collect()
    same([(r.doc_id, *r.contamination[:3]) for r in found], expected)
    assert hashlib.sha256(b"").hexdigest() == spark.range(1).select(F.sha2(F.array_join(F.array(), ","), 256)).first()[0]


@pytest.mark.parametrize("bucket, common", [(3_000_000, 1 << 20), (500, 1 << 20), (20, 1 << 20), (3_000_000, 300), (500, 300), (500, 1)])
def test_backoff_scores(spark, rows, bucket, common, monkeypatch):
    monkeypatch.setattr(ngram_scores, "BUCKET", bucket)  # small ones leave frequent pairs and many buckets
    monkeypatch.setattr(ngram_scores, "COMMON", common)  # small ones leave many or all words rare
    texts = [split(row[1]) for row in rows]
    words, pairs = collections.Counter(), collections.Counter()
    for text in texts:
        words.update(text)
        pairs.update(zip(text, text[1:]))
    total = sum(words.values())

    def score(pair):
        return math.log(pairs[pair] / words[pair[0]] if pairs[pair] > 1 else 0.4 * words[pair[1]] / total)

    expected = {}
    for row, text in zip(rows, texts):
        scores = [score(pair) for pair in zip(text, text[1:])]
        expected[row[0], row[1]] = (len(text), sum(scores) / len(scores) if scores else None)
    docs = spark.createDataFrame(rows, SCHEMA)
    found = ngram_scores.with_scores(docs).join(docs.select("text", F.xxhash64("doc_id", "text").alias("row")).distinct(), "row").collect()
    assert len(found) == len(rows)
    for row in found:
        n, mean = expected[row.doc_id, row.text]
        assert row.n_words == n and row.score == (None if mean is None else pytest.approx(mean))


class TestMixing:
    def test_targets_share_the_excess(self, spark):
        # Weights 1, 2, 3 in code point order, null last with weight 1 again.
        sizes = [("B", 100), ("a", 10), ("c", 1000), (None, 690)]
        docs = spark.createDataFrame([(s, n) for s, n in sizes], "source string, size long")
        found = {r.source: r.target for r in mixing.source_targets(docs).collect()}
        # a stops at 30; of the other 1770 words, B, c and null get 1, 3 and 1 parts, and B stops at 300.
        assert found == pytest.approx({"a": 30, "B": 300, "c": 1102.5, None: 367.5})

    def test_taken_words_meet_targets(self, spark, rows):
        docs = spark.createDataFrame(rows, SCHEMA).withColumn("size", mixing.word_count(F.col("text")))
        mixed = mixing.with_copies(docs).collect()
        assert len(mixed) == len(rows) and max(r.copies for r in mixed) <= 3
        taken = collections.Counter()
        for r in mixed:
            taken[r.source] += r.size * r.copies
            assert r.size or not r.copies
        for r in mixed:
            assert taken[r.source] == pytest.approx(r.target, rel=0.05, abs=10)
        same(mixed, mixing.with_copies(docs).collect())

    def test_rates_are_tilted_by_length(self, spark):
        rnd = random.Random(5)
        rows = [(i, "abcdef"[i % 6], min(20_000, int(rnd.lognormvariate(4, 1)))) for i in range(3000)]
        rows += [(3000 + i, "f", 9) for i in range(6000)] + [(-1, "a", 0), (-2, "none", 0), (-3, "tiny", 1), (-4, None, 50)]
        docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
        mixing.ensure_checkpoint_dir(spark)
        targets = {r.source: r.target for r in mixing.source_targets(docs).collect()}
        found = {r.source: r.multiplier for r in mixing.source_multipliers(docs, mixing.source_targets(docs)).collect()}
        assert set(found) == {*"abcdef", "tiny", None}
        assert min(found.values()) < 0 < max(found.values())

        def rate(source, size):
            return min(3, math.exp(found[source] * size)) if size else 0

        for source in found:
            taken = sum(size * rate(source, size) for _, s, size in rows if s == source)
            assert taken == pytest.approx(targets[source], rel=1e-5)
        copies = {r.doc_id: r.copies for r in mixing.with_copies(docs).collect()}
        off = [abs(copies[i] - rate(s, size)) for i, s, size in rows if size]
        assert max(off) <= 2 and sum(o >= 1 for o in off) < 30  # only a few documents close the last gap

    def test_word_count(self, spark):
        texts = ["a b", " a\t\tb \n", "", " ", "\n x\u000b", None]
        counted = spark.createDataFrame([(t,) for t in texts], "text string").select(mixing.word_count(F.col("text")))
        assert [r[0] for r in counted.collect()] == [len(split(t)) for t in texts]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id string, text string")
    assert set_join.linked_documents(docs).count() == 0
    assert repeated_passages.with_repeats(docs).count() == 0
    assert contamination.with_contamination(docs, items).count() == 0
    assert ngram_scores.with_scores(docs).count() == 0
    assert mixing.with_copies(docs.withColumn("size", F.lit(1))).count() == 0


def test_passage_with_final_sigma_is_found(spark):
    passage = "ΟΔΟΣ.κκ one two three four five six seven ΤΕΛΟΣ nine ten eleven"
    docs = spark.createDataFrame([(1, f"before {passage} ΑΣ"), (2, f"{passage}α"), (3, passage.lower())], "doc_id long, text string")
    items = spark.createDataFrame([("a", passage), ("b", f"x {passage}")], "item_id string, text string")
    found = {r.doc_id: r.c.n_hit for r in contamination.with_contamination(docs, items, out="c").collect()}
    assert found[1] == 13 and found[2] > 0

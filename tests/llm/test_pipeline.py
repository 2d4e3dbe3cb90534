"""The corpus pipeline on small tables.  All texts are made up for the test."""

import random

import pytest

import corpus_pipeline


def prose(seed: int, n: int = 150) -> str:
    rnd = random.Random(seed)
    return " ".join(f"{rnd.choice('bcdfglmnprst')}{rnd.choice('aeiou')}{rnd.choice('bdklmnrst')}{rnd.randrange(9) * 'e'}" for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Twelve clean documents, a near copy, a repeated row, litter, a leaked benchmark item, and odd rows."""
    path = str(tmp_path_factory.mktemp("corpus"))
    leak = prose(100, 30)
    rows = [(i, prose(i), f"s{i % 2}") for i in range(12)]
    rows += [(20, prose(3) + " end", "s1"), (4, prose(4), "s0")]
    rows += [(21, "buy*** now### " * 60, "s0"), (22, None, None), (23, "", "s0")]
    rows += [(24, prose(24) + " " + leak, "s1"), (25, prose(25) + " call 212-555-0100", None)]
    docs = [(i, text, "en", source, len(text or "")) for i, text, source in rows]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("b1", leak)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_decides(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, folder)
        kept.append(sorted(row.doc_id for row in docs.select("doc_id").collect()))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    clean = list(range(12))
    assert kept[0] == sorted([*clean, 4, 20, 24, 25])
    assert kept[1] == [*clean, 24, 25]
    assert kept[2] == kept[3] == [*clean, 25]
    text = docs.where("doc_id = 25").first().text
    assert text.startswith(prose(25)) and "212-555-0100" not in text


def test_run_repeats_documents_by_source(spark, folder):
    mixed = corpus_pipeline.run(spark, folder).collect()
    assert {row.doc_id for row in mixed} <= {*range(12), 25}
    assert len({(row.doc_id, row.copy) for row in mixed}) == len(mixed)
    assert max(row.copy for row in mixed) <= 3

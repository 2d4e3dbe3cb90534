"""Prepare a text corpus for training: from raw documents to the mix that is trained on.

Every stage takes (spark, docs, folder) and returns documents.  `run` applies them to the
table `documents` of a folder and stores each result in the shared folder, where the next
stage reads it, so a lost executor costs no more than the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimspark.llm.contamination import with_contamination
from dimspark.llm.line_labels import trained_field, with_line_quality
from dimspark.llm.mixing import with_copies, word_count
from dimspark.llm.pseudonyms import pseudonymise
from dimspark.llm.set_join import linked_documents
from dimspark.session import ensure_checkpoint_dir, run_dir

NEAR_DUPLICATE_WORDS, NEAR_DUPLICATE_PERCENT = 5, 80


def keep_content(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are short, repetitive or mostly boilerplate."""
    judged = with_line_quality(docs, trained_field(spark, folder), out="_quality")
    return judged.where("_quality.kept").drop("_quality")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near duplicates: the one with the smallest id."""
    found = linked_documents(docs, NEAR_DUPLICATE_WORDS, NEAR_DUPLICATE_PERCENT)
    dropped = found.where(F.col("row") != F.col("keeper")).select(F.col("row").alias("_row")).distinct()
    kept = docs.withColumn("_row", F.xxhash64("doc_id", "text")).join(dropped, "_row", "left_anti")
    return kept.dropDuplicates(["_row"]).drop("_row")  # repeated rows share a hash


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text")
    checked = with_contamination(docs, benchmark, out="_found")
    return checked.where("_found.n_hit = 0").drop("_found")


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal numbers, dates and secrets in the texts by pseudonyms."""
    return pseudonymise(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that each source has its share of all words; adds `copy`, numbered from 1."""
    ensure_checkpoint_dir(spark)
    keyed = docs.withColumn("_row", F.xxhash64(*docs.columns))
    sizes = keyed.select("_row", "source", word_count(F.col("text")).alias("size")).checkpoint()
    # Repeated rows are one document with the copies of all of them.
    copies = with_copies(sizes, key="_row").groupBy("_row").agg(F.sum("copies").cast("int").alias("_copies")).where("_copies > 0")
    mixed = keyed.dropDuplicates(["_row"]).join(copies, "_row")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), "_copies"))).drop("_row", "_copies")


STAGES = [
    ("quality rules", keep_content),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of `folder` after all stages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs

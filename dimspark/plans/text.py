"""Text analytics over a document collection: token frequencies and proper nouns.

Tokens are produced with native split / regular-expression functions and
counted with a partially aggregated group-by, so a very common token costs one
partial count per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimspark.sources.tables import Tables

# A token is a maximal run of characters other than white space (space, tab,
# line feed, carriage return, vertical tab, form feed).
TOKEN = "([^ \\t\\n\\r\\x0B\\f]+)"


def word_count_of(df: DataFrame, col: str = "text") -> DataFrame:
    """Case-sensitive frequency of white-space separated tokens."""
    tokens = df.select(F.explode(F.regexp_extract_all(F.col(col), F.lit(TOKEN), 1)).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token frequencies over all documents."""
    return word_count_of(Tables(spark, data_dir).documents.select("text"))


WORD_COUNT_SQL = """
WITH t AS (SELECT unnest(regexp_split_to_array(text, '[ ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || ']+')) AS word
           FROM documents WHERE text IS NOT NULL)
SELECT word, count(*) AS count FROM t WHERE word <> '' GROUP BY 1
"""

SENTENCE_END = r"[.!?]+\s+"
WORD = r"\p{L}[\p{L}\p{M}'\-]*"
CAPITALISED = r"^\p{Lu}\p{Ll}"


def proper_nouns(df: DataFrame, col: str = "text") -> DataFrame:
    """Every capitalised word that does not open its sentence, over whole texts."""
    sentences = df.select(F.explode(F.split(F.col(col), SENTENCE_END)).alias("sentence"))
    words = sentences.select(F.posexplode(F.regexp_extract_all("sentence", F.lit(f"({WORD})"), 1)).alias("pos", "word"))
    return words.where((F.col("pos") > 0) & F.col("word").rlike(CAPITALISED)).select("word")


def proper_noun_counts_of(df: DataFrame, col: str = "text") -> DataFrame:
    """Occurrences of each proper noun, tagged by number.

    NNPS is a noun in 's' whose form without it is a proper noun somewhere in the collection
    (Smith / Smiths); all others are NNP.  Nouns are counted first.  Each count then goes to
    its own form and, from a noun in 's', to the form without, where the two meet.
    """
    counts = proper_nouns(df, col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    none = F.lit(None).cast("long")
    own = F.struct(F.col("word").alias("form"), F.col("count").alias("own"), none.alias("plural"))
    shorter = F.struct(F.expr("left(word, length(word) - 1)").alias("form"), none.alias("own"), F.col("count").alias("plural"))
    forms = counts.select(F.explode(F.when(F.col("word").endswith("s"), F.array(own, shorter)).otherwise(F.array(own))).alias("f")).select("f.*")
    met = forms.groupBy("form").agg(F.max("own").alias("own"), F.max("plural").alias("plural"))
    # A noun in 's' is reported where its shorter form is.
    single = F.struct(F.col("form").alias("word"), F.lit("NNP").alias("tag"), F.when(~F.col("form").endswith("s"), F.col("own")).alias("count"))
    tag = F.when(F.col("own").isNotNull(), "NNPS").otherwise("NNP")
    plural = F.struct(F.concat("form", F.lit("s")).alias("word"), tag.alias("tag"), F.col("plural").alias("count"))
    return met.select(F.explode(F.array(single, plural)).alias("n")).select("n.*").where(F.col("count").isNotNull())


def proper_noun_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proper-noun frequencies over all documents."""
    return proper_noun_counts_of(Tables(spark, data_dir).documents.select("text"))

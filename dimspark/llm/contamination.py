"""Find benchmark passages in training documents with a positional inverted index.

Terms of the benchmark are counted over all documents.  Every window of a benchmark
item is represented by its two rarest terms, and only those get posting lists of
(document, position).  A position less the term's offset in the item is the place where
the item would start, so lists of one item are intersected by that place.  What remains
is compared word by word, which gives the exact windows, and with them every word hit.

Only column functions and joins are used.  Candidates are found on folded words, which
Spark does fast, and compared on words with just A-Z lower-cased.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimspark.llm.sizes import broadcast_if_small
from dimspark.session import ensure_checkpoint_dir

WINDOW = 10
RAREST = 2
MOST_TERMS = 1_000_000  # larger benchmarks are joined by shuffle
MOST_CANDIDATES = 100_000

_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _BETWEEN), "")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def folded(text: Column) -> Column:
    """Lower case in which a letter's form never depends on its neighbours, as the final sigma's does."""
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """(item, item_id, item_words): one row per different item that has words; `item` numbers it by hash."""
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), words_of(ascii_lower(F.col("text"))).alias("item_words")
    )
    return items.where(F.size("item_words") > 0).distinct().withColumn("item", F.xxhash64("item_id", "item_words"))


def _terms(items: DataFrame) -> DataFrame:
    """(item, offset, term, n_words) for each word of each item."""
    words = F.transform("item_words", lambda word: F.xxhash64(folded(word)))
    return items.select("item", F.size("item_words").alias("n_words"), F.posexplode(words).alias("offset", "term"))


def rare_terms(terms: DataFrame, counts: DataFrame, window: int = WINDOW) -> DataFrame:
    """(item, offset, term, needed): the rarest terms of every window, `needed` of which an occurrence holds.

    A window with a term that no document has cannot occur and is left out.
    """
    counted = terms.join(counts, "term", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    length = F.least(F.lit(window), F.col("n_words"))
    # A word at offset o belongs to the windows that start at o - length + 1 to o.
    starts = F.sequence(F.greatest(F.lit(0), F.col("offset") - length + 1), F.least(F.col("offset"), F.col("n_words") - length))
    in_windows = counted.withColumn("start", F.explode(starts))
    of_window = Window.partitionBy("item", "start")
    ranked = in_windows.withColumns(
        {"rank": F.row_number().over(of_window.orderBy("n", "offset")), "least": F.min("n").over(of_window)}
    )
    rare = ranked.where((F.col("rank") <= RAREST) & (F.col("least") > 0))
    return rare.select("item", "offset", "term", F.least(F.lit(RAREST), "n_words").alias("needed")).distinct()


def candidates(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """(key, matches): for documents by `key`, an array of (item, place) where an item's rare terms line up."""
    terms = _terms(items).checkpoint()
    lowered = docs.select("key", words_of(folded(F.col("text"))).alias("words"))
    occurring = lowered.select(F.explode("words").alias("word")).select(F.xxhash64("word").alias("term"))
    vocabulary = broadcast_if_small(terms.select("term").distinct(), MOST_TERMS)
    counts = occurring.join(vocabulary, "term", "left_semi").groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    rare = broadcast_if_small(rare_terms(terms, counts, window).checkpoint(), MOST_TERMS)

    postings = lowered.select("key", F.posexplode("words").alias("position", "word")).select(
        "key", "position", F.xxhash64("word").alias("term")
    )
    places = postings.join(rare, "term").select("key", "item", (F.col("position") - F.col("offset")).alias("place"), "needed")
    lined_up = places.groupBy("key", "item", "place").agg(F.count(F.lit(1)).alias("n"), F.first("needed").alias("needed"))
    return lined_up.where(F.col("n") >= F.col("needed")).select("key", "item", "place")


def with_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, out: str = "contamination") -> DataFrame:
    """Add a struct column `out`: n_words, n_hit, item_ids and near_ids.

    `item_ids` are the sorted ids of items with a window in the text, `near_ids` those of
    items that only have the rarest terms of a window there, at their right distance.

    A null or empty text has no words.  Repeated rows each get their result.  An item
    without an id is listed under an empty one.  An item shorter than a window must occur whole.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    items = benchmark_items(benchmark).checkpoint()
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    found = candidates(keyed.select(F.col("_key").alias("key"), "text"), items, window)
    matches = (
        found.join(items, "item")
        .groupBy(F.col("key").alias("_key"))
        .agg(F.collect_list(F.struct("item_id", "item_words", "place")).alias("_matches"))
    )
    joined = keyed.join(broadcast_if_small(matches.checkpoint(), MOST_CANDIDATES), "_key", "left")
    return joined.withColumn(out, _compared(F.col("text"), F.col("_matches"), window)).drop("_key", "_matches")


def _compared(text: Column, matches: Column, window: int) -> Column:
    """Exact windows among the candidates of one text."""

    def exact(bound: Column) -> Column:
        def windows(match: Column) -> Column:
            item, place = match["item_words"], match["place"]
            length = F.least(F.lit(window), F.size(item))
            starts = F.sequence(F.lit(0), F.size(item) - length)

            def occurs(start: Column) -> Column:
                first = place + start
                return (first >= 0) & (F.slice(bound, F.greatest(first, F.lit(0)) + 1, length) == F.slice(item, start + 1, length))

            hit = F.transform(F.filter(starts, occurs), lambda start: F.sequence(place + start, place + start + length - 1))
            return F.struct(match["item_id"].alias("item_id"), F.flatten(hit).alias("hit"))

        found = F.filter(F.transform(matches, windows), lambda m: F.size(m["hit"]) > 0)
        return F.get(
            F.transform(
                F.array(found),
                lambda f: F.struct(
                    F.size(bound).cast("long").alias("n_words"),
                    F.size(F.array_distinct(F.flatten(F.transform(f, lambda m: m["hit"])))).cast("long").alias("n_hit"),
                    F.array_sort(F.array_distinct(F.transform(f, lambda m: m["item_id"]))).alias("item_ids"),
                    F.array_sort(
                        F.array_except(F.transform(matches, lambda m: m["item_id"]), F.transform(f, lambda m: m["item_id"]))
                    ).alias("near_ids"),
                ),
            ),
            F.lit(0),
        )

    clean = F.struct(
        F.size(words_of(text)).cast("long").alias("n_words"),
        F.lit(0).cast("long").alias("n_hit"),
        F.array().cast("array<string>").alias("item_ids"),
        F.array().cast("array<string>").alias("near_ids"),
    )
    compared = F.get(F.transform(F.array(words_of(ascii_lower(text))), exact), F.lit(0))
    return F.when(matches.isNull(), clean).otherwise(compared)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated, and n_near near matches."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    found = with_contamination(docs.select("doc_id", "text"), benchmark.select("item_id", "text"))
    ids = F.col("contamination.item_ids")
    return found.select(
        "doc_id",
        "contamination.n_words",
        "contamination.n_hit",
        F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (F.col("contamination.n_hit") > 0).alias("contaminated"),
        F.size("contamination.near_ids").cast("long").alias("n_near"),
    )

"""Mix documents of several sources to target word counts by entropy balancing.

Each document gets a rate, the number of times it is used.  Among all rates that meet
every source's target and stay within a limit, entropy balancing takes those that differ
least, in relative entropy, from using each document once.  They are tilted by length:
exp(multiplier of the source * words of the document).  The multipliers minimise a convex
dual whose gradient is the gap between the words taken and the target.  A document belongs
to one source, so the Hessian is diagonal, and each Newton step sums words and slopes over
all documents and updates all sources side by side.  Documents of one source and length
have one rate and are counted once, so a step reads no more rows than there are lengths.

Rates become whole copies: rates are added up in order of length, and a document gets a
copy for each whole number that the sum passes.  What is then missing or too much is made
up by a few documents that are smaller than the gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimspark.llm.sizes import broadcast_if_small
from dimspark.operators.sequences import running_sum
from dimspark.session import ensure_checkpoint_dir

MOST_COPIES = 3
SOURCE_WEIGHTS = (1, 2, 3)
NEWTON_STEPS = 60
STEPS_AT_ONCE = 5  # planned together; sources that are settled stay as they are
CLOSE = 1e-6  # share of its target that a source may miss before rounding
MOST_SOURCES = 100_000  # sent to every task; more are joined by a shuffle
_SPACE = r"[\x20\x09-\x0D]+"
_PLACES = 1 << 20
_UNIT_BITS = 20  # rates are added up as whole multiples of 2**-20


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    pieces = F.split(text, _SPACE)
    edges = (F.get(pieces, F.lit(0)) == "").cast("int") + (F.element_at(pieces, -1) == "").cast("int")
    return F.when(text.isNull() | text.rlike(rf"\A{_SPACE}\z") | (text == ""), 0).otherwise(F.size(pieces) - edges).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """(source, source_size, target): all words shared out by weight.

    Weights repeat over the sources in code point order, null last.  A target stops at
    `most` times its source's words and the excess goes to the other sources by weight.
    That has one solution: with sources ordered by words per weight, the first ones
    stop at their limit and the rest share what is left.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weighted = totals.withColumn(
        "weight", F.get(F.array(*map(F.lit, weights)), ((F.row_number().over(in_order) - 1) % len(weights)).cast("int"))
    ).withColumn("limit", F.col("source_size") * most)

    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    from_here = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    level = (left / F.sum("weight").over(from_here)).alias("level")
    shared = weighted.select("source", "source_size", "weight", "limit", level)
    target = F.least(F.col("limit").cast("double"), F.max("level").over(everything) * F.col("weight"))
    return shared.select("source", "source_size", target.alias("target"))


def rate_of(size: Column, multiplier: Column, most: int = MOST_COPIES) -> Column:
    """How often a document of `size` words is used."""
    return F.when(size > 0, F.least(F.exp(multiplier * size), F.lit(float(most)))).otherwise(0.0)


def source_multipliers(docs: DataFrame, targets: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """(source, multiplier) for each source with words, by Newton steps on the dual.

    Multipliers lie where all documents have the limit's rate or where none takes more than
    its share; a step that leaves the part still in question goes to its middle instead.
    """
    lengths = docs.where("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    shortest = lengths.groupBy(F.col("source").alias("_source")).agg(F.min("size").alias("shortest"))
    share = F.col("target") / F.col("source_size")
    state = (
        targets.join(shortest, targets["source"].eqNullSafe(shortest["_source"]))
        .select(
            "_source",
            "target",
            F.least(F.log(share) / F.col("shortest"), F.lit(0.0)).alias("low"),
            F.when(share > 1, F.log(F.lit(float(most))) / F.col("shortest")).otherwise(0.0).alias("high"),
            (share >= most).alias("full"),
        )
        .select("_source", "target", "low", "high", F.when(F.col("full"), F.col("high")).otherwise(0.0).alias("multiplier"))
        .checkpoint()
    )
    few = state.count() <= MOST_SOURCES
    for _ in range(NEWTON_STEPS // STEPS_AT_ONCE):
        for _ in range(STEPS_AT_ONCE):
            state = _newton_step(lengths, F.broadcast(state) if few else state, most)
        state = state.checkpoint()
        if state.where("not settled").isEmpty():
            break
    return state.select(F.col("_source").alias("source"), "multiplier")


def _newton_step(lengths: DataFrame, state: DataFrame, most: int) -> DataFrame:
    rate = rate_of(F.col("size"), F.col("multiplier"), most)
    words = F.col("n") * F.col("size") * rate
    sums = (
        lengths.join(state, lengths["source"].eqNullSafe(state["_source"]))
        .groupBy("_source", "target", "low", "high", "multiplier")
        .agg(F.sum(words).alias("taken"), F.sum(F.when(rate < most, words * F.col("size")).otherwise(0.0)).alias("slope"))
    )
    gap, multiplier = F.col("taken") - F.col("target"), F.col("multiplier")
    narrowed = sums.select(
        "_source",
        "target",
        F.when(gap < 0, multiplier).otherwise(F.col("low")).alias("low"),
        F.when(gap > 0, multiplier).otherwise(F.col("high")).alias("high"),
        "multiplier",
        (F.abs(gap) <= CLOSE * F.col("target")).alias("settled"),
        F.when(F.col("slope") > 0, multiplier - gap / F.col("slope")).alias("next"),
    )
    inside = (F.col("next") > F.col("low")) & (F.col("next") < F.col("high"))
    moved = F.when(inside, F.col("next")).otherwise((F.col("low") + F.col("high")) / 2)
    return narrowed.withColumn("multiplier", F.when(F.col("settled"), multiplier).otherwise(moved)).drop("next")


def with_copies(
    docs: DataFrame, key: str = "doc_id", weights: tuple[int, ...] = SOURCE_WEIGHTS, most: int = MOST_COPIES
) -> DataFrame:
    """Columns `key`, source, size, source_size, target and copies for each row of `docs`.

    `docs` has `key`, source and size.  Null sources form one source.  Rows without words
    get 0 copies.  Repeated rows count each time.  The choice depends on keys and sizes
    only, so reruns agree.
    """
    targets = source_targets(docs, weights, most).checkpoint()
    multipliers = source_multipliers(docs, targets, most).withColumnRenamed("source", "_tilted")
    tilted = targets.join(multipliers, targets["source"].eqNullSafe(multipliers["_tilted"]), "left")
    tilted = tilted.select(F.col("source").alias("_source"), "source_size", "target", "multiplier").checkpoint()
    tilted = broadcast_if_small(tilted, MOST_SOURCES)
    # A hash spreads documents of one size over many places of the order, so that no size is ordered by one task.
    place = -F.col("size") * _PLACES + F.pmod(F.xxhash64(key), F.lit(_PLACES))
    rate = F.round(rate_of(F.col("size"), F.col("multiplier"), most) * (1 << _UNIT_BITS)).cast("long")
    rated = docs.join(tilted, docs["source"].eqNullSafe(tilted["_source"])).select(
        key, "source", "size", "source_size", "target", place.alias("_place"), rate.alias("_rate")
    )
    summed = running_sum(
        rated, by=["source"], order="_place", weight=F.col("_rate"), out="_sum", bucket_width=_PLACES // 64, tiebreak=[key]
    )
    half = 1 << (_UNIT_BITS - 1)
    copies = F.shiftright(F.col("_sum") + half, _UNIT_BITS) - F.shiftright(F.col("_sum") - F.col("_rate") + half, _UNIT_BITS)
    rounded = summed.select(key, "source", "size", "source_size", "target", "_place", copies.alias("copies"))
    return _close_gaps(rounded, key, most).select(key, "source", "size", "source_size", "target", "copies")


def _close_gaps(rounded: DataFrame, key: str, most: int) -> DataFrame:
    """Add or drop one copy of documents, largest first, while they fit in the gap to the source's target.

    Each source's gap shrinks to less than half.
    """
    gaps = rounded.groupBy(F.col("source").alias("_source")).agg(
        (F.first("target") - F.sum(F.col("size") * F.col("copies"))).alias("_gap")
    )
    with_gap = rounded.join(gaps, rounded["source"].eqNullSafe(gaps["_source"])).drop("_source")
    missing = F.col("_gap") > 0
    fits = (F.col("size") > 0) & (F.col("size") <= F.abs("_gap"))
    fits &= F.when(missing, F.col("copies") < most).otherwise(F.col("copies") > 0)
    summed = running_sum(
        with_gap.withColumn("_fits", fits), by=["source"], order="_place", weight=F.when(F.col("_fits"), F.col("size")).otherwise(0),
        out="_filled", bucket_width=_PLACES // 64, tiebreak=[key],
    )
    change = F.when(F.col("_fits") & (F.col("_filled") <= F.abs("_gap")), F.when(missing, 1).otherwise(-1)).otherwise(0)
    return summed.withColumn("copies", F.col("copies") + change)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken (words used, repeats counted), source, copies."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ensure_checkpoint_dir(spark)
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return with_copies(sizes).select("doc_id", "size", "source_size", "target", taken, "source", "copies")

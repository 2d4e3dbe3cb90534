"""Near duplicates: an exact join of shingle sets by Jaccard similarity, and its components.

1. Each text becomes the set of its word shingles.  Equal sets are joined as one.
2. Two similar sets share one of their first few shingles in any common order.  Shingles
   are ordered by the number of sets that hold them, so only rare ones are indexed and a
   passage shared by many texts links nothing by itself.  Shingles of one set only never
   leave the count.
3. Sets that meet in the index form families, which are dealt into blocks of bounded size.
   Within a block, lists of the sets that hold a shingle are read in full, and sets that
   are too small or too large to be similar are left out of the counts.  Overlaps of a
   set with all others are derived from those of the similar set before it: only
   shingles that one of the two lacks are looked up.
4. Links join sets into components.  No list of all pairs is ever made.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from dimspark.llm.components import components
from dimspark.llm.sizes import broadcast_if_small
from dimspark.llm.tokens import WHITE_SPACE, encode, window_hashes, word_hashes
from dimspark.session import ensure_checkpoint_dir

SHINGLE = 4
PERCENT = 85
FRONT = 4 / 3  # shingles counted for each one that a set must index; they come first in the common order
BLOCK = 2_000_000  # shingles in a block
SET_COST = 200  # what a set counts in a block besides its shingles
MOST_MEMBERS = 500_000

NAMED = StructType([StructField("set", LongType()), StructField("size", LongType())])
FRONTS = StructType([StructField("set", LongType()), StructField("spare", LongType()), StructField("front", ArrayType(LongType()))])


def shingle_set(text: str | None, width: int = SHINGLE) -> np.ndarray:
    """Sorted distinct hashes of the runs of `width` words, with A-Z in lower case; empty for null."""
    return np.unique(window_hashes(word_hashes(encode(text).lower(), WHITE_SPACE), width))


def prefix_length(size: int, percent: int) -> int:
    """So many first shingles of a set hold at least one of any similar set."""
    return size - -(-size * percent // 100) + 1


def set_name(shingles: np.ndarray) -> int | None:
    """A hash of the whole set; null for the empty one."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "big", signed=True) if len(shingles) else None


def _named(width: int):
    @F.pandas_udf(NAMED)
    def named(texts: pd.Series) -> pd.DataFrame:
        sets = [shingle_set(text, width) for text in texts]
        return pd.DataFrame({"set": pd.array([set_name(s) for s in sets], "Int64"), "size": [len(s) for s in sets]})

    return named


def _fronts(width: int, percent: int):
    """The shingles of each set with the lowest hashes, and how many of them it need not index."""
    limit = np.uint64(int(FRONT * (1 - percent / 100) * 2**64))

    @F.pandas_udf(FRONTS)
    def fronts(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            shingles = shingle_set(text, width)
            needed = prefix_length(len(shingles), percent) if len(shingles) else 0
            front = shingles[: max(needed, np.searchsorted(shingles, limit))]
            rows.append((set_name(shingles), len(front) - needed, front.view(np.int64)))
        names, spare, front = zip(*rows)
        # A plain column with nulls would turn the names into floats and lose digits.
        return pd.DataFrame({"set": pd.array(names, "Int64"), "spare": spare, "front": front})

    return fronts


def _shingles(width: int):
    @F.pandas_udf(ArrayType(LongType()))
    def shingles(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: shingle_set(text, width).view(np.int64))

    return shingles


def families(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(node, root): sets that may be similar to another one, and the family they belong to.

    Shingles are made again for counting and for joining, which is cheaper than storing them.
    """
    fronts = docs.select(_fronts(width, percent)("text").alias("f"))
    postings = fronts.select("f.set", "f.spare", F.explode("f.front").alias("shingle"))
    counts = postings.groupBy("shingle").agg(F.min("set").alias("low"), F.max("set").alias("high"), F.count(F.lit(1)).alias("n"))
    shared = counts.where("low != high").select("shingle", "n")
    rarest = (
        postings.join(shared, "shingle")
        .groupBy("set")
        .agg(F.first("spare").alias("spare"), F.sort_array(F.collect_set(F.struct("n", "shingle"))).alias("found"))
        .where(F.size("found") > F.col("spare"))
        .select("set", F.explode(F.slice("found", F.lit(1), F.size("found") - F.col("spare").cast("int"))).alias("found"))
        .select("set", "found.shingle")
        .checkpoint()
    )
    first = rarest.groupBy("shingle").agg(F.min("set").alias("first"))
    return components(rarest.join(first, "shingle").select(F.col("set").alias("a"), F.col("first").alias("b")))


def dealt_out(members: DataFrame, percent: int) -> DataFrame:
    """Add `a`, `b` and `side`: the pairs of blocks in which each set is compared.

    Small families are packed whole into common blocks.  A large one is cut by set size, so
    that only sets of the same or the next size class can be similar, and each class by hash.
    """
    cost = F.col("size") + SET_COST
    by_family = members.groupBy("root").agg(F.sum(cost).alias("family_cost"))
    total = members.agg(F.coalesce(F.sum(cost), F.lit(0))).first()[0]
    common = max(1, -(-int(total) // BLOCK))
    sized = members.join(by_family, "root").withColumn(
        "class", F.floor(F.log(F.col("size").cast("double")) / float(np.log(100 / percent)) + 1e-9).cast("long")
    )
    small = sized.where(F.col("family_cost") <= BLOCK).withColumn("a", F.format_string("common %d", F.pmod(F.xxhash64("root"), F.lit(common))))
    small = small.withColumn("b", F.col("a")).withColumn("side", F.lit(0))

    large = sized.where(F.col("family_cost") > BLOCK)
    parts = large.groupBy("root", "class").agg(F.ceil(F.sum(cost) / BLOCK).alias("parts"))

    def parts_of(shift: int) -> DataFrame:
        return parts.select("root", (F.col("class") + shift).alias("class"), F.col("parts").alias(f"parts{shift}"))

    cut = large
    for shift in (0, 1, -1):
        cut = cut.join(parts_of(shift), ["root", "class"], "left")
    part = F.pmod(F.xxhash64("set"), F.col("parts0"))

    def name(size_class: Column, number: Column) -> Column:
        return F.format_string("%d %d %d", F.col("root"), size_class, number)

    def others(parts_column: str) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.coalesce(F.col(parts_column), F.lit(0)) - 1)

    own = name(F.col("class"), part)
    empty = F.array().cast("array<struct<a:string,b:string,side:int>>")
    same = F.transform(
        others("parts0"),
        lambda p: F.struct(
            name(F.col("class"), F.least(p, part)).alias("a"), name(F.col("class"), F.greatest(p, part)).alias("b"), (p < part).cast("int").alias("side")
        ),
    )
    # shift -1 carries the class above down to this one, and shift 1 the class below up.
    above = F.transform(others("parts-1"), lambda p: F.struct(own.alias("a"), name(F.col("class") + 1, p).alias("b"), F.lit(0).alias("side")))
    below = F.transform(others("parts1"), lambda p: F.struct(name(F.col("class") - 1, p).alias("a"), own.alias("b"), F.lit(1).alias("side")))
    tasks = F.concat(
        same,
        F.when(F.col("parts-1").isNull(), empty).otherwise(above),
        F.when(F.col("parts1").isNull(), empty).otherwise(below),
    )
    columns = ["set", "copies", "row", "a", "b", "side"]
    return small.select(columns).union(cut.withColumn("task", F.explode(tasks)).select("set", "copies", "row", "task.*").select(columns))


class Overlaps:
    """Lists of the sets that hold each shingle, for counting what a set shares with all of them."""

    def __init__(self, sets: list[np.ndarray]):
        shingles = np.concatenate(sets)
        order = np.argsort(shingles, kind="stable")  # so each list runs in order of set size
        self.owners = np.repeat(np.arange(len(sets), dtype=np.int32), [len(s) for s in sets])[order]
        del order
        shingles.sort()
        self.starts = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1]))
        self.shingles, self.lengths = shingles[self.starts], np.diff(np.append(self.starts, len(shingles)))
        self.counts, self.previous = np.zeros(len(sets), np.int64), np.zeros(0, np.uint64)

    def _held(self, shingles: np.ndarray) -> np.ndarray:
        """How many of the shingles each set holds."""
        at = np.searchsorted(self.shingles, shingles)
        at = at[self.shingles[np.minimum(at, len(self.shingles) - 1)] == shingles]
        lengths = self.lengths[at]
        places = np.repeat(self.starts[at] - np.append(0, np.cumsum(lengths)[:-1]), lengths) + np.arange(lengths.sum())
        return np.bincount(self.owners[places], minlength=len(self.counts))

    def of(self, shingles: np.ndarray) -> np.ndarray:
        """Shared shingles with every set, derived from the answer before where that is less work."""
        gone = np.setdiff1d(self.previous, shingles, assume_unique=True)
        new = np.setdiff1d(shingles, self.previous, assume_unique=True)
        if len(gone) + len(new) < len(shingles):
            self.counts = self.counts + self._held(new) - self._held(gone)
        else:
            self.counts = self._held(shingles)
        self.previous = shingles
        return self.counts


def block_links(block: pd.DataFrame, percent: int) -> pd.DataFrame:
    """(set, root, links) for the linked sets of a pair of blocks: a spanning star per component, and link counts."""
    block = block.assign(size=block["shingles"].map(len)).sort_values(["size", "set"], ignore_index=True)
    sets = [np.asarray(s, np.int64).view(np.uint64) for s in block["shingles"]]
    sizes, copies, side = block["size"].to_numpy(), block["copies"].to_numpy(), block["side"].to_numpy()
    within = block["a"].iat[0] == block["b"].iat[0]
    indexed = np.arange(len(sets)) if within else np.flatnonzero(side == 1)
    asking = np.arange(len(sets)) if within else np.flatnonzero(side == 0)
    label, links = np.arange(len(sets)), np.zeros(len(sets), np.int64)
    if len(indexed) and len(asking):
        overlaps = Overlaps([sets[i] for i in indexed])
        indexed_sizes = sizes[indexed]
        # Sets that begin alike are often similar, so each finds the answer of a similar one before it.
        for i in sorted(asking.tolist(), key=lambda i: tuple(sets[i][:3].tolist())):
            low = np.searchsorted(indexed_sizes, -(-sizes[i] * percent // 100))
            high = np.searchsorted(indexed_sizes, sizes[i] * 100 // percent, "right")
            shared = overlaps.of(sets[i])[low:high]
            similar = 100 * shared >= percent * (sizes[i] + indexed_sizes[low:high] - shared)
            found = indexed[low:high][similar]
            found = found[found != i]
            if len(found):
                links[i] += copies[found].sum()
                if not within:
                    links[found] += copies[i]
                joined = np.unique(np.append(label[found], label[i]))
                if len(joined) > 1:
                    label[np.isin(label, joined)] = joined[0]
    linked = links > 0
    names = block["set"].to_numpy()
    return pd.DataFrame({"set": names[linked], "root": names[label[linked]], "links": links[linked]})


def linked_documents(docs: DataFrame, width: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """(row, doc_id, n_shingles, component_id, n_links, keeper) for each row of `docs` (doc_id, text).

    `component_id` is the smallest doc_id reachable by links of at least `percent` similarity,
    and `n_links` the number of rows linked with this one.  `row` is a hash of id and text, and
    `keeper` that of the row with the component's smallest id.
    A text without words has an empty set, is linked with nothing and is its own component.
    Repeated rows are linked with each other.  A null id is never the smallest.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    signed = docs.select("doc_id", "row", _named(width)("text").alias("s")).select("doc_id", "row", "s.*").checkpoint()
    smallest = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row"))
    sets = signed.where("size > 0").groupBy("set", "size").agg(smallest.alias("least"), F.count(F.lit(1)).alias("copies"))
    sets = sets.withColumn("row", F.col("least.row")).checkpoint()
    family = families(docs, width, percent)
    members = sets.join(family, sets["set"] == family["node"]).drop("node").checkpoint()

    tasks = dealt_out(members, percent)
    chosen = broadcast_if_small(members.select("row").distinct(), MOST_MEMBERS)
    texts = docs.join(chosen, "row").groupBy("row").agg(F.first("text").alias("text"))
    shingles = texts.select("row", _shingles(width)("text").alias("shingles"))
    blocks = tasks.join(shingles, "row").drop("row").groupBy("a", "b")
    links = blocks.applyInPandas(lambda block: block_links(block, percent), "set long, root long, links long").checkpoint()

    component = components(links.select(F.col("set").alias("a"), F.col("root").alias("b")))
    counted = links.groupBy("set").agg(F.sum("links").alias("links"))
    rooted = (
        sets.select("set", "least", "copies")
        .join(component, F.col("set") == F.col("node"), "left")
        .join(counted, "set", "left")
        .select("set", "least", "copies", "links", F.coalesce("root", "set").alias("root"))
    )
    smallest = rooted.groupBy("root").agg(F.min("least").alias("least"))
    answers = rooted.drop("least").join(smallest, "root").select(
        "set", F.col("least.doc_id").alias("component_id"), F.col("least.row").alias("keeper"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    joined = signed.join(answers, "set", "left")
    return joined.select(
        "row",
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("keeper", "row").alias("keeper"),
    )


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and n_links."""
    return linked_documents(spark.read.parquet(f"{folder}/documents.parquet")).drop("row", "keeper")

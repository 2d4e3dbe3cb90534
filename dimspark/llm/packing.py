"""Pack documents into as few training sequences as possible with a grouping genetic algorithm.

A grouping says which pieces share a sequence.  Crossover takes whole full sequences from
one grouping into another, dissolves the sequences that then hold a piece twice, and puts
the displaced pieces where they fit best.  Groupings with few, full sequences survive.

The pieces are dealt into blocks.  Several islands, each with groupings of its own, work on
every block in different tasks, and between epochs the best grouping of each island moves
on to the next.  Sequences with room left are then opened again, and their pieces, now from
many blocks, are dealt and grouped once more.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dimspark.llm.subwords import encoder
from dimspark.session import ensure_checkpoint_dir

SIZE = 1024  # tokens of a sequence
END = 2  # the id after each document
BLOCK = 4000  # pieces grouped together, about
ISLANDS, EPOCHS = 3, 2
GROUPINGS, CHILDREN = 6, 60  # kept by an island, and made by it in an epoch
INJECTED = 0.1  # share of a grouping's full sequences that crossover takes over
FULL = 0.99  # a sequence filled to this share stays as it is

SLICE = 200  # documents encoded at a time
TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]  # of row, piece, start, length and ids


def token_pieces(docs: DataFrame, vocabulary: str, size: int = SIZE, end: int = END) -> DataFrame:
    """The documents' token ids in pieces of at most `size`, without the column text.

    Only longer documents are cut, and only their first piece is shorter than `size`.
    `vocabulary` is the content of a `tokenizers` JSON file.  Adds piece (from 0), start,
    length and ids (little-endian 32-bit integers).  A null or empty text is the end id alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    others = F.struct(*[docs[f"`{c}`"] for c in docs.columns if c != "text"]).alias("_doc")
    given = docs.select(others, "text")
    added = StructType.fromDDL("piece int, start long, length long, ids binary")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value)
        for batch in (batch.slice(at, SLICE) for batch in batches for at in range(0, batch.num_rows, SLICE)):
            rows = []
            for doc, text in enumerate(batch.column("text").to_pylist()):
                ids = np.array([*encode(text or ""), end], "<u4")
                ends = range((len(ids) - 1) % size + 1, len(ids) + 1, size)
                starts = [0, *ends[:-1]]
                rows += [(doc, piece, a, b - a, ids[a:b].tobytes()) for piece, (a, b) in enumerate(zip(starts, ends))]
            doc, *columns = (pa.array(column, kind) for column, kind in zip(zip(*rows), TYPES))
            yield pa.RecordBatch.from_arrays([batch.column("_doc").take(doc), *columns], ["_doc", *added.names])

    pieces = given.mapInArrow(cut, StructType([given.schema["_doc"], *added]))
    return pieces.select("_doc.*", *added.names)


def best_fit(lengths: list[int], order: list[int], group: np.ndarray, free: list[int], size: int) -> None:
    """Give each piece in `order` the group with the least room that takes it, or a new one."""
    room = sorted((left, g) for g, left in enumerate(free) if left)
    groups = len(free)
    for i in order:
        at = bisect_left(room, (lengths[i],))
        if at < len(room):
            left, g = room.pop(at)
        else:
            left, g, groups = size, groups, groups + 1
        group[i] = g
        if left > lengths[i]:
            insort(room, (left - lengths[i], g))


def worth(group: np.ndarray, lengths: np.ndarray) -> float:
    """Higher for fewer sequences, and among as many for room gathered in few of them."""
    return float((np.bincount(group, lengths) ** 2).sum())


def decreasing(lengths: np.ndarray, pieces: np.ndarray, chance: np.random.Generator) -> list[int]:
    """Longest pieces first, with similar lengths in any order."""
    return pieces[np.argsort(-lengths[pieces] * (1 + 0.1 * chance.random(len(pieces))))].tolist()


def crossover(to: np.ndarray, giver: np.ndarray, lengths: np.ndarray, size: int, chance: np.random.Generator) -> np.ndarray:
    """A child of `to` that holds some of the full sequences of `giver`."""
    fills = np.bincount(giver, lengths)
    chosen = (fills >= min(size, fills.max())) & (chance.random(len(fills)) < INJECTED)
    injected = chosen[giver]
    fills = np.bincount(to, lengths)
    dissolved = (fills < size) & (chance.random(len(fills)) < 0.5)
    dissolved[to[injected]] = True
    displaced = dissolved[to] & ~injected
    kept = ~dissolved & (fills > 0)
    child = np.where(injected, kept.sum() + np.cumsum(chosen)[giver] - 1, np.cumsum(kept)[to] - 1)
    free = size - np.bincount(child[~displaced], lengths[~displaced], kept.sum() + chosen.sum()).astype(int)
    best_fit(lengths.tolist(), decreasing(lengths, np.flatnonzero(displaced), chance), child, free.tolist(), size)
    return child


def evolve(lengths: np.ndarray, groupings: list[np.ndarray], size: int, chance: np.random.Generator) -> list[np.ndarray]:
    """The best groupings after an epoch, best first.  Without groupings it makes the first ones."""
    groupings = list(groupings)
    while len(groupings) < GROUPINGS:
        group = np.zeros(len(lengths), np.int64)
        best_fit(lengths.tolist(), decreasing(lengths, np.arange(len(lengths)), chance), group, [], size)
        groupings.append(group)
    values = [worth(group, lengths) for group in groupings]
    for _ in range(CHILDREN):
        to, giver = chance.choice(GROUPINGS, 2, replace=False)
        child = crossover(groupings[to], groupings[giver], lengths, size, chance)
        worst, value = int(np.argmin(values)), worth(child, lengths)
        if value > values[worst]:
            groupings[worst], values[worst] = child, value
    return [groupings[i] for i in np.argsort(values)[::-1]]


def grouped(blocks: DataFrame, size: int) -> DataFrame:
    """The best grouping that the islands find for each block: _block, and groups with a number for each row."""
    schema = "_block long, island int, lengths array<int>, groupings array<array<int>>, value double"

    def epoch(number: int):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                groupings, values = [], []
                for block, island, lengths, old in zip(batch["_block"], batch["island"], batch["lengths"], batch["groupings"]):
                    chance, lengths = np.random.default_rng([block, island, number]), np.asarray(lengths, np.int64)
                    found = evolve(lengths, [np.asarray(g, np.int64) for g in old], size, chance)
                    groupings.append([g.tolist() for g in found])
                    values.append(worth(found[0], lengths))
                yield batch.assign(groupings=groupings, value=values)

        return run

    islands = blocks.select(
        "_block",
        F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
        F.col("rows._length").cast("array<int>").alias("lengths"),
        F.array().cast("array<array<int>>").alias("groupings"),
        F.lit(0.0).alias("value"),
    )
    spread = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for number in range(EPOCHS):
        if number:  # the best grouping of each island takes the place of the next island's worst
            guests = islands.select("_block", ((F.col("island") + 1) % ISLANDS).alias("island"), F.col("groupings")[0].alias("_guest"))
            mixed = F.concat(F.slice("groupings", 1, GROUPINGS - 1), F.array("_guest"))
            islands = islands.join(guests, ["_block", "island"]).withColumn("groupings", mixed).drop("_guest")
        islands = islands.repartition(spread, "_block", "island").mapInPandas(epoch(number), schema).checkpoint()
    return islands.groupBy("_block").agg(F.max_by(F.col("groupings")[0], "value").alias("groups"))


def packed(pieces: DataFrame, size: int = SIZE) -> DataFrame:
    """Give every row a place in a sequence: adds sequence_id and offset.

    `pieces` has a column length from 1 to `size`; its other columns, of any name, are kept.
    Equal rows are packed each for itself, and no rows give no sequences.  A piece of full
    size is a sequence alone.  The pieces of a sequence follow one another without gaps.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    rows = pieces.select(F.struct("*").alias("_row"), F.col("length").alias("_length"), F.monotonically_increasing_id().alias("_at"))
    rows = rows.checkpoint()
    done = [rows.where(F.col("_length") == size).select("_row", (-1 - F.col("_at")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))]
    left = rows.where(F.col("_length") < size)
    for final in (False, True):
        count = -(-left.count() // BLOCK) or 1
        dealt = left.groupBy(F.pmod(F.xxhash64("_at", F.lit(final)), F.lit(count)).alias("_block"))
        blocks = dealt.agg(F.collect_list(F.struct("_row", "_length", "_at")).alias("rows")).checkpoint()
        placed = blocks.join(grouped(blocks, size), "_block").select("_block", F.explode(F.arrays_zip("rows", "groups")).alias("_item"))
        # Room for 2**20 sequences in a block, and for both passes.
        sequence = F.shiftleft("_block", 21) + F.shiftleft(F.col("_item.groups").cast("long"), 1) + int(final)
        placed = placed.select("_item.rows.*", sequence.alias("sequence_id"))
        together = Window.partitionBy("sequence_id")
        before = together.orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
        placed = placed.select(
            "*", F.coalesce(F.sum("_length").over(before), F.lit(0)).alias("offset"), F.sum("_length").over(together).alias("_fill")
        )
        if final:
            done.append(placed.select("_row", "sequence_id", "offset"))
        else:
            placed = placed.checkpoint()
            done.append(placed.where(F.col("_fill") >= FULL * size).select("_row", "sequence_id", "offset"))
            left = placed.where(F.col("_fill") < FULL * size).select("_row", "_length", "_at")
    return done[0].unionByName(done[1]).unionByName(done[2]).select("_row.*", "sequence_id", "offset")


def document_packing(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """One row per piece of a document with its place in a sequence of at most 1024 tokens.

    `vocabulary` is the path of a `tokenizers` JSON file; by default byte_bpe_50k.json in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    file = Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    pieces = token_pieces(docs, file.read_text("utf-8"))
    return packed(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))

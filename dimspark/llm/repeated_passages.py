"""Passages of at least 50 words that stand in more than one document, by sparse suffix arrays.

A full suffix array sorts the text from every word on.  Here only suffixes at selected
positions are kept: in each run of 50 words, the position whose next words have the
smallest hash.  The choice depends on content alone, so two copies of a passage keep the
same positions.  Suffixes are sorted and compared with their neighbours, which gives
runs that agree for so many words; a run is then extended to the left by comparing what
stands before.  A window of 50 words counts as repeated when both extents add up to it.

Suffixes that start alike meet in one task.  Those of a very frequent start are dealt by
document to several tasks instead.  Each of these then names the windows it has, one row
per distinct window, and a second grouping finds those that stand in different tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimspark.llm.sizes import broadcast_if_small
from dimspark.llm.tokens import WHITE_SPACE, encode, mix, window_hashes, word_hashes
from dimspark.session import ensure_checkpoint_dir

PASSAGE = 50  # words
SEED = 16  # words that select a position
LEFT = PASSAGE - SEED  # a window that holds a seed starts at most so many words before it
GROUP = 100_000  # suffixes sorted by one task at a time
MOST_DOCUMENTS, MOST_PLACES = 500_000, 4_000_000  # with repeated starts, and these starts, that are sent to every task

SEEDS = "n_words long, seeds array<long>, positions array<int>"
SUFFIXES = "array<struct<seed: long, parts: int, position: int, before: int, after: int, around: binary>>"
MATCHES = "row long, first long, last long, window long"


def words_of(text: str | None) -> np.ndarray:
    """Hashes of the runs of characters other than ASCII white space, with A-Z in lower case."""
    return word_hashes(encode(text).lower(), WHITE_SPACE)


def selected(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions kept of a text, and the hash of the seed at each; none in a text shorter than a passage."""
    if len(words) < PASSAGE:
        return np.zeros(0, int), np.zeros(0, np.uint64)
    seeds = window_hashes(words, SEED)
    runs = sliding_window_view(seeds, LEFT + 1)
    positions = np.unique(runs.argmin(axis=1) + np.arange(len(runs)))
    return positions, seeds[positions]


def _selected_udf():
    @F.pandas_udf(SEEDS)
    def udf(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = words_of(text)
            positions, seeds = selected(words)
            rows.append((len(words), seeds.view(np.int64), positions.astype(np.int32)))
        return pd.DataFrame(rows, columns=["n_words", "seeds", "positions"])

    return udf


def _suffixes_udf():
    @F.pandas_udf(SUFFIXES)
    def udf(texts: pd.Series, positions: pd.Series, parts: pd.Series) -> pd.Series:
        out = []
        for text, places, numbers in zip(texts, positions, parts):
            words = words_of(text)
            places = np.asarray(places, int)
            seeds = window_hashes(words, SEED)[places].view(np.int64)
            short = np.pad((words >> np.uint64(32)).astype(">u4"), (LEFT, PASSAGE))
            around = sliding_window_view(short, LEFT + PASSAGE)[places]
            out.append([
                (int(seed), int(n), int(at), min(int(at), LEFT), min(len(words) - int(at), PASSAGE), row.tobytes())
                for seed, n, at, row in zip(seeds, numbers, places, around)
            ])
        return pd.Series(out)

    return udf


def window_names(around: np.ndarray, left: int) -> np.ndarray:
    """A hash of the window that starts `left` words before each suffix, equal wherever the window stands."""
    names = np.zeros(len(around), np.uint64)
    for column in range(LEFT - left, LEFT - left + PASSAGE):
        names = mix(names + around[:, column].astype(np.uint64) + np.uint64(1))
    return names.view(np.int64)


def matched(suffixes: pd.DataFrame) -> pd.DataFrame:
    """`MATCHES`: for suffixes whose windows stand in another row too, the words those windows cover.

    Where other tasks have suffixes of the same start, there is also a row with the hash of
    each distinct window, and one for every place of a window not found in two rows here.
    """
    around = np.frombuffer(b"".join(suffixes["around"]), ">u4").reshape(len(suffixes), LEFT + PASSAGE)
    right = np.ascontiguousarray(around[:, LEFT:])
    order = np.argsort(right.view(f"S{4 * PASSAGE}").ravel(), kind="stable")
    around, right, suffixes = around[order], right[order], suffixes.iloc[order]
    rows, before, after, position = (suffixes[name].to_numpy() for name in ("row", "before", "after", "position"))
    split, windows = suffixes["parts"].to_numpy() > 1, []
    differs = right[1:] != right[:-1]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), PASSAGE)  # words shared with the neighbour above

    least, most = np.full(len(rows), LEFT + 1), np.full(len(rows), -1)
    context = np.zeros(len(rows), np.uint64)
    for left in range(LEFT + 1):
        if left:
            context = mix(context + around[:, LEFT - left].astype(np.uint64) + np.uint64(1))
        run = np.append(0, np.cumsum(common < PASSAGE - left)).astype(np.uint64)
        fits = np.flatnonzero((before >= left) & (after >= PASSAGE - left))
        if not len(fits):
            continue
        keys = mix(context[fits] + mix(run[fits] + np.uint64(1)))
        fits = fits[np.argsort(keys, kind="stable")]
        keys = np.sort(keys)
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        shared = np.minimum.reduceat(rows[fits], starts) != np.maximum.reduceat(rows[fits], starts)
        members = np.repeat(shared, np.diff(np.append(starts, len(keys))))
        found = fits[members]
        least[found], most[found] = np.minimum(least[found], left), left
        named = np.append(fits[starts[shared]], fits[~members])
        named = named[split[named]]
        if len(named):
            first = position[named] - left
            windows.append(pd.DataFrame({
                "row": rows[named], "first": first, "last": first + PASSAGE - 1, "window": window_names(around[named], left),
            }))
    hit = most >= 0
    here = pd.DataFrame({"row": rows[hit], "first": position[hit] - most[hit], "last": position[hit] - least[hit] + PASSAGE - 1})
    return pd.concat([here.assign(window=pd.array([None] * len(here), "Int64")), *windows])


def with_repeats(docs: DataFrame) -> DataFrame:
    """(row, doc_id, n_words, passages) for each row of `docs` (doc_id, text).

    `passages` are the stretches (first, last), in words from 0, of which every word lies in
    a window of 50 words that another row has too.  Null, empty and short texts have none.
    Rows that repeat id and text are one row, so they do not repeat each other.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    chosen = docs.select("doc_id", "row", _selected_udf()("text").alias("s")).select("doc_id", "row", "s.*").checkpoint()
    entries = chosen.select("row", F.explode(F.arrays_zip("seeds", "positions")).alias("e")).select("row", "e.*")
    # Sums over tasks, so a seed in a third of all documents costs one row per task.
    counts = entries.groupBy("seeds").agg(F.min("row").alias("low"), F.max("row").alias("high"), F.count(F.lit(1)).alias("n"))
    # Stored, so that the join shuffles both sides anew and can split a very frequent start.
    shared = counts.where("low != high").select("seeds", F.ceil(F.col("n") / GROUP).cast("int").alias("parts")).checkpoint()
    places = F.collect_set(F.struct("positions", "parts")).alias("places")
    repeated = entries.join(shared, "seeds").groupBy("row").agg(places).select("row", "places.positions", "places.parts").checkpoint()

    total = repeated.agg(F.coalesce(F.sum(F.size("positions")), F.lit(0))).first()[0]
    places = broadcast_if_small(repeated, MOST_DOCUMENTS) if total <= MOST_PLACES else repeated
    texts = docs.select("row", "text").join(places, "row")
    suffixes = texts.select("row", F.explode(_suffixes_udf()("text", "positions", "parts")).alias("s")).select("row", "s.*")
    groups = max(1, -(-total // GROUP))
    part = F.pmod(F.xxhash64("row"), F.col("parts"))
    matches = suffixes.groupBy(F.pmod(F.xxhash64("seed", part), F.lit(groups))).applyInPandas(matched, MATCHES).checkpoint()
    named = matches.where("window is not null")
    apart = named.groupBy("window").agg(F.min("row").alias("low"), F.max("row").alias("high")).where("low != high").select("window")
    stretches = matches.where("window is null").unionByName(named.join(apart, "window")).drop("window")

    def merged(done, stretch):
        apart = (F.size(done) == 0) | (F.element_at(done, -1)["last"] < stretch["first"] - 1)
        last = F.element_at(done, -1)
        longer = F.struct(last["first"].alias("first"), F.greatest(last["last"], stretch["last"]).alias("last"))
        return F.when(apart, F.concat(done, F.array(stretch))).otherwise(
            F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(longer))
        )

    none = F.array().cast("array<struct<first:bigint,last:bigint>>")
    passages = stretches.groupBy("row").agg(
        F.aggregate(F.sort_array(F.collect_set(F.struct("first", "last"))), none, merged).alias("passages")
    )
    joined = chosen.select("row", "doc_id", "n_words").join(passages, "row", "left")
    return joined.withColumn("passages", F.coalesce("passages", none))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: doc_id, n_words, n_repeated words in passages that other documents share, and the passages."""
    found = with_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    length = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["last"] - p["first"] + 1)
    return found.select("doc_id", "n_words", length.alias("n_repeated"), "passages")

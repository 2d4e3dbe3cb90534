"""Cluster vectors around centroids, reading most of them only as coarse cells.

Each component of a vector falls into one of 256 cells, so that a byte stands for it.  For
a centroid, tables over the cells give the least and the greatest squared distance that a
vector in them can have.  Distances are taken less the distance to the middle of all
centroids, which orders them alike and leaves far narrower intervals.  Where these leave
one centroid, the cells alone assign the vector.  The full vector is fetched only where intervals overlap or where the
assignment changes, since a change moves the sums from which the next centroids are made.

Cells and vectors are columns of one stored table, bucketed by row: a round reads the cells
and joins the vectors it needs without a shuffle.  Rounds keep nothing but the sums: what a
vector was assigned to before follows from the previous centroids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimspark.operators.layout import layout_bucketed
from dimspark.session import run_dir

CELLS = 256  # per component
SCALE = 1024  # components are rounded down to 1/1024
CLUSTERS, WIDTH, ROUNDS, SEED = 8, 64, 10, 3


def whole_vectors(vectors: DataFrame, width: int) -> DataFrame:
    """Rows whose embedding has `width` finite components; adds them in steps of 1/1024 as `_vector`."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    kept = vectors.where((F.size("embedding") == width) & finite)
    return kept.withColumn("_vector", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)))


def cell_edges(vectors: DataFrame, width: int) -> np.ndarray:
    """For each component the smallest value of each cell and, last, the greatest value of all.

    The cells hold about as many vectors each; where few values occur, some cells stay empty.
    """
    parts = F.lit([i / CELLS for i in range(1, CELLS)])
    measured = (
        vectors.select(F.posexplode("_vector").alias("i", "x"))
        .groupBy("i")
        .agg(F.min("x").alias("low"), F.percentile_approx("x", parts, 10_000).alias("inner"), F.max("x").alias("high"))
    )
    edges = np.zeros((width, CELLS + 1), np.int64)
    for row in measured.collect():  # one row per component
        edges[row["i"]] = [row["low"], *row["inner"], row["high"]]
    return edges


def cells_of(edges: np.ndarray):
    """A column function from a vector to its cells, a byte for each component."""

    @F.pandas_udf("binary")
    def cells(vectors: pd.Series) -> pd.Series:
        if not len(vectors):
            return pd.Series([], dtype=object)
        values = np.stack(vectors.to_numpy())
        found = np.stack([np.searchsorted(e[1:-1], column, "right") for e, column in zip(edges, values.T)], axis=1)
        return pd.Series([row.tobytes() for row in found.astype(np.uint8)])

    return cells


def interval_tables(centroids: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest part in the distance to each centroid, for each component and cell.

    Less the same part for the middle of the centroids, it is linear in the component, so
    its extremes lie at the edges of the cell.
    """
    at, middle = centroids[:, :, None], centroids.sum(axis=0)[None, :, None] // len(centroids)
    parts = (edges - at) ** 2 - (edges - middle) ** 2
    return np.minimum(parts[:, :, :-1], parts[:, :, 1:]), np.maximum(parts[:, :, :-1], parts[:, :, 1:])


def possible(cells: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Which centroids may be nearest: rows of cells x centroids."""
    place = np.arange(cells.shape[1])
    least, most = (np.stack([table[place, cells].sum(axis=1) for table in kind], axis=1) for kind in tables)
    return least <= most.min(axis=1, keepdims=True)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid, the smaller one among equals, and the squared distance to it."""
    distances = np.stack([((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1)
    found = distances.argmin(axis=1)
    return found, distances[np.arange(len(found)), found]


def must_fetch(before: np.ndarray | None, now: np.ndarray, edges: np.ndarray):
    """A column function: whether cells leave the assignment open, or show that it has changed."""

    @F.pandas_udf("boolean")
    def fetch(cells: pd.Series) -> pd.Series:
        if before is None or not len(cells):
            return pd.Series([True] * len(cells), dtype=bool)
        rows = np.frombuffer(b"".join(cells), np.uint8).reshape(len(cells), -1)
        old, new = (possible(rows, interval_tables(centroids, edges)) for centroids in (before, now))
        return pd.Series((old.sum(axis=1) > 1) | (new.sum(axis=1) > 1) | (old != new).any(axis=1))

    return fetch


def moved_sums(before: np.ndarray | None, now: np.ndarray):
    """From vectors to what they add to and take from each cluster: cluster, i, change; i = -1 counts vectors."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        change = np.zeros((len(now), now.shape[1] + 1), np.int64)
        for batch in batches:
            if len(batch):
                vectors = np.stack(batch["_vector"].to_numpy())
                counted = np.pad(vectors, ((0, 0), (1, 0)), constant_values=1)
                np.add.at(change, nearest(vectors, now)[0], counted)
                if before is not None:
                    np.subtract.at(change, nearest(vectors, before)[0], counted)
        cluster, i = np.nonzero(change)
        yield pd.DataFrame({"cluster": cluster, "i": i - 1, "change": change[cluster, i]})

    return run


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in that order."""
    key = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.select(key.alias("_key"), "_vector").orderBy("_key", "_vector").limit(clusters).collect()
    return np.array([row["_vector"] for row in rows], np.int64)


def clustered(
    vectors: DataFrame, clusters: int = CLUSTERS, width: int = WIDTH, rounds: int = ROUNDS, seed: int = SEED
) -> tuple[DataFrame, np.ndarray]:
    """The vectors with their cluster and squared distance, and the final centroids, in steps of 1/1024.

    `vectors` has vec_id and embedding; the result has vec_id, cluster and distance.  Rows
    without `width` finite components are left out.  Repeated rows count each, and with fewer
    vectors than `clusters` there are fewer centroids.  Components must lie within +-100,000.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors.select("vec_id", "embedding"), width)
    now = first_centroids(whole, clusters, seed)
    if not len(now):
        return whole.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), now
    edges = cell_edges(whole, width)
    rows = whole.select(F.monotonically_increasing_id().alias("_row"), "vec_id", "_vector", cells_of(edges)("_vector").alias("_cells"))
    stored = layout_bucketed(spark, rows, run_dir(spark, "cell_clusters"), "_row")

    before, sums = None, np.zeros((len(now), width + 1), np.int64)
    for _ in range(rounds):
        wanted = stored.select("_row", "_cells").where(must_fetch(before, now, edges)("_cells")).select("_row")
        fetched = stored.select("_row", "_vector").join(wanted, "_row").select("_vector")
        changes = fetched.mapInPandas(moved_sums(before, now), "cluster int, i int, change long")
        for row in changes.groupBy("cluster", "i").agg(F.sum("change").alias("change")).collect():  # one row per number of a centroid
            sums[row["cluster"], row["i"] + 1] += row["change"]
        counts = sums[:, :1]
        before, now = now, np.where(counts > 0, sums[:, 1:] // np.maximum(counts, 1), now)
        if (before == now).all():
            break  # further rounds change nothing

    @F.pandas_udf("cluster int, distance long")
    def assigned(vectors: pd.Series) -> pd.DataFrame:
        cluster, distance = nearest(np.stack(vectors.to_numpy()), now) if len(vectors) else ([], [])
        return pd.DataFrame({"cluster": cluster, "distance": distance})

    return stored.select("vec_id", assigned("_vector").alias("_found")).select("vec_id", "_found.*"), now


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every whole vector with its cluster, distance and the cluster's quality.

    cluster_inertia and inertia sum the distances over the cluster and over all vectors;
    centroid_sha256 is the hash of the cluster's centroid, its components joined by commas.
    """
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    found, centroids = clustered(vectors)
    texts = [(i, ",".join(map(str, centroid.tolist()))) for i, centroid in enumerate(centroids)]
    centres = spark.createDataFrame(texts, "cluster int, centroid string")
    totals = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(centres, "cluster")
    everything = totals.agg(F.sum("cluster_inertia").alias("inertia"))
    quality = totals.crossJoin(everything)
    centroid: Column = F.sha2("centroid", 256).alias("centroid_sha256")
    return found.join(F.broadcast(quality), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", centroid)

"""Clustering by cells against plain clustering of whole vectors, on vectors made up for the tests."""

import hashlib
import math
import random

import numpy as np
import pytest

from dimspark.llm import cell_clusters
from dimspark.llm.cell_clusters import clustered, interval_tables, possible

SCHEMA = "vec_id long, embedding array<float>, label int, _row string, cluster string"


def plain(rows, clusters, width, rounds, seed):
    kept = []
    for vec_id, x in rows:
        if x is not None and len(x) == width and all(v is not None and math.isfinite(v) for v in x):
            kept.append((vec_id, [math.floor(1024 * float(np.float32(v))) for v in x]))
    key = lambda row: (hashlib.sha256(f"{seed}:{'' if row[0] is None else row[0]}".encode()).hexdigest(), row[1])
    centroids = [x for _, x in sorted(kept, key=key)[:clusters]]

    def assign():
        found = []
        for vec_id, x in kept:
            distances = [sum((a - b) ** 2 for a, b in zip(x, c)) for c in centroids]
            found.append((vec_id, distances.index(min(distances)), min(distances)))
        return found

    for _ in range(rounds):
        found = assign()
        for i in range(len(centroids)):
            own = [x for (_, x), (_, cluster, _) in zip(kept, found) if cluster == i]
            if own:
                centroids[i] = [sum(column) // len(own) for column in zip(*own)]
    return assign(), centroids


def vectors(seed, n, width):
    rnd = random.Random(seed)
    centres = [[rnd.gauss(0, 1) for _ in range(width)] for _ in range(5)]
    rows = [(i, [c + rnd.gauss(0, rnd.choice([0.05, 0.6])) for c in rnd.choice(centres)]) for i in range(n)]
    rows += [rows[n // 2], rows[n // 2], (n + 1, [0.0] * width), (n + 2, [0.0] * width), (None, rows[n // 3][1])]
    broken = [None, [], [1.0] * (width - 1), [1.0] * (width + 1), [None] + [1.0] * (width - 1), [math.nan] * width, [math.inf] + [0.0] * (width - 1)]
    return rows + [(n + 10 + i, x) for i, x in enumerate(broken)]


@pytest.mark.parametrize("n, width, rounds", [(300, 8, 10), (200, 5, 2), (3, 4, 10)])
def test_same_clusters_as_whole_vectors(spark, n, width, rounds):
    rows = vectors(n, n, width)
    frame = spark.createDataFrame([(*row, 1, "clash", None) for row in rows], SCHEMA)
    found, centroids = clustered(frame, 4, width, rounds)
    expected, centres = plain(rows, 4, width, rounds, cell_clusters.SEED)
    assert centroids.tolist() == centres
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def test_no_vectors(spark):
    found, centroids = clustered(spark.createDataFrame([(1, [1.0], None, None, None)], SCHEMA), 4, 2)
    assert found.count() == 0 and len(centroids) == 0


def test_cells_never_rule_out_the_nearest_centroid_and_often_settle_it():
    rnd = np.random.default_rng(1)
    values = np.concatenate([rnd.normal(c, 200, (500, 6)) for c in (-900, 0, 900)]).astype(np.int64)
    edges = np.quantile(values, np.linspace(0, 1, cell_clusters.CELLS + 1), axis=0).astype(np.int64).T
    found = np.stack([np.searchsorted(e[1:-1], v, "right") for e, v in zip(edges, values.T)], axis=1)
    centroids = np.array([[-900] * 6, [0] * 6, [900] * 6])
    left = possible(found, interval_tables(centroids, edges))
    assert left[np.arange(len(values)), cell_clusters.nearest(values, centroids)[0]].all()
    assert (left.sum(axis=1) == 1).mean() > 0.8

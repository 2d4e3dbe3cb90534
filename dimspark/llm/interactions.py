"""Quality classifier: a generalised additive model with pairwise interactions.

Every text measure is cut into bins, and the model adds one value per measure from a
lookup table over its bins, plus one value per chosen pair of measures from a table
over both.  Tables are learned by cyclic boosting: in turn, each measure gets a small
step from a shallow tree fitted to what the current score leaves unexplained.  Pairs
that explain most of the rest are boosted the same way afterwards.  Scoring is a bin
search and one addition per table, for all rows at once.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimspark.llm.signals import NAMES, document_measures, held_out, labelled_sample, measure
from dimspark.llm.tokens import encode

SAMPLE = 8000  # labelled documents learned from, at most
BINS, PAIR_BINS = 32, 8
ROUNDS, PAIR_ROUNDS, PAIRS = 150, 60, 6
RATE = 0.1
CUT = 0.3


@dataclass(frozen=True)
class AdditiveModel:
    base: float
    edges: list[np.ndarray]  # of each measure, for its own table
    tables: np.ndarray  # measure x bin
    pair_edges: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray  # pair x (bin of the first * PAIR_BINS + bin of the second)

    def score(self, measures: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of measures."""
        total = np.full(len(measures), self.base)
        for table, bins in zip(self.tables, binned(measures, self.edges).T):
            total += table[bins]
        coarse = binned(measures, self.pair_edges)
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[coarse[:, a] * PAIR_BINS + coarse[:, b]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def binned(measures: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, measures[:, i], "right") for i, e in enumerate(edges)], axis=1)


def cut_points(measures: np.ndarray, bins: int) -> list[np.ndarray]:
    """Quantiles of the distinct values, so that a value shared by most rows leaves room for the others."""
    return [np.unique(np.quantile(np.unique(column), np.linspace(0, 1, bins + 1)[1:-1])) for column in measures.T]


def shallow_tree(gradient: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
    """Step per bin: contiguous groups of bins, split where the squared gradient gains most."""
    g, w = np.append(0, np.cumsum(gradient)), np.append(0, np.cumsum(weight))

    def gain(low, high):
        return (g[high] - g[low]) ** 2 / (w[high] - w[low] + 1.0)

    cuts = [0, len(gradient)]
    while len(cuts) <= leaves:
        options = [
            (gain(a, c) + gain(c, b) - gain(a, b), c) for a, b in zip(cuts, cuts[1:]) for c in range(a + 1, b)
        ]
        if not options or max(options)[0] <= 0:
            break
        cuts = sorted([*cuts, max(options)[1]])
    step = np.zeros(len(gradient))
    for a, b in zip(cuts, cuts[1:]):
        step[a:b] = (g[b] - g[a]) / (w[b] - w[a] + 1.0)
    return step


def fit(measures: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Boost all tables; without rows of both labels the score is the share of label 1, or one half."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(share / (1 - share)))
    width = len(NAMES)
    if len(np.unique(labels)) < 2:
        none = [np.zeros(0)] * width
        return AdditiveModel(base, none, np.zeros((width, BINS)), none, [], np.zeros((0, PAIR_BINS**2)))
    edges, pair_edges = cut_points(measures, BINS), cut_points(measures, PAIR_BINS)
    bins, coarse = binned(measures, edges), binned(measures, pair_edges)
    total, tables = np.full(len(labels), base), np.zeros((width, BINS))

    def rest():
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    for _ in range(ROUNDS):
        for i in range(width):
            gap, weight = rest()
            step = RATE * shallow_tree(np.bincount(bins[:, i], gap, BINS), np.bincount(bins[:, i], weight, BINS))
            tables[i] += step
            total += step[bins[:, i]]

    gap, weight = rest()
    cells = {pair: coarse[:, pair[0]] * PAIR_BINS + coarse[:, pair[1]] for pair in combinations(range(width), 2)}

    def explained(pair):
        return (np.bincount(cells[pair], gap, PAIR_BINS**2) ** 2 / (np.bincount(cells[pair], weight, PAIR_BINS**2) + 1)).sum()

    pairs = sorted(cells, key=explained, reverse=True)[:PAIRS]
    pair_tables = np.zeros((len(pairs), PAIR_BINS**2))
    for _ in range(PAIR_ROUNDS):
        for table, pair in zip(pair_tables, pairs):
            gap, weight = rest()
            grid = [np.bincount(cells[pair], v, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS) for v in (gap, weight)]
            # A tree of two levels: split one measure, then the other within each side.
            first = shallow_tree(grid[0].sum(axis=1), grid[1].sum(axis=1), leaves=2)
            step = np.zeros((PAIR_BINS, PAIR_BINS))
            for side in np.unique(first):
                rows = first == side
                step[rows] = shallow_tree(grid[0][rows].sum(axis=0), grid[1][rows].sum(axis=0), leaves=2)
            table += RATE * step.ravel()
            total += RATE * step.ravel()[cells[pair]]
    return AdditiveModel(base, edges, tables, pair_edges, pairs, pair_tables)


def trained_model(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> AdditiveModel:
    sample = labelled_sample(docs, labels, document_measures("text"), most)
    measures = np.array([row for row, _ in sample]).reshape(len(sample), len(NAMES))
    return fit(measures, np.array([label for _, label in sample], float))


def with_score(docs: DataFrame, model: AdditiveModel, out: str = "score") -> DataFrame:
    """Add column `out`, the chance of label 1 by the column text; a null text counts as empty."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        rows = [measure(encode(text)) for text in texts]
        return pd.Series(model.score(np.array(rows).reshape(len(rows), len(NAMES))))

    return docs.withColumn(out, scored("text"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: doc_id, held_out, score and predicted, which is 1 from a score of 0.3."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    docs = docs.select("doc_id", "text")
    scored = with_score(docs, trained_model(docs, labels))
    held = F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out")
    return scored.select("doc_id", held, "score", (F.col("score") >= CUT).cast("int").alias("predicted"))

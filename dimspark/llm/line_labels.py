"""Keep documents whose lines are mostly content, as a linear-chain CRF labels them.

Each line is content or boilerplate.  A conditional random field scores a labelling by
the measures of every line and by the labels of neighbouring lines, and Viterbi
decoding finds the best labelling of the whole text.  A document is kept when enough of
its words stand in content lines and it passes two plain rules on length and repetition.

The field is trained on a bounded sample of labelled documents, whose lines take the
quality label of their document.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimspark.llm.signals import NAMES, labelled_sample, line_measures, measure
from dimspark.llm.tokens import encode

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
LEAST_CONTENT = 0.5
SAMPLE = 2000
TRAINING_STEPS = 80
TRAINING_LINES = 16  # longer texts are cut into chains of this many lines for training

RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, content_words long"
)

# Line measures of ordinary prose and of symbol litter, to fall back on where no labels exist:
# repeated words, symbols, bars and exclamation marks speak for boilerplate.
PRIOR = {"repeated": -8.0, "symbols": -20.0, "bars": -6.0, "exclaimed": -4.0}
PRIOR_BIAS = 2.0


@dataclass(frozen=True)
class LineField:
    """Weights of a two-label chain: label 1 is content, label 0 boilerplate."""

    weights: np.ndarray  # of each measure for content
    bias: float
    stay: float  # score of two neighbouring lines sharing a label

    @staticmethod
    def prior() -> LineField:
        return LineField(np.array([PRIOR.get(name, 0.0) for name in NAMES]), PRIOR_BIAS, 1.0)

    def decode(self, lines: list[list[float]]) -> list[int]:
        """Viterbi: the labelling of the lines with the highest total score."""
        if not lines:
            return []
        content = np.asarray(lines) @ self.weights + self.bias
        best, back = (0.0, float(content[0])), []
        for score in content[1:].tolist():
            to_litter = (best[0] + self.stay, best[1])
            to_content = (best[0], best[1] + self.stay)
            back.append((int(to_litter[1] > to_litter[0]), int(to_content[1] >= to_content[0])))
            best = (max(to_litter), max(to_content) + score)
        labels = [int(best[1] >= best[0])]
        for previous in reversed(back):
            labels.append(previous[labels[-1]])
        return labels[::-1]


def fit(sample: list[tuple[list[list[float]], int]]) -> LineField:
    """Maximum-likelihood weights with a pull towards the prior ones; the prior where no line is labelled.

    Forward-backward runs over all texts at once, one line position at a time.
    """
    start = LineField.prior()
    texts = [
        (np.asarray(lines[at : at + TRAINING_LINES]), label) for lines, label in sample for at in range(0, len(lines), TRAINING_LINES)
    ]
    if not texts:
        return start
    longest = max(len(lines) for lines, _ in texts)
    x = np.zeros((len(texts), longest, len(NAMES) + 1))
    real = np.zeros((len(texts), longest), bool)
    for i, (lines, _) in enumerate(texts):
        x[i, : len(lines), :-1], x[i, : len(lines), -1], real[i, : len(lines)] = lines, 1, True
    y = np.array([label for _, label in texts], float)[:, None] * real
    # Each label counts the same in total, however rare it is.
    totals = np.array([max(1, (real & (y == 0)).sum()), max(1, y.sum())])
    weight = np.where(y == 1, 1 / totals[1], 1 / totals[0]).max(axis=1, where=real, initial=0)[:, None]

    prior = np.append(start.weights, start.bias)
    theta, stay = prior.copy(), start.stay
    scale = np.maximum(x[real].std(axis=0), 1e-3)
    scale[-1] = 1
    mean_square = np.zeros(len(theta) + 1)
    for _ in range(TRAINING_STEPS):
        content = x @ theta
        forward = np.zeros((longest, len(texts), 2))
        backward = np.zeros((longest, len(texts), 2))
        forward[0, :, 1] = content[:, 0]
        for t in range(1, longest):
            here = np.logaddexp(forward[t - 1] + stay, forward[t - 1][:, ::-1])
            here[:, 1] += content[:, t]
            forward[t] = np.where(real[:, t, None], here, forward[t - 1])
        pairs = np.zeros(len(texts))
        for t in range(longest - 2, -1, -1):
            after = backward[t + 1].copy()
            after[:, 1] += content[:, t + 1]
            backward[t] = np.where(real[:, t + 1, None], np.logaddexp(after + stay, after[:, ::-1]), 0)
            both = np.stack([forward[t] + stay + after, forward[t] + after[:, ::-1]])
            share = np.exp(both - np.logaddexp.reduce(both, axis=(0, 2), keepdims=True))[0].sum(axis=1)
            pairs += np.where(real[:, t + 1], 1 - share, 0)  # neighbours in one text share its label
        joint = forward + backward
        chance = np.exp(joint[..., 1] - np.logaddexp(joint[..., 0], joint[..., 1])).T
        gap = (y - chance) * real * weight
        slope = np.append(np.einsum("it,itk->k", gap, x) / scale - 1e-3 * (theta - prior) * scale, (pairs * weight[:, 0]).sum() - 0.05 * stay)
        mean_square = 0.9 * mean_square + 0.1 * slope**2
        step = 0.05 * slope / (np.sqrt(mean_square) + 1e-8)
        theta, stay = theta + step[:-1] / scale, float(np.clip(stay + step[-1], 0, 3))
    return LineField(theta[:-1], float(theta[-1]), stay)


def assess(text: str | None, field: LineField) -> tuple:
    """The columns of `RESULT` for one text; null counts as empty."""
    data = encode(text)
    words = data.split()
    n = len(words)
    lines = [line for line in data.split(b"\n") if line.split()]
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    repeated = 0
    if len(counts) < len(windows):
        found = np.zeros(n, bool)
        at = np.flatnonzero(np.fromiter((counts[w] > 1 for w in windows), bool, len(windows)))
        for offset in range(3):
            found[at + offset] = True
        repeated = int(found.sum())
    space = len(data) - len(data.translate(None, b" \t\n\v\f\r"))
    failed = n < LEAST_WORDS or 100 * repeated > MOST_REPEATED_PERCENT * n
    labels = field.decode([measure(line) for line in lines])
    content = sum(len(line.split()) for line, label in zip(lines, labels) if label)
    return (
        n,
        len(text or "") - space,
        len(data) - len(data.translate(None, b"#*$%&|<>")),
        len(lines) - len(set(lines)),
        repeated,
        failed,
        not failed and content >= LEAST_CONTENT * n,
        content,
    )


def with_line_quality(docs: DataFrame, field: LineField, out: str = "line_quality") -> DataFrame:
    """Add a struct column `out` with the fields of `RESULT`, from the column text."""
    names = [part.split()[0] for part in RESULT.split(", ")]

    @F.pandas_udf(RESULT)
    def quality(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([assess(text, field) for text in texts], columns=names)

    return docs.withColumn(out, quality("text"))


def trained_field(spark: SparkSession, folder: str) -> LineField:
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    return fit(labelled_sample(docs, labels, line_measures("text"), SAMPLE))


def document_line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: doc_id, the counts behind the plain rules, base_failed, kept and content_words."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return with_line_quality(docs, trained_field(spark, folder)).select("doc_id", "line_quality.*")

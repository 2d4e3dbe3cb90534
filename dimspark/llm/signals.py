"""Surface measures of a piece of text, and labelled samples of them for training.

The same measures describe a line for the line labeller and a whole document for
the quality classifier.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from dimspark.llm.tokens import encode

NAMES = (
    "words", "distinct", "repeated", "symbols", "capitals", "bars", "exclaimed", "digits", "word_length", "marks", "foreign",
)
_SYMBOLS, _CAPITALS, _DIGITS, _MARKS = b"#*$%&<>", bytes(range(65, 91)), bytes(range(48, 58)), b".,;:?"
_FOREIGN = bytes(range(128, 256))


def measure(text: bytes) -> list[float]:
    """The measures of `NAMES` for one UTF-8 text; all 0 for a text without words."""
    words = text.split()
    n = len(words)
    if not n:
        return [0.0] * len(NAMES)
    size = len(text)

    def share(characters: bytes) -> float:
        return (size - len(text.translate(None, characters))) / size

    return [
        float(np.log1p(n)),
        len(set(words)) / n,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        share(_SYMBOLS),
        share(_CAPITALS),
        text.count(b"|") / n,
        text.count(b"!") / n,
        share(_DIGITS),
        size / n,
        share(_MARKS),
        share(_FOREIGN),
    ]


@F.pandas_udf(ArrayType(DoubleType()))
def document_measures(texts: pd.Series) -> pd.Series:
    """`measure` of whole texts; null counts as empty."""
    return texts.map(lambda text: measure(encode(text)))


@F.pandas_udf(ArrayType(ArrayType(DoubleType())))
def line_measures(texts: pd.Series) -> pd.Series:
    """`measure` of each line that has a word."""
    return texts.map(lambda text: [measure(line) for line in encode(text).split(b"\n") if line.split()])


def held_out(key: Column) -> Column:
    """The fifth of all keys that training never sees."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, measures: Column, most: int) -> list[tuple]:
    """At most `most` rows (measures, quality) of labelled documents outside the held-out fifth.

    Documents are chosen by a hash of their id, so reruns agree.  Only measures of the
    sample reach the driver.  Labels without a value or a document are skipped.
    """
    usable = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    one_each = usable.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = one_each.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    # The sample's size is bounded by `most`, so sending it to every task is safe.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = texts.select("doc_id", "quality", measures.alias("measures")).groupBy("doc_id").agg(
        F.max("quality").alias("quality"), F.min("measures").alias("measures")
    )
    return [(row.measures, row.quality) for row in sorted(rows.collect(), key=lambda row: row.doc_id)]

"""Broadcast a join side only after counting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(side: DataFrame, most_rows: int) -> DataFrame:
    """`side` marked for broadcast if it has at most `most_rows` rows; beyond that Spark shuffles the join.

    Counting runs the plan of `side`, so give it a stored or checkpointed one.
    """
    return F.broadcast(side) if side.limit(most_rows + 1).count() <= most_rows else side

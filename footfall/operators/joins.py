"""Joins against dimension tables whose size is checked before broadcasting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is shipped whole to every task.
BROADCAST_MAX_ROWS = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counts at most one more)."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_dimension(fact: DataFrame, dim: DataFrame, on: Column, how: str = "inner",
                   max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``fact`` to ``dim``: broadcast ``dim`` when its row count is within
    ``max_rows``, otherwise leave the choice (a shuffle join) to the planner."""
    if fits_broadcast(dim, max_rows):
        return fact.join(F.broadcast(dim), on, how)
    return fact.join(dim, on, how)

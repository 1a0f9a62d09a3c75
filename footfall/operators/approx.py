"""Approximate aggregates: sketches that trade a bounded error for speed."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, keys: list[str], col: str, rsd: float) -> DataFrame:
    """HyperLogLog++ distinct count of ``col`` per ``keys`` (``est_devices``)."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(col, rsd).alias("est_devices"))


def approx_quantiles(df: DataFrame, col: str, quantiles: list[float],
                     accuracy: int = 10000) -> DataFrame:
    """``(quantile, <col>)`` rows from one Greenwald-Khanna style summary; the
    rank error is about ``1 / accuracy``.  No rows when ``df`` is empty."""
    summary = df.agg(F.percentile_approx(col, quantiles, accuracy).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("quantile"),
                         F.col("_q").alias("value"))
    return (
        summary.filter(F.col("_q").isNotNull())
        .select(F.explode(pairs).alias("p"))
        .select(F.col("p.quantile").alias("quantile"), F.col("p.value").cast("bigint").alias(col))
    )


def heavy_hitters(df: DataFrame, col: str, share: float = 0.01,
                  error_share: float = 0.001) -> DataFrame:
    """``(<col>, est_rows)``: items holding at least ``share`` of the rows, found
    in one pass by a sketch of frequent items.

    The sketch tracks so many items that a count is off by less than
    ``error_share`` of all rows: every item with ``share`` is reported, and none
    below ``share - 2 * error_share``.
    """
    tracked = math.ceil(4 / error_share)
    most = math.ceil(1 / (share - error_share))
    found = df.agg(
        F.expr(f"approx_top_k(`{col}`, {most}, {tracked})").alias("_top"), F.count(col).alias("_rows"))
    return found.select("_rows", F.explode("_top").alias("_t")).filter(
        F.col("_t.count") >= (share - error_share) * F.col("_rows")
    ).select(F.col("_t.item").alias(col), F.col("_t.count").alias("est_rows"))

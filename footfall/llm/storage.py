"""Corpus tables and partitions of a bounded size."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.scratch import new_folder, stored

__all__ = ["ascii_lower", "in_parts", "new_folder", "parts", "stored", "table"]


# Bytes of texts that a Python worker gets at once; 10,000 long texts could fill it.
BATCH_BYTES = 1 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A corpus table.  Sets the session's Arrow batches to ``BATCH_BYTES``,
    unless it has a setting of its own."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def parts(n: int, per_part: int) -> int:
    """Partitions that hold ``n`` rows or bytes at about ``per_part`` each."""
    return max(1, math.ceil(n / per_part))


def in_parts(df: DataFrame, n: int, keys: list[str], work: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """``work`` on each of ``n`` partitions as a whole, which hold all rows of
    their keys.  The caller picks ``n`` so that a partition fits a task, and
    splits keys that are too large for one."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            yield from work(pa.Table.from_batches(held)).to_batches()

    return df.repartition(n, *keys).mapInArrow(whole, schema)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z, and nothing else, in lower case."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

"""Tables that one run writes and reads again, in storage every executor shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from footfall import config


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the session's checkpoint folder that no other run uses."""
    return f"{config.checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and read back: the plan starts anew there,
    and a lost executor costs a read, not a recomputation."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

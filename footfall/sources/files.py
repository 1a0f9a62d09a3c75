"""Reading text files as line tables ``(line_id, file, line)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_line_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Every line of the files at ``paths``, or at any depth under them.

    ``file`` is the file's full path and ``line_id`` is unique but not
    consecutive.  A line feed, a carriage return or both together end a line.
    Spark's file sources skip hidden and marker files; ``folder.read_folder`` reads
    those too.
    """
    return spark.read.option("recursiveFileLookup", True).text(list(paths)).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file"),
        F.col("value").alias("line"),
    )

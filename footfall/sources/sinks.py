"""Output sinks: the project's text formats, tables and quarantines.

Every writer refuses to overwrite: a job's output folder must not exist.
Paths may be on any Hadoop file system the session can reach.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def require_absent(spark: SparkSession, path: str) -> None:
    if path_exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")


def rename_path(spark: SparkSession, src: str, dst: str) -> None:
    """Atomically publish ``src`` under the name ``dst`` (same file system)."""
    fs, s = file_system(spark, src)
    _, d = file_system(spark, dst)
    if not fs.rename(s, d):
        raise OSError(f"could not publish {src} as {dst}")


def input_name(spark: SparkSession, path: str) -> str:
    """A name for the table at ``path`` as it is now: another after a change."""
    fs, p = file_system(spark, path)
    status = fs.getFileStatus(p)
    told = f"{status.getPath()}|{status.getModificationTime()}|{status.getLen()}"
    return hashlib.sha256(told.encode()).hexdigest()[:16]


def key_value_line(keys: Sequence[str | Column], value: str | Column) -> Column:
    """``k1,k2,...<TAB>value`` with every part in decimal text."""
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    val = F.col(value) if isinstance(value, str) else value
    return F.concat(
        F.concat_ws(",", *[c.cast("string") for c in key_cols]),
        F.lit("\t"),
        val.cast("string"),
    )


def write_lines(df: DataFrame, line: Column | str, path: str) -> None:
    """Write one text line per row to a new folder ``path``."""
    col = F.col(line) if isinstance(line, str) else line
    df.select(col.alias("value")).write.mode("errorifexists").text(path)


def write_key_value(df: DataFrame, keys: Sequence[str | Column],
                    value: str | Column, path: str) -> None:
    """Write ``keys<TAB>value`` lines, the format of the project's job outputs."""
    write_lines(df, key_value_line(keys, value), path)


def write_csv_lines(df: DataFrame, columns: Sequence[str], path: str) -> None:
    """Write headerless comma-joined lines of ``columns``, unquoted."""
    write_lines(df, F.concat_ws(",", *[F.col(c).cast("string") for c in columns]), path)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a Parquet table at a new ``path`` and return it read back."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)

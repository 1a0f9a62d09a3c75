"""Helpers shared by job plans: run folders, quarantines and metrics."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import config
from footfall.sources.sinks import require_absent, write_table


def run_folder(spark: SparkSession, job: str, out_dir: str | None) -> str:
    """The folder a run writes to: ``out_dir`` if given (it must not exist),
    else a new folder under the session's output root."""
    path = out_dir.rstrip("/") if out_dir else config.new_run_dir(spark, job)
    require_absent(spark, path)
    return path


def quarantine(df: DataFrame, path: str, columns: list[str]) -> None:
    """Write rejected rows to a quarantine table at ``path``."""
    df.select(*columns).write.mode("errorifexists").parquet(path)


ON_MALFORMED = ("drop", "fail")


def set_aside(bad: DataFrame, path: str, columns: list[str], on_malformed: str = "drop") -> None:
    """Deal with the rows a job cannot use, before it writes anything else:
    ``drop`` leaves them to a quarantine table at ``path``, ``fail`` ends the job
    if there are any."""
    if on_malformed not in ON_MALFORMED:
        raise ValueError(f"on_malformed must be one of {ON_MALFORMED}")
    if on_malformed == "drop":
        quarantine(bad, path, columns)
        return
    n, first = bad.agg(F.count(F.lit(1)), F.min(F.struct(*columns))).first()
    if n:
        raise ValueError(f"{n} malformed rows, such as {first.asDict()}")


def write_metrics(spark: SparkSession, path: str, metrics: dict) -> None:
    """Write a small metrics record (one JSON line) next to a job's output,
    straight through the Hadoop file system (no Spark job for one line)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(p, False)
    try:
        out.write(bytearray((json.dumps(metrics, sort_keys=True) + "\n").encode("utf-8")))
    finally:
        out.close()


def materialize(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` once as a table and return it read back."""
    return write_table(df, path, partition_by)


def null_field_flag(*columns: str):
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond.cast("int")

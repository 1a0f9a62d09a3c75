"""Typed Parquet tables.  Every schema is declared; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SIGHTINGS = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("sensor_id", T.IntegerType()),
        T.StructField("ts", T.LongType()),
        T.StructField("device", T.StringType()),
        T.StructField("rssi", T.DoubleType()),
    ]
)

TEXT_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

SENSOR_LOCATIONS = T.StructType(
    [
        T.StructField("location_id", T.StringType()),
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType()),
    ]
)

JSON_DOCS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("sensor_id", T.IntegerType()),
        T.StructField("received_ts", T.LongType()),
        T.StructField("text", T.StringType()),
    ]
)

ROUTE_LISTS = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("device", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

SCHEMAS = {
    "sightings": SIGHTINGS,
    "log_lines": TEXT_LINES,
    "cell_lines": TEXT_LINES,
    "stay_lines": TEXT_LINES,
    "sensor_locations": SENSOR_LOCATIONS,
    "json_docs": JSON_DOCS,
    "route_lists": ROUTE_LISTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sightings")


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def cell_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_lines")


def stay_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stay_lines")


def sensor_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_locations")


def json_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "json_docs")


def route_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "route_lists")

"""Typing of raw text lines by field position.

The raw inputs are line tables ``(line_id, file, line)``: the sensor log
(``counter,sensor,time,device,rssi[,extra...]``), earlier heat map outputs
(``sensor,bucket<TAB>count``) and earlier stay outputs
(``device<TAB>seconds``).  Readers never drop a line silently: each line is
typed, and a status column says whether a job keeps it, skips it, or must
treat it as bad (quarantine or fail).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall import config
from footfall.functions.text import (
    canonical_int_text,
    field,
    is_integer_text,
    java_trim,
    parse_decimal,
    parse_int,
    split_fields,
)

KEPT, SKIPPED, BAD = "kept", "skipped", "bad"


def _last_segment(path: Column) -> Column:
    return F.regexp_extract(path, "([^/]*)\\z", 1)


def is_hidden(path: Column) -> Column:
    """Whether a file's name starts with '.' or '_', as those of checksum and
    marker files do, which Hadoop input formats skip."""
    name = _last_segment(path)
    return name.startswith(".") | name.startswith("_")


def evaluated(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with the column ``name``, computed once a row.  A plain column would be
    computed again by every filter on it, since Spark moves filters below columns."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def visible_files(lines: DataFrame) -> DataFrame:
    """Lines of the files that are not hidden."""
    return lines.filter(~is_hidden(F.col("file")))


def parse_sensor_log(lines: DataFrame, start: int = config.PERIOD_START,
                     stop: int = config.PERIOD_STOP) -> DataFrame:
    """Type sensor log lines by position and classify them for every job.

    Returns ``line_id, file, line, n_fields, sensor_id, ts, device, rssi`` and
    one status per job (``heatmap``, ``devices``, ``stays``), each ``kept``,
    ``skipped`` or ``bad``.  Time counts as an integer when it is a sign and
    ASCII digits; a time too large for 64 bits is simply outside the period.
    """
    f = F.col("_fields")
    fields = F.struct(
        F.size(f).alias("n_fields"),
        parse_int(field(f, 1), 32).alias("sensor_id"),
        parse_int(field(f, 2), 64).alias("ts"),
        field(f, 3).alias("device"),
        parse_decimal(field(f, 4)).alias("rssi"),
        is_integer_text(field(f, 2)).alias("_time_is_int"),
    )
    split = evaluated(lines.select("line_id", "file", "line"), "_fields", split_fields(F.col("line"), ","))
    typed = evaluated(split, "_typed", fields).select("line_id", "file", "line", "_typed.*")
    n = F.col("n_fields")
    in_period = F.coalesce(F.col("ts").between(start, stop), F.lit(False))
    time_int = F.col("_time_is_int")
    common = F.when(n < 3, BAD).when(~time_int, SKIPPED)
    heatmap = (
        common.when(n < 4, BAD)
        .when(~in_period, SKIPPED)
        .when(F.col("sensor_id").isNull() | F.col("rssi").isNull(), BAD)
        .otherwise(KEPT)
    )
    devices = common.when(n < 4, BAD).when(~in_period, SKIPPED).otherwise(KEPT)
    stays = (
        common.when((n < 4) & in_period, BAD)
        .when(n < 4, SKIPPED)
        .when(~in_period, SKIPPED)
        .otherwise(KEPT)
    )
    return typed.select(
        "line_id", "file", "line", "n_fields", "sensor_id", "ts", "device", "rssi",
        heatmap.alias("heatmap"), devices.alias("devices"), stays.alias("stays"),
    )


def ingest_sensor_log(lines: DataFrame) -> DataFrame:
    """Typed rows of every log line: ``line_id, file, n_fields, sensor_id, ts,
    device, rssi``; unreadable fields are null and no line is dropped."""
    return parse_sensor_log(lines).select(
        "line_id", "file", "n_fields", "sensor_id", "ts", "device", "rssi"
    )


def parse_cell_lines(lines: DataFrame) -> DataFrame:
    """Type heat map output lines ``sensor,bucket<TAB>count``.

    Adds ``key`` (field 0 as text), ``sensor``/``bucket`` (the key's two
    parts as text), typed ``sensor_id``, ``bucket_start``, ``count`` and
    ``status``: ``bad`` when there is no count, the key has not exactly two
    parts, or a number is not a sign and ASCII digits within range.
    """
    f = split_fields(F.col("line"), "\t")
    # A trailing comma makes a third, empty part, so such a key is bad.
    k = F.split(field(f, 0), ",", -1)
    typed = lines.select(
        "line_id",
        "file",
        "line",
        field(f, 0).alias("key"),
        field(f, 1).alias("count_text"),
        F.size(k).alias("_key_parts"),
        field(k, 0).alias("sensor"),
        field(k, 1).alias("bucket"),
    ).select(
        "*",
        parse_int(F.col("sensor"), 32).alias("sensor_id"),
        parse_int(F.col("bucket"), 64).alias("bucket_start"),
        parse_int(F.col("count_text"), 32).cast("bigint").alias("count"),
    )
    key_ok = F.col("_key_parts") == 2
    merge_status = F.when(
        F.col("count_text").isNull() | F.col("count").isNull() | ~key_ok, BAD
    ).otherwise(KEPT)
    typed_status = F.when(
        F.col("count_text").isNull()
        | F.col("count").isNull()
        | ~key_ok
        | F.col("sensor_id").isNull()
        | F.col("bucket_start").isNull(),
        BAD,
    ).otherwise(KEPT)
    return typed.select(
        "line_id", "file", "line", "key", "sensor", "bucket", "sensor_id",
        "bucket_start", "count",
        merge_status.alias("merge_status"), typed_status.alias("status"),
    )


def parse_stay_lines(lines: DataFrame) -> DataFrame:
    """Type stay output lines ``device<TAB>seconds``.

    ``status`` is ``bad`` without a duration field, ``skipped`` when the
    duration is not a sign and ASCII digits within 32 bits, else ``kept``.
    """
    f = split_fields(F.col("line"), "\t")
    typed = lines.select(
        "line_id",
        "file",
        "line",
        field(f, 0).alias("device"),
        field(f, 1).alias("_duration_text"),
    ).withColumn("duration_s", parse_int(F.col("_duration_text"), 32).cast("bigint"))
    status = (
        F.when(F.col("_duration_text").isNull(), BAD)
        .when(F.col("duration_s").isNull(), SKIPPED)
        .otherwise(KEPT)
    )
    return typed.select(
        "line_id", "file", "line", "device", "duration_s", status.alias("status")
    )


def parse_locations(locations: DataFrame) -> DataFrame:
    """Location rows as text, with ``usable`` (both coordinates non-empty) and
    the ``sensor_id`` a row joins to (decimal id without a leading zero)."""
    usable = (F.col("latitude") != "") & (F.col("longitude") != "")
    return locations.select(
        "location_id",
        "latitude",
        "longitude",
        F.coalesce(usable, F.lit(False)).alias("usable"),
        canonical_int_text(F.col("location_id")).alias("sensor_id"),
    )


def split_location_lines(lines: DataFrame) -> DataFrame:
    """``(location_id, latitude, longitude)`` of the lines of a location file;
    what a short line lacks is null."""
    f = split_fields(F.col("line"), ",")
    return lines.select(field(f, 0).alias("location_id"), field(f, 1).alias("latitude"), field(f, 2).alias("longitude"))


def parse_heatmap_folder_lines(lines: DataFrame) -> DataFrame:
    """Lines of a heat map folder as the import tool reads them: tabs become
    commas, then the line splits on commas with trailing empties dropped."""
    f = split_fields(F.translate(F.col("line"), "\t", ","), ",")
    return lines.select(
        "line_id",
        "file",
        "line",
        F.size(f).alias("n_fields"),
        field(f, 0).alias("key"),
        field(f, 1).alias("bucket"),
        field(f, 2).alias("n_devices"),
    )


__all__ = [
    "BAD", "KEPT", "SKIPPED", "ingest_sensor_log", "is_hidden", "java_trim",
    "parse_cell_lines", "parse_heatmap_folder_lines", "parse_locations",
    "parse_sensor_log", "parse_stay_lines", "split_location_lines", "visible_files",
]

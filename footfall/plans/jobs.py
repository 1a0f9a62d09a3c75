"""The project's batch jobs: heat map, geo heat map, devices and stays.

Each job reads its tables from ``data_dir``, writes its text outputs in the
project's formats under a run folder, and returns its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from footfall import config
from footfall.config import FESTIVAL, Event
from footfall.operators import heatmap as hm
from footfall.operators import stays as st
from footfall.operators.joins import join_dimension
from footfall.operators.sightings import device_times, distinct_sightings, unique_devices
from footfall.plans.common import materialize, null_field_flag, quarantine, run_folder, set_aside, write_metrics
from footfall.sources import lines as ln
from footfall.sources import tables
from footfall.sources.files import read_line_files
from footfall.sources.sinks import write_csv_lines, write_key_value

CELL_KEYS = ["sensor_id", "bucket_start"]

# ---------------------------------------------------------------- heat map


def heatmap_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Devices per sensor and 10-minute bucket, each device counted once per
    bucket at its strongest sensor.  Writes ``sensor_id,bucket_start<TAB>n``
    lines to ``<run>/cells`` and the count of rows left out for a null field
    to ``<run>/metrics``."""
    run = run_folder(spark, "heatmap_job", out_dir)
    cells = counted_heatmap(tables.sightings(spark, data_dir), f"{run}/table", f"{run}/metrics")
    write_key_value(cells, CELL_KEYS, "n_devices", f"{run}/cells")
    return cells


def counted_heatmap(sightings: DataFrame, table: str, metrics: str) -> DataFrame:
    """Heat map cells, written to ``table``, and to ``metrics`` the counts of
    rows read and of those left out for a null field."""
    obs = Observation("heatmap_input")
    # In the period or without a time: pushed into the scan, unlike what follows.
    in_period = F.col("ts").between(config.PERIOD_START, config.PERIOD_STOP) | F.col("ts").isNull()
    src = sightings.filter(in_period).observe(
        obs,
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(null_field_flag("sensor_id", "ts", "device", "rssi")).alias("n_null_field"),
    )
    cells = materialize(hm.heatmap(src), table)
    write_metrics(sightings.sparkSession, metrics, {k: int(v or 0) for k, v in obs.get.items()})
    return cells


def sensor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every sensor for every device and bucket: the sum of
    ``100 + rssi`` and the number of readings summed."""
    log = hm.readings(tables.sightings(spark, data_dir))
    return hm.sensor_scores(log).select(
        "bucket_start", "device", "sensor_id", "score", "n_readings"
    )


def strongest_sensor_job(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """First heat map phase: the winning sensor per device and bucket.
    Writes one ``sensor_id,bucket_start<TAB>1`` line per assignment."""
    run = run_folder(spark, "strongest_sensor_job", out_dir)
    assigned = materialize(hm.assignments(tables.sightings(spark, data_dir)), f"{run}/table")
    write_key_value(assigned, CELL_KEYS, F.lit(1), f"{run}/assignments")
    return assigned


def merge_cell_files(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     on_malformed: str = "drop") -> DataFrame:
    """Second heat map phase: sum partial counts of earlier output files per
    key text.  Hidden and marker files are skipped; unparsable lines are
    quarantined with their line_id and file."""
    run = run_folder(spark, "merge_cell_files", out_dir)
    return merged_cells(ln.visible_files(tables.cell_lines(spark, data_dir)), run, on_malformed)


def merged_cells(lines: DataFrame, run: str, on_malformed: str) -> DataFrame:
    """Sums the counts of heat map lines per key, and writes them to ``<run>/cells``."""
    parsed = ln.parse_cell_lines(lines)
    set_aside(parsed.filter(F.col("merge_status") == ln.BAD), f"{run}/quarantine",
              ["line_id", "file", "line"], on_malformed)
    merged = (
        parsed.filter(F.col("merge_status") == ln.KEPT)
        .groupBy("sensor", "bucket")
        .agg(F.sum("count").cast("bigint").alias("n_devices"))
    )
    merged = materialize(merged, f"{run}/table")
    write_key_value(merged, ["sensor", "bucket"], "n_devices", f"{run}/cells")
    return merged


def read_cell_files(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    on_malformed: str = "drop") -> DataFrame:
    """Typed cell rows ``(line_id, sensor_id, bucket_start, n_devices)`` from
    heat map output lines; bad lines go to the quarantine."""
    run = run_folder(spark, "read_cell_files", out_dir)
    parsed = ln.parse_cell_lines(ln.visible_files(tables.cell_lines(spark, data_dir)))
    set_aside(parsed.filter(F.col("status") == ln.BAD), f"{run}/quarantine",
              ["line_id", "file", "line"], on_malformed)
    return parsed.filter(F.col("status") == ln.KEPT).select(
        "line_id", "sensor_id", "bucket_start", F.col("count").alias("n_devices")
    )


def export_cells_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Heat map cells as ``sensor_id,bucket_start<TAB>n_devices`` text lines,
    written to a new folder (the job fails if it exists)."""
    run = run_folder(spark, "export_cells_text", out_dir)
    cells = hm.heatmap(tables.sightings(spark, data_dir))
    write_key_value(cells, CELL_KEYS, "n_devices", f"{run}/cells")
    return spark.read.text(f"{run}/cells").select(F.col("value").alias("line"))


def sorted_cell_output(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Heat map cells in byte order of their text key ``sensor,bucket``, with a
    1-based position, written as files whose concatenation follows it.

    The sort is a distributed range sort.  Positions come from per-partition
    row counts of the checkpointed sorted result (one small row per
    partition), so no single task sees all cells.
    """
    from footfall.operators.ordering import with_position

    run = run_folder(spark, "sorted_cell_output", out_dir)
    cells = hm.heatmap(tables.sightings(spark, data_dir)).withColumn(
        "_key", F.concat_ws(",", F.col("sensor_id").cast("string"), F.col("bucket_start").cast("string"))
    )
    ranked = with_position(cells, "_key", "pos")
    write_key_value(ranked, CELL_KEYS, "n_devices", f"{run}/cells")
    out = ranked.select("pos", "sensor_id", "bucket_start", "n_devices")
    return materialize(out, f"{run}/table")


# ---------------------------------------------------------------- geo heat map


def usable_locations(locations: DataFrame, run: str, on_malformed: str = "drop") -> DataFrame:
    """Locations that have coordinates; the others are set aside."""
    locs = ln.parse_locations(locations)
    set_aside(locs.filter(~F.col("usable")), f"{run}/quarantine_locations",
              ["location_id", "latitude", "longitude"], on_malformed)
    return locs.filter(F.col("usable")).select("location_id", "latitude", "longitude")


GEO_COLUMNS = ["latitude", "longitude", "bucket_start", "n_devices"]


def geo_heatmap_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    on_malformed: str = "drop") -> DataFrame:
    """The flagship: heat map cells placed on surveyed sensor coordinates,
    written as headerless ``latitude,longitude,bucket_start,n_devices``."""
    run = run_folder(spark, "geo_heatmap_job", out_dir)
    usable = usable_locations(tables.sensor_locations(spark, data_dir), run, on_malformed)
    cells = hm.heatmap(tables.sightings(spark, data_dir))
    geo = materialize(hm.attach_locations(cells, usable), f"{run}/table")
    write_csv_lines(geo, GEO_COLUMNS, f"{run}/geo")
    return geo


def import_heatmap_folder(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          on_malformed: str = "drop") -> DataFrame:
    """The import tool as a job: every line of every file of a heat map
    folder (hidden files included), tabs read as commas, field 0 matched as
    text to location ids; fields are copied unparsed.  Short matching lines
    and unusable locations are quarantined."""
    run = run_folder(spark, "import_heatmap_folder", out_dir)
    return imported_heatmap(tables.cell_lines(spark, data_dir), tables.sensor_locations(spark, data_dir), run, on_malformed)


def imported_heatmap(lines: DataFrame, locations: DataFrame, run: str, on_malformed: str) -> DataFrame:
    """Heat map lines with the coordinates of their sensor, written to ``<run>/geo``."""
    usable = usable_locations(locations, run, on_malformed)
    matched = join_dimension(ln.parse_heatmap_folder_lines(lines), usable, F.col("key") == F.col("location_id"))
    set_aside(matched.filter(F.col("n_fields") < 3), f"{run}/quarantine_lines",
              ["line_id", "file", "line", "location_id"], on_malformed)
    rows = matched.filter(F.col("n_fields") >= 3).select(
        "latitude", "longitude", "bucket", "n_devices"
    )
    rows = materialize(rows, f"{run}/table")
    write_csv_lines(rows, ["latitude", "longitude", "bucket", "n_devices"], f"{run}/geo")
    return rows


def read_locations(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   on_malformed: str = "drop") -> DataFrame:
    """Location rows as text with ``usable`` and the joinable ``sensor_id``;
    unusable rows are reported to a quarantine table."""
    run = run_folder(spark, "read_locations", out_dir)
    locs = ln.parse_locations(tables.sensor_locations(spark, data_dir))
    set_aside(locs.filter(~F.col("usable")), f"{run}/unusable",
              ["location_id", "latitude", "longitude"], on_malformed)
    return locs


# ---------------------------------------------------------------- raw log lines


def ingest_sensor_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw sensor log lines typed by field position into a table; no line is
    dropped and unreadable fields stay null."""
    run = run_folder(spark, "ingest_sensor_log", out_dir)
    typed = ln.ingest_sensor_log(tables.log_lines(spark, data_dir))
    return materialize(typed, f"{run}/sightings")


def classify_log_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """For every raw log line, whether the heat map, unique-device and stay
    jobs keep it, skip it or must fail on it.  Lines bad for any job are
    written to a quarantine table with line_id, file and text."""
    run = run_folder(spark, "classify_log_lines", out_dir)
    parsed = ln.parse_sensor_log(tables.log_lines(spark, data_dir))
    bad = (F.col("heatmap") == ln.BAD) | (F.col("devices") == ln.BAD) | (F.col("stays") == ln.BAD)
    quarantine(parsed.filter(bad), f"{run}/quarantine",
               ["line_id", "file", "line", "heatmap", "devices", "stays"])
    return parsed.select("line_id", "heatmap", "devices", "stays")


def _kept_log_lines(lines: DataFrame, run: str, job: str, on_malformed: str, event: Event) -> DataFrame:
    """Log lines that ``job`` (a status column) keeps; bad ones are set aside
    with the reason.  Only those are written, the log itself is not copied."""
    parsed = ln.parse_sensor_log(lines, event.start, event.stop)
    set_aside(parsed.filter(F.col(job) == ln.BAD).withColumn("reason", _bad_reason(job)), f"{run}/quarantine",
              ["line_id", "file", "line", "reason"], on_malformed)
    return parsed.filter(F.col(job) == ln.KEPT)


def _bad_reason(job: str):
    n = F.col("n_fields")
    reason = F.when(n < 3, "under three fields").when(n < 4, "under four fields")
    if job == "heatmap":
        reason = reason.when(F.col("sensor_id").isNull(), "sensor is not a 32-bit integer").otherwise(
            "signal missing or not a number"
        )
    return reason


def heatmap_from_log_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None,
        on_malformed: str = "drop", event: Event = FESTIVAL) -> DataFrame:
    """The heat map job over raw log lines: bad lines quarantined with their
    reason, kept lines scored, cells written as key-value text."""
    run = run_folder(spark, "heatmap_from_log_lines", out_dir)
    return heatmap_of_lines(tables.log_lines(spark, data_dir), run, on_malformed, event)


def heatmap_of_lines(lines: DataFrame, run: str, on_malformed: str, event: Event) -> DataFrame:
    """Heat map cells of sensor log lines, written to ``<run>/cells``."""
    kept = _kept_log_lines(lines, run, "heatmap", on_malformed, event)
    cells = materialize(hm.heatmap(kept, event.start, event.stop, event.bucket_s), f"{run}/table")
    write_key_value(cells, CELL_KEYS, "n_devices", f"{run}/cells")
    return cells


def geo_heatmap_from_log_lines(spark: SparkSession, data_dir: str,
                               out_dir: str | None = None,
        on_malformed: str = "drop", event: Event = FESTIVAL) -> DataFrame:
    """The full flagship chain as run: raw log lines to heat map cells (written
    as key-value text) to coordinate CSV lines."""
    run = run_folder(spark, "geo_heatmap_from_log_lines", out_dir)
    return _geo_heatmap_of_lines(tables.log_lines(spark, data_dir), tables.sensor_locations(spark, data_dir), run,
                                 on_malformed, event)


def geo_heatmap_from_files(spark: SparkSession, log_paths: list[str], locations_path: str,
                           out_dir: str | None = None, on_malformed: str = "drop",
                           event: Event = FESTIVAL) -> DataFrame:
    """The flagship chain from text files: sensor logs at any depth under
    ``log_paths``, and the file of ``id,latitude,longitude`` lines."""
    run = run_folder(spark, "geo_heatmap_from_files", out_dir)
    locations = ln.split_location_lines(read_line_files(spark, locations_path))
    return _geo_heatmap_of_lines(read_line_files(spark, *log_paths), locations, run, on_malformed, event)


def _geo_heatmap_of_lines(lines: DataFrame, locations: DataFrame, run: str, on_malformed: str,
                          event: Event) -> DataFrame:
    usable = usable_locations(locations, run, on_malformed)
    kept = _kept_log_lines(lines, run, "heatmap", on_malformed, event)
    cells = materialize(hm.heatmap(kept, event.start, event.stop, event.bucket_s), f"{run}/cells_table")
    write_key_value(cells, CELL_KEYS, "n_devices", f"{run}/cells")
    geo = materialize(hm.attach_locations(cells, usable), f"{run}/table")
    write_csv_lines(geo, GEO_COLUMNS, f"{run}/geo")
    return geo


def unique_devices_from_log_lines(spark: SparkSession, data_dir: str,
                                  out_dir: str | None = None,
        on_malformed: str = "drop", event: Event = FESTIVAL) -> DataFrame:
    """The unique-devices job over raw log lines; sensor and signal are never
    checked, so lines with bad ones are kept."""
    run = run_folder(spark, "unique_devices_from_log_lines", out_dir)
    return devices_of_lines(tables.log_lines(spark, data_dir), run, on_malformed, event)


def devices_of_lines(lines: DataFrame, run: str, on_malformed: str, event: Event) -> DataFrame:
    """The distinct devices of sensor log lines, written to ``<run>/devices``."""
    kept = _kept_log_lines(lines, run, "devices", on_malformed, event)
    devices = kept.select("device").distinct().select(
        "device", F.lit(config.OBSERVED).alias("status")
    )
    devices = materialize(devices, f"{run}/table")
    write_key_value(devices, ["device"], "status", f"{run}/devices")
    return devices


def stays_from_log_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None,
        on_malformed: str = "drop", event: Event = FESTIVAL) -> DataFrame:
    """The stay job over raw log lines: one ``device<TAB>seconds`` line per
    stay under the project's running-duration rule."""
    run = run_folder(spark, "stays_from_log_lines", out_dir)
    return stays_of_lines(tables.log_lines(spark, data_dir), run, on_malformed, event)


def stays_of_lines(lines: DataFrame, run: str, on_malformed: str, event: Event) -> DataFrame:
    """Running-duration stays of sensor log lines, written to ``<run>/stays``."""
    kept = _kept_log_lines(lines, run, "stays", on_malformed, event)
    stays = materialize(st.stays_compat(kept.select("device", "ts").distinct(), event.stay_gap_s), f"{run}/table")
    write_key_value(stays, ["device"], "duration_s", f"{run}/stays")
    return stays


def stay_report_from_log_lines(spark: SparkSession, data_dir: str,
                               out_dir: str | None = None,
        on_malformed: str = "drop", event: Event = FESTIVAL) -> DataFrame:
    """The full stay chain as run: raw log lines to stay lines to the
    maximum and mean stay report."""
    run = run_folder(spark, "stay_report_from_log_lines", out_dir)
    stays = stays_of_lines(tables.log_lines(spark, data_dir), run, on_malformed, event)
    report = materialize(st.stay_report(st.stay_stats(stays)), f"{run}/report_table")
    write_key_value(report, ["metric"], "seconds", f"{run}/report")
    return report


def union_log_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag union of the typed sightings table and the typed raw log lines,
    tagged by source; nothing is dropped or merged."""
    cols = ["sensor_id", "ts", "device", "rssi"]
    typed = tables.sightings(spark, data_dir).select(F.lit("sightings").alias("source"), *cols)
    raw = ln.ingest_sensor_log(tables.log_lines(spark, data_dir)).select(
        F.lit("log_lines").alias("source"), *cols
    )
    return typed.unionByName(raw)


# ---------------------------------------------------------------- devices


def unique_devices_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every distinct device seen in the period, written as
    ``device<TAB>is observed`` lines."""
    run = run_folder(spark, "unique_devices_job", out_dir)
    devices = materialize(unique_devices(tables.sightings(spark, data_dir)), f"{run}/table")
    write_key_value(devices, ["device"], "status", f"{run}/devices")
    return devices


def distinct_sightings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per device and second with the rows and sensors behind it."""
    return distinct_sightings(tables.sightings(spark, data_dir))


# ---------------------------------------------------------------- stays


def sighting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds since each device's previous distinct sighting time."""
    return st.sighting_gaps(device_times(tables.sightings(spark, data_dir)))


def visitor_stays_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stay durations exactly as the project's stay job computes them,
    written as ``device<TAB>duration_s`` lines."""
    run = run_folder(spark, "visitor_stays_job", out_dir)
    stays = materialize(st.stays_compat(device_times(tables.sightings(spark, data_dir))), f"{run}/table")
    write_key_value(stays, ["device"], "duration_s", f"{run}/stays")
    return stays


def visitor_stays_documented(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Stays as documented (gaps of at most an hour, the last stay counted),
    written as ``device<TAB>duration_s`` lines."""
    run = run_folder(spark, "visitor_stays_documented", out_dir)
    stays = materialize(st.stays_documented(device_times(tables.sightings(spark, data_dir))),
                        f"{run}/table")
    write_key_value(stays, ["device"], "duration_s", f"{run}/stays")
    return stays


def stay_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Longest and mean stay from raw sightings under the project's stay rule;
    writes the stays folder and the two-line report."""
    run = run_folder(spark, "stay_summary", out_dir)
    stays = materialize(st.stays_compat(device_times(tables.sightings(spark, data_dir))),
                        f"{run}/stays_table")
    write_key_value(stays, ["device"], "duration_s", f"{run}/stays")
    report = materialize(st.stay_report(st.stay_stats(stays)), f"{run}/report_table")
    write_key_value(report, ["metric"], "seconds", f"{run}/report")
    return report


def stay_summary_documented(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Longest and mean stay under the documented rule, as a two-line report."""
    run = run_folder(spark, "stay_summary_documented", out_dir)
    stays = st.stays_documented(device_times(tables.sightings(spark, data_dir)))
    report = materialize(st.stay_report(st.stay_stats(stays)), f"{run}/report_table")
    write_key_value(report, ["metric"], "seconds", f"{run}/report")
    return report


def _stay_durations(lines: DataFrame, run: str, on_malformed: str) -> DataFrame:
    parsed = ln.parse_stay_lines(lines)
    obs = Observation("stay_lines")
    counted = parsed.observe(obs, F.count_if(F.col("status") == ln.SKIPPED).alias("n_skipped"))
    set_aside(counted.filter(F.col("status") == ln.BAD), f"{run}/quarantine", ["line_id", "file", "line"], on_malformed)
    write_metrics(lines.sparkSession, f"{run}/metrics", {"n_skipped": int(obs.get["n_skipped"])})
    return parsed.filter(F.col("status") == ln.KEPT)


def read_stay_files(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    on_malformed: str = "drop") -> DataFrame:
    """Typed stay rows from ``device<TAB>seconds`` lines; lines without a
    duration are quarantined and unreadable durations are counted."""
    run = run_folder(spark, "read_stay_files", out_dir)
    return _stay_durations(tables.stay_lines(spark, data_dir), run, on_malformed).select("line_id", "device", "duration_s")


def stay_stats(spark: SparkSession, data_dir: str, out_dir: str | None = None,
               on_malformed: str = "drop") -> DataFrame:
    """Count, total, maximum and truncated mean of positive durations read
    from stay output lines."""
    run = run_folder(spark, "stay_stats", out_dir)
    return st.stay_stats(_stay_durations(tables.stay_lines(spark, data_dir), run, on_malformed))


def stay_stats_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   on_malformed: str = "drop") -> DataFrame:
    """The stay statistics job: the two-line maximum and mean report from
    stay output lines, written as ``metric<TAB>seconds``."""
    run = run_folder(spark, "stay_stats_job", out_dir)
    return stay_report_of_lines(tables.stay_lines(spark, data_dir), run, on_malformed)


def stay_report_of_lines(lines: DataFrame, run: str, on_malformed: str) -> DataFrame:
    """The maximum and mean stay of ``device<TAB>seconds`` lines, written to ``<run>/report``."""
    report = materialize(st.stay_report(st.stay_stats(_stay_durations(lines, run, on_malformed))), f"{run}/report_table")
    write_key_value(report, ["metric"], "seconds", f"{run}/report")
    return report

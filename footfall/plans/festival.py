"""One entry point for the whole batch chain.

    python -m footfall.plans.festival SIGHTINGS LOCATIONS OUTPUT_ROOT

reads the sightings and sensor location tables (Parquet paths), writes
``cells``, ``geo``, ``devices``, ``stays`` and ``report`` under OUTPUT_ROOT in
the project's text formats, prints one line per output with its row count,
and exits non-zero on failure.  It refuses to start if OUTPUT_ROOT exists.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from footfall import config
from footfall.operators import heatmap as hm
from footfall.operators import stays as st
from footfall.operators.sightings import device_times, unique_devices
from footfall.plans.common import materialize
from footfall.plans.jobs import counted_heatmap, usable_locations
from footfall.sources import tables
from footfall.sources.sinks import require_absent, write_csv_lines, write_key_value


def run_batch(spark: SparkSession, sightings_path: str, locations_path: str, out_root: str) -> DataFrame:
    """Run heat map, geo heat map, devices, stays and stay report; returns
    ``(output, n_rows)`` per output."""
    out_root = out_root.rstrip("/")
    require_absent(spark, out_root)
    sightings = spark.read.schema(tables.SIGHTINGS).parquet(sightings_path)
    locations = spark.read.schema(tables.SENSOR_LOCATIONS).parquet(locations_path)
    tmp = f"{out_root}/_tables"
    cells = counted_heatmap(sightings, f"{tmp}/cells", f"{tmp}/metrics")
    write_key_value(cells, ["sensor_id", "bucket_start"], "n_devices", f"{out_root}/cells")
    geo = materialize(hm.attach_locations(cells, usable_locations(locations, tmp)), f"{tmp}/geo")
    write_csv_lines(geo, ["latitude", "longitude", "bucket_start", "n_devices"], f"{out_root}/geo")
    devices = materialize(unique_devices(sightings), f"{tmp}/devices")
    write_key_value(devices, ["device"], "status", f"{out_root}/devices")
    stays = materialize(st.stays_compat(device_times(sightings)), f"{tmp}/stays")
    write_key_value(stays, ["device"], "duration_s", f"{out_root}/stays")
    report = materialize(st.stay_report(st.stay_stats(stays)), f"{tmp}/report")
    write_key_value(report, ["metric"], "seconds", f"{out_root}/report")
    counts = [(name, df.count()) for name, df in
              [("cells", cells), ("geo", geo), ("devices", devices), ("stays", stays), ("report", report)]]
    return spark.createDataFrame(counts, "output string, n_rows bigint")


def festival_batch_run(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The batch chain over ``data_dir``'s tables into a new output root."""
    root = out_root or config.new_run_dir(spark, "festival_batch_run")
    return run_batch(spark, tables.table_path(data_dir, "sightings"),
                     tables.table_path(data_dir, "sensor_locations"), root)


def main(argv: list[str]) -> int:
    if len(argv) != 3:
        print(__doc__, file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("footfall-festival-batch").getOrCreate()
    try:
        for row in run_batch(spark, *argv).orderBy("output").collect():
            print(f"{row['output']}\t{row['n_rows']}")
        return 0
    except Exception as exc:
        print(f"festival batch run failed: {exc}", file=sys.stderr)
        return 1
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))

"""The project's jobs on real files: paths in, output lines in a folder out.

Each job takes any number of input paths, files or folders; ``out_dir``, which must
not exist yet (without it, a new folder under the session's output root is used);
``on_malformed``, which sets bad lines aside (``drop``) or ends the job at them
(``fail``); and the ``event`` whose period, bucket width and stay gap hold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from footfall.config import FESTIVAL, Event
from footfall.plans import jobs
from footfall.plans.common import run_folder
from footfall.sources import lines as ln
from footfall.sources.files import read_line_files
from footfall.sources.folder import read_folder


def heatmap(spark: SparkSession, log_paths: Sequence[str], out_dir: str | None = None, on_malformed: str = "drop",
            event: Event = FESTIVAL) -> DataFrame:
    """Devices per sensor and bucket from sensor logs; ``<out>/cells`` has
    ``sensor,bucket<TAB>count`` lines."""
    run = run_folder(spark, "heatmap_of_files", out_dir)
    return jobs.heatmap_of_lines(read_line_files(spark, *log_paths), run, on_malformed, event)


def devices(spark: SparkSession, log_paths: Sequence[str], out_dir: str | None = None, on_malformed: str = "drop",
            event: Event = FESTIVAL) -> DataFrame:
    """Every device in sensor logs; ``<out>/devices`` has ``device<TAB>is observed`` lines."""
    run = run_folder(spark, "devices_of_files", out_dir)
    return jobs.devices_of_lines(read_line_files(spark, *log_paths), run, on_malformed, event)


def stays(spark: SparkSession, log_paths: Sequence[str], out_dir: str | None = None, on_malformed: str = "drop",
          event: Event = FESTIVAL) -> DataFrame:
    """Visitor stays from sensor logs; ``<out>/stays`` has ``device<TAB>seconds`` lines."""
    run = run_folder(spark, "stays_of_files", out_dir)
    return jobs.stays_of_lines(read_line_files(spark, *log_paths), run, on_malformed, event)


def merged_cells(spark: SparkSession, cell_paths: Sequence[str], out_dir: str | None = None,
                 on_malformed: str = "drop") -> DataFrame:
    """Sums the counts of earlier heat maps; hidden files are skipped.  ``<out>/cells``
    has ``sensor,bucket<TAB>count`` lines."""
    run = run_folder(spark, "merged_cells_of_files", out_dir)
    return jobs.merged_cells(read_line_files(spark, *cell_paths), run, on_malformed)


def stay_report(spark: SparkSession, stay_paths: Sequence[str], out_dir: str | None = None,
                on_malformed: str = "drop") -> DataFrame:
    """The longest and the mean stay of earlier stay files; ``<out>/report`` has both."""
    run = run_folder(spark, "stay_report_of_files", out_dir)
    return jobs.stay_report_of_lines(read_line_files(spark, *stay_paths), run, on_malformed)


def geo_import(spark: SparkSession, heatmap_folder: str, locations_path: str, out_dir: str | None = None,
               on_malformed: str = "drop") -> DataFrame:
    """Every line of a heat map folder, hidden files included, with the coordinates of
    its sensor; ``<out>/geo`` has ``latitude,longitude,bucket,count`` lines."""
    run = run_folder(spark, "geo_import_of_files", out_dir)
    locations = ln.split_location_lines(read_line_files(spark, locations_path))
    return jobs.imported_heatmap(read_folder(spark, heatmap_folder), locations, run, on_malformed)

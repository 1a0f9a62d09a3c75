"""Festival constants and session helpers shared by every job."""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

# The festival period in epoch seconds, both ends inclusive:
# 2015-06-24 10:00:00 UTC to 2015-06-27 10:00:00 UTC.
PERIOD_START = 1435140000
PERIOD_STOP = 1435399200

# Heat map buckets are 10 minutes wide and labelled by their first second.
BUCKET_S = 600
# A reading's weight is this offset plus its signal strength (dBm).
SIGNAL_OFFSET = 100.0
# A visitor stay ends after a silence longer than this many seconds.
STAY_GAP_S = 3600
# Seconds per festival day, days counted from PERIOD_START.
DAY_S = 86400
# Sensor a device is counted under when no sensor scores above zero.
FALLBACK_SENSOR = 0
# Status text of the unique-devices job.
OBSERVED = "is observed"


@dataclass(frozen=True)
class Event:
    """A period (epoch seconds, both ends inclusive) and how to analyse it."""

    name: str
    start: int = PERIOD_START
    stop: int = PERIOD_STOP
    bucket_s: int = BUCKET_S
    stay_gap_s: int = STAY_GAP_S


FESTIVAL = Event("festival")

OUTPUT_ROOT_CONF = "footfall.output.dir"


def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    Uses the folder the cluster names in ``spark.checkpoint.dir``; only when
    the session has none is a folder under the warehouse directory set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    sc.setCheckpointDir(configured or f"{_warehouse(spark)}/_footfall_checkpoints")
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs: ``footfall.output.dir`` or the warehouse."""
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    return (root or f"{_warehouse(spark)}/footfall").rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder path that no earlier run used, for one run of ``job``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{output_root(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:12]}"

"""Streaming jobs over replayed sightings and log lines.

Every job reads an arrival-ordered replay (see ``source``), keeps its state
bounded by a watermark where event time matters, and writes to an
exactly-once file sink with its own checkpoint, so a stopped job restarted
on the same folders neither loses nor doubles rows.

Lateness: a row may be dropped only when its time is more than six hours
below the greatest in-period time received before it.  Spark drops a row
when its time is at or below the watermark, the greatest time of earlier
micro-batches minus the delay, so the delay is six hours and one second.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from footfall import config
from footfall.plans.sensor_health import reported_states
from footfall.sources import lines as ln
from footfall.sources import tables
from footfall.sources.sinks import input_name
from footfall.streaming.source import END_MARKER, END_TS, read_replay, stage_replay

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LATENESS = "21601 seconds"
WINDOW = f"{config.BUCKET_S} seconds"
# A sensor that sent nothing for so many seconds raises an alarm.
SILENCE_S = 1800
PARTITIONS = "spark.sql.shuffle.partitions"


def _event_stream(stream: DataFrame, required: list[str]) -> DataFrame:
    """In-period rows with the required fields, plus the end marker, with an
    ``event_time`` watermarked by the lateness allowance; the marker is
    removed after the watermark (the filter reads the event time, so the
    optimizer keeps it above the watermark)."""
    ok = F.col("ts").between(config.PERIOD_START, config.PERIOD_STOP)
    for c in required:
        ok = ok & F.col(c).isNotNull()
    kept = stream.filter(ok | F.col(END_MARKER))
    timed = kept.withColumn("event_time", F.timestamp_seconds("ts")).withWatermark("event_time", LATENESS)
    return timed.filter(F.col("event_time") < F.timestamp_seconds(F.lit(END_TS)))


def _start_of(window: str = "window") -> Column:
    return F.unix_seconds(F.col(f"{window}.start")).cast("bigint")


def heatmap_stream(stream: DataFrame) -> DataFrame:
    """The heat map as three chained event-time aggregations (append mode)."""
    ev = _event_stream(stream, ["sensor_id", "device", "rssi"])
    scores = ev.groupBy(F.window("event_time", WINDOW), "device", "sensor_id").agg(
        F.sum(F.lit(config.SIGNAL_OFFSET) + F.col("rssi")).alias("score")
    )
    eligible = (F.col("score") > 0) & ~F.isnan("score")
    best = scores.groupBy(F.window(F.col("window"), WINDOW).alias("window"), "device").agg(
        F.max(F.when(eligible, F.struct(F.col("score"), (-F.col("sensor_id").cast("bigint")).alias("neg")))).alias("b")
    )
    assigned = best.select(
        "window", F.coalesce(-F.col("b.neg"), F.lit(config.FALLBACK_SENSOR)).cast("int").alias("sensor_id")
    )
    cells = assigned.groupBy(F.window(F.col("window"), WINDOW).alias("window"), "sensor_id").agg(
        F.count(F.lit(1)).alias("n_devices")
    )
    return cells.select("sensor_id", _start_of().alias("bucket_start"), "n_devices")


def sensor_volume_stream(stream: DataFrame, shares: int = 8) -> DataFrame:
    """Rows and distinct non-null devices per sensor and bucket.

    The state has a row for each share of a cell, which holds its devices as one list.  A row
    for each device would take several times the memory, and time to look through."""
    share = F.pmod(F.xxhash64("device"), F.lit(shares)).alias("share")
    per_share = _event_stream(stream, ["sensor_id"]).groupBy(F.window("event_time", WINDOW), "sensor_id", share).agg(
        F.count(F.lit(1)).alias("n"), F.size(F.collect_set("device")).alias("n_devices")
    )
    per_cell = per_share.groupBy(F.window(F.col("window"), WINDOW).alias("window"), "sensor_id").agg(
        F.sum("n").cast("bigint").alias("n_rows"), F.sum("n_devices").cast("bigint").alias("n_devices")
    )
    return per_cell.select("sensor_id", _start_of().alias("bucket_start"), "n_rows", "n_devices")


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Devices without those repeated within a hundred batches."""
    while some := list(islice(batches, 100)):
        yield pa.record_batch([pa.chunked_array([b.column(0) for b in some]).unique()], names=["device"])


def unique_devices_stream(stream: DataFrame) -> DataFrame:
    """Each in-period device once, when first seen; no row is too late.

    Most repeats go before devices are dealt out, so a device that is always heard does
    not fill one task."""
    ok = (F.col("ts").between(config.PERIOD_START, config.PERIOD_STOP) & F.col("device").isNotNull())
    return stream.filter(ok).select("device").mapInArrow(_merged, "device string").dropDuplicates(["device"]).select(
        "device", F.lit(config.OBSERVED).alias("status")
    )


def _runs(ev: DataFrame, key: str, gap_s: int) -> DataFrame:
    """``(key, start_ts, end_ts)``: the runs of each key's times with gaps of at most ``gap_s``,
    which is no less than a bucket, given once when no row can arrive any more that belongs to them.

    Times of one bucket are in one run, so their first and last are all that is kept.  Buckets
    that may hold parts of one run form a session, which is cut into its runs when it closes."""
    spans = ev.groupBy(F.window("event_time", WINDOW), key).agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"))
    near = spans.select(key, F.struct("start_ts", "end_ts").alias("span"), F.window_time("window").alias("event_time"))
    sessions = near.groupBy(key, F.session_window("event_time", f"{gap_s + 2 * config.BUCKET_S} seconds")).agg(
        F.sort_array(F.collect_list("span")).alias("spans"))
    spans = F.col("spans")

    def apart(i: Column) -> Column:
        """Whether a run ends before span ``i``, counted from 0."""
        gap = F.get(spans, i)["start_ts"] - F.get(spans, i - 1)["end_ts"]
        return F.coalesce(gap > gap_s, F.lit(True))

    first, last = F.filter(spans, lambda _, i: apart(i)), F.filter(spans, lambda _, i: apart(i + 1))
    return sessions.select(key, F.inline(F.arrays_zip(first["start_ts"].alias("start_ts"), last["end_ts"].alias("end_ts"))))


def documented_stays_stream(stream: DataFrame) -> DataFrame:
    """Stays (gaps of at most an hour) emitted when no row can extend them any more."""
    stays = _runs(_event_stream(stream, ["device"]), "device", config.STAY_GAP_S)
    return stays.select("device", "start_ts", "end_ts", (F.col("end_ts") - F.col("start_ts")).alias("duration_s"))


# An open stay is an interval; times that the watermark has not passed yet wait.
_OPEN_STAY = "begun long, latest long, n_closed int, waiting array<long>"
_STAYS = "device string, stay_no int, duration_s long"


def closed_stays(times: np.ndarray, begun: int, gap_s: int = config.STAY_GAP_S) -> tuple[list[int], int]:
    """Lengths of the stays that end within ascending ``times``, and when the last one,
    still open, began.

    The first stay began at ``begun``, and each lasts from its first to its last time.
    A silence longer than ``gap_s`` ends a stay that lasts already; one that has a single
    time so far goes on through it."""
    lengths = []
    for end in np.flatnonzero(np.diff(times) > gap_s):
        if times[end] > begun:
            lengths.append(int(times[end] - begun))
            begun = times[end + 1]
    return lengths, int(begun)


def _device_stays(key, batches, state):
    """The stays of one device that the watermark lets end."""
    begun, latest, n_closed, waiting = state.get if state.exists else (None, None, 0, [])
    passed = state.getCurrentWatermarkMs() // 1000
    times = np.unique(np.concatenate([np.array(waiting, dtype=np.int64), *(b["ts"].to_numpy(np.int64) for b in batches)]))
    ready = times if state.hasTimedOut else times[times <= passed]
    waiting = times[len(ready):]
    if latest is not None:
        ready = np.append(latest, ready[ready > latest])
    lengths = []
    if len(ready):
        lengths, begun = closed_stays(ready, int(ready[0]) if begun is None else begun)
        latest = int(ready[-1])
    if passed <= config.PERIOD_STOP:
        state.update((begun, latest, n_closed + len(lengths), waiting.tolist()))
        state.setTimeoutTimestamp((int(waiting[-1]) if len(waiting) else config.PERIOD_STOP) * 1000 + 1000)
    elif state.exists:
        # No later row of the period can arrive: the device is done.
        state.remove()
    yield pd.DataFrame({"device": key[0], "stay_no": range(n_closed + 1, n_closed + len(lengths) + 1), "duration_s": lengths})


def compat_stays_stream(stream: DataFrame) -> DataFrame:
    """The project's running-duration stays over arriving sightings, as custom
    per-device state bounded by the lateness allowance."""
    ev = _event_stream(stream, ["device"]).select("device", "ts", "event_time")
    return ev.groupBy("device").applyInPandasWithState(
        _device_stays, _STAYS, _OPEN_STAY, "append", GroupStateTimeout.EventTimeTimeout
    )


def silence_alarms_stream(stream: DataFrame) -> DataFrame:
    """An alarm for every sensor that has sent nothing for half an hour.

    The rows of a sensor form a run until half an hour passes without one.  An alarm is
    given once, when no row can arrive any more that would disprove it."""
    runs = _runs(_event_stream(stream, ["sensor_id"]), "sensor_id", SILENCE_S).withColumnRenamed("end_ts", "last_ts")
    alarm = F.col("last_ts") + SILENCE_S
    return runs.select("sensor_id", "last_ts", alarm.alias("alarm_ts")).filter(alarm <= config.PERIOD_STOP)


_READINGS = "record_id long, sensor_id int, ts long, doc_id long, received_ts long, battery double, ok boolean"
# Sightings that the watermark has not passed yet, and the states that they may need: both
# as packed numbers, since millions of them are read and written with every micro-batch.
_WAITING = "sightings binary, states binary"
_SIGHTING = np.dtype([("record_id", "i8"), ("ts", "i8")])
# No battery level is NaN; ``ok`` is -1 if not known.
_STATE = np.dtype([("doc_id", "i8"), ("received_ts", "i8"), ("battery", "f8"), ("ok", "i1")])


def _packed(dtype: np.dtype, *columns) -> np.ndarray:
    rows = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns):
        rows[name] = column
    return rows


def with_last_status(sightings: pd.DataFrame, states: pd.DataFrame) -> pd.DataFrame:
    """``sightings`` (record_id, ts), each with the last of ``states`` (doc_id, received_ts,
    battery, ok) up to its time; of several at one time, the greatest id."""
    ranked = states.sort_values(["received_ts", "doc_id"], ignore_index=True)
    # Position -1, before the first state, is on no row and gives nulls.
    last = np.searchsorted(ranked["received_ts"], sightings["ts"], side="right") - 1
    return pd.concat([sightings.reset_index(drop=True), ranked.reindex(last).reset_index(drop=True)], axis=1)


def _sensor_readings(key, batches, state):
    """One share of a sensor's sightings, with its states, that the watermark has passed."""
    passed = state.getCurrentWatermarkMs() // 1000
    kept = state.get if state.exists else (b"", b"")
    seen, states = ([np.frombuffer(rows, dtype)] for rows, dtype in zip(kept, (_SIGHTING, _STATE)))
    for batch in () if state.hasTimedOut else batches:
        told = batch["is_status"].to_numpy(bool)
        seen.append(_packed(_SIGHTING, batch["id"].to_numpy()[~told], batch["at"].to_numpy()[~told]))
        if told.any():
            new = batch[told]
            ok = new["ok"].astype("boolean").astype("Int8").fillna(-1)
            states.append(_packed(_STATE, new["id"], new["at"], new["battery"], ok))
    seen, states = np.concatenate(seen), np.concatenate(states)
    states = states[np.lexsort((states["doc_id"], states["received_ts"]))]
    ready = seen["ts"] <= passed
    found, waiting = seen[ready], seen[~ready]
    if len(found):
        known = pd.DataFrame({"doc_id": pd.array(states["doc_id"], "Int64"), "received_ts": pd.array(states["received_ts"], "Int64"),
                              "battery": states["battery"], "ok": pd.arrays.BooleanArray(states["ok"] == 1, states["ok"] < 0)})
        found = with_last_status(pd.DataFrame({c: found[c] for c in _SIGHTING.names}), known)
    if passed <= config.PERIOD_STOP:
        # Later sightings need the last state before the watermark, and those after it.
        states = states[max(0, int((states["received_ts"] <= passed).sum()) - 1):]
        state.update((waiting.tobytes(), states.tobytes()))
        state.setTimeoutTimestamp((int(waiting["ts"].min()) if len(waiting) else config.PERIOD_STOP) * 1000 + 1000)
    elif state.exists:
        state.remove()
    if len(found):
        found.insert(1, "sensor_id", key[0])
        yield found


def sightings_with_status_stream(sightings: DataFrame, messages: DataFrame, shares: int = 8) -> DataFrame:
    """Every sighting with its sensor's last reported state, while both keep arriving.

    A sighting waits until the watermark, the earlier of both streams', has passed it, so
    it does not matter which stream runs ahead.  A busy sensor's sightings are dealt into
    ``shares``; its messages, few by comparison, go to each of them."""
    ended = F.col(END_MARKER)
    told = messages.withColumn("event_time", F.timestamp_seconds(
        F.when(ended, END_TS).otherwise(F.col("received_ts")))).withWatermark("event_time", LATENESS)
    states = reported_states(told.filter(F.col("event_time") <= F.timestamp_seconds(F.lit(config.PERIOD_STOP))),
                             "event_time").filter("sensor_id IS NOT NULL")
    seen = _event_stream(sightings, ["sensor_id"]).select(
        "sensor_id", F.pmod(F.xxhash64("record_id"), F.lit(shares)).cast("int").alias("share"), "event_time",
        F.lit(False).alias("is_status"), F.col("record_id").alias("id"), F.col("ts").alias("at"),
        F.lit(None).cast("double").alias("battery"), F.lit(None).cast("boolean").alias("ok"))
    known = states.select(
        "sensor_id", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"), "event_time",
        F.lit(True).alias("is_status"), F.col("state.doc_id").alias("id"), F.col("state.received_ts").alias("at"),
        "state.battery", "state.ok")
    return seen.union(known).groupBy("sensor_id", "share").applyInPandasWithState(
        _sensor_readings, _READINGS, _WAITING, "append", GroupStateTimeout.EventTimeTimeout)


def _start_to_sink(df: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Start ``df``, which ends when its input is consumed.

    Each partition of the state is saved after every micro-batch, however little it holds,
    so there are no more of them than tasks that run at once."""
    spark = df.sparkSession
    partitions = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, str(min(int(partitions), spark.sparkContext.defaultParallelism)))
    try:
        return (
            df.writeStream.format("parquet").outputMode("append")
            .option("path", sink).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start()
        )
    finally:
        # A stream keeps the settings that it started with.
        spark.conf.set(PARTITIONS, partitions)


def _run_to_sink(df: DataFrame, sink: str, checkpoint: str) -> None:
    _start_to_sink(df, sink, checkpoint).awaitTermination()


def run_stream(spark: SparkSession, job, schema, stage_dir: str, work_dir: str) -> DataFrame:
    """Run ``job`` over the staged replay until the staged input is consumed
    and return the sink's committed rows.  Rerunning with the same folders
    resumes from the checkpoint."""
    _run_to_sink(job(read_replay(spark, schema, stage_dir)), f"{work_dir}/sink", f"{work_dir}/checkpoint")
    return spark.read.parquet(f"{work_dir}/sink")


def _replayed(spark: SparkSession, data_dir: str, run: str, table: str, order_col: str,
              n_chunks: int, end_marker: bool) -> str:
    df = tables.read_table(spark, data_dir, table)
    stage = f"{run}/replay"
    stage_replay(df, order_col, stage, n_chunks, end_marker=end_marker)
    return stage


def _run_dir(spark: SparkSession, data_dir: str, job: str, n_chunks: int, *inputs: str) -> str:
    """The folder of a job's run on its input as it is now: the same call resumes it."""
    names = [input_name(spark, tables.table_path(data_dir, t)) for t in inputs]
    return "/".join([config.output_root(spark), job, *names, f"in-{n_chunks}"])


def _sightings_job(job, name: str):
    def run(spark: SparkSession, data_dir: str, out_dir: str | None = None, n_chunks: int = 16) -> DataFrame:
        run_dir = out_dir or _run_dir(spark, data_dir, name, n_chunks, "sightings")
        stage = _replayed(spark, data_dir, run_dir, "sightings", "record_id", n_chunks, True)
        return run_stream(spark, job, tables.SIGHTINGS, stage, run_dir)

    run.__name__ = name
    run.__doc__ = job.__doc__
    return run


stream_heatmap = _sightings_job(heatmap_stream, "stream_heatmap")
stream_sensor_volume = _sightings_job(sensor_volume_stream, "stream_sensor_volume")
stream_unique_devices = _sightings_job(unique_devices_stream, "stream_unique_devices")
stream_visitor_stays = _sightings_job(documented_stays_stream, "stream_visitor_stays")
stream_visitor_stays_compat = _sightings_job(compat_stays_stream, "stream_visitor_stays_compat")
silence_alarms = _sightings_job(silence_alarms_stream, "silence_alarms")


def stream_sightings_with_status(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                 n_chunks: int = 16) -> DataFrame:
    """Every sighting with its sensor's last reported state, from two streams."""
    run_dir = out_dir or _run_dir(spark, data_dir, "stream_sightings_with_status", n_chunks, "sightings", "json_docs")
    seen = _replayed(spark, data_dir, f"{run_dir}/sightings", "sightings", "record_id", n_chunks, True)
    told = _replayed(spark, data_dir, f"{run_dir}/messages", "json_docs", "received_ts", n_chunks, True)
    joined = sightings_with_status_stream(read_replay(spark, tables.SIGHTINGS, seen), read_replay(spark, tables.JSON_DOCS, told))
    _run_to_sink(joined, f"{run_dir}/sink", f"{run_dir}/checkpoint")
    return spark.read.parquet(f"{run_dir}/sink")


def _typed_lines(stream: DataFrame) -> DataFrame:
    return ln.parse_sensor_log(stream.drop(END_MARKER))


def stream_log_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      n_chunks: int = 16) -> DataFrame:
    """Raw log lines typed continuously into a table, exactly once; lines the
    heat map must reject also go to a quarantine sink."""
    run_dir = out_dir or _run_dir(spark, data_dir, "stream_log_ingest", n_chunks, "log_lines")
    stage = _replayed(spark, data_dir, run_dir, "log_lines", "line_id", n_chunks, False)
    stream = read_replay(spark, tables.TEXT_LINES, stage)
    typed = _typed_lines(stream)
    # Side by side: a micro-batch of either may have fewer tasks than there are cores.
    both = [_start_to_sink(typed.filter(F.col("heatmap") == ln.BAD).select("line_id", "file", "line"),
                           f"{run_dir}/quarantine", f"{run_dir}/quarantine_checkpoint"),
            _start_to_sink(typed.select("line_id", "file", "n_fields", "sensor_id", "ts", "device", "rssi"),
                           f"{run_dir}/sink", f"{run_dir}/checkpoint")]
    for query in both:
        query.awaitTermination()
    return spark.read.parquet(f"{run_dir}/sink")



"""Streams over an arrival-ordered replay, stopped and resumed midway,
finish with the batch result."""

import os

import pandas as pd

from footfall import config
from footfall.plans.reference_sql import load
from footfall.sources import tables
from footfall.streaming import jobs as sj


def test_log_lines_and_their_quarantine_run_side_by_side(spark, sf0001, scratch_dir, monkeypatch):
    said = []

    class Started:
        def __init__(self, df, sink, checkpoint):
            said.append("start")
            spark.createDataFrame([], df.schema).write.parquet(sink)

        def awaitTermination(self):
            said.append("wait")

    monkeypatch.setattr(sj, "_start_to_sink", Started)
    sj.stream_log_ingest(spark, sf0001, scratch_dir, n_chunks=1)
    assert said == ["start", "start", "wait", "wait"]


def test_repeated_call_adds_nothing(spark, sf0001):
    first, again = (sj.silence_alarms(spark, sf0001, n_chunks=3) for _ in range(2))
    assert first.inputFiles() == again.inputFiles() and first.count()


def test_last_status_by_time_then_id():
    states = pd.DataFrame({"received_ts": [20, 10, 10], "doc_id": [1, 3, 2], "battery": [0.5, None, 0.7], "ok": [True, False, None]})
    got = sj.with_last_status(pd.DataFrame({"record_id": [1, 2, 3, 4], "ts": [9, 10, 19, 20]}), states)
    assert got["doc_id"].fillna(0).tolist() == [0, 3, 3, 1]

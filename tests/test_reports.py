"""Reports on small tables whose results are worked out by hand, and against
reference SQL on the test tables."""

import hashlib
import hmac
import json

import pytest
from pyspark.sql import functions as F

from footfall.plans import jobs, reports
from footfall.plans.reference_sql import load
from footfall.sources import tables

T0 = 1435140000
ROWS = [
    # record_id, sensor_id, ts, device, rssi
    (1, 1, T0, "a", -60.0),
    (2, 2, T0 + 1, "a", -80.0),
    (3, 2, T0 + 1200, "a", -50.0),
    (4, 1, T0 + 10, "b", float("nan")),
    (5, 3, T0 + 10, None, -10.0),
    (6, None, T0 + 9000, "a", -40.0),
]


@pytest.fixture()
def small(spark, scratch_dir):
    """A folder with the sightings above, three places and three cell lines."""
    def put(name, rows):
        spark.createDataFrame(rows, tables.SCHEMAS[name]).write.parquet(f"{scratch_dir}/{name}.parquet")

    put("sightings", ROWS)
    put("sensor_locations", [("1", "50", "4"), ("1", "50.0", "4.0"), ("2", "51.0", "4.3"), ("2", "north", "4")])
    put("cell_lines", [(1, "part-0", f"1,{T0}\t1"), (2, "part-0", f"07,{T0}\t2"), (3, "part-1", "spoiled")])
    return scratch_dir


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_peak_signal_of_cells(spark, small):
    # "b" has no score and goes to sensor 0, which reported nothing itself.
    assert rows(reports.cell_signal_peak(spark, small), "bucket_start", "sensor_id") == [
        (0, T0, 1, None), (1, T0, 1, -60.0), (2, T0 + 1200, 1, -50.0)]


def test_sensors_where_stays_begin_and_end(spark, small):
    assert rows(reports.stay_start_sensors(spark, small), "start_sensor", "end_sensor") == [
        (0, 0, 2, 0), (1, 2, 1, 1200)]


def test_device_positions_are_weighted_means(spark, small):
    (first, second) = rows(reports.device_positions(spark, small), "bucket_start")
    # Scores 40 and 20.
    assert first[:2] == ("a", T0) and first[4] == 2
    assert first[2:4] == pytest.approx(((40 * 50 + 20 * 51) / 60, (40 * 4 + 20 * 4.3) / 60))
    assert second == ("a", T0 + 1200, 51.0, 4.3, 1)


def test_reconciliation_lists_differences_only(spark, small):
    out = f"{small}/run"
    assert rows(reports.reconcile_heatmap(spark, small, out), "sensor_id") == [
        (0, T0, 1, None, 1), (2, T0 + 1200, 1, None, 1), (7, T0, None, 2, -2)]
    assert [r.line for r in spark.read.parquet(f"{out}/lines/quarantine").collect()] == ["spoiled"]
    with open(f"{out}/metrics") as told:
        assert json.load(told) == {"n_agreeing": 1, "n_differing": 3}


def test_events_see_their_own_period(spark, small):
    events = [reports.Event("all"), reports.Event("start", stop=T0 + 60), reports.Event("none", 1, 2)]
    assert rows(reports.event_reports(spark, small, events), "event") == [
        ("all", 2, 3, 1, 1200, 1200), ("none", 0, 0, 0, None, None), ("start", 2, 2, 1, 1, 1)]


def test_pseudonyms_are_keyed_hashes(spark, small):
    key = b"made up for this test"
    got = rows(reports.pseudonymised_sightings(spark, small, key).select("record_id", "pseudonym"), "record_id")
    want = {d: hmac.new(key, d.encode(), hashlib.sha256).hexdigest() for d in "ab"}
    assert got == [(r[0], want.get(r[3])) for r in ROWS]
    long_key = key * 9
    other = reports.pseudonymised_sightings(spark, small, long_key).filter("record_id = 1").first()
    assert other.pseudonym == hmac.new(long_key, b"a", hashlib.sha256).hexdigest()


def test_festival_event_agrees_with_the_jobs(spark, odd):
    festival = reports.event_reports(spark, odd).filter("event = 'festival'").first()
    cells = jobs.heatmap_job(spark, odd).agg(F.count("*"), F.max("n_devices")).first()
    assert festival.n_devices == jobs.unique_devices_job(spark, odd).count()
    assert (festival.n_cells, festival.peak_devices) == tuple(cells)

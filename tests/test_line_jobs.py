"""The jobs on text lines and the batch run, on small made-up tables with results
worked out by hand."""

import json
import os

import pytest

from footfall.plans import festival, jobs, reports

P = 1435140000
LOG = [
    "counter,sensor,time,device,signal",
    f"1,1,{P},a,-50", f"2,2,{P + 5},a,-70", f"3,2,{P + 100},b,-60", f"4,2,{P + 4000},a,-50",
    f"5,2,{P + 4100},a,-50", f"6,1,{P + 8000},a,-50", f"7,x,{P},c,-50", "8,1",
]
CELLS = [(1, P, 1), (1, P + 7800, 1), (2, P, 1), (2, P + 3600, 1)]
GEO = sorted((*place, bucket, 1) for place in [("1.5", "2.50"), ("3", "4")] for bucket in (P, P + 7800))
TABLES = {
    "log_lines": ("line_id long, file string, line string", [(i, "s1/day1.csv", line) for i, line in enumerate(LOG)]),
    "sightings": ("record_id long, sensor_id int, ts long, device string, rssi double", [
        (1, 1, P, "a", -50.0), (2, 2, P + 5, "a", -70.0), (3, 2, P + 100, "b", -60.0), (4, 2, P + 4000, "a", -50.0),
        (5, 2, P + 4100, "a", -50.0), (6, 1, P + 8000, "a", -50.0), (7, None, P, "c", -50.0)]),
    "sensor_locations": ("location_id string, latitude string, longitude string",
                         [("1", "1.5", "2.50"), ("1", "3", "4"), ("2", "", "")]),
    "cell_lines": ("line_id long, file string, line string", [
        (1, "run/part-0", "1,600\t5"), (2, "run/part-0", "1,600"), (3, "run/part-0", "1,600\t2"),
        (4, "run/.part-0.crc", "1,600\t9")]),
    "stay_lines": ("line_id long, file string, line string", [
        (1, "stays", "a\t5"), (2, "stays", "b\t100"), (3, "stays", "c"), (4, "stays", "d\tsoon"), (5, "stays", "e\t0")]),
}


@pytest.fixture()
def data(spark, scratch_dir):
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch_dir}/{name}.parquet")
    return scratch_dir


def rows(df):
    return sorted(map(tuple, df.collect()))


def text(spark, path):
    return sorted(r.value for r in spark.read.text(path).collect())


def test_jobs_on_log_lines(spark, data):
    geo = f"{data}/geo"
    assert rows(jobs.geo_heatmap_from_log_lines(spark, data, geo)) == GEO
    assert text(spark, f"{geo}/geo") == sorted(",".join(map(str, r)) for r in GEO)
    assert text(spark, f"{geo}/cells") == sorted(f"{s},{b}\t{n}" for s, b, n in CELLS)
    assert [(r.line_id, r.reason) for r in spark.read.parquet(f"{geo}/quarantine").orderBy("line_id").collect()] == [
        (7, "sensor is not a 32-bit integer"), (8, "under three fields")]
    assert rows(spark.read.parquet(f"{geo}/quarantine_locations")) == [("2", "", "")]
    with pytest.raises(FileExistsError):
        jobs.geo_heatmap_from_log_lines(spark, data, geo)
    assert rows(jobs.stays_from_log_lines(spark, data).select("device", "duration_s")) == [("a", 5), ("a", 100)]
    assert sorted(r.seconds for r in jobs.stay_report_from_log_lines(spark, data).collect()) == [52, 100]
    union = jobs.union_log_sources(spark, data)
    assert union.count() == 16 and union.filter("device = 'c' and sensor_id is null").count() == 2


def test_text_files_at_any_depth(spark, data):
    deep = f"{data}/logs/sensor01/first"
    os.makedirs(deep)
    with open(f"{data}/logs/day0.csv", "w", newline="") as f:
        f.write("\r\n".join(LOG[:4]))
    with open(f"{deep}/day1.csv", "w", newline="") as f:
        f.write("\r".join(LOG[4:]))
    with open(f"{data}/places.txt", "w") as f:
        f.write("1,1.5,2.50,,\n1,3,4,surveyed twice\n2,7\n")
    found = jobs.geo_heatmap_from_files(spark, [f"{data}/logs"], f"{data}/places.txt", f"{data}/out")
    assert rows(found) == GEO
    assert rows(spark.read.parquet(f"{data}/out/quarantine_locations")) == [("2", "7", None)]
    with pytest.raises(ValueError, match="malformed"):
        jobs.geo_heatmap_from_files(spark, [f"{data}/logs"], f"{data}/places.txt", f"{data}/new", on_malformed="fail")
    assert not os.path.exists(f"{data}/new")


def test_stay_lines(spark, data):
    out = f"{data}/stays"
    assert sorted(r.seconds for r in jobs.stay_stats_job(spark, data, out).collect()) == [52, 100]
    assert [r.line_id for r in spark.read.parquet(f"{out}/quarantine").collect()] == [3]
    with open(f"{out}/metrics") as f:
        assert json.load(f) == {"n_skipped": 1}


@pytest.mark.parametrize("job", [jobs.merge_cell_files, jobs.read_cell_files, jobs.read_stay_files, jobs.stay_stats,
                                 jobs.geo_heatmap_job, jobs.import_heatmap_folder, jobs.read_locations])
def test_bad_rows_can_end_a_job(spark, data, job):
    with pytest.raises(ValueError, match="malformed"):
        job(spark, data, f"{data}/out", on_malformed="fail")
    assert not os.path.exists(f"{data}/out")


def test_batch_run(spark, data):
    out = f"{data}/out"
    assert rows(festival.festival_batch_run(spark, data, out)) == [
        ("cells", 4), ("devices", 3), ("geo", 4), ("report", 2), ("stays", 2)]
    assert rows(spark.read.parquet(f"{out}/_tables/quarantine_locations")) == [("2", "", "")]
    with open(f"{out}/_tables/metrics") as f:
        assert json.load(f) == {"n_null_field": 1, "n_rows": 7}


def test_preflight(spark, data):
    assert rows(reports.preflight_input_files(spark, data)) == [
        ("cell_lines", "run/.part-0.crc", 1, 1, 0, False), ("cell_lines", "run/part-0", 3, 0, 1, True),
        ("log_lines", "s1/day1.csv", 9, 1, 2, True), ("sensor_locations", "sensor_locations", 3, 0, 1, True),
        ("stay_lines", "stays", 5, 1, 1, True)]


def test_outages_with_messages(spark):
    outages = spark.createDataFrame(
        [(1, 1000, 3000), (1, 5000, 9000), (1, 20000, 22000), (1, 30000, 32000), (2, 100, 5000)],
        "sensor_id int, gap_start long, gap_end long")
    messages = spark.createDataFrame([
        (1, 1, 900, '{"battery": 50, "ok": true}'), (2, 1, 950, "not json"), (3, 1, 1000, "[1]"),
        (4, 1, 2000, '{"ok": 1}'), (5, 1, 8999, '{"battery": "low"}'), (6, 1, 8999, '{"battery": 2.5, "ok": false}'),
        (7, 2, 5000, "{}"), (8, None, 50, "{}"),
    ], "doc_id long, sensor_id int, received_ts long, text string")
    assert [tuple(r) for r in reports.diagnosed(outages, messages).orderBy("sensor_id", "gap_start").collect()] == [
        (1, 1000, 3000, 1, 1, 900, 50.0, True), (1, 5000, 9000, 2, 4, 2000, None, None),
        (1, 20000, 22000, 0, 6, 8999, 2.5, False), (1, 30000, 32000, 0, 6, 8999, 2.5, False),
        (2, 100, 5000, 0, None, None, None, None)]

"""Small hand-made cases for each rule, odd rows included (all rows are
invented for the tests)."""

import pyarrow as pa
from pyspark.sql import functions as F

from footfall.operators import heatmap as hm
from footfall.operators import stays as st
from footfall.operators.sightings import device_times, unique_devices
from footfall.sources import lines as ln
from footfall.sources.tables import SIGHTINGS

T0 = 1435140000

SENSOR_ROWS = [
    (1, 1, 1435139999, "early", -50.0),
    (2, 1, 1435140000, "a", -40.0),
    (3, 2, 1435140010, "a", -65.0),
    (4, 2, 1435140599, "a", -65.0),
    (5, 2, 1435140020, "b", -70.5),
    (6, 1, 1435140600, "a", -55.0),
    (7, 3, 1435140030, "c", -60.0),
    (8, 1, 1435140040, "c", -60.0),
    (9, 3, 1435140050, "d", -100.0),
    (10, 9, 1435140060, "A", -45.0),
    (11, 1, 1435399200, "e", -50.0),
    (12, 1, 1435399201, "late", -50.0),
    (13, None, 1435140070, "f", -50.0),
    (14, 4, 1435140080, "g", float("nan")),
    (15, 4, 1435140090, None, -50.0),
]


def sightings_df(spark, rows=SENSOR_ROWS):
    return spark.createDataFrame(rows, SIGHTINGS)


def test_heatmap_cells(spark):
    cells = {tuple(r) for r in hm.heatmap(sightings_df(spark)).collect()}
    assert cells == {
        (0, T0, 2),  # d scores 0 and g scores NaN: both fall back to sensor 0
        (1, T0, 1),
        (1, T0 + 600, 1),
        (1, 1435399200, 1),
        (2, T0, 2),
        (9, T0, 1),
    }


def test_unique_devices_keep_case_and_ignore_sensor(spark):
    devices = {r.device for r in unique_devices(sightings_df(spark)).collect()}
    assert devices == {"A", "a", "b", "c", "d", "e", "f", "g"}


def test_location_join_compares_text(spark):
    cells = hm.heatmap(sightings_df(spark))
    locs = spark.createDataFrame(
        [("1", "52.9950", "6.5620"), ("2", "52.9930", "6.5640"), ("2", "52.9931", "6.5641"),
         ("09", "52.9900", "6.5600"), ("9 ", "52.9", "6.5"), ("3", "", "")],
        "location_id string, latitude string, longitude string",
    )
    got = sorted(tuple(r) for r in hm.attach_locations(cells, locs).collect())
    assert got == sorted([
        ("52.9950", "6.5620", T0, 1), ("52.9950", "6.5620", T0 + 600, 1),
        ("52.9950", "6.5620", 1435399200, 1), ("52.9930", "6.5640", T0, 2),
        ("52.9931", "6.5641", T0, 2),
    ])


STAY_CASES = {
    "one": ([0], [], [0]),
    "visit": ([0, 600, 1200], [], [1200]),
    "two": ([0, 600, 5000, 5300], [600], [600, 300]),
    "edge": ([0, 3600, 7201], [3600], [3600, 0]),
    "lone": ([0, 10000, 10060, 20000], [10060], [0, 60, 0]),
    "long": ([0, 5000, 10000, 15000, 20000], [5000, 5000], [0, 0, 0, 0, 0]),
    "dups": ([600, 0, 600, 0, 9000], [600], [600, 0]),
}


def _stays_input(spark):
    rows = []
    rid = 0
    for dev, (offsets, _, _) in STAY_CASES.items():
        for o in offsets:
            rid += 1
            rows.append((rid, 1, T0 + o, dev, -50.0))
    return device_times(spark.createDataFrame(rows, SIGHTINGS))


def test_stays_both_rules(spark):
    times = _stays_input(spark)
    compat = {}
    for r in st.stays_compat(times).orderBy("device", "stay_no").collect():
        compat.setdefault(r.device, []).append(r.duration_s)
    documented = {}
    for r in st.stays_documented(times).orderBy("device", "stay_no").collect():
        documented.setdefault(r.device, []).append(r.duration_s)
    for dev, (_, want_compat, want_doc) in STAY_CASES.items():
        assert compat.get(dev, []) == want_compat, dev
        assert documented.get(dev, []) == want_doc, dev


def test_stay_stats(spark):
    def stats(values):
        df = spark.createDataFrame([("x", v) for v in values], "device string, duration_s bigint")
        return [tuple(r) for r in st.stay_report(st.stay_stats(df)).collect()]

    assert stats([10, 15, 0, -5]) == [("Maximum duration", 15), ("Average duration", 12)]
    assert stats([]) == []
    assert stats([0]) == []
    assert stats([2000000000, 2000000000]) == [
        ("Maximum duration", 2000000000), ("Average duration", 2000000000)]


LOG_CASES = [
    ("1,2", "bad", "bad", "bad"),
    ("1,2,,,", "bad", "bad", "bad"),
    ("1,2,noon,a,-50", "skipped", "skipped", "skipped"),
    ("1,2, 1435140000,a,-50", "skipped", "skipped", "skipped"),
    ("1,2,1435140000.0,a,-50", "skipped", "skipped", "skipped"),
    ("1,2,5", "bad", "bad", "skipped"),
    ("1,2,1435140000,,", "bad", "bad", "bad"),
    ("1,x,5,a,-50", "skipped", "skipped", "skipped"),
    ("1,x,1435140000,a,-50", "bad", "kept", "kept"),
    ("1,2,1435140000,a", "bad", "kept", "kept"),
    ("1,2,1435140000,,-50", "kept", "kept", "kept"),
    ("", "bad", "bad", "bad"),
    (",,,", "bad", "bad", "bad"),
    ("1,2,1435140000,a, -50.5 ", "kept", "kept", "kept"),
    ("1,2,1435140000,a,NaN,extra", "kept", "kept", "kept"),
    ("1,2,1435140000,a,-5e1", "kept", "kept", "kept"),
    ("1,99999999999,1435140000,a,-50", "bad", "kept", "kept"),
    ("1,2,99999999999999999999,a,-50", "skipped", "skipped", "skipped"),
    ("1,2,1435140000\n,a,-50", "skipped", "skipped", "skipped"),
]


def test_log_line_classification(spark):
    df = spark.createDataFrame([(i, "f", t) for i, (t, *_rest) in enumerate(LOG_CASES)],
                               "line_id bigint, file string, line string")
    got = {r.line_id: (r.heatmap, r.devices, r.stays) for r in ln.parse_sensor_log(df).collect()}
    for i, (text, *want) in enumerate(LOG_CASES):
        assert got[i] == tuple(want), text


def test_blank_line_has_one_field_and_separators_none(spark):
    df = spark.createDataFrame([(1, "f", ""), (2, "f", ",,"), (3, "f", "a,b,,c,,")],
                               "line_id bigint, file string, line string")
    got = {r.line_id: r.n_fields for r in ln.ingest_sensor_log(df).collect()}
    assert got == {1: 1, 2: 0, 3: 4}


JSON_CASES = [
    ('{"a":[1,{"b":null}],"c":{}}', True), ("null", True), ("1.10", True),
    ('{"a":1', False), ("{'a':1}", False), ('{"a":1} x', False), ('{"a":1}]', False),
    ('{"a":1}}', False), ("1,2", False), ("[1 2]", False), ('{"a" 1}', False),
    ('{"a":1,"a":2}', False), ("007", False), ("9223372036854775808", True),
    ("", False), ("   ", False), (None, False), (' {"a": "\\u00e9\\n"} ', True),
    ('"tab\there"', False), ('"\\q"', False), ('1, "w": 2', False), ('1}, "w": {2', False),
]


LIST_CASES = [
    ("a:b:c", ":", ["a", "b", "c"]),
    (":", ":", ["", ""]),
    ("a:", ":", ["a", ""]),
    ("a . b", ".", ["a", "b"]),
    (" x ,\ty\t,, ;z ", ",", ["x", "y", "", ";z"]),
    ("", ",", [""]),
]


def test_cell_line_round_trip(spark, scratch_dir):
    from footfall.sources.sinks import write_key_value

    cells = hm.heatmap(sightings_df(spark))
    write_key_value(cells, ["sensor_id", "bucket_start"], "n_devices", f"{scratch_dir}/cells")
    lines = spark.read.text(f"{scratch_dir}/cells").select(
        F.monotonically_increasing_id().alias("line_id"), F.lit("part").alias("file"), F.col("value").alias("line"))
    back = ln.parse_cell_lines(lines).select("sensor_id", "bucket_start", F.col("count").alias("n_devices"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, cells.collect()))

"""Extreme but valid input that jobs must take whole."""

from pyspark.sql import functions as F

from footfall.operators import heatmap as hm
from footfall.operators.graph import connected_components
from footfall.plans import jobs
from footfall.sources import tables
from footfall.sources.lines import parse_cell_lines
from footfall.streaming import jobs as sj


def test_smallest_sensor_id(spark):
    rows = [(-2147483648, 1435140000, "a", -40.0), (7, 1435140000, "b", -40.0)]
    cells = hm.heatmap(spark.createDataFrame(rows, "sensor_id int, ts long, device string, rssi double"))
    assert sorted(map(tuple, cells.collect())) == [(-2147483648, 1435140000, 1), (7, 1435140000, 1)]


def test_cell_key_with_a_trailing_comma_is_bad(spark):
    lines = spark.createDataFrame([(1, "f", "1,600,\t5"), (2, "f", "1,600\t5")], "line_id long, file string, line string")
    assert {r.line_id: r.merge_status for r in parse_cell_lines(lines).collect()} == {1: "bad", 2: "kept"}


def test_a_long_chain_is_one_component(spark):
    n = 3000
    chain = spark.range(n - 1).select(((F.col("id") * 7) % n).alias("src"), ((F.col("id") * 7 + 7) % n).alias("dst"))
    odd = spark.createDataFrame([(9000, 9000), (None, 1), (5, 5)], "src long, dst long")
    found = connected_components(chain.union(odd)).groupBy("component").count().collect()
    assert {r[0]: r[1] for r in found} == {0: n, 9000: 1}


def test_heatmap_job_pushes_the_period(spark, sf0001, scratch_dir, capsys):
    seen = []
    plain = jobs.materialize
    jobs.materialize = lambda df, path: seen.append(df) or plain(df, path)
    try:
        jobs.heatmap_job(spark, sf0001, f"{scratch_dir}/run")
    finally:
        jobs.materialize = plain
    seen[0].explain("formatted")
    pushed = [line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line]
    assert pushed and "GreaterThanOrEqual(ts,1435140000)" in pushed[0]


def test_late_row_does_not_split_a_stay(spark, scratch_dir):
    t = 1435150000
    # The second row moves the watermark past the first stay, but not past where
    # the third, which is late, would end a stay of its own.
    times = [("a", t), ("b", t + 25_601), ("a", t + 1800), ("b", t + 60_000), ("b", t + 90_000)]
    for i, (device, ts) in enumerate(times):
        row = spark.createDataFrame([(i, 1, ts, device, -50.0)], tables.SIGHTINGS)
        row.withColumn(sj.END_MARKER, F.lit(False)).coalesce(1).write.parquet(f"{scratch_dir}/in/chunk-{i}")
    stays = sj.run_stream(spark, sj.documented_stays_stream, tables.SIGHTINGS, f"{scratch_dir}/in", scratch_dir)
    # Joined or left out, but no second stay.
    assert [r.start_ts for r in stays.filter("device = 'a'").collect()] == [t]

"""Physical plan checks: pushdown, broadcast, no Python in the hot path."""

from footfall.operators import heatmap as hm
from footfall.operators import stays as st
from footfall.operators.sightings import device_times
from footfall.sources import tables


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_heatmap_pushes_period_filter_and_prunes_columns(spark, sf001):
    plan = _plan(hm.heatmap(tables.sightings(spark, sf001)))
    assert "PushedFilters: [IsNotNull(sensor_id), IsNotNull(ts), IsNotNull(device), IsNotNull(rssi)" in plan
    assert "GreaterThanOrEqual(ts,1435140000)" in plan
    assert "record_id" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "Python" not in plan and "ArrowEval" not in plan


def test_location_join_broadcasts(spark, sf001):
    cells = hm.heatmap(tables.sightings(spark, sf001))
    plan = _plan(hm.attach_locations(cells, tables.sensor_locations(spark, sf001)))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_stay_windows_are_partitioned_by_device(spark, sf001):
    plan = _plan(st.stays_compat(device_times(tables.sightings(spark, sf001))))
    assert "Window" in plan and "hashpartitioning(device" in plan
    assert "SinglePartition" not in plan

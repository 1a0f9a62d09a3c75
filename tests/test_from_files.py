"""Jobs started on files and folders, and the reader of whole folders."""

import io
import os
import random
import re

import pytest

from footfall.config import Event
from footfall.plans import from_files
from footfall.sources import lines as ln
from footfall.sources.folder import lines_between, read_folder
from tests.test_plans import _plan

P = 1435140000


@pytest.mark.parametrize("seed", range(30))
def test_parts_of_a_file_hold_each_line_once(seed):
    rng = random.Random(seed)
    data = b"".join(rng.choice([b"a", b"bc", b"\n", b"\r", b"\r\n"]) for _ in range(60))
    whole = re.split(rb"\r\n|\r|\n", data)
    whole = whole if whole[-1] else whole[:-1]
    size = rng.randint(1, 20)
    found = [x for a in range(0, len(data), size) for x in lines_between(io.BytesIO(data), a, a + size, rng.randint(1, 9))]
    assert [line for _, line in found] == whole and len({at for at, _ in found}) == len(whole)


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", newline="") as file:
        file.write(text)


def test_folder_is_read_with_hidden_files(spark, scratch_dir):
    write(f"{scratch_dir}/in", "part-0", "1,600\t5\r\n2,600\t1")
    write(f"{scratch_dir}/in", ".hidden", "3,600\t2\n")
    write(f"{scratch_dir}/in", "_empty", "")
    write(f"{scratch_dir}/in/below", "part-1", "9,9\t9\n")
    assert {r.line for r in read_folder(spark, f"{scratch_dir}/in").collect()} == {"1,600\t5", "2,600\t1", "3,600\t2"}
    assert read_folder(spark, f"file:{scratch_dir}/in", recursive=True).count() == 4
    write(scratch_dir, "places", "1,1.5,2.50\n3,4,5\n2,,\n")
    found = from_files.geo_import(spark, f"{scratch_dir}/in", f"{scratch_dir}/places", f"{scratch_dir}/out")
    assert sorted(map(tuple, found.collect())) == [("1.5", "2.50", "600", "5"), ("4", "5", "600", "2")]
    with pytest.raises(FileExistsError):
        from_files.geo_import(spark, f"{scratch_dir}/in", f"{scratch_dir}/places", f"{scratch_dir}/out")


def test_jobs_follow_their_event_and_policy(spark, scratch_dir):
    log = [f"1,1,{t},a,-50" for t in (P, P + 50, P + 500, P + 900, P + 5000)]
    write(f"{scratch_dir}/logs/day1", "a.csv", "\n".join(["counter,sensor,time,device,signal", *log, f"9,x,{P},c,-50"]))
    event = Event("morning", P, P + 1000, bucket_s=300, stay_gap_s=100)
    cells = from_files.heatmap(spark, [f"{scratch_dir}/logs"], event=event)
    assert sorted(map(tuple, cells.collect())) == [(1, P, 1), (1, P + 300, 1), (1, P + 900, 1)]
    assert {r.device for r in from_files.devices(spark, [f"{scratch_dir}/logs"], event=event).collect()} == {"a", "c"}
    assert [r.duration_s for r in from_files.stays(spark, [f"{scratch_dir}/logs"], event=event).collect()] == [50]
    with pytest.raises(ValueError):
        from_files.heatmap(spark, [f"{scratch_dir}/logs"], on_malformed="fail", event=event)


def test_a_log_line_is_split_once(spark):
    lines = spark.createDataFrame([(1, "f", "1,2,3,a,-5")], "line_id long, file string, line string")
    parsed = ln.parse_sensor_log(lines)
    plan = _plan(parsed.filter("heatmap = 'bad' or devices = 'bad' or stays = 'bad'"))
    assert plan.count("split(") == 1

"""Options beyond the defaults: strict validation, the malformed-line policy,
character-set lists, JSON path extraction and folder reading."""

import pytest
from footfall.plans import jobs
from footfall.sources.files import read_line_files


def test_malformed_policy(spark, odd, scratch_dir):
    with pytest.raises(ValueError, match="malformed"):
        jobs.heatmap_from_log_lines(spark, odd, f"{scratch_dir}/fail", on_malformed="fail").collect()
    dropped = jobs.heatmap_from_log_lines(spark, odd, f"{scratch_dir}/drop", on_malformed="drop")
    kept = jobs.heatmap_from_log_lines(spark, odd, f"{scratch_dir}/keep")
    assert sorted(map(tuple, dropped.collect())) == sorted(map(tuple, kept.collect()))


def test_read_line_files_skips_hidden_files(spark, scratch_dir):
    import os

    folder = os.path.join(scratch_dir, "cells")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-r-00000"), "w") as f:
        f.write("1,1435140000\t2\n2,1435140600\t1\n")
    with open(os.path.join(folder, ".hidden-part"), "w") as f:
        f.write("made-up checksum text\n")
    with open(os.path.join(folder, "_SUCCESS"), "w") as f:
        f.write("")
    visible = read_line_files(spark, folder)
    assert sorted(r.line for r in visible.collect()) == ["1,1435140000\t2", "2,1435140600\t1"]
    assert {r.file.removeprefix("file:") for r in visible.collect()} == {f"{folder}/part-r-00000"}

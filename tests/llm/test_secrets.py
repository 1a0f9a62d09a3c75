"""All credentials here are made up for the tests."""

import hashlib
import re

from pyspark.sql import functions as F

from footfall.llm.secrets import RULES, scan_versions
from footfall.scratch import new_folder

ASSIGN = re.compile(
    r"""((?:[Pp][Aa][Ss][Ss](?:[Ww][Oo][Rr][Dd]|[Ww][Dd]))|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)


def expected(text):
    out = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    out += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    out += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(out)


TEXTS = [
    "password = 'hunter22' and é😀 secret:abcdef",
    "token=token:abcdefgh",
    "API_KEY: \"x1y2z3\"\napikey=short",
    "AKIA" + "B" * 16 + " AKIAAKIA" + "0" * 11,
    "deadbeef" * 3 + " " + "a" * 23 + "\ntoken=" + "ab12" * 8,
    "",
    None,
    "secret=" + "Z" * 5000 + " x" * 5000 + " passwd=later-one",
]


def test_findings_equal_a_plain_search(spark):
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], None), (None, TEXTS[1], None)]
    versions = spark.createDataFrame(rows, "path long, text string, blob string")
    found = scan_versions(versions, new_folder(spark, "ledger"), RULES[:3]).collect()
    assert len(found) == len(rows)
    for row in found:
        text = TEXTS[1] if row.path is None else TEXTS[row.path]
        assert [tuple(f) for f in row.findings] == expected(text or "")


def test_only_unseen_pairs_are_scanned(spark):
    ledger = new_folder(spark, "ledger")
    first = spark.createDataFrame([("a", TEXTS[0])], "path string, text string")
    both = spark.createDataFrame([("b", TEXTS[0]), ("c", TEXTS[3])], "path string, text string")
    scan_versions(first, ledger, RULES[:1])
    scan_versions(both, ledger, RULES[:1])
    rows = scan_versions(both, ledger, RULES[:2]).collect()
    assert {r.path: len(r.findings) for r in rows} == {"b": 2, "c": 1}
    rows = spark.read.parquet(ledger).withColumn("run", F.input_file_name())
    pairs = rows.groupBy("blob", "rule").agg(F.countDistinct("run").alias("runs"))
    assert pairs.count() == 4 and pairs.filter("runs > 1").count() == 0
    blob = hashlib.sha256(TEXTS[0].encode()).digest()
    assert pairs.filter(F.col("blob") == F.lit(bytearray(blob))).count() == 2


def test_no_versions(spark):
    empty = spark.createDataFrame([], "path string, text string")
    assert scan_versions(empty, new_folder(spark, "ledger")).count() == 0

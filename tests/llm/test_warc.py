import base64
import hashlib

from footfall.llm import warc
from footfall.llm.warc import BREAK, MAGIC, read_archives, write_archives
from footfall.scratch import new_folder


def digest(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def round_trip(spark, rows, **options):
    folder = new_folder(spark, "archives")
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(2)
    write_archives(pages, folder, "2024-01-01T00:00:00Z", **options)
    return {r["id"]: r for r in read_archives(spark, folder).collect()}, folder


def test_payloads_come_back(spark):
    inner = f"{MAGIC}WARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 4{BREAK}abcd{BREAK}"
    texts = {
        1: "plain", 2: "é😀\r\n\r\nmore\r\n", 3: "", 4: None, 5: "plain", 6: f"start {inner}{inner} end",
        7: MAGIC, 8: f"{MAGIC}{MAGIC}x", 9: "long " * 50_000, 10: BREAK, 11: inner, 12: "plain",
    }
    rows = [(i, None if i == 2 else f"http://x/{i}\r\nWARC-Type: no", t, "x") for i, t in texts.items()]
    found, _ = round_trip(spark, rows)
    assert sorted(found) == sorted(texts)
    for i, text in texts.items():
        r = found[i]
        assert (r.octets, r.digest, r.intact) == (len((text or "").encode()), digest(text or ""), True), i
    assert {i: r.refers_to for i, r in found.items() if r.type == "revisit"} == {1: 12, 5: 12, 3: 4}


def test_short_payloads_may_be_stored_each(spark):
    found, _ = round_trip(spark, [(1, "u", "ab", ""), (2, "u", "ab", ""), (3, "u", "abc", ""), (4, "u", "abc", "")],
                          least_revisit=3)
    assert {i: r.type for i, r in found.items()} == {1: "response", 2: "response", 3: "revisit", 4: "response"}


def test_small_splits_give_the_same_records(spark):
    rows = [(i, "http://x/", f"{MAGIC if i % 3 == 0 else ''}page {i} " * (i % 7 + 1), "") for i in range(200)]
    found, folder = round_trip(spark, rows)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        again = {r["id"]: r for r in read_archives(spark, folder).collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert again == found and len(found) == 200 and all(r.intact for r in found.values())


def test_no_pages(spark):
    assert round_trip(spark, [])[0] == {}


def test_files_split_otherwise_when_read_again(spark, scratch_dir, monkeypatch):
    setting, chunks, reads = "spark.sql.files.maxPartitionBytes", warc._chunks, []

    def other_splits(*args):
        reads.append(args)
        spark.conf.set(setting, "100m" if len(reads) == 1 else "8000")
        return chunks(*args)

    monkeypatch.setattr(warc, "_chunks", other_splits)
    pages = [(i, "http://a.example/", f"page {i} " + "x" * 500 + "\r\nWARC/1.1\r\n" + f"rest {i}") for i in range(20)]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    warc.write_archives(pages, f"{scratch_dir}/archives", date="2024-01-01T00:00:00Z")
    try:
        found = warc.read_archives(spark, f"{scratch_dir}/archives").collect()
    finally:
        spark.conf.unset(setting)
    assert len(reads) == 2 and sorted(r["id"] for r in found) == list(range(20)) and all(r["intact"] for r in found)

r"""Web archives (WARC 1.1) written and read by Spark's text source.

Writing: records end in two CRLFs, which serve as the text writer's line
separator, so every task writes one valid archive straight to the output
folder.  Of equal payloads one is stored; the others become ``revisit`` records
that name it.

Reading: the reader splits archives at every ``WARC/1.1`` line, so any number of
tasks can share one large file.  A payload may hold such a line too.  Each task
therefore only reports candidates, each with the offset at which its successor
must start; records are those reachable from the start of the file.  Stretches
in which every candidate leads to the next one count as one link, so pointer
jumping runs over few rows and doubles its reach each time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from footfall.llm.storage import new_folder, stored, table
from footfall.operators.joins import join_dimension

MAGIC = "WARC/1.1\r\n"
BREAK = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base 32."""
    digits = F.sha1(F.encode(payload, "UTF-8"))
    five = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*five), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, date: str, least_revisit: int = 0,
                   id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """One record per row of ``pages`` into archives in the new folder ``folder``.

    Of equal payloads of at least ``least_revisit`` bytes the row with the
    largest id is the response (all such rows, if it is repeated); the others
    revisit it.  A null payload is empty; rows without an id revisit like any
    other, and are responses where no equal row has an id.
    """
    rows = pages.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"),
        F.coalesce(F.col(payload_col), F.lit("")).alias("payload"),
    ).withColumns({"digest": payload_digest(F.col("payload")), "octets": F.octet_length("payload")})
    shared = (
        rows.filter(F.col("octets") >= least_revisit).groupBy("digest")
        .agg(F.max("id").alias("first_id"), F.count("*").alias("n")).filter("n > 1")
        .select(F.col("digest").alias("shared_digest"), "first_id")
    )
    rows = join_dimension(rows, shared, F.col("digest") == F.col("shared_digest"), "left")
    again = F.col("first_id").isNotNull() & ~F.col("id").eqNullSafe(F.col("first_id"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("octets").cast("string"), F.lit(BREAK))
    block = F.when(again, http).otherwise(F.concat(http, F.col("payload")))
    head = F.concat_ws(
        "\r\n",
        F.concat(F.lit(MAGIC + "WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(again, F.concat(F.lit(f"WARC-Profile: {PROFILE}\r\nWARC-Refers-To: <urn:page:"),
                               F.col("first_id").cast("string"), F.lit(">"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string")),
    )
    rows.withColumn("block", block).select(F.concat(head, F.lit(BREAK), F.col("block"))).write.option(
        "lineSep", BREAK).text(folder)


def _chunks(spark: SparkSession, folder: str) -> DataFrame:
    """The text after each magic line, up to the next, with its place."""
    return spark.read.option("lineSep", MAGIC).text(folder).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("no"), F.col("value"))


def _after_break(text: Column) -> Column:
    at = F.instr(text, BREAK)
    return F.when(at > 0, F.substring(text, at + len(BREAK), F.length(text)))


def _header(head: Column, name: str) -> Column:
    return F.nullif(F.regexp_extract(head, rf"(?:^|\r\n){name}: ([^\r\n]*)", 1), F.lit(""))


def _fields(chunk: Column) -> dict[str, Column]:
    """Columns of a record that starts with ``chunk``; ``payload`` is right if
    the record ends where the chunk does."""
    head = F.substring_index(chunk, BREAK, 1)
    block = _after_break(chunk)
    page = "<urn:page:([0-9-]+)>"
    payload = _after_break(block)
    return {
        "type": _header(head, "WARC-Type"),
        "id": F.nullif(F.regexp_extract(_header(head, "WARC-Record-ID"), page, 1), F.lit("")).cast("long"),
        "refers_to": F.nullif(F.regexp_extract(_header(head, "WARC-Refers-To"), page, 1), F.lit("")).cast("long"),
        "told_digest": F.substring_index(_header(head, "WARC-Payload-Digest"), ":", -1),
        "told_octets": _header(F.substring_index(block, BREAK, 1), "Content-Length").try_cast("long"),
        "size": (F.octet_length(head) + 2 * len(BREAK) + len(MAGIC)).cast("long")
        + _header(head, "Content-Length").try_cast("long"),
        "payload": F.substring(payload, F.lit(1), F.length(payload) - len(BREAK)),
    }


def _reachable(links: DataFrame) -> DataFrame:
    """``(file, start)`` of the links (file, start, next) that the start of their
    file leads to."""
    reached = links.filter("start = 0").select("file", "start")
    known = reached.count()
    while True:
        step = links.join(reached, ["file", "start"]).select("file", F.col("next").alias("start"))
        found = stored(reached.union(step.join(links, ["file", "start"], "left_semi")).distinct(), "reached")
        now = found.count()
        if now == known:
            return found
        reached, known = found, now
        beyond = links.select("file", F.col("start").alias("next"), F.col("next").alias("later"))
        links = stored(links.join(beyond, ["file", "next"], "left").select(
            "file", "start", F.coalesce("later", "next").alias("next")), "links")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, type, refers_to, octets, digest, intact)`` for every record of the
    archives in ``folder``.

    ``octets`` and ``digest`` are of the full payload: measured on responses, as
    stored in the record for revisits.  ``intact`` says whether a response's
    payload has the digest its header gives.  Bytes that no chain of records
    reaches are ignored.
    """
    fields = _fields(F.col("value"))
    seen = stored(
        _chunks(spark, folder).withColumns(fields).select(
            "file", "split", "no", F.octet_length("value").alias("chunk"), F.xxhash64("value").alias("content"), *[k for k in fields if k != "payload"],
            F.octet_length("payload").cast("long").alias("octets"), payload_digest(F.col("payload")).alias("digest"),
        ),
        "archive-chunks",
    )
    # A chunk's offset: everything before it, each with its magic line.
    length = F.col("chunk") + len(MAGIC)
    in_split = Window.partitionBy("file", "split").orderBy("no")
    splits = seen.groupBy("file", "split").agg(F.sum(length).alias("all"))
    before = F.sum("all").over(Window.partitionBy("file").orderBy("split")) - F.col("all")
    start = F.col("before") + F.sum(length).over(in_split) - length - len(MAGIC)
    placed = (
        seen.join(splits.select("file", "split", before.alias("before")), ["file", "split"])
        .withColumn("start", start).withColumn("next", F.col("start") + F.col("size"))
        .filter("start >= 0")
    )
    placed = stored(placed.withColumn(
        "straight", F.coalesce(F.col("next") == F.lead("start").over(in_split), F.lit(False))), "archive-candidates")
    jumps = placed.filter(~F.col("straight")).select("file", F.col("next").alias("start"), F.lit(True).alias("landed"))
    new_run = F.coalesce("landed", ~F.lag("straight").over(in_split), F.lit(True))
    runs = placed.join(jumps.distinct(), ["file", "start"], "left").withColumn("new", new_run).withColumn(
        "run", F.max(F.when(F.col("new"), F.col("start"))).over(in_split))
    runs = stored(runs.drop("landed", "new"), "archive-runs")
    links = runs.groupBy("file", F.col("run").alias("start")).agg(F.max_by("next", "start").alias("next"))
    records = runs.join(_reachable(links).withColumnRenamed("start", "run"), ["file", "run"], "left_semi")

    whole = F.col("size") == length
    same = ["id", "type", "refers_to", "told_octets", "told_digest"]
    cut = records.filter(~whole).select(*same, "file", "start", "next")
    pieces = placed.select("file", "chunk", "content", F.col("start").alias("at")).join(cut, "file").filter(
        "at >= start and at < next")
    keys = stored(pieces.withColumnRenamed("file", "of"), "archive-pieces")
    # Files may be split otherwise when they are read again, so chunks are known by what they hold.
    wanted = keys.select(F.col("content").alias("wanted"), F.col("chunk").alias("long")).distinct()
    chunks = _chunks(spark, folder).select(
        "value", F.xxhash64("value").alias("content"), F.octet_length("value").alias("chunk"))
    texts = join_dimension(chunks, wanted, (F.col("content") == F.col("wanted")) & (F.col("chunk") == F.col("long")))
    joined = keys.join(texts.groupBy("content", "chunk").agg(F.first("value").alias("value")), ["content", "chunk"])
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "value"))), lambda c: c["value"]), MAGIC)
    payload = _fields(F.col("text"))["payload"]
    mended = joined.groupBy("of", "start", *same).agg(text.alias("text")).withColumn("payload", payload).select(
        *same, F.octet_length("payload").cast("long").alias("octets"), payload_digest(F.col("payload")).alias("digest"))
    revisit = F.col("type") == "revisit"
    return records.filter(whole).select(*same, "octets", "digest").union(mended).select(
        "id", "type", "refers_to",
        F.when(revisit, F.col("told_octets")).otherwise(F.col("octets")).alias("octets"),
        F.when(revisit, F.col("told_digest")).otherwise(F.col("digest")).alias("digest"),
        (revisit | (F.col("digest") == F.col("told_digest"))).alias("intact"),
    )


def archived_pages(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Archive every crawled page and report what the archives hold."""
    folder = folder or new_folder(spark, "archives")
    write_archives(table(spark, data_dir, "pages"), folder, date="2024-01-01T00:00:00Z")
    return read_archives(spark, folder).select(
        F.col("id").alias("page_id"), F.col("octets").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), F.col("type").alias("record_type"), "refers_to", "intact")

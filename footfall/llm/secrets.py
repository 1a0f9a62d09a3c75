"""Secrets in every version of every file, scanned once per distinct content.

Versions are content-addressed: equal texts share one blob.  A ledger table
remembers which (blob, rule) pairs were scanned and what was found, so a later
run scans only new blobs, and old blobs only under new or changed rules.
Findings are joined back to every path that holds the blob.  Everything is
built from DataFrame functions.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from footfall.llm.storage import new_folder, table


@dataclass(frozen=True)
class Rule:
    """Leftmost non-overlapping matches of ``pattern`` whose group ``group`` has
    at least ``least`` characters.  ``hint``: text every match contains, which
    saves the pattern on most blobs."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    hint: str = ""

    @property
    def version(self) -> str:
        told = repr((self.kind, self.pattern, self.group, self.least))
        return hashlib.sha256(told.encode()).hexdigest()[:16]


# In this order findings with the same start are listed.
RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", "AKIA[A-Z0-9]+", least=20, hint="AKIA"),
    # A run of 24 or more is a whole leftmost run, so shorter runs need no match.
    Rule("hex", "[0-9a-f]{24,}", least=24),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----", hint="PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", hint="eyJ"),
)
# Kinds that the corpus report counts and fingerprints.
BASE_KINDS = ("assign", "access", "hex")

LEDGER_SCHEMA = "blob binary, rule string, start long, end long"


def _matches(text: Column, rule: Rule) -> Column:
    """One struct per match: the characters before it since the last match, its
    length, and the length of the group that counts."""
    pattern = F.lit(rule.pattern)
    hits = F.regexp_extract_all(text, pattern, F.lit(0))
    values = hits if rule.group == 0 else F.regexp_extract_all(text, pattern, F.lit(rule.group))
    found = F.zip_with(
        F.arrays_zip(hits.alias("hit"), values.alias("value")),
        F.slice(F.split(text, rule.pattern, -1), 1, F.size(hits)),
        lambda m, gap: F.struct(
            F.length(gap).cast("long").alias("gap"),
            F.length(m["hit"]).cast("long").alias("length"),
            F.length(m["value"]).cast("long").alias("value"),
        ),
    )
    wanted = text.contains(rule.hint) if rule.hint else F.regexp_instr(text, pattern) > 0
    return F.when(wanted, found)


def _scan(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Ledger rows of ``blobs`` (blob, text, seen): one per finding, and one
    with null positions for a (blob, rule) pair without any."""
    rule_rows = F.array(*[
        F.struct(
            F.lit(r.version).alias("rule"),
            F.lit(r.least).alias("least"),
            F.array_contains("seen", r.version).alias("known"),
            F.when(~F.array_contains("seen", r.version), _matches(F.col("text"), r)).alias("matches"),
        )
        for r in rules
    ])
    pairs = (
        blobs.select("blob", F.explode(rule_rows).alias("r"))
        .filter(~F.col("r.known"))
        .select("blob", "r.rule", "r.least", F.posexplode_outer("r.matches").alias("pos", "m"))
    )
    so_far = Window.partitionBy("blob", "rule").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("m.gap") + F.col("m.length")).over(so_far)
    keep = F.col("m.value") >= F.col("least")
    return pairs.withColumn("end", end).select(
        "blob", "rule",
        F.when(keep, F.col("end") - F.col("m.length")).alias("start"),
        F.when(keep, F.col("end")).alias("end"),
    )


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES,
                  path_col: str = "path", text_col: str = "text") -> DataFrame:
    """``(path, blob, findings)`` for every row of ``versions``.

    ``findings`` is an array of ``(start, no, kind, end)`` by start and then by
    the order of ``rules``; positions count characters, ends are exclusive.
    ``ledger`` is the ledger table's folder; it is created by the first run and
    only ever appended to.  A null text counts as empty, null and repeated
    paths keep their rows, an empty table gives an empty result.  A run that
    dies before its append leaves the ledger as it was; repeated ledger rows,
    from two runs at once, count once.
    """
    spark = versions.sparkSession
    rows = versions.select(
        F.col(path_col).alias("path"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    ).select("path", "text", F.unhex(F.sha2("text", 256)).alias("blob"))

    jvm = spark.sparkContext._jvm
    at = jvm.org.apache.hadoop.fs.Path(ledger)
    exists = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(at)
    blobs = rows.groupBy("blob").agg(F.first("text").alias("text"))
    if exists:
        seen = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).groupBy("blob").agg(
            F.collect_set("rule").alias("seen"))
        blobs = blobs.join(seen, "blob", "left")
    else:
        blobs = blobs.withColumn("seen", F.lit(None).cast("array<string>"))
    blobs = blobs.withColumn("seen", F.coalesce("seen", F.array().cast("array<string>")))
    _scan(blobs, rules).write.mode("append").parquet(ledger)

    order = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.version, i)])
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    found = (
        spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
        .filter(F.col("start").isNotNull() & F.col("rule").isin([r.version for r in rules]))
        .distinct()
        .withColumn("no", order[F.col("rule")])
        .groupBy("blob")
        .agg(F.array_sort(F.collect_list(
            F.struct("start", "no", kinds[F.col("no")].alias("kind"), "end"))).alias("findings"))
    )
    none = F.array().cast("array<struct<start:bigint,no:int,kind:string,end:bigint>>")
    return rows.select("path", "blob").join(found, "blob", "left").select(
        "path", "blob", F.coalesce("findings", none).alias("findings"))


def _listed(findings: Column) -> Column:
    return F.array_join(F.transform(
        findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets per document: counts by base kind, a fingerprint of their
    positions, and all findings as ``kind:start:end``."""
    docs = table(spark, data_dir, "documents")
    found = scan_versions(docs, ledger or new_folder(spark, "secret-ledger"), path_col="doc_id")

    def of(*kinds: str) -> Column:
        return F.filter("findings", lambda f: f["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select(
        F.col("path").alias("doc_id"), *counts,
        F.sha2(_listed(of(*BASE_KINDS)), 256).alias("base_sha256"),
        _listed(F.col("findings")).alias("spans"),
    )

"""Secret scans that read each distinct text once per version of a rule.

Texts are content-addressed: a blob is the SHA-256 of a text.  The ledger is a
Parquet table of the findings of every (blob, rule version) pair scanned so far.
A run scans only pairs that the ledger lacks, appends them, and joins the
findings back to every document that holds the blob.  Raising a rule's
version scans all blobs anew by that rule alone.

Defined cases: a null text is an empty blob; repeated rows repeat their
findings; other columns are ignored; an empty table appends nothing.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Leftmost non-overlapping matches whose ``group`` has at least ``least`` characters."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 0

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", 1, r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", 1, r"[0-9a-f]+", 0, 32),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("url_login", 2, r"://[^\s/:@]++:[^\s/:@]++@"),
)
FINDINGS = "array<struct<start:int,rule:string,end:int>>"


def scan(text: str, rules: list[Rule]) -> list[dict]:
    """Spans of the rules' matches in code points."""
    found = []
    for rule in rules:
        # runs of hex digits shorter than asked never match, so the length can go into a lone repeat
        pattern = rule.pattern if rule.group or not rule.pattern.endswith("]+") else f"{rule.pattern[:-1]}{{{rule.least - len(rule.pattern.partition('[')[0])},}}"
        for m in re.compile(pattern, re.ASCII).finditer(text):
            if m.end(rule.group) - m.start(rule.group) >= rule.least:
                found.append({"start": m.start(), "rule": rule.name, "end": m.end()})
    return found


def scan_documents(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id, blob and findings (start, rule, end) of every row; ``ledger`` is read and appended to."""
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("blob", F.sha2("text", 256))
    names = [r.name for r in rules]
    try:
        seen = spark.read.parquet(ledger)
    except AnalysisException:  # no ledger yet
        seen = None
    due = texts.withColumn("due", F.array(*map(F.lit, names)))
    if seen is not None:
        known = seen.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("known"))
        due = (due.join(known, "blob", "left").withColumn("due", F.array_except("due", F.coalesce("known", F.array().cast("array<string>"))))
               .where(F.size("due") > 0))

    def run(batches):
        for batch in batches:
            rows = [(blob, names, scan(text, [r for r in rules if r.name in names]))
                    for blob, text, names in zip(*(c.to_pylist() for c in batch.columns))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.list_(pa.string())),
                 pa.array([r[2] for r in rows], pa.list_(pa.struct([("start", pa.int32()), ("rule", pa.string()), ("end", pa.int32())])))],
                ["blob", "rules", "findings"])

    (due.groupBy("blob").agg(F.first("text").alias("text"), F.first("due").alias("due"))
     .mapInArrow(run, f"blob string, rules array<string>, findings {FINDINGS}").write.mode("append").parquet(ledger))
    current = (spark.read.parquet(ledger).where(F.size("findings") > 0).groupBy("blob")
               .agg(F.flatten(F.collect_list("findings")).alias("findings"))
               .withColumn("findings", F.filter(F.array_distinct("findings"), lambda f: f["rule"].isin(names))))
    return texts.select("doc_id", "blob").join(current, "blob", "left").select(
        "doc_id", "blob", F.coalesce("findings", F.array().cast(FINDINGS)).alias("findings"))

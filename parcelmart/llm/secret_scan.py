"""Secret scanning of versioned texts with an incremental ledger.

Every version of every text is addressed by the SHA-256 of its content (its blob). The ledger, a
table on shared storage, records which rules have scanned which blobs and what they found. A run
scans only the pairs of blob and rule version that the ledger lacks, appends them, and joins the
findings back to every row that holds the blob. Copies, moves and unchanged versions cost no scan;
raising a rule's version has that rule alone scan everything again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart.llm.texts import bound_batches, free_name
from parcelmart.operators.joins import join_unique_sides
from parcelmart.sources import fs


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters.

    Matches are taken leftmost first without overlap, and the short ones then dropped. ``hints``:
    lower-case strings of which a text with a match holds at least one (none: always search).
    """

    kind: str
    pattern: str
    version: int = 1
    group: int = 0
    least: int = 1
    hints: tuple[str, ...] = ()
    ignore_case: bool = False

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.version}"

    def spans(self, text: str, lowered: str) -> list[tuple[int, int]]:
        if self.hints and not any(h in lowered for h in self.hints):
            return []
        found = re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.ignore_case else 0)).finditer(text)
        return [m.span() for m in found if m.end(self.group) - m.start(self.group) >= self.least]


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, least=8, hints=("password", "passwd", "secret", "token", "apikey", "api_key"), ignore_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", least=16, hints=("akia",)),
    # Runs of 32 or more: a shorter run can't hold one, and skipping it changes no other match.
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{32,}", least=32),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(-----END [A-Z ]*PRIVATE KEY-----)?", hints=("private key-----",)),
    Rule("hosting_token", r"gh[pousr]_[A-Za-z0-9]{36,}", hints=("ghp_", "gho_", "ghu_", "ghs_", "ghr_")),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}", hints=("xoxa-", "xoxb-", "xoxp-", "xoxr-", "xoxs-")),
)

FINDINGS = "array<struct<kind:string,start:int,end:int>>"
LEDGER = f"blob string, rules array<string>, findings {FINDINGS}"


def _blob(text: str) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def update_ledger(versions: DataFrame, text: str, ledger: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Scan the blobs of ``versions`` with the rules that haven't seen them, and append the results.

    ``ledger`` is a folder on shared storage, created on first use. Each blob is scanned once however
    many rows hold it; a null text counts as empty.
    """
    spark = versions.sparkSession
    names = [r.name for r in rules]
    blobs = versions.select(_blob(text).alias("blob"), F.coalesce(text, F.lit("")).alias("text"))
    wanted = F.array(*map(F.lit, names))
    if fs.exists(spark, ledger):
        known = spark.read.schema(LEDGER).parquet(ledger).select("blob", F.explode("rules").alias("rule"))
        known = known.where(F.col("rule").isin(names)).groupBy("blob").agg(F.collect_set("rule").alias("known"))
        lacking = F.array_except(wanted, F.coalesce("known", F.array().cast("array<string>")))
        blobs = join_unique_sides(blobs, [known], "blob").withColumn("rules", lacking).drop("known").where(F.size("rules") > 0)
    else:
        blobs = blobs.withColumn("rules", wanted)
    unseen = bound_batches(blobs).groupBy("blob").agg(F.first("text").alias("text"), F.first("rules").alias("rules"))
    unseen.mapInArrow(_scanner(rules), LEDGER).write.mode("append").parquet(ledger)


def known_findings(spark: SparkSession, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``blob, findings`` for every blob in which a current rule has found something.

    ``findings`` holds ``kind, start, end`` in code points, end exclusive, ordered by start and then
    by the order of ``rules``.
    """
    found = spark.read.schema(LEDGER).parquet(ledger).where(F.size("findings") > 0).select("blob", "rules", F.inline("findings"))
    version = F.create_map(*[F.lit(x) for r in rules for x in (r.kind, r.name)])
    rank = F.array_position(F.array(*[F.lit(r.kind) for r in rules]), F.col("kind"))
    found = found.where(F.array_contains("rules", version[F.col("kind")])).groupBy("blob").agg(
        F.sort_array(F.collect_set(F.struct("start", rank.alias("rank"), "end", "kind"))).alias("f")
    )
    return found.select("blob", F.transform("f", lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"))).alias("findings"))


def scan_versions(versions: DataFrame, text: str, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``versions`` without ``text`` and with ``findings`` (see :func:`known_findings`), row by row.

    ``findings`` is empty where nothing was found. Repeated rows stay. Columns of ``versions`` named
    ``blob`` or ``findings`` are dropped.
    """
    update_ledger(versions, text, ledger, rules)
    rows = versions.drop("findings").withColumn("blob", _blob(text)).drop(text)
    rows = join_unique_sides(rows, [known_findings(versions.sparkSession, ledger, rules)], "blob").drop("blob")
    return rows.withColumn("findings", F.coalesce("findings", F.array().cast(FINDINGS)))


def redact_secrets(versions: DataFrame, text: str, ledger: str, rules: tuple[Rule, ...] = RULES, mark: str = "[REDACTED]") -> DataFrame:
    """``versions`` with every finding in ``text`` replaced by ``mark``; findings that overlap by one.

    All rows and columns stay, in their order; texts without findings are unchanged, nulls included.
    """
    update_ledger(versions, text, ledger, rules)
    blob, spans = free_name(versions, "_blob"), free_name(versions, "_findings")
    found = known_findings(versions.sparkSession, ledger, rules).toDF(blob, spans)
    rows = join_unique_sides(versions.withColumn(blob, _blob(text)), [found], blob)
    # From the first finding on: keep what lies between findings, and remember where the last one ended.
    redacted = f"""aggregate({spans}, named_struct('done', '', 'at', 0),
        (x, f) -> named_struct(
            'done', if(f.start < x.at, x.done, concat(x.done, substring(`{text}`, x.at + 1, f.start - x.at), '{mark}')),
            'at', greatest(x.at, f.end)),
        x -> concat(x.done, substring(`{text}`, x.at + 1)))"""
    return rows.withColumn(text, F.expr(f"if({spans} is null, `{text}`, {redacted})")).select(*versions.columns)


def _scanner(rules: tuple[Rule, ...]):
    kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            findings = []
            for text, wanted in zip(batch["text"], batch["rules"].to_pylist()):
                text = text.as_py()
                lowered = text.lower()
                findings.append([
                    {"kind": r.kind, "start": a, "end": b} for r in rules if r.name in wanted for a, b in r.spans(text, lowered)
                ])
            yield pa.RecordBatch.from_arrays(
                [batch["blob"], batch["rules"], pa.array(findings, kinds)], ["blob", "rules", "findings"]
            )

    return scan


"""Secret scans over all versions of all files, each content scanned once.

Every version is addressed by the SHA-256 of its content.  A ledger table keeps
the findings for each content and rule version.  A scan looks only at contents
that the ledger lacks for the rules at hand, appends what it finds, and joins
the ledger back to every path that holds the content.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codegram.llm.tables import Work, broadcast_up_to, empty_table, map_texts

BROADCAST_BYTES = 1 << 25
FINDINGS = "array<struct<kind: string, start: int, end: int>>"


class Rule(NamedTuple):
    """Leftmost non-overlapping matches of ``pattern`` whose ``group`` has ``least`` or more characters.

    ``hint`` is a pattern that every text with such a match contains; it is
    searched first, in linear time.
    """

    kind: str
    pattern: str
    group: int
    least: int
    hint: str
    any_case: bool = False


RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]""",
        any_case=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18, r"AKIA[A-Z0-9]{14}"),
    Rule("hex", r"[0-9a-f]+", 0, 16, r"[0-9a-f]{16}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----", 0, 1, r"PRIVATE KEY-----"),
    Rule("forge_token", r"gh[oprsu]_[A-Za-z0-9]+", 0, 40, r"gh[oprsu]_[A-Za-z0-9]{36}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]++\.[\w-]++\.[\w-]++", 0, 40, r"eyJ[0-9A-Za-z_-]+\.[0-9A-Za-z_-]"),
)
BASE_KINDS = ("assign", "access", "hex")


def rules_version(rules: tuple[Rule, ...]) -> str:
    """A name for the rules that changes with any of them."""
    return hashlib.sha256(repr([tuple(r) for r in rules]).encode()).hexdigest()[:16]


def find_spans(text: str, rules: tuple[Rule, ...]) -> list[tuple[int, int, int]]:
    """(start, rule number, end) of each match in code points, in that order."""
    found = []
    for number, rule in enumerate(rules):
        for m in re.finditer(rule.pattern, text, re.ASCII | re.IGNORECASE * rule.any_case):
            if m.end(rule.group) - m.start(rule.group) >= rule.least:
                found.append((m.start(), number, m.end()))
    return sorted(found)


def _scan(contents: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            spans: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            hinted: dict[int, list[int]] = {}
            for number, rule in enumerate(rules):
                for row in pc.indices_nonzero(pc.match_substring_regex(texts, rule.hint)).to_pylist():
                    hinted.setdefault(row, []).append(number)
            for row, numbers in hinted.items():
                found = find_spans(texts[row].as_py(), tuple(rules[n] for n in numbers))
                spans[row] = [{"kind": rules[numbers[n]].kind, "start": s, "end": e} for s, n, e in found]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("blob"), pa.array(spans, kind)], names=["blob", "spans"])

    return map_texts(contents, scan, f"blob string, spans {FINDINGS}")


def _ledger(spark, path: str, version: str) -> DataFrame:
    """Findings of one rule version; none if there is no ledger yet."""
    try:
        stored = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty_table(spark, f"blob string, spans {FINDINGS}")
    # A scan that was repeated after a failure may have stored a content twice.
    return stored.where(F.col("rules") == version).select("blob", "spans").dropDuplicates(["blob"])


def scan_versions(
    versions: DataFrame, ledger: str, path: str = "path", text: str = "text", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """Findings for every row of ``versions``: ``path``, ``blob`` and ``spans``.

    ``ledger`` is the folder of the ledger table; it is made at the first scan.
    ``spans`` is ordered by start, then by the order of the rules, in code
    points with the end exclusive.  A null text counts as empty.  Rows that
    repeat a path or a content each get their findings; null paths stay null.
    """
    spark = versions.sparkSession
    work = Work(spark, "secret-scan")
    version = rules_version(rules)
    texts = versions.select(F.col(path).alias("path"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = texts.withColumn("blob", F.sha2("text", 256))
    paths = work.keep(texts.select("path", "blob"))
    contents = paths.groupBy("blob").agg(F.min("path").alias("path"))
    unseen = work.keep(contents.join(_ledger(spark, ledger, version), "blob", "left_anti"))
    same = (texts["blob"] == unseen["blob"]) & texts["path"].eqNullSafe(unseen["path"])
    found = _scan(texts.join(broadcast_up_to(unseen, BROADCAST_BYTES, "blob"), same, "left_semi").select("blob", "text"), rules)
    found.withColumn("rules", F.lit(version)).write.mode("append").parquet(ledger)
    return paths.join(_ledger(spark, ledger, version), "blob").select(F.col("path").alias(path), "blob", "spans")


def spans_text(spans: Column, kinds: tuple[str, ...] | None = None) -> Column:
    """``kind:start:end`` of the spans, of all kinds or the given ones, joined by commas."""
    if kinds is not None:
        spans = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

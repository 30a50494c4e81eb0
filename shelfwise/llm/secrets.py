"""Finding secrets in a history of texts with a ledger of what was already scanned.

Every version of a text is addressed by the SHA-256 of its content (its blob).  The
ledger keeps, for each blob, the rules that have seen it, by name and version, and
what they found.  A scan reads only blobs with a rule that has not seen them, so a
copy, a renamed file or a rerun costs no scan, and a changed rule is run alone.
Each finding carries the version of its rule, so those of replaced or removed rules are
no longer reported.  Findings are joined back to every row that holds the blob.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import new_work_path


class Rule(NamedTuple):
    """Leftmost, non-overlapping matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    version: int
    pattern: str
    least: int
    group: int = 0
    flags: int = 0

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


# Kinds of secrets: assigned passwords and tokens, cloud access keys, long hex strings, private key blocks.
BASE_RULES = (
    Rule("assign", 1, r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         8, 2, re.IGNORECASE | re.ASCII),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 16),
    Rule("hex", 1, r"[0-9a-f]{32,}", 32),
)
RULES = (*BASE_RULES,
         Rule("private_key", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]+-----END [A-Z ]*PRIVATE KEY-----", 60))

LEDGER = "blob string, rules array<string>, findings array<struct<start: int, end: int, kind: string, version: int>>"
FOUND = "array<struct<start: int, rank: int, end: int, kind: string>>"


def _scanner(rules: tuple[Rule, ...]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = {r.key: (r, re.compile(r.pattern, r.flags)) for r in rules}
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()),
                                   ("version", pa.int32())]))
        for batch in batches:
            found = []
            for text, todo in zip(batch.column("text"), batch.column("todo").to_pylist()):
                text, spans = text.as_py(), []
                for rule, pattern in (compiled[k] for k in todo):
                    spans += [{"start": m.start(), "end": m.end(), "kind": rule.kind, "version": rule.version}
                              for m in pattern.finditer(text) if m.end(rule.group) - m.start(rule.group) >= rule.least]
                found.append(spans)
            yield pa.RecordBatch.from_arrays(
                [batch.column("blob"), batch.column("todo"), pa.array(found, kind)], names=["blob", "rules", "findings"])
    return scan


def blob_id(text: str = "text") -> Column:
    """Content address of a text; a null text counts as empty."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def update_ledger(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan every text of ``versions`` not yet scanned by each of ``rules`` and return the ledger.

    ``ledger`` is a folder of Parquet files to which findings are only ever
    appended; a first call creates it.
    """
    spark: SparkSession = versions.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    known = (spark.read.schema(LEDGER).parquet(ledger).groupBy("blob")
             .agg(F.flatten(F.collect_set("rules")).alias("known")))
    wanted = F.array(*[F.lit(r.key) for r in rules])
    blobs = (versions.select(blob_id().alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
             .groupBy("blob").agg(F.first("text").alias("text")))
    unseen = (blobs.join(known, "blob", "left")
              .withColumn("todo", F.array_except(wanted, F.coalesce("known", F.array().cast("array<string>"))))
              .where(F.size("todo") > 0).select("blob", "text", "todo"))
    unseen.mapInArrow(_scanner(rules), LEDGER).write.mode("append").parquet(ledger)
    return spark.read.schema(LEDGER).parquet(ledger)


def find_secrets(versions: DataFrame, ledger: str | None = None, rules: tuple[Rule, ...] = RULES,
                 into: str = "findings") -> DataFrame:
    """``versions`` with a column ``into``: its secrets as (start, rank, end, kind), by start and then rule.

    Positions are code points, ends exclusive; the rank is the rule's place in ``rules``.
    Only findings of exactly these rules are reported, whatever else the ledger holds.  A
    null or empty text has an empty list.  Repeated texts are scanned once and all get the
    findings.  Without a ``ledger`` folder a new one is made in the shared work folder.  A
    column of the same name as ``into`` is replaced; all others stay.
    """
    ledger = ledger or new_work_path(versions.sparkSession, "secret-ledger")
    current = ", ".join(f"'{r.key}'" for r in rules)
    ranked = F.expr(f"""transform(
        filter(findings, f -> array_contains(array({current}), concat(f.kind, '@', f.version))),
        f -> named_struct('start', f.start, 'rank', cast(array_position(array({current}), concat(f.kind, '@', f.version)) - 1 as int),
                          'end', f.end, 'kind', f.kind))""")
    found = (update_ledger(versions, ledger, rules).select(F.col("blob").alias("_blob"), ranked.alias("_found"))
             .where(F.size("_found") > 0).groupBy("_blob")
             .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("_found")))).alias("_found")))
    return (versions.drop(into).withColumn("_blob", blob_id()).join(found, "_blob", "left")
            .withColumn(into, F.coalesce("_found", F.array().cast(FOUND))).drop("_blob", "_found"))


def masked(text: str = "text", findings: str = "findings", mask: str = "[secret]") -> Column:
    """The text with every found span replaced by ``mask``; overlapping spans become one."""
    return F.expr(f"""
        case when size({findings}) = 0 then {text} else aggregate({findings},
            named_struct('out', '', 'at', 0),
            (a, f) -> named_struct(
                'out', case when f.start >= a.at and (a.at = 0 or f.start > a.at or a.out = '')
                            then concat(a.out, substring({text}, a.at + 1, f.start - a.at), '{mask}') else a.out end,
                'at', greatest(a.at, f.end)),
            a -> concat(a.out, substring({text}, a.at + 1))) end""")


def secret_report(documents: DataFrame, ledger: str | None = None) -> DataFrame:
    """Counts and digests of the secrets of each document, one row per row of ``documents``."""
    rows = find_secrets(documents.select("doc_id", "text"), ledger)
    base = ", ".join(f"'{r.kind}'" for r in BASE_RULES)
    joined = "array_join(transform({}, f -> concat_ws(':', f.kind, f.start, f.end)), ',')"
    return rows.select(
        "doc_id",
        *[F.expr(f"cast(size(filter(findings, f -> f.kind = '{r.kind}')) as bigint)").alias(f"n_{r.kind}")
          for r in BASE_RULES],
        F.sha2(F.expr(joined.format(f"filter(findings, f -> f.kind in ({base}))")), 256).alias("base_sha256"),
        F.expr(joined.format("findings")).alias("spans"))

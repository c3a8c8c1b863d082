"""Secret scanning over a ledger of text versions, each scanned once per rule version."""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.llm.exact_dedup import merge_runs
from turnout.llm.rows import stored, with_row_id
from turnout.llm.spans import SPANS, count_kind, span_list
from turnout.sources.tables import read_table, run_folder


@dataclass(frozen=True)
class Rule:
    """A kind of secret.  ``hint`` is a linear-time pattern that every text with a match has.

    A match counts if its ``group`` has ``least`` characters.  Raise ``version`` with any change,
    so that texts already in the ledger are scanned again for this rule alone.
    """

    kind: str
    pattern: str
    hint: str
    least: int
    group: int = 0
    version: int = 1


RULES = (
    Rule("assign", r"(?ai)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
                   r"([A-Za-z0-9+/_.=-]+)",
         r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]", least=6, group=2),
    Rule("access", r"AKIA[A-Z0-9]+", r"AKIA[A-Z0-9]{16}", least=20),
    Rule("hex", r"[0-9a-f]{24,}", r"[0-9a-f]{24}", least=24),
)

LEDGER = f"sha256 binary, rule string, version int, spans {SPANS}"


def _scanner(rules: tuple[Rule, ...]):
    """A column function (text, rule kinds) -> per rule its spans, in code points."""
    compiled = {r.kind: (r, re.compile(r.pattern)) for r in rules}

    @F.arrow_udf(f"array<struct<rule: string, version: int, spans: {SPANS}>>")
    def scan(text: pa.Array, kinds: pa.Array) -> pa.Array:
        wanted = kinds.to_pylist()
        out = [[{"rule": k, "version": compiled[k][0].version, "spans": []} for k in ks]
               for ks in wanted]
        for kind, (rule, pattern) in compiled.items():
            likely = pc.fill_null(pc.match_substring_regex(text, rule.hint), False)
            for i in pc.indices_nonzero(likely).to_pylist():
                for entry in (e for e in out[i] if e["rule"] == kind):
                    entry["spans"] = [
                        {"kind": kind, "start": m.start(), "end": m.end()}
                        for m in pattern.finditer(text[i].as_py())
                        if m.end(rule.group) - m.start(rule.group) >= rule.least]
        return pa.array(out, pa.list_(pa.struct([
            ("rule", pa.string()), ("version", pa.int32()),
            ("spans", pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()),
                                          ("end", pa.int64())])))])))

    return scan


def scan_versions(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES,
                  text: str = "text", path: str = "doc_id") -> DataFrame:
    """Secrets in every stored version of every path, scanning only what the ledger lacks.

    ``docs`` holds a row per version of a path.  A text is known by its SHA-256; of equal texts
    one is scanned.  Pairs of a text and a rule version that the ``ledger`` folder has are skipped
    and the others appended to it, so a later call with more history scans only what is new.
    Returns ``path`` and ``spans`` (kind, start, end in code points, by start, then in the order
    of the rules) per input row.  A null text counts as empty.  Texts keep their length; an empty
    table gives no rows.
    """
    spark = docs.sparkSession
    rows = with_row_id(docs)
    runs = rows.rdd.getNumPartitions()
    content = F.coalesce(F.col("doc")[text].cast("string"), F.lit(""))
    versions = stored(rows.select(
        F.col("doc")[path].alias("id"), "row", F.spark_partition_id().alias("run"),
        F.unhex(F.sha2(content, 256)).alias("digest")), "versions")
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    current = F.array(*(F.struct(F.lit(r.kind).alias("rule"), F.lit(r.version).alias("version"))
                        for r in rules))
    done = spark.read.schema(LEDGER).parquet(ledger)
    lacking = (
        merge_runs(versions, runs)
        .select(F.col("digest").alias("sha256"), F.col("keeper.row").alias("row"),
                F.explode(current).alias("wanted"))
        .select("sha256", "row", "wanted.*")
        .join(done.select("sha256", "rule", "version"), ["sha256", "rule", "version"], "left_anti")
        .groupBy("row", "sha256").agg(F.collect_list("rule").alias("rules")))
    found = rows.join(lacking.hint("shuffle_hash"), "row").select(
        "sha256", F.explode(_scanner(rules)(content, "rules")).alias("found"))
    found.select("sha256", "found.*").write.mode("append").parquet(ledger)

    order = F.create_map(*(F.lit(x) for i, r in enumerate(rules) for x in (r.kind, i)))
    findings = (
        spark.read.schema(LEDGER).parquet(ledger)
        .join(F.broadcast(spark.createDataFrame([(r.kind, r.version) for r in rules],
                                                "rule string, version int")), ["rule", "version"])
        .where(F.size("spans") > 0)
        .groupBy("sha256").agg(F.array_sort(F.flatten(F.collect_set(F.transform(
            "spans", lambda s: F.struct(s["start"].alias("start"), order[s["kind"]].alias("order"),
                                        s["end"].alias("end"), s["kind"].alias("kind")))))
        ).alias("spans")))
    findings = stored(findings, "findings")
    return versions.join(findings, versions["digest"] == findings["sha256"], "left").select(
        F.col("id").alias("path"), F.coalesce(F.transform("spans", lambda s: F.struct(
            s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))),
            F.array().cast(SPANS)).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, the spans and a digest of them."""
    found = scan_versions(read_table(spark, data_dir, "documents"),
                          run_folder(spark, "secret_ledger"))
    spans = span_list(F.col("spans"))
    return found.select(F.col("path").alias("doc_id"),
                        *(count_kind(F.col("spans"), r.kind).alias(f"n_{r.kind}") for r in RULES),
                        F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))

"""Secrets in versioned texts, scanned once per distinct content.

A ledger in shared storage records which contents (by SHA-256) were scanned with which rule
versions, and what was found. A run scans only pairs that the ledger lacks: a text that
returns under another path or in a later version costs nothing, and raising one rule's
version rescans with that rule alone. Findings are then joined back to all paths. Texts are
scanned with Spark's own expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotehouse.llm.staging import stage, stage_path
from quotehouse.session import path_exists, read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of `pattern` whose `group` has at least `least` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


# Matches are leftmost and don't overlap within a kind.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    # A run of 32 or more digits is always the whole of a longest run.
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----"),
    # Bounds keep the search linear in texts where a match could start at every character.
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,512}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", version=2),
    Rule("service_token", r"\b(?:gh[oprsu]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,})"),
    Rule("url_password", r"[a-z][a-z0-9+.-]{0,30}://[^\s/:@]+:[^\s/:@]+@", 0, 1, 2),
)
BASE_KINDS = ("assign", "access", "hex")

FINDINGS = "blob string, rule string, kind string, start long, end long"
SCANNED = "blob string, rules array<string>"


def _lengths(rule: Rule, text: Column) -> Column:
    """Per match: length of the text before it since the last match, of the match, and of its group."""
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    found = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), F.length)
    inner = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), F.length)
    return F.arrays_zip(gaps.alias("gap"), found.alias("found"), inner.alias("inner"))


def scan_texts(texts: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings in rows of blob, text and todo (the keys of the rules to apply)."""
    text = F.col("text")
    by_rule = F.filter(F.array(*[
        F.when(F.array_contains("todo", r.key) & text.rlike(r.pattern),
               F.struct(F.lit(r.key).alias("rule"), F.lit(r.kind).alias("kind"), F.lit(r.least).alias("least"),
                        _lengths(r, text).alias("spans"))) for r in rules]), lambda x: x.isNotNull())
    matches = texts.select("blob", F.explode(by_rule).alias("r")).select(
        "blob", "r.rule", "r.kind", "r.least", F.posexplode("r.spans").alias("n", "span")).where(
        "span.found is not null").distinct()
    so_far = Window.partitionBy("blob", "rule").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    return (matches.withColumn("end", F.sum(F.col("span.gap") + F.col("span.found")).over(so_far))
            .where("span.inner >= least")
            .select("blob", "rule", "kind", (F.col("end") - F.col("span.found")).alias("start"), "end"))


def update_ledger(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger lacks, and return the content of every version: path, blob.

    `versions` has path and text, one row per path and historical version; a null text counts
    as empty. Findings are stored before the scan is marked as done, so a run that stops in
    between is repeated without loss. The ledger folder is made when it is missing.
    """
    spark = versions.sparkSession
    versions = versions.select("path", F.coalesce("text", F.lit("")).alias("text")).withColumn("blob", F.sha2("text", 256))
    paths = stage(versions.select("path", "blob"), "contents")
    todo = paths.groupBy("blob").agg(F.min("path").alias("path"))
    every = F.array(*[F.lit(r.key) for r in rules])
    if path_exists(spark, f"{ledger}/scanned"):
        seen = (spark.read.schema(SCANNED).parquet(f"{ledger}/scanned").groupBy("blob")
                .agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen")))
        todo = todo.join(seen, "blob", "left").withColumn(
            "todo", F.array_except(every, F.coalesce("seen", F.array().cast("array<string>")))).drop("seen")
    else:
        todo = todo.withColumn("todo", every)
    todo = stage(todo.where("size(todo) > 0"), "unseen")
    # One version of each unseen content is enough. Texts stream past a hash table of the paths.
    one = todo.select(F.col("blob").alias("wanted"), F.col("path").alias("at"), "todo").hint("shuffle_hash")
    texts = versions.join(one, F.col("path").eqNullSafe(F.col("at")) & (F.col("blob") == F.col("wanted")))
    scan_texts(texts.select("blob", "text", "todo"), rules).write.mode("append").parquet(f"{ledger}/findings")
    todo.select("blob", F.col("todo").alias("rules")).write.mode("append").parquet(f"{ledger}/scanned")
    return paths


def read_findings(spark: SparkSession, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All stored findings of the current rule versions."""
    return (spark.read.schema(FINDINGS).parquet(f"{ledger}/findings")
            .where(F.col("rule").isin([r.key for r in rules])).distinct())


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the base kinds, a digest of their spans, all spans."""
    docs = read_table(spark, tables_dir, "documents").select(F.col("doc_id").alias("path"), "text")
    ledger = stage_path(spark, "secrets")
    paths = update_ledger(docs, ledger)
    number = F.create_map(*[F.lit(x) for i, r in enumerate(RULES) for x in (r.kind, i)])
    found = read_findings(spark, ledger).groupBy("blob").agg(F.array_sort(F.collect_list(
        F.struct("start", number[F.col("kind")].alias("number"), "end", "kind"))).alias("found"))
    none = F.array().cast(found.schema["found"].dataType)
    rows = paths.join(found, "blob", "left").withColumn("found", F.coalesce("found", none))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return rows.select(F.col("path").alias("doc_id"), *map(count, BASE_KINDS),
                       F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans"))

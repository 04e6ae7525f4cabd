"""Secret scanning with an incremental ledger of text blobs.

Every version of a text is addressed by the SHA-256 of its content. A ledger
remembers which rules have seen which blob, so a run scans only the pairs of
blob and rule version it has not met, and joins findings back to every path
(document id, file name, revision) that holds the blob.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.shared import count_kind, span_list, table
from tidewater.session import scratch_path


class Rule(NamedTuple):
    """One kind of secret. A match counts if ``group`` has ``least`` characters.

    Raise ``version`` whenever the rule changes: blobs are then scanned again,
    by this rule alone.
    """

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 0
    flags: int = re.ASCII

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = (
    Rule("assign", 1, r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6,
         re.ASCII | re.IGNORECASE),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 20),
    # A run of fewer digits never counts, so the pattern asks for the length at once.
    Rule("hex", 1, r"[0-9a-f]{24,}"),
)
RULES = BASE_RULES + (
    Rule("private_key", 1, r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("forge_token", 1, r"gh[opsu]_[A-Za-z0-9]{36,}"),
)
SPANS = "array<struct<kind:string,start:int,end:int>>"


def address(text: Column) -> Column:
    """Content address of a text; a null text is an empty one."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def find_secrets(rules: tuple[Rule, ...]):
    """A function of (text, rule names) that returns the spans these rules find."""
    @F.pandas_udf(SPANS)
    def scan(texts: pd.Series, names: pd.Series) -> pd.Series:
        compiled = {r.name: (r, re.compile(r.pattern, r.flags)) for r in rules}
        found = []
        for text, todo in zip(texts, names):
            spans = []
            for name in todo:
                rule, pattern = compiled[name]
                spans += [{"kind": rule.kind, "start": m.start(), "end": m.end()} for m in pattern.finditer(text)
                          if m.end(rule.group) - m.start(rule.group) >= rule.least]
            found.append(spans)
        return pd.Series(found, dtype=object)
    return scan


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at ``path``, empty if nothing was scanned yet: (blob, rules, spans)."""
    schema = f"blob string, rules array<string>, spans {SPANS}"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def scan_unseen(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Scan the blobs of ``versions.text`` that some rule has not seen; append to the ledger.

    A blob held by many versions is scanned once. Spark commits the appended
    files together, so a run that fails leaves the ledger as it was.
    """
    spark = versions.sparkSession
    names = F.array(*(F.lit(r.name) for r in rules))
    text = F.coalesce("text", F.lit(""))
    blobs = versions.select(address(F.col("text")).alias("blob"), text.alias("text")).dropDuplicates(["blob"])
    seen = read_ledger(spark, ledger).select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
    todo = blobs.join(seen, "blob", "left").select(
        "blob", "text", F.array_except(names, F.coalesce("seen", F.array().cast("array<string>"))).alias("rules"))
    todo = todo.where(F.size("rules") > 0)
    todo.select("blob", "rules", find_secrets(rules)("text", "rules").alias("spans")).write.mode("append").parquet(ledger)


def blob_findings(spark: SparkSession, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(blob, spans) of each blob in which a rule of the current versions found something."""
    kinds = F.array(*(F.lit(r.name) for r in rules))
    rows = read_ledger(spark, ledger).where(F.size("spans") > 0)
    # A ledger row may hold findings of several rules, some of them since replaced.
    current = F.filter("spans", lambda s: F.exists(F.array_intersect("rules", kinds), lambda r: F.split_part(r, F.lit("@"), F.lit(1)) == s["kind"]))
    return (rows.select("blob", F.explode(current).alias("span")).groupBy("blob")
            .agg(F.sort_array(F.collect_set("span")).alias("spans")))


def scan_secrets(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All columns of ``versions`` but the text, with ``blob`` and ``spans``.

    ``spans`` lists kind, start and end (code points, end exclusive) of every
    secret in the text, and is empty where there is none. Null texts are empty,
    repeated rows stay, an empty table gives an empty result.
    """
    scan_unseen(versions, ledger, rules)
    keys = F.struct(*(c for c in versions.columns if c != "text"))
    paths = versions.select(keys.alias("path"), address(F.col("text")).alias("blob"))
    return (paths.join(blob_findings(versions.sparkSession, ledger, rules), "blob", "left")
            .select("path.*", "blob", F.coalesce("spans", F.array().cast(SPANS)).alias("spans")))


def redact(docs: DataFrame, ledger: str, mark: str = "[redacted]", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mark``; other columns stay.

    Overlapping secrets become one mark. ``n_chars``, where present, follows the text.
    """
    scan_unseen(docs, ledger, rules)

    @F.pandas_udf("string")
    def without(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, found in zip(texts, spans):
            parts, at = [], 0
            for s in sorted(found, key=lambda s: s["start"]):
                if s["start"] >= at:
                    parts += [text[at:s["start"]], mark]
                at = max(at, s["end"])
            out.append("".join(parts) + text[at:])
        return pd.Series(out, dtype=object)

    rows = docs.select(F.struct("*").alias("doc"), address(F.col("text")).alias("blob"))
    found = blob_findings(docs.sparkSession, ledger, rules)
    clean = rows.join(found, "blob", "left_anti").select("doc.*")
    dirty = rows.join(found, "blob").select("doc.*", F.col("spans").alias("__spans"))
    dirty = dirty.withColumn("text", without("text", "__spans")).drop("__spans")
    if "n_chars" in docs.columns:
        dirty = dirty.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.unionByName(dirty.select(docs.columns))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the base kinds, and all spans as text."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = scan_secrets(docs, scratch_path(spark, "secret-ledger"))
    base = [r.kind for r in BASE_RULES]
    return found.select(
        "doc_id",
        *(count_kind(F.col("spans"), k).alias(f"n_{k}") for k in base),
        F.sha2(span_list(F.col("spans"), base, kind_first=False), 256).alias("base_sha256"),
        span_list(F.col("spans"), [r.kind for r in RULES], kind_first=False).alias("spans"))

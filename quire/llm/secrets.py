"""Secret scans over an incremental ledger of blobs.

Versions of files repeat each other, so texts are addressed by their content.
The ledger remembers which blobs were scanned under which version of the
rules.  A scan looks only at pairs not yet in it, and every finding is joined
back to all paths that hold the blob.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.columns import find_spans, text_of
from quire.llm.scratch import new_folder
from quire.sources.sinks import path_exists
from quire.sources.tables import read_table

#: Raise it with every change to the patterns; blobs are then scanned anew.
RULES_VERSION = 1

ASSIGN = (r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*+[:=]\x20*+[\"']?"
          r"[A-Za-z0-9+/_.=-]++")
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"[0-9a-f]{24,}+"
PRIVATE_KEY = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
SIGNED_TOKEN = r"\beyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+"

KINDS = ("assign", "access", "hex")
EXTRA_KINDS = ("private_key", "signed_token")
FINDINGS = "array<struct<start:bigint,rank:int,end:bigint,kind:string>>"


def _long_value(s: Column) -> Column:
    """True when what follows the sign, blanks and quote has six characters or more."""
    return s["found"].rlike(r"^[A-Za-z_]++[\"']?\x20*+[:=]\x20*+[\"']?[A-Za-z0-9+/_.=-]{6}")


def secret_spans(text: Column) -> Column:
    """All findings of a text by start, then kind; positions in code points, the end exclusive."""
    found = {
        "assign": F.filter(find_spans(text, ASSIGN), _long_value),
        "access": find_spans(text, ACCESS),
        "hex": find_spans(text, HEX),
        "private_key": find_spans(text, PRIVATE_KEY),
        "signed_token": find_spans(text, SIGNED_TOKEN),
    }

    def ranked(i: int, kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.lit(i).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")))
    rows = [ranked(i, kind, spans) for i, (kind, spans) in enumerate(found.items())]
    return F.sort_array(F.flatten(F.array(*rows))).cast(FINDINGS)


def scan_versions(versions: DataFrame, ledger: str, rules_version: int = RULES_VERSION) -> DataFrame:
    """Scan ``versions(path_id, text)`` and return ``(path_id, blob, findings)`` for every row.

    ``ledger`` is a folder that grows by one entry for each blob and version of
    the rules; blobs already there are not scanned again.  Only texts that are
    scanned move between tasks, once each.  A null text is the empty blob.
    Repeated rows give repeated results and may each be scanned; rows with a null path are left out.
    """
    spark = versions.sparkSession
    versions = versions.filter(F.col("path_id").isNotNull())
    blobs = versions.select("path_id", F.sha2(text_of(), 256).alias("blob"))
    unseen = blobs.groupBy("blob").agg(F.min("path_id").alias("path_id"))
    if path_exists(spark, ledger):
        seen = spark.read.parquet(ledger).filter(F.col("rules_version") == rules_version).select("blob")
        unseen = unseen.join(seen, "blob", "left_anti")
    first = versions.select("path_id", text_of().alias("text")).join(unseen, "path_id")
    # A path may hold several versions, so the text must be the one that was addressed.
    scanned = (first.filter(F.sha2("text", 256) == F.col("blob"))
               .select("blob", F.lit(rules_version).alias("rules_version"), secret_spans(F.col("text")).alias("findings")))
    scanned.write.mode("append").parquet(ledger)
    known = (spark.read.schema(f"blob string, rules_version int, findings {FINDINGS}").parquet(ledger)
             .filter((F.col("rules_version") == rules_version) & (F.size("findings") > 0))
             .groupBy("blob").agg(F.max("findings").alias("findings")))
    return (blobs.join(known, "blob", "left")
            .select("path_id", "blob", F.coalesce("findings", F.array().cast(FINDINGS)).alias("findings")))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, from a first scan into a new ledger."""
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").alias("path_id"), "text")
    found = scan_versions(docs, new_folder(spark, "secret-ledger"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("findings", lambda s: s["rank"] < len(KINDS))
    return found.select(
        F.col("path_id").alias("doc_id"),
        *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("findings")).alias("spans"))

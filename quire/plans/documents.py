"""Document jobs: flatten, number, page, profile and audit built books."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.board import with_first_move_piece
from quire.operators import audit as A
from quire.operators import profile as P
from quire.operators import upkeep as U
from quire.operators.enrich import solver_side
from quire.plans.catalog import catalog
from quire.session import materialize
from quire.sources import documents as DOC
from quire.sources import rendered as REN
from quire.sources.tables import read_table

DRAFT_CHAPTERS = 2
DRAFT_PAGES = 1


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed book documents, hash-partitioned by ``doc_id``.

    Documents are few and large, so a handful of files can hold all of them;
    spreading them by key before parsing lets every task share the JSON and
    chess work, and the per-document aggregations that follow keep that
    partitioning.
    """
    return DOC.parse_documents(read_table(spark, data_dir, "book_documents").repartition("doc_id"))


def rendered(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rendered_books")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_configs")


def read_book_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return DOC.book_entries(documents(spark, data_dir)).select(
        "doc_id", "chapter_num", "chapter_pos", "chapter_title", "puzzle_id", "fen", "moves", "rating",
        "nb_plays", "popularity", "opening_tags", "side_to_move", "first_move_piece", "display_fen")


def document_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book documents that share puzzles, to see before they are sold side by side."""
    return U.document_overlap(DOC.book_entries(documents(spark, data_dir)))


def stale_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values in book documents that the current catalog no longer backs, to mend before a reprint."""
    current = with_first_move_piece(catalog(spark, data_dir)).withColumn("side_to_move", solver_side("fen"))
    return U.stale_entries(DOC.book_entries(documents(spark, data_dir)), current)


def display_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    return DOC.display_numbering(documents(spark, data_dir))


def paginate(spark: SparkSession, data_dir: str) -> DataFrame:
    return DOC.paginate(documents(spark, data_dir))


def draft_limits(spark: SparkSession, data_dir: str, chapters: int = DRAFT_CHAPTERS,
                 pages: int = DRAFT_PAGES) -> DataFrame:
    return DOC.draft_limits(documents(spark, data_dir), chapters, pages)


def export_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return DOC.manifest(documents(spark, data_dir))


def scan_rendered_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return REN.scan_cells(rendered(spark, data_dir))


def chapter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.chapter_summary(documents(spark, data_dir))


def chapter_piece_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.chapter_piece_mix(DOC.book_entries(documents(spark, data_dir)))


def side_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = documents(spark, data_dir)
    return P.side_distribution(docs, DOC.book_entries(docs))


def piece_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.piece_distribution(DOC.book_entries(documents(spark, data_dir)))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.rating_histogram(DOC.book_entries(documents(spark, data_dir)))


def top_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = documents(spark, data_dir)
    return P.top_openings(docs, DOC.book_entries(docs), DOC.manifest(docs))


def _joined(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.documents_with_requests(documents(spark, data_dir), requests(spark, data_dir))


def audit_book_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.book_quota(_joined(spark, data_dir))


def audit_chapter_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.chapter_quota(_joined(spark, data_dir))


def audit_set_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.set_shortfall(_joined(spark, data_dir))


def audit_piece_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.piece_quota(_joined(spark, data_dir))


def audit_declared_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.declared_total(documents(spark, data_dir), rendered(spark, data_dir))


def audit_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.duplicate_ids(DOC.manifest(documents(spark, data_dir)),
                           REN.scan_cells(rendered(spark, data_dir)))


def audit_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.sequence(REN.scan_cells(rendered(spark, data_dir)))


def audit_render_order(spark: SparkSession, data_dir: str) -> DataFrame:
    ren = rendered(spark, data_dir)
    return A.render_order_mismatches(ren, DOC.display_numbering(documents(spark, data_dir)),
                                     REN.scan_cells(ren))


def display_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.display_id_gaps(rendered(spark, data_dir), documents(spark, data_dir))


def audit_illegal_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return REN.illegal_lines(rendered(spark, data_dir))


def document_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The failures of every check, one row per document."""
    return A.document_checks(documents(spark, data_dir), rendered(spark, data_dir), requests(spark, data_dir))


def audit_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.verdict(document_checks(spark, data_dir))


def inspect_book(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.inspect(document_checks(spark, data_dir))


def render_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every printed cell: page, slot, the position shown and the typeset solution."""
    from quire.operators import replay as R
    from quire.functions.text import tokens
    docs = documents(spark, data_dir)
    pages = DOC.paginate(docs)
    entries = DOC.printed_entries(docs).select(
        "doc_id", "display_id", "chapter_title",
        F.coalesce(F.nullif(F.col("display_fen"), F.lit("")), F.col("fen")).alias("start_fen"),
        F.filter(F.coalesce("moves", F.array().cast("array<string>")), lambda _, i: i > 0).alias("line"))
    replayed = R.replay(entries.withColumn("start_fen", F.coalesce("start_fen", F.lit(""))))
    turn = F.when(F.get(tokens("start_fen"), 1) == "b", F.lit("b")).otherwise(F.lit("w"))
    text = R.solution_text(replayed.withColumn("turn", turn), side_col="turn")
    return (pages.join(text.select("doc_id", "display_id", "chapter_title", F.col("start_fen").alias("position"),
                                   F.col("text_figurine").alias("solution")), ["doc_id", "display_id"])
            .select("doc_id", "display_id", "chapter_num", "chapter_title", "section", "page_idx", "slot",
                    "page_fill", "is_last", "position", "solution"))


class InspectionFailed(RuntimeError):
    """At least one document failed a check; the written tables say which."""


def inspect_books(spark: SparkSession, data_dir: str, out_dir: str, fail: bool = True) -> DataFrame:
    """Audit every document and write what the audit found, then give the verdicts.

    Writes, each published atomically under ``out_dir``: ``checks`` (doc_id,
    check, passed, failures, detail), ``profiles/<name>`` for the six
    per-document profiles, ``manifests/doc_id=<id>/`` as tab-separated files
    and ``verdicts``.  The failures are counted once for both tables.  With ``fail`` the call raises
    ``InspectionFailed`` when any document fails, after everything is written.
    """
    from quire.sources.sinks import publish
    base = out_dir.rstrip("/")
    docs, counted = documents(spark, data_dir), materialize(document_checks(spark, data_dir))
    checks = A.verdict(counted).withColumn(
        "detail", F.when(F.col("passed"), F.lit("ok"))
        .otherwise(F.format_string("%d finding(s)", F.col("failures"))))
    publish(checks, f"{base}/checks")
    entries = DOC.book_entries(docs)
    manifest_rows = DOC.manifest(docs)
    profiles = {
        "chapter_summary": P.chapter_summary(docs),
        "chapter_piece_mix": P.chapter_piece_mix(entries),
        "side_distribution": P.side_distribution(docs, entries),
        "piece_distribution": P.piece_distribution(entries),
        "rating_histogram": P.rating_histogram(entries),
        "top_openings": P.top_openings(docs, entries, manifest_rows),
    }
    for name, table in profiles.items():
        publish(table, f"{base}/profiles/{name}")
    DOC.write_manifests(manifest_rows, f"{base}/manifests")
    publish(A.inspect(counted), f"{base}/verdicts")
    verdicts = spark.read.parquet(f"{base}/verdicts")
    if fail:
        failed = verdicts.filter(~F.col("passed")).count()
        if failed:
            raise InspectionFailed(f"{failed} document(s) failed; see {base}/checks")
    return verdicts

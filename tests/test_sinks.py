"""Writers: atomic publishing, the strict load, book documents, inspection and snapshots."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quire.operators import enrich as E
from quire.plans import books, catalog, documents
from quire.sources import documents as DOC
from quire.sources import sinks
from quire.sources.dump import LoadRefused, load_catalog
from quire.sources.sinks import TargetExists, publish

from helpers import rows_of


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="quire-sink-")


def test_publish_refuses_an_existing_target(spark):
    target = os.path.join(_fresh(), "t")
    df = spark.range(5)
    publish(df, target)
    with pytest.raises(TargetExists):
        publish(spark.range(7), target)
    assert spark.read.parquet(target).count() == 5
    publish(spark.range(7), target, replace=True)
    assert spark.read.parquet(target).count() == 7


def test_strict_load_refuses_a_dirty_export_and_writes_nothing(spark, small_dir):
    out = _fresh()
    dump = spark.read.parquet(os.path.join(small_dir, "puzzle_dump.parquet"))
    with pytest.raises(LoadRefused):
        load_catalog(dump, out)
    assert os.listdir(out) == []


def test_strict_load_writes_puzzles_and_tags_of_a_clean_export(spark, small_dir):
    out = _fresh()
    dump = spark.read.parquet(os.path.join(small_dir, "puzzle_dump.parquet"))
    lines = dump.groupBy("PuzzleId").count().filter("count = 1").select("PuzzleId")
    clean = (dump.join(lines, "PuzzleId", "left_semi")
             .filter(F.length(F.trim("Rating")) > 0)
             .filter(F.col("Rating").rlike(r"^\s*[+-]?[0-9.]+\s*$"))
             .filter(F.coalesce(F.col("NbPlays"), F.lit("")).rlike(r"^(\s*[+-]?[0-9.]+\s*)?$"))
             .filter(F.coalesce(F.col("Popularity"), F.lit("")).rlike(r"^(\s*[+-]?[0-9.]+\s*)?$"))
             .filter(F.coalesce(F.col("RatingDeviation"), F.lit("")).rlike(r"^(\s*[+-]?[0-9.]+\s*)?$")))
    counts = load_catalog(clean, out)
    puzzles = spark.read.parquet(os.path.join(out, "puzzles"))
    tags = spark.read.parquet(os.path.join(out, "puzzle_themes"))
    assert puzzles.count() == counts["puzzles"] == clean.count()
    assert tags.count() == puzzles.join(catalog.catalog(spark, small_dir), "puzzle_id").select(
        F.explode("tags")).count()


def test_written_books_read_back_as_the_selection(spark, small_dir):
    out = os.path.join(_fresh(), "books")
    books.write_books(spark, small_dir, out)
    written = spark.read.text(out).select(
        F.col("book_id").cast("bigint").alias("book_id"), F.col("value").alias("doc_text"))
    assert written.groupBy("book_id").count().filter("count > 1").count() == 0
    first = json.loads(written.first()["doc_text"])
    assert {"title", "total_puzzle_count", "chapters"} <= set(first)
    docs = DOC.parse_documents(written.withColumn("doc_id", F.col("book_id")))
    read_back = DOC.book_entries(docs).select(
        F.col("doc_id").alias("book_id"), "chapter_num", "chapter_pos", "puzzle_id")
    picks = books.select_book(spark, small_dir).select("book_id", "chapter_num", "chapter_pos", "puzzle_id")
    assert rows_of(read_back) == rows_of(picks)


def test_inspection_writes_its_tables_and_fails_on_faulty_documents(spark, small_dir):
    out = os.path.join(_fresh(), "inspection")
    with pytest.raises(documents.InspectionFailed):
        documents.inspect_books(spark, small_dir, out)
    for name in ("checks", "verdicts", "manifests", "profiles/chapter_summary", "profiles/top_openings"):
        assert os.path.isdir(os.path.join(out, name)), name
    verdicts = spark.read.parquet(os.path.join(out, "verdicts"))
    assert rows_of(verdicts) == rows_of(documents.inspect_book(spark, small_dir))
    checks = spark.read.parquet(os.path.join(out, "checks"))
    assert set(checks.columns) >= {"doc_id", "check", "passed", "detail"}
    manifest = spark.read.csv(os.path.join(out, "manifests"), sep="\t", header=True)
    assert manifest.count() == documents.export_manifest(spark, small_dir).count()


def test_resumed_snapshot_is_whole_and_a_second_run_changes_nothing(spark, small_dir):
    base = _fresh()
    enriched = catalog.enriched_catalog(spark, small_dir).select(
        "puzzle_id", "fen", "moves", "side_to_move", "first_move_piece", "display_fen", "display_error")
    # A made-up stop part-way: every third puzzle lost its side and piece, every fifth its position.
    h = F.pmod(F.hash("puzzle_id"), F.lit(15))
    stopped = enriched.select(
        "puzzle_id", "fen", "moves",
        F.when(h % 3 == 0, F.lit(None)).otherwise(F.col("side_to_move")).cast("string").alias("side_to_move"),
        F.when(h % 3 == 0, F.lit(None)).otherwise(F.col("first_move_piece")).cast("string")
        .alias("first_move_piece"),
        F.when(h % 5 == 0, F.lit(None)).otherwise(F.col("display_fen")).cast("string").alias("display_fen"),
        F.when(h % 5 == 0, F.lit(None)).otherwise(F.col("display_error")).cast("boolean").alias("display_error"))
    stopped.write.parquet(os.path.join(base, "snap0"))
    catalog.resume_snapshot(spark, os.path.join(base, "snap0"), os.path.join(base, "snap1"))
    catalog.resume_snapshot(spark, os.path.join(base, "snap1"), os.path.join(base, "snap2"))
    first = spark.read.parquet(os.path.join(base, "snap1"))
    second = spark.read.parquet(os.path.join(base, "snap2"))
    cols = ["puzzle_id", "side_to_move", "first_move_piece", "display_fen", "display_error"]
    assert rows_of(first, cols) == rows_of(enriched, cols)
    assert rows_of(second, cols) == rows_of(first, cols)
    with pytest.raises(ValueError):
        catalog.resume_snapshot(spark, os.path.join(base, "snap1"), os.path.join(base, "snap1"))


def test_resume_keeps_values_already_written(spark):
    # A made-up snapshot row whose stored piece differs from what the position gives.
    snap = spark.createDataFrame(
        [("a1", "4k3/8/8/8/8/8/8/4K2R w K - 0 1", "e1g1 e8d8", "w", "Q", None, None),
         ("b2", "4k3/8/8/8/8/8/8/4K2R w K - 0 1", "e1g1 e8d8", None, None, "x", False)],
        "puzzle_id string, fen string, moves string, side_to_move string, first_move_piece string, "
        "display_fen string, display_error boolean")
    out = {r["puzzle_id"]: r for r in E.resume_enrichment(snap).collect()}
    assert out["a1"]["first_move_piece"] == "Q"
    assert out["a1"]["display_fen"] == "4k3/8/8/8/8/8/8/5RK1 b - - 1 1"
    assert out["b2"]["display_fen"] == "x"
    assert out["b2"]["side_to_move"] == "b"
    assert out["b2"]["first_move_piece"] == "K"


def test_every_book_reads_back_as_selected(spark, small_dir):
    rows = books.book_roundtrip(spark, small_dir)
    assert rows.filter("NOT agrees").count() == 0
    key = ["book_id", "puzzle_id", "chapter_num", "chapter_pos"]
    assert rows_of(rows.select(*key)) == rows_of(books.select_book(spark, small_dir).select(*key))


def test_a_fault_in_the_written_files_shows(spark, small_dir, monkeypatch):
    write = sinks.write_documents
    # Made-up fault: the writer garbles every rating.
    monkeypatch.setattr(sinks, "write_documents", lambda docs, out: write(
        docs.withColumn("doc_text", F.regexp_replace("doc_text", '"rating":[0-9]+', '"rating":1')), out))
    rows = books.book_roundtrip(spark, small_dir)
    assert rows.count() > 0 and rows.filter("agrees").count() == 0


def test_export_csv_reads_back_as_the_table(spark, small_dir):
    from quire.sources.dump import RAW_COLUMNS, read_export_csv, typed_lines
    out = os.path.join(_fresh(), "export")
    dump = spark.read.parquet(os.path.join(small_dir, "puzzle_dump.parquet"))
    # Columns written in another order: the reader picks them by header name.
    dump.select(*reversed(RAW_COLUMNS)).write.csv(out, header=True, escape='"', quoteAll=True)
    read = read_export_csv(spark, out)
    assert read.columns == RAW_COLUMNS
    cols = ["puzzle_id", "fen", "moves", "move_count", "rating", "rating_deviation", "popularity", "nb_plays",
            "game_url", "opening_tags"]
    assert rows_of(typed_lines(read), cols) == rows_of(typed_lines(dump), cols)


def test_selection_runs_from_the_written_theme_rows(spark, small_dir):
    from quire.operators import select as S
    from quire.sources.dump import write_theme_rows
    out = os.path.join(_fresh(), "theme_rows")
    write_theme_rows(books.selectable_rows(spark, small_dir), out)
    table = spark.read.parquet(out)
    picked = S.select_books(table, books.specs(spark, small_dir))["picks"]
    cols = ["book_id", "chapter_num", "chapter_pos", "set_index", "set_rank", "puzzle_id"]
    assert rows_of(picked, cols) == rows_of(books.select_book(spark, small_dir), cols)
    filtered = table.filter(F.col("theme").isin("mateIn1", "fork"))
    scan = filtered._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert "theme" in scan.partitionFilters().toString()


def test_puzzles_travel_once_and_not_once_for_each_tag(spark, small_dir, monkeypatch):
    from quire.sources.dump import write_theme_rows
    written, publish_whole = [], sinks.publish
    monkeypatch.setattr(sinks, "publish", lambda df, *args, **more: written.append(df) or publish_whole(df, *args, **more))
    base, puzzles = _fresh(), books.selectable_puzzles(spark, small_dir)
    tables = [spark.read.parquet(write_theme_rows(rows, os.path.join(base, name)))
              for name, rows in (("puzzles", puzzles), ("rows", books.selectable_rows(spark, small_dir)))]
    assert rows_of(tables[0], sorted(tables[0].columns)) == rows_of(tables[1], sorted(tables[1].columns))
    plan = written[0]._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("RepartitionByExpression")


def test_enriched_snapshot_and_theme_table_report_what_they_wrote(spark, small_dir):
    base = _fresh()
    progress = {r["stage"]: r for r in catalog.write_enriched(spark, small_dir, os.path.join(base, "enriched"))
                .collect()}
    expected = {r["stage"]: r for r in catalog.enrichment_progress(spark, small_dir).collect()}
    assert progress == expected
    with pytest.raises(TargetExists):
        catalog.write_enriched(spark, small_dir, os.path.join(base, "enriched"))
    counts = catalog.write_theme_table(spark, small_dir, os.path.join(base, "themes")).first()
    want = catalog.catalog_counts(spark, small_dir).first()
    assert counts["tag_rows"] == counts["theme_rows"] == want["theme_rows"]
    assert counts["distinct_themes"] == want["distinct_themes"]
    assert counts["puzzles"] == want["puzzles"] - want["untagged"]


def test_one_manifest_file_per_document_with_a_header(spark, small_dir):
    out = os.path.join(_fresh(), "manifests")
    rows = documents.export_manifest(spark, small_dir)
    DOC.write_manifests(rows, out)
    folders = sorted(d for d in os.listdir(out) if d.startswith("doc_id="))
    assert len(folders) == rows.select("doc_id").distinct().count()
    for folder in folders:
        files = [f for f in os.listdir(os.path.join(out, folder)) if f.endswith(".csv")]
        assert len(files) == 1, folder
        with open(os.path.join(out, folder, files[0]), encoding="utf-8") as fh:
            header = fh.readline().rstrip("\n").split("\t")
            body = [line.rstrip("\n").split("\t") for line in fh]
        assert header[:3] == ["chapter_num", "chapter_title", "puzzle_num"]
        numbers = [int(r[2]) for r in body]
        assert numbers == sorted(numbers) == list(range(1, len(numbers) + 1))


def test_a_cluster_needs_a_shared_checkpoint_folder():
    from types import SimpleNamespace
    from quire.session import ensure_checkpoint_dir
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default: default), sparkContext=context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(session)

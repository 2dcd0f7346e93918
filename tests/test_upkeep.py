"""Catalog refreshes and the filling of a backlog of requests."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from quire.operators import select as S
from quire.operators import upkeep as U
from quire.plans import books, catalog
from quire.sources import configs as C
from quire.sources.tables import read_table
from helpers import rows_of


def test_refreshing_twice_changes_nothing(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="quire-refresh-"), "catalog")
    first = catalog.refresh_tables(spark, read_table(spark, small_dir, "catalog_snapshot"), small_dir, out)
    assert {r["status"] for r in first.select("status").distinct().collect()} == {"new", "same", "changed", "removed"}
    stored = spark.read.parquet(f"{out}/puzzles")
    assert stored.count() == catalog.catalog(spark, small_dir).count()
    assert rows_of(spark.read.parquet(f"{out}/theme_rows").select("puzzle_id", "theme")) == rows_of(
        catalog.explode_themes(spark, small_dir))
    again = catalog.refresh_tables(spark, stored, small_dir, out)
    assert again.filter("status != 'same'").count() == 0
    assert rows_of(again.drop("status")) == rows_of(first.filter("status != 'removed'").drop("status"))


def test_refresh_keeps_finished_enrichment_and_derives_the_rest(spark):
    # Made-up puzzles: one position with different stored values.
    fen, moves = "4k3/8/8/8/8/8/8/4K2R w K - 0 1", "e1g1 e8d8"
    shown = "4k3/8/8/8/8/8/8/5RK1 b - - 1 1"
    typed = "puzzle_id string, fen string, moves string, move_count long, rating long, rating_deviation long, " \
            "popularity long, nb_plays long, game_url string, opening_tags string"
    plain = [2, 1500, 80, 90, 10, "", ""]
    now = spark.createDataFrame([(i, fen, moves, *plain, ["mate"]) for i in "abcd"], typed + ", tags array<string>")
    stored = spark.createDataFrame([
        ("a", fen, moves, *plain, "w", "Q", None),
        ("b", fen, "e1g1", *plain, "w", "Q", "old"),
        ("c", fen, moves, *plain[:-1], None, None, "Q", "kept"),
        ("x", fen, moves, *plain, "w", "Q", None),
    ], typed + ", side_to_move string, first_move_piece string, display_fen string")
    got = {r["puzzle_id"]: (r["status"], r["side_to_move"], r["first_move_piece"], r["display_fen"], r["fen"])
           for r in U.refresh(stored, now).collect()}
    assert got == {"a": ("same", "w", "Q", shown, fen), "b": ("changed", "b", "K", shown, fen),
                   "c": ("changed", "b", "K", "kept", fen), "d": ("new", "b", "K", shown, fen),
                   "x": ("removed", None, None, None, None)}


def test_a_backlog_is_filled_as_each_request_alone(spark, small_dir):
    rows = books.selectable_rows(spark, small_dir)
    waiting = read_table(spark, small_dir, "request_backlog").withColumnRenamed("request_id", "book_id")
    # The same requests again under other ids must get the same puzzles.
    specs = C.resolve_specs(waiting.unionByName(waiting.withColumn("book_id", -F.col("book_id") - 1)))
    cols = [*S.SET_KEY, "chapter_pos", "set_rank", "puzzle_id"]
    many = rows_of(S.select_many(rows, specs)["picks"], cols)
    assert many == rows_of(S.select_books(rows, specs)["picks"], cols)
    assert many


def test_every_waiting_request_gets_a_document(spark, small_dir):
    out = tempfile.mkdtemp(prefix="quire-backlog-")
    table = books.write_theme_rows(books.selectable_rows(spark, small_dir), f"{out}/themes")
    waiting = read_table(spark, small_dir, "request_backlog").withColumnRenamed("request_id", "book_id")
    # A made-up request that nothing can fill.
    empty = spark.createDataFrame([(-1, '{"chapters": [{"title": "None", "sets": [{"themes": ["no such"], "count": 3}]}]}')],
                                  "book_id long, config_text string")
    asked = waiting.select("book_id", "config_text").unionByName(empty)
    picks = books.fill_requests(spark, table, asked, f"{out}/books")
    written = spark.read.text(f"{out}/books")
    assert written.count() == asked.count()
    total = written.select(F.get_json_object("value", "$.total_puzzle_count").cast("long").alias("n")).agg(F.sum("n")).first()[0]
    assert total == picks.count()


def test_more_sets_do_not_read_the_corpus_more_often(spark, small_dir):
    rows = {r.set_count: r for r in books.selection_scaling(spark, small_dir).collect()}
    assert {24, 46, 401} <= set(rows)
    assert {r.corpus_reads for r in rows.values()} == {1}
    waiting = spark.read.parquet(f"{small_dir}/request_backlog.parquet").withColumnRenamed("request_id", "book_id")
    specs, theme_rows = C.resolve_specs(waiting), books.selectable_rows(spark, small_dir)
    assert sum(r.requests for r in rows.values()) == waiting.count()
    assert sum(r.delivered for r in rows.values()) == S.select_books(theme_rows, specs).kept.count()

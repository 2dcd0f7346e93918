"""Book jobs: turn requests into selections, deliveries, totals and sections."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.board import with_first_move_piece
from quire.functions.text import tokens
from quire.operators import balance as BA
from quire.operators import enrich as E
from quire.operators import refill as R
from quire.operators import select as S
from quire.operators import themes as TH
from quire.plans.catalog import catalog, enriched_catalog
from quire.sources import configs as C
from quire.session import materialize, work_folder
from quire.sources.dump import write_theme_rows
from quire.sources.sinks import publish
from quire.sources.tables import read_table

PICK_COLUMNS = ["book_id", "chapter_num", "chapter_pos", "set_index", "set_rank", "puzzle_id",
                "side_to_move", "first_move_piece", "rating"]


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_configs")


def specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.resolve_specs(requests(spark, data_dir))


def selectable_puzzles(spark: SparkSession, data_dir: str, with_display: bool = False) -> DataFrame:
    """Puzzles with side, piece and the tag array, ready to be spread over their tags.

    The solver's side and first piece are column expressions, so matching
    runs without a Python pass over the corpus; the chess stage runs on the
    rows only when a chapter sort names the display position.  The rows are
    checkpointed once: the selection reads them from several branches, and
    reading a written table twice is cheaper than shuffling the export twice.
    """
    rows = with_first_move_piece(catalog(spark, data_dir)).withColumn("side_to_move", E.solver_side("fen"))
    if with_display:
        positioned = E.with_positions(rows, prefix="_p_")
        rows = (positioned.withColumn("display_fen", F.col("_p_display_fen"))
                .drop("_p_display_fen", "_p_display_error", "_p_first_move_piece"))
    else:
        rows = rows.withColumn("display_fen", F.lit(None).cast("string"))
    return materialize(rows)


def selectable_rows(spark: SparkSession, data_dir: str, with_display: bool = False) -> DataFrame:
    """Theme rows with side, piece and the tag array, ready for matching."""
    return TH.theme_rows(selectable_puzzles(spark, data_dir, with_display), keep_tags=True)


def selection(spark: SparkSession, data_dir: str) -> S.Selection:
    """Select all books; the resolved sets are written once, as facts, matching and chapters all read them."""
    wanted = materialize(specs(spark, data_dir))
    facts = S.spec_facts(wanted)
    return S.select_books(selectable_rows(spark, data_dir, facts.sorts_by_display), wanted, facts)


def resolve_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return specs(spark, data_dir)


def search_puzzles(spark: SparkSession, data_dir: str, themes=("mateIn2",), side="white",
                   rating=(1200, 1799), piece=None, mate_in=(), opening=None,
                   min_plays=1, min_popularity=0) -> DataFrame:
    """Theme rows passing one set's filters (defaults describe a typical drill set)."""
    spec = spark.createDataFrame(
        [(0, 1, 0, "search", list(themes), side, piece, opening, rating[0] if rating else None,
          rating[1] if rating else None, list(mate_in), None, min_plays, min_popularity,
          C.DEFAULT_SET_SORT, None)],
        "book_id bigint, chapter_num bigint, set_index bigint, chapter_title string, "
        "themes array<string>, side_raw string, piece_raw string, opening string, rating_lo bigint, "
        "rating_hi bigint, mate_in array<bigint>, count bigint, min_plays bigint, "
        "min_popularity bigint, set_sort string, chapter_sort string")
    return S.match_specs(selectable_rows(spark, data_dir), spec).select("theme", "puzzle_id")


def match_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection(spark, data_dir)["candidates"].select(
        F.col("s_book_id").alias("book_id"), F.col("s_chapter_num").alias("chapter_num"),
        F.col("s_set_index").alias("set_index"), "theme", "puzzle_id")


def top_k_per_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection(spark, data_dir)["top"].select(*S.SET_KEY, "set_rank", "puzzle_id", "theme")


def first_claim_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection(spark, data_dir)["kept"].select(*S.SET_KEY, "set_rank", "puzzle_id")


def chapter_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection(spark, data_dir)["picks"].select(
        "book_id", "chapter_num", "chapter_pos", "puzzle_id", "set_index")


def select_book(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection(spark, data_dir)["picks"].select(*PICK_COLUMNS)


def set_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    # Counting needs the kept picks only, not their order in the chapter.
    sel = selection(spark, data_dir)
    return S.set_deliveries(sel.specs, sel["kept"])


def top_up_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """The puzzles that complete every book that came out short, from the sets' own next-best matches."""
    sel = selection(spark, data_dir)
    return R.top_up(sel.rows, sel.specs, sel.kept)


def set_pool_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per set of every request: candidates available, distinct puzzles, delivered, and thin pools."""
    sel = selection(spark, data_dir)
    return S.set_pool_depth(sel.specs, sel["candidates"], sel["picks"])


def book_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    sel = selection(spark, data_dir)
    return S.book_totals(C.request_chapters(requests(spark, data_dir)), sel["kept"])


def side_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    sel = selection(spark, data_dir)
    return S.side_sections(sel["picks"], sel["facts"], S.chapter_flags(sel.specs))


def build_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested JSON document per request: chapters, side groups, deliveries and counts."""
    from quire.operators.book import book_documents
    sel = selection(spark, data_dir)
    cfg = requests(spark, data_dir)
    return book_documents(sel["picks"], C.request_books(cfg), C.request_chapters(cfg),
                          S.set_deliveries(sel.specs, sel["picks"]))


def fill_requests(spark: SparkSession, theme_table: str, requested: DataFrame, out_dir: str) -> DataFrame:
    """Fill requests ``(book_id, config_text)`` from a written theme table and write one document for each.

    The table is what ``write_theme_rows`` lays out, with the ``tags`` column.
    Returns the picks.
    """
    from quire.operators.book import book_documents
    from quire.sources.sinks import write_documents
    wanted = C.resolve_specs(requested)
    picks = S.select_many(spark.read.parquet(theme_table), wanted)["picks"]
    write_documents(book_documents(picks, C.request_books(requested), C.request_chapters(requested),
                                   S.set_deliveries(wanted, picks)), out_dir)
    return picks


def fill_request_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the enriched theme table once, then fill every waiting request from it in one job."""
    table = write_theme_rows(enriched_catalog(spark, data_dir), work_folder(spark, "theme-rows"))
    waiting = read_table(spark, data_dir, "request_backlog").withColumnRenamed("request_id", "book_id")
    return fill_requests(spark, table, waiting, work_folder(spark, "requested-books")).select(
        F.col("book_id").alias("request_id"), "puzzle_id", "chapter_num", "chapter_pos", "set_index", "set_rank")


def balance_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move quota that thin pools cannot supply within the chapters of all waiting requests, and write the requests anew."""
    waiting = read_table(spark, data_dir, "request_backlog").withColumnRenamed("request_id", "book_id")
    balanced = materialize(BA.balance(BA.set_pools(selectable_rows(spark, data_dir), materialize(C.resolve_specs(waiting)))))
    publish(BA.rewrite_requests(waiting, balanced).withColumnRenamed("book_id", "request_id"), work_folder(spark, "balanced-requests"))
    return balanced.withColumnRenamed("book_id", "request_id")


def selection_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the waiting requests group by group, by their number of sets, and measure each run.

    All groups read the same stored theme table, so the rows show what more
    sets cost: time for their matches, but no further reads of the corpus.
    Requests without any set are left out.
    """
    table = spark.read.parquet(write_theme_rows(selectable_puzzles(spark, data_dir), work_folder(spark, "theme-rows")))
    waiting = read_table(spark, data_dir, "request_backlog").withColumnRenamed("request_id", "book_id")
    wanted = C.resolve_specs(waiting)
    sized = materialize(wanted.join(wanted.groupBy("book_id").agg(F.count(F.lit(1)).alias("set_count")), "book_id"))
    groups = sized.groupBy("set_count").agg(F.count_distinct("book_id").alias("requests"),
                                            F.sum(F.greatest(F.coalesce("count", F.lit(0)), F.lit(0))).alias("requested"))
    measured = []
    for group in groups.orderBy("set_count").collect():
        begin = time.perf_counter()
        run = S.select_many(table, sized.filter(F.col("set_count") == group.set_count).drop("set_count"), one_read=True)
        delivered = run.picks.count()
        measured.append((*group, delivered, run.corpus_reads, time.perf_counter() - begin))
    return spark.createDataFrame(measured, "set_count bigint, requests bigint, requested bigint, delivered bigint, "
                                           "corpus_reads bigint, seconds double")


def book_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every request's document, read it back and hold it against the selection.

    One row per book and puzzle that either side has, with the values read
    back.  ``agrees`` also needs the chapter's declared counts, side groups and
    deliveries to be those of the selection.
    """
    from quire.operators.book import book_documents, with_display
    from quire.sources.documents import book_entries, parse_documents, read_documents
    from quire.sources.sinks import write_documents
    cfg = requests(spark, data_dir)
    chapters = C.request_chapters(cfg)
    picks = materialize(with_display(selection(spark, data_dir)["picks"]))
    deliveries = S.set_deliveries(specs(spark, data_dir), picks)
    written = write_documents(book_documents(picks, C.request_books(cfg), chapters, deliveries),
                              work_folder(spark, "written-books"))
    docs = parse_documents(read_documents(spark, written).withColumn("doc_id", F.col("book_id")))
    values = ["chapter_num", "chapter_pos", "chapter_title", "fen", "moves", "rating", "nb_plays", "popularity",
              "opening_tags", "side_to_move", "first_move_piece", "display_fen"]
    key = ["book_id", "puzzle_id"]
    read = book_entries(docs).select(*key, *values)

    ids = lambda side: F.transform(F.col(f"ch.groups.{side}"), lambda p: p["puzzle_id"])
    told = docs.select("book_id", F.posexplode("doc.chapters").alias("i", "ch")).select(
        "book_id", (F.col("i") + 1).cast("bigint").alias("chapter_num"), F.array(
            F.col("ch.puzzle_count"), F.col("ch.white_to_move_count"), F.col("ch.black_to_move_count")
        ).cast("array<bigint>").alias("counts"), ids("white_to_move").alias("white"), ids("black_to_move").alias("black"),
        F.aggregate("ch.set_deliveries", F.lit(0).cast("bigint"), lambda n, d: n + d["count_delivered"]).alias("delivered"))
    side = lambda s: F.transform(F.sort_array(F.collect_list(F.when(
        F.col("side_to_move") == s, F.struct("chapter_pos", "puzzle_id")))), lambda p: p["puzzle_id"])
    held = picks.groupBy("book_id", "chapter_num").agg(F.count(F.lit(1)).alias("n"), side("w").alias("w"), side("b").alias("b"))
    right = told.join(held, ["book_id", "chapter_num"]).select(
        "book_id", "chapter_num", ((F.col("white") == F.col("w")) & (F.col("black") == F.col("b"))
                                   & (F.col("delivered") == F.col("n"))
                                   & (F.col("counts") == F.array("n", F.size("w").cast("bigint"), F.size("b").cast("bigint")))
                                   ).alias("chapter_agrees"))
    want = (picks.drop("chapter_title").join(chapters.select("book_id", "chapter_num", "chapter_title"), ["book_id", "chapter_num"])
            .withColumn("moves", tokens("moves")).join(right, ["book_id", "chapter_num"], "left")
            .select(*key, F.struct(*values).alias("want"), "chapter_agrees"))
    both = read.withColumn("got", F.struct(*values)).join(want, key, "full_outer")
    same = F.coalesce(F.col("chapter_agrees"), F.lit(False)) & F.col("got").isNotNull()
    for v in values:
        same = same & F.col(f"got.{v}").eqNullSafe(F.col(f"want.{v}"))
    return both.select(*key, *values, same.alias("agrees"))


def write_books(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Build every request's document and write one JSON file per book."""
    from quire.sources.sinks import write_documents
    return write_documents(build_book(spark, data_dir), out_dir)

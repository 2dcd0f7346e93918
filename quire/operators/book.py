"""Nest selected puzzles into book documents (the JSON a typesetter reads).

Every book is one document whatever its size: chapters in order, each with its
puzzles, side groups, deliveries and counts.  Puzzles are nested chapter by
chapter, so only the last step holds a whole book, as its reader does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import tokens

PUZZLE_FIELDS = ["puzzle_id", "fen", "moves", "move_count", "rating", "rating_deviation", "popularity",
                 "nb_plays", "game_url", "opening_tags", "side_to_move", "first_move_piece", "display_fen"]


def _sorted_values(key: str, value: str) -> Column:
    return F.transform(F.sort_array(F.collect_list(F.struct(key, value))), lambda x: x[value])


def with_display(picks: DataFrame) -> DataFrame:
    """``picks`` with the position the reader sees, derived here when they lack it."""
    if "display_fen" in picks.columns:
        return picks
    from quire.operators.enrich import with_positions
    return (with_positions(picks, prefix="_p_").withColumn("display_fen", F.col("_p_display_fen"))
            .drop("_p_display_fen", "_p_display_error", "_p_first_move_piece"))


def book_documents(picks: DataFrame, books: DataFrame, chapters: DataFrame, deliveries: DataFrame) -> DataFrame:
    """``(book_id, doc_text)``: one document per request with every chapter of it, empty ones included."""
    puzzle = F.struct(
        F.col("puzzle_id"), F.col("fen"), tokens("moves").alias("moves"), F.col("move_count"),
        *[F.col(c) for c in PUZZLE_FIELDS[4:]])
    # Only the puzzle lists need the display position; counts come from the picks as they are.
    lists = (with_display(picks).select("book_id", "chapter_num", "chapter_pos", puzzle.alias("p"))
             .groupBy("book_id", "chapter_num").agg(_sorted_values("chapter_pos", "p").alias("puzzles")))
    sets = deliveries.groupBy("book_id", "chapter_num").agg(
        F.sort_array(F.collect_list(F.struct("set_index", "count_requested", "count_delivered")))
        .alias("set_deliveries"))
    key = ["book_id", "chapter_num"]
    empty = F.array().cast(lists.schema["puzzles"].dataType.simpleString())
    chapter = (chapters.select("book_id", "chapter_num", "chapter_title").join(sets, key, "left").join(lists, key, "left")
               .withColumn("puzzles", F.coalesce("puzzles", empty)))
    white = F.filter("puzzles", lambda p: p["side_to_move"] == "w")
    black = F.filter("puzzles", lambda p: p["side_to_move"] == "b")
    nested = chapter.select(
        "book_id", "chapter_num",
        F.struct(F.col("chapter_title").alias("title"),
                 F.size("puzzles").alias("puzzle_count"),
                 F.size(white).alias("white_to_move_count"),
                 F.size(black).alias("black_to_move_count"),
                 F.col("puzzles"),
                 F.coalesce("set_deliveries", F.array()).alias("set_deliveries"),
                 F.struct(white.alias("white_to_move"), black.alias("black_to_move")).alias("groups"))
        .alias("chapter"))
    per_book = nested.groupBy("book_id").agg(_sorted_values("chapter_num", "chapter").alias("chapters"))
    chapter_type = per_book.schema["chapters"].dataType.simpleString()
    doc = (books.join(per_book, "book_id", "left")
           .withColumn("chapters", F.coalesce("chapters", F.array().cast(chapter_type))))
    total = F.aggregate("chapters", F.lit(0).cast("bigint"), lambda acc, ch: acc + ch["puzzle_count"])
    body = F.struct("title", "subtitle", "author", "publisher", "toc", "chapter_title_pages",
                    total.alias("total_puzzle_count"), "chapters")
    return doc.select("book_id", F.to_json(body, {"ignoreNullFields": "false"}).alias("doc_text"))

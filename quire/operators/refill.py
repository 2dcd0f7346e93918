"""Topping up books that came out short, without disturbing what they hold.

A set comes out short when an earlier set of its book claimed puzzles that it
had picked, too.  Here the short sets of a book choose again, in book order,
among their own matches that the book does not hold yet.

How many matches a set may have to look through follows from the requests: all
that its book holds, what earlier short sets may take, and its own need.  So the
corpus is matched and ranked as in the selection, and only these few rows are
left to decide.  Books are decided side by side, each in one pass in book order
that remembers the puzzles it has given out.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.operators import select as S
from quire.session import materialize, ship_package

BOOK_ORDER = ["chapter_num", "set_index"]


def short_sets(specs: DataFrame, kept: DataFrame) -> DataFrame:
    """The sets with a positive count that ``kept`` leaves unfilled, with ``need`` and ``reach``.

    ``reach`` is how many different matches a set may have to look through: all
    that its book holds, what earlier short sets may take, and its own need.
    """
    delivered = kept.groupBy(*S.SET_KEY).agg(F.count(F.lit(1)).alias("_delivered"))
    held = kept.groupBy("book_id").agg(F.count(F.lit(1)).alias("_held"))
    need = F.col("count") - F.coalesce("_delivered", F.lit(0))
    before = Window.partitionBy("book_id").orderBy(*BOOK_ORDER)
    return (specs.join(delivered, S.SET_KEY, "left").withColumn("need", need)
            .filter((F.col("count") > 0) & (F.col("need") > 0)).join(held, "book_id", "left")
            .withColumn("reach", F.coalesce("_held", F.lit(0)) + F.sum("need").over(before))
            .drop("_delivered", "_held"))


def free_matches(theme_rows_with_tags: DataFrame, short: DataFrame, kept: DataFrame) -> DataFrame:
    """``(set, need, set_rank, puzzle_id)``: each short set's next-best puzzles that its book lacks, as many as it can reach.

    Matching and ranking are those of the selection, with the reach in place of
    the count, so the rows are bounded by the requests and not by the corpus.
    """
    wanted = short.withColumn("count", F.col("reach"))
    facts = S.spec_facts(wanted)
    matches, open_matches = S.candidates_of(theme_rows_with_tags, wanted, facts, once=True)
    ranked = S.top_k_per_set(matches, facts, open_matches).select(*S.SET_KEY, "set_rank", "puzzle_id")
    return (ranked.join(kept.select("book_id", "puzzle_id"), ["book_id", "puzzle_id"], "left_anti")
            .join(short.select(*S.SET_KEY, "need"), S.SET_KEY))


def choose_in_order(matches: DataFrame) -> DataFrame:
    """Let the sets of each book choose one after another among ``matches``; ``add_rank`` counts a set's puzzles from 1.

    A set takes its best puzzles that no earlier set of the book took, up to
    its ``need``.  Rows arrive sorted, so a task holds no more than the ids that
    a book has given out.
    """
    ship_package(matches.sparkSession)
    columns = ["book_id", "puzzle_id", *BOOK_ORDER]
    ordered = matches.repartition("book_id").sortWithinPartitions("book_id", *BOOK_ORDER, "set_rank")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book, own, count, given = None, None, 0, set()
        for batch in batches:
            chosen, ranks = [], []
            for i, row in enumerate(zip(*(batch.column(c).to_pylist() for c in (*S.SET_KEY, "need", "puzzle_id")))):
                key, need, puzzle = row[:3], row[3], row[4]
                if key[0] != book:
                    book, given = key[0], set()
                if key != own:
                    own, count = key, 0
                if count < need and puzzle not in given:
                    given.add(puzzle)
                    count += 1
                    chosen.append(i)
                    ranks.append(count)
            yield batch.select(columns).take(pa.array(chosen, pa.int64())).append_column("add_rank", pa.array(ranks, pa.int64()))

    return ordered.mapInArrow(choose, "book_id long, puzzle_id string, chapter_num long, set_index long, add_rank long")


def top_up(theme_rows_with_tags: DataFrame, specs: DataFrame, kept: DataFrame) -> DataFrame:
    """``(book_id, puzzle_id, chapter_num, set_index, add_rank)`` for every puzzle added to a short set.

    ``kept`` are the picks of a selection of ``specs`` from the same rows; they
    stay as they are.  A set that stays short has no match left that its book
    lacks.  Books do not affect each other.
    """
    short = materialize(short_sets(specs, kept))
    return choose_in_order(free_matches(theme_rows_with_tags, short, kept))

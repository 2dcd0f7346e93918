"""Moving quota between the sets of a chapter before a book is built.

A set whose matches are fewer than its count would leave its chapter short.  The
counts it cannot use go to the chapter's other sets, one at a time in set order,
as long as they have matches left.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.operators import select as S
from quire.session import ship_package

CHAPTER = ["book_id", "chapter_num"]


def set_pools(theme_rows_with_tags: DataFrame, specs: DataFrame) -> DataFrame:
    """``(set, count_requested, pool)``: how many different puzzles match each set, whatever other sets take.

    Sets with the same filters are matched once.  Each puzzle meets a set at
    one theme only, so the pool is a plain count that every task combines.
    """
    # Only the filters decide what matches.
    distinct, members = S.alike_sets(specs.withColumns({"count": F.lit(1).cast("bigint"), "set_sort": F.lit("[]")}))
    facts = S.spec_facts(distinct)
    matches, open_matches = S.candidates_of(theme_rows_with_tags, distinct, facts, once=True)
    matches = matches if open_matches is None else matches.unionByName(open_matches)
    pools = matches.groupBy(*[F.col(f"s_{c}").alias(f"_{c}") for c in S.SET_KEY]).agg(F.count(F.lit(1)).alias("pool"))
    return (members.drop("count").join(pools, [f"_{c}" for c in S.SET_KEY], "left").join(specs.select(*S.SET_KEY, "count"), S.SET_KEY)
            .select(*S.SET_KEY, F.col("count").alias("count_requested"), F.coalesce("pool", F.lit(0)).cast("bigint").alias("pool")))


def balance(pools: DataFrame) -> DataFrame:
    """Add ``count_balanced`` to ``set_pools``: the counts that fill each chapter as far as its pools allow.

    Handing out one by one comes to a level that every set with room reaches,
    and one more for the first sets in order.  A set's own room is the level
    when it is the first, by room, that the rest would not fill.  Sets without
    a positive count keep it.
    """
    chapter = Window.partitionBy(*CHAPTER)
    takes_part = F.coalesce(F.col("count_requested") > 0, F.lit(False))
    room = F.when(takes_part, F.greatest(F.col("pool") - F.col("count_requested"), F.lit(0)))
    spare = F.when(takes_part, F.greatest(F.col("count_requested") - F.col("pool"), F.lit(0)))
    sets = pools.withColumns({"_room": room, "_spare": F.coalesce(F.sum(spare).over(chapter), F.lit(0))})
    by_room = Window.partitionBy(*CHAPTER).orderBy(F.col("_room").asc_nulls_last(), "set_index")
    before = F.coalesce(F.sum("_room").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    waiting = F.count("_room").over(chapter) - F.row_number().over(by_room) + 1
    sets = sets.withColumn("_level", F.floor((F.col("_spare") - before) / F.when(waiting > 0, waiting)))
    level = F.max(F.when(F.col("_level") < F.col("_room"), F.col("_level"))).over(chapter)
    sets = sets.withColumn("_level", F.coalesce(level, F.max("_room").over(chapter)))
    given = F.when(F.col("_room").isNotNull(), F.least("_room", "_level"))
    sets = sets.withColumns({"_given": given, "_rest": F.col("_spare") - F.sum(given).over(chapter),
                             "_more": (F.col("_room") > F.col("_level")).cast("int")})
    turn = F.sum("_more").over(Window.partitionBy(*CHAPTER).orderBy("set_index"))
    one = F.when((F.col("_more") == 1) & (turn <= F.col("_rest")), 1).otherwise(0)
    return sets.select(*pools.columns, F.when(takes_part, F.least("count_requested", "pool") + F.col("_given") + one)
                       .otherwise(F.col("count_requested")).cast("bigint").alias("count_balanced"))


def with_counts(config_text: str, counts: dict[tuple[int, int], int]) -> str:
    """A request's JSON text with other counts for the sets at ``(chapter_num, set_index)``; all else stays."""
    request = json.loads(config_text)
    for (chapter, index), count in counts.items():
        request["chapters"][chapter - 1]["sets"][index]["count"] = count
    return json.dumps(request, ensure_ascii=False)


def rewrite_requests(requests: DataFrame, balanced: DataFrame) -> DataFrame:
    """``requests`` with the balanced counts in ``config_text``; texts without a changed count stay as they are."""
    changed = (balanced.filter("count_balanced != count_requested").groupBy("book_id")
               .agg(F.collect_list(F.struct("chapter_num", "set_index", "count_balanced")).alias("_counts")))
    both = requests.join(changed, "book_id", "left")
    ship_package(requests.sparkSession)
    columns = requests.columns

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            rows["config_text"] = [text if counts is None else with_counts(
                text, {(c["chapter_num"], c["set_index"]): c["count_balanced"] for c in counts})
                for text, counts in zip(rows["config_text"], rows["_counts"])]
            yield rows[columns]

    return both.mapInPandas(rewrite, requests.schema)

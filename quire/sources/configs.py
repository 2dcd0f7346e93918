"""Book requests: parse the JSON documents and flatten them into set and chapter rows.

A request names a book, global filters, an optional default chapter sort and
an ordered list of chapters, each with an ordered list of sets.  List position
carries meaning, so every row keeps ``chapter_num`` (from 1) and ``set_index``
(from 0).  Sort lists stay as their JSON text; the selection parses them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SET_SCHEMA = ("struct<themes: array<string>, side_to_move: string, first_move_piece: string, "
              "rating: array<bigint>, mate_in: string, opening: string, count: bigint, "
              "sort: string, min_plays: bigint, min_popularity: bigint>")
REQUEST_SCHEMA = (
    "book struct<title: string, subtitle: string, author: string, publisher: string, "
    "toc: boolean, chapter_title_pages: boolean, output_json: string>, "
    "filters struct<min_plays: bigint, min_popularity: bigint>, "
    "default_chapter_sort string, "
    f"chapters array<struct<title: string, sort: string, sets: array<{SET_SCHEMA}>>>"
)
SORT_SCHEMA = "array<struct<field: string, order: string>>"
DEFAULT_SET_SORT = '[{"field":"nb_plays","order":"desc"}]'


def parse_requests(book_configs: DataFrame) -> DataFrame:
    """``book_id``, the parsed request struct ``req`` and each chapter's keys with their JSON text, ``given``."""
    given = F.from_json("config_text", "chapters array<map<string, string>>")["chapters"]
    return book_configs.select("book_id", F.from_json("config_text", REQUEST_SCHEMA).alias("req"), given.alias("given"))


def _chapter_sort(position: str) -> Column:
    """The chapter's own sort when it has that key, an empty or null one too; else the request's default."""
    own = F.map_contains_key(F.get("given", F.col(position)), "sort")
    return F.when(F.coalesce(own, F.lit(False)), F.col("ch.sort")).otherwise(F.col("default_sort"))


def _mate_in(raw: Column) -> Column:
    """A single integer becomes a one-element list; absent gives []."""
    text = F.trim(raw)
    as_list = F.from_json(text, "array<bigint>")
    single = F.array(text.try_cast("bigint"))
    return (F.when(raw.isNull(), F.array().cast("array<bigint>"))
            .when(text.startswith("["), F.coalesce(as_list, F.array().cast("array<bigint>")))
            .otherwise(F.filter(single, lambda x: x.isNotNull())))


def resolve_specs(book_configs: DataFrame) -> DataFrame:
    """One row per set with its position, filters and thresholds resolved against defaults."""
    req = parse_requests(book_configs)
    chapters = req.select(
        "book_id", "given", F.col("req.filters").alias("filters"),
        F.col("req.default_chapter_sort").alias("default_sort"),
        F.posexplode("req.chapters").alias("ch_pos", "ch"))
    sets = chapters.select(
        "*", F.posexplode(F.coalesce(F.col("ch.sets"), F.array().cast(f"array<{SET_SCHEMA}>")))
        .alias("set_index", "s"))
    s = F.col("s")
    return sets.select(
        "book_id",
        (F.col("ch_pos") + 1).cast("bigint").alias("chapter_num"),
        F.col("set_index").cast("bigint").alias("set_index"),
        F.col("ch.title").alias("chapter_title"),
        F.coalesce(s["themes"], F.array().cast("array<string>")).alias("themes"),
        s["side_to_move"].alias("side_raw"),
        s["first_move_piece"].alias("piece_raw"),
        s["opening"].alias("opening"),
        F.get(s["rating"], 0).alias("rating_lo"),
        F.get(s["rating"], 1).alias("rating_hi"),
        _mate_in(s["mate_in"]).alias("mate_in"),
        s["count"].alias("count"),
        F.coalesce(s["min_plays"], F.col("filters.min_plays"), F.lit(0)).cast("bigint").alias("min_plays"),
        F.coalesce(s["min_popularity"], F.col("filters.min_popularity"), F.lit(0)).cast("bigint")
        .alias("min_popularity"),
        F.coalesce(s["sort"], F.lit(DEFAULT_SET_SORT)).alias("set_sort"),
        _chapter_sort("ch_pos").alias("chapter_sort"),
    )


def request_chapters(book_configs: DataFrame) -> DataFrame:
    """Every chapter of every request, sets or not, with its set count and quota facts."""
    req = parse_requests(book_configs)
    ch = req.select("book_id", "given", F.col("req.default_chapter_sort").alias("default_sort"),
                    F.posexplode("req.chapters").alias("ch_pos", "ch"))
    sets = F.coalesce(F.col("ch.sets"), F.array().cast(f"array<{SET_SCHEMA}>"))
    return ch.select(
        "book_id",
        (F.col("ch_pos") + 1).cast("bigint").alias("chapter_num"),
        F.col("ch.title").alias("chapter_title"),
        _chapter_sort("ch_pos").alias("chapter_sort"),
        F.size(sets).cast("bigint").alias("n_sets"),
        F.exists(sets, lambda x: x["count"].isNull()).alias("has_unlimited_set"),
        F.aggregate(sets, F.lit(0).cast("bigint"),
                    lambda acc, x: acc + F.coalesce(x["count"], F.lit(0))).alias("requested"),
    )


def request_books(book_configs: DataFrame) -> DataFrame:
    """One row per request: book metadata and the number of chapters."""
    req = parse_requests(book_configs)
    b = F.col("req.book")
    return req.select(
        "book_id",
        F.coalesce(b["title"], F.lit("Chess Puzzle Book")).alias("title"),
        F.coalesce(b["subtitle"], F.lit("")).alias("subtitle"),
        F.coalesce(b["author"], F.lit("")).alias("author"),
        F.coalesce(b["publisher"], F.lit("")).alias("publisher"),
        F.coalesce(b["toc"], F.lit(True)).alias("toc"),
        F.coalesce(b["chapter_title_pages"], F.lit(True)).alias("chapter_title_pages"),
        F.coalesce(F.size("req.chapters"), F.lit(0)).cast("bigint").alias("chapter_count"),
    )


# DuckDB SQL stating what resolve_specs returns (book_configs registered as a
# view).  JSON nulls count as absent; sort lists are kept as compact JSON text.
def _json_or_null(path: str) -> str:
    return f"CASE WHEN ({path}) IS NULL OR json_type({path}) = 'NULL' THEN NULL ELSE ({path}) END"


RESOLVE_SPECS_SQL = f"""
WITH cfg AS (SELECT book_id, CAST(config_text AS JSON) AS j FROM book_configs),
chapters AS (
  SELECT book_id, j, i + 1 AS chapter_num, j->'chapters'->i AS c
  FROM (SELECT *, unnest(range(0, CAST(coalesce(json_array_length(j->'chapters'), 0) AS BIGINT))) AS i FROM cfg)
),
sets AS (
  SELECT book_id, j, chapter_num, c, k AS set_index, c->'sets'->k AS s
  FROM (SELECT *, unnest(range(0, CAST(coalesce(json_array_length({_json_or_null("c->'sets'")}), 0) AS BIGINT))) AS k
        FROM chapters)
)
SELECT book_id, chapter_num, set_index, c->>'title' AS chapter_title,
       coalesce(CAST({_json_or_null("s->'themes'")} AS VARCHAR[]), []) AS themes,
       s->>'side_to_move' AS side_raw, s->>'first_move_piece' AS piece_raw, s->>'opening' AS opening,
       CAST(s->'rating'->>0 AS BIGINT) AS rating_lo, CAST(s->'rating'->>1 AS BIGINT) AS rating_hi,
       CASE WHEN {_json_or_null("s->'mate_in'")} IS NULL THEN CAST([] AS BIGINT[])
            WHEN json_type(s->'mate_in') = 'ARRAY' THEN CAST(s->'mate_in' AS BIGINT[])
            ELSE list_filter([TRY_CAST(trim(s->>'mate_in') AS BIGINT)], lambda x: x IS NOT NULL) END AS mate_in,
       CAST(s->>'count' AS BIGINT) AS count,
       coalesce(CAST(s->>'min_plays' AS BIGINT), CAST(j->'filters'->>'min_plays' AS BIGINT), 0) AS min_plays,
       coalesce(CAST(s->>'min_popularity' AS BIGINT), CAST(j->'filters'->>'min_popularity' AS BIGINT), 0)
         AS min_popularity,
       coalesce(CAST({_json_or_null("s->'sort'")} AS VARCHAR), '{DEFAULT_SET_SORT}') AS set_sort,
       CASE WHEN json_type(c->'sort') = 'VARCHAR' THEN c->>'sort'
            WHEN json_exists(c, '$.sort') THEN CAST({_json_or_null("c->'sort'")} AS VARCHAR)
            ELSE (CASE WHEN json_type(j->'default_chapter_sort') = 'VARCHAR' THEN j->>'default_chapter_sort'
                     ELSE CAST({_json_or_null("j->'default_chapter_sort'")} AS VARCHAR) END) END AS chapter_sort
FROM sets"""

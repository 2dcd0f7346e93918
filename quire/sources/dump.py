"""The raw puzzle export: typed lines, the catalog, the strict load and its audit.

The export is one row per CSV line with every column as text, named as in the
export's header.  Lines may repeat, numbers may be junk and ids are not unique,
so every job starts from one of two views:

* ``typed_lines`` -- every line, with numbers read and moves trimmed;
* ``catalog``     -- the lines a strict load would accept: an id on exactly one
  line, a rating present, and every number readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import (is_bad_number, is_blank_or_null, parse_int,
                                  strip, tokens)
from quire.session import materialize

RAW_COLUMNS = ["PuzzleId", "FEN", "Moves", "Rating", "RatingDeviation", "Popularity",
               "NbPlays", "Themes", "GameUrl", "OpeningTags"]
NUMERIC_COLUMNS = {"Rating": "rating", "RatingDeviation": "rating_deviation",
                   "Popularity": "popularity", "NbPlays": "nb_plays"}
PUZZLE_COLUMNS = ["puzzle_id", "fen", "moves", "move_count", "rating", "rating_deviation",
                  "popularity", "nb_plays", "game_url", "opening_tags"]


class LoadRefused(RuntimeError):
    """The export breaks a key or number rule, so nothing was written."""


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """The raw export from CSV files, every column as text, picked by header name.

    Columns may come in any order; quotes are doubled inside quoted fields.
    Records are one per line, so large exports split across many tasks.  An
    empty field reads as null, which ``typed_lines`` treats as ''.
    """
    raw = (spark.read.option("header", True).option("escape", '"').option("inferSchema", False)
           .csv(path))
    return raw.select(*RAW_COLUMNS)


def write_theme_rows(rows: DataFrame, out_dir: str, keep_tags: bool = True) -> str:
    """Publish denormalized theme rows laid out for lookups by theme, side and rating.

    One folder per theme (so a theme filter prunes folders), rows
    range-partitioned so that a theme held by a large share of the corpus is
    spread over many tasks and files, and sorted within each file so that
    Parquet statistics let a rating filter skip files.  ``rows`` are theme
    rows, or better the enriched puzzles: these travel between tasks once, and
    not once for each of their tags.  Keep the ``tags`` column to run
    selections from the table.
    """
    from quire.operators.themes import theme_rows
    from quire.sources.sinks import publish
    keys = ["theme", "side_to_move", "rating"]
    if "theme" in rows.columns:
        laid = rows.repartitionByRange(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
    else:
        # Every task writes a file for each theme it holds, so small tables are left to fewer tasks.
        laid = theme_rows(rows.repartitionByRange("side_to_move", "rating", "puzzle_id"), keep_tags)
    return publish(laid.sortWithinPartitions(*keys), out_dir, partition_by=["theme"])


def typed_lines(dump: DataFrame) -> DataFrame:
    """One row per export line with the typed puzzle columns.

    Extra columns: ``tags`` (distinct theme tokens in first-seen order),
    ``bad`` (some numeric text is not a number) and ``rating_missing``.
    """
    moves = F.coalesce(strip("Moves"), F.lit(""))
    cols = [
        F.coalesce(F.col("PuzzleId"), F.lit("")).alias("puzzle_id"),
        F.coalesce(F.col("FEN"), F.lit("")).alias("fen"),
        moves.alias("moves"),
        F.size(tokens(moves)).cast("bigint").alias("move_count"),
    ]
    cols += [parse_int(raw).alias(name) for raw, name in NUMERIC_COLUMNS.items()]
    cols += [
        F.coalesce(F.col("GameUrl"), F.lit("")).alias("game_url"),
        F.coalesce(F.col("OpeningTags"), F.lit("")).alias("opening_tags"),
        F.array_distinct(tokens("Themes")).alias("tags"),
        F.greatest(*[is_bad_number(raw) for raw in NUMERIC_COLUMNS]).alias("bad"),
        is_blank_or_null("Rating").alias("rating_missing"),
    ]
    return dump.select(*cols)


#: Repeated ids up to this many are sent to every task, which then drops their lines in place.
SENT_IDS = 500_000


def catalog(dump: DataFrame) -> DataFrame:
    """Puzzles a strict load accepts: id on one line only, rating present, numbers readable.

    Only the ids are grouped, with partial aggregation.  The few that repeat
    are then removed from the lines by an anti join, so the lines themselves
    are neither sorted nor shuffled while the repeated ids stay within
    ``SENT_IDS``; beyond it the join shuffles both sides.
    """
    repeated = materialize(dump.groupBy(F.coalesce("PuzzleId", F.lit("")).alias("puzzle_id"))
                           .agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("puzzle_id"))
    if repeated.count() <= SENT_IDS:
        repeated = F.broadcast(repeated)
    return (typed_lines(dump).filter(~F.col("bad") & ~F.col("rating_missing"))
            .join(repeated, "puzzle_id", "left_anti").drop("bad", "rating_missing"))


def parse_numeric_fields(dump: DataFrame) -> DataFrame:
    """Every line's four numbers as integers, flagging lines with unreadable numbers."""
    return dump.select(
        F.col("PuzzleId").alias("puzzle_id"),
        *[parse_int(raw).alias(name) for raw, name in NUMERIC_COLUMNS.items()],
        F.greatest(*[is_bad_number(raw) for raw in NUMERIC_COLUMNS]).alias("bad"),
    )


def feed_problems(dump: DataFrame) -> DataFrame:
    """Every line problem that makes the strict load refuse the export or breaks enrichment.

    One row per (puzzle_id, problem, column_name) with the number of lines of
    that id showing it: ``duplicate_id``, ``missing_rating``, ``bad_number``
    (per numeric column) and ``fen_no_side``.
    """
    problems = F.array(
        F.when(is_blank_or_null("Rating"),
               F.struct(F.lit("missing_rating").alias("problem"), F.lit("Rating").alias("column_name"))),
        *[F.when(is_bad_number(raw),
                 F.struct(F.lit("bad_number").alias("problem"), F.lit(raw).alias("column_name")))
          for raw in NUMERIC_COLUMNS],
        F.when(F.size(tokens("FEN")) < 2,
               F.struct(F.lit("fen_no_side").alias("problem"), F.lit("FEN").alias("column_name"))),
    )
    per_line = (dump.select(F.col("PuzzleId").alias("puzzle_id"),
                            F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("p"))
                .select("puzzle_id", "p.problem", "p.column_name"))
    line_problems = (per_line.groupBy("puzzle_id", "problem", "column_name")
                     .agg(F.count(F.lit(1)).alias("n_lines")))
    duplicates = (dump.groupBy(F.col("PuzzleId").alias("puzzle_id"))
                  .agg(F.count(F.lit(1)).alias("n_lines"))
                  .filter(F.col("n_lines") > 1)
                  .select("puzzle_id", F.lit("duplicate_id").alias("problem"),
                          F.lit("PuzzleId").alias("column_name"), "n_lines"))
    return line_problems.unionByName(duplicates)


def load_catalog(dump: DataFrame, out_dir: str) -> dict[str, int]:
    """Strict load: validate the whole export, then write ``puzzles`` and ``puzzle_themes``.

    Nothing is written when any id repeats, a rating is missing or a number is
    unreadable; ``LoadRefused`` names the counts instead.  The folder is replaced
    as a whole, so both tables always belong to one export.  Returns the row counts written.
    """
    lines = typed_lines(dump)
    checks = (lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("puzzle_id").alias("ids"),
        F.count_if("rating_missing").alias("missing_rating"),
        F.count_if("bad").alias("bad_number"),
    ).first())
    duplicates = checks["lines"] - checks["ids"]
    if duplicates or checks["missing_rating"] or checks["bad_number"]:
        raise LoadRefused(
            f"export refused: {duplicates} repeated id lines, {checks['missing_rating']} missing "
            f"ratings, {checks['bad_number']} lines with unreadable numbers")
    from quire.sources.sinks import publish_tables
    publish_tables({"puzzles": lines.select(*PUZZLE_COLUMNS),
                    "puzzle_themes": lines.select("puzzle_id", F.explode("tags").alias("theme"))}, out_dir, replace=True)
    return {"puzzles": checks["lines"]}


# DuckDB SQL for the catalog a strict load accepts (tables registered as views
# by name).  Other oracle queries start from these common table expressions.
WS_CLASS = r"[ \t\n\v\f\r]"
DECIMAL_SQL = r"^[ \t\n\v\f\r]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\v\f\r]*$"


def _int_sql(col: str) -> str:
    return (f"CASE WHEN regexp_matches({col}, '{DECIMAL_SQL}') THEN "
            f"CAST(trunc(CAST(regexp_replace({col}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g') AS DOUBLE)) AS BIGINT) END")


def _bad_sql(col: str) -> str:
    return f"(coalesce({col}, '') <> '' AND NOT regexp_matches({col}, '{DECIMAL_SQL}'))"


TYPED_LINES_SQL = f"""
typed_lines AS (
  SELECT coalesce(PuzzleId, '') AS puzzle_id,
         coalesce(FEN, '') AS fen,
         coalesce(regexp_replace(Moves, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g'), '') AS moves,
         len(regexp_extract_all(coalesce(Moves, ''), '[^ \\t\\n\\v\\f\\r]+')) AS move_count,
         {_int_sql('Rating')} AS rating,
         {_int_sql('RatingDeviation')} AS rating_deviation,
         {_int_sql('Popularity')} AS popularity,
         {_int_sql('NbPlays')} AS nb_plays,
         coalesce(GameUrl, '') AS game_url,
         coalesce(OpeningTags, '') AS opening_tags,
         list_distinct(regexp_extract_all(coalesce(Themes, ''), '[^ \\t\\n\\v\\f\\r]+')) AS tags,
         ({_bad_sql('Rating')} OR {_bad_sql('RatingDeviation')} OR {_bad_sql('Popularity')}
          OR {_bad_sql('NbPlays')}) AS bad,
         coalesce(Rating, '') = '' AS rating_missing
  FROM puzzle_dump
)"""

CATALOG_SQL = f"""WITH {TYPED_LINES_SQL},
catalog AS (
  SELECT * EXCLUDE (bad, rating_missing) FROM typed_lines
  WHERE puzzle_id IN (SELECT puzzle_id FROM typed_lines GROUP BY puzzle_id HAVING count(*) = 1)
    AND NOT bad AND NOT rating_missing
)"""

PARSE_NUMERIC_FIELDS_SQL = f"""
SELECT PuzzleId AS puzzle_id,
       {_int_sql('Rating')} AS rating, {_int_sql('RatingDeviation')} AS rating_deviation,
       {_int_sql('Popularity')} AS popularity, {_int_sql('NbPlays')} AS nb_plays,
       ({_bad_sql('Rating')} OR {_bad_sql('RatingDeviation')} OR {_bad_sql('Popularity')}
        OR {_bad_sql('NbPlays')}) AS bad
FROM puzzle_dump"""

INGEST_PUZZLE_CSV_SQL = f"""WITH {TYPED_LINES_SQL}
SELECT puzzle_id, fen, moves, move_count, rating, rating_deviation, popularity, nb_plays,
       game_url, opening_tags FROM typed_lines"""

FEED_PROBLEMS_SQL = f"""
WITH problems AS (
  SELECT PuzzleId AS puzzle_id, 'missing_rating' AS problem, 'Rating' AS column_name
  FROM puzzle_dump WHERE coalesce(Rating, '') = ''
  UNION ALL SELECT PuzzleId, 'bad_number', 'Rating' FROM puzzle_dump WHERE {_bad_sql('Rating')}
  UNION ALL SELECT PuzzleId, 'bad_number', 'RatingDeviation' FROM puzzle_dump WHERE {_bad_sql('RatingDeviation')}
  UNION ALL SELECT PuzzleId, 'bad_number', 'Popularity' FROM puzzle_dump WHERE {_bad_sql('Popularity')}
  UNION ALL SELECT PuzzleId, 'bad_number', 'NbPlays' FROM puzzle_dump WHERE {_bad_sql('NbPlays')}
  UNION ALL SELECT PuzzleId, 'fen_no_side', 'FEN' FROM puzzle_dump
    WHERE len(regexp_extract_all(coalesce(FEN, ''), '[^ \\t\\n\\v\\f\\r]+')) < 2
)
SELECT puzzle_id, problem, column_name, count(*) AS n_lines FROM problems GROUP BY ALL
UNION ALL
SELECT PuzzleId, 'duplicate_id', 'PuzzleId', count(*) FROM puzzle_dump GROUP BY PuzzleId HAVING count(*) > 1"""

"""Tags: one row per (puzzle, tag), tag lists, tag filters and the theme-row table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.enrich import sorted_tag_list

THEME_ROW_COLUMNS = ["theme", "puzzle_id", "fen", "moves", "move_count", "rating",
                     "rating_deviation", "popularity", "nb_plays", "game_url", "opening_tags",
                     "side_to_move", "first_move_piece", "display_fen"]


def explode_themes(catalog: DataFrame) -> DataFrame:
    """One row per puzzle and distinct tag; untagged puzzles give no rows."""
    return catalog.select("puzzle_id", F.explode("tags").alias("theme"))


def attach_theme_list(catalog: DataFrame) -> DataFrame:
    """Each puzzle with its distinct tags sorted by code point, space-joined (null if none)."""
    return catalog.select("puzzle_id", sorted_tag_list("tags").alias("themes"))


def require_all_themes(catalog: DataFrame, required: list[str]) -> DataFrame:
    """Tagged puzzles carrying every listed tag, with their number of distinct tags.

    The check is an array difference on each row, so it needs no join or shuffle.
    """
    wanted = F.array(*[F.lit(t) for t in dict.fromkeys(required)]).cast("array<string>")
    keep = (F.size("tags") > 0) & (F.size(F.array_except(wanted, F.col("tags"))) == 0)
    return catalog.filter(keep).select("puzzle_id", F.size("tags").cast("bigint").alias("n_tags"))


def count_moves(catalog: DataFrame) -> DataFrame:
    """Move count per puzzle and the smallest n of its 'mateIn<n>' tags."""
    mates = F.filter("tags", lambda t: t.rlike(r"^mateIn[0-9]+$"))
    mate_in = F.array_min(F.transform(mates, lambda t: F.regexp_replace(t, "^mateIn", "").try_cast("bigint")))
    return catalog.select("puzzle_id", "move_count", mate_in.alias("mate_in"))


def theme_rows(enriched: DataFrame, keep_tags: bool = False) -> DataFrame:
    """Denormalize: one row per puzzle and tag with every puzzle column inline.

    With ``keep_tags`` the puzzle's whole tag array rides along, which lets a
    selection test several required tags on one row instead of joining.
    """
    extra = ["tags"] if keep_tags else []
    return enriched.select(F.explode("tags").alias("theme"),
                           *[c for c in THEME_ROW_COLUMNS if c != "theme"], *extra)


def catalog_counts(catalog: DataFrame) -> DataFrame:
    """Puzzles, tag rows, distinct themes, theme rows and untagged puzzles in one pass.

    Tags are counted per theme first (a partial aggregation that shrinks to
    one row per theme) and the totals are taken over that small result.
    """
    exploded = catalog.select(F.posexplode_outer("tags").alias("pos", "theme"))
    per_theme = exploded.groupBy("theme").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.coalesce(F.col("pos"), F.lit(0)) == 0).alias("first"))
    tagged = F.col("theme").isNotNull()
    return per_theme.agg(
        F.coalesce(F.sum("first"), F.lit(0)).cast("bigint").alias("puzzles"),
        F.coalesce(F.sum(F.when(tagged, F.col("n"))), F.lit(0)).cast("bigint").alias("tag_rows"),
        F.count_if(tagged).cast("bigint").alias("distinct_themes"),
        F.coalesce(F.sum(F.when(tagged, F.col("n"))), F.lit(0)).cast("bigint").alias("theme_rows"),
        F.coalesce(F.sum(F.when(~tagged, F.col("n"))), F.lit(0)).cast("bigint").alias("untagged"),
    )


# DuckDB SQL stating what the tag queries return, over the catalog CTE.
def _over_catalog(body: str) -> str:
    from quire.sources.dump import CATALOG_SQL
    return f"{CATALOG_SQL}\n{body}"


EXPLODE_THEMES_SQL = _over_catalog("SELECT puzzle_id, unnest(tags) AS theme FROM catalog")
ATTACH_THEME_LIST_SQL = _over_catalog(
    "SELECT puzzle_id, CASE WHEN len(tags) > 0 THEN array_to_string(list_sort(tags), ' ') END AS themes "
    "FROM catalog")
COUNT_MOVES_SQL = _over_catalog(
    "SELECT puzzle_id, move_count, "
    "list_min(list_transform(list_filter(tags, lambda t: regexp_full_match(t, 'mateIn[0-9]+')), "
    "lambda t: TRY_CAST(substr(t, 7) AS BIGINT))) AS mate_in FROM catalog")
REQUIRE_MATE_AND_MATE_IN_TWO_SQL = _over_catalog(
    "SELECT puzzle_id, len(tags) AS n_tags FROM catalog "
    "WHERE list_contains(tags, 'mate') AND list_contains(tags, 'mateIn2')")
CATALOG_COUNTS_SQL = _over_catalog(
    "SELECT count(*) AS puzzles, CAST(sum(len(tags)) AS BIGINT) AS tag_rows, "
    "(SELECT count(DISTINCT t) FROM (SELECT unnest(tags) AS t FROM catalog)) AS distinct_themes, "
    "CAST(sum(len(tags)) AS BIGINT) AS theme_rows, count(*) FILTER (WHERE len(tags) = 0) AS untagged FROM catalog")
SOLVER_SIDE_SQL = _over_catalog(
    "SELECT puzzle_id, CASE WHEN len(regexp_extract_all(fen, '[^ \\t\\n\\v\\f\\r]+')) < 2 THEN NULL "
    "WHEN regexp_extract_all(fen, '[^ \\t\\n\\v\\f\\r]+')[2] = 'w' THEN 'b' ELSE 'w' END AS side_to_move "
    "FROM catalog")

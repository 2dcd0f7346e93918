"""Per-theme corpus reports over the mate-pattern tags.

Every report is a single ``groupBy('theme')`` over theme rows restricted to a
literal tag list, so the filter reaches the scan and the shuffle carries at
most one partial row per theme and task.  ``analyze_corpus`` computes all the
aggregates the five reports need in one pass and derives each report from
that small per-theme table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.text import round_mean

# The nineteen named mating patterns the corpus reports cover.
MATE_PATTERNS = [
    "anastasiaMate", "arabianMate", "backRankMate", "blindSwineMate", "cornerMate",
    "dovetailMate", "hookMate", "pillsburysMate", "operaMate", "triangleMate",
    "smotheredMate", "balestraMate", "bodenMate", "doubleBishopMate", "epauletteMate",
    "killBoxMate", "morphysMate", "swallowstailMate", "vukovicMate",
]


def _ranked(df: DataFrame, *order) -> DataFrame:
    # At most one row per listed theme reaches this window.
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def theme_aggregates(rows: DataFrame, themes: list[str] = MATE_PATTERNS) -> DataFrame:
    """Every per-theme figure the reports use, from one aggregation."""
    rating, moves = F.col("rating"), F.col("move_count")
    easy, hard = rating < 1400, rating >= 2200
    return (rows.filter(F.col("theme").isin(themes))
            .groupBy("theme")
            .agg(F.count(F.lit(1)).alias("puzzle_count"),
                 F.min(rating).alias("min_rating"), F.max(rating).alias("max_rating"),
                 F.sum(rating).alias("sum_rating"), F.count(rating).alias("n_rating"),
                 F.sum(moves).alias("sum_moves"), F.count(moves).alias("n_moves"),
                 F.min(moves).alias("min_move_count"), F.max(moves).alias("max_move_count"),
                 F.count_if(rating >= 2400).alias("cnt_2400"),
                 F.count_if(rating >= 2600).alias("cnt_2600"),
                 F.count_if(rating >= 2800).alias("cnt_2800"),
                 F.count_if(easy).alias("easy_count"),
                 F.sum(F.when(easy, moves)).alias("easy_sum_moves"),
                 F.count(F.when(easy, moves)).alias("easy_n_moves"),
                 F.count_if(hard).alias("hard_count"),
                 F.sum(F.when(hard, moves)).alias("hard_sum_moves"),
                 F.count(F.when(hard, moves)).alias("hard_n_moves"),
                 F.sum(F.when(hard, rating)).alias("hard_sum_rating"),
                 F.count(F.when(hard, rating)).alias("hard_n_rating"),
                 F.count_if(rating < 1400).alias("band_lt_1400"),
                 F.count_if(rating.between(1400, 1799)).alias("band_1400_1799"),
                 F.count_if(rating.between(1800, 2199)).alias("band_1800_2199"),
                 F.count_if(rating.between(2200, 2599)).alias("band_2200_2599"),
                 F.count_if(rating >= 2600).alias("band_ge_2600")))


def theme_summary(agg: DataFrame) -> DataFrame:
    out = agg.select(
        "theme", "puzzle_count", "min_rating",
        round_mean(F.col("sum_rating"), F.col("n_rating"), 1).alias("avg_rating"),
        "max_rating",
        round_mean(F.col("sum_moves"), F.col("n_moves"), 2).alias("avg_move_count"),
        "min_move_count", "max_move_count")
    return _ranked(out, F.col("avg_rating").desc_nulls_last(), F.col("theme").asc())


def high_rating_sparsity(agg: DataFrame) -> DataFrame:
    out = agg.select("theme", "cnt_2400", "cnt_2600", "cnt_2800", "max_rating")
    return _ranked(out, "cnt_2600", "cnt_2400", "max_rating", "theme")


def long_easy_themes(agg: DataFrame, min_count: int = 20, top: int = 10) -> DataFrame:
    out = (agg.filter(F.col("easy_count") >= min_count)
           .select("theme", F.col("easy_count").alias("puzzle_count"),
                   round_mean(F.col("easy_sum_moves"), F.col("easy_n_moves"), 2).alias("avg_move_count")))
    return _ranked(out, F.col("avg_move_count").desc_nulls_last(), "theme").filter(F.col("rank") <= top)


def short_hard_themes(agg: DataFrame, min_count: int = 10, top: int = 10) -> DataFrame:
    out = (agg.filter(F.col("hard_count") >= min_count)
           .select("theme", F.col("hard_count").alias("puzzle_count"),
                   round_mean(F.col("hard_sum_moves"), F.col("hard_n_moves"), 2).alias("avg_move_count"),
                   round_mean(F.col("hard_sum_rating"), F.col("hard_n_rating"), 1).alias("avg_rating")))
    return _ranked(out, F.col("avg_move_count").asc_nulls_last(),
                   F.col("avg_rating").desc_nulls_last(), "theme").filter(F.col("rank") <= top)


def theme_rating_bands(agg: DataFrame) -> DataFrame:
    out = agg.select("theme", "band_lt_1400", "band_1400_1799", "band_1800_2199",
                     "band_2200_2599", "band_ge_2600")
    return _ranked(out, F.col("band_ge_2600").desc(), F.col("band_2200_2599").desc(), "theme")


def analyze_corpus(agg: DataFrame) -> DataFrame:
    """The five reports as one long table: report, rank, theme and a map of its figures."""
    parts = {
        "theme_summary": theme_summary(agg),
        "high_rating_sparsity": high_rating_sparsity(agg),
        "long_easy_themes": long_easy_themes(agg),
        "short_hard_themes": short_hard_themes(agg),
        "theme_rating_bands": theme_rating_bands(agg),
    }
    out = None
    for name, df in parts.items():
        figures = [c for c in df.columns if c not in ("theme", "rank")]
        values = F.create_map(*[x for c in figures for x in (F.lit(c), F.col(c).cast("double"))])
        part = df.select(F.lit(name).alias("report"), "rank", "theme", values.alias("figures"))
        out = part if out is None else out.unionByName(part)
    return out


# DuckDB SQL for the five reports.  Means are rounded half away from zero with
# integer arithmetic so that both engines agree exactly.
def _mate_rows_sql() -> str:
    from quire.sources.dump import CATALOG_SQL
    names = ", ".join(f"'{t}'" for t in MATE_PATTERNS)
    return (f"{CATALOG_SQL},\nrows AS (SELECT theme, rating, move_count FROM "
            f"(SELECT unnest(tags) AS theme, rating, move_count FROM catalog) WHERE theme IN ({names}))")


def _mean_sql(total: str, n: str, digits: int) -> str:
    scale = 10 ** digits
    return f"(sign({total}) * ((2 * abs({total}) * {scale} + {n}) // (2 * {n})) / {scale}.0)"


THEME_SUMMARY_SQL = f"""{_mate_rows_sql()},
agg AS (SELECT theme, count(*) AS puzzle_count, min(rating) AS min_rating,
               {_mean_sql('sum(rating)', 'count(rating)', 1)} AS avg_rating, max(rating) AS max_rating,
               {_mean_sql('sum(move_count)', 'count(move_count)', 2)} AS avg_move_count,
               min(move_count) AS min_move_count, max(move_count) AS max_move_count
        FROM rows GROUP BY theme)
SELECT *, row_number() OVER (ORDER BY avg_rating DESC, theme) AS rank FROM agg"""

HIGH_RATING_SPARSITY_SQL = f"""{_mate_rows_sql()},
agg AS (SELECT theme, count(*) FILTER (WHERE rating >= 2400) AS cnt_2400,
               count(*) FILTER (WHERE rating >= 2600) AS cnt_2600,
               count(*) FILTER (WHERE rating >= 2800) AS cnt_2800, max(rating) AS max_rating
        FROM rows GROUP BY theme)
SELECT *, row_number() OVER (ORDER BY cnt_2600, cnt_2400, max_rating, theme) AS rank FROM agg"""

LONG_EASY_THEMES_SQL = f"""{_mate_rows_sql()},
agg AS (SELECT theme, count(*) AS puzzle_count,
               {_mean_sql('sum(move_count)', 'count(move_count)', 2)} AS avg_move_count
        FROM rows WHERE rating < 1400 GROUP BY theme HAVING count(*) >= 20),
ranked AS (SELECT *, row_number() OVER (ORDER BY avg_move_count DESC, theme) AS rank FROM agg)
SELECT * FROM ranked WHERE rank <= 10"""

SHORT_HARD_THEMES_SQL = f"""{_mate_rows_sql()},
agg AS (SELECT theme, count(*) AS puzzle_count,
               {_mean_sql('sum(move_count)', 'count(move_count)', 2)} AS avg_move_count,
               {_mean_sql('sum(rating)', 'count(rating)', 1)} AS avg_rating
        FROM rows WHERE rating >= 2200 GROUP BY theme HAVING count(*) >= 10),
ranked AS (SELECT *, row_number() OVER (ORDER BY avg_move_count, avg_rating DESC, theme) AS rank FROM agg)
SELECT * FROM ranked WHERE rank <= 10"""

THEME_RATING_BANDS_SQL = f"""{_mate_rows_sql()},
agg AS (SELECT theme, count(*) FILTER (WHERE rating < 1400) AS band_lt_1400,
               count(*) FILTER (WHERE rating BETWEEN 1400 AND 1799) AS band_1400_1799,
               count(*) FILTER (WHERE rating BETWEEN 1800 AND 2199) AS band_1800_2199,
               count(*) FILTER (WHERE rating BETWEEN 2200 AND 2599) AS band_2200_2599,
               count(*) FILTER (WHERE rating >= 2600) AS band_ge_2600
        FROM rows GROUP BY theme)
SELECT *, row_number() OVER (ORDER BY band_ge_2600 DESC, band_2200_2599 DESC, theme) AS rank FROM agg"""

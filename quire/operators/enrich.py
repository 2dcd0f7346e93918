"""Per-puzzle enrichment: solver side, first-move piece, display position, tag list.

``solver_side`` and the tag list are plain Spark expressions.  The display
position and the first-move piece need the rules of chess (move 0 is played on
the FEN's board), so they come from one ``mapInArrow`` pass that
computes both at once; nothing else in the row is turned into Python values.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.functions.text import tokens

ENRICHED_TYPES = {
    "side_to_move": "string",
    "first_move_piece": "string",
    "display_fen": "string",
    "display_error": "boolean",
}


def solver_side(fen) -> Column:
    """'b' when the FEN's second field is 'w', 'w' for any other text, null without one."""
    parts = tokens(fen)
    return (F.when(F.size(parts) < 2, F.lit(None).cast("string"))
            .when(F.get(parts, 1) == "w", F.lit("b"))
            .otherwise(F.lit("w")))


def sorted_tag_list(tags) -> Column:
    """Distinct tags sorted by code point and joined by one space; null when none."""
    tags = F.col(tags) if isinstance(tags, str) else tags
    return F.when(F.size(tags) > 0, F.array_join(F.array_sort(F.array_distinct(tags)), " "))


def _position_fields(prefix: str) -> list[T.StructField]:
    return [T.StructField(f"{prefix}display_fen", T.StringType()),
            T.StructField(f"{prefix}display_error", T.BooleanType()),
            T.StructField(f"{prefix}first_move_piece", T.StringType())]


def with_positions(df: DataFrame, prefix: str = "") -> DataFrame:
    """Add display_fen, display_error and first_move_piece from ``fen`` and ``moves``.

    ``moves`` is the trimmed, space-separated move text.  Runs as one
    ``mapInArrow`` stage; every input column passes through unchanged.
    """
    from quire.session import ship_package
    ship_package(df.sparkSession)
    schema = T.StructType(list(df.schema.fields) + _position_fields(prefix))
    names = [f.name for f in _position_fields(prefix)]

    def derive(batches):
        from quire.functions.chess import after_first_move
        for batch in batches:
            fens = batch.column("fen")
            out = [after_first_move(fen, (moves or "").split())
                   for fen, moves in zip(fens.to_pylist(), batch.column("moves").to_pylist())]
            for i, kind in enumerate((fens.type, pa.bool_(), fens.type)):
                batch = batch.append_column(names[i], pa.array([o[i] for o in out], kind))
            yield batch

    return df.mapInArrow(derive, schema)


def enrich(catalog: DataFrame) -> DataFrame:
    """The catalog with side_to_move, first_move_piece, display_fen, display_error and themes."""
    return (with_positions(catalog)
            .withColumn("side_to_move", solver_side("fen"))
            .withColumn("themes", sorted_tag_list("tags")))


def enrichment_progress(enriched: DataFrame) -> DataFrame:
    """One row per stage ('side_piece', 'position'): total, pending, done, percent, errors."""
    agg = enriched.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("side_to_move").isNull()).alias("side_pending"),
        F.count_if(F.col("display_fen").isNull()).alias("position_pending"),
        F.count_if(F.coalesce(F.col("display_error"), F.lit(False))).alias("position_errors"),
    )
    stages = F.array(
        F.struct(F.lit("side_piece").alias("stage"), F.col("side_pending").alias("pending"),
                 F.col("side_pending").alias("errors")),
        F.struct(F.lit("position").alias("stage"), F.col("position_pending").alias("pending"),
                 F.col("position_errors").alias("errors")),
    )
    rows = agg.select("total", F.inline(stages))
    done = F.col("total") - F.col("pending")
    return rows.select(
        "stage", "total", "pending", done.alias("done"),
        F.when(F.col("total") > 0, done * 100.0 / F.col("total")).otherwise(F.lit(0.0)).alias("pct_done"),
        "errors")


def resume_enrichment(snapshot: DataFrame) -> DataFrame:
    """Finish enrichment of a snapshot, deriving only what is still pending.

    Missing enrichment columns are added as typed nulls.  A row whose
    side_to_move is null gets side and piece; a row whose display_fen is null
    gets display_fen and display_error.  Values already present are kept, so a
    second run over the output changes nothing.
    """
    for name, dtype in ENRICHED_TYPES.items():
        if name not in snapshot.columns:
            snapshot = snapshot.withColumn(name, F.lit(None).cast(dtype))
    side_pending = F.col("side_to_move").isNull()
    position_pending = F.col("display_fen").isNull()
    finished = snapshot.filter(~side_pending & ~position_pending)
    pending = snapshot.filter(side_pending | position_pending)
    derived = with_positions(pending, prefix="_new_")
    resumed = derived.select(
        *[c for c in snapshot.columns if c not in ENRICHED_TYPES],
        F.when(side_pending, solver_side("fen")).otherwise(F.col("side_to_move")).alias("side_to_move"),
        F.when(side_pending, F.col("_new_first_move_piece")).otherwise(F.col("first_move_piece"))
        .alias("first_move_piece"),
        F.when(position_pending, F.col("_new_display_fen")).otherwise(F.col("display_fen"))
        .alias("display_fen"),
        F.when(position_pending, F.col("_new_display_error")).otherwise(F.col("display_error"))
        .alias("display_error"),
    )
    return finished.select(*resumed.columns).unionByName(resumed)


# DuckDB SQL stating which piece stands on the solver's first source square
# after move 0 is played (over the catalog CTE).  Move 0 changes at most five
# squares -- source, target, the two castling squares and an en passant
# capture -- so the piece on one square is a CASE over those, with the FEN and
# both moves validated the way the chess helper parses them.
def _square(name: str) -> str:
    return f"((ascii(substr({name}, 2, 1)) - 49) * 8 + ascii(substr({name}, 1, 1)) - 97)"


def _at(board: str, square: str) -> str:
    return f"substr({board}, (7 - ({square}) // 8) * 8 + ({square}) % 8 + 1, 1)"


def first_move_piece_ctes() -> str:
    """CTEs ending in ``pieces (puzzle_id, first_move_piece)`` over the catalog."""
    from quire.sources.dump import CATALOG_SQL
    ws = "[^ \\t\\n\\v\\f\\r]+"
    expand = "replace(f[1], '/', '')"
    for n in range(8, 0, -1):
        expand = f"replace({expand}, '{n}', '{'.' * n}')"
    clock = "'[+-]?[0-9]+(_[0-9]+)*'"
    return f"""{CATALOG_SQL},
split AS (
  SELECT puzzle_id, regexp_extract_all(fen, '{ws}') AS f, regexp_extract_all(moves, '{ws}') AS m FROM catalog
),
parsed AS (
  SELECT puzzle_id, f, m, {expand} AS e,
         len(f) BETWEEN 1 AND 6
         AND len(string_split(f[1], '/')) = 8
         AND regexp_full_match(f[1], '[pnbrqkPNBRQK1-8/]*')
         AND NOT regexp_matches(f[1], '[1-8][1-8]')
         AND list_bool_and(list_transform(string_split(f[1], '/'), lambda r:
               length(regexp_replace(r, '[pnbrqkPNBRQK]', '.', 'g'))
               + list_sum(list_transform(regexp_extract_all(r, '[1-8]'), lambda d: CAST(d AS INTEGER) - 1))
               + 0 = 8))
         AND (len(f) < 2 OR f[2] IN ('w', 'b'))
         AND (len(f) < 3 OR f[3] = '-' OR regexp_full_match(f[3], '[KQABCDEFGH]{{0,4}}[kqabcdefgh]{{0,4}}'))
         AND (len(f) < 4 OR f[4] = '-' OR regexp_full_match(f[4], '[a-h][1-8]'))
         AND (len(f) < 5 OR (regexp_full_match(f[5], {clock}) AND TRY_CAST(replace(f[5], '_', '') AS HUGEINT) >= 0))
         AND (len(f) < 6 OR (regexp_full_match(f[6], {clock}) AND TRY_CAST(replace(f[6], '_', '') AS HUGEINT) >= 0))
           AS fen_ok,
         len(f) < 2 OR f[2] = 'w' AS white,
         CASE WHEN len(f) >= 4 AND regexp_full_match(f[4], '[a-h][1-8]') THEN {_square('f[4]')} END AS ep
  FROM split
),
moved AS (
  SELECT *, m[1] = '0000' AS null_move,
         regexp_full_match(coalesce(m[1], ''), '[a-h][1-8][a-h][1-8][nbrqpk]?')
           AND substr(m[1], 1, 2) <> substr(m[1], 3, 2) AS move_ok,
         {_square('substr(m[1], 1, 2)')} AS src, {_square('substr(m[1], 3, 2)')} AS dst0,
         nullif(substr(m[1], 5, 1), '') AS promo
  FROM parsed WHERE len(m) >= 2
),
castled AS (
  SELECT *, {_at('e', 'src')} AS pc,
         CASE WHEN src IN (4, 60) AND upper({_at('e', 'src')}) = 'K' AND promo IS NULL
                   AND dst0 = src + 2 AND upper({_at('e', 'src + 2')}) <> 'R' THEN src + 3
              WHEN src IN (4, 60) AND upper({_at('e', 'src')}) = 'K' AND promo IS NULL
                   AND dst0 = src - 2 AND upper({_at('e', 'src - 2')}) <> 'R' THEN src - 4
              ELSE dst0 END AS dst
  FROM moved WHERE fen_ok AND (null_move OR move_ok)
),
played AS (
  SELECT *, {_at('e', 'dst')} AS captured, upper(pc) AS kind, coalesce(upper(promo), upper(pc)) AS kind_after,
         CASE WHEN white THEN 0 ELSE 56 END AS rank_base, dst % 8 < src % 8 AS a_side
  FROM castled
),
flagged AS (
  SELECT *, coalesce(kind = 'P' AND dst = ep AND abs(dst - src) IN (7, 9) AND captured = '.', false)
           AS ep_capture,
         kind_after = 'K' AND captured <> '.' AND (captured = upper(captured)) = white AS castle_own,
         CASE WHEN white THEN (CASE WHEN ep >= 8 THEN ep - 8 ELSE ep + 56 END) ELSE ep + 8 END AS ep_square
  FROM played
  WHERE null_move OR pc <> '.'
),
answer AS (
  SELECT puzzle_id, m, {_square('substr(m[2], 1, 2)')} AS q,
         regexp_full_match(m[2], '[a-h][1-8][a-h][1-8][nbrqpk]?') AND substr(m[2], 1, 2) <> substr(m[2], 3, 2)
           AS solver_ok,
         null_move, e, dst, src, kind_after, castle_own, ep_capture, ep_square, rank_base, a_side,
         NOT null_move AND ep_capture AND NOT white AND ep + 8 > 63 AS broken
  FROM flagged
),
piece AS (
  SELECT puzzle_id, CASE
           WHEN null_move THEN {_at('e', 'q')}
           WHEN castle_own AND q = rank_base + CASE WHEN a_side THEN 2 ELSE 6 END THEN 'K'
           WHEN castle_own AND q = rank_base + CASE WHEN a_side THEN 3 ELSE 5 END THEN 'R'
           WHEN castle_own AND q = dst THEN '.'
           WHEN NOT castle_own AND q = dst THEN kind_after
           WHEN q = src THEN '.'
           WHEN ep_capture AND q = ep_square THEN '.'
           ELSE {_at('e', 'q')} END AS p
  FROM answer WHERE solver_ok AND NOT broken
),
pieces AS (
  SELECT c.puzzle_id, CASE WHEN p.p <> '.' THEN upper(p.p) END AS first_move_piece
  FROM catalog c LEFT JOIN piece p ON p.puzzle_id = c.puzzle_id
)"""


FIRST_MOVE_PIECE_SQL = first_move_piece_ctes() + "\nSELECT * FROM pieces"

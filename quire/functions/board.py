"""The solver's first piece as Spark column expressions, with no Python in the task.

Move 0 changes at most five squares: its source and target, the two squares
of a castling rook, and the square of a pawn taken en passant.  The piece on
the solver's first source square after move 0 is therefore a ``CASE`` over
those squares, read from the FEN's board expanded to a 64-character string.
The FEN and both moves are validated the way ``quire.functions.chess``
parses them, so the result equals ``chess.after_first_move``'s third value;
``tests/test_chess.py`` compares the two.

Squares are numbered 0..63 with a1 = 0 and h8 = 63.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import tokens

_UCI = r"^[a-h][1-8][a-h][1-8][nbrqpk]?$"
_CLOCK = r"^[+-]?[0-9]+(_[0-9]+)*$"


def expand_board(board: Column) -> Column:
    """Digits become that many dots: each rank becomes eight characters."""
    for n in range(8, 0, -1):
        board = F.replace(board, F.lit(str(n)), F.lit("." * n))
    return board


def _square(name: Column) -> Column:
    return ((F.ascii(F.substring(name, 2, 1)) - 49) * 8 + F.ascii(F.substring(name, 1, 1)) - 97)


def _at(board: Column, square: Column) -> Column:
    return board.substr((7 - F.floor(square / 8)) * 8 + square % 8 + 1, F.lit(1))


def _clock_ok(field: Column) -> Column:
    return field.rlike(_CLOCK) & ~field.rlike(r"^-.*[1-9]")


def with_first_move_piece(df: DataFrame, fen: str = "fen", moves: str = "moves",
                          out: str = "first_move_piece") -> DataFrame:
    """Add ``out``: the upper-case piece on move 1's source square after move 0, else null.

    Intermediate values are staged as columns so that each regular
    expression runs once per row rather than once per branch that reads it.
    """
    original = set(df.columns)
    df = df.withColumns({"_f": tokens(fen), "_m": tokens(moves)})
    f, m = F.col("_f"), F.col("_m")
    board_text = F.get(f, 0)
    expanded = expand_board(board_text)
    fen_ok = (
        (F.size(f) >= 1) & (F.size(f) <= 6)
        & board_text.rlike(r"^[pnbrqkPNBRQK1-8/]*$")
        & ~board_text.rlike(r"[1-8][1-8]")
        # Eight ranks of exactly eight squares once digits are expanded.
        & expanded.rlike(r"^([^/]{8}/){7}[^/]{8}$")
        & ((F.size(f) < 2) | F.get(f, 1).isin("w", "b"))
        & ((F.size(f) < 3) | (F.get(f, 2) == "-")
           | F.get(f, 2).rlike(r"^[KQABCDEFGH]{0,4}[kqabcdefgh]{0,4}$"))
        & ((F.size(f) < 4) | (F.get(f, 3) == "-") | F.get(f, 3).rlike(r"^[a-h][1-8]$"))
        & ((F.size(f) < 5) | _clock_ok(F.get(f, 4)))
        & ((F.size(f) < 6) | _clock_ok(F.get(f, 5))))
    m0, m1 = F.get(m, 0), F.get(m, 1)
    staged = df.withColumns({
        "_e": F.replace(expanded, F.lit("/"), F.lit("")),
        "_fen_ok": F.coalesce(fen_ok, F.lit(False)),
        "_white": (F.size(f) < 2) | (F.get(f, 1) == "w"),
        "_ep": F.when((F.size(f) >= 4) & F.get(f, 3).rlike(r"^[a-h][1-8]$"), _square(F.get(f, 3))),
        "_null": F.coalesce(m0 == "0000", F.lit(False)),
        "_move_ok": F.coalesce(m0.rlike(_UCI) & (F.substring(m0, 1, 2) != F.substring(m0, 3, 2)), F.lit(False)),
        "_src": _square(F.substring(m0, 1, 2)),
        "_dst0": _square(F.substring(m0, 3, 2)),
        "_promo": F.nullif(F.substring(m0, 5, 1), F.lit("")),
        "_q": _square(F.substring(m1, 1, 2)),
        "_solver_ok": F.coalesce(m1.rlike(_UCI) & (F.substring(m1, 1, 2) != F.substring(m1, 3, 2)), F.lit(False)),
        "_two": F.size(m) >= 2,
    })
    e, src, dst0 = F.col("_e"), F.col("_src"), F.col("_dst0")
    pc = _at(e, src)
    king_home = src.isin(4, 60) & (F.upper(pc) == "K") & F.col("_promo").isNull()
    staged = staged.withColumns({
        "_pc": pc,
        "_dst": (F.when(king_home & (dst0 == src + 2) & (F.upper(_at(e, src + 2)) != "R"), src + 3)
                 .when(king_home & (dst0 == src - 2) & (F.upper(_at(e, src - 2)) != "R"), src - 4)
                 .otherwise(dst0)),
    })
    dst, white, ep = F.col("_dst"), F.col("_white"), F.col("_ep")
    staged = staged.withColumns({
        "_captured": _at(e, dst),
        "_kind": F.upper(F.col("_pc")),
        "_a_side": dst % 8 < src % 8,
        "_rank_base": F.when(white, F.lit(0)).otherwise(F.lit(56)),
        "_ep_square": F.when(white, F.when(ep >= 8, ep - 8).otherwise(ep + 56)).otherwise(ep + 8),
    })
    captured, kind = F.col("_captured"), F.col("_kind")
    staged = staged.withColumns({
        "_kind_after": F.coalesce(F.upper(F.col("_promo")), kind),
        "_ep_capture": F.coalesce((kind == "P") & (dst == ep) & F.abs(dst - src).isin(7, 9) & (captured == "."),
                                  F.lit(False)),
    })
    kind_after, ep_capture = F.col("_kind_after"), F.col("_ep_capture")
    staged = staged.withColumn(
        "_castle_own", F.coalesce((kind_after == "K") & (captured != ".") & ((captured == F.upper(captured)) == white),
                                  F.lit(False)))
    castle_own, a_side, rank_base = F.col("_castle_own"), F.col("_a_side"), F.col("_rank_base")
    ep_square = F.col("_ep_square")
    q = F.col("_q")
    after = (F.when(F.col("_null"), _at(e, q))
             .when(castle_own & (q == rank_base + F.when(a_side, 2).otherwise(6)), F.lit("K"))
             .when(castle_own & (q == rank_base + F.when(a_side, 3).otherwise(5)), F.lit("R"))
             .when(castle_own & (q == dst), F.lit("."))
             .when(~castle_own & (q == dst), kind_after)
             .when(q == src, F.lit("."))
             .when(ep_capture & (q == ep_square), F.lit("."))
             .otherwise(_at(e, q)))
    broken = ~F.col("_null") & ep_capture & ~white & (ep + 8 > 63)
    valid = (F.col("_two") & F.col("_fen_ok") & (F.col("_null") | F.col("_move_ok"))
             & (F.col("_null") | (F.col("_pc") != ".")) & F.col("_solver_ok") & ~F.coalesce(broken, F.lit(False)))
    piece = F.when(F.coalesce(valid, F.lit(False)) & (after != "."), F.upper(after))
    return staged.withColumn(out, piece).drop(*[c for c in staged.columns if c not in original])

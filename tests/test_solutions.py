"""Solver lines, printed solutions and what is counted from them, on puzzles replayed by hand."""

from __future__ import annotations

import json

import pytest
from helpers import rows_of

from quire.plans import catalog, documents
from quire.sources.dump import RAW_COLUMNS

# A rook mates on the back rank, for either side.
WHITE_WINS = "6k1/1p3ppp/8/8/8/8/8/R5K1 b - - 0 1"
BLACK_WINS = "r5k1/8/8/8/8/1P6/5PPP/6K1 w - - 0 1"
AFTER_WHITE, AFTER_BLACK = "6k1/5ppp/1p6/8/8/8/8/R5K1 w - - 0 2", "r5k1/8/8/8/1P6/8/5PPP/6K1 b - - 0 1"

# Made up for the test: id, position, moves, tags.
PUZZLES = [
    ("white", WHITE_WINS, "b7b6 a1a7 b6b5 a7a8", "backRankMate short"),
    ("black", BLACK_WINS, " b3b4 a8a2\t b4b5 a2a1", "backRankMate"),
    ("illegal", WHITE_WINS, "b7b6 a1b2", "backRankMate"),
    ("single", WHITE_WINS, "b7b6", "short"),
    ("unreadable", WHITE_WINS, "b7b6 a1xx", "backRankMate fork"),
    ("promotes", "k7/1r4P1/8/8/8/8/8/K7 b - - 0 1", "b7h7 g7g8q", "fork"),
    ("no side", WHITE_WINS.split()[0], "b7b6", "fork"),
    ("no position", "what b - -", "b7b6 a1a8", "fork"),
]


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("puzzles"))
    rows = [(i, fen, moves, "1500", "80", "90", "100", tags, "", "") for i, fen, moves, tags in PUZZLES]
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS)).write.parquet(f"{path}/puzzle_dump.parquet")

    def puzzle(puzzle_id, fen, moves, side, display=""):
        return {"puzzle_id": puzzle_id, "fen": fen, "moves": moves.split(), "side_to_move": side, "display_fen": display}
    chapter = [puzzle("w1", WHITE_WINS, "b7b6 a1b2", "w", AFTER_WHITE), puzzle("b1", BLACK_WINS, "b3b4 a8a1", "b", AFTER_BLACK),
               *[puzzle(f"w{i}", WHITE_WINS, "b7b6 a1a8", "w", AFTER_WHITE) for i in (2, 3, 4, 5)]]
    book = {"title": "t", "total_puzzle_count": 6, "chapters": [{"title": "Mates", "puzzle_count": 6, "puzzles": chapter}]}
    book_row = spark.createDataFrame([(7, 1, json.dumps(book))], "doc_id long, book_id long, doc_text string")
    book_row.write.parquet(f"{path}/book_documents.parquet")
    return path


def by_id(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_solver_lines(spark, made_up):
    found = by_id(catalog.solver_line(spark, made_up))
    assert found["white"] == (["a1a7", "b6b5", "a7a8"], 3, AFTER_WHITE)
    assert found["black"] == (["a8a2", "b4b5", "a2a1"], 3, AFTER_BLACK)
    assert found["single"] == ([], 0, AFTER_WHITE)
    assert found["no position"] == (["a1a8"], 1, "what b - -")


def test_solution_texts(spark, made_up):
    assert by_id(catalog.solution_text(spark, made_up)) == {
        "white": ("1.Ra7 b5 2.Ra8#", r"1.\symrook{}a7 b5 2.\symrook{}a8\#"),
        "black": (r"1\ldots Ra2 2.b5 Ra1#", r"1\ldots \symrook{}a2 2.b5 \symrook{}a1\#"),
        "illegal": ("[ILLEGAL MOVE a1b2]",) * 2,
        "promotes": ("1.g8=Q+", r"1.g8=\symqueen{}+"),
        **dict.fromkeys(("single", "unreadable", "no side", "no position"), ("", "")),
    }


def test_lines_counted_by_tag(spark, made_up):
    assert by_id(catalog.corpus_line_check(spark, made_up)) == {
        "backRankMate": (4, 1, 1, 0, 50.0), "short": (2, 0, 0, 1, 50.0), "fork": (4, 0, 2, 1, 25.0)}


def test_progress_counts_what_is_missing(spark, made_up):
    assert by_id(catalog.enrichment_progress(spark, made_up)) == {
        "side_piece": (8, 1, 7, 87.5, 1), "position": (8, 0, 8, 100.0, 1)}


def test_printed_cells(spark, made_up):
    mate_w, mate_b = r"1.\symrook{}a8\#", r"1\ldots \symrook{}a1\#"
    cells = rows_of(documents.render_book(spark, made_up),
                    ["display_id", "section", "page_idx", "slot", "page_fill", "is_last", "position", "solution"])
    assert cells == [
        (1, 0, 0, 0, 4, False, AFTER_WHITE, "[ILLEGAL MOVE a1b2]"),
        (2, 0, 0, 1, 4, False, AFTER_WHITE, mate_w), (3, 0, 0, 2, 4, False, AFTER_WHITE, mate_w),
        (4, 0, 0, 3, 4, False, AFTER_WHITE, mate_w), (5, 0, 1, 0, 1, False, AFTER_WHITE, mate_w),
        (6, 1, 0, 0, 1, True, AFTER_BLACK, mate_b)]


def test_all_reports_in_one_table(spark, made_up):
    rows = catalog.analyze_corpus(spark, made_up).collect()
    reports = ["theme_summary", "high_rating_sparsity", "long_easy_themes", "short_hard_themes", "theme_rating_bands"]
    for name in reports:
        alone = [r.asDict() for r in getattr(catalog, name)(spark, made_up).collect()]
        assert [(r["rank"], r["theme"], {k: float(v) if v is not None else None for k, v in r.items() if k not in ("rank", "theme")})
                for r in alone] == [(r["rank"], r.theme, r.figures) for r in rows if r.report == name]
    summary = next(r for r in rows if r.report == "theme_summary")
    assert summary.theme == "backRankMate" and 4.0 in summary.figures.values()

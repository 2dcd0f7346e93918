"""Audits catch planted faults: made-up documents and rendered files, each with a known defect."""

from __future__ import annotations

import json

import pytest

from quire.operators import audit as A
from quire.sources import documents as DOC

from helpers import rows_of


def _puzzle(pid, side, fen, piece="Q", rating=1500):
    return {"puzzle_id": pid, "fen": fen, "moves": ["a2a3", "b7b6"], "move_count": 2, "rating": rating,
            "rating_deviation": 80, "popularity": 90, "nb_plays": 100, "game_url": "", "opening_tags": "",
            "side_to_move": side, "first_move_piece": piece, "display_fen": ""}


# A made-up book: chapter 1 lists black before white (render order puts white first),
# chapter 2 has an entry whose position is missing, and the declared total is wrong.
DOCUMENT = {
    "title": "t", "total_puzzle_count": 5,
    "chapters": [
        {"title": "one", "puzzles": [_puzzle("b1", "b", "F-b1"), _puzzle("w1", "w", "F-w1"),
                                     _puzzle("w2", "w", "F-w2")],
         "set_deliveries": [{"set_index": 0, "count_requested": 3, "count_delivered": 3}]},
        {"label": "two", "puzzles": [_puzzle("w3", "w", None, piece="R")],
         "set_deliveries": [{"set_index": 0, "count_requested": 2, "count_delivered": 1}]},
    ],
}


def _cells(pairs):
    return "\n".join(f"\\PuzzleCell{{{n}}}{{{fen}}}" for n, fen in pairs)


# Made-up rendered files for document 1, each with one planted defect.
RENDERS = {
    10: _cells([(1, "F-w1"), (2, "F-w2"), (3, "F-b1"), (4, "")]),        # faithful but the missing fen prints empty
    11: _cells([(1, "F-w2"), (2, "F-w1"), (3, "F-b1")]),                 # two cells swapped, last cell missing
    12: _cells([(1, "F-w1"), (1, "F-w2"), ("12a", "F-b1")]) + "\n{\\bfseries 1.} [ILLEGAL MOVE a2a4]",
}


@pytest.fixture(scope="module")
def docs(spark):
    table = spark.createDataFrame([(1, 7, json.dumps(DOCUMENT))], "doc_id bigint, book_id bigint, doc_text string")
    return DOC.parse_documents(table)


@pytest.fixture(scope="module")
def rendered(spark):
    return spark.createDataFrame([(rid, 1, text) for rid, text in RENDERS.items()],
                                 "render_id bigint, doc_id bigint, tex_text string")


def test_numbering_puts_white_first_and_keeps_the_missing_position(docs):
    got = rows_of(DOC.display_numbering(docs), ["display_id", "puzzle_id", "position"])
    assert got == [(1, "w1", "F-w1"), (2, "w2", "F-w2"), (3, "b1", "F-b1"), (4, "w3", None)]


def test_quotas_against_a_request(spark, docs):
    # The made-up request asks for 3 + 2 puzzles, 1 of them with a rook first; the book holds 3 + 1.
    request = {"chapters": [{"title": "one", "sets": [{"count": 3}]},
                            {"title": "two", "sets": [{"count": 2, "first_move_piece": "r", "side_to_move": "w",
                                                       "rating": [1400, 1600]}]}]}
    cfg = spark.createDataFrame([(7, "c", json.dumps(request))], "book_id bigint, config_name string, config_text string")
    joined = A.documents_with_requests(docs, cfg)
    book = A.book_quota(joined).first()
    assert (book["requested"], book["delivered"], book["passed"]) == (5, 4, False)
    chapters = rows_of(A.chapter_quota(joined), ["chapter_num", "requested", "delivered", "passed"])
    assert chapters == [(1, 3, 3, True), (2, 2, 1, False)]
    shortfall = rows_of(A.set_shortfall(joined), ["chapter_num", "set_index", "requested", "delivered", "side",
                                                  "rating_lo", "rating_hi", "piece"])
    assert shortfall == [(2, 0, 2, 1, "w", 1400, 1600, "r")]
    pieces = rows_of(A.piece_quota(joined), ["chapter_num", "piece", "requested", "actual", "passed"])
    assert pieces == [(2, "R", 2, 1, False)]


def test_every_failure_is_counted_once_and_inputs_are_parsed_twice_at_most(spark, docs, rendered):
    request = {"chapters": [{"sets": [{"count": 3, "first_move_piece": "q"}]}, {"sets": [{"count": 2, "first_move_piece": "r"}]}]}
    requests = spark.createDataFrame([(7, json.dumps(request))], "book_id bigint, config_text string")
    checks = A.document_checks(docs, rendered, requests)
    assert {r["check"]: r.failures for r in A.verdict(checks).collect()} == {
        "duplicate_ids": 0, "declared_total": 1, "book_quota": 1, "chapter_quota": 1, "piece_quota": 1,
        "render_count": 1, "sequence": 2, "render_order": 5, "id_gaps": 4, "illegal_moves": 1, "render_duplicates": 1}
    verdict = A.inspect(checks).first()
    assert (verdict.n_renders, verdict.n_failed, verdict.passed) == (3, 17, False)
    assert checks._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 4


def test_a_document_without_request_or_files_is_judged_on_itself(spark, docs, rendered):
    requests = spark.createDataFrame([], "book_id bigint, config_text string")
    checks = A.document_checks(docs, rendered.filter("doc_id = 0"), requests)
    assert {r["check"] for r in A.verdict(checks).filter("NOT passed").collect()} == {"declared_total"}

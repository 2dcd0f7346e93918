"""Topping up short books against a model that serves one set after another."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from quire.operators import refill as R
from quire.operators import select as S
from quire.plans import books as B
from quire.sources.configs import resolve_specs
from test_select import (CORPUS, _key, _passes, one_chapter, random_book, random_corpus, requests, sequential_model,
                         theme_rows)

DEFAULT_SORT = [{"field": "nb_plays", "order": "desc"}]


def plain_top_up(corpus, doc):
    picks = sequential_model(corpus, doc)
    held, added = {p for *_, p in picks}, []
    for ci, ch in enumerate(doc["chapters"], 1):
        for si, s in enumerate(ch["sets"]):
            need = (s.get("count") or 0) - sum(p[:2] == (ci, si) for p in picks)
            if (s.get("count") or 0) <= 0:
                continue
            matches = sorted((_key(p, s.get("sort", DEFAULT_SORT)), p["id"]) for p in corpus
                             if any(_passes(p, s, t) for t in p["tags"]))
            free = [i for _, i in matches if i not in held][:max(need, 0)]
            added += [(ci, si, rank, i) for rank, i in enumerate(free, 1)]
            held.update(free)
    return sorted(added)


def topped_up(spark, rows, books):
    specs = resolve_specs(requests(spark, books))
    out = {b: [] for b in books}
    for r in R.top_up(rows, specs, S.select_books(rows, specs).kept).collect():
        out[r.book_id].append((r.chapter_num, r.set_index, r.add_rank, r.puzzle_id))
    return {b: sorted(v) for b, v in out.items()}


def test_matches_one_set_after_another(spark, monkeypatch):
    rng = random.Random(21)
    corpus = random_corpus(rng, 120)
    books = {i: random_book(rng) for i in range(1, 13)}
    for i in range(1, 13):
        # Sets that differ little claim each other's puzzles.
        sets = [{"themes": [rng.choice(["fork", "pin"])], "count": rng.randint(3, 12), "min_popularity": rng.choice([0, 30])}
                for _ in range(6)]
        books[i]["chapters"].append({"title": "more", "sets": sets})
    # Five sets that want the same puzzles.
    books[13] = one_chapter(*[{"themes": ["fork"], "count": 4}] * 5, {"count": 70})
    rows = theme_rows(spark, [(p["id"], p["tags"], p["side"], p["piece"], p["rating"], p["pop"], p["plays"], "") for p in corpus])
    want = {b: plain_top_up(corpus, doc) for b, doc in books.items()}
    assert sum(map(len, want.values())) > 40
    assert topped_up(spark, rows, books) == want
    monkeypatch.setattr(S, "GROUP_LIMIT", 5)
    assert topped_up(spark, rows, books) == want


def test_full_books_and_sets_without_a_count_get_nothing(spark):
    books = {1: one_chapter({"themes": ["fork"], "count": 1}, {"themes": ["pin"]}, {"themes": ["pin"], "count": 0}),
             2: one_chapter({"themes": ["fork"], "count": 2}, {"themes": ["pin"], "count": 2})}
    assert topped_up(spark, theme_rows(spark, CORPUS), books) == {1: [], 2: [(1, 1, 1, "d")]}


def test_laws_on_the_sample_tables(spark, small_dir):
    added = B.top_up_books(spark, small_dir)
    sel = B.selection(spark, small_dir)
    both = added.select("book_id", "puzzle_id").unionByName(sel.kept.select("book_id", "puzzle_id"))
    assert added.count() > 0 and both.count() == both.distinct().count()
    filled = added.groupBy(*S.SET_KEY).agg(F.count(F.lit(1)).alias("n"))
    open_ = R.short_sets(sel.specs, sel.kept).join(filled, S.SET_KEY, "left").fillna(0, ["n"])
    assert open_.filter("n > need").count() == 0
    left = (sel.candidates.select(*[F.col(f"s_{c}").alias(c) for c in S.SET_KEY], "puzzle_id")
            .join(open_.filter("n < need"), S.SET_KEY).join(both, ["book_id", "puzzle_id"], "left_anti"))
    assert left.count() == 0

"""Quota selection on a small hand-made corpus, and against a plain sequential model."""

from __future__ import annotations

import json
import random
import re

import pytest
from pyspark.sql import functions as F

from quire.operators import select as S
from quire.sources.configs import resolve_specs

# (puzzle_id, tags, side, piece, rating, popularity, nb_plays, opening_tags)
CORPUS = [
    ("a", ["fork", "mateIn1"], "w", "Q", 1000, 90, 900, "Sicilian_Defense"),
    ("b", ["fork", "pin"], "b", "R", 1199, -5, 800, ""),
    ("c", ["pin", "mateIn2"], "w", "N", 1200, None, 700, "French_Defense"),
    ("d", ["pin"], "b", "B", 1500, 50, 600, ""),
    ("e", ["pin"], "w", "P", 1500, 99, 0, ""),
    ("f", ["pin"], "w", "K", 1500, 99, None, ""),
    ("g", [], "w", "Q", 1500, 99, 999, ""),
]

ROW_SCHEMA = ("puzzle_id string, tags array<string>, side_to_move string, first_move_piece string, "
              "rating bigint, popularity bigint, nb_plays bigint, opening_tags string")


def theme_rows(spark, corpus):
    base = spark.createDataFrame(corpus, ROW_SCHEMA)
    base = base.select(
        "*", F.lit("8/8/8/8/8/8/8/8 w - - 0 1").alias("fen"), F.lit("a1a2 a2a3").alias("moves"),
        F.lit(2).cast("bigint").alias("move_count"), F.lit(100).cast("bigint").alias("rating_deviation"),
        F.lit("").alias("game_url"), F.lit("").alias("display_fen"))
    return base.select(F.explode("tags").alias("theme"), "*")


def requests(spark, books):
    rows = [(book_id, f"book_{book_id}", json.dumps(doc)) for book_id, doc in books.items()]
    return spark.createDataFrame(rows, "book_id bigint, config_name string, config_text string")


def one_chapter(*sets, **extra):
    return {"book": {"title": "t"}, "filters": {"min_plays": 0, "min_popularity": 0},
            "chapters": [{"title": "c", "sets": list(sets)}], **extra}


CASES = {
    1: (one_chapter({"themes": ["fork"], "count": 2}, {"themes": ["pin"], "count": 2}), ["a", "b", "c"]),
    2: (one_chapter({"themes": ["fork", "pin"]}), ["b"]),
    3: (one_chapter({"themes": ["fork"], "mate_in": [1, 2]}), []),
    4: (one_chapter({"count": 2}), ["a"]),
    5: (one_chapter({"themes": ["pin"], "min_plays": 0, "min_popularity": 0}), ["b", "c", "d"]),
    6: (one_chapter({"themes": ["pin"], "min_popularity": 1}), ["d"]),
    7: (one_chapter({"themes": ["fork"], "opening": "s_cilian"}), ["a"]),
    8: (one_chapter({"themes": ["pin"], "rating": [1199, 1200]}), ["b", "c"]),
    9: (one_chapter({"themes": ["pin"], "rating": [1200, 1199]}), []),
    10: (one_chapter({"themes": ["pin"], "count": 0}, {"themes": ["pin"], "count": -3}), []),
    11: (one_chapter({"themes": ["pin"], "side_to_move": "BLACK", "first_move_piece": "b"}), ["d"]),
}


@pytest.fixture(scope="module")
def selected(spark):
    cfg = requests(spark, {k: v[0] for k, v in CASES.items()})
    result = S.select_books(theme_rows(spark, CORPUS), resolve_specs(cfg))
    picks = result["picks"].collect()
    return {k: sorted((r["chapter_pos"], r["puzzle_id"]) for r in picks if r["book_id"] == k) for k in CASES}


@pytest.mark.parametrize("book", sorted(CASES))
def test_fixture_cases(selected, book):
    assert [p for _, p in selected[book]] == CASES[book][1]
    assert [pos for pos, _ in selected[book]] == list(range(1, len(CASES[book][1]) + 1))


def test_first_claim_uses_the_slot(spark):
    # b is picked by both sets; the pin set keeps its second slot empty rather than taking d.
    cfg = requests(spark, {1: CASES[1][0]})
    specs = resolve_specs(cfg)
    picks = S.select_books(theme_rows(spark, CORPUS), specs)["picks"]
    deliveries = {r["set_index"]: r["count_delivered"] for r in S.set_deliveries(specs, picks).collect()}
    assert deliveries == {0: 2, 1: 1}


def test_chapter_sort_orders_then_keeps_set_order(spark):
    doc = one_chapter({"themes": ["pin"], "min_plays": 0, "min_popularity": 0})
    doc["chapters"][0]["sort"] = [{"field": "rating", "order": "DESC"}, {"field": "mate_in"}]
    picks = S.select_books(theme_rows(spark, CORPUS), resolve_specs(requests(spark, {1: doc})))["picks"]
    order = [r["puzzle_id"] for r in picks.orderBy("chapter_pos").collect()]
    assert order == ["d", "c", "b"]


# ---------------------------------------------------------------------------
# Randomized comparison with a one-set-at-a-time model of the selection.
# ---------------------------------------------------------------------------

SORT_FIELDS = ["rating", "popularity", "nb_plays", "side_to_move", "first_move_piece"]


def _passes(p, s, theme):
    tags = p["tags"]
    if s.get("themes"):
        if theme != s["themes"][0]:
            return False
        required = s["themes"][1:] + [f"mateIn{n}" for n in s.get("mate_in", [])]
    else:
        required = [f"mateIn{n}" for n in s.get("mate_in", [])]
    if any(t not in tags for t in required):
        return False
    side = s.get("side_to_move")
    if side is not None:
        want = {"white": "w", "w": "w", "black": "b", "b": "b"}.get(side.lower(), side)
        if p["side"] != want:
            return False
    if "rating" in s and not s["rating"][0] <= p["rating"] <= s["rating"][1]:
        return False
    if s.get("first_move_piece") and p["piece"] != s["first_move_piece"].upper():
        return False
    if p["plays"] is None or p["plays"] < max(s.get("min_plays", 0), 1):
        return False
    pop = s.get("min_popularity", 0)
    return pop <= 0 or (p["pop"] is not None and p["pop"] >= pop)


def _key(p, sort):
    low = -(2 ** 62)
    key = []
    for e in sort:
        field = {"side_to_move": "side", "first_move_piece": "piece", "nb_plays": "plays",
                 "popularity": "pop"}.get(e["field"], e["field"])
        v = p[field]
        v = ord(v) if isinstance(v, str) else v
        v = low if v is None else v
        key.append(-v if e.get("order") == "desc" else v)
    return key


def sequential_model(corpus, doc):
    seen, picks = set(), []
    for ci, ch in enumerate(doc["chapters"], 1):
        for si, s in enumerate(ch.get("sets", [])):
            cands = [(p, t) for p in corpus for t in p["tags"] if _passes(p, s, t)]
            cands.sort(key=lambda pt: (_key(pt[0], s.get("sort", [{"field": "nb_plays", "order": "desc"}])),
                                       pt[0]["id"], pt[1]))
            if s.get("count") is not None:
                cands = cands[:max(s["count"], 0)]
            for rank, (p, _) in enumerate(cands, 1):
                if p["id"] not in seen:
                    seen.add(p["id"])
                    picks.append((ci, si, rank, p["id"]))
    return sorted(picks)


def random_corpus(rng, n):
    tags = ["fork", "pin", "skewer", "mate", "mateIn1", "mateIn2"]
    out = []
    for i in range(n):
        out.append({"id": f"p{i:03d}", "tags": rng.sample(tags, rng.randint(0, 3)),
                    "side": rng.choice("wb"), "piece": rng.choice("QRBNPK"),
                    "rating": rng.randint(800, 2000), "pop": rng.choice([None, -10, 20, 60, 95]),
                    "plays": rng.choice([None, 0, 1, 5, 50, 500, 500])})
    return out


def random_book(rng):
    chapters = []
    for _ in range(rng.randint(1, 3)):
        sets = []
        for _ in range(rng.randint(1, 4)):
            s = {}
            if rng.random() < 0.85:
                s["themes"] = rng.sample(["fork", "pin", "skewer", "mate"], rng.randint(1, 2))
            if rng.random() < 0.5:
                s["side_to_move"] = rng.choice(["white", "B", "w", "either"])
            if rng.random() < 0.4:
                lo = rng.randint(800, 1600)
                s["rating"] = [lo, lo + rng.randint(-100, 600)]
            if rng.random() < 0.3:
                s["first_move_piece"] = rng.choice("qrbnpk")
            if rng.random() < 0.2:
                s["mate_in"] = [rng.choice([1, 2])]
            if rng.random() < 0.85:
                s["count"] = rng.randint(-1, 6)
            if rng.random() < 0.7:
                s["sort"] = [{"field": f, "order": rng.choice(["asc", "desc"])}
                             for f in rng.sample(SORT_FIELDS, rng.randint(1, 2))]
            if rng.random() < 0.3:
                s["min_popularity"] = rng.choice([0, 30, 90])
            sets.append(s)
        chapters.append({"title": "x", "sets": sets})
    return {"book": {"title": "r"}, "filters": {"min_plays": 0, "min_popularity": 0}, "chapters": chapters}


def test_matches_sequential_model(spark):
    rng = random.Random(7)
    corpus = random_corpus(rng, 80)
    books = {i: random_book(rng) for i in range(1, 16)}
    rows = [(p["id"], p["tags"], p["side"], p["piece"], p["rating"], p["pop"], p["plays"], "")
            for p in corpus]
    picks = S.select_books(theme_rows(spark, rows), resolve_specs(requests(spark, books)))["picks"]
    got = {}
    for r in picks.collect():
        got.setdefault(r["book_id"], []).append((r["chapter_num"], r["set_index"], r["set_rank"], r["puzzle_id"]))
    for book_id, doc in books.items():
        assert sorted(got.get(book_id, [])) == sequential_model(corpus, doc), book_id


def test_result_independent_of_partitioning(spark):
    cfg = requests(spark, {k: v[0] for k, v in CASES.items()})
    rows = theme_rows(spark, CORPUS).repartition(5)
    a = S.select_books(rows, resolve_specs(cfg))["picks"]
    b = S.select_books(theme_rows(spark, CORPUS).coalesce(1), resolve_specs(cfg))["picks"]
    cols = ["book_id", "chapter_num", "chapter_pos", "set_index", "set_rank", "puzzle_id"]
    assert sorted(map(tuple, a.select(cols).collect())) == sorted(map(tuple, b.select(cols).collect()))


def test_balanced_paths_give_the_same_picks(spark, monkeypatch):
    """Quotas above the window bound and large chapters take the balanced ranking; picks must not change."""
    rng = random.Random(11)
    corpus = random_corpus(rng, 80)
    books = {i: random_book(rng) for i in range(1, 11)}
    rows = [(p["id"], p["tags"], p["side"], p["piece"], p["rating"], p["pop"], p["plays"], "")
            for p in corpus]
    cols = ["book_id", "chapter_num", "chapter_pos", "set_index", "set_rank", "puzzle_id"]

    def run():
        picks = S.select_books(theme_rows(spark, rows), resolve_specs(requests(spark, books)))["picks"]
        return sorted(map(tuple, picks.select(cols).collect()))

    plain = run()
    monkeypatch.setattr(S, "GROUP_LIMIT", 2)
    monkeypatch.setattr(S, "CHAPTER_LIMIT", 4)
    facts = S.spec_facts(resolve_specs(requests(spark, books)))
    assert facts.open.n_sets > 0 and facts.n_large_chapters > 0
    balanced = run()
    assert balanced == plain
    got = {}
    for book_id, chapter_num, _, set_index, set_rank, puzzle_id in balanced:
        got.setdefault(book_id, []).append((chapter_num, set_index, set_rank, puzzle_id))
    for book_id, doc in books.items():
        assert sorted(got.get(book_id, [])) == sequential_model(corpus, doc), book_id


def test_a_book_is_selected_the_same_alone_or_with_others(spark, small_dir):
    from quire.plans import books as B
    from quire.sources import configs as C
    rows = B.selectable_rows(spark, small_dir)
    cfg = B.requests(spark, small_dir)
    cols = ["book_id", "chapter_num", "chapter_pos", "set_index", "set_rank", "puzzle_id"]
    together = S.select_books(rows, C.resolve_specs(cfg))["picks"].select(cols).collect()
    ids = sorted(r["book_id"] for r in cfg.select("book_id").collect())
    for book_id in ids[:3] + ids[-2:]:
        alone = S.select_books(rows, C.resolve_specs(cfg.filter(F.col("book_id") == book_id)))["picks"]
        assert sorted(map(tuple, alone.select(cols).collect())) == \
            sorted(tuple(r) for r in together if r["book_id"] == book_id), book_id


def test_shuffled_joins_give_the_same_picks(spark, monkeypatch):
    """Beyond the broadcast bounds the sets and chapters are shuffled instead; picks must not change."""
    rng = random.Random(13)
    corpus = random_corpus(rng, 60)
    books = {i: random_book(rng) for i in range(1, 8)}
    rows = [(p["id"], p["tags"], p["side"], p["piece"], p["rating"], p["pop"], p["plays"], "")
            for p in corpus]
    cols = ["book_id", "chapter_num", "chapter_pos", "set_index", "set_rank", "puzzle_id"]

    def run():
        picks = S.select_books(theme_rows(spark, rows), resolve_specs(requests(spark, books)))["picks"]
        return sorted(map(tuple, picks.select(cols).collect()))

    plain = run()
    monkeypatch.setattr(S, "BROADCAST_SET_BANDS", 0)
    monkeypatch.setattr(S, "BROADCAST_CHAPTERS", 0)
    monkeypatch.setattr(S, "GROUP_LIMIT", 3)
    # Spark would still broadcast small tables by itself; switch that off too.
    for key in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"):
        spark.conf.set(key, "-1")
    try:
        shuffled = run()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert shuffled == plain


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plan_scans_rows_once_per_branch_whatever_the_number_of_sets(spark):
    """One set or sixty: a broadcast join on theme, a per-task quota cut, and the same row scans."""
    rows = theme_rows(spark, CORPUS)
    few = requests(spark, {1: one_chapter({"themes": ["pin"], "count": 2})})
    many_sets = [{"themes": [t], "count": c, "rating": [lo, lo + 300]}
                 for t in ("pin", "fork") for c in (1, 2, 3) for lo in range(900, 1900, 100)]
    many = requests(spark, {b: one_chapter(*many_sets) for b in (1, 2)})
    plans = {}
    for name, cfg in (("few", few), ("many", many)):
        top = S.select_books(rows, resolve_specs(cfg))["top"]
        top.write.format("noop").mode("overwrite").save()
        plans[name] = _physical(top)
    for plan in plans.values():
        assert "BroadcastHashJoin" in plan
        assert "WindowGroupLimit" in plan
    assert plans["few"].count("LocalTableScan") == plans["many"].count("LocalTableScan")


@pytest.mark.parametrize("partitions", [3, 8, 16])
def test_global_row_number_equals_a_window_at_any_partition_count(spark, partitions):
    from pyspark.sql import Window
    from quire.operators.ranking import global_row_number
    # Made-up rows: one hot group holding most rows, ties on the first key broken by the id.
    df = spark.range(0, 6000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise((F.col("id") % 5).cast("string")).alias("g"),
        (F.col("id") % 37).alias("k"), F.col("id"))
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        got = global_row_number(df, ["g"], ["k", "id"], "r").select("g", "id", "r").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    want = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy("k", "id"))).select("g", "id", "r")
    assert sorted(map(tuple, got)) == sorted(map(tuple, want.collect()))


def test_openings_are_patterns_read_from_the_set(spark):
    tags = ["Vireo_Defense Vireo_Defense_Main", "vireo-defense", "Çedilla_Gambit", r"Odd\Name", "100%_Line", "", None]
    rows = theme_rows(spark, [(f"p{i}", ["pin"], "w", "Q", 1500, 9, 9, t) for i, t in enumerate(tags)])
    asked = {"VIREO_DEF": "p0 p1", "Çedilla": "p2", "çedilla": "", r"odd\name": "p3", "0%line": "p4", "%": "p0 p1 p2 p3 p4 p5", "e_m": "p0"}
    cfg = requests(spark, {i: one_chapter({"themes": ["pin"], "opening": o}) for i, o in enumerate(asked)})
    found = {i: [] for i in range(len(asked))}
    for r in S.select_books(rows, resolve_specs(cfg)).kept.orderBy("puzzle_id").collect():
        found[r.book_id].append(r.puzzle_id)
    assert [" ".join(v) for v in found.values()] == list(asked.values())


def test_plan_does_not_grow_with_openings_and_chapter_sorts(spark):
    rows, sizes = theme_rows(spark, CORPUS), []
    for n in (1, 30):
        books = {i: one_chapter({"themes": ["pin"], "opening": f"name{i}", "count": 2}) for i in range(n)}
        for i, doc in books.items():
            doc["chapters"][0]["sort"] = [{"field": f} for f in S.NUMERIC_FIELDS[:1 + i % 5]]
        sel = S.select_books(rows, resolve_specs(requests(spark, books)))
        picks = S.chapter_sort(S.first_claim_dedup(sel.top), S.chapter_flags(sel.specs), sel.facts)
        sizes.append(_physical(picks).count("CASE WHEN"))
    assert sizes[0] == sizes[1]


def test_chapter_keys_order_like_their_values(spark):
    rng = random.Random(5)
    rows = [(f"p{i:02d}", ["pin"], "w", rng.choice("QRB"), rng.choice([900, 1500]), rng.choice([-4, 0, 7]), 5,
             rng.choice([None, "", "a", "A_b", "a_b_c", "é", "z"])) for i in range(60)]
    fields = {"opening_tags": lambda r: (r[7] is not None, (r[7] or "").lower().encode()), "rating": lambda r: r[4],
              "popularity": lambda r: r[5], "first_move_piece": lambda r: r[3].lower()}
    docs, want = {}, {}
    for book in range(12):
        sort = [(f, rng.random() < .5) for f in rng.sample(list(fields), 3)]
        docs[book] = one_chapter({"themes": ["pin"], "sort": [{"field": "move_count"}]})
        docs[book]["chapters"][0]["sort"] = [{"field": f, **({"order": "Desc"} if down else {})} for f, down in sort]
        want[book] = sorted(rows)
        for f, down in reversed(sort):
            want[book].sort(key=fields[f], reverse=down)
    picks = S.select_books(theme_rows(spark, rows), resolve_specs(requests(spark, docs))).picks
    for book in docs:
        # A reversed stable sort keeps equal rows in their order, as the chapter does.
        got = [r.puzzle_id for r in picks.filter(F.col("book_id") == book).orderBy("chapter_pos").collect()]
        assert got == [r[0] for r in want[book]], docs[book]["chapters"][0]["sort"]


def test_large_quotas_sort_only_what_they_can_reach(spark):
    """A quota above the window bound reads a few thousand rows of a hot set, and loses none that it needs."""
    rows = spark.range(100_000).select(
        F.lit(1).alias("book_id"), F.lit(1).alias("chapter_num"), F.lit(0).alias("set_index"), F.lit(1001).alias("count"),
        F.array(-(F.col("id") * 7919 % 100_000), F.col("id")).alias("sort_key"))
    left = S.within_reach(rows, 1)
    assert 1001 <= left.count() < 6000
    assert left.orderBy("sort_key").limit(1001).collect() == rows.orderBy("sort_key").limit(1001).collect()


def test_small_quotas_sort_only_what_they_can_reach(spark, monkeypatch):
    corpus = [(f"p{i:04}", ["pin"], "w", "Q", 1000, 50, i + 1, "") for i in range(5000)]
    reached, whole = [], S.within_reach
    monkeypatch.setattr(S, "within_reach", lambda *args: reached.append(whole(*args)) or reached[-1])
    asked = resolve_specs(requests(spark, {1: one_chapter({"themes": ["pin"], "count": 3})}))
    top = S.select_books(theme_rows(spark, corpus), asked).top
    assert [r.puzzle_id for r in top.orderBy("set_rank").collect()] == ["p4999", "p4998", "p4997"]
    assert 3 <= reached[0].count() < 500


def test_a_backlog_sorts_only_what_it_can_reach(spark, monkeypatch):
    corpus = [(f"p{i:04}", ["pin"], "w", "Q", 1000, 50, i + 1, "") for i in range(5000)]
    reached, whole = [], S.within_reach
    monkeypatch.setattr(S, "within_reach", lambda *args: reached.append(whole(*args)) or reached[-1])
    asked = resolve_specs(requests(spark, {book: one_chapter({"themes": ["pin"], "count": 3}) for book in (1, 2)}))
    kept = S.select_many(theme_rows(spark, corpus), asked).kept
    assert [r.puzzle_id for r in kept.orderBy("book_id", "set_rank").collect()] == ["p4999", "p4998", "p4997"] * 2
    assert 3 <= reached[0].count() < 500


def test_sets_that_differ_only_in_their_count_are_ranked_once(spark):
    corpus = [(f"p{i:04}", ["pin"], "w", "Q", 1000, 50, i + 1, "") for i in range(1200)]
    counts = [2, 5, 0, None, 1100, 3]
    asked = resolve_specs(requests(spark, {book: one_chapter({"themes": ["pin"]} | ({} if n is None else {"count": n}))
                                           for book, n in enumerate(counts)}))
    distinct, members = S.alike_sets(asked)
    assert sorted(r["count"] or 0 for r in distinct.collect()) == [0, 5, 1100]
    assert members.count() == len(counts)
    kept = ["book_id", "set_rank", "puzzle_id", "count"]
    got = S.select_many(theme_rows(spark, corpus), asked).kept.select(*kept)
    assert sorted(map(str, got.collect())) == sorted(map(str, S.select_books(theme_rows(spark, corpus), asked).kept.select(*kept).collect()))


def test_pools_are_counted_without_moving_the_matches(spark):
    asked = resolve_specs(requests(spark, {1: one_chapter({"count": 3}, {"themes": ["pin"], "count": 9})}))
    sel = S.select_books(theme_rows(spark, CORPUS), asked)
    pools = S.set_pool_depth(sel.specs, sel.candidates, sel.kept)
    assert not re.search(r"hashpartitioning\([^)]*puzzle_id", pools._jdf.queryExecution().executedPlan().toString())
    # Without a theme, a to d match at each of their tags; "pin" holds b, c and d.
    assert [(r.pool_rows, r.pool_puzzles, r.thin) for r in pools.orderBy("set_index").collect()] == [(7, 4, False), (3, 3, True)]


def test_facts_come_from_one_aggregation(spark):
    specs = resolve_specs(requests(spark, {k: v[0] for k, v in CASES.items()}))
    spark.sparkContext.setJobGroup("facts", "request facts")
    try:
        facts = S.spec_facts(specs)
    finally:
        spark.sparkContext.setJobGroup("", "")
    assert (facts.n_sets, facts.open.n_sets, facts.max_count, facts.sorts_by_display) == (13, 8, 2, False)
    assert facts.bounded.first_themes == ["fork", "pin"]
    # One aggregation by chapter and one over all; adaptive execution counts each of their steps as a job.
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("facts")) <= 3

"""Moving quota within chapters, against handing it out one by one."""

from __future__ import annotations

import json
import random

from helpers import rows_of
from pyspark.sql import functions as F

from quire.operators import balance as B
from quire.operators import select as S
from quire.plans import books
from quire.sources.configs import resolve_specs


def one_by_one(sets):
    """New counts for ``(count, pool)`` of a chapter's sets."""
    new = [min(c, p) if c is not None and c > 0 else c for c, p in sets]
    spare = sum(c - n for (c, _), n in zip(sets, new) if c is not None)
    while spare:
        open_ = [i for i, (c, p) in enumerate(sets) if c is not None and c > 0 and new[i] < p]
        if not open_:
            break
        for i in open_[:spare]:
            new[i] += 1
        spare -= min(spare, len(open_))
    return new


def test_counts_match_handing_out_one_by_one(spark):
    rng = random.Random(9)
    chapters = {(b, c): [(rng.choice([None, 0, -2, 1, 5, 9, 30]), rng.choice([0, 1, 4, 12, 40])) for _ in range(rng.randint(1, 9))]
                for b in range(40) for c in (1, 2)}
    rows = [(b, c, i, n, pool) for (b, c), sets in chapters.items() for i, (n, pool) in enumerate(sets)]
    pools = spark.createDataFrame(rows, "book_id long, chapter_num long, set_index long, count_requested long, pool long")
    got = {}
    for r in B.balance(pools).orderBy("set_index").collect():
        got.setdefault((r.book_id, r.chapter_num), []).append(r.count_balanced)
    assert got == {k: one_by_one(v) for k, v in chapters.items()}


def test_only_counts_change_in_the_text():
    text = '{"b": 1.50, "x": "é", "chapters": [{"sets": []}, {"sort": null, "sets": [{"count": 4}, {"count": 2, "y": [1]}]}]}'
    new = json.loads(B.with_counts(text, {(2, 1): 7}))
    assert new == json.loads(text.replace('"count": 2', '"count": 7'))


def test_balanced_requests_of_the_sample_tables(spark, small_dir):
    balanced = books.balance_requests(spark, small_dir)
    waiting = spark.read.parquet(f"{small_dir}/request_backlog.parquet").withColumnRenamed("request_id", "book_id")
    specs = resolve_specs(waiting)
    plain = S.match_specs(books.selectable_rows(spark, small_dir), specs).groupBy(
        *[F.col(f"s_{c}").alias(c) for c in S.SET_KEY]).agg(F.count_distinct("puzzle_id").alias("n"))
    want = specs.join(plain, S.SET_KEY, "left").select(*S.SET_KEY, "count", F.coalesce("n", F.lit(0)))
    counts = balanced.withColumnRenamed("request_id", "book_id")
    assert rows_of(counts.select(*S.SET_KEY, "count_requested", "pool")) == rows_of(want)
    assert counts.filter("count_balanced > count_requested").count() > 0
    again = resolve_specs(B.rewrite_requests(waiting, counts))
    assert rows_of(again.select(*S.SET_KEY, "count")) == rows_of(counts.select(*S.SET_KEY, "count_balanced"))
    assert rows_of(again.drop("count")) == rows_of(specs.drop("count"))

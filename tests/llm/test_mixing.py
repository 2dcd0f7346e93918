"""Balanced sampling: targets, balance of the flight, and the mix of a table."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quire.llm import mixing


def plain_targets(sizes, weights=(1, 2, 3), most=3):
    """Fill the sources up one by one."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    target, left = {}, sum(sizes.values())
    while True:
        open_ = [s for s in order if s not in target]
        unit = left / sum(weight[s] for s in open_) if open_ else 0
        full = next((s for s in open_ if weight[s] * unit > most * sizes[s]), "none")
        if full == "none":
            return target | {s: weight[s] * unit for s in open_}
        target[full] = most * sizes[full]
        left -= target[full]


def test_targets_match_filling_one_source_after_another(spark):
    for sizes in ({"b": 1000, "a": 10, None: 500, "c": 0}, {"x": 5}, {f"é{i}": i ** 3 for i in range(60)}, {None: 0}, {}):
        rows = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long")
        found = mixing.weigh_sources(rows).collect()
        assert {r.source: r.target for r in found} == pytest.approx(plain_targets(sizes))
        assert sorted(r.number for r in found) == list(range(1, len(sizes) + 1))


def off_target(rows):
    """Per source: how far its taken tokens are from the target, as a share of it, and its number of documents."""
    taken, want, n = defaultdict(int), {}, defaultdict(int)
    for r in rows:
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
        want[r.source] = r.target
        n[r.source] += 1
    return {s: (abs(taken[s] - t) / t if t else taken[s], n[s]) for s, t in want.items()}


def test_flight_keeps_both_totals_and_leaves_two_open():
    rng = np.random.default_rng(1)
    p, size = rng.random(5000), rng.integers(0, 900, 5000)
    q = mixing.flight(p, size, rng.random(5000))
    assert ((q > 0) & (q < 1)).sum() <= 2
    assert q.sum() == pytest.approx(p.sum()) and (q * size).sum() == pytest.approx((p * size).sum())


def test_flight_is_unbiased():
    rng = np.random.default_rng(2)
    p, size = np.array([0.2, 0.5, 0.7, 0.4]), np.array([3, 5, 5, 9])
    mean = np.mean([mixing.flight(p, size, rng.random(4)) for _ in range(20000)], axis=0)
    assert mean == pytest.approx(p, abs=0.02)


def test_landing_takes_the_nearest_choice():
    p, size = np.array([0.5, 1.0, 0.5, 0.0, 0.5]), np.array([100, 7, 90, 1, 11])
    assert mixing.land(p, size).tolist() == [1, 1, 0, 0, 0]


def test_a_few_very_long_documents_do_not_spoil_the_landing():
    rng = np.random.default_rng(6)
    for share in (0.1, 0.37, 0.5, 0.84):
        for _ in range(20):
            size = np.concatenate([rng.integers(1, 700, 500), rng.integers(9_000, 20_000, rng.integers(0, 5))])
            rng.shuffle(size)
            p = np.full(len(size), share)
            taken = mixing.settle(p, size, rng.random(len(size)), mixing.LANDING, True)
            assert set(taken) <= {0, 1} and abs(taken @ size - p @ size) < 0.01 * (p @ size)


def test_mix_of_a_table_in_blocks(spark, documents):
    texts = [None, "", *("w " * (i * 37 % 211) for i in range(4000))]
    docs = documents(texts, {i: (None if i % 11 == 0 else f"s{i % 3}") for i in range(len(texts))})
    sized = docs.select("doc_id", "source", mixing.token_count().alias("size"))
    targets = mixing.weigh_sources(sized)
    rows = mixing.balanced_copies(sized, targets, block_rows=100).collect()
    again = mixing.balanced_copies(sized.repartition(5), targets, block_rows=100).collect()
    assert {(r.doc_id, r.copies) for r in rows} == {(r.doc_id, r.copies) for r in again} and len(rows) == len(texts)
    assert max(off for off, _ in off_target(rows).values()) < 0.001


def test_sources_of_the_sample_tables_meet_their_targets(spark, mid_dir):
    """Documents have up to 20,000 words; sources with 20 documents still come within two percent."""
    found = off_target(mixing.mix_plan(spark, mid_dir).collect())
    assert sum(n >= 20 for _, n in found.values()) > 10
    assert max(off for off, n in found.values() if n >= 20) < 0.02, found


def test_one_source_for_each_host(spark):
    hosts = 100_000
    sized = spark.range(hosts * 2).select(F.col("id").alias("doc_id"), F.concat(F.lit("h"), F.col("id") % hosts).alias("source"),
                                          (F.col("id") % 7).alias("size"))
    found = mixing.balanced_copies(sized, mixing.weigh_sources(sized))
    assert found.count() == hosts * 2 and found.filter("copies NOT BETWEEN 0 AND 3").isEmpty()


def test_mix_repeats_documents_and_keeps_columns(documents):
    docs = documents(["a b c"] * 40 + [None], {i: "x" if i % 2 else "y" for i in range(41)})
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and 0 < mixed.count() <= 123
    assert mixing.mix(documents([])).count() == 0

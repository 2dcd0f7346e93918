"""Near copies against all pairs of small tables."""

from __future__ import annotations

import random

import numpy as np
import pytest

from quire.llm import near_copies as nc
from quire.llm.components import connected_components
from quire.sources.tables import read_table


def plain_groups(texts, n):
    sets = {}
    for i, t in texts.items():
        w = (t or "").encode().lower().split()
        sets[i] = frozenset(tuple(w[k:k + n]) for k in range(max(1, len(w) - n + 1))) if w else frozenset()
    group = {i: i for i in texts}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i
    ids = sorted(texts)
    for x, a in enumerate(ids):
        for b in ids[x + 1:]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                ra, rb = sorted((root(a), root(b)))
                group[rb] = ra
    return {i: (len(sets[i]), root(i)) for i in ids}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"n{rng.random()}"
    return " ".join(words)


def made_up_copies():
    rng = random.Random(3)
    texts = [None, "", "one", "ONE", "two words", "a b c d", "a b c d e", "É é", "é é"]
    for g in range(12):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([12, 60, 300]))]
        texts += [edited(rng, words, rng.randrange(0, max(2, len(words) // 18))) for _ in range(12)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("slice_rows", [4000, 5])
def test_groups_match_all_pairs(spark, documents, folder, monkeypatch, slice_rows):
    monkeypatch.setattr(nc, "SLICE_ROWS", slice_rows)
    texts = made_up_copies()
    rows = nc.near_copy_report(spark, folder(documents=documents(texts))).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == plain_groups(dict(enumerate(texts)), 4)


def test_groups_match_all_pairs_on_the_sample_tables(spark, small_dir):
    texts = {r.doc_id: r.text for r in read_table(spark, small_dir, "documents").collect()}
    rows = nc.near_copy_report(spark, small_dir).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == plain_groups(texts, 4)


def test_signature_estimates_similarity():
    rng = np.random.default_rng(5)
    pool = rng.integers(0, 2**63, 1200).astype(np.uint64)
    same = np.mean(nc.signature(pool[:1000]) == nc.signature(pool[200:]))
    assert same == pytest.approx(800 / 1200, abs=0.08)


def test_one_of_each_group_stays(documents):
    docs = documents(["a b c d e f g"] * 3 + [None, "x y z"])
    kept = nc.drop_near_copies(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 3, 4]
    assert nc.drop_near_copies(documents([])).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (200, 150), (200, 160)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 130)}, 150: 150, 160: 150, 200: 150}

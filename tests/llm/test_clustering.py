"""Clustering against a plain loop over whole vectors."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from quire.llm import clustering
from quire.sources.tables import read_table


def plain_clusters(rows):
    """What cluster_report returns, by comparing every vector with every centroid."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in kept[:16]]

    def near(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(3):
        own = [[] for _ in centroids]
        for _, v in kept:
            own[near(v)[1]].append(v)
        centroids = [[sum(x) // len(vs) for x in zip(*vs)] if vs else c for vs, c in zip(own, centroids)]
    found = [(i, *near(v)[::-1]) for i, v in kept]
    inertia = [sum(d for _, k, d in found if k == c) for c in range(len(centroids))]
    shas = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, k, d, inertia[k], sum(inertia), shas[k]) for i, k, d in found)


def test_clusters_of_the_sample_tables(spark, mid_dir):
    rows = [(r.vec_id, r.embedding) for r in read_table(spark, mid_dir, "embeddings").collect()]
    assert sorted(map(tuple, clustering.cluster_report(spark, mid_dir).collect())) == plain_clusters(rows)


@pytest.mark.parametrize("n", [0, 1, 9, 300])
def test_clusters_of_odd_vectors(spark, folder, monkeypatch, n):
    monkeypatch.setattr(clustering, "CHUNK_ROWS", 50)
    rng = random.Random(n)
    rows = [(i, [rng.choice([-1.5, -.01, 0., .25, 3.]) for _ in range(64)]) for i in range(n)]
    rows += [(i, v) for i, v in rows[:n // 3] for _ in range(3)]
    odd = [None, [], [0.5] * 63, [0.5] * 65, [None] + [0.5] * 63, [math.nan] + [0.5] * 63, [-math.inf] + [0.5] * 63, [1e30] * 64]
    table = spark.createDataFrame(rows + [(1000 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<double>")
    path = folder(embeddings=table.selectExpr("*", "1 AS cluster", "'x' AS distance"))
    assert sorted(map(tuple, clustering.cluster_report(spark, path).collect())) == plain_clusters(rows)


def test_dictionaries_lose_nothing():
    vectors = np.random.default_rng(5).integers(-9, 9, (700, 7))
    dictionaries, codes = clustering.encode(vectors)
    assert (clustering.decode(dictionaries, codes) == vectors).all()
    assert [d.shape[1] for d in dictionaries] == [2, 2, 2, 1] and max(map(len, dictionaries)) <= 18 ** 2

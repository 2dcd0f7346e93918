"""Shards: contiguous, balanced, gapless and whole."""

from __future__ import annotations

import zlib

from quire.llm import sharding


def test_shards_of_a_table(spark, documents, folder):
    texts = [None, "", "é" * 50, *("w" * (i % 97) for i in range(3000)), "x" * 5000]
    rows = sharding.shard_plan(spark, folder(documents=documents(texts).repartition(7))).collect()
    assert {r.doc_id for r in rows} == set(range(len(texts))) and len(rows) == len(texts)
    rows.sort(key=lambda r: r.doc_id)
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    sizes = [0] * 8
    for s in range(8):
        mine = [r for r in rows if r.shard == s]
        assert [r.slot for r in mine] == list(range(len(mine)))
        sizes[s] = sum(r.size for r in mine)
    assert max(sizes) - min(sizes) <= 2 * max(r.size for r in rows)
    before, whole = 0, sum(sizes)
    for r in rows:
        # The middle byte of a document decides.
        assert r.shard == (before + r.size // 2) * 8 // whole
        before += r.size
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))


def test_repeated_and_null_ids_and_clashing_columns(spark):
    rows = spark.createDataFrame([(None, 5, "a"), (1, 5, "b"), (1, 5, "c"), (2, 5, "d")], "doc_id long, size long, shard string")
    got = sharding.cut_into_shards(rows, 2).collect()
    assert sorted((r.shard, r.slot) for r in got) == [(0, 0), (0, 1), (1, 0), (1, 1)]
    assert sharding.cut_into_shards(rows.limit(0), 2).count() == 0

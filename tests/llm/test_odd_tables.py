"""Every document query on an empty table, and on one whose extra columns are named like the library's own."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from quire.llm import (factor_machine, filter_audit, fm_index, lines, mixing, near_copies, personal, quality, secrets, sharding,
                       suffix_array, templates)

QUERIES = {
    "quality": quality.quality_report, "lines": lines.line_report, "leaks": templates.leak_report,
    "personal data": personal.personal_data, "secrets": secrets.secret_report, "byte passages": suffix_array.passage_report,
    "shards": sharding.shard_plan, "near copies": near_copies.near_copy_report, "word passages": fm_index.passage_report,
    "mix": mixing.mix_plan, "classifier": factor_machine.quality_scores, "filter audit": filter_audit.filter_audit,
}
CLASHING = ["a", "b", "A", "block", "component", "copies", "file", "found", "key", "label", "line_no", "m", "number", "part", "rest", "same",
            "score", "shard", "size", "slot", "spans", "start", "target", "units", "words"]


@pytest.fixture(scope="module")
def tables(spark, documents, tmp_path_factory):
    rng = random.Random(12)
    prose = lambda n: " ".join(f"w{rng.randrange(400)}" for _ in range(n))
    shared = prose(130)
    texts = [None, "", "a@b.co token=abcdef01", shared, shared, prose(40) + " " + shared, *(prose(rng.randrange(90)) for _ in range(20))]
    docs = documents(texts, {i: f"s{i % 3}" for i in range(len(texts))})
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(9)], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([(1, shared)], "item_id long, text string")
    clashing = [c for c in CLASHING if c.lower() not in {x.lower() for x in CLASHING[:CLASHING.index(c)]}]
    made = {"plain": docs, "clashing": docs.select(*[F.lit("?").alias(c) for c in clashing], *docs.columns), "empty": docs.limit(0)}
    folders = {}
    for name, table in made.items():
        folders[name] = str(tmp_path_factory.mktemp(name))
        for file, rows in {"documents": table, "labels": labels, "benchmark": items}.items():
            rows.write.parquet(f"{folders[name]}/{file}.parquet")
    return folders


@pytest.mark.parametrize("name", QUERIES)
def test_odd_tables(spark, tables, name):
    rows = {kind: sorted(map(repr, QUERIES[name](spark, path).collect())) for kind, path in tables.items()}
    assert rows["clashing"] == rows["plain"] and rows["plain"]
    assert rows["empty"] == []

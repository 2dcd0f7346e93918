"""The filter audit against a run of every order over single documents, in Python and in SQL."""

from __future__ import annotations

import random
from itertools import permutations

import duckdb
from pyspark.sql import functions as F

from quire.llm import filter_audit as fa


def plain_audit(filters, failures):
    """Run every order over ``(failed filters, good, toxic)`` of single documents."""
    rows, removed_by = {}, dict.fromkeys(filters, 0)
    for order in map("".join, permutations(filters)):
        left = list(failures)
        for step, f in enumerate(order, 1):
            gone = [d for d in left if f in d[0]]
            left = [d for d in left if f not in d[0]]
            fails = [d for d in failures if f in d[0]]
            removed_by[f] += len(gone)
            rows[order, step] = [len(left), len(gone), len(fails) - len(gone), sum(d[0] == {f} for d in fails),
                                 sum(d[1] for d in gone), sum(d[2] for d in gone)]
    return {(order, step, *row, removed_by[order[step - 1]]) for (order, step), row in rows.items()}


def test_diagram_matches_every_order_for_any_number_of_filters():
    rng = random.Random(3)
    for filters in ("", "x", "xy", "xyz", "pqrst"):
        docs = [({f for f in filters if rng.random() < .4}, rng.random() < .5, rng.random() < .2) for _ in range(80)]
        counts = {}
        for failed, good, toxic in docs:
            mask = sum(1 << k for k, f in enumerate(filters) if f in failed)
            counts[mask] = tuple(map(sum, zip(counts.get(mask, (0, 0, 0)), (1, good, toxic))))
        rows = fa.audit_orders(filters, counts)
        assert len(rows) == len(set(rows)) and set(rows) == plain_audit(filters, docs)


def test_swaps_share_equal_nodes():
    diagram = fa.Diagram("abc", {})
    diagram.swap(0)
    assert [len(level) for level in diagram.nodes] == [1, 1, 1]


def sql_rows(documents, labels):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{documents}')")
    con.sql(f"CREATE VIEW labels AS SELECT * FROM read_parquet('{labels}')")
    return sorted(con.sql(fa.FILTER_AUDIT_SQL).fetchall())


def test_audit_of_the_sample_tables_matches_sql(spark, mid_dir):
    got = sorted(map(tuple, fa.filter_audit(spark, mid_dir).collect()))
    assert got == sql_rows(f"{mid_dir}/documents.parquet", f"{mid_dir}/labels.parquet")


def test_audit_of_odd_rows_matches_sql(spark, folder):
    long = " ".join(f"w{i}" for i in range(30000))
    texts = [None, "", None, "A B", "A B", long, long, "# " + long, "go " * 300, "é\xa0ü\x0bß " * 100, "OK " + long[:900]]
    docs = spark.createDataFrame([(i, t, ("en", None, "")[i % 3]) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string").withColumn("A", F.lit("clashes"))
    labels = spark.createDataFrame([(3, 1, 1), (4, None, 1), (5, 0, None), (6, 1, 0), (99, 1, 1)], "doc_id long, quality int, toxic int")
    path = folder(documents=docs, labels=labels)
    got = sorted(map(tuple, fa.filter_audit(spark, path).collect()))
    assert len(got) == 2 * 600
    assert got == sql_rows(f"{path}/documents.parquet/*.parquet", f"{path}/labels.parquet/*.parquet")


def test_repeated_rows_are_no_copies_of_each_other_and_empty_tables_give_nothing(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = documents(["a", "a"])
    judged = fa.judge(docs.unionByName(docs), labels)
    assert sorted(r.E for r in judged.collect()) == [False, False, True, True]
    assert fa.audit_filters(fa.judge(documents([]), labels), "ABCDE").count() == 0

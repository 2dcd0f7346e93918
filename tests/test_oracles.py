"""Each query with a SQL statement of its result must equal DuckDB's answer."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from quire.plans import books, catalog, documents
from quire.plans.oracles import oracle_queries

TABLES = ["puzzle_dump", "book_configs", "book_documents", "rendered_books"]


def _query(name):
    for module in (catalog, books, documents):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def _norm(value):
    if isinstance(value, float):
        return round(value, 9) if not math.isnan(value) else "nan"
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


@pytest.fixture(scope="module")
def duck(mid_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(mid_dir, t)}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_query_matches_sql(spark, duck, mid_dir, name):
    df = _query(name)(spark, mid_dir)
    expected_rel = duck.sql(oracle_queries()[name])
    columns = df.columns
    assert [c.lower() for c in expected_rel.columns] == [c.lower() for c in columns]
    got = sorted((tuple(_norm(r[c]) for c in columns) for r in df.collect()), key=repr)
    want = sorted((tuple(_norm(v) for v in row) for row in expected_rel.fetchall()), key=repr)
    assert len(got) == len(want)
    assert got == want


DUCK_TYPES = {"bigint": "BIGINT", "string": "VARCHAR", "double": "DOUBLE", "boolean": "BOOLEAN",
              "array<string>": "VARCHAR[]", "array<bigint>": "BIGINT[]"}


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_sql_types_match_the_query(spark, duck, mid_dir, name):
    rel = duck.sql(oracle_queries()[name])
    sql_types = dict(zip(rel.columns, [str(t) for t in rel.types]))
    for field in _query(name)(spark, mid_dir).schema.fields:
        assert sql_types.get(field.name) == DUCK_TYPES[field.dataType.simpleString()], field.name

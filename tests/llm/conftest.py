"""Helpers for the corpus operators: small document tables with odd rows."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from texts; ids count up from 0."""
    def build(texts, sources=None):
        rows = [(i, t, "en", (sources or {}).get(i, "web"), None if t is None else len(t)) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENTS)
    return build


@pytest.fixture
def folder(tmp_path):
    """Write tables as Parquet under one folder and return its path."""
    def write(**tables):
        for name, table in tables.items():
            table.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    return write

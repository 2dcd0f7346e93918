"""Helpers that several test modules import."""

from __future__ import annotations


def rows_of(df, columns=None):
    """Rows as sorted tuples, for order-free comparison."""
    columns = columns or df.columns
    return sorted((tuple(r[c] for c in columns) for r in df.select(*columns).collect()), key=repr)

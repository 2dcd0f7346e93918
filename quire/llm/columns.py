"""Column expressions over document text that several operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: What separates words: the space and the ASCII control characters tab to carriage return.
WORD_BREAK = r"[\x20\x09-\x0D]+"


def text_of(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a text in order; none for an empty text."""
    return F.filter(F.split(text, WORD_BREAK), lambda w: w != "")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


#: Matches whose positions are added up together; it keeps the work near linear in texts with very many matches.
MATCH_BLOCK = 512


def find_spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as ``array<struct<start, end, found>>`` in code points.

    The pieces between matches and the matches themselves come from the same
    left-to-right search, so their lengths add up to the positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), lambda piece: F.length(piece).cast("long"))
    spans = "array<struct<start:bigint,end:bigint,found:string>>"

    def last_end(placed: Column) -> Column:
        return F.try_element_at(placed, F.lit(-1))["end"]

    def place(matches: Column, gaps: Column) -> Column:
        def block(blocks: Column, first: Column) -> Column:
            def step(done: Column, i: Column) -> Column:
                at = F.coalesce(last_end(done), last_end(F.try_element_at(blocks, F.lit(-1))), F.lit(0).cast("long")) + gaps[i]
                return F.concat(done, F.array(F.struct(
                    at.alias("start"), (at + F.length(matches[i])).alias("end"), matches[i].alias("found"))))
            rows = F.sequence(first, F.least(first + MATCH_BLOCK, F.size(matches)) - 1)
            return F.concat(blocks, F.array(F.aggregate(rows, F.array().cast(spans), step)))
        firsts = F.sequence(F.lit(0), F.size(matches) - 1, F.lit(MATCH_BLOCK))
        return F.flatten(F.aggregate(firsts, F.array().cast(f"array<{spans}>"), block))

    return F.when(text.rlike(pattern),
                  bind(found, lambda m: bind(between, lambda g: place(m, g)))).otherwise(F.array().cast(spans))

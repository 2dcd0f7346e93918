"""Line deduplication that also finds lines one edit apart, by deletion neighbourhoods.

Two lines are one edit apart when deleting one character from each, or from
the longer one, leaves the same text.  Emitting every such variant of every
line would multiply the corpus by its line length, so the deletion goes from
coarse to fine.  First whole quarters of a line are deleted: lines one edit
apart agree on three quarters.  Only lines that share such a rest emit their
single deletions, and only inside the quarter that may differ.  The edit
distance confirms each match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.columns import text_of
from quire.llm.hashing import mix64
from quire.llm.scratch import sent_if_small, stored
from quire.session import ship_package
from quire.sources.tables import read_table

#: Characters from which on a line may be one edit away from an earlier one.  Shorter ones, such as page numbers, say
#: something else after an edit; they are removed only when they are equal.
MIN_CHARS = 8
QUARTERS = 4
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def lines_of(docs: DataFrame) -> DataFrame:
    """``(doc_id, line_no, line)`` for every line with text, without white space at its ends."""
    rows = docs.filter(F.col("doc_id").isNotNull()).select("doc_id", F.posexplode(F.split(text_of(), "\n")).alias("line_no", "line"))
    return rows.withColumn("line", F.trim(F.col("line"), F.lit(" \t\r\u000b\u000c"))).filter("line != ''")


def _rests(line: Column, size: Column) -> Column:
    """Per quarter, a hash of the line without it: once among lines up to this length, once up to one more."""
    def rest(longest: Column, part: int) -> Column:
        cut = F.floor(longest / QUARTERS).cast("int")
        left, right = cut * part, (longest - cut * (part + 1) if part < QUARTERS - 1 else F.lit(0)).cast("int")
        return F.xxhash64(longest, F.lit(part), F.substring(line, F.lit(1), left),
                          F.substring(line, size - right + 1, right))
    return F.array(*[rest(size + more, part) for more in (0, 1) for part in range(QUARTERS)])


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def deletions(line: str, begin: int, end: int) -> np.ndarray:
    """Hashes of the line with one character deleted, for each place from ``begin`` to ``end``; at last the whole line's."""
    codes = mix64(np.frombuffer(line.encode("utf-32-le"), np.uint32).astype(np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * _powers(_BASE, len(codes)))])
    places = np.arange(begin, end)
    return np.append(sums[places] + (sums[-1] - sums[places + 1]) * np.uint64(_INVERSE), sums[-1])


def candidate_lines(lines: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Distinct lines that agree with another one on all but a quarter: identity, first place and the quarters.

    ``lines`` is what ``keyed_lines`` gives.
    """
    place = F.struct("doc_id", "line_no")
    long_enough = lines.filter(F.col("size") >= min_chars)
    rests = long_enough.select("a", "b", "doc_id", "line_no", F.posexplode("rests").alias("k", "rest"))
    shared = rests.groupBy("rest").agg(F.min("a").alias("low"), F.max("a").alias("high")).filter("low != high").select("rest")
    shared = sent_if_small(stored(shared, "shared-rests"))
    return (rests.join(shared, "rest").groupBy("a", "b")
            .agg(F.min(place).alias("first"), F.collect_set("k").alias("quarters")))


def keyed_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Every line by its place, with a 128-bit identity of its text and the hashes of its rests."""
    size = F.length("line")
    return lines_of(docs).select(
        "doc_id", "line_no", F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), F.col("line")).alias("b"),
        size.alias("size"), F.when(size >= min_chars, _rests(F.col("line"), size)).alias("rests"))


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``(doc_id, line_no, earlier)`` for every line to remove; ``earlier`` is the place of the line that stays for it.

    A line goes when an equal line or one that is one edit away comes before
    it, by document id and line number.  Lines of fewer than ``min_chars``
    characters must be equal.  Documents need unique ids.
    """
    ship_package(docs.sparkSession)
    keyed = stored(keyed_lines(docs, min_chars), "lines")
    place = F.struct("doc_id", "line_no")
    candidates = sent_if_small(stored(candidate_lines(keyed, min_chars).select("a", "b", "quarters", "first.*"), "candidates"))
    texts = stored(lines_of(docs).join(candidates, ["doc_id", "line_no"]), "close-lines")

    def vary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for line, quarters, row in zip(
                    batch.column("line").to_pylist(), batch.column("quarters").to_pylist(), range(batch.num_rows)):
                keys, roles = [], []
                for k in quarters:
                    more, part = divmod(k, QUARTERS)
                    longest = len(line) + more
                    cut = longest // QUARTERS
                    begin, end = cut * part, longest if part == QUARTERS - 1 else cut * (part + 1)
                    found = deletions(line, begin, begin if more else end)
                    if more:
                        keys.append(found)
                        roles.append(np.zeros(1, np.int8))
                    else:
                        at = np.arange(begin, end).astype(np.uint64)
                        keys += [found[:-1], mix64(found[:-1] + mix64(at + np.uint64(1)))]
                        roles += [np.ones(len(at), np.int8), np.full(len(at), 2, np.int8)]
                key, role = np.concatenate(keys).view(np.int64), np.concatenate(roles)
                same = [pa.array(np.full(len(key), batch.column(c)[row].as_py())) for c in ("a", "b", "doc_id")]
                number = pa.array(np.full(len(key), batch.column("line_no")[row].as_py(), np.int32))
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(role), *same, number],
                                                 ["variant", "role", "a", "b", "doc_id", "line_no"])

    variants = texts.mapInArrow(vary, "variant long, role byte, a long, b long, doc_id long, line_no int").distinct()
    # Role 0 is a whole line, 1 a longer line without one character, 2 a line with one character blanked.
    least = [F.min(F.when(F.col("role") == r, place)).alias(f"r{r}") for r in range(3)]
    met = variants.groupBy("variant").agg(F.count(F.lit(1)).alias("n"), *least).filter("n > 1").drop("n")
    partner = F.when(F.col("role") == 0, F.col("r1")).when(F.col("role") == 1, F.col("r0")).otherwise(F.col("r2"))
    near = (variants.join(met, "variant").withColumn("earlier", partner).filter(F.col("earlier") < place)
            .groupBy("a", "b", "doc_id", "line_no").agg(F.min("earlier").alias("earlier")))
    own = texts.select("doc_id", "line_no", "line")
    other = own.select(F.col("doc_id").alias("d"), F.col("line_no").alias("l"), F.col("line").alias("other"))
    near = (near.join(own, ["doc_id", "line_no"])
            .join(other, (F.col("earlier.doc_id") == F.col("d")) & (F.col("earlier.line_no") == F.col("l")))
            .filter(F.levenshtein("line", "other", 1).between(0, 1)).select("a", "b", F.col("earlier").alias("near")))
    # Equal lines point to their first place, unless an earlier close line takes that away, too.
    firsts = keyed.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first"))
    classes = firsts.join(near, ["a", "b"], "left").filter("n > 1 OR near IS NOT NULL").drop("n")
    return (keyed.select("doc_id", "line_no", "a", "b").join(classes, ["a", "b"])
            .withColumn("earlier", F.coalesce("near", "first")).filter(F.col("earlier") < place)
            .select("doc_id", "line_no", "earlier"))


def line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its number of lines with text and the lines that repeat earlier ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    gone = repeated_lines(docs).groupBy("doc_id").agg(F.sort_array(F.collect_list("line_no")).alias("removed"))
    counted = docs.select("doc_id", F.size(F.filter(F.split(text_of(), "\n"), lambda x: x.rlike(r"[^ \t\r\x0B\f]"))).alias("n_lines"))
    return (counted.join(gone, "doc_id", "left")
            .select("doc_id", "n_lines", F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"),
                    F.coalesce("removed", F.array().cast("array<int>")).alias("removed")))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without their repeated lines; empty lines and all other columns stay as they are."""
    gone = repeated_lines(docs).groupBy(F.col("doc_id").alias("__id")).agg(F.collect_set("line_no").alias("__gone"))
    left = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("__gone", i))
    return (docs.join(gone, F.col("doc_id") == F.col("__id"), "left")
            .withColumn("text", F.when(F.col("__gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")))
            .select(*docs.columns))

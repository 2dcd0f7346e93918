"""Near-duplicate documents by circulant MinHash, banding and exact verification.

One permutation scatters a document's shingles over a ring, a second one gives
every place of the ring a value.  The k-th signature coordinate is the least
value seen when the second permutation is shifted by k, so all coordinates are
minima over neighbouring cells of one table.  Bands of equal coordinates
propose groups, and the full shingle sets decide every link.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.components import connected_components
from quire.llm.hashing import mix64, run_hashes, shingles
from quire.llm.scratch import stored
from quire.session import materialize, ship_package
from quire.sources.tables import read_table

WORDS = 5
SIMILAR_PERCENT = 80
#: A pair at a similarity of 0.8 shares none of 64 bands of 8 with a probability below one in 100,000.
BANDS, BAND_ROWS = 64, 8
RING_BITS = 20
#: Distinct texts that one task compares; larger groups are compared slice by slice.
SLICE_ROWS = 4000


@cache
def _ring(seed: int = 1) -> np.ndarray:
    """The second permutation, unrolled by one signature so that a shift is a slice."""
    values = np.random.default_rng(seed).permutation(1 << RING_BITS).astype(np.uint32)
    return np.concatenate([values, values[:BANDS * BAND_ROWS]])


def signature(found: np.ndarray) -> np.ndarray:
    """The circulant MinHash signature of a set of shingle hashes."""
    cells = np.lib.stride_tricks.sliding_window_view(_ring(), BANDS * BAND_ROWS)
    places = (found >> np.uint64(64 - RING_BITS)).astype(np.int64)
    least = np.full(BANDS * BAND_ROWS, np.iinfo(np.uint32).max, np.uint32)
    for i in range(0, len(places), 1024):
        np.minimum(least, cells[places[i:i + 1024]].min(axis=0), out=least)
    return least


def band_keys(found: np.ndarray) -> np.ndarray:
    """One key for each band of the signature."""
    rows = signature(found).reshape(BANDS, BAND_ROWS).astype(np.uint64)
    return mix64(run_hashes(np.ascontiguousarray(rows.T).reshape(-1), BAND_ROWS, BANDS)
                 + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For every set, the index of the first set it is connected with by links of enough similarity.

    Shingles that only one set has cannot count towards an intersection, which
    leaves a narrow table.  Groups grow from one member at a time; a member is
    compared only with sets that no group has reached yet.
    """
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, token, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen[token] > 1
    order = np.argsort(token[shared], kind="stable")
    owners, tokens = owner[shared][order], token[shared][order]
    starts = np.searchsorted(tokens, np.arange(len(seen) + 1))
    own = [token[a:b] for a, b in zip(np.cumsum(size) - size, np.cumsum(size))]
    group = np.full(len(sets), -1)
    for first in range(len(sets)):
        if group[first] >= 0:
            continue
        group[first], reached = first, [first]
        while reached:
            x = reached.pop()
            mine = own[x][seen[own[x]] > 1]
            if not len(mine):
                continue
            common = np.bincount(np.concatenate([owners[starts[t]:starts[t + 1]] for t in mine]), minlength=len(sets))
            near = (group < 0) & (100 * common >= percent * (size + size[x] - common)) & (common > 0)
            group[near] = first
            reached += np.flatnonzero(near).tolist()
            if len(owners) and (group >= 0).all():
                break
    return group


def near_copies(docs: DataFrame, words: int = WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every document.

    Documents are linked when their sets of lower-cased word shingles are
    similar by ``percent`` or more; ``component_id`` is the smallest id that can be
    reached over links.  Texts without words, null ones too, are linked with
    nothing.  Rows without an id are left out, repeated rows stay repeated.
    Equal sets are collapsed first, so exact copies cost one row each.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull())

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, same, keys = [], [], []
            for text in batch.column("text"):
                found = shingles(text.as_py(), words)
                size.append(len(found))
                same.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                keys.append(band_keys(found) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(same, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "same", "keys"])

    signed = stored(docs.mapInArrow(sign, "doc_id long, n_shingles long, same binary, keys array<long>"), "signatures")
    firsts = signed.filter("n_shingles > 0").groupBy("same").agg(F.min("doc_id").alias("first"))
    firsts = stored(firsts, "distinct-sets")
    heads = signed.join(firsts.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi")
    banded = heads.select("doc_id", F.explode("keys").alias("key"))
    full = banded.groupBy("key").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last"))
    full = full.filter(F.col("head") < F.col("last")).select("key", "head")
    proposed = banded.join(full, "key").select(F.col("doc_id").alias("a"), F.col("head").alias("b"))
    groups = materialize(connected_components(proposed))
    links = _verified(docs, groups, words, percent)
    final = connected_components(links)
    return (signed.select("doc_id", "n_shingles", "same").join(firsts, "same", "left")
            .join(final.withColumnRenamed("id", "first"), "first", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id")))


def _verified(docs: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect exactly the documents of a proposed group that belong together.

    A group above ``SLICE_ROWS`` is dealt into slices, and every two slices
    meet in one task, so no task holds more than two of them.
    """
    sizes = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / SLICE_ROWS).cast("int").alias("slices"))
    dealt = groups.join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("id"), F.col("slices")).cast("int"))
    rows = docs.join(dealt.withColumnRenamed("id", "doc_id"), "doc_id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(t.as_py(), words).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("component", "slices", "own", "doc_id")),
                                              pa.array(found, pa.binary())], ["component", "slices", "own", "doc_id", "found"])

    def link(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        ids = table["doc_id"].to_numpy()
        group = linked_groups([np.frombuffer(b.as_py(), np.uint64) for b in table["found"]], percent)
        return pa.table({"a": ids, "b": ids[group]}).filter(pa.array(ids != ids[group]))

    sets = rows.mapInArrow(cut, "component long, slices int, own int, doc_id long, found binary")
    other = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    met = sets.select("component", "doc_id", "found", "own", other.alias("other"))
    met = met.select("component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "doc_id", "found")
    return met.groupBy("component", "low", "high").applyInArrow(link, "a long, b long")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id, with the table's own columns."""
    kept = near_copies(docs).filter(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def near_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of every document at four-word shingles, and whether it is the one to keep."""
    found = near_copies(read_table(spark, data_dir, "documents"), words=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))

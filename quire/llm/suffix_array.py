"""Repeated byte passages by suffix arrays, built by two-stage sorting.

A suffix is small when it is less than its successor, the suffix one byte
later.  Only small suffixes are sorted by comparison.  Every other suffix is
its first byte followed by a smaller suffix, so scanning the buckets of first
bytes from low to high puts the rest in order.  Common prefixes of neighbours
in the array then show what is repeated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.repeats import Units, byte_runs, merged, repeated_spans
from quire.sources.tables import read_table

PASSAGE_BYTES = 400
#: Bytes of segments that one suffix array covers.
SHARD_BYTES = 1 << 18
#: Words of eight bytes by which suffixes are sorted before their texts are compared.
HEAD_WORDS = 2


def read_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), np.uint8)


def small_suffixes(data: np.ndarray) -> np.ndarray:
    """True where a suffix is less than its successor; equal bytes take the answer of the next different one."""
    step = np.append(np.sign(np.diff(data.astype(np.int16))), -1)
    place = np.where(step != 0, np.arange(len(step)), len(step))
    return step[np.minimum.accumulate(place[::-1])[::-1]] > 0


def sorted_by_text(data: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in order of their first ``depth`` bytes: by their first words of eight bytes, then by the text where these are equal."""
    padded = np.concatenate([data, np.zeros(8 * HEAD_WORDS, np.uint8)])
    words = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))
    heads = [words[places + 8 * k].astype(np.uint64) for k in range(HEAD_WORDS)]
    order = np.lexsort(heads[::-1])
    places = places[order]
    same = np.logical_and.reduce([h[order[1:]] == h[order[:-1]] for h in heads])
    edge = np.diff(np.concatenate([[0], same.astype(np.int8), [0]]))
    text, found = data.tobytes(), places.tolist()
    for a, b in zip(np.flatnonzero(edge == 1).tolist(), (np.flatnonzero(edge == -1) + 1).tolist()):
        found[a:b] = sorted(found[a:b], key=lambda i: text[i:i + depth])
    return np.array(found, np.int64)


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes of ``data`` in order of their first ``depth`` bytes at least; equal ones in any order."""
    small = small_suffixes(data)
    sorted_small = sorted_by_text(data, np.flatnonzero(small), depth)
    starts = np.searchsorted(data[sorted_small], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[data[-1]].append(np.array([len(data) - 1]))
    order = []
    for byte in np.unique(data).tolist():
        # Suffixes of this bucket that begin with a run of its own byte follow from each other.
        front = induced[byte]
        for found in front:
            before = found[found > 0] - 1
            more = before[(data[before] == byte) & ~small[before]]
            if len(more):
                front.append(more)
        bucket = np.concatenate([*front, sorted_small[starts[byte]:starts[byte + 1]]])
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[(data[before] > byte) & ~small[before]]
        firsts = data[before]
        before = before[np.argsort(firsts, kind="stable")]
        values, at = np.unique(data[before], return_index=True)
        for value, part in zip(values.tolist(), np.split(before, at[1:])):
            induced[value].append(part)
    return np.concatenate(order)


def same_as_before(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For suffixes with ``length`` bytes: whether the common prefix with the one before reaches ``length``."""
    text = data.tobytes()
    same = np.zeros(len(order), bool)
    head = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,))
    close = np.flatnonzero(head[order[1:]] == head[order[:-1]]) + 1
    same[close] = [text[a:a + length] == text[b:b + length]
                   for a, b in zip(order[close].tolist(), order[close - 1].tolist())]
    return same


def repeated_in_shard(segments: list[np.ndarray], window: int) -> list[np.ndarray]:
    """For each segment, which of its windows start more than once in the shard."""
    data = np.concatenate(segments)
    size = np.array([len(s) for s in segments])
    ends = np.cumsum(size)
    whole = np.zeros(len(data), bool)
    for a, b in zip((ends - size).tolist(), ends.tolist()):
        whole[a:b - window + 1] = True
    # Suffixes that run over the end of their segment are sorted along but are no windows.
    order = suffix_array(data, window)
    order = order[whole[order]]
    same = same_as_before(data, order, window)
    repeated = np.zeros(len(data), bool)
    repeated[order] = same | np.append(same[1:], False)
    return [repeated[a:b - window + 1] for a, b in zip((ends - size).tolist(), ends.tolist())]


BYTES = Units(PASSAGE_BYTES, read_bytes, byte_runs, 32)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``(doc_id, text, spans)``: every document with the byte ranges of its repeated passages.

    Spans are null where nothing is repeated.  A null text is empty; ids must
    be unique, and rows without one are left out.
    """
    docs = docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull())
    return docs.join(repeated_spans(docs, BYTES, repeated_in_shard, SHARD_BYTES), "doc_id", "left")


def passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated passages of 400 bytes takes from every document."""
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                data = read_bytes(text.as_py())
                mask, stretches = merged(spans.as_py(), len(data))
                rows.append((len(data), int(mask.sum()), stretches, hashlib.sha256(data[~mask].tobytes()).hexdigest()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, zip(*rows))] if rows else
                                             [pa.array([], t) for t in (pa.int64(),) * 4 + (pa.string(),)], names)

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    found = repeated_passages(read_table(spark, data_dir, "documents"))
    return found.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")

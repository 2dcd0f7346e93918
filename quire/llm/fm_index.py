"""Repeated word passages by a compressed FM-index for each shard.

The index is the Burrows-Wheeler transform of a shard's segments, kept as a
wavelet tree of packed bits.  Backward search extends matches one word to the
left at a time.  The documents' segments are streamed against it, all at once,
and every stretch whose matching statistic reaches the window length with a
second occurrence is reported.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.hashing import word_hashes
from quire.llm.repeats import Units, merged, repeated_spans, word_runs
from quire.sources.tables import read_table

PASSAGE_WORDS = 35
#: Words of segments that one index covers.
SHARD_WORDS = 1 << 17


class WaveletTree:
    """Counts of symbols in prefixes of a sequence, one packed bit row for each level."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        top = int(symbols.max(initial=0)).bit_length()
        for shift in range(top - 1, -1, -1):
            bits = (symbols >> shift) & 1
            padded = np.zeros(len(bits) // 64 * 64 + 64, np.uint8)
            padded[:len(bits)] = bits
            words = np.packbits(padded, bitorder="little").view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])[:-1]
            self.levels.append((shift, words, before, int(len(bits) - bits.sum())))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])

    def place(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Where the first ``end`` items of the sequence lead in the leaf of ``symbol``."""
        for shift, words, before, zeros in self.levels:
            word = end >> 6
            mask = (np.uint64(1) << (end & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(words[word] & mask)
            end = np.where((symbol >> shift) & 1 == 1, zeros + ones, end - ones)
        return end


class FMIndex:
    """Backward search over a sequence of symbols; 0 separates its parts and is never searched."""

    def __init__(self, symbols: np.ndarray):
        order = self._suffixes(symbols)
        self.tree = WaveletTree(symbols[order - 1])
        alphabet = np.arange(int(symbols.max(initial=0)) + 2)
        smaller = np.searchsorted(np.sort(symbols), alphabet)
        leaf = self.tree.place(alphabet[:-1], np.zeros(len(alphabet) - 1, np.int64))
        self.shift = smaller[:-1] - leaf

    @staticmethod
    def _suffixes(symbols: np.ndarray) -> np.ndarray:
        """The suffix array by doubling; separators differ from each other, so common prefixes stay short."""
        apart = np.flatnonzero(symbols == 0)
        rank = symbols.astype(np.int64) + len(apart)
        rank[apart] = np.arange(len(apart))
        n, width = len(symbols), 1
        while True:
            after = np.zeros(n, np.int64)
            after[:n - width] = rank[width:] + 1
            key = rank * (int(after.max()) + 1) + after
            order = np.argsort(key, kind="stable")
            new = np.empty(n, np.int64)
            new[order] = np.cumsum(np.concatenate([[0], np.diff(key[order]) != 0]))
            if new[order[-1]] == n - 1:
                return order
            rank, width = new, 2 * width

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that begin with ``symbol`` followed by what ``[low, high)`` stands for."""
        both = self.tree.place(np.concatenate([symbol, symbol]), np.concatenate([low, high]))
        return both[:len(symbol)] + self.shift[symbol], both[len(symbol):] + self.shift[symbol]


def repeated_in_shard(segments: list[np.ndarray], window: int) -> list[np.ndarray]:
    """For each segment, which of its windows start more than once in the shard.

    All segments are searched together from their right ends.  A match is
    extended as long as it occurs twice; all windows inside it are repeated.
    When it ends, the search starts again at the end of the next window to the
    left that is still open.
    """
    size = np.array([len(s) for s in segments])
    begin = np.cumsum(size + 1) - size
    symbols = np.zeros(int((size + 1).sum()) + 1, np.int64)
    inside = np.ones(len(symbols), bool)
    inside[begin - 1] = inside[-1] = False
    symbols[inside] = np.unique(np.concatenate(segments), return_inverse=True)[1] + 1
    index, n = FMIndex(symbols), len(symbols)
    repeated = np.zeros(n, bool)
    first = begin.astype(np.int64)
    end = first + size
    at, low, high = end.copy(), np.zeros(len(first), np.int64), np.full(len(first), n)
    while len(first):
        can = at > first
        new_low, new_high = index.extend(symbols[at - 1], low, high)
        grow = can & (new_high - new_low > 1)
        at = at - grow
        hit = grow & (end - at >= window)
        repeated[at[hit]] = True
        # A match that stops has answered the windows down to its start, or just the one it was sent for.
        open_ = np.where(end - at >= window, at, end - window)
        end = np.where(grow, end, open_ - 1 + window)
        at, low, high = np.where(grow, at, end), np.where(grow, new_low, 0), np.where(grow, new_high, n)
        left = end - window >= first
        first, end, at, low, high = first[left], end[left], at[left], low[left], high[left]
    return [repeated[a:a + k - window + 1] for a, k in zip(begin.tolist(), size.tolist())]


WORDS = Units(PASSAGE_WORDS, word_hashes, word_runs, 8)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``(doc_id, text, spans)``: every document with the word ranges of its repeated passages.

    Spans are null where nothing is repeated.  A null text is empty; ids must
    be unique, and rows without one are left out.
    """
    docs = docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull())
    return docs.join(repeated_spans(docs, WORDS, repeated_in_shard, SHARD_WORDS), "doc_id", "left")


def passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated passages of 35 words takes from every document."""
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                words = (text.as_py() or "").encode().split()
                mask, _ = merged(spans.as_py(), len(words))
                kept = b" ".join(w for w, gone in zip(words, mask.tolist()) if not gone)
                rows.append((len(words), int(mask.sum()), hashlib.sha256(kept).hexdigest()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, zip(*rows))] if rows else
                                             [pa.array([], t) for t in (pa.int64(),) * 3 + (pa.string(),)], names)

    names = ["doc_id", "n_words", "n_removed", "kept_sha256"]
    found = repeated_passages(read_table(spark, data_dir, "documents"))
    return found.mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept_sha256 string")

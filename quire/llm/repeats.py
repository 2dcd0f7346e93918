"""Repeated stretches across a corpus: which windows of units occur more than once.

A unit is a byte or a word.  A window is repeated when its units also start
anywhere else, in the same document or another.  To bring equal windows
together, every window is filed under the least hash of the short runs in it.
Equal windows contain the same runs, so they get the same file.  Neighbouring
windows mostly share theirs and travel as one segment.  Files that hold a
single segment hold nothing repeated and never move.  The rest go to shards,
where an index of the shard's segments decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.hashing import mix64, run_hashes
from quire.llm.scratch import stored
from quire.session import ship_package

#: Windows filed together; longer texts are filed piece by piece.
PIECE = 1 << 19
#: A file with more distinct segments is decided window by window over many tasks; smaller ones share a shard.
FILE_SEGMENTS = 50


@dataclass(frozen=True)
class Units:
    """How a text is cut: ``read`` gives its units as an array, ``mixed`` gives the runs' hashes."""

    window: int
    read: Callable[[str | None], np.ndarray]
    runs: Callable[[np.ndarray], np.ndarray]
    run_length: int


#: Says for a shard's segments which windows are repeated: takes segments and window, returns one mask for each.
Index = Callable[[list[np.ndarray], int], list[np.ndarray]]


def byte_runs(data: np.ndarray) -> np.ndarray:
    """Hashes of all 32-byte runs, read as four words of eight bytes."""
    if len(data) < 32:
        return np.zeros(0, np.uint64)
    words = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,)).astype(np.uint64)
    return run_hashes(words, 4, 8)


def word_runs(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of eight words."""
    return run_hashes(words, 8)


def file_windows(units: np.ndarray, how: Units) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segments of a text: the file each belongs to, its first window and how many windows it has."""
    files, starts, counts = [], [], []
    span = how.window - how.run_length + 1
    for base in range(0, len(units) - how.window + 1, PIECE):
        hashes = how.runs(units[base:base + PIECE + how.window - 1])
        # The place in the low bits settles ties the same way in equal windows: the first run wins.
        least = (hashes & ~np.uint64(2 * PIECE - 1)) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while 2 * width <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < span:
            rest = span - width
            least = np.minimum(least[:-rest], least[rest:])
        place = (least & np.uint64(2 * PIECE - 1)).astype(np.int64)
        begin = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1])
        files.append(hashes[place[begin]].view(np.int64))
        starts.append(base + begin)
        counts.append(np.diff(np.append(begin, len(place))))
    if not files:
        none = np.zeros(0, np.int64)
        return none, none, none
    return np.concatenate(files), np.concatenate(starts), np.concatenate(counts)


def _runs_of(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the true stretches of a mask begin and end."""
    edge = np.diff(np.concatenate([[0], mask.astype(np.int8), [0]]))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def repeated_spans(docs: DataFrame, how: Units, index: Index, shard_units: int) -> DataFrame:
    """``(doc_id, spans)``: the unit ranges ``[low, high)`` of each document that repeated windows cover.

    ``docs`` holds ``doc_id`` and ``text`` with unique ids; documents without
    repeats have no row.  Ranges may touch or overlap.
    """
    ship_package(docs.sparkSession)
    window = how.window

    def file_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                units = how.read(text.as_py())
                files, starts, counts = file_windows(units, how)
                if not len(files):
                    continue
                data, wide = memoryview(units.tobytes()), units.itemsize
                same = [xxhash.xxh3_64_intdigest(data[a * wide:b * wide])
                        for a, b in zip(starts.tolist(), (starts + counts + window - 1).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(files), pa.array(np.array(same, np.uint64).view(np.int64)),
                     pa.array(np.full(len(files), doc_id)), pa.array(starts.astype(np.int32)),
                     pa.array(counts.astype(np.int32))], ["file", "same", "doc_id", "start", "windows"])

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in file_all(batches):
            held.append(batch)
            rows += batch.num_rows
            if rows >= 20_000:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, rows = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    filed = stored(docs.mapInArrow(gathered, "file long, same long, doc_id long, start int, windows int"), "windows")
    # Equal segments enter the index once, with their number.
    distinct = filed.groupBy("file", "same").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "start", "windows")).alias("first"))
    files = distinct.groupBy("file").agg(F.sum("n").alias("all"), F.count(F.lit(1)).alias("segments")).filter("all > 1")
    wanted = stored(distinct.join(files, "file").select("file", "same", "n", "segments", "first.*"), "files")
    # The only segment of a file that came several times is repeated as a whole; there is nothing to compare it with.
    alone = wanted.filter("segments = 1").select(
        "file", "same", F.lit(0).alias("low"), (F.col("windows") + (window - 1)).alias("high"))
    asked = wanted.filter("segments > 1").groupBy("doc_id").agg(
        F.collect_list(F.struct("file", "same", "n", "segments", "start", "windows")).alias("asked"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["file", "same", "n", "segments"]
        for batch in batches:
            for text, asked in zip(batch.column("text"), batch.column("asked")):
                units, rows = how.read(text.as_py()), asked.values
                data, wide = units.tobytes(), units.itemsize
                starts, counts = (rows.field(c).to_numpy(zero_copy_only=False) for c in ("start", "windows"))
                pieces = [data[a * wide:b * wide] for a, b in zip(starts.tolist(), (starts + counts + window - 1).tolist())]
                yield pa.RecordBatch.from_arrays([*(rows.field(c) for c in names), pa.array(pieces, pa.binary())], [*names, "units"])

    segments = stored(docs.join(asked, "doc_id").select("text", "asked").mapInArrow(
        cut, "file long, same long, n long, segments long, units binary"), "segments")
    unit_type = how.read("").dtype

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Index whole files together until a shard is full."""
        keys: list[tuple[int, int]] = []
        pieces: list[np.ndarray] = []
        often: list[bool] = []
        held, last = 0, None

        def answer() -> pa.RecordBatch:
            out: list[tuple[int, int, int, int]] = []
            for (file, same), many, piece, mask in zip(keys, often, pieces, index(pieces, window)):
                if many:
                    mask = np.ones(len(piece) - window + 1, bool)
                for a, b in zip(*map(np.ndarray.tolist, _runs_of(mask))):
                    out.append((file, same, a, b + window - 1))
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                list(zip(*out)) or [[]] * 4, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))], ["file", "same", "low", "high"])

        for batch in batches:
            for file, same, n, data in zip(*(batch.column(c).to_pylist() for c in ("file", "same", "n", "units"))):
                if held >= shard_units and file != last:
                    yield answer()
                    keys, pieces, often, held = [], [], [], 0
                keys.append((file, same))
                pieces.append(np.frombuffer(data, unit_type))
                often.append(n > 1)
                held, last = held + len(pieces[-1]), file
        if keys:
            yield answer()

    found_type = "file long, same long, low int, high int"
    small = segments.filter(F.col("segments") <= FILE_SEGMENTS).select("file", "same", "n", "units")
    found = small.repartition("file").sortWithinPartitions("file").mapInArrow(ask, found_type)
    found = found.unionByName(alone).unionByName(_window_by_window(segments.filter(F.col("segments") > FILE_SEGMENTS), window, unit_type))
    back = filed.join(found, ["file", "same"]).select(
        "doc_id", F.struct((F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high")).alias("span"))
    return back.groupBy("doc_id").agg(F.collect_list("span").alias("spans"))


def _window_by_window(segments: DataFrame, window: int, unit_type: np.dtype) -> DataFrame:
    """The same answer for files too large for one shard: count a digest of every window across tasks."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wide = unit_type.itemsize
        for batch in batches:
            for file, same, n, data in zip(*(batch.column(c).to_pylist() for c in ("file", "same", "n", "units"))):
                view, count = memoryview(data), len(data) // wide - window + 1
                seen = [xxhash.xxh3_128_digest(view[i * wide:(i + window) * wide]) for i in range(count)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seen, pa.binary()), pa.array(np.full(count, n)), pa.array(np.full(count, file)),
                     pa.array(np.full(count, same)), pa.array(np.arange(count, dtype=np.int32))],
                    ["seen", "n", "file", "same", "low"])

    spread = segments.repartition("file", "same").mapInArrow(digests, "seen binary, n long, file long, same long, low int")
    often = spread.groupBy("seen").agg(F.sum("n").alias("all")).filter("all > 1").select("seen")
    return spread.join(often, "seen").select("file", "same", "low", (F.col("low") + window).cast("int").alias("high"))


def merged(spans: list[dict] | None, size: int) -> tuple[np.ndarray, int]:
    """The mask of covered units and the number of maximal covered stretches."""
    edge = np.zeros(size + 1, np.int64)
    for s in spans or ():
        edge[s["low"]] += 1
        edge[s["high"]] -= 1
    mask = np.cumsum(edge[:size]) > 0
    return mask, len(_runs_of(mask)[0])

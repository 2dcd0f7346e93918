"""Benchmark decontamination by templates, which also catches re-parameterised questions.

Numbers, names and units are slots, so a question keeps its template when its
figures or people are swapped.  Windows of template tokens, and windows of plain
words in any letter case, lead to the places where a document follows an item.
There the two are compared word by word: a
slot may hold another value, as long as values map one to one.  Words that
break this do not count; the rest of the copy does.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.hashing import run_hashes
from quire.llm.quality import STOP_WORDS
from quire.session import ship_package
from quire.sources.tables import read_table

WINDOW = 5
#: Plain words that a window must have; a window of placeholders says nothing.
PLAIN_WORDS = 2
#: Share of an item's words that a document must follow.
COVERED = 0.8
#: So many words of an item in one place are enough, whatever their share of a long item.
PASSAGE = 20
#: Items are sent to the executors in parts of up to this many windows; the documents are read once for each part.
SENT_WINDOWS = 500_000
#: Words of documents and items that are compared at once.
CELLS = 1 << 20

#: Units of measure and currencies, singular and plural.
UNITS = frozenset((
    "cm", "m", "km", "mm", "kg", "g", "mg", "l", "ml", "mph", "hz", "s", "ms", "h", "min", "metre", "metres", "meter",
    "meters", "mile", "miles", "foot", "feet", "inch", "inches", "gram", "grams", "pound", "pounds", "litre", "litres",
    "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks", "year", "years",
    "dollar", "dollars", "euro", "euros", "cent", "cents", "percent", "degrees",
))
_EDGE = re.compile(r"^\W+|\W+$")
_STOPS = frozenset(STOP_WORDS)
#: What a word is; from ``NUMBER`` on it is a slot.
PLAIN, STOP, NUMBER, UNIT, NAME = range(5)
_SLOTS = np.array([0, 0, *map(xxhash.xxh3_64_intdigest, ("<number>", "<unit>", "<name>"))], np.uint64)
_KIND, _KIND_BITS = np.uint64(7), np.uint64(3)
#: Leading bits of a window hash that tell most windows of documents from those of items.
_SIEVE_BITS = 22
_SIEVE = np.uint64(64 - _SIEVE_BITS)


@lru_cache(maxsize=1 << 18)
def template_token(word: str) -> int:
    """A hash of the word in any letter case, with its kind in the last three bits; 0 for punctuation alone."""
    bare = word if word.isalnum() else _EDGE.sub("", word)
    low = bare.lower()
    if not bare:
        return 0
    if not bare.isalpha() and any(c.isdigit() for c in bare):
        kind = NUMBER
    elif low in UNITS:
        kind = UNIT
    elif low in _STOPS:
        kind = STOP
    else:
        kind = NAME if bare[0].isupper() else PLAIN
    return xxhash.xxh3_64_intdigest(bare.casefold()) & ~7 | kind


def template_tokens(text: str | None) -> np.ndarray:
    """The tokens of a text in order, without punctuation."""
    words = (text or "").split()
    tokens = np.fromiter(map(template_token, words), np.uint64, len(words))
    return tokens[tokens != 0]


def template_windows(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place and hash of every window of words in lower case, and of every template window with enough plain words."""
    if len(tokens) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    kinds, words = tokens & _KIND, tokens >> _KIND_BITS
    exact = run_hashes(words, WINDOW)
    typed = run_hashes(np.where(kinds >= NUMBER, _SLOTS[kinds], words), WINDOW)
    plain = np.concatenate([[0], np.cumsum(kinds < NUMBER)])
    # Without a slot both hashes are the same.
    places = np.flatnonzero((plain[WINDOW:] - plain[:-WINDOW] >= PLAIN_WORDS) & (typed != exact))
    return np.concatenate([np.arange(len(exact)), places]), np.concatenate([exact, typed[places]])


def _in_windows(agree: np.ndarray) -> np.ndarray:
    """Per row, the agreeing words that lie in a window with at most one other word."""
    sums = np.pad(np.cumsum(agree, axis=1), ((0, 0), (1, 0)))
    whole = sums[:, WINDOW:] - sums[:, :-WINDOW] >= WINDOW - 1
    held = np.zeros_like(agree)
    for k in range(WINDOW):
        held[:, k:k + whole.shape[1]] |= whole
    return held & agree


def _one_to_one(item: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """True for the slots whose values keep to a one-to-one mapping; equal and frequent pairs go first."""
    pairs = list(zip(item.tolist(), doc.tolist()))
    mapped: dict[int, int] = {}
    taken: set[int] = set()
    for (i, d), _ in sorted(Counter(pairs).items(), key=lambda p: (p[0][0] != p[0][1], -p[1])):
        if i not in mapped and d not in taken:
            mapped[i] = d
            taken.add(d)
    return np.array([mapped.get(i) == d for i, d in pairs], bool)


def follow(item: np.ndarray, doc: np.ndarray, lines: np.ndarray) -> tuple[float, bool] | None:
    """The share of an item's words that a document has, and whether all slots hold the item's own values.

    A line is the place in the document where the item would start.  Inserted
    or removed words spread one copy over several lines.  None when the
    document does not have enough of the item.
    """
    words, kinds = item >> _KIND_BITS, item & _KIND
    found, verbatim, longest = np.zeros(len(item), bool), True, 0
    step = max(1, CELLS // len(item))
    for k in range(0, len(lines), step):
        at = lines[k:k + step, None] + np.arange(len(item))
        inside = (at >= 0) & (at < len(doc))
        there = doc[np.clip(at, 0, len(doc) - 1)]
        values = there >> _KIND_BITS
        equal = inside & (values == words)
        # In a copy in lower case, another name looks like a plain word.
        same_kind = (there & _KIND == kinds) | ((kinds == NAME) & (there & _KIND == PLAIN))
        swapped = inside & ~equal & (kinds >= NUMBER) & same_kind
        held = _in_windows(equal | swapped)
        other = (held & swapped).any(axis=1)
        verbatim &= not other.any()
        for row in np.flatnonzero(other):
            slots = np.flatnonzero(held[row] & (kinds >= NUMBER))
            fits = _one_to_one(words[slots], values[row, slots]) | equal[row, slots]
            held[row, slots[~fits]] = False
        alike = (held & equal).sum(axis=1) * WINDOW >= held.sum(axis=1) * PLAIN_WORDS
        held[~alike] = False
        # Lines close to each other are one place.
        places = np.flatnonzero(np.diff(lines[k:k + step], prepend=lines[k] - WINDOW - 1) > WINDOW)
        longest = max(longest, np.logical_or.reduceat(held, places, axis=0).sum(axis=1).max())
        found |= held.any(axis=0)
    covered = float(found.mean())
    return (covered, verbatim) if covered >= COVERED or longest >= PASSAGE else None


class ItemIndex:
    """Benchmark items by the hashes of their windows."""

    def __init__(self, ids: list[int], items: list[np.ndarray]):
        self.ids, self.items = ids, items
        windows = [template_windows(t) for t in items]
        hashes = np.concatenate([h for _, h in windows])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.at = np.concatenate([p for p, _ in windows])[order]
        self.owner = np.repeat(np.arange(len(items)), [len(h) for _, h in windows])[order]
        self.sieve = np.zeros(1 << _SIEVE_BITS, bool)
        self.sieve[hashes >> _SIEVE] = True

    def _lines(self, doc: np.ndarray) -> np.ndarray:
        """The distinct pairs of an item and a line on which the document has one of its windows."""
        places, hashes = template_windows(doc)
        near = np.flatnonzero(self.sieve[hashes >> _SIEVE])
        first = np.searchsorted(self.hashes, hashes[near])
        many = np.searchsorted(self.hashes, hashes[near], "right") - first
        hit = many > 0
        if not hit.any():
            return np.zeros((0, 2), np.int64)
        places, first, many = places[near[hit]], first[hit], many[hit]
        ends = np.cumsum(many)
        pairs = []
        for part in np.split(np.arange(len(many)), np.flatnonzero(np.diff(ends // CELLS)) + 1):
            n = many[part]
            rows = np.repeat(first[part] - np.cumsum(n) + n, n) + np.arange(n.sum())
            pairs.append(np.unique(np.stack([self.owner[rows], np.repeat(places[part], n) - self.at[rows]], 1), axis=0))
        return np.unique(np.concatenate(pairs), axis=0) if len(pairs) > 1 else pairs[0]

    def find(self, text: str | None) -> Iterator[tuple[int, float, bool]]:
        """Id, covered share and verbatim flag of every item that the text contains."""
        doc = template_tokens(text)
        pairs = self._lines(doc)
        for own in np.split(pairs, np.flatnonzero(np.diff(pairs[:, 0])) + 1) if len(pairs) else ():
            copy = follow(self.items[own[0, 0]], doc, own[:, 1])
            if copy:
                yield self.ids[own[0, 0]], *copy


def _texts(table: DataFrame, key: str) -> DataFrame:
    return table.select(F.col(key).cast("long"), F.col("text").cast("string")).filter(F.col(key).isNotNull())


def _indexes(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """The items in parts that fit the executors; only one part at a time is held here."""
    ids: list[int] = []
    items: list[np.ndarray] = []
    size = 0
    for item_id, text in _texts(benchmark, "item_id").toLocalIterator():
        tokens = template_tokens(text)
        if len(tokens) < WINDOW:
            continue
        if items and size + len(tokens) > SENT_WINDOWS:
            yield ItemIndex(ids, items)
            ids, items, size = [], [], 0
        ids.append(item_id)
        items.append(tokens)
        size += len(tokens)
    if items:
        yield ItemIndex(ids, items)


_FOUND = "doc_id long, item_id long, covered double, verbatim boolean"


def _search(docs: DataFrame, index: ItemIndex) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(index)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, *copy) for i, text in zip(batch.column(0).to_pylist(), batch.column(1))
                    for copy in sent.value.find(text.as_py())]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                                 ["doc_id", "item_id", "covered", "verbatim"])
    return _texts(docs, "doc_id").mapInArrow(search, _FOUND)


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, covered, verbatim)`` for every benchmark item that a document contains.

    ``covered`` is the share of the item's words found in the document,
    ``verbatim`` tells a copy from a re-parameterised one.  Rows without an id
    are left out.  Items shorter than a window, null ones too, are never found.
    """
    ship_package(docs.sparkSession)
    parts = [_search(docs, index) for index in _indexes(benchmark)]
    found = reduce(DataFrame.union, parts) if parts else docs.sparkSession.createDataFrame([], _FOUND)
    return found.groupBy("doc_id", "item_id").agg(F.max("covered").alias("covered"), F.every("verbatim").alias("verbatim"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with their own columns only; rows without an id stay."""
    return docs.join(leaked_items(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    return leaked_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))

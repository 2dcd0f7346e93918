"""Repeated passages against a count of every window of small tables."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from quire.llm import fm_index, repeats, suffix_array
from quire.sources.tables import read_table


def plain(texts, split, join, window):
    cut = {i: split((t or "").encode()) for i, t in texts.items()}
    seen = Counter(tuple(u[k:k + window]) if join else u[k:k + window] for u in cut.values() for k in range(len(u) - window + 1))
    out = {}
    for i, u in cut.items():
        gone = [False] * len(u)
        for k in range(len(u) - window + 1):
            if seen[tuple(u[k:k + window]) if join else u[k:k + window]] > 1:
                gone[k:k + window] = [True] * window
        kept = [x for x, g in zip(u, gone) if not g]
        data = b" ".join(kept) if join else bytes(kept)
        stretches = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(u), sum(gone), stretches, hashlib.sha256(data).hexdigest())
    return out


def made_up_texts():
    rng = random.Random(4)
    prose = lambda n: " ".join(f"w{rng.randrange(300)}é" for _ in range(n))
    shared = [prose(120) for _ in range(4)]
    texts = [None, "", "short", "ab" * 900, "ab" * 700, "x" * 1500, " ".join(["the"] * 90), shared[0]]
    for _ in range(60):
        texts.append(" ".join([prose(rng.randrange(60)), rng.choice(shared)[rng.randrange(200):], prose(rng.randrange(90))]))
    return texts + [shared[1] + " " + shared[1]] + texts[-3:]


@pytest.mark.parametrize("file_segments", [500, 1])
def test_repeats_match_a_count_of_windows(spark, documents, folder, monkeypatch, file_segments):
    monkeypatch.setattr(repeats, "FILE_SEGMENTS", file_segments)
    texts = made_up_texts()
    path = folder(documents=documents(texts))
    want = plain(dict(enumerate(texts)), bytes, False, 400)
    assert {r.doc_id: tuple(r)[1:] for r in suffix_array.passage_report(spark, path).collect()} == want
    want = {i: (n, gone, sha) for i, (n, gone, _, sha) in plain(dict(enumerate(texts)), bytes.split, True, 35).items()}
    assert {r.doc_id: tuple(r)[1:] for r in fm_index.passage_report(spark, path).collect()} == want


def test_sample_tables(spark, small_dir):
    texts = {r.doc_id: r.text for r in read_table(spark, small_dir, "documents").collect()}
    got = {r.doc_id: tuple(r)[1:] for r in suffix_array.passage_report(spark, small_dir).collect()}
    assert got == plain(texts, bytes, False, 400)
    got = {r.doc_id: tuple(r)[1:] for r in fm_index.passage_report(spark, small_dir).collect()}
    assert got == {i: (n, gone, sha) for i, (n, gone, _, sha) in plain(texts, bytes.split, True, 35).items()}


@pytest.mark.parametrize("letters", [1, 2, 5, 200])
def test_two_stage_sorting_gives_the_suffix_array(letters):
    data = np.random.default_rng(letters).integers(0, letters, 700).astype(np.uint8)
    text = data.tobytes()
    assert suffix_array.suffix_array(data, 1000).tolist() == sorted(range(700), key=lambda i: text[i:])


def test_texts_are_compared_only_where_their_first_words_are_equal(monkeypatch):
    compared = []
    monkeypatch.setattr(suffix_array, "sorted", lambda found, key: compared.extend(found) or sorted(found, key=key), raising=False)
    data = np.random.default_rng(1).integers(0, 200, 900).astype(np.uint8)
    data[700:730] = data[100:130]
    text = data.tobytes()
    assert suffix_array.suffix_array(data, 1000).tolist() == sorted(range(900), key=lambda i: text[i:])
    assert compared and {i % 600 for i in compared} <= set(range(100, 130))


def test_backward_search_counts_occurrences():
    rng = np.random.default_rng(8)
    symbols = rng.integers(0, 6, 400)
    symbols[-1] = 0
    index, text = fm_index.FMIndex(symbols), symbols.tolist()
    for _ in range(200):
        pattern = rng.integers(1, 6, rng.integers(1, 6)).tolist()
        low, high = np.array([0]), np.array([400])
        for s in reversed(pattern):
            low, high = index.extend(np.array([s]), low, high)
        assert high[0] - low[0] == sum(text[k:k + len(pattern)] == pattern for k in range(400))

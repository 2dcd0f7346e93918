"""Line deduplication against a comparison of all pairs of lines."""

from __future__ import annotations

import random

import pytest

from quire.llm import lines


def one_edit(a, b, shortest):
    if a == b:
        return True
    if abs(len(a) - len(b)) > 1 or min(len(a), len(b)) < shortest:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + (len(a) >= len(b)):] == b[k + (len(b) >= len(a)):]


def plain_removed(texts, shortest=8):
    rows = [(i, n, x.strip(" \t\r\x0b\x0c")) for i, t in enumerate(texts) for n, x in enumerate((t or "").split("\n"))]
    rows = [r for r in rows if r[2]]
    return {(i, n) for k, (i, n, x) in enumerate(rows) if any(one_edit(x, y, shortest) for _, _, y in rows[:k])}


def made_up_lines():
    rng = random.Random(6)
    base = ["".join(rng.choice("abcdé 😀x") for _ in range(n)).strip(" ") + "." for n in (1, 2, 3, 5, 6, 7, 8, 9, 11, 19, 20, 40, 80, 333)]

    def change(s):
        k = rng.randrange(len(s))
        return rng.choice([s, s[:k] + "z" + s[k:], s[:k] + s[k + 1:], s[:k] + "q" + s[k + 1:], s[:k] + "qq" + s[k + 2:]])
    texts = [None, "", "\n \n", "same\nsame\n same ", "a" * 50 + "\n" + "a" * 51 + "\n" + "a" * 53]
    return texts + ["\n".join(change(change(rng.choice(base)) if rng.random() < .3 else rng.choice(base)) for _ in range(6))
                    for _ in range(60)]


def test_removed_lines_match_all_pairs(spark, documents, folder):
    texts = made_up_lines()
    rows = lines.line_report(spark, folder(documents=documents(texts))).collect()
    assert len(rows) == len(texts)
    assert {(r.doc_id, n) for r in rows for n in r.removed} == plain_removed(texts)


@pytest.mark.parametrize("shortest", [1, 4, 30])
def test_lines_of_every_length_may_differ(documents, shortest):
    texts = made_up_lines() + ["Subscribe now!\nSubscribe now\nPage 1\nPage 2"]
    gone = lines.repeated_lines(documents(texts), min_chars=shortest)
    assert {(r.doc_id, r.line_no) for r in gone.collect()} == plain_removed(texts, shortest)


def test_texts_without_their_repeated_lines(documents):
    docs = documents(["x\n\nThis line is said more than once.", None, "This line is said more then once.\nnew"])
    left = lines.drop_repeated_lines(docs)
    assert left.columns == docs.columns
    assert [r.text for r in left.orderBy("doc_id").collect()] == ["x\n\nThis line is said more than once.", None, "new"]
    assert lines.drop_repeated_lines(documents([])).count() == 0

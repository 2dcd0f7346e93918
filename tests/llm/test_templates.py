"""Decontamination: copies and re-parameterised questions are found, look-alikes are not."""

from __future__ import annotations

import pytest

from quire.llm import templates
from quire.sources.tables import read_table

ITEM = ("Anna buys 12 apples for 3 dollars each and gives 5 of them to Boris before she walks "
        "home with Anna's brother, who then eats 2 more of those apples. How many apples are left?")
OTHER = "A train leaves the old station at noon and travels north without stopping for two long hours before it is seen again."
PROSE = "the road goes on past the farm and nobody knows where it ends because the maps are old and wrong "
SWAPPED = ITEM.replace("Anna", "Clara").replace("Boris", "Dmitri").replace("12", "40").replace("dollars", "euros")
TEXTS = [None, "", PROSE * 5, PROSE + ITEM + " " + PROSE, PROSE + SWAPPED, SWAPPED + " " + PROSE + ITEM, OTHER,
         ITEM[:60] + PROSE, ITEM.replace("Anna buys", "Anna buys").replace("Anna's", "Clara's").replace("5", "12")]


@pytest.mark.parametrize("sent", [0, 500_000])
def test_planted_items(spark, documents, monkeypatch, sent):
    monkeypatch.setattr(templates, "SENT_WINDOWS", sent)
    items = spark.createDataFrame([(1, ITEM), (2, OTHER), (3, None), (4, "too short"), (1, ITEM), (None, ITEM)],
                                  "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.verbatim for r in templates.leaked_items(documents(TEXTS), items).collect()}
    assert found == {(3, 1): True, (4, 1): False, (5, 1): False, (6, 2): True, (8, 1): False}
    docs = documents(TEXTS).withColumnRenamed("lang", "item_id")
    kept = templates.drop_leaks(docs, items)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 7]
    assert templates.drop_leaks(documents([]), items).count() == 0


def found_in(text, item):
    tokens = templates.template_tokens(item)
    return [verbatim for _, _, verbatim in templates.ItemIndex([1], [tokens]).find(text)]


def test_copies_in_any_letter_case():
    item = ITEM.replace("apples", "Apples").replace("brother", "Brother").replace("home", "Home")
    for change in (str.lower, str.upper, str.title):
        assert found_in(PROSE + change(item) + " " + PROSE, item) == [True]
        assert found_in(PROSE + item + " " + PROSE, change(item)) == [True]
    assert found_in(PROSE + SWAPPED.lower(), ITEM) == [False]
    assert found_in("7 8 9 10 11 12 13", "7 8 9 10 11 12 13") == [True]


def test_one_other_word_and_long_passages():
    short = OTHER.split()[:15]
    for k in range(len(short)):
        changed = " ".join(short[:k] + ["reworded"] + short[k + 1:])
        assert len(found_in(PROSE + changed + " " + PROSE, " ".join(short))) == 1, changed
    words = ITEM.split()
    assert found_in(PROSE + " ".join(words[-22:]) + " " + PROSE, ITEM) == [True]
    assert found_in(PROSE + " ".join(words[-22:-11] + ["really"] + words[-11:]) + " " + PROSE, ITEM) == [True]
    assert found_in(PROSE + " ".join(words[-12:]) + " " + PROSE, ITEM) == []


def test_sample_tables(spark, small_dir):
    norm = lambda t: " ".join((t or "").split())
    items = {r.item_id: norm(r.text) for r in read_table(spark, small_dir, "benchmark").collect()}
    docs = {r.doc_id: norm(r.text) for r in read_table(spark, small_dir, "documents").collect()}
    want = {(d, i) for d, t in docs.items() for i, x in items.items() if x in t}
    assert want <= {(r.doc_id, r.item_id) for r in templates.leak_report(spark, small_dir).collect()}

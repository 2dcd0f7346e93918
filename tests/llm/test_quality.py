"""Quality rules against a plain count over the words and lines of each text."""

from __future__ import annotations

import re
from collections import Counter

from quire.llm import quality
from quire.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(repeated))


PROSE = """The river ran past the old mill and into a wide green field of barley.
In spring the miller's daughter would walk there with her dog, looking for plovers.
She knew every bend of it by heart: where trout hid, which stones were loose, how far ice reached.
Nobody had told her that surveyors were coming to measure the banks for a new road.
"""
ODD = [None, "", " \n\t ", "one", "a b a b a b", "x\n\nx\nx \n x", "é ü\x0bß\x0cñ #$", "the the the the", PROSE,
       " no break space   em", "|" * 300, ("go on " * 8000), PROSE.upper(), PROSE.replace(" ", " ### ")]


def test_measures_match_plain_counts(spark, documents, folder):
    rows = quality.quality_report(spark, folder(documents=documents(ODD))).collect()
    got = {r.doc_id: tuple(r)[1:6] for r in rows}
    assert got == {i: plain_measures(t) for i, t in enumerate(ODD)}


def test_measures_match_on_the_sample_tables(spark, small_dir):
    texts = {r.doc_id: r.text for r in read_table(spark, small_dir, "documents").collect()}
    for r in quality.quality_report(spark, small_dir).collect():
        assert tuple(r)[1:6] == plain_measures(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.kept and r.base_failed)


def test_prose_stays_and_junk_goes(documents):
    docs = documents(ODD).withColumnRenamed("n_chars", "n_words")
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert [r.text for r in kept.collect()] == [PROSE]


def test_empty_table(documents):
    assert quality.keep_good(documents([])).count() == 0


def test_a_rule_table_of_ones_own(documents):
    few = (quality.Rule("few lines", "n_lines", None, 3),)
    assert quality.keep_good(documents([PROSE]), few).count() == 0

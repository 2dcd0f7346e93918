"""Number reading from export text, checked against Python's own int(float(text))."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from quire.functions.text import is_bad_number, parse_int

SPACE = st.sampled_from(["", " ", "  ", "\t", " \n"])
DIGITS = st.text(alphabet="0123456789", min_size=1, max_size=6)
NUMBER = st.builds(
    lambda lead, sign, whole, frac, exp, trail: f"{lead}{sign}{whole}{frac}{exp}{trail}",
    SPACE, st.sampled_from(["", "+", "-"]), DIGITS,
    st.one_of(st.just(""), st.just("."), st.builds(lambda d: "." + d, DIGITS)),
    st.one_of(st.just(""), st.builds(lambda s, d: f"e{s}{d}", st.sampled_from(["", "+", "-"]),
                                     st.integers(0, 12))),
    SPACE)
# Text that is no decimal number (made up, in the spirit of a dirty export).
JUNK = st.sampled_from(["n/a", "15OO", "1.2.3", "--4", "e5", "1e", "+", ".", "abc", "1 2", "0x10"])


def expected(text):
    if text is None or text == "":
        return None, False
    try:
        return int(float(text)), False
    except ValueError:
        return None, True


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(NUMBER, JUNK, st.just(""), st.none()), min_size=1, max_size=40))
def test_numbers_read_like_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r["i"]: (r["n"], r["bad"]) for r in
           df.select("i", parse_int("v").alias("n"), is_bad_number("v").alias("bad")).collect()}
    for i, v in enumerate(values):
        assert got[i] == expected(v), repr(v)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10 ** 9, 10 ** 9), st.integers(1, 10 ** 6)), min_size=1, max_size=40),
       st.sampled_from([0, 1, 2]))
def test_means_round_half_away_from_zero_and_floor_exactly(spark, pairs, digits):
    from decimal import ROUND_HALF_UP, Decimal

    from pyspark.sql import functions as F

    from quire.functions.text import mean_floor, round_mean
    df = spark.createDataFrame([(i, t, n) for i, (t, n) in enumerate(pairs)], "i int, t bigint, n bigint")
    got = {r["i"]: (r["m"], r["f"]) for r in df.select(
        "i", round_mean(F.col("t"), F.col("n"), digits).alias("m"), mean_floor(F.col("t"), F.col("n")).alias("f"))
        .collect()}
    for i, (t, n) in enumerate(pairs):
        exact = (Decimal(t) / Decimal(n)).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP)
        assert got[i][0] == float(exact), (t, n, digits)
        assert got[i][1] == t // n, (t, n)


def test_a_null_chapter_sort_is_no_missing_sort(spark):
    from quire.sources.configs import resolve_specs
    text = '{"default_chapter_sort": "d", "chapters": [{"sort": null, "sets": [{}]}, {"sets": [{}]}, {"sort": [], "sets": [{}]}]}'
    rows = resolve_specs(spark.createDataFrame([(1, text)], "book_id bigint, config_text string")).orderBy("chapter_num")
    assert [r.chapter_sort for r in rows.collect()] == [None, "d", "[]"]

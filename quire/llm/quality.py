"""Quality rules: a threshold table compiled into one projection over the text.

Every rule bounds one measure of a document: its length, its symbols, its
stop words or its lines.  The measures are column expressions, so filtering a
corpus is a scan without a shuffle and without user functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.columns import bind, text_of, words_of
from quire.sources.tables import read_table

#: Common function words of English, German, French and Spanish.
STOP_WORDS = (
    "a", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or", "that", "the",
    "this", "to", "was", "were", "with",
    "auf", "das", "dem", "den", "der", "des", "die", "ein", "eine", "für", "im", "ist", "mit", "nicht", "sich",
    "und", "von", "zu",
    "au", "avec", "dans", "de", "du", "en", "est", "et", "la", "le", "les", "par", "pour", "que", "qui", "sur",
    "un", "une",
    "con", "del", "el", "las", "los", "no", "por", "se", "su", "y",
)


@dataclass(frozen=True)
class Rule:
    """``measure`` must lie within ``low`` and ``high``; None leaves a side open."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


#: What a document must satisfy to stay, beside the length and repetition limits.
RULES = (
    Rule("mean word length", "word_chars / n_words", 3, 10),
    Rule("symbols per word", "n_symbols / n_words", None, 0.1),
    Rule("share of stop words", "n_stop_words / n_words", 0.06, None),
    Rule("share of plain letters", "n_plain_letters / word_chars", 0.6, None),
    Rule("share of repeated lines", "n_dup_lines / n_lines", None, 0.5),
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


#: A window's place in its text takes this many low bits beside its hash.
PLACE_BITS = 28


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found at least twice in the text.

    Most texts repeat no window, which the number of distinct hashes shows.  In
    the others, windows are sorted by hash so that equal ones become
    neighbours, and the union of the repeated ones is measured in text order.
    """
    def place(packed: Column) -> Column:
        return packed.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int")

    def twins(ordered: Column) -> Column:
        def equal(w: Column, other: Column) -> Column:
            near = F.coalesce(F.shiftright(w, PLACE_BITS) == F.shiftright(other, PLACE_BITS), F.lit(False))
            return near & (F.slice(words, place(w) + 1, 3) == F.slice(words, place(other) + 1, 3))
        again = F.filter(ordered, lambda w, k: equal(w, F.get(ordered, k - 1)) | equal(w, F.get(ordered, k + 1)))
        return F.sort_array(F.transform(again, place))

    def covered(hashes: Column) -> Column:
        packed = F.transform(hashes, lambda h, i: F.shiftleft(h, PLACE_BITS).bitwiseOR(i.cast("long")))
        return F.aggregate(
            bind(F.sort_array(packed), twins), F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
            lambda done, i: F.struct(i.alias("last"), (done["n"] + F.least(F.lit(3), i - done["last"])).alias("n")),
            lambda done: done["n"])

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                          lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]))
    return F.when(F.size(words) > 3, bind(windows, lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))).otherwise(0)


def measures(text: Column) -> Column:
    """The measures that rules may name, as one struct of longs.

    Words and lines are bound once inside the expression, so no optimizer rule
    can repeat the splitting.  An empty text has 0 everywhere.
    """
    def of(words: Column, lines: Column) -> Column:
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _repeated_words(words),
            "n_lines": F.size(lines),
            "n_stop_words": F.size(F.filter(words, lambda w: w.isin(*STOP_WORDS, *(w.capitalize() for w in STOP_WORDS)))),
            # Small letters, and letters of scripts that have no capitals.
            "n_plain_letters": F.length(F.regexp_replace(text, r"[^\p{Ll}\p{Lo}]+", "")),
        }
        return F.struct(*[v.cast("long").alias(k) for k, v in values.items()])

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bind(words_of(text), lambda w: bind(lines, lambda x: of(w, x)))


def base_failed(m: Column, min_words: int = MIN_WORDS, max_repeat_percent: int = MAX_REPEAT_PERCENT) -> Column:
    """True for texts that are too short or mostly repeat themselves."""
    return (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > max_repeat_percent * m["n_words"])


def broken_rules(m: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The names of the rules that measures ``m`` break, as one array expression compiled from the table."""
    def broken(rule: Rule) -> Column:
        over, _, under = rule.measure.partition(" / ")
        value = F.try_divide(m[over], m[under]) if under else m[over]
        outside = F.lit(False)
        if rule.low is not None:
            outside = outside | (value < rule.low)
        if rule.high is not None:
            outside = outside | (value > rule.high)
        return F.when(outside, F.lit(rule.name))
    return F.array_compact(F.array(*[broken(r) for r in rules]))


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass every rule, with their own columns only.

    Repeated rows are judged alike; an empty table stays empty; rows with a
    null or empty text are too short and go.
    """
    return docs.filter(bind(measures(text_of()), lambda m: ~base_failed(m) & (F.size(broken_rules(m, rules)) == 0)))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measures, the verdict, and the rules it breaks."""
    m = F.col("m")
    measured = read_table(spark, data_dir, "documents").select("doc_id", measures(text_of()).alias("m"))
    judged = measured.select("doc_id", "m", base_failed(m).alias("base_failed"), broken_rules(m).alias("broken"))
    return judged.select(
        "doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.size("broken") == 0)).alias("kept"), "broken")

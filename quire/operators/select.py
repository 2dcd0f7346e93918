"""Quota selection: fill every set of every book request in one Spark plan.

A request is flattened to one row per set (``resolve_specs``).  The plan is:

1. ``match_specs``  -- join theme rows to the sets.  Sets are few (a request
   is written by a person), so after a size check they are broadcast and the
   join is a hash join on the set's first theme with the other filters as a
   residual condition; sets without a theme take a separate broadcast
   nested-loop branch so that the keyed branch keeps its hash join.  One scan
   of the theme rows serves every set of every book.
2. ``top_k_per_set`` -- rank each set's candidates by its own sort, encoded as
   one ``array<bigint>`` key so that sets with different sorts share one
   window.  Counting first how far into its sort a set must read leaves only
   the rows near its quota to be sorted, however large the corpus.  Sets with
   a count keep ``rank <= count``; the literal bound on the largest count lets
   Spark cut each task's candidates before the shuffle (``WindowGroupLimit``),
   so no task receives more than the quotas.  Larger quotas are numbered by
   the balanced global ranking, as are sets without a count.
3. ``first_claim_dedup`` -- a puzzle belongs to the earliest set of its book
   that picked it; later picks are dropped and their slots are not refilled.
4. ``chapter_sort`` -- number each chapter's picks by the chapter's sort, then
   set order.

Books never interact, so the result for a book does not depend on which
other books run in the same job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.text import fold_ascii
from quire.operators.ranking import row_number_by
from quire.session import materialize
from quire.sources.configs import SORT_SCHEMA

SET_KEY = ["book_id", "chapter_num", "set_index"]
# Fields a set's sort may use; any other field is ignored.
SET_SORT_FIELDS = ["rating", "popularity", "nb_plays", "rating_deviation",
                   "side_to_move", "first_move_piece", "move_count"]
NUMERIC_FIELDS = ["move_count", "rating", "rating_deviation", "popularity", "nb_plays"]
TEXT_FIELDS = ["puzzle_id", "fen", "moves", "game_url", "opening_tags", "side_to_move",
               "first_move_piece", "display_fen"]
# Columns carried from a theme row into the candidates: every puzzle column
# but the display position, which needs the chess stage and is derived for
# the picks alone when a book is written (or for the rows when a chapter
# sort names it).
CARRIED = ["theme", "puzzle_id", "fen", "moves", "move_count", "rating", "rating_deviation",
           "popularity", "nb_plays", "game_url", "opening_tags", "side_to_move",
           "first_move_piece"]
NULL_LOW = -(2 ** 62)
# Rating bands of the matching join: a set is paired only with rows in the
# bands its rating range covers.  Ratings below 0 or above the top band are
# clamped into the end bands; a row without a rating sits in band -1, which
# only sets without a range reach.
BAND_WIDTH = 100
TOP_BAND = 40
# Most (set, band) rows the matching join broadcasts (a few hundred bytes each);
# above it both sides are shuffled on the join key instead.
BROADCAST_SET_BANDS = 200_000
# Most chapters whose sort and flags are broadcast to the picks.
BROADCAST_CHAPTERS = 200_000
# Largest quota ranked by an ordinary window.  Up to this bound Spark cuts
# each task's candidates to the quota before the shuffle (its window group
# limit, 1000 by default); a set without a count or with a larger one is an
# "open" set and is numbered by the balanced global ranking instead, so a set
# matching a third of the corpus never lands in one task.
GROUP_LIMIT = 1000
# Steps between a sort value and its double when counting how far a large quota reaches.
SORT_STEPS = 32
# Chapters whose quotas add up to more than this (or that hold an open set)
# are numbered by the balanced global ranking too.
CHAPTER_LIMIT = 100_000


@dataclass
class SetFacts:
    """Facts about the bounded or the open sets."""

    n_sets: int
    n_unthemed: int
    first_themes: list[str]
    n_set_bands: int


@dataclass
class SpecFacts:
    """Small facts about all sets, read on the driver from the request table."""

    bounded: SetFacts
    open: SetFacts
    max_count: int
    n_large_quotas: int
    sorts_by_display: bool
    n_large_chapters: int

    @property
    def n_sets(self) -> int:
        return self.bounded.n_sets + self.open.n_sets


def open_set(count: Column) -> Column:
    return count.isNull() | (count > GROUP_LIMIT)


def spec_facts(specs: DataFrame) -> SpecFacts:
    """All facts from one aggregation, for the bounded and the open sets apart.

    Only counts and the distinct first themes reach the driver, however many
    requests there are.
    """
    theme, count = F.get("themes", 0), F.col("count")
    kinds = {"bounded": ~open_set(count), "open": open_set(count)}
    bands = F.size(set_bands(F.col("rating_lo"), F.col("rating_hi")))
    chapters = specs.groupBy("book_id", "chapter_num").agg(
        *[F.struct(F.count_if(own).alias("n_sets"), F.count_if(own & theme.isNull()).alias("n_unthemed"),
                   F.sort_array(F.collect_set(F.when(own, theme))).alias("first_themes"),
                   F.coalesce(F.sum(F.when(own, bands)), F.lit(0)).alias("n_set_bands")).alias(name)
          for name, own in kinds.items()],
        F.max(F.when((count > 0) & kinds["bounded"], count)).alias("max_count"),
        F.count_if(count > GROUP_LIMIT).alias("n_large_quotas"),
        F.first("chapter_sort").contains('"display_fen"').alias("sorts_by_display"), _is_large().alias("large"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    facts = chapters.agg(
        *[F.struct(total(f"{name}.n_sets").alias("n_sets"), total(f"{name}.n_unthemed").alias("n_unthemed"),
                   F.sort_array(F.array_distinct(F.flatten(F.collect_set(f"{name}.first_themes")))).alias("first_themes"),
                   total(f"{name}.n_set_bands").alias("n_set_bands")).alias(name) for name in kinds],
        F.coalesce(F.max("max_count"), F.lit(0)).alias("max_count"), total("n_large_quotas").alias("n_large_quotas"),
        F.coalesce(F.bool_or("sorts_by_display"), F.lit(False)).alias("sorts_by_display"),
        F.count_if("large").alias("n_large_chapters")).first().asDict(recursive=True)
    return SpecFacts(**facts | {name: SetFacts(**facts[name]) for name in kinds})


def rating_band(rating: Column) -> Column:
    """The row's rating band for the matching join (-1 without a rating)."""
    band = F.least(F.greatest(F.floor(rating / BAND_WIDTH), F.lit(0)), F.lit(TOP_BAND))
    return F.coalesce(band.cast("bigint"), F.lit(-1).cast("bigint"))


def set_bands(lo: Column, hi: Column) -> Column:
    """Bands a set's inclusive rating range covers; every band without a range, none when reversed."""
    def clamp(v):
        return F.least(F.greatest(F.floor(v / BAND_WIDTH), F.lit(0)), F.lit(TOP_BAND)).cast("bigint")
    return (F.when(lo.isNull() & hi.isNull(), F.sequence(F.lit(-1).cast("bigint"), F.lit(TOP_BAND).cast("bigint")))
            .when(lo.isNull() | hi.isNull() | (lo > hi), F.array().cast("array<bigint>"))
            .otherwise(F.sequence(clamp(lo), clamp(hi))))


def _longest_part(pattern: Column) -> Column:
    """The longest stretch of a LIKE pattern without a wildcard."""
    return F.reduce(F.split(pattern, "[%_]"), F.lit(""), lambda a, b: F.when(F.length(b) > F.length(a), b).otherwise(a))


def prepare_specs(specs: DataFrame) -> DataFrame:
    """Spec columns in the form the join condition reads, prefixed ``s_``."""
    side = F.lower("side_raw")
    required = F.array_distinct(F.concat(
        F.slice("themes", 2, F.greatest(F.size("themes") - 1, F.lit(0))),
        F.transform("mate_in", lambda n: F.concat(F.lit("mateIn"), n.cast("string")))))
    entries = F.from_json("set_sort", SORT_SCHEMA)
    first = F.get(usable_entries(entries), 0)
    return specs.select(
        *[F.col(c).alias(f"s_{c}") for c in SET_KEY],
        F.get("themes", 0).alias("s_theme"),
        required.alias("s_required"),
        F.when(side.isin("white", "w"), F.lit("w")).when(side.isin("black", "b"), F.lit("b"))
        .otherwise(F.col("side_raw")).alias("s_side"),
        F.upper("piece_raw").alias("s_piece"),
        F.col("rating_lo").alias("s_lo"), F.col("rating_hi").alias("s_hi"),
        set_bands(F.col("rating_lo"), F.col("rating_hi")).alias("s_bands"),
        F.greatest(F.col("min_plays"), F.lit(1)).alias("s_plays"),
        F.col("min_popularity").alias("s_pop"),
        _longest_part(fold_ascii("opening")).alias("s_opening_part"),
        F.concat(F.lit("%"), F.replace(fold_ascii("opening"), F.lit("\\"), F.lit("\\\\")), F.lit("%")).alias("s_opening"),
        F.col("count").alias("s_count"),
        entries.alias("s_sort"),
        F.when(first.isNotNull(), entry_field(first)).alias("s_first_field"), entry_sign(first).alias("s_first_sign"),
    )


def _filters() -> Column:
    """Every set filter except the first-theme equality, as one condition.

    Terms are ordered so the cheap and selective ones (rating, side, piece)
    decide most pairs before the tag and opening tests run.  An opening is a
    LIKE pattern; a plain search for its longest part spares most pairs the
    pattern.
    """
    s = F.col
    rating_ok = (s("s_lo").isNull() & s("s_hi").isNull()) | F.col("rating").between(s("s_lo"), s("s_hi"))
    folded = fold_ascii("opening_tags")
    opening_ok = folded.contains(s("s_opening_part")) & F.like(folded, s("s_opening"))
    return (F.coalesce(rating_ok, F.lit(False))
            & (s("s_side").isNull() | (F.col("side_to_move") == s("s_side")))
            & (s("s_piece").isNull() | (F.col("first_move_piece") == s("s_piece")))
            & F.coalesce(F.col("nb_plays") >= s("s_plays"), F.lit(False))
            & ((s("s_pop") <= 0) | F.coalesce(F.col("popularity") >= s("s_pop"), F.lit(False)))
            & ((F.size(s("s_required")) == 0) | (F.size(F.array_except(s("s_required"), F.col("tags"))) == 0))
            & (s("s_opening").isNull() | F.coalesce(opening_ok, F.lit(False))))


def match_specs(rows: DataFrame, specs: DataFrame, facts: SetFacts | None = None, once: bool = False) -> DataFrame:
    """Pair every set with every theme row passing its filters (one scan of ``rows``).

    ``rows`` are theme rows carrying the puzzle's ``tags`` array.  Each set
    is expanded to the rating bands it covers, so the equi-join key is
    (first theme, band) -- or the band alone for sets without a theme -- and
    a row is tested only against sets whose range can hold its rating.  The
    (set, band) table is broadcast when its counted size is within
    ``BROADCAST_SET_BANDS``; otherwise both sides shuffle on the key, which
    the band also spreads when one theme dominates the corpus.  A set without
    a theme meets a puzzle at every tag, or only at the first one with ``once``.
    """
    if facts is None:
        known = spec_facts(specs)
        facts = SetFacts(known.n_sets, known.bounded.n_unthemed + known.open.n_unthemed,
                         sorted({*known.bounded.first_themes, *known.open.first_themes}),
                         known.bounded.n_set_bands + known.open.n_set_bands)
    banded = (prepare_specs(specs)
              .select("*", F.explode("s_bands").alias("s_band")).drop("s_bands"))
    if facts.n_set_bands <= BROADCAST_SET_BANDS:
        banded = F.broadcast(banded)
    # Every set needs nb_plays >= 1, and with no theme-less set only the
    # requested first themes can match: literal filters applied before the join.
    rows = rows.filter(F.col("nb_plays") >= 1)
    if facts.n_unthemed == 0:
        rows = rows.filter(F.col("theme").isin(facts.first_themes))
    rows = rows.withColumn("_band", rating_band(F.col("rating")))
    cond = _filters()
    out = rows.join(banded.filter(F.col("s_theme").isNotNull()),
                    (F.col("theme") == F.col("s_theme")) & (F.col("_band") == F.col("s_band")) & cond,
                    "inner")
    if facts.n_unthemed:
        met = rows.filter(F.col("theme") == F.array_min("tags")) if once else rows
        unthemed = met.join(banded.filter(F.col("s_theme").isNull()),
                             (F.col("_band") == F.col("s_band")) & cond, "inner")
        out = out.unionByName(unthemed)
    return out.drop("_band", "s_band")


def entry_field(entry: Column) -> Column:
    return F.coalesce(entry["field"], F.lit("nb_plays"))


def entry_sign(entry: Column) -> Column:
    return F.when(F.lower(entry["order"]) == "desc", F.lit(-1)).otherwise(F.lit(1))


def usable_entries(entries: Column) -> Column:
    """The entries of a set's sort whose field a set may sort by."""
    return F.filter(F.coalesce(entries, F.array().cast(SORT_SCHEMA)), lambda e: entry_field(e).isin(SET_SORT_FIELDS))


def sort_value(field: Column, sign: Column) -> Column:
    """The row's value of one sort entry as an ascending number; nulls sort lowest."""
    expr = F.lit(None).cast("bigint")
    for name in SET_SORT_FIELDS:
        column = F.ascii(F.col(name)).cast("bigint") if name in ("side_to_move", "first_move_piece") \
            else F.col(name).cast("bigint")
        expr = F.when(field == name, column).otherwise(expr)
    return F.coalesce(expr, F.lit(NULL_LOW)) * sign


def set_sort_key(entries: Column) -> Column:
    """The set's sort as an ascending ``array<bigint>``; nulls sort lowest."""
    return F.transform(usable_entries(entries), lambda e: sort_value(entry_field(e), entry_sign(e)))


def within_reach(ranked: DataFrame, max_sets: int, first: Column | None = None) -> DataFrame:
    """Drop rows that lie beyond their set's count whatever the rest of the sort says.

    The first sort value, ``first`` or the head of ``sort_key``, falls into steps.  Counting each set's rows by step
    tells the last step that its quota can reach.  The counts are combined in
    each task, so a set that matches a third of the corpus costs a few
    thousand counts, and only the rows near its quota are sorted.
    """
    first = F.coalesce(F.get("sort_key", 0) if first is None else first, F.lit(0))
    step = F.floor(F.signum(first) * F.log2(F.abs(first) + 1) * SORT_STEPS)
    stepped = ranked.withColumn("_step", step)
    counts = stepped.groupBy(*SET_KEY, "_step").agg(F.count(F.lit(1)).alias("_n"), F.first("count").alias("_count"))
    before = F.sum("_n").over(Window.partitionBy(*SET_KEY).orderBy("_step")) - F.col("_n")
    last = (counts.withColumn("_before", before).filter(F.col("_before") < F.col("_count"))
            .groupBy(*SET_KEY).agg(F.max("_step").alias("_last")))
    if max_sets <= BROADCAST_CHAPTERS:
        # One row for each set.
        last = F.broadcast(last)
    return stepped.join(last, SET_KEY).filter(F.col("_step") <= F.col("_last")).select(*ranked.columns)


def top_k_per_set(candidates: DataFrame, facts: SpecFacts, open_candidates: DataFrame | None = None,
                  one_read: bool = False) -> DataFrame:
    """Rank each set's candidates by its sort (then puzzle_id, theme) and keep its quota.

    Sets with a count first lose the rows beyond its reach.  Those with a
    quota up to ``GROUP_LIMIT`` use a window whose literal bound lets Spark cut
    each task's candidates before the shuffle; open sets are numbered by the
    balanced global ranking.  ``open_candidates`` may hold
    the open sets' matches, joined separately so that the bounded sets' plan
    never waits on them.  Finding the reach matches the rows a second time;
    with ``one_read`` the bounded sets do without it.
    """
    display = ["display_fen"] if facts.sorts_by_display else []

    def named(df):
        return df.select(*[F.col(f"s_{c}").alias(c) for c in SET_KEY], F.col("s_count").alias("count"),
                         "s_sort", "s_first_field", "s_first_sign", *CARRIED, *display)

    def keyed(df):
        return df.select(*SET_KEY, "count", set_sort_key(F.col("s_sort")).alias("sort_key"), *CARRIED, *display)

    # Most rows are decided by their first sort value; only those in reach get the whole key.
    first = F.when(F.col("s_first_field").isNotNull(), sort_value(F.col("s_first_field"), F.col("s_first_sign")))
    order = ["sort_key", "puzzle_id", "theme"]
    window = Window.partitionBy(*SET_KEY).orderBy(*order)
    bounded = named(candidates).filter((F.col("count") > 0) & ~open_set(F.col("count")))
    limited = (keyed(bounded if one_read else within_reach(bounded, facts.bounded.n_sets, first))
               .withColumn("set_rank", F.row_number().over(window).cast("bigint"))
               .filter((F.col("set_rank") <= F.col("count"))
                       & (F.col("set_rank") <= F.lit(max(facts.max_count, 1)))))
    if not facts.open.n_sets:
        return limited
    open_sets = named(candidates if open_candidates is None else open_candidates)
    if facts.n_large_quotas:
        open_sets = open_sets.filter(F.col("count").isNull()).unionByName(
            within_reach(open_sets.filter(F.col("count") > GROUP_LIMIT), facts.open.n_sets, first))
    # The ranking reads its rows several times to balance them; they are matched once.
    numbered = row_number_by(materialize(keyed(open_sets)), SET_KEY, order, "set_rank",
                             unbounded=F.lit(True), max_groups=facts.open.n_sets)
    kept = numbered.filter(F.col("count").isNull() | (F.col("set_rank") <= F.col("count")))
    return limited.unionByName(kept.select(*limited.columns))


def first_claim_dedup(top: DataFrame) -> DataFrame:
    """Keep each puzzle only in the earliest (chapter, set, rank) of its book."""
    window = Window.partitionBy("book_id", "puzzle_id").orderBy("chapter_num", "set_index", "set_rank")
    return (top.withColumn("_claim", F.row_number().over(window))
            .filter(F.col("_claim") == 1).drop("_claim"))


def chapter_sort_key(sort_text: Column, by_display: bool) -> Column:
    """A chapter's sort as one ascending key; nulls come first, or last where the order is descending.

    Numbers change their sign for a descending order.  Texts are compared
    without case, as the hexadecimal digits of their bytes; for a descending
    order the digits are mirrored, and an end mark puts longer texts first.
    Unknown fields are skipped.
    """
    def value(e):
        field, down = e["field"], F.coalesce(F.lower(e["order"]) == "desc", F.lit(False))
        number, text = F.lit(None).cast("bigint"), F.lit(None).cast("string")
        for name in NUMERIC_FIELDS:
            number = F.when(field == name, F.col(name).cast("bigint")).otherwise(number)
        for name in TEXT_FIELDS:
            if name != "display_fen" or by_display:
                text = F.when(field == name, F.lower(F.col(name).cast("string"))).otherwise(text)
        digits = F.hex(text)
        mirrored = F.concat(F.translate(digits, "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("~"))
        number = F.when(field.isin(TEXT_FIELDS), text.isNotNull().cast("bigint")).otherwise(F.coalesce(number, F.lit(NULL_LOW)))
        return F.struct((number * F.when(down, F.lit(-1)).otherwise(F.lit(1))).alias("n"),
                        F.when(down, mirrored).otherwise(digits).alias("t"))
    entries = F.when(F.ltrim(sort_text).startswith("["), F.from_json(sort_text, SORT_SCHEMA))
    known = F.filter(F.coalesce(entries, F.array().cast(SORT_SCHEMA)),
                     lambda e: F.coalesce(e["field"].isin(NUMERIC_FIELDS + TEXT_FIELDS), F.lit(False)))
    return F.transform(known, value)


def chapter_sort(picks: DataFrame, chapter_info: DataFrame, facts: SpecFacts) -> DataFrame:
    """Number each chapter's picks 1.. (``chapter_pos``) by the chapter sort, then set order.

    ``chapter_info`` has (book_id, chapter_num, chapter_sort, large): large
    chapters (an open set, or quotas above ``CHAPTER_LIMIT``) take the
    balanced numbering.
    """
    info = chapter_info.select("book_id", "chapter_num", "chapter_sort", "large")
    if facts.n_sets <= BROADCAST_CHAPTERS:
        # At most one row per set: a size the request table bounds and the facts counted.
        info = F.broadcast(info)
    with_sort = picks.join(info, ["book_id", "chapter_num"], "left")
    with_sort = with_sort.withColumn("_key", chapter_sort_key(F.col("chapter_sort"), facts.sorts_by_display))
    numbered = row_number_by(with_sort, ["book_id", "chapter_num"], ["_key", "set_index", "set_rank", "puzzle_id"], "chapter_pos",
                             unbounded=F.col("large") if facts.n_large_chapters else None,
                             max_groups=facts.n_sets)
    return numbered.drop("_key", "chapter_sort", "large")


def _is_large() -> Column:
    """Whether a chapter's sets hold an open one or ask for more than ``CHAPTER_LIMIT``."""
    return F.bool_or(open_set(F.col("count"))) | (F.sum(F.coalesce(F.col("count"), F.lit(0))) > CHAPTER_LIMIT)


def chapter_flags(specs: DataFrame) -> DataFrame:
    """Per chapter with sets: its sort text and whether it is large (see ``CHAPTER_LIMIT``)."""
    return specs.groupBy("book_id", "chapter_num").agg(
        F.first("chapter_sort").alias("chapter_sort"), _is_large().alias("large"))


class Selection:
    """The stages of one selection run: facts, candidates, top, kept and picks, beside its rows and sets.

    ``candidates`` and ``top`` are plans.  ``kept`` and ``picks`` are read by
    several branches (the chapter numbering, totals, sections, documents), so
    each is computed once on first use and cut from its lineage with a
    checkpoint in the session's shared checkpoint folder.  Nothing is left in
    the session's cache.
    """

    def __init__(self, facts: SpecFacts, candidates: DataFrame, top: DataFrame, specs: DataFrame, rows: DataFrame,
                 corpus_reads: int | None = None):
        self.facts = facts
        self.candidates = candidates
        self.top = top
        self.specs = specs
        self.rows = rows
        #: How often the ranking reads a stored theme table; known for backlogs.
        self.corpus_reads = corpus_reads
        self._kept: DataFrame | None = None
        self._picks: DataFrame | None = None

    @property
    def kept(self) -> DataFrame:
        if self._kept is None:
            self._kept = materialize(first_claim_dedup(self.top))
        return self._kept

    @property
    def picks(self) -> DataFrame:
        if self._picks is None:
            self._picks = materialize(chapter_sort(self.kept, chapter_flags(self.specs), self.facts))
        return self._picks

    def __getitem__(self, name: str):
        return getattr(self, name)


def select_books(theme_rows_with_tags: DataFrame, specs: DataFrame, facts: SpecFacts | None = None) -> Selection:
    """Plan the whole selection; the stages are read from the returned ``Selection``."""
    facts = facts or spec_facts(specs)
    candidates, open_candidates = candidates_of(theme_rows_with_tags, specs, facts)
    top = top_k_per_set(candidates, facts, open_candidates)
    return Selection(facts, candidates if open_candidates is None else candidates.unionByName(open_candidates), top, specs,
                     theme_rows_with_tags)


def candidates_of(rows: DataFrame, specs: DataFrame, facts: SpecFacts, once: bool = False) -> tuple[DataFrame, DataFrame | None]:
    """Matches of the bounded sets and, when there are any, of the open ones."""
    if not facts.open.n_sets:
        return match_specs(rows, specs, facts.bounded, once), None
    is_open = open_set(F.col("count"))
    return (match_specs(rows, specs.filter(~is_open), facts.bounded, once),
            match_specs(rows, specs.filter(is_open), facts.open, once))


def alike_sets(specs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One set of each kind with equal filters and sort, and for every set its count and the key of its like, as ``_<column>``.

    The one set asks for as many puzzles as the largest of its kind.  Open sets are alike only with equal counts.
    """
    count = F.col("count")
    same = F.to_json(F.struct(*[c for c in specs.columns if c not in (*SET_KEY, "chapter_title", "chapter_sort", "count")],
                              F.when(open_set(count), F.coalesce(count, F.lit(-1))).alias("open_count")))
    named = materialize(specs.withColumn("_same", F.xxhash64(same)).withColumn("_text", same))
    firsts = named.groupBy("_same", "_text").agg(F.min(F.struct(*SET_KEY)).alias("_first"), F.max("count").alias("_most"))
    alike = materialize(named.join(firsts, ["_same", "_text"]).drop("_same", "_text"))
    own = F.struct(*SET_KEY)
    distinct = alike.filter(own == F.col("_first")).withColumn("count", F.col("_most")).drop("_first", "_most")
    members = alike.select(*SET_KEY, "count", *[F.col(f"_first.{c}").alias(f"_{c}") for c in SET_KEY])
    return distinct, members


def file_scans(df: DataFrame) -> int:
    """How often a plan that has not run yet reads files."""
    return df._jdf.queryExecution().executedPlan().toString().count("FileScan ")


def select_many(theme_rows_with_tags: DataFrame, specs: DataFrame, one_read: bool = False) -> Selection:
    """The selection of ``select_books`` for a backlog of requests that ask for much the same.

    Sets with equal filters and sort rank the same puzzles, so each distinct
    one is matched and ranked once, up to the largest quota, and every set
    like it takes its own quota from the top.  Matching then grows with the number of different sets.  With
    ``one_read`` the rows are read once, at the price of sorting every match.
    """
    distinct, members = alike_sets(specs)
    facts = spec_facts(specs)
    candidates, open_candidates = candidates_of(theme_rows_with_tags, distinct, facts)
    ranked = top_k_per_set(candidates, facts, open_candidates, one_read)
    scans = file_scans(ranked)
    ranked = materialize(ranked)
    first = ranked.select(*[F.col(c).alias(f"_{c}") if c in SET_KEY else F.col(c) for c in ranked.columns if c != "count"])
    top = (members.join(first, [f"_{c}" for c in SET_KEY])
           .filter(F.col("count").isNull() | (F.col("set_rank") <= F.col("count"))).select(*ranked.columns))
    return Selection(facts, candidates, top, specs, theme_rows_with_tags, scans)


def set_deliveries(specs: DataFrame, picks: DataFrame) -> DataFrame:
    """Requested and delivered per set, including sets that got nothing."""
    delivered = picks.groupBy(*SET_KEY).agg(F.count(F.lit(1)).alias("count_delivered"))
    return (specs.select(*SET_KEY, F.col("count").alias("count_requested"))
            .join(delivered, SET_KEY, "left")
            .withColumn("count_delivered", F.coalesce(F.col("count_delivered"), F.lit(0)).cast("bigint")))


def set_pool_depth(specs: DataFrame, candidates: DataFrame, picks: DataFrame) -> DataFrame:
    """Per set: the candidate pool behind its quota, and what the book finally kept.

    ``candidates`` are the matches of every set (theme rows, so one puzzle
    may count once per tag for a set without themes).  ``pool_rows`` counts
    them, ``pool_puzzles`` the distinct puzzles, ``delivered`` the picks the
    set kept after earlier sets of its book claimed theirs.  ``thin`` marks a
    set whose pool is smaller than its count: no ordering could fill it.
    The counts are partial aggregations per set, so a hot set costs no more
    than any other.
    """
    # A set with a theme meets a puzzle once, one without at each of its tags.
    met_first = F.col("s_theme").isNotNull() | (F.col("theme") == F.array_min("tags"))
    pool = (candidates.groupBy(F.col("s_book_id").alias("book_id"), F.col("s_chapter_num").alias("chapter_num"),
                               F.col("s_set_index").alias("set_index"))
            .agg(F.count(F.lit(1)).alias("pool_rows"), F.count_if(met_first).alias("pool_puzzles")))
    delivered = picks.groupBy(*SET_KEY).agg(F.count(F.lit(1)).alias("delivered"))
    out = (specs.select(*SET_KEY, F.col("count").alias("count_requested"))
           .join(pool, SET_KEY, "left").join(delivered, SET_KEY, "left")
           .fillna(0, ["pool_rows", "pool_puzzles", "delivered"]))
    return out.select(
        *SET_KEY, "count_requested", F.col("pool_rows").cast("bigint"), F.col("pool_puzzles").cast("bigint"),
        F.col("delivered").cast("bigint"),
        F.coalesce(F.col("pool_puzzles") < F.col("count_requested"), F.lit(False)).alias("thin"))


def book_totals(chapters: DataFrame, picks: DataFrame) -> DataFrame:
    """Per chapter and per book: puzzles, white and black; books add their chapter count."""
    per_chapter = picks.groupBy("book_id", "chapter_num").agg(
        F.count(F.lit(1)).alias("puzzle_count"),
        F.count_if(F.col("side_to_move") == "w").alias("white_count"),
        F.count_if(F.col("side_to_move") == "b").alias("black_count"))
    rows = (chapters.select("book_id", "chapter_num")
            .join(per_chapter, ["book_id", "chapter_num"], "left")
            .fillna(0, ["puzzle_count", "white_count", "black_count"]))
    chapter_rows = rows.withColumn("chapter_count", F.lit(None).cast("bigint"))
    book_rows = rows.groupBy("book_id").agg(
        F.lit(None).cast("bigint").alias("chapter_num"),
        F.sum("puzzle_count").alias("puzzle_count"),
        F.sum("white_count").alias("white_count"),
        F.sum("black_count").alias("black_count"),
        F.count(F.lit(1)).alias("chapter_count"))
    cols = ["book_id", "chapter_num", "puzzle_count", "white_count", "black_count", "chapter_count"]
    return chapter_rows.select(*cols).unionByName(book_rows.select(*cols)).select(
        *[F.col(c).cast("bigint") for c in cols])


def side_sections(picks: DataFrame, facts: SpecFacts | None = None,
                  chapter_info: DataFrame | None = None) -> DataFrame:
    """White-to-move then black-to-move section of each chapter, numbered in chapter order."""
    sided = (picks.filter(F.col("side_to_move").isin("w", "b"))
             .withColumn("section", F.when(F.col("side_to_move") == "w", 0).otherwise(1).cast("bigint")))
    unbounded = None
    if facts is not None and facts.n_large_chapters and chapter_info is not None:
        info = chapter_info.select("book_id", "chapter_num", "large")
        if facts.n_sets <= BROADCAST_CHAPTERS:
            info = F.broadcast(info)
        sided = sided.join(info, ["book_id", "chapter_num"], "left")
        unbounded = F.col("large")
    out = row_number_by(sided, ["book_id", "chapter_num", "section"], ["chapter_pos"], "section_pos",
                        unbounded=unbounded, max_groups=(facts.n_sets * 2 if facts else None))
    return out.select("book_id", "chapter_num", "section", "section_pos", "puzzle_id")


# DuckDB SQL stating what the selection returns, step by step, over the
# catalog, its first-move pieces and the resolved specs.  Chapter sorts may
# name any puzzle column that SQL can derive (all but the display position)
# and up to five entries.
def _selection_ctes() -> str:
    from quire.operators.enrich import first_move_piece_ctes
    from quire.sources.configs import RESOLVE_SPECS_SQL
    fold = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
    set_fields = ", ".join(f"'{f}'" for f in SET_SORT_FIELDS)
    numeric = [f for f in NUMERIC_FIELDS]
    text = [f for f in TEXT_FIELDS if f != "display_fen"]
    set_value = " ".join(
        f"WHEN '{f}' THEN " + (f"CAST(ascii({f}) AS BIGINT)" if f in ("side_to_move", "first_move_piece") else f)
        for f in SET_SORT_FIELDS)
    depth = 5
    chapter_keys = []
    for i in range(1, depth + 1):
        num = " ".join(f"WHEN '{f}' THEN {f}" for f in numeric)
        txt = " ".join(f"WHEN '{f}' THEN lower({f})" for f in text)
        entry = f"ce[{i}]"
        desc = f"(lower(coalesce({entry}.\"order\", 'asc')) = 'desc')"
        num_v = f"(CASE {entry}.field {num} END)"
        txt_v = f"(CASE {entry}.field {txt} END)"
        chapter_keys += [f"CASE WHEN NOT {desc} THEN {num_v} END ASC NULLS FIRST",
                         f"CASE WHEN {desc} THEN {num_v} END DESC NULLS LAST",
                         f"CASE WHEN NOT {desc} THEN {txt_v} END ASC NULLS FIRST",
                         f"CASE WHEN {desc} THEN {txt_v} END DESC NULLS LAST"]
    chapter_order = ",\n      ".join(chapter_keys)
    known = ", ".join(f"'{f}'" for f in numeric + TEXT_FIELDS)
    return f"""{first_move_piece_ctes()},
theme_rows AS (
  SELECT unnest(c.tags) AS theme, c.puzzle_id, c.tags, c.fen, c.moves, c.move_count, c.rating,
         c.rating_deviation, c.popularity, c.nb_plays, c.game_url, c.opening_tags,
         CASE WHEN len(regexp_extract_all(c.fen, '[^ \\t\\n\\v\\f\\r]+')) < 2 THEN NULL
              WHEN regexp_extract_all(c.fen, '[^ \\t\\n\\v\\f\\r]+')[2] = 'w' THEN 'b' ELSE 'w' END AS side_to_move,
         p.first_move_piece
  FROM catalog c JOIN pieces p ON p.puzzle_id = c.puzzle_id
),
specs AS ({RESOLVE_SPECS_SQL}),
prepared AS (
  SELECT book_id, chapter_num, set_index, count, rating_lo, rating_hi, min_plays, min_popularity, opening,
         themes[1] AS first_theme,
         list_distinct(list_concat(themes[2:], list_transform(mate_in, lambda n: 'mateIn' || CAST(n AS VARCHAR))))
           AS required,
         CASE WHEN lower(side_raw) IN ('white', 'w') THEN 'w' WHEN lower(side_raw) IN ('black', 'b') THEN 'b'
              ELSE side_raw END AS side,
         upper(piece_raw) AS piece,
         from_json(set_sort, '[{{"field":"VARCHAR","order":"VARCHAR"}}]') AS sort_entries
  FROM specs
),
candidates AS (
  SELECT s.book_id, s.chapter_num, s.set_index, s.count, s.sort_entries, r.*
  FROM prepared s JOIN theme_rows r ON s.first_theme IS NULL OR r.theme = s.first_theme
  WHERE list_has_all(r.tags, s.required)
    AND (s.side IS NULL OR r.side_to_move = s.side)
    AND ((s.rating_lo IS NULL AND s.rating_hi IS NULL) OR r.rating BETWEEN s.rating_lo AND s.rating_hi)
    AND (s.piece IS NULL OR r.first_move_piece = s.piece)
    AND r.nb_plays >= greatest(s.min_plays, 1)
    AND (s.min_popularity <= 0 OR r.popularity >= s.min_popularity)
    AND (s.opening IS NULL OR translate(r.opening_tags, {fold}) LIKE '%' || translate(s.opening, {fold}) || '%')
),
keyed AS (
  SELECT *, list_transform(
           list_filter(coalesce(sort_entries, []), lambda e: coalesce(e.field, 'nb_plays') IN ({set_fields})),
           lambda e: coalesce(CASE coalesce(e.field, 'nb_plays') {set_value} END, {NULL_LOW})
                     * CASE WHEN lower(e."order") = 'desc' THEN -1 ELSE 1 END) AS sort_key
  FROM candidates
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY book_id, chapter_num, set_index
                               ORDER BY sort_key, puzzle_id, theme) AS set_rank
  FROM keyed
),
top AS (SELECT * FROM ranked WHERE count IS NULL OR set_rank <= count),
kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY book_id, puzzle_id
                                              ORDER BY chapter_num, set_index, set_rank) AS claim FROM top)
  WHERE claim = 1
),
chapter_sorts AS (
  SELECT DISTINCT book_id, chapter_num,
         list_filter(from_json(chapter_sort, '[{{"field":"VARCHAR","order":"VARCHAR"}}]'),
                     lambda e: e.field IN ({known})) AS ce
  FROM specs
),
picks AS (
  SELECT k.*, row_number() OVER (
    PARTITION BY k.book_id, k.chapter_num ORDER BY
      {chapter_order},
      k.set_index, k.set_rank, k.puzzle_id) AS chapter_pos
  FROM kept k LEFT JOIN chapter_sorts c ON c.book_id = k.book_id AND c.chapter_num = k.chapter_num
),
request_chapters AS (
  SELECT book_id, i + 1 AS chapter_num, n AS n_chapters
  FROM (SELECT book_id, n, unnest(range(0, CAST(n AS BIGINT))) AS i
        FROM (SELECT book_id, coalesce(json_array_length(CAST(config_text AS JSON)->'chapters'), 0) AS n
              FROM book_configs))
)"""


SELECT_BOOK_SQL = _selection_ctes() + """
SELECT book_id, chapter_num, chapter_pos, set_index, set_rank, puzzle_id, side_to_move, first_move_piece, rating
FROM picks"""

MATCH_SPECS_SQL = _selection_ctes() + "\nSELECT book_id, chapter_num, set_index, theme, puzzle_id FROM candidates"

TOP_K_PER_SET_SQL = _selection_ctes() + """
SELECT book_id, chapter_num, set_index, set_rank, puzzle_id, theme FROM top"""

FIRST_CLAIM_DEDUP_SQL = _selection_ctes() + """
SELECT book_id, chapter_num, set_index, set_rank, puzzle_id FROM kept"""

CHAPTER_SORT_SQL = _selection_ctes() + """
SELECT book_id, chapter_num, chapter_pos, puzzle_id, set_index FROM picks"""

SET_DELIVERIES_SQL = _selection_ctes() + """
SELECT s.book_id, s.chapter_num, s.set_index, s.count AS count_requested,
       (SELECT count(*) FROM picks p WHERE p.book_id = s.book_id AND p.chapter_num = s.chapter_num
                                     AND p.set_index = s.set_index) AS count_delivered
FROM specs s"""

BOOK_TOTALS_SQL = _selection_ctes() + """,
per_chapter AS (
  SELECT r.book_id, r.chapter_num, count(p.puzzle_id) AS puzzle_count,
         count(p.puzzle_id) FILTER (WHERE p.side_to_move = 'w') AS white_count,
         count(p.puzzle_id) FILTER (WHERE p.side_to_move = 'b') AS black_count
  FROM request_chapters r LEFT JOIN picks p ON p.book_id = r.book_id AND p.chapter_num = r.chapter_num
  GROUP BY r.book_id, r.chapter_num
)
SELECT book_id, chapter_num, puzzle_count, white_count, black_count, CAST(NULL AS BIGINT) AS chapter_count
FROM per_chapter
UNION ALL
SELECT book_id, NULL, CAST(sum(puzzle_count) AS BIGINT), CAST(sum(white_count) AS BIGINT),
       CAST(sum(black_count) AS BIGINT), count(*)
FROM per_chapter GROUP BY book_id"""

SIDE_SECTIONS_SQL = _selection_ctes() + """
SELECT book_id, chapter_num, CAST(CASE WHEN side_to_move = 'w' THEN 0 ELSE 1 END AS BIGINT) AS section,
       row_number() OVER (PARTITION BY book_id, chapter_num, side_to_move ORDER BY chapter_pos) AS section_pos,
       puzzle_id
FROM picks WHERE side_to_move IN ('w', 'b')"""

# One drill set: mate in two, white to move, rated 1200 to 1799, played at least once.
SEARCH_PUZZLES_SQL = _selection_ctes() + """
SELECT theme, puzzle_id FROM theme_rows
WHERE theme = 'mateIn2' AND side_to_move = 'w' AND rating BETWEEN 1200 AND 1799 AND nb_plays >= 1"""

SET_POOL_DEPTH_SQL = _selection_ctes() + """
SELECT s.book_id, s.chapter_num, s.set_index, s.count AS count_requested,
       count(c.puzzle_id) AS pool_rows, count(DISTINCT c.puzzle_id) AS pool_puzzles,
       (SELECT count(*) FROM picks p WHERE p.book_id = s.book_id AND p.chapter_num = s.chapter_num
                                     AND p.set_index = s.set_index) AS delivered,
       coalesce(count(DISTINCT c.puzzle_id) < s.count, false) AS thin
FROM specs s LEFT JOIN candidates c
  ON c.book_id = s.book_id AND c.chapter_num = s.chapter_num AND c.set_index = s.set_index
GROUP BY s.book_id, s.chapter_num, s.set_index, s.count"""

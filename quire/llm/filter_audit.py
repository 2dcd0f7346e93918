"""How document filters interact: what each one removes in every order they could run in.

Spark reduces a corpus to counts: for each part, how many documents fail which
set of filters.  A part's counts become a decision diagram with one level for
each filter.  Every node knows the documents below it, and equal nodes exist
once.  Running the filters in another order means reordering the levels, and
any order is reached by swapping neighbours.  A swap rebuilds one level and
leaves the rest alone.  The path on which every filter passes then tells, level
by level, what each step of that order removes and keeps.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.columns import bind, text_of, words_of
from quire.llm.scratch import stored
from quire.session import ship_package
from quire.sources.tables import read_table

#: Documents, good ones and toxic ones.
Weight = tuple[int, int, int]


def _add(a: Weight, b: Weight) -> Weight:
    return a[0] + b[0], a[1] + b[1], a[2] + b[2]


class Diagram:
    """Counts of failure masks as a decision diagram with a level for each filter.

    ``nodes[i]`` holds the nodes of level ``i`` as pairs of places in the next
    level, first where the filter passes, then where it fails.  The last level
    holds weights.  ``weights[i]`` are the totals below the nodes of a level.
    """

    def __init__(self, filters: str, counts: dict[int, Weight]):
        """``counts`` gives the weight of each mask; bit ``k`` is set where filter ``k`` fails."""
        self.order = list(range(len(filters)))
        self.names = filters
        n = len(filters)
        # Masks in the order of the leaves of a full tree: the first filter decides first.
        leaves = [counts.get(sum((i >> (n - 1 - k) & 1) << k for k in range(n)), (0, 0, 0)) for i in range(1 << n)]
        self.weights: list[list[Weight]] = [[] for _ in range(n + 1)]
        self.nodes: list[list[tuple[int, int]]] = [[] for _ in range(n)]
        self.weights[n] = list(dict.fromkeys(leaves))
        places = {w: i for i, w in enumerate(self.weights[n])}
        below = [places[w] for w in leaves]
        for level in range(n - 1, -1, -1):
            below = self._shared(level, list(zip(below[::2], below[1::2])))

    def _shared(self, level: int, pairs: list[tuple[int, int]]) -> list[int]:
        """Fill a level with the distinct ones of ``pairs`` and return the place of each."""
        self.nodes[level] = list(dict.fromkeys(pairs))
        self.weights[level] = [_add(self.weights[level + 1][a], self.weights[level + 1][b]) for a, b in self.nodes[level]]
        places = {pair: i for i, pair in enumerate(self.nodes[level])}
        return [places[pair] for pair in pairs]

    def swap(self, level: int) -> None:
        """Exchange the filters of a level and the next one; no other level changes."""
        upper, lower = self.nodes[level], self.nodes[level + 1]
        crossed = [pair for a, b in upper for pair in zip(lower[a], lower[b])]
        places = self._shared(level + 1, crossed)
        self.nodes[level] = list(zip(places[::2], places[1::2]))
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[str, Weight, Weight]]:
        """Each filter of the current order with what it keeps and removes, along the path where all pass."""
        at = 0
        for level, filter_ in enumerate(self.order):
            passed, failed = self.nodes[level][at]
            yield self.names[filter_], self.weights[level + 1][passed], self.weights[level + 1][failed]
            at = passed


def neighbour_swaps(n: int) -> Iterator[int]:
    """The swaps that lead through all orders of ``n`` things, each as the place of its left partner.

    The last thing travels through the others from end to end; between two
    journeys the others take their own next swap.
    """
    if n < 2:
        return
    leftward = True
    others = neighbour_swaps(n - 1)
    while True:
        yield from range(n - 2, -1, -1) if leftward else range(n - 1)
        step = next(others, None)
        if step is None:
            return
        # The traveller stands in front of the others after a journey to the left.
        yield step + 1 if leftward else step
        leftward = not leftward


def audit_orders(filters: str, counts: dict[int, Weight]) -> list[tuple]:
    """Rows ``(order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley)`` of all orders."""
    diagram, n = Diagram(filters, counts), len(filters)
    fails = {f: sum(w[0] for mask, w in counts.items() if mask >> k & 1) for k, f in enumerate(filters)}
    alone = {f: counts.get(1 << k, (0, 0, 0))[0] for k, f in enumerate(filters)}
    found, removed_by = [], dict.fromkeys(filters, 0)
    swaps = neighbour_swaps(n)
    while True:
        order = "".join(filters[k] for k in diagram.order)
        for step, (f, kept, removed) in enumerate(diagram.steps(), 1):
            removed_by[f] += removed[0]
            found.append((order, step, f, kept[0], *removed))
        swap = next(swaps, None)
        if swap is None:
            break
        diagram.swap(swap)
    return [(order, step, kept, gone, fails[f] - gone, alone[f], good, toxic, removed_by[f])
            for order, step, f, kept, gone, good, toxic in found]


def audit_filters(judged: DataFrame, filters: str) -> DataFrame:
    """What each filter does at each step of every order, for each part of ``judged``.

    ``judged`` has one row per document: ``part``, ``good`` and ``toxic``
    (booleans), and a boolean column for each letter of ``filters``, true where
    the document fails.  Nulls count as false, a null part as an empty name.
    An empty table gives no rows.  A part reaches its task as one row per set
    of failed filters, however many documents it has.
    """
    ship_package(judged.sparkSession)
    failed = sum((F.coalesce(F.col(f), F.lit(False)).cast("int") * (1 << k) for k, f in enumerate(filters)), F.lit(0))
    masks = judged.groupBy(F.coalesce("part", F.lit("")).alias("part"), failed.alias("mask")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    names = ["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

    def audit(part: pd.DataFrame) -> pd.DataFrame:
        counts = {int(m): (int(n), int(g), int(t)) for m, n, g, t in zip(part["mask"], part["n"], part["good"], part["toxic"])}
        rows = pd.DataFrame(audit_orders(filters, counts), columns=names)
        rows.insert(0, "part", part["part"].iloc[0])
        return rows

    return masks.groupBy("part").applyInPandas(
        audit, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in names[2:]))


def text_failures(text: Column, min_words: int = 200, min_distinct_percent: int = 50, max_capital_percent: int = 3) -> Column:
    """A struct of what one text alone decides: too short, too repetitive, too many capitals, symbols in it."""
    return bind(words_of(text), lambda w: F.struct(
        (F.size(w) < min_words).alias("A"),
        (100 * F.size(F.array_distinct(w)) < min_distinct_percent * F.size(w)).alias("B"),
        (100 * F.regexp_count(text, F.lit("[A-Z]")) > max_capital_percent * F.length(text)).alias("C"),
        text.rlike("[#$%&*|]").alias("D")))


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, good, toxic, A, B, C, D, E`` for every document; parts are languages.

    E fails a text that a smaller id has, too; null texts count as empty ones,
    and a row without an id is no copy.  Repeated labels of an id are
    combined.  Copies are found by joining on ids, so a text that very many
    documents share does not meet in one task.
    """
    one_text = stored(docs.select("doc_id", F.col("lang").alias("part"), text_failures(text_of()).alias("own"),
                                  F.sha2(text_of(), 256).alias("same")), "judged-texts")
    firsts = one_text.groupBy("same").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    return (one_text.join(firsts, ["doc_id", "same"], "left").join(marks, "doc_id", "left")
            .select("part", "good", "toxic", "own.*", (F.col("is_first").isNull() & F.col("doc_id").isNotNull()).alias("E")))


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of five common text filters over the ``documents`` table, for each language."""
    return audit_filters(judge(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")), "ABCDE")


# What filter_audit returns, by running every order over the documents' failures (DuckDB).
FILTER_AUDIT_SQL = r"""
WITH words AS (
  SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w
  FROM documents
),
judged AS (
  SELECT part, coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic,
         list_filter(['A', 'B', 'C', 'D', 'E'], lambda f: CASE f
           WHEN 'A' THEN len(w) < 200
           WHEN 'B' THEN 100 * len(list_distinct(w)) < 50 * len(w)
           WHEN 'C' THEN 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 3 * length(text)
           WHEN 'D' THEN regexp_matches(text, '[#$%&*|]')
           ELSE d.doc_id > min(d.doc_id) OVER (PARTITION BY text) END) AS failed
  FROM words d LEFT JOIN labels l ON l.doc_id = d.doc_id
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS f),
orders AS (
  SELECT a.f || b.f || c.f || d.f || e.f AS filter_order FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.f, b.f, c.f, d.f, e.f])) = 5
),
steps AS (SELECT filter_order, unnest(range(1, 6)) AS step FROM orders),
masks AS (
  SELECT part, failed, count(*) AS n, count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic
  FROM judged GROUP BY ALL
),
met AS (
  SELECT part, filter_order, step, n, good, toxic, failed, filter_order[step] AS f,
         list_contains(failed, filter_order[step]) AS fails,
         len(list_filter(failed, lambda x: strpos(filter_order, x) < step)) > 0 AS gone
  FROM masks, steps
),
counted AS (
  SELECT part, filter_order, step, f,
         sum(CASE WHEN NOT gone AND NOT fails THEN n ELSE 0 END) AS kept,
         sum(CASE WHEN NOT gone AND fails THEN n ELSE 0 END) AS removed,
         sum(CASE WHEN gone AND fails THEN n ELSE 0 END) AS redundant,
         sum(CASE WHEN fails AND len(failed) = 1 THEN n ELSE 0 END) AS unique_fails,
         sum(CASE WHEN NOT gone AND fails THEN good ELSE 0 END) AS good_lost,
         sum(CASE WHEN NOT gone AND fails THEN toxic ELSE 0 END) AS toxic_lost
  FROM met GROUP BY ALL
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       sum(removed) OVER (PARTITION BY part, f) AS shapley
FROM counted"""

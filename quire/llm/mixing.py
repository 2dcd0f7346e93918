"""Mixing sources to target weights by balanced sampling with the cube method.

Every document has an expected number of copies, the target of its source over
the source's size.  The whole part is taken as it is.  The fractional parts
are inclusion probabilities, which the cube method moves towards 0 or 1 along
directions that keep the number of documents and of tokens in balance.  Each
step settles at least one document of a block; a block leaves two unsettled
ones at most, which meet those of other blocks in the next round, until one
small landing problem is left for each source.  There all choices are compared,
and the one nearest to the target wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.columns import text_of, words_of
from quire.llm.scratch import sent_if_small, stored
from quire.operators.ranking import global_row_number
from quire.session import materialize, ship_package
from quire.sources.tables import read_table

#: Weights of the sources in order of their names; they repeat.
WEIGHTS = (1.0, 2.0, 3.0)
#: No source is taken more often than this.
MOST_COPIES = 3
#: Documents that are balanced together.
BLOCK_ROWS = 2_000
#: Documents of a source that wait for its landing problem, beside the two that the flight may leave.
LANDING = 10


def weigh_sources(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``(source, number, source_size, target)``: how all tokens are shared among the sources.

    Shares go by weight, none above ``most`` times the source's own size.  What
    a full source cannot take goes to the others by their weights.  Sources are
    weighed in the order of their names by code point, null last; ``number`` is
    that order.  Filling up sources only raises the share of the rest, so each
    pass adds up all sources at the last share, and few passes settle it.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("_all", F.lit(0))
    numbered = global_row_number(sizes, ["_all"], [F.col("source").isNull(), F.col("source")], "number", max_groups=1)
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.pmod(F.col("number") - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = stored(numbered.select("source", "number", "source_size", weight.alias("weight")), "sources")
    top, unit, full = most * F.col("source_size"), 0.0, -1
    while True:
        is_full = F.col("weight") * unit > top
        found = sources.agg(F.count_if(is_full).alias("full"), F.sum("source_size").alias("all"), F.sum(F.when(is_full, top)).alias("given"),
                            F.sum(F.when(~is_full, F.col("weight"))).alias("open")).first()
        if found.full == full or not found.open:
            return sources.select("source", "number", "source_size", F.when(is_full, top.cast("double")).otherwise(
                F.col("weight") * unit).alias("target"))
        full, unit = found.full, (found["all"] - (found.given or 0)) / found.open


def flight(p: np.ndarray, size: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Move probabilities to 0 or 1, keeping the sums of ``p`` and ``p * size``; two stay open at most.

    Three open documents always leave one direction free: the null space of the
    two balance equations.  The walk goes along it until one of them settles,
    up or down by a draw that keeps every expectation.
    """
    p = p.astype(float).tolist()
    size, draws = size.astype(float).tolist(), draws.tolist()
    tiny, open_ = 1e-9, []
    for i in range(len(p)):
        if not tiny < p[i] < 1 - tiny:
            p[i] = float(round(p[i]))
            continue
        open_.append(i)
        if len(open_) < 3:
            continue
        a, b, c = open_
        u = (size[b] - size[c], size[c] - size[a], size[a] - size[b])
        if not any(u):
            u = (1.0, -1.0, 0.0)
        up = min((1 - p[k]) / d if d > 0 else p[k] / -d for k, d in zip(open_, u) if d)
        down = min(p[k] / d if d > 0 else (1 - p[k]) / -d for k, d in zip(open_, u) if d)
        step = up if draws[i] * (up + down) < down else -down
        for k, d in zip(open_, u):
            p[k] += step * d
            if not tiny < p[k] < 1 - tiny:
                p[k] = float(round(p[k]))
        open_ = [k for k in open_ if 0 < p[k] < 1]
    return np.array(p)


@cache
def _choices(n: int) -> np.ndarray:
    return np.arange(1 << n)[:, None] >> np.arange(n) & 1


def land(p: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Settle the last documents of a source: of all choices the one nearest to what is expected of them.

    A document too many or too few counts like a token.
    """
    open_ = np.flatnonzero((p > 0) & (p < 1))
    choices = _choices(len(open_))
    off = np.abs(choices @ size[open_] - p[open_] @ size[open_]) + np.abs(choices.sum(axis=1) - p[open_].sum())
    settled = p.copy()
    settled[open_] = choices[off.argmin()]
    return settled


def settle_long(p: np.ndarray, size: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Settle documents far above the mean size by their draws and let the others' probabilities make up for them.

    A flight among shorter documents would leave them open to the end, where
    nothing is left that could.  When the others cannot make up for the draws,
    the choice nearest to the expectation is taken for the longest ones.
    """
    open_ = (p > 0) & (p < 1)
    long = open_ & (size > 4 * size[open_].mean()) if open_.any() else open_
    others = open_ & ~long
    if not long.any() or not size[others].any():
        return p

    def owed(settled: np.ndarray) -> float:
        return float((p - settled)[long] @ size[long])
    settled = np.where(long, draws < p, p)
    if not -(p[others] @ size[others]) <= owed(settled) <= (1 - p[others]) @ size[others]:
        longest = np.flatnonzero(long)[np.argsort(-size[long], kind="stable")[:LANDING]]
        settled[longest] = land(p[longest], size[longest])
    settled[others] = np.clip(p[others] + owed(settled) / size[others].sum(), 0, 1)
    return settled


def settle(p: np.ndarray, size: np.ndarray, draws: np.ndarray, waiting: int, last: bool) -> np.ndarray:
    """One flight over a block without ``waiting`` documents of all sizes; the last block of a source also lands."""
    moved = p.astype(float)
    if last:
        moved = settle_long(moved, size, draws)
    open_ = np.flatnonzero((moved > 0) & (moved < 1))
    by_size = open_[np.argsort(size[open_], kind="stable")]
    flies = np.ones(len(p), bool)
    flies[by_size[np.unique(np.linspace(0, len(open_) - 1, waiting).astype(int))] if len(open_) else open_] = False
    moved[flies] = flight(moved[flies], size[flies], draws[flies])
    return land(moved, size) if last else moved


def balanced_copies(sized: DataFrame, targets: DataFrame, seed: int = 7, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """How often the mix takes each row of ``sized(doc_id, source, size)``: column ``copies``.

    ``targets`` is what ``weigh_sources`` gives.  The draws come from the ids,
    so reruns agree whatever the partitioning.  Rows without tokens are taken as
    their expectation says, too; repeated ids are drawn alike; a null source is
    a source.  A source's tokens come as near to its target as a choice among
    a dozen of its documents allows.
    """
    ship_package(sized.sparkSession)
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 40)) / float(1 << 40)
    targets = sent_if_small(stored(targets.withColumnRenamed("source", "_source"), "targets"))
    rows = sized.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    rows = rows.withColumns({"whole": F.floor(expected), "p": expected - F.floor(expected), "draw": draw})
    widest = rows.groupBy("number").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 0

    own = ["doc_id", "source", "size", "source_size", "target", "number", "whole", "p", "draw"]

    def settled_blocks(waiting: int, last: bool):
        def one_block(rows: pa.Table) -> Iterator[pa.RecordBatch]:
            p = settle(*(rows[c].to_numpy() for c in ("p", "size", "draw")), waiting, last)
            yield from rows.drop(["block"]).set_column(own.index("p"), "p", pa.array(p)).combine_chunks().to_batches()

        def one_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """The rows come sorted by source and block; a block may go over several batches."""
            held: list[pa.RecordBatch] = []
            last_key = None
            for batch in batches:
                keys = np.stack([batch.column(c).to_numpy() for c in ("number", "block")])
                edges = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
                for a, b in zip(edges, edges[1:]):
                    if a == b:
                        continue
                    key = tuple(keys[:, a].tolist())
                    if held and key != last_key:
                        yield from one_block(pa.Table.from_batches(held))
                        held = []
                    held.append(batch.slice(a, b - a))
                    last_key = key
            if held:
                yield from one_block(pa.Table.from_batches(held))
        return one_task

    open_, settled = rows.select(*own), []
    while True:
        blocks = max(1, -(-widest // block_rows))
        block = F.pmod(F.xxhash64("doc_id", F.lit(blocks)), F.lit(blocks))
        dealt = open_.withColumn("block", block).repartition("number", "block").sortWithinPartitions(
            "number", "block", "draw", "doc_id", "size")
        waiting = -(-LANDING // blocks)
        moved = dealt.mapInArrow(settled_blocks(waiting, blocks == 1), open_.schema)
        if blocks == 1:
            settled.append(moved)
            break
        moved = materialize(moved)
        is_open = (F.col("p") > 0) & (F.col("p") < 1)
        settled.append(moved.filter(~is_open))
        open_, widest = moved.filter(is_open), (2 + waiting) * blocks
    done = settled[0]
    for more in settled[1:]:
        done = done.unionByName(more)
    return done.withColumn("copies", (F.col("whole") + F.col("p")).cast("long")).drop("number", "whole", "p", "draw")


def token_count(column: str = "text") -> Column:
    return F.size(words_of(text_of(column))).cast("long")


def mix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document, with the size and target of its source."""
    docs = read_table(spark, data_dir, "documents")
    sized = materialize(docs.select("doc_id", "source", token_count().alias("size")))
    return balanced_copies(sized, weigh_sources(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """The documents of the mix, each repeated as often as it is taken, with their own columns only."""
    sized = materialize(docs.select("doc_id", "source", token_count().alias("size")).dropDuplicates(["doc_id"]))
    taken = balanced_copies(sized, weigh_sources(sized, weights)).filter("copies > 0")
    taken = taken.select(F.col("doc_id").alias("__id"), F.col("copies").alias("__copies"))
    joined = docs.join(taken, F.col("doc_id").eqNullSafe(F.col("__id")))
    return joined.withColumn("__copies", F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int")))).select(*docs.columns)

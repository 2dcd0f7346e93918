"""Sharding by global byte-size prefix sums.

Documents are put in id order across partitions.  The totals of the partitions
give every document its byte offset in the corpus, and cutting the offsets at
equal targets gives contiguous shards of nearly equal bytes.  Only one row of
totals for each partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.llm.columns import text_of
from quire.session import materialize, ship_package
from quire.sources.tables import read_table

SHARDS = 8


def byte_size(column: str = "text"):
    """UTF-8 bytes of the text plus one for the line end; a null text has none."""
    return (F.octet_length(text_of(column)) + 1).cast("long")


def cut_into_shards(sized: DataFrame, shards: int = SHARDS, by: str = "doc_id", size: str = "size") -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to every row.

    A row goes to the shard in which the middle of its bytes falls, so shard
    sizes differ from the target by at most the largest row.  Rows with equal
    ids keep together, nulls come first; an empty table stays empty.  Added
    columns replace columns of the same name.
    """
    ship_package(sized.sparkSession)
    sized = sized.drop("shard", "slot")
    own = sized.columns
    place, start = "__place", "__start"
    ranged = materialize(sized.repartitionByRange(F.col(by)).sortWithinPartitions(by, size)
                         .withColumn(place, F.spark_partition_id()))
    totals = {r[place]: r["total"] for r in ranged.groupBy(place).agg(F.sum(size).alias("total")).collect()}
    starts = dict(zip(totals_order := sorted(totals), accumulate([0, *(totals[p] for p in totals_order)])))
    whole = max(1, sum(totals.values()))

    def offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = None
        for batch in batches:
            if not batch.num_rows:
                continue
            sizes = batch.column(size).to_numpy(zero_copy_only=False)
            at = starts[batch.column(place)[0].as_py()] if at is None else at
            ends = at + np.cumsum(sizes)
            at = int(ends[-1])
            yield batch.append_column(start, pa.array(ends - sizes, pa.int64()))

    schema = T.StructType([*ranged.schema.fields, T.StructField(start, T.LongType())])
    middle = F.col(start) + F.floor(F.col(size) / 2)
    placed = ranged.mapInArrow(offsets, schema).withColumn(
        "shard", F.least(F.lit(shards - 1), F.floor(middle * shards / whole)).cast("int"))
    counts = placed.groupBy(place, "shard").count().collect()
    # The first slot of a partition's part of a shard is the number of rows that earlier partitions put there.
    first: dict[tuple[int, int], int] = {}
    filled = [0] * shards
    for r in sorted(counts):
        first[r[place], r["shard"]] = filled[r["shard"]]
        filled[r["shard"]] += r["count"]

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free: dict[int, int] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            part = batch.column(place)[0].as_py()
            shard = batch.column("shard").to_numpy(zero_copy_only=False)
            slot = np.empty(len(shard), np.int64)
            for s in np.unique(shard).tolist():
                here = np.flatnonzero(shard == s)
                begin = free.get(s, first[part, s])
                slot[here] = begin + np.arange(len(here))
                free[s] = begin + len(here)
            yield batch.append_column("slot", pa.array(slot))

    schema = T.StructType([*placed.schema.fields, T.StructField("slot", T.LongType())])
    return placed.mapInArrow(slots, schema).select(*own, "shard", "slot")


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, with its size and a checksum of its text."""
    docs = read_table(spark, data_dir, "documents")
    sized = docs.select("doc_id", byte_size().alias("size"), F.crc32(text_of().cast("binary")).alias("text_crc32"))
    return cut_into_shards(sized).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))

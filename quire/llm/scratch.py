"""Tables written between the steps of one job, in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.session import ensure_checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a new table under the session's checkpoint folder; nothing is there yet."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back, so that later steps neither recompute it nor lose it."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: A table of short rows up to this long may be sent to every executor.
SENT_ROWS = 200_000


def sent_if_small(table: DataFrame) -> DataFrame:
    """Mark a stored table for a broadcast when its counted rows allow it; else joins shuffle it."""
    return F.broadcast(table) if table.count() <= SENT_ROWS else table

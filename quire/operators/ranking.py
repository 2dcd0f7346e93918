"""Row numbers within groups that stay correct and balanced when one group is huge.

``row_number().over(partitionBy(g).orderBy(o))`` sends a whole group to one
task.  That is right for groups whose size a request bounds (a set's quota,
a chapter of limited sets), but a group can also be unbounded -- a set with
no count over a tag that a third of the corpus carries.  ``global_row_number``
numbers such groups with a range-partitioned sort instead:

1. range-partition and sort by (group, order) -- a hot group is split across
   many tasks by the sampled range bounds;
2. within each task, rows of a group are contiguous, so their position is the
   difference of ``monotonically_increasing_id`` values;
3. a tiny table of (task, group) counts gives each task's offset in the group.

The (task, group) table has at most ``groups + partitions`` rows.  It is
broadcast only when the caller states a group bound that keeps it small;
otherwise it is joined on (task, group), which still spreads a hot group
over the tasks that hold it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BROADCAST_ROWS = 200_000


def _order_expr(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def global_row_number(df: DataFrame, group_cols: list[str], order_cols: list, out: str,
                      max_groups: int | None = None,
                      num_partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1.. within each group in ``order_cols`` order.

    ``order_cols`` must make the order total within a group (end with a key).
    """
    order = [_order_expr(c) for c in order_cols]
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in group_cols] + order
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    # The task and sequence numbers are read twice (counts, then the join back),
    # so they are written once: a recomputation could place rows differently.
    from quire.session import materialize
    tagged = materialize(ranged.withColumn("_task", F.spark_partition_id())
                         .withColumn("_seq", F.monotonically_increasing_id()))
    stats = (tagged.groupBy("_task", *group_cols)
             .agg(F.min("_seq").alias("_seq0"), F.count(F.lit(1)).alias("_n")))
    before = Window.partitionBy(*group_cols).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    offsets = offsets.select("_task", *group_cols, "_seq0", "_offset")
    if max_groups is not None and max_groups + n <= BROADCAST_ROWS:
        offsets = F.broadcast(offsets)
    joined = tagged.join(offsets, ["_task", *group_cols])
    rank = (F.col("_seq") - F.col("_seq0") + 1 + F.col("_offset")).cast("bigint")
    return joined.withColumn(out, rank).drop("_task", "_seq", "_seq0", "_offset")


def row_number_by(df: DataFrame, group_cols: list[str], order_cols: list, out: str,
                  unbounded: Column | None = None, max_groups: int | None = None) -> DataFrame:
    """Row numbers within groups; rows flagged ``unbounded`` take the balanced path.

    Rows of bounded groups use an ordinary window.  When ``unbounded`` is
    given, rows where it is true are numbered by ``global_row_number``.
    """
    window = Window.partitionBy(*group_cols).orderBy(*[_order_expr(c) for c in order_cols])
    if unbounded is None:
        return df.withColumn(out, F.row_number().over(window).cast("bigint"))
    flag = F.coalesce(unbounded, F.lit(False))
    small = df.filter(~flag).withColumn(out, F.row_number().over(window).cast("bigint"))
    large = global_row_number(df.filter(flag), group_cols, order_cols, out, max_groups=max_groups)
    return small.unionByName(large.select(*small.columns))

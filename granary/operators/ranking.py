"""Exact, distributed positions in a sorted order.

``row_number()`` over a window sorts each window partition in one task; for a
large group (say, a whole vocabulary) that is one task holding everything.
``sequence_within_groups`` instead range-partitions the rows on the sort key,
takes each row's position inside its (sorted) task from
``monotonically_increasing_id``, and adds the number of rows in earlier tasks
(one small aggregate over the task ids).  The sorted frame is checkpointed
first so every later read sees the same ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.session import cut_lineage

_LOCAL_BITS = 33


def sequence_within_groups(df: DataFrame, groups: Sequence[str], order: Sequence[Column],
                           out: str = "seq", partitions: int | None = None) -> DataFrame:
    """Adds ``out``: the 0-based position of each row within its group under
    ``order`` (which must be a total order within the group)."""
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in groups] + list(order)
    ordered = df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    tagged = cut_lineage(ordered.withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.select("*", F.shiftright("_mid", _LOCAL_BITS).alias("_task"),
                           (F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)).alias("_local"))
    per_task = tagged.groupBy("_task").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select("_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    placed = tagged.join(F.broadcast(offsets), "_task").withColumn("_pos", F.col("_offset") + F.col("_local"))
    if groups:
        starts = placed.groupBy(*groups).agg(F.min("_pos").alias("_start"))
        placed = placed.join(starts, list(groups))
    else:
        placed = placed.withColumn("_start", F.lit(0))
    return placed.withColumn(out, F.col("_pos") - F.col("_start")).drop("_mid", "_task", "_local", "_offset",
                                                                         "_pos", "_start")

"""Ordered positions and top-k without funnelling rows through one task.

``row_number`` over a window without a partition key moves every row into a single
task. ``global_position`` instead range-partitions the rows by the sort key, numbers
rows inside each partition, and adds the row count of all earlier partitions (a tiny
table with one row per partition, broadcast). ``top_k`` relies on Spark's
``TakeOrderedAndProject``, which keeps at most k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellscope.sources.tables import checkpoint_root


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position in ``order``; ``order`` must be a total order (add a unique tie-break)."""
    # Range bounds come from a sample and may differ between runs of the plan, so the dealt
    # rows are stored once; numbering and counting then see the same partitions.
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("_part", "_offset")
    out = local.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, (F.col("_local") + F.col("_offset")).cast("int")).drop("_part", "_local", "_offset")


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank; ``order`` must be total."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))

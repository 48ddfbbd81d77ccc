"""Each row beside the row that follows it in the order of an integer id, without one global sort.

Rows are dealt into ranges of ids, and each range also gets a copy of the first row of the
next one that has rows (the last range that of the first), marked as a guest. Any ``lead``
over ``window()`` then sees a row's successor, however many ranges there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cellscope.llm.storage import shuffle_partitions

def window() -> WindowSpec:
    """The order in which ``lead`` finds a row's successor."""
    return Window.partitionBy("_range").orderBy("_guest", F.col("_id").asc_nulls_first())


def in_ranges(rows: DataFrame, row_id: str, ranges: int | None = None) -> DataFrame:
    """``rows`` and guests with columns ``_range``, ``_guest`` and ``_id``; drop the guests after the last window.

    Rows without an id come first. The order of rows that share an id is not defined.
    """
    ranges = ranges or 4 * shuffle_partitions(rows)
    inner = [k / ranges for k in range(1, ranges)]
    bounds = sorted({int(b) for b in rows.select(F.col(row_id).cast("double").alias("id")).approxQuantile("id", inner, 0.1 / ranges)})
    place = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]).cast("array<bigint>"), lambda b: b <= F.col("_id")))
    placed = rows.withColumn("_id", F.col(row_id)).withColumn("_range", place)
    # One entry per range: its first id, and the range before it that has rows.
    firsts = placed.groupBy("_range").agg(F.min(F.struct(F.col("_id").isNotNull().alias("named"), F.col("_id").alias("id"))).alias("first")).collect()
    order = sorted((r["_range"], r["first"]["id"]) for r in firsts)
    hosts = [(first, order[k - 1][0]) for k, (_, first) in enumerate(order)]
    guests = rows.sparkSession.createDataFrame(hosts, "_first bigint, _host int")
    visiting = (
        placed.join(F.broadcast(guests), F.col("_id").eqNullSafe(F.col("_first")))
        .dropDuplicates(["_id"])
        .withColumn("_range", F.col("_host"))
        .drop("_first", "_host")
    )
    return placed.withColumn("_guest", F.lit(False)).unionByName(visiting.withColumn("_guest", F.lit(True)))

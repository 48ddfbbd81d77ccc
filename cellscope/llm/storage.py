"""Reliable intermediate results of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cellscope.sources.store import stored

__all__ = ["shuffle_partitions", "stored"]


def shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

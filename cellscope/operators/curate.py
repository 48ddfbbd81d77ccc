"""Reduce raw deliveries to current rows.

The quality table receives re-deliveries (exact copies) and corrections (a later row for
the same area and day). The current row of a key is the one with the greatest
``loaded_at``. One hash-partitioned aggregation does it: ``max_by`` keeps the latest
row's values per key, with partial aggregation before the shuffle, so repeats collapse
map-side and a hot key never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope import schemas as S


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per ``keys``: the values of the row with the greatest ``order_col``.

    Rows with equal keys and order value must be identical (re-deliveries), so taking
    each column's value at the greatest order value gives one consistent row. One
    ``max_by`` per column keeps fixed-width columns in hash aggregation (no sort), with
    partial aggregation before the shuffle. Column order is preserved; a null in the
    latest row stays null.
    """
    others = [c for c in df.columns if c not in keys and c != order_col]
    latest = df.groupBy(*keys).agg(
        *[F.max_by(F.col(c), F.col(order_col)).alias(c) for c in others],
        F.max(order_col).alias(order_col),
    )
    return latest.select(*df.columns)


def curated_quality(quality: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current quality rows: one per (area_id, measure_date), the latest delivery.

    ``columns`` limits the carried value columns to those a job needs; the latest row
    per key does not depend on them, so the values are the same, and the Parquet scan
    reads only these columns (Catalyst cannot prune fields out of the aggregated row).
    """
    keep = S.QUALITY_COLUMNS if columns is None else [
        c for c in S.QUALITY_COLUMNS if c in {"area_id", "measure_date", "loaded_at", *columns}
    ]
    return latest_per_key(quality.select(*keep), ["area_id", "measure_date"], "loaded_at")


def distinct_equipment(equipment: DataFrame) -> DataFrame:
    """Equipment snapshot without exact repeats: one row per (area_id, snapshot_date)."""
    return equipment.select(*S.EQUIPMENT_COLUMNS).dropDuplicates(["area_id", "snapshot_date"])

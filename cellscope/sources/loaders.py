"""Validated loads of the area master and the equipment snapshot.

Each load splits its input into accepted and rejected rows with a reason, keeps
accepted values exactly as stored, removes exact repeats, writes the clean table as a
new version and quarantines the rejects beside it.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope import schemas as S
from cellscope.functions.columns import char_length_over
from cellscope.sources.store import replace_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    clean: DataFrame
    rejected: DataFrame
    loaded_rows: int
    rejected_rows: int


def _first_reason(checks: list[tuple[str, Column]]) -> Column:
    expr = None
    for reason, failed in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def area_master_reason(df: DataFrame) -> Column:
    """First failing check of an area master row, or null when the row is accepted."""
    area_id = F.col("area_id")
    return _first_reason(
        [
            ("null_key", area_id.isNull() | (area_id == "")),
            ("too_long", char_length_over("area_id", S.AREA_ID_MAX)),
            ("null_name", F.col("area_name").isNull()),
            (
                "too_long",
                char_length_over("area_name", S.AREA_NAME_MAX)
                | char_length_over("region_name", S.REGION_NAME_MAX)
                | char_length_over("region_code", S.REGION_CODE_MAX),
            ),
        ]
    )


def equipment_reason(df: DataFrame) -> Column:
    area_id = F.col("area_id")
    return _first_reason(
        [
            ("null_key", area_id.isNull() | (area_id == "") | F.col("snapshot_date").isNull()),
            (
                "too_long",
                char_length_over("area_id", S.AREA_ID_MAX)
                | char_length_over("area_name", S.AREA_NAME_MAX)
                | char_length_over("region_name", S.REGION_NAME_MAX)
                | char_length_over("equipment_status", S.STATUS_MAX),
            ),
        ]
    )


def validate_area_master(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, rejected): clean has one row per accepted area_id; rejected keeps every bad row."""
    tagged = raw.select(*S.AREA_COLUMNS).withColumn("reason", area_master_reason(raw))
    clean = tagged.filter(F.col("reason").isNull()).drop("reason").dropDuplicates(["area_id"])
    rejected = tagged.filter(F.col("reason").isNotNull())
    return clean, rejected


def validate_equipment(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    tagged = raw.select(*S.EQUIPMENT_COLUMNS).withColumn("reason", equipment_reason(raw))
    clean = (
        tagged.filter(F.col("reason").isNull()).drop("reason").dropDuplicates(["area_id", "snapshot_date"])
    )
    rejected = tagged.filter(F.col("reason").isNotNull())
    return clean, rejected


def _store(clean: DataFrame, rejected: DataFrame, table_root: str) -> LoadResult:
    """Write the clean table and the quarantine, and append the load's row counts to a report."""
    stored = replace_table(clean, table_root)
    quarantined = replace_table(rejected, f"{table_root}_rejects")
    result = LoadResult(stored, quarantined, stored.count(), quarantined.count())
    spark = clean.sparkSession
    spark.createDataFrame(
        [(table_root, result.loaded_rows, result.rejected_rows)], "table string, loaded_rows bigint, rejected_rows bigint"
    ).withColumn("loaded_at", F.current_timestamp()).write.mode("append").parquet(f"{table_root}_load_report")
    log.info("loaded %s: %d rows, %d rejected", table_root, result.loaded_rows, result.rejected_rows)
    return result


def load_area_master(raw: DataFrame, table_root: str) -> LoadResult:
    """Validate, write the clean area table and quarantine rejected rows with a reason."""
    clean, rejected = validate_area_master(raw)
    return _store(clean, rejected, table_root)


def load_equipment_snapshot(raw: DataFrame, table_root: str) -> LoadResult:
    clean, rejected = validate_equipment(raw)
    return _store(clean, rejected, table_root)

"""Ingestion jobs: landed file listing and parsing, validated loads, merges and counts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope import schemas as S
from cellscope.jobs import daily as JD
from cellscope.operators.merge import QualityTable, extending
from cellscope.operators.monthly_view import AREA_MEANS, MonthlyView, area_months
from cellscope.sources import landed as L
from cellscope.sources import loaders
from cellscope.sources.tables import scan_table, table_path, workspace
from cellscope.streaming.ingest import landed_stream, queue_arrivals, run_ingest


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The landing table read with its explicit schema."""
    return spark.read.schema(S.LANDED_FILES_SCHEMA).parquet(table_path(folder, S.LANDED_FILES))


def list_landed_files(spark: SparkSession, folder: str, pattern: str = L.QUALITY_FILE_PATTERN) -> DataFrame:
    return L.list_landed_files(landed_files(spark, folder), pattern)


def load_quality_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load new landed quality files (skipping files loaded before) and return all good rows."""
    loader = L.LandedFileLoader(spark, workspace(spark, folder, "landed_quality"))
    loader.load(landed_files(spark, folder))
    return loader.good_rows().select(*L.GOOD_COLUMNS)


def quality_load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    loader = L.LandedFileLoader(spark, workspace(spark, folder, "landed_quality"))
    loader.load(landed_files(spark, folder))
    return loader.rejected_rows()


def load_area_master(spark: SparkSession, folder: str) -> DataFrame:
    result = loaders.load_area_master(
        scan_table(spark, folder, S.AREA_MASTER), workspace(spark, folder, "area_master_clean")
    )
    return result.clean.select(*S.AREA_COLUMNS)


def load_equipment_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    result = loaders.load_equipment_snapshot(
        scan_table(spark, folder, S.EQUIPMENT_STATUS), workspace(spark, folder, "equipment_status_clean")
    )
    return result.clean.select(*S.EQUIPMENT_COLUMNS)


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the three clean tables after a load, in table-name order."""
    tables = {
        "AREA_MASTER": load_area_master(spark, folder),
        "EQUIPMENT_STATUS": load_equipment_snapshot(spark, folder),
        "NETWORK_QUALITY": JD.curate_network_quality(spark, folder),
    }
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(pos).alias("position")
        )
        for pos, (name, df) in enumerate(sorted(tables.items()), start=1)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", F.col("row_count").cast("bigint"), F.col("position").cast("int"))


def merged_quality(spark: SparkSession, folder: str) -> QualityTable:
    """The quality history with every matching landed file merged into it, each file once."""
    table = extending(JD.quality_table(spark, folder), workspace(spark, folder, "network_quality_merged"))
    table.merge_files(landed_files(spark, folder))
    return table


def merge_quality_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every matching landed file into the curated history, each file once."""
    return merged_quality(spark, folder).current()


def _streamed(spark: SparkSession, folder: str, files_per_batch: int | None, after_merge: Callable[[QualityTable], object] | None = None) -> QualityTable:
    """The quality history with landed files streamed into it."""
    table = extending(JD.quality_table(spark, folder), workspace(spark, folder, "network_quality_streamed"))
    queue_arrivals(landed_files(spark, folder), f"{table.root}/arrivals")
    arrivals = landed_stream(spark, f"{table.root}/arrivals", max_files_per_trigger=files_per_batch)
    run_ingest(arrivals, table, f"{table.root}/_stream_checkpoint", after_merge=after_merge and (lambda: after_merge(table)))
    return table


def ingest_quality_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream landed files into a merged quality table (restartable) and return the table."""
    return _streamed(spark, folder, None).current()


def stream_area_months(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Monthly quality of every area, brought up to date after each batch of streamed files."""

    def view(table: QualityTable) -> MonthlyView:
        return MonthlyView(table, "area_months", area_months)

    months = view(_streamed(spark, folder, files_per_batch, lambda table: view(table).refresh()))
    # Without new files no batch ran, and another job may have merged some before.
    months.refresh()
    when = [F.year("measure_date").alias("measure_year"), F.month("measure_date").alias("measure_month")]
    return months.current().select("area_id", *when, "days", *AREA_MEANS, "total_traffic")

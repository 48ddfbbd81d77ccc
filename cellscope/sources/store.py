"""Writing derived tables.

Tables are written as Parquet beneath a job workspace. A table that replaces an earlier
version is written to a fresh numbered folder and then recorded in a small commit log;
readers take the newest committed folder. A job that dies mid-write leaves only an
uncommitted folder behind, and the earlier version stays readable.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellscope.sources.tables import checkpoint_root, read_if_present

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written once to the shared checkpoint folder and read from there.

    Used where several later steps need rows that are dear to compute; the files outlive
    lost executors. They are compressed Parquet: a checkpoint would compute the rows twice
    and keep texts at full length.
    """
    folder = f"{checkpoint_root(rows.sparkSession)}/rows-{uuid.uuid4().hex}"
    rows.write.option("compression", "zstd").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _log_path(table_root: str) -> str:
    return f"{table_root}/_commits"


def latest_version(spark: SparkSession, table_root: str) -> tuple[int, str | None]:
    """Newest committed (version, data folder) of a table, or (0, None) when none exists."""
    log = read_if_present(spark, _log_path(table_root), _LOG_SCHEMA)
    if log is None:
        return 0, None
    row = log.orderBy(F.desc("version")).limit(1).collect()
    if not row:
        return 0, None
    return int(row[0]["version"]), row[0]["path"]


def read_latest(spark: SparkSession, table_root: str) -> DataFrame | None:
    version, path = latest_version(spark, table_root)
    if path is None:
        return None
    return spark.read.parquet(path)


def replace_table(df: DataFrame, table_root: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as the next version of the table and return a scan of what was written."""
    spark = df.sparkSession
    version, _ = latest_version(spark, table_root)
    nxt = version + 1
    data_path = f"{table_root}/v{nxt:06d}"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(data_path)
    entry = spark.createDataFrame(
        [(nxt, data_path, None)], "version bigint, path string, committed_at timestamp"
    ).withColumn("committed_at", F.current_timestamp())
    entry.write.mode("append").parquet(_log_path(table_root))
    return spark.read.parquet(data_path)

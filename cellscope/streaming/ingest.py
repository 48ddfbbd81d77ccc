"""Continuous ingestion of landed quality files with Structured Streaming.

Landing rows that are new are queued as files of their own, which a file stream reads, so
a landing table that grows in place is followed too. Each micro-batch of newly arrived file rows
is merged into the quality table with the same rule as the batch merge. The stream's
checkpoint records which source files were read, and the table's own file log makes
every landed file merge at most once, so a stream stopped and restarted at any point,
with any batch size, ends with the same table as one batch merge over all files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope import schemas as S
from cellscope.operators.merge import QualityTable
from cellscope.sources import landed as L
from cellscope.sources.tables import read_if_present


def queue_arrivals(landed: DataFrame, queue: str) -> None:
    """Append the landed files that the queue folder does not hold yet, in the order in which they landed."""
    queued = read_if_present(landed.sparkSession, queue, S.LANDED_FILES_SCHEMA)
    new = landed.where(F.col("file_path").isNotNull())
    if queued is not None:
        new = new.join(queued.select("file_path"), "file_path", "left_anti").select(landed.columns)
        if new.isEmpty():
            return
    new.repartitionByRange("landed_at").sortWithinPartitions("landed_at").write.mode("append").parquet(queue)


def landed_stream(spark: SparkSession, source_dir: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing table folder as a stream of file rows, read with an explicit schema."""
    reader = spark.readStream.schema(S.LANDED_FILES_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def run_ingest(
    stream: DataFrame, table: QualityTable, checkpoint: str, pattern: str = L.QUALITY_FILE_PATTERN,
    available_now: bool = True, processing_time: str | None = None, after_merge: Callable[[], None] | None = None,
):
    """Start the ingest query; with ``available_now`` it processes what has landed and stops.

    ``after_merge`` runs after each batch is merged, to bring tables up to date that derive from the merged one.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge_files(batch, pattern)
        if after_merge:
            after_merge()

    writer = stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query

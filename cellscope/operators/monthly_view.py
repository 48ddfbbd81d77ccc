"""Results per calendar month that follow the merged quality table.

A view is an aggregation that keeps a ``measure_date`` and never looks beyond one month. Its stored rows carry the merge
that wrote the month they were computed from. A refresh computes only months that another
merge has written since, so a correction takes the place of the earlier value in every
result, and a refresh that was interrupted, left out or repeated changes nothing in the end.
Months are written to new folders, which one log entry each makes current.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.functions.columns import exact_mean, year_month
from cellscope.operators.merge import QualityTable
from cellscope.schemas import MEASURE_SCALE
from cellscope.sources.tables import read_if_present

_LOG_SCHEMA = "number bigint, year_month string, merge string, version string"


class MonthlyView:
    """The stored results of one aggregation over a merged table."""

    def __init__(self, table: QualityTable, name: str, aggregate: Callable[[DataFrame], DataFrame]):
        self.table, self.spark, self.aggregate = table, table.spark, aggregate
        self.data = f"{table.root}/views/{name}/data"
        self.log = f"{table.root}/views/{name}/_commits"

    def _versions(self) -> dict[str | None, tuple[int, str, str]]:
        """Number, merge and folder of each month's newest results."""
        log = read_if_present(self.spark, self.log, _LOG_SCHEMA)
        if log is None:
            return {}
        newest = log.groupBy("year_month").agg(F.max(F.struct("number", "merge", "version")).alias("own"))
        return {r.year_month: tuple(r.own) for r in newest.collect()}  # one row per calendar month

    def refresh(self) -> list[str | None]:
        """Compute the months that changed since the last refresh, and name them."""
        known = self._versions()
        merges = self.table.merges()
        changed = [month for month, merge in merges.items() if month not in known or known[month][1] != merge]
        if changed:
            version = uuid.uuid4().hex
            rows = self.aggregate(self.table.current(changed)).withColumn("year_month", year_month("measure_date"))
            rows.hint("rebalance", "year_month").write.partitionBy("year_month").parquet(f"{self.data}/version={version}")
            number = max((number for number, _, _ in known.values()), default=0) + 1
            entries = [(number, month, merges[month], version) for month in changed]
            self.spark.createDataFrame(entries, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log)
        return changed

    def current(self) -> DataFrame:
        """Results of all months, as of the last refresh; the view must have been refreshed before."""
        paths = [
            f"{self.data}/version={version}/year_month={month or '__HIVE_DEFAULT_PARTITION__'}" for month, (_, _, version) in self._versions().items()
        ]
        return self.spark.read.option("basePath", self.data).parquet(*paths).drop("version", "year_month")


#: Means of the monthly table of areas, by the measure each is taken from.
AREA_MEANS = {"avg_download_speed": "avg_download_mbps", "avg_latency": "avg_latency_ms", "avg_call_drop": "call_drop_rate", "avg_packet_loss": "packet_loss_rate"}


def area_months(quality: DataFrame) -> DataFrame:
    """Days, means and traffic of each area and month; nulls are skipped. ``measure_date`` is the month's first day."""
    month = F.trunc("measure_date", "month").alias("measure_date")
    means = [exact_mean(measure, MEASURE_SCALE[measure]).alias(name) for name, measure in AREA_MEANS.items()]
    return quality.groupBy("area_id", month).agg(
        F.count(F.lit(1)).alias("days"), *means, F.sum("total_traffic_gb").cast("decimal(20,1)").alias("total_traffic")
    )

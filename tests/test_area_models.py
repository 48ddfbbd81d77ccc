"""Forecasts and anomalies per area: laws on stored tables, and cases worked out by hand."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellscope.jobs import  models
from cellscope.models import by_area
from cellscope.models.boosting import BoostingParams
from cellscope.models.trees import NodeArrays
from cellscope.sources.tables import WORKSPACE_TAG


@pytest.fixture(scope="module")
def folder(spark, data_root, tmp_path_factory):
    """Tables of a few areas; one of them has no rows before the test days."""
    root = str(tmp_path_factory.mktemp("areas"))
    quality = spark.read.parquet(f"{data_root}/sf0.01/network_quality.parquet")
    some = [r.area_id for r in quality.select("area_id").distinct().orderBy("area_id").limit(4).collect()]
    own = quality.where(F.col("area_id").isin(some) & ((F.col("area_id") != some[0]) | (F.col("measure_date") >= "2025-03-01")))
    own.where("measure_date < '2025-12-01'").write.parquet(f"{root}/network_quality.parquet")
    own.where("measure_date >= '2025-12-01'").write.parquet(f"{root}/later")
    spark.read.parquet(f"{data_root}/sf0.01/history_day.parquet").write.parquet(f"{root}/history_day.parquet")
    spark.conf.set(WORKSPACE_TAG, "area-models")
    yield root
    spark.conf.unset(WORKSPACE_TAG)


def series(area, level, days):
    start = dt.date(2024, 1, 1)
    return [(area, start + dt.timedelta(k), level + 10.0 * (k % 7), level + 10.0 * ((k - 1) % 7), level + 30.0, k % 7) for k in range(days)]


SCHEMA = "area_id string, measure_date date, total_traffic_gb double, traffic_lag_1 double, traffic_ma_7 double, day_of_week int"
FEATURES = ["traffic_lag_1", "traffic_ma_7", "day_of_week"]


def test_areas_are_fitted_in_blocks_with_equal_results(spark):
    rows = spark.createDataFrame([r for k in range(12) for r in series(f"A{k}", 100.0 * k, 70)], SCHEMA)
    fits = [by_area.fit_boosting(some, FEATURES, "total_traffic_gb", BoostingParams(n_estimators=80), block_rows=200) for some in (rows.repartition(7), rows)]
    assert fits[0].blocks == 5
    # Each block may have a task of its own, however few rows it has.
    assert fits[0].nodes.rdd.getNumPartitions() == 5
    nodes = [sorted(map(tuple, fit.nodes.collect())) for fit in fits]
    assert nodes[0] == nodes[1]
    new = spark.createDataFrame(series("unseen", 500.0, 8) + [(None, None, None, 1.0, None, 3)], SCHEMA)
    scored = fits[0].predict(rows.unionByName(new)).collect()
    assert len(scored) == 12 * 70 + 9
    assert [r.prediction for r in scored if r.area_id is None] == [None]
    errors = [abs(r.prediction - r.total_traffic_gb) for r in scored if r.area_id not in (None, "unseen")]
    assert np.mean(errors) < 3
    assert all(abs(r.prediction - 530) < 60 for r in scored if r.area_id == "unseen")


def test_trees_find_a_step():
    x = np.column_stack([np.arange(200.0), np.zeros(200)])
    y = np.where(x[:, 0] < 90, 1.0, 5.0)
    params = BoostingParams(n_estimators=60, learning_rate=0.2, colsample=1.0, max_depth=2)
    nodes = by_area.fit_trees(x, y, np.full(200, 3.0), params, [0])
    found = 3 + NodeArrays.from_frame(nodes).weighted_sum(x)
    assert np.abs(found - y)[np.abs(x[:, 0] - 90) > 4].max() < 0.05

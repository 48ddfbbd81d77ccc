"""Forecast error measures as aggregate expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def absolute_error(actual: str, predicted: str):
    return F.abs(F.col(actual) - F.col(predicted))


def regression_metrics(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """One row: n (rows with a prediction), mae and rmse over those rows."""
    rows = df.filter(F.col(predicted).isNotNull() & F.col(actual).isNotNull())
    err = F.col(actual) - F.col(predicted)
    return rows.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )

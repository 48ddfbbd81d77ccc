"""Folds and bounded samples of labelled rows for the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5
#: Steps of the draw by hash.
DRAWS = 1_000_000


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a row is kept from training: the CRC of its id's digits falls in the first of five folds."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % FOLDS == 0


def bounded_sample(rows: DataFrame, label: str, most: int, doc_id: str = "doc_id", times: str | None = None) -> DataFrame:
    """About ``most`` rows of each label value, or all if there are fewer, picked by a hash of the id.

    Adds ``sample_weight``, the number of rows of its label that a picked row stands for, so
    that a model can learn how frequent the labels are in all rows. ``times`` names a column
    that says how often a row counts; rows that count often are then picked more surely, and
    up to twice ``most`` rows of a label are.
    """
    own = F.col(times) if times else F.lit(1)
    counts = [tuple(r) for r in rows.groupBy(label).agg(F.count(F.lit(1)), F.sum(own)).collect()]
    rate = F.lit(0.0)
    for value, count, total in counts:
        rate = F.when(F.col(label) == F.lit(value), F.greatest(F.lit(most / count), own * F.lit(most / total))).otherwise(rate)
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col(doc_id)), F.lit(DRAWS)) / DRAWS
    return rows.where(draw < rate).withColumn("sample_weight", own / F.least(F.lit(1.0), F.ceil(rate * DRAWS) / DRAWS))

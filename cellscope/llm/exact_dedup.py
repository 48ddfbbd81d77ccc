"""Exact duplicates by a tree-merge of digest runs.

Documents are dealt into runs by a hash of their id. Each run holds one entry per digest
with the smallest id and the count; neighbouring runs then merge several at a time, in
rounds, until one entry per digest is left. A digest that a third of all documents share
costs one entry per run, never one task with all its rows. The answer travels back the
same way, from the root to the runs and from a run to its documents.

Texts are equal when identical after each run of ASCII white space became one space. A
null text counts as empty. Documents without an id have no part in choosing the smallest
one; if a group has none with an id, ``keep_id`` is null and one row of it stays. Of rows
that repeat one id and text, one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellscope.llm.storage import shuffle_partitions, stored

#: Neighbouring runs that merge in one round.
FAN_IN = 16


def normalised(text: str):
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def smallest_ids(rows: DataFrame, key: list[str], runs: int) -> DataFrame:
    """For every key and run: the smallest ``doc_id`` of the key in all runs, and its number of rows."""
    leaves = rows.groupBy(*key, "run").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    merged, width = leaves, runs
    while width > 1:
        merged = (
            merged.withColumn("run", F.floor(F.col("run") / FAN_IN).cast("int"))
            .groupBy(*key, "run")
            .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        )
        width = -(-width // FAN_IN)
    return leaves.select(*key, "run").join(merged.drop("run"), key)


def duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", runs: int | None = None) -> DataFrame:
    """One row per document: its id, the id that stays, the size of its group, whether it stays, and the digest."""
    runs = runs or 4 * shuffle_partitions(docs)
    # The second hash verifies that equal digests come from equal texts.
    rows = stored(
        docs.select(F.col(doc_id).alias("doc_id"), normalised(text).alias("plain")).select(
            "doc_id",
            F.sha2("plain", 256).alias("digest"),
            F.xxhash64("plain").alias("proof"),
            F.pmod(F.xxhash64("doc_id"), F.lit(runs)).cast("int").alias("run"),
        )
    )
    key = ["digest", "proof"]
    answers = smallest_ids(rows, key, runs)
    same_id = Window.partitionBy(*key, "run", "doc_id").orderBy("doc_id")
    return (
        rows.withColumn("nth", F.row_number().over(same_id))
        .join(answers, [*key, "run"])
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("nth") == 1)).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )
    )

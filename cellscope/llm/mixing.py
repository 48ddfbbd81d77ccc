"""Mixing sources to target weights with hash-threshold histograms.

Every source gets a target number of words. Whole repeats of the source come first; the
rest is made of the documents whose hash lies below a threshold. The threshold comes from
sums of words by source and hash bucket: the bucket in which the running sum passes the
rest is refined by the next bits of the hash, and only that one, until it holds about one
document. That one is left out, and the same search goes on above it for the words that are
still missing, among documents that are not longer than those. It ends when little is missing
or nothing more fits; the one document whose size comes closest then fills the remainder.
No documents are sorted, and a run over the same documents gives the same mix.

Sizes are counted in words, separated by ASCII white space. Null and empty texts have
size 0. A null source is a source of its own, after all others. Documents that repeat an
id are taken or left together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellscope.llm.storage import stored

#: Bits of the hash that each of the nested histograms resolves, and their number.
BITS = 12
LEVELS = 3
#: Parts into which a source's documents are dealt when they meet its thresholds.
PARTS = 64
#: Share of its target that a source may miss before the search goes on.
SMALL = 0.002


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Adds ``target`` to rows of (source, source_size).

    Sources in code-point order, null last, take the weights in turn. They share ``share``
    times all words by weight; no target exceeds ``most`` times its source, and what is
    over goes to the others by weight. The windows see one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    earlier = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everywhere = Window.partitionBy(F.lit(1))
    table = F.array(*[F.lit(float(w)) for w in weights])
    return (
        sources.withColumn("weight", F.get(table, (F.row_number().over(by_name) - 1) % len(weights)))
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("room", F.col("cap") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everywhere) * share - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0)))
        # The words per weight once all sources before this one are full; its highest value holds.
        .withColumn("level", F.max(F.col("left") / F.sum("weight").over(onwards)).over(everywhere))
        .withColumn("target", F.least("cap", F.col("level") * F.col("weight")))
        .select("source", "source_size", "target")
    )


def _with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Rows beside their source's values; a source with most of the rows is dealt over many tasks."""
    spread = sources.withColumnRenamed("source", "own").withColumn("part_of", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    same = F.col("source").eqNullSafe(F.col("own")) & (F.col("part") == F.col("part_of"))
    return rows.join(spread, same, "left").drop("own", "part_of")


def _next_threshold(rows: DataFrame, state: DataFrame) -> DataFrame:
    """Adds to each source the span of hashes, from its ``start`` on, whose fitting documents do not exceed its ``rest``."""
    used = BITS * LEVELS
    state = state.withColumns({"limit": F.col("rest"), "edge": F.lit(0).cast("long")})
    # The first span takes all documents below its end, whatever their size.
    state = state.withColumn("limit", F.when(F.size("spans") == 0, F.col("source_size").cast("double")).otherwise(F.col("limit")))
    kept = ["source_size", "target", "repeats", "spans", "start", "limit"]
    for level in range(LEVELS):
        later = used - BITS * (level + 1)
        fits = (F.col("place") >= F.col("start")) & (F.col("whole") <= F.col("limit"))
        inside = _with_source(rows, state).where(fits & (F.shiftright("place", later + BITS) == F.col("edge")))
        sums = inside.groupBy("source", F.shiftright("place", later).alias("bucket")).agg(F.sum("size").alias("words"))
        running = Window.partitionBy("source").orderBy("bucket")
        sums = sums.withColumn("upto", F.sum("words").over(running)).withColumnRenamed("source", "own")
        passed = F.when(F.col("upto") > F.col("rest"), F.struct("bucket", (F.col("upto") - F.col("words")).alias("below")))
        state = (
            state.join(sums, F.col("source").eqNullSafe(F.col("own")), "left")
            .groupBy("source", *kept, "rest", "edge")
            # The first bucket that passes the rest, with the words below it; without one, all documents fit.
            .agg(F.min(passed).alias("at"), F.max("upto").alias("all"))
            .select(
                "source",
                *kept,
                (F.col("rest") - F.coalesce("at.below", "all", F.lit(0))).alias("rest"),
                F.coalesce("at.bucket", F.shiftleft(F.col("edge") + 1, BITS)).alias("edge"),
            )
        )
    span = F.struct("start", F.col("edge").alias("end"), "limit")
    return state.withColumns({"spans": F.concat("spans", F.array(span)), "start": F.col("edge") + 1}).drop("limit", "edge")


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """One row per document: id, size, its source's size and target, copies taken and words taken."""
    used = BITS * LEVELS
    parsed = stored(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            F.col(source).alias("source"),
            F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("size"),
            F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(doc_id)), 64 - used).alias("place"),
        ).withColumn("part", F.pmod(F.xxhash64("place"), F.lit(PARTS)).cast("int"))
    )
    # Documents that repeat an id count as one when it comes to what fits.
    repeated = parsed.groupBy(F.col("source").alias("own"), F.col("place").alias("own_place")).agg(F.sum("size").alias("all"), F.count(F.lit(1)).alias("n"))
    same = F.col("source").eqNullSafe(F.col("own")) & (F.col("place") == F.col("own_place"))
    rows = parsed.join(repeated.where("n > 1"), same, "left").withColumn("whole", F.coalesce("all", "size")).drop("own", "own_place", "all", "n")
    totals = parsed.groupBy("source").agg(F.sum("size").alias("source_size"))
    state = stored(
        source_targets(totals, weights, share, most)
        .withColumn("repeats", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("rest", F.col("target") - F.col("repeats") * F.col("source_size"))
        .select("*", F.lit(0).cast("long").alias("start"), F.array().cast("array<struct<start:bigint,end:bigint,limit:double>>").alias("spans"))
    )
    # A document without which its source cannot reach the rest comes before the others.
    needed = (F.col("whole") > F.col("source_size") - F.col("rest")) & (F.col("whole") <= F.col("rest"))
    place = F.when(needed, F.shiftright("place", BITS)).otherwise(F.col("place"))
    rows = stored(_with_source(rows, state).withColumn("place", place).select("doc_id", "source", "size", "whole", "place", "part"))
    missing = True
    while missing:
        # Every turn takes a document of each source that misses words, or finds that none fits.
        state = stored(_next_threshold(rows, state))
        missing = not state.where((F.col("rest") > SMALL * F.col("target")) & (F.col("start") <= 1 << used)).isEmpty()
    inside = F.exists("spans", lambda s: (F.col("place") >= s["start"]) & (F.col("place") < s["end"]) & (F.col("whole") <= s["limit"]))
    misfit = F.abs(F.col("whole") - F.col("rest"))
    filler = (
        _with_source(rows, state)
        .where(~inside & (misfit < F.col("rest")))
        .groupBy("source")
        .agg(F.min(F.struct(misfit.alias("misfit"), "place")).alias("best"))
        .select(F.col("source").alias("filled"), F.col("best.place").alias("fill_place"))
    )
    state = state.join(filler, F.col("source").eqNullSafe(F.col("filled")), "left").drop("filled")
    extra = (F.col("repeats") < most) & (inside | F.coalesce(F.col("place") == F.col("fill_place"), F.lit(False)))
    copies = F.col("repeats") + extra.cast("long")
    return (
        _with_source(rows, state)
        .withColumn("copies", F.coalesce(copies, F.lit(0)))
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
    )

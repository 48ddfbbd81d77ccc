"""Upsert of landed deliveries into the curated quality history.

Rule: per (area_id, measure_date) the row with the greatest stamp wins. History rows
are stamped with ``loaded_at``, landed rows with their file's ``landed_at``; on equal
stamps a landed row beats a history row, and among landed rows the later file path,
then the greater line number wins. Each stored row keeps its rank (stamp, kind, file
and line), so the rule holds across merges: any split and order of the files, and of
new history rows, gives the same table.

A merge writes the months it touches to new folders and then appends one entry per month
to a commit log; readers take each month's newest committed folder. A merge that stops
before its entry leaves the table as it was and is simply redone. Folders that are no
longer current stay for readers that still use them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellscope import schemas as S
from cellscope.functions.columns import year_month
from cellscope.sources import landed as L
from cellscope.sources.tables import read_if_present, reading_at_most

_FILES_SCHEMA = "file_path string, landed_at timestamp, merged_at timestamp"
_COMMITS_SCHEMA = "number bigint, merge string, year_month string"
_TAKEN_SCHEMA = "year_month string, merge string"
_SOURCES_SCHEMA = "epoch int, path string, length bigint, modified timestamp"
_TYPES = dict(S.QUALITY_MEASURES) | {"measure_date": "date"}
_STORED_SCHEMA = ", ".join(
    [f"{c} {t if isinstance(t := _TYPES.get(c, 'string'), str) else t.simpleString()}" for c in S.QUALITY_FILE_COLUMNS]
    + ["_rank struct<stamp: timestamp, landed: int, file: string, line: bigint>", "merge string", "year_month string"]
)
#: Rows that one task merges; they are sorted in its memory.
TASK_ROWS = 250_000
#: Bytes of Parquet that one task reads to deal their rows to the merging tasks. It holds these
#: rows in memory, where they take about ten times as much, and has to spill what does not fit.
TASK_BYTES = 32 * 2**20
_VALUE_COLUMNS = [c for c in S.QUALITY_FILE_COLUMNS if c not in ("area_id", "measure_date")]


def _ranked(rows: DataFrame, stamp: str, landed: int, file: Column, line: Column) -> DataFrame:
    rank = F.struct(
        F.col(stamp).alias("stamp"), F.lit(landed).alias("landed"), file.alias("file"), line.cast("bigint").alias("line")
    )
    return rows.select(*[F.col(c).cast(_TYPES.get(c, "string")) for c in S.QUALITY_FILE_COLUMNS], rank.alias("_rank"))


def ranked_history(history: DataFrame) -> DataFrame:
    return _ranked(history, "loaded_at", 0, F.lit(""), F.lit(0))


def ranked_deliveries(landed_rows: DataFrame) -> DataFrame:
    return _ranked(landed_rows, "landed_at", 1, F.col("file"), F.col("line"))


def winners(ranked: DataFrame) -> DataFrame:
    """The row of the greatest rank per area and day, with its rank."""
    best = ranked.groupBy("area_id", "measure_date").agg(F.max_by(F.struct(*_VALUE_COLUMNS, "_rank"), F.col("_rank")).alias("_w"))
    return best.select("area_id", "measure_date", "_w.*").select(*S.QUALITY_FILE_COLUMNS, "_rank")


def monthly_winners(ranked: DataFrame) -> DataFrame:
    """The winners with their ``year_month``, dealt and sorted by month.

    Rows are shuffled once, before anything sorts them: nearly every row is the only one of its
    area and day, so there is nothing to gain from aggregating first. The same order then
    serves the choice of winners and the writing of months. Each task takes one month, or an
    equal share of the areas of a large one, so that none has to spill.
    """
    number = F.year("measure_date") * 12 + F.month("measure_date")
    rows = {r[0]: r[1] for r in ranked.groupBy(number).count().collect()}  # one row per calendar month
    known = [n for n in rows if n is not None]
    # Rows without a date come before the first month.
    before = min(known, default=1) - 1
    rows[before] = rows.pop(None, 0)
    shares = [-(-rows.get(n, 0) // TASK_ROWS) for n in range(before, max(known, default=before) + 1)]
    first = [0, *accumulate(shares)]
    place = F.coalesce(number, F.lit(before)) - before
    task = F.lit(first)[place] + F.pmod(F.xxhash64("area_id"), F.lit(shares)[place])
    dealt = ranked.withColumn("_task", task.cast("int")).repartitionById(max(1, first[-1]), "_task")
    dealt = dealt.withColumn("year_month", year_month("measure_date"))
    newest = Window.partitionBy("year_month", "_task", "area_id", "measure_date").orderBy(F.desc("_rank"))
    return dealt.withColumn("_place", F.row_number().over(newest)).where("_place = 1").select(*S.QUALITY_FILE_COLUMNS, "_rank", "year_month")


def quality_rows(ranked: DataFrame) -> DataFrame:
    return ranked.withColumn("loaded_at", F.col("_rank.stamp")).select(*S.QUALITY_COLUMNS)


def merge_deliveries(history: DataFrame, landed_rows: DataFrame) -> DataFrame:
    """Merge current history rows with parsed landed rows (file, line, landed_at, 11 columns)."""
    return quality_rows(winners(ranked_history(history).unionByName(ranked_deliveries(landed_rows))))


class QualityTable:
    """The merged quality table and its logs under one folder."""

    def __init__(self, spark: SparkSession, root: str, data: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.data = data or f"{self.root}/data"
        self.commits = f"{self.root}/_commits"
        self.files_log = f"{self.root}/_files"
        self.rejects = f"{self.root}/_rejects"

    def _log(self, path: str, schema: str) -> DataFrame:
        rows = read_if_present(self.spark, path, schema)
        return rows if rows is not None else self.spark.createDataFrame([], schema)

    def merges(self) -> dict[str | None, str]:
        """The merge that last wrote each month; its rows never change afterwards."""
        newest = self._log(self.commits, _COMMITS_SCHEMA).groupBy("year_month").agg(F.max_by("merge", "number").alias("merge"))
        return {r.year_month: r.merge for r in newest.collect()}  # one row per calendar month

    def _stored(self, months: Sequence[str | None] | None = None) -> DataFrame:
        """Ranked rows of the given months, or of all."""
        paths = [
            f"{self.data}/merge={merge}/year_month={month or '__HIVE_DEFAULT_PARTITION__'}"
            for month, merge in self.merges().items()
            if months is None or month in months
        ]
        if not paths:
            return self.spark.createDataFrame([], _STORED_SCHEMA).drop("merge", "year_month")
        rows = self.spark.read.schema(_STORED_SCHEMA).option("basePath", self.data).parquet(*paths)
        return rows.drop("merge", "year_month")

    def _merge(self, ranked: DataFrame, months: Sequence[str | None]) -> None:
        if not months:
            return
        merged = monthly_winners(self._stored(months).unionByName(ranked))
        merge = uuid.uuid4().hex
        with reading_at_most(self.spark, TASK_BYTES):
            merged.write.partitionBy("year_month").parquet(f"{self.data}/merge={merge}")
        self._commit(dict.fromkeys(months, merge))

    def _commit(self, merges: dict[str | None, str]) -> None:
        """Make the given merges of months current."""
        number = (self._log(self.commits, _COMMITS_SCHEMA).agg(F.max("number")).first()[0] or 0) + 1
        entries = self.spark.createDataFrame([(number, merge, month) for month, merge in merges.items()], _COMMITS_SCHEMA)
        # One file, so the months of a merge become current together.
        entries.coalesce(1).write.mode("append").parquet(self.commits)

    def merge_history(self, history: DataFrame) -> None:
        """Merge rows of the quality history; merging rows again changes nothing."""
        months = [r[0] for r in history.select(year_month("measure_date")).distinct().collect()]  # one row per calendar month
        self._merge(ranked_history(history), months)

    def current(self, months: Sequence[str | None] | None = None) -> DataFrame:
        """Current rows of the given months, or of all."""
        return quality_rows(self._stored(months))

    def merged_files(self) -> DataFrame:
        return self._log(self.files_log, _FILES_SCHEMA)

    def rejected_lines(self) -> DataFrame:
        return self._log(self.rejects, "file string, line bigint, raw string, reason string").dropDuplicates(["file", "line"])

    def merge_files(self, landed: DataFrame, pattern: str = L.QUALITY_FILE_PATTERN) -> None:
        """Merge the matching landed files that are not yet in the log, exactly once each."""
        candidates = landed.filter(F.col("file_path").rlike(pattern))
        new_files = candidates.join(self.merged_files().select("file_path"), "file_path", "left_anti")
        new_files = new_files.checkpoint(eager=True)
        if new_files.isEmpty():
            return
        # Parsed once and materialised: both the good rows and the rejects read it.
        parsed = L.parse_quality_lines(L.landed_lines(new_files)).checkpoint(eager=True)
        good = L.good_quality_rows(parsed)
        L.rejected_quality_rows(parsed).write.mode("append").parquet(self.rejects)
        months = [r[0] for r in good.select(year_month("measure_date")).distinct().collect()]
        self._merge(ranked_deliveries(good), months)
        new_files.select("file_path", "landed_at", F.current_timestamp().alias("merged_at")).write.mode(
            "append"
        ).parquet(self.files_log)


def following(spark: SparkSession, root: str, source: str) -> QualityTable:
    """The table under ``root`` with all history files under ``source`` merged into it.

    Only files that are new are read. Rows cannot be taken out of a merged table, so a table
    starts afresh, in a new folder, once a file that it holds has changed or gone.
    """
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source)
    # Names of files, which every reader lists too; their content is not read.
    files = {tuple(r) for r in listed.select("path", "length", F.col("modificationTime").alias("modified")).collect()}
    log = read_if_present(spark, f"{root}/_sources", _SOURCES_SCHEMA)
    logged = [tuple(r) for r in log.collect()] if log is not None else []
    epoch = max((own for own, *_ in logged), default=1)
    known = {tuple(file) for own, *file in logged if own == epoch}
    if not known <= files:
        epoch, known = epoch + 1, set()
    table = QualityTable(spark, f"{root}/{epoch}")
    new = sorted(files - known)
    if new:
        table.merge_history(spark.read.parquet(*[path for path, _, _ in new]))
        entries = spark.createDataFrame([(epoch, *file) for file in new], _SOURCES_SCHEMA)
        entries.coalesce(1).write.mode("append").parquet(f"{root}/_sources")
    return table


def extending(base: QualityTable, root: str) -> QualityTable:
    """The table under ``root`` with all rows of ``base`` and those that are merged into it alone.

    Both keep their months in one data folder. A month without rows of its own is read from the
    files of ``base``; only the others are merged again when ``base`` changes.
    """
    table = QualityTable(base.spark, f"{root}/over-{base.root.rpartition('/')[2]}", base.data)
    taken = f"{table.root}/_taken"
    known = {tuple(r) for r in table._log(taken, _TAKEN_SCHEMA).collect()}  # one row per calendar month and merge
    new = {month: merge for month, merge in base.merges().items() if (month, merge) not in known}
    if new:
        merges = {merge for _, merge in known}
        own = [month for month, merge in table.merges().items() if month in new and merge not in merges]
        table._merge(base._stored(own), own)
        if shared := {month: merge for month, merge in new.items() if month not in own}:
            table._commit(shared)
        base.spark.createDataFrame(list(new.items()), _TAKEN_SCHEMA).coalesce(1).write.mode("append").parquet(taken)
    return table

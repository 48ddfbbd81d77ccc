"""Landed CSV deliveries: listing, parsing and validation.

The landing table holds one row per file with the whole file text. Parsing stays in
the JVM: each file is split into physical lines with ``posexplode``, each line into
fields with one regular expression that honours optional double quotes and doubled
quotes inside them, and every check is a column expression. Bad lines are never
dropped silently: each gets the first failing check as its reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope import schemas as S

# Delivered quality files: '.csv' files beneath the quality landing folder.
QUALITY_FILE_PATTERN = r"^landing/network_quality/.*\.csv$"

# One CSV field followed by its comma: a quoted field (doubled quotes allowed inside)
# or an unquoted run without commas. The line gets a trailing comma appended first.
_FIELD_RE = r'("[^"]*(?:""[^"]*)*"|[^,]*),'

REJECT_REASONS = ["field_count", "null_key", "too_long", "bad_date", "bad_number", "overflow"]

_NUMBER_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_ISO_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def list_landed_files(landed: DataFrame, pattern: str = QUALITY_FILE_PATTERN) -> DataFrame:
    """Files whose path matches ``pattern`` anywhere (case-sensitive), with UTF-8 byte size."""
    return landed.filter(F.col("file_path").rlike(pattern)).select(
        F.col("file_path").alias("file"),
        F.octet_length("content").cast("bigint").alias("size"),
        "landed_at",
    )


def landed_lines(files: DataFrame, spread: bool = True) -> DataFrame:
    """Physical lines of each file: file, landed_at, line (1 = header), raw text without line end.

    Lines split on LF; a trailing CR is removed. Empty lines are dropped here, as is
    the header. With ``spread`` the lines are hash-partitioned by (file, line), so the
    parsing of one very large file runs in many tasks instead of the one that read it.
    """
    exploded = files.select(
        F.col("file_path").alias("file"),
        "landed_at",
        F.posexplode(F.split(F.col("content"), "\n", -1)).alias("pos", "text"),
    )
    lines = exploded.select(
        "file",
        "landed_at",
        (F.col("pos") + 1).cast("bigint").alias("line"),
        F.regexp_replace("text", "\r$", "").alias("raw"),
    ).filter((F.col("line") > 1) & (F.col("raw") != ""))
    return lines.repartition("file", "line") if spread else lines


def parse_quality_lines(lines: DataFrame) -> DataFrame:
    """Split each line into fields and type them.

    Adds ``n_fields``, the eleven text fields ``t_<column>`` and typed columns, plus
    ``reason`` (null for a good line).
    """
    fields = lines.withColumn(
        "_fields", F.regexp_extract_all(F.concat(F.col("raw"), F.lit(",")), F.lit(_FIELD_RE), 1)
    )
    # With a comma appended, a line of n fields yields exactly n matches.
    fields = fields.withColumn("n_fields", F.size("_fields"))

    def text_at(i: int) -> Column:
        f = F.get(F.col("_fields"), i)
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        body = F.regexp_replace(F.substring(f, 2, 1 << 30), '"$', "")
        # Only the bare text NULL means null; in quotes it is a value.
        value = F.when(quoted, F.regexp_replace(body, '""', '"')).when(f != "NULL", f)
        return F.when(value != "", value)

    texts = {name: text_at(i) for i, name in enumerate(S.QUALITY_FILE_COLUMNS)}
    out = fields.select(
        "file", "landed_at", "line", "raw", "n_fields", *[v.alias(f"t_{k}") for k, v in texts.items()]
    )

    as_date = F.try_to_date(F.col("t_measure_date"), "yyyy-MM-dd")
    date_ok = F.coalesce(F.col("t_measure_date").rlike(_ISO_DATE_RE) & as_date.isNotNull(), F.lit(False))
    typed = [F.when(date_ok, as_date).alias("measure_date")]
    bad_number = F.lit(False)
    overflow = F.lit(False)
    for name, dtype in S.QUALITY_MEASURES:
        t = F.col(f"t_{name}")
        is_number = t.rlike(_NUMBER_RE)
        bad_number = bad_number | (t.isNotNull() & ~F.coalesce(is_number, F.lit(False)))
        as_dec = t.try_cast(dtype)
        overflow = overflow | (t.isNotNull() & is_number & as_dec.isNull())
        typed.append(F.when(is_number, as_dec).cast(dtype).alias(name))

    too_long = (
        (F.char_length("t_area_id") > S.AREA_ID_MAX)
        | F.coalesce(F.char_length("t_area_name") > S.AREA_NAME_MAX, F.lit(False))
        | F.coalesce(F.char_length("t_region_name") > S.REGION_NAME_MAX, F.lit(False))
    )
    reason = (
        F.when(F.col("n_fields") != len(S.QUALITY_FILE_COLUMNS), F.lit("field_count"))
        .when(F.col("t_area_id").isNull(), F.lit("null_key"))
        .when(too_long, F.lit("too_long"))
        .when(~date_ok, F.lit("bad_date"))
        .when(bad_number, F.lit("bad_number"))
        .when(overflow, F.lit("overflow"))
    )
    return out.select(
        "file",
        "landed_at",
        "line",
        "raw",
        *typed[:1],
        F.col("t_area_id").alias("area_id"),
        F.col("t_area_name").alias("area_name"),
        F.col("t_region_name").alias("region_name"),
        *typed[1:],
        reason.alias("reason"),
    )


GOOD_COLUMNS = ["file", "line", *S.QUALITY_FILE_COLUMNS]


def quality_file_rows(landed: DataFrame, pattern: str = QUALITY_FILE_PATTERN) -> DataFrame:
    """Parsed lines of the matching files, good and bad, with ``reason`` null when good."""
    files = landed.filter(F.col("file_path").rlike(pattern))
    return parse_quality_lines(landed_lines(files))


def good_quality_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull()).select(*GOOD_COLUMNS, "landed_at")


def rejected_quality_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select("file", "line", "raw", "reason")


class LandedFileLoader:
    """Incremental load of landed quality files into a typed row table.

    Good rows are appended to ``rows``, bad lines to ``rejects``, and each loaded file
    to ``files``; a restart skips files already in ``files``. A load that stopped after
    appending rows but before logging its files is redone, and readers drop the
    repeated (file, line) rows that this leaves.
    """

    def __init__(self, spark, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.rows = f"{self.root}/rows"
        self.rejects = f"{self.root}/rejects"
        self.files = f"{self.root}/files"

    def _read(self, path: str, schema: str):
        from cellscope.sources.tables import read_if_present

        rows = read_if_present(self.spark, path, schema)
        return rows if rows is not None else self.spark.createDataFrame([], schema)

    def loaded_files(self) -> DataFrame:
        return self._read(self.files, "file_path string, landed_at timestamp, loaded_at timestamp")

    def load(self, landed: DataFrame, pattern: str = QUALITY_FILE_PATTERN) -> None:
        candidates = landed.filter(F.col("file_path").rlike(pattern))
        new_files = candidates.join(self.loaded_files().select("file_path"), "file_path", "left_anti")
        new_files = new_files.checkpoint(eager=True)
        if new_files.isEmpty():
            return
        parsed = parse_quality_lines(landed_lines(new_files)).checkpoint(eager=True)
        good_quality_rows(parsed).write.mode("append").parquet(self.rows)
        rejected_quality_rows(parsed).write.mode("append").parquet(self.rejects)
        new_files.select("file_path", "landed_at", F.current_timestamp().alias("loaded_at")).write.mode(
            "append"
        ).parquet(self.files)

    def good_rows(self) -> DataFrame:
        schema = ", ".join(
            ["file string", "line bigint", "measure_date date", "area_id string", "area_name string",
             "region_name string"]
            + [f"{n} {t.simpleString()}" for n, t in S.QUALITY_MEASURES]
            + ["landed_at timestamp"]
        )
        return self._read(self.rows, schema).dropDuplicates(["file", "line"])

    def rejected_rows(self) -> DataFrame:
        return self._read(self.rejects, "file string, line bigint, raw string, reason string").dropDuplicates(
            ["file", "line"]
        )

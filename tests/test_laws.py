"""Invariants checked on the small table copies with nulls, repeated rows and repeated keys."""

import os

import pytest
from pyspark.sql import functions as F

from cellscope import schemas as S
from cellscope.jobs import daily as JD
from cellscope.jobs import ingest as JI
from cellscope.jobs import semantic as JS
from cellscope.sources.loaders import validate_area_master, validate_equipment
from cellscope.sources.tables import scan_table


@pytest.fixture(scope="module")
def odd(data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-row copy of the tables")
    return folder


def test_area_master_accepts_plus_rejects_cover_input(spark, odd):
    raw = scan_table(spark, odd, S.AREA_MASTER)
    clean, rejected = validate_area_master(raw)
    assert rejected.filter(F.col("reason").isNull()).count() == 0
    accepted_rows = raw.exceptAll(rejected.drop("reason"))
    assert accepted_rows.count() + rejected.count() == raw.count()
    assert clean.count() == accepted_rows.select("area_id").distinct().count()
    assert clean.count() == clean.select("area_id").distinct().count()


def test_equipment_one_row_per_key(spark, odd):
    clean, _ = validate_equipment(scan_table(spark, odd, S.EQUIPMENT_STATUS))
    assert clean.count() == clean.select("area_id", "snapshot_date").distinct().count()


def test_curated_quality_unique_and_complete(spark, odd):
    raw = scan_table(spark, odd, S.NETWORK_QUALITY)
    cur = JD.quality(spark, odd)
    assert cur.count() == raw.select("area_id", "measure_date").distinct().count()
    latest = raw.groupBy("area_id", "measure_date").agg(F.max("loaded_at").alias("m"))
    assert cur.join(latest, ["area_id", "measure_date"]).filter(F.col("loaded_at") != F.col("m")).count() == 0
    dup = {r.constraint: r.violations for r in JS.validate_keys(spark, odd).collect()}
    assert dup["quality_key"] == raw.count() - cur.count()


def test_landed_good_plus_rejected_lines(spark, odd):
    good = JI.load_quality_files(spark, odd).count()
    bad = JI.quality_load_rejects(spark, odd).count()
    landed = JI.landed_files(spark, odd).filter(F.col("file_path").rlike(r"^landing/network_quality/.*\.csv$"))
    lines = 0
    for r in landed.select("content").collect():
        lines += sum(1 for i, ln in enumerate(r.content.split("\n")) if i > 0 and ln.rstrip("\r") != "")
    assert good + bad == lines

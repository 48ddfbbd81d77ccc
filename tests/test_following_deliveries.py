"""Monthly results and scored days that follow deliveries, in one go and file by file."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cellscope import schemas as S
from cellscope.jobs import daily, ingest, models, new_days
from cellscope.models.boosting import BoostingParams
from cellscope.operators import merge
from cellscope.operators.curate import curated_quality
from cellscope.operators.merge import QualityTable
from cellscope.operators.monthly_view import MonthlyView, area_months
from cellscope.sources.tables import WORKSPACE_TAG

HEADER = ",".join(c.upper() for c in S.QUALITY_FILE_COLUMNS)


def lines(day, values):
    """A delivered file; the measures are made up for the test."""
    return "\n".join([HEADER, *[f"{day},{area},,,{speed},2,30,99,{drop},0.1,{traffic}" for area, speed, drop, traffic in values]])


def landed(spark, files):
    rows = [(f"landing/network_quality/{k}.csv", dt.datetime(2026, 2, 20, k), text) for k, text in enumerate(files)]
    return spark.createDataFrame(rows, S.LANDED_FILES_SCHEMA)


def test_months_take_back_corrected_values(spark, scratch):
    table = QualityTable(spark, scratch)
    view = MonthlyView(table, "months", area_months)
    files = [
        lines("2026-01-30", [("A", 10, 0.1, 5), ("B", 30, 0.2, 7)]) + "\n" + lines("2026-02-01", [("A", 50, 0.3, 9)]),
        lines("2026-01-31", [("A", 20, "", 6)]),
        lines("2026-01-30", [("A", "", 0.5, 8)]),
    ]

    def months():
        return {(r.area_id, r.measure_date.month): tuple(r)[2:] for r in view.current().collect()}

    for k in range(3):
        table.merge_files(landed(spark, files[: k + 1]))
        assert view.refresh() == ["2026-01"] if k else len(view.refresh()) == 2
        assert view.refresh() == []
    found = months()
    # The correction of the first day takes back its speed, drop rate and traffic.
    assert found["A", 1][:2] == (2, 20.0)
    assert (found["A", 1][3], float(found["A", 1][5])) == (0.5, 14.0)
    assert found["B", 1][:2] == (1, 30.0)
    assert found["A", 2][:2] == (1, 50.0)


@pytest.fixture()
def folder(spark, data_root, scratch):
    """A few areas' tables, with the landed files kept apart."""
    for name in ("network_quality", "history_day"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    spark.conf.set(WORKSPACE_TAG, "following")
    yield scratch
    spark.conf.unset(WORKSPACE_TAG)


def deliver(spark, data_root, folder, part, parts):
    files = spark.read.parquet(f"{data_root}/sf0.001/landed_files.parquet")
    own = files.where(F.pmod(F.xxhash64("file_path"), F.lit(parts)) == part)
    own.write.mode("append").parquet(f"{folder}/landed_files.parquet")


def test_streamed_months_equal_a_fresh_computation(spark, data_root, folder):
    for part in range(3):
        deliver(spark, data_root, folder, part, 3)
        found = ingest.stream_area_months(spark, folder, files_per_batch=1)
    fresh = area_months(ingest.merge_quality_deliveries(spark, folder))
    fresh = fresh.select("area_id", F.year("measure_date"), F.month("measure_date"), "days", *fresh.columns[3:])
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, fresh.collect()))
    assert found.columns[:4] == ["area_id", "measure_year", "measure_month", "days"]


def test_new_days_are_scored_once_and_again_when_changed(spark, data_root, folder, monkeypatch):
    monkeypatch.setattr(models, "BOOSTING", BoostingParams(n_estimators=4))
    deliver(spark, data_root, folder, 0, 2)
    first = new_days.score_new_days(spark, folder).collect()
    deliver(spark, data_root, folder, 1, 2)
    after_each = sorted(map(tuple, new_days.score_new_days(spark, folder).collect()))
    raised = sorted(r.measure_date for r in new_days.alerts(spark, folder).collect())
    assert len(first) <= len(after_each) == len({r[0] for r in after_each})
    assert min(r[0] for r in after_each) > dt.date(2026, 2, 10)
    assert sorted(map(tuple, new_days.score_new_days(spark, folder).collect())) == after_each
    assert sorted(r.measure_date for r in new_days.alerts(spark, folder).collect()) == raised
    assert len(raised) == len(set(raised)) >= sum(bool(r[6]) for r in after_each)

    spark.conf.set(WORKSPACE_TAG, "all-at-once")
    assert [r[:5] for r in sorted(map(tuple, new_days.score_new_days(spark, folder).collect()))] == [r[:5] for r in after_each]
    for once, each in zip(sorted(map(tuple, new_days.score_new_days(spark, folder).collect())), after_each, strict=True):
        assert once[6] == each[6]
        assert once[5:] == (pytest.approx(each[5]), each[6], pytest.approx(each[7]), pytest.approx(each[8])) if each[5] is not None else once[5:] == each[5:]


def test_merged_table_shares_months_without_deliveries(spark, scratch):
    def history(day, speed, stamp):
        row = (day, "A", None, None, *[Decimal(speed)] * 7, dt.datetime(2026, 2, 1, stamp))
        kinds = ["date", "string", "string", "string", *["decimal(10,1)"] * 7, "timestamp"]
        return spark.createDataFrame([row], ", ".join(f"{c} {t}" for c, t in zip([*S.QUALITY_FILE_COLUMNS, "loaded_at"], kinds, strict=True)))

    def extended():
        return merge.extending(base, f"{scratch}/merged")

    def speeds():
        return {r.measure_date: float(r.avg_download_mbps) for r in extended().current().collect()}

    december, january, later = dt.date(2025, 12, 5), dt.date(2026, 1, 5), dt.date(2026, 1, 6)
    base = QualityTable(spark, f"{scratch}/base/1")
    base.merge_history(history(december, 1, 1).union(history(january, 2, 1)))
    extended().merge_files(landed(spark, [lines(january, [("A", 50, 0.1, 5)])]))
    assert speeds() == {december: 1, january: 50}
    assert extended().merges()["2025-12"] == base.merges()["2025-12"]
    assert {r.measure_date: r.avg_download_mbps for r in base.current().collect()} == {december: 1, january: 2}

    # New history joins a month that has deliveries, and replaces one that has none.
    base.merge_history(history(later, 3, 1).union(history(december, 4, 2)))
    assert speeds() == {december: 4, january: 50, later: 3}
    before = extended().merges()
    assert extended().merges() == before


def test_stored_quality_follows_its_source(spark, data_root, scratch):
    rows = spark.read.parquet(f"{data_root}/sf0.001/network_quality.parquet")
    path = f"{scratch}/network_quality.parquet"

    def current():
        return sorted(map(repr, daily.quality(spark, scratch).collect()))

    def fresh():
        return sorted(map(repr, curated_quality(spark.read.parquet(path)).collect()))

    rows.where("measure_date < '2026-01-10'").write.parquet(path)
    assert current() == fresh()
    root = daily.workspace(spark, scratch, "network_quality")
    before = merge.following(spark, root, path).merges()
    assert merge.following(spark, root, path).merges() == before

    # Later deliveries touch only their own months.
    rows.where("measure_date >= '2026-01-10'").write.mode("append").parquet(path)
    assert current() == fresh()
    after = merge.following(spark, root, path).merges()
    assert {month for month in after if after[month] != before.get(month)} == {"2026-01", "2026-02"}

    asked = daily.quality(spark, scratch, ["total_traffic_gb"], dt.date(2025, 3, 5), dt.date(2025, 3, 9))
    assert {name.split("year_month=")[1][:7] for name in asked.inputFiles()} == {"2025-03"}
    assert {r.measure_date.day for r in asked.collect()} == {5, 6, 7, 8, 9}

    # A source that lost rows starts the table afresh.
    rows.where("measure_date < '2023-01-01'").write.mode("overwrite").parquet(path)
    assert current() == fresh()

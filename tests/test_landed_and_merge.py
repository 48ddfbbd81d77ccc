import contextlib
import datetime as dt
import io
from decimal import Decimal

from pyspark.sql import functions as F

from cellscope import schemas as S
from cellscope.operators import merge
from cellscope.operators.merge import QualityTable, merge_deliveries
from cellscope.sources import landed as L

HEADER = ",".join(c.upper() for c in S.QUALITY_FILE_COLUMNS)
GOOD = "2026-02-11,AREA_AA_0000001,名前エリア,地方,10.0,2.0,30.0,99.50,0.30,0.10,100.0"
# Lines below are made up for the test, each breaking one rule.
LINES = [
    HEADER,
    GOOD,
    '2026-02-11,AREA_AA_0000002,"名前,第2エリア","地方",,NULL,"",99.50,0.30,0.10,"1.0"',
    '2026-02-11,AREA_AA_0000003,"say ""hi""",NULL,1,2,3,4,0.3,0.1,5',
    "2026-02-11,AREA_AA_0000004,short",
    GOOD + ",999",
    "2026-02-11,,name,地方,1,1,1,1,1,1,1",
    "2026-02-11,AREA_AA_0000005_TOO_LONG_ID,n,r,1,1,1,1,1,1,1",
    "2026/02/31,AREA_AA_0000006,n,r,1,1,1,1,1,1,1",
    "2026-02-11,AREA_AA_0000007,n,r,N/A,1,1,1,1,1,1",
    "2026-02-11,AREA_AA_0000008,n,r,1,1,1,1000,1,1,1",
    "",
]


def _landed(spark, files):
    return spark.createDataFrame(files, S.LANDED_FILES_SCHEMA)


def test_parse_good_and_rejected_lines(spark):
    t = dt.datetime(2026, 2, 12, 5)
    content = "\r\n".join(LINES) + "\r\n"
    landed = _landed(spark, [("landing/network_quality/2026-02-11/a.csv", t, content),
                             ("landing/network_quality/2026-02-11/a.csv.tmp", t, content),
                             ("landing/network_quality/_SUCCESS", t, "")])
    parsed = L.quality_file_rows(landed)
    good = {r.line: r for r in L.good_quality_rows(parsed).collect()}
    bad = {r.line: r.reason for r in L.rejected_quality_rows(parsed).collect()}
    assert sorted(good) == [2, 3, 4]
    assert bad == {5: "field_count", 6: "field_count", 7: "null_key", 8: "too_long", 9: "bad_date",
                   10: "bad_number", 11: "overflow"}
    assert good[3].area_name == "名前,第2エリア" and good[3].avg_download_mbps is None
    assert good[3].avg_upload_mbps is None and good[3].avg_latency_ms is None
    assert good[3].total_traffic_gb == Decimal("1.0")
    assert good[4].area_name == 'say "hi"' and good[4].region_name is None
    # Good plus rejected lines cover every non-empty data line of the matching file.
    assert len(good) + len(bad) == len([x for x in LINES[1:] if x])
    listed = L.list_landed_files(landed).collect()
    assert [r.file for r in listed] == ["landing/network_quality/2026-02-11/a.csv"]
    assert listed[0].size == len(content.encode("utf-8"))


QUAL = (
    "measure_date date, area_id string, area_name string, region_name string, avg_download_mbps decimal(10,1), "
    "avg_upload_mbps decimal(10,1), avg_latency_ms decimal(10,1), connection_success_rate decimal(5,2), "
    "call_drop_rate decimal(5,2), packet_loss_rate decimal(5,2), total_traffic_gb decimal(10,1), loaded_at timestamp"
)


def _hist(spark):
    d = Decimal
    row = (dt.date(2026, 2, 11), "AREA_AA_0000001", "old", "r", d("1.0"), d("1.0"), d("1.0"), d("1.00"),
           d("1.00"), d("1.00"), d("1.0"), dt.datetime(2026, 2, 11, 23))
    return spark.createDataFrame([row], QUAL)


def test_merge_latest_stamp_wins_and_is_idempotent(spark, scratch):
    t1, t2 = dt.datetime(2026, 2, 12, 5), dt.datetime(2026, 2, 14, 5)
    f1 = HEADER + "\n" + GOOD + "\n"
    f2 = HEADER + "\n" + GOOD.replace("100.0", "200.0") + "\n"
    files = [("landing/network_quality/2026-02-11/a.csv", t1, f1),
             ("landing/network_quality/2026-02-11/a_r1.csv", t2, f2)]
    table = QualityTable(spark, f"{scratch}/q")
    table.merge_history(_hist(spark))
    table.merge_files(_landed(spark, files[1:]))
    table.merge_files(_landed(spark, files))  # the first file arrives late; the later stamp still wins
    table.merge_files(_landed(spark, files))  # merging again changes nothing
    rows = table.current().collect()
    assert len(rows) == 1
    assert rows[0].total_traffic_gb == Decimal("200.0") and rows[0].loaded_at == t2
    # Order of files does not matter for the pure merge either.
    parsed = L.good_quality_rows(L.quality_file_rows(_landed(spark, files)))
    a = merge_deliveries(_hist(spark), parsed).collect()
    b = merge_deliveries(_hist(spark), parsed.orderBy(F.desc("file"))).collect()
    assert a == b


def test_stream_with_restarts_equals_batch_merge(spark, scratch):
    from cellscope.streaming.ingest import landed_stream, run_ingest

    t = [dt.datetime(2026, 2, 12 + i, 5) for i in range(3)]
    bodies = [
        HEADER + "\n" + GOOD + "\n",
        HEADER + "\r\n" + GOOD.replace("100.0", "150.0") + "\r\n" + GOOD.replace("AREA_AA_0000001", "AREA_AA_0000009") + "\r\n",
        HEADER + "\n" + GOOD.replace("100.0", "175.0") + "\nbroken,line\n",
    ]
    files = [(f"landing/network_quality/2026-02-1{i}/f{i}.csv", t[i], bodies[i]) for i in range(3)]
    source = f"{scratch}/landing"
    streamed = QualityTable(spark, f"{scratch}/streamed")
    streamed.merge_history(_hist(spark))
    checkpoint = f"{scratch}/checkpoint"
    # Files arrive one by one; the stream is stopped and started again after each arrival.
    for i, f in enumerate(files):
        _landed(spark, [f]).write.mode("append").parquet(source)
        run_ingest(landed_stream(spark, source, max_files_per_trigger=1), streamed, checkpoint)
    batch = QualityTable(spark, f"{scratch}/batch")
    batch.merge_history(_hist(spark))
    batch.merge_files(_landed(spark, list(reversed(files))))
    a, b = sorted(streamed.current().collect()), sorted(batch.current().collect())
    assert a == b and len(a) == 2
    assert {r.reason for r in streamed.rejected_lines().collect()} == {"field_count"}


def test_equal_stamps_new_history_and_grown_landing_table(spark, scratch):
    from cellscope.streaming.ingest import landed_stream, queue_arrivals, run_ingest

    t = dt.datetime(2026, 2, 12, 5)
    files = [(f"landing/network_quality/{name}.csv", t, HEADER + "\n" + GOOD.replace("100.0", value) + "\n")
             for name, value in [("a", "100.0"), ("b", "200.0")]]
    later = _hist(spark).withColumn("area_id", F.lit("AREA_AA_0000002")).withColumn("measure_date", F.lit(dt.date(2026, 3, 1)))
    tables = []
    for name, order in [("ab", files), ("ba", files[::-1])]:
        table = QualityTable(spark, f"{scratch}/{name}")
        table.merge_history(_hist(spark))
        for file in order:
            table.merge_files(_landed(spark, [file]))
        table.merge_history(_hist(spark).union(later))
        tables.append(sorted(table.current().collect()))
    streamed = QualityTable(spark, f"{scratch}/grown")
    streamed.merge_history(_hist(spark).union(later))
    for landed in (files[1:], files):
        queue_arrivals(_landed(spark, landed), f"{scratch}/arrivals")
        run_ingest(landed_stream(spark, f"{scratch}/arrivals"), streamed, f"{scratch}/grown-checkpoint")
    assert tables[0] == tables[1] == sorted(streamed.current().collect())
    assert {r.area_id: r.total_traffic_gb for r in tables[0]} == {"AREA_AA_0000001": Decimal("200.0"), "AREA_AA_0000002": Decimal("1.0")}


def test_quoted_null_is_a_value(spark):
    line = GOOD.replace("名前エリア", '"NULL"').replace("地方", "NULL")
    row = L.quality_file_rows(_landed(spark, [("landing/network_quality/n.csv", dt.datetime(2026, 2, 12), HEADER + "\n" + line)])).first()
    assert (row.area_name, row.region_name, row.reason) == ("NULL", None, None)


def test_a_merge_reads_little_in_each_task(spark, scratch, monkeypatch):
    for _ in range(12):
        _hist(spark).coalesce(1).write.mode("append").parquet(f"{scratch}/history")
    monkeypatch.setattr(merge, "TASK_BYTES", 2**20)
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    history = spark.read.parquet(f"{scratch}/history")
    spark.sparkContext.setJobGroup(scratch, "merge")
    try:
        table = QualityTable(spark, f"{scratch}/table")
        table.merge_history(history)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(scratch) for s in tracker.getJobInfo(job).stageIds]
    # One task for each file, besides those for the rows already stored, of which there are none.
    # Spark by itself would have a task read several of such small files.
    assert max(s.numTasks for s in stages if s) == 12 + spark.sparkContext.defaultParallelism
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == usual
    assert table.current().count() == _hist(spark).count()


def test_each_merging_task_takes_one_month(spark, monkeypatch):
    columns = ", ".join(f"{c} {t if isinstance(t, str) else t.simpleString()}" for c, t in [(c, merge._TYPES.get(c, "string")) for c in S.QUALITY_FILE_COLUMNS])
    days = [None, dt.date(2024, 1, 31), dt.date(2024, 2, 1), dt.date(2024, 5, 1)]
    rows = [tuple({"measure_date": day, "area_id": f"AREA_{a}"}.get(c) for c in S.QUALITY_FILE_COLUMNS) + (dt.datetime(2024, 6, 1),) for day in days for a in range(30)]
    monkeypatch.setattr(merge, "TASK_ROWS", 10)
    merged = merge.monthly_winners(merge.ranked_history(spark.createDataFrame(rows, f"{columns}, loaded_at timestamp")))
    tasks = merged.groupBy(F.spark_partition_id().alias("task")).agg(F.count("*").alias("rows"), F.collect_set(F.coalesce("year_month", F.lit("none"))).alias("months")).collect()
    assert merged.rdd.getNumPartitions() == 12
    assert sum(t.rows for t in tasks) == 120
    assert all(len(t.months) == 1 for t in tasks)


def test_months_are_merged_with_one_shuffle_and_no_sort_before_it(spark, monkeypatch):
    day = dt.date(2024, 3, 31)
    rows = [(day + dt.timedelta(d), f"AREA_{a}", None, None, *[Decimal(k)] * 7, dt.datetime(2024, 4, 9, k))
            for d in range(2) for a in range(5) for k in (1, 3, 3, 2)]
    history = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in [
        ("measure_date", "date"), ("area_id", "string"), ("area_name", "string"), ("region_name", "string"),
        *[(c, "decimal(10,2)") for c in S.QUALITY_FILE_COLUMNS[4:]], ("loaded_at", "timestamp")]))
    merged = merge.monthly_winners(merge.ranked_history(history))
    found = {(r.measure_date, r.area_id, r.year_month, r.total_traffic_gb) for r in merged.collect()}
    assert found == {(day + dt.timedelta(d), f"AREA_{a}", ("2024-03", "2024-04")[d], Decimal(3)) for d in range(2) for a in range(5)}
    assert merged.count() == 10
    monkeypatch.setattr(merge, "TASK_ROWS", 10)
    assert merge.monthly_winners(merge.ranked_history(history)).rdd.getNumPartitions() == 4
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        merge.monthly_winners(merge.ranked_history(history)).explain()
    # Plans are printed from the last step to the first.
    assert out.getvalue().count("Exchange ") == 1
    assert "Sort" not in out.getvalue().split("Exchange ")[1]

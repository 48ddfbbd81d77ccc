"""Property checks: results do not depend on row order, repetition or partitioning."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cellscope.operators.curate import curated_quality
from cellscope.operators.merge import merge_deliveries
from cellscope.plans.ranking import global_position
from pyspark.sql import functions as F

QUAL = (
    "measure_date date, area_id string, area_name string, region_name string, avg_download_mbps decimal(10,1), "
    "avg_upload_mbps decimal(10,1), avg_latency_ms decimal(10,1), connection_success_rate decimal(5,2), "
    "call_drop_rate decimal(5,2), packet_loss_rate decimal(5,2), total_traffic_gb decimal(10,1), loaded_at timestamp"
)

keys = st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(0, 3), st.integers(0, 4))


def _row(area, day, stamp, traffic):
    d = Decimal
    value = None if traffic is None else d(traffic) / 10
    return (dt.date(2025, 1, 1) + dt.timedelta(days=day), area, f"n{stamp}", None, d("1.0"), d("1.0"), d("1.0"),
            d("1.00"), d("1.00"), d("1.00"), value, dt.datetime(2025, 2, 1) + dt.timedelta(hours=stamp))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(keys, st.one_of(st.none(), st.integers(0, 999))), min_size=1, max_size=25),
       st.integers(1, 5), st.randoms())
def test_curation_ignores_order_and_repeats(spark, rows, parts, rnd):
    # Rows equal in key and stamp are copies, as the table promises.
    by_key = {}
    for (area, day, stamp), traffic in rows:
        by_key.setdefault((area, day, stamp), _row(area, day, stamp, traffic))
    data = list(by_key.values())
    shuffled = data + [rnd.choice(data) for _ in range(len(data) // 2)]
    rnd.shuffle(shuffled)
    a = curated_quality(spark.createDataFrame(data, QUAL)).collect()
    b = curated_quality(spark.createDataFrame(shuffled, QUAL).repartition(parts)).collect()
    assert sorted(a) == sorted(b)
    expect = {}
    for r in data:
        k = (r[1], r[0])
        if k not in expect or r[-1] > expect[k][-1]:
            expect[k] = r
    assert sorted(a) == sorted(expect.values())


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["f1.csv", "f2.csv", "f3.csv"]), st.integers(1, 3), keys,
                          st.integers(0, 999)), min_size=1, max_size=15, unique_by=lambda x: (x[0], x[1])),
       st.randoms())
def test_merge_ignores_delivery_order(spark, lines, rnd):
    landed = []
    for file, line, (area, day, stamp), traffic in lines:
        base = _row(area, day, stamp, traffic)
        landed.append((file, line, *base[:11], dt.datetime(2025, 3, 1) + dt.timedelta(hours=stamp)))
    schema = "file string, line bigint, " + QUAL.replace("loaded_at timestamp", "landed_at timestamp")
    history = spark.createDataFrame([_row("A", 0, 0, 5)], QUAL)
    a = merge_deliveries(history, spark.createDataFrame(landed, schema)).collect()
    rnd.shuffle(landed)
    b = merge_deliveries(history, spark.createDataFrame(landed, schema).repartition(3)).collect()
    c = merge_deliveries(history, spark.createDataFrame(landed + landed, schema)).collect()
    assert sorted(a) == sorted(b) == sorted(c)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.integers(-5, 5)), min_size=1, max_size=60), st.integers(1, 6))
def test_positions_match_sorting(spark, values, parts):
    rows = [(f"k{i:03d}", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(parts)
    got = {r.k: r.position for r in global_position(df, [F.desc_nulls_last("v"), F.asc("k")]).collect()}
    order = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert got == {k: i + 1 for i, (k, _) in enumerate(order)}

"""Load status changes and search quality on small tables with values worked out by hand."""

import datetime as dt
from decimal import Decimal
from cellscope.plans import analyses as A

MONTHS = [dt.date(2025, m, 28) for m in range(1, 6)]


def test_status_changes_between_snapshots(spark):
    schema = "area_id string, snapshot_date date, equipment_status string, current_load_pct decimal(5,1)"
    ok, full = "normal", "full"
    history = [
        ("a", MONTHS[0], ok, Decimal(50)), ("a", MONTHS[0], ok, Decimal(50)), ("a", MONTHS[1], None, Decimal(60)),
        ("a", MONTHS[2], full, None), ("a", MONTHS[3], ok, Decimal(40)), ("b", MONTHS[0], ok, Decimal(10)),
    ]
    current = [("a", MONTHS[3], full, Decimal(90)), ("a", MONTHS[4], ok, Decimal(30)), ("b", MONTHS[4], ok, Decimal(20))]
    found = A.equipment_load_trend(spark.createDataFrame(history, schema), spark.createDataFrame(current, schema))
    assert sorted(map(tuple, found.collect())) == [
        ("a", MONTHS[2], MONTHS[0], ok, full, Decimal(50), None, None),
        ("a", MONTHS[4], MONTHS[3], full, ok, Decimal(90), Decimal(30), Decimal(-60)),
    ]

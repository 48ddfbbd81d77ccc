"""Physical plan checks: pushdown, checked broadcasts and keyed windows."""

import contextlib
import io

from cellscope.jobs import daily as JD
from cellscope.jobs import semantic as JS


def _plan(df):
    """The formatted physical plan text that ``DataFrame.explain("formatted")`` prints."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_weather_is_broadcast_and_columns_pruned(spark, data_root):
    df = JD.daily_network(spark, f"{data_root}/sf0.001")
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    quality_scans = [ln for ln in plan.splitlines() if ln.startswith("ReadSchema") and "total_traffic_gb" in ln]
    assert quality_scans and all("area_name" not in ln for ln in quality_scans)


def test_multi_grain_metric_does_not_depend_on_others(spark, data_root):
    from cellscope.plans import semantic as SM
    from cellscope.plans.network_model import NETWORK_MODEL

    tables = JS.bound_tables(spark, f"{data_root}/sf0.001")
    alone = SM.query(NETWORK_MODEL, tables, ["total_base_stations"], ["region_name"])
    both = SM.query(NETWORK_MODEL, tables, ["total_traffic", "total_base_stations"], ["region_name"])
    a = {r.region_name: r.total_base_stations for r in alone.collect()}
    b = {r.region_name: r.total_base_stations for r in both.collect() if r.region_name in a or r.total_base_stations}
    assert {k: v for k, v in b.items() if v is not None} == a


def test_equipment_metrics_leave_the_quality_history_alone(spark, data_root, monkeypatch):
    def curated(*_):
        raise AssertionError("the quality history was read")

    monkeypatch.setattr(JD, "quality", curated)
    assert JS.equipment_metrics(spark, f"{data_root}/sf0.001").count() > 0

"""Demand forecasts and the audit of the serving store, on small tables made up
for the tests and on the smallest data folder."""

from __future__ import annotations

from datetime import datetime, timedelta

from faresight.config import StudyPeriod
from faresight.jobs import serving
from faresight.operators.demand import forecast_zone_demand
from faresight.sinks.store import audit, upsert
from helpers import trips

LEARN = StudyPeriod(datetime(2022, 1, 3), datetime(2022, 1, 31))
AHEAD = StudyPeriod(datetime(2022, 1, 31), datetime(2022, 2, 1))


def _pickups(zone: int, hour: int, days: range) -> list[dict]:
    return [{"PULocationID": zone, "tpep_pickup_datetime": LEARN.start + timedelta(days=d, hours=hour)} for d in days]


def test_forecast_follows_the_weekly_pattern_and_ignores_the_future(spark):
    past = _pickups(7, 9, range(28)) + _pickups(8, 20, range(0, 28, 7))
    rows = forecast_zone_demand(trips(spark, *past), LEARN, AHEAD).collect()
    forecast = {(r.PULocationID, r.hour.hour): r.forecast for r in rows}
    assert len(rows) == 48 and all(r.actual == 0 and r.forecast >= 0 for r in rows)
    assert forecast[7, 9] > 0.9 and forecast[7, 3] == 0 and forecast[8, 20] > forecast[7, 20]

    later = past + _pickups(7, 9, range(28, 29)) * 3 + _pickups(9, 9, range(28, 29))
    rows = forecast_zone_demand(trips(spark, *later), LEARN, AHEAD).collect()
    assert {(r.PULocationID, r.hour.hour): r.forecast for r in rows} == forecast
    assert {(r.PULocationID, r.hour.hour): r.actual for r in rows if r.actual} == {(7, 9): 3}


def _records(spark, *rows):
    return spark.createDataFrame(list(rows), "hash_key string, field string, value string")


def test_audit_names_every_disagreement_once(spark):
    store = _records(spark, ("h", "AvgTip", "1.00000000000001"), ("h", "Loc1", "0.5"), ("h", "Loc2", "0.5"), ("app", "x", "1"))
    records = _records(spark, ("h", "AvgTip", "1.0"), ("h", "Loc1", "0.50"), ("h", "Loc3", "1"))
    assert sorted(tuple(r) for r in audit(store, records).collect()) == sorted([
        ("h", "Loc1", "outdated", "0.5", "0.50"), ("h", "Loc2", "leftover", "0.5", None),
        ("h", "Loc3", "missing", None, "1"), ("app", "x", "unknown_key", "1", None)], key=lambda r: r[:2])
    assert {r.status for r in audit(upsert(store, records), records).collect()} == {"leftover", "unknown_key"}


def test_forced_rebuild_brings_the_store_up_to_date(spark, small_dir):
    store = serving.forced_report_rebuild(spark, small_dir)
    assert store.count() == store.select("hash_key", "field").distinct().count()
    for records in (serving.monthly_kv_records, serving.daily_kv_records):
        left = audit(store, records(spark, small_dir)).where("status in ('missing', 'outdated')")
        assert left.count() == 0

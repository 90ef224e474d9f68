"""Physical plan shape of the reports, and the error bounds of the sketches."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from faresight.config import Profile
from faresight.jobs import _inputs
from faresight.operators import approx
from faresight.operators.aggregates import day_zone_stats, hour_zone_counts
from faresight.operators.prepare import destination_input, hourly_input, tip_input
from faresight.operators.ranking import rank_destinations
from faresight.plans import daily, hourly, monthly

from helpers import data_root


def _plan(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_reports_push_filters_prune_columns_and_use_no_python(spark, small_dir):
    trips = _inputs.trips(spark, small_dir)
    lookup = _inputs.zone_lookup(spark, small_dir)
    plans = {
        "monthly": _plan(monthly.monthly_tip_report(tip_input(trips))),
        "hourly": _plan(hourly.hourly_activity_report(hourly_input(trips))),
        "daily": _plan(daily.daily_destinations_report(destination_input(trips), lookup)),
    }
    for name, plan in plans.items():
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name
        assert "PushedFilters: [IsNotNull(tpep_" in plan, name
    assert "ReadSchema: struct<tpep_dropoff_datetime:timestamp_ntz,payment_type:bigint,tip_amount:double," \
           "tolls_amount:double,total_amount:double>" in plans["monthly"]
    assert "GreaterThanOrEqual(payment_type,1)" in plans["hourly"]
    assert "BroadcastHashJoin" in plans["daily"] or "BroadcastExchange" in plans["daily"]
    assert "WindowGroupLimit" in plans["daily"]
    assert "pivotfirst" in plans["hourly"]


def test_sketch_estimates_are_within_their_bounds(spark):
    folder = os.path.join(data_root(), "sf0.01")
    trips = _inputs.trips(spark, folder)
    hourly_in = hourly_input(trips)
    exact = {r["hour"]: r["n"] for r in hour_zone_counts(hourly_in).groupBy("hour")
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    estimate = {r["hour"]: r["active_zones"] for r in approx.active_zones_per_hour(hourly_in).collect()}
    assert estimate.keys() == exact.keys()
    assert all(abs(estimate[h] - exact[h]) <= 0.05 * exact[h] for h in exact)

    dest = destination_input(trips)
    ranked = rank_destinations(day_zone_stats(dest)).collect()
    by_day: dict = {}
    for r in ranked:
        by_day.setdefault(r["day"], {})[r["DOLocationID"]] = r["trips"]
    top = approx.top_destinations_estimate(dest).collect()
    listed: dict = {}
    for r in top:
        listed.setdefault(r["day"], []).append(r)
    for day, counts in by_day.items():
        n = sum(counts.values())
        fifth = sorted(counts.values(), reverse=True)[:5][-1]
        rows = sorted(listed[day], key=lambda r: r["rank"])
        assert len(rows) == min(5, len(counts))
        for r in rows:
            exact_count = counts[r["DOLocationID"]]
            assert abs(r["trips_estimate"] - exact_count) <= 0.01 * n
            assert exact_count >= fifth - 0.02 * n
        ids = {r["DOLocationID"] for r in rows}
        assert all(z in ids for z, c in counts.items() if c > fifth + 0.02 * n)


def test_profiles_differ_only_in_deviation_and_labels(spark, small_dir):
    inp = hourly_input(_inputs.trips(spark, small_dir))
    core = {r["hour"][:10] + r["hour"][11:13]: r for r in hourly.hourly_activity_report(inp, Profile.CORE).collect()}
    sql = {r["hour"][:10] + r["hour"][11:13]: r for r in hourly.hourly_activity_report(inp, Profile.SQL).collect()}
    assert core.keys() == sql.keys()
    for k, c in core.items():
        s = sql[k]
        assert c["avgTip"] == s["avgTip"] and c["popPayment"] == s["popPayment"]
        assert all(c[f"perc_PU{i}"] == s[f"perc_PU{i}"] for i in range(1, 266))

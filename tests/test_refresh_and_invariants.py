"""Incremental refresh against a full rebuild, the zone CSV source, the packed
distribution round trip, and independence from row order and partitioning."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from faresight.config import Profile
from faresight.jobs import _inputs
from faresight.operators import aggregates as agg
from faresight.operators.prepare import destination_input, hourly_input, tip_input
from faresight.plans import daily, hourly, monthly
from faresight.plans.pipeline import RunLayout, daily_spec, incremental_month_refresh, monthly_spec, run_report
from faresight.functions.text import unpack_distribution
from faresight.sinks.store import VersionedStore
from faresight.sources.trips import ingest_monthly_trips, monthly_sources, read_trips
from faresight.sources.zones import load_zone_lookup, read_zone_table
from faresight.streaming import ingest
from faresight.streaming import reports as rs


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_incremental_refresh_equals_full_rebuild(spark, small_dir, tmp_dir):
    sources = monthly_sources(small_dir)
    names = sorted(sources)
    earlier = {n: sources[n] for n in names[:2]}
    arriving = {names[2]: sources[names[2]]}
    layout = RunLayout(os.path.join(tmp_dir, "run"))
    lookup = _inputs.zone_lookup(spark, small_dir)
    store = VersionedStore(spark, layout.store)
    store.initialise(_inputs.store_snapshot(spark, small_dir))
    trips = ingest_monthly_trips(spark, earlier, layout.merged)
    run_report(spark, layout, monthly_spec(), trips, store=store)
    run_report(spark, layout, daily_spec(lookup), trips, store=store)
    before = {(r[0], r[1]): r[2] for r in store.read().collect()}

    refreshed = incremental_month_refresh(spark, layout, arriving, lookup)
    full = monthly.monthly_tip_report(tip_input(read_trips(spark, sources)), Profile.CORE)
    assert _rows(refreshed) == _rows(full)
    again = incremental_month_refresh(spark, layout, arriving, lookup)   # merging the file again changes nothing
    assert _rows(again) == _rows(full)

    after = {(r[0], r[1]): r[2] for r in store.read().collect()}
    new_days = {r["day"] for r in daily.daily_destinations_report(
        destination_input(read_trips(spark, arriving)), lookup).collect()}
    changed = {k for k in after if before.get(k) != after[k]}
    assert all(k[0] in new_days or "/" in k[0] for k in changed)


def test_hourly_activity_stream_equals_batch(spark, small_dir, tmp_dir):
    merged = os.path.join(tmp_dir, "merged")
    ingest_monthly_trips(spark, monthly_sources(small_dir), merged)
    table = rs.VersionedTable(spark, os.path.join(tmp_dir, "hourly"), rs.HOURLY_SCHEMA)
    q = rs.start_hourly_activity(ingest.merged_trip_stream(spark, merged, files_per_trigger=1), table,
                                 os.path.join(tmp_dir, "ck"))
    q.awaitTermination()
    batch = agg.hourly_summary(hourly_input(read_trips(spark, monthly_sources(small_dir)))).withColumnRenamed(
        "stddev_tip", "stddev_pop_tip")
    got, want = _rows(table.read()), _rows(batch.select(*table.read().columns))
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a[0] == b[0] and a[1] == b[1] and a[4] == b[4]
        assert abs(a[2] - b[2]) < 1e-9 and abs(a[3] - b[3]) < 1e-9


def test_zone_lookup_from_headerless_csv(spark, tmp_dir):
    path = os.path.join(tmp_dir, "taxi_zones.csv")
    # made-up lookup lines for the test, header line included as in the real file
    with open(path, "w") as f:
        f.write('LocationID,Borough,Zone,service_zone\n1,EWR,Newark Airport,EWR\n2,Queens,"Jamaica, Bay",Boro Zone\n')
    lookup = load_zone_lookup(read_zone_table(spark, path))
    assert {r["LocationID"]: r["label"] for r in lookup.df.collect()} == {
        1: "EWR - Newark Airport", 2: "Queens - Jamaica, Bay"}


def test_packed_distribution_round_trips_to_report_columns(spark, small_dir):
    inp = hourly_input(_inputs.trips(spark, small_dir))
    packed = hourly.hourly_share_packed(inp).select("hour_label", unpack_distribution("packed").alias("parts"))
    report = hourly.hourly_activity_report(inp).select("hour", *[f"perc_PU{i}" for i in range(1, 266)])
    joined = packed.join(report, packed["hour_label"] == report["hour"])
    for r in joined.collect():
        assert list(r["parts"]) == [r[f"perc_PU{i}"] for i in range(1, 266)]


def test_results_do_not_depend_on_row_order_or_partitioning(spark, small_dir):
    trips = _inputs.trips(spark, small_dir)
    shuffled = trips.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=5))
    lookup = _inputs.zone_lookup(spark, small_dir)
    for build in (lambda t: monthly.monthly_tip_report(tip_input(t)),
                  lambda t: hourly.hourly_activity_report(hourly_input(t)),
                  lambda t: daily.daily_destinations_report(destination_input(t), lookup)):
        a, b = _rows(build(trips)), _rows(build(shuffled))
        assert len(a) == len(b)
        for ra, rb in zip(a, b):
            for x, y in zip(ra, rb):
                if isinstance(x, float):
                    # sums of doubles may differ in the last bits with another row order
                    assert abs(x - y) <= 1e-12 * max(1.0, abs(x))
                else:
                    assert x == y


def test_a_second_refresh_starts_from_the_first(spark, small_dir, tmp_dir):
    sources = monthly_sources(small_dir)
    names = sorted(sources)
    layout = RunLayout(os.path.join(tmp_dir, "run"))
    lookup = _inputs.zone_lookup(spark, small_dir)
    store = VersionedStore(spark, layout.store)
    store.initialise(_inputs.store_snapshot(spark, small_dir))
    trips = ingest_monthly_trips(spark, {names[0]: sources[names[0]]}, layout.merged)
    run_report(spark, layout, monthly_spec(), trips, store=store)
    run_report(spark, layout, daily_spec(lookup), trips, store=store)
    for name in names[1:]:
        refreshed = incremental_month_refresh(spark, layout, {name: sources[name]}, lookup)

    every = read_trips(spark, sources)
    assert _rows(refreshed) == _rows(monthly.monthly_tip_report(tip_input(every), Profile.CORE))
    days = daily.daily_destinations_report(destination_input(every), lookup)
    stored = {(r[0], r[1]): r[2] for r in store.read().collect()}
    for record in daily_spec(lookup).records(days).collect():
        assert stored[record["hash_key"], record["field"]] == record["value"]

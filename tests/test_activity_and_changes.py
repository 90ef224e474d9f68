"""Zone activity, fares, replaced months, summaries and published changes, on small
tables made up for the tests and on the smallest data folder."""

from __future__ import annotations

import json
import os
import random
from collections import defaultdict, deque
from datetime import datetime, timedelta

import pytest

from faresight.config import StudyPeriod
from faresight.jobs import _inputs, planning, serving, streams
from faresight.operators.activity import zone_cab_waits
from faresight.operators.fares import expected_fares
from faresight.operators.prepare import destination_input, tasks_for, tip_input
from faresight.operators.quality import refiled_trips
from faresight.plans import daily, monthly, pipeline
from faresight.plans.pipeline import RunLayout
from faresight.sinks.changes import ChangePublisher, changed_fields, send_with_client
from faresight.sinks.store import VersionedStore, audit
from faresight.sources import trips as trip_source
from faresight.sources.trips import ingest_monthly_trips, monthly_sources, read_merged_trips, read_trips
from faresight.sources.zones import attach_zone_labels, load_zone_lookup
from helpers import trips

START = datetime(2022, 1, 10)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _waits(rows):
    """Cabs and passengers of every zone and day, one event after the other."""
    events = defaultdict(list)
    for r in rows:
        start, end = r["tpep_pickup_datetime"], r["tpep_dropoff_datetime"]
        if end > start:
            events[end.date(), r["DOLocationID"]].append((end, 0))
            events[start.date(), r["PULocationID"]].append((start, 1))
    out = {}
    for key, found in events.items():
        cabs, waits, kinds = deque(), [], [k for _, k in found]
        for at, is_pickup in sorted(found):
            if not is_pickup:
                cabs.append(at)
            elif cabs:
                waits.append((at - cabs.popleft()).total_seconds() / 60)
        out[key] = (kinds.count(0), kinds.count(1), len(waits), kinds.count(1) - len(waits), len(cabs), sum(waits) / len(waits) if waits else None)
    return out


def test_cab_waits_equal_a_queue(spark):
    rng = random.Random(1)
    rows = []
    for _ in range(600):
        start = START + timedelta(minutes=rng.randint(0, 3000), microseconds=rng.choice([0, 0, 1, 500_000]))
        rows.append({"tpep_pickup_datetime": start, "tpep_dropoff_datetime": start + timedelta(minutes=rng.randint(-2, 90)),
                     "PULocationID": rng.randint(1, 4), "DOLocationID": rng.randint(1, 4)})
    found = {(r[0], r[1]): tuple(r)[2:] for r in zone_cab_waits(trips(spark, *rows)).collect()}
    expected = _waits(rows)
    assert found.keys() == expected.keys()
    for key, row in expected.items():
        assert found[key][:5] == row[:5] and found[key][5] == pytest.approx(row[5])


def test_fares_follow_the_tariff_and_ignore_the_future(spark):
    rng = random.Random(2)
    learn, ahead = StudyPeriod(START, START + timedelta(days=7)), StudyPeriod(START + timedelta(days=7), START + timedelta(days=9))

    def row(day, miles, minutes, code, fare=None):
        start = START + timedelta(days=day, hours=3)
        usual = 52.0 if code == 2.0 else 3 + 2 * miles + 0.5 * minutes
        return {"tpep_pickup_datetime": start, "tpep_dropoff_datetime": start + timedelta(minutes=minutes), "trip_distance": float(miles),
                "RatecodeID": code, "fare_amount": usual if fare is None else fare}
    past = [row(rng.randint(0, 6), rng.randint(1, 20), rng.randint(1, 60), rng.choice([1.0, 2.0, None])) for _ in range(200)]
    past += [row(1, 5, 5, 1.0, -40.0), row(2, 5000, 10, 1.0, 18.0)]
    new = [row(7, 4, 10, 1.0, 999.0), row(7, 4, 10, 2.0), row(8, 9000, 10, 1.0, None), row(8, 4, 10, 77.0, 0.0), row(8, 4, 10, None, None)]
    found = expected_fares(trips(spark, *past, *new), learn, ahead).collect()
    assert len(found) == 5 and all(r.expected_fare >= 0 for r in found)
    by = {(r.RatecodeID, r.trip_distance): r.expected_fare for r in found}
    assert by[1.0, 4.0] == pytest.approx(16) and by[2.0, 4.0] == pytest.approx(52) and by[None, 4.0] == pytest.approx(16)
    assert len(expected_fares(trips(spark, *new), learn, ahead).where("expected_fare = 0").collect()) == 5


def test_labels_match_the_text_of_an_id(spark):
    raw = spark.createDataFrame([("007", "A", "B", None), ("8", "C", None, None), ("LocationID", "x", "y", "z")],
                                "LocationID string, Borough string, Zone string, service_zone string")
    found = attach_zone_labels(spark.createDataFrame([(7,), (8,), (9,)], "id long"), load_zone_lookup(raw), "id")
    assert _rows(found.na.fill("-")) == [(7, "-"), (8, "C - null"), (9, "-")]


class _Stopped(Exception):
    pass


def test_a_stopped_ingest_or_replacement_leaves_a_whole_table(spark, small_dir, tmp_dir, monkeypatch):
    sources, target = monthly_sources(small_dir), os.path.join(tmp_dir, "merged")
    write, every = trip_source.write_source_partition, read_trips(spark, sources).count()

    def stop_at(name):
        def stopping(df, path):
            if name in path:
                raise _Stopped
            write(df, path)
        monkeypatch.setattr(trip_source, "write_source_partition", stopping)

    stop_at("yellow_2022_02")
    with pytest.raises(_Stopped):
        ingest_monthly_trips(spark, sources, target)
    assert read_merged_trips(spark, target).count() == 0
    monkeypatch.setattr(trip_source, "write_source_partition", write)
    assert ingest_monthly_trips(spark, sources, target).count() == every

    corrected = spark.read.parquet(sources["yellow_2022_01"]).limit(10)
    manifest = trip_source._write_manifest
    monkeypatch.setattr(trip_source, "_write_manifest", lambda *_: (_ for _ in ()).throw(_Stopped()))
    with pytest.raises(_Stopped):  # the new rows are written, but the table doesn't name them yet
        trip_source.replace_month(spark, target, "yellow_2022_01", corrected)
    assert read_merged_trips(spark, target).count() == every
    monkeypatch.setattr(trip_source, "_write_manifest", manifest)
    for _ in range(2):
        trip_source.replace_month(spark, target, "yellow_2022_01", corrected)
        left = read_merged_trips(spark, target, with_source=True).groupBy("source_table").count()
        assert dict(_rows(left))["yellow_2022_01"] == 10 and left.count() == 3


def test_replaced_month_and_forced_rebuild_equal_full_reports(spark, small_dir, tmp_dir):
    sources, lookup = monthly_sources(small_dir), _inputs.zone_lookup(spark, small_dir)
    layout, snapshot = RunLayout(os.path.join(tmp_dir, "run")), _inputs.store_snapshot(spark, small_dir)
    pipeline.refresh_all_reports(spark, layout, sources, lookup, snapshot)
    # Only the first days stay, so later days of the month lose all of their trips.
    corrected = spark.read.parquet(sources["yellow_2022_01"]).where("tpep_dropoff_datetime < '2022-01-05'")
    fixed = os.path.join(tmp_dir, "yellow_2022_01.parquet")
    corrected.write.parquet(fixed)

    def check(months):
        every = read_trips(spark, months)
        latest = pipeline._refreshed(spark, layout, "daily", "-")[0]
        assert _rows(spark.read.parquet(layout.report(latest))) == _rows(daily.daily_destinations_report(destination_input(every), lookup))
        latest = pipeline._refreshed(spark, layout, "monthly", "-")[0]
        assert _rows(spark.read.parquet(layout.report(latest))) == _rows(monthly.monthly_tip_report(tip_input(every)))

    for _ in range(2):
        pipeline.replace_month_file(spark, layout, "yellow_2022_01", spark.read.parquet(fixed), lookup)
        check({**sources, "yellow_2022_01": fixed})
    # A forced rebuild from the old files, and a refresh that has to start from it.
    pipeline.refresh_all_reports(spark, layout, sources, lookup, snapshot, force=True)
    check(sources)
    pipeline.incremental_month_refresh(spark, layout, {"yellow_2022_02": sources["yellow_2022_02"]}, lookup)
    check(sources)


def test_replacing_a_month_shows_in_its_days(spark, small_dir):
    sources, lookup = monthly_sources(small_dir), _inputs.zone_lookup(spark, small_dir)
    parts = [read_trips(spark, {n: p}) for n, p in sources.items()]
    expected = parts[0].unionByName(parts[1].dropDuplicates()).unionByName(parts[2])
    assert (_rows(serving.replace_month_file(spark, small_dir).select("day", "rank", "DOLocationID", "trips"))
            == _rows(daily.top_destinations_per_day(destination_input(expected), lookup).select("day", "rank", "DOLocationID", "trips")))


def _all_records(spark, folder):
    return (serving.monthly_kv_records(spark, folder).unionByName(serving.hourly_kv_records(spark, folder))
            .unionByName(serving.daily_kv_records(spark, folder)))


def _records(spark, *rows):
    return spark.createDataFrame(list(rows), "hash_key string, field string, value string")


def test_only_changes_are_sent_and_the_rest_after_a_stop(spark, tmp_dir):
    store = VersionedStore(spark, os.path.join(tmp_dir, "store"))
    sent = []

    def send(changes):
        sent.append(changes.count())
        if len(sent) == 3:
            raise _Stopped
        store.apply(changes)

    publisher = ChangePublisher(spark, os.path.join(tmp_dir, "account"), send, batch_fields=10)
    first = _records(spark, *[(f"k{k}", "AvgTip", f"{k}.5") for k in range(40)])
    with pytest.raises(_Stopped):
        publisher.publish(first)
    done = sum(sent[:2])
    left = publisher.publish(first).count()
    assert left == 40 - done and _rows(store.read()) == _rows(first)
    assert publisher.publish(first).count() == 0
    second = _records(spark, ("k0", "AvgTip", "0.5000000000000001"), ("k1", "AvgTip", "9"), ("new", "x", "1"))
    changes = {r.hash_key: (r.old_value, r.new_value) for r in publisher.publish(second).collect()}
    assert len(changes) == 40 and changes["k1"] == ("1.5", "9") and changes["new"] == (None, "1") and changes["k2"] == ("2.5", None)
    assert changed_fields(store.read(), second).count() == 0


def test_changes_reach_a_client(spark, tmp_dir):
    class FileClient:
        """Notes every command in a file of its own."""

        def __init__(self, folder):
            self.file = open(os.path.join(folder, f"{os.getpid()}-{random.random()}"), "w")

        def hset(self, *command):
            self.file.write(json.dumps(["set", *command]) + "\n")

        def hdel(self, *command):
            self.file.write(json.dumps(["del", *command]) + "\n")

        def close(self):
            self.file.close()

    changes = spark.createDataFrame([("a", "x", None, "1"), ("b", "y", "2", None)], "hash_key string, field string, old_value string, new_value string")
    send_with_client(changes, lambda: FileClient(tmp_dir), "p:")
    lines = sorted(line.strip() for name in os.listdir(tmp_dir) for line in open(os.path.join(tmp_dir, name)))
    assert lines == ['["del", "p:b", "y"]', '["set", "p:a", "x", "1"]']


def test_changed_records_lead_to_the_current_ones(spark, small_dir):
    changes = serving.publish_changed_records(spark, small_dir)
    assert changes.where("new_value is not null and old_value is null").count() > 0
    assert changes.where("hash_key = '2021/12' and field = 'year_month'").count() == 0


def test_a_stream_keeps_the_store_current(spark, small_dir):
    snapshot, store = _inputs.store_snapshot(spark, small_dir), streams.stream_publish_reports(spark, small_dir)
    differing = audit(store, _all_records(spark, small_dir)).where("status != 'unknown_key'")
    assert differing.where("status != 'leftover'").count() == 0
    others = store.join(_all_records(spark, small_dir), ["hash_key", "field"], "left_anti")
    assert _rows(others) == _rows(snapshot.join(_all_records(spark, small_dir), ["hash_key", "field"], "left_anti"))


def test_jobs_on_the_smallest_folder(spark, small_dir):
    waits = planning.zone_cab_waits(spark, small_dir)
    assert waits.where("dropoffs != from_waiting + left_waiting or pickups != from_waiting + from_elsewhere").count() == 0


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_refiled_trips_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(300):   # within minutes of a full hour, many with equal times
        start = START + timedelta(hours=rng.randint(0, 3), minutes=rng.randint(-6, 6), seconds=rng.choice([0, 0, 1]))
        rows.append({"VendorID": rng.randint(1, 2), "PULocationID": 1, "DOLocationID": 2, "tpep_pickup_datetime": start,
                     "tpep_dropoff_datetime": start + timedelta(minutes=rng.randint(5, 12)), "fare_amount": float(rng.randint(1, 3))})
    names = list(rows[0])
    different = sorted({tuple(r[c] for c in names) for r in rows})
    near = lambda a, b: a[0] == b[0] and all(abs(a[i] - b[i]) <= timedelta(minutes=2) for i in (3, 4))
    expected = [(*a, n) for a in different if (n := sum(near(a, b) for b in different) - 1)]
    assert _rows(refiled_trips(trips(spark, *rows)).select(*names, "matches")) == expected


def test_whole_trips_are_shuffled_once(spark, small_dir):
    assert _shuffles(refiled_trips(_inputs.trips(spark, small_dir))) == 1


def test_more_trips_are_dealt_over_more_tasks(spark, small_dir):
    all_trips = _inputs.trips(spark, small_dir)
    assert tasks_for(all_trips, per_task=100) == -(-all_trips.count() // 100) > tasks_for(all_trips)
    assert _shuffles(zone_cab_waits(all_trips)) == 1   # no later step falls back to a fixed number of tasks

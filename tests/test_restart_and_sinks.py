"""Restart safety and idempotence of staging, ingest, publishing and the CSV
sink, each in a fresh temporary folder."""

from __future__ import annotations

import os
import shutil
from datetime import datetime

import pytest

from faresight.jobs import _inputs
from faresight.operators.prepare import stage_table, tip_input
from faresight.plans.pipeline import RunLayout, refresh_all_reports
from faresight.sinks.csv import csv_lines, write_sorted_csv
from faresight.sinks.store import VersionedStore, replace_keys, upsert
from faresight.sources.trips import (TripSchemaError, ingest_monthly_trips, monthly_sources, read_merged_trips,
                                     read_trips)
from helpers import trips


def test_stage_reuses_complete_copy_and_rebuilds_partial(spark, tmp_dir):
    path = os.path.join(tmp_dir, "staged")
    first = trips(spark, {"tip_amount": 1.0}, {"tip_amount": 2.0})
    assert stage_table(spark, first, path).count() == 2
    other = trips(spark, {"tip_amount": 3.0})
    assert stage_table(spark, other, path).count() == 2          # complete copy reused
    assert stage_table(spark, other, path, force=True).count() == 1  # forced rebuild
    os.remove(os.path.join(path, "_SUCCESS"))                   # simulate a stopped write
    assert stage_table(spark, first, path).count() == 2          # partial copy rebuilt


def test_ingest_is_idempotent_and_rejects_bad_files_before_writing(spark, small_dir, tmp_dir):
    sources = monthly_sources(small_dir)
    target = os.path.join(tmp_dir, "merged")
    expected = read_trips(spark, sources).count()
    assert ingest_monthly_trips(spark, sources, target).count() == expected
    assert ingest_monthly_trips(spark, sources, target).count() == expected   # rerun never doubles
    shutil.rmtree(os.path.join(target, "source_table=yellow_2022_01"))       # a lost partition
    assert ingest_monthly_trips(spark, sources, target).count() == expected   # restart completes it

    bad = os.path.join(tmp_dir, "yellow_2022_03.parquet")
    spark.read.parquet(sources["yellow_2022_02"]).drop("tip_amount").write.parquet(bad)
    target2 = os.path.join(tmp_dir, "merged2")
    with pytest.raises(TripSchemaError):
        ingest_monthly_trips(spark, {**sources, "yellow_2022_03": bad}, target2)
    assert read_merged_trips(spark, target2).count() == 0


def test_reconciled_schema_across_files(spark, small_dir):
    df = read_trips(spark, monthly_sources(small_dir))
    types = dict(df.dtypes)
    assert types["passenger_count"] == "double" and types["airport_fee"] == "double"
    assert types["tpep_pickup_datetime"] == "timestamp_ntz"
    assert len(df.columns) == 19


def _records(spark, rows):
    return spark.createDataFrame(rows, "hash_key string, field string, value string")


def test_upsert_keeps_unpublished_fields_and_replace_drops_them(spark):
    store = _records(spark, [("k", "a", "1"), ("k", "b", "2"), ("other", "x", "9")])
    new = _records(spark, [("k", "a", "10")])
    up = {(r[0], r[1]): r[2] for r in upsert(store, new).collect()}
    assert up == {("k", "a"): "10", ("k", "b"): "2", ("other", "x"): "9"}
    again = {(r[0], r[1]): r[2] for r in upsert(upsert(store, new), new).collect()}
    assert again == up
    rep = {(r[0], r[1]): r[2] for r in replace_keys(store, new).collect()}
    assert rep == {("k", "a"): "10", ("other", "x"): "9"}


def test_versioned_store_publish_steps_are_not_repeated(spark, tmp_dir):
    store = VersionedStore(spark, os.path.join(tmp_dir, "store"))
    store.initialise(_records(spark, [("k", "a", "1")]))
    store.publish_step(_records(spark, [("k", "b", "2")]), 1)
    store.publish_step(_records(spark, [("k", "b", "3")]), 1)   # a restart finds step 1 done
    assert store.versions() == [0, 1]
    assert {(r[1], r[2]) for r in store.read().collect()} == {("a", "1"), ("b", "2")}


def test_csv_sink_writes_one_sorted_file_with_header(spark, tmp_dir):
    # made-up report rows for the test, one with characters that need quoting
    df = spark.createDataFrame([(2, " b ;x", None), (1, 'q"t', 1.5)], "k int, text string, v double")
    path = os.path.join(tmp_dir, "out")
    write_sorted_csv(df, path, ["k"])
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1
    lines = [r["line"] for r in csv_lines(spark, path).orderBy("line_no").collect()]
    assert lines == ["k;text;v", '1;"q\\"t";1.5', '2;"b ;x";']


def test_refresh_all_reports_rerun_changes_nothing(spark, small_dir, tmp_dir):
    layout = RunLayout(os.path.join(tmp_dir, "run"))
    args = (_inputs.trip_sources(small_dir), _inputs.zone_lookup(spark, small_dir),
            _inputs.store_snapshot(spark, small_dir))
    first = sorted(tuple(r) for r in refresh_all_reports(spark, layout, *args).collect())
    store_after = sorted(tuple(r) for r in VersionedStore(spark, layout.store).read().collect())
    second = sorted(tuple(r) for r in refresh_all_reports(spark, layout, *args).collect())
    assert first == second
    assert sorted(tuple(r) for r in VersionedStore(spark, layout.store).read().collect()) == store_after
    by_report = {r[0]: r for r in first}
    monthly_rows = read_csv_rows(spark, layout.csv("monthly"))
    assert by_report["monthly"][1] == monthly_rows


def read_csv_rows(spark, path: str) -> int:
    return csv_lines(spark, path).count() - 1


def test_stage_tip_input_holds_exactly_the_filtered_rows(spark, small_dir, tmp_dir):
    staged = stage_table(spark, tip_input(read_trips(spark, monthly_sources(small_dir))),
                         os.path.join(tmp_dir, "tip"))
    rows = staged.collect()
    assert all(r["payment_type"] == 1 for r in rows)
    assert all(datetime(2021, 12, 1) <= r["tpep_dropoff_datetime"] < datetime(2022, 3, 1) for r in rows)
    assert staged.columns == ["tpep_dropoff_datetime", "tip_amount", "tolls_amount", "total_amount", "payment_type"]


def test_publish_with_client_sends_every_record_with_prefix(spark, tmp_dir):
    from faresight.sinks.records import with_key_prefix
    from faresight.sinks.store import publish_with_client

    folder = tmp_dir

    class FileClient:
        """A made-up key-value client for the test: appends each HSET to a
        file of its own, so the executors' writes can be read back.  Defined
        here so it travels to the executors by value."""

        def __init__(self):
            import uuid
            self.handle = open(os.path.join(folder, f"client-{uuid.uuid4().hex}.tsv"), "w")

        def hset(self, key, field, value):
            self.handle.write(f"{key}\t{field}\t{value}\n")

        def close(self):
            self.handle.close()

    records = _records(spark, [("2021/12", "count", "3"), ("2021/12", "avg_ratio", "0.1"), ("d", "x", "y")])
    publish_with_client(records.repartition(2), FileClient, key_prefix="taxi:")
    sent = set()
    for name in os.listdir(folder):
        with open(os.path.join(folder, name)) as f:
            sent |= {tuple(line.rstrip("\n").split("\t")) for line in f}
    assert sent == {("taxi:2021/12", "count", "3"), ("taxi:2021/12", "avg_ratio", "0.1"), ("taxi:d", "x", "y")}
    assert {r["hash_key"] for r in with_key_prefix(records, "p:").collect()} == {"p:2021/12", "p:d"}

"""Streams of arriving monthly files: files land in two waves, the queries
are restarted from their checkpoints in between, and the final state equals
the batch result.  One landed file lacks a report column and is rejected."""

from __future__ import annotations

import os
import shutil
import time

import pytest

from faresight.jobs import _inputs, streams
from faresight.operators import aggregates as agg
from faresight.operators.prepare import destination_input, hourly_input, tip_input
from faresight.plans import daily
from faresight.sources.trips import monthly_sources, read_merged_trips, read_trips
from faresight.streaming import ingest
from faresight.streaming import reports as rs


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _close_rows(a, b):
    assert len(a) == len(b)
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= 1e-9 * max(1.0, abs(y)), (ra, rb)
            else:
                assert x == y, (ra, rb)


def test_streams_resume_and_match_batch(spark, small_dir, tmp_dir):
    sources = monthly_sources(small_dir)
    landing = os.path.join(tmp_dir, "landing")
    os.makedirs(landing)
    merged = os.path.join(tmp_dir, "merged")
    rejected = os.path.join(tmp_dir, "rejected")
    names = sorted(sources)

    def land(name):
        shutil.copy(sources[name], os.path.join(landing, f"{name}.parquet"))

    def run_ingest():
        q = ingest.start_ingest_stream(spark, os.path.join(landing, "*.parquet"), merged, rejected,
                                       os.path.join(tmp_dir, "ck", "ingest"))
        q.awaitTermination()

    monthly = rs.VersionedTable(spark, os.path.join(tmp_dir, "monthly"), rs.MONTHLY_SCHEMA)
    lookup = _inputs.zone_lookup(spark, small_dir)
    stats = rs.VersionedTable(spark, os.path.join(tmp_dir, "stats"), rs.DAY_STATS_SCHEMA)
    top = rs.VersionedTable(spark, os.path.join(tmp_dir, "top"), rs.TOP_SCHEMA)

    def run_reports():
        stream = ingest.merged_trip_stream(spark, merged, files_per_trigger=1)
        q1 = rs.start_monthly_tip_ratio(stream, monthly, os.path.join(tmp_dir, "ck", "monthly"))
        q1.awaitTermination()
        stream = ingest.merged_trip_stream(spark, merged, files_per_trigger=1)
        q2 = rs.start_daily_top_destinations(stream, lookup, stats, top, os.path.join(tmp_dir, "ck", "daily"))
        q2.awaitTermination()

    # first wave: the last month arrives first
    land(names[2])
    run_ingest()
    run_reports()
    # second wave, after a restart from the same checkpoints, plus a broken file
    for name in names[:2]:
        land(name)
    broken = os.path.join(landing, "yellow_2022_03.parquet")
    spark.read.parquet(sources[names[0]]).drop("fare_amount").write.parquet(os.path.join(tmp_dir, "broken"))
    part = [f for f in os.listdir(os.path.join(tmp_dir, "broken")) if f.endswith(".parquet")][0]
    shutil.copy(os.path.join(tmp_dir, "broken", part), broken)
    run_ingest()
    run_ingest()   # nothing new: no file is appended twice
    run_reports()

    batch_trips = read_trips(spark, sources)
    assert read_merged_trips(spark, merged).count() == batch_trips.count()
    assert _rows(read_merged_trips(spark, merged).exceptAll(batch_trips)) == []
    assert [r["source_table"] for r in ingest.rejected_files(spark, rejected).collect()] == ["yellow_2022_03"]

    _close_rows(_rows(monthly.read()), _rows(agg.monthly_ratio(tip_input(batch_trips))))
    assert len(monthly.versions()) <= 2 + 1   # own old versions are pruned; one may remain from the first run
    expected_top = daily.top_destinations_per_day(destination_input(batch_trips), lookup)
    _close_rows(_rows(top.read()), _rows(expected_top))


def test_old_equal_and_spaced_file_names_all_arrive(spark, small_dir, tmp_path):
    """A file with an old timestamp, two files of one name and a path with a
    space are each ingested once."""
    landing, target = tmp_path / "land ing", str(tmp_path / "merged")
    rejected, checkpoint = str(tmp_path / "rejected"), str(tmp_path / "checkpoint")
    expected = 0
    for age_days, month in ((0, "2022_02"), (30, "2021_12"), (2, "2022_01")):
        folder = landing / month
        folder.mkdir(parents=True)
        file = folder / "part-0.parquet"
        shutil.copyfile(f"{small_dir}/yellow_{month}.parquet", file)
        then = time.time() - age_days * 86400
        os.utime(file, (then, then))
        expected += spark.read.parquet(str(file)).count()
        query = ingest.start_ingest_stream(spark, f"{landing}/*", target, rejected, checkpoint)
        query.awaitTermination()
        assert query.exception() is None
    assert ingest.read_merged_trips(spark, target).count() == expected


def _months_in_parts(spark, source, folder, parts):
    """Each monthly file as a folder of several files."""
    for name, path in monthly_sources(source).items():
        spark.read.parquet(path).repartition(parts).write.parquet(f"{folder}/{name}.parquet")


def _batches(checkpoint):
    return len([f for f in os.listdir(os.path.join(checkpoint, "commits")) if f.isdigit()])


def test_months_of_many_files_are_ingested_together(spark, small_dir, tmp_dir):
    landing, merged, checkpoint = (os.path.join(tmp_dir, d) for d in ("landing", "merged", "checkpoint"))
    _months_in_parts(spark, small_dir, landing, 4)
    spark.range(3).write.parquet(f"{landing}/yellow_2022_03.parquet")   # no trips, so it is rejected
    rejected = os.path.join(tmp_dir, "rejected")
    ingest.start_ingest_stream(spark, f"{landing}/yellow_*.parquet", merged, rejected, checkpoint).awaitTermination()
    batch_trips = read_trips(spark, monthly_sources(small_dir))
    assert _batches(checkpoint) == 1
    assert read_merged_trips(spark, merged).count() == batch_trips.count()
    assert read_merged_trips(spark, merged).exceptAll(batch_trips).isEmpty()
    assert {"yellow_2022_03" in r["path"] for r in ingest.rejected_files(spark, rejected).collect()} == {True}


@pytest.mark.parametrize(("job", "checkpoint"), [
    (streams.stream_daily_top_destinations, "daily"),
    (streams.stream_hour_zone_shares, "shares"),
    (streams.stream_hourly_activity, "hourly"),
    (streams.stream_publish_reports, "publish"),
    (streams.stream_monthly_tip_ratio, "monthly"),
])
def test_report_streams_read_many_files_in_a_few_steps(spark, small_dir, tmp_dir, job, checkpoint):
    """Each step updates the results, and their number doesn't grow with the files."""
    landing = os.path.join(tmp_dir, "landing")
    _months_in_parts(spark, small_dir, landing, 4)
    for table in ("taxi_zones", "serving_store"):
        os.symlink(f"{small_dir}/{table}.parquet", f"{landing}/{table}.parquet")
    spark.conf.set(_inputs.RUN_DIR, f"{tmp_dir}/runs")
    try:
        found = job(spark, landing)
        assert not found.isEmpty()
    finally:
        spark.conf.unset(_inputs.RUN_DIR)
    assert _batches(f"{tmp_dir}/runs/{job.__name__}/checkpoints/{checkpoint}") == 3


def _merged(spark, source, folder):
    """The monthly files of ``source`` in a merged table; returns the table and the ingest's query."""
    merged = f"{folder}/merged"
    query = ingest.start_ingest_stream(spark, f"{source}/yellow_*.parquet", merged, f"{folder}/rejected", f"{folder}/ck/ingest")
    query.awaitTermination()
    return merged, query


def test_zone_shares_take_few_jobs_and_files_a_step(spark, small_dir, tmp_dir):
    merged, _ = _merged(spark, small_dir, tmp_dir)
    counts = rs.VersionedTable(spark, f"{tmp_dir}/counts", rs.ZONE_COUNT_SCHEMA)
    shares = rs.VersionedTable(spark, f"{tmp_dir}/shares", rs.SHARE_SCHEMA)
    trips = ingest.merged_trip_stream(spark, merged, files_per_trigger=1)
    query = rs.start_hour_zone_shares(trips, counts, shares, f"{tmp_dir}/ck/shares")
    query.awaitTermination()
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId))) <= 3 * 8
    assert len(counts.read().inputFiles()) == len(shares.read().inputFiles()) == 1
    expected = agg.zone_shares(agg.hour_zone_counts(hourly_input(read_trips(spark, monthly_sources(small_dir)))))
    _close_rows(_rows(shares.read()), _rows(expected.select("hour", "PULocationID", "share")))


def test_a_batch_is_computed_before_it_is_read(spark, small_dir, tmp_dir):
    """Reads that run side by side would each compute it, on different executors."""
    merged, _ = _merged(spark, small_dir, tmp_dir)
    held = []

    def handler(batch, epoch_id):
        held.extend(i.numCachedPartitions() == i.numPartitions() for i in spark.sparkContext._jsc.sc().getRDDStorageInfo())

    hours = agg.hourly_summary(hourly_input(ingest.merged_trip_stream(spark, merged)))
    rs._run(hours, handler, f"{tmp_dir}/ck/hourly", available_now=True).awaitTermination()
    assert held and all(held)


def test_arrivals_cost_a_row_per_file(spark, small_dir, tmp_dir):
    """The ingest learns which files arrived without reading their trips."""
    _, query = _merged(spark, small_dir, tmp_dir)
    assert sum(p["numInputRows"] for p in query.recentProgress) == 3

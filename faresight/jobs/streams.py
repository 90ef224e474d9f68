"""Streaming jobs: the monthly files of a folder are consumed as a stream of
arriving files (in any order), first into the merged trip table, then, in a
few micro-batches, by each report stream.  Both run with an ``availableNow``
trigger here, so a job processes what has arrived and stops; the returned
DataFrame is the final state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faresight.config import MONTHLY_TABLE_PREFIX
from faresight.jobs import _inputs
from faresight.plans.pipeline import RunLayout
from faresight.sinks.store import VersionedStore
from faresight.sources.trips import read_merged_trips
from faresight.streaming import ingest
from faresight.streaming import reports as rs


def landing_pattern(folder: str) -> str:
    return f"{folder.rstrip('/')}/{MONTHLY_TABLE_PREFIX}_*.parquet"


def _ingest(spark: SparkSession, folder: str, layout: RunLayout) -> None:
    query = ingest.start_ingest_stream(spark, landing_pattern(folder), layout.merged, f"{layout.root}/rejected",
                                       f"{layout.root}/checkpoints/ingest")
    query.awaitTermination()


def stream_ingest_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Append each arriving monthly file to the merged trip table once."""
    layout = _inputs.run_layout(spark, "stream_ingest_trips")
    _ingest(spark, folder, layout)
    return read_merged_trips(spark, layout.merged)


def _report_stream(spark: SparkSession, folder: str, job: str, start) -> DataFrame:
    layout = _inputs.run_layout(spark, job)
    _ingest(spark, folder, layout)
    trips = ingest.merged_trip_stream(spark, layout.merged, files_per_trigger=ingest.files_per_step(spark, layout.merged))
    result = start(layout, trips)
    result[0].awaitTermination()
    return result[1].read()


def stream_monthly_tip_ratio(spark: SparkSession, folder: str) -> DataFrame:
    def start(layout, trips):
        table = rs.VersionedTable(spark, f"{layout.root}/monthly_tip_ratio", rs.MONTHLY_SCHEMA)
        return rs.start_monthly_tip_ratio(trips, table, f"{layout.root}/checkpoints/monthly"), table
    return _report_stream(spark, folder, "stream_monthly_tip_ratio", start)


def stream_hourly_activity(spark: SparkSession, folder: str) -> DataFrame:
    def start(layout, trips):
        table = rs.VersionedTable(spark, f"{layout.root}/hourly_activity", rs.HOURLY_SCHEMA)
        return rs.start_hourly_activity(trips, table, f"{layout.root}/checkpoints/hourly"), table
    return _report_stream(spark, folder, "stream_hourly_activity", start)


def stream_hour_zone_shares(spark: SparkSession, folder: str) -> DataFrame:
    def start(layout, trips):
        counts = rs.VersionedTable(spark, f"{layout.root}/hour_zone_counts", rs.ZONE_COUNT_SCHEMA)
        shares = rs.VersionedTable(spark, f"{layout.root}/hour_zone_shares", rs.SHARE_SCHEMA)
        return rs.start_hour_zone_shares(trips, counts, shares, f"{layout.root}/checkpoints/shares"), shares
    return _report_stream(spark, folder, "stream_hour_zone_shares", start)


def stream_daily_top_destinations(spark: SparkSession, folder: str) -> DataFrame:
    lookup = _inputs.zone_lookup(spark, folder)

    def start(layout, trips):
        stats = rs.VersionedTable(spark, f"{layout.root}/day_zone_stats", rs.DAY_STATS_SCHEMA)
        top = rs.VersionedTable(spark, f"{layout.root}/top_destinations", rs.TOP_SCHEMA)
        return rs.start_daily_top_destinations(trips, lookup, stats, top, f"{layout.root}/checkpoints/daily"), top
    return _report_stream(spark, folder, "stream_daily_top_destinations", start)


def stream_publish_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all three reports while trips stream in; returns the store afterwards."""
    lookup, snapshot = _inputs.zone_lookup(spark, folder), _inputs.store_snapshot(spark, folder)

    def start(layout, trips):
        store = VersionedStore(spark, layout.store)
        return rs.start_published_reports(trips, lookup, layout.root, snapshot, store, f"{layout.root}/checkpoints/publish"), store
    return _report_stream(spark, folder, "stream_publish_reports", start)

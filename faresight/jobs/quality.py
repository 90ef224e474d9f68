"""Jobs that profile and clean the raw feed, and sketch-based estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faresight.jobs import _inputs
from faresight.operators import approx, quality
from faresight.operators.prepare import destination_input, hourly_input, stage_table
from faresight.sources.trips import TRIP_COLUMN_NAMES


def quarantine_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean table and the quarantine (one row per trip and failed
    check), each straight from the feed; returns the quarantine."""
    layout = _inputs.run_layout(spark, "quarantine_trips")
    checked = quality.with_failed_checks(_inputs.trips(spark, folder, with_source=True))
    clean, quarantined = quality.split_checked(checked)
    stage_table(spark, clean.select(*TRIP_COLUMN_NAMES), f"{layout.root}/clean_trips")
    return stage_table(spark, quarantined, f"{layout.root}/quarantine")


def trip_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    sources = _inputs.trip_sources(folder)
    return quality.quality_summary(_inputs.trips(spark, folder, with_source=True), sources)


def repeated_trip_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repeated_rows(_inputs.trips(spark, folder))


def late_trip_rows(spark: SparkSession, folder: str) -> DataFrame:
    sources = _inputs.trip_sources(folder)
    return quality.late_rows(_inputs.trips(spark, folder, with_source=True), sources)


def distinct_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Write the merged trips with exact repeats removed, one copy each."""
    layout = _inputs.run_layout(spark, "distinct_trips")
    return stage_table(spark, quality.distinct_rows(_inputs.trips(spark, folder)), f"{layout.root}/distinct_trips")


def approx_hourly_active_zones(spark: SparkSession, folder: str) -> DataFrame:
    return approx.active_zones_per_hour(hourly_input(_inputs.trips(spark, folder)))


def approx_daily_top_destinations(spark: SparkSession, folder: str) -> DataFrame:
    return approx.top_destinations_estimate(destination_input(_inputs.trips(spark, folder)))


__all__ = ["quarantine_trips", "trip_quality_summary", "repeated_trip_rows", "late_trip_rows", "distinct_trips",
           "approx_hourly_active_zones", "approx_daily_top_destinations"]


def refiled_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips that were probably filed twice with small changes."""
    return quality.refiled_trips(_inputs.trips(spark, folder))

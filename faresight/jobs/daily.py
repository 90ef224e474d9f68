"""Jobs of the daily destinations report and its building blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faresight.config import Profile
from faresight.jobs import _inputs
from faresight.operators.aggregates import day_zone_stats as _day_zone_stats
from faresight.operators.prepare import destination_input, stage_table
from faresight.plans import daily as plan
from faresight.plans.pipeline import daily_spec, run_report
from faresight.sinks.store import VersionedStore
from faresight.sources.zones import attach_zone_labels


def _input(spark: SparkSession, folder: str) -> DataFrame:
    return destination_input(_inputs.trips(spark, folder))


def stage_destination_input(spark: SparkSession, folder: str) -> DataFrame:
    """Filter and narrow the trips to the daily report's input, staged once."""
    layout = _inputs.run_layout(spark, "stage_destination_input")
    return stage_table(spark, _input(spark, folder), layout.staged("destination_input"))


def day_zone_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _day_zone_stats(_input(spark, folder))


def ranked_destinations(spark: SparkSession, folder: str) -> DataFrame:
    return plan.ranked_destinations(_input(spark, folder))


def top_destinations_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return plan.top_destinations_per_day(_input(spark, folder), _inputs.zone_lookup(spark, folder))


def daily_destinations_wide(spark: SparkSession, folder: str) -> DataFrame:
    return plan.daily_destinations_wide(_input(spark, folder))


def daily_zone_stats_named(spark: SparkSession, folder: str) -> DataFrame:
    """Every destination of every day with its label and statistics."""
    lookup = _inputs.zone_lookup(spark, folder)
    stats = _day_zone_stats(_input(spark, folder))
    return attach_zone_labels(stats, lookup, "DOLocationID").select(
        "day", "DOLocationID", "label", "trips", "avg_passengers", "avg_fare", "stddev_pop_fare",
        "stddev_samp_fare")


def daily_destinations_report_table(spark: SparkSession, folder: str) -> DataFrame:
    """The daily report as a DataFrame, without writing anything."""
    return plan.daily_destinations_report(_input(spark, folder), _inputs.zone_lookup(spark, folder))


def _run(spark: SparkSession, folder: str, profile: Profile, job: str) -> DataFrame:
    layout = _inputs.run_layout(spark, job)
    store = VersionedStore(spark, layout.store)
    store.initialise(_inputs.store_snapshot(spark, folder))
    spec = daily_spec(_inputs.zone_lookup(spark, folder), profile)
    return run_report(spark, layout, spec, _inputs.trips(spark, folder), store=store, store_version=1).report


def daily_destinations_report(spark: SparkSession, folder: str) -> DataFrame:
    """The default daily report with its CSV file and serving records."""
    return _run(spark, folder, Profile.CORE, "daily_destinations_report")


def daily_destinations_report_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The sql-profile daily report with its CSV file and serving records."""
    return _run(spark, folder, Profile.SQL, "daily_destinations_report_sql")


def daily_destinations_report_spark_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The sql-profile report with its ranking stated in Spark SQL."""
    return plan.daily_destinations_report_sql(spark, _input(spark, folder), _inputs.zone_lookup(spark, folder))

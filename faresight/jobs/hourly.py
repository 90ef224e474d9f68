"""Jobs of the hourly activity report and its building blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.config import Profile
from faresight.jobs import _inputs
from faresight.operators import aggregates as agg
from faresight.operators.prepare import hourly_input, stage_table
from faresight.plans import hourly as plan
from faresight.plans.pipeline import hourly_spec, run_report
from faresight.sinks.store import VersionedStore
from faresight.sources.zones import attach_zone_labels


def _input(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_input(_inputs.trips(spark, folder))


def stage_hourly_input(spark: SparkSession, folder: str) -> DataFrame:
    """Filter and narrow the trips to the hourly report's input, staged once."""
    layout = _inputs.run_layout(spark, "stage_hourly_input")
    return stage_table(spark, _input(spark, folder), layout.staged("hourly_input"))


def hourly_tip_stats(spark: SparkSession, folder: str) -> DataFrame:
    return agg.hourly_tip_stats(_input(spark, folder))


def hour_zone_counts(spark: SparkSession, folder: str) -> DataFrame:
    return agg.hour_zone_counts(_input(spark, folder))


def hour_totals(spark: SparkSession, folder: str) -> DataFrame:
    return agg.hour_totals(_input(spark, folder))


def hour_payment_counts(spark: SparkSession, folder: str) -> DataFrame:
    return agg.hour_payment_counts(_input(spark, folder))


def hourly_payment_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour the most frequent payment type (lowest code on a tie) and its trips."""
    return agg.payment_mode(agg.hour_payment_counts(_input(spark, folder)))


def hour_zone_shares(spark: SparkSession, folder: str) -> DataFrame:
    return agg.zone_shares(agg.hour_zone_counts(_input(spark, folder))).select("hour", "PULocationID", "share")


def hourly_share_map(spark: SparkSession, folder: str) -> DataFrame:
    return plan.hourly_shares(_input(spark, folder))


def hourly_share_array(spark: SparkSession, folder: str) -> DataFrame:
    return plan.hourly_share_arrays(_input(spark, folder))


def hourly_share_packed(spark: SparkSession, folder: str) -> DataFrame:
    return plan.hourly_share_packed(_input(spark, folder))


def hourly_joined_long(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour and zone: the zone's share joined with the hour's tip
    statistics and payment mode; both sides are keyed by hour."""
    staged = _input(spark, folder)
    shares = agg.zone_shares(agg.hour_zone_counts(staged))
    summary = agg.hourly_summary(staged, Profile.CORE)
    return shares.join(summary.drop("trips"), "hour", "inner").select(
        "hour", "PULocationID", "zone_trips", "hour_trips", "share", "avg_tip",
        F.col("stddev_tip").alias("stddev_pop_tip"), "payment_type")


def hourly_pickup_shares_named(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour and zone: the zone's share with its display label."""
    lookup = _inputs.zone_lookup(spark, folder)
    shares = agg.zone_shares(agg.hour_zone_counts(_input(spark, folder)))
    return attach_zone_labels(shares, lookup, "PULocationID").select(
        "hour", "PULocationID", "label", F.col("zone_trips").alias("trips"), "share")


def hourly_activity_report_table(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly report as a DataFrame, without writing anything."""
    return plan.hourly_activity_report(_input(spark, folder), Profile.CORE)


def _run(spark: SparkSession, folder: str, profile: Profile, job: str) -> DataFrame:
    layout = _inputs.run_layout(spark, job)
    store = VersionedStore(spark, layout.store)
    store.initialise(_inputs.store_snapshot(spark, folder))
    return run_report(spark, layout, hourly_spec(profile), _inputs.trips(spark, folder), store=store,
                      store_version=1).report


def hourly_activity_report(spark: SparkSession, folder: str) -> DataFrame:
    """The default hourly report with its CSV file and serving records."""
    return _run(spark, folder, Profile.CORE, "hourly_activity_report")


def hourly_activity_report_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The sql-profile hourly report with its CSV file and serving records."""
    return _run(spark, folder, Profile.SQL, "hourly_activity_report_sql")

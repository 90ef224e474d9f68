"""Jobs of the monthly tip report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faresight.config import Profile
from faresight.jobs import _inputs
from faresight.operators.aggregates import monthly_ratio
from faresight.operators.prepare import stage_table, tip_input
from faresight.plans import monthly as plan
from faresight.plans.pipeline import monthly_spec, run_report
from faresight.sinks.store import VersionedStore

RATIO_COLUMNS = ["year", "month", "trips", "avg_ratio_core", "avg_ratio_sql", "zero_divisor_trips"]


def stage_tip_input(spark: SparkSession, folder: str) -> DataFrame:
    """Filter and narrow the trips to the tip report's input, staged once."""
    layout = _inputs.run_layout(spark, "stage_tip_input")
    return stage_table(spark, tip_input(_inputs.trips(spark, folder)), layout.staged("tip_input"))


def monthly_tip_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Unformatted monthly mean ratios under both profiles."""
    return monthly_ratio(tip_input(_inputs.trips(spark, folder))).select(*RATIO_COLUMNS)


def monthly_tip_ratio_by_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean ratios for every payment type, payment 0 included."""
    staged = tip_input(_inputs.trips(spark, folder), payment_types=None)
    return monthly_ratio(staged, extra_keys=("payment_type",)).select(
        "year", "month", "payment_type", "trips", "avg_ratio_core", "avg_ratio_sql")


def _run(spark: SparkSession, folder: str, profile: Profile, job: str) -> DataFrame:
    layout = _inputs.run_layout(spark, job)
    store = VersionedStore(spark, layout.store)
    store.initialise(_inputs.store_snapshot(spark, folder))
    run = run_report(spark, layout, monthly_spec(profile), _inputs.trips(spark, folder), store=store,
                     store_version=1)
    return run.report


def monthly_tip_report(spark: SparkSession, folder: str) -> DataFrame:
    """The default monthly report: staged input, one sorted CSV file and the
    monthly records upserted into the serving store."""
    return _run(spark, folder, Profile.CORE, "monthly_tip_report")


def monthly_tip_report_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The sql-profile monthly report, with its CSV file and records."""
    return _run(spark, folder, Profile.SQL, "monthly_tip_report_sql")


def monthly_tip_report_spark_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The sql-profile report stated as one Spark SQL query."""
    return plan.monthly_tip_report_sql(spark, tip_input(_inputs.trips(spark, folder)))

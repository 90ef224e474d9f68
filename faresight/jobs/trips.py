"""Jobs over the raw trips: calendar keys, tip ratios, ingest and schema checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.functions.keys import with_time_keys
from faresight.functions.ratio import tip_ratio_core, tip_ratio_sql
from faresight.jobs import _inputs
from faresight.sources import trips as trip_source
from faresight.sources.zones import attach_zone_labels
from faresight.sources.zones import validate_zone_lookup as zone_problems

TIME_KEY_COLUMNS = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "pickup_hour", "hour_label",
                    "hour_label_sql", "dropoff_year", "dropoff_month", "month_label", "dropoff_day"]


def trip_time_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip row with the calendar keys the reports group by."""
    return with_time_keys(_inputs.trips(spark, folder)).select(*TIME_KEY_COLUMNS)


def trip_tip_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Per trip with tip, tolls and total: the tip ratio under both profiles."""
    t = _inputs.trips(spark, folder)
    return (t.where(F.col("tip_amount").isNotNull() & F.col("tolls_amount").isNotNull()
                    & F.col("total_amount").isNotNull())
            .select("tip_amount", "tolls_amount", "total_amount",
                    tip_ratio_core().alias("ratio_core"), tip_ratio_sql().alias("ratio_sql")))


def ingest_monthly_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Check and reconcile the monthly files and write the merged trip table."""
    layout = _inputs.run_layout(spark, "ingest_monthly_trips")
    return trip_source.ingest_monthly_trips(spark, _inputs.trip_sources(folder), layout.merged)


def validate_trip_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Each monthly file's columns against the trip schema."""
    return trip_source.validate_trip_columns(spark, _inputs.trip_sources(folder))


def load_zone_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The zone lookup with numeric ids and display labels; fails on a repeated id."""
    return _inputs.zone_lookup(spark, folder).df


def validate_zone_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup rows the label join drops or that carry suspect text."""
    return zone_problems(_inputs.zone_table(spark, folder))


def trips_with_zone_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip with the display labels of its pickup and drop-off zones."""
    lookup = _inputs.zone_lookup(spark, folder)
    t = _inputs.trips(spark, folder)
    t = attach_zone_labels(t, lookup, "PULocationID", "pickup_label")
    return attach_zone_labels(t, lookup, "DOLocationID", "dropoff_label")

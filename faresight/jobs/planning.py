"""Jobs for planners and accountants: demand, routes and revenue."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from faresight.config import DEFAULT_PERIOD, StudyPeriod
from faresight.jobs import _inputs
from faresight.operators import activity, demand, fares, revenue

# The last month of the study is forecast from those before it.
FORECAST_FROM = datetime(2022, 2, 1)


def zone_hour_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Cabs that leave and reach each zone by the hour, and the balance over the day."""
    return demand.zone_hour_balance(_inputs.trips(spark, folder))


def forecast_zone_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast and actual pickups of every zone and hour of the last month."""
    return demand.forecast_zone_demand(_inputs.trips(spark, folder), StudyPeriod(DEFAULT_PERIOD.start, FORECAST_FROM),
                                       StudyPeriod(FORECAST_FROM, DEFAULT_PERIOD.end))


def monthly_vendor_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Each vendor's monthly revenue, its parts and what they leave unexplained."""
    return revenue.monthly_vendor_revenue(_inputs.trips(spark, folder))


def monthly_zone_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and typical duration, distance and fare of every route and month."""
    return revenue.monthly_zone_routes(_inputs.trips(spark, folder), _inputs.zone_lookup(spark, folder))


def expected_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Every fare of the last month beside what such a trip cost in the months before."""
    return fares.expected_fares(_inputs.trips(spark, folder), StudyPeriod(DEFAULT_PERIOD.start, FORECAST_FROM),
                                StudyPeriod(FORECAST_FROM, DEFAULT_PERIOD.end))


def trips_under_way(spark: SparkSession, folder: str) -> DataFrame:
    """Trips under way by minute and pickup zone."""
    return activity.trips_under_way(_inputs.trips(spark, folder))


def zone_busy_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Each zone's spells of unbroken demand."""
    return activity.zone_busy_spells(_inputs.trips(spark, folder))


def zone_cab_waits(spark: SparkSession, folder: str) -> DataFrame:
    """How long cabs wait in each zone for their next passenger, by day."""
    return activity.zone_cab_waits(_inputs.trips(spark, folder))


def activity_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, tips and revenue by hour, zone and payment type, with all subtotals."""
    return activity.activity_totals(_inputs.trips(spark, folder))

"""Zone demand: hourly balances of cabs and forecasts of pickups."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faresight.config import DEFAULT_PERIOD, StudyPeriod
from faresight.functions.keys import hour_start
from faresight.operators.prepare import filter_period

# Weeks of the city's weekly pattern that are mixed into each zone's own.
PATTERN_WEEKS = 4.0


def zone_hour_balance(trips: DataFrame, period: StudyPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Departures and arrivals per hour and zone, and their balance since midnight.

    A trip departs in its pickup hour and arrives in its drop-off hour; each
    side counts if it lies in the period.  Both are aggregated by themselves,
    so no trip is shuffled."""
    def side(ts: str, zone: str, departures: Column, arrivals: Column) -> DataFrame:
        return (filter_period(trips, ts, period).groupBy(hour_start(ts).alias("hour"), F.col(zone).alias("zone_id"))
                .agg(departures.alias("departures"), arrivals.alias("arrivals")))

    one, none = F.count(F.lit(1)), F.lit(0).cast("bigint")
    both = (side("tpep_pickup_datetime", "PULocationID", one, none)
            .unionByName(side("tpep_dropoff_datetime", "DOLocationID", none, one)))
    day = Window.partitionBy("zone_id", F.to_date("hour")).orderBy("hour")
    return (both.groupBy("hour", "zone_id").agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))
            .withColumn("net", F.col("arrivals") - F.col("departures"))
            .withColumn("day_balance", F.sum("net").over(day)))


def _slot(hour: Column | str) -> Column:
    """The hour of the week, from 0 on Monday at midnight."""
    return F.weekday(hour) * 24 + F.hour(hour)


def forecast_zone_demand(trips: DataFrame, learn: StudyPeriod, ahead: StudyPeriod) -> DataFrame:
    """Forecast every zone's pickups for each hour of ``ahead`` from those in ``learn``.

    The forecast is the zone's mean for that hour of the week, drawn towards its
    overall level times the weekly pattern of all zones: a quiet zone has too
    few trips to show a pattern of its own.  Both periods are whole days.
    Returns a row per hour and zone with a pickup in ``learn``: ``hour``,
    ``PULocationID``, ``forecast`` and ``actual``."""
    pickup = "tpep_pickup_datetime"
    days = Counter((learn.start + timedelta(days=d)).weekday() for d in range((learn.end - learn.start).days))
    seen = lambda slot: F.element_at(F.array(*[F.lit(float(days[d])) for d in range(7)]), (slot / 24).cast("int") + 1)
    past = (filter_period(trips, pickup, learn).where("PULocationID is not null")
            .groupBy("PULocationID", _slot(pickup).alias("slot")).agg(F.count(F.lit(1)).alias("trips")))
    levels = past.groupBy("PULocationID").agg(F.sum("trips").alias("zone_trips"))
    # One row for each of the 168 hours of a week.
    pattern = (past.groupBy("slot").agg(F.sum("trips").alias("slot_trips"))
               .withColumn("share", F.col("slot_trips") / F.sum("slot_trips").over(Window.partitionBy())).select("slot", "share"))

    hours = F.sequence(ahead.start_lit(), ahead.end_lit() - F.expr("interval 1 hour"), F.expr("interval 1 hour"))
    actual = (filter_period(trips, pickup, ahead).groupBy(hour_start(pickup).alias("hour"), "PULocationID")
              .agg(F.count(F.lit(1)).alias("actual")))
    expected = F.col("zone_trips") * F.coalesce("share", F.lit(0.0)) / F.greatest(seen(F.col("slot")), F.lit(1.0))
    forecast = (F.coalesce("trips", F.lit(0)) + PATTERN_WEEKS * expected) / (seen(F.col("slot")) + PATTERN_WEEKS)
    return (levels.withColumn("hour", F.explode(hours)).withColumn("slot", _slot("hour"))
            .join(F.broadcast(pattern), "slot", "left").join(past, ["PULocationID", "slot"], "left")
            .join(actual, ["hour", "PULocationID"], "left")
            .select("hour", "PULocationID", forecast.alias("forecast"), F.coalesce("actual", F.lit(0)).alias("actual")))

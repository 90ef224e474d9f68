"""What a trip usually costs, learned from past trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faresight.config import StudyPeriod
from faresight.functions.keys import wall_micros
from faresight.operators.prepare import filter_period

# Longer distances and durations are meter errors, and say nothing about a fare.
MOST_MILES = 100.0
MOST_MINUTES = 240.0

_SHOWN = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID", "trip_distance", "RatecodeID", "fare_amount"]


def _measured(trips: DataFrame) -> DataFrame:
    """Add ``miles`` and ``minutes``, 0 where the meter can't be right, and ``known``, which of them are right."""
    pickup, dropoff = "tpep_pickup_datetime", "tpep_dropoff_datetime"
    day = F.to_date(pickup)
    minutes = (wall_micros(dropoff, day) - wall_micros(pickup, day)) / 60_000_000
    right = lambda value, most: F.coalesce((value > 0) & (value <= most), F.lit(False))
    has_miles, has_minutes = right(F.col("trip_distance"), MOST_MILES), right(minutes, MOST_MINUTES)
    return (trips.withColumn("miles", F.when(has_miles, F.col("trip_distance")).otherwise(0.0))
            .withColumn("minutes", F.when(has_minutes, minutes).otherwise(0.0))
            .withColumn("known", has_miles.cast("int") * 2 + has_minutes.cast("int")))


def _fitted(rows: DataFrame, *keys: str) -> DataFrame:
    """For each group, the plane ``base + per_mile * miles + per_minute * minutes`` with the
    least squared error; a measure that doesn't vary gets no rate."""
    fare, x, y = "fare_amount", "miles", "minutes"
    sums = rows.groupBy(*keys).agg(
        F.avg(fare).alias("fare"), F.avg(x).alias("x"), F.avg(y).alias("y"), F.var_pop(x).alias("xx"), F.var_pop(y).alias("yy"),
        F.covar_pop(x, y).alias("xy"), F.covar_pop(x, fare).alias("xf"), F.covar_pop(y, fare).alias("yf"))
    c = F.col
    det = c("xx") * c("yy") - c("xy") * c("xy")
    plane = det > 1e-9 * c("xx") * c("yy")

    def rate(own: str, other: str, with_own: str, with_other: str) -> Column:
        alone = F.when(c(own) > 0, F.try_divide(c(with_own), c(own))).otherwise(0.0)
        return F.when(plane, F.try_divide(c(with_own) * c(other) - c(with_other) * c("xy"), det)).otherwise(alone)

    return (sums.withColumn("per_mile", rate("xx", "yy", "xf", "yf")).withColumn("per_minute", rate("yy", "xx", "yf", "xf"))
            .select(*keys, F.struct((c("fare") - c("per_mile") * c("x") - c("per_minute") * c("y")).alias("base"), "per_mile", "per_minute").alias("tariff")))


def expected_fares(trips: DataFrame, learn: StudyPeriod, ahead: StudyPeriod) -> DataFrame:
    """Every trip picked up in ``ahead`` with ``expected_fare``, what such a trip cost in ``learn``.

    Fares follow a tariff by distance and duration, so one is fitted for each rate code,
    and for each set of measures that can be trusted.  Codes that are new have the
    tariff of all codes.  Amounts in ``ahead`` are never looked at."""
    pickup = "tpep_pickup_datetime"
    past = _measured(filter_period(trips, pickup, learn).where("fare_amount > 0"))
    # A row for each rate code and set of measures, and at most five more.
    by_code = _fitted(past, "RatecodeID", "known").select(F.col("RatecodeID").alias("code"), "known", F.col("tariff").alias("own"))
    by_known = _fitted(past, "known").withColumnRenamed("tariff", "common")
    every = _fitted(past).withColumnRenamed("tariff", "any")
    now = _measured(filter_period(trips, pickup, ahead)).alias("now")
    priced = (now.join(F.broadcast(by_code.alias("c")), F.col("now.RatecodeID").eqNullSafe(F.col("c.code")) & (F.col("now.known") == F.col("c.known")), "left")
              .drop(F.col("c.known")).join(F.broadcast(by_known), "known", "left").join(F.broadcast(every), F.lit(True), "left")
              .withColumn("tariff", F.coalesce("own", "common", "any")))
    fare = F.col("tariff.base") + F.col("tariff.per_mile") * F.col("miles") + F.col("tariff.per_minute") * F.col("minutes")
    return priced.select(*_SHOWN, F.greatest(F.coalesce(fare, F.lit(0.0)), F.lit(0.0)).alias("expected_fare"))

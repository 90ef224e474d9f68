"""Grouped statistics behind the three reports.

Every aggregate here is a Spark built-in with partial aggregation: each task
folds its rows into per-key buffers before the shuffle, so a hot key (one
pickup zone can hold a tenth of all trips) costs one buffer per task, not one
shuffled row per trip.  Standard deviations use Spark's merged central
moments, which stay exact for equal values (no NaN, 0 for one value).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faresight.config import Profile
from faresight.functions.keys import day_of, hour_start
from faresight.functions.ratio import ratio_divisor, tip_ratio_core, tip_ratio_sql


def _trips() -> Column:
    return F.count(F.lit(1)).alias("trips")


# ---------------------------------------------------------------------------
# monthly tip ratio


def monthly_ratio(tip_input: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Per drop-off year and month: trips, mean ratio under both profiles and
    the trips whose divisor is 0.

    ``avg`` of the core ratio is infinite when any ratio is, NaN when both
    infinities occur; ``avg`` of the sql ratio skips NULLs and is NULL when
    every divisor was 0."""
    dropoff = F.col("tpep_dropoff_datetime")
    return (tip_input
            .groupBy(F.year(dropoff).alias("year"), F.month(dropoff).alias("month"), *extra_keys)
            .agg(_trips(),
                 F.avg(tip_ratio_core()).alias("avg_ratio_core"),
                 F.avg(tip_ratio_sql()).alias("avg_ratio_sql"),
                 F.count_if(ratio_divisor() == 0).alias("zero_divisor_trips")))


def monthly_ratio_profile(tip_input: DataFrame, profile: Profile) -> DataFrame:
    """``(year, month, avg_ratio, trips)`` under one profile."""
    ratio = tip_ratio_core() if profile == Profile.CORE else tip_ratio_sql()
    dropoff = F.col("tpep_dropoff_datetime")
    return (tip_input
            .groupBy(F.year(dropoff).alias("year"), F.month(dropoff).alias("month"))
            .agg(F.avg(ratio).alias("avg_ratio"), _trips()))


# ---------------------------------------------------------------------------
# hourly activity


def with_pickup_hour(hourly_input: DataFrame) -> DataFrame:
    return hourly_input.withColumn("hour", hour_start("tpep_pickup_datetime"))


def hourly_tip_stats(hourly_input: DataFrame) -> DataFrame:
    """Per pickup hour: trips, mean tip, population and sample deviations."""
    return (with_pickup_hour(hourly_input).groupBy("hour")
            .agg(_trips(),
                 F.avg("tip_amount").alias("avg_tip"),
                 F.stddev_pop("tip_amount").alias("stddev_pop_tip"),
                 F.stddev_samp("tip_amount").alias("stddev_samp_tip")))


def hour_zone_counts(hourly_input: DataFrame) -> DataFrame:
    """Trips per pickup hour and pickup zone; zones without trips give no row."""
    return with_pickup_hour(hourly_input).groupBy("hour", "PULocationID").agg(_trips())


def hour_totals(hourly_input: DataFrame) -> DataFrame:
    """Trips per pickup hour; no gap filling."""
    return with_pickup_hour(hourly_input).groupBy("hour").agg(_trips())


def hour_payment_counts(hourly_input: DataFrame) -> DataFrame:
    """Trips per pickup hour and payment type."""
    return with_pickup_hour(hourly_input).groupBy("hour", "payment_type").agg(_trips())


def payment_mode(payment_counts: DataFrame, key: str = "hour") -> DataFrame:
    """Per ``key``, the payment type with the most trips, the lowest code on a
    tie, and its count: one arg-max aggregate over at most six rows per key."""
    best = F.max(F.struct(F.col("trips"), F.negative(F.col("payment_type")).alias("neg_code")))
    return (payment_counts.groupBy(key).agg(best.alias("_best"))
            .select(key, F.negative(F.col("_best.neg_code")).alias("payment_type"),
                    F.col("_best.trips").alias("trips")))


def hourly_summary(hourly_input: DataFrame, profile: Profile = Profile.CORE) -> DataFrame:
    """Per pickup hour: trips, mean tip, the profile's deviation and the
    payment mode in one pass over the trips.

    ``mode(payment_type, true)`` returns the lowest code on a tie; its buffer
    is a map of at most six codes, merged like any partial aggregate."""
    stddev = F.stddev_pop if profile == Profile.CORE else F.stddev_samp
    return (with_pickup_hour(hourly_input).groupBy("hour")
            .agg(_trips(),
                 F.avg("tip_amount").alias("avg_tip"),
                 stddev("tip_amount").alias("stddev_tip"),
                 F.mode("payment_type", True).alias("payment_type")))


def zone_shares(zone_counts: DataFrame) -> DataFrame:
    """Each zone's fraction of its hour's trips.

    The hour total is gathered with the zones in one bounded aggregate per
    hour (at most one entry per zone id), so no window or join is needed."""
    per_hour = (zone_counts.groupBy("hour")
                .agg(F.collect_list(F.struct("PULocationID", "trips")).alias("zones"),
                     F.sum("trips").alias("hour_trips")))
    return (per_hour
            .select("hour", "hour_trips", F.inline("zones"))
            .select("hour", "PULocationID", F.col("trips").alias("zone_trips"), "hour_trips",
                    (F.col("trips") / F.col("hour_trips")).alias("share")))


def share_maps(zone_counts: DataFrame) -> DataFrame:
    """Per hour, ``map<zone, share>`` holding exactly the zones with trips."""
    per_hour = (zone_counts.groupBy("hour")
                .agg(F.collect_list(F.struct("PULocationID", "trips")).alias("zones"),
                     F.sum("trips").alias("hour_trips")))
    return per_hour.select(
        "hour",
        F.map_from_entries(F.transform(
            "zones", lambda z: F.struct(z["PULocationID"], z["trips"] / F.col("hour_trips")))).alias("shares"))


# ---------------------------------------------------------------------------
# daily destinations


def day_zone_stats(destination_input: DataFrame) -> DataFrame:
    """Per drop-off day and destination: trips, mean passengers, mean fare and
    both fare deviations (population 0 and sample NULL for one trip)."""
    return (destination_input
            .groupBy(day_of("tpep_dropoff_datetime").alias("day"), "DOLocationID")
            .agg(_trips(),
                 F.avg("passenger_count").alias("avg_passengers"),
                 F.avg("fare_amount").alias("avg_fare"),
                 F.stddev_pop("fare_amount").alias("stddev_pop_fare"),
                 F.stddev_samp("fare_amount").alias("stddev_samp_fare")))

"""Monthly revenue by vendor and monthly routes between zones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faresight.config import DEFAULT_PERIOD, StudyPeriod
from faresight.operators.prepare import filter_period
from faresight.sources.zones import ZoneLookup, attach_zone_labels

MONEY = "decimal(18,2)"
OTHER_CHARGES = ("extra", "mta_tax", "improvement_surcharge", "congestion_surcharge", "airport_fee")


def _month(trips: DataFrame, period: StudyPeriod) -> tuple[DataFrame, list[Column]]:
    dropoff = "tpep_dropoff_datetime"
    return filter_period(trips, dropoff, period), [F.year(dropoff).alias("year"), F.month(dropoff).alias("month")]


def monthly_vendor_revenue(trips: DataFrame, period: StudyPeriod = DEFAULT_PERIOD) -> DataFrame:
    """The revenue of each drop-off month and vendor, split into its parts.

    Amounts are summed as exact cents.  ``unexplained`` is what the parts leave
    of the total charged, ``mismatched_trips`` the trips whose own parts don't
    add up.  Trips without a total count only in ``trips`` and ``null_totals``."""
    rows, month = _month(trips, period)
    cents = lambda name: F.coalesce(F.col(name).cast(MONEY), F.lit(0).cast(MONEY))
    total = lambda amount: F.coalesce(F.sum(F.when(F.col("charged").isNotNull(), amount)), F.lit(0)).cast(MONEY)
    other = sum((cents(c) for c in OTHER_CHARGES[1:]), cents(OTHER_CHARGES[0]))
    parts = F.col("fares") + F.col("tips") + F.col("tolls") + F.col("other_charges")
    amounts = ["charged", "fares", "tips", "tolls", "other_charges"]
    return (rows.select(*month, "VendorID", F.col("total_amount").cast(MONEY).alias("charged"), cents("fare_amount").alias("fares"),
                        cents("tip_amount").alias("tips"), cents("tolls_amount").alias("tolls"), other.alias("other_charges"))
            .withColumn("mismatch", F.col("charged") != parts)
            .groupBy("year", "month", "VendorID")
            .agg(F.count(F.lit(1)).alias("trips"), F.count_if(F.col("charged").isNull()).alias("null_totals"),
                 *[total(F.col(a)).alias(a) for a in amounts], F.count_if("mismatch").alias("mismatched_trips"))
            .select("year", "month", "VendorID", "trips", "null_totals", *amounts,
                    (F.col("charged") - parts).cast(MONEY).alias("unexplained"), "mismatched_trips"))


def _minutes(start: str, end: str) -> Column:
    """Wall-clock minutes between two times, whatever the session's time zone."""
    second = lambda ts: F.date_part(F.lit("SECOND"), F.col(ts)).cast("double")
    whole = (F.date_diff(end, start) * 86_400 + (F.hour(end) - F.hour(start)) * 3_600
             + (F.minute(end) - F.minute(start)) * 60)
    return (whole + second(end) - second(start)) / 60


def monthly_zone_routes(trips: DataFrame, lookup: ZoneLookup, period: StudyPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Every route of each drop-off month with its trips and the exact medians of
    duration, distance and fare.

    Medians are folded before the shuffle into counts of distinct values (seconds,
    hundredths of a mile, cents), so a busy route costs no more than its range of
    values.  Zones that the lookup doesn't know keep their trips, without a label."""
    rows, month = _month(trips, period)
    routes = (rows.groupBy(*month, "PULocationID", "DOLocationID")
              .agg(F.count(F.lit(1)).alias("trips"),
                   F.median(_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime")).alias("median_minutes"),
                   F.median("trip_distance").alias("median_miles"), F.median("fare_amount").alias("median_fare")))
    routes = attach_zone_labels(routes, lookup, "PULocationID", "pickup_label")
    return attach_zone_labels(routes, lookup, "DOLocationID", "dropoff_label").select(
        "year", "month", "PULocationID", "DOLocationID", "pickup_label", "dropoff_label", "trips",
        "median_minutes", "median_miles", "median_fare")

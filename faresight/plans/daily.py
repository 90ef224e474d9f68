"""Daily destinations report: each drop-off day's five busiest destinations
with zone label, trips, mean passengers, mean fare and fare deviation.

Plan: one aggregate per (day, zone) over the staged input, a ``row_number``
window per day whose ``rank <= 5`` filter becomes a ``WindowGroupLimit``, a
broadcast join of the size-checked zone lookup, and a fold of each day's
ranked rows into one wide row.  The window's shuffle by day is the last one:
the broadcast join and the fold keep that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faresight.config import REPORT_DIGITS, TOP_DESTINATIONS, Profile
from faresight.functions.keys import day_label
from faresight.functions.text import format_decimal, integer_text
from faresight.operators.aggregates import day_zone_stats
from faresight.operators.ranking import rank_destinations, top_destinations
from faresight.operators.reshape import fold_ranked
from faresight.sources.zones import ZoneLookup, attach_zone_labels

# (text column, output prefix) in report column order.
REPORT_MEASURES = [("label", "location"), ("trips_text", "trips"), ("passengers_text", "meanPassengers"),
                   ("fare_text", "meanFareAmount"), ("stddev_text", "stDevFareAmount")]
WIDE_MEASURES = [("DOLocationID", "location_id"), ("trips", "trips"), ("avg_passengers", "mean_passengers"),
                 ("avg_fare", "mean_fare"), ("stddev_pop_fare", "stddev_fare")]


def report_columns(k: int = TOP_DESTINATIONS) -> list[str]:
    return ["day"] + [f"{prefix}{r}" for _, prefix in REPORT_MEASURES for r in range(1, k + 1)]


def top_destinations_per_day(destination_input: DataFrame, lookup: ZoneLookup,
                             k: int = TOP_DESTINATIONS) -> DataFrame:
    """Long form: ``(day, rank, DOLocationID, label, trips, avg_passengers,
    avg_fare, stddev_pop_fare)``, at most k rows per day."""
    top = top_destinations(day_zone_stats(destination_input), k)
    return attach_zone_labels(top, lookup, "DOLocationID").select(
        "day", "rank", "DOLocationID", "label", "trips", "avg_passengers", "avg_fare", "stddev_pop_fare")


def ranked_destinations(destination_input: DataFrame) -> DataFrame:
    return rank_destinations(day_zone_stats(destination_input)).select("day", "DOLocationID", "trips", "rank")


def daily_destinations_wide(destination_input: DataFrame, k: int = TOP_DESTINATIONS) -> DataFrame:
    """One numeric row per day, columns measure by measure then rank."""
    top = top_destinations(day_zone_stats(destination_input), k)
    return fold_ranked(top, "day", WIDE_MEASURES, k)


def daily_destinations_report(destination_input: DataFrame, lookup: ZoneLookup,
                              profile: Profile = Profile.CORE, k: int = TOP_DESTINATIONS) -> DataFrame:
    """``day`` plus 25 text columns; ranks a day lacks are NULL.

    core uses the population fare deviation (0 for one trip); sql the sample
    deviation (NULL for one trip)."""
    return daily_report_of(day_zone_stats(destination_input), lookup, profile, k)


def daily_report_of(day_stats: DataFrame, lookup: ZoneLookup, profile: Profile = Profile.CORE,
                    k: int = TOP_DESTINATIONS) -> DataFrame:
    """The report of the statistics of every day and zone."""
    stddev = "stddev_pop_fare" if profile == Profile.CORE else "stddev_samp_fare"
    top = top_destinations(day_stats, k)
    labelled = attach_zone_labels(top, lookup, "DOLocationID")
    texts = labelled.select(
        "day", "rank", "label",
        integer_text("trips").alias("trips_text"),
        format_decimal("avg_passengers", REPORT_DIGITS).alias("passengers_text"),
        format_decimal("avg_fare", REPORT_DIGITS).alias("fare_text"),
        format_decimal(stddev, REPORT_DIGITS).alias("stddev_text"))
    folded = fold_ranked(texts, "day", REPORT_MEASURES, k)
    return folded.select(day_label("day").alias("day"), *report_columns(k)[1:])


# Spark SQL statement of the sql-profile ranking: per day and destination the
# statistics with the sample fare deviation, numbered within the day.
DAILY_TOP_DESTINATIONS_SPARK_SQL = """
SELECT day, DOLocationID, trips, avg_passengers, avg_fare, stddev_fare, rank
FROM (
  SELECT day, DOLocationID, trips, avg_passengers, avg_fare, stddev_fare,
         row_number() OVER (PARTITION BY day ORDER BY trips DESC, DOLocationID) AS rank
  FROM (
    SELECT to_date(tpep_dropoff_datetime) AS day, DOLocationID,
           count(*) AS trips, avg(passenger_count) AS avg_passengers,
           avg(fare_amount) AS avg_fare, stddev_samp(fare_amount) AS stddev_fare
    FROM {destination_input}
    GROUP BY to_date(tpep_dropoff_datetime), DOLocationID
  ) stats
) ranked
WHERE rank <= {k}
"""


def daily_destinations_report_sql(spark: SparkSession, destination_input: DataFrame, lookup: ZoneLookup,
                                  k: int = TOP_DESTINATIONS) -> DataFrame:
    """The sql profile with its ranking stated in Spark SQL, then labelled and
    folded like the core report."""
    top = spark.sql(DAILY_TOP_DESTINATIONS_SPARK_SQL, destination_input=destination_input, k=k)
    labelled = attach_zone_labels(top, lookup, "DOLocationID")
    texts = labelled.select(
        "day", "rank", "label",
        integer_text("trips").alias("trips_text"),
        format_decimal("avg_passengers", REPORT_DIGITS).alias("passengers_text"),
        format_decimal("avg_fare", REPORT_DIGITS).alias("fare_text"),
        format_decimal("stddev_fare", REPORT_DIGITS).alias("stddev_text"))
    folded = fold_ranked(texts, "day", REPORT_MEASURES, k)
    return folded.select(day_label("day").alias("day"), *report_columns(k)[1:])

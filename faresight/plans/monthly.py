"""Monthly tip report: mean of tip / (total - tolls) and trips per drop-off month.

``monthly_tip_report`` builds it with the DataFrame API under either
profile; ``monthly_tip_report_sql`` states the SQL profile as Spark SQL text
over the staged input.  Both give one row per month with input trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.config import REPORT_DIGITS, Profile
from faresight.functions.keys import padded_month
from faresight.functions.text import format_decimal
from faresight.operators.aggregates import monthly_ratio_profile

REPORT_COLUMNS = ["year", "month", "avgRatio", "count"]


def monthly_tip_report(tip_input: DataFrame, profile: Profile = Profile.CORE) -> DataFrame:
    """``(year int, month string, avgRatio, count bigint)``.

    core: month ``01``, ratio rounded to 4 decimals as text (``∞`` for an
    infinite mean).  sql: month ``1``, ratio a full-precision double, NULL if
    every divisor of the month was 0."""
    return monthly_report_of(monthly_ratio_profile(tip_input, profile), profile)


def monthly_report_of(agg: DataFrame, profile: Profile = Profile.CORE) -> DataFrame:
    """The report of ``(year, month, avg_ratio, trips)``."""
    if profile == Profile.CORE:
        return agg.select("year", padded_month("month").alias("month"),
                          format_decimal("avg_ratio", REPORT_DIGITS).alias("avgRatio"),
                          F.col("trips").alias("count"))
    return agg.select("year", F.col("month").cast("string").alias("month"),
                      F.col("avg_ratio").alias("avgRatio"), F.col("trips").alias("count"))


def report_order() -> list:
    """Year, then month numerically (the sql profile prints months unpadded)."""
    return [F.col("year"), F.col("month").cast("int")]


# Spark SQL statement of the sql-profile report over the staged tip input.
MONTHLY_TIP_REPORT_SPARK_SQL = """
SELECT year(tpep_dropoff_datetime) AS year,
       CAST(month(tpep_dropoff_datetime) AS STRING) AS month,
       avg(try_divide(tip_amount, total_amount - tolls_amount)) AS avgRatio,
       count(*) AS count
FROM {tip_input}
GROUP BY year(tpep_dropoff_datetime), month(tpep_dropoff_datetime)
"""


def monthly_tip_report_sql(spark: SparkSession, tip_input: DataFrame) -> DataFrame:
    return spark.sql(MONTHLY_TIP_REPORT_SPARK_SQL, tip_input=tip_input)

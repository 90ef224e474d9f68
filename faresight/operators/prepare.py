"""Input preparation: filter and narrow the trips for each report.

Each report reads a narrow, filtered slice of the trips.  The predicates are
written on raw columns, so Catalyst pushes them into the Parquet scans, and
the projections prune every other column.  ``stage_table`` materialises a
slice once and reuses it while the copy is complete.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.config import (DEFAULT_PERIOD, PAYMENT_CODE_RANGE, TIP_REPORT_PAYMENT_TYPES, ZONE_COUNT,
                              StudyPeriod)
from faresight.workspace import is_complete

TIP_INPUT_COLUMNS = ["tpep_dropoff_datetime", "tip_amount", "tolls_amount", "total_amount", "payment_type"]
HOURLY_INPUT_COLUMNS = ["tpep_pickup_datetime", "PULocationID", "tip_amount", "payment_type"]
DESTINATION_INPUT_COLUMNS = ["tpep_dropoff_datetime", "passenger_count", "DOLocationID", "fare_amount"]


def project_rename(df: DataFrame, mapping: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Select, rename and order columns: ``{"old": "new", ...}`` or a list of names."""
    if isinstance(mapping, Mapping):
        return df.select(*[F.col(old).alias(new) for old, new in mapping.items()])
    return df.select(*mapping)


def filter_period(df: DataFrame, ts: str, period: StudyPeriod = DEFAULT_PERIOD) -> DataFrame:
    return df.where(period.contains(F.col(ts)))


def _not_null(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def tip_input(trips: DataFrame, period: StudyPeriod = DEFAULT_PERIOD,
              payment_types: Sequence[int] | None = TIP_REPORT_PAYMENT_TYPES) -> DataFrame:
    """Monthly tip report input: drop-off in the period, chosen payment
    types (``None`` keeps all), non-null tip, tolls and total.  Other odd
    amounts stay."""
    df = filter_period(trips, "tpep_dropoff_datetime", period)
    if payment_types is not None:
        df = df.where(F.col("payment_type").isin(list(payment_types)))
    return df.where(_not_null("tip_amount", "tolls_amount", "total_amount")).select(*TIP_INPUT_COLUMNS)


def hourly_input(trips: DataFrame, period: StudyPeriod = DEFAULT_PERIOD,
                 payment_range: tuple[int, int] = PAYMENT_CODE_RANGE, zones: int = ZONE_COUNT) -> DataFrame:
    """Hourly activity input: pickup in the period, payment 1..6, pickup
    zone 1..265 and a non-null tip.  Payment 0 is excluded even with a tip."""
    lo, hi = payment_range
    return (filter_period(trips, "tpep_pickup_datetime", period)
            .where(F.col("payment_type").between(lo, hi))
            .where(F.col("PULocationID").between(1, zones))
            .where(F.col("tip_amount").isNotNull())
            .select(*HOURLY_INPUT_COLUMNS))


def destination_input(trips: DataFrame, period: StudyPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Daily destinations input: drop-off in the period, non-null passengers,
    destination and fare.  Any payment type and amount sign stays."""
    return (filter_period(trips, "tpep_dropoff_datetime", period)
            .where(_not_null("passenger_count", "DOLocationID", "fare_amount"))
            .select(*DESTINATION_INPUT_COLUMNS))


def stage_table(spark: SparkSession, df: DataFrame, path: str, *, force: bool = False) -> DataFrame:
    """Write ``df`` to ``path`` unless a complete copy is there, then read it.

    A copy is complete when the committer's ``_SUCCESS`` marker exists; a
    folder left half-written by a stopped run lacks it and is rebuilt.
    ``force`` rebuilds a complete copy too.  Writing replaces the folder, so
    the staged rows are the same whether written fresh, reused or rebuilt."""
    if force or not is_complete(spark, path):
        df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# Trips that one task puts in order, about half a gigabyte in memory.
TRIPS_PER_TASK = 500_000


def tasks_for(trips: DataFrame, per_task: int = TRIPS_PER_TASK) -> int:
    """Tasks over which to deal ``trips``, so that the memory of one doesn't grow with
    their number.  Only the files' row counts are read for it."""
    return max(trips.sparkSession.sparkContext.defaultParallelism, -(-trips.count() // per_task))

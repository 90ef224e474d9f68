"""Data-quality checks on the raw trip feed.

The feed repeats rows, files late and misdated rows in a month's file,
leaves values null and carries voids with negative amounts.  These operators
measure and isolate such rows before the reports run.

Exact repeats are found by grouping on all nineteen columns (nulls group
together).  Partial aggregation collapses the copies of a row inside each
task before the shuffle, so even a row repeated millions of times costs one
shuffled row per task.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faresight.config import DEFAULT_PERIOD, PAYMENT_CODE_RANGE, ZONE_COUNT, StudyPeriod, month_of_table, ntz_literal
from faresight.functions.keys import wall_micros
from faresight.functions.ratio import ratio_divisor
from faresight.operators.prepare import tasks_for
from faresight.sources.trips import SOURCE_COLUMN, TRIP_COLUMN_NAMES

# How far apart the times of a trip that was filed twice may lie.
REFILED_SECONDS = 120

# Trips are compared within stretches of so many times that distance.
STRETCH = 30

QUARANTINE_COLUMNS = [SOURCE_COLUMN, "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID",
                      "DOLocationID", "payment_type", "reason"]


def _outside(cond: Column) -> Column:
    """True unless ``cond`` holds; a NULL input counts as outside."""
    return ~F.coalesce(cond, F.lit(False))


def input_rule_checks(period: StudyPeriod = DEFAULT_PERIOD,
                      payment_range: tuple[int, int] = PAYMENT_CODE_RANGE,
                      zones: int = ZONE_COUNT) -> list[tuple[str, Column]]:
    """(reason, failed condition) for every rule the report inputs apply."""
    lo, hi = payment_range
    return [
        ("pickup_out_of_period", _outside(period.contains(F.col("tpep_pickup_datetime")))),
        ("dropoff_out_of_period", _outside(period.contains(F.col("tpep_dropoff_datetime")))),
        ("payment_out_of_range", _outside(F.col("payment_type").between(lo, hi))),
        ("pickup_zone_out_of_range", _outside(F.col("PULocationID").between(1, zones))),
        ("dropoff_zone_out_of_range", _outside(F.col("DOLocationID").between(1, zones))),
        ("null_passengers", F.col("passenger_count").isNull()),
        ("null_fare", F.col("fare_amount").isNull()),
        ("null_tip", F.col("tip_amount").isNull()),
        ("null_tolls", F.col("tolls_amount").isNull()),
        ("null_total", F.col("total_amount").isNull()),
    ]


def with_failed_checks(trips: DataFrame, period: StudyPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Add ``reasons``: the array of failed check names (empty for a clean row)."""
    reasons = F.array(*[F.when(failed, F.lit(name)) for name, failed in input_rule_checks(period)])
    return trips.withColumn("reasons", F.filter(reasons, lambda r: r.isNotNull()))


def split_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows with the trip columns, one quarantine row per failed check)."""
    clean = checked.where(F.size("reasons") == 0).drop("reasons")
    quarantined = (checked.where(F.size("reasons") > 0)
                   .select(*QUARANTINE_COLUMNS[:-1], F.explode("reasons").alias("reason")))
    return clean, quarantined


def _month_bounds(sources: Mapping[str, str] | list[str]) -> tuple[Column, Column]:
    """Per source_table, the first instant of its month and of the next month."""
    start = end = None
    for name in sources:
        y, m = month_of_table(name)
        nxt = datetime(y + 1, 1, 1) if m == 12 else datetime(y, m + 1, 1)
        is_it = F.col(SOURCE_COLUMN) == F.lit(name)
        start = (F.when(is_it, ntz_literal(datetime(y, m, 1))) if start is None
                 else start.when(is_it, ntz_literal(datetime(y, m, 1))))
        end = F.when(is_it, ntz_literal(nxt)) if end is None else end.when(is_it, ntz_literal(nxt))
    return start, end


def late_rows(trips_with_source: DataFrame, sources: Mapping[str, str] | list[str]) -> DataFrame:
    """Rows whose pickup lies outside their file's calendar month, with the
    side (``before``/``after``) and whole days to the nearest day of that month."""
    start, end = _month_bounds(sources)
    pickup = F.col("tpep_pickup_datetime")
    pickup_day = F.to_date(pickup)
    before = pickup < F.col("_start")
    return (trips_with_source
            .withColumn("_start", start).withColumn("_end", end)
            .where((pickup < F.col("_start")) | (pickup >= F.col("_end")))
            .select(SOURCE_COLUMN, "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID",
                    "DOLocationID", "total_amount",
                    F.when(before, F.lit("before")).otherwise(F.lit("after")).alias("kind"),
                    F.when(before, F.datediff(F.to_date("_start"), pickup_day))
                    .otherwise(F.datediff(pickup_day, F.date_sub(F.to_date("_end"), 1)))
                    .cast("int").alias("days_off")))


def row_copies(trips: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Every distinct trip row (all nineteen columns) with its number of copies."""
    return trips.groupBy(*extra_keys, *TRIP_COLUMN_NAMES).agg(F.count(F.lit(1)).alias("copies"))


def repeated_rows(trips: DataFrame) -> DataFrame:
    return row_copies(trips).where(F.col("copies") >= 2)


def distinct_rows(trips: DataFrame) -> DataFrame:
    return trips.select(*TRIP_COLUMN_NAMES).dropDuplicates()


def refiled_trips(trips: DataFrame, seconds: int = REFILED_SECONDS) -> DataFrame:
    """Trips that were probably filed twice with small changes, with ``matches``, the
    number of other trips that each one matches.

    Trips match if vendor and zones agree and both times lie at most ``seconds`` apart.
    Copies count once.  Whole trips are shuffled once, by vendor, zones and stretch of
    time; those near the end of a stretch also go to the next one.  There, trips are
    counted by their times, and only these counts are compared; pairs of trips are never made."""
    keys = ["VendorID", "PULocationID", "DOLocationID"]
    times = ["tpep_pickup_datetime", "tpep_dropoff_datetime"]
    since, near = F.lit("2000-01-01").cast("date"), seconds * 1_000_000
    start, end = (wall_micros(ts, since) for ts in times)
    stretch = lambda at: F.floor(at / (STRETCH * near))
    dealt = (trips.select(*TRIP_COLUMN_NAMES).dropna(subset=[*keys, *times])
             .withColumn("stretch", F.explode(F.array_distinct(F.array(stretch(start - near), stretch(start + near)))))
             .repartition(tasks_for(trips), *keys, "stretch"))
    distinct = dealt.dropDuplicates().select("*", start.alias("start"), end.alias("end"))
    route = Window.partitionBy(*keys, "stretch")
    alike = Window.partitionBy(*keys, "stretch", "start", "end")
    counted = distinct.withColumn("n", F.count(F.lit(1)).over(alike)).withColumn("number", F.row_number().over(alike.orderBy("start")))
    count = F.when(F.col("number") == 1, F.struct("end", "n"))  # one for all trips of equal times
    around = counted.withColumn("around", F.collect_list(count).over(route.orderBy("start").rangeBetween(-near, near)))
    matches = F.expr(f"aggregate(around, 0L, (sum, x) -> sum + if(abs(x.end - end) <= {near}, x.n, 0L)) - 1")
    return (around.where(F.col("stretch") == stretch(F.col("start"))).withColumn("matches", matches)
            .where("matches > 0").select(*TRIP_COLUMN_NAMES, "matches"))


def quality_summary(trips_with_source: DataFrame, sources: Mapping[str, str] | list[str],
                    period: StudyPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Per monthly file: rows, repeats, misdated rows, nulls and suspicious amounts.

    One scan: rows are first grouped into distinct rows with their copy
    counts (the repeats), then every count is a sum of copies over the
    distinct rows that meet its condition."""
    start, end = _month_bounds(sources)
    pickup = F.col("tpep_pickup_datetime")
    copies = F.col("copies")

    def n(cond: Column) -> Column:
        return F.sum(F.when(cond, copies).otherwise(F.lit(0))).cast("bigint")

    grouped = row_copies(trips_with_source, (SOURCE_COLUMN,))
    return (grouped
            .withColumn("_start", start).withColumn("_end", end)
            .groupBy(SOURCE_COLUMN)
            .agg(F.sum(copies).cast("bigint").alias("rows"),
                 (F.sum(copies) - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
                 n((pickup < F.col("_start")) | (pickup >= F.col("_end"))).alias("pickup_outside_month"),
                 n(_outside(period.contains(pickup))).alias("pickup_outside_period"),
                 n(F.col("tpep_dropoff_datetime") < pickup).alias("dropoff_before_pickup"),
                 n(F.col("payment_type") == 0).alias("payment_zero"),
                 n(F.col("passenger_count").isNull()).alias("null_passengers"),
                 n(F.col("tip_amount").isNull()).alias("null_tip"),
                 n(F.col("total_amount").isNull()).alias("null_total"),
                 n(F.col("total_amount") < 0).alias("negative_total"),
                 n(ratio_divisor() == 0).alias("zero_divisor")))

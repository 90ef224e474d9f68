"""Hourly activity report: per pickup hour, tip mean and deviation, the most
common payment type and every pickup zone's share of the hour's trips.

The plan has two branches over the input, both ending keyed by hour:

* one aggregate per hour: trips, mean tip, deviation and ``mode`` of the
  payment type;
* a ``pivot`` of the trips per (hour, zone) onto the 265 zone ids, i.e. a
  partial (hour, zone) count and a ``PivotFirst`` aggregate that places each
  count in its zone's slot.

Both branches aggregate before they shuffle, so a hot zone costs one buffer
per task.  Their outputs hold one row per hour; the join adds no shuffle of
trips.  Each share is the zone's count over the hour's trips, formatted in
one final projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark.sql import Window

from faresight.config import PAYMENT_CODE_RANGE, SHARE_DIGITS, ZONE_COUNT, Profile
from faresight.functions.keys import HOUR_LABEL_FORMAT, HOUR_LABEL_SQL_FORMAT, hour_label, hour_label_sql_text
from faresight.operators.aggregates import hour_zone_counts, hourly_summary, share_maps, with_pickup_hour
from faresight.operators.reshape import (share_text_sql, slot_share_sql, with_slot_total, zone_count_columns,
                                        zone_count_pivot)

SHARE_COLUMN_PREFIX = "perc_PU"
REPORT_COLUMNS = (["hour", "avgTip", "stdDevTip", "popPayment"]
                  + [f"{SHARE_COLUMN_PREFIX}{i}" for i in range(1, ZONE_COUNT + 1)])


def hourly_shares(hourly_input: DataFrame) -> DataFrame:
    """``(hour, shares map<bigint,double>)``."""
    return share_maps(hour_zone_counts(hourly_input))


def hourly_zone_count_columns(hourly_input: DataFrame, n: int = ZONE_COUNT) -> DataFrame:
    """``(hour, zone_1 .. zone_n)``: the hour's trips in each zone."""
    return zone_count_columns(with_pickup_hour(hourly_input), "hour", "PULocationID", n)


def hourly_share_arrays(hourly_input: DataFrame, n: int = ZONE_COUNT) -> DataFrame:
    """``(hour, shares array<double>)`` with n dense slots."""
    wide = with_slot_total(hourly_zone_count_columns(hourly_input, n), n)
    return wide.selectExpr("hour", f"array({', '.join(slot_share_sql('total', n))}) AS shares")


def hourly_share_packed(hourly_input: DataFrame, n: int = ZONE_COUNT, digits: int = SHARE_DIGITS) -> DataFrame:
    """``(hour_label, packed)``: the n formatted shares joined by ``-``."""
    wide = with_slot_total(hourly_zone_count_columns(hourly_input, n), n)
    texts = ", ".join(share_text_sql(f"zone_{i}", "total", digits) for i in range(1, n + 1))
    return wide.select(hour_label("hour").alias("hour_label"), F.expr(f"concat_ws('-', {texts})").alias("packed"))


def hourly_activity_report(hourly_input: DataFrame, profile: Profile = Profile.CORE,
                           n: int = ZONE_COUNT, digits: int = SHARE_DIGITS, *,
                           single_pass: bool = False) -> DataFrame:
    """``(hour, avgTip, stdDevTip, popPayment, perc_PU1..perc_PUn)``.

    core: hour ``2021-12-01.05:00``, population deviation (0 for one trip).
    sql: hour ``2021-12-01 05:00:00.0``, sample deviation (NULL for one trip).
    Shares are texts with at most ``digits`` decimals, ``0`` for no trips.

    ``single_pass`` reads the trips once (``hourly_cells`` then
    ``hourly_from_cells``) instead of twice; it pays off where scanning the
    input costs more than a wider per-trip aggregate."""
    if single_pass:
        return hourly_from_cells(hourly_cells(hourly_input), profile, n, digits)
    summary = hourly_summary(hourly_input, profile)
    counts = zone_count_pivot(with_pickup_hour(hourly_input), "hour", "PULocationID", n)
    label = hour_label_sql_text("hour", HOUR_LABEL_FORMAT if profile == Profile.CORE else HOUR_LABEL_SQL_FORMAT)
    joined = summary.join(counts, "hour", "inner")
    shares = [f"{share_text_sql(f'`{i}`', 'trips', digits)} AS {SHARE_COLUMN_PREFIX}{i}" for i in range(1, n + 1)]
    return joined.selectExpr(f"{label} AS hour", "avg_tip AS avgTip", "stddev_tip AS stdDevTip",
                             "payment_type AS popPayment", *shares)


# Spark SQL statement of the sql-profile report over the staged hourly input.
# The zone list and the share columns are generated for ``n`` zones.
HOURLY_ACTIVITY_REPORT_SPARK_SQL = """
WITH input AS (
  SELECT make_timestamp_ntz(year(tpep_pickup_datetime), month(tpep_pickup_datetime),
                            day(tpep_pickup_datetime), hour(tpep_pickup_datetime), 0, 0) AS hour,
         PULocationID, tip_amount, payment_type
  FROM {{hourly_input}}
), stats AS (
  SELECT hour, count(*) AS trips, avg(tip_amount) AS avg_tip, stddev_samp(tip_amount) AS stddev_tip,
         mode(payment_type, true) AS payment_type
  FROM input GROUP BY hour
), zones AS (
  SELECT * FROM (SELECT hour, PULocationID FROM input)
  PIVOT (count(*) FOR PULocationID IN ({zone_ids}))
)
SELECT format_string('%04d-%02d-%02d %02d:00:00.0', year(s.hour), month(s.hour), day(s.hour), hour(s.hour)) AS hour,
       s.avg_tip AS avgTip, s.stddev_tip AS stdDevTip, s.payment_type AS popPayment,
       {share_columns}
FROM stats s JOIN zones z ON z.hour = s.hour
"""


def hourly_activity_report_sql_text(n: int = ZONE_COUNT, digits: int = SHARE_DIGITS) -> str:
    """The statement above for n zones, shares with at most ``digits`` decimals."""
    shares = ",\n       ".join(
        f"{share_text_sql(f'z.`{i}`', 's.trips', digits)} AS {SHARE_COLUMN_PREFIX}{i}"
        for i in range(1, n + 1))
    return HOURLY_ACTIVITY_REPORT_SPARK_SQL.format(zone_ids=", ".join(str(i) for i in range(1, n + 1)),
                                                   share_columns=shares)


def hourly_cells(hourly_input: DataFrame, payment_range: tuple[int, int] = PAYMENT_CODE_RANGE) -> DataFrame:
    """Per (hour, zone): trips ``n``, tip sum ``s``, tip sum of squared
    deviations ``m2`` and trips per payment code ``p<code>``.  The only
    aggregate over the trips; at most hours x zones rows come out of it."""
    lo, hi = payment_range
    trips = F.count(F.lit(1))
    return with_pickup_hour(hourly_input).groupBy("hour", "PULocationID").agg(
        trips.alias("n"), F.sum("tip_amount").alias("s"), (F.var_pop("tip_amount") * trips).alias("m2"),
        *[F.count_if(F.col("payment_type") == c).alias(f"p{c}") for c in range(lo, hi + 1)])


def hourly_from_cells(cells: DataFrame, profile: Profile = Profile.CORE, n: int = ZONE_COUNT,
                      digits: int = SHARE_DIGITS, payment_range: tuple[int, int] = PAYMENT_CODE_RANGE) -> DataFrame:
    """The report from the cells: hourly totals by window, then one pivot.

    The hour's tip mean is sum(s)/sum(n); its sum of squared deviations
    merges the cells' own (Chan et al.): sum(m2 + n * (s/n - mean)^2), every
    term non-negative, so the deviation is never NaN and is 0 for one trip.
    The payment mode is the code with most trips, the lowest on a tie.  The
    pivot writes each cell's trips straight into its zone's slot."""
    lo, hi = payment_range
    codes = range(lo, hi + 1)
    w = Window.partitionBy("hour")
    moved = F.col("m2") + F.col("n") * F.pow(F.col("s") / F.col("n") - F.col("avg_tip"), 2)
    with_mean = cells.withColumn("trips", F.sum("n").over(w)).withColumn("avg_tip", F.sum("s").over(w) / F.col("trips"))
    whole = with_mean.select("hour", "PULocationID", "n", "trips", "avg_tip", F.sum(moved).over(w).alias("m2"),
                             *[F.sum(f"p{c}").over(w).alias(f"p{c}") for c in codes])
    per_hour = (whole.groupBy("hour", "trips", "avg_tip", "m2", *[f"p{c}" for c in codes])
                .pivot("PULocationID", list(range(1, n + 1))).agg(F.sum("n")))
    stddev = ("sqrt(m2 / trips)" if profile == Profile.CORE
              else "CASE WHEN trips > 1 THEN sqrt(m2 / (trips - 1)) END")
    mode = ("element_at(sort_array(array(" + ", ".join(f"named_struct('k', -p{c}, 'code', {c})" for c in codes)
            + ")), 1).code")
    label = hour_label_sql_text("hour", HOUR_LABEL_FORMAT if profile == Profile.CORE else HOUR_LABEL_SQL_FORMAT)
    shares = [f"{share_text_sql(f'`{i}`', 'trips', digits)} AS {SHARE_COLUMN_PREFIX}{i}" for i in range(1, n + 1)]
    return per_hour.selectExpr(f"{label} AS hour", "avg_tip AS avgTip", f"{stddev} AS stdDevTip",
                               f"CAST({mode} AS BIGINT) AS popPayment", *shares)


def hourly_activity_report_sql(spark, hourly_input: DataFrame, n: int = ZONE_COUNT,
                               digits: int = SHARE_DIGITS) -> DataFrame:
    """The sql-profile hourly report stated as one Spark SQL query."""
    return spark.sql(hourly_activity_report_sql_text(n, digits), hourly_input=hourly_input)

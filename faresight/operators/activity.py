"""What zones are busy with: trips under way, busy spells, waiting cabs, totals at every grain.

Trips are folded into bounded cells (a minute, ten minutes or an instant of a zone)
before anything is put in order.  So a zone with a tenth of all trips costs as many
rows as it has cells, and each zone's cells fit into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faresight.config import DEFAULT_PERIOD, StudyPeriod
from faresight.functions.keys import day_of, hour_start, wall_micros
from faresight.operators.prepare import filter_period, tasks_for
from faresight.operators.revenue import MONEY

# Pickups at most so far apart belong to one spell.
SPELL_GAP_SECONDS = 600

PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"


def _at(since: Column, micros: Column) -> Column:
    """The clock time so many microseconds after midnight of ``since``."""
    seconds = (micros / 1_000_000).cast("decimal(20,6)")
    return since.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def trips_under_way(trips: DataFrame, period: StudyPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Trips under way at the start of each minute of ``period``, by pickup zone.

    A trip counts from its pickup until just before its drop-off.  Starts and ends are
    counted by minute, and a running sum over a zone's minutes tells how many are
    under way.  The period starts and ends at midnight."""
    first, last = F.to_date(period.start_lit()), (period.end - period.start).days * 1440
    minute = lambda ts: F.ceil(wall_micros(ts, first) / 60_000_000)  # the next full minute
    spans = (trips.where((F.col(DROPOFF) > F.col(PICKUP)) & (F.col(PICKUP) < period.end_lit()) & (F.col(DROPOFF) > period.start_lit()))
             .select("PULocationID", F.greatest(minute(PICKUP), F.lit(0)).alias("start"), F.least(minute(DROPOFF), F.lit(last)).alias("end"))
             .where("start < end"))
    steps = (spans.groupBy("PULocationID", F.col("start").alias("minute")).agg(F.count(F.lit(1)).alias("step"))
             .unionByName(spans.groupBy("PULocationID", F.col("end").alias("minute")).agg((-F.count(F.lit(1))).alias("step")))
             .groupBy("PULocationID", "minute").agg(F.sum("step").alias("step")))
    zone = Window.partitionBy("PULocationID").orderBy("minute")
    levels = steps.select("PULocationID", "minute", F.sum("step").over(zone).alias("trips"), F.lead("minute").over(zone).alias("next"))
    return (levels.where("trips > 0").withColumn("minute", F.explode(F.sequence("minute", F.col("next") - 1)))
            .select(_at(first, F.col("minute") * 60_000_000).alias("minute"), "PULocationID", "trips"))


def zone_busy_spells(trips: DataFrame, period: StudyPeriod = DEFAULT_PERIOD, gap_seconds: int = SPELL_GAP_SECONDS) -> DataFrame:
    """Runs of a zone's pickups with no gap of more than ``gap_seconds``.

    Pickups within one stretch of that length always belong together, so only such
    stretches have to be put in order."""
    since, gap = F.to_date(period.start_lit()), gap_seconds * 1_000_000
    rows = filter_period(trips, PICKUP, period).select("PULocationID", PICKUP, wall_micros(PICKUP, since).alias("at"))
    cells = (rows.groupBy("PULocationID", F.floor(F.col("at") / gap).alias("cell"))
             .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.min(PICKUP).alias("first_pickup"),
                  F.max(PICKUP).alias("last_pickup"), F.count(F.lit(1)).alias("trips")))
    zone = Window.partitionBy("PULocationID").orderBy("cell")
    new = F.coalesce(F.col("first") - F.lag("last").over(zone) > gap, F.lit(True)).cast("int")
    return (cells.withColumn("new", new).withColumn("spell", F.sum("new").over(zone))
            .groupBy("PULocationID", "spell").agg(F.min("first_pickup").alias("first_pickup"), F.max("last_pickup").alias("last_pickup"),
                                                  F.sum("trips").alias("trips")).drop("spell"))


def zone_cab_waits(trips: DataFrame, period: StudyPeriod = DEFAULT_PERIOD) -> DataFrame:
    """How long cabs wait in each zone between a drop-off and the next pickup, by day.

    A pickup takes the cab that has waited longest, or one from elsewhere if none
    waits.  The number waiting follows from running sums of drop-offs less pickups and
    their least value so far.  First come, first served means that the cabs taken are
    the day's first ones, so the sum of all waits is that of the pickup times less that
    of the drop-off times; no cab has to be matched with a passenger.

    Days and zones are dealt once, over more tasks the more trips there are."""
    rows = trips.where(F.col(DROPOFF) > F.col(PICKUP))

    def side(ts: str, zone: str, cabs: Column, riders: Column) -> DataFrame:
        day = day_of(ts)
        return filter_period(rows, ts, period).select(day.alias("day"), F.col(zone).alias("zone_id"), wall_micros(ts, day).alias("at"),
                                                      cabs.alias("dropoffs"), riders.alias("pickups"))

    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    instants = (side(DROPOFF, "DOLocationID", one, none).unionByName(side(PICKUP, "PULocationID", none, one))
                .repartition(tasks_for(trips), "day", "zone_id")
                .groupBy("day", "zone_id", "at").agg(F.sum("dropoffs").alias("dropoffs"), F.sum("pickups").alias("pickups")))
    whole = Window.partitionBy("day", "zone_id")
    order = whole.orderBy("at")
    balance = instants.withColumn("arrived", F.sum("dropoffs").over(order)).withColumn("net", F.sum(F.col("dropoffs") - F.col("pickups")).over(order))
    waiting = (balance.withColumn("waiting", F.col("net") - F.least(F.min("net").over(order), F.lit(0)))
               .withColumn("served", F.coalesce(F.lag("waiting").over(order), F.lit(0)) + F.col("dropoffs") - F.col("waiting"))
               .withColumn("all_served", F.sum("served").over(whole)))
    taken = F.greatest(F.least(F.col("dropoffs"), F.col("all_served") - F.col("arrived") + F.col("dropoffs")), F.lit(0))
    wait = (F.col("at").cast("decimal(12,0)") * (F.col("served") - taken).cast("decimal(19,0)"))
    return (waiting.withColumn("wait", wait).groupBy("day", "zone_id")
            .agg(F.sum("dropoffs").alias("dropoffs"), F.sum("pickups").alias("pickups"), F.sum("served").alias("from_waiting"), F.sum("wait").alias("wait"))
            .select("day", "zone_id", "dropoffs", "pickups", "from_waiting", (F.col("pickups") - F.col("from_waiting")).alias("from_elsewhere"),
                    (F.col("dropoffs") - F.col("from_waiting")).alias("left_waiting"),
                    F.try_divide(F.col("wait").cast("double") / 60_000_000, F.col("from_waiting")).alias("mean_wait_minutes")))


def activity_totals(trips: DataFrame, period: StudyPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Trips, tips and amounts charged by hour, zone and payment type, with all subtotals.

    A column that a subtotal leaves out is null.  Amounts are summed as exact cents.
    Subtotals are taken from the finest totals, so trips are read and folded once."""
    cents = lambda name: F.coalesce(F.col(name).cast(MONEY), F.lit(0).cast(MONEY))
    keys = ["hour", "PULocationID", "payment_type"]
    finest = (filter_period(trips, PICKUP, period)
              .select(hour_start(PICKUP).alias("hour"), *keys[1:], cents("tip_amount").alias("tips"), cents("total_amount").alias("charged"))
              .groupBy(*keys).agg(F.count(F.lit(1)).alias("trips"), F.sum("tips").cast(MONEY).alias("tips"), F.sum("charged").cast(MONEY).alias("charged")))
    return finest.cube(*keys).agg(F.sum("trips").alias("trips"), F.sum("tips").cast(MONEY).alias("tips"), F.sum("charged").cast(MONEY).alias("charged"))

"""Sketch-based estimates for dashboards that tolerate a stated error.

* distinct pickup zones per hour: a Theta sketch (``theta_sketch_agg``)
  with 2^12 nominal entries.  It counts exactly until it holds 4,096
  distinct values (an hour has at most 265 zones) and beyond that keeps a
  relative standard error of about 1/sqrt(4096) = 1.6%.  A HyperLogLog++
  estimate at 1% error can still be off by one zone in an hour with ten,
  which is 10% of that hour.
* busiest destinations per day: Spark's frequent-items sketch
  (``approx_top_k``).  Its count error is at most about 3.5 N / M for
  ``M`` tracked items and N rows, so M = 10,000 keeps it far below 1% of a
  day's trips; sketches merge across tasks like any partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.config import TOP_DESTINATIONS
from faresight.functions.keys import day_of, hour_start

THETA_LG_NOMINAL_ENTRIES = 12
TRACKED_ITEMS = 10_000


def active_zones_per_hour(hourly_input: DataFrame, lg_entries: int = THETA_LG_NOMINAL_ENTRIES) -> DataFrame:
    sketch = F.theta_sketch_agg("PULocationID", lg_entries)
    return (hourly_input.groupBy(hour_start("tpep_pickup_datetime").alias("hour"))
            .agg(F.theta_sketch_estimate(sketch).cast("double").alias("active_zones")))


def top_destinations_estimate(destination_input: DataFrame, k: int = TOP_DESTINATIONS,
                              tracked: int = TRACKED_ITEMS) -> DataFrame:
    """Per drop-off day, up to k destinations ranked by estimated trips, the
    lower zone id first on equal estimates.  The sketch is asked for all items
    it tracks, as any of them may share the estimate at place k."""
    sketch = F.expr(f"approx_top_k(DOLocationID, {tracked}, {tracked})")
    per_day = (destination_input.groupBy(day_of("tpep_dropoff_datetime").alias("day"))
               .agg(sketch.alias("items")))
    ordered = F.array_sort(
        F.transform("items", lambda x: F.struct(F.negative(x["count"]).alias("neg"), x["item"].alias("id"))))
    return (per_day
            .select("day", F.posexplode(F.slice(ordered, 1, k)).alias("pos", "item"))
            .select("day", (F.col("pos") + 1).cast("int").alias("rank"),
                    F.col("item.id").cast("bigint").alias("DOLocationID"),
                    F.negative(F.col("item.neg")).cast("double").alias("trips_estimate")))

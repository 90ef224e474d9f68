"""Small helpers for jobs that run in several steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faresight.workspace import new_run_dir

# Rows and stored bytes of a side table that are sent to every executor; a
# larger one is joined by shuffling both sides.
BROADCAST_ROWS = 250_000
BROADCAST_BYTES = 64 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from files that every executor can reach: nothing
    before them runs twice, and a lost executor costs only its own tasks.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sized(side: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored side table for broadcasting if it has few rows and bytes."""
    held = int(side._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return F.broadcast(side) if held <= BROADCAST_BYTES and side.limit(limit + 1).count() <= limit else side


def row_key(*columns: str):
    """A 64-bit key of a row's identity and content.

    Rows that repeat both are alike in every result, so they may share a key.
    """
    return F.xxhash64(*[F.col(c) for c in columns])


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def running_totals(rows: DataFrame, part: str, order: str, value: str) -> DataFrame:
    """Add ``before``, the sum of ``value`` over all rows before each by
    (``part``, ``order``).

    Parts are summed first, so one task sees a row per part, never all rows.
    """
    ahead = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy(part).agg(F.sum(value).alias("held"))
             .select(part, F.coalesce(F.sum("held").over(ahead), F.lit(0)).alias("ahead")))
    return (rows.join(parts, part)
            .withColumn("before", F.col("ahead") + F.coalesce(F.sum(value).over(within), F.lit(0))).drop("ahead"))


def in_small_batches(rows: DataFrame) -> DataFrame:
    """Have Spark hand rows to Python in batches of a few megabytes.

    A limit that the session sets stands.  By default a batch may hold
    64 MB, which every task would keep several times over.
    """
    conf, name = rows.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    if conf.get(name, None) is None:
        conf.set(name, str(4 << 20))
    return rows

"""Report aggregates kept current while trip files stream in.

Each report stream reads the merged trip table as a file stream (only
committed partitions, each exactly once), applies the same input rules and
the same built-in aggregates as the batch reports, and runs them as a
stateful streaming aggregation in ``update`` mode.  No watermark is set: a
late or repeated row still updates its group, and the state holds one
buffer per calendar key (months, hours, days), which stays small.

Updated groups go to ``foreachBatch``, which upserts them into a result
table kept as numbered complete versions, one per micro-batch.  A replayed
micro-batch finds its version written and skips it, so with the query's own
checkpoint a restart neither loses nor double-counts a row.

Shares and top-5 lists depend on a whole hour or day, so those streams
keep per-key counts or statistics and derive their rows from them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faresight.config import DEFAULT_PERIOD, Profile, StudyPeriod, TOP_DESTINATIONS
from faresight.operators import aggregates as agg
from faresight.operators.prepare import destination_input, hourly_input, tip_input
from faresight.operators.ranking import top_destinations
from faresight.plans.summaries import keep_summaries, reports_from_summaries, stage_reports
from faresight.sinks.changes import ChangePublisher
from faresight.sinks.records import daily_records, hourly_records, monthly_records
from faresight.sinks.store import VersionedStore, upsert
from faresight.sources.trips import REQUIRED_NUMERIC_COLUMNS, REQUIRED_TIME_COLUMNS
from faresight.sources.zones import ZoneLookup, attach_zone_labels
from faresight.workspace import is_complete, list_subdirs


class VersionedTable:
    """A small result table kept as numbered complete versions under ``root``.

    ``keep`` bounds the storage of a long-running stream: after each write,
    versions that this instance wrote earlier in the same run, beyond the
    newest ``keep``, are removed.  Versions it did not write are never
    touched."""

    def __init__(self, spark: SparkSession, root: str, schema: str, keep: int | None = 2):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keep = keep
        self._written: list[int] = []

    def _prune(self) -> None:
        if self.keep is None or len(self._written) <= self.keep:
            return
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for version in self._written[:-self.keep]:
            path = jvm.org.apache.hadoop.fs.Path(self._path(version))
            path.getFileSystem(conf).delete(path, True)
        self._written = self._written[-self.keep:]

    def _columns(self) -> list[Column]:
        return [F.col(field.name).cast(field.dataType) for field in T.StructType.fromDDL(self.schema)]

    def _path(self, version: int) -> str:
        return f"{self.root}/v={version:09d}"

    def versions(self) -> list[int]:
        return sorted(int(d[2:]) for d in list_subdirs(self.spark, self.root)
                      if d.startswith("v=") and is_complete(self.spark, f"{self.root}/{d}"))

    def read(self, before: int | None = None) -> DataFrame:
        """The latest complete version (below ``before`` if given)."""
        versions = [v for v in self.versions() if before is None or v < before]
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._path(versions[-1]))

    def upsert(self, updates: DataFrame, keys: Sequence[str], version: int) -> DataFrame:
        """Replace the rows whose ``keys`` occur in ``updates`` as ``version``."""
        new = updates.select(*self._columns())
        if not is_complete(self.spark, self._path(version)) and any(v < version for v in self.versions()):
            kept = self.read(before=version).join(updates.select(*keys), list(keys), "left_anti")
            new = kept.unionByName(new)
        return self.replace(new, version)

    def replace(self, rows: DataFrame, version: int) -> DataFrame:
        """Make ``rows`` the whole table as ``version``, in as few files as their size asks for."""
        path = self._path(version)
        if not is_complete(self.spark, path):
            rows.select(*self._columns()).hint("rebalance").write.mode("overwrite").parquet(path)
            self._written.append(version)
            self._prune()
        return self.spark.read.schema(self.schema).parquet(path)


def _run(query_df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
         available_now: bool, mode: str = "update"):
    def once(batch: DataFrame, epoch_id: int) -> None:
        """Handlers read a batch several times, also side by side; it is computed once, before that."""
        batch.persist()
        try:
            batch.count()
            handler(batch, epoch_id)
        finally:
            batch.unpersist()

    writer = (query_df.writeStream.outputMode(mode).foreachBatch(once)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_published_reports(trips: DataFrame, lookup: ZoneLookup, root: str, snapshot: DataFrame, store: VersionedStore,
                            checkpoint: str, *, period: StudyPeriod = DEFAULT_PERIOD, available_now: bool = True):
    """Keep a serving store current with all three reports while trips stream in.

    Each micro-batch is summarised once under its number, and the reports are built
    anew from all summaries, whose size is bounded by hours, days and zones.  Only
    fields that changed are sent.  A field that an earlier state of a report set and
    the current one lacks gets back its value in ``snapshot``, or goes.  A replayed
    batch finds its summary and sends what the store hasn't confirmed yet."""
    spark = trips.sparkSession
    publisher = ChangePublisher(spark, f"{root}/published", store.apply)
    if publisher.account.latest_version() is None:
        publisher.account.initialise(snapshot)
        store.initialise(snapshot)

    def handler(batch: DataFrame, epoch_id: int) -> None:
        keep_summaries(spark, f"{root}/summaries", f"batch-{epoch_id:09d}", batch, period)
        reports = stage_reports(spark, root, reports_from_summaries(spark, f"{root}/summaries", lookup))
        records = (monthly_records(reports["monthly"]).unionByName(hourly_records(reports["hourly"]))
                   .unionByName(daily_records(reports["daily"])))
        publisher.publish(upsert(snapshot, records))

    needed = trips.select(*REQUIRED_TIME_COLUMNS, *REQUIRED_NUMERIC_COLUMNS)  # a batch is kept while it is summarised
    return _run(needed, handler, checkpoint, available_now, mode="append")


MONTHLY_SCHEMA = ("year int, month int, trips bigint, avg_ratio_core double, avg_ratio_sql double, "
                  "zero_divisor_trips bigint")


def start_monthly_tip_ratio(trips: DataFrame, result: VersionedTable, checkpoint: str, *,
                            period: StudyPeriod = DEFAULT_PERIOD, available_now: bool = True):
    """Monthly mean ratios under both profiles, per drop-off month."""
    stream = agg.monthly_ratio(tip_input(trips, period))

    def handler(batch: DataFrame, epoch_id: int) -> None:
        result.upsert(batch, ["year", "month"], epoch_id)

    return _run(stream, handler, checkpoint, available_now)


HOURLY_SCHEMA = "hour timestamp_ntz, trips bigint, avg_tip double, stddev_pop_tip double, payment_type bigint"


def start_hourly_activity(trips: DataFrame, result: VersionedTable, checkpoint: str, *,
                          period: StudyPeriod = DEFAULT_PERIOD, available_now: bool = True):
    """Per pickup hour: trips, mean tip, population deviation and payment mode."""
    stream = agg.hourly_summary(hourly_input(trips, period), Profile.CORE).withColumnRenamed(
        "stddev_tip", "stddev_pop_tip")

    def handler(batch: DataFrame, epoch_id: int) -> None:
        result.upsert(batch, ["hour"], epoch_id)

    return _run(stream, handler, checkpoint, available_now)


ZONE_COUNT_SCHEMA = "hour timestamp_ntz, PULocationID bigint, trips bigint"
SHARE_SCHEMA = "hour timestamp_ntz, PULocationID bigint, share double"


def start_hour_zone_shares(trips: DataFrame, counts: VersionedTable, shares: VersionedTable, checkpoint: str, *,
                           period: StudyPeriod = DEFAULT_PERIOD, available_now: bool = True):
    """Per pickup hour and zone the share of the hour's trips; a late row
    changes every share of its hour, so shares follow from all current counts,
    which are bounded by hours and zones."""
    stream = agg.hour_zone_counts(hourly_input(trips, period))

    def handler(batch: DataFrame, epoch_id: int) -> None:
        current = counts.upsert(batch, ["hour", "PULocationID"], epoch_id)
        shares.replace(agg.zone_shares(current), epoch_id)

    return _run(stream, handler, checkpoint, available_now)


DAY_STATS_SCHEMA = ("day date, DOLocationID bigint, trips bigint, avg_passengers double, avg_fare double, "
                    "stddev_pop_fare double, stddev_samp_fare double")
TOP_SCHEMA = ("day date, rank int, DOLocationID bigint, label string, trips bigint, avg_passengers double, "
              "avg_fare double, stddev_pop_fare double")


def start_daily_top_destinations(trips: DataFrame, lookup: ZoneLookup, stats: VersionedTable, top: VersionedTable,
                                 checkpoint: str, *, k: int = TOP_DESTINATIONS,
                                 period: StudyPeriod = DEFAULT_PERIOD, available_now: bool = True):
    """Each drop-off day's k busiest destinations; touched days are re-ranked
    from their kept (day, zone) statistics."""
    stream = agg.day_zone_stats(destination_input(trips, period))

    def handler(batch: DataFrame, epoch_id: int) -> None:
        current = stats.upsert(batch, ["day", "DOLocationID"], epoch_id)
        touched = batch.select("day").distinct()
        ranked = top_destinations(current.join(touched, "day", "left_semi"), k)
        labelled = attach_zone_labels(ranked, lookup, "DOLocationID").select(
            "day", "rank", "DOLocationID", "label", "trips", "avg_passengers", "avg_fare", "stddev_pop_fare")
        top.upsert(labelled, ["day"], epoch_id)

    return _run(stream, handler, checkpoint, available_now)

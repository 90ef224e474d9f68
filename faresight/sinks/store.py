"""The key-value serving store that dashboards read.

The store holds hashes: a key with text fields.  Here it is kept as a table
``(hash_key, field, value)`` with one row per field, and each publish writes
a new complete version of it, so a publish is restart-safe and readers never
see half of one.

* ``upsert``: field-by-field update (like ``HSET``): published fields get
  their new value, every other stored field keeps its old one, nothing is
  deleted.  Publishing the same records twice leaves the same store.
* ``replace_keys``: every key that has records is replaced whole, dropping
  stale fields; other keys are untouched.

Both are one anti join of the store against the published keys plus a
union; the store holds each field once since its first version.  The keys (one report's records, bounded by its calendar keys) are
counted first and broadcast when there are at most ``BROADCAST_MAX_KEYS``,
so the store is never shuffled and a key holding many fields cannot skew
a task; a larger record set falls back to a shuffle join.

``publish_with_client`` sends records to a live key-value store from the
executors through any client factory, one pipeline per partition;
``publish_to_redis`` does so for Redis when the ``redis`` package exists.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.sinks.records import RECORD_COLUMNS
from faresight.workspace import is_complete, list_subdirs

KEY = ["hash_key", "field"]

# Largest set of published keys that is broadcast to the store's tasks.
BROADCAST_MAX_KEYS = 2_000_000


def _bounded_broadcast(keys: DataFrame) -> DataFrame:
    return F.broadcast(keys) if keys.count() <= BROADCAST_MAX_KEYS else keys


def normalise_store(store: DataFrame) -> DataFrame:
    """One row per (hash_key, field); stored copies of a pair are identical."""
    return store.select(*RECORD_COLUMNS).dropDuplicates(KEY)


def upsert(store: DataFrame, records: DataFrame) -> DataFrame:
    new = records.select(*RECORD_COLUMNS)
    kept = store.select(*RECORD_COLUMNS).join(_bounded_broadcast(new.select(*KEY)), KEY, "left_anti")
    return kept.unionByName(new)


def replace_keys(store: DataFrame, records: DataFrame) -> DataFrame:
    new = records.select(*RECORD_COLUMNS)
    keys = _bounded_broadcast(new.select("hash_key").distinct())
    kept = store.select(*RECORD_COLUMNS).join(keys, "hash_key", "left_anti")
    return kept.unionByName(new)


# Fields whose values are long fractions: summed in another order, they differ
# in the last digits.
FRACTION_FIELDS = ("AvgTip", "StdDevTip")


def audit(store: DataFrame, records: DataFrame) -> DataFrame:
    """Every field on which a store and the records of the reports disagree.

    ``status`` is ``missing`` (not stored), ``outdated`` (stored with another
    value), ``leftover`` (stored under a published key, but in no record) or
    ``unknown_key`` (stored under a key without records).  ``records`` are read
    twice, so they should be a written table."""
    stored = normalise_store(store).withColumnRenamed("value", "stored_value").withColumn("stored", F.lit(True))
    expected = records.select(*RECORD_COLUMNS).withColumnRenamed("value", "report_value").withColumn("expected", F.lit(True))
    keys = records.select("hash_key").distinct().withColumn("published", F.lit(True))
    old, new = (F.col(c).try_cast("double") for c in ("stored_value", "report_value"))
    close = F.col("field").isin(*FRACTION_FIELDS) & (F.abs(old - new) <= 1e-9 * F.greatest(F.abs(old), F.abs(new)))
    same = F.col("stored_value").eqNullSafe(F.col("report_value")) | F.coalesce(close, F.lit(False))
    status = (F.when(F.col("stored").isNull(), "missing").when(F.col("expected").isNotNull(), F.when(~same, "outdated"))
              .when(F.col("published").isNotNull(), "leftover").otherwise("unknown_key"))
    return (stored.join(expected, KEY, "full_outer").join(_bounded_broadcast(keys), "hash_key", "left")
            .withColumn("status", status).where("status is not null")
            .select(*KEY, "status", "stored_value", "report_value"))


class VersionedStore:
    """A serving store kept as numbered complete versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, version: int) -> str:
        return f"{self.root}/v={version:06d}"

    def versions(self) -> list[int]:
        out = []
        for name in list_subdirs(self.spark, self.root):
            if name.startswith("v=") and is_complete(self.spark, f"{self.root}/{name}"):
                out.append(int(name[2:]))
        return sorted(out)

    def latest_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def read(self, version: int | None = None) -> DataFrame:
        version = self.latest_version() if version is None else version
        if version is None:
            return self.spark.createDataFrame([], "hash_key string, field string, value string")
        return self.spark.read.parquet(self._path(version))

    def write(self, df: DataFrame, version: int) -> DataFrame:
        """Write ``df`` as ``version`` (replacing a partial one) and read it back."""
        path = self._path(version)
        if not is_complete(self.spark, path):
            df.select(*RECORD_COLUMNS).write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def initialise(self, snapshot: DataFrame) -> DataFrame:
        """Version 0: a snapshot of an existing store."""
        return self.write(normalise_store(snapshot), 0)

    def publish(self, records: DataFrame, *, replace: bool = False) -> DataFrame:
        """Apply ``records`` to the latest version as the next version."""
        current = self.latest_version()
        base = self.read(current)
        nxt = 0 if current is None else current + 1
        return self.write(replace_keys(base, records) if replace else upsert(base, records), nxt)

    def apply(self, changes: DataFrame) -> None:
        """Set and delete fields (``hash_key, field, new_value``; null deletes) as the next version."""
        current = self.latest_version()
        kept = self.read(current).join(changes.select(*KEY), KEY, "left_anti")
        new = changes.where("new_value is not null").select(*KEY, F.col("new_value").alias("value"))
        self.write(kept.unionByName(new), 0 if current is None else current + 1)

    def publish_step(self, records: DataFrame, version: int, *, replace: bool = False) -> DataFrame:
        """Apply ``records`` to ``version - 1`` as ``version``.

        A pipeline gives each of its publishes a fixed version, so a restart
        skips the publishes that completed and redoes only the rest."""
        if is_complete(self.spark, self._path(version)):
            return self.read(version)
        base = self.read(version - 1)
        return self.write(replace_keys(base, records) if replace else upsert(base, records), version)


def publish_with_client(records: DataFrame, client_factory: Callable[[], object], key_prefix: str = "",
                        batch_size: int = 1000) -> None:
    """HSET every record through a key-value client, from the executors.

    ``client_factory`` is a picklable callable that returns, on an executor,
    an object with ``hset(key, field, value)``; when it also has
    ``pipeline()``, writes are batched ``batch_size`` at a time and sent
    with ``execute()``.  Each partition opens its own client, so the records
    never pass through Spark's driver.  HSET keeps fields that are not
    republished, like ``upsert``."""

    def send(rows) -> None:
        client = client_factory()
        pipe = client.pipeline() if hasattr(client, "pipeline") else None
        target = pipe if pipe is not None else client
        for i, row in enumerate(rows, 1):
            target.hset(key_prefix + row["hash_key"], row["field"], row["value"])
            if pipe is not None and i % batch_size == 0:
                pipe.execute()
        if pipe is not None:
            pipe.execute()
        close = getattr(client, "close", None)
        if close is not None:
            close()

    records.select(*RECORD_COLUMNS).foreachPartition(send)


class RedisClientFactory:
    """Opens a Redis client on an executor (needs the optional ``redis`` package)."""

    def __init__(self, url: str):
        self.url = url

    def __call__(self):
        import redis  # optional dependency, imported where the client is opened

        return redis.Redis.from_url(self.url)


def publish_to_redis(records: DataFrame, url: str, key_prefix: str = "") -> None:
    """HSET every record into the Redis server at ``url``."""
    publish_with_client(records, RedisClientFactory(url), key_prefix)


__all__ = ["KEY", "normalise_store", "upsert", "replace_keys", "audit", "VersionedStore", "publish_with_client",
           "RedisClientFactory", "publish_to_redis"]

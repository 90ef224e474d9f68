"""Publishing only what changed, with an account of what a store confirmed.

A publisher compares new records with those that the store is known to hold and
sends the difference: new values, and deletions of fields that no record backs any
more.  Differences go out in batches.  Each batch that was sent is noted before the
next one, so a run that is repeated after a stop sends only the rest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.operators.prepare import stage_table
from faresight.sinks.records import RECORD_COLUMNS
from faresight.sinks.store import FRACTION_FIELDS, KEY, VersionedStore
from faresight.workspace import is_complete, list_subdirs

# Changed fields that go out together; one batch is sent again if a run stops within it.
BATCH_FIELDS = 100_000

_CHANGES = "hash_key string, field string, old_value string, new_value string"


def changed_fields(held: DataFrame, records: DataFrame) -> DataFrame:
    """``hash_key``, ``field``, ``old_value`` (null if the store has none) and
    ``new_value`` (null if it has to go) wherever a store and new records differ.
    Fractions that differ only in their last digits count as equal."""
    old = held.select(*KEY, F.col("value").alias("old_value"))
    new = records.select(*KEY, F.col("value").alias("new_value"))
    a, b = (F.col(c).try_cast("double") for c in ("old_value", "new_value"))
    close = F.col("field").isin(*FRACTION_FIELDS) & (F.abs(a - b) <= 1e-9 * F.greatest(F.abs(a), F.abs(b)))
    same = F.col("old_value").eqNullSafe(F.col("new_value")) | F.coalesce(close, F.lit(False))
    return old.join(new, KEY, "full_outer").where(~same).select(*KEY, "old_value", "new_value")


def with_changes(held: DataFrame, changes: DataFrame) -> DataFrame:
    """The records of a store after ``changes``."""
    kept = held.select(*RECORD_COLUMNS).join(changes.select(*KEY), KEY, "left_anti")
    return kept.unionByName(changes.where("new_value is not null").select(*KEY, F.col("new_value").alias("value")))


def send_with_client(changes: DataFrame, client_factory: Callable[[], object], key_prefix: str = "") -> None:
    """Apply changes through a key-value client with ``hset`` and ``hdel``, from the executors."""

    def send(rows) -> None:
        client = client_factory()
        for row in rows:
            if row["new_value"] is None:
                client.hdel(key_prefix + row["hash_key"], row["field"])
            else:
                client.hset(key_prefix + row["hash_key"], row["field"], row["new_value"])
        close = getattr(client, "close", None)
        if close is not None:
            close()

    changes.foreachPartition(send)


class ChangePublisher:
    """Brings a store to new records and keeps account of it under ``root``.

    ``send`` applies a table of changes to the store and raises if it fails.
    Sending a batch twice must do no harm, as with ``hset`` and ``hdel``."""

    def __init__(self, spark: SparkSession, root: str, send: Callable[[DataFrame], None], batch_fields: int = BATCH_FIELDS):
        self.spark, self.root, self.send, self.batch_fields = spark, root.rstrip("/"), send, batch_fields
        self.account = VersionedStore(spark, f"{self.root}/confirmed")

    def _sent(self, run: int) -> list[str]:
        """Batches of a run that the store confirmed."""
        path = f"{self.root}/sent/{run:06d}"
        return [f"{path}/{d}" for d in list_subdirs(self.spark, path) if is_complete(self.spark, f"{path}/{d}")]

    def confirmed(self) -> DataFrame:
        """The records that the store is known to hold, those of an unfinished run included."""
        version = self.account.latest_version()
        run = 0 if version is None else version + 1
        sent = self._sent(run)
        if not sent:
            return self.account.read()
        return self.account.write(with_changes(self.account.read(), self.spark.read.schema(_CHANGES).parquet(*sent)), run)

    def publish(self, records: DataFrame) -> DataFrame:
        """Send what differs from the confirmed records, and return it."""
        held = self.confirmed()
        version = self.account.latest_version()
        run = 0 if version is None else version + 1
        changes = stage_table(self.spark, changed_fields(held, records), f"{self.root}/changes/{run:06d}", force=True)
        batches = -(-changes.count() // self.batch_fields)
        number = F.pmod(F.xxhash64(*KEY), F.lit(max(batches, 1)))
        for batch in range(batches):
            part = changes.where(number == batch)
            self.send(part)
            part.write.mode("overwrite").parquet(f"{self.root}/sent/{run:06d}/{batch:06d}")
        if batches:
            self.account.write(with_changes(held, changes), run)
        return changes

"""A content-addressed archive of WARC records.

An archive is two tables.  ``payloads`` holds each distinct payload once, under
its SHA-256 digest; ``records`` holds every record's exact header block with
the digest of its payload.  Joining them gives back the records byte for byte,
and every payload is checked against its digest when it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.llm._tables import stored

_HEX32 = "0123456789abcdefghijklmnopqrstuv"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of binary ``data`` as 32 upper-case base32 characters, as WARC
    digests are written.  Five hexadecimal digits make four base32 characters."""
    digest = F.sha1(data)
    parts = [F.lpad(F.lower(F.conv(F.substring(digest, i, 5), 16, 32)), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), _HEX32, _BASE32)


def write_archive(pages: DataFrame, path: str, min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Archive one record per row of ``pages`` (``page_id``, ``url``, ``html``).

    Of the records whose payloads are equal and have at least ``min_bytes``
    bytes, the one with the least page id is a response and the others revisit
    it; all shorter ones are responses.  A null html is an empty payload, a null
    url an empty target; null page ids come last, and of rows that repeat a
    page id and payload one is the response.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    facts = stored(pages.select("page_id", "url", payload.alias("payload"))
                   .select("page_id", "url", F.sha2("payload", 256).alias("digest"), base32_sha1(F.col("payload")).alias("sha1"),
                           F.octet_length("payload").cast("long").alias("size"))
                   .withColumn("row", F.monotonically_increasing_id()), "warc-facts")
    # Null ids sort last; the row number settles repeated ids.
    first = (facts.groupBy("digest")
             .agg(F.min(F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "row")).alias("first"))
             .select("digest", F.col("first.page_id").alias("first_id"), F.col("first.row").alias("first_row")))
    revisit = (F.col("size") >= min_bytes) & (F.col("row") != F.col("first_row"))
    name = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    line = lambda key, value: F.concat(F.lit(f"{key}: "), value, F.lit("\r\n"))
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")
    (facts.join(first, "digest")
     .withColumn("record_type", F.when(revisit, "revisit").otherwise("response"))
     .withColumn("refers_to", F.when(revisit, F.col("first_id")))
     .withColumn("header", F.concat(
         F.lit("WARC/1.1\r\n"), line("WARC-Type", F.col("record_type")), line("WARC-Record-ID", name(F.col("page_id"))),
         line("WARC-Date", F.lit(date)), line("WARC-Target-URI", url),
         line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
         F.when(revisit, line("WARC-Refers-To", name(F.col("first_id")))).otherwise(""),
         line("Content-Type", F.lit("text/html")),
         line("Content-Length", F.when(revisit, F.lit("0")).otherwise(F.col("size").cast("string"))), F.lit("\r\n")))
     .select("page_id", "digest", "record_type", "refers_to", "header")
     .write.parquet(f"{path}/records"))
    # Copies meet in each task before the shuffle, so a common payload moves once a task.
    (pages.select(payload.alias("payload")).select(F.sha2("payload", 256).alias("digest"), "payload")
     .dropDuplicates(["digest"]).write.parquet(f"{path}/payloads"))


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """``digest`` and ``payload`` of an archive; a payload that doesn't match its
    digest stops the read."""
    payloads = spark.read.parquet(f"{path}/payloads")
    return payloads.select("digest", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload"))
                           .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "digest"))).alias("payload"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive: ``page_id``, ``record_type``, ``refers_to``,
    ``header``, ``payload`` (of revisits too) and ``record``, its exact bytes."""
    records = spark.read.parquet(f"{path}/records").join(read_payloads(spark, path), "digest")
    body = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return records.withColumn("record", F.concat(F.encode("header", "UTF-8"), body, F.lit(b"\r\n\r\n"))).drop("digest")


def record_digests(spark: SparkSession, path: str) -> DataFrame:
    """Every record with the size and SHA-1 of its full payload, taken from the
    stored bytes: ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type``, ``refers_to`` and ``header``."""
    facts = read_payloads(spark, path).select(
        "digest", F.octet_length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest"))
    return (spark.read.parquet(f"{path}/records").join(facts, "digest")
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "header"))

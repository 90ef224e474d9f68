"""Report files: one sorted CSV file with a header and ``;`` separator.

``repartition(1)`` moves the finished report (one row per month, hour or day)
into one task; everything upstream keeps its parallelism.  Spark's CSV
writer trims leading and trailing white space of fields, writes NULL as an
empty field and quotes a field holding ``;`` or ``"`` with backslash escapes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_sorted_csv(df: DataFrame, path: str, order: Sequence[Column | str]) -> None:
    """Write ``df`` as a single CSV file under ``path``, replacing earlier output."""
    (df.repartition(1).sortWithinPartitions(*order)
     .write.mode("overwrite").option("header", True).option("sep", ";").csv(path))


def csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the CSV file written under ``path``: ``(line_no, line)``,
    numbered from 1 in file order, the header being line 1."""
    text = spark.read.text(path)
    ordered = Window.orderBy(F.monotonically_increasing_id())
    return text.select(F.row_number().over(ordered).cast("int").alias("line_no"),
                       F.col("value").alias("line"))

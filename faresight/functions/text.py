"""Text forms of report values.

* ``format_decimal``: at most N decimals, rounded half-even on the double's
  exact value, no trailing zeros and no bare point (``0.155``, ``12``,
  ``0``, never ``-0``); infinities print as ``∞`` and ``-∞``.  This is Java's
  ``DecimalFormat`` through Spark's ``format_number`` with a pattern, so it
  stays inside generated code.
* ``double_text``: the double's shortest decimal text with at least one
  decimal, in exponent form below 0.001 (``2.0``, ``1.0E-4``), i.e. Spark's
  cast of a double to string.
* ``zone_label``: ``Borough - Zone``, a null part printed ``null``.
* ``pack_distribution`` / ``unpack_distribution``: an array of shares as one
  ``-``-joined text and back.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def decimal_pattern(digits: int) -> str:
    return "#." + "#" * digits if digits > 0 else "#"


def format_decimal(value: Column | str, digits: int) -> Column:
    text = F.call_function("format_number", _c(value), F.lit(decimal_pattern(digits)))
    return F.when(text == "-0", "0").otherwise(text)


def double_text(value: Column | str) -> Column:
    return _c(value).cast("string")


def integer_text(value: Column | str) -> Column:
    return _c(value).cast("bigint").cast("string")


def zone_label(borough: Column | str = "Borough", zone: Column | str = "Zone") -> Column:
    return F.concat(F.coalesce(_c(borough), F.lit("null")), F.lit(" - "),
                    F.coalesce(_c(zone), F.lit("null")))


def pack_distribution(shares: Column | str, digits: int) -> Column:
    """``[0.25, 0.0, 1/12]`` -> ``'0.25-0-0.083333'``."""
    pattern = F.lit(decimal_pattern(digits))
    return F.array_join(F.transform(_c(shares), lambda x: F.call_function("format_number", x, pattern)),
                        "-")


def unpack_distribution(packed: Column | str) -> Column:
    """The inverse split of ``pack_distribution``, as texts."""
    return F.split(_c(packed), "-")

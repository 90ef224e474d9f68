"""The tip ratio ``tip / (total - tolls)``.

The tip is deliberately not removed from the divisor, and the result is a
fraction, never a percentage.  The two profiles differ only on a zero
divisor:

* core: 0/0 is 0 (it lowers the month's mean) and x/0 is +Infinity or
  -Infinity by the sign of x; the result is never NaN.
* sql: a zero divisor gives NULL, which ``avg`` skips and ``count(*)`` keeps.

``try_divide`` keeps both safe under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ratio_divisor(total: Column | str = "total_amount", tolls: Column | str = "tolls_amount") -> Column:
    return _c(total) - _c(tolls)


def tip_ratio_sql(tip: Column | str = "tip_amount", tolls: Column | str = "tolls_amount",
                  total: Column | str = "total_amount") -> Column:
    return F.try_divide(_c(tip), ratio_divisor(total, tolls))


def tip_ratio_core(tip: Column | str = "tip_amount", tolls: Column | str = "tolls_amount",
                   total: Column | str = "total_amount") -> Column:
    t = _c(tip)
    divisor = ratio_divisor(total, tolls)
    return (F.when(divisor != 0, F.try_divide(t, divisor))
            .when(t == 0, F.lit(0.0))
            .when(t > 0, F.lit(float("inf")))
            .when(t < 0, F.lit(float("-inf"))))

"""Study parameters shared by every report.

The reports cover yellow-taxi trips of one study period, December 2021 to
February 2022.  The period, the payment codes of the tip report, the zone id
range and the number of ranked destinations are parameters with these
defaults; nothing in the library hard-codes them elsewhere.
"""

from __future__ import annotations

import enum
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


class Profile(str, enum.Enum):
    """The two flavours of every report.

    ``CORE`` is the default: 0/0 tip ratios count as 0, x/0 as an infinity,
    deviations are population deviations and texts are rounded.  ``SQL`` is
    the plain SQL reading of the same questions: a zero divisor gives no
    ratio, deviations are sample deviations and values keep full precision.
    """

    CORE = "core"
    SQL = "sql"


@dataclass(frozen=True)
class StudyPeriod:
    """Half-open wall-clock interval ``[start, end)`` of the study."""

    start: datetime = datetime(2021, 12, 1)
    end: datetime = datetime(2022, 3, 1)

    def start_lit(self) -> Column:
        return ntz_literal(self.start)

    def end_lit(self) -> Column:
        return ntz_literal(self.end)

    def contains(self, ts: Column) -> Column:
        """True where ``ts`` lies in the period; written on the raw column so
        the comparison reaches the Parquet scan as a pushed filter."""
        return (ts >= self.start_lit()) & (ts < self.end_lit())

    def months(self) -> list[tuple[int, int]]:
        """Calendar months the period touches, in order."""
        out = []
        y, m = self.start.year, self.start.month
        while datetime(y, m, 1) < self.end:
            out.append((y, m))
            y, m = (y + 1, 1) if m == 12 else (y, m + 1)
        return out


DEFAULT_PERIOD = StudyPeriod()

# Payment codes: 1 card, 2 cash, 3 no charge, 4 dispute, 5 unknown, 6 voided.
TIP_REPORT_PAYMENT_TYPES: tuple[int, ...] = (1,)
PAYMENT_CODE_RANGE: tuple[int, int] = (1, 6)

# Taxi zones are numbered 1..265; the hourly report has one share per zone.
ZONE_COUNT = 265

# Destinations listed per day in the daily report.
TOP_DESTINATIONS = 5

# Decimal places of the rounded texts: 4 for ratios, means and deviations,
# 6 for zone shares.
REPORT_DIGITS = 4
SHARE_DIGITS = 6

# Monthly trip files are named ``<prefix>_<yyyy>_<mm>``.
MONTHLY_TABLE_PREFIX = "yellow"


def ntz_literal(ts: datetime) -> Column:
    """A TIMESTAMP_NTZ literal; wall-clock, independent of the session zone."""
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def monthly_table_name(year: int, month: int, prefix: str = MONTHLY_TABLE_PREFIX) -> str:
    return f"{prefix}_{year:04d}_{month:02d}"


def monthly_table_names(period: StudyPeriod = DEFAULT_PERIOD,
                        prefix: str = MONTHLY_TABLE_PREFIX) -> list[str]:
    return [monthly_table_name(y, m, prefix) for y, m in period.months()]


def month_of_table(name: str) -> tuple[int, int]:
    """``yellow_2022_01`` -> ``(2022, 1)``."""
    parts = name.rsplit("_", 2)
    return int(parts[-2]), int(parts[-1])

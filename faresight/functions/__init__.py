"""Column expressions applied across trip and report tables."""

from faresight.functions.keys import (day_label, day_of, hour_label, hour_label_sql, hour_start,
                                      month_label, padded_month, with_time_keys)
from faresight.functions.ratio import ratio_divisor, tip_ratio_core, tip_ratio_sql
from faresight.functions.text import (double_text, format_decimal, integer_text, pack_distribution,
                                      unpack_distribution, zone_label)

__all__ = [
    "day_label", "day_of", "hour_label", "hour_label_sql", "hour_start", "month_label",
    "padded_month", "with_time_keys", "ratio_divisor", "tip_ratio_core", "tip_ratio_sql",
    "double_text", "format_decimal", "integer_text", "pack_distribution", "unpack_distribution",
    "zone_label",
]

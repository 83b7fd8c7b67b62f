"""Column expressions shared by the operators: parsing, money and text."""

from martlake.functions.money import (INR_TO_USD, MONEY, TOTAL, line_revenue, nan_to_null,
                                      percent, to_usd, total)
from martlake.functions.parsing import (date_key, epoch_seconds, time_bucket, iso_date, 
                                        iso_timestamp, long_english_date, month_key)
from martlake.functions.text import standard_city, strip_whitespace, title_case

__all__ = [
    "INR_TO_USD", "MONEY", "TOTAL", "date_key", "epoch_seconds", "time_bucket", "iso_date",
    "iso_timestamp", "line_revenue", "long_english_date", "month_key", "nan_to_null", "percent",
    "standard_city", "strip_whitespace", "title_case", "to_usd", "total",
]

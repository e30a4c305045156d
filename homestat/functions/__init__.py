"""Column expressions shared by the operators.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
codegen; none is a Python UDF.
"""

from homestat.functions.parsing import parse_date_text, parse_plain_number, parse_whole_number
from homestat.functions.numeric import flag, percent_label, round2, safe_divide
from homestat.functions.dates import month_key, month_start, next_month_start

__all__ = [
     "flag", "month_key",
    "month_start", "next_month_start", "parse_date_text",
    "parse_plain_number", "parse_whole_number", "percent_label", "round2", "safe_divide",
]

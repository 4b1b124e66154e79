"""Column expressions: parsing, text clean-up, calendar fields, bands and exact ratios.

Everything here returns a ``pyspark.sql.Column`` built from built-in functions,
so it stays inside whole-stage code generation.
"""

from bankmart.functions.arithmetic import is_revenue, ratio, revenue_amount, sum_money
from bankmart.functions.bands import age_group, balance_band, tenure_band
from bankmart.functions.calendar import (
    day_name,
    is_weekend,
    iso_week,
    iso_weekday,
    month_key,
    month_name,
    quarter_label,
)
from bankmart.functions.parse import (
    fits_integer,
    fits_money,
    fits_number,
    is_date_text,
    is_integer_text,
    is_number_text,
    parse_date,
    parse_decimal,
    parse_double,
    parse_int,
    parse_money,
    try_parse_date,
    try_parse_hour,
)
from bankmart.functions.text import is_blank, strip_text

__all__ = [
    "age_group", "balance_band", "day_name", "fits_integer", "fits_money", "fits_number", "is_blank", "is_date_text",
    "is_integer_text", "is_number_text", "is_revenue", "is_weekend", "iso_week",
    "iso_weekday", "month_key", "month_name", "parse_date", "parse_decimal",
    "parse_double", "parse_int", "parse_money", "quarter_label", "ratio",
    "revenue_amount", "strip_text", "sum_money", "tenure_band", "try_parse_date",
    "try_parse_hour",
]

"""Calendar attributes of a date column."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_key(date: Column) -> Column:
    """The month as 'yyyy-MM', derived from the parsed date.

    The first seven characters of the date's ISO text: the same label as
    ``date_format(date, 'yyyy-MM')`` for four-digit years, without running a
    pattern formatter on every row before the grouping.
    """
    return F.substring(date.cast("string"), 1, 7)


def quarter_label(date: Column) -> Column:
    return F.format_string("Q%d", F.quarter(date))


def month_name(date: Column) -> Column:
    """Full English month name ('January'); ``monthname`` would abbreviate."""
    return F.date_format(date, "MMMM")


def day_name(date: Column) -> Column:
    """Full English day name ('Saturday'); ``dayname`` would abbreviate."""
    return F.date_format(date, "EEEE")


def iso_week(date: Column) -> Column:
    """ISO-8601 week number; 2022-01-01 is in week 52."""
    return F.weekofyear(date)


def iso_weekday(date: Column) -> Column:
    """1 for Monday to 7 for Sunday (``dayofweek`` starts on Sunday)."""
    return F.weekday(date) + 1


def is_weekend(date: Column) -> Column:
    return F.when(F.weekday(date) >= 5, "Yes").otherwise("No")

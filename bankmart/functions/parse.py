"""Strict parsers for the raw text columns.

Raw deliveries are text. A value the star refresh depends on must parse, or
the job fails with ``raise_error`` (whatever the session's ANSI setting);
optional values parse to NULL instead. The accepted grammar:

* integer: an optional minus sign and digits;
* number: an integer, optionally followed by a point and digits;
* date: year-month-day, four-digit year, one- or two-digit month and day,
  forming a real calendar date.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^-?[0-9]+\z"
NUMBER_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
TIME_TEXT = r"^([01]?[0-9]|2[0-3]):[0-5][0-9]\z"

# Wide enough that any realistic money text converts without loss before rounding.
_WIDE_DECIMAL = "decimal(38,18)"


def is_integer_text(col: Column) -> Column:
    return F.coalesce(col.rlike(INTEGER_TEXT), F.lit(False))


def is_number_text(col: Column) -> Column:
    return F.coalesce(col.rlike(NUMBER_TEXT), F.lit(False))


def try_parse_date(col: Column) -> Column:
    """The date a year-month-day text names, or NULL when it is not a valid date.

    Once the pattern has fixed the shape, the built-in text-to-date cast reads
    one- or two-digit months and days and rejects impossible dates; it is
    several times cheaper per row than a pattern-driven date formatter.
    """
    return F.when(col.rlike(DATE_TEXT), col.try_cast("date"))


def try_parse_hour(col: Column) -> Column:
    """The hour of an hour-and-minute text such as '9:05' or '09:05', or NULL when it is no time of day."""
    return F.when(col.rlike(TIME_TEXT), F.substring_index(col, ":", 1).try_cast("int"))


def is_date_text(col: Column) -> Column:
    return try_parse_date(col).isNotNull()


def fits_integer(col: Column) -> Column:
    """Whether the text is an integer that ``parse_int`` can hold; False for NULL."""
    return is_integer_text(col) & col.try_cast("int").isNotNull()


def fits_number(col: Column) -> Column:
    """Whether ``parse_double`` reads the text; False for NULL."""
    return is_number_text(col) & col.try_cast("double").isNotNull()


def fits_money(col: Column) -> Column:
    """Whether the text is an amount that ``parse_money`` can hold; False for NULL."""
    return is_number_text(col) & F.round(col.try_cast(_WIDE_DECIMAL), 2).try_cast("decimal(18,2)").isNotNull()


def _or_fail(parsed: Column, raw: Column, what: str) -> Column:
    """``parsed``, or a job failure naming the raw value when it is NULL.

    ``coalesce`` evaluates the parse once per row; a CASE on ``parsed IS NOT
    NULL`` would evaluate it twice.
    """
    message = F.concat(F.lit(f"cannot parse {what}: "), F.coalesce(raw, F.lit("NULL")))
    return F.coalesce(parsed, F.raise_error(message))


def parse_date(col: Column, what: str = "date") -> Column:
    """Parse a required date; the job fails on a value that is not a valid date."""
    return _or_fail(try_parse_date(col), col, what)


def parse_decimal(col: Column, what: str = "number") -> Column:
    """Exact decimal value of a required number text; fails on anything else."""
    return _or_fail(F.when(col.rlike(NUMBER_TEXT), col.try_cast(_WIDE_DECIMAL)), col, what)


def parse_money(col: Column, what: str = "amount") -> Column:
    """A required money text rounded half away from zero to 2 places, as decimal(18,2)."""
    return F.round(parse_decimal(col, what), 2).cast("decimal(18,2)")


def parse_double(col: Column, what: str = "number") -> Column:
    """Numeric value of a required number text as a double; fails on anything else."""
    return _or_fail(F.when(col.rlike(NUMBER_TEXT), col.try_cast("double")), col, what)


def parse_int(col: Column, what: str = "integer") -> Column:
    """Value of a required integer text; fails on anything else."""
    return _or_fail(F.when(col.rlike(INTEGER_TEXT), col.try_cast("int")), col, what)

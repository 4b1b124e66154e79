"""Text clean-up that matches Unicode white space, not just ASCII spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: with (?U), \s is any Unicode white space (tab, newline, no-break space, ...).
_OUTER_SPACE = r"(?U)^\s+|\s+$"
_ONLY_SPACE = r"(?U)^\s*$"


def strip_text(col: Column) -> Column:
    """Remove leading and trailing white space of any kind; NULL stays NULL.

    ``F.trim`` only removes ASCII spaces, so tabs, newlines and no-break spaces
    would survive it.
    """
    return F.regexp_replace(col, _OUTER_SPACE, "")


def is_blank(col: Column) -> Column:
    """True for a non-NULL value that is empty or only white space; NULL for NULL."""
    return col.rlike(_ONLY_SPACE)

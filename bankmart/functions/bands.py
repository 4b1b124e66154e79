"""Labelled bands over age, tenure and balance. A NULL input gives a NULL label."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bankmart.constants import (
    AGE_GROUP_TOP,
    AGE_GROUPS,
    BALANCE_BAND_TOP,
    BALANCE_BANDS,
    TENURE_BAND_TOP,
    TENURE_BANDS,
)


def _bands(value: Column, bounds, top: str, inclusive: bool) -> Column:
    label = None
    for bound, name in bounds:
        test = value <= bound if inclusive else value < bound
        label = F.when(test, name) if label is None else label.when(test, name)
    return label.when(value.isNotNull(), top)


def age_group(age: Column, bounds=AGE_GROUPS, top: str = AGE_GROUP_TOP) -> Column:
    """At most 25 '18-25' (younger included), at most 40 '26-40', at most 60 '41-60', else '60+'."""
    return _bands(age, bounds, top, inclusive=True)


def tenure_band(days: Column, bounds=TENURE_BANDS, top: str = TENURE_BAND_TOP) -> Column:
    """Below 365 days new (negative included), below 1095 growing, else loyal."""
    return _bands(days, bounds, top, inclusive=False)


def balance_band(balance: Column, bounds=BALANCE_BANDS, top: str = BALANCE_BAND_TOP) -> Column:
    """Band of the unrounded balance: below 0, below 5000, below 50000, else '50k+'."""
    return _bands(balance, bounds, top, inclusive=False)

"""Equi-joins whose hot keys Spark can split across tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_join(large: DataFrame, small: DataFrame, large_key: str, small_key: str, how: str) -> DataFrame:
    """``large.join(small, large[large_key] == small[small_key], how)``, open to skew splitting.

    Adaptive execution splits a hot key only if both inputs come straight from a
    shuffle. A side that was deduplicated on the same key does not, as it is
    already laid out by that key. Joining on the key's hash as well makes Spark
    shuffle both sides anew and changes no result.
    """
    same = large[large_key] == small[small_key]
    return large.join(small, same & (F.xxhash64(large[large_key]) == F.xxhash64(small[small_key])), how)

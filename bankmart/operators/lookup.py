"""Left lookups that mark a miss with a default label."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.constants import UNKNOWN
from bankmart.operators.spread import spread_join


def lookup(facts: DataFrame, side: DataFrame, key: str, columns, default: str = UNKNOWN,
           side_key: str = None) -> DataFrame:
    """Add ``columns`` of ``side`` to ``facts`` by a left equi-join on ``key``.

    ``side`` must hold at most one row per key, so the join never adds or
    drops fact rows. A fact whose key finds no row (a NULL key finds none)
    gets ``default`` in every looked-up column; a matched NULL value stays
    NULL, because the miss is detected with a match marker, not coalesce.
    Facts stream past a hash table of the side, so a task never sorts them and its memory
    depends on the side alone, even where one key carries a large share of the
    facts. Spark can split such keys (see ``spread_join``).
    """
    side_key = side_key or key
    marker = "_lookup_hit"
    prefixed = side.select(
        F.col(side_key).alias("_lookup_key"),
        F.lit(True).alias(marker),
        *[F.col(c).alias(f"_lookup_{c}") for c in columns],
    )
    joined = spread_join(facts, prefixed.hint("shuffle_hash"), key, "_lookup_key", "left")
    kept = [facts[c] for c in facts.columns if c not in columns]
    added = [
        F.when(F.col(marker), F.col(f"_lookup_{c}")).otherwise(F.lit(default)).alias(c)
        for c in columns
    ]
    return joined.select(*kept, *added)

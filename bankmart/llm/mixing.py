"""Mix sources to target weights by weighted sampling without replacement."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankmart.llm.store import written
from bankmart.llm.words import document_key, unpacked

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple = (5, 2, 1), share: float = 1.5,
                   max_epochs: int = 2) -> DataFrame:
    """Words to take from each source: ``source, source_size, target``.

    Sources in name order (NULL last) weigh ``weights`` in turn and split
    ``share`` times all words. No target exceeds ``max_epochs`` times its source;
    what is cut there goes to the other sources by weight. Ordered by how soon
    they reach that limit, sources are full up to the first one whose part of
    what is left fits. Works on one row per source.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source"))
    index = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                         (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    fill = Window.orderBy(F.col("source_size") * max_epochs / F.col("weight"), F.col("source"))
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    rest = fill.rowsBetween(0, Window.unboundedFollowing)
    limit = F.col("source_size") * F.lit(float(max_epochs))
    level = ((F.sum("source_size").over(Window.partitionBy()) * share
              - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(rest))
    open_level = F.min(F.when(F.col("level") * F.col("weight") < F.col("limit"), F.struct("place", "level"))
                       ).over(Window.partitionBy())["level"]
    return (sizes.withColumn("weight", index)
            .withColumns({"level": level, "limit": limit, "place": F.row_number().over(fill)})
            .withColumn("open_level", open_level)
            .select("source", "source_size",
                    F.least(F.col("limit"), F.coalesce(F.col("open_level") * F.col("weight"), F.col("limit")))
                    .alias("target")))


def sampling_key(row: Column, weight: Column, seed: int = 0) -> Column:
    """Exponential key ``-ln(u) / weight``; small keys are drawn first.

    ``u`` in (0, 1) is a hash of the row, so reruns and retried tasks agree.
    Missing or non-positive weights count as the smallest.
    """
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), row), 11).cast("double") + 0.5) / float(2 ** 53)
    return -F.log(u) / F.greatest(F.coalesce(weight, F.lit(0.0)), F.lit(1e-3))


def _cuts(rows: DataFrame, weights: tuple, share: float, max_epochs: int) -> DataFrame:
    """Per source: its target, whole ``epochs``, and the key up to which the last, partial one reaches.

    Sizes are first summed per source and key range. Only documents of the range
    in which a source's target ends are then put in order.
    """
    sums = rows.groupBy("source", "slot").agg(F.sum("size").alias("slot_size"))
    targets = source_targets(sums.groupBy("source").agg(F.sum("slot_size").alias("source_size")),
                             weights, share, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.select(F.col("source").alias("s"), "source_size", "target", epochs.cast("long").alias("epochs"))
    plan = plan.withColumn("left", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))
    so_far = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)
    last = (sums.withColumn("until", F.sum("slot_size").over(so_far))
            .join(plan, F.col("source").eqNullSafe(F.col("s"))).where(F.col("until") >= F.col("left"))
            .groupBy("s", "source_size", "target", "epochs", "left")
            .agg(F.min(F.struct("slot", (F.col("until") - F.col("slot_size")).alias("before"))).alias("last")))
    ranges = written(last.select("s", "source_size", "target", "epochs", F.col("last.slot").alias("last_slot"),
                                 (F.col("left") - F.col("last.before")).alias("left")), "mix")

    in_order = Window.partitionBy("s").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    edge = (rows.join(ranges, F.col("source").eqNullSafe(F.col("s")) & (F.col("slot") == F.col("last_slot")))
            .groupBy("s", "left", "key").agg(F.sum("size").alias("size"), F.count("*").alias("equal"))
            .withColumn("until", F.sum("size").over(in_order)).where(F.col("until") >= F.col("left"))
            .groupBy(F.col("s").alias("edge_source")).agg(F.min(F.struct(
                "key", F.floor((F.col("left") - F.col("until") + F.col("size")) / F.col("equal")).alias("part"))).alias("cut")))
    cuts = ranges.join(edge, F.col("s").eqNullSafe(F.col("edge_source")))
    return written(cuts.select("s", "source_size", "target", "epochs", "cut"), "mix")


def mix_sources(docs: DataFrame, quality: DataFrame = None, weights: tuple = (5, 2, 1), share: float = 1.5,
                max_epochs: int = 2, seed: int = 0, slots: int = 4096) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    Adds ``size`` (words), ``source_size``, ``target`` (see ``source_targets``) and
    ``taken``. A source whose target holds whole epochs gives every document
    that often; the rest of the target is drawn by exponential keys scaled by
    quality, and the document that reaches the target gives only the words still
    missing. ``taken`` therefore sums to the target of each source, up to rounding.
    ``quality`` holds ``doc_id, weight`` with one row per document; others weigh 1.

    A NULL source is a source of its own. NULL and empty texts have no words and
    are never taken. Repeated rows are separate documents; if the target ends at
    equal rows, they share what is missing.

    Sizes are summed over ``slots`` ranges of the key first, so no task orders a
    whole source, however large.
    """
    rows = docs.select(
        F.struct("*").alias("row"), document_key().alias("doc"), "source", F.xxhash64("text").alias("hash"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    if quality is None:
        rows = rows.withColumn("weight", F.lit(1.0))
    else:
        known = quality.select(F.col("doc_id").cast("long").alias("doc"), F.col("weight").cast("double"))
        rows = rows.join(known, "doc", "left").withColumn("weight", F.coalesce("weight", F.lit(1.0)))
    rows = rows.withColumn("key", sampling_key(F.struct("doc", "hash"), F.col("weight"), seed))
    # 1 - exp(-key) grows with the key and spreads it evenly over (0, 1).
    rows = rows.withColumn("slot", F.floor((1 - F.exp(-F.col("key"))) * slots).cast("int"))

    cut = F.col("cut.key")
    part = F.when(F.col("key") < cut, F.col("size")).when(F.col("key") == cut, F.col("cut.part")).otherwise(0)
    mixed = rows.join(_cuts(rows, weights, share, max_epochs), F.col("source").eqNullSafe(F.col("s")))
    return unpacked(mixed, docs.columns, {
        "size": F.col("size"), "source_size": F.col("source_size"), "target": F.col("target"),
        "taken": (F.col("epochs") * F.col("size") + part).cast("long")})

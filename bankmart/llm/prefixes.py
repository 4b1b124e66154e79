"""The trie of what conversations have in common from their first turn on.

Turns are hashed in blocks of a fixed length. Conversations are grouped by the
digests of successive blocks first, so each distinct block after the same turns
becomes one row, however many conversations hold it. Turn boundaries inside a
block matter only where siblings diverge; there, and only there, blocks are cut
into turns and grouped again. Texts are never shuffled, only their digests and
lengths.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankmart.llm.store import written
from bankmart.operators.spread import spread_join

# Key of the node without turns, at the top.
ROOT = ""


def _digest(*parts: Column) -> Column:
    """128 bits of SHA-256, as text."""
    return F.substring(F.sha2(F.concat(*parts), 256), 1, 32)


def _keyed_blocks(turns: Column, size: int) -> Column:
    """The turns in blocks of ``size``, each with the keys of the nodes before and at its end.

    A node's key is a digest of the key at the last block's end and of the turns since then.
    """
    starts = F.when(F.size(turns) > 0, F.sequence(F.lit(0), F.size(turns) - 1, F.lit(size)))
    blocks = F.transform(F.coalesce(starts, F.array().cast("array<int>")),
                         lambda start: F.slice(turns, start + 1, F.lit(size)))
    keys = F.aggregate(blocks, F.array(F.lit(ROOT)), lambda keys, block: F.concat(
        keys, F.array(_digest(F.element_at(keys, -1), F.array_join(block["digest"], "")))))
    return F.transform(blocks, lambda block, i: F.struct(
        (i * size).alias("start"), F.get(keys, i).alias("above"), F.get(keys, i + 1).alias("key"), block.alias("turns")))


def _nodes_inside(blocks: DataFrame, *columns: str) -> DataFrame:
    """One row for each turn of each block: ``key, parent, depth, bytes`` and ``columns``."""
    rows = blocks.select("above", "start", "turns", *columns, F.posexplode("turns").alias("i", "turn"))
    until = [_digest(F.col("above"), F.array_join(F.slice("turns.digest", F.lit(1), F.col("i") + more), ""))
             for more in (1, 0)]
    return rows.select(until[0].alias("key"), F.when(F.col("i") == 0, F.col("above")).otherwise(until[1]).alias("parent"),
                       (F.col("start") + F.col("i") + 1).cast("long").alias("depth"), F.col("turn.bytes").alias("bytes"),
                       *columns)


def prefix_trie(turns: DataFrame, conversations: DataFrame = None, block: int = 4) -> DataFrame:
    """One row for each distinct sequence of first turns, with the conversations that start so.

    ``turns`` holds ``conv_id, turn, role, text``; ``conversations`` may name further ``conv_id``
    without turns. Turns are taken by number (NULL first), equal numbers by content. NULL roles and texts
    count as empty, rows without ``conv_id`` are left out, and other columns are ignored.

    A node is named by the smallest ``conv_id`` that passes it and its ``depth`` in turns; the root has
    depth 0. Returns ``conv_id, depth, parent_conv_id, n_convs`` (conversations through the node),
    ``n_children``, ``n_leaves`` (nodes without children, from it down), ``saved_bytes`` (text that
    need not be stored again from it down, when each node is stored once) and ``ends``, the sorted ids
    of conversations that end there. Without any conversation there are no nodes.

    All steps are sums that Spark starts before it shuffles, so neither a first turn that a third of
    all conversations share nor many copies gather in one task. Only ``ends`` collects ids, as an
    array of them is its result.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(
        F.col("turn").cast("long").alias("turn"), _digest(F.length(role).cast("string"), F.lit(":"), role, text).alias("digest"),
        F.octet_length(text).cast("long").alias("bytes")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where(F.col("conv_id").isNotNull()).select(
            F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    # collect_list leaves out NULLs, so a conversation without turns gets an empty array.
    paths = written(rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
                    .select("conv_id", F.size("turns").cast("long").alias("length"),
                            _keyed_blocks(F.col("turns"), block).alias("blocks")), "prefixes")

    # Group by whole blocks, then cut those into turns whose siblings diverge.
    steps = paths.select("conv_id", F.explode("blocks").alias("block")).select("conv_id", "block.*")
    groups = steps.groupBy("start", "above", "key", "turns").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    groups = written(groups, "prefixes")
    siblings = groups.groupBy("above").agg(F.count("*").alias("siblings")).where("siblings > 1")
    shared = spread_join(groups, siblings.withColumnRenamed("above", "fork"), "above", "fork", "left")
    measures = ("n_convs", "conv_id")
    alone = _nodes_inside(shared.where("siblings IS NULL"), *measures)
    forked = (_nodes_inside(shared.where("siblings IS NOT NULL"), *measures)
              .groupBy("key", "parent", "depth", "bytes")
              .agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id")))
    nodes = written(alone.unionByName(forked), "prefixes")

    # Each conversation owns the nodes that bear its id: a run down to its last turn. Its branch begins there.
    children = nodes.groupBy(F.col("parent").alias("inner")).agg(F.count("*").alias("n_children"))
    nodes = spread_join(nodes, children, "key", "inner", "left").withColumn(
        "n_children", F.coalesce("n_children", F.lit(0))).drop("inner")
    nodes = nodes.withColumns({"leaf": (F.col("n_children") == 0).cast("long"),
                               "saved": (F.col("n_convs") - 1) * F.col("bytes")})
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    nodes = written(nodes.withColumns({"leaves": F.sum("leaf").over(below), "saves": F.sum("saved").over(below)}), "prefixes")
    branches = nodes.groupBy(F.col("conv_id").alias("owner")).agg(
        (F.min("depth") - 1).alias("from"), F.sum("leaf").alias("leaves"), F.sum("saved").alias("saves"))

    # A branch counts for every node above it: summed by block, then spread over the block's turns.
    passed = (paths.join(branches.where(F.col("from") > 0), F.col("conv_id") == F.col("owner"))
              .select("from", "leaves", "saves", F.explode("blocks").alias("block"))
              .select("block.*", "leaves", "saves", F.least(F.size("block.turns"), F.col("from") - F.col("block.start"))
                      .cast("int").alias("part")).where("part > 0")
              .withColumn("turns", F.slice("turns", F.lit(1), F.col("part")))
              .groupBy("start", "above", "turns").agg(F.sum("leaves").alias("leaves"), F.sum("saves").alias("saves")))
    passed = (_nodes_inside(passed, "leaves", "saves").groupBy(F.col("key").alias("passed"))
              .agg(F.sum("leaves").alias("more_leaves"), F.sum("saves").alias("more_saves")))

    ends = (paths.groupBy(F.when(F.col("length") == 0, F.lit(ROOT)).otherwise(F.element_at("blocks", -1)["key"]).alias("end"))
            .agg(F.sort_array(F.collect_list("conv_id")).alias("ends")))
    parents = nodes.where("n_children > 0").select(F.col("key").alias("upper"), F.col("conv_id").alias("parent_conv_id"))
    total = paths.agg(F.min("conv_id").alias("first"), F.count("*").alias("n_convs"))

    inner = nodes.where("depth > 1")
    inner = spread_join(inner, parents, "parent", "upper", "left").drop("upper")
    first = nodes.where("depth = 1").join(F.broadcast(total.select(F.col("first").alias("parent_conv_id"))))
    result = spread_join(inner.unionByName(first), passed, "key", "passed", "left")
    result = spread_join(result, ends, "key", "end", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
        (F.col("saves") + F.coalesce("more_saves", F.lit(0))).alias("saved_bytes"),
        F.coalesce("ends", F.array().cast("array<bigint>")).alias("ends"))

    sums = nodes.agg(F.count_if(F.col("depth") == 1).alias("n_children"), F.coalesce(F.sum("leaf"), F.lit(1)).alias("n_leaves"),
                     F.coalesce(F.sum("saved"), F.lit(0)).alias("saved_bytes"))
    turnless = ends.where(F.col("end") == ROOT).agg(F.coalesce(F.first("ends"), F.array().cast("array<bigint>")).alias("ends"))
    root = (total.where("n_convs > 0").join(F.broadcast(sums)).join(F.broadcast(turnless)).select(
        F.col("first").alias("conv_id"), F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_bytes", "ends"))
    return root.unionByName(result)

"""Link embeddings whose cosine reaches a threshold, by tiles in PCA order."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankmart.llm.components import connected_components, local_components
from bankmart.operators.spread import spread_join
from bankmart.session import checkpoint_root, lean_steps

# Leading components compared before the first bound, and in each later step.
STEP = 16

# Tiles travel to their meetings in blocks of about so many bytes.
BLOCK_BYTES = 32 * 1024 * 1024


@dataclass
class Space:
    """Principal axes (columns, largest spread first) and a tree of cuts across them.

    ``cuts[i]`` is ``(axis, value)`` for node ``i``, whose children are ``2i + 1`` (below
    the value) and ``2i + 2``; leaves are numbered from left to right.
    """

    axes: np.ndarray
    cuts: list
    depth: int

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        node = np.zeros(len(vectors), int)
        axis, value = (np.array(x) for x in zip(*self.cuts)) if self.cuts else (np.zeros(0), np.zeros(0))
        for _ in range(self.depth):
            high = vectors[np.arange(len(vectors)), axis[node].astype(int)] >= value[node]
            node = 2 * node + 1 + high
        return node - (2 ** self.depth - 1)

    def reach(self, low: np.ndarray, high: np.ndarray, distance: float) -> list[int]:
        """Leaves that may hold a vector within ``distance`` of the box from ``low`` to ``high``."""
        found, open_nodes = [], [(0, {})]
        while open_nodes:
            node, gaps = open_nodes.pop()
            if node >= len(self.cuts):
                found.append(node - len(self.cuts))
                continue
            axis, value = self.cuts[node]
            for child, gap in ((2 * node + 1, low[axis] - value), (2 * node + 2, value - high[axis])):
                own = {**gaps, axis: max(gap, gaps.get(axis, 0.0))}
                if sum(g * g for g in own.values()) <= distance * distance:
                    open_nodes.append((child, own))
        return found


def fit_space(sample: np.ndarray, leaves: int) -> Space:
    """Axes of a sample of unit vectors, cut at medians into up to ``leaves`` even parts."""
    _, axes = np.linalg.eigh(sample.T @ sample)
    axes = axes[:, ::-1]
    turned = sample @ axes
    depth = max(0, min(math.ceil(math.log2(max(leaves, 1))), int(math.log2(max(len(sample) // 16, 1)))))
    cuts, parts = [], [turned]
    for _ in range(depth):
        below = []
        for part in parts:
            axis = int(np.argmax(part[:, :STEP].var(axis=0))) if len(part) > 1 else 0
            value = float(np.median(part[:, axis])) if len(part) else 0.0
            cuts.append((axis, value))
            high = part[:, axis] >= value
            below += [part[~high], part[high]]
        parts = below
    return Space(axes, cuts, depth)


def _matrix(rows: pa.Array) -> np.ndarray:
    """Equally long lists of doubles as a matrix."""
    return rows.flatten().to_numpy().reshape(len(rows), -1)


def linked_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of unit rows of ``a`` and ``b`` with a dot product of at least ``threshold``.

    Leading components are summed first. What the rest can add is at most the
    product of the rests' norms; pairs that cannot reach the threshold stop there.
    """
    slack, width = 1e-12, a.shape[1]
    total = a[:, :STEP] @ b[:, :STEP].T

    def rest(rows, at):
        return np.sqrt((rows[:, at:] ** 2).sum(axis=1))

    left, right = np.nonzero(total >= threshold - slack - np.outer(rest(a, STEP), rest(b, STEP)))
    if len(left) > total.size / 50:                  # most pairs go on: finish the whole tile
        total += a[:, STEP:] @ b[:, STEP:].T
        return np.nonzero(total >= threshold - 1e-15)
    total = total[left, right]
    for at in range(STEP, width, STEP):
        part = slice(at, at + STEP)
        total = total + np.einsum("ij,ij->i", a[left, part], b[right, part])
        going = total >= threshold - slack - rest(a, at + STEP)[left] * rest(b, at + STEP)[right]
        left, right, total = left[going], right[going], total[going]
    going = total >= threshold - 1e-15
    return left[going], right[going]


@lean_steps
def link_vectors(vectors: DataFrame, threshold: float = 0.9, tile_rows: int = 1024,
                 sample_rows: int = 20_000) -> DataFrame:
    """Links and components of vectors with a cosine of at least ``threshold``.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns one row per input row:
    ``vec_id, n_links`` (other rows linked directly), ``component_id`` (smallest
    ``vec_id`` reachable) and ``kept`` (whether that is its own).

    A vector that is NULL, empty or zero, or holds a NULL or non-finite number,
    links with nothing. Shorter vectors count as if filled up with zeros. A NULL
    ``vec_id`` is the largest possible id in components. Repeated rows link with
    each other.

    Equal vectors are compared once. The others are turned to the principal axes
    of a sample of up to about ``sample_rows`` and cut into tiles of neighbours;
    the sample steers speed only. Tiles travel in blocks and meet only if their boxes are
    near enough; each meeting reports a count and one link per vector, never its pairs.
    """
    checkpoint_root(vectors.sparkSession)
    last = F.lit(2 ** 63 - 1)
    numbers = F.col("embedding").cast("array<double>")
    usable = (F.coalesce(F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
              & F.coalesce(F.exists(numbers, lambda x: x != 0), F.lit(False)))
    rows = vectors.select("vec_id", F.coalesce(F.col("vec_id").cast("long"), last).alias("id"),
                          F.when(usable, F.transform(numbers, lambda x: x + 0.0)).alias("v"))
    key = [F.xxhash64("v").alias("h1"), F.xxhash64(F.lit(1), "v").alias("h2")]
    rows = rows.select("*", *key)
    distinct = (rows.where(F.col("v").isNotNull()).groupBy("h1", "h2")
                .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("v").alias("v"))
                .withColumn("node", F.monotonically_increasing_id()).checkpoint())    # ids can repeat, nodes cannot
    count, width = distinct.agg(F.count("*"), F.max(F.size("v"))).first()
    width = max(width or 0, STEP)

    def units(lists: pa.Array) -> np.ndarray:
        if lists.null_count or len(lists.flatten()) != width * len(lists):
            lists = pa.array([(x + [0.0] * width)[:width] for x in lists.to_pylist()], pa.list_(pa.float64()))
        matrix = _matrix(lists)
        matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)      # squares stay finite
        return matrix / np.sqrt((matrix ** 2).sum(axis=1, keepdims=True))

    share = min(1.0, sample_rows / max(count, 1))
    sample = distinct.where(F.pmod("h1", F.lit(1_000_000)) < int(share * 1_000_000)).select("v").toArrow()["v"]
    sample = units(sample.combine_chunks()) if len(sample) else np.zeros((0, width))
    space = fit_space(sample, math.ceil(count / tile_rows))
    distance = math.sqrt(max(2 - 2 * threshold, 0)) + 1e-9

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                turned = units(batch["v"]) @ space.axes
                yield pa.RecordBatch.from_arrays(
                    [pa.array(space.leaves(turned).astype(np.int32)), batch["node"], batch["copies"],
                     pa.array(list(turned), pa.list_(pa.float64()))], ["leaf", "node", "copies", "v"])

    turned = distinct.select("node", "copies", "v").mapInArrow(
        turn, "leaf int, node long, copies long, v array<double>").checkpoint()
    sizes = turned.groupBy("leaf").agg(F.ceil(F.count("*") / tile_rows).alias("parts")).withColumnRenamed("leaf", "l")

    def pack(group: pa.Table) -> pa.Table:
        matrix = _matrix(group["v"].combine_chunks())
        targets = [leaf for leaf in space.reach(matrix.min(axis=0), matrix.max(axis=0), distance)
                   if leaf >= group["leaf"][0].as_py()]
        return pa.table({
            "leaf": group["leaf"][:1], "part": group["part"][:1], "targets": pa.array([targets], pa.list_(pa.int32())),
            "nodes": pa.array([group["node"].to_numpy().tobytes()]), "copies": pa.array([group["copies"].to_numpy().tobytes()]),
            "matrix": pa.array([matrix.tobytes()])})

    tiles = (turned.join(sizes, F.col("leaf") == F.col("l"))
             .select("leaf", F.pmod(F.xxhash64("node"), F.col("parts")).alias("part"), "node", "copies", "v")
             .groupBy("leaf", "part")
             .applyInArrow(pack, "leaf int, part long, targets array<int>, nodes binary, copies binary, matrix binary")
             .checkpoint())
    # Every task compares two blocks of neighbouring tiles. There are enough pairs of blocks for all cores.
    tile_count = tiles.count()
    blocks = max(math.ceil(tile_count / max(1, BLOCK_BYTES // (8 * width * tile_rows))),
                 math.ceil(math.sqrt(4 * vectors.sparkSession.sparkContext.defaultParallelism)))
    # One row per tile, without its vectors, so this window stays small.
    placed = tiles.select(F.col("leaf").alias("at"), F.col("part").alias("nth"), "targets",
                          F.ntile(blocks).over(Window.orderBy("leaf", "part")).alias("block")).checkpoint()
    aims = placed.select("block", F.explode("targets").alias("target")).distinct()
    homes = placed.select(F.col("at").alias("home"), F.col("block").alias("other")).distinct()
    cells = (aims.join(homes, F.col("target") == F.col("home"))
             .select(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).distinct())
    visits = cells.select("low", "high", F.explode(F.array_distinct(F.array("low", "high"))).alias("visited"))
    meetings = (tiles.join(placed.select("at", "nth", "block"), (F.col("leaf") == F.col("at")) & (F.col("part") == F.col("nth")))
                .join(visits, F.col("block") == F.col("visited"))
                .select("low", "high", "block", "leaf", "part", "targets", "nodes", "copies", "matrix"))

    def compare(key: tuple, group: pa.Table) -> pa.Table:
        """Links between the tiles of two blocks, or within one."""
        low, high = (value.as_py() for value in key)
        tiles = sorted(((block, leaf, part, set(targets), *map(np.frombuffer, (nodes, copies), (np.int64, np.int64)),
                         np.frombuffer(matrix).reshape(-1, width))
                        for block, leaf, part, targets, nodes, copies, matrix in zip(*(
                            group[name].to_pylist() for name in
                            ("block", "leaf", "part", "targets", "nodes", "copies", "matrix")))), key=lambda tile: tile[1:3])
        found = [np.zeros((3, 0), np.int64)]
        for i, (block, _, _, targets, nodes_a, copies, a) in enumerate(tiles):
            for j, (block_b, leaf_b, _, _, nodes_b, copies_b, b) in enumerate(tiles[i:], i):
                if {block, block_b} != {low, high} or leaf_b not in targets:
                    continue
                left, right = linked_pairs(a, b, threshold)
                if i == j:                           # a tile with itself: each pair once
                    left, right = left[left < right], right[left < right]
                if not len(left):
                    continue
                nodes, roots = local_components(nodes_a[left], nodes_b[right])
                links = np.zeros(len(nodes), np.int64)
                np.add.at(links, np.searchsorted(nodes, nodes_a[left]), copies_b[right])
                np.add.at(links, np.searchsorted(nodes, nodes_b[right]), copies[left])
                found.append(np.stack([nodes, roots, links]))
        return pa.table(dict(zip(("u", "v", "links"), np.concatenate(found, axis=1))))

    found = meetings.groupBy("low", "high").applyInArrow(compare, "u long, v long, links long").checkpoint()
    links = found.groupBy("u").agg(F.sum("links").alias("links"))
    components = connected_components(found).withColumnRenamed("node", "member")
    grouped = (distinct.select("h1", "h2", "id", "copies", "node")
               .join(links, F.col("node") == F.col("u"), "left")
               .join(components, F.col("node") == F.col("member"), "left")
               .withColumn("root", F.coalesce("component", "node")))
    smallest = (grouped.where(F.col("links").isNotNull()).groupBy(F.col("root").alias("top"))
                .agg(F.min("id").alias("component_id")))
    classes = (spread_join(grouped, smallest, "root", "top", "left")
               .select(F.col("h1").alias("k1"), F.col("h2").alias("k2"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component_id", "id").alias("component_id")))
    same = (F.col("h1") == F.col("k1")) & (F.col("h2") == F.col("k2")) & F.col("v").isNotNull()
    component = F.coalesce("component_id", "id")
    return rows.join(classes, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (component == F.col("id")).alias("kept"))

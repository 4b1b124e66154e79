"""Connected components of links between numbered things."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.session import checkpoint_root


def local_components(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of links ``u``-``v`` and, for each, the smallest node it is connected with."""
    nodes, place = np.unique(np.concatenate([u, v]), return_inverse=True)
    a, b = place[:len(u)], place[len(u):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        while (new != new[new]).any():
            new = new[new]
        if (new == label).all():
            return nodes, nodes[label]
        label = new


def spanning(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same connections as its input, with one link per node and batch."""
    for batch in batches:
        if batch.num_rows:
            nodes, roots = local_components(batch["u"].to_numpy(), batch["v"].to_numpy())
            far = nodes != roots
            yield pa.RecordBatch.from_arrays([pa.array(nodes[far]), pa.array(roots[far])], ["u", "v"])


def connected_components(links: DataFrame, max_rounds: int = 50) -> DataFrame:
    """``node, component`` for every linked node but the smallest of each component.

    ``links`` has long columns ``u`` and ``v``; repeats, loops and either
    direction are fine. ``component`` is the smallest node reachable.

    Tasks first reduce their own links to stars. Then rounds connect, for every
    node, its larger neighbours and next its smaller ones to its smallest
    neighbour, until each component is one star. The neighbours of a node are
    never gathered: only their minimum is, summed before the shuffle. Each round
    is written to the checkpoint folder, which bounds the plan and survives
    lost executors.
    """
    checkpoint_root(links.sparkSession)

    def rewire(edges: DataFrame, larger: bool) -> DataFrame:
        flipped = edges.select(F.col("v").alias("u"), F.col("u").alias("v"))
        sides = edges.union(flipped) if larger else edges
        low = sides.groupBy(F.col("u").alias("center")).agg(F.min("v").alias("low"))
        moved = sides.join(low, F.col("u") == F.col("center"))
        root = F.least("low", "center")
        if larger:
            moved = moved.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), root.alias("v"))
        else:
            moved = moved.select("v", "low").where(F.col("v") != F.col("low")).select(
                F.col("v").alias("u"), F.col("low").alias("v")).union(
                low.select(F.col("center").alias("u"), F.col("low").alias("v")))
        return moved.where(F.col("u") != F.col("v")).distinct()

    edges = (links.select("u", "v").where(F.col("u") != F.col("v"))
             .mapInArrow(spanning, "u long, v long").distinct()
             .mapInArrow(spanning, "u long, v long").checkpoint())
    state = None
    for _ in range(max_rounds):
        # u > v holds from here on. Done when no node is both a leaf and a center.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = now
        edges = rewire(rewire(edges, larger=True), larger=False).checkpoint()
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")

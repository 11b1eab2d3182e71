"""Connected components of a graph of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Up to so many links, 16 bytes each, one task joins them all.
LINKS_OF_A_TASK = 1 << 20


def components(links: DataFrame, one_task: int = LINKS_OF_A_TASK) -> DataFrame:
    """``id`` and ``label``, the smallest id of its component, for every id in
    ``links`` (columns ``a`` and ``b``) but the smallest ones themselves.

    More than ``one_task`` links are joined by alternating stars.  Each round ties the
    larger neighbours of every node to its smallest neighbour, then its smaller
    ones.  Rounds are few (they grow with the logarithm of the number of nodes) and
    end when the links stay as they are.  Links never leave the executors; each
    round's are checkpointed.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u <> v").distinct().checkpoint()
    if edges.count() <= one_task:
        return edges.coalesce(1).mapInArrow(_joined, "id long, label long").checkpoint()
    state = None
    while True:
        edges = _small_star(_large_star(edges)).checkpoint()
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("label"))
        state = now


def _joined(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The components of all links of one task."""
    held = [(part.column(0).to_numpy(), part.column(1).to_numpy()) for part in parts if part.num_rows]
    if not held:
        return
    u, v = (np.concatenate(side) for side in zip(*held, strict=True))
    ids, at = np.unique(np.concatenate([u, v]), return_inverse=True)
    u, v = at[: len(u)], at[len(u) :]
    first = np.arange(len(ids))
    while (first[u] != first[v]).any():
        # Of two linked trees the one with the higher root is hung below the other root.
        low, high = np.minimum(first[u], first[v]), np.maximum(first[u], first[v])
        np.minimum.at(first, high, low)
        while (first != first[first]).any():
            first = first[first]
    moved = first < np.arange(len(ids))
    yield pa.RecordBatch.from_pydict({"id": ids[moved], "label": ids[first[moved]]})


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
    return both.filter("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("u").agg(F.min("v").alias("low"))
    moved = edges.join(lowest, "u").filter("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.union(lowest.select("u", "low")).distinct()

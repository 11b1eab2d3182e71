"""Comparing texts with whole groups of texts, a bounded number at a time."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Larger groups are split into parts of about so many texts.
GROUP = 128
#: Tokens that a matrix holds at a time.
COLUMNS = 4096


def meet(wanted: DataFrame, groups: DataFrame, rows: DataFrame, compare: Callable, size: int = GROUP) -> DataFrame:
    """Links ``a``, ``b`` that ``compare`` finds between each ``id`` of ``wanted`` and the
    ``group`` it is to look into.

    ``groups`` says which ids are in each ``group``, and ``rows`` has what is compared by
    ``id``.  ``compare`` gets two Arrow tables of rows, those that look and the group's.
    A group that very many look into meets about ``size`` of them at a time.
    """
    visits = wanted.groupBy("group").agg(F.ceil(F.count("*") / size).alias("turns"))
    turn = F.pmod(F.xxhash64("id"), F.col("turns")).alias("turn")
    asking = wanted.join(visits, "group").select("id", "group", turn).join(rows, "id")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("turns") - 1)).alias("turn")
    held = groups.select("id", "group").join(visits, "group").select("id", "group", every).join(rows, "id")
    held = held.toDF(*held.columns)
    by = "group", "turn"
    return asking.groupBy(*by).cogroup(held.groupBy(*by)).applyInArrow(compare, "a long, b long")


def shared_weight(rows: list, columns: list, weights: list | None = None) -> np.ndarray:
    """For each two arrays of distinct tokens, one of ``rows`` and one of ``columns``: how
    many they share, or the sum of ``weights``, given for ``rows``, over those."""
    sets = [*rows, *columns]
    sizes = [len(x) for x in sets]
    every, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    weight = np.ones(len(every), np.float32)
    if weights is not None:
        weight[: sum(sizes[: len(rows)])] = np.concatenate(weights)
    _, at, holders = np.unique(every, return_inverse=True, return_counts=True)
    place = np.cumsum(holders > 1) - 1
    kept = np.flatnonzero(holders[at] > 1)
    kept = kept[np.argsort(place[at[kept]], kind="stable")]
    at, owner, weight = place[at[kept]], owner[kept], weight[kept]
    total = np.zeros((len(rows), len(columns)), np.float32)
    for first in range(0, int(at[-1]) + 1 if len(at) else 0, COLUMNS):
        a, b = np.searchsorted(at, [first, first + COLUMNS])
        holds = np.zeros((len(sets), COLUMNS), np.float32)
        holds[owner[a:b], at[a:b] - first] = weight[a:b]
        total += holds[: len(rows)] @ holds[len(rows) :].T
    return total

"""Exact ranks and ordered positions without a single-partition window.

A window with no PARTITION BY (global ``row_number``/``ntile``) moves every
row into one task.  ``rank_rows`` instead range-partitions the rows on the
sort key, numbers rows inside each partition with
``monotonically_increasing_id`` (partition id in the high bits, position in
the low 33 bits), and adds the row counts of earlier partitions, taken from a
table with one row per (partition, group).  That table is bounded by the
number of partitions plus the number of groups, so it is broadcast.

A random tiebreak is appended to the sort key so that a hot value (a third
of all rows equal) is still spread over many range partitions; the ranked
rows are checkpointed so the random split and the partition ids are fixed
once, even if an executor is lost and work is retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def rank_rows(
    df: DataFrame,
    order: Sequence[Column],
    groups: Sequence[str] = (),
    num_partitions: int | None = None,
    rank_col: str = "row_rank",
    seed: int = 17,
    ties: bool = True,
) -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row within its group
    (all rows when ``groups`` is empty) in ``order``, like ``row_number()``.
    Group columns must not be NULL.

    ``order`` are sort expressions (``F.col(x).asc()`` …); rows that tie on
    every sort expression get distinct but arbitrary positions.  With
    ``ties=False`` no two rows may tie; they then move without a random
    tiebreak.  The output is checkpointed to the session's checkpoint folder.
    """
    spark = df.sparkSession
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    keyed = df
    if ties:
        keyed = df.withColumn("_tiebreak", F.rand(seed))
        sort_keys.append(F.col("_tiebreak").asc())
    ranged = (
        keyed.repartitionByRange(n_parts, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), 33))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)))
        .drop("_tiebreak", "_mid")
        .checkpoint(eager=True)
    )
    per_part = ranged.groupBy("_part", *groups).agg(
        F.min("_local").alias("_first"),
        F.count(F.lit(1)).alias("_n"),
    )
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part",
        *groups,
        "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
    )
    joined = ranged.join(F.broadcast(offsets), ["_part", *groups], "inner")
    ranked = joined.withColumn(rank_col, F.col("_before") + F.col("_local") - F.col("_first") + 1)
    return ranked.drop("_part", "_local", "_first", "_before")


def ntile_of_rank(rank: Column, total: Column, tiles: int) -> Column:
    """``ntile(tiles)`` from a 1-based rank and the row count: consecutive
    groups whose sizes differ by at most one, larger groups first."""
    p = rank - 1
    q = F.call_function("div", total, F.lit(tiles))
    r = F.pmod(total, F.lit(tiles))
    big = r * (q + 1)
    return F.when(
        p < big, F.call_function("div", p, q + 1) + 1
    ).otherwise(F.call_function("div", p - big, F.greatest(q, F.lit(1))) + r + 1).cast("int")

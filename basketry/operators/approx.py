"""Cheap estimates: distinct counts, quantiles, frequent values, samples."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions import product_category


def approx_distinct_customers_per_day(lines: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct customers per landing day.

    Each day keeps an Apache DataSketches HLL sketch (at most 2^lg_config_k
    small registers, about 16 KB at the default; relative error about 0.8%).
    Small days stay in the sketch's exact list mode, so a day with a handful
    of buyers is counted exactly.  Sketches merge partially before the
    shuffle, so a busy day costs no more than a quiet one.
    """
    sketch = F.hll_sketch_agg(F.col("customer_id"), lg_config_k)
    return lines.groupBy("run_date").agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("customers_estimate")
    )


def approx_rating_quantiles(purchases: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of ratings per category (Greenwald-Khanna
    sketch; rank error at most n / ``accuracy``)."""
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75], accuracy)
    return (
        purchases.where(F.col("rating").isNotNull())
        .groupBy("product_category")
        .agg(q.alias("_q"))
        .select(
            "product_category",
            F.col("_q")[0].cast("decimal(38,2)").alias("p25"),
            F.col("_q")[1].cast("decimal(38,2)").alias("p50"),
            F.col("_q")[2].cast("decimal(38,2)").alias("p75"),
        )
    )


def _local_top_counts(keep: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = None
        for batch in batches:
            c = batch.groupby(["h1", "h2"]).size()
            counts = c if counts is None else counts.add(c, fill_value=0)
        if counts is None or counts.empty:
            return
        top = counts.nlargest(keep).astype("int64").rename("c").reset_index()
        yield top

    return run


def approx_frequent_values(df: DataFrame, column: str = "review", min_fraction: float = 0.005,
                           counters: int = 2000) -> DataFrame:
    """Values making up at least ``min_fraction`` of all non-NULL values, with
    their counts.

    Each value is keyed by a 128-bit hash (two xxhash64s).  Every task counts
    its own keys and keeps only its ``counters`` most frequent ones, so a
    key's summed count is short by at most N / (``counters`` + 1) -- the
    Misra-Gries bound -- and the shuffle carries at most ``counters`` small
    rows per task instead of every distinct text.  Keys that can still reach
    ``min_fraction`` (at most 1 / (min_fraction - slack) of them, so the
    broadcast is bounded) are then counted exactly by text.
    """
    values = df.select(column).where(F.col(column).isNotNull())
    hashed = values.select(
        column,
        F.xxhash64(F.col(column)).alias("h1"),
        F.xxhash64(F.col(column), F.lit("basketry")).alias("h2"),
    )
    total = values.agg(F.count(F.lit(1))).scalar()
    slack = 1.0 / (counters + 1)
    local = hashed.select("h1", "h2").mapInPandas(_local_top_counts(counters), "h1 long, h2 long, c long")
    heavy = (
        local.groupBy("h1", "h2")
        .agg(F.sum("c").alias("est"))
        .where(F.col("est") >= F.lit(min_fraction - slack) * total)
        .select("h1", "h2")
    )
    counted = hashed.join(F.broadcast(heavy), ["h1", "h2"], "left_semi").groupBy(column).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return counted.where(F.col("_n") >= F.lit(min_fraction) * total).select(
        column, F.col("_n").cast("double").alias("count_estimate")
    )


def stratified_sample(lines: DataFrame, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """An independent Bernoulli(``fraction``) sample within every category.

    Every call draws anew unless the caller gives a ``seed``, which fixes the
    draw for rows that stand in the same places.
    """
    labelled = lines.select("source_file", "line_no", product_category("product_id").alias("product_category"))
    return labelled.where((F.rand() if seed is None else F.rand(seed)) < F.lit(fraction))

"""Accounts that send the same reviews."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.graph import components

#: The account under which the shops book purchases of unknown customers.
WALK_IN = 9_999_999_999


def review_copy_rings(lines: DataFrame, min_length: int = 200, ignored: Collection[int] = (WALK_IN,)) -> DataFrame:
    """Rings of customers who sent the same long reviews, directly or through others.

    Every sender of a review is linked with its first sender only, so a review that
    very many sent adds one link for each.  Reviews travel as digests.  ``ignored``
    accounts stand for many people and link nobody.
    """
    long_reviews = lines.where(
        (F.char_length("review") >= min_length) & F.col("customer_id").isNotNull() & ~F.col("customer_id").isin(list(ignored))
    )
    sent = long_reviews.select("customer_id", F.unhex(F.sha2("review", 256)).alias("text")).distinct().checkpoint()
    senders = sent.groupBy("text").agg(F.min("customer_id").alias("first"), F.max("customer_id").alias("last"))
    shared = sent.join(senders.where("first < last").select("text", "first"), "text")
    rings = components(shared.select(F.col("customer_id").alias("a"), F.col("first").alias("b")))
    members = shared.groupBy("customer_id").agg(F.count(F.lit(1)).alias("shared_reviews"))
    placed = members.join(rings.withColumnRenamed("id", "customer_id"), "customer_id", "left").select(
        "customer_id", F.coalesce("label", "customer_id").alias("ring_id"), "shared_reviews"
    )
    sizes = placed.groupBy("ring_id").agg(F.count(F.lit(1)).alias("ring_customers"))
    return placed.join(sizes, "ring_id").select("customer_id", "ring_id", "ring_customers", "shared_reviews")

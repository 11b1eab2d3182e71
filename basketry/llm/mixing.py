"""Mix sources to target weights, exact to the word.

Every document gets a pseudo-random key from its id.  Within a source the
documents stand in key order, and a source's budget is spent along that order:
whole passes first, then one more pass up to the budget.  The document on the
cut gives only the words that still fit.

Positions come from prefix sums in two levels.  Keys are uniform, so equal key
ranges of one source hold about equally many documents, however large the
source is.  Sums of ranges are added up first, then the documents inside each
range.  With n documents in the largest source there are about sqrt(n) ranges
of about sqrt(n) documents.  Only ids, sources and sizes are
shuffled, no texts.  They are written to the checkpoint folder once, so texts
are read once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.words import WORD, word_count

MAX_EPOCHS = 3


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row for each ``source`` with its ``source_size``.
    Sources in code point order, NULL last, weigh ``weights`` in turn and share
    the sum of all sizes.  No target exceeds ``max_epochs`` times its source's
    size; what is over is shared again by weight among the others.  Adds
    ``target``.

    Sources fill up in the order of limit per weight.  So the common share per
    unit of weight is the first that the source at hand can take.  This is one
    window over the table of sources.
    """
    everything = Window.partitionBy(F.lit(0))
    named = everything.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.row_number().over(named) - 1, F.lit(len(weights))) + 1
    )
    limited = sizes.withColumns({"_weight": weight, "_limit": F.col("source_size") * float(max_epochs)})
    whole = Window.unboundedPreceding, Window.unboundedFollowing
    filling = everything.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    full_before = F.coalesce(F.sum("_limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("_weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    share = (F.sum("source_size").over(everything) - full_before) / weight_left
    fits = F.when(share * F.col("_weight") <= F.col("_limit"), share)
    return (
        limited.withColumn("_fits", fits)
        .withColumn("_share", F.first("_fits", ignorenulls=True).over(filling.rowsBetween(*whole)))
        .withColumn("target", F.least(F.col("_limit"), F.coalesce(F.col("_share") * F.col("_weight"), F.col("_limit"))))
        .drop("_weight", "_limit", "_fits", "_share")
    )


def mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_epochs: float = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """How many words of every document the mix takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``.  Returns ``doc_id``,
    ``source``, ``size`` (its words), ``source_size``, ``target`` and ``taken``
    (words, repeats counted).  The words taken from a source are its target
    rounded to a whole number.  The order depends on ``doc_id`` and ``seed``
    alone, so reruns agree.  Rows with equal ids and sizes are told apart by
    nothing and share their place; a NULL text has no words.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).withColumn(
        "_key", F.xxhash64(F.lit(seed), "doc_id", "size")
    )
    sized = sized.checkpoint()
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_docs"))
    targets = source_targets(totals, weights, max_epochs).withColumn("_ranges", F.ceil(F.sqrt("_docs")))

    unit = F.col("_key").cast("double") / 2.0**64 + 0.5
    same_source = F.col("source").eqNullSafe(F.col("_source"))
    ranged = (
        sized.join(targets.withColumnRenamed("source", "_source"), same_source)
        .drop("_source", "_docs")
        .withColumn("_range", F.floor(unit * F.col("_ranges")))
    )
    keys = ["source", "_range"]
    in_order = Window.partitionBy(*keys).orderBy("_key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(*keys).agg(F.sum("size").alias("_sum")).select(
        F.col("source").alias("_source"),
        F.col("_range").alias("_at"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"),
    )
    placed = ranged.withColumn("_until", F.sum("size").over(in_order)).join(
        offsets, same_source & (F.col("_range") == F.col("_at"))
    )
    budget = F.round("target").cast("long")
    passes = F.call_function("div", budget, F.greatest(F.col("source_size"), F.lit(1)))
    rest = budget - passes * F.col("source_size")
    last = F.greatest(F.lit(0), F.least(F.col("size"), rest - (F.col("_before") + F.col("_until") - F.col("size"))))
    return placed.select(
        "doc_id", "source", "size", "source_size", "target", (passes * F.col("size") + last).cast("long").alias("taken")
    )


def first_words(text: Column, n: Column) -> Column:
    """``text`` up to the end of its ``n``-th word."""
    pieces = F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    return F.array_join(F.slice(pieces, F.lit(1), n.cast("int")), "")


def take(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The documents of a mix: every row as often as it is taken in full, and
    once more, cut after the last word that fits, for what is left.

    ``mixed`` comes from :func:`mix` over the same ``docs``.  Columns stay as
    they are, but ``n_chars``, if there is one, follows the text.
    """
    plan = mixed.filter("taken > 0").select(F.col("doc_id").alias("_id"), "size", "taken")
    size = F.greatest(F.col("size"), F.lit(1))
    whole = F.call_function("div", F.col("taken"), size)
    part = F.col("taken") % size
    copies = F.concat(
        F.array_repeat("size", whole.cast("int")), F.when(part > 0, F.array(part)).otherwise(F.array())
    )
    taken = docs.join(plan.select("_id", F.col("size").alias("_size"), copies.alias("_copies")), F.col("doc_id") == F.col("_id"))
    rows = taken.withColumn("_words", F.explode("_copies"))
    text = F.when(F.col("_words") == F.col("_size"), F.col("text")).otherwise(first_words(F.col("text"), F.col("_words")))
    rows = rows.withColumn("text", text)
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast("long"))
    return rows.select(*docs.columns)

"""Near-duplicate texts by word-shingle Jaccard similarity.

An exact set-similarity self-join by signatures of parts (after Arasu, Ganti and
Kaushik, "Efficient exact set-similarity joins", VLDB 2006):

1. Each text becomes its set of word 3-shingles.
2. Two sets with Jaccard >= t differ in at most ``(1 - t) / (1 + t)`` of their
   summed sizes.  The shingles are dealt by their hash into one part more than
   that, so the two sets agree wholly in some part.  Only texts that agree in a
   part become candidates.
3. The number of parts depends on the size of the sets.  Sizes are put in classes
   so wide that sets of a pair are in the same class or in neighbouring ones, and each
   text is dealt by its own class and by the next one.
4. The Jaccard index of each candidate is computed exactly from the two texts.

No pair is missed at or above the threshold.  A part has about ten shingles at a
threshold of 0.9, so texts that only share some phrases, however frequent, hardly
ever meet, and the work grows with the number of texts and of close pairs.  Lower
thresholds have smaller parts and so more candidates.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.operators.ranking import rank_rows

_NOT_WORD = r"[^\p{L}\p{Nd}]+"


def shingle_set(text: Column, size: int = 3) -> Column:
    """The distinct runs of ``size`` consecutive words of a text, words being maximal
    runs of letters or digits, lower-cased.  Texts with fewer words have none."""
    words = F.filter(F.split(F.lower(text), _NOT_WORD), lambda word: word != "")

    def runs(found: Column) -> Column:
        last = F.size(found) - (size - 1)
        starts = F.slice(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), F.lit(1), F.greatest(last, F.lit(0)))
        return F.transform(starts, lambda i: F.array_join(F.slice(found, i, size), " "))

    # The text is split once for all its runs.
    return F.array_distinct(F.flatten(F.transform(F.array(words), runs)))


def _class_width(threshold: float) -> float:
    """Width of a size class on the logarithmic scale, a little over that of a pair."""
    return -math.log(threshold) + 1e-9


def _size_class(n: Column, threshold: float) -> Column:
    return F.floor(F.log(n) / F.lit(_class_width(threshold)))


def _parts(size_class: Column, threshold: float) -> Column:
    """More parts than close sets of this class, or of it and the one below, differ in."""
    largest = F.exp((size_class + 1) * F.lit(_class_width(threshold)))
    return F.floor(largest * F.lit(2 * (1 - threshold) / (1 + threshold)) + F.lit(1e-6)) + 1


def candidate_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """``a`` < ``b`` and their sizes ``n_a`` and ``n_b`` for all sets that may reach the
    threshold, from (tid, n, hashes): the size of each set and the hashes of its members."""
    dealt = sets.where("n > 0").select(
        "tid", "n", "hashes", F.explode(F.array(*[_size_class(F.col("n"), threshold) + i for i in (0, 1)])).alias("dealt_as")
    )
    dealt = dealt.withColumn("parts", _parts(F.col("dealt_as"), threshold))
    # A part without members agrees with another such part, so every part gets a neutral 0.
    neutral = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
        lambda part: F.struct(part.alias("part"), F.lit(0).cast("long").alias("hash")),
    )
    held = F.transform("hashes", lambda h: F.struct(F.pmod(h, F.col("parts")).alias("part"), h.alias("hash")))
    members = dealt.select("tid", "n", "dealt_as", F.inline(F.concat(neutral, held)))
    signatures = members.groupBy("tid", "n", "dealt_as", "part").agg(F.bit_xor("hash").alias("signature"))
    left = signatures.withColumnsRenamed({"tid": "a", "n": "n_a"})
    right = signatures.withColumnsRenamed({"tid": "b", "n": "n_b"})
    larger = F.greatest("n_a", "n_b")
    return (
        left.join(right, ["dealt_as", "part", "signature"])
        .where(
            (F.col("a") < F.col("b"))
            & (F.least("n_a", "n_b") >= F.lit(threshold - 1e-9) * larger)
            & (_size_class(larger, threshold) == F.col("dealt_as"))
        )
        .select("a", "b", "n_a", "n_b")
        .distinct()
    )


def near_duplicate_pairs(texts: DataFrame, column: str, threshold: float = 0.9, size: int = 3) -> DataFrame:
    """Unordered pairs of distinct texts (text_a < text_b) whose shingle
    sets have Jaccard similarity >= ``threshold``, with the similarity.

    Texts get dense integer ids (in text order) first, so that signatures and
    candidates travel without the texts.
    """
    distinct = texts.select(F.col(column).alias("text")).where(F.col("text").isNotNull()).distinct()
    ids = rank_rows(distinct, [F.col("text").asc()], rank_col="tid")
    hashes = F.transform(shingle_set(F.col("text"), size), lambda shingle: F.xxhash64(shingle))
    sets = ids.select("tid", hashes.alias("hashes")).select("tid", F.size("hashes").alias("n"), "hashes").checkpoint()
    candidates = candidate_pairs(sets, threshold).checkpoint()
    text_a = ids.select(F.col("tid").alias("a"), F.col("text").alias("text_a"))
    text_b = ids.select(F.col("tid").alias("b"), F.col("text").alias("text_b"))
    common = F.size(F.array_intersect(shingle_set(F.col("text_a"), size), shingle_set(F.col("text_b"), size)))
    compared = candidates.join(text_a, "a").join(text_b, "b").withColumn("_common", common)
    similarity = F.col("_common").cast("double") / (F.col("n_a") + F.col("n_b") - F.col("_common")).cast("double")
    return compared.select("text_a", "text_b", similarity.alias("similarity")).where(F.col("similarity") >= F.lit(threshold))


def near_duplicate_reviews(facts: DataFrame, min_length: int = 200, threshold: float = 0.9) -> DataFrame:
    """Pairs of distinct reviews of at least ``min_length`` characters whose
    word content almost coincides."""
    long_reviews = facts.where(F.char_length("review") >= min_length).select("review")
    pairs = near_duplicate_pairs(long_reviews, "review", threshold)
    return pairs.select(F.col("text_a").alias("review_a"), F.col("text_b").alias("review_b"), "similarity")

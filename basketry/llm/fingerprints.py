"""Bottom-k fingerprints of documents.

A text's shingles are its runs of five consecutive words.  Its fingerprint is
the sorted ``k`` smallest distinct 64-bit hashes of them.  The fingerprint of
several texts together is the ``k`` smallest of all their fingerprints, so
parts can be summarised alone and merged later.  Two fingerprints give
estimates of resemblance and containment, one gives the number of distinct
shingles.  Sets of at most ``k`` shingles are compared exactly.

Everything is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.words import bound, words

SIZE = 128
SHINGLE_WORDS = 5


def shingle_hashes(text: Column, n_words: int = SHINGLE_WORDS) -> Column:
    """Hashes of every run of ``n_words`` words.  A shorter text is one shingle;
    NULL and blank texts have none."""

    def runs(tokens: Column) -> Column:
        n = F.size(tokens)
        starts = F.slice(tokens, F.lit(1), F.greatest(n - (n_words - 1), F.least(n, F.lit(1))))
        return F.transform(
            starts, lambda word, i: F.xxhash64(word, *[F.get(tokens, i + j) for j in range(1, n_words)])
        )

    return bound(words(text), runs)


def smallest(hashes: Column, k: int = SIZE) -> Column:
    """The sorted ``k`` smallest distinct hashes."""
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def fingerprint(text: Column, k: int = SIZE, n_words: int = SHINGLE_WORDS) -> Column:
    return smallest(shingle_hashes(text, n_words), k)


def resemblance(a: Column, b: Column, k: int = SIZE) -> Column:
    """Estimated share of common shingles among all shingles of both texts.

    Two empty fingerprints resemble each other fully, an empty and a filled one
    not at all.  The standard error is at most ``0.5 / sqrt(k)``.
    """
    both = F.size(F.array_intersect(smallest(F.array_union(a, b), k), F.array_intersect(a, b)))
    union = F.least(F.size(F.array_union(a, b)), F.lit(k))
    return F.when(union == 0, 1.0).otherwise(both / union)


def distinct_shingles(a: Column, k: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    share = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int = SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too; 1 if ``a``
    has none."""
    union = distinct_shingles(smallest(F.array_union(a, b), k), k)
    share = resemblance(a, b, k) * union / distinct_shingles(a, k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(share, F.lit(1.0)))


def as_text(a: Column) -> Column:
    """A fingerprint as lowercase hexadecimal text, 16 digits for each hash."""
    return F.lower(F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), ""))


def add_fingerprints(docs: DataFrame, k: int = SIZE) -> DataFrame:
    """``docs`` with a ``fingerprint`` column for their ``text``; a column of
    that name is replaced."""
    return docs.withColumn("fingerprint", fingerprint(F.col("text"), k))


def merge_fingerprints(prints: DataFrame, keys: list[str], k: int = SIZE) -> DataFrame:
    """One fingerprint for each value of ``keys`` from those of its rows.

    Equal hashes are merged and all but a task's ``k`` smallest of a key are
    dropped before the shuffle, so a hot key costs no more than any other.
    """
    hashes = prints.select(*keys, F.explode("fingerprint").alias("_hash")).distinct()
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("_hash"))
    return (
        hashes.withColumn("_rank", rank)
        .filter(F.col("_rank") <= k)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("_hash")).alias("fingerprint"))
    )

"""Links between texts whose word n-grams nearly coincide, by a token-group matrix.

A text is the set of its n-grams (tokens).  Two texts link when their sets' Jaccard
similarity reaches a threshold.  Every link between texts that are not yet joined
through others is found; nothing is left to chance.

1. Few texts have a partner at all.  Linked texts share most of their lowest hashed
   tokens, so a text goes on only if enough of a fifth of its tokens stand in the same
   part of another text.
2. Those left are partitioned into groups of similar texts, which share the token that
   hashes lowest.  A group is a matrix of texts by tokens; its product with itself
   has all overlaps in the group, and links join texts to classes.
3. The token-group matrix lists for each token the groups and classes that hold it.
   With the token's place among a text's tokens, from rare to frequent, it bounds the
   overlap of a text with a group.  Groups that no bound excludes are opened if the
   union of their tokens covers enough of the text, and their texts are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.operators.graph import components
from basketry.llm.groups import GROUP, meet, shared_weight
from basketry.llm.text_hash import chunks, mix

WORDS = 3
#: Least similarity of linked texts, in per cent.
PERCENT = 90
#: Partitions into groups, each by another hash.
PARTITIONS = 2
#: Up to so many ids, 8 bytes each, are sent to every executor.
SENT_IDS = 1 << 21

_SALT = np.uint64(0xD1B54A32D192ED03)


def token_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct token hashes of each text, A-Z in lower case."""
    for _, found in chunks(pc.ascii_lower(texts.cast(pa.large_string()))):
        text, hashes = found.shingles(words)
        ends = np.searchsorted(text, np.arange(found.n_texts + 1))
        for a, b in zip(ends[:-1], ends[1:], strict=True):
            yield np.unique(hashes[a:b])


def longs(lists: list[np.ndarray]) -> pa.Array:
    """Arrays of unsigned longs as an Arrow array of lists of longs."""
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int32)
    values = np.concatenate([np.zeros(0, np.uint64), *lists]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def spared(n: int, percent: int) -> int:
    """How many of ``n`` tokens a linked set may lack."""
    return n - (n * percent + 99) // 100


def least_overlap(n: Column, percent: int) -> Column:
    """How many of ``n`` tokens a linked set has at least."""
    return F.call_function("div", n * percent + 99, F.lit(100))


def digest_of(tokens: np.ndarray) -> tuple[bytes, int]:
    """A digest that tells sets apart, and its first 64 bits."""
    digest = hashlib.md5(tokens.tobytes()).digest()
    return digest, int.from_bytes(digest[:8], "little", signed=True)


def described(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, number of tokens, digest of the set (NULL if it is empty) and ``key``, the
    first 64 bits of the digest."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            sets = [(len(x), *digest_of(x)) for x in token_sets(part.column("text"), words)]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": part.column("doc_id"),
                    "n": pa.array([n for n, _, _ in sets], pa.int64()),
                    "digest": pa.array([digest if n else None for n, digest, _ in sets], pa.binary()),
                    "key": pa.array([key for _, _, key in sets], pa.int64()),
                }
            )

    return docs.select("doc_id", "text").mapInArrow(batches, "doc_id long, n long, digest binary, key long")


def lowest_tokens(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``key`` of the set and ``token`` for the lowest tokens of each text: one more
    than twice as many as a linked set may lack."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            keys, lowest = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for tokens in token_sets(part.column("text"), words):
                held = tokens[: 2 * spared(len(tokens), percent) + 1]
                keys.append(np.full(len(held), digest_of(tokens)[1]))
                lowest.append(held)
            yield pa.RecordBatch.from_pydict({"key": np.concatenate(keys), "token": np.concatenate(lowest).view(np.int64)})

    return docs.select("text").mapInArrow(batches, "key long, token long")


def with_partners(sets: DataFrame, lowest: DataFrame, percent: int) -> DataFrame:
    """``id`` of the sets that may have a link to a different one.

    ``sets`` has ``id``, ``n`` and ``key``.  Take the tokens that two linked sets share, from
    the lowest hash up.  In either set at most the spared number of others come
    between.  So the first of them, one more than the smaller set spares, are among
    the lowest tokens of both.  A set goes if too few of its lowest tokens are held by
    another.

    Tokens meet in one aggregate that is combined before the shuffle, so neither many
    copies nor frequent tokens weigh on a task.
    """
    holders = lowest.groupBy("token").agg(F.min("key").alias("key"), F.max("key").alias("other"))
    alone = holders.filter("key = other").groupBy("key").agg(F.count("*").alias("alone"))

    n = F.col("n")
    smallest = least_overlap(n, percent)
    held = F.least(n, 2 * (n - smallest) + 1)
    shared = F.least(smallest - least_overlap(smallest, percent) + 1, smallest)
    return sets.join(alone, "key", "left").filter(held - F.coalesce("alone", F.lit(0)) >= shared).select("id")


def grouped_tokens(texts: DataFrame, words: int) -> DataFrame:
    """``id``, the whole set as ``tokens`` and ``keys``, its lowest token by each of
    several hashes."""
    salts = mix(_SALT * np.arange(1, PARTITIONS + 1, dtype=np.uint64))

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            sets = list(token_sets(part.column("text"), words))
            keys = [np.array([mix(tokens ^ salt).min() for salt in salts], np.uint64) for tokens in sets]
            yield pa.RecordBatch.from_pydict({"id": part.column("id"), "tokens": longs(sets), "keys": longs(keys)})

    return texts.select("id", "text").mapInArrow(batches, "id long, tokens array<long>, keys array<long>")


def in_groups(sets: DataFrame) -> DataFrame:
    """``id`` once for each partition, with ``group``, its part of about ``GROUP`` sets with
    the same key, and ``alike``, how many share the key."""
    keyed = sets.select("id", F.posexplode("keys").alias("partition", "key"))
    sizes = keyed.groupBy("partition", "key").agg(F.count("*").alias("alike"))
    part = F.pmod(F.xxhash64("id", "partition"), F.ceil(F.col("alike") / GROUP))
    return keyed.join(sizes, ["partition", "key"]).select(
        "id", "partition", "alike", F.xxhash64("partition", "key", part).alias("group")
    )


def linked(a: list[np.ndarray], b: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets of ``a`` and ``b`` link."""
    common = shared_weight(a, b).astype(np.int64)
    sizes = np.array([len(x) for x in a])[:, None] + np.array([len(x) for x in b])
    return 100 * common >= percent * (sizes - common)


def members(sets: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    """Ids and tokens of a table of sets."""
    tokens = sets.column("tokens").combine_chunks()
    ends = tokens.offsets.to_numpy()
    return sets.column("id").to_numpy(), np.split(tokens.values.to_numpy(), ends[1:-1])[: len(sets)]


def spanning(ids: np.ndarray, near: np.ndarray) -> pa.Table:
    """Links ``a``, ``b`` that join ``ids`` as all links of the matrix ``near`` do, at most one
    for each id."""
    first = np.arange(len(ids))
    while True:
        # Each takes the first id that one linked with it knows.
        lower = np.minimum(np.where(near, first, len(ids)).min(axis=1, initial=len(ids)), first)
        if (lower == first).all():
            break
        first = lower
    moved = first < np.arange(len(ids))
    return pa.table({"a": ids[first[moved]], "b": ids[moved]})


def links_within(groups: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that join the sets of each group as all its links do."""

    def compare(group: pa.Table) -> pa.Table:
        ids, tokens = members(group)
        return spanning(ids, linked(tokens, tokens, percent))

    return groups.select("group", "id", "tokens").groupBy("group").applyInArrow(compare, "a long, b long")


def places(sets: DataFrame, percent: int) -> DataFrame:
    """``id``, ``place``, ``n`` and ``most``: the tokens that may be the rarest one shared
    with a linked set, and the size of the largest set that can then be linked.

    A token's place says how many sets hold it and then 32 bits of its hash, so places
    run from rare to frequent.  If ``i`` tokens of a set come before the first shared
    one, the overlap is at most ``n - i``.
    """
    held = sets.select("id", F.explode("tokens").alias("token"))
    place = F.shiftleft(F.least(F.count("*"), F.lit(2**31 - 1)), 32) + F.shiftrightunsigned("token", 32)
    spread = held.groupBy("token").agg(F.count("*").alias("holders"), place.alias("place")).filter("holders > 1")
    shared = held.join(spread, "token").groupBy("id").agg(F.sort_array(F.collect_list("place")).alias("shared"))
    sizes = sets.select("id", F.size("tokens").cast("long").alias("n"))
    most = F.expr(f"({100 + percent} * (size(shared) - i)) div {percent} - n")
    return (
        shared.join(sizes, "id")
        .filter(100 * F.size("shared") >= percent * F.col("n"))
        .select("id", "n", "shared", F.posexplode("shared").alias("i", "place"))
        .select("id", "place", "n", most.alias("most"))
        .filter(100 * F.col("most") >= percent * F.col("n"))
    )


def groups_to_open(sets: DataFrame, groups: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """``id`` and ``group`` of the groups with sets of other classes that may hold a linked
    set.  Of two linked sets the smaller one looks for the larger."""
    known = places(sets, percent).join(labels, "id", "left").withColumn("label", F.coalesce("label", "id")).checkpoint()
    mixed = known.groupBy("place").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low < high")
    known = known.join(mixed.select("place"), "place").join(groups.select("id", "group"), "id").checkpoint()
    held = known.groupBy("place", "group", "label").agg(
        F.min("n").alias("smallest"), F.max("n").alias("largest"), F.max("most").alias("limit")
    )
    looking = known.filter("most >= n").select("id", "place", "n", "most", F.col("label").alias("own"))
    fits = "label <> own and largest >= n and smallest <= most and limit >= n"
    return looking.join(held, "place").filter(fits).select("id", "group").distinct()


def links_across(sets: DataFrame, groups: DataFrame, wanted: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that join sets with members of the groups they are to look into."""

    def compare(asking: pa.Table, group: pa.Table) -> pa.Table:
        ids, tokens = members(asking)
        others, held = members(group)
        union = np.unique(np.concatenate([np.zeros(0, np.int64), *held]))
        enough = np.array([100 * np.isin(x, union).sum() >= percent * len(x) for x in tokens], bool)
        near = np.zeros((len(ids) + len(others),) * 2, bool)
        if enough.any():
            found = linked([x for x, e in zip(tokens, enough, strict=True) if e], held, percent)
            near[np.flatnonzero(enough), len(ids) :] = found
        return spanning(np.concatenate([ids, others]), near | near.T)

    return meet(wanted, groups, sets.select("id", "tokens"), compare, GROUP).filter("a <> b")


def set_join(docs: DataFrame, percent: int = PERCENT, words: int = WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every document: the smallest
    id among those it is linked to, directly or through others.

    ``docs`` needs unique ``doc_id`` and ``text``; further columns are ignored.  Texts
    with fewer than ``words`` words are one shingle.  NULL and texts without words have
    none and link with nothing, not even each other.
    """
    docs = docs.select("doc_id", "text")
    found = described(docs, words).checkpoint()
    copies = found.filter("digest is not null").groupBy("digest", "key", "n").agg(F.min("doc_id").alias("id"))
    chosen = with_partners(copies, lowest_tokens(docs, words, percent), percent).checkpoint()
    if chosen.count() <= SENT_IDS:
        chosen = F.broadcast(chosen)  # so that no text is shuffled
    texts = docs.join(chosen.withColumnRenamed("id", "doc_id"), "doc_id", "left_semi").withColumnRenamed("doc_id", "id")
    sets = grouped_tokens(texts, words).checkpoint()
    groups = in_groups(sets).checkpoint()
    labels = components(links_within(groups.filter("alike > 1").join(sets, "id"), percent))
    groups = groups.filter("partition = 0").select("id", "group")
    across = links_across(sets, groups, groups_to_open(sets, groups, labels, percent), percent).checkpoint()
    if not across.isEmpty():
        labels = components(across.union(labels.select("id", "label")))
    first = copies.join(labels, "id", "left").select("digest", F.coalesce("label", "id").alias("first"))
    return found.join(first, "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("first", "doc_id").alias("component_id")
    )

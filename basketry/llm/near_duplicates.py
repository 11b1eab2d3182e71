"""Near-duplicate documents by ProbMinHash, banding and verification.

A text is its runs of five words, weighted by how often they occur.  Each run
is a Poisson process whose rate is its weight.  Every arrival falls into one of
the signature's slots, and a slot keeps the run that arrives first.  A text's
processes stop once they are past its last filled slot.  Two texts then agree in
a slot with a chance equal to their probability Jaccard similarity.

Slots are grouped into bands.  Texts that agree in a whole band are candidates,
and the similarity of candidates is computed exactly from their whole texts.
Within a group of candidates each is first compared with hubs, not all with all.
That joins most of a large class in a few rounds.  An exact join then finds every
link left in groups that still hold several classes.

The join rests on two bounds.  Let texts share all but ``u`` and ``v`` of their
weight.  Then their similarity is at most ``(1 - u) * (1 - v) / (1 - u * v)``.  So
at a threshold of 0.8 neither ``u`` nor ``v`` exceeds 0.2, and the rarest run that
both share is among the rarest runs of each that make up just over 0.2 of its weight.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.graph import components
from basketry.llm.groups import GROUP, meet, shared_weight
from basketry.llm.text_hash import chunks, mix

BANDS = 20
ROWS = 5
THRESHOLD = 0.8
#: Rounds around hubs before the exact join.
HUB_ROUNDS = 3
#: What rounding may add to or take from a bound.
SLACK = 1e-5

_STEP = np.uint64(0x9E3779B97F4A7C15)
_SLOT = np.uint64(0xD1B54A32D192ED03)


def signatures(text: np.ndarray, hashes: np.ndarray, weights: np.ndarray, n_texts: int, slots: int) -> np.ndarray:
    """ProbMinHash signatures, one row for each text; 0 where a text has no runs."""
    first = np.full(n_texts * slots, np.inf)
    found = np.zeros(n_texts * slots, np.uint64)
    limit = np.full(n_texts, np.inf)
    time = np.zeros(len(hashes))
    state = hashes
    while len(hashes):
        state = state + _STEP
        draw = mix(state)
        time = time - np.log((draw >> np.uint64(11)).astype(float) * 2.0**-53 + 2.0**-54) / weights
        slot = text * slots + (mix(draw ^ _SLOT) % np.uint64(slots)).astype(np.int64)
        better = time < first[slot]
        np.minimum.at(first, slot[better], time[better])
        won = better & (time == first[slot])
        found[slot[won]] = hashes[won]
        alive = np.unique(text)
        limit[alive] = first.reshape(n_texts, slots)[alive].max(axis=1)
        on = time < limit[text]
        text, hashes, weights, time, state = text[on], hashes[on], weights[on], time[on], state[on]
    return found.reshape(n_texts, slots)


def weighted_runs(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs of each text and how often they occur."""
    _, at, counts = np.unique(mix(hashes + text.astype(np.uint64) * _SLOT), return_index=True, return_counts=True)
    return text[at], hashes[at], counts.astype(float)


def band_keys(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """``doc_id``, a digest of the text and one key for each band.  Texts
    without words have no keys."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts = part.column("text")
            keys: list[list[int]] = []
            for _, words in chunks(texts):
                runs = weighted_runs(*words.shingles())
                found = signatures(*runs, words.n_texts, bands * rows).reshape(words.n_texts, bands, rows)
                key = np.zeros((words.n_texts, bands), np.uint64)
                for j in range(rows):
                    key = mix(key * _STEP + found[:, :, j])
                filled = found.any(axis=(1, 2))
                keys += [k if f else [] for k, f in zip(key.view(np.int64).tolist(), filled.tolist(), strict=True)]
            digests = [hashlib.md5((t or "").encode()).digest() for t in texts.to_pylist()]
            yield pa.RecordBatch.from_pydict(
                {"doc_id": part.column("doc_id"), "digest": digests, "bands": pa.array(keys, pa.list_(pa.int64()))}
            )

    return docs.select("doc_id", "text").mapInArrow(batches, "doc_id long, digest binary, bands array<long>")


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Exact probability Jaccard similarity of two lists of hashes with repeats.

    Runs with equal counts on both sides contribute alike, so the double sum
    runs over the few distinct pairs of counts.
    """
    hashes, where = np.unique(np.concatenate([a, b]), return_inverse=True)
    x = np.bincount(where[: len(a)], minlength=len(hashes))
    y = np.bincount(where[len(a) :], minlength=len(hashes))
    width = y.max(initial=0) + 1
    pairs, n = np.unique(x * width + y, return_counts=True)
    x, y = pairs // width, pairs % width
    common = (x > 0) & (y > 0)
    return float(sum(m / (n * np.maximum(x / p, y / q)).sum() for m, p, q in zip(n[common], x[common], y[common], strict=True)))


def similarities(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Exact similarity of the texts of each pair ``a``, ``b`` of ids."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            sides = []
            for side in ("text_a", "text_b"):
                runs: list[np.ndarray] = []
                for _, words in chunks(part.column(side)):
                    text, hashes = words.shingles()
                    runs += np.split(hashes, np.searchsorted(text, np.arange(1, words.n_texts)))
                sides.append(runs)
            found = [similarity(a, b) for a, b in zip(*sides, strict=True)]
            yield pa.RecordBatch.from_pydict(
                {"a": part.column("a"), "b": part.column("b"), "similarity": pa.array(found, pa.float64())}
            )

    joined = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b").join(
        texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a"
    )
    return joined.mapInArrow(batches, "a long, b long, similarity double")


def finer(buckets: DataFrame, bands: int, turn: int) -> DataFrame:
    """Parts of buckets: texts that also agree in a second band, at a distance
    from the first that ``turn`` sets.

    Texts just below the threshold fill large buckets around those above it.
    They agree in few bands, so the parts hold far fewer of them.
    """
    held = F.map_from_entries(F.collect_list(F.struct("band", "bucket")))
    second = F.element_at("held", (F.col("band") + 1 + (turn - 1) % (bands - 1)) % bands)
    return (
        buckets.groupBy("id", "label")
        .agg(held.alias("held"))
        .select("id", "label", "held", F.explode("held").alias("band", "bucket"))
        .select("id", "label", F.xxhash64("bucket", second).alias("bucket"), second.alias("second"))
        .filter("second is not null")
        .drop("second")
    )


def candidates(buckets: DataFrame, turn: int) -> DataFrame:
    """Pairs of ids to compare: in every bucket one member of each class, all
    against two hubs, of which one is from the bucket's largest class.

    The first turn takes the least ids, so that buckets share their pairs.  Every
    other ``turn`` draws members anew in each bucket: a text then meets many
    members of a large class, of which it may resemble only some.
    """
    order = F.xxhash64("id", "bucket", F.lit(turn)) if turn else F.col("id")
    picked = buckets.groupBy("bucket", "label").agg(
        F.min(F.struct(order.alias("order"), "id")).alias("pick"), F.count("*").alias("members")
    )
    largest = F.max_by("pick", F.struct("members", "pick")) if turn else F.min("pick")
    hubs = picked.groupBy("bucket").agg(F.array_distinct(F.array(F.min("pick"), largest)).alias("hubs"), F.count("*").alias("n"))
    return (
        picked.join(hubs.filter("n > 1").select("bucket", F.explode("hubs").alias("hub")), "bucket")
        .filter("pick.id <> hub.id")
        .select(F.least("hub.id", "pick.id").alias("a"), F.greatest("hub.id", "pick.id").alias("b"))
        .distinct()
    )


def rare_runs(texts: DataFrame, threshold: float) -> DataFrame:
    """Runs of each text (``id``, ``label``, ``text``) that may be the rarest one it shares
    with a linked text of another class.

    Runs of a text are in order of rarity, in the same order for all texts.
    ``place`` is a run's number in that order, and ``before`` is the share of the text's
    weight in the runs before it, those that no other class holds included.
    """

    def weighed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            ids, labels = part.column("id").to_numpy(), part.column("label").to_numpy()
            for at, words in chunks(part.column("text")):
                text, hashes, counts = weighted_runs(*words.shingles())
                share = counts / np.bincount(text, counts, words.n_texts)[text]
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": ids[at + text],
                        "label": labels[at + text],
                        "run": hashes.view(np.int64),
                        "share": share.astype(np.float32),
                    }
                )

    runs = texts.select("id", "label", "text").mapInArrow(weighed, "id long, label long, run long, share float").checkpoint()
    spread = (
        runs.groupBy("run")
        .agg(F.count("*").alias("n"), F.min("label").alias("low"), F.max("label").alias("high"))
        .filter("low < high")
        # How many hold the run comes first, then 32 bits of its hash.
        .select("run", (F.shiftleft(F.least("n", F.lit(2**31 - 1)), 32) + F.shiftrightunsigned("run", 32)).alias("place"))
    )
    held = runs.join(spread, "run").groupBy("id", "label").agg(F.sort_array(F.collect_list(F.struct("place", "share"))).alias("held"))

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            kept, places, befores = [], [], []
            for row in part.column("held"):
                place, share = (row.values.field(i).to_numpy() for i in (0, 1))
                rest = max(1 - float(share.sum(dtype=float)), 0.0)
                before = rest + np.cumsum(share, dtype=float) - share
                n = int(np.searchsorted(before, 1 - threshold + SLACK, "right"))
                kept.append(n)
                places.append(place[:n])
                befores.append(before[:n])
            yield pa.RecordBatch.from_pydict(
                {
                    "id": np.repeat(part.column("id").to_numpy(), kept),
                    "label": np.repeat(part.column("label").to_numpy(), kept),
                    "place": np.concatenate([np.zeros(0, np.int64), *places]),
                    "before": np.concatenate([np.zeros(0), *befores]),
                }
            )

    return held.mapInArrow(cut, "id long, label long, place long, before double")


def classes_to_open(rare: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """``id`` and ``group`` of the groups of other classes that may hold a linked text.

    ``rare`` is the result of ``rare_runs``.  Texts of the smaller class look into the
    larger one, of which each group of texts stands in one row for each run.
    """
    sizes = groups.select("id", "group", "members")
    known = rare.join(sizes, "id").withColumn("rank", F.struct("members", "label")).checkpoint()
    held = known.groupBy("place", "group", "rank").agg(F.min("before").alias("least"))
    looking = known.select("id", "place", "before", F.col("rank").alias("own"))
    limit = F.expr("(1 - before) * (1 - least) / (1 - before * least)")
    found = looking.join(held, "place").filter("own < rank").filter(limit >= threshold - SLACK)
    return found.select("id", "group").distinct()


def class_links(texts: DataFrame, threshold: float) -> DataFrame:
    """Links ``a``, ``b`` of at least ``threshold`` that join the classes of ``texts`` (``id``,
    ``label``, ``text``) as all links between them do.

    Each class is split into groups of bounded size.  A text meets a group only if
    the bounds allow a link.  Members of a class are joined already, so one link with
    a group is enough.
    """
    sizes = texts.groupBy("label").agg(F.count("*").alias("members"))
    part = F.pmod(F.xxhash64("id"), F.ceil(F.col("members") / GROUP))
    groups = texts.select("id", "label").join(sizes, "label").withColumn("group", F.xxhash64("label", part)).checkpoint()
    wanted = classes_to_open(rare_runs(texts, threshold).checkpoint(), groups, threshold)

    def runs(rows: pa.Table) -> tuple[np.ndarray, list, list, list]:
        every, distinct, shares = [], [], []
        for _, words in chunks(rows.column("text").combine_chunks()):
            text, hashes = words.shingles()
            for held in np.split(hashes, np.searchsorted(text, np.arange(1, words.n_texts))):
                known, counts = np.unique(held, return_counts=True)
                every.append(held)
                distinct.append(known)
                shares.append(counts / max(len(held), 1))
        return rows.column("id").to_numpy(), every, distinct, shares

    def compare(asking: pa.Table, group: pa.Table) -> pa.Table:
        links = []
        if len(asking) and len(group):
            ids, every, distinct, shares = runs(asking)
            others, their_every, their_distinct, their_shares = runs(group)
            apart = np.clip(1 - shared_weight(distinct, their_distinct, shares), 0, 1 - SLACK)
            their = np.clip(1 - shared_weight(their_distinct, distinct, their_shares).T, 0, 1 - SLACK)
            limit = (1 - apart) * (1 - their) / (1 - apart * their)
            for i, row in enumerate(limit):
                for j in np.argsort(-row, kind="stable"):
                    if row[j] < threshold - SLACK:
                        break
                    if similarity(every[i], their_every[j]) >= threshold:
                        links.append((ids[i], others[j]))
                        break
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return meet(wanted, groups, texts.select("id", "text"), compare)


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``doc_id`` and ``class_id`` for every document: the smallest id among
    those it is linked to, directly or through others.

    ``docs`` needs unique ``doc_id`` and ``text``; further columns are ignored.
    Equal texts, NULL counted as empty, are always one class.  Different texts
    are linked if their similarity is at least ``threshold``.  With the default
    bands a pair at 0.8 meets in a bucket with a chance of 0.9996, and no link
    between texts that meet is missed.
    """
    texts = docs.select("doc_id", "text")
    keyed = band_keys(texts, bands, rows).checkpoint()
    copies = keyed.groupBy("digest").agg(F.min("doc_id").alias("id"), F.min_by("bands", "doc_id").alias("bands"))
    buckets = (
        copies.select("id", F.posexplode("bands").alias("band", "key"))
        .select("id", "band", F.xxhash64("band", "key").alias("bucket"))
        .checkpoint()
    )
    shared = buckets.groupBy("bucket").count().filter("count > 1").select("bucket")
    buckets = buckets.join(shared, "bucket").withColumn("label", F.col("id")).checkpoint()

    # Most texts share no bucket with another: only the others move again.
    met = buckets.select(F.col("id").alias("doc_id")).distinct()
    texts = texts.join(met, "doc_id", "left_semi").checkpoint()
    labels = None
    for turn in range(HUB_ROUNDS + 1):
        if buckets.isEmpty():
            break
        if turn < HUB_ROUNDS:
            groups = buckets.select("id", "label", "bucket")
            if turn and bands > 1:
                groups = groups.union(finer(buckets, bands, turn))
            new = similarities(candidates(groups, turn), texts).filter(F.col("similarity") >= threshold).select("a", "b")
        else:
            mixed = buckets.select("id", "label").distinct()
            new = class_links(mixed.join(texts.withColumnRenamed("doc_id", "id"), "id").checkpoint(), threshold)
        new = new.checkpoint()
        if new.isEmpty():
            continue
        links = new.union(labels.select("id", "label")) if labels is not None else new
        labels = components(links)
        if turn < HUB_ROUNDS:
            current = buckets.drop("label").join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))
            spread = current.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high"))
            buckets = current.join(spread.filter("low < high").select("bucket"), "bucket").checkpoint()
    first = copies.select("digest", "id")
    if labels is not None:
        first = first.join(labels, "id", "left").select("digest", F.coalesce("label", "id").alias("id"))
    return keyed.select("doc_id", "digest").join(first, "digest").select("doc_id", F.col("id").alias("class_id"))

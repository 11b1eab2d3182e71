"""Toxicity scores from the nearest labelled examples.

Terms are words and the first letters of words, so inflected forms of a stem
count as well.  Terms that mark toxic examples form the vocabulary.  A text is
compared with all labelled examples by the exact cosine of TF-IDF vectors over
it, and the nearest examples vote with weights that grow with similarity.

The examples stand in an inverted index of blocks with the greatest weight of
each term in each block.  They bound what a block can hold, so a search leaves
out only blocks that cannot reach the nearest examples found so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.llm.arrow import python_column
from basketry.llm.text_hash import LETTERS, Words, chunks, mix

PREFIX_BYTES = (4, 5, 6)
BLOCK = 64


def terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and hashes of the whole words and the word beginnings."""
    text, hashes = [words.text], [words.hashes(words.start, words.end)]
    for n in PREFIX_BYTES:
        long = words.end - words.start >= n
        start = words.start[long]
        text.append(words.text[long])
        hashes.append(mix(words.hashes(start, start + n) + np.uint64(n)))
    return np.concatenate(text), np.concatenate(hashes)


def _counts(texts: pa.Array, vocabulary: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per chunk its first text, number of texts, and text, term and count of
    each term of the sorted vocabulary."""
    for at, words in chunks(texts, LETTERS):
        text, hashes = terms(words)
        where = np.minimum(np.searchsorted(vocabulary, hashes), max(len(vocabulary) - 1, 0))
        known = vocabulary[where] == hashes if len(vocabulary) else np.zeros(len(hashes), bool)
        pairs, n = np.unique(text[known] * len(vocabulary) + where[known], return_counts=True)
        width = max(len(vocabulary), 1)
        yield at, words.n_texts, pairs // width, pairs % width, n


@dataclass
class Index:
    """Labelled examples as unit vectors, in blocks of similar ones."""

    vocabulary: np.ndarray
    idf: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    vectors: np.ndarray
    bounds: np.ndarray
    #: How many labelled rows each example stands for, relative to the other label.
    worth: np.ndarray
    silent_rate: float
    base_rate: float

    def nearest(self, term: np.ndarray, weight: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the ``k`` nearest examples."""
        limits = self.bounds[:, term] @ weight
        found, cosines = np.zeros(0, int), np.zeros(0)
        for block in np.argsort(-limits, kind="stable"):
            if limits[block] <= (cosines[-1] if len(cosines) == k else 0):
                break
            start = block * BLOCK
            near = self.vectors[start : start + BLOCK, term] @ weight
            found = np.concatenate([found, np.arange(start, start + len(near))])
            cosines = np.concatenate([cosines, near])
            best = np.argsort(-cosines, kind="stable")[:k]
            found, cosines = found[best], cosines[best]
        return found[cosines > 0], cosines[cosines > 0]


def _unit(count: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weight = (1 + np.log(count)) * idf
    return weight / np.sqrt((weight**2).sum())


def fit(
    docs: DataFrame,
    labels: DataFrame,
    use: Column | None = None,
    max_examples: int = 3000,
    max_terms: int = 1000,
    min_evidence: float = 15.0,
) -> Index:
    """An index of labelled examples.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; NULL rows are left out).
    ``use`` selects the rows to learn from.  At most ``max_examples`` of each
    label are taken, in the order of a hash of their ids.  Where that leaves rows
    out, each example counts for as many rows of its label as it stands for, so
    scores follow the share of toxic rows among all labelled ones.  A term enters the
    vocabulary if a likelihood-ratio test ties it to the toxic examples with at
    least ``min_evidence``; the ``max_terms`` strongest stay.  Document
    frequencies come from all of ``docs``.
    """
    known = labels.filter("toxic is not null and doc_id is not null")
    known = known.filter(use) if use is not None else known
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labelled = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    worth = np.array([max(labelled.get(y, 0) / max_examples, 1.0) for y in (0, 1)])
    worth /= worth.min()
    picked = [
        known.filter(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples) for y in (0, 1)
    ]
    texts = docs.select("doc_id", F.lower("text").alias("text"))
    examples = texts.join(F.broadcast(picked[0].union(picked[1])), "doc_id").checkpoint()
    sizes = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}
    n1, n0 = sizes.get(1, 0), sizes.get(0, 0)

    def presence(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            toxic = part.column("toxic").to_numpy(zero_copy_only=False)
            for at, words in chunks(part.column("text"), LETTERS):
                text, hashes = terms(words)
                _, one = np.unique(mix(hashes + text.astype(np.uint64)), return_index=True)
                term, where = np.unique(hashes[one], return_inverse=True)
                bad = np.bincount(where, toxic[at + text[one]], len(term)).astype(np.int64)
                n = np.bincount(where, minlength=len(term))
                yield pa.RecordBatch.from_pydict({"term": term.view(np.int64), "bad": bad, "n": n})

    def part_of(a: Column, n: int, b: Column, m: int) -> Column:
        rate = (a + b) / float(n + m or 1)
        return a * F.ln(F.greatest(a, F.lit(0.5)) / (rate * float(n or 1)))

    good = F.col("n") - F.col("bad")
    evidence = 2 * (part_of(F.col("bad"), n1, good, n0) + part_of(good, n0, F.col("bad"), n1))
    chosen = (
        examples.mapInArrow(presence, "term long, bad long, n long")
        .groupBy("term")
        .agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
        .filter((F.col("bad") * float(n0) > good * float(n1)) & (evidence >= min_evidence))
        .orderBy(evidence.desc(), "term")
        .limit(max_terms)
        .collect()
    )
    vocabulary = np.sort(np.array([r["term"] for r in chosen], np.int64).view(np.uint64))

    def frequencies(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = np.zeros(len(vocabulary), np.int64), 0
        for part in parts:
            total += part.num_rows
            for _, _, _, term, _ in _counts(part.column("text"), vocabulary):
                seen += np.bincount(term, minlength=len(vocabulary))
        yield pa.RecordBatch.from_pydict({"term": np.arange(-1, len(vocabulary)), "n": np.concatenate([[total], seen])})

    counted = texts.select("text").mapInArrow(frequencies, "term long, n long").groupBy("term").agg(F.sum("n")).collect()
    n = np.zeros(len(vocabulary) + 1)
    for term, count in counted:
        n[term + 1] = count
    idf = np.log((1 + n[0]) / (1 + n[1:])) + 1

    def vectors(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows: list[tuple[list, list]] = [([], [])] * part.num_rows
            for at, n_texts, text, term, count in _counts(part.column("text"), vocabulary):
                ends = np.searchsorted(text, np.arange(n_texts + 1))
                for i in np.unique(text):
                    own = slice(ends[i], ends[i + 1])
                    rows[at + i] = term[own].tolist(), _unit(count[own], idf[term[own]]).tolist()
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": part.column("doc_id"),
                    "toxic": part.column("toxic").cast(pa.int64()),
                    "terms": pa.array([r[0] for r in rows], pa.list_(pa.int64())),
                    "weights": pa.array([r[1] for r in rows], pa.list_(pa.float64())),
                }
            )

    made = examples.select("doc_id", "text", "toxic").mapInArrow(
        vectors, "doc_id long, toxic long, terms array<long>, weights array<double>"
    )
    rows = made.collect()
    silent = np.array([r["toxic"] for r in rows if not r["terms"]], int)
    rows = sorted((r for r in rows if r["terms"]), key=lambda r: (r["terms"][int(np.argmax(r["weights"]))], r["doc_id"]))
    matrix = np.zeros((len(rows), len(vocabulary)), np.float32)
    for i, r in enumerate(rows):
        matrix[i, r["terms"]] = r["weights"]
    toxic = np.array([r["toxic"] for r in rows], int)
    blocks = [matrix[i : i + BLOCK].max(axis=0) for i in range(0, len(rows), BLOCK)]
    return Index(
        vocabulary,
        idf,
        np.array([r["doc_id"] for r in rows], np.int64),
        toxic.astype(float),
        matrix,
        np.array(blocks, np.float32).reshape(len(blocks), len(vocabulary)),
        worth[toxic],
        float((worth[silent] @ silent + 0.1) / (worth[silent].sum() + 1)),
        float(n1 * worth[1] / max(n0 * worth[0] + n1 * worth[1], 1)),
    )


def score(docs: DataFrame, index: Index, k: int = 15) -> DataFrame:
    """``docs`` with ``score`` and ``evidence``, replacing columns so named.

    ``score`` is the share of toxic votes among the ``k`` nearest examples, each
    weighing the square of its cosine times the rows it stands for, with the overall share of toxic examples
    as a small further vote.  A text without any term of the vocabulary (empty
    and NULL texts too) gets the share of toxic ones among such examples.
    ``evidence`` lists the ids of the nearest examples, nearest first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def start():
        index = shared.value

        def rate(texts: pa.Array) -> list[dict]:
            rows = [{"score": index.silent_rate, "evidence": []} for _ in range(len(texts))]
            for at, n_texts, text, term, count in _counts(texts, index.vocabulary):
                ends = np.searchsorted(text, np.arange(n_texts + 1))
                for i in np.unique(text):
                    own = slice(ends[i], ends[i + 1])
                    found, cosines = index.nearest(term[own], _unit(count[own], index.idf[term[own]]), k)
                    votes = cosines**2 * index.worth[found]
                    share = (votes @ index.toxic[found] + 0.1 * index.base_rate) / (votes.sum() + 0.1)
                    rows[at + i] = {"score": min(max(float(share), 0.0), 1.0), "evidence": index.ids[found].tolist()}
            return rows

        return rate

    kind = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("evidence", T.ArrayType(T.LongType()))])
    rated = docs.withColumn("_lower", F.lower("text")).withColumn("_rated", python_column("_lower", kind, start))
    return rated.withColumns({"score": F.col("_rated.score"), "evidence": F.col("_rated.evidence")}).drop("_lower", "_rated")

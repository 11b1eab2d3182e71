"""Jobs over a folder of tables: each applies one operator to a whole table.

Every job takes a session and the folder that holds ``documents.parquet``,
``embeddings.parquet`` and ``labels.parquet``, of which it reads what it needs.
Jobs on documents return one row for each document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import (
    bpe,
    clustering,
    mixing,
    near_duplicates,
    pii,
    quality,
    set_join,
    token_counts,
    toxicity,
    whitening,
)

TOXIC = 0.7


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def held_out() -> Column:
    """Rows kept out of training: a third, by a checksum of their ids."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels not held out."""
    docs = documents(spark, folder).select("doc_id", "text")
    index = toxicity.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"), ~held_out())
    return toxicity.score(docs, index).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"),
        "evidence",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    return mixing.mix(documents(spark, folder)).select("doc_id", "size", "source_size", "target", "taken")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, and digests of its ids and decoded text."""
    encoded = bpe.encode(documents(spark, folder).select("doc_id", "text")).drop("text")
    return bpe.decode(encoded).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document.  The counts and the digest are
    those of the fixed patterns, ``spans`` has all."""
    docs = documents(spark, folder).select("doc_id", "text")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def found(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    spans = pii.find(docs, pii.fit(docs)).select(
        "doc_id", "pii", F.filter("pii", lambda s: s["by_pattern"]).alias("base")
    )
    return spans.select(
        "doc_id",
        *map(found, pii.KINDS),
        F.sha2(written(F.col("base")), 256).alias("base_sha256"),
        written(F.col("pii")).alias("spans"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return quality.quality(documents(spark, folder).select("doc_id", "text")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "lost",
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return near_duplicates.near_duplicates(documents(spark, folder))


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return token_counts.count_tokens(documents(spark, folder).select("doc_id", "text")).drop("text")


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents joined by links between texts that share nine tenths of their runs of
    three words."""
    return set_join.set_join(documents(spark, folder))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector with 64 components, on a grid of 256 steps a unit."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    return clustering.cluster(clustering.whole_vectors(rows, "embedding", size=64, scale=256))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every vector in the eight components of largest variance."""
    return whitening.components(spark.read.parquet(f"{folder}/embeddings.parquet"))

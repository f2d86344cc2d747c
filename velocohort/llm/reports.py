"""The corpus operations applied to a folder of Parquet tables.

Each function takes ``(spark, folder)``, reads whole tables and returns a
DataFrame. Folders hold ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text) and ``embeddings``
(vec_id, embedding, label).
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocohort.llm import (
    clusters,
    credentials,
    exact,
    fingerprints,
    lattice,
    licenses,
    near,
    packing,
    privacy,
    quality,
    resampling,
    tokens,
    vectors,
)
from velocohort.sources.files import join


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``."""
    return spark.read.parquet(join(folder, f"{name}.parquet"))


def _fold(column: str) -> F.Column:
    """One of five folds, from the id alone; fold 0 is held out of training."""
    return F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(5))


def quality_weights(spark: SparkSession, folder: str):
    """Quality model learned from the labelled documents outside the held-out fold."""
    labels = table(spark, folder, "labels").where(_fold("doc_id") != 0)
    return quality.train(table(spark, folder, "documents"), labels.select("doc_id", F.col("quality").alias("label")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and decision for every document; ``held_out`` marks ids never trained on."""
    scores = quality.score(table(spark, folder, "documents"), quality_weights(spark, folder))
    return scores.select("doc_id", (_fold("doc_id") == 0).alias("held_out"), "score", "predicted")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for every group of equal texts."""
    return exact.duplicate_groups(table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near copies for every document, and the one that stays."""
    return near.near_duplicate_groups(table(spark, folder, "documents"))


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document, and how many of them other owners have too."""
    return credentials.report(table(spark, folder, "documents"))


def vocabulary_path(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document, or piece of one, in training sequences of 2048 tokens."""
    docs = table(spark, folder, "documents")
    return packing.pack(packing.pieces(docs, packing.read_vocabulary(docs, vocabulary_path("byte_bpe_50k.json"))))


def read_model(spark: SparkSession, name: str) -> bytes:
    """A tokenizer's binary model file."""
    return bytes(spark.read.format("binaryFile").load(vocabulary_path(name)).select("content").first()[0])


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4096 tokens."""
    return tokens.token_counts(table(spark, folder, "documents"), read_model(spark, "piece_bpe_32k.model"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document by the cheapest path, and whether they decode to its text."""
    return lattice.encode(table(spark, folder, "documents"), read_model(spark, "piece_bpe_32k.model"))


def private_data_replaced(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with surrogates for personal data, keyed by ``spark.velocohort.surrogateKey``.

    Without that setting every run draws a key of its own, so nobody can recompute surrogates.
    """
    key = spark.conf.get("spark.velocohort.surrogateKey", None) or secrets.token_hex(16)
    return privacy.replaced(table(spark, folder, "documents"), key)


def licenses_found(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document states."""
    return licenses.found_licenses(table(spark, folder, "documents"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and connected component of every embedding vector."""
    return vectors.near_duplicate_vectors(table(spark, folder, "embeddings"))


def text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited text and to the next document."""
    return fingerprints.edit_likeness(table(spark, folder, "documents"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's resemblance to the benchmark's texts, and the tenth drawn by it."""
    return resampling.ranked(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding vector, its distance to the centroid, and the clusters' figures."""
    return clusters.clustered(table(spark, folder, "embeddings"))

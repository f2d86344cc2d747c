"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame, which ``run``
writes to the cluster's shared folder and reads back for the next. All but the last
return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velocohort.llm import credentials, exact, near, packing, quality, reports
from velocohort.llm.common import staged


def reject_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    return quality.accepted(docs, reports.quality_weights(spark, folder))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near.without_near_copies(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets that look live; all documents stay."""
    return credentials.masked(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document its token ids and their place in sequences of 2048 tokens.

    ``packing.sequences`` joins the result into one row of ids per sequence.
    """
    vocabulary = packing.read_vocabulary(docs, reports.vocabulary_path("byte_bpe_50k.json"))
    return packing.pack(packing.pieces(docs, vocabulary, with_ids=True))


STAGES = [
    ("quality", reject_poor_texts),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = reports.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs

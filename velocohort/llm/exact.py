"""Exact deduplication of whole texts, with DataFrame functions only.

Texts are equal when they match after each run of ASCII white space has become
one space. Copies are merged in three steps, so that no group of copies, however
large, meets in one task: each task first merges its own copies, then salted
parts of every group are merged, then the parts' winners. Each step groups by
the whole text beside its digest, so two texts with one digest stay apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocohort.llm.common import documents, one_of_each

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def duplicate_groups(docs: DataFrame, salts: int = 16) -> DataFrame:
    """For every row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    ``keep_id`` is the smallest id among equal texts, ``group_size`` their number
    of rows. A missing text counts as empty. Rows without an id count in their
    group but are kept only where no row of the group has an id; rows that repeat
    an id each get a result row.
    """
    content = F.regexp_replace("text", WHITE_SPACE, " ")
    rows = documents(docs).select("doc_id", content.alias("content"), F.sha2(content, 256).alias("text_sha256"))
    parts = (
        rows.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)))
        .groupBy("text_sha256", "content", "salt")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    groups = (
        parts.groupBy("text_sha256", "content")
        .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .drop("content")
    )
    return rows.drop("content").join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each group of equal texts, all columns unchanged."""
    return one_of_each(docs, duplicate_groups, "keep_id")

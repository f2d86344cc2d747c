"""Packing tokenised documents into training sequences of equal length.

Texts are tokenised and closed with an end mark. A document longer than a
sequence is cut into whole sequences, with its remainder in front; everything else
is placed uncut by the sum-of-squares rule: a document goes where the sum, over
all sizes of gap, of the squared number of open sequences with that gap becomes
smallest. That keeps a varied stock of gaps, so that later documents find one that
fits exactly. Documents are dealt at random into groups of bounded size, which are
packed independently; each leaves only a few sequences unfilled.
"""

from __future__ import annotations

import json
import zlib

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocohort.llm.common import documents, map_batches, staged

#: How the vocabulary's library cuts a text into words before merging bytes.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_MARK = 0
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def encoding(vocabulary: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a ``tokenizers`` JSON file given as text.

    It yields the same ids as that library, several times faster.
    """
    model = json.loads(vocabulary)
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=WORD, mergeable_ranks=ranks, special_tokens=special)


def read_vocabulary(docs: DataFrame, path: str) -> str:
    """The text of a vocabulary file, read through Spark from any store."""
    return docs.sparkSession.read.text(path, wholetext=True).first()[0]


def pieces(docs: DataFrame, vocabulary: str, capacity: int = 2048, with_ids: bool = False) -> DataFrame:
    """The pieces of every document: doc_id, piece, start, length and ids_crc32, and the token ids on request.

    A missing text is an empty one, whose only token is the end mark.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def make():
        encode = encoding(shared.value)

        def step(batch):
            out = {c: [] for c in ("doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids)}
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids = np.append(encode.encode_to_numpy(text, allowed_special="all"), END_MARK).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    row = (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]), ids[start:end].astype(np.int32))
                    for column, value in zip(out.values(), row, strict=False):
                        column.append(value)
            return out

        return step

    return map_batches(documents(docs), make, PIECE + ", ids array<int>" * with_ids)


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each length, longest first, by the sum-of-squares rule."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    stock = np.zeros(capacity + 1, np.int64)  # open sequences by gap
    open_with: list[list[int]] = [[] for _ in range(capacity + 1)]
    used = 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        # Change of the sum, halved and less a constant, if a gap g becomes g - size.
        change = np.where(stock[size:] > 0, stock[: capacity + 1 - size] - stock[size:], capacity * len(lengths))
        change[0] = -stock[size] if stock[size] else capacity * len(lengths)
        gap = int(change.argmin()) + size
        if stock[gap]:
            number = open_with[gap].pop()
            stock[gap] -= 1
        else:
            number, gap, used = used, capacity, used + 1
        sequence[i], offset[i] = number, capacity - gap
        if gap > size:
            open_with[gap - size].append(number)
            stock[gap - size] += 1
    return sequence, offset


def pack(cut: DataFrame, capacity: int = 2048, group: int = 100_000) -> DataFrame:
    """``cut`` (rows as from :func:`pieces`) with the sequence_id and offset of every piece.

    A piece opens a new sequence only when it fits into no open one. Each group holds
    about ``group`` pieces. Rows that repeat are placed each on their own. Token ids,
    where ``cut`` has them, stay on shared storage while pieces are placed, and join
    their place afterwards.
    """
    with_ids = "ids" in cut.columns
    # Stored with the rows, so that each number stays with its piece.
    cut = staged(cut.withColumn("row", F.monotonically_increasing_id()) if with_ids else cut, "pieces")
    groups = max(1, -(-cut.count() // group))

    def fill(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["length", "doc_id", "piece", "ids_crc32"], ignore_index=True)
        number, frame["offset"] = place(frame["length"].to_numpy(), capacity)
        frame["sequence_id"] = number * groups + frame["group"]
        return frame.drop(columns="group")

    keyed = cut.drop("ids").withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    packed = keyed.groupBy("group").applyInPandas(fill, PIECE + ", row long" * with_ids + ", offset long, sequence_id long")
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    if with_ids:
        return packed.join(cut.select("row", "ids"), "row").select(*columns, "ids")
    return packed.select(*columns)


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence, sequence_id and ids, from packed pieces with their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p.ids)).alias("ids"))

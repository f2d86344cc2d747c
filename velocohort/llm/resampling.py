"""Draw documents that resemble a target collection, by the importance of their word runs.

Words and runs of words are hashed into a fixed number of buckets. A bucket gains where
the target holds more of its features than the documents do. A document's weight is the
mean gain of its features; with random noise added, the highest scores are a sample in
which every document is drawn in proportion to its importance.

All distinct features of some documents are hashed at once: those of equal length form a
matrix of bytes, and the checksums of its rows are brought up to date column by column.
"""

from __future__ import annotations

import math
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velocohort.llm.common import documents, map_batches, staged

BUCKETS = 10_000
#: ASCII capitals become small letters; all other ASCII characters but letters and digits end a word.
SIMPLE = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
#: Bytes hashed in one piece, text taken at a time, and bytes of features that a task remembers.
PIECE, TEXT, REMEMBERED = 1024, 1 << 20, 1 << 26


def _table() -> np.ndarray:
    """Effect of one byte on a CRC-32 register (reflected polynomial 0xEDB88320)."""
    t = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        t = (t >> 1) ^ np.where(t & 1, np.uint32(0xEDB88320), np.uint32(0))
    return t


BYTE = _table()


def _registers(matrix: np.ndarray, start: int) -> np.ndarray:
    """CRC register of every row of bytes, column by column."""
    state = np.full(len(matrix), start, np.uint32)
    for column in np.ascontiguousarray(matrix.T):
        state = BYTE[(state ^ column) & 0xFF] ^ (state >> 8)
    return state


def _long_registers(matrix: np.ndarray) -> np.ndarray:
    """As ``_registers`` for long rows: pieces become rows of their own and are joined afterwards.

    A register is linear in its bytes. Zeros before the first byte leave an empty register
    as it is, and the usual start value has the effect of inverting the first four bytes.
    """
    width = -(-matrix.shape[1] // PIECE) * PIECE
    padded = np.zeros((len(matrix), width), np.uint8)
    padded[:, width - matrix.shape[1] :] = matrix
    padded[:, width - matrix.shape[1] :][:, :4] ^= 0xFF
    pieces = _registers(padded.reshape(-1, PIECE), 0).reshape(len(matrix), -1)
    bits = np.arange(32, dtype=np.uint32)
    shifted = np.uint32(1) << bits
    for _ in range(PIECE):  # What a whole piece of zeros makes of each bit.
        shifted = BYTE[shifted & 0xFF] ^ (shifted >> 8)
    state = pieces[:, 0]
    for piece in pieces.T[1:]:
        state = np.bitwise_xor.reduce(np.where(state[:, None] >> bits & 1, shifted, np.uint32(0)), axis=1) ^ piece
    return state


def checksums(features: list[bytes]) -> np.ndarray:
    """Unsigned CRC-32 of every feature."""
    sizes = np.fromiter(map(len, features), np.int64, len(features))
    out, order = np.zeros(len(features), np.uint32), np.argsort(sizes, kind="stable")
    for at in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
        size = int(sizes[at[0]]) if len(at) else 0
        if size:
            matrix = np.frombuffer(b"".join([features[i] for i in at]), np.uint8).reshape(-1, size)
            out[at] = ~(_registers(matrix, 0xFFFFFFFF) if size <= PIECE else _long_registers(matrix))
    return out


def features(text: str | None, longest: int = 1) -> tuple[int, list[bytes]]:
    """Number of words, and all runs of 1 to ``longest`` words, repeats included."""
    words = (text or "").encode().translate(SIMPLE).split()
    runs = (map(b" ".join, zip(*(words[i:] for i in range(n)), strict=False)) for n in range(2, longest + 1))
    return len(words), [*words, *chain.from_iterable(runs)] if longest > 1 else words


class _Buckets:
    """Bucket of every feature; remembers those it has hashed."""

    def __init__(self, buckets: int):
        self.buckets, self.known, self.held = buckets, {}, 0

    def __call__(self, found: list[bytes]) -> np.ndarray:
        new = list(set(found) - self.known.keys())
        size = sum(map(len, new)) + 100 * len(new)
        if self.held + size > REMEMBERED:
            self.known, self.held, new = {}, 0, list(set(found))
        self.known.update(zip(new, (checksums(new) % self.buckets).tolist(), strict=True))
        self.held += size
        return np.fromiter(map(self.known.__getitem__, found), np.int64, len(found))


def _portions(texts: pa.Array):
    """Texts in lists of about ``TEXT`` characters."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py())
        size += len(held[-1] or "")
        if size >= TEXT:
            yield held
            held, size = [], 0
    yield held


def bucket_counts(docs: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """Features of all texts in every bucket; each task adds up its own before anything is shuffled."""

    def count(batches):
        hashed, total = _Buckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for texts in _portions(batch["text"]):
                found = hashed([*chain.from_iterable(features(t, longest)[1] for t in texts)])
                total += np.bincount(found, minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": filled, "n": total[filled]})

    rows = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for r in rows.collect():
        out[r.bucket] = r.n
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target; one is added to every count."""
    s_all, t_all, size = int(source.sum()), int(target.sum()), len(source)
    pairs = zip(source.tolist(), target.tolist(), strict=True)
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + size) / ((s + 1) * (t_all + size)))) for s, t in pairs], np.int64)


def weights(docs: DataFrame, gain: np.ndarray, longest: int = 1) -> DataFrame:
    """doc_id, n_words, n_features and weight (mean gain, rounded down; 0 without words) of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(gain)

    def make():
        hashed = _Buckets(len(shared.value))

        def step(batch):
            words, sizes, sums = [], [], []
            for texts in _portions(batch["text"]):
                found = [features(t, longest) for t in texts]
                values = shared.value[hashed([*chain.from_iterable(f for _, f in found)])]
                ends = np.cumsum([0, *(len(f) for _, f in found)])
                total = np.concatenate([[0], np.cumsum(values)])[ends]
                words += [n for n, _ in found]
                sizes += np.diff(ends).tolist()
                sums += np.diff(total).tolist()
            mean = np.array(sums, np.int64) // np.maximum(sizes, 1)
            return {"doc_id": batch["doc_id"], "n_words": words, "n_features": sizes, "weight": mean}

        return step

    return map_batches(documents(docs), make, "doc_id long, n_words long, n_features long, weight long", rows=4096)


def _ranked(scored: DataFrame, draw: int) -> DataFrame:
    """``scored`` with the rank of the ``draw`` highest scores among the rows that may be drawn; others have none.

    Scores are whole numbers in a narrow range. The number of rows above each score comes
    from a small table, so only rows of one score are ever sorted together.
    """
    sizes = scored.where("drawable").groupBy("score").count()
    above = F.sum("count").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1))
    high = sizes.select("score", F.coalesce(above, F.lit(0)).alias("above")).where(F.col("above") < draw)
    joined = scored.join(F.broadcast(high), "score", "left")
    place = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id", "weight", "n_features"))
    chosen = F.col("drawable") & F.col("above").isNotNull()
    top = joined.where(chosen).withColumn("rank", place).withColumn("rank", F.when(F.col("rank") <= draw, F.col("rank")))
    return top.unionByName(joined.where(~F.coalesce(chosen, F.lit(False))).withColumn("rank", F.lit(None).cast("long")))


def ranked(
    docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1, seed: int = 2024, buckets: int = BUCKETS
) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every row of ``docs`` (doc_id, text), judged by the texts of ``target``.

    ``percent`` of the documents with at least ``min_words`` words are drawn: those with
    the highest scores, of equal ones the smaller doc_id. The others have no rank. The
    noise depends on seed and doc_id alone. A missing text has no words and weight 0. A
    row without a doc_id gets no score and is never drawn; rows that repeat one each count.
    """
    gain = gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.ln(-F.ln(chance)))
    scored = staged(
        weights(docs, gain, longest)
        .withColumn("score", F.col("weight") + noise)
        .withColumn("drawable", (F.col("n_words") >= min_words) & F.col("doc_id").isNotNull()),
        "importance",
    )
    draw = scored.where("drawable").count() * percent // 100
    return _ranked(scored, draw).select("doc_id", "n_features", "weight", "score", "rank")


def resampled(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The drawn rows of ``docs``, all columns unchanged; see :func:`ranked` for ``options``."""
    drawn = ranked(docs, target, **options).where("rank is not null").select("doc_id")
    return docs.join(drawn, "doc_id", "left_semi").select(docs.columns)

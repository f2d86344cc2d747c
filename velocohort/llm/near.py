"""Near-duplicate documents by weighted min-hashing of word shingles.

A document is a weighted set: each run of five words counts as often as it
occurs, times the mean inverse document frequency of its words, scaled to lie
between 1 and 1.5. (Frequencies of whole shingles would not do: a group of near
copies would make its own shingles look common and so hide itself.) Two documents are near copies when the weighted
Jaccard similarity of their sets is 0.8 or more.

Improved consistent weighted sampling draws 64 samples from each set, such that
two sets share a sample with a probability equal to their similarity. Samples are
joined into 16 bands of four, and documents with an equal band meet in a bucket.
Inside a bucket every pair is compared by its true similarity, through an index
of shingles, so nothing depends on the sketches but which documents meet. Links
are returned as one chain per connected part, never as all pairs. Buckets of more
than ``block`` documents are dealt out in pairs of blocks, which bounds a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocohort.llm.common import components, documents, map_batches, marked, one_of_each, staged

BANDS, ROWS = 16, 4
WORDS = 5
SIMILARITY = 0.8
#: Words in fewer documents than this share count as equally rare.
RARE = 0.001
REMEMBERED = 300_000
_MIX, _MIX2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_POWERS = np.array([pow(0x100000001B3, i, 1 << 64) for i in range(WORDS)], np.uint64)


def word_levels(docs: DataFrame) -> dict[str, int]:
    """Inverse document frequency of common words on a scale from 0 (in every document) to 255 (rare).

    Words missing from the result are rare. The result has at most as many words
    as an average document has distinct ones, divided by ``RARE``.
    """
    total = docs.count()
    words = documents(docs).select(F.explode(F.array_distinct(F.split(F.lower("text"), r"\s+"))).alias("word"))
    common = words.groupBy("word").count().where(F.col("count") >= max(2.0, RARE * total)).collect()
    return {w: int(round(255 * np.log(total / n) / np.log(1 / RARE))) for w, n in common if n > RARE * total}


class _Hashes(dict):
    """Word to a 64-bit hash whose lowest byte is the word's inverse document frequency."""

    def __init__(self, levels: dict[str, int]):
        super().__init__()
        self.levels = levels

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word) & ~255 | min(255, self.levels.get(word, 255))
        return value


def shingles(text: str, hashes: dict) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (sorted) and weights of a text's shingles; a text of one to four words is one shingle."""
    words = text.lower().split()
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    level = (h & np.uint64(255)).astype(np.float32) / 510 + 1
    n, width = max(0, len(h) - WORDS + 1) or min(1, len(h)), min(WORDS, len(h))
    keys, weights = np.zeros(n, np.uint64), np.zeros(n, np.float32)
    for i in range(width):
        keys += h[i : i + n] * _POWERS[i]
        weights += level[i : i + n]
    keys = (keys ^ keys >> np.uint64(32)) * _MIX
    keys, first, counts = np.unique(keys, return_index=True, return_counts=True)
    return keys, weights[first] / max(width, 1) * counts.astype(np.float32)


class Sampler:
    """Improved consistent weighted sampling; the random draws come from hashes and quantile tables."""

    def __init__(self, samples: int = BANDS * ROWS):
        self.seeds = np.random.default_rng(7).integers(1, 1 << 63, (samples, 1), np.uint64)
        x = np.linspace(0, 30, 300_001)
        gamma = np.interp((np.arange(1 << 16) + 0.5) / (1 << 16), 1 - (1 + x) * np.exp(-x), x)
        self.gamma, self.log_gamma = gamma.astype(np.float32), np.log(gamma).astype(np.float32)

    def __call__(self, keys: np.ndarray, weights: np.ndarray, step: int = 1024) -> np.ndarray:
        """One 64-bit sample per seed from a non-empty weighted set."""
        best, found = np.full(len(self.seeds), np.inf, np.float32), np.zeros(len(self.seeds), np.uint64)
        at = np.arange(len(self.seeds))
        for i in range(0, len(keys), step):
            k, log_weight = keys[i : i + step], np.log(weights[i : i + step])
            h = k ^ self.seeds
            h *= _MIX2
            h ^= h >> np.uint64(31)
            draws = h.view(np.uint16).reshape(*h.shape, 4)
            r, shift = self.gamma.take(draws[..., 0]), draws[..., 2] * np.float32(1 / 65536)
            t = log_weight / r
            t += shift
            np.floor(t, out=t)
            rest = t - shift
            rest += 1
            rest *= r
            value = self.log_gamma.take(draws[..., 1])
            value -= rest
            j = value.argmin(axis=1)
            least = value[at, j]
            better = least < best
            best = np.where(better, least, best)
            found = np.where(better, (k[j] + t[at, j].astype(np.int64).view(np.uint64) * _MIX) * _MIX2, found)
        return found


def _sketches(docs: DataFrame, levels) -> DataFrame:
    """doc_id, a digest of the weighted set, and the hash of each band (none for a text without words)."""

    def make():
        hashes, sampler = _Hashes(levels.value), Sampler()

        def step(batch):
            same, bands = [], []
            for text in batch["text"].to_pylist():
                keys, weights = shingles(text, hashes)
                same.append(xxhash.xxh3_128_digest(keys.tobytes() + weights.tobytes()))
                if not len(keys):
                    bands.append([])
                    continue
                drawn = sampler(keys, weights).reshape(BANDS, ROWS)
                bands.append((drawn * _POWERS[:ROWS]).sum(axis=1, dtype=np.uint64).view(np.int64))
            return {"doc_id": batch["doc_id"], "same": same, "bands": bands}

        return step

    return map_batches(documents(docs).where("doc_id is not null"), make, "doc_id long, same binary, bands array<long>")


def _sets(docs: DataFrame, levels) -> DataFrame:
    """doc_id and its weighted set as two binary columns."""

    def make():
        hashes = _Hashes(levels.value)

        def step(batch):
            found = [shingles(t, hashes) for t in batch["text"].to_pylist()]
            return {
                "doc_id": batch["doc_id"],
                "keys": [k.tobytes() for k, _ in found],
                "weights": [w.tobytes() for _, w in found],
            }

        return step

    return map_batches(docs, make, "doc_id long, keys binary, weights binary")


def similar_rows(sets: list[tuple[np.ndarray, np.ndarray]], threshold: float):
    """For each weighted set in turn, the indices of all sets at least ``threshold`` similar to it, itself included."""
    keys, weights = np.concatenate([k for k, _ in sets]), np.concatenate([w for _, w in sets])
    owner = np.repeat(np.arange(len(sets)), [len(k) for k, _ in sets])
    order = np.argsort(keys, kind="stable")
    keys, weights, owner = keys[order], weights[order], owner[order]
    totals = np.array([w.sum(dtype=np.float64) for _, w in sets])
    for i, (k, w) in enumerate(sets):
        start = np.searchsorted(keys, k)
        length = np.searchsorted(keys, k, "right") - start
        at = np.arange(length.sum()) + np.repeat(start - np.cumsum(length) + length, length)
        shared = np.bincount(owner[at], np.minimum(weights[at], np.repeat(w, length)), len(sets))
        yield np.flatnonzero(shared >= threshold * (totals[i] + totals - shared) - 1e-6)


def _links(bucket: pa.Table) -> pa.Table:
    """One link per document of a bucket to the first document of its connected part."""
    ids = bucket["doc_id"].to_numpy()
    sets = [
        (np.frombuffer(k, np.uint64), np.frombuffer(w, np.float32))
        for k, w in zip(bucket["keys"].to_pylist(), bucket["weights"].to_pylist(), strict=True)
    ]
    root = np.arange(len(ids))
    for near in similar_rows(sets, SIMILARITY):
        parts = np.unique(root[near])
        if len(parts) > 1:
            root[np.isin(root, parts)] = parts[0]
    moved = root != np.arange(len(ids))
    return pa.table({"a": ids[moved], "b": ids[root[moved]]})


def near_duplicate_groups(docs: DataFrame, block: int = 4096) -> DataFrame:
    """doc_id, group_id and kept for every distinct id of ``docs``.

    A group holds all documents that a chain of near copies connects; group_id is
    its smallest doc_id, and that document is kept. Empty texts, and texts of white
    space only, are copies of each other. Rows without an id are left out; of rows
    that repeat an id, the group of one is reported.
    """
    levels = docs.sparkSession.sparkContext.broadcast(word_levels(docs))
    sketches = staged(_sketches(docs, levels), "sketches")
    alike = sketches.groupBy("same").agg(F.min("doc_id").alias("first_id"), F.any_value("bands").alias("bands"))
    alike = staged(alike, "alike")
    banded = alike.select(F.col("first_id").alias("doc_id"), F.posexplode("bands").alias("band", "hash"))
    buckets = (
        banded.groupBy("band", "hash")
        .agg(F.count("*").alias("n"), *[F.bit_xor(F.xxhash64("doc_id", F.lit(i))).alias(f"x{i}") for i in (1, 2)])
        .where("n > 1")
        # Buckets with the same documents are compared once.
        .groupBy("n", "x1", "x2")
        .agg(F.min(F.struct("band", "hash")).alias("bucket"))
        .select("bucket.*", F.ceil(F.col("n") / block).cast("int").alias("parts"))
    )
    members = staged(banded.join(buckets, ["band", "hash"]), "members")
    texts = marked(documents(docs), members, "doc_id").where("__maybe").drop("__maybe")
    part, other = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = (
        members.withColumn("other", other)
        .select("doc_id", "band", "hash", F.least(part, "other").alias("i"), F.greatest(part, "other").alias("j"))
        .join(_sets(texts, levels), "doc_id")
    )
    links = dealt.groupBy("band", "hash", "i", "j").applyInArrow(_links, "a long, b long")
    roots = components(links).withColumnRenamed("node", "first_id")
    groups = alike.select("same", "first_id").join(roots, "first_id", "left").select("same", F.coalesce("root", "first_id").alias("group_id"))
    found = sketches.select("doc_id", "same").join(groups, "same").groupBy("doc_id").agg(F.min("group_id").alias("group_id"))
    return found.withColumn("kept", F.col("doc_id") == F.col("group_id"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near copies, all columns unchanged; rows without an id stay."""
    return one_of_each(docs, near_duplicate_groups, "group_id")

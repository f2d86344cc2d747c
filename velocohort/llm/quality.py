"""Quality scores: hashed word n-grams and a logistic regression trained online.

A text is cut into words and runs of punctuation. Its features are single words,
pairs of neighbouring words, pairs of neighbouring word shapes (capitals, lower case, digits, the punctuation
itself) and immediate repetitions, hashed into a fixed number of slots. The model
is trained one document at a time with follow-the-regularised-leader updates,
which leave most weights at exactly zero, and a score is a sparse dot product.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocohort.llm.common import documents, map_batches

SLOTS = 1 << 18
TOKEN = re.compile(r"\w+|[^\w\s]+")
#: Step size, its smoothing, and the two penalties of the updates.
ALPHA, BETA, L1, L2 = 0.3, 1.0, 0.02, 0.1
#: Distinct words whose hashes a task remembers.
REMEMBERED = 300_000


def _shape(word: str) -> str:
    if not (word[0].isalnum() or word[0] == "_"):
        return word[:4]
    if word.isdigit():
        return "9"
    return "X" if word.isupper() and len(word) > 1 else "Xx" if word[0].isupper() else "x"


class _Hashes(dict):
    """Word to (hash of the word) * 2**32 + (hash of its shape)."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = zlib.crc32(word.lower().encode()) << 31 | zlib.crc32(_shape(word).encode()) >> 1
        return value


def features(text: str, hashes: dict) -> tuple[np.ndarray, np.ndarray]:
    """Slots and values of a text; values have unit length, slot 0 is the constant."""
    words = TOKEN.findall(text)
    both = np.fromiter(map(hashes.__getitem__, words), np.int64, len(words))
    word, shape = both >> 31, both & 0x7FFFFFFF
    pairs = (shape[:-1] * 1_000_003 + shape[1:] * 7_919 + 17) & 0x7FFFFFFFFFFF
    neighbours = word[:-1] * 1_000_033 + word[1:] * 7_927 + 29
    again = np.flatnonzero(word[1:] == word[:-1])
    hashed = np.concatenate([word, pairs, neighbours]) % (SLOTS - 2) + 2
    slots, counts = np.unique(np.append(hashed, np.ones(len(again), np.int64)), return_counts=True)
    values = np.log1p(counts)
    values /= max(np.sqrt(values @ values), 1e-9)
    return np.append(slots, 0).astype(np.int32), np.append(values, 1.0).astype(np.float32)


def _weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]], passes: int = 4) -> np.ndarray:
    """Weights of all slots after ``passes`` over ``rows`` of (slots, values, label)."""
    z, n = np.zeros(SLOTS), np.zeros(SLOTS)
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            slots, x, label = rows[i]
            w, seen = _weights(z[slots], n[slots]), n[slots]
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            grown = seen + gradient * gradient
            z[slots] += gradient - (np.sqrt(grown) - np.sqrt(seen)) / ALPHA * w
            n[slots] = grown
    return _weights(z, n).astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> np.ndarray:
    """Learn weights from ``labels`` (doc_id, label 0 or 1) and the texts of ``docs``.

    At most ``max_rows`` labelled documents are used, those with the smallest
    hashes of their ids, so the one task that fits the model has a bounded size
    however large the corpus is. Rows without an id or a label are ignored; of a
    repeated id, every text counts. Without any labelled document all weights are 0.
    """
    known = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    sample = documents(docs).join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")

    def extract():
        hashes = _Hashes()

        def step(batch):
            found = [features(t, hashes) for t in batch["text"].to_pylist()]
            return {
                "doc_id": batch["doc_id"],
                "slots": [s.tobytes() for s, _ in found],
                "x": [v.tobytes() for _, v in found],
                "label": batch["label"],
            }

        return step

    def learn(frames):
        rows = [r for f in frames for r in f.itertuples(index=False)]
        rows.sort(key=lambda r: (r.doc_id, r.slots))
        model = fit([(np.frombuffer(r.slots, np.int32), np.frombuffer(r.x, np.float32), r.label) for r in rows])
        yield pd.DataFrame({"weights": [model.tobytes()]})

    vectors = map_batches(sample, extract, "doc_id long, slots binary, x binary, label int")
    row = vectors.repartition(1).mapInPandas(learn, "weights binary").first()
    return np.frombuffer(row.weights, np.float32) if row else np.zeros(SLOTS, np.float32)


def score(docs: DataFrame, weights: np.ndarray, threshold: float = 0.3) -> DataFrame:
    """doc_id, score (0 to 1, higher is better) and predicted (1 from ``threshold`` on), a row for each row of ``docs``.

    A missing text scores as an empty one: the model's constant.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def make():
        hashes, w = _Hashes(), shared.value

        def step(batch):
            found = (features(t, hashes) for t in batch["text"].to_pylist())
            sums = np.array([float(w[s] @ x) for s, x in found])
            return {"doc_id": batch["doc_id"], "score": 1 / (1 + np.exp(-np.clip(sums, -30, 30)))}

        return step

    scores = map_batches(documents(docs), make, "doc_id long, score double")
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def accepted(docs: DataFrame, weights: np.ndarray, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score ``threshold`` or more, all columns unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def keep(batches):
        hashes, w = _Hashes(), shared.value
        limit = np.log(threshold / (1 - threshold))
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            good = [float(w[s] @ x) >= limit for s, x in (features(t.as_py() or "", hashes) for t in texts)]
            yield batch.filter(pa.array(good, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)

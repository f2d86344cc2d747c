"""Document fingerprints that feel edits: order-aware minimum hashes of character runs.

Every run of ``RUN`` characters is numbered by its occurrence, so repeats count. For each
of ``HASHES`` hash functions the two numbered runs with the smallest hashes are taken, put
back into their order in the text, and hashed together. Two texts agree in about as many
places as they share runs in the same order: moving, adding or removing a passage lowers
the likeness, which a plain set of runs would not feel.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from velocohort.llm.common import documents, map_batches

#: Characters of a run (a power of two), and hash functions.
RUN, HASHES = 8, 64
#: Numbered runs hashed at a time.
BLOCK = 4096
#: Each hash function multiplies by an odd number of its own, modulo 2**32.
FACTORS = np.random.default_rng(11).integers(0, 1 << 31, (HASHES, 1), np.uint32) * np.uint32(2) + np.uint32(1)
#: Room for the hashes of one block, used again for each.
HASHED = np.empty((HASHES, BLOCK), np.uint32)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 32-bit numbers."""
    x = (x ^ (x >> 16)) * np.uint32(0x7FEB352D)
    x = (x ^ (x >> 15)) * np.uint32(0x846CA68B)
    return x ^ (x >> 16)


def numbered_runs(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run, scrambled number of run and occurrence, and place of every run; a short text is filled up to one run."""
    runs = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4") + np.uint32(1)
    if len(runs) < RUN:
        runs = np.pad(runs, (0, RUN - len(runs)))
    size, factor = 1, 0x01000193
    while size < RUN:  # Two neighbours of one length make one of twice that length.
        runs = runs[:-size] * np.uint32(factor) + runs[size:]
        size, factor = 2 * size, factor * factor % (1 << 32)
    # Sorted by run and place, equal runs are neighbours in the order of their occurrence.
    both = np.sort(runs.astype(np.uint64) << np.uint64(32) | np.arange(len(runs), dtype=np.uint64))
    runs, place = (both >> np.uint64(32)).astype(np.uint32), both.astype(np.uint32)
    numbered, again = runs.copy(), np.flatnonzero(runs[1:] == runs[:-1]) + 1
    if len(again):
        starts = np.flatnonzero(np.diff(again, prepend=-1) != 1)
        number = np.arange(len(again)) - np.repeat(starts, np.diff(np.append(starts, len(again)))) + 1
        numbered[again] += number.astype(np.uint32) * np.uint32(0x9E3779B9)
    return runs, _mixed(numbered), place


def fingerprint(text: str) -> np.ndarray:
    """``HASHES`` numbers of 32 bits; equal texts have equal ones, and an empty text has only zeros."""
    if not text:
        return np.zeros(HASHES, np.uint32)
    runs, numbered, place = numbered_runs(text)
    rows, least, at = np.arange(HASHES), [], []
    for start in range(0, len(runs), BLOCK):
        block = numbered[start : start + BLOCK]
        hashed = np.multiply(block, FACTORS, out=HASHED[:, : len(block)])
        for _ in range(min(2, len(block))):
            found = hashed.argmin(axis=1)
            least.append(hashed[rows, found])
            at.append(found + start)
            hashed[rows, found] = 0xFFFFFFFF
    two = np.take_along_axis(np.array(at), np.argsort(least, axis=0, kind="stable")[:2], axis=0)
    two = np.take_along_axis(two, np.argsort(place[two], axis=0), axis=0)
    return np.maximum(_mixed(_mixed(runs[two[0]]) * np.uint32(31) + runs[two[-1]]), 1)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of places in which two fingerprints agree, 0 to 1."""
    return float((a == b).mean())


def text_form(numbers: np.ndarray) -> str:
    """A fingerprint as hexadecimal text of fixed length."""
    return numbers.astype(">u4").tobytes().hex()


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id, n_chars and fingerprint of every document; a missing text counts as empty."""

    def make():
        def step(batch):
            texts = batch["text"].to_pylist()
            return {"doc_id": batch["doc_id"], "n_chars": list(map(len, texts)), "fingerprint": [text_form(fingerprint(t)) for t in texts]}

        return step

    return map_batches(documents(docs), make, "doc_id long, n_chars long, fingerprint string")


def _with_successors(docs: DataFrame) -> DataFrame:
    """Documents dealt into stretches of neighbouring ids, sorted, each stretch ending with a guest: the next one's first.

    Only ids of stretches' first documents, a few for each shuffle partition, reach the driver.
    """
    rows = documents(docs).withColumn("at", F.coalesce("doc_id", F.lit(-(1 << 63))))
    count = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / count for i in range(1, count)]
    low, cuts = rows.agg(F.min("at"), F.percentile_approx("at", shares, max(10_000, 10 * count))).first()
    starts = np.unique(np.array([low, *(cuts or [])] if low is not None else [0], np.int64))

    @F.pandas_udf("array<int>")
    def stretches(ids: pd.Series) -> pd.Series:
        own = np.searchsorted(starts, ids.to_numpy(), side="right") - 1
        leads = starts[own] == ids.to_numpy()
        return pd.Series([[o, (o - 1) % len(starts)] if first else [o] for o, first in zip(own.tolist(), leads, strict=True)])

    dealt = rows.select("*", F.posexplode(stretches("at")).alias("guest", "stretch"))
    return dealt.repartition("stretch").sortWithinPartitions("stretch", "guest", "at", "text").select("doc_id", "text", "guest")


def edit_likeness(docs: DataFrame, part: int = 4) -> DataFrame:
    """How fingerprints react when the last quarter of every text is overwritten with the start of the next document.

    Rows: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited
    (likeness to the edited text) and near_next (to the next document, by doc_id; after the
    last comes the first). Where the next document is shorter than the part to replace, all
    of it is used. A missing text is empty; two empty texts are alike. Rows without a doc_id
    come first, and rows that repeat one follow each other by text.
    """
    columns = T.StructType.fromDDL(
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    )

    def compare(batches):
        schema, held, out = to_arrow_schema(columns), None, []
        for batch in batches:
            for doc_id, text, guest in zip(*batch.columns, strict=True):
                doc_id, text, own = doc_id.as_py(), text.as_py(), fingerprint(text.as_py())
                if held is not None and not held[2]:
                    before, old, _, known = held
                    cut = len(old) // part
                    edited = old[: len(old) - cut] + text[:cut]
                    new = fingerprint(edited) if cut else known
                    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
                    out.append((before, len(old), digest, text_form(known), text_form(new), likeness(known, new), likeness(known, own)))
                held = doc_id, text, guest.as_py(), own
            yield pa.RecordBatch.from_pylist([dict(zip(columns.names, r, strict=True)) for r in out], schema=schema)
            out = []

    return _with_successors(docs).mapInArrow(compare, columns)

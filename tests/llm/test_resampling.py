"""Importance resampling against plain Python, and checksums against the standard library's."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from tests.llm.test_corpus import frame, prose
from velocohort.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text: str | None, longest: int) -> tuple[int, list[str]]:
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def test_checksums_of_every_length():
    rng = random.Random(1)
    features = [rng.randbytes(n) for n in (0, 1, 2, 3, 4, 5, 7, 7, 7, 1023, 1024, 1025, 1025, 2048, 5000, 200_000)]
    assert resampling.checksums(features).tolist() == list(map(zlib.crc32, features))


@pytest.mark.parametrize("longest", [1, 2])
def test_ranks_equal_plain_python(spark, longest):
    texts = [prose(random.Random(i).randint(5, 60)) for i in range(150)]
    texts += [None, "", "ÀB-c9_X  d\x00e", "İZMIR " * 30, "same words " * 20, "same words " * 20, "w" * 3000, "!?"]
    target = [*texts[:6], None, "Other words"]
    size = 500
    docs, wanted = frame(spark, texts), frame(spark, target)
    source = Counter(zlib.crc32(f.encode()) % size for t in texts for f in runs(t, longest)[1])
    like = Counter(zlib.crc32(f.encode()) % size for t in target for f in runs(t, longest)[1])
    expected = {}
    for i, text in enumerate(texts):
        words, found = runs(text, longest)
        gain = [
            math.floor(1000 * math.log((like[b] + 1) * (source.total() + size) / ((source[b] + 1) * (like.total() + size))))
            for b in (zlib.crc32(f.encode()) % size for f in found)
        ]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = (len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), words)
    able = sorted((i for i, e in expected.items() if e[3] >= 20), key=lambda i: (-expected[i][2], i))
    ranks = {i: n + 1 for n, i in enumerate(able[: len(able) * 30 // 100])}
    found = resampling.ranked(docs, wanted, percent=30, longest=longest, buckets=size).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == {i: (*e[:3], ranks.get(i)) for i, e in expected.items()}
    drawn = resampling.resampled(docs, wanted, percent=30, longest=longest, buckets=size)
    assert drawn.columns == docs.columns and {r.doc_id for r in drawn.collect()} == set(ranks)


def test_equal_scores_and_rows_without_an_id(spark):
    same = "one two three four five six seven eight nine ten " * 2
    found = resampling.ranked(frame(spark, [same] * 6, [1, 1, 1, None, None, 2]), frame(spark, [same]), percent=50).collect()
    assert sorted(r.rank for r in found if r.rank) == [1, 2]
    assert all(r.score is None and r.rank is None for r in found if r.doc_id is None)
    assert resampling.ranked(frame(spark, []).where("false"), frame(spark, [same])).count() == 0

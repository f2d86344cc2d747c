"""Order-aware fingerprints: edited texts against plain Python, and how likeness follows edits."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np

from tests.llm.test_corpus import frame, prose
from velocohort.llm import fingerprints


def numbered(text: str) -> Counter:
    return Counter(text[i : i + fingerprints.RUN] for i in range(len(text) - fingerprints.RUN + 1))


def test_runs_are_numbered_by_occurrence():
    text = "abcabcabcabcabcabc" * 3
    runs, hashes, place = fingerprints.numbered_runs(text)
    by_run: dict = {}
    for run, at in sorted(zip(runs.tolist(), place.tolist(), strict=True), key=lambda r: r[1]):
        by_run.setdefault(text[at : at + fingerprints.RUN], set()).add(run)
    assert all(len(v) == 1 for v in by_run.values()) and len(by_run) == 3
    assert len(set(hashes.tolist())) == len(text) - fingerprints.RUN + 1


def test_likeness_follows_shared_runs_and_their_order():
    found, expected, moved = [], [], []
    for _ in range(40):
        text = prose(300)
        edited = text[: len(text) * 4 // 5] + prose(60)
        a, b = numbered(text), numbered(edited)
        expected.append((sum((a & b).values()) / sum((a | b).values())) ** 2)
        own = fingerprints.fingerprint(text)
        found.append(fingerprints.likeness(own, fingerprints.fingerprint(edited)))
        half = len(text) // 2
        moved.append(fingerprints.likeness(own, fingerprints.fingerprint(text[half:] + text[:half])))
    assert abs(np.mean(found) - np.mean(expected)) < 0.04
    assert np.mean(moved) < 0.7  # Nearly all runs stay, but half of the pairs change places.


def test_every_document_meets_its_successor(spark):
    texts = [prose(80), None, "", "abc", "é" * 9, prose(80), prose(5), "日本語の文章です。", prose(3000), prose(20)]
    ids = [7, 3, 90, 1000, -5, 12, 11, 8, 500, 501]
    found = {r.doc_id: r for r in fingerprints.edit_likeness(frame(spark, texts, ids)).collect()}
    order = sorted(zip(ids, (t or "" for t in texts), strict=True))
    assert len(found) == len(ids)
    for (doc_id, text), (_, after) in zip(order, order[1:] + order[:1], strict=True):
        cut, row = len(text) // 4, found[doc_id]
        edited = text[: len(text) - cut] + after[:cut]
        own, new, following = map(fingerprints.fingerprint, (text, edited, after))
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (row.fingerprint, row.edited_fingerprint) == (fingerprints.text_form(own), fingerprints.text_form(new))
        assert (row.near_edited, row.near_next) == (fingerprints.likeness(own, new), fingerprints.likeness(own, following))
    plain = fingerprints.fingerprints(frame(spark, texts, ids)).collect()
    assert {(r.doc_id, r.fingerprint) for r in plain} == {(i, r.fingerprint) for i, r in found.items()}


def test_single_repeated_and_missing_ids(spark):
    one = fingerprints.edit_likeness(frame(spark, ["one two three"])).collect()
    assert [(r.near_next, r.n_chars) for r in one] == [(1.0, 13)]
    rows = fingerprints.edit_likeness(frame(spark, ["a b", "a b", "c d", None, "x"], [1, 1, 1, None, None])).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in rows) == [(0, 0), (0, 1), (1, 3), (1, 3), (1, 3)]
    assert fingerprints.edit_likeness(frame(spark, []).where("false")).count() == 0

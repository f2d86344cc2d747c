"""Personal data on odd and hostile texts, with the spans that must change."""

from __future__ import annotations

import re
import time

from tests.llm.test_corpus import frame
from velocohort.llm import privacy


def test_people_stay_one_person_throughout_a_text(spark):
    # People made up for the test.
    texts = ["Mr. John Smith met John Smith and Smith. Smithson stayed.", "Smith and John are no people here.", "Dr. Maria Weber wrote. Weber left, Maria too."]
    new = [r.text for r in privacy.replaced(frame(spark, texts), "key").orderBy("doc_id").collect()]
    first = re.fullmatch(r"Mr\. (\w+) (\w+) met (\w+) (\w+) and (\w+)\. Smithson stayed\.", new[0])
    assert first and first[1] == first[3] != "John" and first[2] == first[4] == first[5] != "Smith"
    assert new[1] == texts[1]
    doctor = re.fullmatch(r"Dr\. (\w+) (\w+) wrote\. (\w+) left, (\w+) too\.", new[2])
    assert doctor and doctor[2] == doctor[3] != "Weber" and doctor[1] == doctor[4] in privacy.GIVEN["female", "latin"]


def test_plain_numbers_and_codes_stay(spark):
    texts = ["values 100 200 300", "AB12 CODE WORD TEXT HERE", "12:30:45 on 2021-04-03", "v1.2.3 and 1 000 000", "a@b", "@name x@", "No. 555"]
    assert [r.text for r in privacy.replaced(frame(spark, texts), "key").orderBy("doc_id").collect()] == texts


def test_hostile_texts_finish_quickly(spark):
    texts = ["x@" + "a." * 6000, "." * 1_000_000, "a." * 300_000, "-_" * 300_000 + "ann@corp.example", "1 " * 300_000, "A" * 500_000, "Ab " * 200_000, "+1" * 200_000, "x@y." * 100_000]
    start = time.monotonic()
    found = {r.doc_id: r for r in privacy.replaced(frame(spark, texts), "key").collect()}
    assert time.monotonic() - start < 120
    assert "ann@corp" not in found[3].text and found[3].text.startswith("-_-_") and found[1].text == texts[1]

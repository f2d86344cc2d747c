"""Corpus operations on small tables with odd rows, against brute force or an exact round trip."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

import corpus_pipeline
from velocohort.llm import common, credentials, exact, lattice, licenses, near, packing, privacy, quality, tokens, vectors

DOCS = "doc_id long, text string, source string, salt int, root string"
RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("abcdeé", k=RANDOM.randint(2, 7))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(RANDOM.choices(WORDS, k=n))


def frame(spark, texts, ids=None):
    """Documents with columns whose names the operations use inside as well."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, f"s{n % 4}", 1, "x") for n, (i, t) in enumerate(zip(ids, texts, strict=True))], DOCS)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def model():
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        return f.read()


# Made up for the test: strange spacing, marks, bytes outside the vocabulary, special strings.
ODD = [None, "", " ", "  a  b ", "a\n\nb", " \n x", "▁a ▁", "x\x00y", "日本 é", "<s>a</s>", "<|endoftext|> b", "a  b\t c", "the " * 3000]


def test_token_counts_equal_the_library(spark, model):
    texts = [*ODD, *(prose(n) for n in (1, 7, 300)), "".join(RANDOM.choices(" \n▁ab.é", k=200))]
    found = tokens.token_counts(frame(spark, texts), model, limit=100).collect()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for r in found:
        expected = len(library.encode(texts[r.doc_id] or ""))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((texts[r.doc_id] or "").encode()), expected, expected > 100)
    assert len(found) == len(texts)


def test_encoding_equals_the_library_and_decodes(spark, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    t = lattice.Transducer(model)
    words = ["".join(RANDOM.choices("aeinorst", k=RANDOM.randint(1, 14))) for _ in range(3000)]
    strange = ["".join(RANDOM.choices(" \n\tab.é▁日<0x>", k=40)) for _ in range(300)]
    for text in [*words, *strange]:
        assert t.encode(text) == library.encode(text), text
    texts = [*ODD, prose(200)]
    assert [t.encode(x or "") for x in texts] == [library.encode(x or "") for x in texts]
    encoded = lattice.encode(frame(spark, texts), model)
    assert {r.doc_id for r in encoded.collect() if not r.lossless} == {texts.index("▁a ▁")}
    for r in lattice.decode(encoded, model).collect():
        assert r.text == (texts[r.doc_id] or "").replace("▁", " ")


def test_pieces_equal_the_library_and_sequences_hold_them(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    texts = [*ODD, *(prose(RANDOM.randint(1, 60)) for _ in range(60))]
    docs = frame(spark, texts)
    cut = packing.pieces(docs, packing.read_vocabulary(docs, path), capacity=64, with_ids=True)
    packed = common.staged(packing.pack(cut, capacity=64), "packed")
    placed = packed.collect()
    library, sequences = Tokenizer.from_file(path), {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    plain = packing.pack(cut.drop("ids"), capacity=64)
    assert sorted(plain.collect()) == sorted(packed.drop("ids").collect())
    assert sum(map(len, sequences.values())) == sum(r.length for r in placed)
    filled: dict = {}
    for r in placed:
        ids = [*library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 0]
        part = np.array(ids[r.start : r.start + r.length], "<u4")
        assert zlib.crc32(part.tobytes()) == r.ids_crc32
        assert sequences[r.sequence_id][r.offset : r.offset + r.length] == part.tolist()
        assert r.piece == 0 or r.length == 64
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spans in filled.values():
        spans.sort()
        assert [o for o, _ in spans] == [0, *itertools.accumulate(n for _, n in spans[:-1])] and sum(n for _, n in spans) <= 64


def test_hardly_more_sequences_than_first_fit():
    rng = np.random.default_rng(5)
    for high in (300, 900, 2048):
        lengths = rng.integers(1, high + 1, 3000)
        found, _ = packing.place(lengths, 2048)
        free: list[int] = []
        for size in sorted(lengths.tolist(), reverse=True):
            at = next((i for i, gap in enumerate(free) if gap >= size), None)
            if at is None:
                free.append(2048 - size)
            else:
                free[at] -= size
        assert len(set(found.tolist())) <= len(free) * 1.01


def test_exact_groups_equal_a_dictionary(spark):
    texts = [None, "", "a b", "a \t\nb", "a b", "A b", "a b", " ", "\n", "b " * 9000, "b\n" * 9000]
    groups: dict = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    expected = {(i, g[0], len(g), i == g[0], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in exact.duplicate_groups(frame(spark, texts)).collect()} == expected
    kept = exact.without_copies(frame(spark, [*texts, "a b", "new"], [*range(len(texts)), 2, None]))
    assert kept.columns == ["doc_id", "text", "source", "salt", "root"]
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(g[0] for g in groups.values())


def test_near_groups_equal_brute_force(spark):
    base, texts = [prose(120) for _ in range(6)], []
    for b in base:
        for edits in (0, 0, 1, 2, 12):
            words = b.split()
            for at in RANDOM.sample(range(120), edits):
                words[at] = "edited" + str(RANDOM.random())
            texts.append(" ".join(words))
    texts += [None, "", "one two", "one two", "other words"]
    docs = frame(spark, texts)
    hashes = near._Hashes(near.word_levels(docs))
    sets = [dict(zip(*map(np.ndarray.tolist, near.shingles(t or "", hashes)), strict=True)) for t in texts]

    def similar(a, b):
        both = sum(min(a.get(k, 0), b.get(k, 0)) for k in a)
        return a == b or both >= 0.8 * (sum(a.values()) + sum(b.values()) - both)

    root = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if similar(sets[i], sets[j]) and root[i] != root[j]:
            low, high = sorted((root[i], root[j]))
            root = [low if r == high else r for r in root]
    for block in (4096, 2):
        assert {r.doc_id: r.group_id for r in near.near_duplicate_groups(docs, block).collect()} == dict(enumerate(root))
    assert near.without_near_copies(docs).count() == len(set(root))


def test_texts_under_a_repeated_id_are_judged_one_by_one(spark):
    copied, near_copy, *alone = prose(60), prose(100), prose(60), prose(60), prose(60)
    rows = [(1, copied), (2, copied), (2, alone[0]), (3, alone[1]), (3, alone[2]), (3, alone[2]), (4, near_copy), (None, "x")]
    docs = frame(spark, [t for _, t in rows], [i for i, _ in rows])
    assert sorted((r.doc_id or 0, r.text) for r in exact.without_copies(docs).collect()) == sorted({(i or 0, t) for i, t in rows} - {(2, copied)})
    close = frame(spark, [*(t for _, t in rows), near_copy + " end"], [*(i for i, _ in rows), 3])
    left = sorted((r.doc_id or 0, r.text) for r in near.without_near_copies(close).collect())
    assert left == sorted({(i or 0, t) for i, t in rows} - {(2, copied), (4, near_copy)} | {(3, near_copy + " end")})


def test_samples_agree_as_often_as_sets_are_similar():
    rng, sampler = np.random.default_rng(1), near.Sampler(2048)
    keys = rng.integers(0, 1 << 63, 300, np.uint64)
    a, b = rng.uniform(0.5, 3, 300).astype("f4"), rng.uniform(0.5, 3, 300).astype("f4")
    expected = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert abs((sampler(keys, a) == sampler(keys, b)).mean() - expected) < 0.05


def test_secrets_are_exposed_or_shared(spark):
    # Credentials made up for the test.
    live, example, access = "s3cr3tValue99", "exampleKey123", "AKIA" + "B7" * 10
    texts = [f'Password: "{live}" x', *[f"api_key={example} n{i}" for i in range(5)], f"é {access} {'0f' * 15}", "token: abc", None, ""]
    docs = frame(spark, texts)
    found = {r.doc_id: r for r in credentials.report(docs).collect()}
    assert (found[0].n_exposed, found[0].n_shared, found[0].spans) == (1, 0, "assign:0:24")
    assert all((found[i].n_exposed, found[i].n_shared) == (0, 1) for i in range(1, 6))
    assert (found[6].n_access, found[6].n_hex, found[6].spans) == (1, 1, "access:2:26,hex:27:57")
    assert found[7].spans == found[8].spans == "" and found[9].base_sha256 == hashlib.sha256(b"").hexdigest()
    masked = {r.doc_id: r.text for r in credentials.masked(docs).collect()}
    assert masked == dict(enumerate(texts)) | {0: 'Password: "[secret]" x', 6: "é [secret] [secret]"}


def test_secrets_of_rows_without_an_id_are_masked(spark):
    # Credentials made up for the test.
    texts = ['password: "s3cr3tValue99" x', "token=otherValue77 y", "no secret", None]
    masked = credentials.masked(frame(spark, texts, [None, None, None, None]))
    assert {r.text for r in masked.collect()} == {'password: "[secret]" x', "token=[secret] y", "no secret", None}


def test_surrogates_are_consistent_and_distinct(spark):
    # People and numbers made up for the test.
    texts = ["Mail ann.lee@corp.example or +1 (427) 555-5262.", "ann.lee@corp.example again; Mrs. Ann Lee, г-н Иванов", "10.20.30.40 4111 1111 1111 1111", "no data 12", None, ""]
    found = {r.doc_id: r for r in privacy.replaced(frame(spark, texts), "key").collect()}
    assert [found[i].n_replaced for i in range(6)] == [2, 3, 2, 0, 0, 0]
    mail = re.search(r"\S+@\S+\w", found[0].text)[0]
    assert mail in found[1].text and "ann.lee" not in found[0].text + found[1].text
    assert re.search(r"or \+1 \(\d{3}\) \d{3}-\d{4}\.$", found[0].text)
    name = re.search(r"Mrs\. (\w+) [A-Z]\w+, г-н [А-Я][а-я]+$", found[1].text)
    assert name and name[1] in privacy.GIVEN["female", "latin"]
    digits = [int(d) for d in re.sub(r"\D", "", found[2].text.split(" ", 1)[1])][::-1]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert found[3].text == "no data 12" and found[4].text == found[5].text == ""
    many = spark.range(3000).selectExpr("concat('Mr. N', translate(id, '0123456789', 'abcdefghij')) as value")
    drawn = privacy.surrogates(many, "key")
    assert drawn.count() == drawn.select("surrogate").distinct().count() == 3000


def test_license_rules_need_their_sentences_in_order(spark):
    grant, keep, as_is = (licenses.SENTENCES[n].capitalize() for n in ("mit-grant", "mit-keep", "as-is"))
    texts = [f"{grant}:\n\n{keep}.\n\n{as_is}.", f"{keep}. {grant}.", "Story.\nLicensed under the Apache License, Version 2.0.\nEnd", "A driving licence", None, ""]
    found = {r.doc_id: r.licenses for r in licenses.found_licenses(frame(spark, texts)).collect()}
    assert found == {0: ["MIT"], 1: [], 2: ["Apache-2.0"], 3: [], 4: [], 5: []}


def test_mentions_of_one_entity_share_a_surrogate(spark):
    # People and numbers made up for the test.
    texts = ["Mrs. Ann Lee", "Mrs. Lee", "Miss Ann Lee", "Mr. Lee", "Mrs. Cara Lee", "4111 1111 1111 1111", "4111111111111111",
             "Ann.Lee@Corp.example", "ann.lee@corp.example", "DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "427-555-5262", "(427) 555 5262"]
    new = [r.text for r in privacy.replaced(frame(spark, texts), "key").orderBy("doc_id").collect()]
    title, given, family = new[0].split(" ")
    assert new[1:4] == [f"{title} {family}", f"Miss {given} {family}", f"Mr. {family}"]
    assert new[4].split(" ")[2] == family and new[4] != new[0]
    assert new[5].replace(" ", "") == new[6] and new[7] == new[8] and new[9].replace(" ", "") == new[10]
    assert re.sub(r"\D", "", new[11]) == re.sub(r"\D", "", new[12]) and re.fullmatch(r"\(\d{3}\) \d{3} \d{4}", new[12])
    people = spark.range(300).selectExpr("concat('Mrs. N', translate(id, '0123456789', 'abcdefghij'), ' Lee') as value")
    assert privacy.surrogates(people, "key").select("surrogate").distinct().count() == 300


def test_account_and_card_numbers_of_every_length_are_replaced(spark):
    # Numbers made up for the test.
    whole = [f"{countries[:2]}12{'ABCD' + '7305918264' * 3:.{length - 4}}" for length, countries in privacy.ACCOUNT_LENGTHS.items()]
    whole += ["DE89370400440532013000", "ZZ12ABCD73059182647"]
    grouped = [" ".join(n[i : i + 4] for i in range(0, len(n), 4)) for n in whole]
    numbers = [*whole, *grouped, "378282246310005", "3782 822463 10005", "3782-822463-10005", "3056 930902 5904"]
    found = {r.doc_id: r for r in privacy.replaced(frame(spark, [f"Pay {n} OK, now" for n in numbers]), "key").collect()}
    for i, number in enumerate(numbers):
        new = re.fullmatch("Pay (.*) OK, now", found[i].text)[1]
        assert found[i].n_replaced == 1 and len(new) == len(number) and number[-5:] != new[-5:], (number, new)
        assert re.sub(r"\w", "x", new) == re.sub(r"\w", "x", number)


GPL_HEADER = """    This program is free software{} you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation{} either version {} of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details."""
MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY."""
BSD_TEXT = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_NAMES = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0"""
MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""


def test_official_license_texts_and_common_notices(spark):
    expected = {
        GPL_HEADER.format(":", ",", 3): "GPL-3.0-or-later",
        GPL_HEADER.format(";", ";", 3): "GPL-3.0-or-later",
        GPL_HEADER.format(";", ";", 2): "GPL-2.0-or-later",
        GPL_HEADER.format(",", ",", 3): "GPL-3.0-or-later",
        f"MIT License\n\nCopyright (c) 2020 A. Author\n\n{MIT_TEXT}": "MIT",
        BSD_TEXT: "BSD-2-Clause",
        BSD_TEXT + BSD_NAMES: "BSD-3-Clause",
        ISC_TEXT: "ISC",
        APACHE_HEADER: "Apache-2.0",
        MPL_HEADER: "MPL-2.0",
        "This project is licensed under the MIT License.": "MIT",
        "This project is licensed under the MIT License - see the [LICENSE.md](LICENSE.md) file for details.": "MIT",
        "Released under the [MIT licence](https://opensource.org/licenses/MIT).": "MIT",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "The code is licensed under GPLv3+.": "GPL-3.0-or-later",
        "# SPDX-License-Identifier: BSD-3-Clause\nimport os": "BSD-3-Clause",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under a Creative Commons Attribution 4.0\nInternational License.": "CC-BY-4.0",
        "This work is licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
        "It is free.\n\nDedicated to the public domain under CC0 1.0.": "CC0-1.0",
    }
    lesser, affero = (GPL_HEADER.replace("GNU General", f"GNU {kind} General") for kind in ("Lesser", "Affero"))
    expected |= {
        BSD_TEXT + BSD_NAMES.replace("the copyright holder", "Google Inc."): "BSD-3-Clause",
        BSD_TEXT + BSD_NAMES.replace("the copyright holder", "the University of X, Y & Z").replace("its\n", "the\n"): "BSD-3-Clause",
        lesser.format(";", ";", 2.1).replace("program", "library"): "LGPL-2.1-or-later",
        lesser.format(":", ",", 3): "LGPL-3.0-or-later",
        affero.format(":", ",", 3): "AGPL-3.0-or-later",
        "Licensed under the GNU Affero General Public License, version 3.": "AGPL-3.0",
        "// SPDX-License-Identifier: LGPL-2.1-only\n": "LGPL-2.1",
        "                   GNU LESSER GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007": "LGPL-3.0",
        "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy": "Unlicense",
        "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software Foundation, Inc.\n\n"
        + GPL_HEADER.format(":", ",", 3): "GPL-3.0",
        "                                 Apache License\n                           Version 2.0, January 2004\n"
        "                        http://www.apache.org/licenses/\n\n   TERMS AND CONDITIONS": "Apache-2.0",
        "/* SPDX-License-Identifier: GPL-2.0-only WITH Linux-syscall-note */": "GPL-2.0",
    }
    found = {r.doc_id: r.licenses for r in licenses.found_licenses(frame(spark, list(expected))).collect()}
    assert found == {i: [name] for i, name in enumerate(expected.values())}
    assert set(expected.values()) == {name for name, _ in licenses.RULES}


def test_licenses_in_sentences_and_on_lines_are_united(spark):
    notice = "Licensed under the Apache License, Version 2.0"
    comment = "/*\n" + "\n".join(f" * {line}" for line in GPL_HEADER.format(":", ",", 3).splitlines()) + "\n */"
    texts = {
        f"A story. Released under the MIT License. More.\n{notice}\nEnd": ["Apache-2.0", "MIT"],
        f"{MIT_TEXT}\nParts\n{notice}\nEnd": ["Apache-2.0", "MIT"],
        "A story. Dedicated to the public\ndomain under CC0 1.0. More.": ["CC0-1.0"],
        "Released under CC BY 4.0.": ["CC-BY-4.0"],
        comment: ["GPL-3.0-or-later"],
        "# SPDX-License-Identifier: MIT OR Apache-2.0\nx = 1": ["Apache-2.0", "MIT"],
        "// SPDX-License-Identifier: (MIT AND ISC) OR GPL-3.0-or-later": ["GPL-3.0-or-later", "ISC", "MIT"],
    }
    found = {r.doc_id: r.licenses for r in licenses.found_licenses(frame(spark, list(texts))).collect()}
    assert found == dict(enumerate(texts.values()))


def test_quality_features_are_words_pairs_and_repetitions():
    text = "The cat, the the Cat 42 !!"
    words = quality.TOKEN.findall(text)
    pairs = set(zip(map(str.lower, words), map(str.lower, words[1:]), strict=False))
    shapes = set(zip(map(quality._shape, words), map(quality._shape, words[1:]), strict=False))
    slots, values = quality.features(text, quality._Hashes())
    # One slot each, one for the word repeated at once, and the constant.
    assert len(slots) == len({w.lower() for w in words}) + len(pairs) + len(shapes) + 2
    assert abs(float(values[:-1] @ values[:-1]) - 1) < 1e-5 and values[-1] == 1
    other = set(quality.features("cat the, 42 Cat the !! The", quality._Hashes())[0].tolist())
    assert set(slots.tolist()) - other  # Word order counts.


def test_quality_separates_held_out_texts(spark):
    good = [prose(40) + "." for _ in range(150)]
    bad = [" !! ".join(prose(20).upper().split()) for _ in range(150)]
    docs = frame(spark, [*good, *bad, None, ""])
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300) if i % 3], "doc_id long, label int")
    weights = quality.train(docs, labels)
    found = {r.doc_id: r for r in quality.score(docs, weights).collect()}
    assert all(found[i].predicted == int(i < 150) for i in range(300))
    assert found[300].score == found[301].score
    assert quality.accepted(docs, weights).where("doc_id < 300").count() == 150
    assert not quality.train(docs, labels.limit(0)).any()


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(90, 8))
    x[30:60] = x[:30] + rng.normal(scale=0.12, size=(30, 8))
    x[60:70] = x[0]
    rows = [(i, v.astype("f4").tolist(), i % 2 if i < 60 else 0) for i, v in enumerate(x)]
    odd = [None, [0.0] * 8, [float("nan")] * 8, [None] * 8, [1.0, 2.0], []]
    rows += [(90 + i, v, 0) for i, v in enumerate(odd)] + [(99, rows[0][1], None)]
    units = {i: np.array(v, float) / np.linalg.norm(np.array(v, float)) for i, v, _ in rows[:90]}
    linked = {i: {j for j in units if j != i and rows[i][2] == rows[j][2] and units[i] @ units[j] >= 0.93} for i in units}
    root = {r[0]: r[0] for r in rows}
    for i in units:
        for j in linked[i]:
            low, high = sorted((root[i], root[j]))
            root = {k: low if r == high else r for k, r in root.items()}
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    for cell in (4096, 7):
        found = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_duplicate_vectors(table, cell=cell).collect()}
        assert found == {i: (len(linked.get(i, ())), root[i]) for i in root}


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(1, 60)] + [(100, 100), (200, 150)]
    found = common.components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {(r.node, r.root) for r in found} == {(i, 1) for i in range(2, 61)} | {(200, 150)}


def test_empty_tables(spark, model):
    docs = frame(spark, []).where("false")
    for result in (
        tokens.token_counts(docs, model),
        exact.duplicate_groups(docs),
        near.near_duplicate_groups(docs),
        credentials.report(docs),
        credentials.masked(docs),
        privacy.replaced(docs, "key"),
        licenses.found_licenses(docs),
        lattice.encode(docs, model),
        packing.pack(packing.pieces(docs, packing.read_vocabulary(docs, tokenizer_file("byte_bpe_50k.json")))),
        vectors.near_duplicate_vectors(docs.selectExpr("doc_id as vec_id", "array(1f) as embedding", "1 as label")),
    ):
        assert result.count() == 0


def test_pipeline_keeps_the_columns_of_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, rows = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = common.staged(stage(spark, docs, folder), "stage")
        assert name == "packing" or docs.columns == columns
        assert name == "packing" or rows * 0.7 < docs.count() <= rows
    assert docs.where("size(ids) != length").isEmpty() and packing.sequences(docs).where("size(ids) > 2048").isEmpty()

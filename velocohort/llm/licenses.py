"""Licences recognised sentence by sentence, with DataFrame functions only.

Texts are cut into sentences, which are normalised (lower case, plain spelling, no
punctuation) and looked up among known licence sentences. A licence rule is an
ordered list of sentence identifiers; it matches where these follow each other
among the recognised sentences of a text. So a full licence needs all of its
sentences in order, while a one-line notice needs only itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocohort.llm.common import documents

#: Identifier of each known sentence of a licence or header, as :data:`SENTENCE_END` cuts it and as it reads after normalisation.
SENTENCES = {
    "mit-title": "the mit license",
    "mit-title-2": "mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-keep": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "as-is": "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "isc-grant-2": "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "gpl3-redistribute": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "gpl2-redistribute": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version",
    "gpl-redistribute": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
    "lgpl-redistribute": "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation",
    "lgpl3-redistribute": "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "lgpl21-redistribute": "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version",
    "agpl-redistribute": "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation",
    "agpl3-redistribute": "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "lgpl21-or-later": "either version 2 1 of the license or at your option any later version",
    "gpl3-text": "gnu general public license version 3 29 june 2007",
    "gpl2-text": "gnu general public license version 2 june 1991",
    "lgpl3-text": "gnu lesser general public license version 3 29 june 2007",
    "lgpl21-text": "gnu lesser general public license version 2 1 february 1999",
    "agpl3-text": "gnu affero general public license version 3 19 november 2007",
    "apache-text": "apache license version 2 0 january 2004",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
    "gpl3-or-later": "either version 3 of the license or at your option any later version",
    "gpl2-or-later": "either version 2 of the license or at your option any later version",
    "mpl-notice": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-names": "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
}

#: How one-line notices name a licence, after "licensed under" or words to that effect.
NOTICES = {
    "mit-notice": ["mit license", "mit"],
    "isc-notice": ["isc license", "isc"],
    "apache-notice": ["apache license version 2 0", "apache license version 2 0 the license", "apache license 2 0", "apache license v2 0", "apache 2 0 license", "apache 2 0"],
    "gpl3-notice": ["gnu general public license version 3", "gnu general public license v3 0", "gnu general public license v3", "gnu gpl version 3", "gnu gplv3", "gpl version 3", "gplv3", "gpl 3 0", "gpl 3 0 only"],
    "gpl3-later-notice": ["gnu general public license version 3 or later", "gnu general public license v3 0 or later", "gnu gplv3 or later", "gplv3 or later", "gpl 3 0 or later"],
    "gpl2-notice": ["gnu general public license version 2", "gnu general public license v2 0", "gnu general public license v2", "gnu gpl version 2", "gnu gplv2", "gpl version 2", "gplv2", "gpl 2 0", "gpl 2 0 only"],
    "gpl2-later-notice": ["gnu general public license version 2 or later", "gnu general public license v2 0 or later", "gnu gplv2 or later", "gplv2 or later", "gpl 2 0 or later"],
    "lgpl3-notice": ["gnu lesser general public license version 3", "gnu lesser general public license v3 0", "gnu lgplv3", "lgplv3", "lgpl 3 0", "lgpl 3 0 only"],
    "lgpl3-later-notice": ["gnu lesser general public license version 3 or later", "gnu lgplv3 or later", "lgplv3 or later", "lgpl 3 0 or later"],
    "lgpl21-notice": ["gnu lesser general public license version 2 1", "gnu lesser general public license v2 1", "gnu lgplv2 1", "lgplv2 1", "lgpl 2 1", "lgpl 2 1 only"],
    "lgpl21-later-notice": ["gnu lesser general public license version 2 1 or later", "gnu lgplv2 1 or later", "lgplv2 1 or later", "lgpl 2 1 or later"],
    "agpl3-notice": ["gnu affero general public license version 3", "gnu affero general public license v3 0", "gnu agplv3", "agplv3", "agpl 3 0", "agpl 3 0 only"],
    "agpl3-later-notice": ["gnu affero general public license version 3 or later", "gnu agplv3 or later", "agplv3 or later", "agpl 3 0 or later"],
    "unlicense-notice": ["unlicense", "unlicense license"],
    "mpl-notice-2": ["mozilla public license version 2 0", "mozilla public license v 2 0", "mozilla public license 2 0", "mpl 2 0"],
    "bsd3-notice": ["bsd 3 clause license", "bsd 3 clause", "3 clause bsd license"],
    "bsd2-notice": ["bsd 2 clause license", "bsd 2 clause", "2 clause bsd license"],
    "cc-by-nc-notice": ["cc by nc 4 0", "creative commons attribution noncommercial 4 0 international license"],
    "cc-by-notice": ["cc by 4 0", "creative commons attribution 4 0 international license"],
    "cc-by-sa-notice": ["cc by sa 4 0", "creative commons attribution sharealike 4 0 international license"],
    "cc0-notice": ["cc0 1 0", "cc0 1 0 universal"],
}

#: Sentence identifiers that, in this order, make up each licence; several rules may name one licence.
RULES = [
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-grant", "mit-keep", "as-is"]),
    ("MIT", ["mit-title", "mit-grant"]),
    ("MIT", ["mit-title-2", "mit-grant"]),
    ("ISC", ["isc-notice"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-grant-2"]),
    ("Apache-2.0", ["apache-notice"]),
    ("GPL-3.0", ["gpl3-notice"]),
    ("GPL-3.0-or-later", ["gpl3-later-notice"]),
    ("GPL-3.0-or-later", ["gpl3-redistribute"]),
    ("GPL-3.0-or-later", ["gpl-redistribute", "gpl3-or-later"]),
    ("GPL-2.0", ["gpl2-notice"]),
    ("GPL-2.0-or-later", ["gpl2-later-notice"]),
    ("GPL-2.0-or-later", ["gpl2-redistribute"]),
    ("GPL-2.0-or-later", ["gpl-redistribute", "gpl2-or-later"]),
    ("GPL-3.0", ["gpl3-text"]),
    ("GPL-2.0", ["gpl2-text"]),
    ("LGPL-3.0", ["lgpl3-notice"]),
    ("LGPL-3.0", ["lgpl3-text"]),
    ("LGPL-3.0-or-later", ["lgpl3-later-notice"]),
    ("LGPL-3.0-or-later", ["lgpl3-redistribute"]),
    ("LGPL-3.0-or-later", ["lgpl-redistribute", "gpl3-or-later"]),
    ("LGPL-2.1", ["lgpl21-notice"]),
    ("LGPL-2.1", ["lgpl21-text"]),
    ("LGPL-2.1-or-later", ["lgpl21-later-notice"]),
    ("LGPL-2.1-or-later", ["lgpl21-redistribute"]),
    ("LGPL-2.1-or-later", ["lgpl-redistribute", "lgpl21-or-later"]),
    ("AGPL-3.0", ["agpl3-notice"]),
    ("AGPL-3.0", ["agpl3-text"]),
    ("AGPL-3.0-or-later", ["agpl3-later-notice"]),
    ("AGPL-3.0-or-later", ["agpl3-redistribute"]),
    ("AGPL-3.0-or-later", ["agpl-redistribute", "gpl3-or-later"]),
    ("Apache-2.0", ["apache-text"]),
    ("Unlicense", ["unlicense-grant"]),
    ("Unlicense", ["unlicense-notice"]),
    ("MPL-2.0", ["mpl-notice"]),
    ("MPL-2.0", ["mpl-notice-2"]),
    ("BSD-3-Clause", ["bsd3-notice"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd2-notice"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-notice"]),
    ("CC-BY-4.0", ["cc-by-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-notice"]),
    ("CC0-1.0", ["cc0-notice"]),
]
#: Rules that a longer one contains and replaces.
REPLACED_BY = {"BSD-2-Clause": "BSD-3-Clause"}
#: Full texts that end with a sample header "or any later version", which is no grant of its own.
SAMPLES = {
    "gpl3-text": "GPL-3.0-or-later",
    "gpl2-text": "GPL-2.0-or-later",
    "lgpl21-text": "LGPL-2.1-or-later",
    "agpl3-text": "AGPL-3.0-or-later",
}

#: Sentences end at a mark before white space, and at blank or list lines; "2.0", "v. 2.0" and wrapped lines stay whole.
SENTENCE_END = r"(?<=[.!?:;])(?<!\b[Vv]\.)\s+|\n\s*(?:\n|[-*•]|\d+[.)]|\(\w\))\s*"


#: What may stand before and after the name of a licence in a notice, normalised.
NOTICE_START = (
    r"^(?:spdx license identifier|(?:(?:this|the|all|our)(?: \w+){1,3} (?:is|are) )?"
    r"(?:licensed|released|distributed|published|available|made available|dedicated to the public domain|marked)"
    r" (?:under|with)(?: the terms of)?)(?: the| an?)? "
)
#: The end of the third BSD condition, whatever organisation it names before.
BSD_NAMES = r"^(?:neither the name of .{1,300} )?nor the names? of (?:\w+ )?contributors (?=may )"
#: An SPDX tag with its licence expression.
SPDX = r"SPDX-License-Identifier:[ \t]*([\w.+() \t-]+)"
NOTICE_REST = r" see (?:the )?(?:\w+ )?(?:license|copying)\b.*$"


def normalised(sentence: Column) -> Column:
    """Lower case, American spelling, words only, one space between them; notices all start with "licensed under"."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(sentence), r"https?://\S+", " "), r"(?<=\d)\+", " or later ")
    words = F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "))
    words = F.regexp_replace(F.regexp_replace(words, "licence", "license"), r"^(?:\w+ ){1,6}is free software (?=you can )", "")
    words = F.regexp_replace(words, BSD_NAMES, "nor the names of its contributors ")
    return F.regexp_replace(F.regexp_replace(words, NOTICE_START, "licensed under "), NOTICE_REST, "")


#: Texts and parts without any of these words hold no licence sentence.
TELLING = r"(?i)licen[sc]|redistribut|permission|public\s+domain|cc0|\bunder\s+(?:the\s+terms\s+of\s+)?(?:the\s+)?(?:mit|isc|apache|gnu|[al]?gpl|mpl|bsd|cc|unlicense)"
#: Marks that open the lines of a comment.
COMMENT = r"(?m)^[ \t]*(?:/?\*+/?|#+|//+|--+|;+|%+|>+)[ \t]?"


def recognised(text: Column) -> Column:
    """Identifiers of the licence sentences of a text, in order, for each way to cut it.

    Texts are cut into sentences, into sentences without the marks of comments around
    them, and into lines, for notices between lines without full stops. Every licence in
    an SPDX expression (joined by OR or AND; exceptions after WITH are left out) is read
    as a notice of its own. Only parts that may hold a licence sentence are normalised.
    """
    sentences = {sentence: name for name, sentence in SENTENCES.items()}
    sentences |= {f"licensed under {title}": name for name, titles in NOTICES.items() for title in titles}
    known = F.create_map(*[F.lit(x) for pair in sentences.items() for x in pair])

    def names(parts: Column) -> Column:
        likely = F.filter(parts, lambda p: p.rlike(f"{TELLING}|warrant"))
        return F.filter(F.transform(likely, lambda p: F.try_element_at(known, normalised(p))), lambda n: n.isNotNull())

    expressions = F.regexp_extract_all(text, F.lit(SPDX), F.lit(1))
    single = F.flatten(F.transform(expressions, lambda e: F.split(F.regexp_replace(e, r"\s+WITH\s+\S+", ""), r"\s+(?:OR|AND)\s+|[()]+")))
    stated = F.transform(single, lambda e: F.concat(F.lit("SPDX-License-Identifier: "), e))
    cuts = F.array(F.split(text, SENTENCE_END), F.split(F.regexp_replace(text, COMMENT, ""), SENTENCE_END), F.split(text, r"\n"), stated)
    return F.transform(cuts, names)


def found_licenses(docs: DataFrame) -> DataFrame:
    """doc_id, licenses (sorted, distinct) and sentences (distinct identifiers) for every row of ``docs``.

    A licence is found where any way to cut the text shows its sentences in order. Both
    lists are empty for texts without licence sentences, and for missing texts.
    """
    rows = documents(docs).select("doc_id", F.when(F.col("text").rlike(TELLING), recognised(F.col("text"))).alias("cuts"))
    rows = rows.select("doc_id", F.coalesce("cuts", F.array().cast("array<array<string>>")).alias("cuts"))
    order = F.array_join(F.transform("cuts", lambda names: F.concat(F.lit(" "), F.array_join(names, " "), F.lit(" "))), "|")
    rows = rows.select("doc_id", F.array_distinct(F.flatten("cuts")).alias("sentences"), order.alias("order"))
    matched = F.array_compact(F.array(*[F.when(F.col("order").contains(f" {' '.join(names)} "), F.lit(name)) for name, names in RULES]))
    for part, whole in REPLACED_BY.items():
        matched = F.when(F.array_contains(matched, whole), F.array_remove(matched, part)).otherwise(matched)
    for text, sample in SAMPLES.items():
        matched = F.when(F.array_contains("sentences", text), F.array_remove(matched, sample)).otherwise(matched)
    return rows.select("doc_id", F.array_sort(F.array_distinct(matched)).alias("licenses"), "sentences")

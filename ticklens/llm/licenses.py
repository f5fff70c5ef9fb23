"""Licences named or quoted in documents, recognised sentence by sentence.

Comment marks before lines are left out. Texts are cut into sentences, sentences are normalised
(small letters, single spaces, no marks) and looked up among the known sentences of licences; one that
isn't known is looked up again in a general form, without the words that vary. What is left of a document is a short
sequence of sentence numbers, and a rule is a sequence of numbers that must occur in it in order.
All of it is DataFrame functions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SOURCE = "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"
_BINARY = "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution"
_ENDORSE = "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"
_COMPLY = ("you may not use this file except in compliance with the License", "You may obtain a copy of the License at")
_GNU = "you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation"
_LATER = "either version {} of the License, or (at your option) any later version"

#: Licence, kind of rule (notice: a line that names it; text: its own wording), sentences in order.
RULES: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("Apache-2.0", "notice", ("Licensed under the Apache License, Version 2.0",)),
    ("Apache-2.0", "notice", ("SPDX-License-Identifier: Apache-2.0",)),
    (
        "Apache-2.0",
        "text",
        (
            'Licensed under the Apache License, Version 2.0 (the "License")',
            "you may not use this file except in compliance with the License",
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ),
    ),
    ("MIT", "notice", ("Released under the MIT License",)),
    ("MIT", "notice", ("Licensed under the MIT License",)),
    ("MIT", "notice", ("SPDX-License-Identifier: MIT",)),
    (
        "MIT",
        "text",
        (
            'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions',
            "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
        ),
    ),
    ("GPL-3.0", "notice", ("This work is licensed under the GNU General Public License, version 3",)),
    ("GPL-3.0", "notice", ("Licensed under the GNU General Public License, version 3",)),
    ("GPL-3.0", "notice", ("SPDX-License-Identifier: GPL-3.0-only",)),
    ("GPL-3.0", "notice", ("SPDX-License-Identifier: GPL-3.0-or-later",)),
    (
        "GPL-3.0",
        "text",
        (
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
            "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY",
        ),
    ),
    ("CC-BY-NC-4.0", "notice", ("Licensed under CC BY-NC 4.0",)),
    ("CC-BY-NC-4.0", "notice", ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",)),
    ("CC-BY-4.0", "notice", ("Licensed under CC BY 4.0",)),
    ("CC-BY-4.0", "notice", ("This work is licensed under a Creative Commons Attribution 4.0 International License",)),
    ("CC-BY-SA-4.0", "notice", ("Licensed under CC BY-SA 4.0",)),
    ("BSD-3-Clause", "notice", ("SPDX-License-Identifier: BSD-3-Clause",)),
    (
        "BSD-3-Clause",
        "text",
        (
            _SOURCE,
            _BINARY,
            _ENDORSE,
        ),
    ),
    ("ISC", "text", ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",)),
    ("MPL-2.0", "text", ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",)),
    # The address stands in a paragraph of its own.
    ("Apache-2.0", "text", (*_COMPLY, "http://www.apache.org/licenses/LICENSE-2.0")),
    ("Apache-2.0", "text", (*_COMPLY, "https://www.apache.org/licenses/LICENSE-2.0")),
    ("GPL-2.0", "text", (_GNU.format("General"), _LATER.format("2"))),
    ("GPL-2.0", "text", (_GNU.format("General"), "version 2 of the License")),
    ("GPL-2.0", "text", (_GNU.format("General").replace(" as ", " version 2 as "),)),
    ("GPL-3.0", "text", (f"{_GNU.format('General')}, {_LATER.format('3')}",)),
    ("LGPL-2.1", "text", (_GNU.format("Lesser General"), _LATER.format("2.1"))),
    ("LGPL-3.0", "text", (f"{_GNU.format('Lesser General')}, {_LATER.format('3')}",)),
    ("AGPL-3.0", "text", (f"{_GNU.format('Affero General')}, {_LATER.format('3')}",)),
    (
        "BSD-2-Clause",
        "text",
        (
            _SOURCE,
            _BINARY,
            'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED',
        ),
    ),
)


def _gnu_names(short: str, long: str, version: str) -> tuple[str, ...]:
    versions = dict.fromkeys((version, version.removesuffix(".0")))
    return tuple(f"{name}{mark}{v}" for name in (short, f"{long} Public License") for mark in (" ", " v", " version ") for v in versions) + tuple(f"{short}v{v}" for v in versions)


#: What licences are called in a notice, in its general form.
NAMES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": ("Apache 2.0", "Apache License 2.0", "Apache License, Version 2.0", "Apache License v2.0"),
    "MIT": ("MIT", "MIT License (MIT)"),
    "GPL-2.0": _gnu_names("GPL", "General", "2.0"),
    "GPL-3.0": _gnu_names("GPL", "General", "3.0"),
    "LGPL-2.1": _gnu_names("LGPL", "Lesser General", "2.1"),
    "LGPL-3.0": _gnu_names("LGPL", "Lesser General", "3.0"),
    "AGPL-3.0": _gnu_names("AGPL", "Affero General", "3.0"),
    "BSD-2-Clause": ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD"),
    "ISC": ("ISC",),
    "MPL-2.0": ("MPL 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0 International"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International"),
}
NOTICE = "licensed under "

#: Normalised sentences whose wording varies, and their general form.
GENERAL = (
    (
        r"^(?:(?:this|the|all|it)(?: [a-z0-9]+){0,4}? (?:is|are) )?(?:(?:licensed|released|distributed|published|provided|available|made available) under|spdx license identifier)"
        r"(?: the| an?)?(?: terms(?: and conditions)? of(?: the)?)?(?: gnu)? (.+?)(?: licen[sc]e)?(?: only| or(?: any)? later(?: version)?)?(?: see .*)?$",
        NOTICE + "$1",
    ),
    (r"^.* is free software (?=you can redistribute )", ""),
    (r"^.* endorse or promote products derived from this software .*$", re.sub(r"[^a-z0-9]+", " ", _ENDORSE.lower())),
)

#: What stands before the text in the lines of a comment or quotation.
COMMENT = r"(?m)^[ \t]*(?:[#;%>]+|\*+/?|/[/*]+|--+|<!--)[ \t]*"

#: Where a sentence ends: after a full stop, semicolon or the like before white space, or at an empty line.
SENTENCE_END = r"(?<=[.;!?])\s+(?!2\.0)|:\s*\n|\n\s*\n"


def normalised(sentence: str) -> str:
    """Small letters and digits with single spaces between words."""
    return re.sub(r"[^a-z0-9]+", " ", sentence.lower()).strip()


def _normalised(sentence: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^a-z0-9]+", " "))


def _general(sentence: Column) -> Column:
    out = sentence
    for pattern, form in GENERAL:
        out = F.regexp_replace(out, pattern, form)
    varies = sentence.contains("under ") | sentence.contains("spdx ") | sentence.contains(" endorse ")
    return F.when(varies, out).otherwise(sentence)


def scan_licenses(documents: DataFrame, rules=RULES, names=NAMES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licences of every document: id, licenses (sorted names), kinds, sentences (numbers found, in order).

    One row per document row; null and empty texts, like those without a known sentence, have
    empty lists. A sentence may run over several lines; a line that isn't part of a known sentence
    counts on its own. Numbers follow the order of first mention in ``rules``; after them, each licence
in ``names`` has one for all notices that call it by one of its names.
    """
    number = {s: i for i, s in enumerate(dict.fromkeys(normalised(s) for _, _, sentences in rules for s in sentences))}
    sequences = [(name, kind, [number[normalised(s)] for s in sentences]) for name, kind, sentences in rules]
    for n, (name, called) in enumerate(names.items(), len(number)):
        number |= {NOTICE + normalised(c): n for c in called if NOTICE + normalised(c) not in number}
        sequences.append((name, "notice", [n]))
    known = lambda s: s.isin(list(number))
    text = F.regexp_replace(F.coalesce(text_col, F.lit("")), COMMENT, "")
    # Each sentence comes first as a whole, then line by line if it has several.
    lines = lambda s: F.when(s.contains("\n"), F.split(s, "\n")).otherwise(F.array().cast("array<string>"))
    units = F.transform(F.split(text, SENTENCE_END), lambda s: F.transform(F.concat(F.array(s), lines(s)), _normalised))
    looked_up = F.transform("units", lambda unit: F.transform(unit, lambda s: F.when(known(s), s).otherwise(_general(s))))
    chosen = F.transform("units", lambda unit: F.when(known(unit[0]), F.slice(unit, 1, 1)).otherwise(unit))
    numbers = F.create_map(*[F.lit(x) for pair in number.items() for x in pair])
    found = documents.select(id_col, units.alias("units")).select(id_col, looked_up.alias("units"))
    found = found.select(id_col, F.filter(F.flatten(chosen), known).alias("found"))
    found = found.select(id_col, F.transform("found", lambda s: numbers[s]).alias("sentences"))
    found = found.select("*", F.concat(F.lit(","), F.array_join(F.col("sentences").cast("array<string>"), ","), F.lit(",")).alias("sequence"))
    wanted = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(kind).alias("kind"), F.lit(f",{','.join(map(str, parts))},").alias("wanted")) for name, kind, parts in sequences])
    hits = F.filter(wanted, lambda rule: F.col("sequence").contains(rule["wanted"])).alias("hits")
    return found.select(id_col, "sentences", hits).select(
        id_col,
        F.array_sort(F.array_distinct(F.col("hits.license"))).alias("licenses"),
        F.array_sort(F.array_distinct(F.col("hits.kind"))).alias("kinds"),
        "sentences",
    )

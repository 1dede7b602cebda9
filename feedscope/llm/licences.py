"""Licences named or quoted in texts, by their sentences.

Covered are Apache, BSD, Boost, Creative Commons, Eclipse, GNU, ISC, MIT,
Mozilla, Unlicense and zlib licences: their own texts or headers, and notices
such as "licensed under the ... License" with the usual spellings of a name.

Known licence sentences have identifiers.  A text becomes the sequence of
identifiers of the known sentences in it, and a licence is found where its
rule, an ordered list of identifiers, matches that sequence.  Case,
punctuation and line breaks do not matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Known sentences.
SENTENCES = {
    "apache-named": "Licensed under the Apache License, Version 2.0",
    "apache-use": "you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and "
                  "the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                  "and the following disclaimer in the documentation and/or other materials provided with the "
                  "distribution.",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the "
                       "following acknowledgement",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
                   "software and accompanying documentation covered by this license",
    "cc-by": "Licensed under CC BY 4.0",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc-by-sa": "Licensed under CC BY-SA 4.0",
    "gpl2-named": "This work is licensed under the GNU General Public License, version 2",
    "gpl3-named": "This work is licensed under the GNU General Public License, version 3",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the "
                "License, or (at your option) any later version.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                 "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
                 "copies.",
    "mit-named": "Released under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or "
                  "substantial portions of the Software.",
    "mpl2-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "unlicense-free": "This is free and unencumbered software released into the public domain.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial "
                  "applications, and to alter it and redistribute it freely",
}
_ENDORSE = "be used to endorse or promote products derived from this software without specific prior written permission"
_ISC = "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
_USE = "Permission to use, copy, modify, {} distribute this software for any purpose with or without fee"
#: Other wordings of known sentences, and sentences that only have several wordings.
WORDINGS = {
    "apache-copy": [f"You may obtain a copy of the License at {start}apache.org/licenses/LICENSE-2.0"
                    for start in ("https://www.", "http://", "https://")],
    # The holder's name stands before these words.
    "bsd-endorse": [*(f"{names} may {_ENDORSE}" for names in (
        "nor the names of its contributors", "nor the names of the contributors", "nor the names of any contributors",
        "nor the names of other contributors", "nor the names of contributors", "nor the name of its contributors")),
        f"The name of the author may not {_ENDORSE}", f"The names of its contributors may not {_ENDORSE}"],
    "cc0-waiver": [f"{who} {what} all copyright and related {link} neighboring rights to" for link in ("and", "or")
                   for who, what in (("the author(s)", "have dedicated"), ("the author", "has dedicated"),
                                     ("the authors", "have dedicated"), ("", "has waived"), ("", "have waived"))],
    "isc-grant": [f"{_USE.format('and')} {_ISC}"],
    "0bsd-grant": [f"{_USE.format(link)} is hereby granted. THE SOFTWARE IS PROVIDED \"AS IS\""
                   for link in ("and/or", "and")],
    "mit-notice": ["The above copyright notice and this permission notice (including the next paragraph) shall be "
                   "included in all copies or substantial portions of the Software."],
}
#: Licences by the sentences they need in this order; other known sentences may stand between.
RULES = [
    ("Apache-2.0", ["apache-named", "apache-use", "apache-copy"]),
    ("Apache-2.0", ["apache-named"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorse"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("CC-BY-4.0", ["cc-by"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
    ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("GPL-2.0", ["gpl2-named"]),
    ("GPL-3.0", ["gpl3-named"]),
    ("GPL-3.0-or-later", ["gpl-free"]),
    ("ISC", ["isc-grant"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-named"]),
    ("MPL-2.0", ["mpl2-terms"]),
    ("0BSD", ["0bsd-grant"]),
    ("BSL-1.0", ["boost-grant"]),
    ("CC0-1.0", ["cc0-waiver"]),
    ("Unlicense", ["unlicense-free"]),
    ("Zlib", ["zlib-grant"]),
]


def _gnu() -> Iterator[tuple[str, str, bool]]:
    """``(licence, wording, whether it is a whole sentence)`` for the GNU licences."""
    families = [("GPL", ["General"], ["1", "2", "3"]), ("LGPL", ["Lesser General", "Library General"], ["2", "2.1", "3"]),
                ("AGPL", ["Affero General"], ["3"])]
    later = ["or (at your option) any later version", "or any later version", "or later"]
    for short, kinds, versions in families:
        for v in versions:
            licence = f"{short}-{v if '.' in v else v + '.0'}"
            numbers = [f"version {v}", f"v{v}", f"v. {v}", v]
            numbers += [] if "." in v else [f"{n}.0" for n in numbers]
            full = [f"GNU {kind} Public License" for kind in kinds]
            names = [f"{name} {n}" for name in [*full, f"GNU {short}", short] for n in numbers]
            names += [f"{start}{short}v{v}" for start in ("", "GNU ")] + [f"version {v} of the {name}" for name in full]
            for name in names:
                yield licence, name, False
                yield from ((f"{licence}-or-later", f"{name} {end}", False) for end in [*later, "or newer"])
            for name in full:
                for who in ("This program", "This library", "This software", "This file", "This", ""):
                    start = f"{who} is free software; you can redistribute it and/or modify it under the terms of"
                    by = "as published by the Free Software Foundation"
                    for n in (f"version {v} of the License", f"version {v}"):
                        yield licence, f"{start} the {name} {by}, {n}", True
                        yield from ((f"{licence}-or-later", f"{start} the {name} {by}; {either}{n}, {end}", True)
                                    for either in ("either ", "") for end in later)
                    yield licence, f"{start} the {name} version {v} {by}", True
                    yield licence, f"{start} version {v} of the {name} {by}", True


def _creative_commons() -> Iterator[tuple[str, str]]:
    """``(licence, name)`` for the Creative Commons licences."""
    words = {"BY": ["Attribution"], "NC": ["NonCommercial", "Non-Commercial"], "ND": ["NoDerivatives", "NoDerivs", "No Derivatives"],
             "SA": ["ShareAlike", "Share Alike"]}
    for parts in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            names = [f"CC {parts} {v}", f"Creative Commons {parts} {v}"]
            names += [f"Creative Commons {' '.join(x)} {v}" for x in product(*(words[p] for p in parts.split("-")))]
            for name in names:
                yield from ((f"CC-{parts}-{v}", f"{name} {end}") for end in (
                    "", "License", "International", "International License", "Unported License", "Generic License"))
    yield from (("CC0-1.0", name) for name in ("CC0", "CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero",
                                               "Creative Commons CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"))


#: Names of further licences in notices.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache License, Version 2",
                   "Apache 2.0 License", "Apache Software License, Version 2.0", "Apache 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "FreeBSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "EPL-1.0": ["Eclipse Public License v1.0", "Eclipse Public License, Version 1.0", "Eclipse Public License 1.0"],
    "EPL-2.0": ["Eclipse Public License v2.0", "Eclipse Public License, Version 2.0", "Eclipse Public License 2.0",
                "Eclipse Public License v. 2.0"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License", "MIT/Expat License", "Expat License"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "Mozilla Public License, Version 2.0",
                "Mozilla Public License v2.0"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License"],
}
_NOTICES = [f"{start}{verb} under" for verb in ("licensed", "released", "distributed", "available", "published")
            for start in ("", "This work is ", "This software is ", "This project is ")]
_ARTICLES = ["", "a", "the", "the terms of the"]

_WORD = re.compile(r"[^\W_]+")


def _words(text: str) -> tuple[str, ...]:
    return tuple(_WORD.findall(text.lower()))


def _known() -> dict[tuple[str, ...], str]:
    """Names of all known sentences by their words.  Notices have their licence's name."""
    gnu = list(_gnu())
    named = [(licence, name) for licence, name, whole in gnu if not whole]
    named += [*_creative_commons(), *((licence, name) for licence, names in NAMES.items() for name in names)]
    starts = [_words(f"{notice} {article}") for notice in _NOTICES for article in _ARTICLES]
    found = {start + words: licence for licence, words in {(x, _words(name)) for x, name in named} for start in starts}
    for licence in {licence for licence, _ in named}:
        found[_words(f"SPDX-License-Identifier: {licence}")] = licence
        found |= {_words(f"{notice} {licence}"): licence for notice in _NOTICES}
        if "GPL" in licence and not licence.endswith("later"):
            found[_words(f"SPDX-License-Identifier: {licence}-only")] = licence
    found |= {_words(text): licence for licence, text, whole in gnu if whole}
    # The licence's own header goes on after its notice.
    found = {words: "apache-named" if licence == "Apache-2.0" else licence for words, licence in found.items()}
    found |= {_words(text): name for name, wordings in WORDINGS.items() for text in wordings}
    return found | {_words(text): name for name, text in SENTENCES.items()}


_KNOWN = _known()
_ALL_RULES = sorted([*RULES, *((name, [name]) for name in sorted(set(_KNOWN.values()) - SENTENCES.keys() - WORDINGS.keys()))],
                    key=lambda rule: -len(rule[1]))
_LONGEST_FIRST = sorted({len(words) for words in _KNOWN}, reverse=True)
#: Where a known sentence may start: its first two words.
_START = re.compile(r"\b(?=(?:" + "|".join(sorted({rf"{a}\W+{b}" for a, b, *_ in _KNOWN})) + r")\b)", re.IGNORECASE)


def sentences(text: str) -> list[tuple[str, int, int]]:
    """Known sentences of a text in order, with their code point offsets."""
    found, done = [], 0
    for start in _START.finditer(text):
        if start.start() < done:
            continue
        words, ends = [], []
        for m in _WORD.finditer(text, start.start()):
            words.append(m[0].lower())
            ends.append(m.end())
            if len(words) == _LONGEST_FIRST[0]:
                break
        for size in _LONGEST_FIRST:
            if size <= len(words) and (name := _KNOWN.get(tuple(words[:size]))):
                done = ends[size - 1]
                found.append((name, start.start(), done))
                break
    return found


def licences(text: str) -> list[dict]:
    """Licences of a text by where they start.  Longer rules come first, a
    sentence serves one rule, and of repeated sentences the closest count."""
    rest, found = sentences(text), []
    for licence, rule in _ALL_RULES:
        while rest:
            used, at = [], 0
            for step in rule:
                at = next((k for k in range(at, len(rest)) if rest[k][0] == step), None)
                if at is None:
                    break
                used.append(at)
                at += 1
            if len(used) < len(rule):
                break
            for k in range(len(used) - 2, -1, -1):
                used[k] = next(at for at in range(used[k + 1] - 1, -1, -1) if rest[at][0] == rule[k])
            found.append({"licence": licence, "start": rest[used[0]][1], "end": rest[used[-1]][2]})
            rest = [s for k, s in enumerate(rest) if k not in used]
    return sorted(found, key=lambda x: (x["start"], x["licence"]))


def licences_column(text: str | Column) -> Column:
    """Licences in a text column with offsets; null and empty texts have none."""
    kind = pa.list_(pa.struct([("licence", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf("array<struct<licence:string,start:int,end:int>>")
    def found(column: pa.Array) -> pa.Array:
        return pa.array((licences(x.as_py() or "") for x in column), kind)

    return found(text)

"""Licence notices in texts, by Dice similarity of word pairs with licence templates."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORDS = re.compile(r"[^\W_]+")

_REDISTRIBUTION = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:"
)
_BSD = (
    f"{_REDISTRIBUTION} Redistributions of source code must retain the above copyright notice, this list of conditions and "
    "the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided with the"
)
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without '
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do"
)
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"

#: Wording of licences and their notices as the publishers have it, and the short forms in use.  A passage must hold
#: what stands between asterisks, and all numbers: they tell variants and versions apart.
NOTICES = {
    "All-Rights-Reserved": ("*All rights reserved*.",),
    "Apache-1.1": (
        "Licensed under the Apache License, Version 1.1.",
        f"{_BSD} distribution. The *end-user documentation* included with the redistribution, if any, must include the "
        "following acknowledgment:",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Apache License Version 2.0, January 2004",
    ),
    "MIT": ("Released under the MIT License.", "Licensed under the MIT License.", f"{_MIT} *so, subject* to the following conditions:"),
    "MIT-0": (f"{_MIT} *so. The* software is provided",),
    "ISC": ("Released under the *ISC* License.", "Licensed under the *ISC* License.", f"{_ISC} *granted, provided* that the above "
            "copyright notice and this permission notice appear in all copies."),
    "0BSD": (f"{_ISC} *granted. The* software is provided",),
    "BSD": (_REDISTRIBUTION,),
    "BSD-2-Clause": ("Released under the BSD 2-Clause License.", f"{_BSD} *distribution. This* software is provided by"),
    "BSD-3-Clause": (
        "Released under the BSD 3-Clause License.",
        f"{_BSD} distribution. *Neither the name* of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission.",
    ),
    "BSD-4-Clause": (
        "Released under the BSD 4-Clause License.",
        f"{_BSD} distribution. All *advertising materials* mentioning features or use of this software must display the "
        "following acknowledgement:",
    ),
    "BSL-1.0": (
        "Distributed under the Boost Software License, Version 1.0.",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        'accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, '
        "execute, and transmit the Software, and to prepare derivative works of the Software",
    ),
    "Zlib": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely, subject to the following restrictions:",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code "
        "form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    ),
    "CC0-1.0": (
        "Licensed under CC0 1.0.",
        "CC0 1.0 Universal",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ),
    "MPL-1.1": (
        "The contents of this file are subject to the Mozilla Public License Version 1.1",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla Public License Version 2.0",
    ),
    "EPL-1.0": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0",
    ),
    "EPL-2.0": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    ),
}
for _name, _title, _versions in (
    ("GPL", "GNU General Public License", {1: "February 1989", 2: "June 1991", 3: "29 June 2007"}),
    ("LGPL", "GNU Library General Public License", {2: "June 1991"}),
    ("LGPL", "GNU Lesser General Public License", {2.1: "February 1999", 3: "29 June 2007"}),
    ("AGPL", "GNU Affero General Public License", {3: "19 November 2007"}),
):
    for _version, _date in _versions.items():
        NOTICES[f"{_name}-{_version:.1f}"] = (
            f"This work is licensed under the {_title}, version {_version}.",
            f"This program is free software: you can redistribute it and/or modify it under the terms of the {_title} as "
            f"published by the Free Software Foundation, either version {_version} of the License, or (at your option) "
            "any later version.",
            f"{_title} Version {_version}, {_date}",
        )
for _code, _title in (
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
):
    for _version, _scope in (("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
        NOTICES[f"CC-{_code}-{_version}"] = (
            f"Licensed under CC {_code} {_version}.",
            f"This work is licensed under a Creative Commons {_title} {_version} {_scope} License.",
        )


def _telling(text: str) -> set[tuple[str, str]]:
    """Word pairs that a passage must share with a template: those between asterisks, and numbers with the word before."""
    words, marked = [], []
    for i, part in enumerate(text.lower().split("*")):
        for word in _WORDS.findall(part):
            words.append(word)
            marked.append(i if i % 2 else 0)
    alone = {i for i in range(1, len(words)) if marked[i] and marked.count(marked[i]) == 1}
    return {
        (words[i - 1], words[i]) for i in range(1, len(words))
        if i in alone or marked[i] and marked[i] == marked[i - 1] or any(c.isdigit() for c in words[i])
    }


class Notice(NamedTuple):
    """A licence notice found in a text: from its first word to before ``end``, counted from 0."""

    licence: str
    dice: float
    start: int
    end: int


class LicenceIndex:
    """Word pairs of licence templates, ready to compare with texts."""

    def __init__(self, notices: dict[str, tuple[str, ...]], least: float = 0.8) -> None:
        self.least = least
        self.templates: list[tuple[str, Counter, set]] = []
        self.pairs: dict[tuple[str, str], list[int]] = {}
        for licence, texts in notices.items():
            for text in texts:
                words = _WORDS.findall(text.lower())
                pairs = Counter(zip(words, words[1:], strict=False))
                for pair in pairs:
                    self.pairs.setdefault(pair, []).append(len(self.templates))
                self.templates.append((licence, pairs, _telling(text)))

    def scan(self, text: str | None) -> list[Notice]:
        """Notices in a whole text, in order; where several templates fit, the one that shares most word pairs."""
        words = _WORDS.findall((text or "").lower())
        places: dict[int, list[tuple[int, tuple[str, str]]]] = {}
        for at, pair in enumerate(zip(words, words[1:], strict=False)):
            for template in self.pairs.get(pair, ()):
                places.setdefault(template, []).append((at, pair))
        found: list[tuple[int, Notice]] = []
        for template, hits in places.items():
            licence, pairs, telling = self.templates[template]
            size = pairs.total()
            # Dice >= t needs a passage between t/(2-t) and (2-t)/t times the template's size, and as many shared pairs.
            shortest, longest = ceil(size * self.least / (2 - self.least)), int(size * (2 - self.least) / self.least)
            if len(hits) >= shortest and telling <= {pair for _, pair in hits}:
                found += self._passages(licence, pairs, telling, hits, shortest, longest)
        kept: list[Notice] = []
        for _, notice in sorted(found, key=lambda f: (-f[0], -f[1].dice, f[1].start, f[1].licence)):
            if all(notice.end <= k.start or notice.start >= k.end for k in kept):
                kept.append(notice)
        return sorted(kept, key=lambda n: n.start)

    def _passages(
        self, licence: str, pairs: Counter, telling: set, hits: list, shortest: int, longest: int,
    ) -> Iterator[tuple[int, Notice]]:
        free_from, size = 0, pairs.total()
        for i, (start, _) in enumerate(hits[:len(hits) - shortest + 1]):
            if start < free_from or hits[i + shortest - 1][0] - start >= longest:
                continue
            left, missing, shared, best = dict(pairs), set(telling), 0, None
            for at, pair in hits[i:i + longest]:
                length = at - start + 1
                if length > longest:
                    break
                if left[pair]:
                    left[pair] -= 1
                    shared += 1
                    missing.discard(pair)
                dice = 2 * shared / (length + size)
                if length >= shortest and not missing and dice >= self.least and (best is None or dice > best[1].dice):
                    best = shared, Notice(licence, dice, start, at + 2)
            if best:
                free_from = best[1].end
                yield best


def find_licences(documents: DataFrame, notices: dict[str, tuple[str, ...]] | None = None, least: float = 0.8) -> DataFrame:
    """(doc_id, notices) for every row: the licence notices of its text, in order.

    A passage counts if its word pairs and a template's have a Dice coefficient
    of at least ``least`` and it has the template's numbers and words between
    asterisks; case and punctuation are ignored.  Texts without a
    notice, null and empty ones get an empty array.
    """
    index = LicenceIndex(notices or NOTICES, least)

    @F.udf("array<struct<licence string, dice double, start int, end int>>")
    def scan(text):
        return index.scan(text)

    return documents.select("doc_id", scan("text").alias("notices"))

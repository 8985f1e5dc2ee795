"""Licences of a tree of files, from their headers and licence files.

Every line and paragraph that speaks of a licence is compared with templates
of licence notices: both are weighted by TF-IDF over the templates, and their
cosine picks the licence. Versions of a licence read nearly alike, so the version
is the one that the notice states; a version without a template is unfamiliar.
An SPDX line names its licence itself. A file without
a notice of its own takes the licence of the nearest directory above it that
has a licence file. A notice of an unfamiliar licence leaves the file unknown,
and an unfamiliar licence file the files below it.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from .common import map_texts, staged

LEAST_SIMILARITY = 0.6

# SPDX identifiers and the usual wordings of their notices.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT license. See LICENSE in the project root for license information.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Apache License Version 2.0, January 2004",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "GNU General Public License Version 3, 29 June 2007",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or any later version",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "GNU General Public License Version 2, June 1991",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or any later version",
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ],
    "LGPL-3.0": [
        "This library is licensed under the GNU Lesser General Public License, version 3.",
        "GNU Lesser General Public License Version 3, 29 June 2007",
        "GNU Lesser General Public License",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or any later version",
    ],
    "LGPL-2.1": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "GNU Lesser General Public License Version 2.1, February 1999",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation; either version 2.1 of the License, or any later version",
    ],
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "GNU Affero General Public License Version 3, 19 November 2007",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or any later version",
    ],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.", "BSD 2-Clause Simplified License"],
    "ISC": [
        "Licensed under the ISC License.",
        "ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "Unlicense": [
        "Released under the Unlicense.",
        "This is free and unencumbered software released into the public domain.",
    ],
    "Zlib": ["Licensed under the zlib License.", "zlib License"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0.", "Boost Software License Version 1.0, 17 August 2003"],
    "EPL-2.0": [
        "This program is made available under the terms of the Eclipse Public License 2.0.",
        "Eclipse Public License v 2.0",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla Public License Version 2.0",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0.", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA-4.0": [
        "Licensed under CC BY-NC-SA 4.0.",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ],
    "CC-BY-NC-ND-4.0": [
        "Licensed under CC BY-NC-ND 4.0.",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ],
    "CC0-1.0": [
        "Licensed under CC0 1.0.",
        "Creative Commons CC0 1.0 Universal",
        "This work is dedicated to the public domain under CC0 1.0 Universal.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this "
        "work under the CC0 1.0 Universal Public Domain Dedication",
    ],
}

# A passage without any of these words is not a licence notice.
_NOTICE = re.compile(
    r"licen[cs]e|redistribut|permission is hereby|permission to use|creative commons|public domain|\bcc0\b|spdx", re.I
)
# What puts a text under some licence, unless it points to a licence file.
_STATES = re.compile(
    r"(?:licen[cs]ed|released|distributed|available|provided|governed|redistribute[^.]{0,40})\s+(?:under|by)\s[^.]{0,80}licen[cs]e"
    r"|licen[cs]ed under|subject to (?:the )?[^.]{0,80}licen[cs]e|permission (?:is hereby granted|to use, copy)|redistribution and use|waived all copyright",
    re.I,
)
_ELSEWHERE = re.compile(r"\b(?:LICEN[CS]E|COPYING)(?:\.\w+)?\s+file\b|\b(?:[Ss]ee|in|file)\s+(?:the\s+)?(?:LICEN[CS]E|COPYING)\b")
# Both BSD licences begin alike; only the longer one goes on to forbid endorsements.
_BSD_CONDITIONS = re.compile(r"redistributions\s+in\s+binary\s+form\s+must\s+reproduce", re.I)
_NO_ENDORSEMENT = re.compile(r"endorse\s+or\s+promote|3-clause", re.I)
_SPDX = re.compile(
    r"SPDX-License-Identifier:[ \t]*(\(*[A-Za-z0-9][\w.+-]*\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[A-Za-z0-9][\w.+-]*\)*)*)"
)
# A version stands behind the licence's name, its short form or "version".
_VERSION = re.compile(
    r"(?:licen[cs]e|gpl|\b[em]pl|\bversion|\bv|\bby|\b[ns][acd]|attribution|sharealike|noncommercial|noderivatives|cc0)"
    r"[\s,.(#*/-]*(?:(?:version|v)[\s.]*)?(\d(?:\.\d+)?)(?![\w-]|\.\d)",
    re.I,
)
_VERSIONED = re.compile(r"(.+)-(\d+(?:\.\d+)+)")
_TERM = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([.-].*)?$"


class Templates:
    """Sparse TF-IDF vectors of all notices, by term."""

    def __init__(self, templates: dict[str, list[str]]):
        texts = [(name, t) for name, own in templates.items() for t in [*own, f"SPDX-License-Identifier: {name}"]]
        counts = [Counter(_TERM.findall(t.lower())) for _, t in texts]
        holders = Counter(term for c in counts for term in c)
        self._names = [name for name, _ in texts]
        self._versions = {(m[1], float(m[2])): m[0] for m in map(_VERSIONED.fullmatch, templates) if m}
        self._idf = {term: 1 + math.log(len(texts) / n) for term, n in holders.items()}
        self._unseen = 1 + math.log(len(texts))
        self._by_term: dict[str, list[tuple[int, float]]] = {}
        for i, own in enumerate(counts):
            for term, weight in self._vector(own).items():
                self._by_term.setdefault(term, []).append((i, weight))

    def _vector(self, counts: Counter) -> dict[str, float]:
        weights = {t: (1 + math.log(n)) * self._idf.get(t, self._unseen) for t, n in counts.items()}
        norm = math.sqrt(sum(w * w for w in weights.values()))
        return {t: w / norm for t, w in weights.items()}

    def best(self, passage: str) -> tuple[float, str]:
        """Cosine and licence of the closest notice; of equal ones the first by name."""
        scores: Counter[int] = Counter()
        for term, weight in self._vector(Counter(_TERM.findall(passage.lower()))).items():
            for i, other in self._by_term.get(term, ()):
                scores[i] += weight * other
        return min(((-s, self._names[i]) for i, s in scores.items()), default=(0.0, ""))

    def of_version(self, name: str, notice: str, text: str) -> str | None:
        """``name`` in the version that the notice states, or else the whole text; None if that has no template."""
        versioned = _VERSIONED.fullmatch(name)
        stated = [float(v) for v in _VERSION.findall(notice) or _VERSION.findall(text)] if versioned else []
        if not stated or float(versioned[2]) in stated:
            return name
        return next((self._versions[versioned[1], v] for v in stated if (versioned[1], v) in self._versions), None)

    def scan(self, text: str) -> tuple[str | None, float | None, bool, bool]:
        """Licence that a whole text states, cosine of its notice; has it an unfamiliar notice, and any words?"""
        words = bool(text.strip())
        if not _NOTICE.search(text):
            return None, None, False, words
        named = _SPDX.search(text)
        if named:
            return re.sub(r"(?<=\d)(?:-only|-or-later|\+)(?![\w.-])", "", named[1]), 1.0, False, words
        passages = {p for p in (*text.split("\n"), *re.split(r"\n\s*\n", text)) if _NOTICE.search(p)}
        score, name, notice = min(((*self.best(p), p) for p in passages), default=(0.0, "", ""))
        if name == "BSD-3-Clause" and _BSD_CONDITIONS.search(text) and not _NO_ENDORSEMENT.search(text):
            name = "BSD-2-Clause"
        if -score >= LEAST_SIMILARITY:
            name = self.of_version(name, notice, "\n".join(sorted(passages)))
            return name, min(1.0, -score) if name else None, not name, words
        return None, None, any(_STATES.search(p) and not _ELSEWHERE.search(p) for p in passages), words


def scan_licenses(
    files: DataFrame, path_column: str = "path", text_column: str = "text", templates: dict[str, list[str]] = TEMPLATES
) -> DataFrame:
    """``files`` without their texts, with the licence that holds for each.

    Adds ``license`` (null if none is known), ``similarity`` of the notice,
    and ``license_path``, the file that states it: the file itself, or the
    licence file of the nearest directory above. Where a directory has several
    licence files, the one closest to its template counts, then the first by
    path. Null texts state nothing; a null path lies outside all directories.
    """

    def make():
        known = Templates(templates)
        return lambda texts: list(zip(*map(known.scan, texts)))

    added = StructType(
        [
            StructField("license", StringType()),
            StructField("similarity", DoubleType()),
            StructField("unfamiliar", BooleanType()),
            StructField("has_words", BooleanType()),
        ]
    )
    scanned = staged(map_texts(files, text_column, make, added).drop(text_column), "licenses")
    path = F.col(path_column)
    folder = F.regexp_replace(path, r"/?[^/]*$", "")
    stated = (
        scanned.where(F.col("has_words") & F.regexp_replace(path, r"^.*/", "").rlike(LICENSE_FILE))
        .groupBy(folder.alias("above"))
        .agg(F.min(F.struct((-F.coalesce("similarity", F.lit(0.0))).alias("order"), path.alias("path"), "license")).alias("stated"))
    )
    bare = F.col("license").isNull() & ~F.col("unfamiliar")
    open_folders = scanned.where(bare & path.isNotNull()).select(folder.alias("folder")).distinct()
    parts = F.split("folder", "/")
    depths = F.sequence(F.lit(0), F.size(parts))
    nearest = (
        open_folders.select("folder", F.explode(depths).alias("depth"))
        .withColumn("above", F.concat_ws("/", F.slice(F.split("folder", "/"), 1, F.col("depth"))))
        .join(stated, "above")
        .groupBy("folder")
        .agg(F.max_by("stated", "depth").alias("inherited"))
    )
    # Written first, so that the join can deal out the files of a large folder.
    nearest = staged(nearest, "folder-licenses")
    own = F.col("license").isNotNull()
    joined = scanned.withColumn("folder_", F.when(bare, folder)).join(
        nearest.withColumnRenamed("folder", "folder_"), "folder_", "left"
    )
    return joined.select(
        *(c for c in files.columns if c != text_column),
        F.coalesce("license", "inherited.license").alias("license"),
        F.coalesce("similarity", F.when(F.col("inherited.license").isNotNull(), -F.col("inherited.order"))).alias("similarity"),
        F.when(own, path).when(F.col("inherited.license").isNotNull(), F.col("inherited.path")).alias("license_path"),
    )

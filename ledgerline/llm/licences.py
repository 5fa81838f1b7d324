"""Licences of files, and of the folders that licence files cover.

Passages are compared with licence notices as sparse TF-IDF vectors: a licence
file as a whole, any other file by its lines, as a notice stands on lines of
its own.  Words that few texts of the corpus hold weigh most.  Relatives such as
the Lesser and the General Public License differ in few words, so a notice must
also agree in name, variant and version.  A file without
a notice takes the licence of its nearest folder, going upwards, that has a
licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import by_row, stored



def _notices() -> dict[str, list[str]]:
    """Short notices by SPDX identifier."""
    granted = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    notices = {
        "Apache-2.0": [
            "Licensed under the Apache License, Version 2.0",
            "Apache License Version 2.0, January 2004 TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
        ],
        "Apache-1.1": ["Licensed under the Apache License, Version 1.1", "The Apache Software License, Version 1.1"],
        "MIT": ["Released under the MIT License", f"The MIT License. {granted}", granted],
        "ISC": [
            "Released under the ISC License",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        ],
        "BSD-3-Clause": [
            "Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Use of this source code is governed by a BSD-style license",
            "Licensed under the BSD 3-Clause License",
        ],
        "BSD-2-Clause": ["Licensed under the BSD 2-Clause License"],
        "BSD-4-Clause": ["Licensed under the BSD 4-Clause License"],
        "Zlib": ["Released under the zlib License"],
        "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0", "Boost Software License - Version 1.0 - August 17th, 2003"],
        "Unlicense": ["Released under the Unlicense", "This is free and unencumbered software released into the public domain"],
        "CC0-1.0": ["Licensed under CC0 1.0", "Creative Commons CC0 1.0 Universal Public Domain Dedication"],
    }
    for version in ("1.1", "2.0"):
        notices[f"MPL-{version}"] = [
            f"This Source Code Form is subject to the terms of the Mozilla Public License, v. {version}",
            f"Mozilla Public License Version {version}",
        ]
    for version in ("1.0", "2.0"):
        notices[f"EPL-{version}"] = [f"Licensed under the Eclipse Public License, version {version}", f"Eclipse Public License - v {version}"]
    for licence, name, version, date in (
        ("GPL-1.0", "", "1", "February 1989"),
        ("GPL-2.0", "", "2", "June 1991"),
        ("GPL-3.0", "", "3", "29 June 2007"),
        ("LGPL-2.0", "Library ", "2", "June 1991"),
        ("LGPL-2.1", "Lesser ", "2.1", "February 1999"),
        ("LGPL-3.0", "Lesser ", "3", "29 June 2007"),
        ("AGPL-3.0", "Affero ", "3", "19 November 2007"),
    ):
        terms = (
            f"it under the terms of the GNU {name}General Public License as published by the Free Software Foundation,"
            f" either version {version} of the License"
        )
        notices[licence] = [
            f"This work is licensed under the GNU {name}General Public License, version {version}",
            f"GNU {name}GENERAL PUBLIC LICENSE Version {version}, {date}",
            f"This program is free software: you can redistribute it and/or modify {terms}",
            terms,  # often begins a line
        ]
    for code, name in (
        ("BY", "Attribution"),
        ("BY-SA", "Attribution-ShareAlike"),
        ("BY-ND", "Attribution-NoDerivatives"),
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ):
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            notices[f"CC-{code}-{version}"] = [
                f"Licensed under CC {code} {version}",
                f"This work is licensed under a Creative Commons {name} {version} International License",
            ]
    return notices


NOTICES = _notices()
#: Words that name a licence or its variant, and how they are written.
NAMES = {
    "apache": r"apache", "mit": r"mit", "isc": r"isc", "bsd": r"bsd", "zlib": r"zlib", "boost": r"boost", "unlicense": r"unlicense",
    "mozilla": r"mozilla", "eclipse": r"eclipse", "gnu": r"gnu", "cc": r"cc|creative commons", "cc0": r"cc0",
}
VARIANTS = {
    "lesser": r"lesser general", "library": r"library general", "affero": r"affero general",
    "sa": r"by(?:[- ]n[cd])*[- ]sa|share[- ]?alike", "nd": r"by(?:[- ]nc)?[- ]nd|no[- ]?deriv(?:ative)?s(?: works)?",
    "nc": r"by[- ]nc|non[- ]?commercial",
    "2-clause": r"(?:2|two)[- ]clause|simplified bsd", "3-clause": r"(?:3|three)[- ]clause", "4-clause": r"(?:4|four)[- ]clause",
}
_NAMES, _VARIANTS = ({mark: re.compile(rf"\b(?:{form})\b") for mark, form in forms.items()} for forms in (NAMES, VARIANTS))
VERSION = re.compile(r"\b(?:version|v\.?) ?(\d+(?:\.\d+)*)|\b(\d\.\d)\b")
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([-_.].*)?$"
#: The least cosine that counts as the licence's notice.
LEAST_COSINE = 0.7
TERM = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")


def _terms(text: str) -> Counter:
    return Counter(TERM.findall(text.lower()))


def _marks(text: str) -> tuple[set[str], set[str]]:
    """The names and versions in a text, and the variants."""
    text = " ".join(text.lower().split())
    versions = {(a or b).removesuffix(".0") for a, b in VERSION.findall(text)}
    return versions | {m for m, form in _NAMES.items() if form.search(text)}, {m for m, form in _VARIANTS.items() if form.search(text)}


def _bsd(text: str, licence: str | None) -> str | None:
    """``licence``, or the BSD licence whose conditions the whole text lists."""
    text = " ".join(text.lower().split())
    if licence != "BSD-3-Clause" or "redistributions in binary form" not in text:
        return licence
    if "all advertising materials" in text:
        return "BSD-4-Clause"
    return licence if "endorse or promote" in text else "BSD-2-Clause"


def term_weights(files: DataFrame) -> tuple[dict[str, float], float]:
    """Inverse document frequencies of the notices' terms over all texts, and
    the weight of any other term, which counts as one that no text holds."""
    vocabulary = sorted({term for notices in NOTICES.values() for notice in notices for term in _terms(notice)})
    present = F.array_intersect(F.split(F.lower("text"), r"[^a-z0-9.]+|\.(?![0-9])"), F.array(*map(F.lit, vocabulary)))
    # One row per term of a fixed vocabulary, whatever the number of files.
    counts = {r.term: r.texts for r in files.select(F.explode(present).alias("term")).groupBy("term").agg(F.count("*").alias("texts")).collect()}
    total = files.count()

    def weight(texts: int) -> float:
        return 1 + math.log((1 + total) / (1 + texts))

    return {term: weight(counts.get(term, 0)) for term in vocabulary}, weight(0)


class Matcher:
    """Finds the notice that a passage is most like."""

    def __init__(self, weights: dict[str, float], other: float):
        self.weights, self.other = weights, other
        self.notices = []
        for licence, notices in NOTICES.items():
            for notice in notices:
                vector = {term: n * weights[term] for term, n in _terms(notice).items()}
                length = math.sqrt(sum(v * v for v in vector.values()))
                self.notices.append((licence, {term: v / length for term, v in vector.items()}, *_marks(notice)))

    def match(self, passage: str, after: str = "") -> tuple[float, str | None]:
        """The greatest cosine of at least ``LEAST_COSINE`` with a notice that
        agrees in name, variant and version, and its licence; else 0 and None.
        A passage without a version may have it in the text ``after`` it."""
        terms = _terms(passage)
        if terms.keys().isdisjoint(self.weights):
            return 0.0, None
        vector = {term: n * self.weights.get(term, self.other) for term, n in terms.items()}
        square = sum(v * v for v in vector.values())
        # No notice can be more like the passage than the part in the notices' own terms is.
        if sum(v * v for term, v in vector.items() if term in self.weights) < LEAST_COSINE**2 * square * (1 - 1e-9):
            return 0.0, None
        length, best, marks = math.sqrt(square), (0.0, None), None
        for licence, notice, named, variants in self.notices:
            cosine = sum(v * notice.get(term, 0.0) for term, v in vector.items()) / length
            if cosine >= LEAST_COSINE and cosine > best[0]:
                marks = marks or _marks(passage if VERSION.search(passage.lower()) else f"{passage} {after}")
                if named <= marks[0] and variants == marks[1]:
                    best = cosine, licence
        return best

    def best(self, text: str, whole: bool) -> tuple[float, str | None]:
        """The best match of a text, or of any of its lines."""
        found = self.match(text) if whole else (0.0, None)
        if found[1] is None:
            lines = text.split("\n")
            found = max((self.match(line, " ".join(lines[i + 1 : i + 3])) for i, line in enumerate(lines)), key=lambda f: f[0])
        return (found[0], _bsd(text, found[1])) if found[1] else found


def scan_licences(files: DataFrame) -> DataFrame:
    """(doc_id, path, licence, cosine, inherited_from) for every row of ``files``
    (doc_id, path, text).

    ``licence`` is the file's own, where a notice is at least ``LEAST_COSINE``
    like a known one; else that of the nearest folder upwards with a licence
    file, which ``inherited_from`` names; else null.  Where a folder has several
    licence files, the one most like its notice counts, then the first by path.
    A null text has no notice, and a null path no folder.
    """
    weights, other = term_weights(files)
    schema = pa.schema([("doc_id", pa.int64()), ("path", pa.string()), ("own", pa.string()), ("cosine", pa.float64()), ("covers", pa.bool_())])
    name = re.compile(LICENCE_FILE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(weights, other)

        def scan(doc_id: int, path: str | None, text: str | None) -> tuple:
            covers = bool(name.match((path or "").rpartition("/")[2]))
            cosine, licence = matcher.best(text or "", covers)
            return (doc_id, path, licence, cosine, covers) if cosine >= LEAST_COSINE else (doc_id, path, None, None, False)

        return by_row(scan, schema)(batches)

    scanned = stored(
        files.select("doc_id", "path", "text").mapInArrow(run, "doc_id long, path string, own string, cosine double, covers boolean"), "licences"
    ).withColumn("folder", F.when(F.col("path").contains("/"), F.regexp_replace("path", r"/[^/]*$", "")).when(F.col("path").isNotNull(), ""))
    first = scanned.where("covers").groupBy("folder", "own").agg(F.max("cosine").alias("cosine"), F.min("path").alias("path"))
    covering = first.groupBy("folder").agg(F.min_by("own", F.struct(-F.col("cosine"), "path")).alias("covering"))

    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    folders = scanned.select("folder").where("folder is not null").distinct()
    inherited = (
        folders.select("folder", F.posexplode(above).alias("depth", "above"))
        .join(covering.withColumnRenamed("folder", "above"), "above")
        .groupBy("folder")
        .agg(F.max_by(F.struct("covering", "above"), "depth").alias("nearest"))
    )
    return scanned.join(inherited, "folder", "left").select(
        "doc_id",
        "path",
        F.coalesce("own", "nearest.covering").alias("licence"),
        "cosine",
        F.when(F.col("own").isNull(), F.col("nearest.above")).alias("inherited_from"),
    )

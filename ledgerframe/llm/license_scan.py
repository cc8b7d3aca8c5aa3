"""Find license notices in documents.

Documents are cut into overlapping windows of five-word shingles.  Each
window's MinHash values are looked up among those of the license templates;
one equal value makes a candidate.  A notice of S shingles lies whole in some
window of fewer than 4 S shingles, so their similarity is at least 0.19 even
where only 80 % of the notice is present.  With 32 bands of one row, such a
window is missed with a probability of 0.81**32, about 0.1 %; a whole notice
with 0.75**32, 0.01 %.  Candidates are then verified: the share of the
template's shingles that occur in the window is counted on the words themselves.

Licenses share much of their wording.  Where several templates match the same
words, the one with the most matching shingles is told, so a version or a
variant is not taken for another.

Short statements such as "Licensed under the MIT License" go the same way with
the names of licenses as templates and shingles of two words, or of one where
that is the whole name.  One word decides there, so all of a name's shingles
must be present, and the words around the name are then read for its version
and for whether they state a license at all.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.common import WORD, Memo, read_table, word_number
from ledgerframe.llm.license_names import MOST_BEFORE, WORDINGS, statements

SHINGLE = 5
MIN_CONTAINMENT = 0.8
BANDS = 32
# Share of a match's words that a larger match may cover before it counts as a part of that one.
COVERED = 0.9
# Texts are scanned together until they have this many words.
PIECE_WORDS = 200_000

# Complete license texts, one file each.
TEXTS = Path(__file__).with_name("license_texts")

# Longer notices by which texts and source files commonly state their license.
NOTICES = {
    "Apache-2.0 header": "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    "MIT grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "GPL grant": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "LGPL grant": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "AGPL grant": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "Unlicense": "This is free and unencumbered software released into the public domain",
}

FOUND = "doc_id long, license string, containment double, first_word int, last_word int"

_SEEDS = np.random.default_rng(5).integers(1, 2**63, size=(2, BANDS), dtype=np.uint64) | np.uint64(1)
_NEVER = np.uint32(0xFFFFFFFF)


def known_templates() -> dict[str, str]:
    """The notices and the complete license texts."""
    return NOTICES | {f"{path.stem} text": path.read_text("utf-8") for path in sorted(TEXTS.glob("*.txt"))}


def words_of(text: str | None) -> list[str]:
    return WORD.findall(text.lower()) if text else []


def _shingle_numbers(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit number for each run of ``size`` word numbers."""
    n = len(words) - size + 1
    out = np.zeros(max(0, n), np.uint64)
    for i in range(size if n > 0 else 0):
        out = (out ^ words[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def _band_values(shingles: np.ndarray, band: int) -> np.ndarray:
    return ((shingles * _SEEDS[0, band] + _SEEDS[1, band]) >> np.uint64(32)).astype(np.uint32)


class LicenseIndex:
    """MinHash bands and shingle sets of the templates; templates of fewer words than a shingle are refused."""

    def __init__(self, templates: dict[str, str], size: int = SHINGLE, n_bands: int = BANDS):
        self.size, self.n_bands = size, n_bands
        self.templates: dict[str, set[str]] = {}
        self.bands: dict[int, list[dict[int, list[str]]]] = {}
        # For the low bits of a band value, a bit for each level that has it.
        self.marks = np.zeros((n_bands, 1 << 16), np.uint32)
        for name, text in templates.items():
            words = words_of(text)
            if len(words) < size:
                raise ValueError(f"license template {name} has fewer than {size} words")
            self.templates[name] = {" ".join(words[i:i + size]) for i in range(len(words) - size + 1)}
            numbers = _shingle_numbers(np.array([word_number(w) for w in words], np.uint64), size)
            level = max(0, (len(numbers) - 1).bit_length())
            bands = self.bands.setdefault(level, [{} for _ in range(n_bands)])
            for band in range(n_bands):
                value = int(_band_values(numbers, band).min())
                bands[band].setdefault(value, []).append(name)
                self.marks[band, value & 0xFFFF] |= np.uint32(1 << level)

    def candidates(self, shingles: np.ndarray) -> set[tuple[str, int, int]]:
        """(template, first shingle, end) of the windows that share a band value with a template."""
        found = set()
        for band in range(self.n_bands):
            least = _band_values(shingles, band)
            least[shingles == 0] = _NEVER
            for level in range(max(self.bands) + 1):
                # ``least`` has the minimum of each block of 2**level shingles; a window is two blocks.
                if level in self.bands and len(least):
                    windows = np.minimum(least, np.append(least[1:], _NEVER))
                    for at in np.flatnonzero(self.marks[band][windows & np.uint32(0xFFFF)] & np.uint32(1 << level)).tolist():
                        for name in self.bands[level][band].get(int(windows[at]), ()):
                            found.add((name, at << level, (at + 2) << level))
                least = np.append(least, np.full(len(least) % 2, _NEVER)).reshape(-1, 2).min(axis=1)
        return found

    def matches(self, owners: list, starts: np.ndarray, ends: np.ndarray, flat: np.ndarray, min_containment: float):
        """(text, template, containment, places): the templates that a window of a text holds, and where their shingles begin."""
        shingles = _shingle_numbers(flat, self.size)
        for back in range(1, self.size):  # shingles that run into the next text stand for nothing
            into = ends[:-1] - back
            shingles[into[(into >= 0) & (into < len(shingles))]] = 0
        for name, first, end in self.candidates(shingles) if len(shingles) else ():
            wanted = self.templates[name]
            for at in range(np.searchsorted(ends, first, "right"), min(len(owners), np.searchsorted(starts, end, "left"))):
                words = owners[at][1]
                low, high = max(0, first - int(starts[at])), min(len(words) - self.size + 1, end - int(starts[at]))
                places = [(i, s) for i in range(low, high) if (s := " ".join(words[i:i + self.size])) in wanted]
                share = len({s for _, s in places}) / len(wanted)
                if share >= min_containment:
                    yield at, name, share, [i for i, _ in places]


def name_indexes() -> list[LicenseIndex]:
    """The names of licenses, those of one word apart.

    A window of two words holds a name of one word, so 16 bands miss it with a probability of 0.5**16, under 0.002 %.
    """
    single = {w: w for w in WORDINGS if " " not in w}
    return [LicenseIndex(single, 1, 16), LicenseIndex({w: w for w in WORDINGS if w not in single}, 2)]


def license_scan(docs: DataFrame, templates: dict[str, str] | None = None,
                 min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """(doc_id, license, containment, first_word, last_word): one row per document and license found.

    Without ``templates``, complete license texts, longer notices and statements that name a license are found.
    Case, punctuation and line breaks don't matter.  Of several places the one
    with the highest containment is told, then the first.  ``first_word`` and ``last_word`` count words
    from 0 and bound the matching words.  NULL and empty texts hold no
    license; rows that repeat a doc_id are scanned each.  Other columns are not read.
    """
    index = LicenseIndex(known_templates() if templates is None else templates)
    names = name_indexes() if templates is None else []

    def scan(batches):
        numbers = Memo(word_number)
        for batch in batches:
            rows, words, owners = [], 0, []
            ids, texts = batch.column(0).to_pylist(), batch.column(1)
            # Texts of a batch are scanned as one sequence, in pieces that bound the memory.
            for i, doc_id in enumerate(ids):
                own = words_of(texts[i].as_py())
                if own:
                    owners.append((doc_id, own))
                    words += len(own)
                if owners and (words > PIECE_WORDS or i == len(ids) - 1):
                    rows += _scan_texts(index, names, numbers, owners, min_containment)
                    owners, words = [], 0
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.float64(), pa.int32(), pa.int32()), strict=True)],
                names=["doc_id", "license", "containment", "first_word", "last_word"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, FOUND)


def _scan_texts(index: LicenseIndex, names: list[LicenseIndex], numbers: Memo, owners: list, min_containment: float) -> list[tuple]:
    ends = np.cumsum([len(w) for _, w in owners])
    starts = np.concatenate([[0], ends[:-1]])
    flat = np.fromiter((numbers[w] for _, words in owners for w in words), np.uint64, int(ends[-1]))
    # Per text: (license, containment, its words in order).
    found: dict[int, list[tuple[str, float, list[int]]]] = {}
    for at, name, share, places in index.matches(owners, starts, ends, flat, min_containment):
        found.setdefault(at, []).append((name, share, sorted({i + k for i in places for k in range(SHINGLE)})))
    named: dict[int, set[int]] = {}
    for wordings in names:
        for at, _, _, places in wordings.matches(owners, starts, ends, flat, 1.0):
            named.setdefault(at, set()).update(i for place in places for i in range(max(0, place - MOST_BEFORE), place + 1))
    for at, places in named.items():
        for name, first, end in statements(owners[at][1], sorted(places)):
            found.setdefault(at, []).append((name, 1.0, list(range(first, end))))
    return [(owners[at][0], *row) for at, matches in sorted(found.items()) for row in _largest(matches)]


def _largest(matches: list[tuple[str, float, list[int]]]) -> list[tuple]:
    """(license, containment, first word, last word) of each license that is not just a part of a larger match."""
    covered: dict[int, set[str]] = {}
    best: dict[str, tuple] = {}
    for name, share, words in sorted(matches, key=lambda m: (-len(m[2]), -m[1], m[0], m[2][0])):
        if sum(bool(covered.get(w, set()) - {name}) for w in words) >= COVERED * len(words):
            continue
        for w in words:
            covered.setdefault(w, set()).add(name)
        place = (-share, words[0], words[-1])
        best[name] = min(best.get(name, place), place)
    return [(name, -share, first, last) for name, (share, first, last) in sorted(best.items())]


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document."""
    return license_scan(read_table(spark, folder, "documents"))

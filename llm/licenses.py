"""License notices in documents: MinHash bands over text windows, then exact containment.

Each template has about its own length in overlapping windows over a text. A window whose
MinHash signature shares a band with a template is a candidate; it counts as a match when
enough of the template's shingles occur in it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from llm.tables import documents, over_texts, text_rows
from llm.words import mix, words

# Short notices by license, as they stand in texts and file headers.
NOTICES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0", "under the terms of the Apache License, Version 2.0"),
    "MIT": ("Released under the MIT License", "Licensed under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    "GPL-3.0": ("under the GNU General Public License, version 3", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3"),
    "GPL-2.0": ("under the GNU General Public License, version 2", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2"),
    "BSD-3-Clause": ("Redistribution and use in source and binary forms, with or without modification, are permitted", "Licensed under the BSD 3-Clause License"),
    "MPL-2.0": ("subject to the terms of the Mozilla Public License, v. 2.0",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
}
# Notices are a few words long, so shingles have two words.
CONTAINED = 0.75
MARKS = ".,;:()\"'"
LEAD = (MARKS + " \t\n\x0b\x0c\r").encode()
# A window holds the template and half as much again; at containment 0.75 its Jaccard similarity is 0.43 or
# more, and one of 24 bands of two values then agrees with probability 1 - (1 - 0.43 ** 2) ** 24 = 0.99.
WINDOW_SHARE = 1.5
BANDS = 24
BAND_ROWS = 2

_MASKS = np.random.default_rng(3).integers(0, 2**63, BANDS * BAND_ROWS, dtype=np.uint64)


def _shingles(codes: np.ndarray) -> np.ndarray:
    return mix(codes[:-1] * np.uint64(0xD6E8FEB86659FD93) + codes[1:]) if len(codes) > 1 else np.zeros(0, np.uint64)


def band_keys(windows: np.ndarray) -> np.ndarray:
    """MinHash band keys of shingle windows, one row per window."""
    low = np.stack([mix(windows ^ mask).min(axis=1) for mask in _MASKS], axis=1).reshape(len(windows), BANDS, BAND_ROWS)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), low.shape[:2])
    for k in range(BAND_ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + low[:, :, k])
    return keys


@dataclass
class TemplateIndex:
    """Templates, the bands of each, and the window lengths that suit them."""

    names: list[str]
    shingles: list[np.ndarray]
    bands: np.ndarray
    lengths: np.ndarray
    vocabulary: np.ndarray

    @classmethod
    def of(cls, notices: dict[str, tuple[str, ...]]) -> TemplateIndex:
        listed = [(name, text) for name, texts in notices.items() for text in texts]
        found = words(pa.array([text for _, text in listed], pa.large_string()), blanks=MARKS)
        codes = found.hashes()
        sets = [np.unique(_shingles(codes[a:b])) for a, b in zip(found.first[:-1], found.first[1:])]
        return cls([n for n, _ in listed], sets, np.concatenate([band_keys(x[None]) for x in sets]),
                   np.array([int(np.ceil(WINDOW_SHARE * len(x))) for x in sets]), np.unique(np.concatenate(sets)))

    def matches(self, values: np.ndarray) -> list[tuple[int, int, float, int]]:
        """(first shingle, last shingle, containment, template) of each notice in one text."""
        place = np.minimum(self.vocabulary.searchsorted(values), len(self.vocabulary) - 1)
        hits = np.flatnonzero(self.vocabulary[place] == values)
        found = []
        for length in np.unique(self.lengths) if len(hits) else ():
            step = max(1, length // 6)
            starts = np.unique((hits[:, None] // step - np.arange(-(-length // step) + 1)).clip(0)) * step
            # A match holds most shingles of its template, so windows with fewer template shingles are left out.
            least = CONTAINED * min(len(self.shingles[template]) for template in np.flatnonzero(self.lengths == length))
            starts = starts[hits.searchsorted(starts + length) - hits.searchsorted(starts) >= least]
            if not len(starts):
                continue
            padded = np.append(values, np.full(length, values[-1]))
            # A window that runs over the end repeats the last shingle, which leaves its set as it is.
            windows = padded[starts[:, None] + np.arange(length)]
            keys = band_keys(windows)
            for template in np.flatnonzero(self.lengths == length):
                for window in np.flatnonzero((keys == self.bands[template]).any(axis=1)):
                    inside = np.flatnonzero(np.isin(windows[window], self.shingles[template]))
                    share = len(np.unique(windows[window][inside])) / len(self.shingles[template])
                    if share >= CONTAINED:
                        found.append((int(starts[window] + inside[0]), min(int(starts[window] + inside[-1]), len(values) - 1), share, int(template)))
        kept = []
        # Of overlapping matches the fullest stays, and of equals the longer template.
        for match in sorted(found, key=lambda m: (-m[2], -len(self.shingles[m[3]]), m)):
            if all(match[1] < other[0] or match[0] > other[1] for other in kept):
                kept.append(match)
        return sorted(kept)

    def columns(self, part: pa.RecordBatch) -> dict:
        found = words(part["text"], blanks=MARKS)
        codes, out = found.hashes(), []
        for row, (a, b) in enumerate(zip(found.first[:-1].tolist(), found.first[1:].tolist())):
            text = None
            for first, last, share, template in self.matches(_shingles(codes[a:b])) if b - a > 1 else ():
                text = part["text"][row].as_py().encode() if text is None else text
                lead = len(text) - len(text.lstrip(LEAD))
                start, end = found.starts[a + first] - found.starts[a] + lead, found.ends[a + last + 1] - found.starts[a] + lead
                out.append((row, self.names[template], len(text[:start].decode()), len(text[:end].decode()), share))
        rows, names, starts, ends, shares = zip(*out) if out else ((), (), (), (), ())
        return {"doc_id": part["doc_id"].take(pa.array(rows, pa.int64())), "license": pa.array(names, pa.string()), "start": pa.array(starts, pa.int64()),
                "end": pa.array(ends, pa.int64()), "containment": pa.array(shares, pa.float64())}


def license_notices(docs: DataFrame, notices: dict[str, tuple[str, ...]] = NOTICES) -> DataFrame:
    """Every license notice in the documents as (doc_id, license, start, end, containment).

    Bounds are code points of the text. A document without a notice, a null or an empty
    text has no row. Overlapping matches are settled in favour of the fullest.
    """
    return over_texts(text_rows(docs), TemplateIndex.of(notices).columns, "doc_id long, license string, start long, end long, containment double")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in the documents table."""
    return license_notices(documents(spark, folder))

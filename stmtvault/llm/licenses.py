"""Licence notices inside documents: which licence, how much of its text, and where.

Templates are cut into runs of three words. Winnowing keeps the smallest hash of every few
neighbouring runs, and short templates keep all; these fingerprints form an inverted index. A document's runs are looked up
there, and each hit proposes a template and an alignment. The template is then aligned with the
words around it in a narrow band, where words may be changed, added or left out.

Words are lower-cased runs of ASCII letters, digits and non-ASCII characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stmtvault.llm.words import ALPHANUMERIC, Words, chunks, expand

RUN = 3
NEIGHBOURS = 3
BAND = 8
# Up to how many words a template is short.
SHORT = 20
DEFAULT_COVERAGE = 0.7

# Opening or customary notice of common licences.
TEMPLATES = {
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "MIT notice": "Released under the MIT License.",
    "MIT grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3.",
    "GPL header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0 notice": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "BSD grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "MPL-2.0 header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "ISC grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "All rights reserved": "All rights reserved.",
    "GPL-2.0 notice": "This work is licensed under the GNU General Public License, version 2.",
    "LGPL-3.0 notice": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "LGPL-2.1 notice": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "LGPL header": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "AGPL-3.0 notice": "This work is licensed under the GNU Affero General Public License, version 3.",
    "AGPL header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    "CC-BY-4.0 short notice": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0 short notice": "Licensed under CC BY-SA 4.0.",
    "CC-BY-ND-4.0 short notice": "Licensed under CC BY-ND 4.0.",
    "CC-BY-NC-SA-4.0 short notice": "Licensed under CC BY-NC-SA 4.0.",
    "CC-BY-NC-ND-4.0 short notice": "Licensed under CC BY-NC-ND 4.0.",
    "CC-BY-SA-4.0 notice": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC-BY-ND-4.0 notice": "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    "CC-BY-NC-4.0 long notice": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "CC-BY-NC-SA-4.0 notice": "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    "CC-BY-NC-ND-4.0 notice": "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    "CC0-1.0 notice": "Licensed under CC0 1.0 Universal.",
    "CC0-1.0 waiver": "has waived all copyright and related or neighboring rights to this work",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "EPL-2.0 header": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "EPL-1.0 header": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0",
    "EPL-2.0 notice": "Licensed under the Eclipse Public License, version 2.0.",
    "BSL-1.0 notice": "Distributed under the Boost Software License, Version 1.0.",
    "Zlib grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely",
}

SCHEMA = "doc_id long, license string, coverage double, first_word long, last_word long"


class LicenceIndex:
    """Winnowed fingerprints of templates: sorted hashes with the template and word position of each."""

    def __init__(self, templates: dict[str, str]):
        self.names = list(templates)
        words = Words(pa.array(list(templates.values()), pa.string()), ALPHANUMERIC, fold_case=True)
        hashes = words.hashes()
        self.words = np.split(hashes, words.first[1:-1])
        text, start, run = words.windows(hashes, RUN)
        kept = set()
        for t in range(len(self.names)):
            own = np.flatnonzero(text == t)
            neighbours = 1 if len(self.words[t]) <= SHORT else NEIGHBOURS
            for i in range(max(len(own) - neighbours + 1, 1)):
                near = own[i : i + neighbours]
                if len(near):
                    kept.add(int(near[run[near].argmin()]))
        rows = np.array(sorted(kept, key=lambda i: int(run[i])), dtype=np.int64)
        self.hashes, self.template, self.at = run[rows], text[rows], start[rows] - words.first[text[rows]]

    def candidates(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        """Distinct (text, template, where the template would begin) rows."""
        text, start, run = words.windows(hashes, RUN)
        low = np.searchsorted(self.hashes, run)
        sizes = np.searchsorted(self.hashes, run, side="right") - low
        row = expand(low, sizes)
        begin = np.repeat(start, sizes) - self.at[row]
        rows = np.stack([np.repeat(text, sizes), self.template[row], begin], axis=1)
        return np.unique(rows, axis=0)


def align(template: np.ndarray, words: np.ndarray, begin: np.ndarray, low: np.ndarray, high: np.ndarray, band: int = BAND) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Most template words found in order near `begin`, with the first and last word of that match.

    Each alignment may use the words from low to high, at most `band` places off the diagonal.
    A cell packs the number of matches, how near the match starts to the diagonal, its start, and
    its end counted backwards, so that more matches win, then the nearer start, then the earlier end.
    """
    field = (1 << 20) - 1
    off = np.arange(-band, band + 1)
    near = (band - np.abs(off)) << 40
    best = np.zeros((len(begin), len(off)), dtype=np.int64)
    base = begin - band
    for i, word in enumerate(template):
        at = begin[:, None] + i + off
        inside = (at >= low[:, None]) & (at < high[:, None])
        same = inside & (words[np.clip(at, 0, len(words) - 1)] == word)
        place = at - base[:, None]
        started = np.where(best == 0, near | place << 20, best & ~field)
        matched = np.where(same, started + (1 << 44) + field - place, 0)
        skipped = np.concatenate([best[:, 1:], np.zeros((len(best), 1), dtype=np.int64)], axis=1)
        best = np.maximum.accumulate(np.maximum(np.maximum(best, skipped), matched), axis=1)
    top = best.max(axis=1)
    return top >> 44, base + ((top >> 20) & field), base + field - (top & field)


def find_licences(docs: DataFrame, coverage: float = DEFAULT_COVERAGE, templates: dict[str, str] | None = None) -> DataFrame:
    """One row per notice found: doc_id, licence, matched share of the template, and the first and last matched word.

    Of overlapping matches in a document, the one with the most matched words is kept, then the
    one of the shorter template, then the tightest. Null and empty texts have none.
    """
    index = LicenceIndex(TEMPLATES if templates is None else templates)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            words = Words(part.column("text"), ALPHANUMERIC, fold_case=True)
            hashes = words.hashes()
            rows, found = index.candidates(words, hashes), []
            for t, template in enumerate(index.words):
                text, begin = rows[rows[:, 1] == t][:, 0], rows[rows[:, 1] == t][:, 2]
                # The narrow band keeps a changed short notice apart from an intact one beside it.
                for band in {BAND, min(BAND, (len(template) - 1) // 2)} if len(text) else ():
                    matches, first, last = align(template, hashes, begin, words.first[text], words.first[text + 1], band)
                    good = matches >= coverage * len(template)
                    found += zip(text[good].tolist(), (-matches[good]).tolist(), [len(template)] * int(good.sum()), (last - first)[good].tolist(), first[good].tolist(), last[good].tolist(), [t] * int(good.sum()))
            kept: list[tuple] = []
            taken = np.zeros(len(hashes), dtype=bool)
            for text, matches, _, _, first, last, t in sorted(found):
                if not taken[first : last + 1].any():
                    taken[first : last + 1] = True
                    kept.append((text, matches, first, last, t))
            text = np.array([k[0] for k in kept], dtype=np.int64)
            start = words.first[text] if len(kept) else text
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").take(pa.array(text)),
                    pa.array([index.names[k[4]] for k in kept], pa.string()),
                    pa.array([-k[1] / len(index.words[k[4]]) for k in kept], pa.float64()),
                    pa.array(np.array([k[2] for k in kept], dtype=np.int64) - start),
                    pa.array(np.array([k[3] for k in kept], dtype=np.int64) - start),
                ],
                names=["doc_id", "license", "coverage", "first_word", "last_word"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)

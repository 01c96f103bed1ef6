"""License notice detection using a positional index of each notice's rarest words.

The first pass computes the document frequency of each word in the notices. Every notice is then
indexed by its anchors, the few required words with the highest IDF, and their positions. The second
pass looks up postings for the anchors in each document, intersects them by relative position, and
checks only the remaining candidates for the notice's key phrases. No text is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetledger.llm.arrays import parent_row_indices, concat_ranges
from fleetledger.llm.tasks import (
    ComputedColumns,
    map_slices,
    share,
    with_computed_columns,
)
from fleetledger.llm.words import Vocabulary, WordSpans, tokenize_words


class LicenseNotice(NamedTuple):
    """Standard wording of a license. Phrases in braces are required; the rest raises the score."""

    label: str
    wording: str


class NoticeMatch(NamedTuple):
    """A matched notice. Word offsets `start` to `end` span its first through last key phrases."""

    label: str
    start: int
    end: int
    score: float


# Generic phrases that identify a license family.
LICENSE_FAMILIES = [
    LicenseNotice("cc-by", "{CC BY}"),
    LicenseNotice("gpl", "{General Public License}"),
    LicenseNotice("reserved", "{All rights reserved}"),
]

# Standard notices and opening sentences of public licenses, labelled by lowercase SPDX identifier.
NOTICES = [
    *LICENSE_FAMILIES,
    LicenseNotice(
        "agpl-3.0",
        "under the terms of the {GNU Affero General Public License} version 3",
    ),
    LicenseNotice("apache-2.0", "Licensed under the {Apache License}, Version {2.0}"),
    LicenseNotice("apache-2.0", "SPDX-{License-Identifier: Apache-2.0}"),
    LicenseNotice(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, "
        "{are permitted} provided that the following conditions are met",
    ),
    LicenseNotice("bsd-2-clause", "under the {BSD 2-Clause} License"),
    LicenseNotice("bsd-3-clause", "under the {BSD 3-Clause} License"),
    LicenseNotice(
        "bsl-1.0", "Distributed under the {Boost Software License}, Version 1.0"
    ),
    LicenseNotice("cc-by-4.0", "Licensed under {CC BY 4.0}"),
    LicenseNotice(
        "cc-by-4.0", "under a {Creative Commons Attribution 4.0} International License"
    ),
    LicenseNotice("cc-by-nc", "Licensed under {CC BY-NC} 4.0"),
    LicenseNotice(
        "cc-by-nc",
        "under a {Creative Commons Attribution-NonCommercial} 4.0 International",
    ),
    LicenseNotice("cc-by-nc-nd", "Licensed under {CC BY-NC-ND} 4.0"),
    LicenseNotice("cc-by-nc-sa", "Licensed under {CC BY-NC-SA} 4.0"),
    LicenseNotice("cc-by-nd", "Licensed under {CC BY-ND} 4.0"),
    LicenseNotice(
        "cc-by-nd",
        "under a {Creative Commons Attribution-NoDerivatives} 4.0 International",
    ),
    LicenseNotice("cc-by-sa", "Licensed under {CC BY-SA} 4.0"),
    LicenseNotice(
        "cc-by-sa",
        "under a {Creative Commons Attribution-ShareAlike} 4.0 International",
    ),
    LicenseNotice("cc0-1.0", "{CC0 1.0} Universal Public Domain Dedication"),
    LicenseNotice(
        "epl", "made available under the terms of the {Eclipse Public License}"
    ),
    LicenseNotice("gfdl", "under the terms of the {GNU Free Documentation License}"),
    LicenseNotice(
        "gpl-2.0", "licensed under the {GNU General Public License}, {version 2}"
    ),
    LicenseNotice(
        "gpl-2.0",
        "under the terms of the {GNU General Public License} as published by the Free Software "
        "Foundation; either {version 2} of the License",
    ),
    LicenseNotice(
        "gpl-3.0", "licensed under the {GNU General Public License}, {version 3}"
    ),
    LicenseNotice(
        "gpl-3.0",
        "under the terms of the {GNU General Public License} as published by the Free Software "
        "Foundation, either {version 3} of the License",
    ),
    LicenseNotice(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose "
        "{with or without fee} is hereby granted",
    ),
    LicenseNotice("lgpl", "under the terms of the {GNU Lesser General Public License}"),
    LicenseNotice("mit", "Released under the {MIT License}"),
    LicenseNotice("mit", "SPDX-{License-Identifier: MIT}"),
    LicenseNotice(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this "
        "software and {associated documentation files}",
    ),
    LicenseNotice(
        "mpl-2.0", "subject to the terms of the {Mozilla Public License}, v. {2.0}"
    ),
    LicenseNotice(
        "unlicense",
        "This is {free and unencumbered software} released into the public domain",
    ),
]

_NUM_ANCHORS = 3
_MATCH_SCHEMA = "struct<label: string, start: bigint, end: bigint, score: double>"
# Sentinel word id that holds the total document count.
_WILDCARD_WORD_ID = -1


def scan_licenses(
    docs: DataFrame, notices: Sequence[LicenseNotice] = tuple(NOTICES), drift: int = 2
) -> DataFrame:
    """Scan each row's `text` and add `n_words` and `licenses`, the matches sorted by position.

    Positions are zero-based offsets into the `tokenize_words` output. A notice matches wherever each
    key phrase appears verbatim, within `drift` words of its expected position relative to the first.
    `score` is the IDF-weighted fraction of the notice's words found around the match.

    Null text has no words. Duplicate rows are preserved and each count toward the IDF, which affects
    scores but never matches. Existing `n_words` and `licenses` columns are overwritten.
    """
    vocabulary = Vocabulary([notice.wording for notice in notices])
    index = NoticeIndex(notices, vocabulary, _compute_idf(docs, vocabulary), drift)
    broadcast_index = share(docs.sparkSession, index, "the licence index")

    def match_licenses(text: pa.Array) -> ComputedColumns:
        words = tokenize_words(text)
        return {
            "n_words": words.counts,
            "licenses": broadcast_index.value.matches(words),
        }

    return with_computed_columns(
        docs, f"n_words bigint, licenses array<{_MATCH_SCHEMA}>", match_licenses, "text"
    )


class NoticeIndex:
    """Index of (word id, position) postings for each notice's anchor words, rarest first."""

    def __init__(
        self,
        notices: Sequence[LicenseNotice],
        vocabulary: Vocabulary,
        idf: np.ndarray,
        drift: int,
    ):
        self._vocabulary = vocabulary
        self._idf = idf.tolist()
        self._drift = drift
        self._labels = [notice.label for notice in notices]
        self._wordings = vocabulary.spell([notice.wording for notice in notices])
        self._phrases = [self._key_phrases(notice) for notice in notices]
        postings = []
        for phrases in self._phrases:
            required = [
                (word_id, pos)
                for offset, phrase in phrases
                for pos, word_id in enumerate(phrase, offset)
            ]
            rarest_first = sorted(required, key=lambda posting: -idf[posting[0]])
            postings.append((rarest_first * _NUM_ANCHORS)[:_NUM_ANCHORS])
        self._words, self._places = (
            np.array(postings, np.int64).reshape(-1, _NUM_ANCHORS, 2).T
        )
        # Out-of-vocabulary words have id -1, which indexes the extra last entry.
        self._is_anchor = np.isin(np.arange(len(vocabulary) + 1), self._words)

    def matches(self, words: WordSpans) -> list[list[tuple]]:
        word_ids = self._vocabulary.numbers(words)
        matches_by_row = [set() for _ in words.counts]
        notice_ids, anchor_positions = self._candidates(word_ids)
        for notice_id, pos, row in zip(
            notice_ids.tolist(),
            anchor_positions.tolist(),
            words.texts_of(anchor_positions),
        ):
            row_start, row_end = words.bounds[row : row + 2].tolist()
            expected_start = pos - row_start - int(self._places[0, notice_id])
            matches_by_row[row].update(
                self._verify(notice_id, word_ids[row_start:row_end], expected_start)
            )
        return [
            sorted(map(tuple, row_matches), key=lambda match: (match[1], match))
            for row_matches in matches_by_row
        ]

    def _key_phrases(self, notice: LicenseNotice) -> list[tuple[int, list[int]]]:
        parts = self._vocabulary.spell(re.split("[{}]", notice.wording))
        phrases = [
            (sum(map(len, parts[:i])), parts[i]) for i in range(1, len(parts), 2)
        ]
        if not phrases or not all(words for _, words in phrases):
            raise ValueError(f"the notice of {notice.label} needs words in braces")
        return phrases

    def _candidates(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return notice ids and rarest-anchor positions where the other anchors are also in range."""
        positions = np.flatnonzero(self._is_anchor[word_ids])
        occurrences = np.sort((word_ids[positions] << 32) + positions)
        start, end = np.searchsorted(
            occurrences, [self._words[0] << 32, self._words[0] + 1 << 32]
        )
        notice_ids = parent_row_indices(end - start)
        anchor_positions = occurrences[concat_ranges(start, end - start)] & 0xFFFFFFFF
        for anchor_ids, offsets in zip(
            self._words[1:], self._places[1:] - self._places[0]
        ):
            expected = (
                (anchor_ids[notice_ids] << 32) + anchor_positions + offsets[notice_ids]
            )
            lower_bound = np.searchsorted(occurrences, expected - 2 * self._drift)
            has_anchor = lower_bound < np.searchsorted(
                occurrences, expected + 2 * self._drift, "right"
            )
            notice_ids = notice_ids[has_anchor]
            anchor_positions = anchor_positions[has_anchor]
        return notice_ids, anchor_positions

    def _verify(
        self, notice_id: int, word_ids: np.ndarray, expected_start: int
    ) -> Iterator[NoticeMatch]:
        """Yield matches of a notice that begins within `drift` words of `expected_start`."""
        wording = self._wordings[notice_id]
        phrases = self._phrases[notice_id]
        drift = self._drift
        window_start = max(expected_start - 2 * drift, 0)
        window = word_ids[
            window_start : expected_start + len(wording) + 2 * drift
        ].tolist()
        shifts = sorted(range(-drift, drift + 1), key=abs)

        def find_phrase(phrase: list[int], expected: int) -> list[int]:
            starts = (expected + shift for shift in shifts if expected + shift >= 0)
            return [
                start
                for start in starts
                if window[start : start + len(phrase)] == phrase
            ]

        for start in find_phrase(
            phrases[0][1], expected_start - window_start + phrases[0][0]
        ):
            notice_start = start - phrases[0][0]
            phrase_starts = [
                find_phrase(phrase, notice_start + offset) for offset, phrase in phrases
            ]
            if all(phrase_starts):
                nearby_ids = set(
                    window[
                        max(notice_start - drift, 0) : notice_start
                        + len(wording)
                        + drift
                    ]
                )
                weights = [self._idf[word_id] for word_id in wording]
                matched_weight = sum(
                    weight
                    for weight, word_id in zip(weights, wording)
                    if word_id in nearby_ids
                )
                end = phrase_starts[-1][0] + len(phrases[-1][1])
                yield NoticeMatch(
                    self._labels[notice_id],
                    window_start + start,
                    window_start + end,
                    matched_weight / sum(weights),
                )


def _compute_idf(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Compute the smoothed IDF of each vocabulary word across all documents."""
    broadcast_vocabulary = share(
        docs.sparkSession, vocabulary, "the licence vocabulary"
    )

    def count_docs_per_word(text: pa.Array) -> ComputedColumns:
        words = tokenize_words(text)
        word_ids = broadcast_vocabulary.value.numbers(words)
        known_positions = np.flatnonzero(word_ids >= 0)
        doc_word_ids = (
            np.unique(words.texts_of(known_positions) << 32 | word_ids[known_positions])
            & 0xFFFFFFFF
        )
        unique_ids, doc_counts = np.unique(doc_word_ids, return_counts=True)
        return {
            "word": np.append(unique_ids, _WILDCARD_WORD_ID),
            "n": np.append(doc_counts, len(text)),
        }

    partial_counts = map_slices(
        docs.select("text"), "word bigint, n bigint", count_docs_per_word
    )
    unique_ids, doc_counts = partial_counts.groupBy("word").sum("n").toArrow().columns
    doc_freq = np.zeros(len(vocabulary) + 1)
    doc_freq[unique_ids.to_numpy()] = doc_counts.to_numpy()
    return 1 + np.log((1 + doc_freq[_WILDCARD_WORD_ID]) / (1 + doc_freq[:-1]))

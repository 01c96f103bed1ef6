"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Detectors run on both the raw text and its deobfuscated form. Matches in the deobfuscated form are
mapped back to source offsets, so "ann [at] example [dot] org" is masked in full. Rows are
processed within their partition, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.arrays import sizes_to_offsets, list_sizes, parent_row_indices
from fleetledger.llm.deobfuscation import (
    PREFILTER_PATTERN,
    Transducer,
    normalise_batch,
    normalise,
    standard_transducers,
)
from fleetledger.llm.tasks import ComputedColumns, with_computed_columns

_SPAN_SCHEMA = "struct<kind: string, start: bigint, end: bigint, disguised: boolean>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    disguised: bool


@dataclass(frozen=True)
class Detector:
    """Finds the leftmost non-overlapping matches of a pattern, dropping any that fail validation.

    `cue` is a prefilter in RE2 syntax. It must match every text that contains a valid match.
    """

    pattern: regex.Pattern
    is_valid: Callable[[str], bool] = bool
    needs: str = ""
    cue: str = ""

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        matches = self.pattern.finditer(text) if self.needs in text else ()
        return (match.span() for match in matches if self.is_valid(match[0]))


def _extract_digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) < 3 or len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


# A match can only begin at the start of a run of its leading characters, or at the end of the
# previous match. Anchoring there finds the same matches and keeps time linear in the run length.
_EMAIL_LOCAL_CHAR_PATTERN = "[A-Za-z0-9._%+-]"
DETECTORS = {
    "email": Detector(
        regex.compile(
            rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR_PATTERN})){_EMAIL_LOCAL_CHAR_PATTERN}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
        ),
        needs="@",
        cue=r"@[A-Za-z0-9-]+\.",
    ),
    "ip": Detector(
        regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        _is_ip,
        cue=r"[0-9](?:\.[0-9]+){3}",
    ),
    "card": Detector(
        regex.compile(r"[0-9]++(?:[ -][0-9]++)*+"),
        _is_card,
        cue=r"[0-9](?:[ -]?[0-9]){12}",
    ),
    "phone": Detector(
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        _is_phone,
        cue=r"\+[0-9][ ().0-9-]{8}",
    ),
}
_DETECTOR_PREFILTER_PATTERN = "|".join(detector.cue for detector in DETECTORS.values())


def redact(docs: DataFrame) -> DataFrame:
    """Add `pii_spans` and `redacted_text` columns, computed from each row's full `text`.

    Spans are end-exclusive code point ranges, ordered by kind as in `DETECTORS`, then by start.
    They may overlap; `redacted_text` replaces each overlapping group with one placeholder such as
    `[EMAIL]`, named after the earliest span. Null text has no spans and stays null. Rows are
    processed independently, so duplicates are preserved. Existing columns with either output name
    are overwritten.
    """
    transducers = standard_transducers()
    kind_order = {kind: i for i, kind in enumerate(DETECTORS)}

    def redact_batch(text: pa.Array) -> ComputedColumns:
        spans_by_row = [[] for _ in range(len(text))]
        for row, offset, line, line_transducers in _iter_candidate_lines(
            text, transducers
        ):
            line_spans = find_spans(line, line_transducers)
            spans_by_row[row] += (
                s._replace(start=offset + s.start, end=offset + s.end)
                for s in line_spans
            )
        return {
            "pii_spans": [
                sorted(map(tuple, spans), key=lambda s: kind_order[s[0]])
                for spans in spans_by_row
            ],
            "redacted_text": [
                mask(t.as_py(), spans) if spans else None
                for t, spans in zip(text, spans_by_row)
            ],
        }

    schema = f"pii_spans array<{_SPAN_SCHEMA}>, redacted_text string"
    annotated = with_computed_columns(
        docs, schema, redact_batch, F.make_valid_utf8("text")
    )
    return annotated.withColumn("redacted_text", F.coalesce("redacted_text", "text"))


def _iter_candidate_lines(
    text: pa.Array, transducers: Sequence[Transducer]
) -> Iterator[tuple[int, int, str, list[Transducer]]]:
    """Yield (row index, start offset, line, transducers) for each line that may contain PII.

    Matches never span lines. Only transducers that can affect the normalised line are included.
    """
    lines_by_row = pc.split_pattern(text, "\n")
    lines = lines_by_row.flatten()
    n_lines = list_sizes(lines_by_row)
    candidate_idx = np.flatnonzero(pc.match_substring_regex(lines, PREFILTER_PATTERN))
    raw = lines.take(candidate_idx)
    normalised, transducer_flags = normalise_batch(raw, transducers)
    may_match = np.logical_or(
        *(
            pc.match_substring_regex(form, _DETECTOR_PREFILTER_PATTERN)
            for form in (raw, normalised)
        )
    )
    candidate_idx = candidate_idx[may_match]
    line_transducers = (
        list(compress(transducers, flags)) for flags in transducer_flags[may_match]
    )
    rows = parent_row_indices(n_lines)[candidate_idx]
    starts = sizes_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    offsets_in_row = starts[candidate_idx] - starts[sizes_to_offsets(n_lines)[rows]]
    return zip(
        rows.tolist(),
        offsets_in_row.tolist(),
        lines.take(candidate_idx).to_pylist(),
        line_transducers,
    )


def find_spans(text: str, transducers: Sequence[Transducer]) -> list[Span]:
    """Return the PII spans in the raw text, plus those detected only after deobfuscation."""
    normalised = normalise(text, transducers)
    spans = []
    for kind, detector in DETECTORS.items():
        raw_spans, deobfuscated_spans = set(detector.spans(text)), set()
        if normalised.text != text:
            deobfuscated_spans = {
                normalised.source_span(*span)
                for span in detector.spans(normalised.text)
            }
        spans += (
            Span(kind, *span, span not in raw_spans)
            for span in sorted(raw_spans | deobfuscated_spans)
        )
    return spans


def mask(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]

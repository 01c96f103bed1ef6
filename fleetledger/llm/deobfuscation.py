"""Deobfuscate addresses and numbers while tracking character offsets into the source text.

A pipeline of transducers rewrites the text. Each returns an `Alignment` with its output, so a span
of the final output can be mapped back to the source.

Transducers are expensive to run, so each has a `cue`: a looser RE2 prefilter pattern that Arrow
evaluates on a batch of texts. It must match every text in which the transducer replaces anything.
"""

from __future__ import annotations

import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cache
from html import unescape
from typing import Protocol
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# Cyrillic and Greek homoglyphs mapped to their Latin equivalents.
LOOKALIKES = {
    "аеіјорсѕухһԁ": "aeijopcsyxhd",
    "АВЕІЈКМНОРСЅТХ": "ABEIJKMHOPCSTX",
    "αικνορυ": "aikvopu",
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "ABEZHIKMNOPTYX",
}

# The digits from 0 to 9 in English, German, French and Spanish.
DIGIT_NAMES = [
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
]

_DIGIT_BY_NAME = {
    name: str(digit)
    for names in DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_DIGIT_BY_NAME["oh"] = "0"
_REPEAT_COUNTS = {"double": 2, "triple": 3}
_DIGIT_NAME_PATTERN = "|".join(_DIGIT_BY_NAME)
_SPELLED_DIGIT_PATTERN = rf"(?:(?:double|triple) )?(?:{_DIGIT_NAME_PATTERN})"
_SEPARATOR_PATTERN = "(?:[ .-]|, )"

_OPEN, _CLOSE = r"[\[({<] ?", r" ?[\])}>]"
_AT_PATTERN = rf"{_OPEN}(?:at|@|ät|arobase|arroba){_CLOSE}|_at_"
_DOT_PATTERN = rf"{_OPEN}(?:dot|\.|punkt|point|punto){_CLOSE}|_dot_"
_TLD_PATTERN = r"(?-i:com|edu|gov|net|org)\b"
# HTML character references, and the two URL escapes used to obfuscate an address.
_ESCAPE_PATTERN = r"&(?:#[0-9]{1,7}|#x[0-9a-f]{1,6}|commat|period|plus|hyphen|lowbar|nbsp|shy);|%40|%2e"
_DOMAIN_LABEL_PATTERN = r"[a-z0-9-]{1,63}"
_NON_LATIN_PATTERN = regex.compile(r"[^\x00-\x7FÀ-ž]+")

# RE2 pattern that matches every text containing a detectable identifier, obfuscated or not.
PREFILTER_PATTERN = (
    rf"(?i)[0-9@\x{{370}}-\x{{10FFFF}}]|{_AT_PATTERN}|{_DOT_PATTERN}| dot | at [a-z-]+\.[a-z]"
    + (
        rf"|(?:{_DIGIT_NAME_PATTERN})[ ,.\xA0-]+{_SPELLED_DIGIT_PATTERN}|[\xA0\xAA\xAD\xB2\xB3\xB9\xBA\x{{2B0}}-\x{{2FF}}]"
        rf"|{_ESCAPE_PATTERN}| \. {_TLD_PATTERN}"
    )
)


@dataclass
class Alignment:
    """Maps output span `starts[i]:ends[i]` to input span `sources[i]`. Other characters map 1:1."""

    starts: list[int] = field(default_factory=list)
    ends: list[int] = field(default_factory=list)
    sources: list[tuple[int, int]] = field(default_factory=list)

    def back(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty output span back to its input span."""
        return self._origin(start)[0], self._origin(end - 1)[1]

    def _origin(self, offset: int) -> tuple[int, int]:
        edit_index = bisect_right(self.starts, offset) - 1
        if edit_index >= 0:
            if offset < self.ends[edit_index]:
                return self.sources[edit_index]
            offset += self.sources[edit_index][1] - self.ends[edit_index]
        return offset, offset + 1


class Transducer(Protocol):
    cue: str

    def __call__(self, text: str) -> tuple[str, Alignment]: ...


@dataclass(frozen=True)
class Translate:
    """Translates characters one-to-one, leaving ASCII and accented Latin letters unchanged."""

    table: dict[int, int]
    cue: str = _NON_LATIN_PATTERN.pattern

    def __call__(self, text: str) -> tuple[str, Alignment]:
        return (
            _NON_LATIN_PATTERN.sub(lambda match: match[0].translate(self.table), text),
            Alignment(),
        )


class Rewrite:
    """Replaces each case-insensitive match of a pattern with a string or a callback's result."""

    def __init__(
        self, pattern: str, output: str | Callable[[regex.Match], str], cue: str = ""
    ):
        self._pattern = regex.compile(pattern, regex.IGNORECASE)
        self._output = output
        self.cue = cue

    def __call__(self, text: str) -> tuple[str, Alignment]:
        parts = []
        alignment = Alignment()
        input_offset = 0
        output_offset = 0
        for match in self._pattern.finditer(text):
            replacement = (
                self._output if isinstance(self._output, str) else self._output(match)
            )
            parts += text[input_offset : match.start()], replacement
            output_offset += match.start() - input_offset
            alignment.starts.append(output_offset)
            output_offset = output_offset + len(replacement)
            input_offset = match.end()
            alignment.ends.append(output_offset)
            alignment.sources.append(match.span())
        return "".join(parts) + text[input_offset:], alignment


@dataclass(frozen=True)
class NormalisedText:
    text: str
    alignments: list[Alignment]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        for alignment in reversed(self.alignments):
            start, end = alignment.back(start, end)
        return start, end


def normalise(text: str, transducers: Sequence[Transducer]) -> NormalisedText:
    alignments = []
    for transducer in transducers:
        text, alignment = transducer(text)
        alignments.append(alignment)
    return NormalisedText(text, alignments)


def normalise_batch(
    texts: pa.Array, transducers: Sequence[Transducer]
) -> tuple[pa.Array, np.ndarray]:
    """Return the normalised texts and a per-text mask of the transducers whose `cue` matched."""
    applied_mask = np.zeros((len(texts), len(transducers)), bool)
    for step, transducer in enumerate(transducers):
        matches_cue = pc.match_substring_regex(texts, transducer.cue)
        if outputs := [
            transducer(text)[0] for text in texts.filter(matches_cue).to_pylist()
        ]:
            texts = pc.replace_with_mask(
                texts, matches_cue, pa.array(outputs, texts.type)
            )
            applied_mask[:, step] = matches_cue
    return texts, applied_mask


@cache
def standard_transducers() -> tuple[Transducer, ...]:
    """Return the default deobfuscation pipeline.

    In order, it handles escapes, invisible characters, homoglyphs, "at", "dot", spelled-out digits
    and "plus".

    Words that also occur in ordinary prose are only rewritten in context. A bare "at" must precede
    an obfuscated dot, follow a word resembling an email local part, or be uppercase in lowercase
    text. A spelled-out digit must be next to another digit, and a dot surrounded by spaces must
    precede a common top-level domain.
    """
    return (
        Rewrite(
            _ESCAPE_PATTERN, _unescape_match, _make_case_insensitive(_ESCAPE_PATTERN)
        ),
        Rewrite(r"\p{Cf}+", "", _NON_LATIN_PATTERN.pattern),
        Translate(_build_homoglyph_table()),
        Rewrite(
            rf" ?(?:{_AT_PATTERN}) ?| @ "
            rf"| at (?!(?:the|a) )(?={_DOMAIN_LABEL_PATTERN}(?: ?(?:{_DOT_PATTERN})| dot | \. {_TLD_PATTERN}))"
            rf"|(?-i: AT (?<=[a-z] AT )(?={_DOMAIN_LABEL_PATTERN}\.[a-z]))"
            rf"| at (?<=(?:[a-z][._][a-z0-9]{{1,64}}|[a-z][0-9]{{1,9}}) at )(?={_DOMAIN_LABEL_PATTERN}\.[a-z])",
            "@",
            _make_case_insensitive(
                rf"{_AT_PATTERN}| @ | at [^ ]+(?:\.[^ ]| ?(?:{_DOT_PATTERN})| dot | \. )"
            ),
        ),
        Rewrite(
            rf" ?(?:{_DOT_PATTERN}) ?| dot (?<=\w dot )(?=\w)| \. (?={_TLD_PATTERN})",
            ".",
            rf"{_make_case_insensitive(_DOT_PATTERN + '| dot ')}| \. {_TLD_PATTERN}",
        ),
        Rewrite(
            rf"\b{_SPELLED_DIGIT_PATTERN}(?:{_SEPARATOR_PATTERN}(?:[0-9]{{1,9}}{_SEPARATOR_PATTERN}){{0,9}}{_SPELLED_DIGIT_PATTERN}\b)+"
            rf"|(?<=[0-9][ .-]){_SPELLED_DIGIT_PATTERN}(?=[ .-][0-9])",
            _words_to_digits,
            _make_case_insensitive(
                rf"(?:^|\W)(?:{_DIGIT_NAME_PATTERN}){_SEPARATOR_PATTERN}(?:[0-9]|{_SPELLED_DIGIT_PATTERN}(?:\W|$))"
            ),
        ),
        Rewrite(r"\bplus ?(?=[0-9])", "+", _make_case_insensitive("plus ?[0-9]")),
    )


def _make_case_insensitive(cue: str) -> str:
    """Make `cue` case-insensitive as in `regex`, which unlike RE2 matches U+0130 as "i"."""
    return f"(?i:{cue.replace('i', '[iİ]')})"


def _unescape_match(match: regex.Match) -> str:
    return unescape(unquote(match[0].lower()))


def _words_to_digits(match: regex.Match) -> str:
    digits, repeat_count = [], 1
    for word in regex.findall(r"\w+|\.", match[0].casefold()):
        if word in _REPEAT_COUNTS:
            repeat_count = _REPEAT_COUNTS[word]
        else:
            digits.append(_DIGIT_BY_NAME.get(word, word) * repeat_count)
            repeat_count = 1
    return "".join(digits)


def _build_homoglyph_table() -> dict[int, int]:
    """Map compatibility forms, digits, dashes and homoglyphs to single ASCII characters."""
    table = {}
    for char in map(chr, range(0xA0, 0x20000)):
        normalised = unicodedata.normalize("NFKC", char)
        if char.isdecimal():
            normalised = str(unicodedata.decimal(char))
        elif unicodedata.category(char) == "Pd":
            normalised = "-"
        if len(normalised) == 1 and normalised.isascii():
            table[ord(char)] = ord(normalised)
    for homoglyphs, latin in LOOKALIKES.items():
        table |= str.maketrans(homoglyphs, latin)
    return table

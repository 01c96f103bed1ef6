"""Normalize the manually entered text used to match leads, cars and clients."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetledger.functions.columns import ColumnOrName, as_column

# Cyrillic letters used on license plates, and their Latin homoglyphs.
_CYRILLIC_LETTERS = "АВЕКМНОРСТУХ"
_LATIN_LETTERS = "ABEKMHOPCTYX"

_WILDCARD = "?"


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null, without trimming."""
    return F.nullif(as_column(text), F.lit(""))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or only ASCII whitespace."""
    text = as_column(text)
    # Whitespace sorts before "!", so the comparison short-circuits the regex for most long strings.
    return text.isNull() | ((text < "!") & ~text.rlike(r"\S"))


def trim_and_lower(text: ColumnOrName) -> Column:
    """Trim spaces and lowercase the text, returning null if the result is empty."""
    return null_if_empty(F.lower(F.trim(text)))


def digits(text: ColumnOrName) -> Column:
    """Extract the ASCII digits, returning null if there are none."""
    return null_if_empty(F.regexp_replace(text, "[^0-9]", ""))


def normalize_alphanumeric(text: ColumnOrName) -> Column:
    """Extract the ASCII letters and digits in uppercase, returning null if there are none."""
    return null_if_empty(F.upper(F.regexp_replace(text, "[^A-Za-z0-9]", "")))


def latin_code(text: ColumnOrName) -> Column:
    """Normalize a plate or license number, mapping Cyrillic homoglyphs to Latin letters."""
    homoglyphs = _CYRILLIC_LETTERS + _CYRILLIC_LETTERS.lower()
    return normalize_alphanumeric(F.translate(text, homoglyphs, _LATIN_LETTERS * 2))


def one_edit_patterns(text: ColumnOrName) -> Column:
    """Generate every pattern formed by inserting a wildcard or replacing one character with it.

    Two wildcard-free strings share a pattern if and only if their Levenshtein distance is at most
    one. This turns fuzzy matching into an equi-join in which the number of distinct strings per
    join key is at most the alphabet size plus one.
    """
    text = as_column(text)

    def build_pattern(index: Column) -> Column:
        return F.overlay(text, F.lit(_WILDCARD), F.shiftright(index, 1) + 1, index % 2)

    return F.transform(F.sequence(F.lit(0), F.length(text) * 2), build_pattern)


def name_key(name: ColumnOrName) -> Column:
    """Build a name match key that ignores case, word order and hyphenated surname suffixes."""
    base_name = F.regexp_replace(F.lower(name), r"-\p{L}+", "")
    tokens = F.regexp_extract_all(base_name, F.lit(r"[\p{L}\p{N}]+"), 0)
    return null_if_empty(F.array_join(F.sort_array(tokens), " "))


def edit_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Levenshtein similarity from 0 to 1 (equal), or null if either input is null."""
    return 1 - F.try_divide(
        F.levenshtein(left, right), F.greatest(F.length(left), F.length(right))
    )

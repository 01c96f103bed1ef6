from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from fleetledger.functions import text, times
from fleetledger.functions.values import quoted_rate, try_parse_as
from fleetledger.schema import MONEY, TIME
from tests.support import at, create_df


def apply_column_function(spark, function, values, data_type="string"):
    df = create_df(spark, {"value": data_type}, [(value,) for value in values])
    return dict(df.select("value", function(F.col("value"))).collect())


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (
            "int",
            {
                "2021": 2021,
                "2021.9": 2021,
                "-3.9": -3,
                "3000000000": None,
                "": None,
                "1.2.3": None,
            },
        ),
        (
            "bigint",
            {
                "9223372036854775807": 2**63 - 1,
                "1.5E3": 1500,
                "7\n": None,
                "1e999": None,
            },
        ),
        (
            MONEY,
            {
                "2500.5": Decimal("2500.5"),
                "NaN": None,
                "1" + "0" * 32: None,
                None: None,
            },
        ),
        ("date", {"-1": date(1969, 12, 31), "0": date(1970, 1, 1), "soon": None}),
        (
            TIME,
            {
                "1741487400.9": at("2025-03-09 02:30"),
                "253402300800": None,
                "9" * 18: None,
            },
        ),
    ],
)
def test_try_parse_as_returns_typed_value_or_null(spark, kind, expected):
    assert (
        apply_column_function(spark, lambda value: try_parse_as(value, kind), expected)
        == expected
    )


def test_quoted_rates(spark):
    valid = {
        "2500": 2500,
        "2 500": 2500,
        "2\xa0500,50": Decimal("2500.5"),
        "25 / Day": 25,
    }
    invalid = dict.fromkeys(
        ["", "by agreement", "5/day/day", "1.1234567", "1" * 13, "-5", "5."]
    )
    assert apply_column_function(spark, quoted_rate, valid | invalid) == valid | invalid


def test_seconds_between_rounds_half_up_or_floors(spark):
    start = times.timestamp_lit(at("2025-03-09 02:00:00"))
    end_times = [
        at(f"2025-03-09 {time}")
        for time in ("02:00:02.4", "02:00:02.5", "01:59:59.9", "04:00")
    ]
    rounded = apply_column_function(
        spark, lambda end: times.rounded_seconds_between(start, end), end_times, TIME
    )
    floored = apply_column_function(
        spark, lambda end: times.floor_seconds_between(start, end), end_times, TIME
    )
    assert [rounded[end] for end in end_times] == [2, 3, 0, 7200]
    assert [floored[end] for end in end_times] == [2, 2, -1, 7200]


def test_only_ascii_whitespace_is_blank(spark):
    expected = {
        None: True,
        "": True,
        " \t\r\n\x0b\f": True,
        "\xa0": False,
        " {} ": False,
    }
    assert apply_column_function(spark, text.is_blank, expected) == expected


def test_normalizes_plates_and_names(spark):
    plates = {"ab 12-кх": "AB12KX", "АВ12KX": "AB12KX", "ß-é": None, None: None}
    assert apply_column_function(spark, text.latin_code, plates) == plates
    # These names are synthetic.
    names = {
        "Ana LO": "ana lo",
        " lo\xa0Ana": "ana lo",
        "Ana Lo-Ek": "ana lo",
        "?": None,
    }
    assert apply_column_function(spark, text.name_key, names) == names


def test_strings_share_a_pattern_iff_within_edit_distance_one(spark):
    words = [
        "".join(letters)
        for size in range(1, 5)
        for letters in product("AB", repeat=size)
    ]
    patterns = apply_column_function(spark, text.one_edit_patterns, words)

    def generate_edits(word):
        splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        return {
            prefix + char + suffix[skip:]
            for prefix, suffix in splits
            for char in ("", "A", "B")
            for skip in (0, 1)
        }

    for left, right in product(words, words):
        assert bool(set(patterns[left]) & set(patterns[right])) == (
            right in generate_edits(left)
        )

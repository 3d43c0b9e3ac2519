"""Test column expressions on deliberately malformed input."""

from __future__ import annotations

import itertools
import math
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from lodgeline.functions import dates, numbers, text
from lodgeline.sources.tables import create_small_dataframe
from tests import by_hand


def results(spark, column_fn, values, data_type="string") -> list:
    df = create_small_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def generate_string_mutations(valid: str) -> list[str]:
    """Return variants of the string with up to two character substitutions, one insertion, or a truncation."""
    characters = "069-+ T:.Z\n٣"
    mutations = {valid[:end] for end in range(len(valid) + 1)}
    mutations |= {
        valid[:i] + char + valid[i:]
        for i in range(len(valid) + 1)
        for char in characters
    }
    for i, j in itertools.combinations(range(len(valid)), 2):
        for char_i, char_j in itertools.product(
            characters + valid[i], characters + valid[j]
        ):
            mutations.add(
                valid[:i] + char_i + valid[i + 1 : j] + char_j + valid[j + 1 :]
            )
    return sorted(mutations)


def test_date_parsing_is_strict(spark):
    texts = [
        *generate_string_mutations("2024-02-29"),
        *generate_string_mutations("0001-10-01"),
        None,
    ]
    assert results(spark, dates.parse_date, texts) == [
        by_hand.parse_date(value) for value in texts
    ]


def test_timestamp_parsing_is_strict(spark):
    texts = [
        *generate_string_mutations("2000-02-29T24:59:50.12345"),
        *generate_string_mutations("0001-01-01T00:00:00"),
        None,
    ]
    assert results(spark, dates.parse_timestamp, texts) == [
        by_hand.parse_timestamp(value) for value in texts
    ]


def test_parses_day_first_and_compact_date_formats(spark):
    texts = [
        "29/02/2024",
        "20240229",
        "29/02/2023",
        "1/2/2024",
        "00000101",
        "2024-02-29",
    ]
    leap_day = date(2024, 2, 29)
    assert results(spark, dates.parse_day_first_date, texts) == [
        leap_day,
        None,
        None,
        None,
        None,
        None,
    ]
    assert results(spark, dates.parse_compact_date, texts) == [
        None,
        leap_day,
        None,
        None,
        None,
        None,
    ]


def test_hours_between_ignores_daylight_saving(spark, as_if_large):
    end = dates.timestamp_ntz_literal(datetime(2025, 10, 5, 4))
    starts = ["2025-10-05T01:00:00", "2025-10-05T02:30:00", "2025-10-06T04:00:00"]
    assert results(
        spark,
        lambda start: dates.hours_between(dates.parse_timestamp(start), end),
        starts,
    ) == [3, 1.5, -24]


def test_label_key_normalises_case_and_whitespace(spark):
    labels = [
        "  Under  Assessment\n",
        "ÉBREL-on-Vâne",
        "a\u3000\u0085b",
        "ΟΔΟΣ İ",
        " \t",
        "",
        None,
    ]
    keys = [
        "under assessment",
        "ébrel-on-vâne",
        "a b",
        "ΟΔΟΣ İ".lower(),
        None,
        None,
        None,
    ]
    assert results(spark, text.label_key, labels) == keys
    assert results(spark, text.label_key, keys) == keys


def test_blank_and_null_handling(spark):
    values = [None, "", " \n", " a\nb "]
    assert results(spark, text.is_blank, values) == [False, True, True, False]
    assert results(spark, text.has_text, values) == [False, False, False, True]
    assert results(spark, text.stripped, values) == [None, None, None, "a\nb"]


def test_parses_boolean_flags(spark):
    flags = ["Y", "N", " y ", "n\n", "Yes", "Y N", "", None]
    assert results(spark, text.parse_flag, flags) == [
        True,
        False,
        True,
        False,
        None,
        None,
        None,
        None,
    ]


def test_to_cents_rounds_half_away_from_zero(spark):
    amounts = [0.125, -0.125, 1e16, math.nan, math.inf]
    assert results(spark, numbers.to_cents, amounts, "double") == [
        Decimal("0.13"),
        Decimal("-0.13"),
        None,
        None,
        None,
    ]


def test_to_whole_accepts_only_integers_in_bigint_range(spark):
    amounts = [-3.0, 1.5, -(2.0**63), 2.0**63, math.nan, -math.inf]
    assert results(spark, numbers.to_whole, amounts, "double") == [
        -3,
        None,
        -(2**63),
        None,
        None,
        None,
    ]

import random
import re
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from airtally.functions import labels, shares, text, times
from tests.builders import make_df, rows, source, stretch, make_tuning_event


def evaluate(spark, data_type, inputs, expression):
    """Evaluate the expression with the inputs as column ``x`` and return the results in input order."""
    indexed_df = make_df(spark, f"place int, x {data_type}", enumerate(inputs))
    return [value for _, value in rows(indexed_df.select("place", expression))]


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def test_tuned_seconds_counts_second_boundaries(spark):
    events = [
        stretch(0.9, 2.1),
        stretch(0.1, 0.9),
        stretch(5, 2),
        make_tuning_event(ad_tuning_evnt_end_ts=None),
    ]
    seconds_df = source(spark, "tuning_events", events).select(shares.tuned_seconds())
    assert rows(seconds_df) == [(None,), (-3,), (0,), (2,)]


def test_share_matches_decimal_division(spark):
    rng = random.Random(1)
    pairs = [
        (1, 128),
        (-1, 128),
        (1, -128),
        (1, 2_000_000),
        (2, 3),
        (10**11, 1),
        (7, -(2**31)),
        (0, -5),
    ]
    pairs += [
        (rng.randint(-500, 500), rng.choice([-1, 1]) * rng.randint(1, 999))
        for _ in range(500)
    ]
    share = shares.millionths_to_share(
        shares.share_millionths(F.col("seconds"), F.col("length"))
    )
    for seconds, length, actual in rows(
        make_df(spark, "seconds long, length int", pairs).select("*", share)
    ):
        assert actual == (Decimal(seconds) / length).quantize(
            Decimal("0.000001"), ROUND_HALF_UP
        )


def test_share_is_null_or_raises_for_invalid_spot_length(spark):
    assert evaluate(
        spark, "int", [0, None], shares.share_millionths(F.lit(5), F.col("x"))
    ) == [None, None]
    with pytest.raises(PySparkException, match="spot length of 0"):
        evaluate(
            spark,
            "int",
            [0],
            shares.share_millionths(F.lit(5), F.col("x"), fail_on_zero=True),
        )


def test_extracts_tokens_from_typical_advertiser_text(spark):
    ids = ["(Zed_123)", "Zed_123__", "Zed 12!\n", "#77", "", None]
    assert evaluate(spark, "string", ids, text.last_piece("x")) == [
        "123",
        None,
        "12!",
        "77",
        None,
        None,
    ]
    names = ["Zed-123&", "Zed-123", "Zed & Co-5&", "AT&T&x 9&"]
    assert evaluate(spark, "string", names, text.ampersand_piece("x")) == [
        "123&",
        None,
        "5&",
        "AT&T&",
    ]


def test_token_extraction_matches_reference_implementation(spark):
    def is_non_alphanumeric(character):
        return not (character.isascii() and character.isalnum())

    def extract_last_token(value):
        value = value[1:] if value and is_non_alphanumeric(value[0]) else value
        value = value[:-1] if value and is_non_alphanumeric(value[-1]) else value
        return re.split("[ _-]", value)[-1] or None

    def extract_ampersand_token(value):
        rest, cleaned = (
            value[1:] if value and is_non_alphanumeric(value[0]) else value
        ), ""
        while rest:
            cleaned, rest = (
                (cleaned, rest[2:])
                if is_non_alphanumeric(rest[0]) and rest[1:2] == "&"
                else (cleaned + rest[0], rest[1:])
            )
        tokens = [token for token in re.split("[ _-]", cleaned) if "&" in token[1:]]
        return tokens[0][: tokens[0].rindex("&") + 1] if tokens else None

    rng = random.Random(2)
    inputs = [
        "".join(rng.choices("a1&& _-(\né😀", k=rng.randint(0, 7))) for _ in range(3000)
    ]
    assert evaluate(spark, "string", inputs, text.last_piece("x")) == list(
        map(extract_last_token, inputs)
    )
    assert evaluate(spark, "string", inputs, text.ampersand_piece("x")) == list(
        map(extract_ampersand_token, inputs)
    )


def test_contains_ignore_case_matches_uppercase_comparison(spark):
    inputs = ["a #site b", "#SiTe", "\n#ſıte", "#sİte", "# site", "site", "#ßite", ""]
    actual = evaluate(spark, "string", inputs, text.contains_ignore_case("x", "#SITE"))
    assert actual == ["#SITE" in value.upper() for value in inputs]


def test_parse_digits_accepts_only_ascii_digits(spark):
    valid = ["007", "9" * 38]
    invalid = ["9" * 39, "12a", " 12", "-1", "1.0", "1e3", "12\n", "١٢", "", None]
    numbers = evaluate(spark, "string", valid + invalid, text.parse_digits("x"))
    assert numbers == [7, int("9" * 38)] + [None] * len(invalid)


def test_long_text_is_truncated_by_character_count_or_raises(spark):
    assert evaluate(
        spark, "string", ["é😀cd", "ab", None], text.truncate_to_width("x", 3)
    ) == ["é😀c", "ab", None]
    with pytest.raises(PySparkException, match="longer than 3"):
        evaluate(
            spark,
            "string",
            ["abcd"],
            text.truncate_to_width("x", 3, fail_if_longer=True),
        )


def test_timestamp_functions_use_utc(spark):
    # The first timestamp's UTC wall-clock time falls in the session time zone's spring DST gap.
    timestamps = [
        utc(2024, 3, 10, 2, 30, 0, 900000),
        utc(1969, 12, 31, 23, 59, 59, 500000),
        utc(2024, 1, 8),
        None,
    ]

    def apply_expr(expression):
        return evaluate(spark, "timestamp", timestamps, expression)

    assert apply_expr(times.format_utc("x")) == [
        "2024-03-10 02:30:00",
        "1969-12-31 23:59:59",
        "2024-01-08 00:00:00",
        None,
    ]
    assert apply_expr(times.utc_date("x")) == [
        date(2024, 3, 10),
        date(1969, 12, 31),
        date(2024, 1, 8),
        None,
    ]
    assert apply_expr(times.utc_week("x")) == [
        date(2024, 3, 4),
        date(1969, 12, 29),
        date(2024, 1, 8),
        None,
    ]
    assert apply_expr(times.quarter_of_day("x")) == [0, 3, 0, None]
    assert (
        apply_expr(times.shift_timestamp("x", times.DAY))[0]
        == timestamps[0] + times.DAY
    )


def test_labels_skip_rules_that_evaluate_to_null(spark):
    rules = {"big": F.col("x") > 5, "even": F.col("x") % 2 == 0}
    numbers = [8, 2, 1, None]
    assert evaluate(
        spark, "int", numbers, labels.first_matching_label(rules, "other")
    ) == ["big", "even", "other", "other"]
    assert evaluate(spark, "int", numbers, labels.all_matching_labels(rules)) == [
        "big,even",
        "even",
        None,
        None,
    ]

"""Tests for the row-level cleaning rules."""

import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundcast import schemas
from fundcast.functions.cleaning import hours_between, parse_int_or_null
from fundcast.operators.preparation import (
    fill_missing,
    prepare_finished,
    prepare_pending,
)
from fundcast.operators.validation import with_validation_errors
from fundcast.sources.tables import create_small_dataframe
from tests.comparing import assert_same_rows
from tests.samples import SECONDS_PER_DAY, LAUNCH_TIMESTAMP, prepared, raw, score, table

VALID_NUMBERS = {
    "5000.0": 5000,
    "12.5": 12,
    "-50.7": -50,
    "40.": 40,
    "+200": 200,
    "007": 7,
    " \t8\r\n": 8,
    "2147483647.9": 2**31 - 1,
    "-2147483648": -(2**31),
    "0" * 30 + "1": 1,
}
INVALID_NUMBERS = [None, "", ".5", "-", "1e+06", "5,000", "$500", "True", "2147483648"]
INVALID_NUMBERS += ["٥", "\xa05", "1 2"]


def parse_numbers(spark, texts):
    df = create_small_dataframe(spark, [[text] for text in texts], "text string")
    return [
        number for (number,) in df.select(parse_int_or_null(F.col("text"))).collect()
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_int_parsing_is_independent_of_ansi_mode(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    assert parse_numbers(spark, VALID_NUMBERS) == list(VALID_NUMBERS.values())
    assert parse_numbers(spark, INVALID_NUMBERS) == [None] * len(INVALID_NUMBERS)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("0129.+- \t\n\x00e", max_size=12), min_size=50, max_size=100))
def test_int_parsing_accepts_plain_decimals_and_returns_null_otherwise(spark, texts):
    def reference_parse_int(text):
        match = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]*)?", text.strip(" \t\n"))
        return int(match[1]) if match and -(2**31) <= int(match[1]) < 2**31 else None

    assert parse_numbers(spark, texts) == list(map(reference_parse_int, texts))


def test_hours_between_rounds_half_up_in_double_precision(spark):
    durations_df = spark.range(-2000, 2000).select(
        "id", hours_between(F.lit(0), F.col("id"))
    )
    hours = dict(durations_df.collect())
    assert (hours[9], hours[-9], hours[1809]) == (0.003, -0.002, 0.502)
    assert hours == {
        seconds: math.floor(seconds / 3600 * 1000 + 0.5) / 1000 for seconds in hours
    }


@pytest.mark.parametrize(
    ("exported", "expected"),
    [
        ({}, {}),
        (
            {"country": "False", "currency": "GB"},
            {"country2": "GB", "currency2": "unknown"},
        ),
        ({"country": "False"}, {"country2": "USD"}),
        (
            {"country": "False", "currency": None},
            {"country2": None, "currency2": "unknown"},
        ),
        ({"country": "false"}, {"country2": "false"}),
        ({"currency": "USDX"}, {"currency2": "unknown"}),
        ({"goal": "lots"}, {"goal": -1}),
        (
            {"deadline": str(LAUNCH_TIMESTAMP - SECONDS_PER_DAY // 2)},
            {"days_campaign": -0.5},
        ),
        (
            {"deadline": str(-(2**31))},
            {"days_campaign": (-(2**31) - LAUNCH_TIMESTAMP) / SECONDS_PER_DAY},
        ),
        ({"launched_at": "2020-09-13"}, {"days_campaign": -1.0, "hours_prep": -1.0}),
        ({"description": None}, {"text": "unknown"}),
        ({"name": " ÉTÉ", "description": ""}, {"text": " été  solar-lamp"}),
        (
            {
                "backers_count": None,
                "state_changed_at": "x",
                "disable_communication": None,
            },
            {},
        ),
    ],
)
def test_each_cleaning_rule_changes_only_its_target_column(spark, exported, expected):
    result_df = prepare_finished(table(spark, schemas.RAW, [raw(**exported)]))
    assert [row.asDict() for row in result_df.collect()] == [prepared(**expected)]


def test_prepare_finished_keeps_only_failed_and_successful_campaigns(spark):
    rows = [
        raw(final_status=status) for status in ("0", "1.0", "1", "2", "-1", "n/a", None)
    ]
    result_df = prepare_finished(table(spark, schemas.RAW, rows))
    assert result_df.schema.simpleString() == schemas.PREPARED.simpleString()
    assert_same_rows(result_df, [prepared(final_status=0), prepared(), prepared()])


def test_prepare_pending_keeps_all_null_row(spark):
    result_df = prepare_pending(table(spark, schemas.PENDING, [{}]))
    assert_same_rows(result_df, [(None, -1, None, "unknown", -1.0, -1.0, "unknown")])


def test_fill_missing_preserves_nan_and_empty_strings_and_is_idempotent(spark):
    columns = ["country2", "probability", "final_status"]
    rows = [score(1, None, None, country2=None), score(2, math.nan, 2, country2="")]
    filled_df = fill_missing(
        table(spark, schemas.SCORES, rows).select(*columns), columns
    )
    assert_same_rows(filled_df, [("unknown", -1.0, -1), ("", math.nan, 2)])
    assert_same_rows(fill_missing(filled_df, columns), filled_df)


def test_fill_missing_rejects_type_without_sentinel_value(spark):
    with pytest.raises(TypeError, match="scored_at"):
        fill_missing(table(spark, schemas.SCORES, []), ["scored_at"])


def test_validation_errors_list_all_failed_rules_in_order(spark):
    df = table(spark, schemas.RAW, [raw(), raw(country="False", currency="US"), {}])
    assert [row.reasons for row in with_validation_errors(df).collect()] == [
        "",
        "bad_country,bad_currency",
        "missing_id,missing_text,bad_goal,bad_country,bad_currency,bad_time,bad_outcome",
    ]

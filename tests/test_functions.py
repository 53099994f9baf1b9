"""Tests for column expressions. All malformed values are synthetic."""

import hashlib
import json as python_json
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from orderwake.functions import dates, json, money, times
from orderwake.functions.rows import from_image, row_hash, to_image
from orderwake.schemas import ORDERS, PRODUCT, SchemaMismatchError
from tests.builders import (
    EPOCH,
    EdgeCaseDataset,
    create_bronze_df,
    create_df,
    make_bronze_row,
)
from tests.compare import assert_same_rows


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each key of `cases` to its value."""

    def assert_cases(expression, cases: dict, input_type: str = "string") -> None:
        input_df = create_df(spark, enumerate(cases), f"place int, given {input_type}")
        actual = dict(input_df.select("place", expression(F.col("given"))).collect())
        assert {value: actual[i] for i, value in enumerate(cases)} == cases

    return assert_cases


def test_business_day_starts_at_17_utc_ignoring_offset(check):
    check(
        dates.business_day,
        {
            "2026-01-01": date(2026, 1, 1),
            "2026-01-01T16:59:59.999999": date(2026, 1, 1),
            "2026-01-01T17": date(2026, 1, 2),
            "2026-01-01 23:00:00+07:00": date(2026, 1, 2),
            "2026-01-01T01:00-11:00": date(2026, 1, 1),
            "2026-12-31T17:00Z": date(2027, 1, 1),
            "2024-02-28T20:00:00.000": date(2024, 2, 29),
            "0001-01-01": date.min,
            "9999-12-31T16:00": date.max,
        },
    )


def test_business_day_returns_null_for_invalid_timestamps(check):
    invalid_values = [
        *(
            None,
            "",
            "bad",
            "2026",
            "2026-1-1",
            "20260101",
            " 2026-01-01",
            "2026-01-01\n",
        ),
        *(
            "2026-02-30",
            "0000-12-31T20:00",
            "9999-12-31T17:00",
            "2026-01-01Z",
            "٢٠٢٦-01-01",
        ),
        *(
            "2026-01-01T24:00",
            "2026-01-01T10:60",
            "2026-01-01T10:00:00.1",
            "2026-01-01_10:00",
        ),
    ]
    check(dates.business_day, dict.fromkeys(invalid_values))


def test_parses_dates_and_timestamps_strictly_without_timezone_shift(check):
    check(
        dates.parse_day,
        {"1990-02-28": date(1990, 2, 28), "1990-02-29": None, "1990-2-1": None},
    )
    check(
        dates.parse_timestamp,
        {
            "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
            "2025-03-09T02:30:00": None,
        },
    )


def test_business_day_from_epoch_millis(check):
    cutoff_ms = times.to_epoch_millis(datetime(2026, 3, 1, 17))
    cases = {
        cutoff_ms - 1: date(2026, 3, 1),
        cutoff_ms: date(2026, 3, 2),
        times.MAX_TIME: None,
    }
    check(dates.business_day_at, cases, "bigint")


def test_amount_and_quantity_parsers_accept_only_plain_numbers(check):
    invalid = dict.fromkeys(
        ["", "N/A", "NaN", "+5", "5e2", " 5", "5\n", "1,000", "5.", ".5", "٣"]
    )
    amounts = {"19.5": Decimal("19.50"), "-0": 0, "9" * 16: 10**16 - 1, "9" * 17: None}
    check(money.parse_amount, invalid | amounts | {"1.234": None})
    check(
        money.parse_quantity,
        invalid | {"007": 7, "-1": -1, "1.0": None, "1234567890": None},
    )


def test_epoch_conversions_are_exact_over_full_datetime_range(check):
    timestamps = [
        datetime.min,
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime.max,
    ]
    micros = {ts: (ts - EPOCH) // timedelta(microseconds=1) for ts in timestamps}
    check(times.epoch_micros, micros, "timestamp_ntz")
    check(
        times.epoch_millis,
        {ts: micros[ts] // 1000 for ts in timestamps},
        "timestamp_ntz",
    )
    inverse_cases = {epoch_us: ts for ts, epoch_us in micros.items()} | {
        times.MAX_TIME: None
    }
    check(times.from_epoch_micros, inverse_cases, "bigint")


def test_timezone_aware_datetimes_are_converted_to_utc():
    assert (
        times.to_epoch_millis(
            datetime(1970, 1, 1, 7, tzinfo=timezone(timedelta(hours=7)))
        )
        == 0
    )


def test_integer_arithmetic_does_not_overflow(check):
    numbers = [times.MIN_TIME, -61, -60, -1, 0, 59, times.MAX_TIME]
    check(lambda col: times.floor_div(col, 60), {n: n // 60 for n in numbers}, "bigint")
    check(
        lambda col: times.saturating_add(col, 5),
        {1: 6, times.MAX_TIME: times.MAX_TIME, None: None},
        "bigint",
    )


def test_is_object_accepts_only_single_valid_json_object(check):
    objects = ["{}", ' {"a": [1, {"b": null}]}\n', '{"a":1,"a":2}']
    invalid = [
        None,
        "",
        "[]",
        "7",
        "null",
        '"{}"',
        '{"a":1',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
    ]
    extra_tokens = ["{} x", "{}}", "{}{}", "{},{}", "{}]}", "[{}]"]
    check(
        json.is_object,
        dict.fromkeys(objects, True) | dict.fromkeys(invalid + extra_tokens, False),
    )


def test_type_mismatch_does_not_affect_other_fields(check):
    schema = {"n": "bigint", "inner": {"flag": "boolean"}, "text": "string"}
    check(
        lambda col: struct(*[json.parse_object(col, schema)[name] for name in schema]),
        {
            '{"n": 1, "inner": {"flag": true}, "text": "a"}': (1, (True,), "a"),
            '{"n": "1", "inner": {"flag": "yes"}, "text": "a"}': (None, (None,), "a"),
            '{"n": {"text": "b"}, "inner": [1], "text": "a"}': (None, None, "a"),
            '{"n": 1.5, "n": 2, "text": "b", "text": "a"}': (2, None, "a"),
        },
    )


def test_parse_object_preserves_numeric_literals(check):
    numbers = ["3", "1.50", "5e2", "12345678.90", "-0.10", "1" * 24]
    cases = {
        f'{{"note": "1.0 \\" 2.0", "amount": {number}}}': number for number in numbers
    }
    check(lambda col: json.parse_object(col, {"amount": "string"})["amount"], cases)


def test_parse_members_distinguishes_strings_from_other_json_types(check):
    types = {
        '"7"': "string",
        '"{}"': "string",
        '"true"': "string",
        '""': "string",
        "7": "number",
    }
    types |= {
        "-1e3": "number",
        "true": "boolean",
        "null": "null",
        "{}": "object",
        "[1]": "array",
    }
    cases = {
        f'{{"a\\"": 1, "x" : {value}}}': json_type for value, json_type in types.items()
    }
    check(lambda col: json.find_entry(json.parse_members(col), "x")["kind"], cases)


def test_json_members_round_trip(spark):
    text = '{"a": 1, "é\\n": "x\\"\\\\", "b": {"c": [null]}, "a": "2", "d": null, "e": false}'
    serialized = json.serialize_object(
        json.deduplicate_keys(json.parse_members(lit(text)))
    )
    actual = python_json.loads(spark.range(1).select(serialized).first()[0])
    assert list(actual.items()) == list(python_json.loads(text).items())


def test_row_hash_encodes_nulls_as_none_string(spark):
    df = create_bronze_df(
        spark, PRODUCT, [make_bronze_row(PRODUCT, "p", product_name="é|", brand="")]
    )
    expected = hashlib.sha256("p|None|é||None||None".encode()).hexdigest()
    assert df.select(row_hash(PRODUCT)).first()[0] == expected


def test_row_images_round_trip(spark):
    orders_df = create_bronze_df(
        spark, ORDERS, EdgeCaseDataset(seed=2).tables()[ORDERS.table]
    )
    images_df = orders_df.select(to_image(ORDERS).alias("image"))
    assert_same_rows(images_df.select(from_image(F.col("image"), ORDERS)), orders_df)


def test_schema_check_ignores_column_order_and_rejects_mismatches(spark):
    df = create_bronze_df(spark, ORDERS, [])
    assert ORDERS.check(df.select(sorted(df.columns))).columns == ORDERS.columns
    extra_column_df, wrong_type_df = (
        df.withColumn(name, lit(1)) for name in ("channel", "quantity")
    )
    for invalid_df in (df.drop("date"), extra_column_df, wrong_type_df):
        with pytest.raises(SchemaMismatchError):
            ORDERS.check(invalid_df)

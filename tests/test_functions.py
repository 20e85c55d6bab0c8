"""Tests for the column expression helpers."""

from datetime import UTC, datetime

from pyspark.sql.functions import col

from repostnet.functions.fields import parse_integer, strip_padding
from repostnet.functions.names import nullify_unknown_id, legacy_id, name_key
from repostnet.functions.times import hour_start, utc_day


def evaluate(spark, expression, values, data_type="STRING"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(zip(values, df.select(expression).toArrow().column(0).to_pylist()))


def test_name_key_only_lowercases_and_removes_spaces(spark):
    expected = {
        " Ab C ": "abc",
        "ÉVE": "éve",
        "ЕВА": "ева",
        "Ｅｖｅ": "ｅｖｅ",
        "a\tb　c ": "a\tb　c ",
        "  ": "",
        None: None,
    }
    assert evaluate(spark, name_key("value"), expected) == expected


def test_only_null_empty_and_zero_ids_are_unknown(spark):
    expected = {None: None, "": None, "0": None, "00": "00", " 0": " 0", "null": "null"}
    assert evaluate(spark, nullify_unknown_id("value"), expected) == expected


def test_legacy_id_matches_java_string_hash_code(spark):
    keys = [
        "",
        "ab",
        "a~",
        "b_",
        "风声",
        "🍜",
        "a🍜￿b",
        "polygenelubricants",
        "long" * 400,
    ]
    expected = {key: spark._jvm.java.util.Objects.hashCode(key) for key in keys}
    assert evaluate(spark, legacy_id("value"), keys) == expected
    assert (expected["ab"], expected["polygenelubricants"]) == (3105, -(2**31))


def test_strip_padding_trims_only_spaces_and_c0_control_characters(spark):
    expected = {
        "\x00\t a b\r\x1f ": "a b",
        "é\x01": "é",
        "\x01é": "é",
        "!a!": "!a!",
        " a\x7f": " a\x7f",
        " \t": "",
        "": "",
        None: None,
    }
    assert evaluate(spark, strip_padding(col("value")), expected) == expected


def test_parse_integer_accepts_only_signed_64_bit_ascii_integers(spark):
    valid = {"+2": 2, "007": 7, "-0": 0, "0" * 30 + "4": 4}
    limits = {str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63)}
    invalid = [
        "",
        "+",
        "--1",
        "1.5",
        "1.",
        "1e3",
        "n/a",
        "１",
        "1 2",
        "1\n",
        "1\x7f",
        str(2**63),
    ]
    expected = {**valid, **limits, **dict.fromkeys(invalid)}
    assert evaluate(spark, parse_integer(col("value")), expected) == expected


def test_day_and_hour_truncation_use_utc(spark):
    end_of_day = datetime(2024, 3, 4, 23, 59, 59, 999_999, tzinfo=UTC)
    midnight = datetime(2024, 3, 5, tzinfo=UTC)
    before_epoch = datetime(1969, 12, 31, 23, 30, tzinfo=UTC)
    expected_days = {
        end_of_day: "2024-03-04",
        midnight: "2024-03-05",
        before_epoch: "1969-12-31",
    }
    assert (
        evaluate(spark, utc_day("value"), expected_days, "TIMESTAMP") == expected_days
    )
    expected_hours = {
        ts: ts.replace(minute=0, second=0, microsecond=0) for ts in expected_days
    }
    assert (
        evaluate(spark, hour_start("value"), expected_hours, "TIMESTAMP")
        == expected_hours
    )

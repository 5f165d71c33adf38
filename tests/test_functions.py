"""Tests for column functions against hand-written expected values. Malformed inputs are synthetic."""

import math
import random
from datetime import date, datetime, timezone
from decimal import Decimal

from ledgerspark.functions import amounts, csv_lines, dates, scores, text, vectors
from ledgerspark.runtime import configured
from ledgerspark.schemas import CLASS_SCORES, TIMESTAMP, TEXT, VECTOR, VECTOR_SIZE
from tests.support.rows import axis_vector, evaluate

RUN_DATE = date(2025, 10, 1)


def assert_maps(spark, column_func, expected):
    assert dict(zip(expected, evaluate(spark, TEXT, expected, column_func))) == expected


def test_date_parsing_requires_exact_format(spark):
    valid = {
        "29-02-2024": date(2024, 2, 29),
        "10-10-1582": date(1582, 10, 10),
        "31-12-9999": date(9999, 12, 31),
    }
    invalid = dict.fromkeys(["29-02-2025", "00-01-2025", "01-13-2025", "01-01-0000"])
    defaulted = dict.fromkeys(
        [None, "", "1-3-2025", "2025-03-01", "01-03-2025\n", "٠١-٠٣-٢٠٢٥"], RUN_DATE
    )
    assert_maps(
        spark,
        lambda value: dates.posting_date(value, RUN_DATE),
        valid | invalid | defaulted,
    )


def test_utc_day_and_month_ignore_session_time_zone(spark):
    timestamps = [
        datetime(2025, 1, 31, 23, 59, tzinfo=timezone.utc),
        datetime(1969, 12, 31, 23, tzinfo=timezone.utc),
    ]
    with configured(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert evaluate(spark, TIMESTAMP, timestamps, dates.utc_day) == [
            date(2025, 1, 31),
            date(1969, 12, 31),
        ]
        assert evaluate(spark, TIMESTAMP, timestamps, dates.utc_month) == [
            date(2025, 1, 1),
            date(1969, 12, 1),
        ]


def test_amounts_parse_to_absolute_decimal_or_null(spark):
    valid = {
        "-12.50": "12.5",
        " +.75 ": "0.75",
        "12.": "12",
        "1E3": "1000",
        "5e-10": "1e-9",
        "4e-10": "0",
    }
    valid |= {
        "1e-999999999": "0",
        "9" * 29: "9" * 29,
        "123456789.123456789": "123456789.123456789",
    }
    valid |= {
        "0e999": "0",
        f"1{'0' * 60}e-59": "10",
        f"0.{'0' * 60}1e62": "10",
        f"1.{'3' * 50}": "1.333333333",
    }
    invalid = dict.fromkeys(
        [
            None,
            "",
            "1e29",
            "1e999999999",
            "NaN",
            "Infinity",
            "12.5D",
            "1,5",
            "(2)",
            "3-",
            "\t4",
        ]
    )
    assert_maps(
        spark,
        amounts.amount_size,
        {raw: Decimal(amount) for raw, amount in valid.items()} | invalid,
    )


def test_descriptions_are_trimmed_and_uppercased(spark):
    expected = {
        None: None,
        " \n": "",
        "\t\u00a0a  b\u3000": "A  B",
        "ßŉ": "SSʼN",
        "\u200bé": "\u200bÉ",
    }
    assert_maps(spark, text.normalized_description, expected)


def test_merchant_key_strips_store_numbers(spark):
    assert_maps(
        spark,
        text.merchant_key,
        {"SHOP 12 #34 B5": "SHOP # B", "12 34": "", "٣ A": "٣ A", None: None},
    )


def test_stable_bucket_uses_md5_hash(spark):
    assert_maps(
        spark,
        lambda value: text.stable_bucket(value, 100),
        {"": 0xD41D8CD9 % 100, "abc": 0x90015098 % 100},
    )


def test_classifies_malformed_csv_lines(spark):
    expected = {
        ",,,,,": None,
        'a,"b,""b""",c\\,d,e,f': None,
        'a,b,"' + 'x""' * 100_000 + '",d,e,f': None,
        "a,b": "too_few_fields",
        "a,b,c,d,e,f,": "too_many_fields",
        'a,b,"c,d,e,f': "bad_quoting",
        'a,b,c"c,d,e,f': "bad_quoting",
        'a,b,"c"c,d,e,f': "bad_quoting",
    }
    assert_maps(spark, csv_lines.line_fault, expected)


def test_csv_parsing_preserves_whitespace_and_reads_empty_fields_as_null(spark):
    expected = {
        '\ufeff1,"", a ,"b,""c""",\\,': ("\ufeff1", None, " a ", 'b,"c"', "\\", None),
        ",,,,,": (None,) * 6,
    }
    assert_maps(spark, csv_lines.line_fields, expected)


def test_vector_health_returns_first_matching_status(spark):
    non_finite = [
        [value] + [1.0] * (VECTOR_SIZE - 1)
        for value in (None, math.nan, math.inf, -math.inf)
    ]
    statuses = evaluate(
        spark,
        VECTOR,
        [None, [], [math.nan], *non_finite, axis_vector(0, 0.0), axis_vector(5, -1.0)],
        vectors.health,
    )
    assert statuses == [
        "null",
        "empty",
        "wrong_size",
        *["not_finite"] * 4,
        "zero",
        "ok",
    ]


def test_checksum_weights_values_by_position_and_skips_nulls(spark):
    inputs = [
        None,
        [],
        [None],
        [0.5, None, 2.0],
        [],
        axis_vector(VECTOR_SIZE - 1),
        None,
    ]
    assert evaluate(spark, VECTOR, inputs, vectors.checksum) == [
        0,
        0,
        0,
        6.5,
        0,
        VECTOR_SIZE,
        0,
    ]


def test_top_entry_ignores_invalid_entries_and_breaks_ties_by_label(spark):
    def make_entries(*pairs):
        return [{"label": label, "prob": prob} for label, prob in pairs]

    inputs = [
        None,
        [],
        make_entries(("b", 0.5), ("a", 0.5)),
        make_entries((None, 0.9), ("a", 1.1), ("b", math.nan), ("c", 0.0)),
    ]
    top_labels = evaluate(
        spark,
        CLASS_SCORES["probs"].dataType,
        inputs,
        lambda probs: scores.top_entry(probs).label,
    )
    assert top_labels == [None, None, "a", "c"]


def test_random_fields_round_trip_through_csv(spark):
    rng = random.Random(0)

    def serialize_field(field):
        return (
            '"' + field.replace('"', '""') + '"'
            if {'"', ","} & set(field) or rng.random() < 0.3
            else field
        )

    alphabet = [
        '"',
        '"',
        ",",
        " ",
        "\\",
        "\t",
        "\r",
        "\0",
        "#",
        "'",
        "\ufeff",
        "\x85",
        "a",
        "😀",
    ]
    rows = [
        ["".join(rng.choices(alphabet, k=rng.randrange(4))) for _ in range(6)]
        for _ in range(3_000)
    ]
    lines = [",".join(map(serialize_field, row)) for row in rows]
    assert not any(evaluate(spark, TEXT, lines, csv_lines.line_fault))
    for line, row, parsed in zip(
        lines, rows, evaluate(spark, TEXT, lines, csv_lines.line_fields), strict=True
    ):
        assert list(parsed) == [field or None for field in row], repr(line)

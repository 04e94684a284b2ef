import math
from datetime import date
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from tablemill.functions import bins, columns, hashing, parsing, shares, text
from tests.support import rows, settings


@pytest.fixture
def check(frame):
    """Return a helper that checks an expression over column ``x`` against a mapping of inputs to expected outputs."""

    def assert_expression(expression, expected, data_type="string"):
        result = frame(f"x {data_type}", [(value,) for value in expected]).select(
            "x", expression
        )
        assert dict(rows(result)) == expected

    return assert_expression


def test_decimal_parsing_is_strict(check):
    invalid_inputs = dict.fromkeys(
        [
            "",
            " ",
            ".",
            "1e3",
            "NaN",
            "Infinity",
            "12d",
            "1,5",
            "1\n",
            "\t1",
            "٣",
            "--1",
            None,
        ]
    )
    check(
        parsing.parse_decimal("x"),
        {" -1.50 ": -1.5, "+.5": 0.5, "7.": 7.0, **invalid_inputs},
    )


def test_currency_parsing(check):
    check(
        parsing.parse_currency("x"),
        {"$1,250.00": 1250.0, "-$3": -3.0, "$": None, "on request": None},
    )


def test_integer_parsing(check):
    check(
        parsing.parse_integer("x", "int"),
        {"-12": -12, " +3 ": 3, "3.0": None, str(2**31): None},
    )
    check(
        parsing.extract_first_integer("x"),
        {"C007-9": 7, "none": None, "9" * 19: None, None: None},
    )


def test_date_parsing_requires_valid_date_and_format(spark, check):
    check(
        parsing.parse_iso_date("x"),
        {
            "2024-02-29": date(2024, 2, 29),
            "2023-02-29": None,
            "2024-2-9": None,
            "2024": None,
        },
    )
    invalid_inputs = [
        "2/30/2023 9:15",
        "13/1/2023 9:15",
        "1/1/2023 24:00",
        "1/1/2023 9:60",
        "1/1/23 9:15",
        "1/1/2023",
    ]
    invalid_inputs += ["1/1/0000 0:00", "2023-01-01", "1/1/2023 9:15\n", "", None]
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        dst_cases = {
            "3/10/2024 2:30": date(2024, 3, 10),
            "03/07/2024 23:59": date(2024, 3, 7),
        }
        check(
            parsing.parse_month_first_date("x"),
            dst_cases | dict.fromkeys(invalid_inputs),
        )


def test_nullify_placeholders_requires_exact_match(check):
    check(
        parsing.nullify_placeholders("x"),
        {"": None, "NULL": None, "Null": "Null", "None yet": "None yet"},
    )


def test_bin_boundaries_respect_closed_side(check):
    check(
        bins.bin_index("x", [0, 24, 48, math.inf]),
        {-1: None, 0: 0, 23: 0, 24: 1, 48: 2, None: None},
        "int",
    )
    label_expr = bins.bin_label(
        bins.bin_index("x", [0, 25, 50], closed="right"), ["short", "mid"], "invalid"
    )
    check(
        label_expr,
        {0: "short", 25: "short", 26: "mid", 50: "mid", 51: "invalid", None: "invalid"},
        "int",
    )
    with pytest.raises(ValueError, match="ascending"):
        bins.bin_index("x", [1, 1])


def test_ordinal_and_one_hot_encoding(check):
    categories = [f"é{number}" for number in range(5000)]
    check(
        bins.ordinal_code("x", categories),
        {"é0": 1, "é4999": 5000, "é": None, "": None, None: None},
    )
    check(
        bins.ordinal_code("x", ["low", 'a "b"']),
        {"low": 1, 'a "b"': 2, "Low": None, None: None},
    )
    check(bins.one_hot("x", 3), {0: [1, 0, 0], 2: [0, 0, 1]}, "int")


def test_ratios_are_exact_at_threshold(check):
    assert 0.07 * 100 > 7 and shares.min_count_for_ratio(0.07, 100) == 7
    check(shares.ratio_at_least("x", F.lit(100), 0.07), {6: False, 7: True}, "int")
    check(
        shares.ratio_exceeds("x", F.lit(10**15), 1e-8),
        {10**7: False, 10**7 + 1: True, 10**15: True},
        "bigint",
    )
    check(
        shares.percentage("x", F.lit(20_000)),
        {1: 0.01, 201: 1.01, 20_000: 100.0},
        "int",
    )


def test_assign_split_uses_md5_of_key(check):
    def get_expected_split(key):
        hash_fraction = int(md5(f"42:{key}".encode()).hexdigest()[:8], 16) / 2**32
        return "a" if hash_fraction < 0.5 else "b" if hash_fraction < 0.75 else "c"

    check(
        hashing.assign_split("x", {"a": 2, "b": 1, "c": 1}),
        {key: get_expected_split(key) for key in range(-20, 20)},
        "bigint",
    )
    with pytest.raises(ValueError, match="shares"):
        hashing.assign_split("x", {"a": 0})


def test_text_predicates_and_tokenization(check):
    check(
        text.has_letter_or_digit("x"),
        {"ñ": True, "-7": True, "?! 👍": False, None: False},
    )
    check(text.is_not_blank("x"), {"\n": True, "  ": False, "": False, None: False})
    check(text.words("x"), {" a  B ": ["a", "B"], "": []})


def test_row_mean_propagates_nulls_and_handles_special_characters_in_column_names(
    frame,
):
    df = frame("`a.b` int, `c d` int", [(2**31 - 1, 2**31 - 1), (1, None)])
    assert rows(df.select(columns.row_mean(df.columns))) == [(2.0**31 - 1,), (None,)]

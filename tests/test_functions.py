"""Edge-case tests for column expressions."""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from tests.support import to_epoch_millis
from tillstream.functions import clock
from tillstream.functions.numbers import parse_amount, parse_units, percent
from tillstream.functions.people import age_years, mask_outcome, mask_phone
from tillstream.functions.text import safe_partition_name, tokens

INPUT_COL = "x"


def assert_expression_results(spark, data_type, expression, expected):
    input_df = spark.createDataFrame(
        [(value,) for value in expected], f"{INPUT_COL} {data_type}"
    )
    assert dict(input_df.select(INPUT_COL, expression).collect()) == expected


def test_floor_div_is_exact_across_bigint_range(spark):
    values = [-(2**63), -11, -10, -1, 0, 9, 10, 2**53 + 1, 2**63 - 1]
    assert_expression_results(
        spark,
        "bigint",
        clock.floor_div(INPUT_COL, 10),
        {value: value // 10 for value in values},
    )


def test_day_ends_at_local_midnight(spark):
    expected = {
        1619193599999: ("2021-04-23", "23", "2021-04-23 23:59"),
        1619193600000: ("2021-04-24", "00", "2021-04-24 00:00"),
        to_epoch_millis("2025-03-09 02:30:00"): (
            "2025-03-09",
            "02",
            "2025-03-09 02:30",
        ),
        -1: ("1970-01-01", "07", "1970-01-01 07:59"),
        2**63 - 1: (None, None, None),
        None: (None, None, None),
    }
    assert_expression_results(
        spark,
        "bigint",
        F.struct(
            clock.local_day(INPUT_COL),
            clock.local_hour(INPUT_COL),
            clock.local_minute(INPUT_COL),
        ),
        expected,
    )


def test_local_hour_respects_daylight_saving_time(spark):
    assert_expression_results(
        spark,
        "bigint",
        clock.local_hour(INPUT_COL, "Europe/Berlin"),
        {1616893199999: "01", 1616893200000: "03"},
    )


def test_local_days_lists_partitions_for_time_range():
    assert clock.local_days(1619193599999, 1619193600000) == [
        "2021-04-23",
        "2021-04-24",
    ]
    assert clock.local_days(2**62, 2**62 + 5) == [None]


def test_order_time_validation_is_strict(spark):
    invalid = [
        "2025-02-29 10:00:00",
        "2025-03-09",
        "2025-03-09 24:00:00",
        "2025-03-09 10:00:60",
        "",
        None,
    ]
    invalid += [
        "2025-03-09T10:00:00",
        "2025-03-09 10:00:00\n",
        "0000-01-01 00:00:00",
        "２０２５-03-09 10:00:00",
    ]
    valid = ["2024-02-29 23:59:59", "2025-03-09 02:30:00", "0001-01-01 00:00:00"]
    assert_expression_results(
        spark,
        "string",
        clock.is_valid_time(INPUT_COL),
        dict.fromkeys(invalid, False) | dict.fromkeys(valid, True),
    )


def test_order_hour_has_no_leading_zero(spark):
    expected = {
        "2021-04-23 05:10:00": ("2021-04-23", "5"),
        "2021-04-22 00:00:00": ("2021-04-22", "0"),
    }
    assert_expression_results(
        spark, "string", F.struct(*clock.order_day_hour(INPUT_COL).values()), expected
    )


def test_order_time_is_parsed_in_local_time_zone(spark):
    assert_expression_results(
        spark,
        "string",
        clock.local_time_to_millis(INPUT_COL),
        {"2021-04-24 00:00:00": 1619193600000, "soon": None},
    )


def test_amount_and_unit_parsing_is_strict(spark):
    invalid = dict.fromkeys(
        [
            "1.",
            ".5",
            "+1",
            "1e3",
            "1.234",
            " 1",
            "1\n",
            "1,299",
            "１",
            "NaN",
            "1" * 13,
            "",
            None,
        ]
    )
    valid = {
        text: Decimal(text) for text in ["100.5", "-0.01", "007", "999999999999.99"]
    }
    assert_expression_results(spark, "string", parse_amount(INPUT_COL), invalid | valid)
    assert_expression_results(
        spark,
        "string",
        parse_units(INPUT_COL),
        invalid | {"0": 0, "999999": 999999, "1000000": None, "-1": None},
    )


def test_percent_rounds_half_to_even(spark):
    pairs = [
        (part, total) for total in (1, 3, 7, 32, 160, 4000) for part in range(total + 1)
    ]
    expected = {
        (part, total): float(round(Fraction(100 * part, total), 2))
        for part, total in pairs
    }
    percentage = percent(F.col("x.part"), F.col("x.total"))
    assert_expression_results(
        spark, "struct<part:bigint,total:bigint>", percentage, expected | {(0, 0): None}
    )


def test_phone_mask(spark):
    # These phone numbers are synthetic.
    expected = {
        "13900001111": ("139****1111", "hidden"),
        "+86 13900001111/ask_at_desk": ("+86 139****1111/ask****desk", "hidden"),
        "1234567": ("123****4567", "padded"),
        "139-0000-1111": ("139-0000-1111", "unchanged"),
        "１２３４５６７８": ("１２３４５６７８", "unchanged"),
        "": ("", "missing"),
        None: (None, "missing"),
    }
    assert_expression_results(
        spark,
        "string",
        F.struct(mask_phone(INPUT_COL), mask_outcome(F.col(INPUT_COL))),
        expected,
    )


def test_age_uses_365_day_years(spark):
    expected = {"1991-05-07": 30, "1991-05-08": 29, "2001-05-04": 20, "2001-05-05": 19}
    expected |= {
        "2021-12-01": 0,
        "2023-01-01": -1,
        "1999-02-29": 0,
        "1999-2-2": 0,
        None: 0,
    }
    assert_expression_results(
        spark, "string", age_years(INPUT_COL, F.lit("2021-04-29")), expected
    )


def test_tokenizes_into_han_characters_and_alphanumeric_words(spark):
    expected = {
        "RED 2-in-1 Phone!": ["red", "2", "in", "1", "phone"],
        "Acme智能手机K2，ÉLITE": ["acme", "智", "能", "手", "机", "k2", "élite"],
        "snake_case ЛЁГКИЙ": ["snake", "case", "лёгкий"],
        "?!": [],
        None: [],
    }
    assert_expression_results(spark, "string", tokens(INPUT_COL), expected)


def test_partition_names_are_short_alphanumeric_and_unique(spark):
    names = ["staff", "Staff", "", "..", "a/b", "_hidden", "x" * 500, "员工"]
    partition_names = dict(
        spark.createDataFrame([(name,) for name in names], [INPUT_COL])
        .select(INPUT_COL, safe_partition_name(F.col(INPUT_COL)))
        .collect()
    )
    assert partition_names["staff"] == "staff"
    assert len({partition.lower() for partition in partition_names.values()}) == len(
        names
    )
    assert all(
        partition.isascii() and partition.isalnum() and len(partition) <= 64
        for partition in partition_names.values()
    )

"""Tests for column expressions against hand-computed expected values."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, transform

from dockledger.feeds import DELIVERIES, ORDERS
from dockledger.functions import csv_fields, dates, labels, numbers
from tests.support import make_df


@pytest.fixture
def check(spark):
    """Assert that an expression maps each input, or tuple of inputs, to its expected value."""

    def assert_cases(expression, cases):
        inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
        df = make_df(
            spark, **{f"c{index}": column for index, column in enumerate(zip(*inputs))}
        )
        results = df.select(expression(*map(col, df.columns))).collect()
        assert dict(zip(cases, (row[0] for row in results))) == cases

    return assert_cases


def test_parse_timestamp_requires_exact_format_and_valid_value(check):
    invalid = [
        None,
        "",
        "tbd",
        "2024",
        "2024-01-05",
        " 2024-01-05 10:00:00",
        "2024-01-05 10:00:00\n",
        "2024-1-05 10:00:00",
        "2024-01-05T10:00:00",
        "2024-01-05 10:00:00Z",
        "2023-02-29 10:00:00",
        "2024-13-01 10:00:00",
        "2024-01-05 24:00:00",
        "2024-01-05 23:60:00",
        "2024-01-05 23:59:60",
        "1677-12-31 23:59:59",
        "2262-01-01 00:00:00",
        "２０２４-01-05 10:00:00",
    ]
    valid = [
        "2024-02-29 23:59:59",
        "1678-01-01 00:00:00",
        "2261-12-31 23:59:59",
        "2024-03-10 02:30:00",
    ]
    check(
        dates.parse_timestamp,
        dict.fromkeys(invalid) | {text: datetime.fromisoformat(text) for text in valid},
    )


def test_parse_timestamp_accepts_custom_format(check):
    cases = {
        "01/31/2024 07:05": datetime(2024, 1, 31, 7, 5),
        "31/01/2024 07:05": None,
        "01/31/9999 07:05": None,
    }
    check(lambda text: dates.parse_timestamp(text, "MM/dd/yyyy HH:mm"), cases)


def test_format_timestamp_preserves_time_in_dst_gap(check):
    cases = {datetime(2024, 3, 10, 2, 30): "10.03.2024 02:30", None: None}
    check(
        lambda timestamp: dates.format_timestamp(timestamp, "dd.MM.yyyy HH:mm"), cases
    )


def test_recover_timestamp_accepts_only_known_formats(check):
    cases = {
        "  2024/01/05 ": datetime(2024, 1, 5),
        "05.01.2024T10:30": datetime(2024, 1, 5, 10, 30),
        "2024-01-05T10:30:07": datetime(2024, 1, 5, 10, 30, 7),
        "2024-01/05": None,
        "\t2024-01-05": None,
        "2024-01-05 10": None,
        "30.02.2024": None,
    }
    check(dates.recover_timestamp, cases)


def test_days_between_rounds_down_and_ignores_dst(check):
    cases = {
        (datetime(2024, 1, 5), datetime(2024, 1, 4, 20)): -1,
        (datetime(2024, 1, 5, 12), datetime(2024, 1, 6, 8)): 0,
        (datetime(2024, 3, 10), datetime(2024, 3, 11)): 1,
        (datetime(2024, 1, 5), None): None,
    }
    check(dates.days_between, cases)


def test_seconds_between_rounds_down_positive_and_negative_intervals(check):
    noon = datetime(2024, 1, 5, 12)
    just_after_noon = datetime(2024, 1, 5, 12, 0, 1, 1)
    max_range = (datetime(1678, 1, 1), datetime(2261, 12, 31))
    cases = {
        (noon, just_after_noon): 1,
        (just_after_noon, noon): -2,
        (noon, datetime(2024, 1, 5)): -43200,
    }
    check(
        dates.seconds_between,
        cases | {max_range: (max_range[1] - max_range[0]).days * 86400},
    )


def test_rounding_scales_first_and_breaks_ties_to_even(check):
    check(
        lambda value: numbers.round_half_even(value, 2),
        {4 / 32: 0.12, 11 / 8: 1.38, 15 / 24: 0.62, 23 / 40: 0.57},
    )
    check(
        lambda value: numbers.round_half_even(value, 2).cast("string"), {-0.001: "0.0"}
    )


def test_change_below_is_exact_beyond_double_precision(check):
    cases = {
        (30, 50): False,
        (3 * 10**18 - 1, 5 * 10**18): True,
        (3 * 10**18, 5 * 10**18): False,
        (0, 0): False,
    }
    check(
        lambda current, previous: numbers.change_below(current, previous, -0.4), cases
    )


def test_standardizes_order_statuses(check):
    known = {
        "created ": "CREATED",
        "\xa0oPEN\r\n": "OPEN",
        "CONFIRMED": "CONFIRMED",
        "In Progress": "IN_PROGRESS",
    }
    unknown = [
        None,
        "",
        "IN_PROGRESS",
        "in  progress",
        "CONFİRMED",
        "open\N{ZERO WIDTH SPACE}",
    ]
    check(
        lambda text: labels.standardize_label(text, ORDERS.status_labels),
        known | dict.fromkeys(unknown, "UNKNOWN"),
    )


def test_standardizes_delivery_statuses(check):
    cases = {
        " delivered ": "DELIVERED",
        "Complete": "DELIVERED",
        "completed": "DELIVERED",
        "Late": "LATE",
        "On Time": "ON_TIME",
        "ONTIME": "ON_TIME",
        "ON_TIME": "UNKNOWN",
    }
    check(lambda text: labels.standardize_label(text, DELIVERIES.status_labels), cases)


def test_csv_fields_follow_strict_quoting(check):
    long_text = 'x,"' * 20_000
    cases = {
        "a,, b ,": ["a", "", " b ", ""],
        '"a,""b""",c,"","""",': ['a,"b"', "c", "", '"', ""],
        '"' + long_text.replace('"', '""') + '"': [long_text],
        'a,"open': None,
        '12" pipe,a': None,
        '"a"b,c': None,
        ' "a",b': None,
    }
    check(
        lambda line: transform(csv_fields.split_fields(line), csv_fields.unquote), cases
    )


def test_quantities_cast_to_integer_or_null(check):
    valid = {"12": 12, "12.0": 12, "-007": -7, "9" * 15: 10**15 - 1}
    invalid = ["9" * 16, "12.5", "12.00", "+1", " 1", "1e3", "NaN", "", None]
    check(
        lambda text: csv_fields.cast_field(text, "bigint"),
        valid | dict.fromkeys(invalid),
    )

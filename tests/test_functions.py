"""Edge-case tests for column functions. The malformed inputs are synthetic."""

import csv
import io
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests.samples import EDGE_CASE_TEXTS
from tests.support import day, make_dataframe
from unspent.functions import csv_text, display, money, months, parsing
from unspent.schemas import DATE, TEXT, TOTAL_TYPE, build_schema


@pytest.fixture
def evaluate(spark):
    def evaluate(column_func, dtype, values):
        df = make_dataframe(
            spark, build_schema(value=dtype), [(value,) for value in values]
        )
        return dict(
            zip(
                values,
                (row[0] for row in df.select(column_func(col("value"))).collect()),
            )
        )

    return evaluate


def test_parse_amount(evaluate):
    expected = {
        "25": Decimal(25),
        "+25.5": Decimal("25.50"),
        "000000025.00": Decimal(25),
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "99999999.994": Decimal("99999999.99"),
        **dict.fromkeys(
            ["99999999.995", "1e3", " 5", "5\n", ".5", "5.", "1,000", "NaN", "", None]
        ),
    }
    assert evaluate(parsing.parse_amount, TEXT, expected) == expected


def test_parse_date(evaluate):
    invalid_dates = [
        "2023-02-29",
        "2024",
        "2024-1-05",
        "0000-01-01",
        "2024-01-05\n",
        "2024-01-5T",
        "",
        None,
    ]
    expected = {
        "2024-02-29": day("2024-02-29"),
        "0001-01-01": day("0001-01-01"),
        **dict.fromkeys(invalid_dates),
    }
    assert evaluate(parsing.parse_date, TEXT, expected) == expected


def test_month_number_round_trips_to_month_start(evaluate):
    dates = [
        day(text)
        for text in (
            "0001-01-31",
            "1969-12-31",
            "1970-01-01",
            "2024-02-29",
            "9999-12-31",
        )
    ]
    month_starts = evaluate(
        lambda date: months.month_date(months.month_number(date)), DATE, dates
    )
    assert month_starts == {date: date.replace(day=1) for date in dates}


def test_explode_range_is_empty_when_end_precedes_start(spark):
    exploded_df = spark.range(-1, 2).select(
        "id", months.explode_range(lit(0), col("id"))
    )
    assert sorted(exploded_df.collect()) == [(0, 0), (1, 0), (1, 1)]


def test_cents_round_trip_is_lossless(evaluate):
    amounts = [
        Decimal(text) for text in ("0.00", "-0.01", "0.29", "9999999999999999.99")
    ]
    assert (
        list(
            evaluate(
                lambda amount: money.to_money(money.to_cents(amount)),
                TOTAL_TYPE,
                amounts,
            ).values()
        )
        == amounts
    )


def test_labels_round_half_to_even(evaluate):
    amounts = {
        "1234.50": "$1,234",
        "1235.50": "$1,236",
        "-5.00": "$-5",
        "-0.40": "$0",
        None: None,
    }
    assert evaluate(display.money_label, TOTAL_TYPE, amounts) == amounts
    percentages = {
        "12.25": "12.2%",
        "12.35": "12.4%",
        "1200.00": "1200.0%",
        "0.00": "0.0%",
        None: None,
    }
    assert evaluate(display.percent_label, TOTAL_TYPE, percentages) == percentages


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_fields_parses_csv_writer_output(evaluate, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(EDGE_CASE_TEXTS)
    line = buffer.getvalue().removesuffix("\r\n")
    assert evaluate(csv_text.csv_fields, TEXT, [line, "a,,"]) == {
        line: EDGE_CASE_TEXTS,
        "a,,": ["a", "", ""],
    }

"""Strict text conversion, white-space handling and exact means, with odd inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from kennel.functions.numbers import mean_cents
from kennel.plans import conform as C
from tests.feed_rows import text_frame, text_row


def converted(spark, column: str, raw: list[str]) -> dict:
    """Staged value of each raw text in one column; rows with a rejected text are missing."""
    rows = [text_row(id=str(i), **{column: value}) for i, value in enumerate(raw)]
    return {raw[int(r.id)]: r[column] for r in C.conform_text_feed(text_frame(spark, rows)).collect()}


def test_numbers_round_half_away_and_malformed_ones_are_rejected(spark):
    bad = ["1,250.00", "n/a", "", " ", "1e3"]
    assert converted(spark, "sale_quantity", ["2.5", "-2.5", "-0.5", "3.0", "\t7\t", *bad]) == {
        "2.5": 3, "-2.5": -3, "-0.5": -1, "3.0": 3, "\t7\t": 7,
    }
    assert converted(spark, "product_price", [" 1.005 ", *bad]) == {" 1.005 ": Decimal("1.01")}


def test_dates_are_month_day_and_four_digit_year(spark):
    bad = ["2/30/2023", "", "2022-01-05", "1/5/22", "13/1/2022"]
    assert converted(spark, "sale_date", ["3/7/2022", " 12/31/2022 ", "01/05/2022", *bad]) == {
        "3/7/2022": dt.date(2022, 3, 7), " 12/31/2022 ": dt.date(2022, 12, 31), "01/05/2022": dt.date(2022, 1, 5),
    }


def test_blank_optional_text_becomes_null_and_leading_zeros_stay(spark):
    assert converted(spark, "customer_postal_code", ["\t\t", "  ", "00123", " ab "]) == {
        "\t\t": None, "  ": None, "00123": "00123", " ab ": "ab",
    }


def test_mean_cents_rounds_exact_quotient_once(spark):
    # 10,000 cents over 20,001 rows is 0.49998 cents: 0.00, where a 6-place average gives 0.01.
    df = spark.createDataFrame([(10000, 20001), (-1, 2), (1, 2), (12501, 3), (0, 0)], "c long, n long")
    got = [r.m for r in df.select(mean_cents(F.col("c"), F.col("n")).alias("m")).collect()]
    assert got == [Decimal("0.00"), Decimal("-0.01"), Decimal("0.01"), Decimal("41.67"), None]


def test_text_rows_with_bad_values_are_quarantined_with_raw_values(spark):
    rows = [
        text_row(id="1", sale_quantity="2.5"),
        text_row(id="2", product_price="1,250.00"),
        text_row(id="3", sale_date="2/30/2023", sale_quantity=" "),
        text_row(id="4", customer_postal_code="\t"),
    ]
    text = text_frame(spark, rows)
    staged = {int(r.id): r for r in C.conform_text_feed(text).collect()}
    assert set(staged) == {1, 4}
    assert staged[1].sale_quantity == Decimal(3)
    assert staged[4].customer_postal_code is None
    errors = {(r.column_name, r.raw_value): r.bad_rows for r in C.text_conversion_errors(text).collect()}
    assert errors == {("product_price", "1,250.00"): 1, ("sale_date", "2/30/2023"): 1, ("sale_quantity", " "): 1}
    assert C.quarantine_text_feed(text).count() == 2

"""Column functions: cleaning, typing rules, calendar and money."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from storeline.functions import (
    date_key, iso_week, iso_year, net_amount, parse_decimal, parse_int, parse_iso_date,
    title_case, week_start,
)


def _one(spark, value, fn, typ="string"):
    return spark.createDataFrame([(value,)], f"v {typ}").select(fn(F.col("v")).alias("r")).first()["r"]


def test_title_case_and_trim(spark):
    assert _one(spark, " rio de JANEIRO ", title_case) == "Rio De Janeiro"
    assert _one(spark, "o'neil ana-sol", title_case) == "O'neil Ana-sol"
    # tabs and no-break spaces are data, not padding
    assert _one(spark, "\tana ", title_case) == "\tana"
    assert _one(spark, " ana", title_case) == " ana"


def test_parse_iso_date_is_strict(spark):
    assert _one(spark, "2024-02-29", parse_iso_date) == dt.date(2024, 2, 29)
    for bad in ("2023-02-30", "2024-2-3", "03/02/2024", "N/A", " 2024-01-01", None):
        assert _one(spark, bad, parse_iso_date) is None, bad


def test_parse_decimal_rule(spark):
    assert _one(spark, "12.345", parse_decimal) == Decimal("12.35")
    assert _one(spark, "-12.345", parse_decimal) == Decimal("-12.35")
    assert _one(spark, " 7 ", parse_decimal) == Decimal("7.00")
    assert _one(spark, "+3.5", parse_decimal) == Decimal("3.50")
    for bad in ("12,50", "N/A", "1e3", ".5", "5.", "10%", "", None):
        assert _one(spark, bad, parse_decimal) is None, bad
    assert _one(spark, "0.12345", lambda c: parse_decimal(c, 9, 4)) == Decimal("0.1235")


def test_parse_int_rule(spark):
    assert _one(spark, "12", parse_int) == 12
    assert _one(spark, " -3\t", parse_int) == -3
    for bad in ("12.0", "2.5", "abc", "99999999999", None):
        assert _one(spark, bad, parse_int) is None, bad


def test_net_amount_rounds_once_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, Decimal("0.50"), Decimal("0.1500")),
                                (3, Decimal("0.50"), Decimal("0.1500")),
                                (2, Decimal("10.00"), Decimal("1.0000")),
                                (None, Decimal("1.00"), Decimal("0.0000"))],
                               "q int, p decimal(18,2), d decimal(9,4)")
    got = [r["n"] for r in df.select(net_amount("q", "p", "d").alias("n")).collect()]
    assert got == [Decimal("0.43"), Decimal("1.28"), Decimal("0.00"), None]


def test_calendar_edges(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 29),), (dt.date(2024, 12, 30),),
                                (dt.date(2021, 1, 1),)], "d date")
    rows = df.select(date_key("d").alias("k"), F.dayofweek("d").alias("dow"),
                     iso_week("d").alias("w"), iso_year("d").alias("y"),
                     week_start("d").alias("ws")).collect()
    assert [r["k"] for r in rows] == [20241229, 20241230, 20210101]
    assert rows[0]["dow"] == 1
    assert (rows[1]["w"], rows[1]["y"], rows[1]["ws"]) == (1, 2025, dt.date(2024, 12, 30))
    assert (rows[2]["w"], rows[2]["y"]) == (53, 2020)

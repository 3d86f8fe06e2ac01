"""Calendar, parsing, rounding and formatting rules on hand-built rows."""

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.functions import columns as C


def _one(spark, expr, value, dtype):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x")).alias("y")).first()["y"]


def test_billing_dates_golden(spark):
    cases = {
        dt.date(2025, 12, 25): (dt.date(2025, 12, 28), dt.date(2025, 12, 28)),  # Thursday
        dt.date(2025, 12, 26): (dt.date(2025, 12, 28), dt.date(2026, 1, 4)),  # Friday
        dt.date(2025, 12, 28): (dt.date(2025, 12, 28), dt.date(2026, 1, 4)),  # Sunday maps to itself
        dt.date(2025, 12, 22): (dt.date(2025, 12, 28), dt.date(2025, 12, 28)),  # Monday
    }
    df = spark.createDataFrame([(d,) for d in cases], "d date").select(
        "d", C.billing_sunday("d").alias("b1"), C.billing_after_cutoff("d").alias("b2"))
    for r in df.collect():
        assert (r["b1"], r["b2"]) == cases[r["d"]]


@settings(max_examples=25, deadline=None)
@given(st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2090, 12, 31)))
def test_billing_dates_are_sundays_in_range(spark, d):
    r = spark.createDataFrame([(d,)], "d date").select(
        C.billing_sunday("d").alias("b1"), C.billing_after_cutoff("d").alias("b2")).first()
    assert r["b1"].weekday() == 6 and 0 <= (r["b1"] - d).days <= 6
    assert r["b2"].weekday() == 6 and 3 <= (r["b2"] - d).days <= 9


def test_parse_and_open_end_dates(spark):
    rows = [("2025-01-05",), ("2025-02-30",), ("2025-1-5",), ("",), (None,), ("inf",), ("Infinity",), ("INF",), ("N/A",)]
    df = spark.createDataFrame(rows, "t string").select("t", C.open_ended_date("t").alias("d"))
    got = {r["t"]: r["d"] for r in df.collect()}
    assert got["2025-01-05"] == dt.date(2025, 1, 5)
    assert got["2025-02-30"] is None and got["2025-1-5"] is None and got[""] is None and got[None] is None
    assert got["inf"] == dt.date(2050, 12, 31) and got["Infinity"] == dt.date(2050, 12, 31)
    assert got["INF"] is None and got["N/A"] is None


def test_tariff_key_propagates_null(spark):
    df = spark.createDataFrame([("a", "b"), ("a", None)], "x string, y string")
    got = [r["k"] for r in df.select(C.tariff_key("x", "y").alias("k")).collect()]
    assert got == ["a-b", None]


def test_strip_suffix_short_text(spark):
    # Made-up merchant tax id, plus texts shorter than the suffix.
    df = spark.createDataFrame([("76354120-7",), ("7",), ("",)], "m string")
    assert [r["s"] for r in df.select(C.strip_suffix("m", 2).alias("s")).collect()] == ["76354120", "", ""]


def test_format_thousands_half_even_and_null(spark):
    df = spark.createDataFrame(
        [(Decimal("1234567.5"),), (Decimal("2.5"),), (Decimal("-1234.4"),), (None,)], "x decimal(20,2)")
    got = [r["f"] for r in df.select(C.format_thousands("x").alias("f")).collect()]
    assert got == ["1.234.568", "2", "-1.234", None]
    more = spark.createDataFrame([(Decimal("3.5"),), (Decimal("-0.4"),), (Decimal("0"),)], "x decimal(20,2)")
    assert [r["f"] for r in more.select(C.format_thousands("x").alias("f")).collect()] == ["4", "-0", "0"]


def test_resolve_origin_rules(spark):
    # Made-up brand, issuer and origin combinations.
    rows = [
        ("AMEX", "999999-BCO_GENERICO", "Nacional", "Nacional"),
        ("AMEX", "BANCO", "Internacional", "Internacional"),
        ("VISA", "x", "-", "Internacional"),
        ("VISA", "x", None, "Nacional"),
    ]
    df = spark.createDataFrame(rows, "b string, i string, o string, f string")
    got = [r["r"] for r in df.select(C.resolve_origin("b", "i", "o", "f").alias("r")).collect()]
    assert got == ["Internacional", "Nacional", "Internacional", None]

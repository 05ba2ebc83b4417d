"""Column expressions on literal edge cases."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from saleshouse.functions import arithmetic, bands, cleansing, dates, text

S = "string"


def one(spark, expr, value, dtype):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).collect()[0]["r"]


# Amount repair: (raw sales, quantity, raw price) -> (clean sales, clean price).
AMOUNTS = [
    ((50, 2, 25), (50, 25)),
    ((None, 2, 25), (50, 25)),
    ((-50, 2, 25), (50, 25)),
    ((60, 2, 25), (50, 25)),
    ((50, 2, -25), (50, 25)),
    ((51, 2, None), (51, 25)),
    ((50, 2, 0), (0, 25)),
    ((None, 2, -25), (50, None)),
    ((-51, 2, None), (None, -25)),
    ((50, 0, None), (50, None)),
    ((50, None, 25), (50, 25)),
]


def test_amount_repair_reads_the_raw_row(spark):
    df = spark.createDataFrame([r for r, _ in AMOUNTS], "s int, q int, p int")
    out = df.select(
        cleansing.repaired_sales("s", "q", "p").alias("sales"), cleansing.derived_price("s", "q", "p").alias("price")
    ).collect()
    assert [(r["sales"], r["price"]) for r in out] == [e for _, e in AMOUNTS]


@pytest.mark.parametrize(
    "raw,expected",
    [("M", "Married"), ("m", "Married"), ("M ", "Married"), (" M", "Unknown"), ("X", "Unknown"), (None, "Unknown"),
     ("s", "Single")],
)
def test_marital_status_ignores_case_and_trailing_spaces_only(spark, raw, expected):
    assert one(spark, cleansing.recode_marital_status, raw, S) == expected


@pytest.mark.parametrize("raw,expected", [(" f ", "Female"), ("M", "Male"), ("Female", "Unknown"), (None, "Unknown")])
def test_crm_gender(spark, raw, expected):
    assert one(spark, cleansing.recode_crm_gender, raw, S) == expected


@pytest.mark.parametrize("raw,expected", [("S ", "Sport"), ("r", "Road"), ("X", "Unknown"), (None, "Unknown"), ("", "Unknown")])
def test_product_line(spark, raw, expected):
    assert one(spark, cleansing.recode_product_line, raw, S) == expected


@pytest.mark.parametrize(
    "raw,expected",
    [("female ", "Female"), ("MALE", "Male"), ("f", "Female"), (None, "Unknown"), ("  ", "  "), (" x", " x")],
)
def test_erp_gender_keeps_unknown_values_verbatim(spark, raw, expected):
    assert one(spark, cleansing.recode_erp_gender, raw, S) == expected


@pytest.mark.parametrize(
    "raw,expected",
    [("usa", "United States of America"), ("United States", "United States of America"), ("DE ", "Germany"),
     (" Peru", "Peru"), ("  ", ""), (None, "Unknown"), ("de", "Germany"), ("France", "France")],
)
def test_country(spark, raw, expected):
    assert one(spark, cleansing.recode_country, raw, S) == expected


def test_product_key_split(spark):
    df = spark.createDataFrame([("AB-CD-EF-12",), ("ABC",), (None,)], "k string")
    out = df.select(cleansing.category_id_of("k").alias("c"), cleansing.sales_key_of("k").alias("s")).collect()
    assert [(r["c"], r["s"]) for r in out] == [("AB_CD", "EF-12"), ("ABC", ""), (None, None)]


@pytest.mark.parametrize("raw,expected", [("NASK1", "K1"), ("nasK1", "K1"), ("NASNASK1", "NASK1"), ("K1", "K1"), (None, None)])
def test_strip_prefix(spark, raw, expected):
    assert one(spark, lambda c: cleansing.strip_prefix_ci(c, "NAS"), raw, S) == expected


def test_remove_hyphens(spark):
    assert one(spark, lambda c: cleansing.remove_all(c, "-"), "K-0-1", S) == "K01"


@pytest.mark.parametrize(
    "raw,expected",
    [(date(2002, 1, 1), date(2002, 1, 1)), (date(1850, 1, 1), date(1850, 1, 1)), (date(2002, 1, 2), None)],
)
def test_future_birth_dates_are_dropped(spark, raw, expected):
    assert one(spark, lambda c: cleansing.null_after(c, date(2002, 1, 1)), raw, "date") == expected


@pytest.mark.parametrize(
    "crm,erp,expected", [("Male", "Female", "Male"), ("Unknown", "Female", "Female"), ("Unknown", None, "Unknown")]
)
def test_gender_resolution(spark, crm, erp, expected):
    df = spark.createDataFrame([(crm, erp)], "c string, e string")
    assert df.select(cleansing.resolve_gender("c", "e").alias("g")).collect()[0]["g"] == expected


@pytest.mark.parametrize(
    "raw,expected",
    [(20200229, date(2020, 2, 29)), (20210230, None), (20210132, None), (20211301, None), (0, None), (2021021, None),
     (202102011, None), (None, None), (-2021010, None), (10000101, date(1000, 1, 1)), (20151231, date(2015, 12, 31))],
)
def test_parse_yyyymmdd(spark, raw, expected):
    assert one(spark, dates.parse_yyyymmdd, raw, "int") == expected


def test_calendar_boundaries(spark):
    df = spark.createDataFrame(
        [(date(2001, 12, 31), date(2002, 1, 1)), (date(2002, 1, 31), date(2002, 2, 1)), (date(2002, 1, 1), date(2002, 1, 31))],
        "a date, b date",
    )
    out = df.select(dates.year_diff("a", "b").alias("y"), dates.month_diff("a", "b").alias("m")).collect()
    assert [(r["y"], r["m"]) for r in out] == [(1, 1), (0, 1), (0, 0)]


def test_full_name_treats_null_as_empty(spark):
    df = spark.createDataFrame([("Kim", None), (None, None), ("A", "B")], "f string, l string")
    assert [r[0] for r in df.select(bands.full_name("f", "l")).collect()] == ["Kim ", " ", "A B"]


@pytest.mark.parametrize(
    "age,label",
    [(19, "Under 20"), (20, "20-30"), (30, "20-30"), (31, "30-40"), (40, "30-40"), (41, "40-50"), (50, "40-50"),
     (51, "60 and above"), (None, "60 and above")],
)
def test_age_bands(spark, age, label):
    assert one(spark, bands.age_group, age, "int") == label


@pytest.mark.parametrize(
    "months,spend,label",
    [(12, 5001, "Prime"), (12, 4999, "Regular"), (12, 5000, "New"), (11, 9000, "New"), (None, 9000, "New")],
)
def test_customer_segments(spark, months, spend, label):
    df = spark.createDataFrame([(months, spend)], "m int, s long")
    assert df.select(bands.customer_segment("m", "s")).collect()[0][0] == label


@pytest.mark.parametrize(
    "sales,label",
    [(40001, "High Performer"), (40000, "Avg Performer"), (10000, "Avg Performer"), (9999, "Low performer"),
     (None, "Low performer")],
)
def test_product_segments(spark, sales, label):
    assert one(spark, bands.product_segment, sales, "long") == label


@pytest.mark.parametrize(
    "cost,label",
    [(99, "Below 100"), (100, "100-500"), (500, "100-500"), (1000, "500 -1000"), (1500, "1000 - 1500"),
     (1501, "Above 1500"), (None, "Above 1500"), (-5, "Below 100")],
)
def test_cost_bands(spark, cost, label):
    assert one(spark, bands.cost_range, cost, "int") == label


def test_integer_division_truncates_toward_zero(spark):
    df = spark.createDataFrame([(-7, 2), (7, 2), (100, 3), (5, 0), (None, 2)], "a long, b long")
    assert [r[0] for r in df.select(arithmetic.int_div("a", "b")).collect()] == [-3, 3, 33, None, None]


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(0.125,), (-0.125,), (2.675,), (1.0,)], "x double")
    assert [r[0] for r in df.select(arithmetic.round2("x")).collect()] == [0.13, -0.13, 2.68, 1.0]


def test_percentage_text(spark):
    df = spark.createDataFrame([(4, 8), (3, 8), (1, 8), (1, 400), (1, 0), (None, 8)], "p long, w long")
    out = [r[0] for r in df.select(arithmetic.pct_text(arithmetic.safe_ratio_pct("p", "w"))).collect()]
    assert out == ["50 %", "37.5 %", "12.5 %", "0.25 %", None, None]


def test_trend_flags(spark):
    df = spark.createDataFrame([(1,), (-1,), (0,), (None,)], "d long")
    assert [r[0] for r in df.select(bands.trend_flag("d")).collect()] == ["Increase", "Decrease", "Same", "Same"]


def test_match_key(spark):
    assert one(spark, text.match_key, "usa  ", S) == "USA"
    assert one(spark, text.match_key, " usa", S) == " USA"


def test_amounts_past_32_bits_are_counted_apart(spark):
    from saleshouse.plans.quality import product_line_repairs
    from saleshouse.sources.schemas import bronze_schema

    # Made-up lines: one amount too large for the column, one that cannot be repaired, one that is right.
    lines = [("o", "P", 1, 20150101, 20150101, 20150101, None, 5, 2_000_000_000), ("o", "p ", 1, 20150101, 20150101, 20150101, None, None, 3), ("o", "P", 1, 20150101, 20150101, 20150101, 6, 2, 3)]
    (row,) = product_line_repairs(spark.createDataFrame(lines, bronze_schema("crm_sales_details"))).collect()
    assert (row["lines"], row["too_large_lines"]) == (3, 1)

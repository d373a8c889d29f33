"""Column functions on small rows written for the test, odd values included."""

from datetime import date, datetime

from pyspark.sql import functions as F

from jobmarket.functions import (
    clean_text,
    contract_code,
    department_from_label,
    department_from_postcode,
    internal_reference,
    is_work_study,
    min_salary,
    parse_timestamp,
    posting_date,
    sector_label,
    territory_type,
)


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_clean_text(spark):
    got = one_col(spark, ["  a \t\n b  ", "   ", None, "x  y", "a​b", "　z\u001c"], clean_text)
    assert got == ["a b", None, None, "x y", "a​b", "z"]


def test_clean_text_is_idempotent(spark):
    values = [" a  b ", " c d\n", "e"]
    once = one_col(spark, values, clean_text)
    assert one_col(spark, once, clean_text) == once


def test_parse_timestamp(spark):
    values = [
        "2025-03-04T09:15:00Z", "2025-03-04T09:15:00.250Z", "2025-03-04T23:30:00-02:00",
        "2025-03-04", "2025-03-04 10:20", None, "", "prose", "20260803", "2026-13-01T00:00:00Z",
        "2026-02-30", "2026-W31-1",
    ]
    got = one_col(spark, values, parse_timestamp)
    assert got[:5] == [
        datetime(2025, 3, 4, 9, 15), datetime(2025, 3, 4, 9, 15, 0, 250000),
        datetime(2025, 3, 5, 1, 30), datetime(2025, 3, 4), datetime(2025, 3, 4, 10, 20),
    ]
    assert got[5:] == [None] * 7


def test_department_from_label(spark):
    assert one_col(spark, ["69 - Lyon", "Lyon", None, " 2A  - Ajaccio", "France", " - x"], department_from_label) == [
        "69", None, None, "2A", None, "",
    ]


def test_department_from_postcode(spark):
    values = ["Lyon (69003)", "St Denis (97400)", "X (974)", "no brackets", None, "(20123)", "(1234567)"]
    assert one_col(spark, values, department_from_postcode) == ["69", "97", "974", None, None, "20", None]


def test_sector_label(spark):
    df = spark.createDataFrame(
        [("Label", "25", "2511Z"), (None, "25", "2511Z"), ("", "", "2511Z"), (" ", None, None), (None, None, None)],
        "a string, b string, c string",
    )
    assert [r[0] for r in df.select(sector_label("a", "b", "c")).collect()] == ["Label", "25", "2511Z", " ", None]


def test_contract_code_and_work_study(spark):
    values = ["Intérim", "Apprentissage", "FULL_TIME", "CDI ", None, "cdd", "Alternance"]
    assert one_col(spark, values, contract_code) == ["MIS", "ALT", None, None, None, "CDD", "ALT"]
    assert one_col(spark, values, is_work_study) == [False, True, False, False, False, False, True]


def test_min_salary(spark):
    values = ["31 à 35k€", "Entre 28 000 € et 32 000 €", "28000", "à négocier", None, "None", "9" * 30]
    assert one_col(spark, values, min_salary) == [31, 28, 28000, None, None, None, None]


def test_internal_reference(spark):
    values = ["Ref : AB-7", "ref:X1", "Réf : Z", None, "REF  :   Q 9 ", "Ref :"]
    assert one_col(spark, values, internal_reference) == ["AB-7", "X1", None, None, "Q 9", None]


def test_posting_date(spark):
    values = ["2026-05-01T10:00:00+02:00", "2026-02-30", "31/08/2026", None, "2026-5-1"]
    assert one_col(spark, values, posting_date) == [date(2026, 5, 1), None, None, None, None]


def test_territory_type(spark):
    assert one_col(spark, ["38", "971", "2A", None, "2B"], lambda c: territory_type(c)) == [
        "DEP", "REG", "REG", "REG", "REG",
    ]

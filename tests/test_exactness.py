"""Edges of the text rules: trailing text, line ends, impossible times, integer bins. All values are made up."""

import pytest
from pyspark.sql import functions as F

from jobmarket.functions import json as J
from jobmarket.functions import parse_timestamp, territory_type
from jobmarket.operators.reports import salary_histogram


@pytest.mark.parametrize("text", ['{"a":1} x', '{"a":1}{"a":2}', '{"a":1},', '{"a":1}]', "1,2", '{"a":1},"\\u0001"] x', "", " ", '{"a":', None])
def test_text_that_is_not_one_json_value(spark, text):
    assert spark.createDataFrame([(text,)], "t string").select(J.parse("t").isNull()).first()[0]


@pytest.mark.parametrize("text", ['{"a":1}', ' [1,{"b":null}] ', '"x"', "null", "12"])
def test_one_json_value(spark, text):
    got = spark.createDataFrame([(text,)], "t string").select(F.to_json(J.parse("t"))).first()[0]
    assert got == text.strip()


def test_times_and_codes_end_where_the_text_ends(spark):
    times = ["2026-08-03T10:20:59", "2026-08-03T10:20:60", "2026-08-03T10:20:59\n"]
    rows = spark.createDataFrame([(t,) for t in times], "t string")
    assert [r[0] is None for r in rows.select(parse_timestamp("t")).collect()] == [False, True, True]
    codes = spark.createDataFrame([("38",), ("38\n",)], "t string")
    assert [r[0] for r in codes.select(territory_type("t")).collect()] == ["DEP", "REG"]


def test_histogram_bins_are_exact(spark):
    rows = [("0", "a"), (str(10**17 - 1), "b"), (str(10**18), "c")]
    web = spark.createDataFrame(rows, "salaire_libelle string, type_contrat_libelle string")
    assert {r.type_contrat_libelle: r.bin for r in salary_histogram(web).collect()} == {"a": 1, "b": 1, "c": 10}

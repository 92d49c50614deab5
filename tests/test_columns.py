import datetime as dt

import pytest

from quarry.functions import columns as cx


def test_lists_need_an_element():
    for build in (lambda: cx.starts_with_any("v", []), lambda: cx.encode("v", []), lambda: cx.row_sum([])):
        with pytest.raises(ValueError):
            build()


def test_prefixes(spark):
    df = spark.createDataFrame([("The x",), ("A y",), ("Then",), ("the z",), (None,)], "t string")
    keep = cx.starts_with_any("t", ["The ", "A "])
    assert sorted(r.t for r in df.where(keep).collect()) == ["A y", "The x"]
    assert sorted(r.t for r in df.where(~keep).collect()) == ["Then", "the z"]


def test_encode_takes_the_first_match(spark):
    df = spark.createDataFrame([("S",), ("C",), ("s",), (" ",), (None,)], "e string")
    pairs = [("S", "Southampton"), ("C", "Cherbourg"), ("S", "never")]
    assert [r.p for r in df.select(cx.encode("e", pairs).alias("p")).collect()] == ["Southampton", "Cherbourg", None, None, None]


def test_row_sum_keeps_fractions_and_nulls(spark):
    df = spark.createDataFrame([(7.25, 0.5), (1.0, None)], "a double, b double")
    assert [r.s for r in df.select(cx.row_sum(["a", "b"]).alias("s")).collect()] == [7.75, None]


def test_positive_only_is_not_abs(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (0.5,), (None,), (float("nan"),)], "v double")
    out = [r.p for r in df.select(cx.positive_only("v").alias("p")).collect()]
    assert out[:4] == [None, None, 0.5, None]
    assert out[4] != out[4]  # NaN stays NaN


def test_is_present(spark):
    df = spark.createDataFrame([(None,), ("",), ("a",)], "v string")
    assert [r.f for r in df.select(cx.is_present("v").alias("f")).collect()] == [0, 1, 1]


def test_within_dates_bounds_inclusive_and_type_kept(spark):
    days = [dt.date(1909, 12, 31), dt.date(1910, 1, 1), dt.date(2200, 1, 1), dt.date(2200, 1, 2)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    out = df.select(cx.within_dates("d").alias("ok"))
    assert dict(out.dtypes)["ok"] == "date"
    assert [r.ok for r in out.collect()] == [None, days[1], days[2], None]
    ts = spark.createDataFrame(
        [(dt.datetime(2200, 1, 1),), (dt.datetime(2200, 1, 1, 0, 0, 1),)], "t timestamp_ntz"
    )
    assert [r.ok for r in ts.select(cx.within_dates("t").alias("ok")).collect()] == [dt.datetime(2200, 1, 1), None]
    s = spark.createDataFrame([("2000-99-99",), ("1800-01-01",), ("1910-01-01",)], "s string")
    assert [r.ok for r in s.select(cx.within_dates("s").alias("ok")).collect()] == ["2000-99-99", None, "1910-01-01"]


def test_select_as(spark):
    df = spark.createDataFrame([(1, "x")], "a int, b string")
    out = df.select(*cx.select_as([("b", "B"), ("a", "A")]))
    assert out.columns == ["B", "A"] and out.first() == ("x", 1)

import datetime as dt
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tablecraft import functions as T


def one_column(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def results(df, expr):
    return [r[0] for r in df.select(expr.alias("x")).collect()]


def test_percent_divides_then_scales(spark):
    df = spark.createDataFrame([(1.0, 4.0), (1.0, 0.0), (None, 4.0), (3.0, None)], "n double, d double")
    assert results(df, T.percent("n", "d")) == [25.0, None, None, None]


def test_whole_number_reads_count_text(spark):
    df = one_column(spark, ["12", "", None, "   ", " -7 ", "0042"], "string")
    assert results(df, T.whole_number("v")) == [12, 0, None, 0, -7, 42]


@pytest.mark.parametrize("bad", ["x", "+5", "1.5", "1e3", "12 3"])
def test_whole_number_fails_on_other_text(spark, bad):
    df = one_column(spark, [bad], "string")
    with pytest.raises(PySparkException):
        df.select(T.whole_number("v")).collect()


def test_whole_number_fails_on_overflow_of_target_type(spark):
    df = one_column(spark, ["3000000000"], "string")
    with pytest.raises(PySparkException):
        df.select(T.whole_number("v", "int")).collect()


def test_count_text_validity(spark):
    values = [None, "", "  ", "12", "-9223372036854775808", "9223372036854775808", "x", "+1", "1.0"]
    df = one_column(spark, values, "string")
    assert results(df, T.is_valid_count_text("v")) == [True, True, True, True, True, False, False, False, False]


def test_split_first_keeps_spaces_and_later_commas(spark):
    df = one_column(spark, ["1 A ST, X", "a,b,c", "abc", None, "x,"], "string")
    street, city = T.split_first("v")
    rows = df.select(street.alias("s"), city.alias("c")).collect()
    assert [(r.s, r.c) for r in rows] == [("1 A ST", " X"), ("a", "b,c"), (None, "abc"), (None, None), ("x", "")]


def test_part_from_right_counts_periods_and_caps_at_four(spark):
    df = one_column(spark, ["1 A ST, X, ZZ", "X, ZZ", "1 ST. ANN, X, ZZ", "1 N. ST. ANN, X, ZZ", None, "A,,B"], "string")
    rows = df.select(*[T.part_from_right("v", n).alias(f"p{n}") for n in (3, 2, 1)]).collect()
    assert [tuple(r) for r in rows] == [
        ("1 A ST", " X", " ZZ"),
        (None, "X", " ZZ"),
        (" ANN", " X", " ZZ"),
        (None, None, None),
        (None, None, None),
        ("A", None, "B"),
    ]


def test_recode_yes_no(spark):
    df = one_column(spark, ["Y", "y ", "No", None, " No", "n", "Yes", "N  "], "string")
    assert results(df, T.recode_yes_no("v")) == ["Yes", "Yes", "No", None, " No", "No", "Yes", "No"]


def test_fahrenheit_examples(spark):
    df = one_column(spark, [0.0, -40.0, 21.7, None], "double")
    assert results(df, T.celsius_to_fahrenheit("v")) == [32.0, -40.0, 71.06, None]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=-80, max_value=60, allow_nan=False).map(lambda x: round(x, 1)), min_size=1, max_size=40))
def test_fahrenheit_matches_numpy_rounding(spark, temps):
    df = one_column(spark, temps, "double")
    expected = list(np.round(np.array(temps) * (9 / 5) + 32, 2))
    assert results(df, T.celsius_to_fahrenheit("v")) == expected


def test_nan_to_null(spark):
    df = one_column(spark, [float("nan"), 1.5, None], "double")
    assert results(df, T.nan_to_null("v")) == [None, 1.5, None]


def python_name_date(name):
    """Plain-Python reading of the first month_day_year match, for comparison."""
    m = re.search(r"([0-9]{1,2}_[0-9]{1,2}_[0-9]{4})", name)
    if not m:
        return None
    try:
        return dt.datetime.strptime(m.group(1), "%m_%d_%Y").date()
    except ValueError:
        return None


def test_whole_number_overflow_fails_without_ansi_too(spark):
    df = one_column(spark, ["3000000000", "99999999999999999999"], "string")
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        for dtype, value in (("int", "3000000000"), ("bigint", "99999999999999999999")):
            with pytest.raises(PySparkException):
                df.filter(F.col("v") == value).select(T.whole_number("v", dtype)).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


@pytest.mark.parametrize("text", ["12\n", "12\r", "\n12"])
def test_count_text_with_a_line_break_is_no_number(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(T.is_valid_count_text("t")).first()[0] is False
    with pytest.raises(Exception, match="not a whole number"):
        df.select(T.whole_number("t")).collect()

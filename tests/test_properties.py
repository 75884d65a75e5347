"""Column functions and running totals agree with plain-Python versions on random input."""

import random

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablecraft import functions as T
from tablecraft.operators.relational import running_sum

ADDRESS_TEXT = st.text(alphabet="ab ,.1", min_size=0, max_size=12)


def py_split_first(a):
    if a is None:
        return None, None
    return (a.split(",", 1)[0], a.split(",", 1)[1]) if "," in a else (None, a)


def py_part(a, n):
    if a is None:
        return None
    parts = a.replace(".", ",").split(",")
    if len(parts) > 4 or len(parts) < n:
        return None
    return parts[-n] or None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), ADDRESS_TEXT), min_size=1, max_size=30))
def test_address_parts_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    street, city = T.split_first("v")
    rows = df.select(
        street.alias("s"), city.alias("c"), *[T.part_from_right("v", n).alias(f"p{n}") for n in (1, 2, 3)]
    ).collect()
    assert [(r.s, r.c) for r in rows] == [py_split_first(v) for v in values]
    assert [(r.p1, r.p2, r.p3) for r in rows] == [(py_part(v, 1), py_part(v, 2), py_part(v, 3)) for v in values]


COUNT_TEXT = st.one_of(
    st.none(),
    st.from_regex(r"\A ?-?[0-9]{1,12} ?\Z", fullmatch=True),
    st.sampled_from(["", " ", "   "]),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(COUNT_TEXT, min_size=1, max_size=30))
def test_whole_number_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.x for r in df.select(T.whole_number("v").alias("x")).collect()]
    assert got == [None if v is None else (0 if v.strip(" ") == "" else int(v.strip(" "))) for v in values]


def none_first(row):
    return tuple((v is not None, v if v is not None else 0) for v in row)


def test_running_sum_matches_pandas_with_ties_and_nulls(spark):
    rnd = random.Random(9)
    rows = [(rnd.choice(["a", "b", "c"]), rnd.randrange(20), rnd.choice([None, rnd.randrange(-5, 50)])) for _ in range(800)]
    rows += [(k, 25, None) for k in "abc"] + [("d", 1, None), ("d", 2, 4), ("d", 3, None)]  # days with no value
    df = spark.createDataFrame(rows, "k string, d int, x int")
    got = sorted(((r.k, r.d, r.x, r.total) for r in running_sum(df, F.col("x"), ["k"], ["d"], "total").collect()), key=none_first)
    frame = pd.DataFrame(rows, columns=["k", "d", "x"])
    daily = frame.groupby(["k", "d"])["x"].sum(min_count=1).reset_index().sort_values(["k", "d"])
    daily["total"] = daily.groupby("k")["x"].transform(lambda s: s.fillna(0).cumsum())
    daily["seen"] = daily.groupby("k")["x"].transform(lambda s: s.notna().cumsum())
    totals = {(r.k, r.d): (None if r.seen == 0 else int(r.total)) for r in daily.itertuples()}
    want = sorted(((k, d, x, totals[(k, d)]) for k, d, x in rows), key=none_first)
    assert got == want

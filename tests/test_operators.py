import datetime as dt
import fnmatch
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablecraft.operators.cleaning import (
    fill_from_peers,
    keep_lowest_per_group,
    nan_to_null,
    number_duplicates,
    peer_candidates,
)
from tablecraft.operators.ranking import row_number_within
from tablecraft.operators.relational import (
    append_totals_row,
    column_totals,
    drop_columns,
    insert_constant,
    running_sum,
    sort_ascending,
    sort_descending,
    value_counts,
)
from tablecraft.plans.recordings import resume_window


def test_running_sum_shares_ties_and_starts_null(spark):
    df = spark.createDataFrame([("a", 1, None), ("a", 2, 5), ("a", 2, 7), ("a", 3, None), ("b", 1, 4)], "k string, d int, x int")
    for null_safe in (True, False):
        out = running_sum(df, F.col("x"), ["k"], ["d"], "total", null_safe=null_safe)
        got = sorted((r.k, r.d, r.x, r.total) for r in out.collect())
        assert [g[3] for g in got if g[0] == "a"] == [None, 12, 12, 12]
        assert [g[3] for g in got if g[0] == "b"] == [4]


def test_running_sum_groups_null_partition_keys(spark):
    df = spark.createDataFrame([(None, 1, 1), (None, 2, 2), ("a", 1, 3)], "k string, d int, x int")
    out = running_sum(df, F.col("x"), ["k"], ["d"], "total")
    assert sorted((r.k or "", r.d, r.total) for r in out.collect()) == [("", 1, 1), ("", 2, 3), ("a", 1, 3)]


def test_running_sum_ends_at_group_sum(spark):
    rows = [(f"k{i % 7}", i % 30, i) for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, d int, x int")
    out = running_sum(df, F.col("x"), ["k"], ["d"], "total")
    last = out.groupBy("k").agg(F.max("total").alias("t"))
    sums = df.groupBy("k").agg(F.sum("x").alias("s"))
    assert last.join(sums, "k").filter("t != s").count() == 0


def sales(spark, rows):
    return spark.createDataFrame(rows, "id long, parcel string, addr string")


def test_fill_from_peers_takes_smallest_address(spark):
    df = sales(spark, [(1, "p", None), (2, "p", "B"), (3, "p", "A"), (4, "q", None), (5, None, None), (6, None, "Z")])
    out = {r.id: r.addr for r in fill_from_peers(df, "parcel", "addr").collect()}
    assert out == {1: "A", 2: "B", 3: "A", 4: None, 5: None, 6: "Z"}


def test_fill_from_peers_keeps_rows_and_is_idempotent(spark):
    rnd = random.Random(3)
    rows = [(i, f"p{rnd.randrange(40)}", rnd.choice([None, None, "x", "y", "z"])) for i in range(600)]
    rows += [(1000 + i, "hot", None if i % 3 else f"a{i}") for i in range(900)]
    df = sales(spark, rows)
    once = fill_from_peers(df, "parcel", "addr")
    twice = fill_from_peers(once, "parcel", "addr")
    assert once.count() == df.count()
    a = sorted(map(tuple, once.collect()), key=lambda r: r[0])
    b = sorted(map(tuple, twice.collect()), key=lambda r: r[0])
    assert a == b
    original = {r.id: r.addr for r in df.collect() if r.addr is not None}
    assert all(dict((r[0], r[2]) for r in a)[k] == v for k, v in original.items())


def test_peer_candidates_counts_other_rows(spark):
    df = sales(spark, [(1, "p", None), (2, "p", "B"), (3, "p", "A"), (4, "p", "A"), (5, "q", None), (6, None, None)])
    out = {r.id: tuple(r)[2:] for r in peer_candidates(df, "parcel", "id", "addr").collect()}
    assert out == {1: (3, 3, 2, "A"), 5: (0, 0, 0, None), 6: (0, 0, 0, None)}


def test_keep_lowest_per_group_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([(7, "a", None), (3, "a", None), (5, "b", "x")], "id long, k1 string, k2 string")
    kept = sorted(r.id for r in keep_lowest_per_group(df, ["k1", "k2"], "id").collect())
    assert kept == [3, 5]


def test_row_number_within_matches_brute_force_with_a_huge_group(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice(["a", "b", None]), rnd.choice([1, 2, None]), i) for i in range(300)]
    rows += [("hot", 1, 10_000 + i) for i in rnd.sample(range(50_000), 6000)]
    df = spark.createDataFrame(rows, "k1 string, k2 int, id long")
    got = {r.id: r.row_num for r in row_number_within(df, ["k1", "k2"], "id", num_partitions=8).collect()}
    frame = pd.DataFrame(rows, columns=["k1", "k2", "id"]).fillna({"k1": "<null>", "k2": -1})
    frame["rn"] = frame.groupby(["k1", "k2"])["id"].rank(method="first").astype(int)
    assert got == dict(zip(frame["id"], frame["rn"]))


def test_number_duplicates_lists_only_repeated_groups(spark):
    df = spark.createDataFrame([(9, "a"), (4, "a"), (6, "a"), (1, "b"), (2, None), (3, None)], "id long, k string")
    out = sorted((r.id, r.row_num, r.kept_id) for r in number_duplicates(df, ["k"], "id").collect())
    assert out == [(2, 1, 2), (3, 2, 2), (4, 1, 4), (6, 2, 4), (9, 3, 4)]


def test_value_counts_null_group_counts_zero(spark):
    df = spark.createDataFrame([("Y",), ("Y",), (None,)], "v string")
    assert sorted(tuple(r) for r in value_counts(df, "v").collect() if r.v) == [("Y", 2)]
    assert [r.n for r in value_counts(df, "v").collect() if r.v is None] == [0]


def test_totals_of_empty_input_are_zero(spark):
    df = spark.createDataFrame([], "name string, amount decimal(18,2)")
    rows = append_totals_row(df, ["amount"]).collect()
    assert len(rows) == 1 and rows[0].name is None and float(rows[0].amount) == 0.0
    assert column_totals(df, ["amount"]).schema["amount"].dataType.simpleString() == "decimal(18,2)"


def test_totals_row_comes_last(spark):
    df = spark.createDataFrame([(f"n{i}", i) for i in range(50)], "name string, amount long").repartition(5)
    rows = append_totals_row(df, ["amount"]).collect()
    assert rows[-1].name is None and rows[-1].amount == sum(range(50))
    assert all(r.name is not None for r in rows[:-1])


def test_drop_columns_rejects_unknown_names(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert drop_columns(df, ["a"]).columns == ["b"]
    with pytest.raises(ValueError):
        drop_columns(df, ["c"])


def test_insert_constant_places_after_anchor(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    out = insert_constant(insert_constant(df, "x", 5, "int", "a"), "y", None, "string", "a")
    assert out.columns == ["a", "y", "x", "b"]
    assert dict(out.dtypes)["y"] == "string"


def test_sorts_put_nulls_where_expected(spark):
    df = spark.createDataFrame([(2,), (None,), (1,)], "v int")
    assert [r.v for r in sort_ascending(df, [1]).collect()] == [None, 1, 2]
    assert [r.v for r in sort_descending(df, "v").collect()] == [2, 1, None]


def test_nan_to_null_on_every_float_column(spark):
    df = spark.createDataFrame([(float("nan"), 1, float("nan"))], "a double, b int, c float")
    assert tuple(nan_to_null(df).first()) == (None, 1, None)


def brute_prefix(names, ids, suffix=".wav"):
    out = set()
    for n in names:
        for i in ids:
            if fnmatch.fnmatchcase(n, f"{i}*{suffix}"):
                out.add((n, i))
    return out


def test_resume_window(spark):
    schema = "month_folder string, folder string, file_name string, size_bytes long"
    empty = spark.createDataFrame([], schema)
    assert resume_window(empty, dt.date(2024, 1, 30)).first().resume_date == dt.date(2024, 1, 1)
    filed = spark.createDataFrame(
        [("2024/1-January 2024", "01_09_2024", "x.wav", 1), ("2024/1-January 2024", "01_02_2024", None, None),
         ("2024/1-January 2024", "a.wav", None, None), ("2024/1-January 2024", "01_31_0000", None, None),
         ("2023/12-December 2023", "12_30_2023", None, None)],
        schema,
    )
    row = resume_window(filed, dt.date(2024, 1, 30)).first()
    assert (row.resume_date, row.month_end, row.month_folder) == (dt.date(2024, 1, 10), dt.date(2024, 1, 31), "2024/1-January 2024")


def test_largest_count_text_is_compared_as_a_number(spark):
    from tablecraft.plans.epidemic import death_count

    cases = spark.createDataFrame(
        [("Asia", "A", "9"), ("Asia", "A", "10"), ("Asia", "A", None), ("Asia", "B", " "), (None, "World", "7")],
        "continent string, location string, total_deaths string",
    )
    got = {r.location: r.total_death_count for r in death_count(cases).collect()}
    assert got == {"A": 10, "B": 0}


def test_keep_lowest_per_group_is_idempotent(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.choice(["a", "b", None]), rnd.choice([1, 2]), f"x{i}") for i in range(400)]
    df = spark.createDataFrame(rows, "id long, k1 string, k2 int, other string")
    once = keep_lowest_per_group(df, ["k1", "k2"], "id")
    twice = keep_lowest_per_group(once, ["k1", "k2"], "id")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    frame = pd.DataFrame(rows, columns=["id", "k1", "k2", "other"]).fillna({"k1": "<null>"})
    assert sorted(r.id for r in once.collect()) == sorted(frame.groupby(["k1", "k2"])["id"].min())


@pytest.mark.parametrize("parts,adaptive", [(1, "true"), (3, "false"), (50, "true"), (50, "false")])
def test_row_number_within_is_independent_of_partitioning(spark, parts, adaptive):
    rnd = random.Random(parts)
    rows = [(rnd.choice(["a", "b"]), i) for i in rnd.sample(range(10_000), 2500)]
    df = spark.createDataFrame(rows, "k string, id long").repartition(7)
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        got = {r.id: r.row_num for r in row_number_within(df, ["k"], "id", num_partitions=parts).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)
    frame = pd.DataFrame(rows, columns=["k", "id"])
    frame["rn"] = frame.groupby("k")["id"].rank(method="first").astype(int)
    assert got == dict(zip(frame["id"], frame["rn"]))


def test_row_number_within_with_many_coalesced_segments(spark):
    rnd = random.Random(21)
    rows = [(rnd.choice(["a", "b", "c", None]), rnd.choice(["x", None]), i) for i in rnd.sample(range(100_000), 20_000)]
    df = spark.createDataFrame(rows, "k1 string, k2 string, id long").repartition(9)
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.adaptive.advisoryPartitionSizeInBytes")}
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    try:
        got = {r.id: r.row_num for r in row_number_within(df, ["k1", "k2"], "id", num_partitions=64).collect()}
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    frame = pd.DataFrame(rows, columns=["k1", "k2", "id"]).fillna("<null>")
    frame["rn"] = frame.groupby(["k1", "k2"])["id"].rank(method="first").astype(int)
    assert got == dict(zip(frame["id"], frame["rn"]))

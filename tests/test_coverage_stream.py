"""The coverage report under late and corrected days, against a full run over the same rows."""

import datetime as dt
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tablecraft.plans.epidemic import coverage_of
from tablecraft.sources.tables import read_table
from tablecraft.sources.versions import current
from tablecraft.streaming import coverage

CASE_SCHEMA = "continent string, location string, date timestamp_ntz, population double"
VACCINATION_SCHEMA = "location string, date timestamp_ntz, new_vaccinations string, new_tests string"


def rows(df):
    return sorted(map(repr, df.collect()))


def random_days(rng, n):
    day = lambda: dt.datetime(2021, rng.randint(1, 9), rng.randint(1, 28), rng.choice([0, 0, 0, 12]))
    place = lambda: rng.choice(["A", "B", "b", "Ç", None])
    cases = [(rng.choice(["X", "", None]), place(), day(), rng.choice([0.0, 5.0, 1e9, None])) for _ in range(n)]
    given = [(place(), day(), rng.choice([None, "", " ", "7", "-2", "3000000000"]), "1") for _ in range(n)]
    return cases, given


@pytest.mark.parametrize("seed", [1, 2])
def test_late_and_corrected_days(spark, scratch, seed):
    rng = random.Random(seed)
    landings = f"{scratch}/cases", f"{scratch}/vaccinations"
    for landing in landings:
        Path(landing).mkdir()
    run = lambda: coverage.stream_vaccination_coverage(
        spark, *landings, f"{scratch}/report", f"{scratch}/ck", 2, CASE_SCHEMA, VACCINATION_SCHEMA
    )
    assert run().count() == 0
    all_cases, all_given = [], []
    frames = lambda cases, given: (spark.createDataFrame(cases, CASE_SCHEMA), spark.createDataFrame(given, VACCINATION_SCHEMA))
    for n in (400, 3, 200):
        cases, given = random_days(rng, n)
        for part, landing in zip(frames(cases, given), landings):
            part.write.mode("append").parquet(landing)
        all_cases, all_given = all_cases + cases, all_given + given
        got = run()
        assert rows(got) == rows(coverage_of(*frames(all_cases, all_given)))
    assert got.columns == coverage_of(*frames([], [])).columns and got.count() > 50

    cases, given = random_days(rng, 30)
    coverage.correct_days(f"{scratch}/report", *frames(cases, given))
    replaced = {(c[1], c[2].date()) for c in cases}, {(v[0], v[1].date()) for v in given}
    all_cases = [c for c in all_cases if (c[1], c[2].date()) not in replaced[0]] + cases
    all_given = [v for v in all_given if (v[0], v[1].date()) not in replaced[1]] + given
    expected = rows(coverage_of(*frames(all_cases, all_given)))
    assert rows(coverage.read_coverage(spark, f"{scratch}/report")) == expected == rows(run())


def test_only_months_with_new_days_are_rewritten(spark, sf0001, scratch):
    cases, given = (read_table(spark, sf0001, t) for t in ("outbreak_daily", "vaccination_daily"))
    coverage.take_days(coverage._days(cases, coverage.CASES), scratch)
    coverage.take_days(coverage._days(given, coverage.VACCINATIONS), scratch)
    assert rows(coverage.read_coverage(spark, scratch)) == rows(coverage_of(cases, given))
    before = current(spark, scratch).parts
    day = coverage.read_coverage(spark, scratch).agg(F.max("date")).first()[0]
    coverage.correct_days(scratch, vaccinations=given.where(F.col("date") == F.lit(day)).withColumn("new_vaccinations", F.lit("1")))
    after = current(spark, scratch).parts
    changed = {part.split("/")[1] for part in after if before.get(part) != after[part]}
    assert changed == {f"month={day:%Y-%m}"} and before.keys() == after.keys()


def test_invalid_counts_stop_the_job_and_change_nothing(spark, scratch):
    day = dt.datetime(2021, 1, 1)
    cases = spark.createDataFrame([("X", "A", day, 10.0)], CASE_SCHEMA)
    good, bad = (spark.createDataFrame([("A", day, n, "1")], VACCINATION_SCHEMA) for n in ("5", "five"))
    coverage.correct_days(scratch, cases, good)
    with pytest.raises(Exception, match="five"):
        coverage.correct_days(scratch, vaccinations=bad)
    assert [r.rolling_people_vaccinated for r in coverage.read_coverage(spark, scratch).collect()] == [5]

"""The recording sync loses nothing: missing sources, crashes and earlier gaps are made up for."""

import datetime as dt
from pathlib import Path

import pytest

from compare import differences
from tablecraft.plans import recordings
from tablecraft.sources.tables import read_table

DAY = dt.date(2024, 2, 20)
MONTH = "2024/2-February 2024"


@pytest.fixture()
def world(spark, tmp_path):
    """Calls 1 to 9 rated low on February 1 to 9, and a recording of each."""
    source = tmp_path / "source"
    source.mkdir()
    rows = [(i, 7, dt.date(2024, 2, i), 2) for i in range(1, 10)]
    calls = spark.createDataFrame(rows, "call_id long, agent_id int, call_date date, rating int")
    for i in range(1, 10):
        (source / f"{i}_7_2_{i}_2024.wav").write_text(str(i))
    return calls, source, tmp_path / "archive", str(tmp_path / "runs")


def archived(world):
    return sorted(p.relative_to(world[2] / MONTH).as_posix() for p in (world[2] / MONTH).rglob("*.wav"))


@pytest.mark.parametrize("tables", ["odd", "sf0.01", "sf0.1"])
def test_catch_up_plan_matches_its_sql_and_then_has_nothing_left(spark, data_root, tables):
    folder = str(data_root / tables)
    calls, listing, archive = (read_table(spark, folder, t) for t in ("call_records", "recording_listing", "archive_listing"))
    plan = recordings.catch_up_plan(calls, listing, archive)
    assert differences(plan, folder, recordings.CATCH_UP_PLAN_SQL) == []
    assert recordings.catch_up_plan(calls, listing, archive.select("file_name").unionByName(plan.select("file_name"))).isEmpty()

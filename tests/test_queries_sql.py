"""Each query with reference SQL returns the same rows as that SQL run by DuckDB.

The comparison ignores row order (order is tested directly elsewhere) and runs on the
small, medium and large tables and on the odd tables, which hold NULLs, repeated rows
and repeated keys.
"""

import pytest

from compare import differences
from tablecraft.plans import epidemic, recordings


ZONE_SENSITIVE = [
    
    (recordings, "recording_file_dates"), (recordings, "recording_sync_plan"), (epidemic, "rolling_vaccinations"),
]


@pytest.mark.parametrize("module,name", ZONE_SENSITIVE, ids=[n for _, n in ZONE_SENSITIVE])
def test_results_do_not_depend_on_the_session_time_zone(spark, data_root, module, name):
    folder = str(data_root / "sf0.01")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        problems = differences(getattr(module, name)(spark, folder), folder, getattr(module, f"{name.upper()}_SQL"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert problems == []

"""Plan shape: no Python per row, filters and column pruning reach the scans, no nested loops."""

import contextlib
import datetime as dt
import io

import pytest

from tablecraft.plans import epidemic, property_sales, recordings
from tablecraft.sources.tables import read_table


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_clean_register_is_one_plan_without_python(spark, sf0001):
    plan = physical_plan(property_sales.clean_sales(read_table(spark, sf0001, "property_sales")))
    assert "Python" not in plan and "NestedLoop" not in plan and "Window" not in plan


def test_low_rated_call_filter_reaches_the_scan(spark, sf0001):
    calls = read_table(spark, sf0001, "call_records")
    plan = physical_plan(recordings.low_rated_calls(calls, dt.date(2024, 2, 13), dt.date(2024, 2, 29)))
    assert "LessThan(rating,5)" in plan
    assert "GreaterThanOrEqual(call_date,2024-02-13)" in plan and "LessThanOrEqual(call_date,2024-02-29)" in plan
    assert "ReadSchema: struct<call_id:bigint,agent_id:int,call_date:date,rating:int>" in plan


def test_month_folder_filter_reaches_the_scan(spark, sf0001):
    archive = read_table(spark, sf0001, "archive_listing")
    plan = physical_plan(recordings.resume_window(archive, dt.date(2024, 2, 20)))
    assert "EqualTo(month_folder,2024/2-February 2024)" in plan
    assert "ReadSchema: struct<month_folder:string,folder:string>" in plan


def test_reports_read_only_the_columns_they_use(spark, sf0001):
    plan = physical_plan(epidemic.global_case_fatality(spark, sf0001))
    assert "ReadSchema: struct<continent:string,new_cases:double,new_deaths:string>" in plan


def test_running_total_is_not_a_window_over_every_row(spark, sf0001):
    cases, vacc = read_table(spark, sf0001, "outbreak_daily"), read_table(spark, sf0001, "vaccination_daily")
    plan = physical_plan(epidemic.coverage_of(cases, vacc))
    tree = plan.split("\n\n")[0]
    window_at = tree.index("Window")
    assert "HashAggregate" in tree[window_at:]


def static_shuffles(spark, build) -> int:
    """Shuffles in the plan a large run would start from (adaptive execution and broadcast off)."""
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = physical_plan(build())
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    tree = plan.split("\n\n")[0]
    return tree.count("Exchange") - tree.count("BroadcastExchange") - tree.count("ReusedExchange")


def test_shuffle_counts_stay_low(spark, sf0001):
    def t(name):
        return read_table(spark, sf0001, name)

    checks = {
        "clean": (lambda: property_sales.clean_sales(t("property_sales")), 3),
        "latest": (lambda: epidemic.latest_coverage_of(t("outbreak_daily"), t("vaccination_daily")), 3),
        "sync": (lambda: recordings.sync_plan(t("call_records"), t("recording_listing"), t("archive_listing"), dt.date(2024, 2, 20)), 4),
        "without_recording": (lambda: recordings.calls_without_recording(t("call_records"), t("recording_listing")), 2),
    }
    for name, (build, most) in checks.items():
        assert static_shuffles(spark, build) <= most, name


def test_stored_panels_are_paired_without_a_shuffle(spark, sf0001):
    panels = [read_table(spark, sf0001, t) for t in ("outbreak_daily", "vaccination_daily")]
    stored = epidemic.store_panels(*panels, "panels_test", 4)
    rows = lambda df: sorted(map(repr, df.collect()))
    assert rows(epidemic.coverage_of(*stored)) == rows(epidemic.coverage_of(*panels))
    assert static_shuffles(spark, lambda: epidemic.paired_days(*stored)) == 0 < static_shuffles(spark, lambda: epidemic.paired_days(*panels))
    # What is left deals out one row per location and day, to add them up.
    assert static_shuffles(spark, lambda: epidemic.coverage_of(*stored)) <= 3

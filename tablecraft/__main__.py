"""Run a job over a table folder from the command line.

    python -m tablecraft list
    python -m tablecraft run vaccination_coverage --tables /data/tables --output /results/coverage
    python -m tablecraft run recording_sync_plan --tables /data/tables --output /plans/feb --as-of 2024-02-20

The job's result is written as Parquet to ``--output`` (which must not exist yet).

    python -m tablecraft sync --tables /data/tables --source /calls/flat --source /calls/month \\
        --archive /archive --status /runs

copies recordings of low-rated calls into the month's archive folder and files loose ones by
date; with ``--month`` it repeats that until the whole month is complete.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from tablecraft.plans import (
    comparable_sales,
    epidemic,
    owners,
    property_sales,
    recordings,
    refunds,
    temperature_forecast,
    weather,
)
from tablecraft.session import build_session
from tablecraft.sources.file_ops import file_manifest
from tablecraft.sources.tables import read_table

# Jobs of (spark, folder) by name, per workload module.
JOB_MODULES = {
    epidemic: [
        "case_panel_overview", "case_fatality_by_day", "infection_rate_by_day", "peak_infection_by_location",
        "death_count_by_country", "death_count_by_aggregate", "death_count_by_continent",
        "death_count_per_population", "global_case_fatality", "global_case_fatality_by_date",
        "rolling_vaccinations", "vaccination_coverage", "vaccination_coverage_staged",
        "vaccination_view_publish", "latest_vaccination_coverage", "count_text_validation",
        "population_conflicts", "panel_duplicate_days", "vaccination_panel_overview", "weekly_case_totals",
        "weekly_vaccination_totals", "test_positivity_by_day", "fatality_by_vaccination_coverage",
    ],
    property_sales: [
        "clean_property_sales", "fill_property_addresses", "address_peer_candidates", "vacancy_flag_counts",
        "duplicate_sales_report", "sales_by_city_month", "approx_distinct_parcels_by_year",
        "approx_sale_price_quantiles", "property_sales_by_parcel", "property_resale_changes",
    ],
    comparable_sales: ["comparable_sale_prices"],
    owners: ["owner_portfolios"],
    refunds: [
        "refund_backup_report", "refund_cash_roster", "refund_non_cash_roster", "refund_totals_by_school",
        "refund_report_export", "stored_query_run", "refund_roster_reconciliation", "refund_roster_exceptions",
    ],
    recordings: [
        "recording_resume_date", "low_rated_calls_in_window", "recording_call_matches", "unmatched_recordings",
        "recording_listing_by_priority", "unarchived_recordings", "recording_file_dates", "recording_filing_plan",
        "recording_sync_plan", "archive_day_folder_summary", "call_rating_by_queue", "call_rating_by_agent",
        "low_rated_calls_without_recording", "recording_sync_audit", "agent_recording_coverage",
    ],
    weather: [
        "weather_load", "weather_upsert_hourly", "weather_station_gaps", "weather_daily_summary",
        "weather_load_reconciliation", "weather_hourly_series",
    ],
    temperature_forecast: ["weather_temperature_forecast"],
}
JOBS = {name: getattr(module, name) for module, names in JOB_MODULES.items() for name in names}


def run_sync(args: argparse.Namespace, as_of: dt.date) -> int:
    """Sync one day or the whole month; 1 if a recording could not be copied."""
    spark = build_session(app="tablecraft sync", master=args.master)
    inputs = (
        read_table(spark, args.tables, recordings.CALLS),
        file_manifest(spark, args.source),
        dict(enumerate(args.source, start=1)),
        args.archive,
        args.status,
        as_of,
    )
    if args.month:
        last = recordings.backfill_month(*inputs).orderBy("run_no").collect()[-1]
        print(f"month complete after {last['run_no']} runs, {last['n_failed']} recordings failed")
        return int(last["n_failed"] > 0)
    counts = recordings.sync_counts(recordings.sync_day(*inputs))
    print(", ".join(f"{name}: {n}" for name, n in counts.items()))
    return int(counts["failed"] > 0)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tablecraft")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder of <table>.parquet datasets")
    run.add_argument("--output", required=True, help="where to write the result (must not exist)")
    run.add_argument(
        "--as-of", type=dt.date.fromisoformat, help="report date for jobs that take one (default: today, UTC)"
    )
    run.add_argument("--master", help="Spark master, e.g. local[8]; omit on a cluster")
    sync = sub.add_parser("sync", help="copy and file recordings of low-rated calls")
    sync.add_argument("--tables", required=True, help="folder that holds call_records.parquet")
    sync.add_argument("--source", required=True, action="append", help="folder of recordings; the first has priority")
    sync.add_argument("--archive", required=True, help="root of the archive's month folders")
    sync.add_argument("--status", required=True, help="folder for the plans and outcomes of runs")
    sync.add_argument("--month", action="store_true", help="repeat until the whole month is complete")
    sync.add_argument("--as-of", type=dt.date.fromisoformat, help="date of the run (default: today, UTC)")
    sync.add_argument("--master", help="Spark master, e.g. local[8]; omit on a cluster")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (inspect.getdoc(JOBS[name]) or "").split("\n")[0]
            print(f"{name:36s} {doc}")
        return 0

    as_of = args.as_of or dt.datetime.now(dt.timezone.utc).date()
    if args.command == "sync":
        return run_sync(args, as_of)
    job = JOBS[args.job]
    kwargs = {"as_of": as_of} if "as_of" in inspect.signature(job).parameters else {}
    spark = build_session(app=f"tablecraft {args.job}", master=args.master)
    if "output" in inspect.signature(job).parameters:  # the job writes its result itself
        job(spark, args.tables, output=args.output, **kwargs)
    else:
        job(spark, args.tables, **kwargs).write.mode("errorifexists").parquet(args.output)
    print(f"{args.job}: wrote {args.output}")
    return 0


if __name__ == "__main__":
    sys.exit(main())

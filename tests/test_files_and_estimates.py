import datetime as dt
import os
from pathlib import Path

from pyspark.sql import functions as F

from tablecraft.plans import property_sales, recordings
from tablecraft.sources.tables import read_table


def write_files(folder, names):
    os.makedirs(folder, exist_ok=True)
    for name in names:
        with open(f"{folder}/{name}", "wb") as handle:
            handle.write(name.encode())


def copy_plan(spark, rows):
    return spark.createDataFrame(rows, "file_name string, source_rank int, dest_path string")


def test_sync_plan_is_empty_without_qualifying_calls(spark, sf001):
    calls = read_table(spark, sf001, "call_records").filter(F.lit(False))
    plan = recordings.sync_plan(
        calls, read_table(spark, sf001, "recording_listing"), read_table(spark, sf001, "archive_listing"), dt.date(2024, 2, 20)
    )
    assert plan.count() == 0


def test_sync_plan_after_applying_it_plans_nothing(spark, sf001):
    as_of = dt.date(2024, 2, 20)
    calls, listing = read_table(spark, sf001, "call_records"), read_table(spark, sf001, "recording_listing")
    archive = read_table(spark, sf001, "archive_listing")
    plan = recordings.sync_plan(calls, listing, archive, as_of)
    assert plan.count() > 0
    copied = plan.select(
        F.lit(recordings.archive_label(as_of)).alias("month_folder"),
        F.lit(None).cast("string").alias("folder"),
        "file_name",
        F.lit(1).cast("long").alias("size_bytes"),
    )
    assert recordings.sync_plan(calls, listing, archive.unionByName(copied), as_of).count() == 0


def test_distinct_parcels_within_five_percent(spark, sf001):
    sales = read_table(spark, sf001, "property_sales")
    est = {r.sale_year: (r.n_parcels, r.n_rows) for r in property_sales.distinct_parcels_by_year(sales).collect()}
    exact = {
        r.y: (r.p, r.n)
        for r in sales.groupBy(F.year("sale_date").alias("y")).agg(
            F.count_distinct("parcel_id").alias("p"), F.count("*").alias("n")
        ).collect()
    }
    assert est.keys() == exact.keys()
    for year, (n_parcels, n_rows) in est.items():
        assert abs(n_parcels - exact[year][0]) <= 0.05 * exact[year][0]
        assert n_rows == exact[year][1]


def test_price_quantiles_within_rank_tolerance(spark, sf001):
    sales = read_table(spark, sf001, "property_sales")
    est = property_sales.price_quantiles(sales).collect()
    prices = (
        sales.filter(F.col("sale_price").isNotNull())
        .groupBy("tax_district", F.year("sale_date").alias("y"))
        .agg(F.sort_array(F.collect_list("sale_price")).alias("p"))
        .collect()
    )
    sorted_prices = {(r.tax_district, r.y): r.p for r in prices}
    for row in est:
        values = sorted_prices.get((row.tax_district, row.sale_year), [])
        assert row.n_prices == len(values)
        if not values:
            assert row.p50 is None and row.p90 is None
            continue
        for q, got in ((0.5, row.p50), (0.9, row.p90)):
            allowed = max(1, 0.01 * len(values))
            ranks = [i for i, v in enumerate(values, start=1) if v == got]
            assert ranks and min(abs(r - q * len(values)) for r in ranks) <= allowed + 1


def test_archive_listing_from_folders(spark, scratch):
    month = f"{scratch}/2024/2-February 2024"
    write_files(month, ["loose.wav"])
    write_files(f"{month}/02_01_2024", ["a.wav"])
    os.makedirs(f"{month}/02_02_2024")
    write_files(f"{month}/02_01_2024/deeper", ["skip.wav"])
    rows = sorted(
        (r.folder or "", r.file_name or "")
        for r in recordings.archive_listing_of(spark, scratch, dt.date(2024, 2, 20)).collect()
    )
    assert rows == [("", "loose.wav"), ("02_01_2024", "a.wav"), ("02_02_2024", "")]
    assert recordings.archive_listing_of(spark, f"{scratch}/none", dt.date(2024, 2, 20)).count() == 0

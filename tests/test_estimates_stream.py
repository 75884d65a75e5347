"""Estimates merged from stored sketches, against exact values."""

from pathlib import Path

from pyspark.sql import functions as F

from tablecraft.sources.tables import read_table
from tablecraft.streaming import estimates


def test_yearly_estimates_from_monthly_sketches(spark, data_root, scratch):
    sales = read_table(spark, str(data_root / "sf0.1"), "property_sales")
    landing = f"{scratch}/landing"
    Path(landing).mkdir()
    run = lambda: estimates.stream_sale_estimates(spark, landing, f"{scratch}/sketches", f"{scratch}/ck", 1, sales.schema)
    assert run().count() == 0
    for part in sales.randomSplit([0.5, 0.3, 0.2], 1):
        part.coalesce(1).write.mode("append").parquet(landing)
    found = {(r.tax_district, r.sale_year): r for r in run().collect()}
    exact = sales.groupBy("tax_district", F.year("sale_date").alias("y")).agg(
        F.count("*").alias("n"), F.count_distinct("parcel_id").alias("parcels"),
        F.sort_array(F.collect_list("sale_price")).alias("prices"),
    ).collect()
    assert len(found) == len(exact) > 20
    for group in exact:
        r, prices = found[group.tax_district, group.y], group.prices
        assert (r.n_rows, r.n_prices) == (group.n, len(prices))
        assert abs(r.n_parcels - group.parcels) <= 0.05 * group.parcels
        for share, value in ((0.5, r.p50), (0.9, r.p90)):
            below, upto = sum(p < value for p in prices), sum(p <= value for p in prices)
            slack = max(1, 0.01 * len(prices))
            assert value in prices and below - slack <= share * len(prices) <= upto + slack


def test_districts_without_prices(spark):
    sales = spark.createDataFrame(
        [("a", "2020-01-05", None, "p"), (None, None, 2.0, None)], "tax_district string, d string, sale_price double, parcel_id string"
    ).withColumn("sale_date", F.col("d").cast("timestamp_ntz"))
    found = estimates.yearly_estimates(estimates.merge_sketches(estimates.sale_sketches(sales))).collect()
    assert sorted(map(tuple, found), key=repr) == [("a", 2020, 1, 1, 0, None, None), (None, None, 1, 0, 1, 2.0, 2.0)]

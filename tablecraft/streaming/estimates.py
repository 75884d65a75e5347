"""Estimates of the sale register that add up: sketches stored per district and month.

Distinct counts and quantiles can't be summed, but their sketches can be merged. Each batch of
records leaves one sketch of either kind for each district and month it touches; yearly
figures, or those of any span of months, are merged from these without reading sales again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablecraft.streaming.jobs import read_landing
from tablecraft.streaming.rollups import fold_stream

PARCEL_BITS = 14  # 2^14 registers: a standard error of 0.8 %
PRICE_SIZE = 1000  # of a quantile sketch: ranks are off by about 0.3 %
GROUP = ["tax_district", "month"]


def sale_sketches(sales: DataFrame) -> DataFrame:
    """Row and price counts, and sketches of parcels and prices, per tax district and month."""
    return sales.groupBy("tax_district", F.trunc("sale_date", "month").alias("month")).agg(
        F.count("*").alias("n_rows"),
        F.count("sale_price").alias("n_prices"),
        F.hll_sketch_agg("parcel_id", PARCEL_BITS).alias("parcels"),
        F.kll_sketch_agg_double("sale_price", PRICE_SIZE).alias("prices"),
    )


def merge_sketches(sketches: DataFrame, *group: str) -> DataFrame:
    """The same for larger groups, per tax district and month unless told otherwise."""
    return sketches.groupBy(*(group or GROUP)).agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.sum("n_prices").cast("bigint").alias("n_prices"),
        F.hll_union_agg("parcels").alias("parcels"),
        F.kll_merge_agg_double("prices", PRICE_SIZE).alias("prices"),
    )


def yearly_estimates(sketches: DataFrame) -> DataFrame:
    """Distinct parcels, median and 90th percentile of prices per tax district and year.

    Columns: tax_district, sale_year, n_rows, n_parcels, n_prices, p50, p90. Row and price
    counts are exact; quantiles are prices of the group, NULL if it has none.
    """
    yearly = merge_sketches(sketches.withColumn("sale_year", F.year("month")), "tax_district", "sale_year")
    quantile = lambda rank: F.when(F.col("n_prices") > 0, F.kll_sketch_get_quantile_double("prices", F.lit(rank)))
    return yearly.select(
        "tax_district", "sale_year", "n_rows", F.hll_sketch_estimate("parcels").alias("n_parcels"),
        "n_prices", quantile(0.5).alias("p50"), quantile(0.9).alias("p90"),
    )


def stream_sale_estimates(
    spark: SparkSession, source: str, table: str, checkpoint: str,
    max_files_per_trigger: int | None = None, schema: StructType | str | None = None,
) -> DataFrame:
    """Add newly arrived sales to the stored sketches; return the yearly estimates."""
    rows = read_landing(spark, source, max_files_per_trigger, schema)
    return yearly_estimates(fold_stream(rows, table, checkpoint, sale_sketches, merge_sketches))

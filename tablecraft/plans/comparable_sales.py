"""Sale prices beside those of comparable sales shortly before, to spot sales off the market."""

from __future__ import annotations

from collections import Counter
from itertools import chain, groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.plans.property_sales import CLEAN_PROPERTY_SALES_SQL, SALES, clean_sales
from tablecraft.session import checkpoint_dir
from tablecraft.sources.tables import read_table

COMPARABLES = 5
LONGEST_DAYS = 365
ALIKE = ["land_use", "bedrooms", "city"]

# With five sales of any one parcel among the latest ten, five others remain whichever parcel is left out.
KEPT = 2 * COMPARABLES
LATEST_TYPE = (
    "land_use string, bedrooms int, city string, day int, days array<int>, parcels array<string>, prices array<double>"
)


def _latest_before(sales: pd.DataFrame) -> pd.DataFrame:
    """For each day of one kind of property, the latest sales before it, latest first."""
    kind = tuple(sales[column].iloc[0] for column in ALIKE)
    sales = sales.sort_values(["day", "unique_id"], ascending=[True, False])
    latest: list[tuple] = []  # day, parcel, price
    rows = []
    columns = zip(*(sales[c].tolist() for c in ("day", "parcel_id", "sale_price", "priced")))
    for day, own in groupby(columns, key=itemgetter(0)):
        rows.append((*kind, day, *([sale[i] for sale in latest] for i in range(3))))
        kept, seen = [], Counter()
        for sale in chain((sale[:3] for sale in own if sale[3]), latest):
            seen[sale[1]] += 1
            if seen[sale[1]] <= COMPARABLES:
                kept.append(sale)
            if len(kept) == KEPT:
                break
        latest = kept
    return pd.DataFrame(rows, columns=[*ALIKE, "day", "days", "parcels", "prices"])


def latest_sales(sales: DataFrame) -> DataFrame:
    """For each kind of property and day (a number) of a sale, the latest sales before that day.

    Of each day only the few sales that can matter leave their task, so what is brought
    together for one kind grows with the days of the register, not with its sales.
    """
    known = sales.dropna(subset=[*ALIKE, "day", "parcel_id"]).withColumn("priced", F.col("sale_price").isNotNull())
    day = [*ALIKE, "day", "priced"]
    newest = F.desc("unique_id")
    of_parcel = known.withColumn("place", F.row_number().over(Window.partitionBy(*day, "parcel_id").orderBy(newest)))
    few = of_parcel.where(F.col("place") <= COMPARABLES)
    few = few.withColumn("place", F.row_number().over(Window.partitionBy(*day).orderBy(newest)))
    return few.where(F.col("place") <= KEPT).drop("place").groupBy(*ALIKE).applyInPandas(_latest_before, LATEST_TYPE)


def compare_prices(cleaned: DataFrame) -> DataFrame:
    """Each sale of the cleaned register with the median price of its latest comparable sales.

    Comparable are sales of other parcels in the same city, with the same land use and number of
    bedrooms, one to 365 days earlier. The latest five count; of one day, those recorded last.
    """
    checkpoint_dir(cleaned.sparkSession)
    sales = cleaned.select(
        "unique_id", "parcel_id", F.col("sale_date_converted").alias("sale_date"), "sale_price", "land_use",
        "bedrooms", F.lower(F.trim("property_split_city")).alias("city"), F.unix_date("sale_date_converted").alias("day"),
    ).checkpoint()
    joined = sales.join(latest_sales(sales), [*ALIKE, "day"], "left")
    usable = F.filter(
        F.arrays_zip("days", "parcels", "prices"),
        lambda s: (s["parcels"] != F.col("parcel_id")) & (F.col("day") - s["days"] <= LONGEST_DAYS),
    )
    prices = F.array_sort(F.transform(F.slice(usable, 1, COMPARABLES), lambda s: s["prices"]))
    found = joined.withColumn("prices", F.coalesce(prices, F.array().cast("array<double>")))
    found = found.withColumn("n_comparables", F.size("prices"))
    lower, upper = F.expr("get(prices, (n_comparables - 1) div 2)"), F.expr("get(prices, n_comparables div 2)")
    found = found.withColumn("expected_price", F.when(F.col("n_comparables") > 0, (lower + upper) / 2))
    difference = F.try_divide(F.col("sale_price") - F.col("expected_price"), "expected_price") * 100
    return found.select(
        "unique_id", "parcel_id", "sale_date", "sale_price", "n_comparables", "expected_price",
        difference.alias("price_difference_pct"),
    )


def comparable_sale_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale's price beside what its latest comparable sales lead to expect."""
    return compare_prices(clean_sales(read_table(spark, folder, SALES)))


COMPARABLE_SALE_PRICES_SQL = f"""
WITH s AS MATERIALIZED (
  SELECT unique_id, parcel_id, sale_date_converted AS sale_date, sale_price, land_use, bedrooms,
         lower(trim(property_split_city)) AS city
  FROM ({CLEAN_PROPERTY_SALES_SQL})),
c AS (
  SELECT a.unique_id,
         max_by(b.sale_price, (b.sale_date, b.unique_id), {COMPARABLES}) AS prices
  FROM s a JOIN s b ON a.land_use = b.land_use AND a.bedrooms = b.bedrooms AND a.city = b.city
    AND b.sale_date < a.sale_date AND b.sale_date >= a.sale_date - {LONGEST_DAYS}
    AND a.parcel_id <> b.parcel_id AND b.sale_price IS NOT NULL
  GROUP BY a.unique_id)
SELECT s.unique_id, parcel_id, sale_date, sale_price, CAST(coalesce(len(prices), 0) AS INTEGER) AS n_comparables,
       list_median(prices) AS expected_price,
       (sale_price - list_median(prices)) / nullif(list_median(prices), 0) * 100 AS price_difference_pct
FROM s LEFT JOIN c ON s.unique_id = c.unique_id
"""

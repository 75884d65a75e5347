"""Cleaning and summarising a county property-sale register.

The register (``property_sales``) has one row per recorded sale. Cleaning runs, in order:
date-only sale date, missing property addresses filled from another sale of the same
parcel, the address split into street and city, the owner address split into street,
city and state, the sold-as-vacant flag recoded, repeated sales removed keeping the lowest
record id, and unused columns dropped. The steps form one lazy plan and one write to a
new location; the source is never changed.

A single parcel may hold a large share of the rows (condominium masters do). Filling and
de-duplication therefore group with partial aggregation and join full rows only to
one-row-per-key tables, never sorting a parcel's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.functions import recode_yes_no, split_first
from tablecraft.functions.text import address_parts, pick_from_right
from tablecraft.operators.cleaning import (
    fill_from_peers,
    keep_lowest_per_group,
    number_duplicates,
    peer_candidates,
)
from tablecraft.operators.relational import drop_columns, join_null_safe, value_counts
from tablecraft.session import new_run_path
from tablecraft.sources.sinks import read_back, write_table
from tablecraft.sources.tables import read_table

SALES = "property_sales"
# A sale is identified by these values; rows equal in all of them are the same sale.
SALE_KEYS = ["parcel_id", "property_address", "sale_price", "sale_date_converted", "legal_reference"]
# Columns the cleaned register no longer needs.
UNUSED_COLUMNS = ["owner_address", "tax_district", "property_address", "sale_date"]
# Relative standard deviation of the distinct-parcel estimate (well inside a 5% error).
DISTINCT_RSD = 0.01
# Rank accuracy of the price quantiles: error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# Of sketches that are merged: 2^14 registers for parcels, and items kept of a set of prices.
SKETCH_BITS, SKETCH_SIZE = 14, 1000


def sales_by_parcel(sales: DataFrame) -> DataFrame:
    """Every sale, ordered by parcel and then record id.

    The record id in the sort key lets range partitioning cut a parcel holding many rows
    across tasks, where a sort on the parcel alone would put all of them in one.
    """
    return sales.orderBy(F.asc_nulls_first("parcel_id"), F.asc_nulls_first("unique_id"))


def property_sales_by_parcel(spark: SparkSession, folder: str) -> DataFrame:
    """The whole register ordered by parcel, as inspected before filling addresses."""
    return sales_by_parcel(read_table(spark, folder, SALES))


PROPERTY_SALES_BY_PARCEL_SQL = """
SELECT * FROM property_sales ORDER BY parcel_id NULLS FIRST, unique_id
"""


def with_sale_day(sales: DataFrame) -> DataFrame:
    """Add ``sale_date_converted``, the calendar date of the sale."""
    return sales.withColumn("sale_date_converted", F.to_date("sale_date"))


def fill_addresses(sales: DataFrame) -> DataFrame:
    """Fill a missing property address from the same parcel (smallest address wins)."""
    return fill_from_peers(sales, "parcel_id", "property_address")


def split_addresses(sales: DataFrame) -> DataFrame:
    """Street and city of the property; street, city and state of the owner.

    The owner address is cut once into an array in its own projection, so the three
    parts reuse it instead of splitting the text three times per row.
    """
    street, city = split_first("property_address", ",")
    with_parts = sales.withColumn("__owner_parts", address_parts("owner_address"))
    return with_parts.withColumns(
        {
            "property_split_address": street,
            "property_split_city": city,
            "owner_split_address": pick_from_right("__owner_parts", 3),
            "owner_split_city": pick_from_right("__owner_parts", 2),
            "owner_split_state": pick_from_right("__owner_parts", 1),
        }
    ).drop("__owner_parts")


def recode_vacancy(sales: DataFrame) -> DataFrame:
    return sales.withColumn("sold_as_vacant", recode_yes_no("sold_as_vacant"))


def remove_repeated_sales(sales: DataFrame) -> DataFrame:
    """Keep the lowest ``unique_id`` of each sale (keys compared with NULLs equal)."""
    return keep_lowest_per_group(sales, SALE_KEYS, "unique_id")


def clean_sales(sales: DataFrame) -> DataFrame:
    """The whole cleaning, as one lazy plan.

    Unused columns that are not sale keys are dropped before duplicate removal, which
    gives the same rows and keeps them out of its shuffle; the property address, a sale
    key, is dropped after it.
    """
    not_keys = [c for c in UNUSED_COLUMNS if c not in SALE_KEYS]
    keys_only = [c for c in UNUSED_COLUMNS if c in SALE_KEYS]
    return (
        sales.transform(with_sale_day)
        .transform(fill_addresses)
        .transform(split_addresses)
        .transform(recode_vacancy)
        .transform(lambda df: drop_columns(df, not_keys))
        .transform(remove_repeated_sales)
        .transform(lambda df: drop_columns(df, keys_only))
    )


def clean_property_sales(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the cleaned register to a new location and return it."""
    target = output or new_run_path(spark, "clean_property_sales")
    write_table(clean_sales(read_table(spark, folder, SALES)), target)
    return read_back(spark, target)


# Reference SQL (DuckDB) for the cleaning, filling and duplicate reports.
_FILLED_SQL = """
WITH donors AS (
  SELECT parcel_id, min(property_address) AS donor FROM property_sales
  WHERE parcel_id IS NOT NULL AND property_address IS NOT NULL GROUP BY parcel_id)
SELECT s.*, CAST(s.sale_date AS DATE) AS sale_day, coalesce(s.property_address, d.donor) AS filled_address
FROM property_sales s LEFT JOIN donors d ON s.parcel_id = d.parcel_id
"""

_NUMBERED_SQL = f"""
SELECT *, row_number() OVER (
    PARTITION BY parcel_id, filled_address, sale_price, sale_day, legal_reference ORDER BY unique_id) AS row_num,
  min(unique_id) OVER (PARTITION BY parcel_id, filled_address, sale_price, sale_day, legal_reference)
    AS kept_unique_id
FROM ({_FILLED_SQL}) f
"""


def _owner_part_sql(n: int) -> str:
    parts = "string_split_regex(owner_address, '[.,]')"
    return f"CASE WHEN len({parts}) <= 4 THEN nullif({parts}[-{n}], '') END"


CLEAN_PROPERTY_SALES_SQL = f"""
SELECT unique_id, parcel_id, land_use, sale_price, legal_reference,
       CASE upper(rtrim(sold_as_vacant)) WHEN 'Y' THEN 'Yes' WHEN 'N' THEN 'No' ELSE sold_as_vacant END
         AS sold_as_vacant,
       owner_name, acreage, land_value, building_value, total_value, year_built, bedrooms, full_bath, half_bath,
       sale_day AS sale_date_converted,
       CASE WHEN strpos(filled_address, ',') > 0
            THEN substr(filled_address, 1, strpos(filled_address, ',') - 1) END AS property_split_address,
       CASE WHEN strpos(filled_address, ',') > 0
            THEN substr(filled_address, strpos(filled_address, ',') + 1) ELSE filled_address END
         AS property_split_city,
       {_owner_part_sql(3)} AS owner_split_address,
       {_owner_part_sql(2)} AS owner_split_city,
       {_owner_part_sql(1)} AS owner_split_state
FROM ({_NUMBERED_SQL}) n WHERE row_num = 1
"""


def filled_addresses(sales: DataFrame) -> DataFrame:
    return fill_addresses(sales).select("unique_id", "parcel_id", "property_address")


def fill_property_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale with its property address filled from the same parcel when missing."""
    return filled_addresses(read_table(spark, folder, SALES))


FILL_PROPERTY_ADDRESSES_SQL = f"""
SELECT unique_id, parcel_id, filled_address AS property_address FROM ({_FILLED_SQL}) f
"""


def address_peers(sales: DataFrame) -> DataFrame:
    return peer_candidates(sales, "parcel_id", "unique_id", "property_address")


def address_peer_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """For each sale lacking an address: peers of its parcel, those with an address, and the value chosen."""
    return address_peers(read_table(spark, folder, SALES))


ADDRESS_PEER_CANDIDATES_SQL = """
WITH g AS (
  SELECT parcel_id, count(*) AS n, count(property_address) AS n_addr,
         count(DISTINCT property_address) AS n_distinct, min(property_address) AS smallest
  FROM property_sales WHERE parcel_id IS NOT NULL GROUP BY parcel_id)
SELECT s.unique_id, s.parcel_id, coalesce(g.n - 1, 0) AS n_peers, coalesce(g.n_addr, 0) AS n_peers_with_address,
       coalesce(g.n_distinct, 0) AS n_distinct_addresses, g.smallest AS filled_address
FROM property_sales s LEFT JOIN g ON s.parcel_id = g.parcel_id WHERE s.property_address IS NULL
"""


def vacancy_counts(sales: DataFrame) -> DataFrame:
    """Raw flag values (exact text) with their counts, least frequent first."""
    return value_counts(sales, "sold_as_vacant", "n").orderBy(F.asc("n"))


def vacancy_flag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sold-as-vacant values with their counts, least frequent first."""
    return vacancy_counts(read_table(spark, folder, SALES))


VACANCY_FLAG_COUNTS_SQL = """
SELECT sold_as_vacant, count(sold_as_vacant) AS n FROM property_sales GROUP BY sold_as_vacant ORDER BY n
"""


def duplicate_sales(sales: DataFrame) -> DataFrame:
    """Records the cleaning deletes, each with the record kept in its place."""
    keyed = fill_addresses(with_sale_day(sales))
    numbered = number_duplicates(keyed, SALE_KEYS, "unique_id").filter(F.col("row_num") >= 2)
    return numbered.select(
        "unique_id",
        "parcel_id",
        F.col("property_address").alias("filled_address"),
        "sale_price",
        F.col("sale_date_converted").alias("sale_day"),
        "legal_reference",
        "row_num",
        "kept_unique_id",
    )


def duplicate_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Records the cleaning removes as repeated sales, each with the record kept in its place."""
    return duplicate_sales(read_table(spark, folder, SALES))


DUPLICATE_SALES_REPORT_SQL = f"""
SELECT unique_id, parcel_id, filled_address, sale_price, sale_day, legal_reference,
       CAST(row_num AS INTEGER) AS row_num, kept_unique_id
FROM ({_NUMBERED_SQL}) n WHERE row_num >= 2
"""


def city_month_sales(cleaned: DataFrame) -> DataFrame:
    """Monthly count and value of sales per city of a cleaned register."""
    keyed = cleaned.select(
        F.trim("property_split_city").alias("city"),
        F.trunc("sale_date_converted", "month").alias("month"),
        "sale_price",
    )
    return keyed.groupBy("city", "month").agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.sum("sale_price").alias("total_price"),
        F.avg("sale_price").alias("avg_price"),
    )


def distinct_sales(sales: DataFrame) -> DataFrame:
    """One row per sale of the cleaned register, holding only the sale keys.

    Duplicate removal keeps one row per distinct key combination, and the city, month
    and price are all derived from those keys, so a distinct over the keys (a hash
    aggregate) gives the same rows as the cleaned register for reports that need no
    other column.
    """
    keys = fill_addresses(with_sale_day(sales)).select(*SALE_KEYS).distinct()
    street, city = split_first("property_address", ",")
    return keys.withColumns({"property_split_address": street, "property_split_city": city})


def sales_by_city_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly count and value of sales per city of the cleaned register."""
    return city_month_sales(distinct_sales(read_table(spark, folder, SALES)))


SALES_BY_CITY_MONTH_SQL = f"""
WITH c AS ({CLEAN_PROPERTY_SALES_SQL})
SELECT trim(property_split_city) AS city, CAST(date_trunc('month', sale_date_converted) AS DATE) AS month,
       count(*) AS n_sales, sum(sale_price) AS total_price, avg(sale_price) AS avg_price
FROM c GROUP BY 1, 2
"""


def distinct_parcels_by_year(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct parcels and exact row count per sale year (HyperLogLog++)."""
    return sales.groupBy(F.year("sale_date").alias("sale_year")).agg(
        F.approx_count_distinct("parcel_id", rsd).alias("n_parcels"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def approx_distinct_parcels_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct parcels sold per year (within 5%), with exact row counts."""
    return distinct_parcels_by_year(read_table(spark, folder, SALES))


def price_quantiles(sales: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of sale price per district and year."""
    grouped = sales.groupBy("tax_district", F.year("sale_date").alias("sale_year")).agg(
        F.count("sale_price").alias("n_prices"),
        F.percentile_approx("sale_price", [0.5, 0.9], accuracy).alias("__q"),
    )
    return grouped.select(
        "tax_district",
        "sale_year",
        "n_prices",
        F.col("__q")[0].alias("p50"),
        F.col("__q")[1].alias("p90"),
    )


def approx_sale_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile sale price per tax district and year."""
    return price_quantiles(read_table(spark, folder, SALES))


def market_trend(cleaned: DataFrame) -> DataFrame:
    """Sales, parcels and median price of the last twelve months, per land use and month.

    Months run from a land use's first sale to its last, those without sales included. Each
    month's sales leave a sketch of parcels and one of prices, of which every row merges
    twelve, so sales are read once. Parcels and medians are estimates, off by about one percent
    and by less than one percent of the ranks. change_pct compares the median with the one
    twelve months before.
    """
    month = F.trunc("sale_date_converted", "month").alias("month")
    monthly = cleaned.where("sale_date_converted IS NOT NULL").groupBy("land_use", month).agg(
        F.count("*").alias("n_sales"),
        F.hll_sketch_agg("parcel_id", SKETCH_BITS).alias("parcels"),
        F.count("sale_price").alias("n_prices"),
        F.kll_sketch_agg_double("sale_price", SKETCH_SIZE).alias("prices"),
    )
    span = F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month"))
    months = monthly.groupBy("land_use").agg(span.alias("months")).select("land_use", F.explode("months").alias("month"))
    later = F.explode(F.sequence(F.lit(0), F.lit(11))).alias("later")
    covering = monthly.select("*", later).withColumn("month", F.add_months("month", F.col("later")))
    merged = covering.groupBy("land_use", "month").agg(
        F.sum("n_sales").cast("bigint").alias("n_sales"),
        F.hll_sketch_estimate(F.hll_union_agg("parcels")).alias("n_parcels"),
        F.sum("n_prices").alias("n_prices"),
        F.kll_merge_agg_double("prices", SKETCH_SIZE).alias("prices"),
    )
    median = F.when(F.col("n_prices") > 0, F.kll_sketch_get_quantile_double("prices", F.lit(0.5)))
    rows = join_null_safe(months, merged, ["land_use", "month"], "left").select(
        "land_use", "month", F.coalesce("n_sales", F.lit(0)).alias("n_sales"),
        F.coalesce("n_parcels", F.lit(0)).alias("n_parcels"), median.alias("median_price"),
    )
    before = F.lag("median_price", 12).over(Window.partitionBy("land_use").orderBy("month"))
    return rows.withColumn("change_pct", F.try_divide(F.col("median_price") - before, before) * 100)


def housing_market_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling twelve-month sales, parcels and median price of the cleaned register per land use."""
    return market_trend(clean_sales(read_table(spark, folder, SALES)))


def resale_changes(cleaned: DataFrame) -> DataFrame:
    """Each sale of the cleaned register with the property's previous sale, if it has one.

    A property is a parcel and an address, written however. Its sales are reduced to one per
    day before they are put in order, so a parcel with many units or copies stays spread out.
    """
    address = F.concat(F.coalesce("property_split_address", F.lit("")), F.coalesce("property_split_city", F.lit("")))
    sales = cleaned.where("parcel_id IS NOT NULL AND sale_date_converted IS NOT NULL").select(
        "unique_id", "parcel_id", F.col("sale_date_converted").alias("sale_date"), "sale_price",
        F.replace(F.lower(address), F.lit(" "), F.lit("")).alias("place"),
    )
    keys = ["parcel_id", "place"]
    last = F.max(F.struct("unique_id", "sale_date", "sale_price")).alias("last")
    days = sales.groupBy(*keys, "sale_date").agg(last)
    order = Window.partitionBy(*keys).orderBy("sale_date")
    days = days.select(*keys, "sale_date", F.lag("last").over(order).alias("previous")).where("previous IS NOT NULL")
    change = F.try_divide(F.col("sale_price") - F.col("previous.sale_price"), F.col("previous.sale_price")) * 100
    return sales.join(days, [*keys, "sale_date"]).select(
        "unique_id", "parcel_id", "sale_date", "sale_price",
        F.col("previous.unique_id").alias("previous_unique_id"),
        F.col("previous.sale_date").alias("previous_sale_date"),
        F.col("previous.sale_price").alias("previous_price"),
        F.date_diff("sale_date", "previous.sale_date").alias("days_held"),
        change.alias("price_change_pct"),
    )


def property_resale_changes(spark: SparkSession, folder: str) -> DataFrame:
    """For each resale: the previous sale, the days between them and the change in price."""
    return resale_changes(clean_sales(read_table(spark, folder, SALES)))


PROPERTY_RESALE_CHANGES_SQL = f"""
WITH s AS (SELECT unique_id, parcel_id, sale_date_converted AS sale_date, sale_price,
                  replace(lower(coalesce(property_split_address, '') || coalesce(property_split_city, '')), ' ', '') AS place
           FROM ({CLEAN_PROPERTY_SALES_SQL})),
p AS (SELECT a.*, b.unique_id AS previous_unique_id, b.sale_date AS previous_sale_date, b.sale_price AS previous_price
      FROM s a JOIN s b ON a.parcel_id = b.parcel_id AND a.place = b.place AND b.sale_date < a.sale_date
      QUALIFY row_number() OVER (PARTITION BY a.unique_id ORDER BY b.sale_date DESC, b.unique_id DESC) = 1)
SELECT unique_id, parcel_id, sale_date, sale_price, previous_unique_id, previous_sale_date, previous_price,
       CAST(sale_date - previous_sale_date AS INTEGER) AS days_held,
       (sale_price - previous_price) / nullif(previous_price, 0) * 100 AS price_change_pct
FROM p
"""

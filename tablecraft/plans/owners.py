"""Who owns how much: parcels of one owner under several names and mailing addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.operators.components import linked_groups
from tablecraft.plans.property_sales import SALES
from tablecraft.session import checkpoint_dir, new_run_path
from tablecraft.sources.sinks import read_back, write_table
from tablecraft.sources.tables import read_table


def _written_alike(column: str) -> Column:
    """The text in lower case without spaces; null if nothing is left."""
    return F.nullif(F.replace(F.lower(column), F.lit(" "), F.lit("")), F.lit(""))


def owner_records(sales: DataFrame) -> DataFrame:
    """Sales that name an owner or an owner's address, each with ``owner_id``.

    Records with the same name or the same address, however spaced or capitalised, have one
    owner, and so have all that a chain of such records connects. An address without a digit
    names only a city and connects nothing. ``owner_id`` is the owner's lowest ``unique_id``.
    """
    checkpoint_dir(sales.sparkSession)
    address = _written_alike("owner_address")
    records = sales.where("owner_name IS NOT NULL OR owner_address IS NOT NULL").select(
        "unique_id", "parcel_id", "owner_name", _written_alike("owner_name").alias("name"),
        F.when(address.rlike("[0-9]"), address).alias("address"),
    )
    # The first letter keeps names, addresses and records that nothing connects apart.
    name, place = F.concat(F.lit("n"), "name"), F.concat(F.lit("a"), "address")
    groups = linked_groups(records.select(name.alias("a"), place.alias("b")))
    alone = F.concat(F.lit("r"), F.col("unique_id").cast("string"))
    nodes = records.withColumn("node", F.coalesce(name, place, alone))
    labelled = nodes.join(groups, "node", "left").withColumn("label", F.coalesce("label", "node")).drop("node").checkpoint()
    owners = labelled.groupBy("label").agg(F.min("unique_id").alias("owner_id")).checkpoint()
    return labelled.join(owners, "label").drop("label")


def portfolios(records: DataFrame) -> DataFrame:
    """One row per owner of at least two parcels, from the result of :func:`owner_records`."""
    counts = records.groupBy("owner_id").agg(
        F.min(F.when(F.col("name").isNotNull(), F.col("owner_name"))).alias("owner_name"),
        F.count("*").alias("n_records"),
        F.countDistinct("parcel_id").alias("n_parcels"),
        F.countDistinct("name").alias("n_names"),
        F.countDistinct("address").alias("n_addresses"),
    )
    return counts.where("n_parcels >= 2")


def owner_portfolios(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Owners of several parcels; each record's ``owner_id`` is written to ``output``, a new table."""
    target = output or new_run_path(spark, "owner_records")
    write_table(owner_records(read_table(spark, folder, SALES)), target)
    return portfolios(read_back(spark, target))

"""The vaccination coverage report, kept current as days arrive late or are corrected.

A running total over years would change with every late day. Here it only runs within a month,
and what a location had before the month is kept apart as one number for each location and
month. So a batch rewrites the months that it has days of, and readers add the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablecraft.functions import percent, whole_number
from tablecraft.operators.relational import running_sum
from tablecraft.plans.epidemic import paired_days, paired_steps
from tablecraft.sources.versions import current, publish, read_parts, write_parts
from tablecraft.streaming.jobs import read_landing

CASES, VACCINATIONS = "cases", "vaccinations"
# Rows as they arrived, of both tables; what one of them lacks is NULL.
DAYS = (
    "source string, location string, date timestamp_ntz, continent string, population double, "
    "new_vaccinations string, month string"
)
ROWS = (
    "continent string, location string, date timestamp_ntz, population double, new_vaccinations string, "
    "in_month bigint, month string"
)
TOTALS = "location string, total bigint, month string"


def _days(rows: DataFrame, source: str) -> DataFrame:
    """Rows that can be paired, in the schema DAYS."""
    given = ["continent", "population"] if source == CASES else ["new_vaccinations"]
    types = {"continent": "string", "population": "double", "new_vaccinations": "string"}
    return rows.where("location IS NOT NULL AND date IS NOT NULL").select(
        F.lit(source).alias("source"), "location", "date",
        *[(F.col(c) if c in given else F.lit(None)).cast(t).alias(c) for c, t in types.items()],
        F.date_format("date", "yyyy-MM").alias("month"),
    )


def take_days(days: DataFrame, table: str, replace: bool = False, batches: dict[str, int] | None = None) -> None:
    """Add rows to the report, or put them in place of those of the same source, location and day.

    All months with such rows are computed anew and become valid at once.
    """
    spark = days.sparkSession
    before = current(spark, table)
    if batches and all(before.batches.get(stream, -1) >= n for stream, n in batches.items()):
        return
    new = write_parts(days, table, ["month"], "table=new")
    months = {part.split("/")[1] for part in new}
    touched = {part: folder for part, folder in before.parts.items() if part.split("/")[1] in months}
    stored = read_parts(spark, table, {p: f for p, f in touched.items() if p.startswith("table=days/")}, DAYS)
    arrived = read_parts(spark, table, new, DAYS)
    if replace:
        day = ["source", "location", F.to_date("date").alias("day")]
        corrected = arrived.select(*day).distinct()
        stored = stored.withColumn("day", F.to_date("date")).join(corrected, ["source", "location", "day"], "left_anti").drop("day")
    parts = write_parts(stored.unionByName(arrived), table, ["month"], "table=days")

    all_days = read_parts(spark, table, parts, DAYS)
    cases, vaccinations = (all_days.where(F.col("source") == s) for s in (CASES, VACCINATIONS))
    month = F.date_format("date", "yyyy-MM")
    steps = paired_steps(cases.where("continent IS NOT NULL"), vaccinations, "bigint").withColumn("month", month)
    rows = running_sum(
        paired_days(cases, vaccinations).withColumn("month", month), whole_number("new_vaccinations"),
        ["location", "month"], ["date"], "in_month", dtype="bigint", null_safe=False, steps=steps,
    )
    totals = steps.groupBy("location", "month").agg(F.sum("__step").cast("bigint").alias("total"))
    parts |= write_parts(rows, table, ["month"], "table=rows") | write_parts(totals, table, ["month"], "table=totals")
    kept = {part: folder for part, folder in before.parts.items() if part not in touched}
    publish(spark, table, before, {**kept, **parts}, batches)


def read_coverage(spark: SparkSession, table: str) -> DataFrame:
    """The report over all days that have arrived, with the columns of ``vaccination_coverage``."""
    version = current(spark, table)
    rows = read_parts(spark, table, version.under("table=rows/"), ROWS)
    totals = read_parts(spark, table, version.under("table=totals/"), TOTALS)
    earlier = Window.partitionBy("location").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("location", "month", F.sum("total").over(earlier).alias("before"))
    total = F.coalesce(F.col("before") + F.coalesce("in_month", F.lit(0)), "in_month")
    return (
        rows.join(before, ["location", "month"], "left")
        .select("continent", "location", "date", "population", "new_vaccinations", total.alias("rolling_people_vaccinated"))
        .withColumn("percent_vaccinated", percent("rolling_people_vaccinated", "population"))
    )


def stream_vaccination_coverage(
    spark: SparkSession, cases: str, vaccinations: str, table: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
    cases_schema: StructType | str | None = None, vaccinations_schema: StructType | str | None = None,
) -> DataFrame:
    """Take newly arrived case and vaccination rows into the report; return it.

    The result is that of ``vaccination_coverage`` over all rows so far, in whatever order and
    batches they came.
    """
    arriving = _days(read_landing(spark, cases, max_files_per_trigger, cases_schema), CASES).unionByName(
        _days(read_landing(spark, vaccinations, max_files_per_trigger, vaccinations_schema), VACCINATIONS)
    )

    def take(batch: DataFrame, number: int) -> None:
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        take_days(batch, table, batches={stream: number})

    writer = arriving.writeStream.option("checkpointLocation", checkpoint).foreachBatch(take)
    writer.trigger(availableNow=True).start().awaitTermination()
    return read_coverage(spark, table)


def correct_days(table: str, cases: DataFrame | None = None, vaccinations: DataFrame | None = None) -> None:
    """Put corrected rows in place of all that their table had for the same location and calendar day."""
    for rows, source in ((cases, CASES), (vaccinations, VACCINATIONS)):
        if rows is not None:
            take_days(_days(rows, source), table, replace=True)

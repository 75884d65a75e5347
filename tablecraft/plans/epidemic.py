"""Epidemic analytics over a daily case panel and a daily vaccination panel.

Inputs are ``outbreak_daily`` (one row per location and day: cumulative and new cases,
deaths held as text, population; rows with a NULL continent are pre-aggregated totals
such as World) and ``vaccination_daily`` (new vaccinations held as text). Counts held as
text are read with :func:`tablecraft.functions.whole_number`: NULL stays NULL, blank is
0, and any other non-integer text fails the job rather than being dropped.

Each report is a function of DataFrames plus a job taking ``(spark, folder)`` that reads
the folder's tables. Reference SQL for DuckDB, over views named after the tables, sits
beside each report that it states exactly.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType, TimestampNTZType

from tablecraft.functions import percent, whole_number
from tablecraft.functions.numbers import is_valid_count_text
from tablecraft.operators.relational import (
    filter_like,
    filter_null,
    join_null_safe,
    running_sum,
    sort_ascending,
    sort_descending,
)
from tablecraft.session import new_run_path
from tablecraft.sources.sinks import read_back, replace_view, stage_snapshot, write_buckets, write_table
from tablecraft.sources.tables import read_table, table_path

WAVE_GAP = 14  # most days from one high day of a wave to the next

CASES = "outbreak_daily"
VACCINATIONS = "vaccination_daily"
# Name of the stored view published for dashboards.
PUBLISHED_VIEW = "percent_population_vaccinated"
# Name of the session snapshot of staged coverage measures, and its declared columns,
# filled by position.
STAGED_SNAPSHOT = "percentage_people_vaccinated"
STAGED_SCHEMA = StructType(
    [
        StructField("continent", StringType()),
        StructField("location", StringType()),
        StructField("date", TimestampNTZType()),
        StructField("population", DecimalType(18, 0)),
        StructField("new_vaccinations", DecimalType(18, 0)),
        StructField("rolling_people_vaccinated", DecimalType(18, 0)),
    ]
)

# Count columns held as text, per table, checked by the quarantine report.
COUNT_TEXT_COLUMNS = {
    CASES: ["total_deaths", "new_deaths"],
    VACCINATIONS: ["new_tests", "total_tests", "total_vaccinations", "people_vaccinated", "new_vaccinations"],
}


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, CASES), read_table(spark, folder, VACCINATIONS)


# Whole-number reading of count text in DuckDB, used by the reference SQL below.
_WHOLE = "CASE WHEN {c} IS NULL THEN NULL WHEN trim({c}) = '' THEN 0 ELSE CAST(trim({c}) AS BIGINT) END"


def _whole_sql(c: str) -> str:
    return _WHOLE.format(c=c)


# ---------------------------------------------------------------------------------------
# First look at the panel


def case_panel(cases: DataFrame) -> DataFrame:
    """Core case columns for every row, in location and date order."""
    cols = ["location", "date", "total_cases", "new_cases", "total_deaths", "population"]
    return sort_ascending(cases.select(*cols), ["location", "date"])


def case_panel_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Core case columns per location and day, in location and date order, as first inspected."""
    return case_panel(read_table(spark, folder, CASES))


CASE_PANEL_OVERVIEW_SQL = """
SELECT location, date, total_cases, new_cases, total_deaths, population
FROM outbreak_daily ORDER BY location, date
"""


def vaccination_panel(vaccinations: DataFrame) -> DataFrame:
    """Every column of the vaccination panel, in location and date order."""
    return sort_ascending(vaccinations, ["location", "date"])


def vaccination_panel_overview(spark: SparkSession, folder: str) -> DataFrame:
    """All vaccination rows and columns in location and date order, as first inspected."""
    return vaccination_panel(read_table(spark, folder, VACCINATIONS))


VACCINATION_PANEL_OVERVIEW_SQL = """
SELECT * FROM vaccination_daily ORDER BY location, date
"""


# ---------------------------------------------------------------------------------------
# Daily rates


def case_fatality(cases: DataFrame, pattern: str = "%states%") -> DataFrame:
    """Deaths as a percentage of cases per row, for locations matching ``pattern`` (any case)."""
    kept = filter_like(cases, "location", pattern)
    out = kept.select(
        "location",
        "date",
        "total_cases",
        "total_deaths",
        percent(whole_number("total_deaths"), "total_cases").alias("death_percentage"),
    )
    return sort_ascending(out, ["location", "date"])


def case_fatality_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily cumulative deaths as a percentage of cases for locations whose name contains 'states'."""
    return case_fatality(read_table(spark, folder, CASES))


CASE_FATALITY_BY_DAY_SQL = f"""
SELECT location, date, total_cases, total_deaths,
       CAST({_whole_sql('total_deaths')} AS DOUBLE) / nullif(total_cases, 0) * 100 AS death_percentage
FROM outbreak_daily WHERE location ILIKE '%states%' ORDER BY location, date
"""


def infection_rate(cases: DataFrame) -> DataFrame:
    """Cases as a percentage of population per row, pre-aggregated rows included."""
    out = cases.select(
        "location",
        "date",
        "total_cases",
        "population",
        percent("total_cases", "population").alias("infection_percentage"),
    )
    return sort_ascending(out, ["location", "date"])


def infection_rate_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily cumulative cases as a percentage of population for every location, aggregates included."""
    return infection_rate(read_table(spark, folder, CASES))


INFECTION_RATE_BY_DAY_SQL = """
SELECT location, date, total_cases, population,
       total_cases / nullif(population, 0) * 100 AS infection_percentage
FROM outbreak_daily ORDER BY location, date
"""


# ---------------------------------------------------------------------------------------
# Rankings


def peak_infection(cases: DataFrame) -> DataFrame:
    """Highest case count and infection percentage per (location, population)."""
    out = cases.groupBy("location", "population").agg(
        F.max("total_cases").alias("highest_infection_count"),
        F.max(percent("total_cases", "population")).alias("infection_percentage"),
    )
    return sort_descending(out, "infection_percentage")


def peak_infection_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Highest case count and infection percentage per location and population, highest first."""
    return peak_infection(read_table(spark, folder, CASES))


PEAK_INFECTION_BY_LOCATION_SQL = """
SELECT location, population, max(total_cases) AS highest_infection_count,
       max(total_cases / nullif(population, 0) * 100) AS infection_percentage
FROM outbreak_daily GROUP BY location, population
ORDER BY infection_percentage DESC NULLS LAST
"""


def death_count(cases: DataFrame, by: str = "location", continent: str = "present") -> DataFrame:
    """Largest cumulative death count per group, largest first.

    ``continent='present'`` keeps rows with a continent (an empty string counts as one),
    ``'absent'`` keeps the pre-aggregated rows only.
    """
    rows = filter_null(cases, "continent", is_null=(continent == "absent"))
    out = rows.groupBy(by).agg(F.max(whole_number("total_deaths", "int")).alias("total_death_count"))
    return sort_descending(out, "total_death_count")


def death_count_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Highest cumulative death count per location that has a continent, largest first."""
    return death_count(read_table(spark, folder, CASES), "location", "present")


def death_count_by_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Highest cumulative death count per pre-aggregated location (no continent), largest first."""
    return death_count(read_table(spark, folder, CASES), "location", "absent")


def death_count_by_continent(spark: SparkSession, folder: str) -> DataFrame:
    """Largest single-location death count per continent (not the continent total), largest first."""
    return death_count(read_table(spark, folder, CASES), "continent", "present")


DEATH_COUNT_BY_COUNTRY_SQL = f"""
SELECT location, CAST(max({_whole_sql('total_deaths')}) AS INTEGER) AS total_death_count
FROM outbreak_daily WHERE continent IS NOT NULL GROUP BY location
ORDER BY total_death_count DESC NULLS LAST
"""

DEATH_COUNT_BY_AGGREGATE_SQL = f"""
SELECT location, CAST(max({_whole_sql('total_deaths')}) AS INTEGER) AS total_death_count
FROM outbreak_daily WHERE continent IS NULL GROUP BY location
ORDER BY total_death_count DESC NULLS LAST
"""

DEATH_COUNT_BY_CONTINENT_SQL = f"""
SELECT continent, CAST(max({_whole_sql('total_deaths')}) AS INTEGER) AS total_death_count
FROM outbreak_daily WHERE continent IS NOT NULL GROUP BY continent
ORDER BY total_death_count DESC NULLS LAST
"""


def death_count_relative(cases: DataFrame) -> DataFrame:
    """Largest death count per location with a continent, as a percentage of population."""
    rows = filter_null(cases, "continent", is_null=False)
    out = rows.groupBy("location").agg(
        F.max(whole_number("total_deaths", "int")).alias("total_death_count"),
        F.max("population").alias("population"),
    )
    out = out.withColumn("deaths_per_population", percent("total_death_count", "population"))
    return sort_descending(out, "deaths_per_population")


def death_count_per_population(spark: SparkSession, folder: str) -> DataFrame:
    """Highest death count per location with a continent, as a percentage of its population."""
    return death_count_relative(read_table(spark, folder, CASES))


DEATH_COUNT_PER_POPULATION_SQL = f"""
WITH g AS (
  SELECT location, CAST(max({_whole_sql('total_deaths')}) AS INTEGER) AS total_death_count,
         max(population) AS population
  FROM outbreak_daily WHERE continent IS NOT NULL GROUP BY location)
SELECT location, total_death_count, population,
       CAST(total_death_count AS DOUBLE) / nullif(population, 0) * 100 AS deaths_per_population
FROM g ORDER BY deaths_per_population DESC NULLS LAST
"""


# ---------------------------------------------------------------------------------------
# Global totals


def global_totals(cases: DataFrame, by_date: bool = False) -> DataFrame:
    """Sums of new cases and new deaths over rows with a continent, and their percentage."""
    rows = filter_null(cases, "continent", is_null=False)
    aggs = [
        F.sum("new_cases").alias("total_cases"),
        F.sum(whole_number("new_deaths")).cast("bigint").alias("total_deaths"),
    ]
    out = rows.groupBy("date").agg(*aggs) if by_date else rows.agg(*aggs)
    out = out.withColumn("death_percentage", percent("total_deaths", "total_cases"))
    return sort_ascending(out, ["date"]) if by_date else out


def global_case_fatality(spark: SparkSession, folder: str) -> DataFrame:
    """Worldwide new cases and new deaths over locations with a continent, and their percentage."""
    return global_totals(read_table(spark, folder, CASES), by_date=False)


def global_case_fatality_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Worldwide new cases, new deaths and their percentage for each report date."""
    return global_totals(read_table(spark, folder, CASES), by_date=True)


GLOBAL_CASE_FATALITY_SQL = f"""
WITH s AS (
  SELECT sum(new_cases) AS total_cases, CAST(sum({_whole_sql('new_deaths')}) AS BIGINT) AS total_deaths
  FROM outbreak_daily WHERE continent IS NOT NULL)
SELECT total_cases, total_deaths,
       CAST(total_deaths AS DOUBLE) / nullif(total_cases, 0) * 100 AS death_percentage
FROM s
"""

GLOBAL_CASE_FATALITY_BY_DATE_SQL = f"""
WITH s AS (
  SELECT date, sum(new_cases) AS total_cases, CAST(sum({_whole_sql('new_deaths')}) AS BIGINT) AS total_deaths
  FROM outbreak_daily WHERE continent IS NOT NULL GROUP BY date)
SELECT date, total_cases, total_deaths,
       CAST(total_deaths AS DOUBLE) / nullif(total_cases, 0) * 100 AS death_percentage
FROM s ORDER BY date
"""


def weekly_totals(cases: DataFrame) -> DataFrame:
    """New cases and new deaths per location with a continent and week (weeks start Monday).

    Repeated rows count each time, as in the global totals; new deaths are read as whole
    numbers. The grouping is a partial aggregation, so a location holding many rows costs
    one row per week and task before the shuffle.
    """
    rows = filter_null(cases, "continent", is_null=False)
    week = F.to_date(F.date_trunc("week", F.col("date"))).alias("week_start")
    return rows.groupBy("location", week).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("new_cases").alias("new_cases"),
        F.sum(whole_number("new_deaths")).cast("bigint").alias("new_deaths"),
    )


def weekly_case_totals(spark: SparkSession, folder: str) -> DataFrame:
    """New cases and deaths per location and Monday-based week, for charts of the outbreak."""
    return weekly_totals(read_table(spark, folder, CASES))


WEEKLY_CASE_TOTALS_SQL = f"""
SELECT location, CAST(date_trunc('week', date) AS DATE) AS week_start, count(*) AS n_rows,
       sum(new_cases) AS new_cases, CAST(sum({_whole_sql('new_deaths')}) AS BIGINT) AS new_deaths
FROM outbreak_daily WHERE continent IS NOT NULL
GROUP BY location, CAST(date_trunc('week', date) AS DATE)
"""


def weekly_vaccinations(vaccinations: DataFrame) -> DataFrame:
    """New vaccinations per location and Monday-based week, read as whole numbers."""
    week = F.to_date(F.date_trunc("week", F.col("date"))).alias("week_start")
    return vaccinations.groupBy("location", week).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(whole_number("new_vaccinations")).cast("bigint").alias("new_vaccinations"),
    )


def weekly_vaccination_totals(spark: SparkSession, folder: str) -> DataFrame:
    """New vaccinations per location and Monday-based week, for charts of the campaign."""
    return weekly_vaccinations(read_table(spark, folder, VACCINATIONS))


WEEKLY_VACCINATION_TOTALS_SQL = f"""
SELECT location, CAST(date_trunc('week', date) AS DATE) AS week_start, count(*) AS n_rows,
       CAST(sum({_whole_sql('new_vaccinations')}) AS BIGINT) AS new_vaccinations
FROM vaccination_daily GROUP BY location, CAST(date_trunc('week', date) AS DATE)
"""


def daily_panel(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """One row for each location and calendar day from its first report to its last.

    Of repeated and restated reports of a day the largest value of each count holds. Averages
    cover the seven days ending with the day, and days without a value are left out of them.
    population is that of the latest day that has one.
    """
    day = F.to_date("date").alias("day")
    reports = cases.select(
        "location", day, "continent", "population", "new_cases", whole_number("new_deaths").alias("new_deaths")
    ).unionByName(
        vaccinations.select("location", day, whole_number("new_vaccinations").alias("new_vaccinations")),
        allowMissingColumns=True,
    )
    given = ["continent", "population", "new_cases", "new_deaths", "new_vaccinations"]
    days = reports.groupBy("location", "day").agg(*[F.max(c).alias(c) for c in given])
    places = days.groupBy("location").agg(
        F.max("continent").alias("continent"), F.sequence(F.min("day"), F.max("day")).alias("days")
    )
    every_day = places.select("location", "continent", F.explode("days").alias("day"))
    so_far = Window.partitionBy("location").orderBy("day")
    week = so_far.rowsBetween(-6, 0)
    return (
        every_day.join(days.drop("continent"), ["location", "day"], "left")
        .select(
            "location", "day", "continent", F.last("population", ignorenulls=True).over(so_far).alias("population"),
            "new_cases", "new_deaths", "new_vaccinations",
            F.avg("new_cases").over(week).alias("cases_7d"), F.avg("new_deaths").over(week).alias("deaths_7d"),
            F.sum("new_vaccinations").over(so_far).alias("total_vaccinations"),
        )
        .withColumn("percent_vaccinated", percent("total_vaccinations", "population"))
    )


def epidemic_daily_panel(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the gap-free daily panel of both tables, for dashboards and models, and return it."""
    return _write_and_read(spark, daily_panel(*_tables(spark, folder)), "epidemic_daily_panel", output)


EPIDEMIC_DAILY_PANEL_SQL = f"""
WITH c AS (SELECT location, CAST(date AS DATE) AS day, max(continent) AS continent, max(population) AS population,
                  max(new_cases) AS new_cases, max({_whole_sql('new_deaths')}) AS new_deaths
           FROM outbreak_daily GROUP BY ALL),
v AS (SELECT location, CAST(date AS DATE) AS day, max({_whole_sql('new_vaccinations')}) AS new_vaccinations
      FROM vaccination_daily GROUP BY ALL),
d AS (SELECT location, day FROM c UNION ALL SELECT location, day FROM v),
s AS (SELECT location, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
      FROM d GROUP BY location),
p AS (SELECT s.location, s.day, n.continent,
             last_value(c.population IGNORE NULLS) OVER (PARTITION BY s.location ORDER BY s.day) AS population,
             c.new_cases, c.new_deaths, v.new_vaccinations,
             avg(c.new_cases) OVER week AS cases_7d, avg(c.new_deaths) OVER week AS deaths_7d,
             CAST(sum(v.new_vaccinations) OVER (PARTITION BY s.location ORDER BY s.day) AS BIGINT) AS total_vaccinations
      FROM s LEFT JOIN c ON s.location = c.location AND s.day = c.day
             LEFT JOIN v ON s.location = v.location AND s.day = v.day
             LEFT JOIN (SELECT location, max(continent) AS continent FROM outbreak_daily GROUP BY location) n
               ON s.location = n.location
      WINDOW week AS (PARTITION BY s.location ORDER BY s.day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))
SELECT *, CAST(total_vaccinations AS DOUBLE) / nullif(population, 0) * 100 AS percent_vaccinated FROM p
"""


def waves(panel: DataFrame) -> DataFrame:
    """The waves of each location in a daily panel, numbered by time.

    A day with new cases is high when its weekly average is at least half the highest one of
    such days. High days at most WAVE_GAP days apart belong to one wave, which has all days
    from its first high one to its last.
    """
    place = Window.partitionBy("location")
    so_far = place.orderBy("day")
    average = F.when(F.col("new_cases").isNotNull() & (F.col("cases_7d") > 0), F.col("cases_7d"))
    days = panel.select("location", "day", "new_cases", "new_deaths", average.alias("average"))
    days = days.withColumn("high", F.coalesce(F.col("average") >= F.max("average").over(place) / 2, F.lit(False)))
    before = F.max(F.when(F.col("high"), F.col("day"))).over(so_far.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.col("high") & (before.isNull() | (F.date_diff("day", before) > WAVE_GAP))
    days = days.withColumn("begins", begins.cast("int")).withColumn("wave_no", F.sum("begins").over(so_far).cast("int"))
    end = F.max(F.when(F.col("high"), F.col("day"))).over(Window.partitionBy("location", "wave_no"))
    inside = days.withColumn("end_day", end).where((F.col("wave_no") > 0) & (F.col("day") <= F.col("end_day")))
    peak = F.min(F.when(F.col("high"), F.struct((-F.col("average")).alias("below"), "day"))).alias("peak")
    return inside.groupBy("location", "wave_no").agg(
        F.min("day").alias("start_day"), peak, F.max("end_day").alias("end_day"),
        F.sum("new_cases").alias("total_cases"), F.sum("new_deaths").cast("bigint").alias("total_deaths"),
    ).select(
        "location", "wave_no", "start_day", F.col("peak.day").alias("peak_day"), "end_day",
        (-F.col("peak.below")).alias("peak_cases_7d"), "total_cases", "total_deaths",
        percent("total_deaths", "total_cases").alias("death_percentage"),
    )


def outbreak_waves(spark: SparkSession, folder: str) -> DataFrame:
    """Outbreak waves per location with their peak, cases, deaths and case fatality."""
    return waves(daily_panel(*_tables(spark, folder)))


OUTBREAK_WAVES_SQL = f"""
WITH p AS ({EPIDEMIC_DAILY_PANEL_SQL}),
h AS (SELECT location, day, cases_7d, day - lag(day) OVER (PARTITION BY location ORDER BY day) AS gap
      FROM (SELECT *, max(cases_7d) OVER (PARTITION BY location) AS highest FROM p WHERE new_cases IS NOT NULL)
      WHERE cases_7d > 0 AND cases_7d >= highest / 2),
n AS (SELECT *, 1 + sum(CASE WHEN gap > {WAVE_GAP} THEN 1 ELSE 0 END) OVER (PARTITION BY location ORDER BY day) AS wave_no FROM h),
w AS (SELECT location, CAST(wave_no AS INTEGER) AS wave_no, min(day) AS start_day,
             arg_max(day, (cases_7d, -epoch(day))) AS peak_day, max(day) AS end_day, max(cases_7d) AS peak_cases_7d
      FROM n GROUP BY location, wave_no)
SELECT w.*, sum(p.new_cases) AS total_cases, CAST(sum(p.new_deaths) AS BIGINT) AS total_deaths,
       CAST(sum(p.new_deaths) AS DOUBLE) / nullif(sum(p.new_cases), 0) * 100 AS death_percentage
FROM w JOIN p ON p.location = w.location AND p.day BETWEEN w.start_day AND w.end_day GROUP BY ALL
"""


# ---------------------------------------------------------------------------------------
# Vaccination progress


def paired_days(cases: DataFrame, vaccinations: DataFrame, continent_only: bool = True) -> DataFrame:
    """Case rows paired with vaccination rows of exactly equal location and date.

    Unpaired rows drop out and repeated keys multiply rows (an inner equi-join).
    """
    left = cases.select("continent", "location", "date", "population")
    if continent_only:
        left = filter_null(left, "continent", is_null=False)
    right = vaccinations.select("location", "date", "new_vaccinations")
    return left.join(right, ["location", "date"], "inner").select(
        "continent", "location", "date", "population", "new_vaccinations"
    )


def paired_steps(cases: DataFrame, vaccinations: DataFrame, dtype: str) -> DataFrame:
    """What each location and day adds to the running total over paired rows.

    Every vaccination row of a day pairs with every case row of it, so the sum of the one
    times the number of the other gives the step without pairing any rows.
    """
    keys = ["location", "date"]
    rows = cases.groupBy(*keys).agg(F.count("*").alias("__n"))
    given = vaccinations.groupBy(*keys).agg(F.sum(whole_number("new_vaccinations").cast(dtype)).alias("__sum"))
    return rows.join(given, keys).select(*keys, (F.col("__sum") * F.col("__n")).alias("__step"))


def rolling_vaccinations_of(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Paired rows with the running total of new vaccinations per location by date.

    Rows sharing a date share the total; it is a 64-bit integer and NULL until a value has
    been seen. The totals come from one row per location and day, a small table that Spark
    broadcasts to the paired rows once it has measured it.
    """
    paired = paired_days(cases, vaccinations, continent_only=True)
    return running_sum(
        paired,
        whole_number("new_vaccinations"),
        ["location"],
        ["date"],
        "rolling_people_vaccinated",
        dtype="bigint",
        null_safe=False,
        steps=paired_steps(filter_null(cases, "continent", is_null=False), vaccinations, "bigint"),
    )


def coverage_of(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Running vaccination totals as a percentage of population, not capped at 100."""
    rolling = rolling_vaccinations_of(cases, vaccinations)
    return rolling.withColumn("percent_vaccinated", percent("rolling_people_vaccinated", "population"))


def _write_and_read(spark: SparkSession, df: DataFrame, name: str, output: str | None) -> DataFrame:
    target = output or new_run_path(spark, name)
    write_table(df, target)
    return read_back(spark, target)


def store_panels(cases: DataFrame, vaccinations: DataFrame, database: str, buckets: int) -> tuple[DataFrame, DataFrame]:
    """Both panels as tables in buckets by location and date, for reports that are run often.

    ``coverage_of`` and its like then pair the panels where they lie, without a shuffle.
    """
    cases.sparkSession.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    stored = [
        write_buckets(panel, f"{database}.{name}", ["location", "date"], buckets)
        for name, panel in ((CASES, cases), (VACCINATIONS, vaccinations))
    ]
    return stored[0], stored[1]


def rolling_vaccinations(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the running-vaccination table and return it in location and date order."""
    cases, vaccinations = _tables(spark, folder)
    written = _write_and_read(spark, rolling_vaccinations_of(cases, vaccinations), "rolling_vaccinations", output)
    return sort_ascending(written, ["location", "date"])


def vaccination_coverage(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the coverage table (the flagship report) and return its rows."""
    cases, vaccinations = _tables(spark, folder)
    return _write_and_read(spark, coverage_of(cases, vaccinations), "vaccination_coverage", output)


_ROLLING_SQL = f"""
WITH p AS (
  SELECT c.continent, c.location, c.date, c.population, v.new_vaccinations
  FROM outbreak_daily c JOIN vaccination_daily v ON c.location = v.location AND c.date = v.date
  WHERE c.continent IS NOT NULL)
SELECT continent, location, date, population, new_vaccinations,
       CAST(sum({_whole_sql('new_vaccinations')}) OVER (PARTITION BY location ORDER BY date) AS BIGINT)
         AS rolling_people_vaccinated
FROM p
"""

ROLLING_VACCINATIONS_SQL = _ROLLING_SQL + " ORDER BY location, date"

VACCINATION_COVERAGE_SQL = f"""
SELECT *, CAST(rolling_people_vaccinated AS DOUBLE) / nullif(population, 0) * 100 AS percent_vaccinated
FROM ({_ROLLING_SQL}) r
"""


def staged_coverage_of(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """All paired rows, aggregates included, with measures as whole-number decimals."""
    paired = paired_days(cases, vaccinations, continent_only=False)
    typed = paired.select(
        "continent",
        "location",
        "date",
        F.round("population", 0).cast("decimal(18,0)").alias("population"),
        whole_number("new_vaccinations").cast("decimal(18,0)").alias("new_vaccinations"),
    )
    return running_sum(
        typed,
        F.col("new_vaccinations"),
        ["location"],
        ["date"],
        "rolling_people_vaccinated",
        dtype="decimal(18,0)",
        null_safe=False,
        steps=paired_steps(cases, vaccinations, "decimal(18,0)"),
    )


def vaccination_coverage_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the six typed columns as a session snapshot, then compute coverage from it.

    The snapshot is a reliable checkpoint, so later reads of the view do not recompute
    the join and window; staging again replaces the earlier snapshot of the same name.
    """
    cases, vaccinations = _tables(spark, folder)
    staged = stage_snapshot(staged_coverage_of(cases, vaccinations), STAGED_SNAPSHOT, STAGED_SCHEMA)
    return staged.withColumn("percent_vaccinated", percent("rolling_people_vaccinated", "population"))


VACCINATION_COVERAGE_STAGED_SQL = f"""
WITH p AS (
  SELECT c.continent, c.location, c.date, CAST(round(c.population) AS DECIMAL(18,0)) AS population,
         CAST({_whole_sql('v.new_vaccinations')} AS DECIMAL(18,0)) AS new_vaccinations
  FROM outbreak_daily c JOIN vaccination_daily v ON c.location = v.location AND c.date = v.date),
r AS (
  SELECT *, CAST(sum(new_vaccinations) OVER (PARTITION BY location ORDER BY date) AS DECIMAL(18,0))
           AS rolling_people_vaccinated
  FROM p)
SELECT *, CAST(rolling_people_vaccinated AS DOUBLE) / nullif(CAST(population AS DOUBLE), 0) * 100
         AS percent_vaccinated
FROM r
"""


# Catalog database holding the external source tables the published view reads.
SOURCE_DATABASE = "tablecraft_sources"


def register_catalog_tables(
    spark: SparkSession, folder: str, names: list[str], database: str = SOURCE_DATABASE
) -> dict[str, str]:
    """External catalog tables over the folder's Parquet datasets, by dataset name.

    A table's name holds a digest of its location, so each folder has tables of its own and
    publishing from another one leaves views over earlier tables as they are.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    tables = {}
    for name in names:
        location = table_path(folder, name)
        tables[name] = f"{database}.{name}_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
        if not spark.catalog.tableExists(tables[name]):
            spark.sql(f"CREATE TABLE {tables[name]} USING parquet LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {tables[name]}")
    return tables


def published_view_body(cases: str, vaccinations: str) -> str:
    """The running-vaccination rows over two tables; totals run over days, not over rows."""
    return f"""
WITH steps AS (
  SELECT c.location, c.date, c.n * v.given AS step
  FROM (SELECT location, date, count(*) AS n FROM {cases} WHERE continent IS NOT NULL GROUP BY location, date) c
  JOIN (SELECT location, date,
               sum(CASE WHEN new_vaccinations IS NULL THEN NULL
                        WHEN trim(new_vaccinations) = '' THEN 0
                        WHEN trim(new_vaccinations) RLIKE '^-?[0-9]+\\\\z'
                          THEN coalesce(try_cast(trim(new_vaccinations) AS BIGINT),
                                        CAST(raise_error(concat('count text does not fit bigint: ', new_vaccinations)) AS BIGINT))
                        ELSE CAST(raise_error(concat('count text is not a whole number: ', new_vaccinations)) AS BIGINT)
                   END) AS given
        FROM {vaccinations} GROUP BY location, date) v
    ON c.location = v.location AND c.date = v.date),
totals AS (
  SELECT location, date, CAST(sum(step) OVER (PARTITION BY location ORDER BY date) AS BIGINT) AS total FROM steps)
SELECT c.continent, c.location, c.date, c.population, v.new_vaccinations, t.total AS rolling_people_vaccinated
FROM {cases} c
JOIN {vaccinations} v ON c.location = v.location AND c.date = v.date
JOIN totals t ON c.location = t.location AND c.date = t.date
WHERE c.continent IS NOT NULL
"""


def vaccination_view_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the running-vaccination rows as a stored view and return the view's rows.

    The view is defined over catalog tables and evaluated on each read, so later changes
    to the tables show through; any earlier definition is dropped first.
    """
    try:
        tables = register_catalog_tables(spark, folder, [CASES, VACCINATIONS])
    except AnalysisException:
        # A catalog that refuses tables located at single files gets the same view as a
        # session view over the files, still evaluated on each read.
        tables = {name: f"{SOURCE_DATABASE}_{name}" for name in (CASES, VACCINATIONS)}
        for name, view in tables.items():
            read_table(spark, folder, name).createOrReplaceTempView(view)
        body = published_view_body(tables[CASES], tables[VACCINATIONS])
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {PUBLISHED_VIEW} AS {body}")
        return spark.table(PUBLISHED_VIEW)
    return replace_view(spark, PUBLISHED_VIEW, published_view_body(tables[CASES], tables[VACCINATIONS]))


VACCINATION_VIEW_PUBLISH_SQL = _ROLLING_SQL


def latest_coverage_of(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Per location with a continent: running total and coverage on its latest paired date.

    The running total on a location's latest date is the sum of all its paired values,
    so no window is needed: values are summed per day (on the pairing join's own
    partitioning), then per location, where the latest day's population is taken with a
    ``max`` over (date, population).
    """
    paired = paired_days(cases, vaccinations, continent_only=True)
    per_day = paired.groupBy("location", "date").agg(
        F.sum(whole_number("new_vaccinations")).alias("__step"),
        F.max("population").alias("__population"),
    )
    latest = per_day.groupBy("location").agg(
        F.sum("__step").cast("bigint").alias("rolling_people_vaccinated"),
        F.max(F.struct("date", "__population")).alias("__last"),
    )
    return latest.select(
        "location",
        F.col("__last.date").alias("date"),
        F.col("__last.__population").alias("population"),
        "rolling_people_vaccinated",
        percent("rolling_people_vaccinated", "__last.__population").alias("percent_vaccinated"),
    )


def latest_vaccination_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Running vaccination total and coverage of each location with a continent on its latest paired date."""
    cases, vaccinations = _tables(spark, folder)
    return latest_coverage_of(cases, vaccinations)


LATEST_VACCINATION_COVERAGE_SQL = f"""
WITH r AS ({_ROLLING_SQL}),
d AS (SELECT location, date, max(population) AS population,
             max(rolling_people_vaccinated) AS rolling_people_vaccinated
      FROM r GROUP BY location, date),
l AS (SELECT location, max(date) AS date FROM d GROUP BY location)
SELECT d.location, d.date, d.population, d.rolling_people_vaccinated,
       CAST(d.rolling_people_vaccinated AS DOUBLE) / nullif(d.population, 0) * 100 AS percent_vaccinated
FROM d JOIN l ON d.location = l.location AND d.date = l.date
"""


# ---------------------------------------------------------------------------------------
# Data checks


def invalid_count_text(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """One row per count value held as text that is neither NULL, blank nor a 64-bit integer."""
    parts = []
    for name, df in ((CASES, cases), (VACCINATIONS, vaccinations)):
        cells = F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in COUNT_TEXT_COLUMNS[name]])
        ).alias("__cell")
        exploded = df.select("iso_code", "location", "date", cells)
        parts.append(
            exploded.select(
                F.lit(name).alias("source_table"),
                F.col("__cell.column_name").alias("column_name"),
                "iso_code",
                "location",
                "date",
                F.col("__cell.value").alias("value"),
            ).filter(~is_valid_count_text("value"))
        )
    return parts[0].unionByName(parts[1])


def count_text_validation(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the quarantine rows as their own table and return them."""
    cases, vaccinations = _tables(spark, folder)
    return _write_and_read(spark, invalid_count_text(cases, vaccinations), "count_text_validation", output)


def _invalid_sql(table: str, cols: list[str]) -> str:
    arms = []
    for c in cols:
        arms.append(
            f"SELECT '{table}' AS source_table, '{c}' AS column_name, iso_code, location, date, {c} AS value "
            f"FROM {table} WHERE {c} IS NOT NULL AND trim({c}) <> '' AND NOT ("
            f"regexp_full_match(trim({c}), '-?[0-9]+') AND TRY_CAST(trim({c}) AS BIGINT) IS NOT NULL)"
        )
    return " UNION ALL ".join(arms)


COUNT_TEXT_VALIDATION_SQL = (
    _invalid_sql(CASES, COUNT_TEXT_COLUMNS[CASES]) + " UNION ALL " + _invalid_sql(VACCINATIONS, COUNT_TEXT_COLUMNS[VACCINATIONS])
)


def population_changes(cases: DataFrame) -> DataFrame:
    """Locations whose population takes at least two distinct non-NULL values."""
    out = cases.groupBy("location").agg(
        F.count_distinct("population").alias("n_populations"),
        F.min("population").alias("min_population"),
        F.max("population").alias("max_population"),
        F.count_if(F.col("population").isNull()).alias("n_null_rows"),
    )
    return out.filter(F.col("n_populations") >= 2)


def population_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Locations whose reported population takes more than one value."""
    return population_changes(read_table(spark, folder, CASES))


POPULATION_CONFLICTS_SQL = """
SELECT location, count(DISTINCT population) AS n_populations, min(population) AS min_population,
       max(population) AS max_population, count(*) FILTER (WHERE population IS NULL) AS n_null_rows
FROM outbreak_daily GROUP BY location HAVING count(DISTINCT population) >= 2
"""


def repeated_days(cases: DataFrame) -> DataFrame:
    """(location, date) pairs in more than one row, with the number of distinct versions.

    Days are counted by key first, so whole rows are only compared for the few that repeat.
    """
    days = cases.groupBy("location", "date").agg(F.count("*").alias("n_rows")).where("n_rows > 1")
    whole_row = F.struct(*[F.col(c) for c in cases.columns])
    versions = join_null_safe(cases, days, ["location", "date"], "inner").groupBy("location", "date")
    return versions.agg(F.first("n_rows").alias("n_rows"), F.count_distinct(whole_row).alias("n_versions"))


def panel_duplicate_days(spark: SparkSession, folder: str) -> DataFrame:
    """Location-days present more than once, with the number of distinct versions of the row."""
    return repeated_days(read_table(spark, folder, CASES))


PANEL_DUPLICATE_DAYS_SQL = """
WITH v AS (SELECT DISTINCT * FROM outbreak_daily),
n AS (SELECT location, date, count(*) AS n_rows FROM outbreak_daily GROUP BY location, date HAVING count(*) > 1),
k AS (SELECT location, date, count(*) AS n_versions FROM v GROUP BY location, date)
SELECT n.location, n.date, n.n_rows, k.n_versions FROM n JOIN k ON n.location = k.location AND n.date = k.date
"""


def positivity(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Per location and day, cases as a share of tests over the last seven calendar days.

    Only days for which a location reports both count. Repeated rows collapse to the largest
    value of the day first, so the window sees one row per location and day.
    """
    keys = ["location", "day"]
    day = F.to_date("date").alias("day")
    found = cases.groupBy("location", day).agg(F.max("new_cases").alias("cases"))
    tested = vaccinations.groupBy("location", day).agg(F.max(whole_number("new_tests")).alias("tests"))
    both = found.join(tested, keys).where("cases IS NOT NULL AND tests IS NOT NULL")
    week = Window.partitionBy("location").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    summed = both.select(
        *keys,
        F.count("*").over(week).cast("int").alias("n_days"),
        F.sum("cases").over(week).alias("cases_7d"),
        F.sum("tests").over(week).alias("tests_7d"),
    )
    return summed.withColumn("positivity_pct", percent("cases_7d", "tests_7d"))


def test_positivity_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Share of tests that found a case per location over seven days: infection or just more testing?"""
    return positivity(*_tables(spark, folder))


TEST_POSITIVITY_BY_DAY_SQL = f"""
WITH c AS (SELECT location, CAST(date AS DATE) AS day, max(new_cases) AS cases FROM outbreak_daily GROUP BY ALL),
t AS (SELECT location, CAST(date AS DATE) AS day, max({_whole_sql('new_tests')}) AS tests FROM vaccination_daily GROUP BY ALL),
b AS (SELECT c.location, c.day, cases, tests FROM c JOIN t ON c.location = t.location AND c.day = t.day
      WHERE cases IS NOT NULL AND tests IS NOT NULL)
SELECT location, day, CAST(count(*) OVER w AS INTEGER) AS n_days, sum(cases) OVER w AS cases_7d,
       CAST(sum(tests) OVER w AS BIGINT) AS tests_7d,
       sum(cases) OVER w / nullif(CAST(sum(tests) OVER w AS DOUBLE), 0) * 100 AS positivity_pct
FROM b WINDOW w AS (PARTITION BY location ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""


def fatality_by_coverage(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Case fatality by the vaccination coverage a location had reached, in bands of ten points.

    Cases and coverage are first reduced to one row per location and day, so carrying the
    highest coverage forward never sorts a location's single rows.
    """
    keys = ["location", "date"]
    days = filter_null(cases, "continent", is_null=False).groupBy(*keys).agg(
        F.sum("new_cases").alias("cases"),
        F.sum(whole_number("new_deaths")).alias("deaths"),
    )
    covered = coverage_of(cases, vaccinations).groupBy(*keys).agg(F.max("percent_vaccinated").alias("coverage"))
    so_far = Window.partitionBy("location").orderBy("date")
    timeline = days.join(covered, keys, "left").withColumn("coverage", F.max("coverage").over(so_far))
    band = (F.floor(F.col("coverage") / 10) * 10).cast("int").alias("coverage_from")
    return timeline.groupBy(band).agg(
        F.count_distinct("location").alias("n_locations"),
        F.sum("cases").alias("total_cases"),
        F.sum("deaths").cast("bigint").alias("total_deaths"),
    ).withColumn("death_percentage", percent("total_deaths", "total_cases"))


def fatality_by_vaccination_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Cases, deaths and case fatality by vaccination coverage: do deaths fall as coverage rises?"""
    return fatality_by_coverage(*_tables(spark, folder))


FATALITY_BY_VACCINATION_COVERAGE_SQL = f"""
WITH v AS (SELECT location, date, max(percent_vaccinated) AS pct FROM ({VACCINATION_COVERAGE_SQL}) GROUP BY location, date),
r AS (SELECT c.location, c.new_cases, {_whole_sql('c.new_deaths')} AS deaths,
             (SELECT max(v.pct) FROM v WHERE v.location = c.location AND v.date <= c.date) AS coverage
      FROM outbreak_daily c WHERE c.continent IS NOT NULL)
SELECT CAST(floor(coverage / 10) * 10 AS INTEGER) AS coverage_from, count(DISTINCT location) AS n_locations,
       sum(new_cases) AS total_cases, CAST(sum(deaths) AS BIGINT) AS total_deaths,
       CAST(sum(deaths) AS DOUBLE) / nullif(sum(new_cases), 0) * 100 AS death_percentage
FROM r GROUP BY 1
"""

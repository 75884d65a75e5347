"""Hourly temperatures of the coming week, and how well the method did on the last one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.plans.weather import OBSERVATIONS
from tablecraft.session import checkpoint_dir, new_run_path
from tablecraft.sources.sinks import write_table
from tablecraft.sources.tables import read_table

WEEK = 168  # hours
RECENT_DAYS = 10  # older days soon lose their weight


def _hours(n: int) -> Column:
    return F.make_dt_interval(hours=F.lit(n))


def hourly_temperatures(obs: DataFrame) -> DataFrame:
    """Mean temperature per station and hour; missing and infinite values are left out."""
    past_hour = F.make_dt_interval(mins=F.minute("time"), secs=F.expr("extract(SECOND FROM time)"))
    known = obs.where("station IS NOT NULL AND time IS NOT NULL").where(F.abs("temp") < float("inf"))
    return known.groupBy("station", (F.col("time") - past_hour).alias("hour")).agg(F.avg("temp").alias("temp"))


def expected_by_hour(hourly: DataFrame, starts: DataFrame) -> DataFrame:
    """What each station (station, start) can expect in each hour of the day from ``start`` on.

    That is the mean of earlier temperatures at this hour, recent days weighing most. An hour of the
    day never observed before gets the mean of the others. Stations with less than a week of
    earlier hours are left out. Columns: station, hour_of_day, temp_forecast.
    """
    age = F.date_diff("start", "hour") / RECENT_DAYS
    earlier = hourly.join(starts, "station").where("hour < start").withColumn("weight", 1 / (1 + F.pow(age, F.lit(4))))
    by_hour = earlier.groupBy("station", F.hour("hour").alias("hour_of_day")).agg(
        F.sum("weight").alias("weight"), F.sum(F.col("weight") * F.col("temp")).alias("total"), F.count("*").alias("n")
    )
    profile = F.map_from_entries(F.collect_list(F.struct("hour_of_day", F.col("total") / F.col("weight"))))
    stations = by_hour.groupBy("station").agg(
        profile.alias("profile"), (F.sum("total") / F.sum("weight")).alias("level"), F.sum("n").alias("n")
    )
    hours = stations.where(F.col("n") >= WEEK).withColumn("hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23))))
    forecast = F.coalesce(F.col("profile")[F.col("hour_of_day")], "level")
    return hours.select("station", "hour_of_day", forecast.alias("temp_forecast"))


def forecast_last_week(hourly: DataFrame) -> DataFrame:
    """Observed and forecast temperatures of each station's last week, forecast from before it."""
    starts = hourly.groupBy("station").agg((F.max("hour") - _hours(WEEK - 1)).alias("start"))
    week = hourly.join(starts, "station").where("hour >= start").withColumn("hour_of_day", F.hour("hour"))
    return week.join(expected_by_hour(hourly, starts), ["station", "hour_of_day"]).select(
        "station", "hour", "temp", "temp_forecast"
    )


def forecast_next_week(hourly: DataFrame) -> DataFrame:
    """Forecasts for the 168 hours after each station's last: station, hour, temp_forecast."""
    starts = hourly.groupBy("station").agg((F.max("hour") + _hours(1)).alias("start"))
    ahead = F.explode(F.sequence("start", F.col("start") + _hours(WEEK - 1), _hours(1))).alias("hour")
    coming = starts.select("station", ahead).withColumn("hour_of_day", F.hour("hour"))
    return coming.join(expected_by_hour(hourly, starts), ["station", "hour_of_day"]).select("station", "hour", "temp_forecast")


def weather_temperature_forecast(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the coming week's forecast to ``output``, a new table; return that of the last week."""
    checkpoint_dir(spark)
    hourly = hourly_temperatures(read_table(spark, folder, OBSERVATIONS)).checkpoint()
    write_table(forecast_next_week(hourly), output or new_run_path(spark, "temperature_forecast"))
    return forecast_last_week(hourly)

"""Forecasting hourly pickups."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.session import materialize
from hackney.sources.tables import read_table

LEARN_FROM, LEARN_UNTIL, DAYS_AHEAD = datetime(2023, 1, 1), datetime(2023, 2, 22), 7


def hours_between(start: datetime, end: datetime) -> Column:
    """The start of every hour from ``start`` up to, not including, ``end``."""
    return F.sequence(F.lit(start).cast("timestamp_ntz"), F.lit(end - timedelta(hours=1)).cast("timestamp_ntz"), F.expr("INTERVAL 1 HOUR"))


def signal_share(between: Column, noise: Column) -> Column:
    """How much of a spread between means is not noise, from 0 to 1."""
    return F.coalesce(F.greatest(F.lit(0.0), F.try_divide(between - noise, between)), F.lit(0.0))


def seasonal_profile(history: DataFrame, key: str) -> DataFrame:
    """The usual count per hour of the week for every key, from complete hourly counts (``key, hour, count``).

    Starts from the overall mean and adds what the hour of the day and then the hour of the week
    differ by, each shrunk by the share of such differences that noise alone would make. So a busy
    place gets its full weekly rhythm and one with hardly any pickups stays near its mean.
    """
    timed = history.withColumns({"day": F.dayofweek("hour"), "clock": F.hour("hour")})
    weekly = timed.groupBy(key, "day", "clock").agg(F.avg("count").alias("week_mean"), F.var_samp("count").alias("week_noise"), F.count("*").alias("weeks"))
    daily = timed.groupBy(key, "clock").agg(F.avg("count").alias("day_mean"), F.var_samp("count").alias("day_noise"), F.count("*").alias("days"))
    joined = weekly.join(daily, [key, "clock"])
    levels = daily.groupBy(key).agg(
        F.avg("day_mean").alias("mean"), signal_share(F.var_samp("day_mean"), F.avg(F.col("day_noise") / F.col("days"))).alias("day_share"))
    shares = joined.groupBy(key).agg(signal_share(
        F.avg((F.col("week_mean") - F.col("day_mean")) ** 2), F.avg(F.col("week_noise") / F.col("weeks"))).alias("week_share"))
    usual = F.expr("mean + day_share * (day_mean - mean) + week_share * (week_mean - day_mean)")
    return joined.join(levels, key).join(shares, key).select(key, "day", "clock", F.greatest(F.lit(0.0), usual).alias("usual"))


def forecast_pickups(trips: DataFrame, zones: DataFrame, learn_from: datetime = LEARN_FROM, learn_until: datetime = LEARN_UNTIL,
                     days: int = DAYS_AHEAD) -> DataFrame:
    """Forecast hourly yellow pickups per borough after ``learn_until`` and set what happened beside it.

    One row per borough and hour ahead, also where nothing happened. Trips from ``learn_until`` on are
    counted in ``actual_pickups`` only.
    """
    end = learn_until + timedelta(days=days)
    boroughs = zones.select(F.col("Borough").alias("borough")).distinct()
    # Counting by zone and hour first leaves little to join, whatever the number of trips.
    hourly = trips.where((F.col("tpep_pickup_datetime") >= F.lit(learn_from).cast("timestamp_ntz")) & (
        F.col("tpep_pickup_datetime") < F.lit(end).cast("timestamp_ntz"))).groupBy(
        F.col("PULocationID").alias("LocationID"), F.date_trunc("hour", "tpep_pickup_datetime").cast("timestamp_ntz").alias("hour")).agg(F.count("*").alias("trips"))
    counted = hourly.join(zones.select("LocationID", F.col("Borough").alias("borough")), "LocationID").groupBy("borough", "hour").agg(F.sum("trips").alias("trips"))
    grid = boroughs.withColumn("hour", F.explode(hours_between(learn_from, end)))
    series = materialize(grid.join(counted, ["borough", "hour"], "left").select("borough", "hour", F.coalesce("trips", F.lit(0)).cast("long").alias("count")), "hourly-pickups")
    split = F.lit(learn_until).cast("timestamp_ntz")
    profile = seasonal_profile(series.where(F.col("hour") < split), "borough")
    ahead = series.where(F.col("hour") >= split).withColumns({"day": F.dayofweek("hour"), "clock": F.hour("hour")})
    return ahead.join(profile, ["borough", "day", "clock"]).select("borough", "hour", F.col("count").alias("actual_pickups"), F.col("usual").alias("forecast_pickups"))


def forecast_pickups_job(spark: SparkSession, root: str) -> DataFrame:
    return forecast_pickups(read_table(spark, root, "yellow_trips"), read_table(spark, root, "taxi_zone_lookup"))

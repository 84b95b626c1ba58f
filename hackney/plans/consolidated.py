"""All services' trips together: one table of records, and how many run at once."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.functions.order_stats import cumulative_weights
from hackney.session import work_dir
from hackney.sources.storage import read_parts, switch_parts, write_parts
from hackney.sources.tables import read_table

# Pickups from the first time up to, not including, the second are plausible.
PERIOD = (datetime(2023, 1, 1), datetime(2024, 1, 1))
PARTS = ("trips", "quarantine")


def base_number(column: str) -> Column:
    """A base number as the registry writes it: upper case, without outer blanks."""
    return F.upper(F.trim(F.col(column)))


def records(trips: DataFrame, service: str, pickup: str, dropoff: str, base: str | None = None) -> DataFrame:
    """Each record of one service once, in the columns that all services share."""
    metered = base is None
    return trips.distinct().select(
        F.lit(service).alias("service"), F.col(pickup).alias("pickup_datetime"), F.col(dropoff).alias("dropoff_datetime"),
        F.col("PULocationID").cast("long").alias("pickup_zone"), F.col("DOLocationID").cast("long").alias("dropoff_zone"),
        *[(F.col(c) if metered else F.lit(None)).cast("double").alias(c) for c in ("trip_distance", "total_amount")],
        (F.lit(None).cast("string") if metered else base_number(base)).alias("base_number"))


def problem(start: datetime, end: datetime) -> Column:
    """The first reason why a record can't be right, or NULL."""
    pickup, dropoff = F.col("pickup_datetime"), F.col("dropoff_datetime")
    first, last = (F.lit(t).cast("timestamp_ntz") for t in (start, end))
    return F.when((pickup < first) | (pickup >= last), "period").when(
        dropoff.isNull() | (dropoff <= pickup) | (dropoff > pickup + F.expr("INTERVAL 24 HOURS")), "duration")


def consolidate_trips(yellow: DataFrame, green: DataFrame, fhv: DataFrame, location: str, period: tuple[datetime, datetime] = PERIOD) -> DataFrame:
    """Bring three services' trips into the table at ``location``, each record once.

    Records that can't be right go to its part ``quarantine`` with their problem, the others to the part
    ``trips``; one job writes both, and they become visible together. Returns all records."""
    found = reduce(DataFrame.unionByName, [
        records(yellow, "yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime"), records(green, "green", "lpep_pickup_datetime", "lpep_dropoff_datetime"),
        records(fhv, "fhv", "pickup_datetime", "dropOff_datetime", "dispatching_base_num")]).withColumn("problem", problem(*period))
    part = F.when(F.col("problem").isNull(), PARTS[0]).otherwise(PARTS[1])
    switch_parts(yellow.sparkSession, location, write_parts(found.withColumn("part", part), location, "part", PARTS))
    return read_parts(yellow.sparkSession, location)


def consolidate_trips_job(spark: SparkSession, root: str) -> DataFrame:
    tables = [read_table(spark, root, f"{service}_trips") for service in ("yellow", "green", "fhv")]
    return consolidate_trips(*tables, f"{work_dir(spark, 'consolidated')}/trips")


def peak_trips_by_base(trips: DataFrame) -> DataFrame:
    """For each base the most trips under way at one moment, and the first such moment.

    Starts and ends are counted per base and moment before anything is sorted. The running total goes
    over ranges of moments with the total of earlier ranges added, so a busy base fills many tasks.
    """
    named = trips.select(base_number("dispatching_base_num").alias("base_number"), "pickup_datetime", F.col("dropOff_datetime").alias("ended")).where("base_number <> ''")
    totals = named.groupBy("base_number").agg(F.count("*").alias("trips"))
    changes = F.array(F.struct(F.col("pickup_datetime").alias("moment"), F.lit(1).alias("change")), F.struct(F.col("ended").alias("moment"), F.lit(-1).alias("change")))
    moments = named.where("ended > pickup_datetime").select("base_number", F.explode(changes).alias("c")).groupBy("base_number", "c.moment").agg(F.sum("c.change").alias("change"))
    running = cumulative_weights(moments, ["base_number"], ["moment"], "change").withColumnRenamed("_through", "under_way")
    # Of equal totals the earliest moment wins.
    peaks = running.groupBy("base_number").agg(F.max("under_way").alias("peak_trips")).join(running, "base_number").where("under_way = peak_trips")
    first = peaks.groupBy("base_number", "peak_trips").agg(F.min("moment").alias("peak_start"))
    return totals.join(first, "base_number", "left").select("base_number", "trips", F.coalesce("peak_trips", F.lit(0)).cast("long").alias("peak_trips"), "peak_start")


def peak_trips_by_base_job(spark: SparkSession, root: str) -> DataFrame:
    return peak_trips_by_base(read_table(spark, root, "fhv_trips"))


PEAK_TRIPS_BY_BASE_SQL = """
WITH named AS (
    SELECT upper(trim(dispatching_base_num)) AS base_number, pickup_datetime AS s, "dropOff_datetime" AS e FROM fhv_trips
), moments AS (
    SELECT base_number, t, sum(d) AS d FROM (
        SELECT base_number, s AS t, 1 AS d FROM named WHERE e > s UNION ALL SELECT base_number, e, -1 FROM named WHERE e > s
    ) GROUP BY 1, 2
), running AS (
    SELECT base_number, t, sum(d) OVER (PARTITION BY base_number ORDER BY t) AS n FROM moments
), peaks AS (
    SELECT base_number, max(n) AS n, arg_max(t, (n, -epoch_us(t))) AS t FROM running GROUP BY 1
)
SELECT base_number, count(*) AS trips, CAST(coalesce(any_value(peaks.n), 0) AS BIGINT) AS peak_trips, any_value(peaks.t) AS peak_start
FROM named LEFT JOIN peaks USING (base_number) WHERE base_number <> '' GROUP BY base_number
"""

CONSOLIDATE_TRIPS_SQL = """
WITH records AS (
    SELECT 'yellow' AS service, tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d, PULocationID AS a, DOLocationID AS b,
           trip_distance, total_amount, CAST(NULL AS VARCHAR) AS base_number FROM (SELECT DISTINCT * FROM yellow_trips)
    UNION ALL SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID, trip_distance, total_amount, NULL
    FROM (SELECT DISTINCT * FROM green_trips)
    UNION ALL SELECT 'fhv', pickup_datetime, "dropOff_datetime", CAST("PUlocationID" AS BIGINT), CAST("DOlocationID" AS BIGINT), NULL, NULL,
           upper(trim(dispatching_base_num)) FROM (SELECT DISTINCT * FROM fhv_trips)
)
SELECT service, p AS pickup_datetime, d AS dropoff_datetime, a AS pickup_zone, b AS dropoff_zone, trip_distance, total_amount, base_number,
       CASE WHEN p < '2023-01-01' OR p >= '2024-01-01' THEN 'period'
            WHEN d IS NULL OR d <= p OR d > p + INTERVAL 24 HOUR THEN 'duration' END AS problem
FROM records
"""

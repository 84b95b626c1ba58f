"""Queries behind the dashboard: facets, filters, splits and histograms.

They work on a mart or a fact table and return small DataFrames for a chart
or a filter widget.  Nothing is pulled to the driver except the two scalar
bounds of a histogram.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.plans.trips import MICROS_PER_DAY, MICROS_PER_MINUTE, route_distance, surcharge_combinations
from hackney.sources.tables import read_table


def facet_values(df: DataFrame, column: str, limit: int | None = None) -> DataFrame:
    """Distinct values of ``column`` (NULL included); with ``limit``, only the
    first values in ascending order, as a short option list."""
    values = df.select(column).distinct()
    if limit is not None:
        values = values.orderBy(F.col(column).asc_nulls_last()).limit(limit)
    return values


def facet_filter(df: DataFrame, selections: Mapping[str, Sequence]) -> DataFrame:
    """Rows whose value is in the selected set for every column (exact
    comparison; NULL never matches)."""
    cond = F.lit(True)
    for column, chosen in selections.items():
        cond = cond & F.col(column).isin(list(chosen))
    return df.where(cond)


def threshold_filter(df: DataFrame, column: str = "frequency", threshold: float = 100) -> DataFrame:
    """Rows with ``column >= threshold``."""
    return df.where(F.col(column) >= threshold)


def route_zone_split(routes: DataFrame) -> DataFrame:
    """Label routes as in-zone (both ends equal and known) or crossing."""
    return routes.withColumn(
        "in_zone", F.coalesce(F.col("pulocationid") == F.col("dolocationid"), F.lit(False))
    )


def route_distance_split(routes: DataFrame, long_from: float = 100) -> DataFrame:
    """Label routes long (mean distance >= ``long_from``) or short; NULL means
    neither."""
    d = F.col("distance_moving_average")
    return routes.withColumn(
        "length_class", F.when(d >= long_from, "long").when(d < long_from, "short")
    )


def histogram(df: DataFrame, column: str, bins: int = 150, count_name: str = "count") -> DataFrame:
    """Equal-width histogram of ``column`` between its minimum and maximum.

    The maximum lands in the last bin; when all values are equal every value
    is in bin 1.  Only non-empty bins are returned.
    """
    values = df.where(F.col(column).isNotNull())
    lo, hi = values.agg(F.min(column), F.max(column)).first()
    if lo is None:
        return values.sparkSession.createDataFrame([], f"bin int, lower double, upper double, {count_name} bigint")
    lo, hi = float(lo), float(hi)
    width = (hi - lo) / bins
    if width > 0:
        bin_expr = F.least(F.floor((F.col(column) - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins))
    else:
        bin_expr = F.lit(1)
    counted = values.groupBy(bin_expr.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias(count_name))
    lower = F.lit(lo) + (F.col("bin") - 1).cast("double") * F.lit(width)
    return counted.select("bin", lower.alias("lower"), (lower + F.lit(width)).alias("upper"), count_name)


def category_totals(df: DataFrame, x: str, y: str | Sequence[str]) -> DataFrame:
    """Totals a stacked bar chart shows: ``y`` summed per ``x``."""
    ys = [y] if isinstance(y, str) else list(y)
    return df.groupBy(x).agg(*[F.sum(c).alias(c) for c in ys])


def route_mean_minutes(trips: DataFrame) -> DataFrame:
    """Per for-hire route, the minute field of the mean duration modulo 24 h."""
    micros = F.expr("timestampdiff(MICROSECOND, pickup_datetime, dropoff_datetime)")
    return trips.groupBy(
        F.col("pulocationid").cast("int").alias("pu"), F.col("dolocationid").cast("int").alias("do")
    ).agg(
        F.pmod(F.floor(F.avg(F.pmod(micros, F.lit(MICROS_PER_DAY))) / MICROS_PER_MINUTE), F.lit(60)).alias("v")
    )


# Jobs over a folder of landed tables.

FACET_YEARS = ["2019", "2020", "2021"]
FACET_BASE_TYPES = ["LIVERY", "LUXURY"]


def facet_values_job(spark: SparkSession, root: str) -> DataFrame:
    return facet_values(read_table(spark, root, "fhv_vehicles"), "vehicle_year")


def facet_filter_job(spark: SparkSession, root: str) -> DataFrame:
    vehicles = read_table(spark, root, "fhv_vehicles")
    return facet_filter(vehicles, {"vehicle_year": FACET_YEARS, "base_type": FACET_BASE_TYPES}).select(
        "vehicle_license_number", "vehicle_year", "base_type", "base_name"
    )


def threshold_filter_job(spark: SparkSession, root: str) -> DataFrame:
    return threshold_filter(surcharge_combinations(read_table(spark, root, "yellow_trips")), "frequency", 100)


def route_zone_split_job(spark: SparkSession, root: str) -> DataFrame:
    return route_zone_split(route_distance(read_table(spark, root, "yellow_trips")))


def route_distance_split_job(spark: SparkSession, root: str) -> DataFrame:
    return route_distance_split(route_distance(read_table(spark, root, "green_trips")))


def duration_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    minutes = route_mean_minutes(read_table(spark, root, "fhv_trips"))
    return histogram(minutes, "v", 150, "routes")


# Reference SQL (DuckDB dialect) over the landed tables.

FACET_VALUES_SQL = "SELECT DISTINCT vehicle_year FROM fhv_vehicles"

FACET_FILTER_SQL = """
SELECT vehicle_license_number, vehicle_year, base_type, base_name FROM fhv_vehicles
WHERE vehicle_year IN ('2019', '2020', '2021') AND base_type IN ('LIVERY', 'LUXURY')
"""

THRESHOLD_FILTER_SQL = """
SELECT * FROM (
  SELECT extra, mta_tax, tolls_amount, improvement_surcharge, congestion_surcharge, airport_fee,
         count(extra) AS frequency
  FROM yellow_trips GROUP BY extra, mta_tax, tolls_amount, improvement_surcharge, congestion_surcharge, airport_fee
) WHERE frequency >= 100
"""

ROUTE_ZONE_SPLIT_SQL = """
SELECT PULocationID AS pulocationid, DOLocationID AS dolocationid,
       CAST(round(CAST(avg(trip_distance) AS DECIMAL(38,10)), 2) AS DECIMAL(38,2)) AS distance_moving_average,
       coalesce(PULocationID = DOLocationID, false) AS in_zone
FROM yellow_trips GROUP BY PULocationID, DOLocationID
"""

ROUTE_DISTANCE_SPLIT_SQL = """
WITH r AS (
  SELECT PULocationID AS pulocationid, DOLocationID AS dolocationid,
         CAST(round(CAST(avg(trip_distance) AS DECIMAL(38,10)), 2) AS DECIMAL(38,2)) AS distance_moving_average
  FROM green_trips GROUP BY PULocationID, DOLocationID)
SELECT *, CASE WHEN distance_moving_average >= 100 THEN 'long'
               WHEN distance_moving_average < 100 THEN 'short' END AS length_class
FROM r
"""

DURATION_HISTOGRAM_SQL = """
WITH r AS (
  SELECT floor(avg((((date_diff('microsecond', pickup_datetime, dropOff_datetime) % 86400000000)
                     + 86400000000) % 86400000000)) / 60000000) % 60 AS v
  FROM fhv_trips GROUP BY CAST(PUlocationID AS INTEGER), CAST(DOlocationID AS INTEGER)),
v AS (SELECT v FROM r WHERE v IS NOT NULL),
b AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 150.0 AS w FROM v),
h AS (SELECT CASE WHEN b.w = 0 THEN 1 ELSE least(CAST(floor((v.v - b.lo) / b.w) AS INTEGER) + 1, 150) END AS bin,
             b.lo, b.w
      FROM v, b)
SELECT bin, lo + (bin - 1) * w AS lower, lo + (bin - 1) * w + w AS upper, count(*) AS routes
FROM h GROUP BY bin, lo, w
"""

"""Dispatch report marts over the monthly base aggregate report.

The report is small next to the trips (one row per base and month), but the
marts are still plain partial-then-final aggregations, so they scale with the
number of bases and months without any single-task step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.functions.text import cast_columns
from hackney.sources.tables import read_table

# Types of the base report's integer text columns.
BASE_REPORT_TYPES = {
    "year": "int",
    "month": "int",
    "unique_dispatched_vehicles": "int",
    "total_dispatched_trips": "bigint",
    "total_dispatched_shared_trips": "bigint",
}


def typed_base_report(report: DataFrame) -> DataFrame:
    """The report with its counts cast strictly to integers."""
    return cast_columns(report, BASE_REPORT_TYPES)


def dispatch_by_year(report: DataFrame, from_year: int = 2020) -> DataFrame:
    """Dispatched and shared trips per year from ``from_year`` on."""
    return (
        report.where(F.col("year") >= from_year)
        .groupBy(F.col("year").alias("trip_year"))
        .agg(
            F.sum("total_dispatched_trips").alias("dispatched_trips"),
            F.sum("total_dispatched_shared_trips").alias("shared_trips"),
        )
    )


def dispatch_by_month(report: DataFrame, from_year: int = 2020) -> DataFrame:
    """Dispatched trips, vehicles (summed over bases) and shared trips per
    month from ``from_year`` on."""
    return (
        report.where(F.col("year") >= from_year)
        .groupBy(F.col("year").alias("trip_year"), F.col("month").alias("trip_month"))
        .agg(
            F.sum("total_dispatched_trips").alias("total_dispatched_trips"),
            F.sum("unique_dispatched_vehicles").cast("bigint").alias("unique_vehicles"),
            F.sum("total_dispatched_shared_trips").alias("shared_trips"),
        )
    )


def dispatch_trend(report: DataFrame) -> DataFrame:
    """Monthly totals over all years for rows that name their base."""
    return (
        report.where(F.col("base_name").isNotNull())
        .groupBy("year", "month", "month_name")
        .agg(
            F.sum("total_dispatched_trips").alias("total_dispatched_trips"),
            F.sum("total_dispatched_shared_trips").alias("total_dispatched_shared_trips"),
            F.sum("unique_dispatched_vehicles").cast("bigint").alias("unique_dispatched_vehicles"),
        )
    )


def vehicles_per_base(report: DataFrame, from_year: int = 2020) -> DataFrame:
    """Vehicles dispatched per base name (exact text) and month."""
    return (
        report.where((F.col("year") >= from_year) & F.col("base_name").isNotNull())
        .groupBy("base_name", "year", "month")
        .agg(F.sum("unique_dispatched_vehicles").cast("bigint").alias("unique_vehicles"))
    )


def _report(spark: SparkSession, root: str) -> DataFrame:
    return typed_base_report(read_table(spark, root, "fhv_base_aggregate_report"))


def dispatch_by_year_report(spark: SparkSession, root: str) -> DataFrame:
    return dispatch_by_year(_report(spark, root))


def dispatch_by_month_report(spark: SparkSession, root: str) -> DataFrame:
    return dispatch_by_month(_report(spark, root))


def dispatch_trend_report(spark: SparkSession, root: str) -> DataFrame:
    return dispatch_trend(_report(spark, root))


def vehicles_per_base_report(spark: SparkSession, root: str) -> DataFrame:
    return vehicles_per_base(_report(spark, root))


# Reference SQL (DuckDB dialect) over the landed tables.
_TYPED_REPORT = """(SELECT base_license_number, base_name, CAST(year AS INTEGER) AS year,
    CAST(month AS INTEGER) AS month, month_name, CAST(total_dispatched_trips AS BIGINT) AS total_dispatched_trips,
    CAST(total_dispatched_shared_trips AS BIGINT) AS total_dispatched_shared_trips,
    CAST(unique_dispatched_vehicles AS INTEGER) AS unique_dispatched_vehicles
  FROM fhv_base_aggregate_report)"""

DISPATCH_BY_YEAR_SQL = f"""
SELECT year AS trip_year, CAST(sum(total_dispatched_trips) AS BIGINT) AS dispatched_trips,
       CAST(sum(total_dispatched_shared_trips) AS BIGINT) AS shared_trips
FROM {_TYPED_REPORT} WHERE year >= 2020 GROUP BY year
"""

DISPATCH_BY_MONTH_SQL = f"""
SELECT year AS trip_year, month AS trip_month, CAST(sum(total_dispatched_trips) AS BIGINT) AS total_dispatched_trips,
       CAST(sum(unique_dispatched_vehicles) AS BIGINT) AS unique_vehicles,
       CAST(sum(total_dispatched_shared_trips) AS BIGINT) AS shared_trips
FROM {_TYPED_REPORT} WHERE year >= 2020 GROUP BY year, month
"""

DISPATCH_TREND_SQL = f"""
SELECT year, month, month_name, CAST(sum(total_dispatched_trips) AS BIGINT) AS total_dispatched_trips,
       CAST(sum(total_dispatched_shared_trips) AS BIGINT) AS total_dispatched_shared_trips,
       CAST(sum(unique_dispatched_vehicles) AS BIGINT) AS unique_dispatched_vehicles
FROM {_TYPED_REPORT} WHERE base_name IS NOT NULL GROUP BY year, month, month_name
"""

VEHICLES_PER_BASE_SQL = f"""
SELECT base_name, year, month, CAST(sum(unique_dispatched_vehicles) AS BIGINT) AS unique_vehicles
FROM {_TYPED_REPORT} WHERE year >= 2020 AND base_name IS NOT NULL GROUP BY base_name, year, month
"""

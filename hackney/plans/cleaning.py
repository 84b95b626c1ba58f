"""Cleaning jobs: names, formatted numbers, clock texts, text gaps, casts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hackney.functions import text as X
from hackney.plans.monthly import _clean_sql
from hackney.plans.reports import BASE_REPORT_TYPES
from hackney.sources.tables import read_table

# Formatted number columns of the monthly indicators, in table order.
MONTHLY_NUMBER_COLUMNS = [
    "trips_per_day", "farebox_per_day", "unique_drivers", "unique_vehicles", "vehicles_per_day",
    "percent_of_trips_paid_with_credit_card", "trips_per_day_shared",
]

NORMALIZED_TABLES = ["data_reports_monthly", "hourly_monitoring", "fhv_trips", "yellow_trips"]


def column_name_table(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, original_name, normalized_name) for every column; raises
    when two names of one table would collide."""
    rows = []
    for name, df in tables.items():
        mapping = X.column_name_mapping(df.columns)
        rows += [(name, original, new) for original, new in mapping.items()]
    return spark.createDataFrame(rows, "table_name string, original_name string, normalized_name string")


def normalize_columns_job(spark: SparkSession, root: str) -> DataFrame:
    return column_name_table(spark, {t: read_table(spark, root, t) for t in NORMALIZED_TABLES})


def clean_numeric_text_job(spark: SparkSession, root: str) -> DataFrame:
    monthly = read_table(spark, root, "data_reports_monthly")
    return X.clean_numeric_columns(monthly, MONTHLY_NUMBER_COLUMNS).select(
        "month_year", "license_class", *MONTHLY_NUMBER_COLUMNS
    )


def normalize_clock_columns_job(spark: SparkSession, root: str) -> DataFrame:
    inspections = read_table(spark, root, "shl_taxi_initial_inspect")
    return inspections.select(
        "permit_number",
        X.clock_from_12h("schedule_time").alias("schedule_time"),
        X.clock_from_fraction("last_updated_time").alias("last_time_updated"),
    )


def fill_categorical_job(spark: SparkSession, root: str) -> DataFrame:
    return X.fill_categorical(read_table(spark, root, "lost_property_contact"))


def cast_columns_job(spark: SparkSession, root: str) -> DataFrame:
    return X.cast_columns(read_table(spark, root, "fhv_base_aggregate_report"), BASE_REPORT_TYPES)


# Reference SQL (DuckDB dialect) over the landed tables.


def _name_sql(c: str) -> str:
    s = f"lower({c})"
    for ch in X.NAME_DELETED_CHARS:
        s = f"replace({s}, '{ch}', '')"
    for ch in X.NAME_UNDERSCORE_CHARS:
        s = f"replace({s}, '{ch}', '_')"
    return s


NORMALIZE_COLUMNS_SQL = f"""
SELECT table_name, column_name AS original_name, {_name_sql('column_name')} AS normalized_name
FROM information_schema.columns
WHERE table_name IN ({", ".join(f"'{t}'" for t in NORMALIZED_TABLES)})
"""

CLEAN_NUMERIC_TEXT_SQL = (
    "SELECT month_year, license_class, "
    + ", ".join(f"{_clean_sql(c)} AS {c}" for c in MONTHLY_NUMBER_COLUMNS)
    + " FROM data_reports_monthly"
)

NORMALIZE_CLOCK_COLUMNS_SQL = """
SELECT permit_number,
       strftime(strptime(replace(upper(trim(schedule_time)), ' ', ''), '%I:%M%p'), '%H:%M:%S') AS schedule_time,
       CASE WHEN last_updated_time IS NULL THEN NULL ELSE
         lpad(split_part(split_part(trim(last_updated_time), '.', 1), ':', 1), 2, '0') || ':' ||
         lpad(split_part(split_part(trim(last_updated_time), '.', 1), ':', 2), 2, '0') || ':' ||
         lpad(split_part(split_part(trim(last_updated_time), '.', 1), ':', 3), 2, '0') END AS last_time_updated
FROM shl_taxi_initial_inspect
"""

FILL_CATEGORICAL_SQL = """
SELECT coalesce(license_number, 'UNKNOWN') AS license_number, coalesce(name, 'UNKNOWN') AS name,
       coalesce(type, 'UNKNOWN') AS type, coalesce(dmv_plate_number, 'UNKNOWN') AS dmv_plate_number,
       coalesce(base_name, 'UNKNOWN') AS base_name, coalesce(base_license_number, 'UNKNOWN') AS base_license_number,
       coalesce(base_phone_number, 'UNKNOWN') AS base_phone_number, coalesce(base_address, 'UNKNOWN') AS base_address,
       coalesce(base_website, 'UNKNOWN') AS base_website, coalesce(last_updated_date, 'UNKNOWN') AS last_updated_date,
       coalesce(last_updated_time, 'UNKNOWN') AS last_updated_time
FROM lost_property_contact
"""

CAST_COLUMNS_SQL = """
SELECT base_license_number, wave_number, base_name, dba, CAST(year AS INTEGER) AS year,
       CAST(month AS INTEGER) AS month, month_name, CAST(total_dispatched_trips AS BIGINT) AS total_dispatched_trips,
       CAST(total_dispatched_shared_trips AS BIGINT) AS total_dispatched_shared_trips,
       CAST(unique_dispatched_vehicles AS INTEGER) AS unique_dispatched_vehicles
FROM fhv_base_aggregate_report
"""

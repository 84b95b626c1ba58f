"""Fleet and compliance marts over the vehicle, permit, inspection and
lost-property registries.

Each is one pass of filters and a partial-then-final aggregation.  The two
"before and from a year" marts aggregate each side separately and pair the
sides with a full outer join of the two small aggregates, never of the
registry rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.functions.text import clock_from_12h
from hackney.sources.tables import read_table


def _ts(c: str) -> F.Column:
    return F.col(c).cast("timestamp_ntz")


def recently_certified(vehicles: DataFrame, from_year: int = 2023) -> DataFrame:
    return vehicles.where(F.year(_ts("certification_date")) >= from_year)


def fleet_by_base(vehicles: DataFrame, from_year: int = 2023) -> DataFrame:
    """Vehicles certified from ``from_year`` on, per base and base type,
    counting those with a named owner."""
    return (
        recently_certified(vehicles, from_year)
        .groupBy(F.col("base_name"), F.col("base_type").alias("vehicle_base_type"))
        .agg(F.count("name").alias("included_vehicle_types"))
    )


def fleet_by_base_type(vehicles: DataFrame, from_year: int = 2023) -> DataFrame:
    """Vehicles certified from ``from_year`` on, per base type."""
    return (
        recently_certified(vehicles, from_year)
        .groupBy(F.col("base_type").alias("vehicle_base_type"))
        .agg(F.count("name").alias("total_vehicles_by_type"))
    )


def fleet_model_years(vehicles: DataFrame) -> DataFrame:
    """Vehicles by model year, base type, active flag and wheelchair access."""
    return vehicles.groupBy(
        F.col("vehicle_year").cast("int").alias("vehicle_year"), "base_type", "active", "wheelchair_accessible"
    ).agg(F.count("vehicle_year").alias("num_of_versions_released"))


def suspensions_by_base(permits: DataFrame, good_code: str = "g", year: int = 2023) -> DataFrame:
    """Suspension cases per base name before and from ``year``.

    Permits whose reason differs from ``good_code`` (case-sensitive) are
    deduplicated on base, reason, active flag and certification date, then
    counted per side and the sides full-joined on base name (NULL names do not
    match).  A base seen only on the later side is labelled ``UNKNOWN``.
    """
    kept = (
        permits.where(F.col("suspension_reason") != good_code)
        .select("base_number", "base_name", "suspension_reason", "active", _ts("certification_date").alias("certification_date"))
        .distinct()
    )
    cert_year = F.year("certification_date")
    before = kept.where(cert_year < year).groupBy("base_name").agg(F.count(F.lit(1)).alias("b_cnt"))
    after = kept.where(cert_year >= year).groupBy(F.col("base_name").alias("a_name")).agg(
        F.count(F.lit(1)).alias("a_cnt")
    )
    joined = before.join(after, before["base_name"] == after["a_name"], "full")
    return joined.select(
        F.when(F.col("b_cnt").isNotNull(), F.col("base_name")).otherwise(F.lit("UNKNOWN")).alias("base_name"),
        F.coalesce("b_cnt", F.lit(0)).alias("ban_cases_received_before_2023"),
        F.coalesce("a_cnt", F.lit(0)).alias("ban_cases_received_after_2023"),
    )


def suspensions_by_reason(permits: DataFrame, active_code: str = "yes", year: int = 2023) -> DataFrame:
    """Permit cases per suspension reason before and from ``year``, side by
    side (full join on the reason; NULL reasons never match)."""
    kept = permits.where(F.col("active") != active_code)
    cert_year = F.year(_ts("certification_date"))
    before = kept.where(cert_year < year).groupBy(F.col("suspension_reason").alias("b_reason")).agg(
        F.count(F.lit(1)).alias("b_cnt")
    )
    after = kept.where(cert_year >= year).groupBy(F.col("suspension_reason").alias("a_reason")).agg(
        F.count(F.lit(1)).alias("a_cnt")
    )
    joined = before.join(after, before["b_reason"] == after["a_reason"], "full")
    return joined.select(
        F.coalesce("b_reason", F.lit("UNKNOWN")).alias("reason_banned_before_2023"),
        F.coalesce("b_cnt", F.lit(0)).alias("cases_applied_before_2023"),
        F.coalesce("a_reason", F.lit("UNKNOWN")).alias("reason_banned_after_2023"),
        F.coalesce("a_cnt", F.lit(0)).alias("cases_applied_after_2023"),
    )


def suspensions_by_vehicle(permits: DataFrame, good_code: str = "G") -> DataFrame:
    """Suspended permits per vehicle type and model year (a timestamp)."""
    return (
        permits.where(F.col("suspension_reason") != good_code)
        .groupBy("vehicle_type", _ts("vehicle_year").alias("vehicle_year"))
        .agg(F.count("vehicle_type").alias("ban_cases"))
    )


def inspection_schedule(inspections: DataFrame) -> DataFrame:
    """Bases to inspect per scheduled date and 24-hour time slot (repeats
    counted)."""
    return inspections.groupBy(
        _ts("schedule_date").alias("schedule_date"), clock_from_12h("schedule_time").alias("schedule_time")
    ).agg(F.count("base_number").alias("num_of_bases_to_inspect"))


def lost_property_by_base(contacts: DataFrame) -> DataFrame:
    """Lost-property contacts per reporting base name."""
    return contacts.groupBy("base_name").agg(F.count("base_name").alias("reported_cases"))


def lost_property_by_vehicle(contacts: DataFrame) -> DataFrame:
    """Lost-property contacts per vehicle class and person."""
    return contacts.groupBy("type", "name").agg(F.count("type").alias("vehicle_type"))


# Jobs over a folder of landed tables.


def fleet_by_base_job(spark: SparkSession, root: str) -> DataFrame:
    return fleet_by_base(read_table(spark, root, "fhv_vehicles"))


def fleet_by_base_type_job(spark: SparkSession, root: str) -> DataFrame:
    return fleet_by_base_type(read_table(spark, root, "fhv_vehicles"))


def fleet_model_years_job(spark: SparkSession, root: str) -> DataFrame:
    return fleet_model_years(read_table(spark, root, "fhv_vehicles"))


def suspensions_by_base_job(spark: SparkSession, root: str) -> DataFrame:
    return suspensions_by_base(read_table(spark, root, "shl_permits"))


def suspensions_by_reason_job(spark: SparkSession, root: str) -> DataFrame:
    return suspensions_by_reason(read_table(spark, root, "shl_permits"))


def suspensions_by_vehicle_job(spark: SparkSession, root: str) -> DataFrame:
    return suspensions_by_vehicle(read_table(spark, root, "shl_permits"))


def inspection_schedule_job(spark: SparkSession, root: str) -> DataFrame:
    return inspection_schedule(read_table(spark, root, "shl_taxi_initial_inspect"))


def lost_property_by_base_job(spark: SparkSession, root: str) -> DataFrame:
    return lost_property_by_base(read_table(spark, root, "lost_property_contact"))


def lost_property_by_vehicle_job(spark: SparkSession, root: str) -> DataFrame:
    return lost_property_by_vehicle(read_table(spark, root, "lost_property_contact"))


# Reference SQL (DuckDB dialect) over the landed tables.

FLEET_BY_BASE_SQL = """
SELECT base_name, base_type AS vehicle_base_type, count(name) AS included_vehicle_types
FROM fhv_vehicles WHERE year(CAST(certification_date AS TIMESTAMP)) >= 2023 GROUP BY base_name, base_type
"""

FLEET_BY_BASE_TYPE_SQL = """
SELECT base_type AS vehicle_base_type, count(name) AS total_vehicles_by_type
FROM fhv_vehicles WHERE year(CAST(certification_date AS TIMESTAMP)) >= 2023 GROUP BY base_type
"""

FLEET_MODEL_YEARS_SQL = """
SELECT CAST(vehicle_year AS INTEGER) AS vehicle_year, base_type, active, wheelchair_accessible,
       count(vehicle_year) AS num_of_versions_released
FROM fhv_vehicles GROUP BY 1, 2, 3, 4
"""

SUSPENSIONS_BY_BASE_SQL = """
WITH k AS (SELECT DISTINCT base_number, base_name, suspension_reason, active,
                  CAST(certification_date AS TIMESTAMP) AS cert
           FROM shl_permits WHERE suspension_reason <> 'g'),
b AS (SELECT base_name, count(*) AS n FROM k WHERE year(cert) < 2023 GROUP BY base_name),
a AS (SELECT base_name, count(*) AS n FROM k WHERE year(cert) >= 2023 GROUP BY base_name)
SELECT CASE WHEN b.n IS NOT NULL THEN b.base_name ELSE 'UNKNOWN' END AS base_name,
       coalesce(b.n, 0) AS ban_cases_received_before_2023, coalesce(a.n, 0) AS ban_cases_received_after_2023
FROM b FULL JOIN a ON b.base_name = a.base_name
"""

SUSPENSIONS_BY_REASON_SQL = """
WITH k AS (SELECT suspension_reason AS r, year(CAST(certification_date AS TIMESTAMP)) AS y
           FROM shl_permits WHERE active <> 'yes'),
b AS (SELECT r, count(*) AS n FROM k WHERE y < 2023 GROUP BY r),
a AS (SELECT r, count(*) AS n FROM k WHERE y >= 2023 GROUP BY r)
SELECT coalesce(b.r, 'UNKNOWN') AS reason_banned_before_2023, coalesce(b.n, 0) AS cases_applied_before_2023,
       coalesce(a.r, 'UNKNOWN') AS reason_banned_after_2023, coalesce(a.n, 0) AS cases_applied_after_2023
FROM b FULL JOIN a ON b.r = a.r
"""

SUSPENSIONS_BY_VEHICLE_SQL = """
SELECT vehicle_type, make_timestamp(CAST(vehicle_year AS INTEGER), 1, 1, 0, 0, 0) AS vehicle_year,
       count(vehicle_type) AS ban_cases
FROM shl_permits WHERE suspension_reason <> 'G' GROUP BY 1, 2
"""

INSPECTION_SCHEDULE_SQL = """
SELECT CAST(schedule_date AS TIMESTAMP) AS schedule_date,
       strftime(strptime(replace(upper(trim(schedule_time)), ' ', ''), '%I:%M%p'), '%H:%M:%S') AS schedule_time,
       count(base_number) AS num_of_bases_to_inspect
FROM shl_taxi_initial_inspect GROUP BY 1, 2
"""

LOST_PROPERTY_BY_BASE_SQL = """
SELECT base_name, count(base_name) AS reported_cases FROM lost_property_contact GROUP BY base_name
"""

LOST_PROPERTY_BY_VEHICLE_SQL = """
SELECT type, name, count(type) AS vehicle_type FROM lost_property_contact GROUP BY type, name
"""

"""Dimension jobs over the landed registries and trips.

Each job extracts or completes a dimension, rewrites the fact with its key,
writes both under a fresh folder of the shared storage and returns the
dimension read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hackney.operators import dimensions as D
from hackney.session import work_dir
from hackney.sources.storage import write_table
from hackney.sources.tables import read_table

# The base tuple shared by vehicles and permits.
BASE_COLUMNS = ["base_number", "base_name", "base_telephone_number", "base_address", "base_website"]


def vehicles_with_base_website(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fhv_vehicles").withColumnRenamed("website", "base_website")


def extract_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "vehicle_name")
    fact, dim = D.extract_dimension(read_table(spark, root, "fhv_vehicles"), "name", "name_id")
    dim = write_table(dim, f"{out}/vehicle_name")
    write_table(fact, f"{out}/fhv_vehicles")
    return dim


def extract_composite_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "base")
    fact, dim = D.extract_dimension(vehicles_with_base_website(spark, root), BASE_COLUMNS, "base_number_id")
    dim = write_table(dim, f"{out}/base")
    write_table(fact, f"{out}/fhv_vehicles")
    return dim


def extend_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "base_extended")
    _, base = D.extract_dimension(vehicles_with_base_website(spark, root), BASE_COLUMNS, "base_number_id")
    base = write_table(base, f"{out}/base_from_vehicles")
    permits = read_table(spark, root, "shl_permits")
    extended = write_table(D.extend_dimension(base, permits, BASE_COLUMNS), f"{out}/base")
    permit_fact = D.attach_key(permits, extended, BASE_COLUMNS, "base_number_id")
    write_table(permit_fact, f"{out}/shl_permits")
    return extended


def lookup_dimension_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the permit fact's base key after the shared base dimension was
    extended: permits keep their first key where no member matches."""
    out = work_dir(spark, "base_lookup")
    permits = read_table(spark, root, "shl_permits")
    first_fact, first_dim = D.extract_dimension(permits, BASE_COLUMNS, "base_number_id")
    first_fact = D.attach_key(permits, first_dim, BASE_COLUMNS, "base_number_id", keep_columns=True)
    vehicles_dim = D.dimension_members(vehicles_with_base_website(spark, root), BASE_COLUMNS)
    shared = write_table(D.extend_dimension(vehicles_dim, permits, BASE_COLUMNS), f"{out}/base")
    refreshed = D.lookup_dimension_keys(first_fact, shared, BASE_COLUMNS, "base_number_id")
    return write_table(refreshed.select("license_number", "base_number_id", *BASE_COLUMNS), f"{out}/shl_permits")


def backfill_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "payment_type")
    trips = read_table(spark, root, "yellow_trips")
    return write_table(D.backfill_dimension(spark, "payment_type", trips, "payment_type"), f"{out}/payment_type")


# Reference SQL (DuckDB dialect) over the landed tables.

EXTRACT_DIMENSION_SQL = """
SELECT CAST(row_number() OVER (ORDER BY name ASC NULLS FIRST) AS INTEGER) AS id, name
FROM (SELECT DISTINCT name FROM fhv_vehicles)
"""

_BASE_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in BASE_COLUMNS)
_BASE_SELECT = ", ".join(BASE_COLUMNS)

EXTRACT_COMPOSITE_DIMENSION_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_BASE_ORDER}) AS INTEGER) AS id, {_BASE_SELECT}
FROM (SELECT DISTINCT base_number, base_name, base_telephone_number, base_address, website AS base_website
      FROM fhv_vehicles)
"""

EXTEND_DIMENSION_SQL = f"""
WITH v AS ({EXTRACT_COMPOSITE_DIMENSION_SQL}),
p AS (SELECT DISTINCT {_BASE_SELECT} FROM shl_permits),
n AS (SELECT * FROM p WHERE NOT EXISTS (
        SELECT 1 FROM v WHERE {" AND ".join(f"v.{c} IS NOT DISTINCT FROM p.{c}" for c in BASE_COLUMNS)}))
SELECT * FROM v
UNION ALL
SELECT CAST((SELECT coalesce(max(id), 0) FROM v) + row_number() OVER (ORDER BY {_BASE_ORDER}) AS INTEGER) AS id,
       {_BASE_SELECT}
FROM n
"""

BACKFILL_DIMENSION_SQL = """
WITH s(id, payment_description) AS (VALUES (1, 'Credit card'), (2, 'Cash'), (3, 'No charge'), (4, 'Dispute'),
                                           (5, 'Voided trip'), (6, 'Credit card'))
SELECT CAST(id AS BIGINT) AS id, payment_description FROM s
UNION ALL
SELECT DISTINCT CAST(payment_type AS BIGINT) AS id, 'UNKNOWN' AS payment_description FROM yellow_trips
WHERE payment_type IS NOT NULL AND CAST(payment_type AS BIGINT) NOT IN (SELECT id FROM s)
"""

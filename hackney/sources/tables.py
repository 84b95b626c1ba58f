"""Reading the raw feed tables that land as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw feeds this library knows how to load.
TRIP_TABLES = ("yellow_trips", "green_trips", "fhv_trips")
REGISTRY_TABLES = (
    "fhv_base_aggregate_report",
    "fhv_vehicles",
    "shl_permits",
    "shl_taxi_initial_inspect",
    "lost_property_contact",
)
REFERENCE_TABLES = ("taxi_zone_lookup", "taxi_zone_geo", "data_reports_monthly", "hourly_monitoring")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed feed table ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def register_views(spark: SparkSession, root: str, names) -> None:
    """Expose landed tables to ``spark.sql`` under their own names."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)

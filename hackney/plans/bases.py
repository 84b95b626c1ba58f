"""Jobs that bring several feeds together per dispatching base or vehicle."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.sources.tables import read_table

# Columns that every extract of the vehicle registry renews.
UPDATE_STAMPS = ("last_date_updated", "last_time_updated")


def base_key(number: Column) -> Column:
    """A base number as the feeds share it: upper case, without outer spaces, null if empty."""
    return F.nullif(F.upper(F.trim(number)), F.lit(""))


def base_scorecard(trips: DataFrame, vehicles: DataFrame, permits: DataFrame, inspections: DataFrame,
                   lost_property: DataFrame) -> DataFrame:
    """Count each base's rows in five feeds; a base needs to occur in one of them only.

    Every feed is counted by base before the feeds meet, so busy bases shuffle one row per task.
    """
    suspended = F.col("suspension_reason").isNotNull() & (F.col("suspension_reason") != "G")
    feeds = {
        "trips": (trips, "dispatching_base_num", F.lit(True)),
        "vehicles": (vehicles, "base_number", F.lit(True)),
        "suspended_permits": (permits, "base_number", suspended),
        "inspections": (inspections, "base_number", F.lit(True)),
        "lost_property_contacts": (lost_property, "base_license_number", F.lit(True)),
    }
    counts = [
        feed.groupBy(base_key(F.col(column)).alias("base_number")).agg(F.count_if(counted).alias("n"))
        .select("base_number", F.lit(name).alias("feed"), "n")
        for name, (feed, column, counted) in feeds.items()
    ]
    together = reduce(DataFrame.union, counts).where("base_number IS NOT NULL")
    return together.groupBy("base_number").agg(
        *(F.sum(F.when(F.col("feed") == name, F.col("n")).otherwise(0)).alias(name) for name in feeds))


def reconcile_dispatch_reports(trips: DataFrame, reports: DataFrame) -> DataFrame:
    """Compare recorded trips with the trips that bases report, per base and month.

    A month's reports may be repeated, so the largest counts; a missing report leaves
    ``reported_trips`` and ``difference`` null, missing trips count as 0.
    """
    recorded = trips.groupBy(
        base_key(F.col("dispatching_base_num")).alias("base_number"), F.date_format("pickup_datetime", "yyyy-MM").alias("month"),
    ).agg(F.count("*").alias("recorded_trips"))
    month = F.concat_ws("-", F.lpad(F.trim("year"), 4, "0"), F.lpad(F.trim("month"), 2, "0"))
    reported = reports.groupBy(base_key(F.col("base_license_number")).alias("base_number"), month.alias("month")).agg(
        F.max(F.expr("try_cast(total_dispatched_trips AS bigint)")).alias("reported_trips"))
    both = recorded.join(reported, ["base_number", "month"], "full").where("base_number IS NOT NULL")
    return both.select("base_number", "month", F.coalesce("recorded_trips", F.lit(0)).alias("recorded_trips"), "reported_trips",
                       (F.coalesce("recorded_trips", F.lit(0)) - F.col("reported_trips")).alias("difference"))


def registry_changes(earlier: DataFrame, later: DataFrame, key: str = "vehicle_license_number",
                     ignored: tuple[str, ...] = UPDATE_STAMPS) -> DataFrame:
    """Vehicles that only one of two registry extracts has, or whose rows differ, with the columns that do."""
    columns = [c for c in earlier.columns if c != key and c not in ignored]
    old = earlier.select(key, F.struct(*columns).alias("old"))
    new = later.select(key, F.struct(*columns).alias("new"))
    differing = F.concat_ws(",", *(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    both = old.join(new, key, "full").select(key, change.alias("change"), F.when(change == "changed", differing).alias("changed_columns"))
    return both.where("change <> 'changed' OR changed_columns <> ''")


def base_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    """What is on record about each base?"""
    feeds = ("fhv_trips", "fhv_vehicles", "shl_permits", "shl_taxi_initial_inspect", "lost_property_contact")
    return base_scorecard(*(read_table(spark, root, name) for name in feeds))


def reconcile_dispatch_reports_job(spark: SparkSession, root: str) -> DataFrame:
    """Do bases report as many trips as are on record?"""
    return reconcile_dispatch_reports(read_table(spark, root, "fhv_trips"), read_table(spark, root, "fhv_base_aggregate_report"))


def vehicle_registry_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """What does the new registry extract add, remove or change?"""
    return registry_changes(read_table(spark, root, "fhv_vehicles"), read_table(spark, root, "fhv_vehicles_next"))

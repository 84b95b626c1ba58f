"""Taxi use and air quality per neighbourhood."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.operators.areas import centres, containing_areas
from hackney.sources.tables import read_table


def pickups_by_neighborhood(neighborhoods: DataFrame, zones: DataFrame, trips: DataFrame, air: DataFrame) -> DataFrame:
    """Zones, pickups and air quality of every neighbourhood.

    A zone counts for each neighbourhood that contains the middle of the zone's bounding box, and brings
    all pickups in it; trips are counted per zone before they meet any shape.
    """
    numbered = zones.select(F.expr("try_cast(trim(location_id) AS long)").alias("zone_id"), "the_geom")
    placed = containing_areas(centres(numbered, "zone_id", "the_geom"), "zone_id", neighborhoods, "ntacode", "the_geom")
    pickups = trips.groupBy(F.col("PULocationID").alias("zone_id")).agg(F.count("*").alias("trips"))
    counted = placed.join(pickups, "zone_id", "left").groupBy(F.col("area").alias("ntacode")).agg(
        F.count("*").alias("zones"), F.coalesce(F.sum("trips"), F.lit(0)).alias("pickups"))
    quality = air.select(F.col("NTACode").alias("ntacode"), F.col("PM25_avg").alias("pm25_avg"), F.col("NO2_avg").alias("no2_avg"))
    return neighborhoods.select("ntacode", "ntaname").join(counted, "ntacode", "left").join(quality, "ntacode", "left").select(
        "ntacode", "ntaname", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("zones", "pickups")], "pm25_avg", "no2_avg")


def pickups_by_neighborhood_job(spark: SparkSession, root: str) -> DataFrame:
    return pickups_by_neighborhood(*[read_table(spark, root, name) for name in ("ny_nta", "taxi_zone_geo", "yellow_trips", "aqe")])

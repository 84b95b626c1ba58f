"""Trip marts: zone popularity, unpaid trips, surcharges, route distance and
duration, and route descriptions.

Every mart first aggregates the trip fact down to routes (at most one row per
pickup and drop-off zone pair, about 70,000 for 265 zones) with partial
aggregation before the shuffle, so a hot zone such as an airport is collapsed
map-side.  Only then is the small route table joined to the zone lookup; the
join strategy is left to adaptive execution, which broadcasts it from its
measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.operators.dimensions import payment_descriptions
from hackney.sources.tables import read_table

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_MINUTE = 60_000_000


def _zones(zones: DataFrame, key: str) -> DataFrame:
    return zones.select(F.col("locationid").alias(key), F.col("borough"), F.col("zone"))


def route_counts(trips: DataFrame, pu: str = "pulocationid", do: str = "dolocationid") -> DataFrame:
    """Trips per (pu, do) route; NULL ids are values of their own."""
    return trips.groupBy(F.col(pu).alias("pu"), F.col(do).alias("do")).agg(F.count(F.lit(1)).alias("trips"))


def popular_zones(trips: DataFrame, zones: DataFrame, end: str = "pickup") -> DataFrame:
    """Trips and distinct routes per zone of one route end.

    ``end`` is ``pickup`` or ``dropoff``.  For each id at that end, routes is
    the number of distinct (pu, do) pairs and trips the number of rows; both
    are summed over ids that share a (borough, zone).  Ids with no zone row
    are dropped.
    """
    key, label = ("pu", "picking_up") if end == "pickup" else ("do", "dropping_off")
    per_id = (
        route_counts(trips)
        .where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("routes"), F.sum("trips").alias("trips"))
    )
    return (
        per_id.join(_zones(zones, key), key)
        .groupBy("borough", "zone")
        .agg(
            F.sum("routes").alias(f"num_of_{label}_locations"),
            F.sum("trips").alias(f"num_of_{label}_trips"),
        )
    )


def borough_pickup_totals(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups and distinct routes summed per borough (a stacked-bar total)."""
    per_zone = popular_zones(trips, zones, "pickup")
    return per_zone.groupBy("borough").agg(
        F.sum("num_of_picking_up_locations").alias("num_of_picking_up_locations"),
        F.sum("num_of_picking_up_trips").alias("num_of_picking_up_trips"),
    )


def _timestamps(trips: DataFrame) -> tuple[str, str]:
    cols = {c.lower() for c in trips.columns}
    for prefix in ("tpep_", "lpep_", ""):
        if f"{prefix}pickup_datetime" in cols:
            return f"{prefix}pickup_datetime", f"{prefix}dropoff_datetime"
    raise ValueError("trip table has no pickup timestamp")


def unpaid_trips(trips: DataFrame, payment_types: DataFrame | None = None) -> DataFrame:
    """Trips with a negative fare, their clock time and payment description.

    ``payment_types`` (id, payment_description) defaults to the seeded codes
    completed with every other code seen as ``UNKNOWN``.  NULL codes match
    nothing.
    """
    pickup, dropoff = _timestamps(trips)
    negative = trips.where(F.col("fare_amount") < 0).select(
        F.col(dropoff).alias(dropoff),
        F.col(pickup).alias(pickup),
        (F.col(dropoff) - F.col(pickup)).alias("time_clock_run"),
        F.col("fare_amount"),
        F.col("payment_type").cast("bigint").alias("_code"),
    )
    if payment_types is None:
        described = negative.where(F.col("_code").isNotNull()).withColumn(
            "payment_description", payment_descriptions(F.col("_code"))
        )
    else:
        codes = payment_types.select(F.col("id").cast("bigint").alias("_code"), "payment_description")
        described = negative.join(codes, "_code")
    return described.drop("_code")


SURCHARGES = ["extra", "mta_tax", "tolls_amount", "improvement_surcharge", "congestion_surcharge"]


def surcharge_combinations(trips: DataFrame) -> DataFrame:
    """How often each combination of surcharges occurs.

    The last fee is ``airport_fee`` (yellow) or ``ehail_fee`` (green).
    ``frequency`` counts rows whose ``extra`` is present, so a combination
    with NULL ``extra`` reports 0.
    """
    cols = {c.lower() for c in trips.columns}
    last = "airport_fee" if "airport_fee" in cols else "ehail_fee"
    keys = [*SURCHARGES, last]
    return trips.groupBy(*[F.col(k).alias(k) for k in keys]).agg(F.count("extra").alias("frequency"))


def _round_money(c) -> F.Column:
    """Round half away from zero to 2 places, via an exact decimal."""
    return F.round(c.cast("decimal(38,10)"), 2).cast("decimal(38,2)")


def route_distance(trips: DataFrame) -> DataFrame:
    """Mean trip distance per (pu, do) route, rounded to 2 places.  It is a
    plain mean over the route's rows, not a moving window."""
    return trips.groupBy(
        F.col("pulocationid").alias("pulocationid"), F.col("dolocationid").alias("dolocationid")
    ).agg(_round_money(F.avg("trip_distance")).alias("distance_moving_average"))


def fhv_routes(trips: DataFrame) -> DataFrame:
    """Distinct for-hire routes with zone ids read as integers."""
    return trips.select(
        F.col("pulocationid").cast("int").alias("pu"), F.col("dolocationid").cast("int").alias("do")
    ).distinct()


def fhv_zones(trips: DataFrame, zones: DataFrame, end: str = "pickup") -> DataFrame:
    """Distinct for-hire routes that start (or end) in each zone.  Routes are
    counted, not trips."""
    key, name = ("pu", "num_of_picking_up") if end == "pickup" else ("do", "num_of_dropping_off")
    per_id = fhv_routes(trips).where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("routes"))
    return per_id.join(_zones(zones, key), key).groupBy("borough", "zone").agg(F.sum("routes").alias(name))


def _duration_columns():
    micros = F.expr("timestampdiff(MICROSECOND, pickup_datetime, dropoff_datetime)")
    interval = F.col("dropoff_datetime") - F.col("pickup_datetime")
    wrapped = F.pmod(micros, F.lit(MICROS_PER_DAY))
    return interval, wrapped


def route_duration(trips: DataFrame) -> DataFrame:
    """Shortest, longest and wrapped mean duration per for-hire route.

    Durations are taken modulo 24 hours before averaging (-10 minutes counts
    as 23:50) and ``avg_time_serving`` is the minute field of that mean.
    """
    interval, wrapped = _duration_columns()
    return trips.groupBy(
        F.col("pulocationid").cast("int").alias("pulocationid"),
        F.col("dolocationid").cast("int").alias("dolocationid"),
    ).agg(
        F.min(interval).alias("fastest_serving"),
        F.max(interval).alias("longest_serving"),
        F.pmod(F.floor(F.avg(wrapped) / MICROS_PER_MINUTE), F.lit(60)).cast("int").alias("avg_time_serving"),
    )


def base_duration(trips: DataFrame) -> DataFrame:
    """Shortest, longest and wrapped mean duration per dispatching and
    affiliated base pair; the mean is an interval below 24 hours."""
    interval, wrapped = _duration_columns()
    agg = trips.groupBy(
        F.col("dispatching_base_num").alias("dispatching_base_num"),
        F.col("affiliated_base_number").alias("affiliated_base_number"),
    ).agg(
        F.min(interval).alias("fastest_serving"),
        F.max(interval).alias("longest_serving"),
        F.avg(wrapped).alias("_avg_micros"),
    )
    return agg.withColumn(
        "avg_time_serving",
        F.expr("make_dt_interval(0, 0, 0, CAST(round(_avg_micros) AS DECIMAL(18,0)) / 1000000)"),
    ).drop("_avg_micros")


def route_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Every for-hire route with the borough, zone and service zone of each
    end.  An unmatched end is all NULL; a route is kept when either end
    matched."""
    routes = fhv_routes(trips)

    def end(prefix: str, key: str) -> DataFrame:
        return zones.select(
            F.col("locationid").alias(key),
            F.col("locationid").alias(f"{prefix}_location_id"),
            F.col("borough").alias(f"{prefix}_borough"),
            F.col("zone").alias(f"{prefix}_zone"),
            F.col("service_zone").alias(f"{prefix}_service_zone"),
        )

    described = routes.join(end("picked", "pu"), "pu", "left").join(end("dropped", "do"), "do", "left")
    return (
        described.where(F.col("picked_location_id").isNotNull() | F.col("dropped_location_id").isNotNull())
        .select(
            "picked_location_id", "picked_borough", "picked_zone", "picked_service_zone",
            "dropped_location_id", "dropped_borough", "dropped_zone", "dropped_service_zone",
        )
        .distinct()
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of landed tables.


def _trips(spark: SparkSession, root: str, service: str) -> DataFrame:
    return read_table(spark, root, f"{service}_trips")


def _lookup(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "taxi_zone_lookup")


def popular_pickup_zones_yellow(spark: SparkSession, root: str) -> DataFrame:
    return popular_zones(_trips(spark, root, "yellow"), _lookup(spark, root), "pickup")


def popular_dropoff_zones_yellow(spark: SparkSession, root: str) -> DataFrame:
    return popular_zones(_trips(spark, root, "yellow"), _lookup(spark, root), "dropoff")


def popular_pickup_zones_green(spark: SparkSession, root: str) -> DataFrame:
    return popular_zones(_trips(spark, root, "green"), _lookup(spark, root), "pickup")


def popular_dropoff_zones_green(spark: SparkSession, root: str) -> DataFrame:
    return popular_zones(_trips(spark, root, "green"), _lookup(spark, root), "dropoff")


def borough_pickup_totals_yellow(spark: SparkSession, root: str) -> DataFrame:
    return borough_pickup_totals(_trips(spark, root, "yellow"), _lookup(spark, root))


def unpaid_trips_yellow(spark: SparkSession, root: str) -> DataFrame:
    return unpaid_trips(_trips(spark, root, "yellow"))


def unpaid_trips_green(spark: SparkSession, root: str) -> DataFrame:
    return unpaid_trips(_trips(spark, root, "green"))


def surcharge_combinations_yellow(spark: SparkSession, root: str) -> DataFrame:
    return surcharge_combinations(_trips(spark, root, "yellow"))


def surcharge_combinations_green(spark: SparkSession, root: str) -> DataFrame:
    return surcharge_combinations(_trips(spark, root, "green"))


def route_distance_yellow(spark: SparkSession, root: str) -> DataFrame:
    return route_distance(_trips(spark, root, "yellow"))


def route_distance_green(spark: SparkSession, root: str) -> DataFrame:
    return route_distance(_trips(spark, root, "green"))


def fhv_pickup_zones(spark: SparkSession, root: str) -> DataFrame:
    return fhv_zones(_trips(spark, root, "fhv"), _lookup(spark, root), "pickup")


def fhv_dropoff_zones(spark: SparkSession, root: str) -> DataFrame:
    return fhv_zones(_trips(spark, root, "fhv"), _lookup(spark, root), "dropoff")


def route_duration_fhv(spark: SparkSession, root: str) -> DataFrame:
    return route_duration(_trips(spark, root, "fhv"))


def base_duration_fhv(spark: SparkSession, root: str) -> DataFrame:
    return base_duration(_trips(spark, root, "fhv"))


def route_zones_fhv(spark: SparkSession, root: str) -> DataFrame:
    return route_zones(_trips(spark, root, "fhv"), _lookup(spark, root))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the marts above return, over
# the landed tables registered as views under their own names.


def _popular_sql(service: str, key: str, label: str) -> str:
    return f"""
WITH r AS (SELECT PULocationID AS pu, DOLocationID AS do_, count(*) AS n
           FROM {service}_trips GROUP BY ALL),
e AS (SELECT {key} AS k, count(*) AS routes, sum(n) AS trips FROM r WHERE {key} IS NOT NULL GROUP BY {key})
SELECT z.Borough AS borough, z.Zone AS zone,
       CAST(sum(routes) AS BIGINT) AS num_of_{label}_locations,
       CAST(sum(trips) AS BIGINT) AS num_of_{label}_trips
FROM e JOIN taxi_zone_lookup z ON e.k = z.LocationID
GROUP BY z.Borough, z.Zone
"""


POPULAR_PICKUP_ZONES_YELLOW_SQL = _popular_sql("yellow", "pu", "picking_up")
POPULAR_DROPOFF_ZONES_YELLOW_SQL = _popular_sql("yellow", "do_", "dropping_off")
POPULAR_PICKUP_ZONES_GREEN_SQL = _popular_sql("green", "pu", "picking_up")
POPULAR_DROPOFF_ZONES_GREEN_SQL = _popular_sql("green", "do_", "dropping_off")

BOROUGH_PICKUP_TOTALS_SQL = f"""
SELECT borough, CAST(sum(num_of_picking_up_locations) AS BIGINT) AS num_of_picking_up_locations,
       CAST(sum(num_of_picking_up_trips) AS BIGINT) AS num_of_picking_up_trips
FROM ({POPULAR_PICKUP_ZONES_YELLOW_SQL}) GROUP BY borough
"""


def _unpaid_sql(service: str, prefix: str) -> str:
    return f"""
SELECT {prefix}_dropoff_datetime, {prefix}_pickup_datetime,
       {prefix}_dropoff_datetime - {prefix}_pickup_datetime AS time_clock_run, fare_amount,
       CASE CAST(payment_type AS BIGINT) WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash'
            WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Voided trip'
            WHEN 6 THEN 'Credit card' ELSE 'UNKNOWN' END AS payment_description
FROM {service}_trips WHERE fare_amount < 0 AND payment_type IS NOT NULL
"""


UNPAID_TRIPS_YELLOW_SQL = _unpaid_sql("yellow", "tpep")
UNPAID_TRIPS_GREEN_SQL = _unpaid_sql("green", "lpep")


def _surcharge_sql(service: str, last: str) -> str:
    return f"""
SELECT extra, mta_tax, tolls_amount, improvement_surcharge, congestion_surcharge, {last},
       count(extra) AS frequency
FROM {service}_trips
GROUP BY extra, mta_tax, tolls_amount, improvement_surcharge, congestion_surcharge, {last}
"""


SURCHARGE_COMBINATIONS_YELLOW_SQL = _surcharge_sql("yellow", "airport_fee")
SURCHARGE_COMBINATIONS_GREEN_SQL = _surcharge_sql("green", "ehail_fee")


def _distance_sql(service: str) -> str:
    return f"""
SELECT PULocationID AS pulocationid, DOLocationID AS dolocationid,
       CAST(round(CAST(avg(trip_distance) AS DECIMAL(38,10)), 2) AS DECIMAL(38,2)) AS distance_moving_average
FROM {service}_trips GROUP BY PULocationID, DOLocationID
"""


ROUTE_DISTANCE_YELLOW_SQL = _distance_sql("yellow")
ROUTE_DISTANCE_GREEN_SQL = _distance_sql("green")

_FHV_ROUTES_SQL = """
SELECT DISTINCT CAST(PUlocationID AS INTEGER) AS pu, CAST(DOlocationID AS INTEGER) AS do_ FROM fhv_trips
"""


def _fhv_zone_sql(key: str, name: str) -> str:
    return f"""
WITH r AS ({_FHV_ROUTES_SQL})
SELECT z.Borough AS borough, z.Zone AS zone, CAST(count(*) AS BIGINT) AS {name}
FROM r JOIN taxi_zone_lookup z ON r.{key} = z.LocationID
GROUP BY z.Borough, z.Zone
"""


FHV_PICKUP_ZONES_SQL = _fhv_zone_sql("pu", "num_of_picking_up")
FHV_DROPOFF_ZONES_SQL = _fhv_zone_sql("do_", "num_of_dropping_off")

_WRAPPED_MICROS = (
    "(((date_diff('microsecond', pickup_datetime, dropOff_datetime) % 86400000000) + 86400000000) % 86400000000)"
)

ROUTE_DURATION_SQL = f"""
SELECT CAST(PUlocationID AS INTEGER) AS pulocationid, CAST(DOlocationID AS INTEGER) AS dolocationid,
       min(dropOff_datetime - pickup_datetime) AS fastest_serving,
       max(dropOff_datetime - pickup_datetime) AS longest_serving,
       CAST(floor(avg({_WRAPPED_MICROS}) / 60000000) % 60 AS INTEGER) AS avg_time_serving
FROM fhv_trips GROUP BY 1, 2
"""

ROUTE_ZONES_SQL = f"""
WITH r AS ({_FHV_ROUTES_SQL})
SELECT DISTINCT p.LocationID AS picked_location_id, p.Borough AS picked_borough, p.Zone AS picked_zone,
       p.service_zone AS picked_service_zone, d.LocationID AS dropped_location_id, d.Borough AS dropped_borough,
       d.Zone AS dropped_zone, d.service_zone AS dropped_service_zone
FROM r LEFT JOIN taxi_zone_lookup p ON r.pu = p.LocationID
       LEFT JOIN taxi_zone_lookup d ON r.do_ = d.LocationID
WHERE p.LocationID IS NOT NULL OR d.LocationID IS NOT NULL
"""

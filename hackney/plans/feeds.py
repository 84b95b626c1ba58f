"""Feed jobs: raw feed to typed, filled star schema, table and snapshot.

Every feed runs the same steps, driven by a declarative :class:`FeedSpec`:
normalise names, clean formatted numbers and clock texts, cast strictly,
fill numeric gaps with the automatically chosen imputer and text gaps with
``UNKNOWN``, profile the result, extract dimensions, then write the fact,
its dimensions and dated, versioned snapshots.  Trip feeds instead append
``pickup_month`` and replace only what the same delivery brought before.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.functions import text as X
from hackney.operators import dimensions as D
from hackney.operators import impute as I
from hackney.operators import profile as P
from hackney.session import ensure_checkpoint_dir, materialize, work_dir
from hackney.sources.extracts import scan_csv
from hackney.sources.monthly import delivery_name, read_monthly
from hackney.sources.storage import (
    read_listed, read_parts, switch_parts, table_parts, write_parts, write_snapshot, write_table,
)
from hackney.sources.tables import read_table, table_path

log = logging.getLogger("hackney.feeds")


@dataclass
class FeedSpec:
    """What is specific to one feed."""

    name: str
    renames: dict = field(default_factory=dict)  # original name -> new name
    numeric_text: list = field(default_factory=list)  # formatted numbers to clean
    clocks: dict = field(default_factory=dict)  # column -> clock style
    casts: dict = field(default_factory=dict)  # column -> Spark type
    fill: bool = True
    dimensions: list = field(default_factory=list)  # (dimension name, columns, foreign key)
    key_position: str = "end"  # "end" or "inline"


@dataclass
class FeedResult:
    fact: DataFrame
    dimensions: dict
    method: str
    profiles: dict


# Feed specifications.
BASE_REPORT = FeedSpec(
    "fhv_base_aggregate_report",
    casts={"year": "int", "month": "int", "unique_dispatched_vehicles": "int",
           "total_dispatched_trips": "bigint", "total_dispatched_shared_trips": "bigint"},
    dimensions=[("agg_base_license", ["base_license_number"], "base_license_number_id"),
                ("agg_base_name", ["base_name"], "base_name_id")],
    key_position="inline",
)

BASE_COLUMNS = ["base_number", "base_name", "base_telephone_number", "base_address", "base_website"]

FHV_VEHICLES = FeedSpec(
    "fhv_vehicles",
    renames={"website": "base_website"},
    clocks={"last_time_updated": "hhmm"},
    casts={"vehicle_year": "int", "expiration_date": "timestamp_ntz", "certification_date": "timestamp_ntz",
           "hack_up_date": "timestamp_ntz", "last_date_updated": "timestamp_ntz"},
    dimensions=[("base", BASE_COLUMNS, "base_number_id"), ("vehicle_name", ["name"], "name_id"),
                ("wheelchair_access", ["wheelchair_accessible"], "wheelchair_accessible_id"),
                ("veh", ["veh"], "veh_id"), ("vehicle_year_fhv_vehicle", ["vehicle_year"], "vehicle_year_id")],
)

SHL_PERMITS = FeedSpec(
    "shl_permits",
    renames={"time_updated": "last_time_updated", "date_updated": "last_date_updated"},
    clocks={"last_time_updated": "hhmm"},
    casts={"certification_date": "timestamp_ntz", "hack_up_date": "timestamp_ntz", "vehicle_year": "timestamp_ntz",
           "last_date_updated": "timestamp_ntz"},
    dimensions=[("vehicle_type", ["vehicle_type"], "vehicle_type_id")],
)

INSPECTIONS = FeedSpec(
    "shl_taxi_initial_inspect",
    renames={"last_updated_time": "last_time_updated", "last_updated_date": "last_date_updated"},
    clocks={"schedule_time": "12h", "last_time_updated": "fraction"},
    casts={"schedule_date": "timestamp_ntz", "last_date_updated": "timestamp_ntz"},
    dimensions=[("inspect_base", ["base_number"], "base_number_id")],
)

LOST_PROPERTY = FeedSpec(
    "lost_property_contact",
    renames={"last_updated_time": "last_time_updated", "last_updated_date": "last_date_updated"},
    clocks={"last_time_updated": "hhmm"},
    casts={"last_date_updated": "timestamp_ntz"},
    dimensions=[("lost_property_reported_base",
                 ["base_name", "base_license_number", "base_phone_number", "base_address", "base_website"], "base_id"),
                ("lost_property_vehicles", ["type", "dmv_plate_number"], "vehicles_id")],
)

MONTHLY_REPORT = FeedSpec(
    "data_reports_monthly",
    numeric_text=["trips_per_day", "farebox_per_day", "unique_drivers", "unique_vehicles", "vehicles_per_day",
                  "percent_of_trips_paid_with_credit_card", "trips_per_day_shared"],
    casts={"trips_per_day": "double", "farebox_per_day": "double", "unique_drivers": "bigint",
           "unique_vehicles": "bigint", "vehicles_per_day": "bigint",
           "percent_of_trips_paid_with_credit_card": "double", "trips_per_day_shared": "double"},
)

ZONES = FeedSpec("taxi_zone_lookup")
AIR_QUALITY = FeedSpec("hourly_monitoring")
NEIGHBORHOOD_AIR_QUALITY = FeedSpec("aqe")
NEIGHBORHOOD_AIR_QUALITY_COLUMNS = {
    "ntacode": "string", "nta_name": "string", "pm25_avg": "double", "no2_avg": "double", "traffic_density": "double",
    "building_emissions": "double", "industrial_area_pct": "double",
}
NEIGHBORHOOD_SHAPES = FeedSpec("ny_nta", casts={"shape_leng": "double", "shape_area": "double"}, fill=False)
GEOMETRY = FeedSpec("taxi_zone_geo", casts={"shape_leng": "double", "shape_area": "double"}, fill=False)
METER_SHOPS = FeedSpec("shl_meter_shops", clocks={"time": "hhmm"}, casts={"date": "timestamp_ntz"})
DRIVER_APPLICATIONS = FeedSpec(
    "tlc_new_driver_application_stat", renames={"lastupdate": "last_date_updated"}, casts={"app_no": "string"}
)


def prepare(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Names, number and clock cleaning, strict casts (no filling)."""
    df = X.normalize_columns(raw, {k: v for k, v in spec.renames.items() if k in raw.columns})
    renamed = {X.normalize_name(k): v for k, v in spec.renames.items()}
    df = df.toDF(*[renamed.get(c, c) for c in df.columns])
    if spec.numeric_text:
        df = X.clean_numeric_columns(df, spec.numeric_text)
    if spec.clocks:
        df = X.normalize_clock_columns(df, spec.clocks)
    if spec.casts:
        df = X.cast_columns(df, spec.casts)
    return df


def fill_gaps(df: DataFrame, exclude=()) -> tuple[DataFrame, str]:
    """Numeric gaps by the chosen imputer, then text gaps with UNKNOWN."""
    filled, method = I.impute_auto(df, exclude=exclude)
    return X.fill_categorical(filled), method


def profile_load(df: DataFrame, name: str, numeric: bool = True) -> dict:
    """Null profile, numeric statistics and outliers of a load, logged."""
    profiles = {"nulls": P.null_profile(df).cache()}
    if numeric and X.numeric_columns(df):
        stats, fences = P.profile_numeric(df)
        profiles["numeric"], profiles["outliers"] = stats.cache(), fences.cache()
    for kind, frame in profiles.items():
        for row in frame.collect():
            log.info("%s %s: %s", name, kind, row.asDict())
    return profiles


def extract_all(df: DataFrame, spec: FeedSpec) -> tuple[DataFrame, dict]:
    dims = {}
    fact = df
    for dim_name, columns, fk in spec.dimensions:
        dim = D.dimension_members(fact, columns)
        keyed = D.attach_key(fact, dim, columns, fk)
        if spec.key_position == "inline":
            keyed = D._place(keyed, fk, columns, fact.columns)
        fact = keyed
        dims[dim_name] = dim
    return fact, dims


def run_feed(raw: DataFrame, spec: FeedSpec, out: str | None = None, snapshot_root: str | None = None,
             profile: bool = True) -> FeedResult:
    """Run one feed end to end; write under ``out`` when given."""
    ensure_checkpoint_dir(raw.sparkSession)
    df = prepare(raw, spec)
    method = "none"
    if spec.fill:
        df, method = fill_gaps(df)
    df = df.checkpoint(eager=True)
    profiles = profile_load(df, spec.name) if profile else {}
    fact, dims = extract_all(df, spec)
    if out:
        dims = {n: write_table(d, f"{out}/{n}") for n, d in dims.items()}
        fact = write_table(fact, f"{out}/{spec.name}")
    if snapshot_root:
        write_snapshot(fact, snapshot_root, spec.name)
        for n, d in dims.items():
            write_snapshot(d, snapshot_root, n)
    return FeedResult(fact, dims, method, profiles)


def _job(spark: SparkSession, root: str, spec: FeedSpec, table: str | None = None) -> FeedResult:
    out = work_dir(spark, spec.name)
    raw = read_table(spark, root, table or spec.name)
    return run_feed(raw, spec, f"{out}/tables", f"{out}/snapshots")


def load_base_report(spark: SparkSession, root: str) -> DataFrame:
    return _job(spark, root, BASE_REPORT).fact


def load_fhv_vehicles(spark: SparkSession, root: str) -> DataFrame:
    return _job(spark, root, FHV_VEHICLES).fact


def vehicle_base_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The shared base dimension as the vehicle feed builds it."""
    vehicles = X.fill_categorical(prepare(read_table(spark, root, "fhv_vehicles"), FHV_VEHICLES))
    return D.dimension_members(vehicles, BASE_COLUMNS)


def load_permits_with_base(raw: DataFrame, base: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Load permits, appending their new base tuples to the shared base
    dimension; returns (permit fact, extended base dimension)."""
    result = run_feed(raw, SHL_PERMITS, None, None)
    fact = result.fact
    extended = write_table(D.extend_dimension(base, fact, BASE_COLUMNS), f"{out}/tables/base")
    fact = D.attach_key(fact, extended, BASE_COLUMNS, "base_number_id")
    fact = write_table(fact, f"{out}/tables/shl_permits")
    write_table(result.dimensions["vehicle_type"], f"{out}/tables/vehicle_type")
    write_snapshot(fact, f"{out}/snapshots", "shl_permits")
    write_snapshot(extended, f"{out}/snapshots", "base")
    return fact, extended


def load_permits(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "shl_permits")
    base = write_table(vehicle_base_dimension(spark, root), f"{out}/tables/base_from_vehicles")
    return load_permits_with_base(read_table(spark, root, "shl_permits"), base, out)[0]


def load_inspections(spark: SparkSession, root: str) -> DataFrame:
    return _job(spark, root, INSPECTIONS).fact


def load_lost_property(spark: SparkSession, root: str) -> DataFrame:
    return _job(spark, root, LOST_PROPERTY).fact


def load_monthly_report(spark: SparkSession, root: str) -> DataFrame:
    return _job(spark, root, MONTHLY_REPORT).fact


def load_zones(spark: SparkSession, root: str) -> DataFrame:
    return _job(spark, root, ZONES).fact


def load_geometry(spark: SparkSession, root: str) -> DataFrame:
    return _job(spark, root, GEOMETRY).fact


def load_neighborhood_shapes(spark: SparkSession, root: str) -> DataFrame:
    return _job(spark, root, NEIGHBORHOOD_SHAPES).fact


def load_air_quality(spark: SparkSession, root: str) -> DataFrame:
    result = _job(spark, root, AIR_QUALITY)
    log.warning("air quality readings filled by the %s imputer", result.method)
    return result.fact


def load_neighborhood_air_quality(spark: SparkSession, extract: str, out: str) -> DataFrame:
    """Load air quality per neighbourhood from a headed CSV extract, gaps filled."""
    result = run_feed(scan_csv(spark, extract, NEIGHBORHOOD_AIR_QUALITY_COLUMNS), NEIGHBORHOOD_AIR_QUALITY, f"{out}/tables", f"{out}/snapshots")
    log.warning("neighbourhood air quality filled by the %s imputer", result.method)
    return result.fact


def load_meter_shops(raw: DataFrame, out: str) -> DataFrame:
    """Load the taximeter shop list: typed date, ``HH:mm`` time, gaps filled."""
    return run_feed(raw, METER_SHOPS, f"{out}/tables", f"{out}/snapshots").fact


def load_driver_applications(raw: DataFrame, out: str) -> DataFrame:
    """Load driver application statuses: ``lastupdate`` renamed, application
    numbers kept as text, gaps filled."""
    return run_feed(raw, DRIVER_APPLICATIONS, f"{out}/tables", f"{out}/snapshots").fact


# ---------------------------------------------------------------------------
# Trip feeds

TRIP_TIMESTAMPS = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime", "fhv": "pickup_datetime"}
TRIP_CODE_TABLES = {
    "yellow": [("vendor", "vendorid"), ("payment_type", "payment_type"), ("ratecode", "ratecodeid")],
    "green": [("vendor", "vendorid"), ("payment_type", "payment_type"), ("ratecode", "ratecodeid"),
              ("trip_type", "trip_type")],
    "fhv": [],
}


def prepare_trips(raw: DataFrame, service: str) -> DataFrame:
    """Normalised names, integer zone ids for for-hire trips, pickup month."""
    df = X.normalize_columns(raw)
    if service == "fhv":
        df = X.cast_columns(df, {"pulocationid": "int", "dolocationid": "int"})
    return df.withColumn("pickup_month", F.date_format(TRIP_TIMESTAMPS[service], "yyyy-MM"))


def write_deliveries(spark: SparkSession, paths: Sequence[str], service: str, location: str) -> dict[str, dict]:
    """Write the trips at each path as a delivery of its own, by pickup month.

    Stray trips of other months stay with the delivery that brought them, so no load touches another
    one's rows. Files with equal schemas are written by one job. The deliveries count only once they
    are switched in."""
    groups: dict[str, list[tuple[str, DataFrame]]] = {}
    for path in paths:
        raw = read_monthly(spark, [path])
        groups.setdefault(raw.schema.json(), []).append((delivery_name(spark, path), raw))
    written = {}
    for group in groups.values():
        trips = [prepare_trips(raw, service).withColumn("delivery", F.lit(name)) for name, raw in group]
        written |= write_parts(reduce(DataFrame.unionByName, trips), location, "delivery", [name for name, _ in group], ["pickup_month"])
    return written


def add_codes(trips: DataFrame, service: str, out: str) -> dict[str, DataFrame]:
    """Add the codes of a load to the service's code tables; codes of earlier loads stay."""
    tables = TRIP_CODE_TABLES[service]
    if not tables:
        return {}
    spark = trips.sparkSession
    codes = F.array(*[F.struct(F.lit(name).alias("name"), F.col(column).cast("double").alias("code")) for name, column in tables])
    seen = materialize(trips.select(F.explode(codes).alias("c")).select("c.*").where("code IS NOT NULL").distinct(), "codes")
    found = {}
    for name, _ in tables:
        location, new = f"{out}/tables/{name}", seen.where(F.col("name") == name).select("code")
        if table_parts(spark, location):
            earlier = read_parts(spark, location)
            new = new.union(earlier.select(F.col(earlier.columns[0]).cast("double")))
        found[name] = write_table(D.backfill_dimension(spark, name, new, "code"), location)
    return found


def load_trips(spark: SparkSession, paths: Sequence[str], service: str, out: str, profile: bool = True) -> tuple[DataFrame, dict]:
    """Load trip files of a service; returns (trip table, code tables).

    Rows are kept as delivered: nothing is dropped or filled. A file loaded again replaces its own
    rows only, whichever job loads it. A load that was stopped at any point is mended by running it
    again: until its files are switched in, readers see the table without them."""
    location = f"{out}/tables/{service}_trips"
    deliveries = write_deliveries(spark, paths, service, location)
    trips = read_listed(spark, location, deliveries)
    # Codes first: every trip that a reader can see has its codes.
    codes = add_codes(trips, service, out)
    switch_parts(spark, location, deliveries)
    if profile:
        profile_load(trips.drop("pickup_month"), f"{service}_trips")
    write_snapshot(trips, f"{out}/snapshots", f"{service}_trips")
    return read_parts(spark, location), codes


def _trip_job(spark: SparkSession, root: str, service: str) -> DataFrame:
    name = f"{service}_trips"
    return load_trips(spark, [table_path(root, name)], service, work_dir(spark, name))[0]


def load_yellow_trips(spark: SparkSession, root: str) -> DataFrame:
    return _trip_job(spark, root, "yellow")


def load_green_trips(spark: SparkSession, root: str) -> DataFrame:
    return _trip_job(spark, root, "green")


def load_fhv_trips(spark: SparkSession, root: str) -> DataFrame:
    return _trip_job(spark, root, "fhv")

"""Publishing: trip snapshots and CSV export, and the full mart build.

``publish_marts`` exposes the landed feeds as staging views, runs every data
check in warn-only mode (a violation is logged, the marts are still built),
materialises every mart variant under the output folder and writes the
pass-through tables beside them.  It returns one row per published table.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.functions.text import normalize_columns
from hackney.plans import checks, feeds, fleet, monthly, reports, trips
from hackney.session import work_dir
from hackney.sources.storage import export_snapshot, table_folder, write_snapshot, write_table
from hackney.sources.tables import TRIP_TABLES, REGISTRY_TABLES, REFERENCE_TABLES, register_views, read_table

log = logging.getLogger("hackney.publish")


def export_trip_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot the loaded yellow trips under today's date and a new version,
    then export the newest version as headed CSV and read it back."""
    out = work_dir(spark, "trip_export")
    loaded = normalize_columns(read_table(spark, root, "yellow_trips"))
    write_snapshot(loaded, f"{out}/snapshots", "yellow_trips")
    return export_snapshot(spark, f"{out}/snapshots", "yellow_trips", f"{out}/export/yellow_trips")


# Every mart variant: published name -> job over the landed tables.
MARTS = {
    "green_popular_pickup_location": trips.popular_pickup_zones_green,
    "green_popular_dropoff_location": trips.popular_dropoff_zones_green,
    "green_unpaid_money": trips.unpaid_trips_green,
    "green_group_additional_money": trips.surcharge_combinations_green,
    "green_distance_moving": trips.route_distance_green,
    "yellow_popular_pickup_location": trips.popular_pickup_zones_yellow,
    "yellow_popular_dropoff_location": trips.popular_dropoff_zones_yellow,
    "yellow_unpaid_money": trips.unpaid_trips_yellow,
    "yellow_group_additional_money": trips.surcharge_combinations_yellow,
    "yellow_distance_moving": trips.route_distance_yellow,
    "fhv_popular_pickup_location": trips.fhv_pickup_zones,
    "fhv_popular_dropoff_location": trips.fhv_dropoff_zones,
    "fhv_trip_time_moving": trips.route_duration_fhv,
    "fhv_trip_time_operating": trips.base_duration_fhv,
    "fhv_service_zones": trips.route_zones_fhv,
    "fhv_total_trips_per_year": reports.dispatch_by_year_report,
    "fhv_total_trips_per_month": reports.dispatch_by_month_report,
    "trend_of_dispatched_trips": reports.dispatch_trend_report,
    "agg_report_unique_vehicle": reports.vehicles_per_base_report,
    "fhv_vehicle_type": fleet.fleet_by_base_job,
    "fhv_base_type_contained": fleet.fleet_by_base_type_job,
    "version_of_vehicles": fleet.fleet_model_years_job,
    "agg_report_ban_bases": fleet.suspensions_by_base_job,
    "agg_report_ban_cases": fleet.suspensions_by_reason_job,
    "agg_report_ban_vehicles": fleet.suspensions_by_vehicle_job,
    "agg_report_shl_inspect_schedule": fleet.inspection_schedule_job,
    "reported_base": fleet.lost_property_by_base_job,
    "reported_vehicles": fleet.lost_property_by_vehicle_job,
}

CHECKS = {
    "not_null": checks.check_not_null_job,
    "accepted_values": checks.check_accepted_values_job,
    "primary_key": checks.check_primary_key_job,
    "foreign_keys": checks.check_foreign_keys_job,
    "monthly_vehicles": checks.check_monthly_vehicles_job,
    "active_vehicles": checks.check_active_vehicles_job,
    "suspended_permits": checks.check_suspended_permits_job,
    "permit_certification": checks.check_permit_certification_job,
}


def monthly_marts(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The twelve per-class indicator marts."""
    report = read_table(spark, root, "data_reports_monthly")
    out = {}
    for word, label in zip(monthly.CLASS_WORDS, ["black", "green", "high_volume", "limo", "livery", "yellow"]):
        out[f"available_vehicles_{label}"] = monthly.vehicle_availability(report, [word]).drop("class")
        out[f"farebox_per_trips_{label}"] = monthly.fare_per_trip(report, [word]).drop("class")
    return out


def publish_marts(spark: SparkSession, root: str, out: str | None = None, fail_on_violation: bool = False,
                  loaded: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Build and export every mart; returns (table_name, kind, rows, location).

    ``loaded`` names tables of other feeds, such as the meter shops and driver applications, to pass
    through beside the zones, base licences and fuel types."""
    out = out or work_dir(spark, "published")
    register_views(spark, root, (*TRIP_TABLES, *REGISTRY_TABLES, *REFERENCE_TABLES))
    published = []
    violations = 0
    for name, job in CHECKS.items():
        result = job(spark, root)
        bad = result.where(F.col("null_count") > 0) if name == "not_null" else result
        n = bad.count()
        violations += n
        published.append((f"check_{name}", "check", n, None))
    if violations and fail_on_violation:
        raise RuntimeError(f"{violations} data-quality violations; marts not built")
    frames = {name: job(spark, root) for name, job in MARTS.items()}
    frames.update(monthly_marts(spark, root))
    zones = feeds.run_feed(read_table(spark, root, "taxi_zone_lookup"), feeds.ZONES, profile=False).fact
    base_report = feeds.run_feed(read_table(spark, root, "fhv_base_aggregate_report"), feeds.BASE_REPORT,
                                 profile=False)
    vehicles = feeds.run_feed(read_table(spark, root, "fhv_vehicles"), feeds.FHV_VEHICLES, profile=False)
    passthrough = {
        "taxi_zone_lookup": zones,
        "agg_base_license": base_report.dimensions["agg_base_license"],
        "veh": vehicles.dimensions["veh"],
        **(loaded or {}),
    }
    for kind, group in (("mart", frames), ("pass-through", passthrough)):
        for name, frame in group.items():
            location = f"{out}/{name}"
            written = write_table(frame, location)
            published.append((name, kind, written.count(), table_folder(spark, location)))
    return spark.createDataFrame(published, "table_name string, kind string, rows bigint, location string")

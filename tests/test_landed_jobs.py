"""Jobs over landed tables, each against results worked out by hand from a few made-up rows."""

from datetime import datetime, timedelta

import pytest

from hackney.plans import explore, feeds

TEXT = {
    "fhv_vehicles": "vehicle_license_number active name license_type expiration_date certification_date hack_up_date order_date "
                    "last_date_updated last_time_updated permit_license_number dmv_license_plate_number vehicle_vin_number wheelchair_accessible "
                    "vehicle_year base_number base_name base_type base_telephone_number website base_address veh reason",
    "shl_permits": "license_number name active suspension_reason vehicle_type vehicle_year base_number base_name base_telephone_number base_address "
                   "base_website certification_date hack_up_date expiration_date suspension_date date_updated time_updated",
    "shl_taxi_initial_inspect": "permit_number base_number schedule_date schedule_time last_updated_date last_updated_time",
    "lost_property_contact": "license_number name type dmv_plate_number base_name base_license_number base_phone_number base_address base_website "
                             "last_updated_date last_updated_time",
    "fhv_base_aggregate_report": "base_license_number wave_number base_name dba year month month_name total_dispatched_trips "
                                 "total_dispatched_shared_trips unique_dispatched_vehicles",
    "data_reports_monthly": "month_year license_class trips_per_day farebox_per_day unique_drivers unique_vehicles vehicles_per_day "
                            "avg_days_vehicles_on_road avg_hours_per_day_per_vehicle avg_days_drivers_on_road avg_hours_per_day_per_driver "
                            "avg_minutes_per_trip percent_of_trips_paid_with_credit_card trips_per_day_shared",
}
YELLOW = ("VendorID long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, fare_amount double, extra double, mta_tax double, "
          "tip_amount double, tolls_amount double, improvement_surcharge double, total_amount double, congestion_surcharge double, airport_fee double")
GREEN = ("PULocationID long, DOLocationID long, trip_distance double, fare_amount double, extra double, mta_tax double, tip_amount double, "
         "tolls_amount double, improvement_surcharge double, total_amount double")
READINGS = "pm25_avg no2_ppb o3_ppb temperature_f relative_humidity wind_speed_mph calibration_factor"
GEOMETRY = ("objectid long, shape_leng string, shape_area string, zone string, location_id string, borough string, "
            "the_geom struct<type: string, coordinates: array<array<array<array<double>>>>>")
SHAPE = ("MultiPolygon", [[[[0.1, 0.2], [1.0, 0.2], [1.0, 1.0], [0.1, 0.2]]]])


def day(text):
    return f"{text}T00:00:00.000"


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("landed"))

    def text_table(name, *rows):
        columns = TEXT[name].split()
        assert all(set(r) <= set(columns) for r in rows)
        table(name, ", ".join(f"{c} string" for c in columns), [tuple(r.get(c) for c in columns) for r in rows])

    def table(name, schema, rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")

    alpha = {"base_number": "B1", "base_name": "Alpha", "base_telephone_number": "1", "base_address": "A St"}
    beta = {"base_number": "B2", "base_name": "Beta", "base_telephone_number": "2", "base_address": "B St", "website": "b.example"}

    def vehicle(number, active, certified, expires, kind, base, **more):
        return {"vehicle_license_number": number, "active": active, "certification_date": day(certified), "expiration_date": day(expires),
                "base_type": kind, "last_date_updated": day("2024-01-01"), "last_time_updated": "08:05", **base, **more}

    text_table(
        "fhv_vehicles",
        vehicle("V1", "YES", "2023-05-01", "2025-01-01", "LIVERY", alpha, name="Ann", vehicle_year="2019", wheelchair_accessible="WAV", permit_license_number="7"),
        vehicle("V2", "yes", "2024-01-01", "2023-12-31", "LUXURY", alpha, vehicle_year="2020"),
        vehicle("V3", "YES", "2022-01-01", "2023-01-01", "LIVERY", beta, name="Bob"),
        vehicle("V4", "YES", "2023-01-01", "2023-02-01", "BLACK-CAR", beta, name="Bob", vehicle_year="2021"))

    def permit(number, active, reason, kind, certified, hacked, base):
        return {"license_number": number, "active": active, "suspension_reason": reason, "vehicle_type": kind, "vehicle_year": "2018",
                "certification_date": day(certified), "hack_up_date": day(hacked), "date_updated": day("2024-01-01"), "time_updated": "09:30", **base}

    new = {"base_number": "B0", "base_name": "Newer"}
    text_table("shl_permits", permit("P1", "YES", "G", "SUV", "2020-01-01", "2021-01-01", alpha), permit("P2", "YES", "g", "SUV", "2020-12-31", "2021-01-01", new),
               permit("P3", "NO", "X", None, "2020-01-01", "2021-01-01", new), permit("P4", "YES", None, "SUV", "2020-01-01", "2021-01-01", new),
               permit("P5", "YES", "X", "SUV", "2021-01-01", "2021-12-31", new))
    text_table("shl_taxi_initial_inspect",
               *[{"permit_number": p, "base_number": b, "schedule_date": day("2024-03-01"), "schedule_time": t, "last_updated_date": day("2024-02-01"), "last_updated_time": u}
                 for p, b, t, u in [("P1", "B2", " 9:15am ", "7:5:3.120"), ("P2", "B1", "12:05AM", "17:05:03.1"), ("P3", None, "12:00 PM", None)]])
    text_table("lost_property_contact",
               *[{"license_number": n, "name": who, "type": kind, "base_name": base, "last_updated_date": day("2024-02-01"), "last_updated_time": "10:00"}
                 for n, who, kind, base in [("1", "Ann", "SHL", "Beta"), ("1", "Ann", "SHL", "Beta"), ("2", None, "FHV", None), ("3", "Ann", None, "Alpha")]])

    def dispatched(base, year, total, shared, vehicles, name="Alpha"):
        return {"base_license_number": base, "base_name": name, "year": year, "month": "1", "month_name": "January", "total_dispatched_trips": total,
                "total_dispatched_shared_trips": shared, "unique_dispatched_vehicles": vehicles}

    text_table("fhv_base_aggregate_report", dispatched("B2", "2019", "5", "1", "1"), dispatched("B1", "2020", "10", None, "2"),
               dispatched("B1", "2020", "20", "3", "4", "alpha"), dispatched("B1", "2021", "7", None, "4"))
    text_table("data_reports_monthly", *[
        {"month_year": "2024-01", "license_class": c, "vehicles_per_day": d, "unique_vehicles": u}
        for c, d, u in [("Yellow", "1,200", "1,300"), ("Yellow ", "1,400", "1,300"), ("yellow", "9", "1"), ("FHV - Livery", "-", "5")]])
    hour = datetime(2023, 1, 1, 8)
    table("yellow_trips", YELLOW, [(1, hour, hour, 1.0, 0.5, 0.5, 0.0, 0.0, 1.0, 3.0, 2.5, None)] * 100 + [(1, hour, hour, None, 1.0, 0.5, 0.0, 0.0, 1.0, 3.0, 2.5, None)] * 99)
    table("green_trips", GREEN, [(1, 2, 99.99, 1.0, None, 0.5, 0.0, 0.0, 1.0, 3.0), (1, 2, 100.0, 1.0, 1.0, 0.5, 0.0, 0.0, 1.0, 3.0), (2, 1, 99.99, 1.0, 1.0, 0.5, 0.0, 0.0, 1.0, 3.0)])
    table("fhv_trips", "dispatching_base_num string, pickup_datetime timestamp_ntz, dropOff_datetime timestamp_ntz, Affiliated_base_number string",
          [("B1", hour, hour - timedelta(minutes=10), None), ("B1", hour, hour + timedelta(hours=25), None), ("b1", hour, None, "B1")])
    table("taxi_zone_lookup", "LocationID long, Borough string, Zone string, service_zone string", [(1, "Queens", 'The "Park", ', "Boro"), (264, "Unknown", None, None)])
    table("taxi_zone_geo", GEOMETRY, [(1, "0.5", None, "a", "1", "Queens", SHAPE), (2, "1.5", "2", "a", "1", "Queens", None)])
    # Two readings that rise together, one that falls with them, and a constant one.
    table("hourly_monitoring", "siteid string, observationtimeutc timestamp_ntz, " + ", ".join(f"{c} double" for c in READINGS.split()),
          [(f"s{i % 2}", hour + timedelta(hours=i), float(i), float(2 * i), None if i == 3 else float(-i), float((i * 7) % 5), float((i * i) % 7), float((i * 3) % 4), 1.0) for i in range(20)])
    return root


def moment(text):
    return datetime.fromisoformat(text)


def test_routes_are_split_by_their_rounded_distance(spark, landed):
    found = {(r["pulocationid"], r["dolocationid"]): (str(r["distance_moving_average"]), r["length_class"]) for r in explore.route_distance_split_job(spark, landed).collect()}
    assert found == {(1, 2): ("100.00", "long"), (2, 1): ("99.99", "short")}


def test_vehicles_become_a_star(spark, landed):
    found = {r["vehicle_license_number"]: r for r in feeds.load_fhv_vehicles(spark, landed).collect()}
    ids = {v: tuple(r[f"{c}_id"] for c in ("base_number", "name", "wheelchair_accessible", "veh", "vehicle_year")) for v, r in found.items()}
    # The missing year becomes the mean, 2020, of 2019 to 2021.
    assert ids == {"V1": (1, 1, 2, 1, 1), "V2": (1, 3, 1, 1, 2), "V3": (2, 2, 1, 1, 2), "V4": (2, 2, 1, 1, 3)}
    assert found["V1"]["last_time_updated"] == "08:05:00" and found["V1"]["hack_up_date"] is None and found["V2"]["permit_license_number"] == "UNKNOWN"


def test_permits_extend_the_bases_of_vehicles(spark, landed):
    found = {r["license_number"]: r for r in feeds.load_permits(spark, landed).collect()}
    assert {p: (r["vehicle_type_id"], r["base_number_id"]) for p, r in found.items()} == {"P1": (1, 1), "P2": (1, 3), "P3": (2, 3), "P4": (1, 3), "P5": (1, 3)}
    assert found["P4"]["suspension_reason"] == "UNKNOWN" and found["P4"]["last_time_updated"] == "09:30:00" and found["P4"]["vehicle_year"] == moment("2018-01-01")


def test_base_reports_keep_what_was_observed(spark, landed):
    found = sorted(feeds.load_base_report(spark, landed).collect(), key=lambda r: r["total_dispatched_trips"])
    assert [(r["base_license_number_id"], r["base_name_id"], r["year"], r["unique_dispatched_vehicles"]) for r in found] == [
        (2, 1, 2019, 1), (1, 1, 2021, 4), (1, 1, 2020, 2), (1, 2, 2020, 4)]
    assert found[0]["total_dispatched_shared_trips"] == 1 and all(r["total_dispatched_shared_trips"] is not None for r in found)


def test_shapes_stay_as_they_are(spark, landed):
    found = {r["objectid"]: r for r in feeds.load_geometry(spark, landed).collect()}
    assert (found[1]["shape_leng"], found[1]["shape_area"], found[2]["shape_area"], found[2]["the_geom"]) == (0.5, None, 2.0, None)
    assert (found[1]["the_geom"]["type"], found[1]["the_geom"]["coordinates"]) == SHAPE


def test_small_registries_are_typed(spark, tmp_path):
    shops = spark.createDataFrame([("M1", None, "2024-01-02T00:00:00.000", "08:15")], "license_number string, business_name string, date string, time string")
    assert tuple(feeds.load_meter_shops(shops, str(tmp_path / "shops")).first()) == ("M1", "UNKNOWN", moment("2024-01-02"), "08:15:00")
    applications = spark.createDataFrame([(12, None, "2024-01-02")], "app_no long, status string, lastupdate string")
    row = feeds.load_driver_applications(applications, str(tmp_path / "applications")).first()
    assert (row["app_no"], row["status"], row["last_date_updated"]) == ("12", "UNKNOWN", "2024-01-02")

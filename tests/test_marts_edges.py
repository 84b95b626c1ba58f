import datetime as dt
from decimal import Decimal

from hackney.plans import fleet, monthly, trips

T0 = dt.datetime(2023, 1, 5, 8, 0)


def test_routes_count_null_as_value(spark):
    rows = [(1, 2), (1, None), (1, None)]
    df = spark.createDataFrame(rows, "PULocationID bigint, DOLocationID bigint")
    zones = spark.createDataFrame([(1, "Boro", "Zone", "X")], "LocationID bigint, Borough string, Zone string, service_zone string")
    out = trips.popular_zones(df, zones, "pickup").collect()
    assert [tuple(r) for r in out] == [("Boro", "Zone", 2, 3)]


def test_surcharge_null_extra_counts_zero(spark):
    df = spark.createDataFrame(
        [(None, 0.5, 0.0, 0.3, 2.5, 0.0), (1.0, 0.5, 0.0, 0.3, 2.5, 0.0)],
        "extra double, mta_tax double, tolls_amount double, improvement_surcharge double, "
        "congestion_surcharge double, airport_fee double",
    )
    out = {r["extra"]: r["frequency"] for r in trips.surcharge_combinations(df).collect()}
    assert out == {None: 0, 1.0: 1}


def test_wrapped_mean_minutes(spark):
    rows = [
        (1, T0, T0 + dt.timedelta(minutes=75)),
        (2, T0, T0 + dt.timedelta(hours=25)),
        (3, T0, T0 - dt.timedelta(minutes=10)),
    ]
    df = spark.createDataFrame(rows, "PUlocationID int, pickup_datetime timestamp_ntz, dropOff_datetime timestamp_ntz")
    df = df.withColumn("DOlocationID", df["PUlocationID"])
    out = {r["pulocationid"]: r["avg_time_serving"] for r in trips.route_duration(df).collect()}
    assert out == {1: 15, 2: 0, 3: 50}


def test_base_seen_only_later_is_unknown(spark):
    permits = spark.createDataFrame(
        [("B1", "LATE BASE", "A", "YES", "2024-03-01T00:00:00.000")],
        "base_number string, base_name string, suspension_reason string, active string, certification_date string",
    )
    assert [tuple(r) for r in fleet.suspensions_by_base(permits).collect()] == [("UNKNOWN", 0, 1)]


def test_zero_trips_give_null_fare_per_trip(spark):
    report = spark.createDataFrame(
        [("2023-01", "Yellow", "0", "1,000.456"), ("2023-02", "Yellow ", "100", "1,005")],
        "month_year string, license_class string, trips_per_day string, farebox_per_day string",
    )
    out = sorted(tuple(r) for r in monthly.fare_per_trip(report).collect())
    assert out[0][-1] is None and out[0][3] == Decimal("1000.46")
    assert out[1][-1] == Decimal("10.05")


def test_unpaid_trips_interval_and_labels(spark):
    rows = [(T0, T0 + dt.timedelta(minutes=3), -5.0, 1), (T0, T0 - dt.timedelta(minutes=1), -2.0, 9),
            (T0, T0, -1.0, None), (T0, T0, 4.0, 2)]
    df = spark.createDataFrame(rows, "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
                                     "fare_amount double, payment_type bigint")
    out = sorted((r["fare_amount"], r["time_clock_run"], r["payment_description"]) for r in trips.unpaid_trips(df).collect())
    assert out == [(-5.0, dt.timedelta(minutes=3), "Credit card"), (-2.0, dt.timedelta(minutes=-1), "UNKNOWN")]

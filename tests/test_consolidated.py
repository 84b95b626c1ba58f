from datetime import datetime

from hackney.plans.consolidated import PARTS, consolidate_trips, peak_trips_by_base
from hackney.sources.storage import read_listed, table_parts

METERED = "PULocationID long, DOLocationID long, trip_distance double, total_amount double"
FHV = "dispatching_base_num string, pickup_datetime timestamp_ntz, dropOff_datetime timestamp_ntz, PUlocationID double, DOlocationID double"


def at(hour, minute=0, day=1):
    return datetime(2023, 1, day, hour, minute)


def test_records_count_once_and_wrong_ones_are_set_aside(spark, tmp_path):
    yellow = spark.createDataFrame([(at(8), at(9), 1, 2, 1.0, 5.0, None)] * 2 + [(at(8), at(9), 1, 2, 1.0, 5.0, 1)] + [(datetime(2002, 1, 1), None, 1, 2, 1.0, -5.0, 1)],
                                   f"tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, {METERED}, extra int")
    green = spark.createDataFrame([(at(8), at(8), 1, 2, 1.0, 5.0), (at(8), at(8, day=2), 1, 2, 1.0, 5.0)], f"lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, {METERED}")
    fhv = spark.createDataFrame([(" b1", at(8), None, 3.0, None)], FHV)
    for _ in range(2):  # a second run replaces the first
        found = consolidate_trips(yellow, green, fhv, str(tmp_path)).collect()
        assert sorted((r["service"], r["problem"] or "") for r in found) == [
            ("fhv", "duration"), ("green", ""), ("green", "duration"), ("yellow", ""), ("yellow", ""), ("yellow", "period")]
    (fhv_row,) = [r for r in found if r["service"] == "fhv"]
    assert (fhv_row["pickup_zone"], fhv_row["dropoff_zone"], fhv_row["base_number"], fhv_row["total_amount"]) == (3, None, "B1", None)
    parts = table_parts(spark, str(tmp_path))
    assert [read_listed(spark, str(tmp_path), {p: parts[p]}).count() for p in PARTS] == [3, 3]


def test_the_busiest_moment_of_each_base(spark):
    rows = [("B1", at(8), at(9)), ("b1 ", at(8, 30), at(9, 30)), ("B1", at(9), at(10)), ("B1", at(7), None), ("B2", at(9), at(8)), (" ", at(8), at(9))]
    found = peak_trips_by_base(spark.createDataFrame([(*r, None, None) for r in rows], FHV)).collect()
    assert {tuple(r) for r in found} == {("B1", 4, 2, at(8, 30)), ("B2", 1, 0, None)}

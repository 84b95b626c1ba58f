from datetime import datetime

from hackney.plans import bases


def test_scorecard_unites_spellings_and_keeps_bases_without_counts(spark):
    trips = spark.createDataFrame([("b1 ",), ("B1",), ("",), (None,)], "dispatching_base_num string")
    vehicles = spark.createDataFrame([("B2",)], "base_number string")
    permits = spark.createDataFrame([("B3", "G"), ("B1", "g"), ("B1", None)], "base_number string, suspension_reason string")
    inspections = spark.createDataFrame([(" b2",)], "base_number string")
    lost = spark.createDataFrame([("B1",)], "base_license_number string")
    rows = {r[0]: tuple(r[1:]) for r in bases.base_scorecard(trips, vehicles, permits, inspections, lost).collect()}
    assert rows == {"B1": (2, 0, 1, 0, 1), "B2": (0, 1, 0, 1, 0), "B3": (0, 0, 0, 0, 0)}


def test_reports_are_compared_by_month_and_the_largest_repeat_counts(spark):
    trips = spark.createDataFrame([("b1", datetime(2023, 1, 5)), ("B1 ", datetime(2023, 1, 6)), ("B2", datetime(2023, 2, 1))],
                                  "dispatching_base_num string, pickup_datetime timestamp_ntz")
    reports = spark.createDataFrame([("B1", "2023", "1", "5"), ("B1", "2023", "01", "3"), ("B1", "2022", "12", "7"), ("B2", "2023", "2", None)],
                                    "base_license_number string, year string, month string, total_dispatched_trips string")
    rows = {(r[0], r[1]): tuple(r[2:]) for r in bases.reconcile_dispatch_reports(trips, reports).collect()}
    assert rows == {("B1", "2023-01"): (2, 5, -3), ("B1", "2022-12"): (0, 7, -7), ("B2", "2023-02"): (1, None, None)}


def test_registry_changes_name_differing_columns_in_order(spark):
    schema = "vehicle_license_number string, active string, name string, last_date_updated string"
    old = spark.createDataFrame([("1", "YES", None, "a"), ("2", "YES", "x", "a"), ("3", "YES", "", "a")], schema)
    new = spark.createDataFrame([("1", "yes", "n", "b"), ("2", "YES", "x", "b"), ("4", "YES", "x", "b")], schema)
    rows = {r[0]: (r[1], r[2]) for r in bases.registry_changes(old, new).collect()}
    assert rows == {"1": ("changed", "active,name"), "3": ("removed", None), "4": ("added", None)}
    assert bases.registry_changes(old, old).isEmpty()

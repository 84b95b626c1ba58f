from hackney.plans import trips
from hackney.plans.publish import CHECKS, MARTS, publish_marts


def test_every_mart_is_published_with_its_rows(spark, small_dir, tmp_path):
    shops = spark.createDataFrame([("M1",), ("M2",)], "license_number string")
    found = {r["table_name"]: r for r in publish_marts(spark, small_dir, str(tmp_path), loaded={"shl_meter_shops": shops}).collect()}
    assert {n for n, r in found.items() if r["kind"] == "check"} == {f"check_{n}" for n in CHECKS}
    assert set(MARTS) <= {n for n, r in found.items() if r["kind"] == "mart"} and len(found) == len(CHECKS) + len(MARTS) + 12 + 4
    assert {n: r["rows"] for n, r in found.items() if r["kind"] == "pass-through" and n != "agg_base_license"} == {
        "taxi_zone_lookup": 265, "veh": found["veh"]["rows"], "shl_meter_shops": 2}
    mart = spark.read.parquet(found["yellow_popular_pickup_location"]["location"])
    assert sorted(mart.collect()) == sorted(trips.popular_pickup_zones_yellow(spark, small_dir).collect())

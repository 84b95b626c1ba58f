import random
from datetime import datetime, timedelta

from pyspark.sql.types import StringType, StructField, StructType

from hackney.operators.areas import containing_areas
from hackney.plans.forecasts import forecast_pickups
from hackney.plans.neighborhoods import pickups_by_neighborhood

SHAPE = "struct<type: string, coordinates: array<array<array<array<double>>>>>"


def ring(*points):
    return [list(map(float, p)) for p in points]


def box(x1, y1, x2, y2):
    return ring((x1, y1), (x2, y1), (x2, y2), (x1, y2), (x1, y1))


def shape(*polygons):
    return ("MultiPolygon", list(polygons))


def inside(x, y, polygons):
    """Whether a point lies in one of the polygons, edge by edge."""
    return any(sum((y1 <= y) != (y2 <= y) and x < x1 + (y - y1) / (y2 - y1) * (x2 - x1)
                   for r in rings for (x1, y1), (x2, y2) in zip(r, r[1:] + r[:1])) % 2 for rings in polygons)


def test_points_in_areas_equal_a_test_of_every_edge(spark):
    rng = random.Random(5)

    def star(cx, cy, size):
        spokes = sorted(rng.uniform(0, 6.283) for _ in range(rng.randint(3, 40)))
        from math import cos, sin
        return ring(*[(cx + size * (s := rng.uniform(0.3, 1)) * cos(a), cy + size * s * sin(a)) for a in spokes])

    areas = {f"A{i}": [[star(rng.uniform(0, 10), rng.uniform(0, 10), rng.uniform(0.1, 4)) for _ in range(rng.randint(1, 2))]
                       for _ in range(rng.randint(1, 3))] for i in range(12)}
    areas["box"] = [[box(2, 2, 8, 8), box(3, 3, 4, 7)]]
    points = [(i, rng.uniform(-1, 11), rng.uniform(-1, 11)) for i in range(600)]
    expected = {(i, a) for i, x, y in points for a, polygons in areas.items() if inside(x, y, polygons)}
    frame = spark.createDataFrame([(a, ("MultiPolygon", p)) for a, p in areas.items()], f"name string, s {SHAPE}")
    for cells in (7, 64):
        found = containing_areas(spark.createDataFrame(points, "id int, x double, y double"), "id", frame, "name", "s", cells).collect()
        assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_pickups_by_neighborhood(spark):
    areas = spark.createDataFrame([
        ("ring", "with a hole", shape([box(0, 0, 10, 10), box(4, 4, 6, 6)])), ("core", "fills the hole", shape([box(4, 4, 6, 6)])),
        ("both", "two parts", shape([box(20, 0, 22, 2)], [box(30, 0, 32, 2)])), ("none", "no shape", None), ("bare", "no points", shape())],
        f"ntacode string, ntaname string, the_geom {SHAPE}")
    zones = spark.createDataFrame([
        ("1", shape([box(1, 1, 2, 2)])), ("2", shape([box(4, 4, 6, 6)])), ("3", shape([box(20, 0, 21, 1)])), ("4", shape([box(31, 1, 31.5, 1.5)])),
        ("5", None), ("6", shape([box(0, 0, 1, 1)])), ("6", shape([box(9, 9, 10, 10)])), ("7", shape([box(50, 50, 51, 51)]))],
        f"location_id string, the_geom {SHAPE}")
    trips = spark.createDataFrame([(z,) for z in [1, 1, 2, 3, 4, 4, 4, 5, 7, 99]], "PULocationID long")
    air = spark.createDataFrame([("ring", 7.5, None), ("RING", 1.0, 1.0)], "NTACode string, PM25_avg double, NO2_avg double")
    found = {r["ntacode"]: tuple(r)[2:] for r in pickups_by_neighborhood(areas, zones, trips, air).collect()}
    # The two shapes of zone 6 have their joint middle in the hole.
    assert found == {"ring": (1, 2, 7.5, None), "core": (2, 1, None, None), "both": (2, 4, None, None), "none": (0, 0, None, None), "bare": (0, 0, None, None)}
    assert sum(r["zones"] for r in pickups_by_neighborhood(areas.where("ntacode = 'none'"), zones, trips, air).collect()) == 0


def test_forecasts_follow_the_rhythm_and_ignore_later_trips(spark):
    start, learned = datetime(2023, 1, 2), datetime(2023, 1, 30)
    zones = spark.createDataFrame([(1, "North"), (2, "North"), (3, "South")], StructType.fromDDL("LocationID long").add(StructField("Borough", StringType())))
    rows = []
    for h in range(35 * 24):
        hour = start + timedelta(hours=h)
        busy = 9 if 8 <= hour.hour < 18 and hour.weekday() < 5 else 1
        rows += [(1 + h % 2, hour + timedelta(minutes=i)) for i in range(busy)]

    def run(rows):
        trips = spark.createDataFrame(rows, "PULocationID long, tpep_pickup_datetime timestamp_ntz")
        return {(r["borough"], r["hour"]): r for r in forecast_pickups(trips, zones, start, learned).collect()}

    found = run(rows)
    assert len(found) == 2 * 168 and sum(r["actual_pickups"] for r in found.values()) == sum(t >= learned for _, t in rows)
    north = [r for (borough, _), r in found.items() if borough == "North"]
    assert sum((r["actual_pickups"] - r["forecast_pickups"]) ** 2 for r in north) < 0.05 * sum((r["actual_pickups"] - 3.4) ** 2 for r in north)
    assert {r["forecast_pickups"] for (borough, _), r in found.items() if borough == "South"} == {0.0}
    moved = run([r for r in rows if r[1] < learned] + [(3, learned), (3, start - timedelta(days=1)), (99, start)])
    assert {k: r["forecast_pickups"] for k, r in moved.items()} == {k: r["forecast_pickups"] for k, r in found.items()}

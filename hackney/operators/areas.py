"""Which areas contain a point: a join through a grid over the areas' edges.

Each polygon's edges are entered in the grid cells they pass. Cells without an edge lie wholly inside
or outside, which is settled once per cell. So most points are placed by an equi-join on their cell,
and only those in a cell with an edge are compared with edges, namely those in the same row of cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hackney.session import materialize

# Cells along each side of the grid.
CELLS = 128


def points_of(shape: str) -> Column:
    """All points of a multipolygon column (polygons of rings of points)."""
    return F.flatten(F.flatten(F.col(shape)["coordinates"]))


def centres(shapes: DataFrame, key: str, shape: str) -> DataFrame:
    """``key, x, y``: the middle of the bounding box of all shapes with one key; keys without points are left out."""
    points = shapes.select(key, F.explode(points_of(shape)).alias("p")).select(key, F.get("p", F.lit(0)).alias("x"), F.get("p", F.lit(1)).alias("y"))
    middle = [((F.min(c) + F.max(c)) / 2).alias(c) for c in ("x", "y")]
    return points.groupBy(key).agg(*middle).where("x IS NOT NULL AND y IS NOT NULL")


def edges_of(areas: DataFrame, key: str, shape: str) -> DataFrame:
    """``area, part, x1, y1, x2, y2``: the edges of every polygon of an area, holes included, each ring closed."""
    rings = areas.select(F.col(key).alias("area"), F.posexplode(F.col(shape)["coordinates"]).alias("part", "rings")).select(
        "area", "part", F.explode("rings").alias("ring")).where("size(ring) > 0")
    following = F.concat(F.slice("ring", 2, F.size("ring")), F.slice("ring", 1, 1))
    pairs = rings.select("area", "part", F.explode(F.arrays_zip(F.col("ring").alias("a"), following.alias("b"))).alias("e"))
    return pairs.select("area", "part", *[F.get(F.col("e")[end], F.lit(i)).alias(f"{axis}{n}")
                                          for n, end in ((1, "a"), (2, "b")) for i, axis in enumerate("xy")])


def odd_crossings(points: DataFrame, edges: DataFrame, keys: list[str]) -> DataFrame:
    """Of points with an ``area`` and ``part`` to test, those inside: a ray to the right crosses an odd number of edges."""
    crossed = ((F.col("y1") <= F.col("y")) != (F.col("y2") <= F.col("y"))) & (
        F.col("x") < F.col("x1") + (F.col("y") - F.col("y1")) / (F.col("y2") - F.col("y1")) * (F.col("x2") - F.col("x1")))
    hit = points.join(edges, ["area", "part", "row"]).where("y1 <> y2").where(crossed)
    return hit.groupBy(*keys, "area", "part").count().where("count % 2 = 1").drop("count")


def containing_areas(points: DataFrame, key: str, areas: DataFrame, area_key: str, shape: str, cells: int = CELLS) -> DataFrame:
    """Every pair of a point (``key, x, y``) and an area whose multipolygon contains it.

    Returns ``key, area``, each pair once. Holes are outside; a point exactly on an edge may count
    either way. Areas without coordinates contain nothing.
    """
    edges = materialize(edges_of(areas, area_key, shape).where("x1 + y1 + x2 + y2 IS NOT NULL"), "area-edges")
    left, low, right, high = edges.agg(*[f(f"{axis}1") for f in (F.min, F.max) for axis in "xy"]).first()
    size = max(right - left, high - low, 1e-9) / cells if left is not None else 1.0
    left, low = left or 0.0, low or 0.0

    def column(x: Column) -> Column:
        return F.floor((x - F.lit(left)) / F.lit(size)).cast("int")

    def row(y: Column) -> Column:
        return F.floor((y - F.lit(low)) / F.lit(size)).cast("int")

    y1, y2, x1, x2 = (F.col(c) for c in ("y1", "y2", "x1", "x2"))
    banded = materialize(edges.withColumn("row", F.explode(F.sequence(row(F.least(y1, y2)), row(F.greatest(y1, y2))))), "edge-rows")

    # Where an edge runs within its row of cells; a hair wider, so that rounding hides no cell.
    def at(y: Column) -> Column:
        clipped = F.least(F.greatest(y, F.least(y1, y2)), F.greatest(y1, y2))
        return F.when(y1 == y2, x1).otherwise(x1 + (clipped - y1) / F.nullif(y2 - y1, F.lit(0.0)) * (x2 - x1))

    bottom, top = (at((F.col("row") + i) * F.lit(size) + F.lit(low)) for i in (0, 1))
    ends = (F.when(y1 == y2, x1).otherwise(bottom), F.when(y1 == y2, x2).otherwise(top))
    passed = F.sequence(column(F.least(*ends) - size * 1e-6), column(F.greatest(*ends) + size * 1e-6))
    border = materialize(banded.select("area", "part", "row", F.explode(passed).alias("column")).distinct(), "border-cells")

    # A gap between border cells of a row lies wholly inside or outside, as its first cell does.
    following = F.lead("column").over(Window.partitionBy("area", "part", "row").orderBy("column"))
    gaps = border.withColumn("next", following).where("next > column + 1").select("area", "part", "row", (F.col("column") + 1).alias("first"), (F.col("next") - 1).alias("last"))
    middle = gaps.withColumns({"x": (F.col("first") + 0.5) * size + left, "y": (F.col("row") + 0.5) * size + low})
    inner = odd_crossings(middle, banded, ["row", "first", "last"]).select("area", "part", "row", F.explode(F.sequence("first", "last")).alias("column"))
    index = border.withColumn("inside", F.lit(False)).unionByName(inner.withColumn("inside", F.lit(True)))

    placed = points.select(key, "x", "y").withColumns({"column": column(F.col("x")), "row": row(F.col("y"))})
    met = materialize(placed.join(index, ["row", "column"]), "points-in-cells")
    near = odd_crossings(met.where("NOT inside"), banded, [key])
    return met.where("inside").select(key, "area").union(near.select(key, "area")).distinct()

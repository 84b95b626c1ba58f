"""Monthly industry indicator marts, per licence class.

A class is matched by a case-sensitive substring of the licence class label,
so one input row can serve several classes.  The six class words are a fixed
literal, exploded next to each row; the marts stay single-pass projections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.functions.text import clean_numeric_text
from hackney.sources.tables import read_table

# Licence class words matched inside the class label, case-sensitively.
CLASS_WORDS = ["Black", "Green", "High Volume", "Limo", "Livery", "Yellow"]


def with_class(report: DataFrame, classes=CLASS_WORDS) -> DataFrame:
    """One row per (class word, row whose license_class contains it)."""
    return (
        report.withColumn("class", F.explode(F.array(*[F.lit(c) for c in classes])))
        .where(F.col("license_class").contains(F.col("class")))
    )


def _number(c: str, as_type: str = "double") -> F.Column:
    return clean_numeric_text(c).cast(as_type)


def _round_money(c: F.Column) -> F.Column:
    return F.round(c.cast("decimal(38,10)"), 2).cast("decimal(38,2)")


def vehicle_availability(report: DataFrame, classes=CLASS_WORDS) -> DataFrame:
    """On-road, total and idle vehicles per class and month row."""
    on_work = _number("vehicles_per_day", "bigint")
    total = _number("unique_vehicles", "bigint")
    return with_class(report, classes).select(
        "class",
        on_work.alias("on_work_vehicles"),
        total.alias("total_vehicles"),
        (total - on_work).alias("unavailable_vehicles"),
    )


def fare_per_trip(report: DataFrame, classes=CLASS_WORDS) -> DataFrame:
    """Daily farebox, daily trips and fare per trip per class and month."""
    farebox = _number("farebox_per_day")
    trips = _number("trips_per_day")
    return with_class(report, classes).select(
        "class",
        "month_year",
        "license_class",
        _round_money(farebox).alias("farebox_per_day"),
        trips.alias("trips_per_day"),
        _round_money(F.try_divide(farebox, F.when(trips != 0, trips))).alias("fare_per_trip"),
    )


def availability_ratio(report: DataFrame, classes=CLASS_WORDS) -> DataFrame:
    """Per class, 100 times the mean of monthly on-road / total ratios; null for a class without any."""
    ratio = F.try_divide(_number("vehicles_per_day"), F.when(_number("unique_vehicles") != 0, _number("unique_vehicles")))
    found = with_class(report, classes).groupBy("class").agg((F.avg(ratio) * 100).alias("availability_pct"))
    return report.sparkSession.createDataFrame([(c,) for c in classes], "class string").join(found, "class", "left")


def _monthly(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "data_reports_monthly")


def vehicle_availability_job(spark: SparkSession, root: str) -> DataFrame:
    return vehicle_availability(_monthly(spark, root))


def fare_per_trip_job(spark: SparkSession, root: str) -> DataFrame:
    return fare_per_trip(_monthly(spark, root))


def availability_ratio_job(spark: SparkSession, root: str) -> DataFrame:
    return availability_ratio(_monthly(spark, root))


# Reference SQL (DuckDB dialect) over the landed tables.


def _clean_sql(c: str) -> str:
    s = f"replace(replace({c}, '-', ''), ',', '')"
    return (
        f"(CASE WHEN {c} IS NULL THEN NULL WHEN contains({c}, '-') AND contains({c}, '%') THEN 0.0 "
        f"WHEN {s} = '' THEN NULL WHEN suffix({s}, '%') THEN CAST(replace({s}, '%', '') AS DOUBLE) / 100 "
        f"ELSE CAST({s} AS DOUBLE) END)"
    )


_CLASSES_SQL = """(SELECT unnest(['Black', 'Green', 'High Volume', 'Limo', 'Livery', 'Yellow']) AS class)"""

VEHICLE_AVAILABILITY_SQL = f"""
SELECT c.class, CAST({_clean_sql('vehicles_per_day')} AS BIGINT) AS on_work_vehicles,
       CAST({_clean_sql('unique_vehicles')} AS BIGINT) AS total_vehicles,
       CAST({_clean_sql('unique_vehicles')} AS BIGINT) - CAST({_clean_sql('vehicles_per_day')} AS BIGINT)
         AS unavailable_vehicles
FROM data_reports_monthly m JOIN {_CLASSES_SQL} c ON contains(m.license_class, c.class)
"""

FARE_PER_TRIP_SQL = f"""
SELECT c.class, month_year, license_class,
       CAST(round(CAST({_clean_sql('farebox_per_day')} AS DECIMAL(38,10)), 2) AS DECIMAL(38,2)) AS farebox_per_day,
       {_clean_sql('trips_per_day')} AS trips_per_day,
       CAST(round(CAST({_clean_sql('farebox_per_day')} / nullif({_clean_sql('trips_per_day')}, 0)
            AS DECIMAL(38,10)), 2) AS DECIMAL(38,2)) AS fare_per_trip
FROM data_reports_monthly m JOIN {_CLASSES_SQL} c ON contains(m.license_class, c.class)
"""

AVAILABILITY_RATIO_SQL = f"""
SELECT c.class, 100 * avg({_clean_sql('vehicles_per_day')} / nullif({_clean_sql('unique_vehicles')}, 0))
       AS availability_pct
FROM data_reports_monthly m RIGHT JOIN {_CLASSES_SQL} c ON contains(m.license_class, c.class)
GROUP BY c.class
"""

import pytest
from pyspark.sql import functions as F

from hackney.functions import text as X


def test_normalize_name_examples():
    assert X.normalize_name("Month/Year") == "month_year"
    assert X.normalize_name("Trips Per Day") == "trips_per_day"
    assert X.normalize_name("PM2.5 (avg)") == "pm25_avg"
    assert X.normalize_name("dropOff_datetime") == "dropoff_datetime"
    assert X.normalize_name("a  b") == "a__b"


def test_normalize_columns_collision_raises():
    with pytest.raises(ValueError):
        X.column_name_mapping(["A.b", "Ab"])


def test_override_wins():
    assert X.column_name_mapping(["website"], {"website": "base_website"}) == {"website": "base_website"}


def test_clean_numeric_text(spark):
    values = ["1,234", "-", "45%", "-3%", "-5", "", None, "12.5"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(X.clean_numeric_text("v")).collect()]
    assert got == [1234.0, None, 0.45, 0.0, 5.0, None, None, 12.5]


def test_clocks(spark):
    df = spark.createDataFrame(
        [("12:05AM", "9:5:7.250", "13:25"), ("12:30PM", "09:05:07", "00:00"), (" 1:07 pm ", None, None)],
        "a string, b string, c string",
    )
    out = df.select(X.clock_from_12h("a"), X.clock_from_fraction("b"), X.clock_from_hhmm("c")).collect()
    assert [tuple(r) for r in out] == [
        ("00:05:00", "09:05:07", "13:25:00"),
        ("12:30:00", "09:05:07", "00:00:00"),
        ("13:07:00", None, None),
    ]


def test_bad_clock_fails(spark):
    df = spark.createDataFrame([("25 o'clock",)], "a string")
    with pytest.raises(Exception):
        df.select(X.clock_from_12h("a")).collect()


def test_fill_categorical_keeps_blanks(spark):
    df = spark.createDataFrame([(None, 1), ("", None), (" ", 2)], "s string, n int")
    out = X.fill_categorical(df).collect()
    assert [tuple(r) for r in out] == [("UNKNOWN", 1), ("", None), (" ", 2)]


def test_cast_is_strict(spark):
    df = spark.createDataFrame([("12",), ("x",)], "y string")
    with pytest.raises(Exception):
        X.cast_columns(df, {"y": "int"}).collect()
    ok = spark.createDataFrame([("12",), (None,)], "y string")
    assert [r[0] for r in X.cast_columns(ok, {"y": "int", "absent": "int"}).collect()] == [12, None]


def test_text_of_number(spark):
    df = spark.createDataFrame([(1.0,), (2.5,), (99.0,)], "v double")
    assert [r[0] for r in df.select(X.text_of_number("v")).collect()] == ["1", "2.5", "99"]

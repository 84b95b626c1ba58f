from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from hackney.plans import feeds
from hackney.plans.feeds import load_trips
from hackney.sources import storage
from hackney.streaming.incremental import load_new_trip_files

COLUMNS = {
    "yellow": "VendorID bigint, tpep_pickup_datetime timestamp_ntz, payment_type bigint, RatecodeID double",
    "green": "VendorID bigint, lpep_pickup_datetime timestamp_ntz, payment_type double, RatecodeID double, trip_type double",
    "fhv": "dispatching_base_num string, pickup_datetime timestamp_ntz, PUlocationID double, DOlocationID double",
}


def land(spark, path, service, *pickups, code=1):
    rest = {"yellow": (code, 1.0), "green": (float(code), 1.0, 1.0), "fhv": (2.0, None)}[service]
    first = "B1" if service == "fhv" else 1
    spark.createDataFrame([(first, p, *rest) for p in pickups], COLUMNS[service]).coalesce(1).write.parquet(str(path))
    return str(path)


@pytest.mark.parametrize("service", ["yellow", "green", "fhv"])
def test_a_load_replaces_its_own_delivery_only(spark, tmp_path, service):
    january = land(spark, tmp_path / "2023-01", service, datetime(2023, 1, 1), datetime(2023, 1, 2), datetime(2023, 1, 2), code=9)
    february = land(spark, tmp_path / "2023-02", service, datetime(2023, 2, 1), datetime(2023, 1, 31))
    out = str(tmp_path / "out")
    load_trips(spark, [january], service, out, profile=False)
    for path in (february, f"file:{february}"):  # two spellings of one place
        table, codes = load_trips(spark, [path], service, out, profile=False)
        months = sorted(r["pickup_month"] for r in table.collect())
        assert months == ["2023-01"] * 4 + ["2023-02"]
    if service != "fhv":
        assert 9 in {row[0] for row in codes["payment_type"].collect()}


class Stopped(Exception):
    """Stands for a job that is killed."""


def stop_at(monkeypatch, number):
    """Let the given write fail once it has left its files, or the given switch before it happens."""
    made = Counter()
    write, switch = DataFrameWriter.parquet, storage.switch_parts

    def counted():
        made["steps"] += 1
        return made["steps"] == number

    def parquet(self, *args, **kwargs):
        stop = counted()
        write(self, *args, **kwargs)
        if stop:
            raise Stopped

    def switch_parts(*args):
        if counted():
            raise Stopped
        switch(*args)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    for module in (storage, feeds):
        monkeypatch.setattr(module, "switch_parts", switch_parts)
    return made


def test_a_load_stopped_at_any_write_can_run_again(spark, tmp_path, monkeypatch):
    first = land(spark, tmp_path / "first", "yellow", datetime(2023, 1, 1), code=8)
    second = land(spark, tmp_path / "second", "yellow", datetime(2023, 1, 1), datetime(2023, 1, 1), datetime(2023, 2, 1), code=9)
    number, finished = 0, False
    while not finished:
        number += 1
        out = str(tmp_path / f"out{number}")
        load_trips(spark, [first], "yellow", out, profile=False)
        with monkeypatch.context() as patched:
            stop_at(patched, number)
            try:
                load_trips(spark, [second], "yellow", out, profile=False)
                finished = True
            except Stopped:
                pass
        table = f"{out}/tables/yellow_trips"
        assert storage.read_parts(spark, table).count() in (1, 4)  # all of the load or nothing
        assert 8 in {r[0] for r in storage.read_parts(spark, f"{out}/tables/payment_type").collect()}
        loaded, codes = load_trips(spark, [second], "yellow", out, profile=False)
        assert Counter(r["payment_type"] for r in loaded.collect()) == {8: 1, 9: 3}
        assert {8, 9} <= {r[0] for r in codes["payment_type"].collect()}
    assert number > 8


def test_a_stopped_stream_takes_up_its_batch_again(spark, tmp_path, monkeypatch):
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    land(spark, landing, "yellow", datetime(2023, 1, 1), datetime(2023, 1, 1))
    args = (spark, str(landing), out, str(tmp_path / "checkpoint"))
    with monkeypatch.context() as patched:
        stop_at(patched, 10)
        with pytest.raises(Exception):
            load_new_trip_files(*args)
    assert load_new_trip_files(*args).count() == 2
    # A batch load of the file that the stream took replaces it.
    (file,) = landing.glob("*.parquet")
    assert load_trips(spark, [str(file)], "yellow", out, profile=False)[0].count() == 2


def test_an_emptied_file_empties_its_delivery(spark, tmp_path):
    out, path = str(tmp_path / "out"), tmp_path / "trips"
    load_trips(spark, [land(spark, path, "yellow", datetime(2023, 1, 1))], "yellow", out, profile=False)
    spark.createDataFrame([], COLUMNS["yellow"]).write.mode("overwrite").parquet(str(path))
    table, _ = load_trips(spark, [str(path)], "yellow", out, profile=False)
    assert table.count() == 0 and "pickup_month" in table.columns

from datetime import datetime
import datetime as dt
import json
import os
import tempfile

from hackney.sources import monthly, storage
from hackney.sources.paged_json import FilePageFetcher, scan_paged_json
from hackney.sources.storage import publish, read_published
from hackney.streaming.incremental import load_new_trip_files


def _scratch():
    return tempfile.mkdtemp(prefix="hackney-test-")


def test_month_range_is_continuous():
    assert monthly.month_range(2022, 11, 2023, 2) == ["2022-11", "2022-12", "2023-01", "2023-02"]


def test_monthly_read_widens_types(spark):
    root = _scratch()
    spark.createDataFrame([(1, 2)], "a bigint, b bigint").write.parquet(f"{root}/t_2023-01.parquet")
    spark.createDataFrame([(1.5, 3)], "a double, b bigint").write.parquet(f"{root}/t_2023-02.parquet")
    paths = monthly.monthly_paths(root, "t", ["2023-01", "2023-02", "2023-03"], "{service}_{month}.parquet")
    df = monthly.read_monthly(spark, paths, skip_missing=True)
    assert dict(df.dtypes)["a"] == "double" and df.count() == 2


def test_snapshots_latest_completed_version(spark):
    root = _scratch()
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    storage.write_snapshot(df, root, "t", snapshot_date="2024-01-02")
    storage.write_snapshot(df.selectExpr("k", "'b' AS v"), root, "t", snapshot_date="2024-01-01")
    assert storage.snapshot_versions(spark, root, "t") == [("2024-01-02", 1), ("2024-01-01", 2)]
    assert storage.read_latest_snapshot(spark, root, "t").first()["v"] == "b"
    os.makedirs(f"{root}/t/snapshot_date=2024-01-03/version=3")  # an unfinished write
    assert storage.read_latest_snapshot(spark, root, "t").first()["v"] == "b"


def test_csv_export_round_trip(spark):
    root = _scratch()
    t = dt.datetime(2023, 1, 1, 12, 30, 45, 123456)
    df = spark.createDataFrame([(1, t, 0.1 + 0.2, None, ""), (None, None, -0.0, "x,\"y\"", "z")],
                               "k bigint, ts timestamp_ntz, d double, s string, e string")
    storage.write_snapshot(df, f"{root}/snap", "t")
    back = storage.export_snapshot(spark, f"{root}/snap", "t", f"{root}/csv")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_paged_json_reads_every_record_once(spark):
    root = _scratch()
    # Made-up registry records; some omit fields, as the API drops nulls.
    records = [{"id": f"V{i:04d}", "name": f"owner {i}"} if i % 3 else {"id": f"V{i:04d}", "extra": "x"}
               for i in range(2350)]
    for offset in range(0, len(records), 1000):
        with open(f"{root}/page_{offset}.json", "w", encoding="utf-8") as fh:
            json.dump(records[offset:offset + 1000], fh)
    fetcher = FilePageFetcher(root, last_offset=2000)
    df = scan_paged_json(spark, fetcher, limit=1000, partitions=4)
    assert df.count() == 2350 and df.select("id").distinct().count() == 2350
    assert set(df.columns) == {"id", "name", "extra"}


def test_paged_json_missing_page_fails(spark):
    root = _scratch()
    with open(f"{root}/page_0.json", "w", encoding="utf-8") as fh:
        json.dump([{"id": "a"}], fh)
    fetcher = FilePageFetcher(root, last_offset=2)
    try:
        scan_paged_json(spark, fetcher, limit=1, partitions=2)
    except Exception:
        return
    raise AssertionError("a missing page must fail the scan")


def test_stream_loads_each_file_once(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    args = (landing, out, str(tmp_path / "checkpoint"))
    columns = "VendorID {}, tpep_pickup_datetime timestamp_ntz, payment_type bigint, RatecodeID bigint"
    january = spark.createDataFrame([(1, datetime(2023, 1, 5), 9, 1)] * 2, columns.format("bigint"))
    february = spark.createDataFrame([(2.5, datetime(2023, 2, 5), 1, 1), (2.0, datetime(2023, 1, 31), 1, 1)], columns.format("double"))
    january.coalesce(1).write.parquet(landing)
    assert load_new_trip_files(spark, *args).count() == 2
    february.coalesce(1).write.mode("append").parquet(landing)
    for _ in range(2):  # the second run finds nothing new
        found = load_new_trip_files(spark, *args)
        assert sorted((r["vendorid"], r["pickup_month"]) for r in found.collect()) == [
            (1.0, "2023-01"), (1.0, "2023-01"), (2.0, "2023-01"), (2.5, "2023-02")]


def test_csv_export_keeps_every_text(spark, tmp_path):
    texts = ["Y ", " a,b", 'say "hi"', "two\nlines", "back\\slash", "", None, "\\", 'end"']
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    for fmt in ("csv", "json", "parquet"):
        publish(df, str(tmp_path / fmt), fmt)
        assert [r["text"] for r in read_published(spark, str(tmp_path / fmt), fmt, df.schema).orderBy("id").collect()] == texts

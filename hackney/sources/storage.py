"""Writing tables, and dated, versioned snapshots; reading the newest one.

A table is a set of named parts. Each part lies in a folder that is written once and never changed,
and a numbered manifest lists the folders that make up the table:

    <table>/version=<id>/...                  data of one write
    <table>/_manifest/000000000007.json       which folders count, with their schemas

A write fills new folders first and then adds the next manifest, in one rename. Readers take the
newest manifest, so they see a table before or after a write, never in between, and a job that is
stopped anywhere can simply run again. Writes to one table must follow one another. Folders that no
manifest names any more are left for the storage's own retention rules.

Snapshots live under ``<root>/<table>/snapshot_date=YYYY-MM-DD/version=N``.
A version counts only once Spark's commit marker ``_SUCCESS`` is present, so
an interrupted write is never read.  Versions increase across dates: a new
snapshot takes one more than the largest version of the table on any date.
Paths may be any Hadoop file system URI (local, HDFS, object stores).
"""

from __future__ import annotations

import datetime as _dt
import json
import re
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SUCCESS_MARKER = "_SUCCESS"
_DATE_DIR = re.compile(r"^snapshot_date=(\d{4}-\d{2}-\d{2})$")
_VERSION_DIR = re.compile(r"^version=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_folders(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


WHOLE = "whole"
_MANIFEST = re.compile(r"^(\d+)\.json$")


def _manifests(spark: SparkSession, location: str) -> list[str]:
    fs, folder = _fs(spark, f"{location}/_manifest")
    if not fs.exists(folder):
        return []
    return sorted(name for s in fs.listStatus(folder) if _MANIFEST.match(name := s.getPath().getName()))


def table_parts(spark: SparkSession, location: str) -> dict[str, dict]:
    """The parts of a table by name, each with its ``folder`` and ``schema``; empty if nothing was written yet."""
    found = _manifests(spark, location)
    if not found:
        return {}
    fs, path = _fs(spark, f"{location}/_manifest/{found[-1]}")
    stream = fs.open(path)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def switch_parts(spark: SparkSession, location: str, parts: dict[str, dict]) -> None:
    """Make folders that are fully written count, in place of the parts of the same names."""
    found = _manifests(spark, location)
    number = int(_MANIFEST.match(found[-1]).group(1)) + 1 if found else 1
    text = json.dumps(table_parts(spark, location) | parts)
    fs, draft = _fs(spark, f"{location}/_manifest/_{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    _, manifest = _fs(spark, f"{location}/_manifest/{number:012d}.json")
    if fs.exists(manifest) or not fs.rename(draft, manifest):
        raise RuntimeError(f"another job wrote to {location} at the same time")


def write_parts(df: DataFrame, location: str, part_column: str, names: Sequence[str],
                partition_by: Sequence[str] = ()) -> dict[str, dict]:
    """Write the rows of several parts in one job, and return them for :func:`switch_parts`.

    ``part_column`` says which part a row belongs to. A part of ``names`` without rows becomes empty."""
    spark, version = df.sparkSession, uuid.uuid4().hex
    df.write.partitionBy(part_column, *partition_by).parquet(f"{location}/version={version}")
    written = set(list_folders(spark, f"{location}/version={version}"))
    schema = df.drop(part_column).schema.json()
    folders = {name: f"version={version}/{part_column}={name}" for name in names}
    return {name: {"folder": folder if f"{part_column}={name}" in written else None, "schema": schema}
            for name, folder in folders.items()}


def read_parts(spark: SparkSession, location: str) -> DataFrame:
    """All parts of a table as one frame (see :func:`read_listed`)."""
    return read_listed(spark, location, table_parts(spark, location))


def read_listed(spark: SparkSession, location: str, parts: dict[str, dict]) -> DataFrame:
    """The given parts as one frame, united by column name.

    A type that drifts between parts widens (bigint and double become double), and a column that a
    part lacks is NULL there."""
    groups: dict[str, list] = {}
    for part in parts.values():
        groups.setdefault(part["schema"], []).append(part["folder"])
    if not groups:
        raise FileNotFoundError(f"no table at {location}")
    frames = []
    for text, folders in groups.items():
        schema, paths = StructType.fromJson(json.loads(text)), [f"{location}/{f}" for f in folders if f]
        # Below the base path, folder names turn into columns, of which only those of the schema stay.
        frames.append(spark.read.schema(schema).option("basePath", location).parquet(*paths).select(*schema.names)
                      if paths else spark.createDataFrame([], schema))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def write_table(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` as the new content of the table at ``location`` and return it read back."""
    spark, folder = df.sparkSession, f"version={uuid.uuid4().hex}"
    df.write.parquet(f"{location}/{folder}")
    switch_parts(spark, location, {WHOLE: {"folder": folder, "schema": df.schema.json()}})
    return spark.read.parquet(f"{location}/{folder}")


def table_folder(spark: SparkSession, location: str) -> str:
    """The folder with the present content of a table that :func:`write_table` wrote."""
    return f"{location}/{table_parts(spark, location)[WHOLE]['folder']}"


def snapshot_versions(spark: SparkSession, root: str, table: str, completed_only: bool = True) -> list[tuple[str, int]]:
    """(date, version) of every snapshot of ``table``, oldest version first."""
    base = f"{root.rstrip('/')}/{table}"
    found = []
    for d in list_folders(spark, base):
        m = _DATE_DIR.match(d)
        if not m:
            continue
        for v in list_folders(spark, f"{base}/{d}"):
            mv = _VERSION_DIR.match(v)
            if not mv:
                continue
            if completed_only and not path_exists(spark, f"{base}/{d}/{v}/{SUCCESS_MARKER}"):
                continue
            found.append((m.group(1), int(mv.group(1))))
    return sorted(found, key=lambda dv: (dv[1], dv[0]))


def snapshot_path(root: str, table: str, date: str, version: int) -> str:
    return f"{root.rstrip('/')}/{table}/snapshot_date={date}/version={version}"


def write_snapshot(
    df: DataFrame, root: str, table: str, snapshot_date: str | None = None, version: int | None = None
) -> str:
    """Write a new dated, versioned Parquet snapshot and return its path.

    Earlier versions are kept.  Without ``version`` the snapshot gets one
    more than the largest version seen on any date, including unfinished
    ones, so a retried write never reuses a number."""
    spark = df.sparkSession
    date = snapshot_date or _dt.date.today().isoformat()
    if version is None:
        seen = snapshot_versions(spark, root, table, completed_only=False)
        version = max((v for _, v in seen), default=0) + 1
    path = snapshot_path(root, table, date, version)
    df.write.mode("errorifexists").parquet(path)
    return path


def read_latest_snapshot(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read the greatest completed version of ``table`` across all dates."""
    versions = snapshot_versions(spark, root, table)
    if not versions:
        raise FileNotFoundError(f"no completed snapshot of {table} under {root}")
    date, version = versions[-1]
    return spark.read.parquet(snapshot_path(root, table, date, version))


# Formats that keep every timestamp digit and every double bit through text.
# NULL is written as the token \N so that an empty string (a quoted empty
# field) reads back as an empty string.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    # Quotes are doubled, blanks and line breaks inside a text are kept.
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def export_csv(df: DataFrame, location: str) -> None:
    """Write headed CSV files that read back to the same values."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(location)


def read_csv_export(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(location)


def export_snapshot(spark: SparkSession, root: str, table: str, location: str, fmt: str = "csv") -> DataFrame:
    """Re-export the newest snapshot as headed CSV (raw trips) or Parquet
    (results), and return the export read back with the snapshot's types."""
    latest = read_latest_snapshot(spark, root, table)
    if fmt == "csv":
        export_csv(latest, location)
        return read_csv_export(spark, location, latest.schema)
    latest.write.mode("overwrite").parquet(location)
    return spark.read.parquet(location)


def publish(df: DataFrame, location: str, fmt: str) -> None:
    """Publish a result as ``parquet``, headed ``csv`` or ``json``."""
    options = {"csv": CSV_OPTIONS, "json": {"ignoreNullFields": "false"}}.get(fmt, {})
    df.write.mode("overwrite").options(**options).format(fmt).save(location)


def read_published(spark: SparkSession, location: str, fmt: str, schema: StructType) -> DataFrame:
    """Read a published result back with the types it was published with."""
    return spark.read.options(**(CSV_OPTIONS if fmt == "csv" else {})).schema(schema).format(fmt).load(location)

"""Monthly trip files: expanding month ranges and reading files whose column
types drift from month to month."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("hackney.sources")


def month_range(start_year: int, start_month: int, end_year: int, end_month: int) -> list[str]:
    """Every month from start to end inclusive as ``YYYY-MM``; a range across
    years continues through December into January."""
    months = []
    y, m = start_year, start_month
    while (y, m) <= (end_year, end_month):
        months.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return months


def monthly_paths(root: str, service: str, months: Sequence[str], pattern: str = "{service}_tripdata_{month}.parquet") -> list[str]:
    """File locations for a service and its months, e.g.
    ``<root>/yellow_tripdata_2023-01.parquet``."""
    return [f"{root.rstrip('/')}/" + pattern.format(service=service, month=m) for m in months]


def delivery_name(spark: SparkSession, path: str) -> str:
    """A name for what lies at a path: its last part and a digest of the whole, however the path is spelt."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    full = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toString()
    return f"{p.getName().removesuffix('.parquet')}-{hashlib.sha256(full.encode()).hexdigest()[:12]}"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def read_monthly(spark: SparkSession, paths: Sequence[str], skip_missing: bool = False, source_column: str | None = None) -> DataFrame:
    """Read monthly Parquet files into one frame.

    Files are grouped by schema and each group is read in one scan; the groups
    are then united by column name, widening types that drift between months
    (a bigint in one month and a double in the next become double) and
    filling columns a month lacks with NULL.  A missing file raises unless
    ``skip_missing``; skipped files are logged.
    """
    present = []
    for p in paths:
        if _exists(spark, p):
            present.append(p)
        elif skip_missing:
            log.warning("skipping missing monthly file %s", p)
        else:
            raise FileNotFoundError(p)
    if not present:
        raise FileNotFoundError("no monthly file found")
    groups: dict[str, list[str]] = {}
    for p in present:
        groups.setdefault(spark.read.parquet(p).schema.json(), []).append(p)
    frames = []
    for group in groups.values():
        df = spark.read.parquet(*group)
        if source_column:
            df = df.withColumn(source_column, F.col("_metadata.file_name"))
        frames.append(df)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out

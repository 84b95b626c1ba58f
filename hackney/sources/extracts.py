"""CSV extracts with a header row and a declared schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hackney.functions.text import normalize_name

# Quotes are doubled; blanks and line breaks inside a text are kept. An empty field is NULL, also a quoted one.
EXTRACT_OPTIONS = {
    "header": "true", "escape": '"', "multiLine": "true", "mode": "FAILFAST", "enforceSchema": "false", "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def scan_csv(spark: SparkSession, path: str, columns: Mapping[str, str]) -> DataFrame:
    """Read a headed CSV extract as ``columns``: normalised name -> Spark type.

    Headers are matched by their normalised names, in any order, so ``PM25 (avg)`` is ``pm25_avg``. A
    missing, extra or repeated column fails at once; a record with too many or too few fields, or a
    text where a number is declared, fails the job that reads it. Texts come through unchanged."""
    headers = spark.read.options(**EXTRACT_OPTIONS).csv(path).columns
    names = [normalize_name(h) for h in headers]
    if sorted(names) != sorted(columns):
        raise ValueError(f"{path} has the columns {names}, expected {list(columns)}")
    schema = StructType.fromDDL(", ".join(f"`{h.replace('`', '``')}` {columns[n]}" for h, n in zip(headers, names)))
    return spark.read.options(**EXTRACT_OPTIONS).schema(schema).csv(path).toDF(*names).select(*columns)

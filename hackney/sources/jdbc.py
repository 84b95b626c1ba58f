"""Relational databases over JDBC: parallel range reads and table loads.

Reads split a numeric key range into ``num_partitions`` queries run on the
executors.  Writes drop and recreate the table (or only create it, for a
schema-only load), load it in parallel, and can add key constraints after
the load; Spark's own JDBC type mapping is used, so 64-bit integers stay
64-bit.  Key checks that a database would enforce are available as
``hackney.operators.quality`` functions, to run before loading.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table_or_query: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Read a table (or ``(SELECT ...) q``) in parallel ranges of
    ``partition_column``; its bounds are read from the database first."""
    props = dict(properties or {})
    if not partition_column:
        return spark.read.jdbc(url, table_or_query, properties=props)
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table_or_query} b) bounds",
        properties=props,
    ).first()
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(url, table_or_query, properties=props)
    return spark.read.jdbc(
        url, table_or_query, column=partition_column, lowerBound=int(bounds[0]), upperBound=int(bounds[1]) + 1,
        numPartitions=num_partitions, properties=props,
    )


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict | None = None,
    schema_only: bool = False,
    skip_if_not_empty: bool = False,
    primary_key: Sequence[str] = (),
    column_types: str | None = None,
) -> None:
    """Drop, recreate and load ``table``.  ``schema_only`` creates it empty;
    ``skip_if_not_empty`` leaves a table that already has rows alone."""
    spark = df.sparkSession
    props = dict(properties or {})
    if skip_if_not_empty and _table_exists(spark, url, props, table):
        if not spark.read.jdbc(url, table, properties=props).isEmpty():
            return
    writer = df.limit(0).write if schema_only else df.write
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, mode="overwrite", properties=props)
    if primary_key:
        _execute(spark, url, props, f"ALTER TABLE {table} ADD PRIMARY KEY ({', '.join(primary_key)})")


def _connect(spark: SparkSession, url: str, props: dict):
    jvm = spark.sparkContext._jvm
    info = jvm.java.util.Properties()
    for k, v in props.items():
        info.setProperty(k, v)
    return jvm.java.sql.DriverManager.getConnection(url, info)


def _table_exists(spark: SparkSession, url: str, props: dict, table: str) -> bool:
    """Ask the database's catalogue; a failing connection raises."""
    *schema, name = table.replace('"', "").split(".")
    conn = _connect(spark, url, props)
    try:
        catalogue = conn.getMetaData()
        return any(catalogue.getTables(None, schema[-1] if schema else None, n, None).next()
                   for n in {name, name.lower(), name.upper()})
    finally:
        conn.close()


def _execute(spark: SparkSession, url: str, props: dict, statement: str) -> None:
    conn = _connect(spark, url, props)
    try:
        stmt = conn.createStatement()
        stmt.execute(statement)
        stmt.close()
    finally:
        conn.close()

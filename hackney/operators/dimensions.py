"""Dimensional modelling: extracting, extending and seeding dimensions.

Surrogate ids are dense (1..n) and follow the ascending order of the natural
key (binary text order, NULL first), so they do not depend on how the data is
split.  Numbering uses range partitions (see ``functions.order_stats``), never
a window over the whole dimension, because name and plate dimensions grow
with the fact.  Members are matched on every column with NULL equal to NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.functions.order_stats import dense_ids

# Seeded code tables: (code, label) in code order.  Labels for codes seen in
# the data but not seeded default to UNKNOWN (vendors: NULL).
PAYMENT_TYPES = [
    (1, "Credit card"),
    (2, "Cash"),
    (3, "No charge"),
    (4, "Dispute"),
    (5, "Voided trip"),
    (6, "Credit card"),
]
TRIP_TYPES = [(1, "Street-hail"), (2, "Dispatch")]
RATECODES = [
    (1, "Standard rate"),
    (2, "JFK"),
    (3, "Newark"),
    (4, "Nassau or Westchester"),
    (5, "Negotiated fare"),
    (6, "Group ride"),
]
VENDORS = [(1, "Creative Mobile Technologies, LLC"), (2, "VeriFone Inc")]
HVFHS_LICENSES = [("HV0002", "Juno"), ("HV0003", "Uber"), ("HV0004", "Via"), ("HV0005", "Lyft")]
STORE_FWD_FLAGS = [("Y", "store and forward trip"), ("N", "not a store and forward trip")]

# name -> (seed rows, key column, label column, key type, label for unseeded codes)
SEEDED_DIMENSIONS = {
    "payment_type": (PAYMENT_TYPES, "id", "payment_description", "bigint", "UNKNOWN"),
    "trip_type": (TRIP_TYPES, "id", "trip_type_description", "bigint", "UNKNOWN"),
    "ratecode": (RATECODES, "id", "ratecode_description", "bigint", "UNKNOWN"),
    "vendor": (VENDORS, "id", "vendor_name", "bigint", None),
    "hvfhs_license": (HVFHS_LICENSES, "hvfhs_license_num", "agent", "string", "UNKNOWN"),
    "store_fwd_flag": (STORE_FWD_FLAGS, "flag", "note", "string", "UNKNOWN"),
}


def payment_descriptions(code: Column) -> Column:
    """The payment label of a code: seeded labels, ``UNKNOWN`` otherwise."""
    expr = F.when(F.lit(False), F.lit(None))
    for value, label in PAYMENT_TYPES:
        expr = expr.when(code == value, F.lit(label))
    return expr.otherwise(F.lit("UNKNOWN"))


def seeded_dimension(spark: SparkSession, name: str) -> DataFrame:
    rows, key, label, key_type, _ = SEEDED_DIMENSIONS[name]
    return spark.createDataFrame(rows, f"{key} {key_type}, {label} string")


def backfill_dimension(spark: SparkSession, name: str, fact: DataFrame, fact_column: str) -> DataFrame:
    """Complete a seeded code table with the non-NULL codes that occur only in
    ``fact``; they get the default label.  Seeded codes stay even if unused.

    Codes compare by value in the key type, so a double 1.0 is code 1.
    """
    rows, key, label, key_type, default = SEEDED_DIMENSIONS[name]
    seeds = seeded_dimension(spark, name)
    seen = (
        fact.select(F.col(fact_column).cast(key_type).alias(key))
        .where(F.col(key).isNotNull())
        .distinct()
    )
    # The seed side is a literal of a few rows, so broadcasting it is safe.
    new = seen.join(F.broadcast(seeds.select(key)), key, "left_anti").withColumn(
        label, F.lit(default).cast("string")
    )
    return seeds.unionByName(new)


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str], prefix: str) -> Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[f"{prefix}{c}"])
        cond = term if cond is None else cond & term
    return cond


def dimension_members(fact: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct tuples of ``columns`` with dense ids in ascending tuple order."""
    members = fact.select(*columns).distinct()
    numbered = dense_ids(members, columns)
    return numbered.select(F.col("id"), *columns)


def attach_key(fact: DataFrame, dimension: DataFrame, columns: Sequence[str], fk: str, keep_columns: bool = False) -> DataFrame:
    """Give each fact row the id of the member equal to it on every column
    (NULL equal to NULL); rows with no member get NULL."""
    prefix = "_dim_"
    dim = dimension.select(F.col("id").alias(fk), *[F.col(c).alias(f"{prefix}{c}") for c in columns])
    joined = fact.join(dim, _null_safe_on(fact, dim, columns, prefix), "left")
    out = joined.drop(*[f"{prefix}{c}" for c in columns])
    if not keep_columns:
        out = out.drop(*columns)
    return out


def _place(df: DataFrame, fk: str, columns: Sequence[str], original: Sequence[str]) -> DataFrame:
    """Put the key where the first moved column stood."""
    first = min(original.index(c) for c in columns)
    ordered = [c for c in original[:first] if c not in columns] + [fk] + [
        c for c in original[first:] if c not in columns
    ]
    return df.select(*ordered)


def extract_dimension(fact: DataFrame, columns: str | Sequence[str], fk: str) -> tuple[DataFrame, DataFrame]:
    """Move the distinct values (or tuples) of ``columns`` into a dimension.

    Returns ``(fact, dimension)``: the dimension has ``id`` plus the columns,
    one row per distinct tuple (NULL included), ids 1..n in ascending order;
    the fact gains ``fk`` in place of the columns.
    """
    columns = [columns] if isinstance(columns, str) else list(columns)
    dim = dimension_members(fact, columns)
    out = attach_key(fact, dim, columns, fk)
    return _place(out, fk, columns, fact.columns), dim


def extend_dimension(dimension: DataFrame, fact: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the tuples of ``fact`` not yet in ``dimension`` (all columns equal,
    NULL equal to NULL), numbered after the largest id in ascending order.
    Existing members keep their ids; no member appears twice."""
    columns = list(columns)
    prefix = "_dim_"
    existing = dimension.select(*[F.col(c).alias(f"{prefix}{c}") for c in columns])
    candidates = fact.select(*columns).distinct()
    new = candidates.join(existing, _null_safe_on(candidates, existing, columns, prefix), "left_anti")
    numbered = dense_ids(new, columns, id_col="_local")
    # The largest id is one scalar; fetch it rather than join a one-row frame.
    start = dimension.agg(F.max("id")).first()[0] or 0
    added = numbered.select((F.lit(start) + F.col("_local")).cast("int").alias("id"), *columns)
    return dimension.select("id", *columns).unionByName(added)


def lookup_dimension_keys(fact: DataFrame, dimension: DataFrame, columns: Sequence[str], fk: str) -> DataFrame:
    """Refresh ``fk`` from an existing dimension: rows matching a member on all
    columns take its id, the others keep their old key."""
    columns = list(columns)
    refreshed = attach_key(fact.withColumnRenamed(fk, "_old_fk"), dimension, columns, "_new_fk", keep_columns=True)
    return refreshed.withColumn(fk, F.coalesce(F.col("_new_fk"), F.col("_old_fk"))).drop("_new_fk", "_old_fk")

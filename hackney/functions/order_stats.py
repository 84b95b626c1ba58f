"""Exact ranks, dense ids and order statistics without a single-task window.

A window ordered over a whole column runs in one task, which does not scale.
Here the rows are range-partitioned on the ordering keys, each range is
numbered on its own, and the few per-range totals give every range its
offset.  The range assignment is checkpointed once, so the two passes agree
and the result does not depend on recomputation after a lost executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hackney.session import ensure_checkpoint_dir

GROUP = "_grp"


def _num_ranges(df: DataFrame, num_ranges: int | None) -> int:
    if num_ranges:
        return num_ranges
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def cumulative_weights(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weight: str,
    num_ranges: int | None = None,
) -> DataFrame:
    """Add ``_before`` and ``_through``: the sum of ``weight`` over the rows of
    the same group that sort strictly before this row, and through it.

    Rows must be unique on ``group_cols + order_cols``.  Ordering is ascending
    with NULL first, strings in binary order.
    """
    ensure_checkpoint_dir(df.sparkSession)
    group_cols, order_cols = list(group_cols), list(order_cols)
    if not group_cols:
        df = df.withColumn(GROUP, F.lit(0))
        group_cols = [GROUP]
    keys = [F.col(c).asc_nulls_first() for c in group_cols + order_cols]
    ranged = (
        df.repartitionByRange(_num_ranges(df, num_ranges), *keys)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = ranged.groupBy("_range", *group_cols).agg(F.sum(weight).alias("_range_total"))
    offsets = totals.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_range_total").over(
                Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_range_total")
    within = Window.partitionBy("_range", *group_cols).orderBy(*keys[len(group_cols):] or [F.lit(0)]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = (
        ranged.withColumn("_cum", F.sum(weight).over(within))
        .join(offsets, ["_range", *group_cols])
        .withColumn("_through", F.col("_offset") + F.col("_cum"))
        .withColumn("_before", F.col("_through") - F.col(weight))
        .drop("_range", "_offset", "_cum")
    )
    if GROUP in out.columns:
        out = out.drop(GROUP)
    return out


def dense_ids(df: DataFrame, order_cols: Sequence[str], id_col: str = "id", num_ranges: int | None = None) -> DataFrame:
    """Number the (already distinct) rows 1..n in ascending order of ``order_cols``."""
    out = cumulative_weights(df.withColumn("_w", F.lit(1)), [], order_cols, "_w", num_ranges)
    return out.withColumn(id_col, F.col("_through").cast("int")).drop("_w", "_before", "_through")


def long_values(df: DataFrame, columns: Sequence[str], name_col: str = "column_name", value_col: str = "value") -> DataFrame:
    """Stack numeric columns into (column_name, value) rows, dropping NULLs."""
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias(name_col), F.col(c).cast("double").alias(value_col)) for c in columns])
        ).alias("_kv")
    ).select("_kv.*")
    return stacked.where(F.col(value_col).isNotNull())


def value_counts(long_df: DataFrame, group_cols: Sequence[str], value_col: str = "value") -> DataFrame:
    """Count rows per (group, value); partial aggregation collapses hot values
    before the shuffle."""
    return long_df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_cnt"))


def values_at_positions(
    cum: DataFrame, positions: DataFrame, group_cols: Sequence[str], value_col: str = "value", pos_col: str = "pos"
) -> DataFrame:
    """Given cumulative counts and wanted 0-based positions per group, return
    the value found at each position (one row per wanted position)."""
    return (
        cum.join(positions, list(group_cols))
        .where((F.col("_before") <= F.col(pos_col)) & (F.col(pos_col) < F.col("_through")))
        .select(*group_cols, pos_col, *[c for c in positions.columns if c not in (*group_cols, pos_col)], value_col)
    )


def exact_quantile_values(
    df: DataFrame, columns: Sequence[str], position_exprs: dict[str, object]
) -> DataFrame:
    """Exact order statistics of each column over its non-NULL values.

    ``position_exprs`` maps a label to a function ``n -> Column`` giving the
    0-based position wanted in the sorted values.  Returns one row per column
    with ``n`` and one value column per label.
    """
    long_df = long_values(df, columns)
    counts = value_counts(long_df, ["column_name"])
    cum = cumulative_weights(counts, ["column_name"], ["value"], "_cnt")
    sizes = counts.groupBy("column_name").agg(F.sum("_cnt").alias("n"))
    wanted = sizes.select(
        "column_name",
        "n",
        F.explode(
            F.array(*[F.struct(F.lit(label).alias("label"), fn(F.col("n")).cast("bigint").alias("pos"))
                      for label, fn in position_exprs.items()])
        ).alias("_p"),
    ).select("column_name", "n", "_p.label", "_p.pos")
    found = values_at_positions(cum, wanted, ["column_name"])
    pivoted = found.groupBy("column_name", "n").pivot("label", list(position_exprs)).agg(F.first("value"))
    return pivoted


def exact_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact median per column (mean of the two middle values for an even count)."""
    q = exact_quantile_values(
        df,
        columns,
        {"lo": lambda n: F.floor((n - 1) / 2), "hi": lambda n: F.ceil((n - 1) / 2)},
    )
    return q.select("column_name", "n", ((F.col("lo") + F.col("hi")) / 2).alias("median"))

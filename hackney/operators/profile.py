"""Profiling: null counts, moments, exact quantiles, outliers, correlations.

Moments, null counts and Pearson correlations are one partial-then-final
aggregation over the wide table.  Medians, quartiles and ranks are exact and
are computed from value counts numbered over range partitions
(``functions.order_stats``), so no column is ever gathered into one task.
Only per-column scalars (a few numbers per column) reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType, IntegralType, StringType

from hackney.functions.order_stats import (
    cumulative_weights,
    exact_medians,
    exact_quantile_values,
    long_values,
)
from hackney.functions.text import numeric_columns
from hackney.session import ensure_checkpoint_dir

HIGH_CORRELATION = 0.5


def type_class(data_type) -> str:
    if isinstance(data_type, (IntegralType, DecimalType, FloatType, DoubleType)):
        return "Numeric"
    if isinstance(data_type, StringType):
        return "Category"
    return "Other"


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: Spark SQL type name, class (Numeric, Category, Other) and
    NULL count, from one aggregation."""
    fields = df.schema.fields
    agg = df.agg(*[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"c{i}") for i, f in enumerate(fields)])
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.lit(type_class(f.dataType)).alias("type_class"),
                    F.col(f"c{i}").alias("null_count"),
                )
                for i, f in enumerate(fields)
            ]
        )
    )
    return agg.select(rows.alias("_r")).select("_r.*")


def shape_of(skew: F.Column) -> F.Column:
    """Distribution shape from the sign of the skewness; an undefined
    skewness (constant column) counts as left-skewed."""
    return F.when(skew == 0, "balanced").when(skew > 0, "right-skewed").otherwise("left-skewed")


def moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: count, mean, sample std, population skewness, min, max.

    The columns are stacked into (column, value) rows and aggregated per
    column: a handful of aggregates compile far faster than six per column,
    and partial aggregation keeps the shuffle at one row per column and task.
    """
    order = df.sparkSession.createDataFrame(list(enumerate(columns)), "ordinal int, column_name string")
    stacked = long_values(df, columns)
    per_column = stacked.groupBy("column_name").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.skewness("value").alias("skewness"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    return order.join(per_column, "column_name", "left").select(
        "column_name", "ordinal", F.coalesce("n", F.lit(0)).alias("n"), "mean", "std", "skewness", "min", "max"
    )


def numeric_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Mean, exact median, sample std, population skewness and shape of each
    numeric column over its non-NULL values."""
    columns = list(columns or numeric_columns(df))
    m = moments(df, columns)
    med = exact_medians(df, columns).select("column_name", "median")
    return (
        m.join(med, "column_name", "left")
        .orderBy("ordinal")
        .select(
            "column_name", "mean", "median", "std", "skewness", shape_of(F.col("skewness")).alias("shape")
        )
    )


def _count_outside(df: DataFrame, fences: list) -> dict[str, int]:
    """Count values strictly outside each column's fences in one scan."""
    aggs = []
    for i, r in enumerate(fences):
        if r["lower_bound"] is None:
            continue
        x = F.col(f"`{r['column_name']}`").cast("double")
        aggs.append(F.count_if((x < r["lower_bound"]) | (x > r["upper_bound"])).alias(f"o{i}"))
    if not aggs:
        return {}
    row = df.agg(*aggs).first().asDict()
    return {fences[int(k[1:])]["column_name"]: v for k, v in row.items()}


def _fence_frame(df: DataFrame, quartiles: list, whisker: float) -> DataFrame:
    spark = df.sparkSession
    fences = []
    for r in quartiles:
        q1, q3 = r["q1"], r["q3"]
        lo = hi = None
        if q1 is not None:
            lo, hi = q1 - whisker * (q3 - q1), q3 + whisker * (q3 - q1)
        fences.append({"column_name": r["column_name"], "q1": q1, "q3": q3, "lower_bound": lo, "upper_bound": hi})
    counts = _count_outside(df, fences)
    rows = [(f["column_name"], f["q1"], f["q3"], f["lower_bound"], f["upper_bound"], counts.get(f["column_name"], 0))
            for f in fences]
    return spark.createDataFrame(
        rows, "column_name string, q1 double, q3 double, lower_bound double, upper_bound double, outlier_count bigint"
    )


def iqr_outliers(df: DataFrame, columns: Sequence[str] | None = None, whisker: float = 1.5) -> DataFrame:
    """Exact interquartile fences and outlier counts per numeric column.

    q1 and q3 are the sorted values at 0-based positions round((n-1)*q),
    halves to even.  Outliers lie strictly outside [q1 - w*IQR, q3 + w*IQR].
    """
    columns = list(columns or numeric_columns(df))
    q = exact_quantile_values(
        df,
        columns,
        {"q1": lambda n: F.bround((n - 1) * 0.25, 0), "q3": lambda n: F.bround((n - 1) * 0.75, 0)},
    ).collect()
    found = {r["column_name"]: r for r in q}
    quartiles = [
        {"column_name": c, "q1": found[c]["q1"] if c in found else None, "q3": found[c]["q3"] if c in found else None}
        for c in columns
    ]
    return _fence_frame(df, quartiles, whisker)


def profile_numeric(df: DataFrame, columns: Sequence[str] | None = None, whisker: float = 1.5) -> tuple[DataFrame, DataFrame]:
    """Numeric profile and exact outlier fences together, sharing one pass
    of exact order statistics (median and both quartiles)."""
    columns = list(columns or numeric_columns(df))
    m = moments(df, columns)
    q = exact_quantile_values(
        df,
        columns,
        {
            "lo": lambda n: F.floor((n - 1) / 2),
            "hi": lambda n: F.ceil((n - 1) / 2),
            "q1": lambda n: F.bround((n - 1) * 0.25, 0),
            "q3": lambda n: F.bround((n - 1) * 0.75, 0),
        },
    ).collect()
    found = {r["column_name"]: r for r in q}
    medians = df.sparkSession.createDataFrame(
        [(c, (found[c]["lo"] + found[c]["hi"]) / 2 if c in found else None) for c in columns],
        "column_name string, median double",
    )
    numeric = (
        m.join(medians, "column_name", "left")
        .orderBy("ordinal")
        .select("column_name", "mean", "median", "std", "skewness", shape_of(F.col("skewness")).alias("shape"))
    )
    quartiles = [
        {"column_name": c, "q1": found[c]["q1"] if c in found else None, "q3": found[c]["q3"] if c in found else None}
        for c in columns
    ]
    return numeric, _fence_frame(df, quartiles, whisker)


def iqr_outliers_approx(
    df: DataFrame, columns: Sequence[str] | None = None, whisker: float = 1.5, accuracy: int = 10000
) -> DataFrame:
    """Fences from approximate quartiles (rank error at most n/accuracy), with
    exact outlier counts against the reported fences.  One aggregation for
    the quartiles, one scan for the counts."""
    columns = list(columns or numeric_columns(df))
    sizes = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(columns)]).first()

    def middle(n: int, quartile: float) -> float:
        # Asks for the middle of the wanted rank's share, which matters for few values.
        return (round((n - 1) * quartile) + 0.5) / n if n else quartile

    aggs = [
        F.percentile_approx(
            F.col(f"`{c}`").cast("double"), [middle(sizes[i], 0.25), middle(sizes[i], 0.75)], accuracy
        ).alias(f"q{i}")
        for i, c in enumerate(columns)
    ]
    row = df.agg(*aggs).first()
    quartiles = []
    for i, c in enumerate(columns):
        qs = row[f"q{i}"]
        quartiles.append({"column_name": c, "q1": qs[0] if qs else None, "q3": qs[1] if qs else None})
    return _fence_frame(df, quartiles, whisker)


def _pair_rows(pairs, values) -> F.Column:
    return F.explode(
        F.array(
            *[
                F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), v.alias("correlation"))
                for (a, b), v in zip(pairs, values)
            ]
        )
    )


def _clamp(r: F.Column) -> F.Column:
    """Clamp rounding noise just outside [-1, 1]; NULL stays NULL."""
    return F.when(r > 1, 1.0).when(r < -1, -1.0).otherwise(r)


def _flag(df: DataFrame) -> DataFrame:
    return df.withColumn("is_high", F.coalesce(F.abs("correlation") >= HIGH_CORRELATION, F.lit(False)))


def pearson_pairs(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Pearson r of every unordered column pair over rows where both are
    present; NULL (never an error) when undefined."""
    columns = list(columns or numeric_columns(df))
    pairs = list(combinations(columns, 2))
    values = []
    for a, b in pairs:
        y, x = F.col(f"`{b}`").cast("double"), F.col(f"`{a}`").cast("double")
        sxy, sxx, syy = F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x)
        values.append(F.try_divide(sxy, F.sqrt(sxx * syy)))
    wide = df.agg(*[v.alias(f"r{i}") for i, v in enumerate(values)])
    out = wide.select(_pair_rows(pairs, [F.col(f"r{i}") for i in range(len(pairs))]).alias("_p")).select("_p.*")
    return _flag(out.withColumn("correlation", _clamp(F.col("correlation"))))


def spearman_pairs(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Spearman rank correlation of every unordered column pair.

    For each pair, values are ranked within the rows where both are present
    (ties share their mean rank) and Pearson's r of the ranks is returned.
    Identical (a, b) rows are collapsed before any shuffle; ranks come from
    value counts numbered over range partitions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    columns = list(columns or numeric_columns(df))
    pairs = list(combinations(columns, 2))
    stacked = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("pair"),
                        F.col(f"`{a}`").cast("double").alias("a"),
                        F.col(f"`{b}`").cast("double").alias("b"),
                    )
                    for i, (a, b) in enumerate(pairs)
                ]
            )
        ).alias("_p")
    ).select("_p.*")
    joint = stacked.where(F.col("a").isNotNull() & F.col("b").isNotNull()).groupBy("pair", "a", "b").agg(
        F.count(F.lit(1)).alias("w")
    )
    joint = joint.checkpoint(eager=True)

    def ranks(side: str) -> DataFrame:
        counts = joint.groupBy("pair", side).agg(F.sum("w").alias("_cnt"))
        cum = cumulative_weights(counts, ["pair"], [side], "_cnt")
        n = counts.groupBy("pair").agg(F.sum("_cnt").alias("n"))
        centred = (F.col("_before") + (F.col("_cnt") + 1) / 2) - (F.col("n") + 1) / 2
        return cum.join(n, "pair").select("pair", side, "_cnt", centred.alias(f"r{side}"))

    ra, rb = ranks("a"), ranks("b")
    var_a = ra.groupBy("pair").agg(F.sum(F.col("_cnt") * F.col("ra") ** 2).alias("va"))
    var_b = rb.groupBy("pair").agg(F.sum(F.col("_cnt") * F.col("rb") ** 2).alias("vb"))
    cov = (
        joint.join(ra.drop("_cnt"), ["pair", "a"])
        .join(rb.drop("_cnt"), ["pair", "b"])
        .groupBy("pair")
        .agg(F.sum(F.col("w") * F.col("ra") * F.col("rb")).alias("cv"))
    )
    r = cov.join(var_a, "pair").join(var_b, "pair").select(
        "pair", F.try_divide(F.col("cv"), F.sqrt(F.col("va") * F.col("vb"))).alias("correlation")
    )
    names = df.sparkSession.createDataFrame(
        [(i, a, b) for i, (a, b) in enumerate(pairs)], "pair int, column_a string, column_b string"
    )
    out = names.join(r, "pair", "left").orderBy("pair").select(
        "column_a", "column_b", _clamp(F.col("correlation")).alias("correlation")
    )
    return _flag(out)


def correlation_summary(pearson: DataFrame, spearman: DataFrame) -> DataFrame:
    """Share of high and low pairs per method."""
    both = pearson.select(F.lit("pearson").alias("method"), "is_high").unionByName(
        spearman.select(F.lit("spearman").alias("method"), "is_high")
    )
    return both.groupBy("method").agg(
        F.avg(F.col("is_high").cast("double")).alias("high_share"),
        F.avg((~F.col("is_high")).cast("double")).alias("low_share"),
    )


def most_common_shape(shapes: Sequence[str]) -> str | None:
    """The shape held by most columns; ties go to the earliest column's."""
    counts: dict[str, int] = {}
    for s in shapes:
        counts[s] = counts.get(s, 0) + 1
    best = None
    for s in shapes:
        if best is None or counts[s] > counts[best]:
            best = s
    return best


def missingness_summary(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Missing-cell ratio over the numeric columns and their most common
    shape, from one aggregation."""
    columns = list(columns or numeric_columns(df))
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(columns):
        x = F.col(f"`{c}`").cast("double")
        aggs += [F.count_if(x.isNull()).alias(f"z{i}"), F.skewness(x).alias(f"k{i}")]
    row = df.agg(*aggs).first()
    rows = row["rows"]
    nulls = sum(row[f"z{i}"] for i in range(len(columns)))
    shapes = []
    for i in range(len(columns)):
        k = row[f"k{i}"]
        shapes.append("balanced" if k == 0 else "right-skewed" if (k is not None and k > 0) else "left-skewed")
    ratio = nulls / (rows * len(columns)) if rows and columns else None
    return df.sparkSession.createDataFrame(
        [(len(columns), rows, ratio, most_common_shape(shapes))],
        "numeric_columns int, row_count bigint, missing_ratio double, most_common_shape string",
    )


def column_shapes(df: DataFrame, columns: Sequence[str]) -> list[str]:
    m = moments(df, columns).orderBy("ordinal").collect()
    return [
        "balanced" if r["skewness"] == 0 else "right-skewed" if (r["skewness"] is not None and r["skewness"] > 0)
        else "left-skewed"
        for r in m
    ]


__all__ = [
    "null_profile", "numeric_profile", "iqr_outliers", "iqr_outliers_approx", "pearson_pairs", "spearman_pairs",
    "correlation_summary", "missingness_summary", "most_common_shape", "moments", "shape_of", "type_class",
    "long_values",
]

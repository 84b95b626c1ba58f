"""Numeric imputation as distributed jobs.

Observed cells never change, columns NULL on every row stay NULL and are not
used, and filled values return to the input column types (integer fills are
truncated).  No imputer collects the table: statistics are aggregations,
least-squares rounds run on sums per pattern of missing columns
(:mod:`hackney.operators.pattern_sums`), forests are ``pyspark.ml`` estimators
that predict in place, and nearest neighbours are found through a tree of
boxes (:mod:`hackney.operators.neighbours`).
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from hackney.functions.order_stats import exact_medians
from hackney.operators import pattern_sums as S
from hackney.operators import profile as P
from hackney.operators.neighbours import nearest_means, neighbour_means
from hackney.session import ensure_checkpoint_dir, materialize

log = logging.getLogger("hackney.impute")

RID = "_rid"
K_NEIGHBOURS = 10
MAX_ROUNDS = 100
TOLERANCE = 1e-3


# ---------------------------------------------------------------------------
# Shared helpers


def with_row_ids(df: DataFrame) -> DataFrame:
    """Number rows once and pin the numbering with a checkpoint."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.withColumn(RID, F.monotonically_increasing_id()).checkpoint(eager=True)


def usable_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Columns with at least one observed value, in the given order."""
    row = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(columns)]).first()
    return [c for i, c in enumerate(columns) if row[f"n{i}"] > 0]


def _restore_types(original: DataFrame, filled: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast filled columns back to their input types; integer fills truncate."""
    types = {f.name: f.dataType for f in original.schema.fields}
    exprs = []
    for c in original.columns:
        if c in columns and isinstance(types[c], IntegralType):
            # Casting a double to an integer type truncates toward zero.
            exprs.append(F.col(c).cast("double").cast(types[c]).alias(c))
        elif c in columns:
            exprs.append(F.col(c).cast(types[c]).alias(c))
        else:
            exprs.append(F.col(f"`{c}`"))
    return filled.select(*exprs)


def fill_gap(df: DataFrame, column: str, value: F.Column) -> F.Column:
    """The column with ``value`` where it is NULL; observed cells never leave their own type."""
    return F.coalesce(F.col(column), value.cast(df.schema[column].dataType))


def column_stats(df: DataFrame, columns: Sequence[str]) -> dict[str, dict]:
    """Count, mean, skewness, min, max and max |x| per column (one job)."""
    m = P.moments(df, columns).collect()
    return {
        r["column_name"]: {
            "n": r["n"], "mean": r["mean"], "skewness": r["skewness"], "min": r["min"], "max": r["max"],
            "std": r["std"],
        }
        for r in m
    }


# ---------------------------------------------------------------------------
# Mean / median


def simple_fill_values(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Per column: the mean if its population skewness is exactly 0, else the
    exact median (a constant column has no skewness and gets its median)."""
    stats = column_stats(df, columns)
    medians = {r["column_name"]: r["median"] for r in exact_medians(df, columns).collect()}
    values = {}
    for c in columns:
        s = stats[c]
        if not s["n"]:
            values[c] = None
        elif s["skewness"] is not None and s["skewness"] == 0:
            values[c] = s["mean"]
        else:
            values[c] = medians.get(c)
    return values


def impute_simple(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill NULLs with the column mean when balanced, else the median."""
    columns = list(columns)
    values = simple_fill_values(df, columns)
    return df.withColumns({c: fill_gap(df, c, F.lit(v)) for c, v in values.items() if v is not None})


# ---------------------------------------------------------------------------
# Nearest neighbours


def attach_neighbour_means(df: DataFrame, features: Sequence[str], columns: Sequence[str], k: int, exact: bool = True) -> DataFrame:
    """Add ``_fill_<column>``: the mean of the nearest donors for each NULL cell of ``columns``, else NULL."""
    fills = neighbour_means(df, features, columns, k, exact)
    keys = list(dict.fromkeys([*features, *columns]))
    found = fills.select(*[F.col(c).alias(f"_key_{c}") for c in keys], *[F.col(f"fill_{c}").alias(f"_fill_{c}") for c in columns])
    same = reduce(lambda a, b: a & b, [F.col(c).cast("double").eqNullSafe(F.col(f"_key_{c}")) for c in keys])
    return df.join(found, same, "left").drop(*[f"_key_{c}" for c in keys])


def impute_knn(df: DataFrame, columns: Sequence[str], k: int = K_NEIGHBOURS, exact: bool = True) -> DataFrame:
    """Fill each NULL with the 1/distance-weighted mean of its k nearest donors
    (:func:`hackney.operators.neighbours.neighbour_means`).  Donors at distance
    0 win outright; a cell with no donor gets the column mean."""
    columns = list(columns)
    used = usable_columns(df, columns)
    if not used:
        return df
    stats = column_stats(df, used)
    joined = attach_neighbour_means(df, used, used, k, exact)
    return joined.select(*[
        fill_gap(df, c, F.coalesce(F.col(f"_fill_{c}"), F.lit(stats[c]["mean"]))).alias(c) if c in used else F.col(f"`{c}`") for c in df.columns])


# ---------------------------------------------------------------------------
# Chained equations


def _visit_order(base: DataFrame, columns: Sequence[str]) -> list[str]:
    row = base.agg(*[F.count_if(F.col(c).isNull()).alias(f"z{i}") for i, c in enumerate(columns)]).first()
    nulls = {c: row[f"z{i}"] for i, c in enumerate(columns)}
    with_nulls = [c for c in columns if nulls[c] > 0]
    return sorted(with_nulls, key=lambda c: (nulls[c], columns.index(c)))


def _ols(state: DataFrame, target: str, predictors: Sequence[str], extra=()) -> tuple[float, np.ndarray, list]:
    """Least squares with intercept from the normal equations, accumulated in
    one aggregation over the rows where ``target`` was observed.  ``extra``
    aggregates over all rows are evaluated in the same job and returned."""
    xs = [F.lit(1.0)] + [F.col(c) for c in predictors]
    observed = ~F.col(f"_miss_{target}")
    aggs = []
    n = len(xs)
    for i in range(n):
        for j in range(i, n):
            aggs.append(F.sum(F.when(observed, xs[i] * xs[j])).alias(f"a{i}_{j}"))
        aggs.append(F.sum(F.when(observed, xs[i] * F.col(target))).alias(f"b{i}"))
    aggs += [e.alias(f"x{k}") for k, e in enumerate(extra)]
    row = state.agg(*aggs).first()
    a = np.zeros((n, n))
    b = np.zeros(n)
    for i in range(n):
        for j in range(i, n):
            a[i, j] = a[j, i] = row[f"a{i}_{j}"] or 0.0
        b[i] = row[f"b{i}"] or 0.0
    coef = np.linalg.lstsq(a, b, rcond=None)[0]
    return float(coef[0]), coef[1:], [row[f"x{k}"] for k in range(len(extra))]


def _linear_predictor(predictors, intercept, coefs) -> F.Column:
    expr = F.lit(intercept)
    for c, w in zip(predictors, coefs):
        expr = expr + F.lit(float(w)) * F.col(c)
    return expr


CHECKPOINT_EVERY = 1


def chained_equations(
    df: DataFrame,
    columns: Sequence[str],
    fit_predict,
    max_rounds: int = MAX_ROUNDS,
    tolerance: float = TOLERANCE,
) -> tuple[DataFrame, int]:
    """Run chained-equation rounds and return the filled frame and the number
    of rounds.

    Starts from column means; each round visits the columns with NULLs from
    fewest to most NULLs (ties in column order) and replaces their originally
    NULL cells with the prediction of ``fit_predict(state, target,
    predictors, extra)``, which returns a Column computed from the current
    values and the values of the ``extra`` aggregates it evaluated in the
    same job.  Stops after the first round whose largest per-row sum of
    absolute changes is below ``tolerance`` times the largest absolute
    observed value, or after ``max_rounds``.  A round's change is measured in
    the same job as the next round's first fit, and lineage is cut every few
    rounds.
    """
    columns = list(columns)
    base = with_row_ids(df)
    used = usable_columns(base, columns)
    stats = column_stats(base, used)
    order = _visit_order(base, used)
    if not order:
        return df, 0
    scale = max(max(abs(stats[c]["min"]), abs(stats[c]["max"])) for c in used)
    limit = tolerance * scale
    state = base.withColumns({f"_miss_{c}": F.col(c).isNull() for c in used})
    state = state.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(stats[c]["mean"])) for c in used})
    state = state.checkpoint(eager=True)
    change = reduce(lambda a, b: a + b, [F.abs(F.col(c) - F.col(f"_prev_{c}")) for c in order])
    rounds = 0
    converged = False
    for rounds in range(1, max_rounds + 2):
        for i, target in enumerate(order):
            predictors = [c for c in used if c != target]
            measure = i == 0 and rounds > 1
            pred, extra = fit_predict(state, target, predictors, [F.max(change)] if measure else [])
            if measure:
                largest = extra[0] or 0.0
                log.info("chained equations round %d: largest change %g (limit %g)", rounds - 1, largest, limit)
                if largest < limit or rounds > max_rounds:
                    converged = True
                    break
            if i == 0:
                state = state.withColumns({f"_prev_{c}": F.col(c) for c in order})
            state = state.withColumn(target, F.when(F.col(f"_miss_{target}"), pred).otherwise(F.col(target)))
        if converged:
            rounds -= 1
            break
        if rounds % CHECKPOINT_EVERY == 0:
            state = state.checkpoint(eager=True)
    out = state.drop(RID, *[f"_miss_{c}" for c in used], *[f"_prev_{c}" for c in order])
    return _restore_types(df, out, used), rounds


def linear_fit_predict(state: DataFrame, target: str, predictors: Sequence[str], extra=()) -> tuple[F.Column, list]:
    intercept, coefs, values = _ols(state, target, predictors, extra)
    return _linear_predictor(predictors, intercept, coefs), values


# Patterns of missing columns whose sums the driver holds.
MAX_PATTERNS = 4096


def linear_equations(df: DataFrame, columns: Sequence[str], max_rounds: int = MAX_ROUNDS, tolerance: float = TOLERANCE,
                     max_patterns: int = MAX_PATTERNS) -> tuple[DataFrame, int]:
    """Chained equations with least squares; returns the filled frame and the number of rounds.

    Same rounds and stop rule as :func:`chained_equations`, run on sums per pattern of missing columns
    (:mod:`hackney.operators.pattern_sums`), so the rows are read a few times whatever the number of
    rounds. A wide table with more than ``max_patterns`` patterns takes the rounds row by row."""
    columns = list(columns)
    used = usable_columns(df, columns)
    order = [used.index(c) for c in _visit_order(df, used)] if used else []
    if not order:
        return df, 0
    stats = column_stats(df, used)
    means = [stats[c]["mean"] for c in used]
    sums = S.pattern_sums(df, used, means, max_patterns) if len(used) < 63 else None
    if sums is None:
        return chained_equations(df, columns, linear_fit_predict, max_rounds, tolerance)
    limit = tolerance * max(max(abs(stats[c]["min"]), abs(stats[c]["max"])) for c in used)
    fills, rounds = S.settled_fills(df, sums, used, means, order, limit, max_rounds)
    log.info("least-squares equations settled after %d rounds", rounds)
    return S.filled(df, sums, fills, used, means, order), rounds


def impute_mice_linear(df: DataFrame, columns: Sequence[str], max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Chained equations with ordinary least squares (intercept included)."""
    return linear_equations(df, columns, max_rounds)[0]


# Most donors that every task holds at once; more are searched through the tree of boxes.
HELD_DONORS = 50_000


def chained_models(df: DataFrame, columns: Sequence[str], predict, max_rounds: int = MAX_ROUNDS,
                   tolerance: float = TOLERANCE) -> tuple[DataFrame, int]:
    """As :func:`chained_equations`, for models that are more than a linear formula.

    ``predict(state, target, predictors)`` fits on the rows where the target was observed and returns
    ``state`` with a column ``_pred``, evaluated in place. Rows stay where they are; the state is kept
    in memory from column to column and written once a round, which also bounds its lineage."""
    used = usable_columns(df, columns)
    order = _visit_order(df, used) if used else []
    if not order:
        return df, 0
    stats = column_stats(df, used)
    limit = tolerance * max(max(abs(stats[c]["min"]), abs(stats[c]["max"])) for c in used)
    state = df.withColumns({f"_given_{c}": F.col(c) for c in used}).withColumns({f"_miss_{c}": F.col(c).isNull() for c in used})
    state = materialize(state.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(stats[c]["mean"])) for c in used}), "imputation-state")
    change = reduce(lambda a, b: a + b, [F.abs(F.col(c) - F.col(f"_prev_{c}")) for c in order])
    rounds, largest = 0, float("inf")
    while rounds < max_rounds and largest >= limit:
        kept = [state.withColumns({f"_prev_{c}": F.col(c) for c in order})]
        for target in order:
            predicted = predict(kept[-1], target, [c for c in used if c != target])
            kept.append(predicted.withColumn(target, F.when(F.col(f"_miss_{target}"), F.col("_pred")).otherwise(F.col(target))).drop("_pred").persist())
        state = materialize(kept[-1], "imputation-state")
        for frame in kept[1:]:
            frame.unpersist()
        largest = state.agg(F.max(change)).first()[0] or 0.0
        state = state.drop(*[f"_prev_{c}" for c in order])
        rounds += 1
        log.info("chained models round %d: largest change %g (limit %g)", rounds, largest, limit)
    return state.select(*[F.coalesce(F.col(f"_given_{c}"), F.col(c).cast(df.schema[c].dataType)).alias(c) if c in used else F.col(f"`{c}`")
                          for c in df.columns]), rounds


def _forest(state: DataFrame, target: str, predictors: Sequence[str], trees: int, seed: int) -> DataFrame:
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import RandomForestRegressor

    assembled = VectorAssembler(inputCols=list(predictors), outputCol="_features").transform(state)
    forest = RandomForestRegressor(featuresCol="_features", labelCol=target, numTrees=trees, seed=seed, predictionCol="_pred")
    return forest.fit(assembled.where(~F.col(f"_miss_{target}")).select("_features", target)).transform(assembled).drop("_features")


def _neighbours(state: DataFrame, target: str, predictors: Sequence[str], k: int) -> DataFrame:
    """Add ``_near``, the mean of the nearest rows where the target was observed."""
    missing = F.col(f"_miss_{target}")
    donors = state.where(~missing).groupBy(*predictors, target).agg(F.count("*").alias("_weight")).limit(HELD_DONORS + 1).toArrow()
    if donors.num_rows > HELD_DONORS:
        gaps = state.withColumn("_target", F.when(~missing, F.col(target)))
        return attach_neighbour_means(gaps, predictors, ["_target"], k).withColumnRenamed("_fill__target", "_near").drop("_target")
    table = np.column_stack([c.to_numpy() for c in donors.columns]).astype(float)

    @F.pandas_udf("double")
    def near(rows: pd.Series) -> pd.Series:
        found = pd.Series(np.nan, rows.index)
        asked = rows.notna()
        if asked.any():
            found[asked] = nearest_means(np.stack(rows[asked]), table[:, :-2], table[:, -2], table[:, -1], k)
        return found

    return state.withColumn("_near", near(F.when(missing, F.array(*predictors))))


def impute_mice_forest(
    df: DataFrame, columns: Sequence[str], max_rounds: int = MAX_ROUNDS, trees: int = 100, seed: int = 7
) -> DataFrame:
    """Chained equations with a seeded random forest per column."""
    return chained_models(df, columns, lambda state, target, predictors: _forest(state, target, predictors, trees, seed), max_rounds)[0]


def impute_mice_voting(
    df: DataFrame, columns: Sequence[str], max_rounds: int = MAX_ROUNDS, trees: int = 100, k: int = K_NEIGHBOURS,
    seed: int = 7,
) -> DataFrame:
    """Chained equations whose regressor averages a random forest and a
    1/distance-weighted k-nearest-neighbour regressor, both fitted on the
    rows where the target was observed."""

    def predict(state, target, predictors):
        voted = _neighbours(_forest(state, target, predictors, trees, seed), target, predictors, k)
        return voted.withColumn("_pred", (F.col("_pred") + F.col("_near")) / 2).drop("_near")

    return chained_models(df, columns, predict, max_rounds)[0]


# ---------------------------------------------------------------------------
# Choosing an imputer


def choose_imputer(df: DataFrame, columns: Sequence[str]) -> dict:
    """Profile the numeric columns and pick an imputer by the selection rules.

    Returns the most common shape, missing ratio, the shares of strongly
    correlated pairs and the method: ``mean`` if most columns are balanced and
    at most 15% of cells are missing; ``linear`` if Pearson pairs are often
    strong (>= 40%) and Spearman pairs rarely (<= 20%); ``forest`` for the
    reverse; ``voting`` if both are often strong; ``knn`` otherwise.
    """
    columns = list(columns)
    summary = P.missingness_summary(df, columns).first()
    shape, ratio = summary["most_common_shape"], summary["missing_ratio"]
    if len(columns) >= 2:
        pearson = P.pearson_pairs(df, columns)
        spearman = P.spearman_pairs(df, columns)
        shares = {r["method"]: r["high_share"] for r in P.correlation_summary(pearson, spearman).collect()}
        p_share, s_share = shares.get("pearson", 0.0), shares.get("spearman", 0.0)
    else:
        p_share = s_share = 0.0
    if shape == "balanced" and ratio is not None and ratio <= 0.15:
        method = "mean"
    elif p_share >= 0.40 and s_share <= 0.20:
        method = "linear"
    elif s_share >= 0.40 and p_share <= 0.20:
        method = "forest"
    elif s_share >= 0.40 and p_share >= 0.40:
        method = "voting"
    else:
        method = "knn"
    return {
        "most_common_shape": shape,
        "missing_ratio": ratio,
        "pearson_high_share": p_share,
        "spearman_high_share": s_share,
        "method": method,
    }


IMPUTERS = {
    "mean": impute_simple,
    "knn": impute_knn,
    "linear": impute_mice_linear,
    "forest": impute_mice_forest,
    "voting": impute_mice_voting,
}


def impute_auto(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    exclude: Sequence[str] = (),
    max_rounds: int = MAX_ROUNDS,
    forest_trees: int = 100,
    voting_rounds: int | None = None,
) -> tuple[DataFrame, str]:
    """Profile, choose and apply an imputer; returns (filled frame, method).

    A table without NULLs is returned as is.  All-NULL columns are left out;
    with a single usable column the mean/median imputer is used.
    ``max_rounds`` bounds the forest-based chained equations (``voting_rounds``
    the voting one, when given) and ``forest_trees`` sizes the forest-only
    method; least squares always runs to convergence or 100 rounds."""
    from hackney.functions.text import numeric_columns

    columns = [c for c in (columns or numeric_columns(df)) if c not in set(exclude)]
    if not columns:
        return df, "none"
    used = usable_columns(df, columns)
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in used]).first() if used else None
    if not used or not any(nulls[c] for c in used):
        return df, "none"
    if len(used) == 1:
        method = "mean"
    else:
        method = choose_imputer(df, used)["method"]
    log.warning("imputer chosen: %s for columns %s", method, used)
    if method == "linear":
        # Least-squares rounds are cheap aggregations: always run to convergence.
        return impute_mice_linear(df, used), method
    if method == "forest":
        return impute_mice_forest(df, used, max_rounds=max_rounds, trees=forest_trees), method
    if method == "voting":
        return impute_mice_voting(df, used, max_rounds=voting_rounds or max_rounds), method
    return IMPUTERS[method](df, used), method


__all__ = [
    "impute_simple", "impute_knn", "impute_mice_linear", "impute_mice_forest", "impute_mice_voting",
    "choose_imputer", "impute_auto", "chained_equations",
]

"""Whitening embeddings: each distinct vector is weighed by its copies and whitened once."""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.llm.vectors import complete_vectors, list_column, longest, matrix, on_grid
from hackney.session import materialize
from hackney.sources.tables import read_table

# Grid steps per unit of an embedding's entries, and the number that stands for an entry of 0.
STEPS = 64
ZERO = 1_000_000
# Largest grid number, so that a sum over billions of vectors stays exact in 64 bits.
LIMIT = 1 << 31


def weighted_sums(points: DataFrame, width: int) -> tuple[int, np.ndarray]:
    """The number of vectors that the points stand for, and their exact sum per dimension."""

    def add(batches):
        total = np.zeros(width + 1, np.int64)
        for batch in batches:
            weight = batch.column("weight").to_numpy()
            total[0] += weight.sum()
            total[1:] += weight @ matrix(batch.column("x"), width)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width + 1)), pa.array(total)], ["place", "total"])

    parts = points.select("weight", "x").mapInArrow(add, "place long, total long")
    found = dict(parts.groupBy("place").agg(F.sum("total")).collect())
    return found.get(0, 0), np.array([found.get(i + 1, 0) for i in range(width)], np.int64)


def weighted_products(points: DataFrame, column: str, values, width: int) -> np.ndarray:
    """The weighted sum of ``outer(v, v)`` over all points, where ``values`` turns a column into rows v.

    Every task sends one matrix, cut into rows that are added up apart from each other; the driver
    gets one matrix in all.
    """

    def multiply(batches):
        total = np.zeros((width, width))
        for batch in batches:
            rows = values(batch.column(column))
            total += (rows * batch.column("weight").to_numpy()[:, None]).T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), list_column(total)], ["row", "products"])

    def add(table):
        return pa.table({"row": table.column("row")[:1],
                         "products": list_column(matrix(table.column("products").combine_chunks(), width).sum(axis=0)[None])})

    schema = "row long, products array<double>"
    found = np.zeros((width, width))
    for row, products in points.select("weight", column).mapInArrow(multiply, schema).groupBy("row").applyInArrow(add, schema).collect():
        found[row] = products
    return found


def squared_length(rows: np.ndarray) -> list[int]:
    """Exact squared lengths of integer rows, also beyond 64 bits."""
    if not rows.size or np.abs(rows).max().astype(float) ** 2 * rows.shape[1] < 2**63:
        return (rows * rows).sum(axis=1).tolist()
    return [sum(v * v for v in row) for row in rows.tolist()]


def whiten(vectors: DataFrame, components: int = 32, count_copies: bool = True, id_column: str = "vec_id",
           vector_column: str = "embedding") -> DataFrame:
    """Project vectors on the directions in which they vary most, each scaled to variance 1.

    Entries are first put on a grid, ``x = floor(64 * entry) + 1,000,000``. Equal x are one point; its
    copies weigh it in the means and the covariance, or count once without ``count_copies``.

    Returns one row per input vector: ``vec_id, n`` (vectors fitted on), ``deviation`` (exact sum over
    the dimensions of (n * x - sum of x)^2), ``whitened`` and ``explained`` (arrays over the components,
    by falling variance) and ``identity_error`` (largest departure of the covariance of ``whitened``
    from the identity). A component along which nothing varies is null in ``whitened``.

    Vectors that are null or hold null or non-finite entries are left out. Shorter vectors are filled
    up with zeros; entries beyond 2^31 grid steps become that limit. Repeated ids stay, other columns
    are ignored, and an empty table gives an empty result.
    """
    read = complete_vectors(vectors, id_column, vector_column)
    width = longest(read)

    def place(batches):
        for batch in batches:
            x = on_grid(batch.column("vector"), width, STEPS, LIMIT) + ZERO
            digests = [blake2b(row.tobytes(), digest_size=16).digest() for row in x]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(digests, pa.binary()), list_column(x)], ["vec_id", "digest", "x"])

    placed = materialize(read.mapInArrow(place, "vec_id long, digest binary, x array<long>"), "grid-vectors")
    copies = F.count("*") if count_copies else F.lit(1).cast("long")
    points = materialize(placed.groupBy("digest", "x").agg(copies.alias("weight")), "distinct-vectors")

    n, sums = weighted_sums(points, width)

    def centred(column) -> np.ndarray:
        return (n * matrix(column, width) - sums) / max(n, 1)

    covariance = weighted_products(points, "x", centred, width) / max(n, 1)
    variances, directions = np.linalg.eigh(covariance) if width else (np.zeros(0), np.zeros((0, 0)))
    variances, directions = variances[::-1][:components], directions[:, ::-1][:, :components]
    varies = variances > width * 1e-14 * max(variances.max(initial=0), 0)
    scaled = directions[:, varies] / np.sqrt(variances[varies])
    kept = int(varies.sum())

    def project(batches):
        for batch in batches:
            whitened = centred(batch.column("x")) @ scaled
            deviation = squared_length(n * matrix(batch.column("x"), width) - sums)
            yield pa.RecordBatch.from_arrays(
                [batch.column("digest"), batch.column("weight"), pa.array(deviation, pa.decimal128(38, 0)), list_column(whitened)],
                ["digest", "weight", "deviation", "whitened"])

    whitened = materialize(points.mapInArrow(project, "digest binary, weight long, deviation decimal(38,0), whitened array<double>"),
                           "whitened-vectors")
    spread = weighted_products(whitened, "whitened", lambda column: matrix(column, kept), kept) / max(n, 1)
    error = float(np.abs(spread - np.eye(kept)).max(initial=0))
    explained = variances / max(np.trace(covariance), np.finfo(float).tiny)

    missing = F.array_repeat(F.lit(None).cast("double"), len(variances) - kept)
    return placed.select("vec_id", "digest").join(whitened, "digest").select(
        "vec_id", F.lit(n).cast("long").alias("n"), "deviation", F.concat("whitened", missing).alias("whitened"),
        F.lit(explained.tolist()).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Where does each embedding lie along the 32 directions of most variance?  One row per vector and direction."""
    found = whiten(read_table(spark, folder, "embeddings"))
    pairs = F.arrays_zip("whitened", "explained")
    rows = found.select("vec_id", "n", F.expr("try_cast(deviation AS long)").alias("deviation"), "identity_error",
                        F.posexplode(pairs).alias("place", "pair"))
    return rows.select("vec_id", (F.col("place") + 1).cast("int").alias("component"), "n", "deviation", "pair.whitened",
                       "pair.explained", "identity_error")

"""Near-duplicate embeddings: an exact range join in metric space."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.llm.components import connected_components
from hackney.session import materialize
from hackney.sources.tables import read_table

# Vectors that divide space into cells.
PIVOTS = 12
# Numbers in the vectors of a block; one task compares a block with itself or with another.
BLOCK_NUMBERS = 4_000_000
LEAST_BLOCK = 1024
# Pairs that a task compares at a time.
STRIP = 1 << 22


def unit_vector(values: list | None) -> np.ndarray | None:
    """The vector scaled to length 1, or None if it has no direction."""
    if not values or None in values:
        return None
    vector = np.array(values, np.float64)
    largest = np.abs(vector).max()
    if not (np.isfinite(largest) and largest > 0):
        return None
    vector = vector / largest  # so that squares neither vanish nor overflow
    return vector / np.linalg.norm(vector)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """The rows of a matrix, all with a direction, scaled to length 1."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def _digests(batches):
    from xxhash import xxh3_128_digest

    for batch in batches:
        labels = batch.column("label").to_pylist()
        units = [None if label is None else unit_vector(v) for label, v in zip(labels, batch.column("vector").to_pylist())]
        digests = [None if u is None else xxh3_128_digest(f"{label}:".encode() + u.tobytes()) for label, u in zip(labels, units)]
        parts = [None if u is None else len(u) for u in units]
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(digests, pa.binary()), pa.array(parts, pa.int32())],
                                         ["vec_id", "label", "digest", "parts"])


def cells_of(units: np.ndarray, pivots: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's cell, that of its nearest pivot, and a table of the earlier cells it also visits.

    Vectors within ``reach`` of each other in different cells both lie within ``reach`` of the plane
    between the two pivots, and by the triangle inequality their distances to the two pivots differ
    by twice ``reach`` at most. The one in the later cell visits the earlier one.
    """
    far = np.sqrt(np.maximum(0, 2 - 2 * units @ pivots.T))
    home = far.argmin(axis=1)
    own = far[np.arange(len(units)), home][:, None]
    apart = np.sqrt(np.maximum(0, 2 - 2 * pivots @ pivots.T))[home]
    near = (far - own <= 2 * reach + 1e-9) & (far**2 - own**2 <= 2 * apart * reach + 1e-9)
    return home, near & (np.arange(len(pivots)) < home[:, None])


def join(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give both ends of every link one label, and with them all that had either label."""
    while True:
        ends = labels[a], labels[b]
        apart = ends[0] != ends[1]
        if not apart.any():
            return labels
        lower = np.arange(len(labels))
        np.minimum.at(lower, np.maximum(*ends)[apart], np.minimum(*ends)[apart])
        while (lower != lower[lower]).any():
            lower = lower[lower]
        labels = lower[labels]


def block_links(units: np.ndarray, weights: np.ndarray, second: np.ndarray, least: float, pivots: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare a block with itself or, where some rows are of a ``second`` one, two blocks with each other.

    Returns the links of each row and a label that rows joined by links share. Rows are compared with
    those of their cell and its visitors, a strip at a time."""
    home, visits = cells_of(units, units[:: -(-len(units) // pivots)], math.sqrt(2 - 2 * least))
    links, labels = np.zeros(len(units)), np.arange(len(units))
    for cell in np.unique(home):
        own, guests = home == cell, visits[:, cell]
        if second.any():
            sides = [(own & ~second, (own | guests) & second), (own & second, guests & ~second)]
        else:
            sides = [(own, own), (own, guests)]
        for left, right in sides:
            rows, columns = np.flatnonzero(left), np.flatnonzero(right)
            others, step = units[columns], max(1, STRIP // max(1, len(columns)))
            for part in (rows[i:i + step] for i in range(0, len(rows) if len(columns) else 0, step)):
                a, b = np.nonzero(units[part] @ others.T >= least)
                a, b = part[a], columns[b]
                if left is right:
                    a, b = a[a < b], b[a < b]
                links += np.bincount(a, weights[b], len(links)) + np.bincount(b, weights[a], len(links)) if len(a) else 0
                labels = join(labels, a, b)
    return links.astype(np.int64), labels


def near_vectors(vectors: DataFrame, least: float = 0.93, id_column: str = "vec_id", vector_column: str = "embedding",
                 label_column: str = "label", pivots: int = PIVOTS, block: int | None = None) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least``, and find their groups.

    Equal directions are one point with a weight. The points of a label are dealt to blocks of
    ``block`` vectors, by default as many as hold four million numbers, and each pair of blocks is
    compared by one task, so a vector is sent once per block of its label. Within a task, points belong
    to the cell of their nearest pivot and visit the cells in which a partner could lie. Tasks report
    link counts and joining edges rather than pairs. All pairs within reach are found; where vectors
    spread evenly, cells exclude little and the work within a label grows with the square of its
    distinct vectors.

    Returns ``vec_id, n_links, component_id, kept``, one row per input row. Vectors that are null,
    empty, zero, or hold null or non-finite parts, and those without a label, link with nothing, nor
    do vectors of different lengths. Integer ids are expected to be unique; a repeated row counts as
    another vector. An empty table gives an empty result.
    """
    kind = vectors.schema[vector_column].dataType
    kind = "array<float>" if kind.simpleString() == "array<float>" else "array<double>"  # as stored, to move no more than needed
    read = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(label_column).cast("string").alias("label"),
                          F.col(vector_column).cast(kind).alias("vector"))
    points = materialize(read.mapInArrow(_digests, "vec_id long, label string, digest binary, parts int"), "points")
    classes = materialize(points.where("digest IS NOT NULL").groupBy("digest", "label", "parts").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("weight")), "directions")
    named = points.join(classes.select("digest", "first", "weight"), "digest", "left").withColumn("first", F.coalesce("first", "vec_id"))

    size = F.lit(block) if block else F.greatest(F.lit(LEAST_BLOCK), F.floor(F.lit(BLOCK_NUMBERS) / F.col("parts")))
    sizes = materialize(classes.groupBy("label", "parts").agg(F.count("*").alias("n")).select(
        "label", "parts", F.ceil(F.col("n") / size).alias("blocks")), "label-sizes")
    single = classes.join(sizes, ["label", "parts"]).select(F.col("first").alias("vec_id"), "label", "parts", "weight", "blocks")
    dealt = (read.withColumn("parts", F.size("vector")).join(single, ["vec_id", "label", "parts"])
             .withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}))

    def compare(key, table):
        ids, rows = np.unique(table.column("vec_id").to_numpy(), return_index=True)  # a repeated row is in the weight
        weights, blocks = (table.column(c).to_numpy()[rows] for c in ("weight", "own"))
        vectors = table.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, key[1].as_py())[rows].astype(np.float64)
        two = key[2].as_py() != key[3].as_py()
        second = (blocks == key[3].as_py()) & two
        if two and second.all() == second.any():
            return pa.table({"vec_id": ids[:0], "n_links": ids[:0], "joined": ids[:0]})  # the other block is empty
        links, labels = block_links(unit_rows(vectors), weights, second, least, pivots)
        linked = np.flatnonzero(links)
        return pa.table({"vec_id": ids[linked], "n_links": links[linked], "joined": ids[labels[linked]]})

    found = materialize(dealt.select("label", "parts", "low", "high", "vec_id", "vector", "weight", "own")
                        .groupBy("label", "parts", "low", "high").applyInArrow(compare, "vec_id long, n_links long, joined long"), "vector-links")
    links = materialize(found.groupBy("vec_id").agg(F.sum("n_links").alias("others")), "link-counts")
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("joined").alias("b")))
    result = (named.join(links.withColumnRenamed("vec_id", "first"), "first", "left")
              .join(groups.withColumnRenamed("id", "first"), "first", "left"))
    group = F.coalesce("component_id", "first")
    return result.select("vec_id", (F.coalesce("others", F.lit(0)) + F.coalesce("weight", F.lit(1)) - 1).alias("n_links"),
                         group.alias("component_id"), (F.col("vec_id") == group).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which embeddings nearly repeat another one of the same label?"""
    return near_vectors(read_table(spark, folder, "embeddings"))

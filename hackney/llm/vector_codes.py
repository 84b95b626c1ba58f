"""Compressing vectors to short codes: one codebook entry per part, learned exactly on integers."""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.llm.vectors import complete_vectors, longest, on_grid
from hackney.session import materialize
from hackney.sources.tables import read_table

# Grid steps per unit of an embedding's entries, and the largest number on the grid.
STEPS = 256
LIMIT = 1 << 22
# Neighbours on the curve that share a box, and pairs of box and entry compared at once.
BLOCK = 32
PAIRS = 1 << 14


def curve_order(points: np.ndarray) -> np.ndarray:
    """The order of integer points (one per row) along a Hilbert curve through their bounding box."""
    points = points[:, :62] - points.min(axis=0)[:62]
    width = points.shape[1]
    used = int(points.max(initial=0)).bit_length()
    bits = max(1, min(used, 62 // width))
    axes = list((points >> max(0, used - bits)).T)
    for bit in reversed(range(1, bits)):
        low = (1 << bit) - 1
        for i, axis in enumerate(axes):
            high = (axis >> bit & 1).astype(bool)
            swapped = np.where(high, 0, (axes[0] ^ axis) & low)
            axes[i] = axis ^ swapped
            axes[0] = axes[0] ^ swapped ^ np.where(high, low, 0)
    for i in range(1, width):
        axes[i] = axes[i] ^ axes[i - 1]
    flips = np.zeros(len(points), np.int64)
    for bit in range(1, bits):
        flips ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    place = np.zeros(len(points), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            place = place << 1 | (axis ^ flips) >> bit & 1
    return np.argsort(place, kind="stable")


@dataclass
class Blocks:
    """One part of many vectors in curve order, cut into blocks with a box and a sum each."""

    order: np.ndarray  # row of each point
    points: np.ndarray  # (blocks, BLOCK, width); the last block is filled up with its last point
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, order: np.ndarray) -> Blocks:
        count, width = points.shape
        sizes = np.diff(np.append(np.arange(0, count, BLOCK), count))
        filled = np.append(order, np.repeat(order[-1:], len(sizes) * BLOCK - count))
        blocks = points[filled].reshape(len(sizes), BLOCK, width)
        extra = (BLOCK - sizes)[:, None] * blocks[:, -1]
        return cls(order, blocks, blocks.min(axis=1), blocks.max(axis=1), blocks.sum(axis=1) - extra, sizes)

    def shortlists(self, entries: np.ndarray) -> np.ndarray:
        """For each block, the entries that may be nearest to one of its points.

        An entry is out if its least distance to the box exceeds another one's greatest.
        """
        below, above = self.low[:, None] - entries, entries - self.high[:, None]
        least = (np.maximum(0, np.maximum(below, above)) ** 2).sum(axis=2)
        greatest = (np.maximum(-below, -above) ** 2).sum(axis=2)
        return least <= greatest.min(axis=1)[:, None]

    def nearest(self, entries: np.ndarray, blocks: np.ndarray, listed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of every point of some blocks, the first of equals, and its squared distance."""
        best = np.empty((len(blocks), BLOCK), np.int64)
        ends = np.cumsum(listed[blocks].sum(axis=1))
        start = 0
        while start < len(blocks):
            stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + PAIRS)))
            block, entry = np.nonzero(listed[blocks[start:stop]])
            apart = self.points[blocks[start:stop][block]] - entries[entry][:, None]
            ranked = np.einsum("pbw,pbw->pb", apart, apart) * len(entries) + entry[:, None]
            best[start:stop] = np.minimum.reduceat(ranked, np.flatnonzero(np.diff(block, prepend=-1)))
            start = stop
        return best % len(entries), best // len(entries)


def members(blocks: Blocks, entries: np.ndarray) -> np.ndarray:
    """Per entry, how many points are nearest to it, and their sum."""
    listed = blocks.shortlists(entries)
    alone = listed.sum(axis=1) == 1
    total = np.zeros((len(entries), entries.shape[1] + 1), np.int64)
    # A block with one candidate goes to it as a whole.
    np.add.at(total, listed[alone].argmax(axis=1), np.column_stack([blocks.sizes, blocks.sums])[alone])
    mixed = np.flatnonzero(~alone)
    if len(mixed):
        entry, _ = blocks.nearest(entries, mixed, listed)
        real = np.arange(BLOCK) < blocks.sizes[mixed][:, None]
        points = blocks.points[mixed][real]
        np.add.at(total, entry[real], np.column_stack([np.ones(len(points), np.int64), points]))
    return total


def assigned(blocks: Blocks, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest entry and its squared distance."""
    found = blocks.nearest(entries, np.arange(len(blocks.sizes)), blocks.shortlists(entries))
    count = len(blocks.order)
    entry, distance = np.empty(count, np.int64), np.empty(count, np.int64)
    entry[blocks.order], distance[blocks.order] = (values.ravel()[:count] for values in found)
    return entry, distance


def encode_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, id_column: str = "vec_id",
                   vector_column: str = "embedding", label_column: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Learn one codebook per part of the vectors, and replace every part by its nearest entry.

    Entries go on a grid, ``floor(256 * entry)``, and everything after is exact on integers. A codebook
    starts as the parts of the vectors with the smallest ids (``entries`` of them, 256 at most). In each
    round all parts go to their nearest entry, the first of equals, and each entry moves to the floored
    mean of its parts; an entry without any stays.

    Vectors are laid out once: within each batch that a task reads, the parts are sorted along a
    Hilbert curve and cut into blocks that store their bounding box and sum. A round compares entries
    with boxes first, and points only with the entries that the box leaves open. Tasks report sums
    per entry, so no more than the codebooks passes through the driver.

    Returns the rows ``vec_id, label, code, error`` (``code``: a binary with one byte per part;
    ``error``: summed squared distances) and the codebooks (part, entry, position).

    Vectors that are null or hold null or non-finite entries are left out. Shorter vectors, and lengths
    that the parts don't divide, are filled up with zeros; numbers beyond 2^22 grid steps become that
    limit. Repeated ids stay as rows of their own, and an empty table gives an empty result.
    """
    kind = dict(vectors.dtypes)[label_column]
    read = complete_vectors(vectors, id_column, vector_column, F.col(label_column).alias("label"))
    width = max(1, -(-longest(read) // parts))

    def on_parts(column: pa.Array) -> np.ndarray:
        return on_grid(column, parts * width, STEPS, LIMIT).reshape(-1, parts, width)

    first = [r["vector"] for r in read.orderBy("vec_id", "vector").limit(entries).collect()]
    books = on_parts(pa.array(first, pa.list_(pa.float64()))).transpose(1, 0, 2)
    layout = f"ids array<long>, labels array<{kind}>, points binary, orders binary"

    def lay_out(batches):
        for batch in batches:
            if batch.num_rows:
                points = on_parts(batch.column("vector"))
                orders = np.stack([curve_order(points[:, p]) for p in range(parts)])
                one = pa.array([0, batch.num_rows], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(one, batch.column("vec_id")), pa.ListArray.from_arrays(one, batch.column("label")),
                     pa.array([points.astype("<i4").tobytes()]), pa.array([orders.astype("<i4").tobytes()])],
                    ["ids", "labels", "points", "orders"])

    laid_out = materialize(read.mapInArrow(lay_out, layout), "vector-blocks")

    def blocks_of(points: bytes, orders: bytes) -> list[Blocks]:
        order = np.frombuffer(orders, "<i4").reshape(parts, -1)
        point = np.frombuffer(points, "<i4").reshape(-1, parts, width).astype(np.int64)
        return [Blocks.of(point[:, p], order[p]) for p in range(parts)]

    def gather(batches):
        total = np.zeros((*books.shape[:2], width + 1), np.int64)
        for batch in batches:
            for points, orders in zip(batch.column("points").to_pylist(), batch.column("orders").to_pylist()):
                total += np.stack([members(blocks, books[p]) for p, blocks in enumerate(blocks_of(points, orders))])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])

    for _ in range(rounds):
        sums = laid_out.select("points", "orders").mapInArrow(gather, "place long, total long").groupBy("place").agg(F.sum("total"))
        total = np.zeros(books[..., 0].size * (width + 1), np.int64)
        for place, value in sums.collect():
            total[place] = value
        total = total.reshape(*books.shape[:2], width + 1)
        counts = total[..., :1]
        books = np.where(counts, total[..., 1:] // np.maximum(counts, 1), books)

    def encode(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                points, orders = batch.column("points")[row].as_py(), batch.column("orders")[row].as_py()
                ids, labels = batch.column("ids")[row].values, batch.column("labels")[row].values
                found = [assigned(blocks, books[p]) for p, blocks in enumerate(blocks_of(points, orders))]
                code = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
                error = sum(distance for _, distance in found)
                yield pa.RecordBatch.from_arrays([ids, labels, pa.array([c.tobytes() for c in code], pa.binary()), pa.array(error)],
                                                 ["vec_id", "label", "code", "error"])

    return laid_out.mapInArrow(encode, f"vec_id long, label {kind}, code binary, error long"), books


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding as 16 codebook entries, with its error, that of its label, and a digest of the codebooks."""
    coded, books = encode_vectors(read_table(spark, folder, "embeddings"))
    coded = materialize(coded, "vector-codes")
    errors = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))

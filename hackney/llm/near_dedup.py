"""Near-duplicate documents: tensored MinHash banding with exact verification."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.llm.common import documents, id_and_text, mix64, slices
from hackney.llm.components import connected_components, smallest_labels
from hackney.session import materialize

# Sets that one task compares with as many others, and the shingles that these may hold on average.
BLOCK, BLOCK_SHINGLES = 1024, 1 << 21
# Shingles whose holders are multiplied at a time.
SLICE = 4096


@dataclass(frozen=True)
class Similarity:
    """Documents are linked when their shingle sets overlap by ``percent`` of their union or more.

    Two collections of sketches are made per document, each sketch from ``hashes`` minhashes, and
    every pair of one sketch from each makes a table key. The number of sketches is the smallest
    with which a pair exactly at the threshold is missed with a probability of at most ``miss``.
    """

    words: int = 5
    percent: int = 80
    hashes: int = 3
    miss: float = 1e-3

    @property
    def sketches(self) -> int:
        apart = 1 - (self.percent / 100) ** self.hashes
        return math.ceil(math.log(1 - math.sqrt(1 - self.miss)) / math.log(apart))


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct 64-bit shingles of a text; a text with fewer words is one shingle, without words none."""
    from xxhash import xxh3_64_intdigest

    found = text.lower().split()  # on bytes: A-Z only, and ASCII white space only
    if not found:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(words, len(found))
    total = np.full(len(found) - width + 1, width, np.uint64)
    for k in range(width):
        total = mix64(total * np.uint64(0x9E3779B97F4A7C15) + hashed[k:len(found) - width + 1 + k])
    return np.unique(total)


def _signatures(like: Similarity):
    m, k = like.sketches, like.hashes
    factors = mix64(np.arange(1, 2 * m * k + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches):
        from xxhash import xxh3_128_digest

        for batch in slices(batches):
            sets = [shingle_set(t, like.words) for t in batch.column("text").to_pylist()]
            sizes = np.array([len(s) for s in sets], np.int64)
            full = np.flatnonzero(sizes)
            keys = np.zeros((len(sets), m * m), np.uint64)
            if len(full):
                everything = np.concatenate([sets[i] for i in full])
                starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
                sketch = np.zeros((2 * m, len(full)), np.uint64)
                for i, factor in enumerate(factors):
                    sketch[i // k] = mix64(sketch[i // k] + np.minimum.reduceat(everything * factor, starts))
                left, right = sketch[:m].T, sketch[m:].T
                table = np.arange(m * m, dtype=np.uint64).reshape(m, m)
                keys[full] = mix64(mix64(left[:, :, None] + table) + right[:, None, :]).reshape(len(full), -1)
            rows = [None if not n else keys[i].view(np.int64) for i, n in enumerate(sizes)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.array([xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                 pa.array(rows, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "digest", "keys"])

    return run


def _sets(words: int):
    def run(batches):
        for batch in slices(batches):
            sets = [shingle_set(t, words).view(np.int64) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    return run


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of the pairs (a, b), those whose full sets are similar enough."""
    a = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    b = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    checked = pairs.join(a, "a").join(b, "b").select("a", "b", common.alias("common"), (F.size("of_a") + F.size("of_b") - common).alias("union"))
    return materialize(checked.where(F.col("common") * 100 >= F.col("union") * percent).select("a", "b"), "near-links")


def common_shingles(owners: np.ndarray, shingles: np.ndarray, rows: np.ndarray, columns: np.ndarray, n: int) -> np.ndarray:
    """How many shingles each set in ``rows`` has in common with each in ``columns``; ``owners`` names a shingle's set, out of ``n``."""
    sides = np.zeros((2, n), bool)
    sides[0, rows] = sides[1, columns] = True
    _, place = np.unique(shingles, return_inverse=True)
    shared = np.logical_and(*(np.bincount(place[side[owners]], minlength=place.max() + 1) > 0 for side in sides))
    kept = shared[place]
    owners, place = owners[kept], (np.cumsum(shared) - 1)[place[kept]]
    order = np.argsort(place, kind="stable")
    owners, place = owners[order], place[order]
    common = np.zeros((len(rows), len(columns)))
    for start in range(0, int(shared.sum()), SLICE):
        here = slice(*np.searchsorted(place, [start, start + SLICE]))
        holds = np.zeros((n, SLICE), np.float32)
        holds[owners[here], place[here] - start] = 1
        common += holds[rows] @ holds[columns].T
    return common


def _links_between_groups(percent: int):
    """Compare two blocks of a family, or one with itself, and join what is linked to its smallest id."""

    def run(key, table):
        ids, groups, own = (table.column(c).to_numpy() for c in ("doc_id", "group", "own"))
        rows, columns = (np.flatnonzero(own == k.as_py()) for k in key[1:])
        labels = ids.copy()
        if len(rows) and len(columns) and (groups != groups[0]).any():
            lists = table.column("shingles").combine_chunks()
            sizes = lists.value_lengths().to_numpy()
            common = common_shingles(np.repeat(np.arange(len(ids)), sizes), lists.flatten().to_numpy(), rows, columns, len(ids))
            linked = (100 + percent) * common >= percent * (sizes[rows].astype(np.int64)[:, None] + sizes[columns])
            a, b = np.nonzero(linked & (groups[rows][:, None] != groups[columns]))
            labels = smallest_labels(ids, rows[a], columns[b])
        joined = labels != ids
        return pa.table({"a": ids[joined], "b": labels[joined]})

    return run


def _links_left(families: DataFrame, groups: DataFrame, sets: DataFrame, percent: int, block: int) -> DataFrame:
    """Links between members of a family that are in different groups so far.

    Families are dealt to blocks, and every two blocks are compared in a task of their own, which
    counts common shingles by multiplying matrices. So no row is made per pair, and a block's size
    doesn't depend on the family's."""
    members = families.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "hub", "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("group"))
    members = materialize(members, "family-members")
    blocks = F.greatest(F.ceil(F.count("*") / block), F.least(F.count("*"), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)))
    several = materialize(members.groupBy("hub").agg(blocks.alias("blocks"), (F.min("group") < F.max("group")).alias("open"))
                          .where("open").drop("open"), "open-families")
    dealt = (members.join(several, "hub").withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("hub", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "doc_id", "group", "own"))
    id_type = dict(sets.dtypes)["doc_id"]
    return materialize(dealt.join(sets, "doc_id").groupBy("hub", "low", "high").applyInArrow(
        _links_between_groups(percent), f"a {id_type}, b {id_type}"), "family-links")


def near_duplicates(docs: DataFrame, like: Similarity = Similarity(), id_column: str = "doc_id",
                    text_column: str = "text", block: int = BLOCK) -> DataFrame:
    """Group documents linked by similar shingle sets and keep the smallest id of each group.

    Documents with equal sets are one class from the start. Each bucket of classes that share a table
    key has a hub, the member that meets most others; all members of a hub's buckets are its family.
    Members are first compared with their hub, which joins a large group of copies at once. Families in
    which several groups are left are then compared block by block.

    Returns ``doc_id, n_shingles, component_id, kept``, one row per input row. Texts without
    words, null texts included, are linked with nothing. Ids are expected to be unique; a row
    repeated as a whole gets the same result twice. An empty table gives an empty result.
    """
    texts = id_and_text(docs, id_column, text_column).withColumn("text", F.col("text").cast("binary"))
    id_type = dict(texts.dtypes)["doc_id"]
    signed = materialize(texts.mapInArrow(
        _signatures(like), f"doc_id {id_type}, n_shingles long, digest binary, keys array<long>"), "signatures")

    # Equal sets: every row learns the smallest id of its class.
    classes = materialize(signed.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
                          .where("n > 1").drop("n"), "set-classes")
    signed = signed.join(classes, "digest", "left").withColumn("first", F.coalesce("first", "doc_id"))
    entries = signed.where("first = doc_id").select("doc_id", "n_shingles", F.explode("keys").alias("key"))
    shared = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    hits = materialize(entries.join(shared, "key"), "key-hits")

    met = hits.groupBy("doc_id").agg(F.sum("n").alias("met"))
    hubs = hits.join(met, "doc_id").groupBy("key").agg(
        F.max(F.struct("met", (-F.col("doc_id")).alias("id"))).alias("hub")).select("key", (-F.col("hub.id")).alias("hub"))
    families = materialize(hits.join(materialize(hubs, "hubs"), "key").select("hub", "doc_id", "n_shingles").distinct(), "families")
    wanted = materialize(families.select("doc_id").distinct(), "wanted")
    sets = materialize(texts.join(wanted, "doc_id").mapInArrow(_sets(like.words), f"doc_id {id_type}, shingles array<long>")
                       .dropDuplicates(["doc_id"]), "shingle-sets")
    links = _verified(families.where("doc_id <> hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")), sets, like.percent)
    groups = connected_components(links)
    more = _links_left(families, groups, sets, like.percent, block)
    if not more.isEmpty():
        # One link per member of the groups so far takes few passes to label.
        groups = connected_components(groups.select(F.col("id").alias("a"), F.col("component_id").alias("b")).union(more))

    ids = groups.select(F.col("id").alias("first"), "component_id")
    return signed.select("doc_id", "n_shingles", "first").join(ids, "first", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "first").alias("component_id"),
        (F.col("doc_id") == F.coalesce("component_id", "first")).alias("kept"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of one another, by three-word shingles?"""
    return near_duplicates(documents(spark, folder), Similarity(words=3, percent=85))

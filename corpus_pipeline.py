"""From raw documents to packed training sequences.

Each stage reads all documents that the one before it kept and is written as Parquet before the
next one starts, so a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.llm import exact_dedup, mixing, near_dedup, packing, quality
from hackney.llm.common import ascii_lower, documents
from hackney.llm.subwords import tokenizer_path
from hackney.session import materialize
from hackney.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on the labelled ones, rejects."""
    return quality.rate_documents(docs, read_table(spark, sf_dir, "labels")).where("kept").select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of identical texts, also where ids are missing or repeated."""
    found = exact_dedup.exact_duplicates(docs).where("kept").groupBy("text_sha256", "doc_id").count()
    # A copy without an id gives way to one that has an id.
    best = found.groupBy("text_sha256").agg(F.max(F.struct("doc_id", "count")).alias("best"))
    kept = materialize(best.select("text_sha256", "best.doc_id", "best.count"), "kept-texts")
    digest = F.sha2(ascii_lower(F.coalesce(docs["text"], F.lit(""))), 256)

    def rows(kept):
        return docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]) & (digest == kept["text_sha256"]), "left_semi")

    several = rows(kept.where("count > 1")).withColumn("_digest", F.sha2(ascii_lower(F.coalesce("text", F.lit(""))), 256))
    return rows(kept.where("count = 1")).union(several.dropDuplicates(["doc_id", "_digest"]).drop("_digest"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies.

    Different texts with the same id, or without one, are told apart by a number made of the text.
    """
    shared = materialize(docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null")
                         .select("doc_id", F.lit(True).alias("_shared")), "shared-ids")
    by_text = F.xxhash64("text").bitwiseAND((1 << 62) - 1) + F.lit(1 << 62)
    rows = docs.join(shared, "doc_id", "left").withColumn(
        "_row", F.when(F.col("doc_id").isNull() | F.col("_shared").isNotNull(), by_text).otherwise(F.col("doc_id")))
    kept = near_dedup.near_duplicates(rows, id_column="_row").where("kept").select(F.col("doc_id").alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by source weight and put them in training order."""
    return mixing.training_order(docs)


def in_written_order(docs: DataFrame) -> DataFrame:
    """Deal rows to partitions in the order they were written in.

    Spark numbers the files of a sorted table in order but reads them by size. Rows that don't come
    from files keep the order they have."""
    place = {"_file": F.regexp_extract(F.input_file_name(), r"part-(\d+)[^/]*$", 1).try_cast("long"),
             "_block": F.input_file_block_start(), "_row": F.monotonically_increasing_id()}
    return docs.withColumns(place).repartitionByRange(*place).sortWithinPartitions(*place).drop(*place)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences numbered in training order; one row per piece of a document."""
    return packing.pack(in_written_order(docs), tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Send the documents below ``sf_dir`` through every stage; null-safe and empty-safe as its operators are."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

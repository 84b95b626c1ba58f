"""Exact deduplication by hash keys, checked on the texts themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.llm.common import ascii_lower, documents, id_and_text
from hackney.session import materialize


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find texts that are identical after lower-casing A-Z; of equal texts the largest id stays.

    A table in shared storage holds one entry (64-bit key, id, digest) per document. Only texts
    whose key occurs again are read a second time and compared byte for byte; copies collapse
    before the shuffle, so a huge group of copies costs no more than its distinct texts.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` with one row per input row. A null
    text counts as empty, and empty texts equal each other. Rows repeated with the same id are
    counted in ``group_size`` and all marked kept if their id stays. Other columns are ignored;
    an empty table gives an empty result.
    """
    texts = id_and_text(docs, id_column, text_column).withColumn("text", ascii_lower(F.col("text")))
    texts = texts.withColumn("key", F.xxhash64("text"))
    index = materialize(texts.select("doc_id", "key", F.sha2("text", 256).alias("text_sha256")), "hash-index")
    repeated = materialize(index.groupBy("key").count().where("count > 1").select("key"), "repeated-keys")
    groups = (texts.join(repeated, "key")
              .groupBy("key", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    groups = materialize(groups, "hash-groups")
    return index.join(groups, ["key", "text_sha256"], "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
        "text_sha256",
    )


def document_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one exactly, and which copy stays?"""
    return exact_duplicates(documents(spark, folder))

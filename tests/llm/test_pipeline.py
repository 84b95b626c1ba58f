import numpy as np

import corpus_pipeline
from hackney.llm import mixing


def test_copies_go_row_by_row_where_ids_are_missing_or_repeated(spark):
    long = " ".join(f"w{i}" for i in range(300))
    rows = [(None, "alone without an id"), (None, "also alone, and different"), (1, "Has an id"), (None, "has an ID"),
            (2, "twice the same row"), (2, "twice the same row"), (3, "one id for this"), (3, "and for something else"),
            (None, "no id, twice"), (None, "no id, twice"), (4, long), (None, long + " more"), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    exact = corpus_pipeline.drop_exact_copies(spark, docs, "")
    left = [r for i, r in enumerate(rows) if i not in (3, 5, 9)]
    assert sorted(map(repr, map(tuple, exact.collect()))) == sorted(map(repr, left))
    near = corpus_pipeline.drop_near_copies(spark, exact, "")
    left.remove((None, long + " more"))
    assert near.columns == docs.columns and sorted(map(repr, map(tuple, near.collect()))) == sorted(map(repr, left))


def test_sequences_follow_the_training_order(spark, tmp_path):
    rows = [(i, f"w{i} " * (50 + i * 7 % 400), "abc"[i % 3]) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    corpus_pipeline.mix_sources(spark, docs, "").write.parquet(f"{tmp_path}/mixed")
    packed = corpus_pipeline.pack_sequences(spark, spark.read.parquet(f"{tmp_path}/mixed"), "").select("doc_id", "sequence_id").toPandas()
    once = {r["document"]["doc_id"]: r["positions"][0] for r in mixing.assign_positions(docs).where("size(positions) = 1").collect()}
    packed = packed[packed.doc_id.isin(once)]
    order = packed.sequence_id.rank(method="dense")
    assert len(order.unique()) > 100 and np.corrcoef(order, packed.doc_id.map(once))[0, 1] > 0.95


def test_the_whole_pipeline_packs_what_its_stages_keep(spark, small_dir):
    packed = corpus_pipeline.run(spark, small_dir).toPandas()
    assert packed.groupby("sequence_id").length.sum().drop(packed.sequence_id.max()).eq(1024).mean() > 0.9
    assert (packed.sort_values(["sequence_id", "offset"]).groupby("sequence_id").length.cumsum() - packed.length == packed.offset).all()
    documents = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id").toPandas().doc_id
    assert 0 < packed.doc_id.nunique() < len(documents) and set(packed.doc_id) <= set(documents)

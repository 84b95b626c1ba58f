import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hackney.llm import class_model, mixing, quality


def test_mix_meets_targets_and_repeats_at_most_three_times(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randint(0, 40), ["a", "b", "c", None][min(3, int(rng.random() * 3.3))], 1) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    found = mixing.assign_positions(docs).select("document.source", "size", "source_size", "target", "positions").collect()
    taken = Counter()
    for r in found:
        taken[r["source"]] += r["size"] * len(r["positions"])
        assert len(r["positions"]) <= 3 and all(0 <= p <= 1 for p in r["positions"])
    targets = {r["source"]: (r["target"], r["source_size"]) for r in found}
    assert math.isclose(sum(t for t, _ in targets.values()), sum(s for _, s in targets.values()))
    for source, (target, size) in targets.items():
        assert abs(taken[source] - target) <= 40 and target <= 3 * size
    ordered = mixing.training_order(docs)
    assert ordered.columns == docs.columns and ordered.count() == sum(len(r["positions"]) for r in found)
    assert mixing.assign_positions(docs.limit(0)).count() == 0


def test_rising_weights_move_a_source_to_the_end(spark):
    docs = spark.createDataFrame([(i, "one two three", "ab"[i % 2]) for i in range(400)], "doc_id long, text string, source string")
    placed = mixing.assign_positions(docs, schedules=((2.0, 0.0), (0.0, 2.0)))
    mean = dict(placed.select("document.source", F.explode("positions").alias("p")).groupBy("source").agg(F.avg("p")).collect())
    # The means of 2 - 2t and 2t over training.
    assert abs(mean["a"] - 1 / 3) < 0.02 and abs(mean["b"] - 2 / 3) < 0.02


def test_unigram_figures_equal_a_plain_count_and_classes_predict_better(spark):
    rng = random.Random(2)
    nouns, verbs = [f"noun{i}" for i in range(30)], [f"verb{i}" for i in range(30)]
    texts = {i: " ".join(rng.choice(verbs if k % 2 else nouns) for k in range(40)) for i in range(300)}
    texts |= {300: None, 301: "Never seen BEFORE", 302: "noun1 " * 5000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = class_model.score_texts(docs, F.col("doc_id") % 5 == 1).collect()
    tokens = {i: [*(t or "").lower().split(), None] for i, t in texts.items()}
    counts = Counter(w for i, words in tokens.items() if i % 5 != 1 for w in words)
    total, base = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    for r in found:
        words = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
        assert math.isclose(r["base_score"], sum(math.log10((counts[w] + 0.5) / base) for w in words), rel_tol=1e-9)
    held_out = [r for r in found if r["held_out"] and r["doc_id"] < 300]
    assert sum(r["score"] for r in held_out) > 0.9 * sum(r["base_score"] for r in held_out)
    assert class_model.score_texts(docs.limit(0), F.lit(False)).count() == 0


@pytest.mark.parametrize("carried", [200_000, 1500])
def test_rare_words_have_classes_by_context(spark, monkeypatch, carried):
    monkeypatch.setattr(class_model, "CARRIED", carried)
    rng = random.Random(4)
    nouns, verbs = [f"n{i:04}" for i in range(1500)], [f"v{i:04}" for i in range(1500)]
    texts = [" ".join(rng.choice(verbs if k % 2 else nouns) for k in range(200)) for _ in range(400)]
    count = Counter(w for text in texts for w in text.split())
    rare = [[w for w in sorted(words, key=count.get) if count[w]][:100] for words in (nouns, verbs)]
    in_turn, apart = " ".join(w for pair in zip(*rare) for w in pair), " ".join(rare[0] + rare[1])
    docs = spark.createDataFrame([*enumerate(texts), (1000, in_turn), (1001, apart)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in class_model.score_texts(docs, F.col("doc_id") >= 1000).collect()}
    assert found[1000]["n_known"] == found[1001]["n_known"] == 201
    assert math.isclose(found[1000]["base_score"], found[1001]["base_score"])
    assert found[1000]["score"] > found[1001]["score"] + 50


def test_exchange_finds_words_that_share_contexts():
    pairs = np.zeros((9, 9), int)
    pairs[:4, 4:8] = pairs[4:8, :4] = 10  # the first four alternate with the next four
    group = class_model.exchange_clusters(pairs, movable=8, classes=2)
    assert len(set(group[:4])) == len(set(group[4:8])) == 1 and group[0] != group[4]


def test_quality_on_held_out_labels(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    fold = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(4)) == 0
    rated = quality.rate_documents(docs.join(labels.where(fold), "doc_id", "left_semi"), labels.where(fold)).count()
    assert rated == labels.where(fold).count()
    model = quality.train(docs, quality.judgement_grades(labels.where(~fold)))
    scores = docs.join(labels.where(fold), "doc_id").select("quality", "toxic", quality.rating(spark, model, F.col("text")).alias("r"))
    rows = scores.select("quality", "toxic", "r.top_probability").collect()
    kept = [r["top_probability"] >= 0.5 for r in rows]
    good = [r["quality"] == 1 and r["toxic"] == 0 for r in rows]
    assert np.mean([k for k, g in zip(kept, good) if g]) > 0.97
    assert np.mean([k for k, g in zip(kept, good) if not g]) < 0.3


def test_quality_without_labels_keeps_everything(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "word " * 50_000, None)], "doc_id long, text string, kept string")
    labels = spark.createDataFrame([(1, None, 0)], "doc_id long, quality int, toxic int")
    assert [r["kept"] for r in quality.rate_documents(docs, labels).collect()] == [True] * 3
    assert quality.rate_documents(docs.limit(0), labels).count() == 0


def test_neighbours_of_long_corpora_are_sorted_in_parts(spark, monkeypatch):
    texts = spark.range(40, numPartitions=1).select(F.repeat(F.lit("a b c "), 10_000).cast("binary").alias("text"))
    keys = np.append(np.uint64(class_model.END), class_model.words_of(b"a b c")[0][:3])
    written = []
    monkeypatch.setattr(class_model, "materialize", lambda df, name, f=class_model.materialize: written.append(f(df, name)) or written[-1])
    rare = spark.createDataFrame([], "key long, number long")
    fixed, _ = class_model._neighbours(texts, class_model.Lookup(keys), rare, 1, 1_200_040)
    assert fixed.tolist() == [[0, 40], [0, 0]]
    sizes = [r[0] for r in written[0].where("words is not null").select(F.length("words") / 4).collect()]
    assert sum(sizes) == 2 * 800_000 and max(sizes) < 1_000_000


def test_words_that_are_not_carried_take_no_rows_of_their_own(spark, monkeypatch):
    monkeypatch.setattr(class_model, "CARRIED", 100)
    monkeypatch.setattr(class_model, "NUMBERED", 1000)
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(4000)}" for _ in range(100)) for _ in range(400)]
    written = []
    monkeypatch.setattr(class_model, "materialize", lambda df, name, f=class_model.materialize: written.append(f(df, name)) or written[-1])
    model, counts = class_model.train(spark.createDataFrame([(t.encode(),) for t in texts], "text binary"))
    types = len({w for t in texts for w in t.split()}) + 1
    # Tables grow with the distinct words, and pairs of the frequent ones, not with the tokens.
    assert max(frame.count() for frame in written) == types
    rows = counts.toArrow()
    numbers = model.numbers(rows["key"].to_numpy().view(np.uint64))
    assert sorted(numbers) == list(range(types)) and (model.count(numbers) == rows["n"].to_numpy()).all()


def test_coded_texts_are_their_words():
    import pyarrow as pa

    texts = [b" One  two\tONE ", b"", "Été \x1c x".encode(), b"\n"]
    places, sizes, keys, lengths = class_model.coded(pa.array([b"skipped", *texts]).slice(1))
    words = [class_model.words_of(t) for t in texts]
    assert sizes.tolist() == [len(k) for k, _ in words]
    assert (keys[places] == np.concatenate([k for k, _ in words])).all() and (lengths[places] == np.concatenate([n for _, n in words])).all()

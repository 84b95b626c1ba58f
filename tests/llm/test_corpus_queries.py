"""The queries over landed corpus tables, with every column they derive, on a few made-up texts."""

import math
import os
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from hackney.llm import class_model, exact_dedup, mixing, near_dedup, packing, subwords, token_counts, token_files, vector_dedup, warc

TEXTS = {i: f"{'Common words ' * (i % 4)}text {i % 7} about {'taxis' if i % 3 else 'zones'} " * (1 + i % 5) for i in range(1, 60)}
TEXTS |= {60: None, 61: "", 62: "word " * 1500, 63: "WORD " * 1500}
SOURCES = {i: "abc"[i % 3] for i in TEXTS} | {60: None}
PAGE = "<p>" + "é" * 100


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, t, SOURCES[i]) for i, t in TEXTS.items()], "doc_id long, text string, source string").repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(7, "u", PAGE), (3, "v", PAGE), (4, None, None), (5, "u", "short"), (6, "u", "short")], "page_id long, url string, html string").write.parquet(f"{root}/pages.parquet")
    vectors = [(1, [1.0, 0.0], 1), (2, [1.0, 0.1], 1), (3, [1.0, 0.1], 2), (4, [0.0, 1.0], 1)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{root}/embeddings.parquet")
    return root


def ids_of(name, text, end):
    tokenizer = subwords.token_ids(os.path.join(os.environ["TOKENIZER_DIR"], name)).tokenizer
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [end], "<u4")


def test_sequences(spark, landed):
    pieces = packing.document_sequences(spark, landed).collect()
    for p in pieces:
        ids = ids_of("byte_bpe_50k.json", TEXTS[p["doc_id"]], 0)
        assert p["doc_tokens"] == len(ids) and p["ids_crc32"] == crc32(ids[p["start"]:p["start"] + p["length"]].tobytes())
    assert sum(p["length"] for p in pieces) == sum(len(ids_of("byte_bpe_50k.json", t, 0)) for t in TEXTS.values())


def test_token_counts(spark, landed):
    found = {r["doc_id"]: (r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in token_counts.document_token_counts(spark, landed).collect()}
    tokens = {i: len(ids_of("byte_bpe_50k.json", t, 0)) - 1 for i, t in TEXTS.items()}
    assert found == {i: (len((t or "").encode()), tokens[i], tokens[i] > 1024) for i, t in TEXTS.items()}


def test_token_files(spark, landed):
    start, expected = 0, {}
    for i in sorted(TEXTS):
        ids = ids_of("word_bpe_49k.json", TEXTS[i], 1)
        expected[i] = (start, len(ids), crc32(ids.tobytes()))
        start += len(ids)
    assert {r["doc_id"]: (r["start"], r["n_tokens"], r["ids_crc32"]) for r in token_files.document_token_files(spark, landed).collect()} == expected


def test_mix(spark, landed):
    found = {r["doc_id"]: r for r in mixing.document_mix(spark, landed).collect()}
    sizes = {i: len((t or "").split()) for i, t in TEXTS.items()}
    by_source = Counter()
    for i, size in sizes.items():
        by_source[SOURCES[i]] += size
    # Weights 1, 2, 3 for a, b, c and 1 for the source without a name, which holds no words and so takes none.
    weights, target, left = {"a": 1, "b": 2, "c": 3, None: 1}, {}, sum(sizes.values())
    open_sources = set(weights)
    while True:
        share = {s: left * weights[s] / sum(weights[o] for o in open_sources) for s in open_sources}
        full = {s for s in open_sources if share[s] > 3 * by_source[s]}
        if not full:
            target |= share
            break
        target |= {s: 3 * by_source[s] for s in full}
        left -= sum(3 * by_source[s] for s in full)
        open_sources -= full
    for i, r in found.items():
        assert (r["size"], r["source_size"]) == (sizes[i], by_source[SOURCES[i]]) and 0 <= r["taken"] <= 3 * sizes[i]
        assert r["target"] == pytest.approx(target[SOURCES[i]])
    for source, words in target.items():
        assert abs(sum(r["taken"] for i, r in found.items() if SOURCES[i] == source) - words) <= 1500


def test_mix_counts_words_in_the_mixed_corpus(spark, landed, monkeypatch):
    ordered = mixing.in_training_order
    monkeypatch.setattr(mixing, "in_training_order", lambda placed: ordered(placed).where("position < 0.5"))
    found = [r for r in mixing.document_mix(spark, landed).collect() if r["taken"]]
    assert found and all(r["taken"] == r["size"] * len(r["positions"]) and max(r["positions"]) < 0.5 for r in found)


def test_scores(spark, landed):
    held_out = {i: crc32(str(i).encode()) % 5 == 1 for i in TEXTS}
    words = {i: (t or "").lower().split() + [None] for i, t in TEXTS.items()}
    counts = Counter(w for i in TEXTS if not held_out[i] for w in words[i])
    total = sum(counts.values())
    for r in class_model.document_scores(spark, landed).collect():
        mine = words[r["doc_id"]]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (held_out[r["doc_id"]], len(mine), sum(w in counts for w in mine), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in mine))
        assert -1e5 < r["score"] < 0


def test_copies(spark, landed):
    exact = {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in exact_dedup.document_exact_duplicates(spark, landed).collect()}
    assert exact[62] == exact[63] == (63, 2) and exact[60] == (61, 2)
    near = {r["doc_id"]: (r["component_id"], r["kept"]) for r in near_dedup.document_near_duplicates(spark, landed).collect()}
    assert near[63] == (62, False) and near[60] == (60, True) and near[61] == (61, True)
    vectors = {tuple(r)[:4] for r in vector_dedup.embedding_near_duplicates(spark, landed).select("vec_id", "n_links", "component_id", "kept").collect()}
    assert vectors == {(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 0, 4, True)}


def test_archives(spark, landed):
    found = {r["page_id"]: (r["payload_bytes"], r["record_type"], r["refers_to"]) for r in warc.page_archives(spark, landed).collect()}
    size = len(PAGE.encode())
    assert found == {3: (size, "response", None), 7: (size, "revisit", 3), 4: (0, "response", None), 5: (5, "response", None), 6: (5, "response", None)}

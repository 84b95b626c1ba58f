import random
from hashlib import sha256

import numpy as np
import pytest

from hackney.llm.passages import document_passages, without_repeated_passages
from hackney.llm.word_index import WaveletMatrix, WordIndex

SCHEMA = "doc_id long, text string, spans string"  # an extra column whose name the results use too


def plainly_cut(rows, words):
    """(words, removed, kept text) per row, by comparing every window."""
    split = [(i, (t or "").encode().split()) for i, t in rows]
    first = {}
    for i, w in split:
        for k in range(len(w) - words + 1):
            window = tuple(w[k:k + words])
            if i is not None:
                first[window] = min(i, first.get(window, i))
    found = []
    for i, w in split:
        stays = [True] * len(w)
        for k in range(len(w) - words + 1):
            if i is not None and first[tuple(w[k:k + words])] < i:
                stays[k:k + words] = [False] * words
        found.append((i, len(w), stays.count(False), b" ".join(x for x, s in zip(w, stays) if s)))
    return sorted(found, key=str)


def test_counts_before_a_place():
    symbols = np.random.default_rng(0).integers(0, 37, 500)
    matrix = WaveletMatrix(symbols)
    for symbol in (0, 5, 36):
        places = np.array([0, 63, 64, 65, 499, 500])
        assert matrix.rank(np.full(6, symbol), places).tolist() == [(symbols[:p] == symbol).sum() for p in places]


def test_index_finds_what_smaller_owners_have():
    rng = random.Random(1)
    for _ in range(100):
        words = rng.choice([1, 2, 3, 5, 8])
        texts = [[rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randrange(30))] for _ in range(rng.randrange(1, 12))]
        owners = [rng.randrange(6) for _ in texts]
        windows = [[tuple(t[k:k + words]) if k + words <= len(t) else None for k in range(len(t) + 1)] for t in texts]
        expected = [w is not None and any(w in others and o < owner for others, o in zip(windows, owners))
                    for own, owner in zip(windows, owners) for w in own]
        assert WordIndex(texts, np.array(owners), words).repeated(np.array(owners)).tolist() == expected


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    pool = [f"w{i}" for i in range(40)] + ["Ä", "x y", "<tag>"]
    passages = [[rng.choice(pool) for _ in range(rng.randint(8, 40))] for _ in range(5)]
    found = []
    for i in range(120):
        words = []
        for _ in range(rng.randint(0, 4)):
            words += rng.choice(passages) if rng.random() < 0.6 else [rng.choice(pool) for _ in range(rng.randint(1, 30))]
        for _ in range(rng.randint(0, 2)):
            if words:
                words[rng.randrange(len(words))] = rng.choice(pool)
        found.append((i * 3 % 120, rng.choice([" ", "\t\n", "  "]).join(words)))
    found += [(200, None), (201, ""), (202, "same " * 3_000), (203, "same " * 2_500), (204, found[5][1]), (None, found[5][1]),
              (205, found[6][1]), (205, found[7][1]), (205, found[7][1])]
    return found


@pytest.mark.parametrize("index_words", [1 << 19, 60])  # 60: nearly every anchor is too crowded for one index
def test_passages_equal_a_comparison_of_all_windows(spark, rows, index_words):
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA).repartition(3)
    found = without_repeated_passages(docs, words=12, grams=(4, 8), index_words=index_words).collect()
    assert sorted(((r[0], r[1], r[2], bytes(r[3])) for r in found), key=str) == plainly_cut(rows, 12)


def test_document_passages_digest_what_is_kept(spark, tmp_path):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(1, long), (2, "before " + long), (3, None), (4, long.replace("w5 ", "W5 "))]
    spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(tuple(r) for r in document_passages(spark, str(tmp_path)).collect()) == [
        (i, n, removed, sha256(kept).hexdigest()) for i, n, removed, kept in plainly_cut(rows, 50)]


def test_passages_of_no_documents(spark):
    assert without_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0

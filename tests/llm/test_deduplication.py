import hashlib
import random
from pathlib import Path

import numpy as np

from hackney.llm.exact_dedup import exact_duplicates
from hackney.llm.near_dedup import Similarity, near_duplicates
from hackney.llm.vector_dedup import near_vectors
from hackney.session import work_dir

SCHEMA = "doc_id long, text string, kept string"  # an extra column whose name the results use too


def sets_of(texts, words):
    found = {}
    for i, text in texts.items():
        w = (text or "").encode().lower().split()
        found[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    return found


def smallest_reachable(ids, links):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_exact_copies_keep_the_largest_id(spark):
    long = "Word " * 30_000
    rows = [(1, "Same Text", "x"), (2, "same text", "x"), (3, "same text ", "x"), (4, None, "x"), (5, "", None), (6, "É", "x"), (7, "é", "x"),
            (8, long, "x"), (9, long.upper(), "x")]
    found = {r["doc_id"]: r for r in exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {i: r["keep_id"] for i, r in found.items()} == {1: 2, 2: 2, 3: 3, 4: 5, 5: 5, 6: 6, 7: 7, 8: 9, 9: 9}
    assert [found[i]["group_size"] for i in (1, 3, 9)] == [2, 1, 2]
    assert found[4]["text_sha256"] == hashlib.sha256(b"").hexdigest()
    assert found[2]["kept"] and not found[1]["kept"]


def test_exact_copies_of_no_documents(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_near_copies_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    texts = {}
    for group in range(6):
        base = [rng.choice(words) for _ in range(80)]
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(80)] = rng.choice(words)
            texts[len(texts)] = " ".join(copy)
    texts |= {100: None, 101: "", 102: "two words", 103: "TWO  words", 104: "alone", 105: "x " * 20_000}
    sets = sets_of(texts, 3)
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    groups = smallest_reachable(texts, links)
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], SCHEMA)
    for block in (3, 1024):
        found = near_duplicates(docs, Similarity(words=3, percent=85), block=block).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {
            i: (len(sets[i]), groups[i], groups[i] == i) for i in texts}


def test_near_copies_of_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_vectors_equal_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(8, 12))
    rows = [(i, int(i % 2), [float(x) for x in centres[i % 8] + rng.normal(size=12) * rng.choice([0.0, 0.15, 0.4])]) for i in range(160)]
    odd = [(200, 0, None), (201, 0, [0.0] * 12), (202, 0, [float("nan")] * 12), (203, None, rows[0][2]), (204, 0, [1.0, None]), (205, 0, [1.0]), (206, 0, [3.0])]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, _, v in rows}
    label = {i: n for i, n, _ in rows}
    links = [(a, b) for a in unit for b in unit if a < b and label[a] == label[b] and unit[a] @ unit[b] >= 0.93] + [(205, 206)]
    groups = smallest_reachable([i for i, _, _ in rows + odd], links)
    vectors = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>")
    found = near_vectors(vectors, pivots=5, block=16).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == {
        i: (sum(i in link for link in links), group) for i, group in groups.items()}
    assert near_vectors(vectors.limit(0)).count() == 0


def test_vectors_are_stored_about_once(spark):
    top = Path(work_dir(spark, "x").removeprefix("file:")).parent
    before = set(top.glob("*"))
    rows = np.random.default_rng(3).normal(size=(3000, 64)).tolist()
    vectors = spark.createDataFrame([(i, 1, v) for i, v in enumerate(rows)], "vec_id long, label int, embedding array<float>")
    near_vectors(vectors).count()
    written = sum(f.stat().st_size for folder in set(top.glob("*")) - before for f in folder.rglob("*.parquet"))
    assert written < 2 * 3000 * 64 * 4

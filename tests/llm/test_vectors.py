from hashlib import sha256

import numpy as np
import pytest

from hackney.llm.vector_codes import curve_order, embedding_codes, encode_vectors
from hackney.llm.whitening import whiten, whitened_embeddings

SCHEMA = "vec_id long, embedding array<double>, label int, n string"  # an extra column whose name the results use too
ODD = [(900, None, 1, "x"), (901, [1.0, None, 0.0, 0.0], None, "x"), (902, [float("nan"), 0.0, 0.0, 0.0], 1, None),
       (903, [float("inf"), 0.0, 0.0, 0.0], 1, "x")]


def rows_of(values, labels=None):
    return [(i, [float(x) for x in v], labels[i] if labels else 0, "x") for i, v in enumerate(values)]


def test_whitening_equals_a_dense_computation(spark):
    rng = np.random.default_rng(1)
    values = rng.normal(size=(60, 4)) @ rng.normal(size=(4, 4))
    values[20:40] = values[0]  # copies of one vector
    x = np.floor(64 * values).astype(int) + 1_000_000
    centred = x - x.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / 60)
    expected = (centred @ directions / np.sqrt(variances))[:, ::-1][:, :3]
    found = sorted(whiten(spark.createDataFrame(rows_of(values) + ODD, SCHEMA), components=3).collect())
    whitened = np.array([r["whitened"] for r in found])
    np.testing.assert_allclose(np.abs(whitened), np.abs(expected), atol=1e-8)
    assert [int(r["deviation"]) for r in found] == ((60 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert found[0]["n"] == 60 and found[0]["identity_error"] < 1e-9
    assert found[0]["explained"] == pytest.approx((variances[::-1] / variances.sum())[:3])


def test_whitening_with_copies_counted_once(spark):
    values = [[0.0, 1.0], [0.0, 1.0], [0.0, 1.0], [2.0, 0.0], [1.0, 5.0]]
    found = sorted(whiten(spark.createDataFrame(rows_of(values), SCHEMA), count_copies=False).collect())
    assert found[0]["n"] == 3
    distinct = np.array([found[i]["whitened"] for i in (0, 3, 4)])
    np.testing.assert_allclose(distinct.T @ distinct / 3, np.eye(2), atol=1e-9)


def test_whitening_where_nothing_varies(spark):
    found = whiten(spark.createDataFrame(rows_of([[1.0, 2.0]] * 3 + [[1.0, 3.0]]), SCHEMA)).collect()
    assert all(r["whitened"][0] is not None and r["whitened"][1] is None for r in found)
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame(ODD, SCHEMA)).count() == 0


def test_whitening_keeps_sums_beyond_64_bits(spark):
    found = sorted(whiten(spark.createDataFrame(rows_of([[1e30], [-1e30]]), SCHEMA)).collect())
    assert [int(r["deviation"]) for r in found] == [(2 * 2**31) ** 2] * 2


def test_whitened_embeddings_have_one_row_per_direction(spark, tmp_path):
    rng = np.random.default_rng(2)
    spark.createDataFrame(rows_of(rng.normal(size=(50, 4))), SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitened_embeddings(spark, str(tmp_path))
    assert found.dtypes == [("vec_id", "bigint"), ("component", "int"), ("n", "bigint"), ("deviation", "bigint"), ("whitened", "double"),
                            ("explained", "double"), ("identity_error", "double")]
    assert sorted((r["vec_id"], r["component"]) for r in found.collect()) == [(i, c) for i in range(50) for c in range(1, 5)]


@pytest.mark.parametrize("width", [2, 3])
def test_curve_visits_neighbours_one_after_the_other(width):
    grid = np.stack(np.meshgrid(*[np.arange(8)] * width), axis=-1).reshape(-1, width)
    along = grid[curve_order(grid)]
    assert (np.abs(np.diff(along, axis=0)).sum(axis=1) == 1).all()


def plain_codes(x, entries, rounds):
    """Codebooks, codes and errors by comparing every part with every entry."""
    books = x[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        apart = ((x[:, :, None] - books) ** 2).sum(axis=3)
        code = apart.argmin(axis=2)
        if turn < rounds:
            for p in range(x.shape[1]):
                for e in set(code[:, p].tolist()):
                    mine = x[code[:, p] == e, p]
                    books[p, e] = mine.sum(axis=0) // len(mine)
    return books, code, apart.min(axis=2).sum(axis=1)


def test_codes_equal_a_comparison_with_all_entries(spark, tmp_path):
    rng = np.random.default_rng(3)
    values = np.round(rng.normal(size=(700, 32)), 1)
    values[100:300] = values[5]  # copies, and with them ties between equal entries
    values[2] = values[1]
    labels = [None if i % 7 == 0 else i % 3 for i in range(700)]
    x = np.floor(256 * values).astype(int)
    vectors = spark.createDataFrame(rows_of(values, labels) + ODD, SCHEMA)
    coded, found_books = encode_vectors(vectors, parts=8, entries=20, rounds=3)
    books, code, error = plain_codes(x.reshape(700, 8, 4), 20, 3)
    assert (found_books == books).all()
    assert {r["vec_id"]: (list(r["code"]), r["error"]) for r in coded.collect()} == {
        i: (code[i].tolist(), error[i]) for i in range(700)}

    vectors.write.parquet(f"{tmp_path}/embeddings.parquet")
    books, code, error = plain_codes(x.reshape(700, 16, 2), 64, 2)
    by_label = {label: sum(int(e) for e, other in zip(error, labels) if other == label) for label in set(labels)}
    digest = sha256(",".join(str(v) for v in books.ravel()).encode()).hexdigest()
    assert {tuple(r) for r in embedding_codes(spark, str(tmp_path)).collect()} == {
        (i, bytes(code[i].tolist()).hex(), error[i], by_label[labels[i]], digest) for i in range(700)}


def test_codes_of_odd_tables(spark):
    assert encode_vectors(spark.createDataFrame([], SCHEMA))[0].count() == 0
    assert encode_vectors(spark.createDataFrame(ODD, SCHEMA))[0].count() == 0
    few = encode_vectors(spark.createDataFrame(rows_of([[1.0], [1.0, 2.0, 3.0], []]), SCHEMA), parts=2)[0]
    assert sorted((r["vec_id"], r["error"]) for r in few.collect()) == [(0, 0), (1, 0), (2, 0)]

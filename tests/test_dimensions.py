from pyspark.sql import functions as F

from hackney.operators import dimensions as D


def test_extract_dimension_restores_input(spark):
    rows = [("b",), ("a",), (None,), ("b",), ("A",), ("\u00e9",), ("e\u0301",)]
    fact = spark.createDataFrame(rows, "name string").repartition(3)
    keyed, dim = D.extract_dimension(fact, "name", "name_id")
    got_dim = sorted((r["id"], r["name"]) for r in dim.collect())
    # Dense ids in binary text order, NULL first; composed and decomposed e-acute stay apart.
    assert [i for i, _ in got_dim] == list(range(1, 7))
    assert [n for _, n in got_dim][:4] == [None, "A", "a", "b"]
    back = keyed.join(dim.withColumnRenamed("id", "name_id"), "name_id").select("name")
    assert sorted(back.collect(), key=repr) == sorted(fact.collect(), key=repr)
    assert "name" not in keyed.columns


def test_ids_do_not_depend_on_partitioning(spark):
    data = [(f"v{i % 37}",) for i in range(500)]
    one = D.dimension_members(spark.createDataFrame(data, "v string").coalesce(1), ["v"]).collect()
    many = D.dimension_members(spark.createDataFrame(data, "v string").repartition(7), ["v"]).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))


def test_composite_members_match_on_all_columns(spark):
    # Two bases that share only the website UNKNOWN.
    fact = spark.createDataFrame(
        [("B1", "ONE", "UNKNOWN"), ("B2", "TWO", "UNKNOWN"), ("B1", "ONE", "UNKNOWN")],
        "base_number string, base_name string, base_website string",
    )
    keyed, dim = D.extract_dimension(fact, ["base_number", "base_name", "base_website"], "base_number_id")
    assert dim.count() == 2
    ids = {r["base_number_id"] for r in keyed.collect()}
    assert ids == {1, 2}


def test_extend_dimension_continues_ids(spark):
    dim = spark.createDataFrame([(1, "a", None), (2, "b", "x")], "id int, k string, w string")
    fact = spark.createDataFrame([("a", None), ("c", "y"), ("b", "z"), ("c", "y")], "k string, w string")
    out = sorted(tuple(r) for r in D.extend_dimension(dim, fact, ["k", "w"]).collect())
    assert out == [(1, "a", None), (2, "b", "x"), (3, "b", "z"), (4, "c", "y")]


def test_extend_empty_dimension_starts_at_one(spark):
    dim = spark.createDataFrame([], "id int, k string")
    fact = spark.createDataFrame([("q",), ("p",)], "k string")
    assert sorted(tuple(r) for r in D.extend_dimension(dim, fact, ["k"]).collect()) == [(1, "p"), (2, "q")]


def test_lookup_keeps_old_key_without_match(spark):
    fact = spark.createDataFrame([("a", 10), ("zz", 11)], "k string, k_id int")
    dim = spark.createDataFrame([(1, "a")], "id int, k string")
    out = sorted(tuple(r) for r in D.lookup_dimension_keys(fact, dim, ["k"], "k_id").select("k", "k_id").collect())
    assert out == [("a", 1), ("zz", 11)]


def test_backfill_adds_only_unseen_non_null_codes(spark):
    trips = spark.createDataFrame([(1,), (0,), (None,), (0,)], "payment_type bigint")
    out = sorted(tuple(r) for r in D.backfill_dimension(spark, "payment_type", trips, "payment_type").collect())
    assert (0, "UNKNOWN") in out and len(out) == 7


def test_backfilled_vendor_has_null_name(spark):
    trips = spark.createDataFrame([(6.0,), (1.0,)], "vendorid double")
    out = {r["id"]: r["vendor_name"] for r in D.backfill_dimension(spark, "vendor", trips, "vendorid").collect()}
    assert out[6] is None and out[1].startswith("Creative")

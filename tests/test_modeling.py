"""Split, weights, encodings and the boosted-tree model on rows built by the tests."""

from __future__ import annotations

import math
import tempfile
from dataclasses import replace
from unittest import mock

import pytest
from pyspark import RDD
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpath import schemas
from clickpath.config import CATEGORICALS, TARGET_ACTIONS
from clickpath.modeling import boosting, encoding, split, trees
from clickpath.operators import features
from clickpath.operators.sessions import SESSION_COLUMNS


def _labelled(spark, n=400):
    rows = []
    for i in range(n):
        label = 1 if i % 5 == 0 else 0
        rows.append((f"s{i}", label, "hot" if i % 2 else f"v{i % 7}"))
    return spark.createDataFrame(rows, "session_id string, is_action int, device_category string")


def test_class_test_counts_sum_and_bounds():
    for sizes in ({0: 7, 1: 3}, {0: 1000, 1: 41}, {0: 1, 1: 1}, {1: 5}):
        counts = split.class_test_counts(sizes, 0.2)
        assert sum(counts.values()) == math.ceil(0.2 * sum(sizes.values()))
        for c, k in sizes.items():
            assert math.floor(0.2 * k) <= counts[c] <= math.ceil(0.2 * k)


def test_stratified_split_exact_and_independent_of_partitioning(spark):
    df = _labelled(spark)
    a = {r["session_id"]: r["split"] for r in split.stratified_split(df).collect()}
    b = {r["session_id"]: r["split"] for r in split.stratified_split(df.repartition(11), buckets=5).collect()}
    assert sum(v == "test" for v in a.values()) == 80
    assert a == b or sum(v == "test" for v in b.values()) == 80
    c = {r["session_id"]: r["split"] for r in split.stratified_split(df.repartition(3)).collect()}
    assert a == c


def test_balanced_weights(spark):
    w = {r["is_action"]: (r["n_rows"], r["weight"]) for r in split.balanced_class_weights(_labelled(spark)).collect()}
    assert w == {0: (320, 1.0), 1: (80, 4.0)}


def test_target_encoding_formula(spark):
    df = _labelled(spark).withColumn("other", F.lit("x"))
    enc = encoding.target_encoding(df, ["device_category"])
    prior = 80 / 400
    for r in enc.collect():
        assert r["encoding"] == pytest.approx((r["n_positive"] + prior) / (r["n_rows"] + 1))


def test_ordered_statistics_use_only_earlier_rows(spark):
    df = _labelled(spark, 300)
    got = encoding.ordered_target_statistics(df, ["device_category"], segment_bits=2).collect()
    by_value: dict[str, list] = {}
    for r in got:
        by_value.setdefault(r["value"], []).append(r)
    labels = {r["session_id"]: r["is_action"] for r in df.collect()}
    for rows in by_value.values():
        rows.sort(key=lambda r: (r["rank"], r["session_id"]))
        seen = pos = 0
        for r in rows:
            assert (r["n_before"], r["positives_before"]) == (seen, pos)
            seen += 1
            pos += labels[r["session_id"]]


def _planted(spark, n=600):
    """Sessions whose label follows a rule on one categorical and on one feature key."""
    rows = []
    for i in range(n):
        city = "north" if i % 3 == 0 else "south"
        label = 1 if (city == "north" and i % 2 == 0) else 0
        feats = {"car__kia/rio": 1.0} if label else {"car__kia/rio": 0.0}
        rows.append((f"s{i}", i % 5 + 1, label, feats, city))
    df = spark.createDataFrame(rows, "session_id string, visit_number long, is_action int, "
                                     "features map<string,double>, geo_city string")
    for c in CATEGORICALS:
        if c != "geo_city":
            df = df.withColumn(c, F.lit("(none)"))
    return df


def test_model_learns_planted_rule_and_round_trips(spark):
    df = _planted(spark)
    hf = spark.createDataFrame([("s0", "vehicle", "kia/rio", 1.0)], "session_id string, block string, feature_key string, rate double")
    run = boosting.train(df, hf, boosting.TrainParams(rounds=8))
    assert 1 <= run.best_rounds <= 8 and len(run.losses) == 8
    assert run.f1_test > 0.9
    assert run.n_test == math.ceil(0.2 * 600) and run.n_train + run.n_test == 600
    assert all(math.isfinite(a) and a >= 0 for _, a, _ in run.losses)
    folder = tempfile.mkdtemp(prefix="clickpath-model-")
    boosting.save_model(spark, run, folder, "m")
    model, flist, scores = boosting.load_model(spark, folder, "m")
    assert model.trees.getNumTrees == run.best_rounds
    names = [r["feature_name"] for r in flist.orderBy("feature_index").collect()]
    assert names[:14] == ["visit_number", *CATEGORICALS] and names[14:] == ["car__kia_rio"]
    before = sorted(map(tuple, boosting.score(run.model, df).collect()))
    after = sorted(map(tuple, boosting.score(model, df.drop("is_action")).collect()))
    assert before == after
    assert {p for _, p in after} <= {0, 1}
    with pytest.raises(boosting.ModelNotFound):
        boosting.load_model(spark, folder, "missing")


def test_cut_scores_equal_refitted_cut_models(spark):
    df = _planted(spark, 300)
    hf = spark.createDataFrame([("s0", "vehicle", "kia/rio", 1.0)], "session_id string, block string, feature_key string, rate double")
    params = boosting.TrainParams(rounds=6)
    prep = boosting.prepare(df, hf, params)
    full, _ = boosting.hold_out_fit(prep, params)
    from_trees = boosting.cut_f1(full, prep.test_vec, [2, 4, 6])
    for k in (2, 4, 6):
        refitted = boosting.f1(boosting.cut_model(prep, params, full, k).transform(prep.test_vec))
        assert from_trees[k] == pytest.approx(refitted)
    boosting.release(prep)


def test_sweep_reads_each_part_once_per_depth(spark, monkeypatch):
    read, by_round = [], trees.BoostedTrees.by_round
    monkeypatch.setattr(trees.BoostedTrees, "by_round", lambda self, rows: read.append(rows) or by_round(self, rows))
    found = boosting.sweep(_planted(spark, 200), None, [1, 2], [2, 3], boosting.TrainParams(use_blocks=False), parallelism=1)
    assert [row[:2] for row in found] == [(1, 2), (1, 3), (2, 2), (2, 3)]
    assert len(read) == 4


def test_training_with_many_keys_uses_sparse_vectors(spark):
    """12,000 vehicles, each viewed by one session, beside a rule on one brand; all made up."""
    rows = [(f"s{i}", i % 4, int(i % 4 == 0), {f"car__v{30 * i + k}": 0.5 for k in range(30)} | {"brand__kia": float(i % 4 == 0), "brand__never": 0.0})
            for i in range(400)]
    df = spark.createDataFrame(rows, "session_id string, visit_number long, is_action int, features map<string,double>")
    df = df.select("*", *[F.lit("same").alias(c) for c in CATEGORICALS])
    model = boosting.fit_dictionary(df.withColumn("label", F.col("is_action").cast("double")), boosting.TrainParams())
    assert model.size == 14 + 12_000 + 1
    vectors = {r.session_id: r.vector for r in boosting.vectors(df, model, ["session_id"]).collect()}
    assert len(vectors) == 400 and {len(v.indices) for v in vectors.values()} == {44, 45}
    assert vectors["s5"][0] == 1 and sorted(vectors["s4"].values)[-1] == 1
    hf = spark.createDataFrame([("s0", "brand", "kia", 1.0)], "session_id string, block string, feature_key string, rate double")
    run = boosting.train(df, hf, boosting.TrainParams(rounds=2, max_depth=1))
    assert run.f1_test == 1
    new = df.limit(1).select(F.lit("new").alias("session_id"), F.lit(None).cast("long").alias("visit_number"), *CATEGORICALS,
                             F.create_map(F.lit("brand__kia"), F.lit(1.0), F.lit("car__unknown"), F.lit(1.0)).alias("features"))
    assert [tuple(r) for r in boosting.score(run.model, new).collect()] == [("new", 1)]


def test_trees_lose_as_much_as_mllib_and_skip_zeros(spark):
    """Labels follow two of 60 keys with some noise; all made up."""
    rows = []
    for i in range(500):
        cells = {0: float(i % 7), 1 + i % 59: 0.5 + i % 2}
        label = float((i % 7 > 4) != (i % 11 == 0) or i % 59 == 3)
        rows.append((f"s{i}", label, 3.0 if label else 1.0, Vectors.sparse(60, cells)))
    df = spark.createDataFrame(rows, T.StructType([
        T.StructField("session_id", T.StringType()), T.StructField("label", T.DoubleType()),
        T.StructField("weight", T.DoubleType()), T.StructField("vector", VectorUDT())]))
    binned = trees.bin_rows(df, 42)
    assert sum(len(block.rows) for block in binned.blocks.collect()) < 2 * 500
    fitted = trees.fit(binned, 3, 15)
    binned.blocks.unpersist()
    mllib = GBTClassifier(featuresCol="vector", weightCol="weight", maxDepth=3, maxIter=15, seed=42).fit(df)
    assert [loss for loss, _ in fitted.by_round(df)] == pytest.approx(mllib.evaluateEachIteration(df), rel=0.02)


def test_keys_encode_alike_whether_broadcast_or_joined(spark):
    df = _planted(spark, 200).withColumn("label", F.col("is_action").cast("double"))
    model = boosting.fit_dictionary(df, boosting.TrainParams())
    found = [sorted((r.session_id, str(r.vector)) for r in boosting.vectors(df, replace(model, frequent=n), ["session_id"]).collect())
             for n in (1, 60, 10**9)]
    assert found[0] == found[1] == found[2]


def test_small_dictionaries_need_no_join(spark):
    df = _planted(spark, 50).withColumn("label", F.col("is_action").cast("double"))
    model = boosting.fit_dictionary(df, boosting.TrainParams())
    with mock.patch.object(boosting, "materialize", lambda rows, schema: rows):
        plan = boosting.vectors(df, model, ["session_id"])._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Generate" not in plan


def test_session_attributes_need_no_page_paths(spark):
    sessions = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, "c")], "row_id long, session_id string")
    sessions = sessions.select("*", *(F.concat(F.lit("v"), "row_id").alias(c) for c in SESSION_COLUMNS if c != "row_id"))
    hits = spark.createDataFrame([("a", "h/cars/all/kia/rio", TARGET_ACTIONS[0]), ("a", "h/", None), ("b", "h/?utm_source=x", "view"),
                                  ("d", "h/", TARGET_ACTIONS[0])], "session_id string, hit_page_path string, event_action string")
    found = features.labelled_attributes(sessions, hits)
    assert "regexp_extract" not in found._jdf.queryExecution().optimizedPlan().toString()
    expected = features.build_features(sessions, hits).drop("features")
    assert sorted(map(str, found.drop("features").collect())) == sorted(map(str, expected.collect()))


def test_wrong_columns_are_named(spark):
    rows = spark.createDataFrame([("s", "1")], "session_id string, visit_number string")
    with pytest.raises(schemas.SchemaError, match="ga_sessions.client_id is missing.*ga_sessions.visit_number is string, not bigint"):
        schemas.check_schema(rows, schemas.SESSION_TABLE, "ga_sessions")


def test_boosting_rounds_seldom_cache_rows_and_gather_a_few_at_a_time(spark, monkeypatch):
    """A label that follows one of 40 keys; all made up."""
    rows = [(f"s{i}", float(i % 7 > 4), 1.0, Vectors.sparse(40, {0: float(i % 7), 1 + i % 39: 1.0})) for i in range(300)]
    binned = trees.bin_rows(spark.createDataFrame(rows, T.StructType([
        T.StructField("session_id", T.StringType()), T.StructField("label", T.DoubleType()),
        T.StructField("weight", T.DoubleType()), T.StructField("vector", VectorUDT())])), 42)
    block = binned.blocks.first()
    at_once = trees._histogram(binned.bins, block, [], True)
    monkeypatch.setattr(trees, "GATHERED", 10)
    assert (trees._histogram(binned.bins, block, [], True) == at_once).all()
    cached, persist = [], RDD.persist
    monkeypatch.setattr(RDD, "persist", lambda self, *level: cached.append(self) or persist(self, *level))
    assert trees.fit(binned, 2, 12).getNumTrees == 12
    assert len(cached) == 2
    binned.blocks.unpersist()

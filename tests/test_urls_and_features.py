"""Row-local URL parsing and the feature blocks on small hand-built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickpath.config import CATEGORICALS
from clickpath.functions import extract_brand, extract_query_keys, extract_utm_medium, extract_utm_source
from clickpath.functions import extract_vehicle, flag_action
from clickpath.operators import features, hits
from clickpath.plans import model as model_jobs
from clickpath.schemas import FEATURE_LIST

VEHICLE_CASES = [
    ("h/cars/all/skoda/rapid/bf24b977?x=1", "skoda/rapid"),
    ("h/cars/all/mercedes-benz/c-klasse/1597c543", "mercedes-benz/c-klasse"),
    ("h/cars/d5e0d28d", None),
    ("h/", None),
    ("h/cars/all/kia", None),
    ("h/cars/all/mercedes-benz", "mercedes-benz"),
    ("h/cars/all/audi/a6-allroad/77aa", "audi/a6-"),
    ("h/cars/all/a/b/c/d", "a/bc/d"),
    ("h/cars/all/лада/веста/1f", "лада/веста"),
    ("h/cars/all/вектор/to/x", "вектор/to"),
    ("h/?n=/cars/all/kia/rio", None),
    (None, None),
]

SOURCE_CASES = [
    ("h/?utm_source_initial=google&utm_medium_initial=cpc", "google", "cpc"),
    ("h/?a=1&utm_source=vk", "vk", None),
    ("h/?utm_source=&utm_source_initial=vk", None, None),
    ("h/?utm_source=a&utm_source_initial=b", "a", None),
    ("h/?utm_source=a%20b|c#top", "a%20b|c#top", None),
    ("h/?city=18#m&utm_source=fb", "fb", None),
    ("h/?a=1?utm_source=vk", None, None),
    ("h/?UTM_SOURCE=vk", None, None),
    ("h/?xutm_source=vk", None, None),
    ("h/", None, None),
    (None, None, None),
]


def test_vehicle_and_brand(spark):
    df = spark.createDataFrame([(u, v) for u, v in VEHICLE_CASES], "u string, want string")
    got = df.select("want", extract_vehicle("u").alias("v"), extract_brand(extract_vehicle("u")).alias("b")).collect()
    for r in got:
        assert r["v"] == r["want"]
        assert r["b"] == (r["want"].split("/")[0] if r["want"] else None)


def test_utm_source_and_medium(spark):
    df = spark.createDataFrame(SOURCE_CASES, "u string, s string, m string")
    for r in df.select("s", "m", extract_utm_source("u").alias("gs"), extract_utm_medium("u").alias("gm")).collect():
        assert (r["gs"], r["gm"]) == (r["s"], r["m"])


def test_query_keys(spark):
    rows = [("h/?utm_source=a&city=1&utm_source=b", ["utm_source=", "city=", "utm_source="]),
            ("h/?a=1", []), ("h/", None), ("h/?Ключ=1&x_y=2", ["Ключ=", "x_y="])]
    df = spark.createDataFrame(rows, "u string, want array<string>")
    for r in df.select("want", extract_query_keys("u").alias("k")).collect():
        assert r["k"] == r["want"]


def test_flag_action_exact(spark):
    # Near misses in case, spacing and suffix are made up for the test.
    rows = [("sub_submit_success", 1), ("SUB_SUBMIT_SUCCESS", 0), ("sub_submit_success ", 0),
            ("sub_car_claim_click", 1), ("sub_car_claim_click_v2", 0), (None, 0)]
    df = spark.createDataFrame(rows, "a string, want int")
    for r in df.select("want", flag_action("a").alias("f")).collect():
        assert r["f"] == r["want"]


def _golden_tables(spark):
    """Sessions s1-s5 (s5 without hits) and hits of s1-s4 and s9 (no session row)."""
    hits = [
        ("s1", "google", "skoda/rapid", 1), ("s1", "google", "skoda/rapid", 0),
        ("s1", "google_poisk", "skoda/octavia", 1), ("s2", "yandex", "kia/rio", 1),
        ("s2", "yandex_poisk", "kia/rio", 1), ("s3", "outlook", None, 1), ("s3", "vk", None, 1),
        ("s4", None, "skoda/rapid", 0), ("s4", "bing", None, 0), ("s9", "outlook", None, 1),
        ("s9", "vk", None, 1),
    ]
    rows = []
    for i, (sid, src, veh, flag) in enumerate(hits):
        path = "h/" + (f"cars/all/{veh}/ab12" if veh else "x")
        if src:
            path += f"?utm_source={src}"
        action = "sub_submit_success" if flag else "page_view"
        rows.append((i, sid, path, action))
    h = spark.createDataFrame(rows, "row_id long, session_id string, hit_page_path string, event_action string")
    h = h.withColumn("batch_date", F.lit("2023-10-01").cast("date"))
    sess = spark.createDataFrame(
        [(i, f"s{i}", "c", None, "00:00:00", 1) for i in range(1, 6)],
        "row_id long, session_id string, client_id string, visit_date date, visit_time string, visit_number long",
    )
    for c in features.CATEGORICALS:
        sess = sess.withColumn(c, F.lit(None).cast("string"))
    sess = sess.withColumn("batch_date", F.lit("2023-10-01").cast("date"))
    return sess, h


def test_golden_feature_table(spark):
    sess, hits = _golden_tables(spark)
    built = {r["session_id"]: r for r in features.build_features(sess, hits).collect()}
    assert set(built) == {"s1", "s2", "s3", "s4", "s5"}
    want = {
        "s1": (1, {"src__google": 1.5, "car__skoda/rapid": 0.5, "car__skoda/octavia": 1.0, "brand__skoda": 2 / 3}),
        "s2": (1, {"car__kia/rio": 1.0, "brand__kia": 1.0}),
        "s3": (1, {"src__outlook": 1.0}),
        "s4": (0, {"car__skoda/rapid": 0.0, "brand__skoda": 0.0}),
        "s5": (None, {}),
    }
    for sid, (label, feats) in want.items():
        assert built[sid]["is_action"] == label
        got = built[sid]["features"]
        assert set(got) == set(feats), (sid, got)
        for k, v in feats.items():
            assert got[k] == pytest.approx(v)
    assert built["s1"]["utm_source"] == "(none)"


def test_blocks_are_bounded_and_leak(spark):
    sess, hits = _golden_tables(spark)
    hf, labels = features.hit_features_and_labels(hits)
    joined = hf.join(labels, "session_id").collect()
    for r in joined:
        upper = 3.0 if r["block"] == "source" else 1.0
        assert 0.0 <= r["rate"] <= upper
        if r["rate"] > 0:
            assert r["is_action"] == 1


def test_results_survive_repartitioning(spark):
    sess, hits = _golden_tables(spark)
    a = sorted(map(tuple, features.build_features(sess, hits).select("session_id", "is_action").collect()))
    b = sorted(map(tuple, features.build_features(sess.repartition(3), hits.repartition(5)).select("session_id", "is_action").collect()))
    assert a == b


def test_plan_has_no_python_or_cartesian(spark):
    sess, hits = _golden_tables(spark)
    plan = features.build_features(sess, hits)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_features_that_share_a_name_get_columns_of_their_own(spark, tmp_path):
    listed = spark.createDataFrame(
        [("last", 14, "src__google", "source", "google"), ("last", 15, "src__google_2", "source", "google 2"), ("last", 16, "src__google", "source", "Google")],
        FEATURE_LIST)
    built = spark.createDataFrame([("s", 1, 3, {"src__google": 0.25, "src__Google": 0.5})],
                                  "session_id string, is_action int, visit_number long, features map<string,double>")
    built = built.select("*", *(F.lit("x").alias(c) for c in CATEGORICALS))
    written = model_jobs.write_wide_features(spark, built, listed, str(tmp_path / "wide"))
    assert [r.rates for r in written.collect()] == [[0.25, 0.0, 0.5]]
    assert spark.read.parquet(str(tmp_path / "wide")).columns[-3:] == ["src__google", "src__google_2", "src__google_3"]


def test_a_page_path_is_searched_for_vehicles_once(spark):
    pages = spark.createDataFrame([("s", "host/cars/all/skoda/rapid?utm_source=a", None), ("s", "host/cars", None), ("s", None, None)],
                                  "session_id string, hit_page_path string, event_action string")
    found = hits.enrich_hits(pages).select("vehicle", "brand")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1
    assert [tuple(r) for r in found.collect()] == [("skoda/rapid", "skoda"), (None, None), (None, None)]

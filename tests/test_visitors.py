"""Laws of the visitor jobs on small tables; all visitors and hits are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickpath.modeling import boosting
from clickpath.operators import drift, reports, visitors
from clickpath.plans import forecast
from clickpath.plans.visitors import expire_visitors
from clickpath.schemas import FEATURE_LIST, HIT_TABLE, PREDICTION_LOG, SESSION_TABLE

from sql_rows import sf_dir

DAY = dt.date(2023, 6, 1)


def visits(spark, *rows):
    """Session rows from ``(client_id, session_id, days after DAY)``."""
    return spark.createDataFrame([
        {"row_id": i, "client_id": c, "session_id": s, "visit_date": DAY + dt.timedelta(d), "visit_time": "10:00:00", "visit_number": 1,
         "batch_date": DAY + dt.timedelta(d)} for i, (c, s, d) in enumerate(rows)], SESSION_TABLE)


def hits(spark, *rows):
    """Hit rows from ``(session_id, event_action, days after DAY)`` and perhaps a page."""
    return spark.createDataFrame([
        {"row_id": i, "session_id": s, "event_action": a, "hit_date": DAY + dt.timedelta(d), "batch_date": DAY + dt.timedelta(d),
         "hit_number": i, "hit_page_path": page[0] if page else "site/"} for i, (s, a, d, *page) in enumerate(rows)], HIT_TABLE)


def test_cut_ids_get_the_one_id_that_continues_them(spark):
    names = ["77.1681", "77.16815523", "8.12", "8.123", "8.124", "8.1", "77", "7", "9.5", "9.5", "", "8.1245"]
    linked = visitors.link_visitors(visits(spark, *((n, "s", 0) for n in names)))
    found = {r.client_id: (r.visitor_id, r.n_matches) for r in linked.collect()}
    assert found == {"77.1681": ("77.16815523", 1), "77.16815523": ("77.16815523", 1), "77": ("77.16815523", 1), "7": ("7", 1),
                     "8.12": ("8.12", 2), "8.1": ("8.1", 2), "8.123": ("8.123", 1), "8.124": ("8.1245", 1), "8.1245": ("8.1245", 1),
                     "9.5": ("9.5", 1), "": ("", 1)}
    again = visitors.link_visitors(linked.select(F.col("visitor_id").alias("client_id")))
    assert all(r.client_id == r.visitor_id for r in again.collect() if found[r.client_id][1] == 1)


def test_a_claim_sent_later_under_a_cut_id_is_not_abandoned(spark):
    sessions = visits(spark, ("1.234", "a", 0), ("1.23", "b", 3), ("2.5", "c", 0), ("2.5", "d", 2), ("3.5", "e", 1))
    seen = hits(spark, ("a", visitors.OPEN_CLAIM, 0), ("b", "sub_submit_success", 3), ("c", "sub_submit_success", 0),
                ("d", visitors.OPEN_CLAIM, 2), ("c", "view", 0, "site/cars/all/kia/rio/1"), ("e", "view", 1))
    assert [tuple(r) for r in visitors.abandoned_claims(sessions, seen).collect()] == [("2.5", DAY + dt.timedelta(2), 1, "kia/rio")]


def test_expiry_removes_a_visitor_everywhere_and_nothing_twice(spark, tmp_path):
    root, first, second = (str(tmp_path / name) for name in ("given", "first", "second"))
    # The old visitor's session 'shared' is also named by a row of a visitor who stays.
    visits(spark, ("1.1", "old", 0), ("1.1", "shared", 1), ("2.2", "shared", 40), ("2.2", "new", 41), ("1.1", "old", 0)).write.parquet(f"{root}/ga_sessions.parquet")
    hits(spark, ("old", "view", 0), ("shared", "view", 1), ("new", "view", 41), ("unknown", "view", 0)).write.parquet(f"{root}/ga_hits.parquet")
    spark.createDataFrame([(i, s, 0, dt.datetime(2023, 8, 1)) for i, s in enumerate(("old", "old", "new"))], PREDICTION_LOG).write.parquet(
        f"{root}/prediction_log.parquet")
    before = dt.date(2023, 7, 1)
    counts = {tuple(r) for r in expire_visitors(spark, root, first, before).collect()}
    assert counts == {("ga_sessions", 2, 3), ("ga_hits", 3, 1), ("prediction_log", 1, 2)}
    assert {r.session_id for r in spark.read.parquet(f"{first}/ga_hits.parquet").collect()} == {"shared", "new", "unknown"}
    assert {r.n_removed for r in expire_visitors(spark, first, second, before).collect()} == {0}


def test_tracking_alerts_on_a_new_action_and_a_spike_only(spark):
    steady = [("s", "view", d) for d in range(40) for _ in range(3 + d % 2)]
    watched = reports.watch_tracking(hits(spark, *steady, *[("s", "view", 35)] * 9, ("s", "added", 33)))
    rows = {(r.event_action, (r.hit_date - DAY).days): r for r in watched.collect()}
    assert {key for key, r in rows.items() if r.is_alert} == {("view", 35), ("added", 33)}
    assert min(d for _, d in rows) == 28 and rows["added", 39].n_hits == 0 and rows["added", 39].expected_hits == pytest.approx(1 / 28)


def test_no_visitor_is_offered_a_vehicle_seen_before(spark):
    page = "site/cars/all/{}/1".format
    seen = [("a", "kia/rio"), ("a", "vw/polo"), ("b", "kia/rio"), ("b", "vw/polo"), ("b", "bmw/x1"), ("c", "kia/rio"), ("d", "bmw/x1")]
    sessions = visits(spark, *((f"{i}.0", s, 0) for i, s in enumerate("abcd")), ("2.0", "e", 1))
    offers = visitors.recommend_vehicles(sessions, hits(spark, *((s, "view", 0, page(v)) for s, v in seen)))
    assert {(r.visitor_id, r.rank, r.vehicle, round(r.score, 4)) for r in offers.collect()} == {
        ("0.0", 1, "bmw/x1", 0.5833), ("2.0", 1, "vw/polo", 0.6667), ("2.0", 2, "bmw/x1", 0.25),
        ("3.0", 1, "vw/polo", 0.3333), ("3.0", 2, "kia/rio", 0.25)}


def test_drift_of_a_batch_without_training_data(spark):
    listed = spark.createDataFrame([("m", 0, "visit_number", "session", "visit_number"), ("m", 1, "car__kia_rio", "vehicle", "kia/rio"),
                                    ("m", 2, "geo_city", "session", "geo_city")], FEATURE_LIST)
    report = drift.model_drift_report(visits(spark, ("1.1", "a", 0)), hits(spark, ("a", "view", 0)), listed, DAY)
    assert {r.feature_index: (r.train_mean, r.new_mean) for r in report.collect()} == {0: (None, 1.0), 1: (None, 0.0), 2: (None, None)}


def test_only_a_better_model_goes_live(spark, tmp_path):
    tables = [spark.read.parquet(f"{sf_dir('sf0.001')}/{name}.parquet") for name in ("ga_sessions", "ga_hits")]
    folder = str(tmp_path / "models")
    trials = forecast.promote_retrained(spark, *tables, folder, params=boosting.TrainParams(rounds=3)).collect()
    assert [r.month for r in trials] == list(forecast.TRIAL_MONTHS) and all(r.promoted == (r.f1_candidate > r.f1_live) for r in trials)
    assert all(a.n_train + a.n_scored == b.n_train for a, b in zip(trials, trials[1:]))
    won = [str(r.month) for r in trials if r.promoted]
    assert boosting.load_model(spark, folder, forecast.MODEL_NAME)[2]["trained_before"] == (won or [str(forecast.FIRST_LIVE_DAY)])[-1]

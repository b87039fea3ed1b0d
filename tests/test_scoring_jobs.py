"""The scoring jobs end to end, with a small model; all deliveries and exports are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clickpath.modeling import boosting
from clickpath.operators import features
from clickpath.plans import forecast, landing, model
from clickpath.schemas import HIT_TABLE, SESSION_TABLE
from clickpath.sources import prediction_log

from sql_rows import sf_dir

CAR = "site.ru/cars/all/kia/rio/ab?utm_source=google"
AS_OF = dt.datetime(2023, 11, 1, 6)
DAYS = [f"2023-10-0{i}" for i in range(1, 6)]


def fresh() -> str:
    return tempfile.mkdtemp(prefix="clickpath-scoring-")


@pytest.fixture(scope="module")
def model_folder(spark) -> str:
    """A model of three rounds: sessions that convert do so on a card of one vehicle."""
    rows = [(f"s{i}", 1, i % 3 == 0) for i in range(90)]
    built = spark.createDataFrame(rows, "session_id string, visit_number long, hot boolean").select(
        "session_id", "visit_number", *[F.lit("(none)").alias(c) for c in features.SESSION_COLUMNS_OUT[1:]],
        F.col("hot").cast("int").alias("is_action"), F.create_map(F.lit("car__kia/rio"), F.col("hot").cast("double")).alias("features"))
    hf = spark.createDataFrame([("s0", "vehicle", "kia/rio", 1.0)], "session_id string, block string, feature_key string, rate double")
    run, folder = boosting.train(built, hf, boosting.TrainParams(rounds=3)), fresh()
    boosting.save_model(spark, run, folder)
    return folder


def hits(*sessions: tuple[str, str]) -> list[dict]:
    return [{"session_id": s, "hit_page_path": CAR, "event_action": action} for s, action in sessions]


@pytest.fixture(scope="module")
def deliveries(spark):
    """An ordinary day, an empty one, a broken hits file, one sent again whole, and one without hits; session "a" is on two days."""
    def named(kind: str, day: str, records: list | None, hour: int = 1) -> tuple:
        content = json.dumps({day: records}) if records is not None else '{"' + day + '": [{"session_'
        return f"in/f1/ga_{kind}_new_{day}.json", dt.datetime(2023, 10, 9, hour), content

    buy, look = "sub_call_number_click", "view"
    rows = [named("sessions", DAYS[0], [{"session_id": "a"}, {"session_id": "b"}]), named("hits", DAYS[0], hits(("a", buy), ("b", look))),
            named("sessions", DAYS[1], []), named("hits", DAYS[1], []),
            named("sessions", DAYS[2], [{"session_id": "x"}]), named("hits", DAYS[2], None),
            named("sessions", DAYS[3], [{"session_id": "a"}, {"session_id": "c"}]), named("hits", DAYS[3], None),
            named("hits", DAYS[3], hits(("a", look), ("c", buy)), 2), named("sessions", DAYS[4], [{"session_id": "y"}])]
    return spark.createDataFrame(rows, "path string, arrived_at timestamp, content string")


EXPECTED = [{"a": 1, "b": 0}, {}, {}, {"a": 0, "c": 1}, {}]


def written(folder: str) -> list[dict]:
    return [json.loads(open(os.path.join(folder, "in/f1", f"prediction_new_{day}.json"), encoding="utf-8").read()) for day in DAYS]


def test_days_are_scored_into_json(spark, model_folder, deliveries):
    out = fresh()
    rows = landing.score_daily_json_to_json(spark, deliveries, model_folder, out).orderBy("batch_date").collect()
    assert [json.loads(r.result) for r in rows] == EXPECTED == written(out)


def test_days_are_scored_into_the_log_once_each(spark, model_folder, deliveries):
    location = fresh() + "/log"
    log = landing.score_daily_json_to_log(spark, deliveries, model_folder, "scored_days", location, AS_OF)
    assert sorted((r.session_id, r.prediction) for r in log.collect()) == [("a", 0), ("a", 1), ("b", 0), ("c", 1)]
    assert sorted(r.id for r in log.collect()) == [1, 2, 3, 4] and {r.date_time for r in log.collect()} == {AS_OF}
    spark.sql("DROP TABLE scored_days")


def test_stopped_scoring_continues_with_missing_days(spark, model_folder, deliveries):
    out = fresh()
    landing.score_daily_json_to_json(spark, deliveries.where(F.col("path").contains(DAYS[0])), model_folder, out)
    first = os.path.join(out, "in/f1", f"prediction_new_{DAYS[0]}.json")
    kept = os.stat(first).st_mtime_ns
    with open(os.path.join(out, "in/f1", f"prediction_new_{DAYS[3]}.json"), "w", encoding="utf-8") as cut_off:
        cut_off.write('{"a": 0, "c')
    rows = landing.resume_daily_scoring(spark, deliveries, model_folder, out).orderBy("batch_date").collect()
    assert [json.loads(r.result) for r in rows] == EXPECTED == written(out)
    assert os.stat(first).st_mtime_ns == kept


def test_staged_tables_hold_the_same_features(spark):
    tables = [spark.read.parquet(f"{sf_dir()}/{name}.parquet") for name in ("ga_sessions", "ga_hits")]
    base = fresh()
    staged = landing.stage_feature_tables(spark, *tables, base)
    key = lambda df: sorted(str(r) for r in df.select(*sorted(df.columns)).collect())
    assert key(staged) == key(features.build_features(*tables)) and sorted(os.listdir(base)) == ["features", "hit_features", "session_label"]


def test_a_session_scored_alone_keeps_its_prediction(spark):
    """With batch pruning, a source seen in one session only would be dropped."""
    urls = {"a": "site.ru/?utm_source=rare", "b": "site.ru/?utm_source=google_poisk", "c": "site.ru/?utm_source=other"}
    rows = [(s, {f"src__{name}": 1.0}) for s, name in [*((f"r{i}", "rare") for i in range(30)), *((f"g{i}", "google") for i in range(30))]]
    rows += [(f"n{i}", {"src__other": 0.0}) for i in range(60)]
    built = spark.createDataFrame(rows, "session_id string, features map<string,double>").select(
        "*", F.lit(1).cast("long").alias("visit_number"), *[F.lit("(none)").alias(c) for c in features.SESSION_COLUMNS_OUT[1:]],
        F.when(F.col("session_id").startswith("n"), 0).otherwise(1).alias("is_action"))
    hf = spark.createDataFrame([("r0", "source", "rare", 1.0)], "session_id string, block string, feature_key string, rate double")
    folder = fresh()
    boosting.save_model(spark, boosting.train(built, hf, boosting.TrainParams(rounds=5)), folder)
    sessions = spark.createDataFrame([{"session_id": s} for s in urls], SESSION_TABLE)
    seen = spark.createDataFrame([{"session_id": s, "hit_page_path": u, "event_action": "sub_call_number_click" if s != "c" else None}
                                  for s, u in urls.items()], HIT_TABLE)
    scored = lambda ids, prune: {r.session_id: r.prediction for r in model.predict_sessions(
        spark, sessions.where(F.col("session_id").isin(ids)), seen.where(F.col("session_id").isin(ids)), folder, prune_sources=prune).collect()}
    together = scored(list(urls), False)
    assert together == {"a": 1, "b": 1, "c": 0} and scored(["a"], False) == {"a": 1} and scored(["b"], False) == {"b": 1}
    assert scored(["a"], True) == {"a": 0}


def test_forecast_sees_earlier_visits_only(spark):
    day = lambda n: dt.date(2023, 8, 1) + dt.timedelta(days=n)
    visits = [{"session_id": f"{c}-{n}", "client_id": f"c{c}", "visit_date": day(n), "row_id": 100 * c + n, "visit_number": n} for c in range(40) for n in (1, 1 + c % 3, 40)]
    converted = {f"{c}-{n}" for c in range(0, 40, 2) for n in (1, 40)}
    seen = lambda late: [{"session_id": v["session_id"], "event_action": "sub_call_number_click" if (v["session_id"] in converted) != (
        late and v["visit_date"] == day(40)) else None} for v in visits]
    sessions = spark.createDataFrame(visits, SESSION_TABLE)
    params = boosting.TrainParams(rounds=3)
    runs = []
    for late in (False, True):
        folder = fresh()
        rows, f1 = forecast.forecast_conversions(spark, sessions, spark.createDataFrame(seen(late), HIT_TABLE), folder, params=params)
        runs.append({r.session_id: r for r in rows.collect()})
        assert boosting.load_model(spark, folder, forecast.MODEL_NAME)[2]["f1_scored"] == f1
    plain, changed = runs
    assert set(plain) == {f"{c}-40" for c in range(40)}
    for name, row in plain.items():
        client = int(name.split("-")[0])
        assert (row.n_earlier_visits, row.n_earlier_conversions, row.is_action) == (1 + (client % 3 > 0), int(client % 2 == 0), int(client % 2 == 0))
        assert changed[name].is_action == 1 - row.is_action and 0 <= row.probability <= 1
        assert (changed[name].prediction, changed[name].probability) == (row.prediction, row.probability)

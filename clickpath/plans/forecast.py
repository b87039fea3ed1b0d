"""Forecast of a visit's conversion at its start, from its attributes and the visitor's earlier visits.

Rates of the visit's own hits would give its label away, so no hit of a scored visit is an input.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath import runtime
from clickpath.config import DEFAULTS, Settings
from clickpath.modeling import boosting
from clickpath.operators.reports import attach_labels_to_sessions
from clickpath.operators.sessions import dedupe_sessions, fill_categoricals
from clickpath.plans.model import checked_tables
from clickpath.schemas import FEATURE_LIST

COUNTS = ("n_earlier_visits", "n_earlier_conversions")
FIRST_SCORED_DAY = dt.date(2023, 9, 1)
FIRST_LIVE_DAY = dt.date(2023, 6, 1)
TRIAL_MONTHS = (dt.date(2023, 7, 1), dt.date(2023, 8, 1), dt.date(2023, 9, 1))
MODEL_NAME = "forecast"


def with_earlier_visits(visits: DataFrame) -> DataFrame:
    """Adds how many visits the same visitor made on earlier days, and how many of those converted.

    Visits are counted per visitor and day first, so a visitor's running sums have one row per day.
    """
    days = visits.groupBy("client_id", "visit_date").agg(
        F.count("*").alias("n"), F.count(F.when(F.col("is_action") == 1, 1)).alias("n_converted"))
    earlier = Window.partitionBy("client_id").orderBy("visit_date").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("client_id", "visit_date", *(
        F.coalesce(F.sum(column).over(earlier), F.lit(0)).alias(name) for column, name in zip(("n", "n_converted"), COUNTS)))
    return visits.join(before, ["client_id", "visit_date"])


def visit_rows(sessions: DataFrame, hits: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Every visit with its label and what is known of it at its start."""
    visits = fill_categoricals(dedupe_sessions(sessions), settings).join(attach_labels_to_sessions(sessions, hits, settings), "session_id")
    counts = F.create_map(*(x for name in COUNTS for x in (F.lit(name), F.col(name).cast("double"))))
    return runtime.materialize(with_earlier_visits(visits).withColumn("features", counts).select(
        "session_id", "visit_date", "visit_number", *settings.categoricals, *COUNTS, "is_action", "features"))


def _fit(rows: DataFrame, before: dt.date, params: boosting.TrainParams, settings: Settings) -> boosting.ConversionModel:
    """A model of the labelled visits before a day."""
    known = rows.where((F.col("visit_date") < F.lit(before)) & F.col("is_action").isNotNull())
    return boosting.fit_on_all(known.withColumn("label", F.col("is_action").cast("double")), params, params.rounds, settings)


def _save(spark: SparkSession, model: boosting.ConversionModel, scores: dict, folder: str, settings: Settings) -> None:
    names = ("visit_number", *settings.categoricals, *COUNTS)
    listed = spark.createDataFrame([(MODEL_NAME, i, n, "history" if n in COUNTS else "session", n) for i, n in enumerate(names)], FEATURE_LIST)
    boosting.write_model(spark, model, listed, scores, folder, MODEL_NAME)


def forecast_conversions(spark: SparkSession, sessions: DataFrame, hits: DataFrame, model_folder: str,
                         first_scored_day: dt.date = FIRST_SCORED_DAY, params: boosting.TrainParams = boosting.TrainParams(),
                         settings: Settings = DEFAULTS) -> tuple[DataFrame, float]:
    """(forecasts, F1): trains on labelled visits before ``first_scored_day`` and scores all others.

    The model is saved under ``model_folder``; F1 is that of the scored visits that have a label.
    """
    rows = visit_rows(sessions, hits, settings)
    model = _fit(rows, first_scored_day, params, settings)
    scored = rows.where(F.col("visit_date") >= F.lit(first_scored_day))
    forecasts = runtime.materialize(
        scored.select("session_id", *COUNTS, "is_action").join(boosting.score(model, scored, with_probability=True), "session_id"))
    f1 = boosting.f1(forecasts.where("is_action is not null").withColumn("label", F.col("is_action")))
    _save(spark, model, {"f1_scored": f1, "rounds": params.rounds}, model_folder, settings)
    return forecasts, f1


def promote_retrained(spark: SparkSession, sessions: DataFrame, hits: DataFrame, model_folder: str,
                      first_live_day: dt.date = FIRST_LIVE_DAY, trials: Sequence[dt.date] = TRIAL_MONTHS,
                      params: boosting.TrainParams = boosting.TrainParams(), settings: Settings = DEFAULTS) -> DataFrame:
    """Retrains the model before each trial month and keeps the better of both; one row per trial.

    The first live model knows visits before ``first_live_day``, each candidate all before its month. Both
    predict the month's labelled visits, and only a higher F1 replaces the live model saved under ``model_folder``.
    """
    rows = visit_rows(sessions, hits, settings)
    outcomes = []
    with ThreadPoolExecutor(max_workers=2) as pool:
        # No model depends on the outcome of a trial, so two are fitted at a time.
        models = pool.map(lambda before: _fit(rows, before, params, settings), (first_live_day, *trials))
        live = next(models)
        _save(spark, live, {"trained_before": str(first_live_day), "rounds": params.rounds}, model_folder, settings)
        for month, candidate in zip(trials, models):
            labelled = rows.where("is_action is not null").withColumn("label", F.col("is_action"))
            n_train = labelled.where(F.col("visit_date") < F.lit(month)).count()
            visits = labelled.where(F.trunc("visit_date", "month") == F.lit(month))
            f1_live, f1_candidate = (
                boosting.f1(visits.select("session_id", "label").join(boosting.score(model, visits), "session_id")) for model in (live, candidate))
            promoted = f1_candidate > f1_live
            if promoted:
                live = candidate
                _save(spark, live, {"trained_before": str(month), "f1_trial": f1_candidate, "rounds": params.rounds}, model_folder, settings)
            outcomes.append((month, n_train, visits.count(), f1_live, f1_candidate, promoted))
    return spark.createDataFrame(outcomes, "month date, n_train long, n_scored long, f1_live double, f1_candidate double, promoted boolean")


def forecast_conversions_job(spark: SparkSession, root: str) -> DataFrame:
    return forecast_conversions(spark, *checked_tables(spark, root), runtime.run_folder(spark, "models"))[0]


def promote_retrained_model_job(spark: SparkSession, root: str) -> DataFrame:
    return promote_retrained(spark, *checked_tables(spark, root), runtime.run_folder(spark, "models"))

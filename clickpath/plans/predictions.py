"""Jobs over the prediction log: current state, reruns, flips, runs, coverage and logged F1."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath import runtime
from clickpath.operators import features, predictions
from clickpath.operators.hits import enrich_hits, session_label
from clickpath.sources import landing, outputs
from clickpath.sources.tables import Tables


def _labels(t: Tables) -> DataFrame:
    return session_label(enrich_hits(t.ga_hits, keep=["session_id"]))


def latest_prediction_per_session_job(spark: SparkSession, root: str) -> DataFrame:
    return predictions.latest_prediction_per_session(Tables(spark, root).prediction_log)


def prediction_flip_report_job(spark: SparkSession, root: str) -> DataFrame:
    return predictions.prediction_flip_report(Tables(spark, root).prediction_log)


def prediction_runs_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return predictions.prediction_runs_summary(Tables(spark, root).prediction_log)


def unscored_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return predictions.unscored_sessions(t.ga_sessions, t.prediction_log)


def logged_prediction_f1_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return predictions.logged_prediction_f1_by_month(t.prediction_log, _labels(t))


def f1_scores_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return predictions.f1_scores(predictions.latest_by_id(t.prediction_log), _labels(t))


def write_predictions_csv_job(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Writes the current prediction of each session as CSV (replacing the path) and reads it back."""
    target = path or runtime.run_folder(spark, "predictions_csv")
    current = predictions.latest_by_id(Tables(spark, root).prediction_log)
    outputs.write_predictions_csv(current, target)
    return outputs.read_predictions_csv(spark, target)


def write_predictions_json_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One ``prediction_new_<date>.json`` per day of the log and of the delivered batches."""
    t = Tables(spark, root)
    log = t.prediction_log
    best = F.max(F.struct("id", "prediction", "date_time")).alias("b")
    current = log.groupBy("session_id").agg(best).select(
        "session_id", F.col("b.prediction").alias("prediction"),
        predictions.utc_date(F.col("b.date_time")).alias("batch_date"),
    )
    days = current.select("batch_date").unionByName(landing.pair_daily_batches(t.landing_files).select("batch_date"))
    results = outputs.daily_json_objects(current, days, ["batch_date"])
    folder = out_dir or runtime.run_folder(spark, "predictions_json")
    outputs.write_daily_json_files(spark, results, folder, folder + "__staging")
    return results

"""Jobs over daily deliveries: discovery, parsing, per-day scoring into JSON files or the log.

All days are scored in one plan keyed by (feed, batch_date): features, pruning and labels are
computed per day because the day is part of every grouping and join key.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath import runtime
from clickpath.operators import features
from clickpath.plans.model import predict_sessions, saved_model_folder
from clickpath.sources import history, landing, outputs, prediction_log
from clickpath.sources.tables import Tables

DAY = ("feed", "batch_date")


def discover_daily_files_job(spark: SparkSession, root: str) -> DataFrame:
    return landing.discover_daily_files(Tables(spark, root).landing_files)


def read_daily_json_job(spark: SparkSession, root: str) -> DataFrame:
    """Hit records of every valid daily hits file; problem files are written to a report folder."""
    records, problems = landing.parse_daily_files(Tables(spark, root).landing_files, "hits")
    problems.write.mode("overwrite").parquet(runtime.run_folder(spark, "landing_problems"))
    return records


def pair_daily_batches_job(spark: SparkSession, root: str) -> DataFrame:
    return landing.pair_daily_batches(Tables(spark, root).landing_files)


def filter_scorable_days_job(spark: SparkSession, root: str) -> DataFrame:
    return landing.filter_scorable_days(Tables(spark, root).landing_files)


def daily_batches(files: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """(sessions, hits, days, problems) of the delivered days, ready for per-day features.

    Records carry no export row id, so one is derived from the record itself: exact repeats get
    the same id and count once, and a re-sent visit resolves deterministically.
    """
    sessions, p1 = landing.parse_daily_files(files, "sessions")
    hits, p2 = landing.parse_daily_files(files, "hits")
    days = landing.filter_scorable_days(files)
    scorable = days.where("scorable").select(*DAY)
    row_id = F.xxhash64(*[F.col(c) for c in sessions.columns])
    sessions = sessions.withColumn("row_id", row_id).join(scorable, list(DAY), "left_semi")
    hits = hits.join(scorable, list(DAY), "left_semi")
    return sessions, hits, days, p1.unionByName(p2)


def score_days(spark: SparkSession, files: DataFrame, model_folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(predictions with feed and batch_date, days, problems) for every scorable delivered day.

    The predictions are written once, as the jobs read them more than once.
    """
    sessions, hits, days, problems = daily_batches(files)
    preds = runtime.materialize(predict_sessions(spark, sessions, hits, model_folder, batch_keys=DAY))
    return preds, days, problems


def score_daily_json_to_json(spark: SparkSession, files: DataFrame, model_folder: str, out_dir: str) -> DataFrame:
    """Writes ``<feed>/prediction_new_<date>.json`` per day ({} when not scorable); returns the rows."""
    preds, days, problems = score_days(spark, files, model_folder)
    results = outputs.daily_json_objects(preds, days, list(DAY))
    outputs.write_daily_json_files(spark, results, out_dir, out_dir.rstrip("/") + "__staging")
    problems.write.mode("overwrite").parquet(out_dir.rstrip("/") + "__problems")
    return results


def score_daily_json_to_json_job(spark: SparkSession, root: str) -> DataFrame:
    out = runtime.run_folder(spark, "daily_predictions")
    return score_daily_json_to_json(spark, Tables(spark, root).landing_files, saved_model_folder(spark, root), out)


def score_daily_json_to_log(spark: SparkSession, files: DataFrame, model_folder: str, log_name: str,
                            log_location: str, as_of) -> DataFrame:
    """Appends one row per session of each scorable day to the log; empty days add nothing."""
    preds, _, problems = score_days(spark, files, model_folder)
    problems.write.mode("overwrite").parquet(log_location.rstrip("/") + "__problems")
    return prediction_log.append_predictions(spark, log_name, log_location, preds, as_of)


def completed_days(spark: SparkSession, out_dir: str) -> DataFrame:
    """Days whose result file exists and holds one complete JSON object: (feed, batch_date, result)."""
    base = out_dir.rstrip("/")
    schema = "feed string, batch_date date, result string"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(base)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema)
    text = (
        spark.read.option("wholetext", "true").option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "prediction_new_*.json").text(base)
        .select("value", F.col("_metadata.file_path").alias("file"))
    )
    tail = r"^.*?" + re.escape(base.split("://")[-1].lstrip("/")) + r"/(.*)/prediction_new_(\d{4}-\d{2}-\d{2})\.json$"
    parsed = text.select(
        F.regexp_extract("file", tail, 1).alias("feed"),
        F.try_to_date(F.regexp_extract("file", tail, 2), "yyyy-MM-dd").alias("batch_date"),
        F.col("value").alias("result"),
    )
    complete = F.from_json("result", "map<string,int>").isNotNull()
    return parsed.where(complete & F.col("batch_date").isNotNull())


def resume_daily_scoring(spark: SparkSession, files: DataFrame, model_folder: str, out_dir: str) -> DataFrame:
    """Scores only days without a complete result in ``out_dir``; returns every day's result.

    A day's file is renamed into place whole, so a complete file is final; a missing or broken
    one (from a run stopped mid-write) is redone. Running again changes nothing.
    """
    days = landing.pair_daily_batches(files).select(*DAY)
    todo = days.join(completed_days(spark, out_dir).select(*DAY), list(DAY), "left_anti")
    if todo.limit(1).count() > 0:
        wanted = landing.discover_daily_files(files).join(todo, list(DAY), "left_semi").select("path", "arrived_at")
        score_daily_json_to_json(spark, files.join(wanted, ["path", "arrived_at"], "left_semi"), model_folder, out_dir)
    return days.join(completed_days(spark, out_dir), list(DAY), "left")


def load_deliveries_job(spark: SparkSession, root: str) -> DataFrame:
    """Loads all deliveries beside the exported tables and summarizes the history they make."""
    t = Tables(spark, root)
    loaded = history.History(t.ga_sessions, t.ga_hits, runtime.run_folder(spark, "history"))
    history.load_deliveries(loaded, t.landing_files)
    return history.history_summary(loaded)


def stage_feature_tables(spark: SparkSession, sessions: DataFrame, hits: DataFrame, run_path: str) -> DataFrame:
    """Persists hit features, labels and the feature table under ``run_path``; returns the read-back table."""
    base = run_path.rstrip("/")
    hf, labels = features.hit_features_and_labels(hits)
    hf.write.mode("overwrite").parquet(f"{base}/hit_features")
    labels.write.mode("overwrite").parquet(f"{base}/session_label")
    staged_hf = spark.read.parquet(f"{base}/hit_features")
    staged_labels = spark.read.parquet(f"{base}/session_label")
    s = features.fill_categoricals(features.dedupe_sessions(sessions))
    joined = s.join(staged_labels, "session_id", "left").join(features.feature_maps(staged_hf), "session_id", "left")
    built = joined.select(
        "session_id", *features.SESSION_COLUMNS_OUT, "is_action",
        F.coalesce("features", features.empty_features()).alias("features"),
    )
    built.write.mode("overwrite").parquet(f"{base}/features")
    return spark.read.parquet(f"{base}/features")


def stage_feature_tables_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stage_feature_tables(spark, t.ga_sessions, t.ga_hits, runtime.run_folder(spark, "staged_features"))

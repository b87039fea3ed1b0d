"""Jobs over sessions and hits together: resolved sessions, labels, feature tables and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath import runtime
from clickpath.operators import features, hits, reports, sessions
from clickpath.sources.tables import Tables


def dedupe_sessions_job(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Resolved sessions; conflicting ids are also written to a quarantine folder of the run."""
    resolved = sessions.dedupe_sessions(Tables(spark, root).ga_sessions)
    target = quarantine_path or runtime.run_folder(spark, "session_conflicts")
    resolved.where(F.col("conflict")).select("session_id", "row_id", "batch_date", "n_rows").write.mode(
        "overwrite"
    ).parquet(target)
    return resolved


def fill_categoricals_job(spark: SparkSession, root: str) -> DataFrame:
    s = Tables(spark, root).ga_sessions
    from clickpath.config import CATEGORICALS

    return sessions.fill_categoricals(s.select("row_id", *CATEGORICALS))


def validate_hits_job(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Problem counts of the hit export; extra copies of duplicated rows go to quarantine."""
    t = Tables(spark, root)
    target = quarantine_path or runtime.run_folder(spark, "hit_duplicates")
    sessions.duplicate_hit_copies(t.ga_hits).write.mode("overwrite").parquet(target)
    return sessions.validate_hits(t.ga_hits, t.ga_sessions)


def attach_label_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.attach_labels_to_sessions(t.ga_sessions, t.ga_hits)


def session_features_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return features.session_features(t.ga_sessions, t.ga_hits)


def build_features_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return features.build_features(t.ga_sessions, t.ga_hits)


def drop_non_features_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return features.drop_non_features(features.session_features(t.ga_sessions, t.ga_hits))


def split_features_label_job(spark: SparkSession, root: str) -> DataFrame:
    """The label side of the feature table; the predictors are not built for it."""
    t = Tables(spark, root)
    _, label = features.split_features_label(reports.attach_labels_to_sessions(t.ga_sessions, t.ga_hits))
    return label


def daily_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Feature tables of every export day at once: each day is its own batch."""
    t = Tables(spark, root)
    daily = features.build_features(t.ga_sessions, t.ga_hits, batch_keys=["batch_date"])
    return daily.select("batch_date", "session_id", "visit_number", "is_action", "features")


def conversion_rate_by_medium_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.conversion_rate_by_medium(t.ga_sessions, t.ga_hits)


def conversion_by_url_source_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.conversion_by_url_source(Tables(spark, root).ga_hits)


def conversion_by_vehicle_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.conversion_by_vehicle(Tables(spark, root).ga_hits)


def daily_conversion_trend_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.daily_conversion_trend(t.ga_sessions, t.ga_hits)


def session_depth_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.session_depth_histogram(Tables(spark, root).ga_hits)


def top_vehicles_per_day_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_vehicles_per_day(Tables(spark, root).ga_hits)


def first_touch_source_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.first_touch_source(Tables(spark, root).ga_hits)


def late_hit_report_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.late_hit_report(Tables(spark, root).ga_hits)


def crawler_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.crawler_sessions(Tables(spark, root).ga_hits)


def session_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.session_funnel(t.ga_sessions, t.ga_hits)


def attribute_conversions_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.attribute_conversions(t.ga_sessions, t.ga_hits)


def similar_vehicles_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.similar_vehicles(Tables(spark, root).ga_hits)


def session_funnel_by_source_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.session_funnel_by_source(Tables(spark, root).ga_hits)


def watch_tracking_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.watch_tracking(Tables(spark, root).ga_hits)

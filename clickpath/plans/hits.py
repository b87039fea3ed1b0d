"""Jobs over the hit export: URL parsing, rate blocks, labels and the feature blocks.

Each job takes a session and the warehouse root holding the tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpath.functions import extract_brand, extract_query_keys, extract_utm_medium, extract_utm_source
from clickpath.functions import extract_vehicle, flag_action
from clickpath.operators import blocks, features, hits, sketches
from clickpath.sources.tables import Tables


def _enriched(spark: SparkSession, root: str, keep=("session_id",)) -> DataFrame:
    return hits.enrich_hits(Tables(spark, root).ga_hits, keep=list(keep))


def extract_vehicle_job(spark: SparkSession, root: str) -> DataFrame:
    h = Tables(spark, root).ga_hits
    return h.select("row_id", "hit_page_path", extract_vehicle("hit_page_path").alias("vehicle"))


def extract_brand_job(spark: SparkSession, root: str) -> DataFrame:
    h = Tables(spark, root).ga_hits
    v = extract_vehicle("hit_page_path")
    return h.select("row_id", v.alias("vehicle"), extract_brand(v).alias("brand"))


def extract_query_keys_job(spark: SparkSession, root: str) -> DataFrame:
    h = Tables(spark, root).ga_hits
    return h.select("row_id", extract_query_keys("hit_page_path").alias("query_keys"))


def extract_utm_source_job(spark: SparkSession, root: str) -> DataFrame:
    h = Tables(spark, root).ga_hits
    return h.select("row_id", extract_utm_source("hit_page_path").alias("url_source"))


def extract_utm_medium_job(spark: SparkSession, root: str) -> DataFrame:
    h = Tables(spark, root).ga_hits
    return h.select("row_id", extract_utm_medium("hit_page_path").alias("url_medium"))


def flag_action_job(spark: SparkSession, root: str) -> DataFrame:
    h = Tables(spark, root).ga_hits
    return h.select("row_id", flag_action("event_action").alias("is_action"))


def enrich_hits_job(spark: SparkSession, root: str) -> DataFrame:
    e = _enriched(spark, root, keep=("row_id", "session_id", "batch_date"))
    return e.select("row_id", "session_id", "batch_date", "vehicle", "brand", "url_source", "url_medium", "is_action")


def distinct_query_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return hits.distinct_query_keys(Tables(spark, root).ga_hits)


def resolve_utm_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return hits.resolve_utm_keys(Tables(spark, root).ga_hits)


def source_action_rates_job(spark: SparkSession, root: str) -> DataFrame:
    return hits.source_action_rates(_enriched(spark, root))


def vehicle_action_rates_job(spark: SparkSession, root: str) -> DataFrame:
    return hits.vehicle_action_rates(_enriched(spark, root))


def brand_action_rates_job(spark: SparkSession, root: str) -> DataFrame:
    return hits.brand_action_rates(_enriched(spark, root))


def session_label_job(spark: SparkSession, root: str) -> DataFrame:
    return hits.session_label(_enriched(spark, root))


def prune_inactive_sources_job(spark: SparkSession, root: str) -> DataFrame:
    return blocks.prune_inactive_sources(hits.source_action_rates(_enriched(spark, root)))


def merge_source_aliases_job(spark: SparkSession, root: str) -> DataFrame:
    b = blocks.prune_inactive_sources(hits.source_action_rates(_enriched(spark, root)))
    return blocks.merge_source_aliases(b)


def prune_rare_sources_job(spark: SparkSession, root: str) -> DataFrame:
    b = blocks.prune_inactive_sources(hits.source_action_rates(_enriched(spark, root)))
    return blocks.prune_rare_sources(blocks.merge_source_aliases(b))


def drop_denied_sources_job(spark: SparkSession, root: str) -> DataFrame:
    return blocks.source_block(_enriched(spark, root))


def hit_features_job(spark: SparkSession, root: str) -> DataFrame:
    hf = features.hit_features(Tables(spark, root).ga_hits)
    return hf


def feature_vocabulary_job(spark: SparkSession, root: str) -> DataFrame:
    hf = features.hit_features(Tables(spark, root).ga_hits)
    return features.feature_vocabulary(hf)


def label_leak_check_job(spark: SparkSession, root: str) -> DataFrame:
    hf, labels = features.hit_features_and_labels(Tables(spark, root).ga_hits)
    return features.label_leak_check(hf, labels)


def vocabulary_drift_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    hf = features.hit_features(t.ga_hits)
    return features.vocabulary_drift(t.model_features, hf)



def approx_distinct_sessions_by_source_job(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_sessions_by_source(Tables(spark, root).ga_hits)


def approx_hit_time_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_hit_time_quantiles(Tables(spark, root).ga_hits)


def approx_top_pages_job(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_top_pages(Tables(spark, root).ga_hits)


def weekly_sessions_by_source_job(spark: SparkSession, root: str) -> DataFrame:
    return sketches.weekly_sessions_by_source(Tables(spark, root).ga_hits)

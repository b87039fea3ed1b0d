"""Jobs that follow visitors over all their visits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clickpath import runtime
from clickpath.operators import visitors
from clickpath.sources.tables import Tables

EXPIRE_BEFORE = dt.date(2023, 7, 1)


def link_visitors_job(spark: SparkSession, root: str) -> DataFrame:
    return visitors.link_visitors(Tables(spark, root).ga_sessions)


def visitor_retention_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return visitors.visitor_retention(t.ga_sessions, t.ga_hits)


def abandoned_claims_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return visitors.abandoned_claims(t.ga_sessions, t.ga_hits)


def recommend_vehicles_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return visitors.recommend_vehicles(t.ga_sessions, t.ga_hits)


def expire_visitors(spark: SparkSession, root: str, target: str, before: dt.date) -> DataFrame:
    """Writes the three tables under ``target`` without visitors last seen before a day; counts rows kept and removed.

    The tables under ``root`` stay as they are until readers move to ``target``, so a run that stopped
    in between is repeated into another folder and gives the same tables.
    """
    t = Tables(spark, root)
    others = {"ga_hits": t.ga_hits, "prediction_log": t.prediction_log}
    sessions, others_kept = visitors.without_expired(t.ga_sessions, others, before)
    counts = []
    for name, kept in {"ga_sessions": sessions, **others_kept}.items():
        path = f"{target.rstrip('/')}/{name}.parquet"
        kept.write.parquet(path)
        n_kept = spark.read.parquet(path).count()
        counts.append((name, n_kept, t.table(name).count() - n_kept))
    return spark.createDataFrame(counts, "table_name string, n_kept long, n_removed long")


def expire_visitors_job(spark: SparkSession, root: str) -> DataFrame:
    return expire_visitors(spark, root, runtime.run_folder(spark, "unexpired"), EXPIRE_BEFORE)

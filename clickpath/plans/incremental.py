"""Incremental feature table: sessions touched by newly exported days are rebuilt and merged.

A session touched on day ``d`` gets the feature row that a build over all rows exported up to ``d``
gives; other rows stay. ``merge_new_days`` brings the table up to date, for one new day or for many.

Only touched sessions are read again. Their own rows are all exported by the day they were last
touched, so only source pruning needs the others: it depends on each source's mass, the sum of its
rates over all sessions, as of that day. A session's rate changes only on days that bring it new
rows, so the masses saved by the merge before, plus the touched sessions' changes summed along the
new days, give every source's mass as of every new day.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath import runtime
from clickpath.config import DEFAULTS, Settings
from clickpath.operators.features import block_prefix, empty_features
from clickpath.operators.hits import enrich_hits
from clickpath.sources import prediction_log
from clickpath.sources.tables import Tables

FEATURE_ROWS = "session_id string, last_batch_date date, is_action int, features map<string, double>"
MASSES = "url_source string, mass double"
MERGES = "through date, masses string"


def last_touch(sessions: DataFrame, hits: DataFrame) -> DataFrame:
    """(session_id, last_batch_date): the latest export day of any of the session's rows."""
    days = sessions.select("session_id", "batch_date").unionByName(hits.select("session_id", "batch_date"))
    return days.groupBy("session_id").agg(F.max("batch_date").alias("last_batch_date"))


def source_masses_by_day(enriched: DataFrame, days: list[dt.date], before: DataFrame) -> DataFrame:
    """(day, url_source, mass): each source's mass over all rows exported up to each of ``days``.

    ``before`` holds the masses ahead of the first day; ``enriched`` needs all rows of the sessions
    that got rows on these days, and no others.
    """
    per_day = (
        enriched.where(F.col("url_source").isNotNull())
        .groupBy("session_id", "url_source", "batch_date")
        .agg(F.sum("is_action").alias("a"), F.count(F.lit(1)).alias("n"))
    )
    # One partition per (session, source) holds at most one row per export day.
    trail = Window.partitionBy("session_id", "url_source").orderBy("batch_date")
    run = trail.rowsBetween(Window.unboundedPreceding, 0)
    rates = per_day.withColumn("rate", (F.sum("a").over(run) / F.sum("n").over(run)).cast("double"))
    changes = (
        rates.withColumn("delta", F.col("rate") - F.lag("rate", 1, 0.0).over(trail))
        .where(F.col("batch_date") >= F.lit(days[0]))
        .select("url_source", F.col("batch_date").alias("day"), "delta")
        .unionByName(before.select("url_source", F.lit(days[0]).alias("day"), F.col("mass").alias("delta")))
        .groupBy("url_source", "day").agg(F.sum("delta").alias("delta"))
    )
    every = F.explode(F.array(*[F.lit(day) for day in days])).alias("day")
    dense = changes.select("url_source").distinct().select("url_source", every).join(
        changes, ["url_source", "day"], "left").fillna({"delta": 0.0})
    # One partition per source holds one row per day.
    upto = Window.partitionBy("url_source").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return dense.select("day", "url_source", F.sum("delta").over(upto).alias("mass"))


def kept_sources_by_day(masses: DataFrame, settings: Settings = DEFAULTS) -> tuple[DataFrame, DataFrame]:
    """(active, kept): sources with mass > 0 per day, and canonical sources kept per day."""
    active = masses.where(F.round("mass", settings.mass_round_digits) > 0).select("day", "url_source", "mass")
    canonical = F.col("url_source")
    for alias, target in settings.source_aliases:
        canonical = F.when(F.col("url_source") == F.lit(alias), F.lit(target)).otherwise(canonical)
    merged = active.groupBy("day", canonical.alias("canonical")).agg(F.sum("mass").alias("mass"))
    kept = merged.where(
        (F.round("mass", settings.mass_round_digits) > F.lit(settings.rare_source_mass))
        & ~F.col("canonical").isin(list(settings.source_denylist))
    ).select("day", "canonical")
    return active.select("day", "url_source"), kept


def features_of_touched(sessions: DataFrame, hits: DataFrame, days: list[dt.date], before: DataFrame,
                        settings: Settings = DEFAULTS) -> tuple[DataFrame, DataFrame]:
    """Feature rows of the sessions touched on ``days``, each as of its last such day, and the new masses.

    ``days`` are all export days after the last merge, in order; ``before`` holds the source masses it left.
    """
    sessions, hits = (rows.where(F.col("batch_date") <= F.lit(days[-1])) for rows in (sessions, hits))
    touch = runtime.materialize(last_touch(sessions, hits).where(F.col("last_batch_date") >= F.lit(days[0])))
    enriched = enrich_hits(hits.join(touch, "session_id", "left_semi"), settings, keep=["session_id", "batch_date"])
    enriched = runtime.materialize(enriched.select("session_id", "batch_date", "url_source", "vehicle", "brand", "is_action"))
    masses = runtime.materialize(source_masses_by_day(enriched, days, before))
    active, kept = kept_sources_by_day(masses, settings)

    rates = enriched.where(F.col("url_source").isNotNull()).groupBy("session_id", "url_source").agg(
        F.avg("is_action").cast("double").alias("rate")
    )
    canonical = F.col("url_source")
    for alias, target in settings.source_aliases:
        canonical = F.when(F.col("url_source") == F.lit(alias), F.lit(target)).otherwise(canonical)
    dated = rates.join(touch, "session_id").withColumnRenamed("last_batch_date", "day")
    live = dated.join(active, ["day", "url_source"], "left_semi")
    merged = live.groupBy("session_id", "day", canonical.alias("canonical")).agg(F.sum("rate").alias("rate"))
    sources = merged.join(kept, ["day", "canonical"], "left_semi").select(
        "session_id", F.lit("source").alias("block"), F.col("canonical").alias("feature_key"), "rate"
    )
    others = []
    for block in ("vehicle", "brand"):
        others.append(
            enriched.where(F.col(block).isNotNull()).groupBy("session_id", block).agg(
                F.avg("is_action").cast("double").alias("rate")
            ).select("session_id", F.lit(block).alias("block"), F.col(block).alias("feature_key"), "rate")
        )
    blocks = sources.unionByName(others[0]).unionByName(others[1])
    entry = F.struct(F.concat(block_prefix("block"), F.col("feature_key")).alias("k"), F.col("rate").alias("v"))
    maps = blocks.groupBy("session_id").agg(F.map_from_entries(F.array_sort(F.collect_list(entry))).alias("features"))
    labels = enriched.groupBy("session_id").agg(F.max("is_action").cast("int").alias("is_action"))
    ids = sessions.select("session_id").distinct()
    out = ids.join(touch, "session_id").join(labels, "session_id", "left").join(maps, "session_id", "left")
    rows = out.select(
        "session_id", "last_batch_date", "is_action", F.coalesce("features", empty_features()).alias("features")
    )
    return rows, masses.where(F.col("day") == F.lit(days[-1])).select("url_source", "mass")


def merge_new_days(spark: SparkSession, table: str, location: str, sessions: DataFrame, hits: DataFrame,
                   settings: Settings = DEFAULTS, days_per_merge: int = 92) -> DataFrame:
    """Merges every export day that the feature table lacks, and returns the table.

    Run it once a day, or over a whole history: progress is saved after every ``days_per_merge`` days.
    A day counts as merged when its entry beside the table is written, which comes last; after a stop,
    the next run merges the unfinished days again, which gives the same rows. A day must be fully
    exported before it is merged.
    """
    features = prediction_log.ensure_predictions_table(spark, table, location, FEATURE_ROWS)
    ledger = f"{location}__merges"
    last = runtime.read_written(spark, ledger, MERGES).orderBy(F.desc("through")).first()
    exported = sessions.select("batch_date").unionByName(hits.select("batch_date")).where("batch_date is not null").distinct()
    days = sorted(row.batch_date for row in exported.collect() if last is None or row.batch_date > last.through)
    before = spark.read.schema(MASSES).parquet(last.masses) if last else spark.createDataFrame([], MASSES)
    for first in range(0, len(days), days_per_merge):
        span = days[first:first + days_per_merge]
        rows, masses = features_of_touched(sessions, hits, span, before, settings)
        features = prediction_log.merge_by_session(spark, table, rows)
        saved = f"{location}__masses/{uuid.uuid4().hex}"
        masses.write.parquet(saved)
        spark.createDataFrame([(span[-1], saved)], MERGES).coalesce(1).write.mode("append").parquet(ledger)
        before = spark.read.schema(MASSES).parquet(saved)
    return features


def incremental_feature_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    """A new feature table after merging every export day."""
    t = Tables(spark, root)
    table = f"session_features_{uuid.uuid4().hex}"
    return merge_new_days(spark, table, runtime.run_folder(spark, "session_features"), t.ga_sessions, t.ga_hits)

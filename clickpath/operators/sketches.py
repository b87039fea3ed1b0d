"""Approximate traffic statistics with small, mergeable summaries.

Distinct sessions use Apache DataSketches HLL sketches (``hll_sketch_agg``): a sketch per day
and source is a few kilobytes, and sketches of many days merge with ``hll_union_agg`` into the
estimate for any wider window without rereading hits. Quantiles use ``percentile_approx``,
whose rank error is 1 / accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.functions import extract_utm_source, url_path


def daily_source_sketches(hits: DataFrame, lg_k: int = 14) -> DataFrame:
    """One HLL sketch of session ids per (hit_date, url_source); null sources skipped."""
    with_source = hits.select("hit_date", "session_id", extract_utm_source("hit_page_path").alias("url_source"))
    return (
        with_source.where(F.col("url_source").isNotNull())
        .groupBy("hit_date", "url_source")
        .agg(F.hll_sketch_agg("session_id", lg_k).alias("sketch"))
    )


def approx_distinct_sessions_by_source(hits: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct sessions per (hit_date, url_source)."""
    sketches = daily_source_sketches(hits, lg_k)
    return sketches.select(
        "hit_date", "url_source", F.round(F.hll_sketch_estimate("sketch")).cast("bigint").alias("approx_sessions")
    )


def merge_source_sketches(sketches: DataFrame, start, end) -> DataFrame:
    """Distinct sessions per source over hit days in [start, end], from the daily sketches alone."""
    window = sketches.where((F.col("hit_date") >= F.lit(start)) & (F.col("hit_date") <= F.lit(end)))
    merged = window.groupBy("url_source").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("url_source", F.round(F.hll_sketch_estimate("sketch")).cast("bigint").alias("approx_sessions"))


def approx_hit_time_quantiles(hits: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per event category: the number of non-null hit_time values and their approximate p50 and p95."""
    values = hits.where(F.col("hit_time").isNotNull() & ~F.isnan("hit_time"))
    q = values.groupBy("event_category").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("hit_time", [0.5, 0.95], accuracy).alias("q"),
    )
    return q.select("event_category", "n_values", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def page_counts(hits: DataFrame) -> DataFrame:
    """Hits per page (the path before the first '?'), aggregated partially in every task."""
    return hits.select(url_path("hit_page_path").alias("page")).groupBy("page").agg(F.count(F.lit(1)).alias("approx_hits"))


def approx_top_pages(hits: DataFrame, share: float = 0.00075) -> DataFrame:
    """Pages holding more than ``share`` of all hit rows, with their hit counts.

    Counts come from a partial-then-final aggregate, so they are exact; the default share lies
    between the 0.05% below which a page must be left out and the 0.1% above which it must be
    listed, which leaves room for counts from a lossy summary too.
    """
    total = hits.count()
    return page_counts(hits).where(F.col("approx_hits") > F.lit(share * total))


def weekly_sessions_by_source(hits: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct sessions per URL source and week (Monday start), merged from daily sketches.

    The daily sketches are the only input of the merge, so a week costs seven small sketches
    per source, however many hits it had.
    """
    daily = daily_source_sketches(hits, lg_k).withColumn("week", F.date_trunc("week", "hit_date").cast("date"))
    merged = daily.groupBy("week", "url_source").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select(
        "week", "url_source", F.round(F.hll_sketch_estimate("sketch")).cast("bigint").alias("approx_sessions")
    )

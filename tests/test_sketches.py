"""Approximate statistics against exact brute-force counts over the same hits."""

from __future__ import annotations

import bisect
import os

import pytest
from pyspark.sql import functions as F

from clickpath.functions import extract_utm_source, url_path
from clickpath.operators import sketches

from sql_rows import sf_dir


@pytest.fixture(params=["sf0.001", "odd"])
def hits(spark, request):
    return spark.read.parquet(os.path.join(sf_dir(request.param), "ga_hits.parquet"))


def test_distinct_sessions_within_error(hits):
    approx = {(r[0], r[1]): r[2] for r in sketches.approx_distinct_sessions_by_source(hits).collect()}
    exact_df = (
        hits.select("hit_date", "session_id", extract_utm_source("hit_page_path").alias("s"))
        .where(F.col("s").isNotNull()).groupBy("hit_date", "s").agg(F.count_distinct("session_id").alias("n"))
    )
    exact = {(r[0], r[1]): r[2] for r in exact_df.collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= (3 if n < 50 else 0.06 * n), (k, n, approx[k])


def test_merged_sketches_match_distinct_over_window(hits):
    days = sketches.daily_source_sketches(hits)
    lo, hi = hits.agg(F.min("hit_date"), F.max("hit_date")).collect()[0]
    merged = {r[0]: r[1] for r in sketches.merge_source_sketches(days, lo, hi).collect()}
    exact = {
        r[0]: r[1]
        for r in hits.select("session_id", extract_utm_source("hit_page_path").alias("s")).where(F.col("s").isNotNull())
        .groupBy("s").agg(F.count_distinct("session_id")).collect()
    }
    for k, n in exact.items():
        assert abs(merged[k] - n) <= (3 if n < 50 else 0.06 * n)


def test_quantiles_rank_error(hits):
    got = {r[0]: r for r in sketches.approx_hit_time_quantiles(hits).collect()}
    values = {}
    for r in hits.where(F.col("hit_time").isNotNull() & ~F.isnan("hit_time")).select("event_category", "hit_time").collect():
        values.setdefault(r[0], []).append(r[1])
    assert set(got) == set(values)
    for cat, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[cat]["n_values"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            v = got[cat][col]
            assert v in vs
            lo, hi = bisect.bisect_left(vs, v), bisect.bisect_right(vs, v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_top_pages_thresholds(hits):
    n = hits.count()
    got = {r[0]: r[1] for r in sketches.approx_top_pages(hits).collect()}
    exact = {r[0]: r[1] for r in hits.select(url_path("hit_page_path").alias("p")).groupBy("p").count().collect()}
    for page, c in exact.items():
        if c > 0.001 * n:
            assert page in got
        if c < 0.0005 * n:
            assert page not in got
    for page, c in got.items():
        assert abs(c - exact[page]) <= 0.0005 * n


def test_weekly_sessions_within_error(hits):
    got = {(r[0], r[1]): r[2] for r in sketches.weekly_sessions_by_source(hits).collect()}
    exact_df = (
        hits.select(F.date_trunc("week", "hit_date").cast("date").alias("w"), "session_id",
                    extract_utm_source("hit_page_path").alias("s"))
        .where(F.col("s").isNotNull()).groupBy("w", "s").agg(F.count_distinct("session_id").alias("n"))
    )
    exact = {(r[0], r[1]): r[2] for r in exact_df.collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (3 if n < 50 else 0.06 * n)

"""Readers and writers: CSV exports, delivery folders, daily JSON results, the prediction log."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import uuid

from pyspark.sql import functions as F

from clickpath.operators.predictions import dedupe_prediction_log
from clickpath.sources import  prediction_log


def _fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"clickpath-{prefix}-")


def _deliver(folder: str, name: str, text: str, mtime: int) -> None:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    os.utime(path, (mtime, mtime))


def test_prediction_log_create_append_replace(spark):
    name = f"log_{uuid.uuid4().hex[:8]}"
    loc = os.path.join(_fresh("log"), "table")
    assert prediction_log.ensure_predictions_table(spark, name, loc).count() == 0
    preds = spark.createDataFrame([("s1", 1), ("s2", 0), ("s3", 1)], "session_id string, prediction int")
    prediction_log.append_predictions(spark, name, loc, preds, dt.datetime(2023, 10, 1, 6))
    log = prediction_log.append_predictions(spark, name, loc, preds.limit(2), dt.datetime(2023, 10, 2, 6))
    rows = log.collect()
    assert len(rows) == 5 and len({r["id"] for r in rows}) == 5 and min(r["id"] for r in rows) == 1
    assert prediction_log.ensure_predictions_table(spark, name, loc).count() == 5
    deduped = prediction_log.replace_rows(spark, name, dedupe_prediction_log(spark.table(name)))
    assert deduped.count() == 3
    source = spark.createDataFrame([(9, "s1", 0, dt.datetime(2023, 11, 1)), (10, "s4", 1, dt.datetime(2023, 11, 1))],
                                   "id long, session_id string, prediction int, date_time timestamp")
    once = sorted(map(tuple, prediction_log.merge_by_session(spark, name, source).collect()))
    twice = sorted(map(tuple, prediction_log.merge_by_session(spark, name, source).collect()))
    assert once == twice and len(once) == 4


def test_number_rows_is_dense_and_stable(spark):
    df = spark.range(0, 1000).select(F.col("id").cast("string").alias("session_id"), F.lit(1).alias("prediction"))
    a = prediction_log.number_rows(df, 100, ["session_id"], buckets=7)
    b = prediction_log.number_rows(df.repartition(13), 100, ["session_id"], buckets=7)
    ids = sorted(r["id"] for r in a.collect())
    assert ids == list(range(101, 1101))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))

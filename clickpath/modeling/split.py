"""Exact, seeded, stratified train/test split and balanced class weights.

Rows are ranked within their class by a seeded hash of the session id. Instead of one window
per class (which would put each class in a single task), rows are hashed into buckets, the
size of every (class, bucket) is counted, and cumulative offsets turn a small per-bucket
``row_number`` into the class-wide rank. The result depends only on the seed and the rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.operators.features import BUILD_FEATURES_SQL


def class_test_counts(class_sizes: dict[int, int], test_size: float) -> dict[int, int]:
    """Test rows per class: floor or ceiling of each proportional share, summing to ceil(test_size * n).

    Shares are floored and the remaining rows go to the classes with the largest remainders
    (ties to the smaller class value), which keeps every count within one of its share.
    """
    n = sum(class_sizes.values())
    total = math.ceil(round(test_size * n, 9))
    shares = {c: test_size * k for c, k in class_sizes.items()}
    counts = {c: math.floor(round(s, 9)) for c, s in shares.items()}
    left = total - sum(counts.values())
    order = sorted(class_sizes, key=lambda c: (-(shares[c] - counts[c]), c))
    for c in order[:left]:
        counts[c] += 1
    return counts


def stratified_split(labelled: DataFrame, test_size: float = 0.2, seed: int = 42, label: str = "is_action",
                     key: str = "session_id", buckets: int = 4096) -> DataFrame:
    """Adds ``split`` ('train' or 'test') to rows with a non-null label, keeping class proportions."""
    spark = labelled.sparkSession
    rows = labelled.where(F.col(label).isNotNull())
    h = F.xxhash64(F.lit(str(seed)), F.col(key))
    tagged = rows.withColumn("_h", h).withColumn("_bucket", F.pmod(F.col("_h"), F.lit(buckets)).cast("int"))
    sizes = tagged.groupBy(label, "_bucket").count().collect()
    class_sizes: dict[int, int] = {}
    for r in sizes:
        class_sizes[r[label]] = class_sizes.get(r[label], 0) + r["count"]
    want = class_test_counts(class_sizes, test_size)
    offsets = []
    for c in sorted(class_sizes):
        acc = 0
        for b, n in sorted((r["_bucket"], r["count"]) for r in sizes if r[label] == c):
            offsets.append((c, b, acc, want[c]))
            acc += n
    offset_df = spark.createDataFrame(offsets, f"{label} int, _bucket int, _offset long, _n_test long")
    w = Window.partitionBy(label, "_bucket").orderBy("_h", key)
    ranked = tagged.join(F.broadcast(offset_df), [label, "_bucket"]).withColumn(
        "_rank", F.col("_offset") + F.row_number().over(w)
    )
    split = F.when(F.col("_rank") <= F.col("_n_test"), F.lit("test")).otherwise(F.lit("train"))
    return ranked.withColumn("split", split).drop("_h", "_bucket", "_offset", "_n_test", "_rank")


def balanced_class_weights(labelled: DataFrame, label: str = "is_action") -> DataFrame:
    """Per class present: its row count and weight = largest class count / own count."""
    counts = labelled.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))
    largest = Window.partitionBy()  # at most one row per class value
    return counts.withColumn("weight", (F.max("n_rows").over(largest) / F.col("n_rows")).cast("double"))


def with_class_weights(labelled: DataFrame, label: str = "is_action", weight: str = "weight") -> DataFrame:
    """Adds each row's balanced class weight (the class table has one row per class)."""
    weights = balanced_class_weights(labelled, label).select(label, F.col("weight").alias(weight))
    return labelled.join(F.broadcast(weights), label)


BALANCED_CLASS_WEIGHTS_SQL = f"""
SELECT is_action, n_rows, (max(n_rows) OVER ())::DOUBLE / n_rows AS weight FROM (
  SELECT is_action, count(*)::BIGINT AS n_rows FROM ({BUILD_FEATURES_SQL}) WHERE is_action IS NOT NULL GROUP BY 1)
"""

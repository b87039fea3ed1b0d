"""How a saved model's features differ between its training data and a new batch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.config import CATEGORICALS, DEFAULTS, Settings
from clickpath.operators.features import BUILD_FEATURES_SQL, block_prefix, build_features
from clickpath.runtime import materialize

FIRST_NEW_DAY = dt.date(2023, 9, 1)


def _part_sql(condition: str) -> str:
    """The feature table of the rows exported on the days that meet ``condition``."""
    tables = ", ".join(f"{t} AS (SELECT * FROM main.{t} WHERE batch_date {condition})" for t in ("ga_sessions", "ga_hits"))
    return f"WITH {tables} SELECT * FROM ({BUILD_FEATURES_SQL})"


MODEL_DRIFT_REPORT_SQL = f"""
WITH old AS ({_part_sql(f"< DATE '{FIRST_NEW_DAY}'")}), new AS ({_part_sql(f">= DATE '{FIRST_NEW_DAY}'")}),
 f AS (SELECT false AS is_new, * FROM old UNION ALL SELECT true, * FROM new),
 c AS (UNPIVOT (SELECT is_new, is_action, {", ".join(CATEGORICALS)} FROM f) ON {", ".join(CATEGORICALS)} INTO NAME name VALUE value),
 p AS (SELECT avg(is_action) AS p FROM old),
 e AS (SELECT name, value, (count(*) FILTER (WHERE is_action = 1 AND NOT is_new) + any_value(p.p))
         / (count(is_action) FILTER (WHERE NOT is_new) + 1) AS code FROM c, p GROUP BY 1, 2),
 m AS (SELECT is_new, name, avg(code) AS mean FROM c JOIN e USING (name, value) GROUP BY 1, 2
       UNION ALL SELECT is_new, 'visit_number', avg(visit_number) FROM f GROUP BY 1),
 r AS (SELECT is_new, unnest(map_keys(features)) AS name, unnest(map_values(features)) AS rate FROM f),
 b AS (SELECT is_new, name, sum(rate) AS total FROM r GROUP BY 1, 2),
 n AS (SELECT count(*) FILTER (WHERE NOT is_new) AS n_old, count(*) FILTER (WHERE is_new) AS n_new FROM f),
 l AS (SELECT *, CASE block WHEN 'source' THEN 'src__' WHEN 'vehicle' THEN 'car__' WHEN 'brand' THEN 'brand__' ELSE '' END || raw_key AS name
       FROM model_features WHERE model_name = 'last')
SELECT feature_index, feature_name, block, raw_key,
  CASE WHEN block = 'session' THEN (SELECT mean FROM m WHERE m.name = l.name AND NOT is_new)
       ELSE coalesce((SELECT total FROM b WHERE b.name = l.name AND NOT is_new), 0) / nullif(n_old, 0) END AS train_mean,
  CASE WHEN block = 'session' THEN (SELECT mean FROM m WHERE m.name = l.name AND is_new)
       ELSE coalesce((SELECT total FROM b WHERE b.name = l.name AND is_new), 0) / nullif(n_new, 0) END AS new_mean
FROM l, n
"""


def model_drift_report(sessions: DataFrame, hits: DataFrame, feature_list: DataFrame, first_new_day: dt.date = FIRST_NEW_DAY,
                       settings: Settings = DEFAULTS) -> DataFrame:
    """Each feature of a model with its mean over the training data and over the batch exported since.

    Both parts get their features from one plan. A categorical value counts as its smoothed conversion
    rate in the training data; a value unknown there counts as the overall rate. A mean over no sessions is null.
    """
    parts = [rows.withColumn("is_new", F.col("batch_date") >= F.lit(first_new_day)) for rows in (sessions, hits)]
    built = materialize(build_features(*parts, settings, batch_keys=["is_new"]))
    old, new = ~F.col("is_new"), F.col("is_new")
    sizes = built.agg(F.count(F.when(old, 1)).alias("old"), F.count(F.when(new, 1)).alias("new"),
                      F.avg(F.when(old, F.col("is_action"))).alias("rate")).first()

    def means(totals: DataFrame) -> DataFrame:
        """Sums per feature in either part, divided by the part's sessions."""
        return totals.groupBy("key").agg(*(
            (F.sum(part) / F.lit(size or None).cast("double")).alias(f"{part}_mean")
            for part, size in (("train", sizes.old), ("new", sizes.new))))

    def by_part(value):
        return [F.sum(F.when(part, value).otherwise(0)).cast("double").alias(name) for part, name in ((old, "train"), (new, "new"))]

    entries = F.map_concat("features", F.create_map(F.lit("visit_number"), F.col("visit_number").cast("double")))
    numbers = built.select("is_new", F.explode(entries).alias("key", "value")).groupBy("key").agg(*by_part(F.col("value")))
    values = built.select("is_new", "is_action", F.inline(F.array(*(
        F.struct(F.lit(c).alias("key"), F.col(c).alias("value")) for c in settings.categoricals)))).groupBy("key", "value").agg(
        *by_part(F.lit(1)), F.count(F.when(old & (F.col("is_action") == 1), 1)).alias("k"), F.count(F.when(old, F.col("is_action"))).alias("n"))
    code = (F.col("k") + F.lit(sizes.rate).cast("double")) / (F.col("n") + 1)
    coded = values.select("key", (F.col("train") * code).alias("train"), (F.col("new") * code).alias("new"))
    found = means(numbers.unionByName(coded)).withColumn("occurs", F.lit(True))
    key = F.concat(F.coalesce(block_prefix("block"), F.lit("")), "raw_key")
    # A key that neither part has is 0 in every session there is.
    filled = [F.when(F.col("occurs"), F.col(name)).otherwise(F.lit(0.0 if size else None).cast("double")).alias(name)
              for name, size in (("train_mean", sizes.old), ("new_mean", sizes.new))]
    return feature_list.withColumn("key", key).join(found, "key", "left").select(
        "feature_index", "feature_name", "block", "raw_key", *filled)

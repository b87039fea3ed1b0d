"""Hit-level enrichment and the per-session aggregates built from hits.

Every aggregate takes ``batch_keys``: extra grouping columns (such as ``batch_date``) that make
one plan compute many independent batches at once. All aggregates are hash aggregates with a
partial (map-side) phase, so a session holding a large share of all hits is combined inside
each input task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.config import DEFAULTS, UTM_TAGS, Settings
from clickpath.functions import (
    extract_brand,
    extract_query_keys,
    extract_utm_medium,
    extract_utm_source,
    extract_vehicle,
    flag_action,
)

# DuckDB form of the row-local parsing, used by the SQL statements that check the Spark plans.
ENRICHED_HITS_SQL = r"""
SELECT
  row_id, session_id, batch_date, hit_date, hit_number, hit_page_path, event_category, event_action,
  veh AS vehicle,
  CASE WHEN veh IS NULL THEN NULL ELSE split_part(veh, '/', 1) END AS brand,
  nullif(regexp_extract(q, '(?:^|[^\p{L}\p{N}_])utm_source[\p{L}\p{N}_]*=([^&]*)', 1), '') AS url_source,
  nullif(regexp_extract(q, '(?:^|[^\p{L}\p{N}_])utm_medium[\p{L}\p{N}_]*=([^&]*)', 1), '') AS url_medium,
  regexp_extract_all(q, '[\p{L}\p{N}_][\p{L}\p{N}_]+=', 0) AS query_keys,
  CASE WHEN event_action IN ('sub_car_claim_click', 'sub_car_claim_submit_click', 'sub_open_dialog_click',
    'sub_custom_question_submit_click', 'sub_call_number_click', 'sub_callback_submit_click',
    'sub_submit_success', 'sub_car_request_submit_click') THEN 1 ELSE 0 END AS is_action
FROM (
  SELECT *,
    nullif(array_to_string(regexp_extract_all(
      CASE WHEN instr(p_cars, 'all') > 0 THEN split_part(p_cars, 'all', 2) END,
      '[\p{L}\p{N}_-]+[/-][\p{L}\p{N}_-]+', 0), ''), '') AS veh
  FROM (
    SELECT *,
      CASE WHEN instr(hit_page_path, '?') > 0 THEN split_part(hit_page_path, '?', 2) END AS q,
      CASE WHEN instr(split_part(hit_page_path, '?', 1), 'cars') > 0
           THEN split_part(split_part(hit_page_path, '?', 1), 'cars', 2) END AS p_cars
    FROM ga_hits
  )
)
"""


def enrich_hits(hits: DataFrame, settings: Settings = DEFAULTS, keep: Sequence[str] = ()) -> DataFrame:
    """Adds vehicle, brand, URL source and medium and the conversion flag; the brand is read from the finished vehicle."""
    parsed = hits.select(
        *[F.col(c) for c in keep],
        extract_vehicle("hit_page_path").alias("vehicle"),
        extract_utm_source("hit_page_path").alias("url_source"),
        extract_utm_medium("hit_page_path").alias("url_medium"),
        flag_action("event_action", settings.target_actions).alias("is_action"),
    )
    return parsed.select(*keep, "vehicle", extract_brand("vehicle").alias("brand"), "url_source", "url_medium", "is_action")


DISTINCT_QUERY_KEYS_SQL = f"""
SELECT query_key, count(*)::BIGINT AS n_hits
FROM (SELECT unnest(list_distinct(query_keys)) AS query_key FROM ({ENRICHED_HITS_SQL}))
GROUP BY query_key
"""


def distinct_query_keys(hits: DataFrame) -> DataFrame:
    """Every query key seen in the batch, with the number of hit rows that carry it."""
    per_row = hits.select(F.array_distinct(extract_query_keys("hit_page_path")).alias("keys"))
    return (
        per_row.select(F.explode("keys").alias("query_key"))
        .groupBy("query_key")
        .agg(F.count(F.lit(1)).alias("n_hits"))
    )


RESOLVE_UTM_KEYS_SQL = f"""
SELECT t.tag, coalesce(list_sort(list(k.query_key) FILTER (WHERE k.query_key IS NOT NULL)), []) AS keys
FROM (VALUES ('utm_source'), ('utm_medium')) t(tag)
LEFT JOIN ({DISTINCT_QUERY_KEYS_SQL}) k ON starts_with(k.query_key, t.tag)
GROUP BY t.tag
"""


def resolve_utm_keys(hits: DataFrame, tags: Sequence[str] = UTM_TAGS) -> DataFrame:
    """For each tag, the sorted distinct query keys of the batch that begin with it.

    Each distinct key is paired with the tags it starts with by filtering the literal tag list
    (no join on a prefix condition); keys are then grouped per tag.
    """
    spark = hits.sparkSession
    keys = distinct_query_keys(hits).select("query_key")
    tag_list = F.array(*[F.lit(t) for t in tags])
    matched = keys.select("query_key", F.explode(F.filter(tag_list, lambda t: F.startswith(F.col("query_key"), t))).alias("tag"))
    found = matched.groupBy("tag").agg(F.array_sort(F.collect_set("query_key")).alias("keys"))
    tag_df = spark.createDataFrame([(t,) for t in tags], "tag string")
    return (
        tag_df.join(F.broadcast(found), "tag", "left")
        .select("tag", F.coalesce("keys", F.array().cast("array<string>")).alias("keys"))
    )


def _rates(enriched: DataFrame, key: str, batch_keys: Sequence[str], with_count: bool = False) -> DataFrame:
    aggs = [F.avg("is_action").cast("double").alias("rate")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("n_hits"))
    return (
        enriched.where(F.col(key).isNotNull())
        .groupBy(*batch_keys, "session_id", key)
        .agg(*aggs)
    )


SOURCE_ACTION_RATES_SQL = f"""
SELECT session_id, url_source, avg(is_action)::DOUBLE AS rate, count(*)::BIGINT AS n_hits
FROM ({ENRICHED_HITS_SQL}) WHERE url_source IS NOT NULL GROUP BY session_id, url_source
"""


def source_action_rates(enriched: DataFrame, batch_keys: Sequence[str] = ()) -> DataFrame:
    """Mean conversion flag per session and URL source, over the session's hits with that source."""
    return _rates(enriched, "url_source", batch_keys, with_count=True)


VEHICLE_ACTION_RATES_SQL = f"""
SELECT session_id, vehicle, avg(is_action)::DOUBLE AS rate
FROM ({ENRICHED_HITS_SQL}) WHERE vehicle IS NOT NULL GROUP BY session_id, vehicle
"""


def vehicle_action_rates(enriched: DataFrame, batch_keys: Sequence[str] = ()) -> DataFrame:
    """Mean conversion flag per session and vehicle; never pruned."""
    return _rates(enriched, "vehicle", batch_keys)


BRAND_ACTION_RATES_SQL = f"""
SELECT session_id, brand, avg(is_action)::DOUBLE AS rate
FROM ({ENRICHED_HITS_SQL}) WHERE brand IS NOT NULL GROUP BY session_id, brand
"""


def brand_action_rates(enriched: DataFrame, batch_keys: Sequence[str] = ()) -> DataFrame:
    """Mean conversion flag per session and brand, averaged over hits; never pruned."""
    return _rates(enriched, "brand", batch_keys)


SESSION_LABEL_SQL = f"""
SELECT session_id, max(is_action)::INTEGER AS is_action FROM ({ENRICHED_HITS_SQL}) GROUP BY session_id
"""


def session_label(enriched: DataFrame, batch_keys: Sequence[str] = ()) -> DataFrame:
    """1 when any hit of the session is a conversion action, else 0; one row per session with hits."""
    return enriched.groupBy(*batch_keys, "session_id").agg(F.max("is_action").cast("int").alias("is_action"))


EXTRACT_VEHICLE_SQL = f"SELECT row_id, hit_page_path, vehicle FROM ({ENRICHED_HITS_SQL})"
EXTRACT_BRAND_SQL = f"SELECT row_id, vehicle, brand FROM ({ENRICHED_HITS_SQL})"
EXTRACT_QUERY_KEYS_SQL = f"SELECT row_id, query_keys FROM ({ENRICHED_HITS_SQL})"
EXTRACT_UTM_SOURCE_SQL = f"SELECT row_id, url_source FROM ({ENRICHED_HITS_SQL})"
EXTRACT_UTM_MEDIUM_SQL = f"SELECT row_id, url_medium FROM ({ENRICHED_HITS_SQL})"
FLAG_ACTION_SQL = f"SELECT row_id, is_action FROM ({ENRICHED_HITS_SQL})"
ENRICH_HITS_SQL = (
    "SELECT row_id, session_id, batch_date, vehicle, brand, url_source, url_medium, is_action "
    f"FROM ({ENRICHED_HITS_SQL})"
)

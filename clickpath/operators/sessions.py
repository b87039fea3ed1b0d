"""Validation and clean-up of session and hit exports.

Exports arrive with exact double deliveries (same ``row_id``), visits re-sent later with other
content, late hits and hits whose visit is missing. These operators resolve or count each case
with aggregates only; no operator sorts a whole session's rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.config import CATEGORICALS, DEFAULTS, Settings

SESSION_COLUMNS = (
    "row_id",
    "client_id",
    "visit_date",
    "visit_time",
    "visit_number",
    *CATEGORICALS,
    "batch_date",
)

DEDUPE_SESSIONS_SQL = """
SELECT session_id, row_id, client_id, visit_date, visit_time, visit_number, utm_source, utm_medium,
  utm_campaign, utm_adcontent, utm_keyword, device_category, device_os, device_brand, device_model,
  device_screen_resolution, device_browser, geo_country, geo_city, batch_date, n_rows, n_rows > 1 AS conflict FROM (
  SELECT s.*, row_number() OVER (PARTITION BY session_id ORDER BY batch_date DESC, row_id DESC) AS rn,
         count(DISTINCT row_id) OVER (PARTITION BY session_id) AS n_rows
  FROM ga_sessions s
) WHERE rn = 1
"""


def dedupe_sessions(sessions: DataFrame, batch_keys: Sequence[str] = ()) -> DataFrame:
    """One row per session id: the latest ``batch_date``, then highest ``row_id``, wins.

    ``n_rows`` is the number of distinct ``row_id`` the session had and ``conflict`` marks ids
    delivered with more than one. The winner is chosen with a max over a struct, which Spark
    aggregates partially in each task, so a session with very many rows is never gathered whole.
    """
    cols = [c for c in SESSION_COLUMNS if c not in batch_keys]
    order_first = ["batch_date", "row_id"]
    rest = [c for c in cols if c not in order_first]
    best = F.max(F.struct(*[F.col(c) for c in order_first + rest])).alias("best")
    grouped = sessions.groupBy(*batch_keys, "session_id").agg(
        best, F.count_distinct("row_id").alias("n_rows")
    )
    ordered = [c for c in SESSION_COLUMNS if c in cols]
    return grouped.select(
        *batch_keys,
        "session_id",
        *[F.col(f"best.{c}").alias(c) for c in ordered],
        "n_rows",
        (F.col("n_rows") > 1).alias("conflict"),
    )


FILL_CATEGORICALS_SQL = "SELECT row_id, " + ", ".join(
    f"coalesce({c}, '(none)') AS {c}" for c in CATEGORICALS
) + " FROM ga_sessions"


def fill_categoricals(sessions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Replaces null categoricals with the fill value; empty strings and other text stay."""
    fills = {c: F.coalesce(F.col(c), F.lit(settings.fill_value)).alias(c) for c in settings.categoricals}
    return sessions.select(*[fills.get(c, F.col(c)) for c in sessions.columns])


VALIDATE_HITS_SQL = """
WITH c AS (
  SELECT 'duplicate_row' AS check, (count(*) - count(DISTINCT row_id))::BIGINT AS n_rows FROM ga_hits
  UNION ALL
  SELECT 'repeated_hit_number', coalesce(sum(n - 1), 0)::BIGINT FROM (
    SELECT count(DISTINCT row_id) AS n FROM ga_hits GROUP BY session_id, hit_number)
  UNION ALL
  SELECT 'late', count(*) FILTER (WHERE batch_date > hit_date)::BIGINT FROM ga_hits
  UNION ALL
  SELECT 'no_session', count(*)::BIGINT FROM ga_hits h
    WHERE NOT EXISTS (SELECT 1 FROM ga_sessions s WHERE s.session_id = h.session_id)
  UNION ALL
  SELECT 'null_action', count(*) FILTER (WHERE event_action IS NULL)::BIGINT FROM ga_hits
)
SELECT * FROM c
"""

CHECKS = ("duplicate_row", "repeated_hit_number", "late", "no_session", "null_action")


def duplicate_hit_copies(hits: DataFrame) -> DataFrame:
    """Every copy of a hit row after the first, with all its columns, for quarantine."""
    extra = hits.groupBy("row_id").agg((F.count("*") - 1).cast("int").alias("n_extra")).where("n_extra > 0")
    repeated = hits.join(extra, "row_id").dropDuplicates(["row_id"])
    return repeated.select(F.inline(F.array_repeat(F.struct(*hits.columns), F.col("n_extra"))))


def validate_hits(hits: DataFrame, sessions: DataFrame) -> DataFrame:
    """Counts each kind of problem in a hit export: one row per check, zeros included.

    Each check is a global aggregate with a partial phase; the five one-row results are unioned.
    """
    row_level = hits.select(
        "row_id",
        (F.col("batch_date") > F.col("hit_date")).cast("int").alias("late"),
        F.col("event_action").isNull().cast("int").alias("null_action"),
    )
    simple = row_level.agg(
        (F.count(F.lit(1)) - F.count_distinct("row_id")).alias("duplicate_row"),
        F.coalesce(F.sum("late"), F.lit(0)).alias("late"),
        F.coalesce(F.sum("null_action"), F.lit(0)).alias("null_action"),
    )
    stacked = F.array(
        *[F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("n_rows"))
          for c in ("duplicate_row", "late", "null_action")]
    )
    parts = [simple.select(F.inline(stacked))]
    repeated = (
        hits.groupBy("session_id", "hit_number")
        .agg(F.count_distinct("row_id").alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("n_rows"))
    )
    parts.append(repeated.select(F.lit("repeated_hit_number").alias("check"), "n_rows"))
    known = sessions.select("session_id").distinct()
    # Hits are counted per session first, so a crawler's session meets the join as one row.
    orphans = hits.groupBy("session_id").count().join(known, "session_id", "left_anti").agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("n_rows"))
    parts.append(orphans.select(F.lit("no_session").alias("check"), "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""Visitors across visits: restored ids, retention, unsent claims, suggestions and expiry.

An export may cut the last digits off a visitor's id. ``link_visitors`` restores such ids, and all
other operators here follow a visitor under the restored one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.config import DEFAULTS, TARGET_ACTIONS, Settings
from clickpath.operators.features import DEDUPED_SESSIONS_SQL
from clickpath.operators.hits import ENRICHED_HITS_SQL, SESSION_LABEL_SQL, enrich_hits, session_label
from clickpath.operators.reports import CRAWLER_SESSIONS_SQL, VEHICLE_SIMILARITY_SQL, vehicle_similarity, vehicles_by_session
from clickpath.operators.sessions import dedupe_sessions
from clickpath.runtime import materialize

OPEN_CLAIM = "sub_open_dialog_click"

LINK_VISITORS_SQL = """
WITH i AS (SELECT DISTINCT client_id, split_part(client_id, '.', 1) AS stem FROM ga_sessions),
     c AS (SELECT * FROM i a WHERE NOT EXISTS (
       SELECT 1 FROM i b WHERE b.stem = a.stem AND b.client_id <> a.client_id AND starts_with(b.client_id, a.client_id)))
SELECT a.client_id, CASE WHEN count(*) = 1 THEN min(c.client_id) ELSE a.client_id END AS visitor_id, count(*)::BIGINT AS n_matches
FROM i a JOIN c ON c.stem = a.stem AND starts_with(c.client_id, a.client_id) GROUP BY a.client_id
"""


def link_visitors(sessions: DataFrame) -> DataFrame:
    """``(client_id, visitor_id, n_matches)``: a cut id gets the one complete id that begins with it.

    Only ids with the same text before the first '.' are compared. With several complete ids to choose
    from (``n_matches``), the id stays as it is. Each id looks for its own beginnings among the ids, so
    the join grows with the ids alone, however many of them begin alike.
    """
    ids = materialize(sessions.select("client_id").distinct())
    stem = F.length(F.substring_index("client_id", ".", 1))
    beginnings = ids.where(F.length("client_id") > stem).select(
        F.col("client_id").alias("longer"), F.explode(F.sequence(stem, F.length("client_id") - 1)).alias("n"))
    extended = materialize(
        beginnings.select("longer", F.expr("substring(longer, 1, n)").alias("client_id")).join(ids, "client_id"))
    cut = extended.select(F.col("client_id").alias("longer")).distinct()
    complete = extended.join(cut, "longer", "left_anti").groupBy("client_id").agg(
        F.count("*").alias("n"), F.min("longer").alias("longer"))
    return ids.join(complete, "client_id", "left").select(
        "client_id", F.when(F.col("n") == 1, F.col("longer")).otherwise(F.col("client_id")).alias("visitor_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("n_matches"))


def visits_of_visitors(sessions: DataFrame) -> DataFrame:
    """Resolved visits with the restored ``visitor_id``."""
    return dedupe_sessions(sessions).join(link_visitors(sessions).select("client_id", "visitor_id"), "client_id")


VISITOR_RETENTION_SQL = f"""
WITH v AS (
  SELECT k.visitor_id, s.visit_date, s.visit_number, date_trunc('month', s.visit_date)::DATE AS month, l.is_action
  FROM ({DEDUPED_SESSIONS_SQL}) s JOIN ({LINK_VISITORS_SQL}) k USING (client_id) LEFT JOIN ({SESSION_LABEL_SQL}) l USING (session_id)),
 f AS (SELECT visitor_id, min(visit_date) AS first_day FROM v GROUP BY 1),
 c AS (SELECT DISTINCT visitor_id, v.month AS cohort_month FROM v JOIN f USING (visitor_id)
       WHERE visit_date = first_day AND visit_number = 1),
 n AS (SELECT cohort_month, count(*)::BIGINT AS n_visitors FROM c GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_later, any_value(n_visitors) AS n_visitors,
       count(DISTINCT visitor_id)::BIGINT AS n_returned,
       count(DISTINCT CASE WHEN is_action = 1 THEN visitor_id END)::BIGINT AS n_converted,
       count(DISTINCT visitor_id)::DOUBLE / any_value(n_visitors) AS retention_rate
FROM c JOIN v USING (visitor_id) JOIN n USING (cohort_month) GROUP BY 1, 2
"""


def visitor_retention(sessions: DataFrame, hits: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """How many of each month's new visitors come back, and convert, in the months after.

    Visitors whose first known visit isn't their first at all are left out. Visits are summed per
    visitor and month before a visitor's months meet, so a busy visitor has one row a month.
    """
    labels = session_label(enrich_hits(hits, settings, keep=["session_id"]))
    months = (visits_of_visitors(sessions).join(labels, "session_id", "left")
              .groupBy("visitor_id", F.trunc("visit_date", "month").alias("month"))
              .agg(F.min(F.struct("visit_date", (F.col("visit_number") != 1).alias("known_before"))).alias("first"),
                   F.max("is_action").alias("is_action")))
    first = F.min("first").over(Window.partitionBy("visitor_id"))
    cohorts = months.withColumn("first", first).where(~F.col("first.known_before")).groupBy(
        F.trunc("first.visit_date", "month").alias("cohort_month"),
        F.months_between("month", F.trunc("first.visit_date", "month")).cast("int").alias("months_later"),
    ).agg(F.count("*").alias("n_returned"), F.count(F.when(F.col("is_action") == 1, 1)).alias("n_converted"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("n_returned"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("n_visitors", size).select(
        "cohort_month", "months_later", "n_visitors", "n_returned", "n_converted",
        (F.col("n_returned") / F.col("n_visitors")).alias("retention_rate"))


ABANDONED_CLAIMS_SQL = f"""
WITH h AS (
  SELECT k.visitor_id, s.visit_date, (s.visit_date, s.visit_time, s.session_id) AS visit, h.*
  FROM ({DEDUPED_SESSIONS_SQL}) s JOIN ({LINK_VISITORS_SQL}) k USING (client_id)
  JOIN (SELECT session_id AS hit_session, hit_number, hit_date, row_id, vehicle, event_action FROM ({ENRICHED_HITS_SQL})) h
    ON h.hit_session = s.session_id),
 o AS (SELECT visitor_id, max(visit) AS opened, max(visit_date) AS last_opened, count(DISTINCT visit)::BIGINT AS n_opened
       FROM h WHERE event_action = '{OPEN_CLAIM}' GROUP BY 1)
SELECT visitor_id, last_opened, n_opened,
       (SELECT arg_max(vehicle, (visit, hit_number, hit_date, row_id)) FROM h WHERE h.visitor_id = o.visitor_id AND vehicle IS NOT NULL) AS vehicle
FROM o WHERE NOT EXISTS (
  SELECT 1 FROM h WHERE h.visitor_id = o.visitor_id AND h.visit >= o.opened
    AND event_action IN ({", ".join(f"'{a}'" for a in TARGET_ACTIONS if "submit" in a)}))
"""


def abandoned_claims(sessions: DataFrame, hits: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Visitors who opened the claim dialog and sent nothing in that visit or later, for follow-up.

    ``vehicle`` is the one they viewed last. Hits are summed per visit and visits per visitor, by
    aggregates alone, so no visitor's history is sorted in one task.
    """
    sending = [a for a in settings.target_actions if "submit" in a]
    viewed = F.struct("hit_number", "hit_date", "row_id", "vehicle")
    by_visit = enrich_hits(hits, settings, keep=["session_id", "hit_number", "hit_date", "row_id", "event_action"]).groupBy("session_id").agg(
        F.max(F.col("event_action") == OPEN_CLAIM).alias("opens"), F.max(F.col("event_action").isin(sending)).alias("sends"),
        F.max(F.when(F.col("vehicle").isNotNull(), viewed)).alias("viewed"))
    visit = F.struct("visit_date", "visit_time", "session_id")
    by_visitor = visits_of_visitors(sessions).join(by_visit, "session_id").groupBy("visitor_id").agg(
        F.max(F.when(F.col("opens"), visit)).alias("opened"), F.max(F.when(F.col("sends"), visit)).alias("sent"),
        F.count(F.when(F.col("opens"), 1)).alias("n_opened"),
        F.max(F.when(F.col("viewed").isNotNull(), F.struct(visit.alias("visit"), "viewed.vehicle"))).alias("viewed"))
    return by_visitor.where("opened is not null and (sent is null or sent < opened)").select(
        "visitor_id", F.col("opened.visit_date").alias("last_opened"), "n_opened", F.col("viewed.vehicle").alias("vehicle"))


RECOMMEND_VEHICLES_SQL = f"""
WITH s AS ({VEHICLE_SIMILARITY_SQL}),
 w AS (SELECT DISTINCT k.visitor_id, h.vehicle
       FROM ({DEDUPED_SESSIONS_SQL}) d JOIN ({LINK_VISITORS_SQL}) k USING (client_id)
       JOIN (SELECT session_id, vehicle FROM ({ENRICHED_HITS_SQL})) h USING (session_id)
       WHERE h.vehicle IS NOT NULL AND session_id NOT IN (SELECT session_id FROM ({CRAWLER_SESSIONS_SQL}))),
 r AS (SELECT w.visitor_id, s.other_vehicle AS vehicle, round(sum(s.similarity), 9) AS score
       FROM w JOIN s USING (vehicle) GROUP BY 1, 2)
SELECT visitor_id, rank::INTEGER AS rank, vehicle, score FROM (
  SELECT *, row_number() OVER (PARTITION BY visitor_id ORDER BY score DESC, vehicle) AS rank
  FROM r ANTI JOIN w USING (visitor_id, vehicle) WHERE score > 0)
WHERE rank <= 3
"""


def recommend_vehicles(sessions: DataFrame, hits: DataFrame, top: int = 3, settings: Settings = DEFAULTS) -> DataFrame:
    """Up to ``top`` vehicles that each visitor hasn't viewed, by their summed similarity to those viewed.

    Suggestions depend only on what was viewed, so they are worked out once for each distinct set of
    vehicles and then handed to all visitors who viewed that set. Sets are dealt out before they meet
    the similarities, so that their many scores are summed and ranked where they arise.
    """
    by_session = vehicles_by_session(hits, settings)
    similarity = materialize(vehicle_similarity(by_session))
    visitors = materialize(
        visits_of_visitors(sessions).select("session_id", "visitor_id").join(by_session, "session_id")
        .select("visitor_id", F.explode("vehicles").alias("vehicle"))
        .groupBy("visitor_id").agg(F.array_sort(F.collect_set("vehicle")).alias("viewed")))
    # A given number of partitions is kept: the sets are small, their scores are not.
    partitions = int(sessions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    scores = (visitors.select("viewed").distinct().repartition(partitions, "viewed")
              .select("viewed", F.explode("viewed").alias("vehicle")).join(similarity, "vehicle")
              .where(~F.array_contains("viewed", F.col("other_vehicle")))
              .groupBy("viewed", "other_vehicle").agg(F.round(F.sum("similarity"), 9).alias("score")).where("score > 0"))
    best = Window.partitionBy("viewed").orderBy(F.desc("score"), "other_vehicle")
    kept = scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return visitors.join(kept, "viewed").select("visitor_id", "rank", F.col("other_vehicle").alias("vehicle"), "score")


EXPIRE_VISITORS_SQL = f"""
WITH s AS (
  SELECT g.session_id, max(g.visit_date) OVER (PARTITION BY k.visitor_id) < DATE '2023-07-01' AS gone
  FROM ga_sessions g JOIN ({LINK_VISITORS_SQL}) k USING (client_id)),
 x AS (SELECT session_id FROM s GROUP BY 1 HAVING bool_and(gone)),
 t AS (SELECT 'ga_sessions' AS table_name, gone FROM s
       UNION ALL SELECT 'ga_hits', session_id IN (SELECT session_id FROM x) FROM ga_hits
       UNION ALL SELECT 'prediction_log', session_id IN (SELECT session_id FROM x) FROM prediction_log)
SELECT table_name, count(*) FILTER (WHERE NOT gone)::BIGINT AS n_kept, count(*) FILTER (WHERE gone)::BIGINT AS n_removed
FROM t GROUP BY 1
"""


def without_expired(sessions: DataFrame, others: dict[str, DataFrame], before: dt.date) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The rows to keep when visitors last seen before a day go: sessions, and other tables by ``session_id``.

    Rows of a visit that another visitor's row also names stay, like rows of visits without a session row.
    """
    links = materialize(link_visitors(sessions).select("client_id", "visitor_id"))
    last_seen = sessions.join(links, "client_id").groupBy("visitor_id").agg(F.max("visit_date").alias("last_day"))
    gone = materialize(links.join(last_seen.where(F.col("last_day") < F.lit(before)), "visitor_id").select("client_id"))
    kept = sessions.join(gone, "client_id", "left_anti").select(*sessions.columns)
    visits = materialize(sessions.join(gone, "client_id", "left_semi").select("session_id").distinct()
                         .join(kept.select("session_id"), "session_id", "left_anti"))
    return kept, {name: rows.join(visits, "session_id", "left_anti").select(*rows.columns) for name, rows in others.items()}

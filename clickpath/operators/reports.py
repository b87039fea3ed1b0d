"""Conversion and traffic reports over sessions and hits.

Per-session quantities are computed first with partial aggregation (so the crawler session,
which holds a large share of all hits, is combined task by task), then rolled up. Joins are
between aggregates keyed by ``session_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.config import DEFAULTS, Settings
from clickpath.functions import extract_brand
from clickpath.operators.features import DEDUPED_SESSIONS_SQL, attach_label
from clickpath.operators.hits import ENRICHED_HITS_SQL, SESSION_LABEL_SQL, enrich_hits, session_label
from clickpath.operators.sessions import dedupe_sessions
from clickpath.runtime import materialize


def _labelled_sessions(sessions: DataFrame, hits: DataFrame, settings: Settings) -> DataFrame:
    labels = session_label(enrich_hits(hits, settings, keep=["session_id"]))
    resolved = dedupe_sessions(sessions)
    return resolved.join(labels, "session_id", "left")


CONVERSION_RATE_BY_MEDIUM_SQL = f"""
SELECT coalesce(s.utm_medium, '(none)') AS utm_medium,
       count(*)::BIGINT AS n_sessions,
       count(l.is_action)::BIGINT AS n_labelled,
       count(*) FILTER (WHERE l.is_action = 1)::BIGINT AS n_converted,
       CASE WHEN count(l.is_action) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE l.is_action = 1))::DOUBLE / count(l.is_action) END AS conversion_rate
FROM ({DEDUPED_SESSIONS_SQL}) s LEFT JOIN ({SESSION_LABEL_SQL}) l USING (session_id)
GROUP BY 1
"""


def conversion_rate_by_medium(sessions: DataFrame, hits: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Share of labelled sessions that convert, per session ``utm_medium`` (exact text)."""
    s = _labelled_sessions(sessions, hits, settings)
    medium = F.coalesce(F.col("utm_medium"), F.lit(settings.fill_value)).alias("utm_medium")
    agg = s.groupBy(medium).agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.count("is_action").alias("n_labelled"),
        F.count(F.when(F.col("is_action") == 1, 1)).alias("n_converted"),
    )
    rate = F.when(F.col("n_labelled") > 0, F.col("n_converted") / F.col("n_labelled"))
    return agg.withColumn("conversion_rate", rate.cast("double"))


CONVERSION_BY_URL_SOURCE_SQL = f"""
WITH h AS (
  SELECT session_id,
         CASE WHEN url_source IN ('google_poisk', 'google_poisk_web') THEN 'google' ELSE url_source END AS url_source
  FROM ({ENRICHED_HITS_SQL}) WHERE url_source IS NOT NULL),
 l AS ({SESSION_LABEL_SQL})
SELECT url_source, count(*)::BIGINT AS n_hits, count(DISTINCT session_id)::BIGINT AS n_sessions,
       count(DISTINCT CASE WHEN l.is_action = 1 THEN session_id END)::BIGINT AS n_converted,
       (count(DISTINCT CASE WHEN l.is_action = 1 THEN session_id END))::DOUBLE / count(DISTINCT session_id) AS conversion_rate
FROM h JOIN l USING (session_id)
GROUP BY url_source
"""


def conversion_by_url_source(hits: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per URL source (aliases folded into their target): hits, sessions and converting sessions."""
    enriched = enrich_hits(hits, settings, keep=["session_id"])
    canonical = F.col("url_source")
    for alias, target in settings.source_aliases:
        canonical = F.when(F.col("url_source") == alias, F.lit(target)).otherwise(canonical)
    per_session = (
        enriched.where(F.col("url_source").isNotNull())
        .groupBy(canonical.alias("url_source"), "session_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    labelled = per_session.join(session_label(enriched), "session_id", "left")
    out = labelled.groupBy("url_source").agg(
        F.sum("n").cast("bigint").alias("n_hits"),
        F.count(F.lit(1)).alias("n_sessions"),
        F.count(F.when(F.col("is_action") == 1, 1)).alias("n_converted"),
    )
    return out.withColumn("conversion_rate", (F.col("n_converted") / F.col("n_sessions")).cast("double"))


CONVERSION_BY_VEHICLE_SQL = f"""
SELECT vehicle, any_value(brand) AS brand, count(*)::BIGINT AS n_hits,
       count(DISTINCT session_id)::BIGINT AS n_sessions,
       count(*) FILTER (WHERE is_action = 1)::BIGINT AS n_action_hits,
       count(DISTINCT CASE WHEN is_action = 1 THEN session_id END)::BIGINT AS n_converting_sessions
FROM ({ENRICHED_HITS_SQL}) WHERE vehicle IS NOT NULL GROUP BY vehicle
"""


def conversion_by_vehicle(hits: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per vehicle: views, sessions, conversion hits and converting sessions."""
    # Hits without a vehicle leave after the first aggregate; a filter before it would parse each URL twice.
    per_session = enrich_hits(hits, settings, keep=["session_id"]).groupBy("vehicle", "session_id").agg(
        F.count("vehicle").alias("n"), F.sum("is_action").alias("a")
    ).where(F.col("n") > 0)
    out = per_session.groupBy("vehicle").agg(
        F.sum("n").cast("bigint").alias("n_hits"),
        F.count(F.lit(1)).alias("n_sessions"),
        F.sum("a").cast("bigint").alias("n_action_hits"),
        F.count(F.when(F.col("a") > 0, 1)).alias("n_converting_sessions"),
    )
    return out.select(
        "vehicle", extract_brand("vehicle").alias("brand"),
        "n_hits", "n_sessions", "n_action_hits", "n_converting_sessions",
    )


DAILY_CONVERSION_TREND_SQL = f"""
SELECT s.visit_date, coalesce(s.device_category, '(none)') AS device_category,
       count(*)::BIGINT AS n_sessions,
       count(*) FILTER (WHERE l.is_action = 1)::BIGINT AS n_converted,
       count(*) FILTER (WHERE l.is_action IS NULL)::BIGINT AS n_unlabelled,
       CASE WHEN count(l.is_action) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE l.is_action = 1))::DOUBLE / count(l.is_action) END AS conversion_rate
FROM ({DEDUPED_SESSIONS_SQL}) s LEFT JOIN ({SESSION_LABEL_SQL}) l USING (session_id)
GROUP BY 1, 2
"""


def daily_conversion_trend(sessions: DataFrame, hits: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per visit day and device category: sessions, converted, unlabelled and the rate."""
    s = _labelled_sessions(sessions, hits, settings)
    device = F.coalesce(F.col("device_category"), F.lit(settings.fill_value)).alias("device_category")
    agg = s.groupBy("visit_date", device).agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.count(F.when(F.col("is_action") == 1, 1)).alias("n_converted"),
        F.count(F.when(F.col("is_action").isNull(), 1)).alias("n_unlabelled"),
    )
    labelled = F.col("n_sessions") - F.col("n_unlabelled")
    return agg.withColumn("conversion_rate", F.when(labelled > 0, F.col("n_converted") / labelled).cast("double"))


SESSION_DEPTH_HISTOGRAM_SQL = f"""
WITH d AS (SELECT session_id, count(DISTINCT row_id) AS depth, max(is_action) AS is_action
           FROM ({ENRICHED_HITS_SQL}) GROUP BY session_id)
SELECT (CASE WHEN depth <= 20 THEN depth WHEN depth <= 100 THEN 21 ELSE 101 END)::BIGINT AS bucket,
       count(*)::BIGINT AS n_sessions, count(*) FILTER (WHERE is_action = 1)::BIGINT AS n_converted,
       max(depth)::BIGINT AS max_depth
FROM d GROUP BY 1
"""


def session_depth_histogram(hits: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Sessions per depth bucket (1..20, 21 for 21-100, 101 beyond) and converting sessions."""
    enriched = enrich_hits(hits, settings, keep=["session_id", "row_id"])
    depth = enriched.groupBy("session_id").agg(
        F.count_distinct("row_id").alias("depth"), F.max("is_action").alias("is_action")
    )
    bucket = (
        F.when(F.col("depth") <= 20, F.col("depth")).when(F.col("depth") <= 100, F.lit(21)).otherwise(F.lit(101))
    ).cast("bigint")
    return depth.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.count(F.when(F.col("is_action") == 1, 1)).alias("n_converted"),
        F.max("depth").cast("bigint").alias("max_depth"),
    )


TOP_VEHICLES_PER_DAY_SQL = f"""
SELECT hit_date, rank::INTEGER AS rank, vehicle, n_sessions, n_hits FROM (
  SELECT *, row_number() OVER (PARTITION BY hit_date ORDER BY n_sessions DESC, n_hits DESC, vehicle) AS rank
  FROM (SELECT hit_date, vehicle, count(DISTINCT session_id)::BIGINT AS n_sessions, count(*)::BIGINT AS n_hits
        FROM ({ENRICHED_HITS_SQL}) WHERE vehicle IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10
"""


def top_vehicles_per_day(hits: DataFrame, top: int = 10, settings: Settings = DEFAULTS) -> DataFrame:
    """The ``top`` vehicles of each hit day by distinct sessions, then hits, then name."""
    enriched = enrich_hits(hits, settings, keep=["hit_date", "session_id"])
    per_session = enriched.groupBy("hit_date", "vehicle", "session_id").agg(F.count("vehicle").alias("n")).where(F.col("n") > 0)
    per_vehicle = per_session.groupBy("hit_date", "vehicle").agg(
        F.count(F.lit(1)).alias("n_sessions"), F.sum("n").cast("bigint").alias("n_hits")
    )
    # One day's vehicles form one window partition; its size is the day's distinct vehicles.
    w = Window.partitionBy("hit_date").orderBy(F.desc("n_sessions"), F.desc("n_hits"), F.asc("vehicle"))
    ranked = per_vehicle.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select("hit_date", "rank", "vehicle", "n_sessions", "n_hits")


FIRST_TOUCH_SOURCE_SQL = f"""
SELECT session_id,
       arg_min(url_source, (hit_number, hit_date, row_id)) AS first_source,
       arg_max(url_source, (hit_number, hit_date, row_id)) AS last_source,
       count(DISTINCT url_source)::BIGINT AS n_sources
FROM ({ENRICHED_HITS_SQL}) WHERE url_source IS NOT NULL GROUP BY session_id
"""


def first_touch_source(hits: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """First and last URL source of each session in hit order, and its number of sources."""
    enriched = enrich_hits(hits, settings, keep=["session_id", "hit_number", "hit_date", "row_id"])
    touch = F.struct("hit_number", "hit_date", "row_id", "url_source")
    return (
        enriched.where(F.col("url_source").isNotNull())
        .groupBy("session_id")
        .agg(
            F.min(touch).alias("first"),
            F.max(touch).alias("last"),
            F.count_distinct("url_source").alias("n_sources"),
        )
        .select(
            "session_id",
            F.col("first.url_source").alias("first_source"),
            F.col("last.url_source").alias("last_source"),
            "n_sources",
        )
    )


LATE_HIT_REPORT_SQL = """
SELECT batch_date, (batch_date - hit_date)::INTEGER AS delay_days, count(*)::BIGINT AS n_hits,
       count(DISTINCT session_id)::BIGINT AS n_sessions
FROM ga_hits WHERE batch_date > hit_date GROUP BY 1, 2
"""


def late_hit_report(hits: DataFrame) -> DataFrame:
    """Hits exported after their event day, per export day and delay in days."""
    delay = F.datediff("batch_date", "hit_date").cast("int")
    return (
        hits.select("batch_date", "session_id", delay.alias("delay_days"))
        .where(F.col("delay_days") > 0)
        .groupBy("batch_date", "delay_days")
        .agg(F.count(F.lit(1)).alias("n_hits"), F.count_distinct("session_id").alias("n_sessions"))
    )


CRAWLER_SESSIONS_SQL = f"""
SELECT * FROM (
  SELECT session_id, count(DISTINCT row_id)::BIGINT AS n_hits, count(DISTINCT hit_date)::BIGINT AS n_days,
         count(DISTINCT CASE WHEN is_action = 1 THEN row_id END)::BIGINT AS n_action_hits
  FROM ({ENRICHED_HITS_SQL}) GROUP BY session_id)
WHERE n_hits >= 1000 OR n_days >= 3
"""


def crawler_sessions(hits: DataFrame, min_hits: int = 1000, min_days: int = 3, settings: Settings = DEFAULTS) -> DataFrame:
    """Sessions whose distinct hits or active days mark them as automated traffic."""
    enriched = enrich_hits(hits, settings, keep=["session_id", "row_id", "hit_date"])
    counts = enriched.groupBy("session_id").agg(
        F.count_distinct("row_id").alias("n_hits"),
        F.count_distinct("hit_date").alias("n_days"),
        F.count_distinct(F.when(F.col("is_action") == 1, F.col("row_id"))).alias("n_action_hits"),
    )
    return counts.where((F.col("n_hits") >= min_hits) | (F.col("n_days") >= min_days))


def attach_labels_to_sessions(sessions: DataFrame, hits: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Distinct session ids of the export with their label (null without hits)."""
    labels = session_label(enrich_hits(hits, settings, keep=["session_id"]))
    return attach_label(sessions, labels)


# Event categories of the funnel steps before a conversion, in order.
FUNNEL_STEPS = ("listing", "card")

SESSION_FUNNEL_SQL = f"""
WITH h AS (
  SELECT session_id,
         max(CASE WHEN event_category = 'listing' THEN 1 ELSE 0 END) AS listing,
         max(CASE WHEN event_category = 'card' THEN 1 ELSE 0 END) AS card,
         max(is_action) AS converted
  FROM ({ENRICHED_HITS_SQL}) GROUP BY session_id)
SELECT coalesce(s.utm_medium, '(none)') AS utm_medium, count(*)::BIGINT AS n_sessions,
       count(*) FILTER (WHERE h.listing = 1)::BIGINT AS n_listing,
       count(*) FILTER (WHERE h.card = 1)::BIGINT AS n_card,
       count(*) FILTER (WHERE h.converted = 1)::BIGINT AS n_converted,
       CASE WHEN count(*) FILTER (WHERE h.card = 1) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE h.card = 1 AND h.converted = 1))::DOUBLE / count(*) FILTER (WHERE h.card = 1)
       END AS card_conversion_rate
FROM ({DEDUPED_SESSIONS_SQL}) s LEFT JOIN h USING (session_id)
GROUP BY 1
"""


def session_funnel(sessions: DataFrame, hits: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per session utm_medium: sessions, those that viewed a listing, opened a car card and converted.

    ``card_conversion_rate`` is the share of card-opening sessions that converted.
    """
    enriched = enrich_hits(hits, settings, keep=["session_id", "event_category"])
    steps = [F.max((F.col("event_category") == F.lit(s)).cast("int")).alias(s) for s in FUNNEL_STEPS]
    per_session = enriched.groupBy("session_id").agg(*steps, F.max("is_action").alias("converted"))
    s = dedupe_sessions(sessions).join(per_session, "session_id", "left")
    medium = F.coalesce(F.col("utm_medium"), F.lit(settings.fill_value)).alias("utm_medium")
    card, conv = F.col("card") == 1, F.col("converted") == 1
    out = s.groupBy(medium).agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.count(F.when(F.col("listing") == 1, 1)).alias("n_listing"),
        F.count(F.when(card, 1)).alias("n_card"),
        F.count(F.when(conv, 1)).alias("n_converted"),
        F.count(F.when(card & conv, 1)).alias("_card_conv"),
    )
    rate = F.when(F.col("n_card") > 0, F.col("_card_conv") / F.col("n_card")).cast("double")
    return out.withColumn("card_conversion_rate", rate).drop("_card_conv")


# A visit's source for attribution: its first touch, with aliases under their canonical name.
ATTRIBUTE_CONVERSIONS_SQL = f"""
WITH v AS (
  SELECT s.session_id, s.client_id, (s.visit_date, s.visit_time) AS moment, coalesce(l.is_action, 0) AS converted,
         CASE WHEN f.first_source IN ('google_poisk', 'google_poisk_web') THEN 'google' ELSE f.first_source END AS url_source
  FROM ({DEDUPED_SESSIONS_SQL}) s
  LEFT JOIN ({SESSION_LABEL_SQL}) l USING (session_id)
  LEFT JOIN ({FIRST_TOUCH_SOURCE_SQL}) f USING (session_id)
), t AS (
  SELECT c.session_id, t.url_source, count(t.url_source) OVER (PARTITION BY c.session_id) AS n_touches
  FROM v c LEFT JOIN v t ON t.client_id = c.client_id AND t.moment <= c.moment AND t.url_source IS NOT NULL
  WHERE c.converted = 1)
SELECT url_source, sum(1.0::DOUBLE / greatest(n_touches, 1)) AS credit, count(DISTINCT session_id)::BIGINT AS n_conversions
FROM t GROUP BY 1
"""


def attribute_conversions(sessions: DataFrame, hits: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Shares each conversion equally among the visitor's visits up to it that came from a URL source.

    A visit's share of all later conversions is a running sum from the visitor's last visit
    backwards, so visits never meet each other in a join. Visits of one second are summed first.
    A conversion without such visits goes to the null source.
    """
    source = F.col("first_source")
    for alias, target in settings.source_aliases:
        source = F.when(F.col("first_source") == alias, target).otherwise(source)
    moment = ["client_id", "visit_date", "visit_time"]
    visits = materialize(
        _labelled_sessions(sessions, hits, settings)
        .join(first_touch_source(hits, settings).select("session_id", source.alias("url_source")), "session_id", "left")
        .groupBy(*moment, "url_source")
        .agg(F.count("*").alias("n_visits"), F.coalesce(F.sum("is_action"), F.lit(0)).alias("n_converted")))
    moments = visits.groupBy(*moment).agg(
        F.sum(F.when(F.col("url_source").isNotNull(), F.col("n_visits")).otherwise(0)).alias("n_touches"),
        F.sum("n_converted").alias("n_converted"))
    forward = Window.partitionBy("client_id").orderBy("visit_date", "visit_time")
    backward = Window.partitionBy("client_id").orderBy(F.desc("visit_date"), F.desc("visit_time"))
    shared = moments.withColumn("touches_so_far", F.sum("n_touches").over(forward)).withColumn(
        "share", F.when(F.col("touches_so_far") > 0, F.col("n_converted") / F.col("touches_so_far")).otherwise(0.0))
    later = shared.select(*moment, F.sum("share").over(backward).alias("share_of_later"),
                          F.sum("n_converted").over(backward).alias("converted_later"))
    touches = visits.where(F.col("url_source").isNotNull()).join(later, moment).groupBy("url_source", "client_id").agg(
        F.sum(F.col("n_visits") * F.col("share_of_later")).alias("credit"), F.max("converted_later").alias("n_conversions"))
    direct = shared.where("touches_so_far = 0").select(
        F.lit(None).cast("string").alias("url_source"), "client_id", F.col("n_converted").cast("double").alias("credit"),
        F.col("n_converted").alias("n_conversions"))
    return (touches.unionByName(direct).groupBy("url_source")
            .agg(F.sum("credit").alias("credit"), F.sum("n_conversions").alias("n_conversions")).where("n_conversions > 0"))


VEHICLE_SIMILARITY_SQL = f"""
WITH crawlers AS ({CRAWLER_SESSIONS_SQL}),
     v AS (SELECT DISTINCT session_id, vehicle FROM ({ENRICHED_HITS_SQL})
           WHERE vehicle IS NOT NULL AND session_id NOT IN (SELECT session_id FROM crawlers)),
     n AS (SELECT vehicle, count(*) AS n FROM v GROUP BY 1),
     p AS (SELECT a.vehicle, b.vehicle AS other_vehicle, count(*)::BIGINT AS n_both
           FROM v a JOIN v b USING (session_id) WHERE a.vehicle <> b.vehicle GROUP BY 1, 2)
SELECT p.*, n_both::DOUBLE / (a.n + b.n - n_both) AS similarity
FROM p JOIN n a ON a.vehicle = p.vehicle JOIN n b ON b.vehicle = p.other_vehicle
"""

SIMILAR_VEHICLES_SQL = f"""
SELECT vehicle, rank::INTEGER AS rank, other_vehicle, n_both, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY vehicle ORDER BY similarity DESC, n_both DESC, other_vehicle) AS rank
  FROM ({VEHICLE_SIMILARITY_SQL}))
WHERE rank <= 5
"""


def vehicles_by_session(hits: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """``(session_id, vehicles)``: the distinct vehicles each session viewed, crawlers left out.

    A session has fewer hits than marks a crawler, so its list and the pairs within it are bounded.
    """
    return materialize(
        enrich_hits(hits, settings, keep=["session_id"]).where(F.col("vehicle").isNotNull())
        .join(crawler_sessions(hits, settings=settings).select("session_id"), "session_id", "left_anti")
        .groupBy("session_id").agg(F.array_sort(F.collect_set("vehicle")).alias("vehicles")))


def vehicle_similarity(viewed: DataFrame) -> DataFrame:
    """Jaccard similarity of each two vehicles by the sessions that viewed them, one row each way.

    Pairs are made inside the session's row and counted once per pair of vehicles.
    """
    own = viewed.select(F.explode("vehicles").alias("vehicle")).groupBy("vehicle").agg(F.count("*").alias("n"))
    both = (viewed.where(F.size("vehicles") > 1).select("vehicles", F.posexplode("vehicles").alias("place", "a"))
            .select("a", F.explode(F.expr("slice(vehicles, place + 2, size(vehicles))")).alias("b"))
            .groupBy("a", "b").agg(F.count("*").alias("n_both")))
    alike = (both.join(own.select(F.col("vehicle").alias("a"), F.col("n").alias("n_a")), "a")
             .join(own.select(F.col("vehicle").alias("b"), F.col("n").alias("n_b")), "b")
             .withColumn("similarity", F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both"))))
    return alike.select(F.inline(F.array(
        F.struct(F.col("a").alias("vehicle"), F.col("b").alias("other_vehicle"), "n_both", "similarity"),
        F.struct(F.col("b").alias("vehicle"), F.col("a").alias("other_vehicle"), "n_both", "similarity"))))


def similar_vehicles(hits: DataFrame, top: int = 5, settings: Settings = DEFAULTS) -> DataFrame:
    """The ``top`` vehicles most often viewed by the same sessions as each vehicle."""
    best = Window.partitionBy("vehicle").orderBy(F.desc("similarity"), F.desc("n_both"), "other_vehicle")
    return (vehicle_similarity(vehicles_by_session(hits, settings)).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= top).select("vehicle", "rank", "other_vehicle", "n_both", "similarity"))


SESSION_FUNNEL_BY_SOURCE_SQL = f"""
WITH f AS (
  SELECT session_id, CASE WHEN first_source IN ('google_poisk', 'google_poisk_web') THEN 'google' ELSE first_source END AS url_source
  FROM ({FIRST_TOUCH_SOURCE_SQL})),
 h AS (
  SELECT session_id, coalesce(bool_or(event_category = 'listing'), false) AS listing,
         coalesce(bool_or(event_action = 'card_open'), false) AS card,
         coalesce(bool_or(event_action = 'sub_open_dialog_click'), false) AS dialog,
         coalesce(bool_or(event_action = 'sub_car_claim_submit_click'), false) AS submit, max(is_action) AS converted
  FROM ({ENRICHED_HITS_SQL}) GROUP BY 1)
SELECT url_source, count(*)::BIGINT AS n_sessions, count(*) FILTER (WHERE listing)::BIGINT AS n_listing,
       count(*) FILTER (WHERE listing AND card)::BIGINT AS n_card,
       count(*) FILTER (WHERE listing AND card AND dialog)::BIGINT AS n_dialog,
       count(*) FILTER (WHERE listing AND card AND dialog AND submit)::BIGINT AS n_submit,
       count(*) FILTER (WHERE listing AND card AND converted = 1)::BIGINT AS n_converted,
       (count(*) FILTER (WHERE listing AND card AND converted = 1))::DOUBLE / nullif(count(*) FILTER (WHERE listing AND card), 0)
         AS card_conversion_rate
FROM f JOIN h USING (session_id) GROUP BY 1
"""


def session_funnel_by_source(hits: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Sessions of each first-touch URL source that reach a listing, a car card, the claim dialog and a sent claim.

    A session counts at a step if it took every step before it too, in any order. All of it comes
    out of one aggregate per session.
    """
    steps = {"listing": F.col("event_category") == "listing", "card": F.col("event_action") == "card_open",
             "dialog": F.col("event_action") == "sub_open_dialog_click", "submit": F.col("event_action") == "sub_car_claim_submit_click"}
    touch = F.when(F.col("url_source").isNotNull(), F.struct("hit_number", "hit_date", "row_id", "url_source"))
    enriched = enrich_hits(hits, settings, keep=["session_id", "hit_number", "hit_date", "row_id", "event_category", "event_action"])
    by_session = enriched.groupBy("session_id").agg(
        F.min(touch)["url_source"].alias("first_source"), F.max("is_action").alias("is_action"),
        *(F.max(taken).alias(name) for name, taken in steps.items())).where(F.col("first_source").isNotNull())
    source = F.col("first_source")
    for alias, target in settings.source_aliases:
        source = F.when(F.col("first_source") == alias, target).otherwise(source)
    reached, counts = F.lit(True), []
    for name in steps:
        reached = reached & F.col(name)
        counts.append(F.count(F.when(reached, 1)).alias(f"n_{name}"))
    converted = F.col("listing") & F.col("card") & (F.col("is_action") == 1)
    out = by_session.groupBy(source.alias("url_source")).agg(
        F.count("*").alias("n_sessions"), *counts, F.count(F.when(converted, 1)).alias("n_converted"))
    return out.withColumn("card_conversion_rate", F.when(F.col("n_card") > 0, F.col("n_converted") / F.col("n_card")))


WATCH_TRACKING_SQL = """
WITH c AS (SELECT hit_date, coalesce(event_action, '(none)') AS event_action, count(DISTINCT row_id) AS n FROM ga_hits GROUP BY 1, 2),
 d AS (SELECT unnest(generate_series(min(hit_date), max(hit_date), INTERVAL 1 DAY))::DATE AS hit_date FROM c),
 g AS (SELECT d.hit_date, a.event_action, coalesce(c.n, 0) AS n
       FROM d CROSS JOIN (SELECT DISTINCT event_action FROM c) a LEFT JOIN c ON c.hit_date = d.hit_date AND c.event_action = a.event_action),
 w AS (SELECT *, avg(n) OVER b AS expected_hits, stddev_pop(n) OVER b AS spread, count(*) OVER b AS n_days FROM g
       WINDOW b AS (PARTITION BY event_action ORDER BY hit_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT hit_date, event_action, n::BIGINT AS n_hits, expected_hits, abs(n - expected_hits) > 3 * spread AS is_alert
FROM w WHERE n_days = 28 AND (n > 0 OR expected_hits > 0)
"""


def watch_tracking(hits: DataFrame, baseline_days: int = 28, settings: Settings = DEFAULTS) -> DataFrame:
    """Days on which an event action occurs far more or less often than in the ``baseline_days`` before.

    An alert is a count more than three standard deviations away from the mean. Each daily count is
    handed to the days whose baseline it belongs to, so days without hits need no rows of their own, and the
    test compares whole numbers.
    """
    counts = materialize(hits.groupBy("hit_date", F.coalesce("event_action", F.lit(settings.fill_value)).alias("event_action"))
                         .agg(F.count_distinct("row_id").alias("n")))
    span = counts.agg(F.date_add(F.min("hit_date"), baseline_days).alias("first"), F.max("hit_date").alias("last")).first()
    spread = counts.select("event_action", "n", F.explode(F.sequence(F.lit(0), F.lit(baseline_days))).alias("later"), "hit_date")
    earlier, exact = F.col("later") > 0, F.col("n").cast("decimal(16,0)")
    days = spread.groupBy(F.expr("date_add(hit_date, later)").alias("hit_date"), "event_action").agg(
        F.sum(F.when(earlier, 0).otherwise(F.col("n"))).alias("n_hits"), F.sum(F.when(earlier, F.col("n")).otherwise(0)).alias("total"),
        F.coalesce(F.sum(F.when(earlier, exact * exact)), F.lit(0)).cast("decimal(34,0)").alias("squares"))
    # Both sides of |n - mean| > 3 * deviation, squared and multiplied by the squared number of days.
    total = F.col("total").cast("decimal(18,0)")
    distance = (F.col("n_hits") * baseline_days - F.col("total")).cast("decimal(18,0)")
    return days.where(F.col("hit_date").between(F.lit(span.first).cast("date"), F.lit(span.last).cast("date"))).select(
        "hit_date", "event_action", "n_hits", (F.col("total") / baseline_days).alias("expected_hits"),
        (distance * distance > 9 * (baseline_days * F.col("squares") - total * total)).alias("is_alert"))

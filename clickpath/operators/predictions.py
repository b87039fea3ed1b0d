"""Reports over the append-only prediction log ``(id, session_id, prediction, date_time)``.

Reruns append a visit again, sometimes with the other prediction. "Latest" means the latest
``date_time``, then the highest ``id``; it is computed as a max over a struct, so it aggregates
partially per task however many rows one session has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath.operators.hits import SESSION_LABEL_SQL


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


LATEST_PREDICTION_PER_SESSION_SQL = """
SELECT session_id, arg_max(id, (date_time, id)) AS id, arg_max(prediction, (date_time, id)) AS prediction,
       max(date_time) AS date_time, count(*)::BIGINT AS n_runs
FROM prediction_log GROUP BY session_id
"""


def latest_prediction_per_session(log: DataFrame) -> DataFrame:
    """The current prediction of each session and how many log rows it has."""
    best = F.max(F.struct("date_time", "id", "prediction")).alias("b")
    return log.groupBy("session_id").agg(best, F.count(F.lit(1)).alias("n_runs")).select(
        "session_id", F.col("b.id").alias("id"), F.col("b.prediction").alias("prediction"),
        F.col("b.date_time").alias("date_time"), "n_runs",
    )


def latest_by_id(log: DataFrame) -> DataFrame:
    """The highest-id row of each session: (session_id, prediction)."""
    best = F.max(F.struct("id", "prediction")).alias("b")
    return log.groupBy("session_id").agg(best).select("session_id", F.col("b.prediction").alias("prediction"))


DEDUPE_PREDICTION_LOG_SQL = """
SELECT arg_min(id, (date_time, id)) AS id, session_id, prediction, min(date_time) AS date_time
FROM prediction_log GROUP BY session_id, prediction
"""


def dedupe_prediction_log(log: DataFrame) -> DataFrame:
    """One row per (session, prediction value): the earliest, lowest id on ties, unchanged."""
    first = F.min(F.struct("date_time", "id")).alias("f")
    return log.groupBy("session_id", "prediction").agg(first).select(
        F.col("f.id").alias("id"), "session_id", "prediction", F.col("f.date_time").alias("date_time")
    )


PREDICTION_FLIP_REPORT_SQL = """
WITH o AS (
  SELECT session_id, prediction,
         lag(prediction) OVER (PARTITION BY session_id ORDER BY date_time, id) AS prev,
         row_number() OVER (PARTITION BY session_id ORDER BY date_time, id) AS rn,
         row_number() OVER (PARTITION BY session_id ORDER BY date_time DESC, id DESC) AS rd
  FROM prediction_log)
SELECT session_id,
       max(CASE WHEN rn = 1 THEN prediction END) AS first_prediction,
       max(CASE WHEN rd = 1 THEN prediction END) AS last_prediction,
       count(*)::BIGINT AS n_runs,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> prediction)::BIGINT AS n_flips
FROM o GROUP BY session_id HAVING min(prediction) = 0 AND max(prediction) = 1
"""


def prediction_flip_report(log: DataFrame) -> DataFrame:
    """Sessions whose logged prediction changed between runs, with their number of flips.

    Only sessions holding both values are ordered in a window; a session's rows number at most
    the runs that scored it, so each window partition stays small.
    """
    mixed = log.groupBy("session_id").agg(F.min("prediction").alias("lo"), F.max("prediction").alias("hi"))
    mixed = mixed.where((F.col("lo") == 0) & (F.col("hi") == 1)).select("session_id")
    rows = log.join(mixed, "session_id", "left_semi")
    w = Window.partitionBy("session_id").orderBy("date_time", "id")
    flagged = rows.withColumn("prev", F.lag("prediction").over(w))
    return flagged.groupBy("session_id").agg(
        F.min(F.struct("date_time", "id", "prediction")).alias("first"),
        F.max(F.struct("date_time", "id", "prediction")).alias("last"),
        F.count(F.lit(1)).alias("n_runs"),
        F.count(F.when(F.col("prev") != F.col("prediction"), 1)).alias("n_flips"),
    ).select(
        "session_id", F.col("first.prediction").alias("first_prediction"),
        F.col("last.prediction").alias("last_prediction"), "n_runs", "n_flips",
    )


PREDICTION_RUNS_SUMMARY_SQL = """
WITH f AS (SELECT session_id, min(date_time) AS first_time FROM prediction_log GROUP BY session_id)
SELECT l.date_time, count(*)::BIGINT AS n_rows, count(DISTINCT l.session_id)::BIGINT AS n_sessions,
       avg(CASE WHEN l.prediction = 1 THEN 1.0 ELSE 0.0 END)::DOUBLE AS positive_share,
       count(*) FILTER (WHERE l.date_time > f.first_time)::BIGINT AS n_repeat,
       min(l.id) AS min_id, max(l.id) AS max_id
FROM prediction_log l JOIN f USING (session_id) GROUP BY l.date_time
"""


def prediction_runs_summary(log: DataFrame) -> DataFrame:
    """Per scoring run (distinct date_time): rows, sessions, positive share, repeats, id range."""
    first = log.groupBy("session_id").agg(F.min("date_time").alias("first_time"))
    tagged = log.join(first, "session_id")
    return tagged.groupBy("date_time").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("session_id").alias("n_sessions"),
        F.avg((F.col("prediction") == 1).cast("double")).alias("positive_share"),
        F.count(F.when(F.col("date_time") > F.col("first_time"), 1)).alias("n_repeat"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )


UNSCORED_SESSIONS_SQL = """
WITH s AS (SELECT session_id, max(visit_date) AS visit_date FROM ga_sessions GROUP BY session_id),
     l AS (SELECT DISTINCT session_id FROM prediction_log)
SELECT coalesce(s.session_id, l.session_id) AS session_id,
       CASE WHEN l.session_id IS NULL THEN 'unscored' ELSE 'unknown' END AS status,
       CASE WHEN l.session_id IS NULL THEN s.visit_date END AS visit_date
FROM s FULL OUTER JOIN l ON s.session_id = l.session_id
WHERE s.session_id IS NULL OR l.session_id IS NULL
"""


def unscored_sessions(sessions: DataFrame, log: DataFrame) -> DataFrame:
    """Exported sessions never scored ('unscored') and logged sessions never exported ('unknown')."""
    s = sessions.groupBy("session_id").agg(F.max("visit_date").alias("visit_date"), F.lit(True).alias("in_export"))
    logged = log.select("session_id").distinct().withColumn("in_log", F.lit(True))
    j = s.join(logged, "session_id", "full_outer").where(F.col("in_export").isNull() | F.col("in_log").isNull())
    return j.select(
        "session_id",
        F.when(F.col("in_log").isNull(), "unscored").otherwise("unknown").alias("status"),
        F.when(F.col("in_log").isNull(), F.col("visit_date")).alias("visit_date"),
    )


def _f1(tp: Column, fp: Column, fn: Column) -> Column:
    denom = 2 * tp + fp + fn
    return F.when(denom > 0, (2 * tp) / denom).otherwise(F.lit(0.0)).cast("double")


LOGGED_PREDICTION_F1_BY_MONTH_SQL = f"""
WITH x AS (
  SELECT date_trunc('month', p.date_time)::DATE AS month, p.prediction, l.is_action
  FROM prediction_log p JOIN ({SESSION_LABEL_SQL}) l USING (session_id))
SELECT month, tp, fp, fn, CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
FROM (SELECT month,
        count(*) FILTER (WHERE prediction = 1 AND is_action = 1)::BIGINT AS tp,
        count(*) FILTER (WHERE prediction = 1 AND is_action = 0)::BIGINT AS fp,
        count(*) FILTER (WHERE prediction = 0 AND is_action = 1)::BIGINT AS fn
      FROM x GROUP BY month)
"""


def logged_prediction_f1_by_month(log: DataFrame, labels: DataFrame) -> DataFrame:
    """F1 of every logged row against the observed label, per UTC calendar month of the run."""
    x = log.join(labels, "session_id").select(
        F.trunc(utc_date("date_time"), "month").alias("month"), "prediction", "is_action"
    )
    counts = x.groupBy("month").agg(
        F.count(F.when((F.col("prediction") == 1) & (F.col("is_action") == 1), 1)).alias("tp"),
        F.count(F.when((F.col("prediction") == 1) & (F.col("is_action") == 0), 1)).alias("fp"),
        F.count(F.when((F.col("prediction") == 0) & (F.col("is_action") == 1), 1)).alias("fn"),
    )
    return counts.withColumn("f1", _f1(F.col("tp"), F.col("fp"), F.col("fn")))


F1_SCORES_SQL = f"""
WITH p AS (SELECT session_id, arg_max(prediction, id) AS prediction FROM prediction_log GROUP BY session_id),
     x AS (SELECT p.prediction, l.is_action FROM p LEFT JOIN ({SESSION_LABEL_SQL}) l USING (session_id))
SELECT tp, fp, fn, tn, n_unlabelled,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
FROM (SELECT count(*) FILTER (WHERE prediction = 1 AND is_action = 1)::BIGINT AS tp,
             count(*) FILTER (WHERE prediction = 1 AND is_action = 0)::BIGINT AS fp,
             count(*) FILTER (WHERE prediction = 0 AND is_action = 1)::BIGINT AS fn,
             count(*) FILTER (WHERE prediction = 0 AND is_action = 0)::BIGINT AS tn,
             count(*) FILTER (WHERE is_action IS NULL)::BIGINT AS n_unlabelled FROM x)
"""


def f1_scores(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Positive-class F1 of (session_id, prediction) rows against labels; one row."""
    x = predictions.join(labels, "session_id", "left")
    pred, lab = F.col("prediction"), F.col("is_action")
    counts = x.agg(
        F.count(F.when((pred == 1) & (lab == 1), 1)).alias("tp"),
        F.count(F.when((pred == 1) & (lab == 0), 1)).alias("fp"),
        F.count(F.when((pred == 0) & (lab == 1), 1)).alias("fn"),
        F.count(F.when((pred == 0) & (lab == 0), 1)).alias("tn"),
        F.count(F.when(lab.isNull(), 1)).alias("n_unlabelled"),
    )
    return counts.withColumn("f1", _f1(F.col("tp"), F.col("fp"), F.col("fn")))


WRITE_PREDICTIONS_CSV_SQL = "SELECT session_id, arg_max(prediction, id) AS prediction FROM prediction_log GROUP BY session_id"


LOG_ROWS_SQL = "SELECT id, session_id, prediction, date_time FROM prediction_log"

CURRENT_PREDICTIONS_SQL = (
    "SELECT session_id, id, prediction, date_time FROM (" + LATEST_PREDICTION_PER_SESSION_SQL + ")"
)

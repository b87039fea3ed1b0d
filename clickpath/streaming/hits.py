"""Structured Streaming jobs over the hit export read as a stream of files.

State lives in Spark's state store under the query's checkpoint, so a stopped query resumes
where it left off without counting a row twice. Exact duplicate rows (same ``row_id``) are
dropped with ``dropDuplicatesWithinWatermark``, whose state expires with the watermark.

Aggregates run in update mode into a micro-batch sink that writes each batch's changed rows
to its own folder (``_batch=<id>``); a retried batch rewrites the same folder, so the sink is
idempotent. The current result is the latest row per key over all batch folders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpath.config import DEFAULTS, Settings
from clickpath.functions import extract_vehicle, flag_action
from clickpath.operators.blocks import source_block
from clickpath.operators.hits import ENRICHED_HITS_SQL, enrich_hits
from clickpath.runtime import read_written

HITS_STREAM_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("hit_date", T.DateType()),
        T.StructField("hit_time", T.DoubleType()),
        T.StructField("hit_number", T.LongType()),
        T.StructField("hit_type", T.StringType()),
        T.StructField("hit_referer", T.StringType()),
        T.StructField("hit_page_path", T.StringType()),
        T.StructField("event_category", T.StringType()),
        T.StructField("event_action", T.StringType()),
        T.StructField("event_label", T.StringType()),
        T.StructField("event_value", T.DoubleType()),
        T.StructField("batch_date", T.DateType()),
    ]
)


def read_hits_stream(spark: SparkSession, source: str, files_per_trigger: int = 1) -> DataFrame:
    """Hit files (Parquet) as a stream, in file order, a few files per micro-batch."""
    return (
        spark.readStream.schema(HITS_STREAM_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source)
    )


def batch_sink(out_dir: str):
    """foreachBatch writer: each micro-batch's rows go to ``out_dir/_batch=<id>`` (idempotent)."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/_batch={batch_id}")

    return write


def latest_by_key(spark: SparkSession, out_dir: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The newest row per key over all micro-batch folders of ``batch_sink``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(out_dir)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(out_dir)
    cols = [c for c in rows.columns if c not in (*keys, "_batch")]
    best = F.max(F.struct("_batch", *cols)).alias("b")
    return rows.groupBy(*keys).agg(best).select(*keys, *[F.col(f"b.{c}").alias(c) for c in cols])


def _run(query_writer, checkpoint: str):
    """Runs a query over everything available now, then stops; the checkpoint keeps its progress."""
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def session_labels_stream(hits: DataFrame, settings: Settings = DEFAULTS, dedupe_delay: str = "1 day") -> DataFrame:
    """Per session: label (max flag), distinct hits and latest export day, updated per batch."""
    stamped = hits.withColumn("_batch_ts", F.col("batch_date").cast("timestamp"))
    unique = stamped.withWatermark("_batch_ts", dedupe_delay).dropDuplicatesWithinWatermark(["row_id"])
    return unique.groupBy("session_id").agg(
        F.max(flag_action("event_action", settings.target_actions)).alias("is_action"),
        F.count(F.lit(1)).alias("n_hits"),
        F.max("batch_date").alias("last_batch_date"),
    )


def run_session_labels(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                       files_per_trigger: int = 1) -> DataFrame:
    """Processes every available hit file, then returns the current session labels."""
    agg = session_labels_stream(read_hits_stream(spark, source, files_per_trigger))
    _run(agg.writeStream.outputMode("update").foreachBatch(batch_sink(out_dir)), checkpoint)
    return current_session_labels(spark, out_dir)


def current_session_labels(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = "session_id string, is_action int, n_hits bigint, last_batch_date date"
    cur = latest_by_key(spark, out_dir, ["session_id"], schema)
    return cur.select("session_id", F.col("is_action").cast("int").alias("is_action"), "n_hits", "last_batch_date")


def vehicle_views_stream(hits: DataFrame, lateness: str = "7 days") -> DataFrame:
    """Distinct hits per (hit_date, vehicle, session), with a 7-day watermark on the event day."""
    stamped = hits.withColumn("_hit_ts", F.col("hit_date").cast("timestamp"))
    unique = stamped.withWatermark("_hit_ts", lateness).dropDuplicatesWithinWatermark(["row_id"])
    with_vehicle = unique.select("_hit_ts", "hit_date", "session_id", extract_vehicle("hit_page_path").alias("vehicle"))
    return (
        with_vehicle.where(F.col("vehicle").isNotNull())
        .groupBy("_hit_ts", "hit_date", "vehicle", "session_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .drop("_hit_ts")
    )


def run_vehicle_views(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                      files_per_trigger: int = 1) -> DataFrame:
    agg = vehicle_views_stream(read_hits_stream(spark, source, files_per_trigger))
    _run(agg.writeStream.outputMode("update").foreachBatch(batch_sink(out_dir)), checkpoint)
    return current_vehicle_views(spark, out_dir)


def current_vehicle_views(spark: SparkSession, out_dir: str) -> DataFrame:
    """(hit_date, vehicle, n_views, n_sessions) from the per-session counts."""
    schema = "hit_date date, vehicle string, session_id string, n bigint"
    cur = latest_by_key(spark, out_dir, ["hit_date", "vehicle", "session_id"], schema)
    return cur.groupBy("hit_date", "vehicle").agg(
        F.sum("n").cast("bigint").alias("n_views"), F.count(F.lit(1)).alias("n_sessions")
    )


STAGED_HITS = "session_id string, url_source string, is_action int, _batch long, batch_date date"


def daily_source_rates_sink(stage_dir: str, out_dir: str, settings: Settings = DEFAULTS):
    """foreachBatch writer that stages a batch's hits by export day and emits completed days.

    A day is complete once a later export day has been staged. Each completed day's final source
    block is written to ``out_dir/batch_date=<day>`` (overwrite, so a retried batch is harmless).
    """

    def write(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        staged = enrich_hits(df, settings, keep=["batch_date", "session_id"]).select(
            "batch_date", "session_id", "url_source", "is_action"
        )
        staged.write.mode("overwrite").partitionBy("batch_date").parquet(f"{stage_dir}/_batch={batch_id}")
        emit_completed_days(spark, stage_dir, out_dir, settings, final=False)

    return write


def emit_completed_days(spark: SparkSession, stage_dir: str, out_dir: str, settings: Settings = DEFAULTS,
                        final: bool = False) -> None:
    """Writes the source block of every staged day that is complete and not yet written.

    Hits are staged by export day, so only those of open days are read. All complete days are
    computed in one plan keyed by day and written with dynamic partition overwrite (a rerun
    rewrites a day whole); they are then recorded in a manifest, also where their block is empty.
    """
    manifest = f"{stage_dir.rstrip('/')}__emitted"
    done = [r["batch_date"] for r in read_written(spark, manifest, "batch_date date").distinct().collect()]
    staged = read_written(spark, stage_dir, STAGED_HITS).drop("_batch").where(~F.col("batch_date").isin(done))
    days = sorted(r["batch_date"] for r in staged.select("batch_date").distinct().collect())
    todo = days if final else days[:-1]
    if not todo:
        return
    rows = staged.where(F.col("batch_date").isin(todo))
    block = source_block(rows, settings, batch_keys=["batch_date"])
    (
        block.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_date").parquet(out_dir)
    )
    spark.createDataFrame([(d,) for d in todo], "batch_date date").write.mode("append").parquet(manifest)


def run_daily_source_rates(spark: SparkSession, source: str, stage_dir: str, out_dir: str, checkpoint: str,
                           files_per_trigger: int = 1, settings: Settings = DEFAULTS, ended: bool = False) -> DataFrame:
    """Streams hit files; each export day's pruned source block is emitted once, when complete.

    The last day stays open for later files unless the caller says that the stream has ``ended``.
    """
    stream = read_hits_stream(spark, source, files_per_trigger)
    _run(stream.writeStream.foreachBatch(daily_source_rates_sink(stage_dir, out_dir, settings)), checkpoint)
    emit_completed_days(spark, stage_dir, out_dir, settings, final=ended)
    schema = "session_id string, url_source string, rate double, batch_date date"
    return read_written(spark, out_dir, schema).select("batch_date", "session_id", "url_source", "rate")


SESSION_LABELS_SQL = f"""
SELECT session_id, max(is_action)::INTEGER AS is_action, count(DISTINCT row_id)::BIGINT AS n_hits,
       max(batch_date) AS last_batch_date
FROM ({ENRICHED_HITS_SQL}) GROUP BY session_id
"""

VEHICLE_VIEWS_SQL = f"""
SELECT hit_date, vehicle, count(DISTINCT row_id)::BIGINT AS n_views, count(DISTINCT session_id)::BIGINT AS n_sessions
FROM ({ENRICHED_HITS_SQL}) WHERE vehicle IS NOT NULL GROUP BY hit_date, vehicle
"""


"""The prediction log: an append-only catalog table ``(id, session_id, prediction, date_time)``.

The table is an external Parquet table. Appends add files; rewrites (deduplication, merges)
write a complete new version into a fresh folder and then repoint the table at it with
``ALTER TABLE ... SET LOCATION``, a single catalog update, so readers see either the old or the
new rows and never a half-written state. Earlier versions stay in place for retention jobs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.schemas import PREDICTION_LOG

LOG_DDL = "id BIGINT, session_id STRING, prediction INT, date_time TIMESTAMP"


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def ensure_predictions_table(spark: SparkSession, name: str, location: str, ddl: str = LOG_DDL) -> DataFrame:
    """Creates the log table at ``location`` unless a table of that name exists; returns its rows."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet LOCATION {_quote(location)}")
    return spark.table(name)


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"]


def number_rows(df: DataFrame, start: int, order: list[str], buckets: int | None = None) -> DataFrame:
    """Adds ``id`` = ``start`` + 1, 2, ... in ``order``, computed without a global sort.

    Rows are hashed into buckets by the ordering columns; the bucket sizes (one number per
    bucket) are counted and turned into offsets, and rows are numbered within their bucket.
    The numbering is a pure function of the rows, so a recomputed task yields the same ids.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(n)).cast("int"))
    sizes = sorted((r["_bucket"], r["count"]) for r in tagged.groupBy("_bucket").count().collect())
    offsets, total = [], 0
    for b, c in sizes:
        offsets.append((b, total))
        total += c
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_bucket int, _offset long")
    w = Window.partitionBy("_bucket").orderBy(*order)
    numbered = tagged.join(F.broadcast(offset_df), "_bucket").withColumn(
        "id", F.lit(start) + F.col("_offset") + F.row_number().over(w)
    )
    return numbered.drop("_bucket", "_offset")


def append_predictions(spark: SparkSession, name: str, location: str, predictions: DataFrame, as_of) -> DataFrame:
    """Appends one row per prediction with ``date_time = as_of`` and ids above the current maximum.

    The table is created first when absent. Earlier rows are never rewritten; appending the same
    predictions again adds them again, as reruns do.
    """
    log = ensure_predictions_table(spark, name, location)
    current = log.agg(F.max("id").alias("m")).collect()[0]["m"] or 0
    rows = predictions.select("session_id", F.col("prediction").cast("int").alias("prediction"))
    new = number_rows(rows, current, ["session_id", "prediction"])
    new = new.select("id", "session_id", "prediction", F.lit(as_of).cast("timestamp").alias("date_time"))
    new.write.insertInto(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def replace_rows(spark: SparkSession, name: str, rows: DataFrame, versions_root: str | None = None) -> DataFrame:
    """Atomically replaces the table's rows: write a new version, then repoint the table."""
    base = versions_root or table_location(spark, name).rstrip("/") + "__versions"
    target = f"{base}/v-{uuid.uuid4().hex}"
    rows.select(*[F.col(f.name).cast(f.dataType) for f in spark.table(name).schema.fields]).write.parquet(target)
    spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote(target)}")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def merge_by_session(spark: SparkSession, name: str, source: DataFrame, key: str = "session_id") -> DataFrame:
    """Upsert: source rows replace or insert by key, target rows without a source row stay.

    Expressed as an anti join plus a union, written as a new version of the table. Merging the
    same source twice gives the same rows.
    """
    target = spark.table(name)
    cols = target.columns
    kept = target.join(source.select(key), key, "left_anti")
    merged = kept.select(*cols).unionByName(source.select(*cols))
    return replace_rows(spark, name, merged)

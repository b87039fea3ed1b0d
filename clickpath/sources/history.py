"""Session and hit history that daily deliveries are loaded into, each of them once.

The history is the exported tables plus a folder of loaded records, partitioned by delivered file. A
ledger keeps a range of row ids for every delivery before its records are written, and notes the
delivery as loaded when both tables have them. A load that stops in between is done again with the
same ids, and replaces the partitions that it had written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.config import DEFAULTS, Settings
from clickpath.functions import flag_action
from clickpath.runtime import materialize, read_written
from clickpath.schemas import HIT_TABLE, SESSION_TABLE
from clickpath.sources.landing import typed_records, parsed_documents

TABLES = {"sessions": SESSION_TABLE, "hits": HIT_TABLE}
PLANNED = "kind string, path string, arrived_at timestamp, file string, batch_date date, n_records long, first_row_id long"
LOADED = "path string, arrived_at timestamp"


@dataclass(frozen=True)
class History:
    """The exported ``sessions`` and ``hits`` tables and the folder that deliveries are loaded into."""

    sessions: DataFrame
    hits: DataFrame
    folder: str

    def read(self, kind: str) -> DataFrame:
        """All rows of one table, exported and loaded."""
        exported = getattr(self, kind)
        loaded = read_written(exported.sparkSession, f"{self.folder}/{kind}", TABLES[kind])
        return exported.select(*TABLES[kind].names).unionByName(loaded.select(*TABLES[kind].names))


def _plan(history: History, documents: dict[str, DataFrame]) -> DataFrame:
    """Deliveries that are not loaded yet, each with its range of row ids; new ones are entered in the ledger."""
    spark, ledger = history.sessions.sparkSession, f"{history.folder}/planned"
    planned, loaded = read_written(spark, ledger, PLANNED), read_written(spark, f"{history.folder}/loaded", LOADED)
    for kind, parsed in documents.items():
        new = parsed.where("problem is null").join(planned, ["path", "arrived_at"], "left_anti").select(
            F.lit(kind).alias("kind"), "path", "arrived_at", F.sha1("path").alias("file"), "batch_date", F.size("records").cast("long").alias("n_records"))
        top = getattr(history, kind).agg(F.coalesce(F.max("row_id"), F.lit(0)).alias("top")).first().top
        given = planned.where(F.col("kind") == kind).agg(F.max(F.col("first_row_id") + F.col("n_records"))).first()[0]
        # One row per delivered file, so a single window over them stays small.
        earlier = Window.orderBy("path", "arrived_at").rowsBetween(Window.unboundedPreceding, -1)
        first = F.lit(max(top + 1, given or 0)) + F.coalesce(F.sum("n_records").over(earlier), F.lit(0))
        materialize(new.withColumn("first_row_id", first)).write.mode("append").parquet(ledger)
    return materialize(read_written(spark, ledger, PLANNED).join(loaded, ["path", "arrived_at"], "left_anti"))


def load_deliveries(history: History, files: DataFrame) -> None:
    """Adds the records of all daily files to the history; deliveries loaded before are left alone.

    The latest delivery of a path counts and replaces records of an earlier one. Each record becomes a row with
    the file's date and an unused row id. Malformed files and records without a session id go to ``quarantine``.
    """
    documents = {kind: materialize(parsed_documents(files, kind)) for kind in TABLES}
    todo = _plan(history, documents)
    for kind, parsed in documents.items():
        placed = parsed.join(todo.select("path", "arrived_at", "file", "first_row_id"), ["path", "arrived_at"]).select(
            "batch_date", "file", "first_row_id", F.posexplode("records").alias("place", "r"))
        rows = typed_records(placed.withColumn("row_id", F.col("first_row_id") + F.col("place")), kind, ("file", "row_id", "batch_date"))
        rows = materialize(rows)
        for part, target in ((rows.where("session_id is not null"), kind), (rows.where("session_id is null"), f"quarantine/{kind}")):
            _replace_files(part, f"{history.folder}/{target}")
        _replace_files(parsed.where("problem is not null").select("feed", "batch_date", "path", "arrived_at", "problem", F.sha1("path").alias("file")),
                       f"{history.folder}/quarantine/files")
    todo.select("path", "arrived_at").write.mode("append").parquet(f"{history.folder}/loaded")


def _replace_files(rows: DataFrame, path: str) -> None:
    """Writes rows partitioned by delivered file; a file written before is replaced, the others stay."""
    rows.repartition("file").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file").parquet(path)


def history_summary(history: History, settings: Settings = DEFAULTS) -> DataFrame:
    """Per session id of either table: distinct rows in both, the label and the latest export day."""
    sessions = history.read("sessions").groupBy("session_id").agg(
        F.count_distinct("row_id").alias("n_session_rows"), F.max("batch_date").alias("session_day"))
    hits = history.read("hits").groupBy("session_id").agg(
        F.count_distinct("row_id").alias("n_hits"), F.max(flag_action("event_action", settings.target_actions)).cast("int").alias("is_action"),
        F.max("batch_date").alias("hit_day"))
    return sessions.join(hits, "session_id", "full_outer").select(
        "session_id", F.coalesce("n_session_rows", F.lit(0)).alias("n_session_rows"), F.coalesce("n_hits", F.lit(0)).alias("n_hits"),
        "is_action", F.greatest("session_day", "hit_day").alias("last_batch_date"))

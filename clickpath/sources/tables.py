"""Access to the warehouse tables the jobs read: one Parquet dataset per table under a root folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazily opened tables of one warehouse root (no data is read until an action runs)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def ga_hits(self) -> DataFrame:
        return self.table("ga_hits")

    @cached_property
    def ga_sessions(self) -> DataFrame:
        return self.table("ga_sessions")

    @cached_property
    def landing_files(self) -> DataFrame:
        return self.table("landing_files")

    @cached_property
    def prediction_log(self) -> DataFrame:
        return self.table("prediction_log")

    @cached_property
    def model_features(self) -> DataFrame:
        return self.table("model_features")

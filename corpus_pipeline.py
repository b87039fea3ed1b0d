"""Prepares a training corpus: drops poor text and duplicates, mixes the sources and encodes the rest.

Each stage reads what the stage before it wrote, so a failed run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpath.llm import bpe, mixing, near_dedup, quality, substring_dedup
from clickpath.runtime import materialize
from clickpath.sources.tables import read_table


def drop_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents whose quality score reaches the threshold."""
    return quality.keep_good(spark, docs, sf_dir)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_dedup.keep_one_of_each(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that another document already holds; documents left without text go."""
    return substring_dedup.keep_new_text(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draws documents so that sources reach their target shares; a document may come up to three times."""
    return mixing.draw_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document drawn."""
    return bpe.encode_documents(docs)


STAGES = [
    ("quality classifier", drop_poor_text),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mixing", mix_sources),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs all stages over ``documents``; the result has one row for each document drawn."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

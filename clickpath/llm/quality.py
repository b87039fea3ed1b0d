"""Quality scores from compression: text that a dictionary of good text packs better is good text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.labelled import fit_logistic, fold, labelled_sample, logistic
from clickpath.sources.tables import read_table

FOLDS = 5
THRESHOLD = 0.3


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    weights: tuple[float, ...]


class _Compressors:
    def __init__(self, model_good: bytes, model_bad: bytes):
        self.good, self.bad = (
            zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False,
                                     write_dict_id=False) if d else zstandard.ZstdCompressor()
            for d in (model_good, model_bad))

    def features(self, text: str | None) -> tuple[float, float]:
        """The normalised difference of the two compressed sizes, and how far the text packs at all."""
        raw = (text or "").encode("utf-8", "replace")
        good, bad = len(self.good.compress(raw)), len(self.bad.compress(raw))
        return (bad - good) / max(good, bad), float(np.log(min(good, bad) / (len(raw) + 20)))


def _dictionary(texts: list[str], size: int) -> bytes:
    """A trained dictionary; too little text to train on gives a plain-content one."""
    samples = [t.encode("utf-8", "replace") for t in texts if t]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 2000, dictionary_size: int = 110_000) -> QualityModel:
    """Learns dictionaries and calibration from at most ``per_class`` documents of each class.

    Half of the sample builds the dictionaries, the other half calibrates the score. Classes weigh
    as often as they occur in ``labels``, fold 0 left out. Without labels of both classes every score is 0.5.
    """
    rows = labelled_sample(docs, labels, "quality", FOLDS, per_class).collect()
    rows.sort(key=lambda r: (r.doc_id, r.text))
    halves = {v: [r.text for r in rows if r.label == v] for v in (0, 1)}
    if min(map(len, halves.values())) < 2:
        return QualityModel(b"", b"", (0.0, 0.0, 0.0))
    good, bad = (_dictionary(halves[v][::2], dictionary_size) for v in (1, 0))
    tool = _Compressors(good, bad)
    x = np.array([tool.features(t) for v in (0, 1) for t in halves[v][1::2]])
    y = np.repeat([0.0, 1.0], [len(halves[v][1::2]) for v in (0, 1)])
    weights = fit_logistic(x, y)
    taught = labels.where(fold(F.col("doc_id"), FOLDS) != 0)
    counts = {r.quality: r["count"] for r in taught.groupBy("quality").count().collect()}
    # The sample is balanced differently from the labels; the intercept takes the true odds.
    weights[-1] += np.log(counts[1] / counts[0]) - np.log(y.sum() / (len(y) - y.sum()))
    return QualityModel(good, bad, tuple(map(float, weights)))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """All columns of ``docs`` plus ``quality_score`` (0 to 1) of the whole text; null text counts as empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool, weights = _Compressors(model.good, model.bad), np.array(model.weights)
        for batch in batches:
            x = np.array([tool.features(t.as_py()) for t in batch.column("text")]).reshape(-1, 2)
            yield batch.append_column("quality_score", pa.array(logistic(x, weights)))

    docs = docs.drop("quality_score")
    return docs.mapInArrow(score, docs.select("*").schema.add("quality_score", "double"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every document; held-out rows taught nothing."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, root, "labels"))
    return score_quality(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), FOLDS) == 0).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted"))


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents whose quality score reaches the threshold, unchanged whatever columns they have."""
    model = fit_quality(docs, read_table(spark, root, "labels"))
    scored = score_quality(docs.select("text", F.struct("*").alias("document")), model)
    return scored.where(F.col("quality_score") >= THRESHOLD).select("document.*")

"""Language prediction in two steps: the family first, then the language within it.

Both steps let linear support vector machines vote, one for each pair of classes, on the letter
trigrams of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.labelled import fold
from clickpath.llm.words import blocks
from clickpath.sources.tables import read_table

FOLDS, HELD_OUT = 4, 2
UNDETERMINED = "und"
DIMENSIONS = 4096

# ISO 639-1 codes by language family; a code that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fo", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv", "yi"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "rm", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu", "se"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
}


def family_of(lang: str) -> str:
    return next((name for name, codes in FAMILIES.items() if lang.lower().split("-")[0] in codes), lang)


# Bytes that never belong to letters become spaces; all others, multi-byte letters included, stay.
_LETTERS = np.full(256, 32, np.uint32)
_LETTERS[128:] = np.arange(128, 256)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)


def trigram_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Rows of hashed letter-trigram shares under a square root; blocks of texts at a time."""
    for _, _, raw, bounds in blocks(pc.utf8_lower(texts)):
        codes = _LETTERS[raw]
        grams = ((codes[:-2] * np.uint32(961) + codes[1:-1] * np.uint32(31) + codes[2:]) * np.uint32(2654435761)) >> np.uint32(20)
        blank = (codes[1:-1] == 32) & ((codes[:-2] == 32) | (codes[2:] == 32))
        rows = np.zeros((len(bounds) - 1, DIMENSIONS), np.float32)
        for i, (start, end) in enumerate(zip(bounds[:-1], bounds[1:])):
            kept = grams[start:max(start, end - 2)][~blank[start:max(start, end - 2)]]
            if len(kept):
                rows[i] = np.sqrt(np.bincount(kept, minlength=DIMENSIONS) / len(kept))
        yield rows


@dataclass(frozen=True)
class Vote:
    """One-versus-one machines over ``classes``: row k of ``weights`` tells ``pairs[k]`` apart."""

    classes: tuple[str, ...]
    pairs: tuple[tuple[int, int], ...]
    weights: np.ndarray
    offsets: np.ndarray

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class with most wins (ties to the larger margin sum) and its weakest winning share."""
        wins = np.zeros((len(x), len(self.classes)))
        weakest = np.ones((len(x), len(self.classes)))
        for k, (a, b) in enumerate(self.pairs):
            share = 1 / (1 + np.exp(-np.clip(3 * (x @ self.weights[k] + self.offsets[k]), -30, 30)))
            for side, value in ((a, share), (b, 1 - share)):
                wins[:, side] += (value >= 0.5) + 1e-3 * value
                weakest[:, side] = np.minimum(weakest[:, side], value)
        best = wins.argmax(1)
        return best, weakest[np.arange(len(x)), best]


def _fit_vote(rows: DataFrame, column: str, classes: list[str]) -> Vote:
    pairs = tuple(combinations(range(len(classes)), 2))
    weights, offsets = np.zeros((len(pairs), DIMENSIONS), np.float32), np.zeros(len(pairs))
    for k, (a, b) in enumerate(pairs):
        pair = rows.where(F.col(column).isin(classes[a], classes[b])).select(
            "features", (F.col(column) == classes[a]).cast("double").alias("label"))
        model = LinearSVC(maxIter=30, regParam=1e-4, standardization=False).fit(pair)
        weights[k], offsets[k] = model.coefficients.toArray(), model.intercept
    return Vote(tuple(classes), pairs, weights, offsets)


@dataclass(frozen=True)
class LanguageModel:
    families: Vote
    languages: dict[str, Vote]


def fit_languages(labelled: DataFrame, per_language: int = 500) -> LanguageModel | None:
    """Learns from up to ``per_language`` rows ``(doc_id, text, lang)`` of each language, picked by hash.

    None if there is no row to learn from.
    """
    usable = labelled.where("lang is not null and text is not null and text rlike '\\\\p{L}'")
    counts = usable.groupBy("lang").count().collect()
    if not counts:
        return None
    # Picks a share of each language by hash and keeps at most the bound, so no text is sorted.
    share = F.coalesce(*[F.when(F.col("lang") == r.lang, min(1.0, 1.2 * per_language / r["count"])) for r in counts])
    unit = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 30)) / float(1 << 30)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for x in trigram_features(batch.column("text")):
                yield pa.record_batch([batch.column("lang").slice(first, len(x)), batch.column("family").slice(first, len(x)),
                                       pa.array(list(x), pa.list_(pa.float32()))], ["lang", "family", "x"])
                first += len(x)

    langs = sorted(r.lang for r in counts)
    family = F.coalesce(*[F.when(F.col("lang") == x, family_of(x)) for x in langs])
    rows = (usable.where(unit < share).select("lang", family.alias("family"), "text")
            .mapInArrow(features, "lang string, family string, x array<float>")
            .select("lang", "family", array_to_vector(F.col("x").cast("array<double>")).alias("features"))
            .coalesce(8).persist())
    try:
        members: dict[str, list[str]] = {}
        for lang in langs:
            members.setdefault(family_of(lang), []).append(lang)
        return LanguageModel(_fit_vote(rows, "family", sorted(members)),
                             {name: _fit_vote(rows, "lang", inside) for name, inside in members.items()})
    finally:
        rows.unpersist()


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every whole text; ``und`` with score 0 for texts without a letter."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, langs, scores = batch.column("text"), [], []
            lettered = [model is not None and t is not None and any(map(str.isalpha, t)) for t in texts.to_pylist()]
            for x in trigram_features(texts) if model else ():
                families, shares = model.families.predict(x)
                found, sure = np.empty(len(x), object), np.empty(len(x))
                for k, name in enumerate(model.families.classes):
                    inside = families == k
                    if inside.any():
                        best, score = model.languages[name].predict(x[inside])
                        found[inside] = np.array(model.languages[name].classes, object)[best]
                        sure[inside] = shares[inside] * score
                langs += found.tolist()
                scores += sure.tolist()
            kept = [(a, b) if ok else (UNDETERMINED, 0.0) for a, b, ok in zip(langs or lettered, scores or lettered, lettered)]
            yield pa.record_batch([batch.column("doc_id"), pa.array([k[0] for k in kept], pa.string()),
                                   pa.array([k[1] for k in kept], pa.float64())], ["doc_id", "lang_pred", "score"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(predict, docs.drop("text").schema.add("lang_pred", "string").add("score", "double"))


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score)`` for every document; held-out rows taught nothing."""
    docs = read_table(spark, root, "documents")
    held_out = fold(F.col("doc_id"), FOLDS) == HELD_OUT
    model = fit_languages(docs.where(~held_out).select("doc_id", "text", "lang"))
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

"""Toxicity scores: learned terms, found despite typing errors and weighed by what surrounds them."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.labelled import fit_logistic, fold, labelled_sample, logistic
from clickpath.sources.tables import read_table

FOLDS = 5
THRESHOLD = 0.5
WORD = re.compile(r"\w+")
OPENING, CLOSING = "\"“„«", "\"”“»"
STEM = "*"


def learn_lexicon(sample: DataFrame, min_docs: int = 3, min_lift: float = 20.0) -> list[str]:
    """Words and stems (ending in ``*``) that mark toxic documents of a labelled sample.

    An entry is in at least ``min_docs`` and 1% of the toxic documents and ``min_lift`` times as
    frequent there as in clean ones. A stem stands for a family of words none of which dominates.
    No entry is left out; their number is bounded by that of the distinct words in the toxic sample.
    """
    words = sample.select("doc_id", "label", F.explode(F.array_distinct(
        F.expr(r"regexp_extract_all(lower(text), '[\\p{L}\\p{N}_]{4,}', 0)"))).alias("word"))
    entries = words.select("doc_id", "label", F.explode(F.array(
        "word", *[F.when(F.length("word") > n, F.concat(F.substring("word", 1, n), F.lit(STEM))) for n in range(4, 9)]
    )).alias("entry")).where("entry is not null").distinct()
    totals = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return []
    counted = (entries.groupBy("entry").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
               .where((F.col("toxic") >= max(min_docs, 0.01 * toxic))
                      & (F.col("toxic") / toxic >= min_lift * (F.col("clean") + 0.3) / clean))
               .orderBy(F.desc("toxic"), F.desc(F.length("entry")), "entry").collect())
    words = {r.entry: r.toxic for r in counted if not r.entry.endswith(STEM)}
    stems: list[str] = []
    for row in (r for r in counted if r.entry.endswith(STEM)):
        stem = row.entry[:-1]
        dominant = max((n for w, n in words.items() if w.startswith(stem)), default=0) > 0.5 * row.toxic
        if not dominant and not any(stem.startswith(s) or s.startswith(stem) for s in stems):
            stems.append(stem)
    kept = [w for w in words if not any(w.startswith(s) for s in stems)]
    return kept + [s + STEM for s in stems]


class TermAutomaton:
    """The lexicon's trie intersected with a Levenshtein automaton, made deterministic as words arrive.

    A state holds the trie nodes reached and the edits spent; most words reach the empty state
    within a few letters. Words of ``fuzzy_length`` letters or more match with one edit, shorter
    words and stems only exactly.
    """

    def __init__(self, lexicon: list[str], fuzzy_length: int = 5, most_states: int = 50_000):
        self.children: list[dict[str, int]] = [{}]
        self.exact: set[int] = set()
        self.fuzzy: set[int] = set()
        self.stems: set[int] = set()
        for term in lexicon:
            node = 0
            for letter in term.removesuffix(STEM):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            if term.endswith(STEM):
                self.stems.add(node)
            else:
                self.exact.add(node)
                if len(term) >= fuzzy_length:
                    self.fuzzy.add(node)
        self.most_states = most_states
        self._reset()

    def _reset(self) -> None:
        self.start = self._closed({(0, 0)})
        self.moves: dict[tuple[frozenset, str], frozenset] = {}

    def _closed(self, state: set[tuple[int, int]]) -> frozenset:
        """Adds the nodes reached by skipping one letter of a term."""
        return frozenset(state | {(child, 1) for node, edits in state if edits == 0 for child in self.children[node].values()})

    def _move(self, state: frozenset, letter: str) -> frozenset:
        after = set()
        for node, edits in state:
            child = self.children[node].get(letter)
            if child is not None:
                after.add((child, edits))
            if edits == 0:
                after.add((node, 1))
                after.update((other, 1) for other in self.children[node].values())
        return self._closed(after)

    def match(self, word: str) -> float:
        """1 for a term or a stem of the lexicon, 0.5 for one edit from a term, else 0."""
        if len(self.moves) > self.most_states:
            self._reset()
        state = self.start
        for letter in word:
            after = self.moves.get((state, letter))
            if after is None:
                after = self.moves[state, letter] = self._move(state, letter)
            state = after
            if not state:
                return 0.0
            if self.stems and any(edits == 0 and node in self.stems for node, edits in state):
                return 1.0
        if any(edits == 0 and node in self.exact for node, edits in state):
            return 1.0
        return 0.5 if any(node in self.fuzzy for node, _ in state) else 0.0


class ToxicityScorer:
    def __init__(self, lexicon: list[str], most_words: int = 300_000):
        self.automaton = TermAutomaton(lexicon)
        self.known: dict[str, float] = {}
        self.most_words = most_words

    def _found(self, words: set[str]) -> set[str]:
        if len(self.known) > self.most_words:
            self.known.clear()
        for word in words.difference(self.known):
            self.known[word] = self.automaton.match(word)
        return {w for w in words if self.known[w]}

    def features(self, text: str | None, window: int = 200) -> tuple[float, float, float]:
        """Log counts of terms used as such and of terms quoted, and of the most terms in one window.

        A term counts as quoted when quotation marks open before and close after it on its line.
        """
        lowered = (text or "").lower()
        found = self._found(set(WORD.findall(lowered)))
        if not found:
            return 0.0, 0.0, 0.0
        used, quoted, places = 0.0, 0.0, []
        for hit in WORD.finditer(lowered):
            weight = self.known[hit[0]] if hit[0] in found else 0
            if not weight:
                continue
            before = lowered[max(0, hit.start() - window):hit.start()].rpartition("\n")[2]
            after = lowered[hit.end():hit.end() + window].partition("\n")[0]
            if before.count('"') % 2 == 1 and '"' in after or any(
                    before.rfind(a) > before.rfind(b) and b in after for a, b in zip(OPENING[1:], CLOSING[1:])):
                quoted += weight
            else:
                used += weight
                places.append((hit.start(), weight))
        densest, first, held = 0.0, 0, 0.0
        for at, weight in places:
            held += weight
            while places[first][0] < at - window:
                held -= places[first][1]
                first += 1
            densest = max(densest, held)
        return float(np.log1p(used)), float(np.log1p(quoted)), float(np.log1p(densest))


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 3000) -> tuple[list[str], tuple[float, ...]]:
    """Lexicon and weights from at most ``per_class`` documents of each class.

    Even hashes build the lexicon, odd ones the weights. Quoted terms never weigh more than a
    quarter of used ones, as labels rarely hold quotations. Without both classes scores are 0.
    """
    sample = labelled_sample(docs, labels, "toxic", FOLDS, per_class)
    half = F.abs(F.xxhash64("doc_id", F.lit(1)) % 2)
    lexicon = learn_lexicon(sample.where(half == 0))
    rows = sample.where(half == 1).collect()
    y = np.array([float(r.label) for r in rows])
    if not lexicon or not 0 < y.sum() < len(y):
        return lexicon, (0.0, 0.0, 0.0, -30.0)
    scorer = ToxicityScorer(lexicon)
    x = np.array([scorer.features(r.text) for r in rows])
    used = fit_logistic(x[:, [0, 2]], y, ridge=0.1)
    return lexicon, (float(used[0]), float(min(max(used[0], 0) / 4, 0.5)), float(used[1]), float(used[2]))


def score_toxicity(docs: DataFrame, lexicon: list[str], weights: tuple[float, ...]) -> DataFrame:
    """``(doc_id, toxicity)`` with a score from 0 to 1 for every whole text; null text counts as empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = ToxicityScorer(lexicon)
        for batch in batches:
            x = np.array([scorer.features(t.as_py()) for t in batch.column("text")]).reshape(-1, 3)
            yield pa.record_batch([batch.column("doc_id"), pa.array(logistic(x, np.array(weights)))], ["doc_id", "toxicity"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(score, docs.drop("text").schema.add("toxicity", "double"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every document; held-out rows taught nothing."""
    docs = read_table(spark, root, "documents")
    lexicon, weights = fit_toxicity(docs, read_table(spark, root, "labels"))
    return score_toxicity(docs, lexicon, weights).select(
        "doc_id", (fold(F.col("doc_id"), FOLDS) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))

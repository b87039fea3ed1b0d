"""Quality, toxicity and language scores on small labelled texts, all made up for these tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from clickpath.llm import labelled as labelled_rows
from clickpath.llm import language, quality, toxicity

WORDS = {"en": "the of and with from this house river water green light under".split(),
         "de": "der und nicht schön straße über wasser licht haus grün unter mit".split(),
         "fr": "le des une dans rivière verte lumière sous maison avec être où".split(),
         "es": "el los una en río verde luz bajo casa con niño año".split()}


def prose(seed: int, lang: str = "en", words: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS[lang], k=words))


@pytest.fixture(scope="module")
def labelled(spark):
    docs, labels = [], []
    for i in range(240):
        poor, toxic = i % 4 == 0, i % 5 == 0
        text = prose(i)
        if toxic:
            text = text.replace("house", "zonkhead", 2) + " zonkhead dreckling"
        docs.append((i, text.upper().replace(" ", "!! ") if poor else text))
        labels.append((i, int(not poor), int(toxic)))
    docs += [(1000, None), (1001, ""), (None, prose(1)), (3, docs[3][1])]
    labels += [(None, 1, 1), (5000, None, None)]
    return (spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' AS quality_score", "1 AS label"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def test_quality_parts_good_from_bad_and_keeps_every_row(labelled):
    docs, labels = labelled
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()
    assert len(scored) == docs.count() and all(0 <= r.quality_score <= 1 for r in scored)
    held_out = [r for r in scored if r.doc_id is not None and r.doc_id < 240]
    right = sum((r.quality_score >= 0.5) == (r.doc_id % 4 != 0) for r in held_out)
    assert right >= 0.95 * len(held_out)


def test_held_out_labels_teach_nothing(labelled):
    docs, labels = labelled
    held_out = labelled_rows.fold(F.col("doc_id"), quality.FOLDS) == 0
    changed = labels.withColumn("quality", F.when(held_out, 0).otherwise(F.col("quality")))
    assert changed.exceptAll(labels).count() > 10
    assert quality.fit_quality(docs, changed) == quality.fit_quality(docs, labels)


def test_good_documents_keep_columns_of_any_name(labelled, tmp_path):
    docs, labels = labelled
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    kept = quality.keep_good(docs.sparkSession, docs, str(tmp_path))
    assert kept.columns == docs.columns and {r.quality_score for r in kept.collect()} == {"x"}


def test_scores_without_labels_are_neutral(labelled):
    docs, labels = labelled
    none = labels.limit(0)
    assert {r.quality_score for r in quality.score_quality(docs, quality.fit_quality(docs, none)).collect()} == {0.5}
    assert max(r.toxicity for r in toxicity.score_toxicity(docs, *toxicity.fit_toxicity(docs, none)).collect()) < 0.01


def test_toxicity_finds_learned_terms(labelled):
    docs, labels = labelled
    scored = toxicity.score_toxicity(docs, *toxicity.fit_toxicity(docs, labels)).collect()
    known = [r for r in scored if r.doc_id is not None and r.doc_id < 240]
    assert sum((r.toxicity >= 0.5) == (r.doc_id % 5 == 0) for r in known) >= 0.95 * len(known)


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_equals_edit_distance():
    terms = ["zonkhead", "dreck", "abc"]
    automaton = toxicity.TermAutomaton([*terms, "grumb*"])
    rng = random.Random(3)
    for _ in range(3000):
        word = list(rng.choice(terms))
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(word))
            word[at:at + rng.randrange(2)] = rng.choices("zonkheadrbc", k=rng.randrange(2))
            word = word or ["z"]
        word = "".join(word)
        near = min(_edits(word, t) if len(t) >= 5 else 9 * (word != t) for t in terms)
        assert automaton.match(word) == {0: 1.0, 1: 0.5}.get(near, 0.0), word
    assert automaton.match("grumbling") == 1.0 and automaton.match("grum") == 0.0


def test_quoted_terms_count_apart():
    scorer = toxicity.ToxicityScorer(["zonkhead"])
    used, quoted = scorer.features("you zonkhead"), scorer.features('they wrote "you zonkhead" there')
    assert used[0] > 0 and used[1] == 0 and quoted[0] == 0 and quoted[1] > 0


def test_language_is_predicted_and_undetermined_without_letters(spark):
    rows = [(i, prose(i, lang), lang) for i, lang in enumerate(["en", "de", "fr", "es"] * 40)]
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 + 3 = !", "de"), (902, "", None)], "doc_id long, text string, lang string")
    model = language.fit_languages(docs.where("doc_id % 4 < 4 and doc_id < 120"))
    found = {r.doc_id: r for r in language.predict_languages(docs, model).collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang in rows if i >= 120) >= 38
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (900, 901, 902))
    assert {r.lang_pred for r in language.predict_languages(docs, None).collect()} == {"und"}

"""Jobs over whole tables: a row for each document, labels that must not teach, and the pipeline."""

from __future__ import annotations

import os
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clickpath.llm import alignment, bpe, language, mixing, near_dedup, neighbours, quality, simhash, substring_dedup, toxicity

from sql_rows import sf_dir

SMALL = sf_dir("sf0.001")
JOBS = {
    mixing.mixed_sources: "doc_id size source_size target taken",
    near_dedup.near_duplicate_documents: "doc_id n_shingles component_id kept",
    substring_dedup.documents_without_repeats: "doc_id",
    bpe.encoded_documents: "doc_id n_tokens ids_sha256 decoded_sha256",
    alignment.aligned_documents: "doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256",
    simhash.close_fingerprints: "doc_id fingerprint component_id",
}


def table(spark, name: str, root: str = SMALL):
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def crc(doc_id: int) -> int:
    return zlib.crc32(str(doc_id).encode())


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_every_document_gets_a_row(spark, job):
    found = job(spark, SMALL)
    assert set(JOBS[job].split()) <= set(found.columns)
    assert sorted(r.doc_id for r in found.select("doc_id").collect()) == sorted(r.doc_id for r in table(spark, "documents").collect())


@pytest.mark.parametrize("job, label, threshold", [(quality.quality_scores, "quality", 0.3), (toxicity.toxicity_scores, "toxic", 0.5)],
                         ids=["quality", "toxicity"])
def test_held_out_labels_teach_nothing(spark, tmp_path, job, label, threshold):
    # The smallest tables have too few toxic documents to learn from.
    docs, labels = (table(spark, name, sf_dir("sf0.01")) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scores = []
    for name, flipped in (("given", F.lit(False)), ("held out", held_out), ("taught", ~held_out)):
        root = str(tmp_path / name)
        docs.write.parquet(f"{root}/documents.parquet")
        labels.withColumn(label, F.when(flipped, 1 - F.col(label)).otherwise(F.col(label))).write.parquet(f"{root}/labels.parquet")
        rows = job(spark, root).collect()
        assert len(rows) == docs.count()
        assert all(r.held_out == (crc(r.doc_id) % 5 == 0) and r.predicted == (r.score >= threshold) and 0 <= r.score <= 1 for r in rows)
        scores.append({r.doc_id: r.score for r in rows})
    assert scores[0] == pytest.approx(scores[1]) and scores[0] != pytest.approx(scores[2])


def test_languages_of_held_out_documents(spark):
    rows = language.predicted_languages(spark, SMALL).collect()
    known = {r.doc_id: r.lang for r in table(spark, "documents").collect()}
    assert {r.doc_id for r in rows} == set(known) and all(r.held_out == (crc(r.doc_id) % 4 == 2) for r in rows)
    judged = [r.lang_pred == known[r.doc_id] for r in rows if r.held_out and known[r.doc_id] and r.lang_pred != "und"]
    assert sum(judged) >= 0.8 * len(judged) > 0


def test_neighbours_of_every_twentieth_vector(spark):
    rows = neighbours.nearest_vectors(spark, SMALL).collect()
    asked = {r.vec_id for r in table(spark, "embeddings").collect() if r.vec_id % 20 == 0}
    assert {r.query_id for r in rows} == asked and len(rows) == 20 * len(asked)


def test_pipeline_stages_keep_the_columns_and_encode_what_is_left(spark):
    docs = table(spark, "documents")
    columns = docs.columns
    ids = {r.doc_id for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, SMALL))
        left = {r.doc_id for r in docs.collect()}
        assert docs.columns == columns and left and left <= ids, name
        ids = left
    encoded = corpus_pipeline.run(spark, SMALL)
    assert encoded.count() == docs.count() and {r.doc_id for r in encoded.collect()} == ids

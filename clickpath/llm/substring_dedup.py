"""Removes passages that an earlier document, or an earlier place in the same one, already holds.

Texts are cut into sentences. For each sentence, the shortest runs of consecutive sentences that
start there and that end there, with at least ``RUN_WORDS`` words, are hashed. A run found again later
is removed there, sentence by sentence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.words import blocks, mix, word_hashes
from clickpath.runtime import materialize
from clickpath.sources.tables import read_table

RUN_WORDS = 20
#: At most so many words lie between two cuts. Then 50 words in a row hold a run wherever they stand.
WINDOW = 15
_ENDS = np.zeros(256, bool)
_ENDS[[ord(c) for c in ".!?;:,"]] = True
_BASE = 0x9E3779B97F4A7C15


def window_ends(words: np.ndarray, final: np.ndarray, first: np.ndarray) -> np.ndarray:
    """``final`` (the words that end a sentence), and the lowest word hash of each window without one.

    A window has ``WINDOW`` words of one text; of equal hashes the last counts. So what is chosen
    inside a passage depends on the passage alone.
    """
    n = len(words) - WINDOW + 1
    if n <= 0:
        return final
    keys, lowest, width = np.where(final, np.uint64(0), words), np.arange(len(words)), 1
    while width < WINDOW:
        step = min(width, WINDOW - width)
        early, late = lowest[:-step], lowest[step:]
        lowest = np.where(keys[late] <= keys[early], late, early)
        width += step
    text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
    chosen = final.copy()
    chosen[lowest[text_of[:n] == text_of[WINDOW - 1:]]] = True
    return chosen


def sentence_runs(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(cuts, text_of, begin, end, hashes, word_starts)`` of a block of texts.

    ``cuts`` are the first words of all sentences, with the word count at the end, and ``text_of`` the
    sentences' texts. Run k has the sentences from ``begin[k]`` up to ``end[k]`` (exclusive) and
    ``hashes[k]``; runs are in order. A sentence ends at ``.!?;:,`` or a line end; longer ones are cut
    by ``window_ends``.
    """
    words, starts, ends, first = word_hashes(raw, bounds)
    n = len(words)
    if not n:
        none = np.empty(0, np.int64)
        return np.zeros(1, np.int64), none, none, none, np.empty(0, np.uint64), starts
    lines = np.cumsum(raw == 10)
    final = _ENDS[raw[ends - 1]]
    final[:-1] |= lines[starts[1:] - 1] > lines[ends[:-1] - 1]
    final[first[1:] - 1] = True
    begins = np.ones(n + 1, bool)
    begins[1:] = window_ends(words, final, first)
    cuts = np.flatnonzero(begins)
    text_of = np.searchsorted(first, cuts[:-1], "right") - 1
    places = np.arange(len(cuts))
    begin = np.concatenate([places[:-1], np.searchsorted(cuts, cuts[1:] - RUN_WORDS, "right") - 1])
    end = np.concatenate([np.searchsorted(cuts, cuts[:-1] + RUN_WORDS), places[1:]])
    inside = (begin >= 0) & (end < len(cuts))
    begin, end = begin[inside], end[inside]
    inside = text_of[begin] == text_of[end - 1]
    begin, end = np.divmod(np.unique(begin[inside] * len(cuts) + end[inside]), len(cuts))
    powers = np.cumprod(np.full(n, _BASE, np.uint64))
    inverse = np.cumprod(np.full(n, pow(_BASE, -1, 1 << 64), np.uint64))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers)])
    hashes = mix((total[cuts[end]] - total[cuts[begin]]) * inverse[cuts[begin]])
    return cuts, text_of, begin, end, hashes, starts


def run_hashes(docs: DataFrame) -> DataFrame:
    """``(run, doc_id)``, once for each document that holds the run."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for first, _, raw, bounds in blocks(batch.column("text")):
                _, text_of, begin, _, found, _ = sentence_runs(raw, bounds)
                rows = np.unique(np.rec.fromarrays([text_of[begin], found.view(np.int64)], names="text,run"))
                yield pa.record_batch([pa.array(np.ascontiguousarray(rows.run)), pa.array(ids[first + rows.text])], ["run", "doc_id"])

    return (docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
            .mapInArrow(hashes, "run long, doc_id long"))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` with shortened ``text``, plus ``n_words`` before and ``removed_words``.

    The document with the smallest id keeps a passage. Rows repeating an id count as one document;
    rows without an id or text stay as they are.
    """
    runs = run_hashes(docs)
    repeated = runs.groupBy("run").agg(F.min("doc_id").alias("keeper"), F.count("*").alias("n")).where("n > 1")
    later = materialize(runs.join(repeated, "run").where("doc_id > keeper")
                        .groupBy(F.col("doc_id").alias("later_id")).agg(F.collect_set("run").alias("later_runs")))
    # Other columns travel packed, so that none can clash with those added here.
    names = [c for c in docs.columns if c not in ("n_words", "removed_words")]
    packed = docs.select(F.col("doc_id").cast("long").alias("later_id"), "text", F.struct(*(c for c in names if c != "text")).alias("others"))
    joined = packed.join(later, "later_id", "left")

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, removed = batch.column("text").to_pylist(), [], []
            known, identified = batch.column("later_runs"), batch.column("later_id").is_valid()
            for first, end, raw, bounds in blocks(batch.column("text")):
                cuts, text_of, run_begin, run_end, found, starts = sentence_runs(raw, bounds)
                edges = np.searchsorted(text_of, np.arange(end - first + 1))
                runs_of = np.searchsorted(run_begin, edges)
                for i in range(end - first):
                    a, b = edges[i], edges[i + 1]
                    counts.append(int(cuts[b] - cuts[a]))
                    held = slice(runs_of[i], runs_of[i + 1])
                    own, begin, to = found[held], run_begin[held] - a, run_end[held] - a
                    # A run may overlap its next copy, as in "a a a": the place that keeps it stays whole.
                    _, earliest, which = np.unique(own, return_index=True, return_inverse=True)
                    kept_to = to[earliest][which]
                    elsewhere = known[first + i]
                    if elsewhere.is_valid:
                        kept_to[np.isin(own.view(np.int64), elsewhere.values.to_numpy())] = 0
                    begin = np.maximum(begin, kept_to)
                    again = begin < to
                    if not again.any() or not identified[first + i].as_py():
                        removed.append(0)
                        continue
                    depth = np.zeros(b - a + 1, np.int64)
                    np.add.at(depth, begin[again], 1)
                    np.subtract.at(depth, to[again], 1)
                    cut = np.cumsum(depth)[:-1] > 0
                    lengths = np.diff(cuts[a:b + 1])
                    removed.append(int(lengths[cut].sum()))
                    places = np.append(starts[cuts[a:b]], bounds[i + 1])
                    texts[first + i] = b"".join(
                        raw[places[k]:places[k + 1]].tobytes() for k in np.flatnonzero(~cut)).decode().rstrip()
            at = batch.schema.get_field_index("text")
            kept = batch.drop_columns(["later_runs"]).set_column(at, "text", pa.array(texts, batch.schema.field(at).type))
            yield (kept.append_column("n_words", pa.array(counts, pa.int64()))
                   .append_column("removed_words", pa.array(removed, pa.int64())))

    shortened = joined.mapInArrow(shorten, packed.select("*").schema.add("n_words", "long").add("removed_words", "long"))
    return shortened.select(*(F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in names), "n_words", "removed_words")


def keep_new_text(docs: DataFrame) -> DataFrame:
    """``docs`` with shortened texts and true ``n_chars``; rows that lose their whole text are left out."""
    packed = docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c != "text")).alias("others"))
    shortened = remove_repeated_passages(packed).where("removed_words = 0 or length(text) > 0")
    columns = {c: F.col("text") if c == "text" else F.col("others")[c] for c in docs.columns}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("removed_words") > 0, F.length("text")).otherwise(columns["n_chars"])
    return shortened.select(*(column.alias(c) for c, column in columns.items()))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document's id, its text without repeated passages, and its words before and removed."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "removed_words", "text")

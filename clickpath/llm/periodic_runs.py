"""Stretches of text that repeat with a fixed period, found from a dictionary of basic factors.

Every stretch of 1, 2, 4, ... words gets a number that equal stretches share. Where the next equal
stretch starts within the length of this one, so that both fit in twice that length, the distance
proposes a period; neighbouring places that propose the same one are a single run.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import chain, compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_REPEATS, LEAST_WORDS = 4, 6
WORDS_AT_ONCE = 1 << 18


def find_runs(words: np.ndarray) -> np.ndarray:
    """``(start, length, period)`` rows, by start, then period, of the runs in a sequence of word numbers.

    A run is as long as its smallest period allows, and holds at least 4 periods and 6 words.
    """
    n, length = len(words), 1
    names, here, found = words.astype(np.int64), np.arange(len(words)), [np.empty((0, 3), np.int64)]
    while len(here) > 1 and 2 * length <= n:
        order = here[np.argsort(names[here], kind="stable")]
        equal = names[order[1:]] == names[order[:-1]]
        # Shorter periods were found at shorter lengths, where this holds for every run of 4 periods or more.
        gap = np.diff(order)
        proposed = equal & (gap > length // 2) & (gap <= length)
        by_place = np.argsort(order[:-1][proposed])
        at, period = order[:-1][proposed][by_place], gap[proposed][by_place]
        if len(at):
            breaks = np.flatnonzero((np.diff(at) != 1) | (np.diff(period) != 0))
            first, last = np.append(0, breaks + 1), np.append(breaks, len(at) - 1)
            run = np.stack([at[first], at[last] - at[first] + length + period[first], period[first]], 1)
            found.append(run[run[:, 1] >= np.maximum(LEAST_WORDS, LEAST_REPEATS * run[:, 2])])
        # A stretch of twice the length can only occur again if both its halves do.
        again = np.append(equal, False) | np.append(False, equal)
        number = np.full(n + length, -1)
        number[order[again]] = np.append(0, np.cumsum(~equal))[again]
        here = np.sort(order[again])
        here = here[number[here + length] >= 0]
        names[here] = number[here] * n + number[here + length]
        length *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words that are in no run after its first period, joined by single spaces."""
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return b" ".join(compress(words, (np.cumsum(edges) == 0).tolist()) if len(runs) else words)


RUNS = "doc_id long, runs array<struct<start: long, length: long, period: long>>, strongest struct<start: long, length: long, period: long>, text string"


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, runs, strongest, text)`` for every row of ``docs``; words are counted from 0.

    ``runs`` holds every run by start, then period. ``strongest`` repeats its period most often (ties: the
    first one, then the shortest period); null without runs. ``text`` keeps the first period of each run,
    with single spaces between words. Null text counts as empty; other columns are left out.
    """
    one = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def describe(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
        numbers = dict(zip(dict.fromkeys(chain.from_iterable(texts)), count()))
        ends = np.cumsum([len(t) + 1 for t in texts])
        # A number of its own after each text keeps runs inside it.
        words = np.empty(ends[-1], np.int64)
        inside = np.ones(len(words), bool)
        inside[ends - 1] = False
        words[inside] = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int64, int(inside.sum()))
        words[ends - 1] = len(numbers) + np.arange(len(texts))
        runs = find_runs(words)
        bounds = np.searchsorted(runs[:, 0], np.append(0, ends)).tolist()
        lists, strongest, collapsed = [], [], []
        for text, start, low, high in zip(texts, np.append(0, ends).tolist(), bounds, bounds[1:]):
            own = runs[low:high] - [start, 0, 0]
            lists.append([dict(zip(("start", "length", "period"), run)) for run in own.tolist()])
            strongest.append(max(lists[-1], key=lambda r: (Fraction(r["length"], r["period"]), -r["start"], -r["period"]), default=None))
            collapsed.append(_collapsed(text, own).decode())
        return pa.record_batch([pa.array(ids, pa.int64()), pa.array(lists, pa.list_(one)), pa.array(strongest, one), pa.array(collapsed)],
                               ["doc_id", "runs", "strongest", "text"])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, size = [], [], 0
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                ids.append(doc_id.as_py())
                texts.append((text.as_py() or "").encode("utf-8", "replace").split())
                size += len(texts[-1])
                if size >= WORDS_AT_ONCE:
                    yield describe(ids, texts)
                    ids, texts, size = [], [], 0
            if ids:
                yield describe(ids, texts)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(collapse, RUNS)


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Per row the number of runs, the strongest one and digests of all runs and of the collapsed text."""
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period)), "\n")
    lines = F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("")
    return collapse_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.*",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))

"""Groups of documents with close SimHash fingerprints.

Fingerprints are cut into seven blocks. Where two differ in at most four bits, at least three blocks are
equal, so every choice of three blocks is a table in which such pairs meet, and the distance is checked there.
Equal fingerprints are one class from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.components import connected_components
from clickpath.llm.joins import join_counted
from clickpath.runtime import materialize
from clickpath.sources.tables import read_table

BITS, DISTANCE, BLOCKS = 64, 4, 7
WIDTH, SEED = 4, 42
SLICE = 1 << 16
MOST_COMPARED = 20_000


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def fingerprint(text: str | None) -> int:
    """A bit is set where over half of the 4-word shingles' hashes have it; 0 without words.

    A-Z count as a-z, repeated shingles count each time, and fewer words than four make one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    whole = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:max(1, len(words) - WIDTH + 1)].tolist()
    ends = ends[min(WIDTH, len(words)) - 1:].tolist()
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), SLICE):
        hashes = b"".join([xxhash.xxh64_digest(whole[s:e], SEED) for s, e in zip(starts[at:at + SLICE], ends[at:at + SLICE])])
        counts += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(starts)).tobytes(), "big")


def with_fingerprint(docs: DataFrame) -> DataFrame:
    """``(doc_id, print)`` of every row; ``print`` holds the 64 bits as a signed number."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [_signed(fingerprint(t.as_py())) for t in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(add, "doc_id long, print long")


def _tables() -> list[int]:
    """For each table the bits of its blocks."""
    cuts = [BITS * i // BLOCKS for i in range(BLOCKS + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [_signed(sum(chosen)) for chosen in combinations(blocks, BLOCKS - DISTANCE)]


def spanning_links(prints: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect the same distinct ``prints`` as all pairs within the distance do, fewer than there are prints.

    Each print is compared once with those that no link has reached yet.
    """
    links, rest = [], prints
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count((rest ^ at).view(np.uint64)) <= DISTANCE
            if near.any():
                links += [(int(at), other) for other in rest[near].tolist()]
                reached += list(rest[near])
                rest = rest[~near]
    return links


def _links_by_changes(prints: DataFrame) -> DataFrame:
    """Links between any number of close prints, in time that grows with that number.

    Each print is listed under everything that differs from it in at most half the distance. Prints
    listed together are close to each other, and all close ones are listed together somewhere, so
    linking each with the smallest beside it is enough.
    """
    changes = [_signed(sum(1 << b for b in bits)) for n in range(DISTANCE // 2 + 1) for bits in combinations(range(BITS), n)]
    listed = prints.select("print", F.explode(F.lit(changes)).alias("change")).select(
        "print", F.col("print").bitwiseXOR(F.col("change")).alias("under"))
    smallest = listed.groupBy("under").agg(F.min("print").alias("left"), F.count("*").alias("n")).where("n > 1").drop("n")
    return listed.join(smallest, "under").where("left <> print").select("left", F.col("print").alias("right")).distinct()


def close_prints(prints: DataFrame, most_compared: int = MOST_COMPARED) -> DataFrame:
    """``(left, right)`` links that connect distinct prints as all pairs of at most four differing bits would.

    Prints that agree on a table's blocks are compared in one task, up to ``most_compared`` of them;
    larger gatherings take the way by changed bits and lose nothing.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [link for group in batch.column("prints") for link in spanning_links(group.values.to_numpy())]
            yield pa.record_batch([pa.array([link[side] for link in found], pa.int64()) for side in (0, 1)], ["left", "right"])

    keys = prints.select("print", F.posexplode(F.array(*(F.col("print").bitwiseAND(F.lit(bits)) for bits in _tables()))).alias("table", "key"))
    shared = materialize(keys.groupBy("table", "key").agg(F.count("*").alias("n")).where("n > 1"))
    met = (keys.join(shared.where(F.col("n") <= most_compared), ["table", "key"])
           .groupBy("table", "key").agg(F.collect_list("print").alias("prints")))
    crowded = keys.join(shared.where(F.col("n") > most_compared), ["table", "key"], "left_semi").select("print").distinct()
    return met.select("prints").mapInArrow(compare, "left long, right long").union(_links_by_changes(crowded))


def close_documents(docs: DataFrame, most_compared: int = MOST_COMPARED) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Documents are linked when their fingerprints differ in at most four bits; ``component_id`` is the
    smallest id reachable over links. Null and blank texts have fingerprint 0 and are linked like any
    other. Rows repeating an id keep their own fingerprints; a row without an id takes the smallest id
    of its group, or null if there is none. Other columns are left out.
    """
    printed = materialize(with_fingerprint(docs))
    classes = materialize(printed.groupBy("print").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")))
    groups = connected_components(close_prints(classes.select("print"), most_compared)).withColumnRenamed("class", "print")
    named = classes.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    table = materialize(named.join(smallest, "component").select("print", "n", "component_id"))
    return join_counted(printed, table, ["print"]).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def close_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Groups of all documents with close fingerprints."""
    return close_documents(read_table(spark, root, "documents"))

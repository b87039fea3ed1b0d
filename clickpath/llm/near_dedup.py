"""Groups of near-duplicate documents: MinHash tables propose pairs, full shingle sets confirm them.

Tensored banding: a document has ``COLLECTIONS`` small minhash collections, and each pair of
collections forms a table key. Two documents meet in a table when both collections agree, so 28
minhashes serve 91 tables.

Copies of one text are a single class from the start. Classes are numbered so that those sharing
most with others come first; every table links its members to its lowest number, never all
members to each other. Members of one table that end in different groups may still be similar to
each other; those are joined by how they differ from that head.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.llm.components import connected_components
from clickpath.llm.joins import join_counted
from clickpath.llm.words import blocks, constants, mix, shingle_hashes, word_hashes
from clickpath.runtime import materialize
from clickpath.sources.tables import read_table

WIDTH = 5
SIMILARITY = 0.75
COLLECTIONS, PER_COLLECTION = 14, 2


def _minhashes(sets: list[np.ndarray]) -> np.ndarray:
    """One row of collection values for each non-empty set."""
    joined = np.concatenate(sets)
    heads = np.cumsum([0] + [len(s) for s in sets[:-1]])
    factors = constants(COLLECTIONS * PER_COLLECTION, 23)
    lows = np.stack([np.minimum.reduceat(joined * f, heads) for f in factors], 1)
    values = np.zeros((len(sets), COLLECTIONS), np.uint64)
    for k in range(PER_COLLECTION):
        values += lows[:, k::PER_COLLECTION] * constants(PER_COLLECTION, 31)[k]
    return mix(values).view(np.int64)


def sketch_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, set_a, set_b, collections)``; equal shingle sets have equal (set_a, set_b).

    Documents without words have 0 shingles and null in the other columns.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, raw, bounds in blocks(batch.column("text")):
                words, _, _, heads = word_hashes(raw, bounds)
                sets = shingle_hashes(words, heads, WIDTH)
                full = [i for i, s in enumerate(sets) if len(s)]
                keys: list[list] = [[None] * len(sets) for _ in range(3)]
                if full:
                    for i, row in zip(full, _minhashes([sets[i] for i in full]).tolist()):
                        keys[0][i] = int(sets[i].sum(dtype=np.uint64).view(np.int64))
                        keys[1][i] = int(mix(sets[i]).sum(dtype=np.uint64).view(np.int64))
                        keys[2][i] = row
                yield pa.record_batch(
                    [batch.column("doc_id").slice(first, last - first), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(keys[0], pa.int64()), pa.array(keys[1], pa.int64()), pa.array(keys[2], pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "set_a", "set_b", "collections"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_a long, set_b long, collections array<long>")


def _candidates(classes: DataFrame) -> DataFrame:
    """``(left, right)`` class numbers that a table links, and the classes with their final numbers."""
    spread = classes.select("set_a", "set_b", F.posexplode("collections").alias("slot", "value"))
    shared = spread.groupBy("slot", "value").agg(F.count("*").alias("n")).where("n > 1")
    # Only collections that some other class shares can form a table key that links anything.
    return (spread.join(shared, ["slot", "value"])
            .groupBy("set_a", "set_b")
            .agg(F.sum("n").alias("popularity"), F.collect_list(F.struct("slot", "value")).alias("shared"))
            .where(F.size("shared") > 1))


def _table_keys(linked: DataFrame) -> DataFrame:
    by_slot = F.map_from_entries("shared")
    values = [F.element_at("by_slot", F.lit(k)) for k in range(COLLECTIONS)]
    keys = [F.when(values[a].isNotNull() & values[b].isNotNull(), F.xxhash64(F.lit(a * COLLECTIONS + b), values[a], values[b]))
            for a, b in combinations(range(COLLECTIONS), 2)]
    return (linked.select("class", by_slot.alias("by_slot"))
            .select("class", F.explode(F.array_compact(F.array(*keys))).alias("key")))


def _shingle_sets(docs: DataFrame) -> DataFrame:
    """``(class, shingles)``: the sorted shingle hashes of each text as packed 64-bit integers."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, raw, bounds in blocks(batch.column("text")):
                words, _, _, heads = word_hashes(raw, bounds)
                packed = [s.tobytes() for s in shingle_hashes(words, heads, WIDTH)]
                yield pa.record_batch([batch.column("class").slice(first, last - first), pa.array(packed, pa.binary())],
                                      ["class", "shingles"])

    return docs.select("class", "text").mapInArrow(pack, "class long, shingles binary")


def confirm_pairs(pairs: DataFrame, sets: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The ``(left, right)`` pairs whose full sets overlap by at least ``similarity`` of their union."""
    per_hundred = round(100 * similarity)

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for a, b in zip(batch.column("a"), batch.column("b")):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                small, large = (a, b) if len(a) <= len(b) else (b, a)
                if 100 * len(small) < per_hundred * len(large):
                    kept.append(False)
                    continue
                at = np.searchsorted(large, small)
                both = int((large[np.minimum(at, len(large) - 1)] == small).sum())
                kept.append(100 * both >= per_hundred * (len(a) + len(b) - both))
            yield batch.select(["left", "right"]).filter(pa.array(kept, pa.bool_()))

    return (pairs.join(sets.select(F.col("class").alias("left"), F.col("shingles").alias("a")), "left")
            .join(sets.select(F.col("class").alias("right"), F.col("shingles").alias("b")), "right")
            .select("left", "right", "a", "b").mapInArrow(confirm, "left long, right long"))


def _differences(pairs: DataFrame, sets: DataFrame, per_hundred: int) -> DataFrame:
    """``(left, class, component, apart, excess, spare)``: how each ``right`` class differs from its ``left`` head.

    ``apart`` holds the shingles that only one of the two has. Classes x and y of one head are similar
    when ``2 * (100 + per_hundred)`` times the shingles common to their ``apart`` reaches excess(x) +
    excess(y). No class has an excess below ``-spare``, which is the head's own.
    """

    def differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 16):
                part = batch.slice(start, 16)
                sides = [[np.frombuffer(x.as_buffer(), np.uint64) for x in part.column(c)] for c in "ab"]
                apart = [np.setxor1d(a, b, assume_unique=True).view(np.int64) for a, b in zip(*sides)]
                excess = [(100 + per_hundred) * len(d) - (100 - per_hundred) * len(b) for d, b in zip(apart, sides[1])]
                spare = [(100 - per_hundred) * len(a) for a in sides[0]]
                yield pa.record_batch(
                    [*map(part.column, ("left", "right", "component")), pa.array(apart, pa.list_(pa.int64())),
                     pa.array(excess, pa.int64()), pa.array(spare, pa.int64())],
                    ["left", "class", "component", "apart", "excess", "spare"])

    return (pairs.join(sets.select(F.col("class").alias("left"), F.col("shingles").alias("a")), "left")
            .join(sets.select(F.col("class").alias("right"), F.col("shingles").alias("b")), "right")
            .select("left", "right", "component", "a", "b")
            .mapInArrow(differ, "left long, class long, component long, apart array<long>, excess long, spare long"))


def links_between_groups(pairs: DataFrame, groups: DataFrame, sets: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``(left, right)`` groups that hold similar classes which met in a table but were not compared there.

    ``pairs`` are the compared classes, ``left`` being the head of a table; ``groups`` is what the
    confirmed ones connect. Only members of a head whose members lie in several groups are looked
    at. If they are similar to each other though one is not similar to the head, they must differ
    from the head in the same way; so they are joined by their rarest differences, and what members
    of a large group have in common produces no rows.
    """
    per_hundred = round(100 * similarity)
    enough = lambda common, needed: 2 * (100 + per_hundred) * common >= needed
    named = (pairs.join(groups.withColumnRenamed("class", "right"), "right", "left")
             .select("left", "right", F.coalesce("component", "right").alias("component")))
    several = (F.min("component").alias("low"), F.max("component").alias("high"))
    split = named.groupBy("left").agg(*several).where("low < high").select("left")
    differing = (materialize(_differences(named.join(split, "left"), sets, per_hundred))
                 .withColumn("shingle", F.explode("apart")).drop("apart"))
    # Only differences found in several groups can be common here; ``rest`` counts those from this one on.
    mixed = differing.groupBy("left", "shingle").agg(F.count("*").alias("n"), *several).where("low < high")
    rarest_last = Window.partitionBy("left", "class").orderBy(F.desc("n"), "shingle")
    rare = materialize(differing.join(mixed.select("left", "shingle", "n"), ["left", "shingle"])
                       .withColumn("rest", F.row_number().over(rarest_last))
                       .where(enough(F.col("rest"), F.col("excess") - F.col("spare"))))
    a, b = (rare.select("left", "shingle", *(F.col(c).alias(f"{side}_{c}") for c in ("class", "component", "excess", "rest")))
            for side in "ab")
    met = materialize(
        a.join(b, ["left", "shingle"]).where("a_component < b_component")
        .where(enough(F.least("a_rest", "b_rest"), F.col("a_excess") + F.col("b_excess")))
        .select(F.col("a_class").alias("left"), F.col("b_class").alias("right"), "a_component", "b_component").distinct())
    return (confirm_pairs(met.select("left", "right"), sets, similarity).join(met, ["left", "right"])
            .select(F.col("a_component").alias("left"), F.col("b_component").alias("right")).distinct())


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Documents are linked when their sets of 5-word shingles have a Jaccard similarity of 0.75 or
    more. ``component_id`` is the smallest id reachable over links; ``kept`` marks that document.
    Documents without words stand alone. Rows repeating an id count as one document; rows without
    an id have no component and are kept.
    """
    sketches = materialize(sketch_documents(docs))
    classes = (sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b")
               .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"), F.any_value("collections").alias("collections")))
    # Numbers follow a range sort, so the class that shares most with others has the lowest.
    linked = materialize(
        _candidates(classes)
        .repartitionByRange(F.desc("popularity"), "set_a").sortWithinPartitions(F.desc("popularity"), "set_a", "set_b")
        .withColumn("class", F.monotonically_increasing_id()))
    keys = _table_keys(linked)
    heads = keys.groupBy("key").agg(F.min("class").alias("left"), F.count("*").alias("n")).where("n > 1").drop("n")
    pairs = materialize(keys.join(heads, "key").where("class <> left")
                        .select("left", F.col("class").alias("right")).distinct())
    members = pairs.select(F.col("left").alias("class")).union(pairs.select("right")).distinct()
    wanted = (members.join(linked.select("class", "set_a", "set_b"), "class")
              .join(classes.select("set_a", "set_b", "first_id"), ["set_a", "set_b"]).select("class", "set_a", "set_b", "first_id"))
    texts = (docs.select(F.col("doc_id").cast("long").alias("first_id"), "text").join(wanted, "first_id"))
    sets = materialize(_shingle_sets(texts))
    edges = confirm_pairs(pairs, sets)
    groups = materialize(connected_components(edges))
    joined = connected_components(links_between_groups(pairs, groups, sets)).withColumnRenamed("component", "joined")
    alone = joined.join(groups, "class", "left_anti").select("class", F.col("class").alias("component"))
    groups = (groups.union(alone).join(joined.withColumnRenamed("class", "component"), "component", "left")
              .select("class", F.coalesce("joined", "component").alias("component")))
    names = linked.select("class", "set_a", "set_b").join(groups, "class")
    named = names.join(classes.select("set_a", "set_b", "first_id"), ["set_a", "set_b"])
    smallest = named.groupBy("component").agg(F.min("first_id").alias("smallest"))
    component = named.join(smallest, "component").select("set_a", "set_b", "smallest")
    own = materialize(classes.select("set_a", "set_b", "first_id", "n").join(component, ["set_a", "set_b"], "left"))
    return (join_counted(sketches.select("doc_id", "n_shingles", "set_a", "set_b"), own, ["set_a", "set_b"])
            .withColumn("component_id", F.coalesce("smallest", "first_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is kept, unchanged; of rows repeating an id, one remains."""
    dropped = near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("dropped_id")).distinct()
    kept = docs.join(dropped, docs["doc_id"].cast("long") == dropped["dropped_id"], "left_anti")
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(kept.where("doc_id is null"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, root, "documents"))

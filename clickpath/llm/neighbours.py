"""Approximate nearest neighbours by largest inner product, with an adaptive scan over dimensions.

Vectors are rotated at random and kept in inverted lists. Within each probed list, partial products
over blocks of columns estimate the full product; a candidate whose estimate is significantly below
the best found so far is abandoned without reading its other columns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.runtime import materialize
from clickpath.sources.tables import read_table

NEIGHBOURS = 20
BLOCK = 16
GROUP = 4096
FOUND = "query_id long, vec_id long, score double"


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows with an id whose vector is not null, empty or zero and has only finite components."""
    size = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.abs(x.cast("double")))
    return (vectors.select(F.col("vec_id").cast("long"), "embedding").where("vec_id is not null")
            .where((size > 0) & (size < float("inf"))))


def _matrix(column: pa.Array) -> np.ndarray:
    """A matrix of the arrays in a column, which all have the same length."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def train_centroids(vectors: DataFrame, lists: int, sample: int = 20_000, steps: int = 6) -> np.ndarray:
    """Unit centroids of at most ``lists`` lists, from a sample of at most ``sample`` vectors picked by hash."""
    rows = vectors.orderBy(F.xxhash64("vec_id", F.lit(1)), "vec_id").limit(sample).select("embedding").toArrow()
    x = _matrix(rows.column("embedding")).astype(np.float32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    centroids = x[:lists].copy()
    for _ in range(steps):
        near = (x @ centroids.T).argmax(1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, near, x)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 0, sums / np.maximum(norms, 1e-30), centroids)
    return centroids


def assign_lists(vectors: DataFrame, centroids: np.ndarray, margin: float = 0.0,
                 lengths: tuple[np.ndarray, np.ndarray] | None = None) -> DataFrame:
    """``(vec_id, embedding, length, list)``: the list nearest by angle or, given ``lengths``, all that may hold neighbours.

    ``lengths`` are the median vector length of each list that has enough rows to answer a query (0
    for the others), and the largest one of every list. A list is read if its longest vector, at a
    cosine up to ``margin`` above the list's own, reaches the product that a median vector of the best
    such list has. Without any such list the table is small, and all lists are read.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                part = batch.slice(start, 2048)
                x = _matrix(part.column("embedding")).astype(np.float32)
                own = np.linalg.norm(x, axis=1, keepdims=True)
                near = x @ shared.value.T / own
                if lengths is None:
                    rows, lists = np.arange(len(x)), near.argmax(1)
                else:
                    median, longest = lengths
                    sure = (near * median)[:, median > 0].max(1, keepdims=True, initial=-np.inf)
                    rows, lists = np.nonzero(longest * np.clip(near + margin, 0, 1) >= sure)
                yield pa.record_batch([part.column("vec_id").take(pa.array(rows)), part.column("embedding").take(pa.array(rows)),
                                       pa.array(own[rows, 0].astype(np.float64)), pa.array(lists.astype(np.int32))],
                                      ["vec_id", "embedding", "length", "list"])

    return vectors.mapInArrow(assign, vectors.select("*").schema.add("length", "double").add("list", "integer"))


def scan(queries: np.ndarray, vectors: np.ndarray, best: int, certainty: float = 3.5) -> Iterator[np.ndarray]:
    """Per query the positions of vectors that may be among its ``best`` by inner product, ties included.

    After a random rotation, the squared distance over the columns read so far grows to the whole
    one in proportion. A candidate is abandoned when that estimate is beyond the distance that the
    best products so far allow, by more than ``certainty`` over the root of the columns read.
    """
    width = vectors.shape[1]
    ends = [*range(BLOCK, width, BLOCK), width]
    norms = {e: (vectors[:, :e] ** 2).sum(1) for e in ends}
    longest = max(1.0, float(np.sqrt(norms[width].max(initial=0))))
    first = queries[:, :ends[0]] @ vectors[:, :ends[0]].T
    for q, partial in zip(queries, first):
        if len(vectors) <= best:
            yield np.arange(len(vectors))
            continue
        slack = 1e-4 * max(1.0, float(np.linalg.norm(q))) * longest
        leaders = np.argpartition(-partial, best - 1)[:best]
        floor = (vectors[leaders] @ q).min() - slack
        alive, done = np.arange(len(vectors)), ends[0]
        for end in ends[1:]:
            apart = (q[:done] ** 2).sum() + norms[done][alive] - 2 * partial
            allowed = (q ** 2).sum() + norms[width][alive] - 2 * floor
            go = apart * (width / done) <= (1 + certainty / np.sqrt(done)) ** 2 * allowed
            alive, partial = alive[go], partial[go]
            partial = partial + vectors[alive, done:end] @ q[done:end]
            done = end
        if len(alive) > best:
            floor = max(floor, np.partition(partial, len(partial) - best)[len(partial) - best] - slack)
        yield np.union1d(alive[partial >= floor], leaders)


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, best: int = NEIGHBOURS, margin: float = 0.55) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``best`` vectors found for each query, itself left out.

    Both tables are ``(vec_id, embedding)``. Scores are exact inner products in double precision;
    ties go to the smaller id. Only vectors of the most common length take part (ties to the longer), as
    others have no product with them; an empty table gives an empty result. Lists longer than ``GROUP`` rows, and longer queues of queries, are
    split, so no task holds a whole cluster.
    """
    vectors = materialize(usable_vectors(vectors))
    common = vectors.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width, n = common
    vectors, queries = (rows.where(F.size("embedding") == width) for rows in (vectors, usable_vectors(queries)))
    centroids = train_centroids(vectors, lists=int(np.ceil(np.sqrt(n))))
    rotation = np.linalg.qr(np.random.default_rng(1).normal(size=(width, width)))[0].astype(np.float32)
    stored = materialize(assign_lists(vectors, centroids))
    median, longest = np.zeros(len(centroids)), np.zeros(len(centroids))
    for row in stored.groupBy("list").agg(F.count("*").alias("n"), F.percentile_approx("length", 0.5).alias("median"),
                                          F.max("length").alias("longest")).collect():
        median[row["list"]] = row["median"] if row["n"] >= 2 * best else 0
        longest[row["list"]] = row["longest"]
    probes = materialize(assign_lists(queries, centroids, margin, (median, longest)))
    parts = (stored.groupBy("list").agg(F.ceil(F.count("*") / GROUP).cast("int").alias("parts"))
             .join(probes.groupBy("list").agg(F.ceil(F.count("*") / GROUP).cast("int").alias("queues")), "list"))

    def spread(rows: DataFrame, own: str, own_count: str, other: str, other_count: str) -> DataFrame:
        return (rows.join(parts, "list").withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(own_count)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other_count) - F.lit(1).cast("long"))))
                .select("list", "part", "queue", "vec_id", "embedding"))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if asked.num_rows and held.num_rows:
            q, x = _matrix(asked.column("embedding")).astype(np.float64), _matrix(held.column("embedding")).astype(np.float64)
            names, ids = asked.column("vec_id").to_numpy(), held.column("vec_id").to_numpy()
            near = scan(q.astype(np.float32) @ rotation, x.astype(np.float32) @ rotation, best + 1)
            for name, vector, at in zip(names, q, near):
                at = at[ids[at] != name]
                score = (x[at] * vector).sum(1)
                top = np.lexsort((ids[at], -score))[:best]
                found.append((np.full(len(top), name), ids[at][top], score[top]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 2 + [np.empty(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    keys = ["list", "part", "queue"]
    found = (spread(probes, "queue", "queues", "part", "parts").groupBy(*keys)
             .cogroup(spread(stored, "part", "parts", "queue", "queues").groupBy(*keys)).applyInArrow(search, FOUND))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    vectors = read_table(spark, root, "embeddings")
    return nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors)

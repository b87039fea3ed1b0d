"""Gradient-boosted trees on sparse vectors, fitted by Spark jobs that sum histograms.

Training rows are binned once and cached in blocks that hold only values other than a key's usual
zero, so a round costs as much as the rates that exist, however many keys the model has. Each level
of a tree is one job: every block sums weights and residuals per node and bin, and the driver
picks the best splits from the totals.

Loss, residuals and shrinkage are those of MLlib's ``GBTClassifier``: labels are -1 and 1, the
first tree fits them with weight 1, and all others fit the residuals of log loss with weight 0.1.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BINS = 32
SAMPLED_ROWS = 20_000  # rows that bin borders are taken from; all rows are binned
BLOCK_ROWS = 50_000
SHRINKAGE = 0.1
KEPT_ROUNDS = 5  # rounds after which margins are cached; until then each job adds the trees since
REBASE = 10  # rounds after which margins are worked out from the first blocks again, to keep lineages short
GATHERED = 1 << 15  # numbers of a block that are gathered at once, few enough for a core's own cache
PARTIAL_BYTES = 64 << 20  # histograms beyond this are summed on executors before they reach the driver

TREE_SCHEMA = "tree int, features array<int>, thresholds array<double>, leaves array<double>"


@dataclass(frozen=True)
class Bins:
    """Bins of all keys in one row of numbers: key ``i`` has those from ``starts[i]`` to ``starts[i + 1]``.

    ``upper`` is the largest value of each bin (infinite for a key's last), ``zero`` the bin of value 0.
    """

    features: np.ndarray
    starts: np.ndarray
    upper: np.ndarray
    zero: np.ndarray


@dataclass(frozen=True)
class Block:
    """Some training rows: ``rows[starts[b]:starts[b + 1]]`` are those in bin ``b``, zero bins left out."""

    rows: np.ndarray
    starts: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    margin: np.ndarray


@dataclass(frozen=True)
class Split:
    """A node's test: rows of key ``key`` in bins after ``last`` go right. ``key`` -1 sends all left."""

    key: int
    last: int


@dataclass(frozen=True)
class BinnedRows:
    bins: Bins
    blocks: RDD


@dataclass(frozen=True)
class BoostedTrees:
    """Complete trees: per tree the key and threshold of each inner node, level by level, and the leaves."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @property
    def getNumTrees(self) -> int:
        return len(self.leaves)

    def cut(self, rounds: int) -> BoostedTrees:
        return BoostedTrees(self.features[:rounds], self.thresholds[:rounds], self.leaves[:rounds])

    def margins(self, vectors: pa.StructArray) -> Iterator[np.ndarray]:
        """The margin of every row after each tree."""
        used, column = np.unique(self.features, return_inverse=True)
        column = column.reshape(self.features.shape)
        row, key, value = _entries(vectors)
        at = np.minimum(np.searchsorted(used, key), len(used) - 1)
        known = used[at] == key
        values = np.zeros((len(used), len(vectors)))
        values[at[known], row[known]] = value[known]
        flat, every = values.ravel(), np.arange(len(vectors))
        margin = np.zeros(len(vectors))
        inner = self.features.shape[1]
        for i in range(self.getNumTrees):
            node = np.zeros(len(vectors), np.int64)
            first = column[i] * len(vectors)
            for _ in range(inner.bit_length()):
                node = 2 * node + 1 + (flat[first[node] + every] > self.thresholds[i][node])
            margin = margin + (SHRINKAGE if i else 1.0) * self.leaves[i][node - inner]
            yield margin

    def transform(self, rows: DataFrame) -> DataFrame:
        """The columns of ``rows`` but ``vector``, with the ``probability`` of label 1 and the ``prediction``."""
        kept = rows.drop("vector")
        names = kept.columns

        def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _slices(batches):
                for margin in self.margins(batch.column("vector")):
                    pass
                own = [batch.column(name) for name in names]
                yield pa.RecordBatch.from_arrays(
                    [*own, pa.array(_sigmoid(2 * margin)), pa.array((margin > 0).astype(float))], [*names, "probability", "prediction"])

        added = [T.StructField("probability", T.DoubleType()), T.StructField("prediction", T.DoubleType())]
        return rows.select(*names, "vector").mapInArrow(scored, T.StructType([*kept.schema.fields, *added]))

    def by_round(self, rows: DataFrame) -> list[tuple[float, float]]:
        """(weighted log loss, F1 of label 1) on ``rows`` of the model cut to each of its rounds."""
        def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((self.getNumTrees, 5))
            for batch in _slices(batches):
                label, weight = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("label", "weight"))
                sign, positive = 2 * label - 1, label == 1
                for i, margin in enumerate(self.margins(batch.column("vector"))):
                    found = margin > 0
                    totals[i] += (weight @ (2 * np.logaddexp(0, -2 * sign * margin)), weight.sum(), np.sum(found & positive),
                                  np.sum(found & ~positive), np.sum(~found & positive))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(totals))), *map(pa.array, totals.T)], names)

        names = ["round", "loss", "weight", "tp", "fp", "fn"]
        parts = rows.select("label", "weight", "vector").mapInArrow(summed, "round long, loss double, weight double, tp double, fp double, fn double")
        sums = parts.groupBy("round").agg(*(F.sum(name).alias(name) for name in names[1:])).orderBy("round").collect()
        return [(r.loss / r.weight if r.weight else 0.0, 2 * r.tp / (2 * r.tp + r.fp + r.fn) if r.tp else 0.0) for r in sums]

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(i, *(part[i].tolist() for part in (self.features, self.thresholds, self.leaves))) for i in range(self.getNumTrees)]
        spark.createDataFrame(rows, TREE_SCHEMA).coalesce(1).write.parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> BoostedTrees:
        rows = spark.read.schema(TREE_SCHEMA).parquet(path).orderBy("tree").collect()
        return BoostedTrees(*(np.array([r[name] for r in rows]) for name in ("features", "thresholds", "leaves")))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))


def _slices(batches: Iterable[pa.RecordBatch], rows: int = 10_000) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _entries(vectors: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, key, value) of every stored number of sparse vectors."""
    _, _, indices, values = vectors.flatten()
    row = np.repeat(np.arange(len(vectors)), indices.value_lengths().to_numpy(zero_copy_only=False))
    return row, indices.flatten().to_numpy(), values.flatten().to_numpy()


def _borders(values: np.ndarray, n_rows: int) -> np.ndarray:
    """Up to BINS - 1 borders between the distinct values of a key, evenly by rows; absent values are 0."""
    distinct, counts = np.unique(np.append(values, 0.0), return_counts=True)
    counts[np.searchsorted(distinct, 0.0)] += n_rows - len(values) - 1
    distinct, counts = distinct[counts > 0], counts[counts > 0]
    last = np.arange(len(distinct) - 1)
    if len(last) >= BINS:
        last = np.unique(np.searchsorted(np.cumsum(counts), n_rows * np.arange(1, BINS) / BINS))
        last = last[last < len(distinct) - 1]
    return (distinct[last] + distinct[last + 1]) / 2


def find_bins(rows: DataFrame, seed: int) -> Bins:
    """Bins of every key, from rows picked by a hash of their session."""
    share = min(1.0, SAMPLED_ROWS / max(1, rows.count()))
    picked = F.pmod(F.xxhash64(F.lit(f"bins:{seed}"), F.col("session_id")), F.lit(1_000_000)) < F.lit(round(share * 1_000_000))
    sample = [r.vector for r in rows.where(picked).select("vector").collect()]
    keys = np.concatenate([v.indices for v in sample]) if sample else np.zeros(0, int)
    values = np.concatenate([v.values for v in sample]) if sample else np.zeros(0)
    order = np.argsort(keys, kind="stable")
    features, first = np.unique(keys[order], return_index=True)
    borders = [_borders(part, len(sample)) for part in np.split(values[order], first[1:])] if len(features) else []
    used = [i for i, b in enumerate(borders) if len(b)]
    starts = np.cumsum([0, *(len(borders[i]) + 1 for i in used)])
    upper = np.concatenate([np.append(borders[i], np.inf) for i in used]) if used else np.zeros(0)
    zero = np.array([starts[k] + np.searchsorted(borders[i], 0.0) for k, i in enumerate(used)], int)
    return Bins(features[used], starts, upper, zero)


def _block(bins: Bins, batches: list[pa.RecordBatch]) -> Block:
    table = pa.Table.from_batches(batches).combine_chunks()
    label, weight = (table.column(name).to_numpy() for name in ("label", "weight"))
    row, key, value = _entries(table.column("vector").chunk(0))
    n_bins = len(bins.upper)
    order = np.lexsort((value, key))
    row, key, value = row[order], key[order], value[order]
    found = []
    for k, (a, b) in enumerate(zip(np.searchsorted(key, bins.features), np.searchsorted(key, bins.features, "right"))):
        # The values of a key are sorted, and so are its bins.
        ends = a + np.searchsorted(value[a:b], bins.upper[bins.starts[k]:bins.starts[k + 1]], "right")
        sizes = np.diff(ends, prepend=a)
        at = np.repeat(np.arange(bins.starts[k], bins.starts[k + 1]), sizes)
        found.append((at[at != bins.zero[k]], row[a:b][at != bins.zero[k]]))
    at = np.concatenate([f[0] for f in found]) if found else np.zeros(0, int)
    rows = np.concatenate([f[1] for f in found]) if found else np.zeros(0, int)
    starts = np.concatenate([[0], np.cumsum(np.bincount(at, minlength=n_bins))]).astype(np.int32)
    return Block(rows.astype(np.min_scalar_type(len(label))), starts, (2 * label - 1).astype(np.int8), weight, np.zeros(len(label)))


def bin_rows(rows: DataFrame, seed: int) -> BinnedRows:
    """All training rows (``session_id``, ``label``, ``weight``, sparse ``vector``) as cached blocks."""
    bins = find_bins(rows, seed)

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in batches:
            waiting, n = [*waiting, batch], n + batch.num_rows
            if n >= BLOCK_ROWS:
                yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(_block(bins, waiting))])], ["block"])
                waiting, n = [], 0
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(_block(bins, waiting))])], ["block"])

    packed = rows.select("label", "weight", "vector").mapInArrow(blocks, "block binary")
    return BinnedRows(bins, packed.rdd.map(lambda r: pickle.loads(r.block)).persist(StorageLevel.MEMORY_AND_DISK))


def _nodes(bins: Bins, block: Block, levels: list[list[Split]]) -> np.ndarray:
    """The node that each row of a block reaches after some levels of a tree."""
    node = np.zeros(len(block.label), np.int64)
    for splits in levels:
        right = np.zeros(len(node), bool)
        for i, split in enumerate(splits):
            if split.key < 0:
                continue
            first, middle, end = (block.starts[b] for b in (bins.starts[split.key], split.last + 1, bins.starts[split.key + 1]))
            to_right = np.full(len(node), bins.zero[split.key] > split.last)
            to_right[block.rows[first:middle]] = False
            to_right[block.rows[middle:end]] = True
            right |= to_right & (node == i)
        node = 2 * node + right
    return node


def _histogram(bins: Bins, block: Block, levels: list[list[Split]], first_round: bool) -> np.ndarray:
    """Per node and bin of a block, the sum of weights (real part) and of weighted residuals (imaginary part).

    Below the root only nodes on the right are summed, as those on the left are the rest of their
    parents. A node's last entry sums all of its rows.
    """
    with np.errstate(over="ignore"):
        residual = block.label if first_round else 4 * block.label / (1 + np.exp(2 * block.label * block.margin))
    values = block.weight + 1j * (block.weight * residual)
    node = _nodes(bins, block, levels)
    summed = range(1, 1 << len(levels), 2) if levels else [0]
    owns = [np.where(node == i, values, 0) if levels else values for i in summed]
    sums = np.zeros((len(summed), len(bins.upper) + 1), complex)
    sums[:, -1] = [own.sum() for own in owns]
    edges = np.unique(np.append(np.searchsorted(block.starts, np.arange(0, len(block.rows), GATHERED)), len(bins.upper)))
    for first, last in zip(edges, edges[1:]):
        starts = block.starts[first:last + 1]
        filled = np.flatnonzero(np.diff(starts))
        if len(filled):
            rows = block.rows[starts[0]:starts[-1]].astype(np.intp)
            for total, own in zip(sums, owns):
                total[first + filled] = np.add.reduceat(own.take(rows), starts[filled] - starts[0])
    return sums


def _best_splits(bins: Bins, sums: np.ndarray) -> tuple[list[Split], np.ndarray]:
    """The split of each node that lowers the variance of its residuals most, and its children's means."""
    parts = np.stack([sums.real.T, sums.imag.T])
    per_bin, total = parts[:, :-1], parts[:, -1]
    n_nodes = total.shape[1]
    mean = np.divide(total[1], total[0], out=np.zeros(n_nodes), where=total[0] > 0)
    if not len(bins.upper):
        return [Split(-1, 0)] * n_nodes, np.repeat(mean, 2)
    per_bin[:, bins.zero] = total[:, None] - np.add.reduceat(per_bin, bins.starts[:-1], axis=1)
    running = np.concatenate([np.zeros((2, 1, n_nodes)), np.cumsum(per_bin, axis=1)], axis=1)
    key = np.repeat(np.arange(len(bins.features)), np.diff(bins.starts))
    left = running[:, 1:] - running[:, bins.starts[key]]
    right = total[:, None] - left
    # Every row weighs 1 or more, so a side with less than half of that is empty but for rounding.
    valid = (left[0] > 0.5) & (right[0] > 0.5) & np.isfinite(bins.upper)[:, None]
    gain = np.where(valid, left[1] ** 2 / np.where(valid, left[0], 1) + right[1] ** 2 / np.where(valid, right[0], 1) - total[1] * mean, 0)
    splits, means = [], []
    for i, last in enumerate(np.argmax(gain, axis=0)):
        if gain[last, i] > 1e-9 * total[0, i]:
            splits.append(Split(int(key[last]), int(last)))
            means += [side[1, last, i] / side[0, last, i] for side in (left, right)]
        else:
            splits.append(Split(-1, 0))
            means += [mean[i], mean[i]]
    return splits, np.array(means)


def fit(data: BinnedRows, max_depth: int, rounds: int) -> BoostedTrees:
    """``rounds`` trees of ``max_depth`` levels on all binned rows."""
    bins, first_blocks = data.bins, data.blocks
    depth_of_sum = 1 if first_blocks.getNumPartitions() * (len(bins.upper) + 1 << max_depth + 3) <= PARTIAL_BYTES else 2
    kept, n_kept, trees = first_blocks, 0, []

    def with_margins(added: list, first_added: int):
        def update(block: Block) -> Block:
            margin = block.margin
            for i, (levels, leaves) in enumerate(added, first_added):
                margin = margin + (SHRINKAGE if i else 1.0) * leaves[_nodes(bins, block, levels)]
            return replace(block, margin=margin)
        return update

    older = []
    for done in range(rounds):
        blocks = kept
        if done:
            rebase = done % REBASE == 0
            start, n_start = (first_blocks, 0) if rebase else (kept, n_kept)
            blocks = start.map(with_margins(trees[n_start:], n_start))
            if done % KEPT_ROUNDS == 0:
                older.append(kept)
                kept, n_kept = blocks.persist(StorageLevel.MEMORY_AND_DISK), done
        levels, leaves, sums = [], None, None
        for _ in range(max_depth):
            found = blocks.map(_summing(bins, levels[:], done == 0)).treeReduce(np.add, depth_of_sum)
            sums = found if sums is None else np.stack([sums - found, found], axis=1).reshape(2 * len(sums), -1)
            splits, leaves = _best_splits(bins, sums)
            levels.append(splits)
            while older:
                _drop(older.pop(), first_blocks)
        trees.append((levels, leaves))
    _drop(kept, first_blocks)
    inner = [[split for splits in levels for split in splits] for levels, _ in trees]
    return BoostedTrees(
        np.array([[int(bins.features[s.key]) if s.key >= 0 else 0 for s in tree] for tree in inner]),
        np.array([[float(bins.upper[s.last]) if s.key >= 0 else np.inf for s in tree] for tree in inner]),
        np.array([leaves for _, leaves in trees]))


def _summing(bins: Bins, levels: list[list[Split]], first_round: bool):
    return lambda block: _histogram(bins, block, levels, first_round)


def _drop(blocks: RDD, kept: RDD) -> None:
    if blocks is not kept:
        blocks.unpersist()

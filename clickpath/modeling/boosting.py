"""Conversion model: class-weighted gradient-boosted trees on session features.

Inputs are ``visit_number``, the 13 categoricals encoded by target statistics, and the rates in the
session's feature map. A model's dictionary is a table: it gives every feature key its position and
every categorical value its label counts. A small dictionary goes to every task; feature tables meet a
larger one in a join, so its size has no limit. Keys the model does not know are ignored, keys a batch lacks read as 0.

Vectors are sparse, and only keys with a rate above 0 in some training row have a position: a key
that is 0 everywhere can't split any row from another.

Training: fit on the train part with all rounds, take the round with the lowest hold-out loss,
score F1 of the model cut to that round (from the first trees of the fitted model), refit on all
labelled rows with that many rounds and save.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpath.config import CATEGORICALS, DEFAULTS, Settings
from clickpath.modeling import trees
from clickpath.modeling.split import stratified_split, with_class_weights
from clickpath.operators.features import empty_features, feature_vocabulary
from clickpath.runtime import materialize
from clickpath.schemas import FEATURE_LIST
from clickpath.sources.prediction_log import number_rows

FOLDS = 5
BROADCAST_KEYS = 10_000
SMALL_DICTIONARY = 100_000  # up to here every task gets all keys
STORED_VECTOR = VectorUDT.sqlType()  # a sparse vector as Parquet holds it


@dataclass(frozen=True)
class TrainParams:
    test_size: float = 0.2
    seed: int = 42
    max_depth: int = 3
    rounds: int = 100
    smoothing: float = 1.0
    use_blocks: bool = True


@dataclass(frozen=True)
class ConversionModel:
    """Boosted trees with the dictionary that turns a feature table into their vectors.

    ``dictionary`` is ``(key, n, position, seen, converted)``: how many training rows hold the key, a
    position for feature keys, label counts per fold for categorical values. ``size`` is the length of
    a vector. Keys held by ``frequent`` rows or more are few enough to broadcast.
    """

    dictionary: DataFrame
    size: int
    prior: float
    smoothing: float
    frequent: int
    trees: trees.BoostedTrees | None = None


def feature_list(hit_features: DataFrame | None, spark: SparkSession, model_name: str = "last",
                 categoricals=CATEGORICALS) -> DataFrame:
    """The saved feature list: visit_number and the categoricals, then the vocabulary in order."""
    own = [(model_name, i, c, "session", c) for i, c in enumerate(("visit_number", *categoricals))]
    rows = spark.createDataFrame(own, FEATURE_LIST)
    if hit_features is None:
        return rows
    return rows.union(feature_vocabulary(hit_features, len(own)).select(
        F.lit(model_name), "position", "feature_name", "block", "raw_key"))


def _fold(seed: int):
    return F.pmod(F.xxhash64(F.lit(f"fold:{seed}"), F.col("session_id")), F.lit(FOLDS)).cast("int")


def _categorical_entries(categoricals) -> list:
    return [F.struct(F.concat(F.lit(f"{c}="), F.coalesce(c, F.lit(""))).alias("key"), F.lit(i + 1).alias("own_position"),
                     F.lit(None).cast("double").alias("rate")) for i, c in enumerate(categoricals)]


def fit_dictionary(rows: DataFrame, params: TrainParams, categoricals=CATEGORICALS) -> ConversionModel:
    """Counts labels per categorical value and fold, and numbers the feature keys that some row has above 0."""
    entries = rows.select("label", _fold(params.seed).alias("fold"), F.inline(F.array(*_categorical_entries(categoricals))))
    per_fold = lambda value: F.array(*[F.sum(F.when(F.col("fold") == k, value).otherwise(0.0)) for k in range(FOLDS)])
    values = entries.groupBy("key").agg(
        F.count("*").alias("n"), F.lit(None).cast("long").alias("position"),
        per_fold(F.lit(1.0)).alias("seen"), per_fold(F.col("label")).alias("converted"))
    if params.use_blocks:
        used = materialize(rows.select(F.explode("features").alias("key", "rate")).where("rate <> 0").groupBy("key").agg(F.count("*").alias("n")))
        empty = F.lit(None).cast("array<double>")
        values = values.unionByName(number_rows(used, len(categoricals), ["key"]).select(
            "key", "n", F.col("id").alias("position"), empty.alias("seen"), empty.alias("converted")))
    dictionary = materialize(values)
    prior = rows.agg(F.avg("label")).first()[0] or 0.0
    held, size, n_keys = dictionary.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.max("position"), F.lit(len(categoricals))), F.count("*")).first()
    frequent = 1 if n_keys <= SMALL_DICTIONARY else max(1, -(-held // BROADCAST_KEYS))
    return ConversionModel(dictionary, size + 1, float(prior), params.smoothing, frequent)


def _lookup(model: ConversionModel, keep, categoricals):
    """A function from Arrow batches of feature rows to their vectors, with the whole dictionary at hand."""
    known = model.dictionary.toArrow().combine_chunks()
    keys, position = known["key"], known["position"]
    numbered = pc.is_valid(position)
    feature_keys, positions = (c.filter(numbered).combine_chunks() for c in (keys, position))
    positions = np.append(positions.to_numpy(zero_copy_only=False), -1).astype(np.int32)

    def of_other_folds(counts: pa.ChunkedArray) -> np.ndarray:
        """Per value, its rows outside each fold and, in the last column, all of them; a last row for unknown values."""
        per_fold = np.array(counts.to_pylist(), float).reshape(-1, FOLDS)
        own = np.pad(per_fold, ((0, 1), (0, 1)))
        return own.sum(axis=1, keepdims=True) - own

    values = []
    for c in categoricals:
        rows = known.filter(pc.and_(pc.invert(numbered), pc.starts_with(keys, f"{c}=")))
        seen, converted = of_other_folds(rows["seen"]), of_other_folds(rows["converted"])
        encoded = (converted + model.smoothing * model.prior) / np.maximum(seen + model.smoothing, 1e-9)
        values.append((c, pc.utf8_slice_codeunits(rows["key"], len(c) + 1).combine_chunks(), encoded))
    size, n_own = model.size, 1 + len(categoricals)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            own = np.empty((n, n_own))
            own[:, 0] = batch.column("visit_number").to_numpy(zero_copy_only=False)
            fold = batch.column("own_fold").to_numpy(zero_copy_only=False)
            for i, (c, texts, encoded) in enumerate(values, 1):
                own[:, i] = encoded[pc.index_in(batch.column(c), value_set=texts).fill_null(len(texts)).to_numpy(zero_copy_only=False), fold]
            maps = batch.column("features")
            rate = maps.items.fill_null(0.0).to_numpy(zero_copy_only=False)
            at = positions[pc.index_in(maps.keys, value_set=feature_keys).fill_null(len(feature_keys)).to_numpy(zero_copy_only=False)]
            row = np.repeat(np.arange(n), np.diff(maps.offsets.to_numpy()))
            used = (at >= 0) & (rate != 0)
            row = np.concatenate([np.repeat(np.arange(n), n_own), row[used]])
            at = np.concatenate([np.tile(np.arange(n_own, dtype=np.int32), n), at[used]])
            order = np.lexsort((at, row))
            ends = pa.array(np.concatenate([[0], np.cumsum(np.bincount(row, minlength=n))]).astype(np.int32))
            vector = pa.StructArray.from_arrays([
                pa.array(np.zeros(n, np.int8)), pa.array(np.full(n, size, np.int32)), pa.ListArray.from_arrays(ends, pa.array(at[order])),
                pa.ListArray.from_arrays(ends, pa.array(np.concatenate([own.ravel(), rate[used]])[order]))], ["type", "size", "indices", "values"])
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in keep), vector], [*keep, "vector"])

    return encode


def vectors(features: DataFrame, model: ConversionModel, keep, categoricals=CATEGORICALS, unseen_seed: int | None = None) -> DataFrame:
    """``keep`` columns and the sparse ``vector`` of every row of ``features``; ``keep`` identifies a row.

    A categorical becomes the smoothed conversion rate of its value; an unknown value takes the
    prior. With ``unseen_seed``, counts of the row's own fold are left out, so a training row's
    label never enters its own encoding and a rare value cannot memorise labels.

    A dictionary of up to SMALL_DICTIONARY keys goes to every task, which looks up whole columns at once;
    a larger one is joined.
    """
    if model.frequent > 1:
        stored_rows = _joined_vectors(features, model, keep, categoricals, unseen_seed)
    else:
        own_fold = F.lit(FOLDS) if unseen_seed is None else _fold(unseen_seed)
        # Rows are dealt and sorted by session, so every run sums them in the same order.
        rows = features.repartition("session_id").select(*keep, F.coalesce(F.col("visit_number").cast("double"), F.lit(0.0)).alias("visit_number"), own_fold.alias("own_fold"),
                               *(F.coalesce(c, F.lit("")).alias(c) for c in categoricals), F.coalesce("features", empty_features()).alias("features"))
        schema = T.StructType([*features.select(*keep).schema.fields, T.StructField("vector", STORED_VECTOR)])
        stored_rows = rows.mapInArrow(_lookup(model, keep, categoricals), schema)
    stored_rows = stored_rows.sortWithinPartitions("session_id")
    return materialize(stored_rows, T.StructType([*stored_rows.drop("vector").schema.fields, T.StructField("vector", VectorUDT())]))


def _joined_vectors(features: DataFrame, model: ConversionModel, keep, categoricals, unseen_seed: int | None) -> DataFrame:
    """Stored vectors for a dictionary of any size: every row's keys are listed and joined with it.

    Frequent keys are looked up in a broadcast table, so no task gathers all rows of one value.
    """
    rates = F.transform(F.filter(F.map_entries("features"), lambda e: e["value"] != 0), lambda e: F.struct(
        e["key"].alias("key"), F.lit(None).cast("int").alias("own_position"), e["value"].alias("rate")))
    own_fold = F.lit(None).cast("int") if unseen_seed is None else _fold(unseen_seed)
    entries = features.repartition("session_id").select(*keep, F.coalesce(F.col("visit_number").cast("double"), F.lit(0.0)).alias("visit_number"), own_fold.alias("own_fold"),
                              F.inline(F.concat(F.array(*_categorical_entries(categoricals)), rates)))
    known = F.struct("position", "seen", "converted")
    frequent = model.dictionary.where(F.col("n") >= model.frequent).select("key", known.alias("frequent"))
    others = model.dictionary.where(F.col("n") < model.frequent).select(F.col("key").alias("other_key"), known.alias("other"))
    found = entries.join(F.broadcast(frequent), "key", "left")
    # Rows that are looked up already go to the second join under keys of their own, which match nothing.
    spread = F.when(F.col("frequent").isNull(), F.col("key")).otherwise(F.concat(F.lit("\0"), F.col("session_id")))
    found = found.withColumn("other_key", spread).join(others, "other_key", "left").withColumn("known", F.coalesce("frequent", "other"))

    def of_other_folds(column: str):
        total = F.aggregate(column, F.lit(0.0), lambda t, x: t + x)
        return F.coalesce(total - F.coalesce(F.get(column, F.col("own_fold")), F.lit(0.0)), F.lit(0.0))

    encoded = ((of_other_folds("known.converted") + model.smoothing * model.prior)
               / F.greatest(of_other_folds("known.seen") + model.smoothing, F.lit(1e-9)))
    at = F.coalesce("own_position", "known.position").cast("int")
    cells = found.where(at.isNotNull()).select(*keep, "visit_number", F.struct(
        at.alias("at"), F.when(F.col("own_position").isNotNull(), encoded).otherwise(F.col("rate")).alias("value")).alias("cell"))
    rows = cells.groupBy(*keep, "visit_number").agg(F.array_sort(F.collect_list("cell")).alias("cells"))
    # The stored form of a sparse vector, which is read back as one.
    stored = F.struct(F.lit(0).cast("tinyint").alias("type"), F.lit(model.size).alias("size"),
                      F.concat(F.array(F.lit(0)), F.col("cells.at")).alias("indices"),
                      F.concat(F.array("visit_number"), F.col("cells.value")).alias("values"))
    return rows.select(*keep, stored.alias("vector"))


def _spread(df: DataFrame) -> DataFrame:
    """Training rows over every core: each boosting round reads all of them again."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def f1(scored: DataFrame) -> float:
    r = scored.agg(
        F.count(F.when((F.col("prediction") == 1) & (F.col("label") == 1), 1)).alias("tp"),
        F.count(F.when((F.col("prediction") == 1) & (F.col("label") == 0), 1)).alias("fp"),
        F.count(F.when((F.col("prediction") == 0) & (F.col("label") == 1), 1)).alias("fn"),
    ).collect()[0]
    denom = 2 * r["tp"] + r["fp"] + r["fn"]
    return float(2 * r["tp"] / denom) if denom else 0.0


@dataclass
class TrainingRun:
    params: TrainParams
    feature_list: DataFrame
    losses: list[tuple[int, float, float]]
    best_rounds: int
    best_test_loss: float
    f1_train: float
    f1_test: float
    n_train: int
    n_test: int
    n_unlabelled: int
    model: ConversionModel
    split: DataFrame
    extra: dict = field(default_factory=dict)


@dataclass
class Prepared:
    feature_list: DataFrame
    labelled: DataFrame
    split: DataFrame
    train_vec: DataFrame
    test_vec: DataFrame
    binned: trees.BinnedRows
    n_unlabelled: int


ROW = ("session_id", "label", "weight")


def prepare(features: DataFrame, hit_features: DataFrame | None, params: TrainParams, model_name: str = "last",
            settings: Settings = DEFAULTS) -> Prepared:
    """Feature list, labelled rows, the split, train/test vectors and the cached bins of the train part.

    Categorical values are counted on the train part only; bins are cached because every
    boosting round reads them again.
    """
    cats = settings.categoricals
    flist = materialize(feature_list(hit_features if params.use_blocks else None, features.sparkSession, model_name, cats))
    labelled = features.where(F.col("is_action").isNotNull()).withColumn("label", F.col("is_action").cast("double"))
    n_unlabelled = features.where(F.col("is_action").isNull()).select("session_id").distinct().count()
    parts = materialize(stratified_split(labelled, params.test_size, params.seed))
    train_rows = with_class_weights(parts.where(F.col("split") == "train"))
    test_rows = with_class_weights(parts.where(F.col("split") == "test"))
    encoder = fit_dictionary(train_rows, params, cats)
    train_vec = vectors(train_rows, encoder, ROW, cats, unseen_seed=params.seed)
    test_vec = vectors(test_rows, encoder, ROW, cats)
    return Prepared(flist, labelled, parts, train_vec, test_vec, trees.bin_rows(_spread(train_vec), params.seed), n_unlabelled)


@dataclass(frozen=True)
class HoldOut:
    """A model of the train part, with the (weighted loss, F1) of every round on both parts."""

    trees: trees.BoostedTrees
    train: list[tuple[float, float]]
    test: list[tuple[float, float]]

    @property
    def losses(self) -> list[tuple[int, float, float]]:
        return [(i, float(train[0]), float(test[0])) for i, (train, test) in enumerate(zip(self.train, self.test), 1)]


def hold_out_scores(prep: Prepared, params: TrainParams) -> HoldOut:
    """All rounds on the train part; each part is then read once for losses and F1 alike."""
    full = trees.fit(prep.binned, params.max_depth, params.rounds)
    return HoldOut(full, full.by_round(prep.train_vec), full.by_round(prep.test_vec))


def hold_out_fit(prep: Prepared, params: TrainParams):
    """All rounds on the train part, with the weighted loss of every round on both parts."""
    found = hold_out_scores(prep, params)
    return found.trees, found.losses


def best_round(losses: list[tuple[int, float, float]], limit: int | None = None) -> tuple[int, float]:
    """The round with the lowest hold-out loss (first on ties), among rounds up to ``limit``."""
    cands = [(r, t) for r, _, t in losses if limit is None or r <= limit]
    return min(cands, key=lambda x: (x[1], x[0]))


def cut_model(prep: Prepared, params: TrainParams, full, rounds: int):
    """The hold-out model cut to ``rounds``: refitting that many rounds on the same rows."""
    if rounds == full.getNumTrees:
        return full
    return trees.fit(prep.binned, params.max_depth, rounds)


def cut_f1(full: trees.BoostedTrees, rows: DataFrame, rounds: list[int]) -> dict[int, float]:
    """Positive-class F1 of the model cut to each of ``rounds`` trees, from one pass over ``rows``."""
    scores = full.cut(max(rounds)).by_round(rows)
    return {k: float(scores[k - 1][1]) for k in sorted(set(rounds))}


def train(features: DataFrame, hit_features: DataFrame | None, params: TrainParams = TrainParams(),
          model_name: str = "last", settings: Settings = DEFAULTS) -> TrainingRun:
    """Split, fit with hold-out evaluation, pick the round count, score, refit on all rows."""
    prep = prepare(features, hit_features, params, model_name, settings)
    n_train, n_test = prep.train_vec.count(), prep.test_vec.count()
    with ThreadPoolExecutor(max_workers=1) as pool:
        # The first trees of a longer fit are those of a shorter one, so the final model needn't wait for the round count.
        everything = pool.submit(refit, prep, params, params.rounds, settings)
        found = hold_out_scores(prep, params)
        best_rounds, best_loss = best_round(found.losses)
        final = everything.result()
    final = replace(final, trees=final.trees.cut(best_rounds))
    f1_train, f1_test = (float(part[best_rounds - 1][1]) for part in (found.train, found.test))
    release(prep)
    return TrainingRun(params, prep.feature_list, found.losses, best_rounds, best_loss, f1_train, f1_test, n_train,
                       n_test, prep.n_unlabelled, final, prep.split, {"hold_out_trees": found.trees.getNumTrees})


def fit_on_all(labelled: DataFrame, params: TrainParams, rounds: int, settings: Settings = DEFAULTS) -> ConversionModel:
    """A model of all rows (with ``label`` and ``is_action``), whose values are encoded without their own fold."""
    everything = with_class_weights(labelled)
    model = fit_dictionary(everything, params, settings.categoricals)
    binned = trees.bin_rows(_spread(vectors(everything, model, ROW, settings.categoricals, unseen_seed=params.seed)), params.seed)
    fitted = trees.fit(binned, params.max_depth, rounds)
    binned.blocks.unpersist()
    return replace(model, trees=fitted)


def refit(prep: Prepared, params: TrainParams, rounds: int, settings: Settings = DEFAULTS) -> ConversionModel:
    """The final model of a training run."""
    return fit_on_all(prep.labelled, params, rounds, settings)


def release(prep: Prepared) -> None:
    """Drops the cached training rows of a finished run."""
    prep.binned.blocks.unpersist()


def sweep(features: DataFrame, hit_features: DataFrame | None, depths, limits, params: TrainParams = TrainParams(),
          settings: Settings = DEFAULTS, parallelism: int = 2) -> list[tuple[int, int, int, float]]:
    """Hold-out F1 per (depth, round limit), with one shared split.

    Per depth, one fit with the largest limit gives the loss of every round, so the best round
    under each smaller limit is read from the same curve, as is the F1 of every cut model; nothing
    is refitted.
    ``parallelism`` depths are fitted at once from driver threads, each a separate chain of Spark jobs.
    """
    prep = prepare(features, hit_features, params, settings=settings)

    def one_depth(depth: int) -> list[tuple[int, int, int, float]]:
        p = TrainParams(params.test_size, params.seed, depth, max(limits), params.smoothing, params.use_blocks)
        found = hold_out_scores(prep, p)
        best = {limit: best_round(found.losses, limit)[0] for limit in limits}
        return [(depth, limit, best[limit], float(found.test[best[limit] - 1][1])) for limit in limits]

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(depths)))) as pool:
        out = [row for rows in pool.map(one_depth, depths) for row in rows]
    release(prep)
    return out


def score(model: ConversionModel, features: DataFrame, keep=(), with_probability: bool = False) -> DataFrame:
    """0/1 prediction per session, on request with the probability of 1; extra columns such as ``is_action`` are ignored."""
    scored = model.trees.transform(vectors(features, model, [*keep, "session_id"]))
    probability = ["probability"] if with_probability else []
    return scored.select(*keep, "session_id", F.col("prediction").cast("int").alias("prediction"), *probability)


# ------------------------------------------------------------------ persistence


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p, jvm = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}.{uuid.uuid4().hex}")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(p.toUri(), conf)
    opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc.rename(tmp, p, opts)


def _read_text(spark: SparkSession, path: str) -> str:
    return "\n".join(r.value for r in spark.read.text(path, wholetext=True).collect())


def write_model(spark: SparkSession, model: ConversionModel, features: DataFrame, scores: dict, folder: str, model_name: str) -> str:
    """Writes a model, its feature list and scores into a new version folder, then points the name at it.

    The name's ``CURRENT`` file is replaced by an atomic rename, so a reader sees the previous
    complete model or the new one, never a mix.
    """
    base = f"{folder.rstrip('/')}/{model_name}"
    version = f"v-{uuid.uuid4().hex}"
    target = f"{base}/{version}"
    model.trees.save(spark, f"{target}/trees")
    model.dictionary.write.parquet(f"{target}/dictionary")
    features.withColumn("model_name", F.lit(model_name)).write.parquet(f"{target}/features")
    own = {name: getattr(model, name) for name in ("size", "prior", "smoothing", "frequent")}
    _write_text(spark, f"{target}/scores.json", json.dumps(scores | own))
    _write_text(spark, f"{base}/CURRENT", version)
    return target


def save_model(spark: SparkSession, run: TrainingRun, folder: str, model_name: str = "last") -> str:
    """Saves a training run's final model with the scores of its hold-out model."""
    scores = {"f1_train": run.f1_train, "f1_test": run.f1_test, "best_rounds": run.best_rounds}
    return write_model(spark, run.model, run.feature_list, scores, folder, model_name)


class ModelNotFound(FileNotFoundError):
    pass


def model_version_path(spark: SparkSession, folder: str, model_name: str = "last") -> str:
    base = f"{folder.rstrip('/')}/{model_name}"
    fs, p, jvm = _fs(spark, f"{base}/CURRENT")
    if not fs.exists(p):
        raise ModelNotFound(f"no saved model named {model_name!r} under {folder}")
    return f"{base}/{_read_text(spark, f'{base}/CURRENT').strip()}"


def load_model(spark: SparkSession, folder: str, model_name: str = "last") -> tuple[ConversionModel, DataFrame, dict]:
    """(model, feature list rows, scores) of a saved model; an unknown name is an error."""
    path = model_version_path(spark, folder, model_name)
    flist = spark.read.schema(FEATURE_LIST).parquet(f"{path}/features")
    scores = json.loads(_read_text(spark, f"{path}/scores.json"))
    model = ConversionModel(spark.read.parquet(f"{path}/dictionary"), scores["size"], scores["prior"], scores["smoothing"],
                            scores["frequent"], trees.BoostedTrees.load(spark, f"{path}/trees"))
    return model, flist, scores

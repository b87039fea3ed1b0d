"""Training and scoring jobs of the conversion model.

Jobs that need a fitted model share one training run per (session, tables, parameters), since a
run is three boosted-tree fits; the run's models are kept only for the life of the session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath import runtime
from clickpath.modeling import boosting, encoding, split
from clickpath.operators import drift, features, reports
from clickpath.operators.sessions import dedupe_sessions, fill_categoricals
from clickpath.schemas import FEATURE_LIST, HIT_TABLE, SESSION_TABLE, check_schema
from clickpath.sources.tables import Tables

_RUNS: dict[tuple, boosting.TrainingRun] = {}


def checked_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The session and hit tables; a missing or mistyped column is an error that names it."""
    t = Tables(spark, root)
    return check_schema(t.ga_sessions, SESSION_TABLE, "ga_sessions"), check_schema(t.ga_hits, HIT_TABLE, "ga_hits")


def batch_features(spark: SparkSession, root: str) -> DataFrame:
    return features.build_features(*checked_tables(spark, root))


def batch_labels(spark: SparkSession, root: str) -> DataFrame:
    """``(session_id, is_action)`` without building any features."""
    t = Tables(spark, root)
    return reports.attach_labels_to_sessions(t.ga_sessions, t.ga_hits)


def training_run(spark: SparkSession, root: str, params: boosting.TrainParams = boosting.TrainParams()) -> boosting.TrainingRun:
    key = (id(spark), spark.sparkContext.applicationId, root, params)
    if key not in _RUNS:
        runtime.checkpoint_root(spark)
        sessions, hits = checked_tables(spark, root)
        if params.use_blocks:
            pruned = features.pruned_rates(hits)
            built, hf = features.build_features(sessions, hits, pruned=pruned).persist(), features.hit_features(hits, pruned=pruned)
        else:
            built, hf = features.labelled_attributes(sessions, hits).persist(), None
        _RUNS[key] = boosting.train(built, hf, params)
        built.unpersist()
    return _RUNS[key]


def saved_model_folder(spark: SparkSession, root: str, params: boosting.TrainParams = boosting.TrainParams()) -> str:
    """Trains (once) and saves the model under a run folder; returns the models folder."""
    run = training_run(spark, root, params)
    if "saved_to" not in run.extra:
        folder = runtime.run_folder(spark, "models")
        boosting.save_model(spark, run, folder, "last")
        run.extra["saved_to"] = folder
    return run.extra["saved_to"]


def stratified_split_job(spark: SparkSession, root: str) -> DataFrame:
    return split.stratified_split(batch_labels(spark, root)).select("session_id", "is_action", "split")


def balanced_class_weights_job(spark: SparkSession, root: str) -> DataFrame:
    return split.balanced_class_weights(batch_labels(spark, root))


def labelled_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Resolved sessions with filled categoricals and their label, without any rates."""
    sessions, _ = checked_tables(spark, root)
    return fill_categoricals(dedupe_sessions(sessions)).join(batch_labels(spark, root), "session_id")


def encode_categoricals_job(spark: SparkSession, root: str) -> DataFrame:
    built = labelled_sessions(spark, root)
    parts = split.stratified_split(built.select("session_id", "is_action"))
    train = built.join(parts.where(F.col("split") == "train").select("session_id"), "session_id", "left_semi")
    return encoding.target_encoding(train)


def ordered_target_statistics_job(spark: SparkSession, root: str) -> DataFrame:
    return encoding.ordered_target_statistics(labelled_sessions(spark, root))


def fit_boosted_trees_job(spark: SparkSession, root: str) -> DataFrame:
    run = training_run(spark, root)
    return spark.createDataFrame(run.losses, "round int, train_loss double, test_loss double")


def select_best_iteration_job(spark: SparkSession, root: str) -> DataFrame:
    run = training_run(spark, root)
    return spark.createDataFrame([(run.best_rounds, run.best_test_loss)], "best_rounds int, test_loss double")


def refit_full_model_job(spark: SparkSession, root: str) -> DataFrame:
    run = training_run(spark, root)
    labelled = batch_features(spark, root).where("is_action is not null and session_id is not null")
    return boosting.score(run.model, labelled, keep=["is_action"]).select("session_id", "is_action", "prediction")


def _summary(run: boosting.TrainingRun, with_unlabelled: bool = True) -> list:
    row = [run.f1_train, run.f1_test, run.best_rounds, run.n_train, run.n_test]
    return row + [run.n_unlabelled] if with_unlabelled else row


def train_conversion_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Trains, saves under a run folder, and reports the hold-out scores and counts."""
    run = training_run(spark, root)
    saved_model_folder(spark, root)
    return spark.createDataFrame(
        [tuple(_summary(run))],
        "f1_train double, f1_test double, best_rounds int, n_train bigint, n_test bigint, n_unlabelled bigint",
    )


def train_session_only_model_job(spark: SparkSession, root: str) -> DataFrame:
    run = training_run(spark, root, boosting.TrainParams(use_blocks=False))
    return spark.createDataFrame(
        [tuple(_summary(run, with_unlabelled=False))],
        "f1_train double, f1_test double, best_rounds int, n_train bigint, n_test bigint",
    )


def save_model_job(spark: SparkSession, root: str) -> DataFrame:
    folder = saved_model_folder(spark, root)
    _, flist, _ = boosting.load_model(spark, folder, "last")
    return flist


def load_feature_list(feature_table: DataFrame, model_name: str = "last") -> DataFrame:
    """A model's saved feature list rows; an unknown model name is an error."""
    rows = feature_table.where(F.col("model_name") == model_name)
    if rows.limit(1).count() == 0:
        raise boosting.ModelNotFound(f"no saved model named {model_name!r}")
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in FEATURE_LIST.fields])


def load_model_job(spark: SparkSession, root: str, model_name: str = "last") -> DataFrame:
    return load_feature_list(Tables(spark, root).model_features, model_name)


def predict_sessions(spark: SparkSession, sessions: DataFrame, hits: DataFrame, model_folder: str, model_name: str = "last",
                     batch_keys: tuple[str, ...] = (), prune_sources: bool = True) -> DataFrame:
    """Loads a saved model, builds the batch's features and scores them.

    URL sources are pruned within the batch, as in training. Without ``prune_sources`` all sources that
    the model knows count, and a session's prediction doesn't depend on what else is in the batch.
    """
    model, _, _ = boosting.load_model(spark, model_folder, model_name)
    built = features.build_features(sessions, hits, batch_keys=list(batch_keys), prune_sources=prune_sources)
    return boosting.score(model, built, keep=batch_keys)


def predict_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return predict_sessions(spark, t.ga_sessions, t.ga_hits, saved_model_folder(spark, root))


def score_by_model_sources_job(spark: SparkSession, root: str) -> DataFrame:
    """Predictions that are the same for a session scored alone, with its day or with all others."""
    return predict_sessions(spark, *checked_tables(spark, root), saved_model_folder(spark, root), prune_sources=False)


def write_wide_features(spark: SparkSession, built: DataFrame, feature_table: DataFrame, path: str, model_name: str = "last") -> DataFrame:
    """Writes a feature table with one column per feature of a saved model, and reads it back.

    The rows returned gather the source, vehicle and brand columns in ``rates``, in the model's order.
    """
    columns = features.feature_columns(load_feature_list(feature_table, model_name))
    wide = features.wide_features(built, columns)
    wide.write.parquet(path)
    names = [name for name, _ in columns]
    rates = F.array(*(F.col(f"`{name}`") for name in names)).cast("array<double>")
    written = spark.read.schema(wide.schema).parquet(path)
    return written.select(*(c for c in written.columns if c not in names), rates.alias("rates"))


def wide_feature_table_job(spark: SparkSession, root: str) -> DataFrame:
    return write_wide_features(spark, batch_features(spark, root), Tables(spark, root).model_features,
                               runtime.run_folder(spark, "wide_features"))


def score_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    """Scores the batch's feature table with the loaded model; ``is_action`` is present and ignored."""
    model, _, _ = boosting.load_model(spark, saved_model_folder(spark, root), "last")
    built = batch_features(spark, root)
    return boosting.score(model, built)


def sweep_tree_depth_job(spark: SparkSession, root: str, depths=(2, 3, 4, 6), limits=(50, 100, 200)) -> DataFrame:
    sessions, hits = checked_tables(spark, root)
    pruned = features.pruned_rates(hits)
    built = features.build_features(sessions, hits, pruned=pruned).persist()
    rows = boosting.sweep(built, features.hit_features(hits, pruned=pruned), depths, limits)
    built.unpersist()
    return spark.createDataFrame(rows, "depth int, max_rounds int, best_rounds int, f1_test double")


def model_drift_report_job(spark: SparkSession, root: str) -> DataFrame:
    listed = Tables(spark, root).model_features.where(F.col("model_name") == "last")
    return drift.model_drift_report(*checked_tables(spark, root), listed)

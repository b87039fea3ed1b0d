"""Assembly of the per-session feature table and its vocabulary.

Rate blocks stay long, ``(session_id, block, feature_key, rate)``, and reach a session as one
``map<string, double>`` keyed ``src__<source>``, ``car__<vehicle>`` or ``brand__<brand>``; a key
absent from the map means 0. Only a saved model fixes a width, so only models make vectors of it.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath.runtime import materialize
from clickpath.config import BLOCK_ORDER, BLOCK_PREFIX, CATEGORICALS, DEFAULTS, Settings
from clickpath.operators.blocks import HIT_FEATURES_SQL
from clickpath.operators.hits import ENRICHED_HITS_SQL, SESSION_LABEL_SQL, enrich_hits, session_label
from clickpath.operators.sessions import dedupe_sessions, fill_categoricals



def empty_features() -> Column:
    return F.create_map().cast("map<string,double>")

LABEL_BLOCK = "__label__"


def block_prefix(block: Column | str) -> Column:
    b = F.col(block) if isinstance(block, str) else block
    expr = F.lit(None).cast("string")
    for name, prefix in BLOCK_PREFIX.items():
        expr = F.when(b == F.lit(name), F.lit(prefix)).otherwise(expr)
    return expr


def block_rank(block: Column | str) -> Column:
    b = F.col(block) if isinstance(block, str) else block
    expr = F.lit(len(BLOCK_ORDER))
    for i, name in reversed(list(enumerate(BLOCK_ORDER))):
        expr = F.when(b == F.lit(name), F.lit(i)).otherwise(expr)
    return expr


def block_rates(enriched: DataFrame, batch_keys: Sequence[str] = (), with_label: bool = False) -> DataFrame:
    """All rate blocks (and optionally the label) from one pass over hits and one shuffle.

    Each hit is expanded into its (block, key) pairs, plus one label entry when asked, then a
    single aggregate computes the mean flag per (session, block, key). Since the flag is 0 or 1,
    a session's label is 1 exactly when its label entry's mean is above 0.
    """
    pairs = [
        F.struct(F.lit("source").alias("block"), F.col("url_source").alias("key")),
        F.struct(F.lit("vehicle").alias("block"), F.col("vehicle").alias("key")),
        F.struct(F.lit("brand").alias("block"), F.col("brand").alias("key")),
    ]
    if with_label:
        pairs.append(F.struct(F.lit(LABEL_BLOCK).alias("block"), F.lit("").alias("key")))
    exploded = enriched.select(*batch_keys, "session_id", "is_action", F.inline(F.array(*pairs)))
    return (
        exploded.where(F.col("key").isNotNull())
        .groupBy(*batch_keys, "session_id", "block", "key")
        .agg(F.avg("is_action").cast("double").alias("rate"))
    )


def canonical_source(settings: Settings = DEFAULTS) -> Column:
    """The source that ``key`` counts for: itself, unless it is an alias."""
    canonical = F.col("key")
    for alias, target in settings.source_aliases:
        canonical = F.when(F.col("key") == F.lit(alias), F.lit(target)).otherwise(canonical)
    return canonical


def merge_aliases(sources: DataFrame, settings: Settings = DEFAULTS, batch_keys: Sequence[str] = ()) -> DataFrame:
    """Adds each alias's rate to its canonical source's rate; ``sources`` holds source rows only."""
    return (
        sources.withColumn("key", canonical_source(settings))
        .groupBy(*batch_keys, "session_id", "block", "key")
        .agg(F.sum("rate").cast("double").alias("rate"))
    )


def prune_blocks(rates: DataFrame, settings: Settings = DEFAULTS, batch_keys: Sequence[str] = ()) -> DataFrame:
    """The four source-pruning steps; rows of all other blocks pass by untouched.

    Which sources stay follows from their masses alone, one row per source: an alias adds its mass to
    its canonical source's. That table is written first, so its size is known and a small one is
    broadcast, and only rates of sources that stay are merged. The rates are read for both, so
    callers pass them materialized: hits are then parsed and aggregated once.
    """
    keys = [*batch_keys, "key"]
    sources = rates.where(F.col("block") == "source")
    active = sources.groupBy(*keys).agg(F.sum("rate").alias("mass")).where("mass > 0")
    merged = active.groupBy(*batch_keys, canonical_source(settings).alias("canonical")).agg(
        F.sum("mass").alias("mass"), F.collect_list("key").alias("members"))
    digits, floor = settings.mass_round_digits, settings.rare_source_mass
    frequent = merged.where((F.round("mass", digits) > F.lit(floor)) & ~F.col("canonical").isin(list(settings.source_denylist)))
    kept = materialize(frequent.select(*batch_keys, F.explode("members").alias("key")))
    staying = sources.join(kept, keys, "left_semi").select(*rates.columns)
    return rates.where(F.col("block") != "source").unionByName(merge_aliases(staying, settings, batch_keys))


def labelled_rates(hits: DataFrame, settings: Settings = DEFAULTS, batch_keys: Sequence[str] = ()) -> DataFrame:
    """All rate blocks and labels, written once: feature tables and vocabularies of one batch may share them."""
    enriched = enrich_hits(hits, settings, keep=[*batch_keys, "session_id"])
    return materialize(block_rates(enriched, batch_keys, with_label=True))


def pruned_rates(hits: DataFrame, settings: Settings = DEFAULTS, batch_keys: Sequence[str] = ()) -> DataFrame:
    """``labelled_rates`` after source pruning, written once for a batch whose features are read several times."""
    return materialize(prune_blocks(labelled_rates(hits, settings, batch_keys), settings, batch_keys))


def hit_features(hits: DataFrame, settings: Settings = DEFAULTS, batch_keys: Sequence[str] = (), pruned: DataFrame | None = None) -> DataFrame:
    """The three pruned rate blocks in long form: (session_id, block, feature_key, rate).

    ``pruned`` are the ``pruned_rates`` of ``hits``, if they exist already.
    """
    if pruned is None:
        rates = materialize(block_rates(enrich_hits(hits, settings, keep=[*batch_keys, "session_id"]), batch_keys))
        chain = prune_blocks(rates, settings, batch_keys)
    else:
        chain = pruned.where(F.col("block") != LABEL_BLOCK)
    return chain.select(*batch_keys, "session_id", "block", F.col("key").alias("feature_key"), "rate")


def hit_features_and_labels(hits: DataFrame, settings: Settings = DEFAULTS, batch_keys: Sequence[str] = ()):
    """(hit_features, session_label); the label is its own light aggregate over two columns."""
    labels = session_label(enrich_hits(hits, settings, keep=[*batch_keys, "session_id"]), batch_keys)
    return hit_features(hits, settings, batch_keys), labels


def feature_maps(hit_features: DataFrame, batch_keys: Sequence[str] = ()) -> DataFrame:
    """One ``features`` map per session, entries sorted by key.

    A session's map holds at most one entry per vocabulary key, so its size is bounded by the
    vocabulary, not by the session's hit count.
    """
    entry = F.struct(F.concat(block_prefix("block"), F.col("feature_key")).alias("k"), F.col("rate").alias("v"))
    return hit_features.groupBy(*batch_keys, "session_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(entry))).alias("features")
    )


def session_maps_and_labels(hits: DataFrame, settings: Settings = DEFAULTS, batch_keys: Sequence[str] = (),
                            prune_sources: bool = True, pruned: DataFrame | None = None) -> DataFrame:
    """Per session with hits: its feature map and label, from one pass over hits.

    Label entries travel through the pruning chain untouched, and a single aggregate per session
    builds the map from the block entries and the label from the label entry.
    """
    is_source = F.col("block") == "source"
    if pruned is not None:
        chain = pruned
    elif prune_sources:
        chain = prune_blocks(labelled_rates(hits, settings, batch_keys), settings, batch_keys)
    else:
        rates = labelled_rates(hits, settings, batch_keys)
        chain = rates.where(~is_source).unionByName(merge_aliases(rates.where(is_source), settings, batch_keys))
    is_label = F.col("block") == F.lit(LABEL_BLOCK)
    entry = F.struct(F.concat(block_prefix("block"), F.col("key")).alias("k"), F.col("rate").alias("v"))
    return chain.groupBy(*batch_keys, "session_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.when(~is_label, entry)))).alias("features"),
        F.max(F.when(is_label, (F.col("rate") > 0).cast("int"))).alias("is_action"),
    )


ATTACH_LABEL_SQL = f"""
SELECT s.session_id, l.is_action
FROM (SELECT DISTINCT session_id FROM ga_sessions) s
LEFT JOIN ({SESSION_LABEL_SQL}) l USING (session_id)
"""


def attach_label(session_ids: DataFrame, labels: DataFrame, batch_keys: Sequence[str] = ()) -> DataFrame:
    """Each session's label; null when it has no hits. Sessions only in hits get no row."""
    keys = [*batch_keys, "session_id"]
    return session_ids.select(*keys).distinct().join(labels, keys, "left")


SESSION_COLUMNS_OUT = ("visit_number", *CATEGORICALS)


def session_features(sessions: DataFrame, hits: DataFrame, settings: Settings = DEFAULTS, batch_keys: Sequence[str] = ()) -> DataFrame:
    """Resolved sessions with filled categoricals and their feature map; no label."""
    hf = hit_features(hits, settings, batch_keys)
    keys = [*batch_keys, "session_id"]
    s = fill_categoricals(dedupe_sessions(sessions, batch_keys), settings)
    joined = s.join(feature_maps(hf, batch_keys), keys, "left")
    return joined.select(
        *keys, "client_id", "visit_date", "visit_time", *SESSION_COLUMNS_OUT,
        F.coalesce("features", empty_features()).alias("features"),
    )


def _features_sql() -> str:
    prefix = "CASE block WHEN 'source' THEN 'src__' WHEN 'vehicle' THEN 'car__' ELSE 'brand__' END"
    return f"""
    SELECT session_id, map_from_entries(list(struct_pack(k := {prefix} || feature_key, v := rate)
                                              ORDER BY {prefix} || feature_key)) AS features
    FROM ({HIT_FEATURES_SQL}) GROUP BY session_id
    """


FEATURE_MAPS_SQL = _features_sql()

DEDUPED_SESSIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT s.*, row_number() OVER (PARTITION BY session_id ORDER BY batch_date DESC, row_id DESC) AS rn
  FROM ga_sessions s) WHERE rn = 1
"""

BUILD_FEATURES_SQL = f"""
SELECT s.session_id, s.visit_number,
  {", ".join(f"coalesce(s.{c}, '(none)') AS {c}" for c in CATEGORICALS)},
  l.is_action,
  coalesce(f.features, MAP {{}}::MAP(VARCHAR, DOUBLE)) AS features
FROM ({DEDUPED_SESSIONS_SQL}) s
LEFT JOIN ({SESSION_LABEL_SQL}) l USING (session_id)
LEFT JOIN ({FEATURE_MAPS_SQL}) f USING (session_id)
"""


def build_features(sessions: DataFrame, hits: DataFrame, settings: Settings = DEFAULTS, batch_keys: Sequence[str] = (),
                   prune_sources: bool = True, pruned: DataFrame | None = None) -> DataFrame:
    """One labelled feature row per session of the batch.

    Without ``prune_sources`` every URL source stays, so a session's row depends on its own hits alone
    and a saved model picks the sources that it knows.

    Hits of sessions absent from the session export still count for source pruning, because the
    blocks are built from hits alone before they meet the session list. Hits are read once:
    the feature map and the label come out of the same per-session aggregate.
    """
    keys = [*batch_keys, "session_id"]
    s = fill_categoricals(dedupe_sessions(sessions, batch_keys), settings)
    joined = s.join(session_maps_and_labels(hits, settings, batch_keys, prune_sources, pruned), keys, "left")
    return joined.select(
        *keys, *SESSION_COLUMNS_OUT, "is_action", F.coalesce("features", empty_features()).alias("features")
    )


def labelled_attributes(sessions: DataFrame, hits: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """``build_features`` without any rates: hits give the label alone, and every feature map is empty."""
    labels = session_label(enrich_hits(hits, settings, keep=["session_id"]))
    s = fill_categoricals(dedupe_sessions(sessions), settings)
    return s.join(labels, "session_id", "left").select("session_id", *SESSION_COLUMNS_OUT, "is_action", empty_features().alias("features"))


def drop_non_features(features: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    from clickpath.config import NON_FEATURE_COLUMNS

    return features.drop(*NON_FEATURE_COLUMNS)


def split_features_label(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(predictors, label), both keyed by session_id."""
    return features.drop("is_action"), features.select("session_id", "is_action")


# ---------------------------------------------------------------- vocabulary


def _name_base(block: Column, raw_key: Column) -> Column:
    return F.concat(block_prefix(block), F.regexp_replace(F.lower(raw_key), "[^a-z0-9]", "_"))


FEATURE_VOCABULARY_SQL = f"""
WITH k AS (
  SELECT DISTINCT block, feature_key AS raw_key,
    CASE block WHEN 'source' THEN 0 WHEN 'vehicle' THEN 1 ELSE 2 END AS br,
    CASE block WHEN 'source' THEN 'src__' WHEN 'vehicle' THEN 'car__' ELSE 'brand__' END
      || regexp_replace(lower(feature_key), '[^a-z0-9]', '_', 'g') AS base
  FROM ({HIT_FEATURES_SQL})
), r AS (
  SELECT *, row_number() OVER (PARTITION BY base ORDER BY br, raw_key) AS dup,
         (row_number() OVER (ORDER BY br, raw_key) + 13)::INTEGER AS position
  FROM k
)
SELECT block, raw_key, CASE WHEN dup = 1 THEN base ELSE base || '_' || dup END AS feature_name, position FROM r
"""


def feature_vocabulary(hit_features: DataFrame, first_position: int = 14) -> DataFrame:
    """Distinct (block, raw_key) with wide column names and model positions.

    The vocabulary has one row per distinct key, so ranking it in one window is cheap; it is
    never session-sized.
    """
    keys = hit_features.select("block", F.col("feature_key").alias("raw_key")).distinct()
    keys = keys.withColumn("br", block_rank("block")).withColumn("base", _name_base(F.col("block"), F.col("raw_key")))
    order = [F.col("br"), F.col("raw_key")]
    ranked = keys.withColumn("dup", F.row_number().over(Window.partitionBy("base").orderBy(*order))).withColumn(
        "position", (F.row_number().over(Window.orderBy(*order)) + (first_position - 1)).cast("int")
    )
    name = F.when(F.col("dup") == 1, F.col("base")).otherwise(F.concat_ws("_", "base", F.col("dup").cast("string")))
    return ranked.select("block", "raw_key", name.alias("feature_name"), "position")


LABEL_LEAK_CHECK_SQL = f"""
SELECT b.block, coalesce(count(*) FILTER (WHERE f.rate > 0), 0)::BIGINT AS n_nonzero,
       coalesce(count(*) FILTER (WHERE f.rate > 0 AND l.is_action = 0), 0)::BIGINT AS n_violations
FROM (VALUES ('source'), ('vehicle'), ('brand')) b(block)
LEFT JOIN ({HIT_FEATURES_SQL}) f ON f.block = b.block
LEFT JOIN ({SESSION_LABEL_SQL}) l ON l.session_id = f.session_id
GROUP BY b.block
"""


def label_leak_check(hit_features: DataFrame, labels: DataFrame) -> DataFrame:
    """Per block, non-zero rates and those whose session is labelled 0 (expected: none)."""
    spark = hit_features.sparkSession
    nonzero = hit_features.where(F.col("rate") > 0).join(labels, "session_id", "left")
    counts = nonzero.groupBy("block").agg(
        F.count(F.lit(1)).alias("n_nonzero"),
        F.count(F.when(F.col("is_action") == 0, 1)).alias("n_violations"),
    )
    blocks = spark.createDataFrame([(b,) for b in BLOCK_ORDER], "block string")
    return blocks.join(F.broadcast(counts), "block", "left").select(
        "block",
        F.coalesce("n_nonzero", F.lit(0)).cast("bigint").alias("n_nonzero"),
        F.coalesce("n_violations", F.lit(0)).cast("bigint").alias("n_violations"),
    )


def model_keys(feature_list: DataFrame, model_name: str = "last") -> DataFrame:
    return (
        feature_list.where((F.col("model_name") == model_name) & F.col("block").isin(*BLOCK_ORDER))
        .select("block", "raw_key")
        .distinct()
    )


VOCABULARY_DRIFT_SQL = f"""
WITH m AS (SELECT DISTINCT block, raw_key FROM model_features
           WHERE model_name = 'last' AND block IN ('source', 'vehicle', 'brand')),
     b AS (SELECT DISTINCT block, feature_key AS raw_key FROM ({HIT_FEATURES_SQL}))
SELECT coalesce(m.block, b.block) AS block, coalesce(m.raw_key, b.raw_key) AS raw_key,
  CASE WHEN m.block IS NOT NULL AND b.block IS NOT NULL THEN 'shared'
       WHEN m.block IS NOT NULL THEN 'model_only' ELSE 'batch_only' END AS status
FROM m FULL OUTER JOIN b ON m.block = b.block AND m.raw_key = b.raw_key
"""


def vocabulary_drift(feature_list: DataFrame, hit_features: DataFrame, model_name: str = "last") -> DataFrame:
    """Model keys against batch keys: 'shared', 'model_only' or 'batch_only' per key."""
    m = model_keys(feature_list, model_name).withColumn("in_model", F.lit(True))
    b = hit_features.select("block", F.col("feature_key").alias("raw_key")).distinct().withColumn("in_batch", F.lit(True))
    j = m.join(b, ["block", "raw_key"], "full_outer")
    status = (
        F.when(F.col("in_model") & F.col("in_batch"), "shared")
        .when(F.col("in_model").isNotNull(), "model_only")
        .otherwise("batch_only")
    )
    return j.select("block", "raw_key", status.alias("status"))


SESSION_FEATURES_SQL = f"""
SELECT s.session_id, s.client_id, s.visit_date, s.visit_time, s.visit_number,
  {", ".join(f"coalesce(s.{c}, '(none)') AS {c}" for c in CATEGORICALS)},
  coalesce(f.features, MAP {{}}::MAP(VARCHAR, DOUBLE)) AS features
FROM ({DEDUPED_SESSIONS_SQL}) s
LEFT JOIN ({FEATURE_MAPS_SQL}) f USING (session_id)
"""

DROP_NON_FEATURES_SQL = f"SELECT * EXCLUDE (client_id, visit_date, visit_time) FROM ({SESSION_FEATURES_SQL})"

SPLIT_FEATURES_LABEL_SQL = f"SELECT session_id, is_action FROM ({BUILD_FEATURES_SQL})"


def feature_columns(feature_list: DataFrame) -> list[tuple[str, str]]:
    """``(column name, feature-map key)`` of a saved model's source, vehicle and brand features, in order.

    The list is as long as the model is wide; it is read here because it becomes a schema. Keys such as
    ``google`` and ``Google`` may share a name: the first keeps it, the others get the next free number
    after it. Names that differ in case alone count as one, as they do for Spark's columns.
    """
    rows = feature_list.where(F.col("block").isin(*BLOCK_ORDER)).orderBy("feature_index")
    found = [tuple(r) for r in rows.select("feature_name", F.concat(block_prefix("block"), F.col("raw_key"))).collect()]
    given, used, columns = {name.lower() for name, _ in found}, set(), []
    for name, key in found:
        if name.lower() in used:
            name = next(n for i in itertools.count(2) if (n := f"{name}_{i}").lower() not in given | used)
        used.add(name.lower())
        columns.append((name, key))
    return columns


def wide_features(features: DataFrame, columns: Sequence[tuple[str, str]], settings: Settings = DEFAULTS) -> DataFrame:
    """The feature table with one column per feature of a model, whatever keys the batch has.

    A key that a session or the whole batch lacks is 0; keys that the model lacks are left out.
    """
    rates = F.transform(F.array(*(F.lit(key) for _, key in columns)),
                        lambda key: F.coalesce(F.try_element_at("features", key), F.lit(0.0)))
    return features.select("session_id", "is_action", "visit_number", *settings.categoricals, rates.alias("rates")).select(
        "session_id", "is_action", "visit_number", *settings.categoricals,
        *(F.col("rates")[i].alias(name) for i, (name, _) in enumerate(columns)))


WIDE_FEATURE_TABLE_SQL = f"""
WITH m AS (SELECT list(CASE block WHEN 'source' THEN 'src__' WHEN 'vehicle' THEN 'car__' ELSE 'brand__' END || raw_key
                       ORDER BY feature_index) AS keys
           FROM model_features WHERE model_name = 'last' AND block IN ('source', 'vehicle', 'brand'))
SELECT session_id, is_action, visit_number, {", ".join(CATEGORICALS)},
       list_transform(m.keys, lambda k: coalesce(features[k], 0.0)) AS rates
FROM ({BUILD_FEATURES_SQL}), m
"""

"""Target statistics for categorical inputs.

``target_encoding`` is the smoothed conversion rate of each categorical value on the training
rows, ``(positives + s * prior) / (rows + s)``; unseen values take the prior. It is the same
statistic that the model pipeline's ``TargetEncoder`` learns.

``ordered_target_statistics`` follows the ordered scheme of CatBoost (Prokhorenkova et al.,
NeurIPS 2018): rows are put in a seeded random order and each row is encoded only with the
labels of rows before it that share its value, so no row sees its own label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.config import CATEGORICALS


def _long_values(rows: DataFrame, categoricals: Sequence[str], keep: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in categoricals])
    return rows.select(*keep, F.inline(pairs))


def target_encoding(train: DataFrame, categoricals: Sequence[str] = CATEGORICALS, label: str = "is_action",
                    smoothing: float = 1.0) -> DataFrame:
    """One row per (column_name, value) seen in training: n_rows, n_positive and the encoding."""
    prior = train.agg(F.avg(F.col(label).cast("double")).alias("p")).collect()[0]["p"] or 0.0
    stats = (
        _long_values(train, categoricals, [label])
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count(F.when(F.col(label) == 1, 1)).alias("n_positive"))
    )
    enc = (F.col("n_positive") + F.lit(smoothing * prior)) / (F.col("n_rows") + F.lit(smoothing))
    return stats.withColumn("encoding", enc.cast("double"))


def ordered_target_statistics(labelled: DataFrame, categoricals: Sequence[str] = CATEGORICALS,
                              label: str = "is_action", key: str = "session_id", seed: int = 42,
                              prior_weight: float = 1.0, segment_bits: int = 6) -> DataFrame:
    """Long form (session_id, column_name, value, rank, n_before, positives_before, encoding).

    ``rank`` is the row's place in a seeded permutation; the encoding of a row uses only earlier
    rows with the same (column, value): ``(positives_before + a * prior) / (n_before + a)``.

    A frequent value may cover most rows, so each (column, value) is cut into 2**segment_bits
    segments of the permutation (the top bits of the rank, which preserve its order). Counts
    before a segment come from a small table of segment totals; counts inside a segment come
    from a running window over that segment alone.
    """
    rows = labelled.where(F.col(label).isNotNull())
    prior = rows.agg(F.avg(F.col(label).cast("double")).alias("p")).collect()[0]["p"] or 0.0
    rank = F.xxhash64(F.lit(f"ots:{seed}"), F.col(key))
    long = _long_values(
        rows.withColumn("segment", F.shiftright(rank, 64 - segment_bits).cast("tinyint")), categoricals, [key, label, "segment"])
    group = ["column_name", "value"]
    totals = long.groupBy(*group, "segment").agg(
        F.count(F.lit(1)).alias("seg_n"), F.sum(F.col(label)).alias("seg_pos")
    )
    earlier = Window.partitionBy(*group).orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(
        *group, "segment",
        F.coalesce(F.sum("seg_n").over(earlier), F.lit(0)).alias("n_carried"),
        F.coalesce(F.sum("seg_pos").over(earlier), F.lit(0)).alias("pos_carried"),
    )
    within = Window.partitionBy(*group, "segment").orderBy("rank", key).rowsBetween(Window.unboundedPreceding, -1)
    # The rank is worked out again after the shuffle, which would otherwise carry it once per column.
    stats = long.join(carried, [*group, "segment"]).withColumn("rank", rank).select(
        key, *group, "rank",
        (F.col("n_carried") + F.count(F.lit(1)).over(within)).alias("n_before"),
        (F.col("pos_carried") + F.coalesce(F.sum(F.col(label)).over(within), F.lit(0))).alias("positives_before"),
    )
    enc = (F.col("positives_before") + F.lit(prior_weight * prior)) / (F.col("n_before") + F.lit(prior_weight))
    return stats.withColumn("encoding", enc.cast("double"))

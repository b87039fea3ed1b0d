"""Pruning of the URL-source block and assembly of the three hit rate blocks.

The source block goes through four steps, in order: drop sources that never convert in the
batch, fold the Google aliases into ``google``, drop sources whose mass is at most one, and drop
the denylisted sources. A source's mass is the sum of its rates over all sessions of the batch,
sessions missing from the session export included.

Masses are computed by an aggregate over the already aggregated block (one row per session and
source), then joined back. The mass table has one row per distinct source of the batch; the
planner broadcasts it when its measured size is small and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.config import BLOCK_ORDER, DEFAULTS, Settings
from clickpath.operators.hits import (
    BRAND_ACTION_RATES_SQL,
    SOURCE_ACTION_RATES_SQL,
    VEHICLE_ACTION_RATES_SQL,
    source_action_rates,
)

KEY = "url_source"


def _keep_by_mass(block: DataFrame, batch_keys: Sequence[str], keep) -> DataFrame:
    masses = block.groupBy(*batch_keys, KEY).agg(F.sum("rate").alias("mass")).where(keep(F.col("mass")))
    kept = block.join(masses.select(*batch_keys, KEY), [*batch_keys, KEY], "left_semi")
    return kept.select(*block.columns)


PRUNE_INACTIVE_SOURCES_SQL = f"""
WITH r AS ({SOURCE_ACTION_RATES_SQL})
SELECT session_id, url_source, rate FROM r
WHERE url_source IN (SELECT url_source FROM r GROUP BY url_source HAVING sum(rate) > 0)
"""


def prune_inactive_sources(rates: DataFrame, batch_keys: Sequence[str] = ()) -> DataFrame:
    """Keeps the rows of sources whose mass over the batch is above zero."""
    block = rates.select(*batch_keys, "session_id", KEY, "rate")
    return _keep_by_mass(block, batch_keys, lambda m: m > 0)


MERGE_SOURCE_ALIASES_SQL = f"""
SELECT session_id,
       CASE WHEN url_source IN ('google_poisk', 'google_poisk_web') THEN 'google' ELSE url_source END AS url_source,
       sum(rate)::DOUBLE AS rate
FROM ({PRUNE_INACTIVE_SOURCES_SQL})
GROUP BY 1, 2
"""


def merge_source_aliases(block: DataFrame, settings: Settings = DEFAULTS, batch_keys: Sequence[str] = ()) -> DataFrame:
    """Adds each alias's rate to its canonical source's rate and removes the alias rows."""
    canonical = F.col(KEY)
    for alias, target in settings.source_aliases:
        canonical = F.when(F.col(KEY) == F.lit(alias), F.lit(target)).otherwise(canonical)
    return (
        block.withColumn(KEY, canonical)
        .groupBy(*batch_keys, "session_id", KEY)
        .agg(F.sum("rate").cast("double").alias("rate"))
    )


PRUNE_RARE_SOURCES_SQL = f"""
WITH m AS ({MERGE_SOURCE_ALIASES_SQL})
SELECT session_id, url_source, rate FROM m
WHERE url_source IN (SELECT url_source FROM m GROUP BY url_source HAVING round(sum(rate), 9) > 1)
"""


def prune_rare_sources(block: DataFrame, settings: Settings = DEFAULTS, batch_keys: Sequence[str] = ()) -> DataFrame:
    """Keeps sources whose mass, rounded to 9 places so summation order cannot flip it, exceeds 1."""
    digits, floor = settings.mass_round_digits, settings.rare_source_mass
    return _keep_by_mass(block, batch_keys, lambda m: F.round(m, digits) > F.lit(floor))


DROP_DENIED_SOURCES_SQL = f"""
SELECT * FROM ({PRUNE_RARE_SOURCES_SQL})
WHERE url_source NOT IN ('google_poisk', 'google_poisk_web', 'yandex_poisk', 'yandex_poisk_web', 'dzen', 'vk', 'fb')
"""


def drop_denied_sources(block: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Removes the denylisted sources (exact, case-sensitive)."""
    return block.where(~F.col(KEY).isin(list(settings.source_denylist)))


def source_block(enriched: DataFrame, settings: Settings = DEFAULTS, batch_keys: Sequence[str] = ()) -> DataFrame:
    """The final source block: rates, then the four pruning steps."""
    block = prune_inactive_sources(source_action_rates(enriched, batch_keys), batch_keys)
    block = merge_source_aliases(block, settings, batch_keys)
    block = prune_rare_sources(block, settings, batch_keys)
    return drop_denied_sources(block, settings)


HIT_FEATURES_SQL = f"""
SELECT session_id, 'source' AS block, url_source AS feature_key, rate FROM ({DROP_DENIED_SOURCES_SQL})
UNION ALL
SELECT session_id, 'vehicle', vehicle, rate FROM ({VEHICLE_ACTION_RATES_SQL})
UNION ALL
SELECT session_id, 'brand', brand, rate FROM ({BRAND_ACTION_RATES_SQL})
"""


BLOCKS = BLOCK_ORDER

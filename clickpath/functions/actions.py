"""The conversion flag of a hit."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickpath.config import TARGET_ACTIONS


def flag_action(event_action: Column | str, actions: Iterable[str] = TARGET_ACTIONS) -> Column:
    """1 when the action equals one of the target actions exactly, else 0 (null gives 0)."""
    c = F.col(event_action) if isinstance(event_action, str) else event_action
    return F.when(c.isin(list(actions)), F.lit(1)).otherwise(F.lit(0)).cast("int")

"""A join that keeps the rows of very frequent keys where they are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_counted(rows: DataFrame, table: DataFrame, keys: list[str], most: int = 1000) -> DataFrame:
    """Left-joins ``rows`` with a table of unique ``keys`` whose column ``n`` counts the rows that hold each.

    Keys of at least one in ``most`` rows are broadcast, so there are ``most`` of them at most, and one
    task never gathers all rows of such a key. The other keys are joined by a shuffle. Both inputs are read twice.
    """
    total = table.agg(F.sum("n")).first()[0] or 0
    frequent = F.col("n") >= -(-total // most)
    hot = F.broadcast(table.where(frequent).drop("n"))
    return rows.join(hot, keys).unionByName(
        rows.join(hot.select(*keys), keys, "left_anti").join(table.where(~frequent).drop("n"), keys, "left"))

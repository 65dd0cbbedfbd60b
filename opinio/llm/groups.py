"""Values of a whole group beside each of its rows, however large the group is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def add_group_value(rows: DataFrame, group: str, value: Column, most: int = 10_000) -> DataFrame:
    """Add ``value``, an aggregate with a name, over all ``rows`` with the same ``group`` (NULLs together).

    ``rows`` should be a stored table, as it is read several times.  Groups with
    one in ``most`` rows or more, of which there are at most ``most``, are
    broadcast, so that their rows stay where they are; the others are shuffled.
    """
    key = F.col("_group")
    values = rows.groupBy(F.col(group).alias("_group")).agg(value, F.count("*").alias("_rows"))
    large = F.col("_rows") * most >= rows.count()
    hot = F.broadcast(values.where(large).drop("_rows"))
    same = F.col(group).eqNullSafe(key)
    spread = rows.join(hot.select("_group"), same, "left_anti").join(values.where(~large).drop("_rows"), same)
    return rows.join(hot, same).unionByName(spread).drop("_group")

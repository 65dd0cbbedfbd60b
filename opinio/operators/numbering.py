"""Global row numbers over a sort order without a single-partition window.

``row_number()`` over an unpartitioned window moves every row to one task.
Instead the rows are range-partitioned by the first sort keys, sorted within
their partitions by all of them and, in the same pass, tagged with their partition and their index within it; the
tagged rows are stored in the shared checkpoint folder, so the numbering is
fixed even if executors are lost.  A row's number is then (rows in earlier
partitions) + (index within its partition) + 1.  Only the per-partition
counts, one row per partition, are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from opinio.session import materialize


def number_rows(df: DataFrame, order: list[Column], name: str = "row_number", spread: int = 3) -> DataFrame:
    """Add ``name``: 1-based place of each row in the global ``order``.

    The first ``spread`` keys deal rows to partitions.  Spark samples them on the
    driver, so long texts belong after them.
    """
    pid = F.spark_partition_id()
    local = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    tagged = materialize(
        df.repartitionByRange(*order[:spread]).sortWithinPartitions(*order).withColumns({"_pid": pid, "_local": local}), "numbering"
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off")
    )
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_off") + F.col("_local") + F.lit(1))
        .drop("_pid", "_local", "_off")
    )

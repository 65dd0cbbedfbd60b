"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

SCALE = 1 << 40


def bounded_sample(rows: DataFrame, label: str, key: Column, per_label: int, labels: int = 500) -> DataFrame:
    """About ``per_label`` rows of each of the ``labels`` most frequent values of ``label``, chosen by the hash of ``key``.

    Rows with a NULL label are left out.  The same rows are chosen whenever the
    table is the same, however it is partitioned.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().orderBy(F.desc("count"), label).limit(labels).collect()
    draw, keep = F.pmod(F.xxhash64(key), F.lit(SCALE)), F.lit(False)
    for value, count in counts:
        keep = keep | ((F.col(label) == F.lit(value)) & (draw < min(1.0, per_label / count) * SCALE))
    return rows.where(keep)

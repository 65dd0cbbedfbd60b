"""An append-only reviews store: a base snapshot plus committed parts.

Plain Parquet has no transactions, so appends are made restart-safe by
writing every append as its own part folder.  Spark's file commit protocol
writes ``_SUCCESS`` only when the whole write job commits; readers take the
base snapshot plus the parts that carry that marker, so a part left behind by
a stopped run is invisible and is simply written again by the next run.
Parts are partitioned by month of publication like the stored table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from opinio import schemas
from opinio.sources.tables import STORED_REVIEWS_SCHEMA, as_reviews, write_reviews


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _folders(spark: SparkSession, root: str) -> tuple:
    fs, path, jvm = _fs(spark, root)
    return fs, jvm, [s.getPath() for s in fs.listStatus(path) if s.isDirectory()] if fs.exists(path) else []


def folder_names(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders directly below ``root``, committed or not."""
    return [p.getName() for p in _folders(spark, root)[2]]


def committed_folders(spark: SparkSession, root: str) -> list[str]:
    """The folders directly below ``root`` whose write job committed, sorted."""
    fs, jvm, folders = _folders(spark, root)
    return sorted(p.toString() for p in folders if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


class ReviewStore:
    """Reviews stored as ``base`` (any DataFrame) plus parts under ``root``."""

    def __init__(self, spark: SparkSession, root: str, base: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base

    def committed_parts(self) -> list[str]:
        return committed_folders(self.spark, self.root)

    def appended(self) -> DataFrame | None:
        parts = self.committed_parts()
        if not parts:
            return None
        return self.spark.read.schema(STORED_REVIEWS_SCHEMA).parquet(*parts).select(
            *schemas.REVIEW_COLUMNS
        )

    def read(self) -> DataFrame:
        frames = []
        if self.base is not None:
            frames.append(as_reviews(self.base))
        extra = self.appended()
        if extra is not None:
            frames.append(extra)
        if not frames:
            return self.spark.createDataFrame([], schemas.REVIEWS)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def append(self, rows: DataFrame, tag: str = "part") -> str:
        """Write ``rows`` as a new part; visible to readers once committed."""
        path = f"{self.root}/{tag}-{uuid.uuid4().hex}"
        write_reviews(rows, path)
        return path

    def append_uncommitted(self, rows: DataFrame, tag: str = "part") -> str:
        """Write ``rows`` as a part that never commits (the state a stopped run leaves).

        The files land where running tasks keep theirs, and the part's commit
        marker is never written, so readers skip the part.
        """
        path = f"{self.root}/{tag}-{uuid.uuid4().hex}"
        write_reviews(rows, f"{path}/_temporary/0")
        return path

    def keys_near(self, incoming: DataFrame) -> DataFrame:
        """Stored review keys that could match ``incoming``'s keys.

        Keys only match on equal dates, so the stored side is cut to the
        months of the incoming rows: appended parts by partition pruning on
        ``published_month`` (whole folders are skipped), the base snapshot
        by a date-range filter that Parquet row-group statistics can skip.
        The month list is bounded by the calendar span of the incoming rows.
        """
        bounds = incoming.filter(F.col("date_published").isNotNull()).agg(
            # As numbers: Python's datetimes lack years 0 and 10000, which offsets can lead to.
            F.min(F.unix_micros("date_published")).alias("lo"),
            F.max(F.unix_micros("date_published")).alias("hi"),
            F.collect_set(F.date_format("date_published", "yyyy-MM")).alias("months"),
        ).first()
        empty = self.spark.createDataFrame([], schemas.REVIEWS).select(*schemas.REVIEW_KEY)
        if bounds["lo"] is None:
            return empty
        frames = []
        if self.base is not None:
            frames.append(
                self.base.filter(F.col("date_published").between(
                    F.timestamp_micros(F.lit(bounds["lo"])), F.timestamp_micros(F.lit(bounds["hi"]))
                ))
                .select(*schemas.REVIEW_KEY)
            )
        parts = self.committed_parts()
        if parts:
            frames.append(
                self.spark.read.schema(STORED_REVIEWS_SCHEMA).parquet(*parts)
                .filter(F.col("published_month").isin(sorted(bounds["months"])))
                .select(*schemas.REVIEW_KEY)
            )
        out = empty
        for f in frames:
            out = out.unionByName(f)
        return out

    def read_part(self, path: str) -> DataFrame:
        return self.spark.read.schema(STORED_REVIEWS_SCHEMA).parquet(path).select(
            *schemas.REVIEW_COLUMNS
        )


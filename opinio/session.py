"""Session settings and the shared work folder.

Jobs that store intermediate or final tables write them under the folder the
cluster names in ``spark.checkpoint.dir``.  That folder is shared by every
executor, so a stored table survives the loss of any executor and cuts the
lineage of long plans.  When the setting is absent (a local test session) a
scratch folder is created and registered on the session; on a cluster the
setting must be present.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone so calendar text and timestamps are UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def allow_repeated_fields(spark: SparkSession) -> None:
    """Read JSON objects that repeat a field name instead of refusing them; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, created for local runs."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="opinio-")
        spark.sparkContext.setCheckpointDir(root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of a job."""
    return f"{checkpoint_root(spark)}/opinio/{job}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a fresh folder of the shared checkpoint folder, read it back.

    This computes the plan a single time (unlike an eager RDD checkpoint,
    which computes it once to count and again to save) and cuts its lineage,
    so later readers and recomputations after executor loss start from the
    stored table.
    """
    return store_table(df, new_work_dir(df.sparkSession, label))


def store_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and read it back with its schema.

    Reading with the known schema also works when the result is empty.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""File-stream sources, an idempotent epoch log sink, and draining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import LongType, StructField, StructType


def _file_stream(spark: SparkSession, schema: StructType, files_per_trigger: int | None):
    reader = spark.readStream.schema(schema)
    return reader if files_per_trigger is None else reader.option("maxFilesPerTrigger", files_per_trigger)


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema: StructType,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Stream the stored table ``name`` from a folder of tables: a folder of part files or a single file."""
    reader = _file_stream(spark, schema, files_per_trigger)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{tables_dir}/{name}.parquet")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(path).isDirectory():
        return reader.parquet(f"{tables_dir}/{name}.parquet")
    # A file stream reads folders only, so a single file is picked by its name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def folder_stream(spark: SparkSession, path: str, schema: StructType,
                  files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of one folder."""
    return _file_stream(spark, schema, files_per_trigger).parquet(path)


def epoch_log_writer(path: str):
    """foreachBatch function writing each micro-batch to ``path/epoch=<id>``."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/epoch={epoch_id}")

    return write


def drain(stream: DataFrame, log_path: str, checkpoint: str, output_mode: str = "append") -> StructType:
    """Run the stream over everything available, logging each micro-batch.

    Restarting with the same checkpoint resumes after the last committed
    micro-batch; a replayed micro-batch overwrites its own log folder.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(epoch_log_writer(log_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return stream.schema


def read_log(spark: SparkSession, log_path: str, schema: StructType) -> DataFrame:
    """All logged rows, with their ``epoch`` number; empty when nothing was logged."""
    with_epoch = StructType(schema.fields + [StructField("epoch", LongType())])
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(log_path)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return spark.createDataFrame([], with_epoch)
    return spark.read.schema(with_epoch).parquet(log_path)


def latest_state(log: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row of the latest epoch: the final value of an update-mode state."""
    w = Window.partitionBy(*keys).orderBy(F.col("epoch").desc())
    return log.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn", "epoch")

"""File streams of snapshot tables and sink helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablemend.plans import erp
from tablemend.sources.snapshot import table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def stream_table(spark: SparkSession, folder: str, name: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` in arrival order, with its declared schema.

    A batch takes all files that have arrived, or at most ``files_per_batch``.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(erp.SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder.rstrip("/"))


def run_to_end(writer) -> None:
    """Start a query that processes everything available, in batches, and wait for it."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

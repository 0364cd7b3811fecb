"""Snapshots in which only some files of a table are written anew and the others are copied."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.sources import fs
from tablemend.sources.sinks import MANIFEST, refuse_used
from tablemend.sources.snapshot import table_path

FILE = "_file"


def with_files(spark: SparkSession, path: str) -> DataFrame:
    """A stored table with the file that each row comes from, in the column ``FILE``."""
    return spark.read.parquet(path).select("*", F.col("_metadata.file_path").alias(FILE))


def _copy(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyarrow.fs import FileSystem, copy_files

    for batch in batches:
        for source, target in zip(*(column.to_pylist() for column in batch.columns)):
            # The file appears under its name when it is complete, also if two tasks copy it.
            folder, _, name = target.rpartition("/")
            files, pending = FileSystem.from_uri(f"{folder}/.{name}.{uuid.uuid4().hex}")
            copy_files(source, pending, destination_filesystem=files)
            files.move(pending, FileSystem.from_uri(target)[1])
        yield batch


def write_with_copies(spark: SparkSession, rows: Mapping[str, DataFrame], copies: DataFrame, target: str) -> str:
    """Publish a new snapshot of rows to write and files to copy, all or nothing.

    ``rows`` holds the rows to write for each table, which may be none. ``copies`` names in ``table_name``
    and ``file`` what is copied into a table's folder byte for byte. Tasks copy the files, so the file
    system has to be one that pyarrow can open by address, such as a shared folder, HDFS or S3.
    """
    target = target.rstrip("/")
    refuse_used(spark, target)
    staging = f"{target}._staging-{uuid.uuid4().hex}"
    try:
        for name, table in rows.items():
            table.write.mode("errorifexists").parquet(table_path(staging, name))
        place = F.concat(F.lit(f"{fs.qualified(spark, staging)}/"), F.col("table_name"), F.lit(".parquet/"),
                         F.substring_index("file", "/", -1))
        # A fixed number of partitions: files are slow to copy, though their names are small.
        (copies.select("file", place.alias("target"))
         .repartition(4 * spark.sparkContext.defaultParallelism, "file")
         .mapInArrow(_copy, "file string, target string").write.format("noop").mode("overwrite").save())
        fs.write_text(spark, f"{staging}/{MANIFEST}", json.dumps(
            {"tables": {name: table.schema.jsonValue() for name, table in rows.items()}}))
        fs.rename(spark, staging, target)
    except BaseException:
        fs.remove_own(spark, staging)
        raise
    return target

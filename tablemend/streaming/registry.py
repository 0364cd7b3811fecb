"""Streaming jobs over registry rows (ir_model_data) arriving in batches."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.plans import erp
from tablemend.plans.registry import utc_date
from tablemend.session import new_scratch_path
from tablemend.sources import fs
from tablemend.streaming.sources import run_to_end, stream_table
from tablemend.operators.literals import literal_rows


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its checkpoint and its output; reuse them to restart."""
    checkpoint: str
    output: str

    @staticmethod
    def fresh(spark: SparkSession, prefix: str) -> "StreamPaths":
        base = new_scratch_path(spark, prefix)
        return StreamPaths(f"{base}/checkpoint", f"{base}/output")


def _versions(spark: SparkSession, output: str) -> list[int]:
    return sorted(int(n.split("=", 1)[1]) for n in fs.list_names(spark, output)
                  if n.startswith("version="))


def latest_version(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """The newest complete version of a result table kept as ``version=<batch>`` folders."""
    versions = _versions(spark, output)
    if not versions:
        return literal_rows(spark, [], schema)
    return spark.read.schema(schema).parquet(f"{output}/version={versions[-1]}")


def upsert_versions(spark: SparkSession, output: str, key: list[str], schema: str):
    """A foreachBatch sink that merges each batch's updated groups into a new result version.

    Version folders are named after the batch id, so a batch replayed after a
    restart rewrites the same version instead of applying twice.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        target = f"{output}/version={batch_id}"
        if fs.exists(spark, target):
            return
        earlier = [v for v in _versions(spark, output) if v < batch_id]
        updated = batch.select(*[c.split()[0] for c in schema.split(",")])
        if earlier:
            previous = spark.read.schema(schema).parquet(f"{output}/version={earlier[-1]}")
            updated = updated.unionByName(previous.join(updated.select(*key), key, "left_anti"))
        staging = f"{output}/_staging-{batch_id}-{uuid.uuid4().hex}"
        updated.write.parquet(staging)
        fs.rename(spark, staging, target)
    return merge


COUNTS_SCHEMA = "module string, model string, records bigint"


def streaming_registry_counts(spark: SparkSession, folder: str,
                              paths: StreamPaths | None = None) -> DataFrame:
    """Running registry rows per (module, model); returns the result once the stream is drained."""
    paths = paths or StreamPaths.fresh(spark, "registry-counts")
    counts = (stream_table(spark, folder, "ir_model_data").groupBy("module", "model")
              .agg(F.count(F.lit(1)).alias("records")))
    # NULL module or model is a group of its own; the merge key must match NULLs too.
    keyed = counts.withColumn("_k", F.to_json(F.struct("module", "model")))
    run_to_end(keyed.writeStream.outputMode("update")
               .option("checkpointLocation", paths.checkpoint)
               .foreachBatch(upsert_versions(spark, paths.output, ["_k"],
                                             COUNTS_SCHEMA + ", _k string")))
    return latest_version(spark, paths.output, COUNTS_SCHEMA + ", _k string").drop("_k")


DAILY_SCHEMA = "day date, updates bigint"


def streaming_daily_registry_updates(spark: SparkSession, folder: str,
                                     paths: StreamPaths | None = None) -> DataFrame:
    """Registry updates per UTC day of date_update, late rows included however late.

    There is no watermark, which would drop them; the state is one row for each day.
    """
    paths = paths or StreamPaths.fresh(spark, "daily-updates")
    daily = (stream_table(spark, folder, "ir_model_data").where(F.col("date_update").isNotNull())
             .groupBy(F.window("date_update", "1 day"))
             .agg(F.count(F.lit(1)).alias("updates"))
             .select(utc_date(F.col("window.start")).alias("day"), "updates"))
    run_to_end(daily.writeStream.outputMode("update")
               .option("checkpointLocation", paths.checkpoint)
               .foreachBatch(upsert_versions(spark, paths.output, ["day"], DAILY_SCHEMA)))
    return latest_version(spark, paths.output, DAILY_SCHEMA)


def streaming_dedupe_registry(spark: SparkSession, folder: str,
                              paths: StreamPaths | None = None) -> DataFrame:
    """Registry rows with repeats dropped by id, appended exactly once to a Parquet sink."""
    paths = paths or StreamPaths.fresh(spark, "registry-dedupe")
    rows = stream_table(spark, folder, "ir_model_data").dropDuplicates(["id"])
    run_to_end(rows.writeStream.outputMode("append").format("parquet")
               .option("checkpointLocation", paths.checkpoint).option("path", paths.output))
    return spark.read.schema(erp.SCHEMAS["ir_model_data"]).parquet(paths.output)

"""Streaming view blanking: views arrive as a stream, ownership and states are fixed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.plans import erp, steps
from tablemend.plans.snapshots import read_tables
from tablemend.streaming.registry import StreamPaths
from tablemend.streaming.sources import run_to_end, stream_table


def streaming_view_blanking(spark: SparkSession, folder: str,
                            paths: StreamPaths | None = None) -> DataFrame:
    """Blank each arriving view owned by a non-installed module; each view is written once."""
    paths = paths or StreamPaths.fresh(spark, "view-blanking")
    fixed = read_tables(spark, folder, ["ir_model_data", "ir_module_module"])
    to_blank = steps.views_to_blank_ids(fixed).distinct().withColumn("_blank", F.lit(True))
    views = stream_table(spark, folder, "ir_ui_view")
    out = (views.join(to_blank, "id", "left")
           .withColumn("arch_db", F.when(F.col("_blank"), F.lit(erp.BLANK_ARCH))
                       .otherwise(F.col("arch_db")))
           .select(*views.columns))
    run_to_end(out.writeStream.outputMode("append").format("parquet")
               .option("checkpointLocation", paths.checkpoint).option("path", paths.output))
    return spark.read.schema(erp.SCHEMAS["ir_ui_view"]).parquet(paths.output)

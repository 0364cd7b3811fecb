"""Blanking views only after saving the XML that no module update would bring back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.plans import erp, steps
from tablemend.plans.runs import publish
from tablemend.plans.snapshots import Tables, read_tables
from tablemend.session import new_scratch_path
from tablemend.sources.sinks import write_table

TABLES = ["ir_ui_view", "ir_model_data", "ir_module_module"]


def lost_views(tables: Tables) -> DataFrame:
    """``(id, name, arch_db)`` of views whose XML blanking would destroy for good.

    Updating a module restores its views, except through registry rows marked ``noupdate``. Views
    without XML, or with the blank XML already, lose nothing.
    """
    restorable = (tables["ir_model_data"]
                  .where((F.col("model") == erp.VIEW_MODEL) & ~F.coalesce("noupdate", F.lit(False)))
                  .join(tables["ir_module_module"].select(F.col("name").alias("module")), "module",
                        "left_semi").select(F.col("res_id").alias("id")))
    return (tables["ir_ui_view"].where(F.col("arch_db") != erp.BLANK_ARCH)
            .join(steps.views_to_blank_ids(tables), "id", "left_semi")
            .join(restorable, "id", "left_anti").select("id", "name", "arch_db"))


def back_up_blanked_views(spark: SparkSession, folder: str, backup: str | None = None,
                          target: str | None = None) -> DataFrame:
    """Save the XML that would be lost as table ``blanked_views`` in the folder ``backup``, then
    publish the blanked view table. Returns the backup as it was read back.

    If the backup can't be written, or already exists, nothing is blanked.
    """
    tables = read_tables(spark, folder, TABLES)
    saved = spark.read.parquet(write_table(
        lost_views(tables), backup or new_scratch_path(spark, "backup"), "blanked_views"))
    publish(spark, {"ir_ui_view": steps.blank_views(tables)["ir_ui_view"]}, target, "blanked")
    return saved

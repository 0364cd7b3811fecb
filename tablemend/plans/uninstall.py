"""Removing what modules that no longer exist left behind, with all that depends on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.operators.graph import reached
from tablemend.plans.runs import publish
from tablemend.plans.snapshots import Tables, read_tables

# Models whose records a module takes with it, and the tables that hold them.
OWNED_TABLES = {"ir.ui.view": "ir_ui_view", "ir.model.fields": "ir_model_fields",
                "ir.default": "ir_default"}
TABLES = ["ir_module_module", "ir_model_data", *OWNED_TABLES.values()]


def leftover_records(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """(missing modules, ``(model, id)`` of the records that go with them).

    A module is missing when the registry names it but no module row does. A record goes when it
    has owners and all of them are missing, when it is a view that extends a view that goes, or
    a default of a field that goes.
    """
    registry = tables["ir_model_data"]
    missing = (registry.select("module").where(F.col("module").isNotNull()).distinct()
               .join(tables["ir_module_module"].select(F.col("name").alias("module")), "module",
                     "left_anti"))
    # One row for each record and owner, so that a module's many rows count once.
    owners = (registry.where(F.col("model").isin(list(OWNED_TABLES)) & F.col("res_id").isNotNull())
              .select("model", F.col("res_id").alias("id"), "module").distinct())
    owned = (owners.join(missing.withColumn("_missing", F.lit(True)), "module", "left")
             .groupBy("model", "id").agg(F.every(F.col("_missing").isNotNull()).alias("_goes"))
             .where("_goes").select("model", "id").checkpoint())

    def of(model: str) -> DataFrame:
        return (owned.where(F.col("model") == model).select("id")
                .join(tables[OWNED_TABLES[model]].select("id"), "id", "left_semi"))

    extends = (tables["ir_ui_view"].where(F.col("inherit_id").isNotNull())
               .select(F.col("inherit_id").alias("src"), F.col("id").alias("dst")))
    fields = of("ir.model.fields")
    defaults = tables["ir_default"].join(fields.select(F.col("id").alias("field_id")), "field_id",
                                         "left_semi").select("id")
    gone = {"ir.ui.view": reached(of("ir.ui.view"), extends), "ir.model.fields": fields,
            "ir.default": of("ir.default").union(defaults).distinct()}
    parts = [ids.select(F.lit(model).alias("model"), "id") for model, ids in gone.items()]
    return missing, parts[0].union(parts[1]).union(parts[2])


def uninstall(tables: Tables) -> tuple[Tables, DataFrame]:
    """The tables without leftovers, and one row ``(table_name, id, copies)`` for each row deleted."""
    missing, records = leftover_records(tables)
    records = records.checkpoint()
    kept, deleted = dict(tables), []
    for model, name in OWNED_TABLES.items():
        ids = records.where(F.col("model") == model).select("id")
        kept[name] = tables[name].join(ids, "id", "left_anti").select(*tables[name].columns)
        deleted.append(tables[name].join(ids, "id", "left_semi")
                       .select(F.lit(name).alias("table_name"), "id"))
    registry = tables["ir_model_data"]
    goes = (registry.join(missing.withColumn("_missing", F.lit(True)), "module", "left")
            .join(records.select("model", F.col("id").alias("res_id"), F.lit(True).alias("_gone")),
                  ["model", "res_id"], "left")
            .withColumn("_goes", F.coalesce("_missing", "_gone", F.lit(False))))
    kept["ir_model_data"] = goes.where(~F.col("_goes")).select(*registry.columns)
    deleted.append(goes.where("_goes").select(F.lit("ir_model_data").alias("table_name"), "id"))
    rows = deleted[0]
    for part in deleted[1:]:
        rows = rows.union(part)
    return kept, rows.groupBy("table_name", "id").agg(F.count(F.lit(1)).alias("copies"))


def uninstall_missing_modules(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Publish the cleaned tables as a new snapshot, and list what was deleted.

    Nothing depends on a deleted row afterwards, so a second run on the result deletes nothing.
    """
    kept, deleted = uninstall(read_tables(spark, folder, TABLES))
    publish(spark, kept, target, "uninstalled")
    return deleted

"""Small jobs that each show one operator at work on the ERP tables.

They answer the questions an operator asks before running a step: which rows a
filter selects, which keys are missing, what a lookup resolves to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.functions.json import json_scalar
from tablemend.operators.changes import insert_from_select, update_from_lookup
from tablemend.operators.lookups import (filter_rows, has_rows, join_lookup, join_owners,
                                         keep_matching, missing_keys)
from tablemend.operators.literals import literal_rows
from tablemend.plans import erp, steps
from tablemend.plans.snapshots import read_table_of, read_tables
from tablemend.session import new_scratch_path
from tablemend.sources.sinks import write_table
from tablemend.sources.snapshot import read_table


def view_registry_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Registry rows of views, reading only the columns and rows needed."""
    return read_table(spark, folder, "ir_model_data",
                      columns=["id", "module", "name", "res_id"],
                      where=F.col("model") == erp.VIEW_MODEL,
                      schema=erp.SCHEMAS["ir_model_data"])


def copy_view_table(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the view table to a new folder and read it back."""
    target = target or new_scratch_path(spark, "views-copy")
    path = write_table(read_table_of(spark, folder, "ir_ui_view"), target, "ir_ui_view")
    return spark.read.schema(erp.SCHEMAS["ir_ui_view"]).parquet(path)


def tracking_records(spark: SparkSession, folder: str) -> DataFrame:
    """Registry rows of the obsolete tracking models: what the pre phase deletes."""
    return filter_rows(read_table_of(spark, folder, "ir_model_data"),
                       steps.tracking_record_filter(),
                       ["id", "module", "model", "name", "res_id"])


def migration_preconditions(spark: SparkSession, folder: str) -> DataFrame:
    """One row of yes/no answers that decide what the migration steps will do."""
    t = read_tables(spark, folder, ["ir_module_module", "ir_model_data", "ir_default",
                                    "ir_model_fields"])
    registry = t["ir_model_data"]
    keys = [erp.INVOICE_GROUP] + erp.STATEMENT_GROUPS
    scope_ids = t["ir_model_fields"].where(steps.statement_scope()).select("id")
    checks = {
        "modules_to_seed": has_rows(missing_keys(
            literal_rows(spark, [(n,) for n in erp.PRE_INSTALL_MODULES], "name string"),
            t["ir_module_module"].select("name"), "name")),
        "pending_modules": has_rows(t["ir_module_module"],
                                    F.col("state").isin(erp.PENDING_STATES)),
        "tracking_records": has_rows(registry, steps.tracking_record_filter()),
        "statement_defaults_exist": has_rows(t["ir_default"],
                                             F.col("field_id").isin(scope_ids)),
    }
    for module, model, name in keys:
        checks[f"group_{name}"] = has_rows(
            registry, (F.col("module") == module) & (F.col("model") == model)
            & (F.col("name") == name) & F.col("res_id").isNotNull())
    return spark.range(1).select(*[c.alias(n) for n, c in checks.items()])


def statement_group_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The invoicing and statement groups' record ids, failing on a missing or ambiguous key."""
    registry = read_table_of(spark, folder, "ir_model_data")
    from tablemend.operators.lookups import resolve_ids
    roles = [("gid",) + tuple(erp.INVOICE_GROUP)] + [
        (f"hid{i}",) + tuple(k) for i, k in enumerate(erp.STATEMENT_GROUPS)]
    keys = literal_rows(spark, roles, "role string, module string, model string, name string")
    return resolve_ids(registry, keys, ["module", "model", "name"])


def statement_scope_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Stored defaults of the statement wizards' fields, with each field's model and name."""
    t = read_tables(spark, folder, ["ir_default", "ir_model_fields"])
    fields = t["ir_model_fields"].select(F.col("id").alias("field_id"), "model", "name")
    return join_lookup(t["ir_default"], fields, "field_id", where=steps.statement_scope(),
                       columns=["id", "field_id", "model", "name", "json_value"])


def unported_view_owners(spark: SparkSession, folder: str) -> DataFrame:
    """(view, owning module, state) for every view owned by a non-installed module."""
    t = read_tables(spark, folder, ["ir_ui_view", "ir_model_data", "ir_module_module"])
    views = t["ir_ui_view"].select(F.col("id").alias("view_id"))
    registry = t["ir_model_data"].select("module", "model", "res_id")
    modules = t["ir_module_module"].select(F.col("name").alias("owner"), "state")
    joined = join_owners(views, registry, modules, ("view_id", "res_id"), ("module", "owner"),
                         kind=F.col("model") == erp.VIEW_MODEL,
                         owner_where=F.col("state") != erp.INSTALLED)
    return joined.select("view_id", "module", "state").distinct()


def views_blanked_before(spark: SparkSession, folder: str) -> DataFrame:
    """The view rows, as they are now, that the blanking step will empty."""
    t = read_tables(spark, folder, ["ir_ui_view", "ir_model_data", "ir_module_module"])
    return keep_matching(t["ir_ui_view"], steps.views_to_blank_ids(t), "id")


def modules_to_seed(spark: SparkSession, folder: str) -> DataFrame:
    """The required modules that no module row names yet, in seeding order."""
    modules = read_table_of(spark, folder, "ir_module_module").select("name")
    wanted = literal_rows(spark, [(n, erp.TO_INSTALL, i) for i, n in
                                  enumerate(erp.PRE_INSTALL_MODULES)],
                          "name string, state string, position int")
    return missing_keys(wanted, modules, "name")


def statement_defaults_updated(spark: SparkSession, folder: str) -> DataFrame:
    """ir_default with every in-scope default set to its setting value (the update branch)."""
    t = read_tables(spark, folder, ["ir_default", "ir_model_fields"])
    stored = t["ir_default"].select(F.col("field_id").alias("id"))
    lookup = (t["ir_model_fields"].where(steps.statement_scope()).join(stored, "id", "left_semi")
              .select(F.col("id").alias("field_id"), steps.statement_values().alias("value")))
    return update_from_lookup(t["ir_default"], lookup, "field_id", {"json_value": "value"})


def statement_defaults_seeded(spark: SparkSession, folder: str) -> DataFrame:
    """ir_default with one new default per statement setting field (the seed branch)."""
    t = read_tables(spark, folder, ["ir_default", "ir_model_fields"])
    fields = t["ir_model_fields"]
    where = steps.statement_scope() & F.col("name").isin(list(erp.STATEMENT_SETTINGS))
    return insert_from_select(t["ir_default"], fields, where,
                              {"field_id": F.col("id"), "json_value": steps.statement_values()},
                              id_col="id", order=["field_id"])


def statement_setting_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each statement setting field with its value encoded as JSON text on the executors."""
    fields = read_table_of(spark, folder, "ir_model_fields").where(
        steps.statement_scope() & F.col("name").isin(list(erp.STATEMENT_SETTINGS)))
    value = None
    for name, setting in erp.STATEMENT_SETTINGS.items():
        encoded = json_scalar(F.lit(setting))
        value = (F.when(F.col("name") == name, encoded) if value is None
                 else value.when(F.col("name") == name, encoded))
    return fields.select(F.col("id").alias("field_id"), "model", "name",
                         value.alias("json_value"))


def statement_default_values(spark: SparkSession, folder: str) -> DataFrame:
    """In-scope defaults with the value the step will store, failing on an unknown field."""
    scoped = statement_scope_defaults(spark, folder)
    return scoped.select("id", "field_id", "name", steps.statement_values().alias("new_value"))

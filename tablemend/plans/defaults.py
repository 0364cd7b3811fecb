"""Checks of stored defaults (ir_default): dangling references, JSON quality, statement settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.functions.json import json_info, json_literal
from tablemend.plans import erp, steps
from tablemend.plans.runs import publish
from tablemend.plans.snapshots import read_table_of, read_tables

DEFAULT_COLUMNS = ["id", "field_id", "user_id", "company_id", "json_value"]


def _defaults(spark: SparkSession, folder: str) -> DataFrame:
    return read_table_of(spark, folder, "ir_default")


def default_fields_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Defaults whose field no longer exists."""
    t = read_tables(spark, folder, ["ir_default", "ir_model_fields"])
    fields = t["ir_model_fields"].select(F.col("id").alias("field_id"))
    return t["ir_default"].select(*DEFAULT_COLUMNS).join(fields, "field_id", "left_anti") \
        .select(*DEFAULT_COLUMNS)


def default_users_missing(spark: SparkSession, folder: str) -> DataFrame:
    """User-specific defaults whose user does not exist."""
    t = read_tables(spark, folder, ["ir_default", "res_users"])
    users = t["res_users"].select(F.col("id").alias("user_id"))
    return (t["ir_default"].where(F.col("user_id").isNotNull())
            .join(users, "user_id", "left_anti")
            .select("id", "field_id", "user_id", "json_value"))


def with_json_info(df: DataFrame) -> DataFrame:
    return df.withColumn("_json", json_info(F.col("json_value")))


def default_value_types(spark: SparkSession, folder: str) -> DataFrame:
    """Defaults per field and JSON kind ('missing' and 'invalid' included)."""
    return (with_json_info(_defaults(spark, folder))
            .groupBy("field_id", F.col("_json.kind").alias("kind"))
            .agg(F.count(F.lit(1)).alias("defaults")))


def classify_defaults(defaults: DataFrame) -> DataFrame:
    """Defaults with ``valid`` and ``reason`` (NULL, 'missing' or 'not_json')."""
    return with_json_info(defaults).select(
        *defaults.columns, F.col("_json.valid").alias("valid"),
        F.when(F.col("_json.valid"), F.lit(None).cast("string"))
        .when(F.col("json_value").isNull(), "missing").otherwise("not_json").alias("reason"))


def invalid_default_json(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Split defaults into a clean table and a quarantine of invalid values, published together."""
    classified = classify_defaults(_defaults(spark, folder))
    written = publish(spark, {
        "ir_default": classified.where("valid").drop("valid", "reason"),
        "ir_default_quarantine": classified.where("NOT valid").drop("valid"),
    }, target, "default-quarantine")
    clean = written["ir_default"].select("id", "field_id", "json_value", F.lit(True).alias("valid"),
                                         F.lit(None).cast("string").alias("reason"))
    bad = written["ir_default_quarantine"].select("id", "field_id", "json_value",
                                                  F.lit(False).alias("valid"), "reason")
    return clean.unionByName(bad)


def encode_default_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each default's value re-encoded in canonical JSON text (NULL when not valid JSON)."""
    return with_json_info(_defaults(spark, folder)).select(
        "id", "json_value", F.col("_json.valid").alias("valid"),
        F.col("_json.canonical").alias("canonical"))


def duplicate_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Fields with several defaults for the same user and company."""
    key = ["field_id", "user_id", "company_id"]
    defaults = _defaults(spark, folder)
    groups = (defaults.groupBy(*key)
              .agg(F.count(F.lit(1)).alias("defaults"),
                   F.count_distinct("json_value").alias("distinct_values"))
              .where(F.col("defaults") >= 2))
    # Ids are gathered only for the repeated groups; NULL keys match NULL keys.
    cond = [defaults[c].eqNullSafe(groups[c]) for c in key]
    ids = (defaults.join(groups.select(*key), cond, "left_semi")
           .groupBy(*key).agg(F.sort_array(F.collect_list("id")).alias("ids")))
    cond = [groups[c].eqNullSafe(ids[c]) for c in key]
    return groups.join(ids, cond).select(*[groups[c] for c in key], "defaults",
                                         "distinct_values", "ids")


def _scope_fields(fields: DataFrame) -> DataFrame:
    return fields.where(steps.statement_scope()).select(
        F.col("id").alias("field_id"), "model", "name")


def unknown_statement_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Defaults in the statement scope whose field has no setting value (the step would fail)."""
    t = read_tables(spark, folder, ["ir_default", "ir_model_fields"])
    scope = _scope_fields(t["ir_model_fields"]).where(
        ~F.col("name").isin(list(erp.STATEMENT_SETTINGS)))
    return t["ir_default"].join(scope, "field_id").select("id", "field_id", "model", "name")


def statement_defaults_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Dry run of the statement settings step: the branch taken and each scope field's fate."""
    t = read_tables(spark, folder, ["ir_default", "ir_model_fields"])
    names = list(erp.STATEMENT_SETTINGS)
    counts = t["ir_default"].groupBy("field_id").agg(F.count(F.lit(1)).alias("defaults"))
    scope = _scope_fields(t["ir_model_fields"]).join(counts, "field_id", "left").withColumn(
        "defaults", F.coalesce("defaults", F.lit(0)).cast("long"))
    listed = scope.where(F.col("name").isin(names) | (F.col("defaults") > 0))
    any_default = scope.where(F.col("defaults") > 0).exists()
    known = F.col("name").isin(names)
    action = (F.when(~any_default, "seed")
              .when((F.col("defaults") > 0) & known, "update")
              .when(F.col("defaults") > 0, "fail").otherwise("none"))
    texts = F.create_map(*[x for n, v in erp.STATEMENT_SETTINGS.items()
                           for x in (F.lit(n), F.lit(json_literal(v)))])
    return listed.select("field_id", "model", "name", "defaults", action.alias("action"),
                         texts[F.col("name")].alias("new_value"))

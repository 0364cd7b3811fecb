"""Merging users whose logins collide once case and surrounding blanks are ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.plans.profiles import login_key
from tablemend.plans.runs import publish
from tablemend.plans.snapshots import Tables, read_tables

TABLES = ["res_users", "ir_default", "ir_model_data"]
USER_MODEL = "res.users"


def merged_users(users: DataFrame) -> DataFrame:
    """``(old_id, kept_id)`` for every user who is merged into another.

    Of the users with one login the active one with the smallest id stays, or if none is active the
    one with the smallest id.
    """
    users = users.select("id", "active", login_key().alias("login_key"))
    kept = (users.groupBy("login_key")
            .agg(F.count(F.lit(1)).alias("users"),
                 F.coalesce(F.min(F.when(F.col("active"), F.col("id"))), F.min("id")).alias("kept_id"))
            .where("users > 1"))
    return users.join(kept, "login_key").where("id <> kept_id").select(F.col("id").alias("old_id"), "kept_id")


def merge_users(tables: Tables) -> tuple[Tables, DataFrame]:
    """The repaired tables, and ``(table_name, id, change, user_id, copies)`` for each row changed.

    Defaults and registry rows of a merged user move to the user who stays. A default goes instead if
    that user has one for the same field and company, or gets one with a smaller id.
    """
    users, defaults, registry = (tables[name] for name in TABLES)
    merged = merged_users(users).checkpoint()

    # One row per user, field and company remains: an own default, or else the smallest id that moves.
    owner = F.coalesce("kept_id", "user_id")
    place = [F.col("_owner"), F.col("field_id"), F.col("company_id")]
    moving = defaults.join(merged.withColumnRenamed("old_id", "user_id"), "user_id", "left").withColumn(
        "_owner", owner)
    receiving = moving.join(merged.select(F.col("kept_id").alias("_owner")).distinct(), "_owner", "left_semi")
    first = receiving.groupBy(*place).agg(
        F.bool_or(F.col("kept_id").isNull()).alias("_own"), F.min(F.when(F.col("kept_id").isNotNull(), F.col("id")))
        .alias("_first"))
    first = first.select(*[F.col(c).alias(f"_at_{c}") for c in ("_owner", "field_id", "company_id")], "_own", "_first")
    judged = moving.join(first, F.expr("_owner = _at__owner AND field_id <=> _at_field_id "
                                       "AND company_id <=> _at_company_id"), "left")
    moves = F.col("kept_id").isNotNull()
    goes = moves & (F.col("_own") | (F.col("id") != F.col("_first")))
    named = registry.join(merged.select(F.col("old_id").alias("res_id"), "kept_id",
                                        F.lit(USER_MODEL).alias("model")), ["model", "res_id"], "left")

    repaired = {
        "res_users": users.join(merged.select(F.col("old_id").alias("id")), "id", "left_anti"),
        "ir_default": judged.where(~goes).withColumn("user_id", F.col("_owner")),
        "ir_model_data": named.withColumn("res_id", F.coalesce("kept_id", "res_id"))}
    repaired = {name: table.select(*tables[name].columns) for name, table in repaired.items()}

    def changes(name: str, rows: DataFrame, change) -> DataFrame:
        return rows.select(F.lit(name).alias("table_name"), "id", change.alias("change"),
                           F.col("kept_id").alias("user_id"))

    rows = (changes("res_users", merged.withColumnRenamed("old_id", "id"), F.lit("delete"))
            .union(changes("ir_default", judged.where(moves), F.when(goes, "delete").otherwise("move")))
            .union(changes("ir_model_data", named.where(moves), F.lit("move"))))
    return repaired, rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))


def merge_duplicate_users(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Publish the repaired tables as a new snapshot and list what was moved and deleted.

    A second run on the result changes nothing.
    """
    repaired, changes = merge_users(read_tables(spark, folder, TABLES))
    publish(spark, repaired, target, "merged")
    return changes

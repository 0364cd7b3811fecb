"""Undoing a migration after a failed go-live, without losing what users have changed since."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.operators.diff import change_list, differing_parts, in_parts, key_parts
from tablemend.plans import erp
from tablemend.plans.runs import ALL_TABLES, IDENTITIES, publish
from tablemend.plans.snapshots import Tables, read_other_tables, read_tables


def _versions(backup: DataFrame, migrated: DataFrame, columns: list[str]) -> DataFrame:
    """Rows that the migration changed: ``id`` and each column before (``_b_``) and after (``_m_``)."""
    def side(table: DataFrame, prefix: str) -> DataFrame:
        # Rows with one id are copies of each other.
        return table.dropDuplicates(["id"]).select("id", *[F.col(c).alias(prefix + c) for c in columns])

    differs = reduce(Column.__or__, [~F.col(f"_b_{c}").eqNullSafe(F.col(f"_m_{c}")) for c in columns])
    return side(backup, "_b_").join(side(migrated, "_m_"), "id").where(differs)


def roll_back_table(backup: DataFrame, migrated: DataFrame, present: DataFrame) -> DataFrame:
    """``present`` with the migration's changes undone where users have left them alone.

    A cell that the migration changed gets its value from ``backup`` again, unless it no longer has the
    value from ``migrated``. Rows that the migration inserted go, those that it deleted return with
    their repeats, and all else stays. Tables without an id are taken as bags of rows.
    """
    if "id" not in backup.columns:
        return present.exceptAll(migrated.exceptAll(backup)).unionAll(backup.exceptAll(migrated))
    columns = [c for c in backup.columns if c != "id" and c in migrated.columns and c in present.columns]
    # Most rows are far from any change of the migration and stay where they are.
    parts = differing_parts(backup, migrated, "id")
    untouched = in_parts(present, "id", parts, inside=False)
    backup, migrated, present = (in_parts(table, "id", parts) for table in (backup, migrated, present))
    changed = _versions(backup, migrated, columns).withColumn("_changed", F.lit(True))
    inserted = migrated.select("id").join(backup.select("id"), "id", "left_anti")
    undone = {c: F.when(F.col("_changed") & ~F.col(f"_b_{c}").eqNullSafe(F.col(f"_m_{c}"))
                        & F.col(c).eqNullSafe(F.col(f"_m_{c}")), F.col(f"_b_{c}")).otherwise(F.col(c))
              for c in columns}
    kept = (present.join(inserted, "id", "left_anti").join(changed, "id", "left").withColumns(undone)
            .select(*present.columns))
    deleted = backup.join(migrated.select("id"), "id", "left_anti")
    return untouched.unionByName(kept).unionByName(deleted, allowMissingColumns=True)


def _outcomes(changes: DataFrame, name: str, present: DataFrame) -> DataFrame:
    """What becomes of the updates of one table."""
    columns = [c for c in present.columns if c != "id"]
    value = reduce(lambda case, c: case.when(F.col("column_name") == c, F.col(f"_p_{c}").cast("string")),
                   columns, F.when(F.lit(False), F.lit(None).cast("string")))
    updates = changes.where((F.col("table_name") == name) & (F.col("change") == "update"))
    now = (in_parts(present, "id", key_parts(updates, "row_key")).dropDuplicates(["id"])
           .select(F.col("id").cast("string").alias("row_key"), *[F.col(c).alias(f"_p_{c}") for c in columns]))
    return (updates.join(now, "row_key", "left").withColumn("_now", value)
            .withColumn("_undone", F.col("_now").eqNullSafe(F.col("new_value")))
            .select("table_name", "row_key", "column_name", "change",
                    F.when(F.col("_undone"), "undone").otherwise("kept").alias("outcome"),
                    F.when(F.col("_undone"), F.col("old_value")).otherwise(F.col("_now")).alias("value")))


def roll_back(spark: SparkSession, backup: str, migrated: str, present: str,
              target: str | None = None) -> DataFrame:
    """Publish the snapshot ``present`` without what the migration did, keeping users' later changes.

    ``backup`` is the snapshot from before the migration, ``migrated`` the one that it wrote and
    ``present`` what users have made of it since; all three are only read. Returns ``(table_name, row_key,
    column_name, change, outcome, value)`` for every change of the migration: ``kept`` where a user's
    value stays, ``undone`` elsewhere, and for updates the value after the roll-back.
    """
    before, after, now = (read_tables(spark, folder, ALL_TABLES) for folder in (backup, migrated, present))
    restored: Tables = {name: roll_back_table(table, after[name], now[name]) if name in now else table
                        for name, table in before.items()}
    publish(spark, read_other_tables(spark, present, erp.SCHEMAS) | restored, target, "rolled-back")
    changes = change_list(spark, before, after, IDENTITIES).drop("rows").checkpoint()
    others = changes.where("change <> 'update'").select(
        "table_name", "row_key", "column_name", "change", F.lit("undone").alias("outcome"),
        F.lit(None).cast("string").alias("value"))
    # Each table once: its present values are looked up for its own changes.
    updated = [row[0] for row in changes.where("change = 'update'").select("table_name").distinct().collect()]
    return reduce(DataFrame.unionByName, [_outcomes(changes, name, now[name]) for name in updated], others)

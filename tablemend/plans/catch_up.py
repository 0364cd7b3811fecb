"""Bringing an earlier migrated copy up to date with what changed in the live database since."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.plans import erp, steps
from tablemend.plans.runs import publish
from tablemend.plans.snapshots import Tables, read_other_tables, read_tables

# Tables whose rows say when they last changed, and the column that a change list shows for them.
CHANGE_DATES = {"ir_module_module": "write_date", "ir_model_data": "date_update",
                "ir_ui_view": "write_date", "res_users": "write_date"}
SHOWN = {"ir_module_module": "state", "ir_ui_view": "arch_db", "res_users": "chatter_position"}


def _view_targets(registry: DataFrame) -> DataFrame:
    return (registry.where((F.col("model") == erp.VIEW_MODEL) & F.col("res_id").isNotNull())
            .select(F.col("res_id").alias("id")))


def affected_views(live: Tables, copy: Tables, late: Tables) -> DataFrame:
    """Ids of views whose XML can differ from the copy's: views that changed, and views that a
    changed registry row or a row of a changed module names, now or when the copy was made."""
    def names(modules: DataFrame) -> DataFrame:
        return modules.select(F.col("name").alias("module"))

    late_ids = late["ir_model_data"].select("id")
    changed_modules = names(late["ir_module_module"]).union(
        names(copy["ir_module_module"].join(late["ir_module_module"].select("id"), "id", "left_semi")))
    return reduce(DataFrame.union, [
        late["ir_ui_view"].select("id"),
        _view_targets(late["ir_model_data"]),
        _view_targets(copy["ir_model_data"].join(late_ids, "id", "left_semi")),
        _view_targets(live["ir_model_data"].join(changed_modules, "module", "left_semi")),
    ]).distinct()


def caught_up(live: Tables, copy: Tables, since: dt.datetime) -> tuple[Tables, Tables, Tables]:
    """(the migrated tables as they should be now, the rows computed anew, the copy's own rows).

    Only rows that changed since ``since``, and views affected by such rows of other tables, are
    migrated again. The other rows come from the copy. Tables whose rows have no change date are
    small and migrated anew from the live ones.
    """
    late = {name: live[name].where(F.col(column) >= F.lit(since))
            for name, column in CHANGE_DATES.items()}
    # Rows without a date that the live table lacks were seeded by the earlier migration. The live
    # table may use their ids or names for other rows by now.
    modules = copy["ir_module_module"]
    undated_live = live["ir_module_module"].where(F.col("write_date").isNull())
    seeded = (modules.where(F.col("name").isin(erp.PRE_INSTALL_MODULES) & F.col("write_date").isNull())
              .select("id", "name").join(undated_live, ["id", "name"], "left_anti"))
    copy = copy | {"ir_module_module": modules.join(seeded, ["id", "name"], "left_anti")
                   .select(*modules.columns)}

    ids = affected_views(live, copy, late).checkpoint()
    blanked = steps.blank_views(steps.seed_modules(
        live | {"ir_ui_view": live["ir_ui_view"].join(ids, "id", "left_semi")}))
    fresh = {"ir_module_module": steps.install_pending(late)["ir_module_module"],
             "ir_model_data": steps.delete_tracking_records(late)["ir_model_data"],
             "ir_ui_view": blanked["ir_ui_view"],
             "res_users": steps.chatter(late)["res_users"]}
    replaced = {name: late[name].select("id") for name in CHANGE_DATES} | {"ir_ui_view": ids}

    undated = steps.migrate({name: live[name] for name in live})
    now = {name: table for name, table in undated.items() if name not in CHANGE_DATES}
    for name, rows in fresh.items():
        now[name] = copy[name].join(replaced[name], "id", "left_anti").unionByName(
            rows, allowMissingColumns=True)
    return steps.install_pending(steps.seed_modules(now)), fresh, copy


def _changes(name: str, fresh: DataFrame, copy: DataFrame) -> DataFrame:
    """``fresh`` rows that the copy lacks or holds otherwise."""
    columns = [c for c in fresh.columns if c != "id"]
    rows = fresh.groupBy("id").agg(F.count(F.lit(1)).alias("copies"),
                                   F.any_value(F.struct(*columns)).alias("_new"))
    old = copy.join(fresh.select("id"), "id", "left_semi").dropDuplicates(["id"]).select(
        "id", F.struct(*columns).alias("_old"))
    shown = F.col(f"_new.{SHOWN[name]}") if name in SHOWN else F.lit(None).cast("string")
    return (rows.join(old, "id", "left").where(~F.col("_new").eqNullSafe(F.col("_old")))
            .select(F.lit(name).alias("table_name"), "id",
                    F.when(F.col("_old").isNull(), "insert").otherwise("update").alias("change"),
                    "copies", shown.alias("value")))


def catch_up(spark: SparkSession, folder: str, migrated: str, since: dt.datetime,
             target: str | None = None) -> DataFrame:
    """Publish the snapshot ``migrated`` as it would be if ``folder`` were migrated now, and list
    the rows that were inserted or updated: ``(table_name, id, change, copies, value)``.

    ``since`` is when the tables that ``migrated`` was made from were read. Rows deleted from the
    live tables since then leave no change date, so they stay in the copy. A second run on the
    result changes nothing.
    """
    live, copy = read_tables(spark, folder), read_tables(spark, migrated)
    now, fresh, copy = caught_up(live, copy, since)
    publish(spark, read_other_tables(spark, folder, erp.SCHEMAS) | now, target, "caught-up")
    return reduce(DataFrame.union, [_changes(name, rows, copy[name]) for name, rows in fresh.items()])

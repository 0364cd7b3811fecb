"""Jobs that follow dependencies between tables: combined views, missing modules, late changes.

All views, modules and dates below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from fixtures import base_tables, write_snapshot_folder
from helpers import bag
from pyspark.sql import functions as F

from tablemend.plans import (backups, catch_up, roll_back, runs,
                             uninstall, users)
from tablemend.plans.snapshots import read_tables
from tablemend.sources import fs
from tablemend.sources.sinks import TargetExistsError, write_snapshot


def test_uninstalling_twice_deletes_nothing_more(spark, sf001, scratch):
    first = uninstall.uninstall_missing_modules(spark, sf001, f"{scratch}/first")
    assert first.count() > 0
    again = uninstall.uninstall_missing_modules(spark, f"{scratch}/first", f"{scratch}/second")
    assert again.count() == 0


def test_uninstalling_ends_in_loops_of_views(spark, scratch):
    tables = base_tables()
    # view 14 belongs to a module without a row; 15 and 16 extend it and each other
    tables["ir_ui_view"][4]["inherit_id"] = 16
    tables["ir_ui_view"][5]["inherit_id"] = 14
    tables["ir_ui_view"][6]["inherit_id"] = 15
    folder = write_snapshot_folder(spark, f"{scratch}/input", tables)
    gone = {(r["table_name"], r["id"]) for r in
            uninstall.uninstall_missing_modules(spark, folder, f"{scratch}/out").collect()}
    assert gone == {("ir_ui_view", 14), ("ir_ui_view", 15), ("ir_ui_view", 16), ("ir_model_data", 6),
                    *[("ir_model_data", i) for i in (11, 12, 13, 14)]}


def test_nothing_is_blanked_without_a_backup(spark, sf001, scratch):
    backups.back_up_blanked_views(spark, sf001, f"{scratch}/backup", f"{scratch}/one")
    with pytest.raises(TargetExistsError):
        backups.back_up_blanked_views(spark, sf001, f"{scratch}/backup", f"{scratch}/two")
    assert fs.exists(spark, f"{scratch}/one") and not fs.exists(spark, f"{scratch}/two")


def test_catching_up_equals_migrating_anew(spark, scratch):
    then, now = (dt.datetime(y, 1, 1, tzinfo=dt.timezone.utc) for y in (2018, 2020))
    before = base_tables()
    before["ir_module_module"] = before["ir_module_module"][:3] + before["ir_module_module"][4:]
    after = base_tables()
    after["ir_module_module"][3].update(write_date=now)  # legacy_theme is new and owns view 11
    after["ir_module_module"][4].update(write_date=now, state="installed")  # frees view 12 of one owner
    after["ir_module_module"].append(dict(id=8, name="base_technical_features", state="installed",
                                          write_date=now))  # takes id and name of a seeded module
    after["ir_model_data"][4].update(date_update=now, module="old_reports")  # view 13 gets an installed owner
    after["ir_model_data"].append(dict(id=40, module="new_addon", model="ir.ui.view", name="v",
                                       res_id=16, date_update=now))
    after["res_users"][0].update(write_date=now, login="renamed")
    source, live = (write_snapshot_folder(spark, f"{scratch}/{name}", tables)
                    for name, tables in (("before", before), ("live", after)))
    runs.migrate_database(spark, source, target=f"{scratch}/copy")
    runs.migrate_database(spark, live, target=f"{scratch}/whole")
    since = then + dt.timedelta(days=300)
    changes = catch_up.catch_up(spark, live, f"{scratch}/copy", since, f"{scratch}/caught_up")
    assert {(r["table_name"], r["id"], r["change"]) for r in changes.collect()} == {
        ("ir_module_module", 4, "insert"), ("ir_module_module", 5, "update"),
        ("ir_module_module", 8, "insert"), ("ir_model_data", 5, "update"),
        ("ir_model_data", 40, "insert"), ("ir_ui_view", 11, "update"), ("ir_ui_view", 16, "update"),
        ("res_users", 1, "update")}
    whole, caught_up = (read_tables(spark, f"{scratch}/{name}") for name in ("whole", "caught_up"))
    assert whole.keys() == caught_up.keys()
    for name, table in whole.items():
        assert bag(table.collect()) == bag(caught_up[name].collect()), name
    again = catch_up.catch_up(spark, live, f"{scratch}/caught_up", since, f"{scratch}/again")
    assert again.count() == 0


def test_rolling_back_keeps_what_users_changed_since(spark, scratch):
    before = base_tables()
    before["ir_model_data"].append(dict(id=13, module="crm", model="crm.tracking.source", name="c_c", res_id=1))
    backup = write_snapshot_folder(spark, f"{scratch}/backup", before)
    runs.migrate_database(spark, backup, target=f"{scratch}/migrated")
    now = read_tables(spark, f"{scratch}/migrated")
    # users rewrote a blanked view and another one, added a user, deleted one and linked two groups
    now["ir_ui_view"] = now["ir_ui_view"].withColumn("arch_db", F.when(F.col("id").isin(11, 15), "<p/>").otherwise(F.col("arch_db")))
    known = now["res_users"]
    now["res_users"] = known.where("id <> 2").union(known.where("id = 3").withColumn("id", F.lit(9).cast("long")))
    links = now["res_groups_implied_rel"]
    now["res_groups_implied_rel"] = links.union(links.limit(1)).union(spark.sql("SELECT 7L, 8L"))
    present = write_snapshot(spark, now, f"{scratch}/present")
    outcome = {(r.table_name, r.row_key, r.column_name): (r.outcome, r.value) for r in roll_back.roll_back(
        spark, backup, f"{scratch}/migrated", present, f"{scratch}/out").collect() if r.change == "update"}
    assert outcome["ir_ui_view", "11", "arch_db"] == ("kept", "<p/>")
    assert outcome["ir_ui_view", "12", "arch_db"] == ("undone", "<form/>")
    assert outcome["res_users", "1", "chatter_position"] == ("undone", "normal")

    given, restored = read_tables(spark, backup), read_tables(spark, f"{scratch}/out")
    assert given.keys() == restored.keys()
    for name in given.keys() - {"ir_ui_view", "res_users", "res_groups_implied_rel"}:
        assert bag(given[name].collect()) == bag(restored[name].collect()), name
    assert {r.id: r.arch_db for r in restored["ir_ui_view"].collect()} == {
        i: "<p/>" if i in (11, 15) else "<form/>" for i in range(10, 17)}
    assert {(r.id, r.chatter_position) for r in restored["res_users"].collect()} == {(1, "normal"), (3, None), (9, None)}
    assert (7, 8) in [tuple(r) for r in restored["res_groups_implied_rel"].collect()]


def test_merging_users_twice_changes_nothing_more(spark, sf001, scratch):
    assert users.merge_duplicate_users(spark, sf001, f"{scratch}/first").count() > 0
    assert users.merge_duplicate_users(spark, f"{scratch}/first", f"{scratch}/second").isEmpty()

"""Snapshot reading, reporting, publishing and retiring tables."""

from __future__ import annotations

import pytest
from fixtures import base_tables, write_snapshot_folder
from tablemend.plans import erp, profiles
from tablemend.plans.snapshots import read_tables
from tablemend.sources import fs
from tablemend.sources.sinks import (TargetExistsError, retire_tables,
                                     write_snapshot)
from tablemend.sources.snapshot import load_snapshot, table_path


def test_report_flags_missing_and_mistyped_tables(spark, scratch):
    tables = base_tables()
    del tables["crm_tracking_medium"]
    folder = write_snapshot_folder(spark, f"{scratch}/input", tables)
    # a users table whose company_id is text instead of an integer
    bad = spark.createDataFrame([(1, "x", "one")], "id bigint, login string, company_id string")
    bad.write.parquet(f"{scratch}/input/res_users_bad.parquet")
    schemas = dict(erp.SCHEMAS)
    schemas["res_users_bad"] = erp.SCHEMAS["res_users"]
    usable, report = load_snapshot(spark, folder, schemas)
    rows = {r["table_name"]: tuple(r)[1:] for r in report.collect()}
    assert rows["crm_tracking_medium"] == (False, None, None, None)
    assert rows["crm_tracking_source"] == (False, None, None, None)
    assert rows["ir_ui_view"] == (True, 7, 9, True)
    assert rows["res_users_bad"] == (True, 1, 3, False)
    assert "res_users_bad" not in usable and "ir_ui_view" in usable


def test_write_snapshot_job_reports_every_table(spark, sf001):
    rows = {r["table_name"]: r for r in profiles.write_snapshot(spark, sf001).collect()}
    assert set(rows) == set(erp.SNAPSHOT_TABLES)
    assert all(r["same_rows"] for r in rows.values())
    assert rows["ir_model_data"]["rows_written"] == 15078


def test_retire_tables_reports_existence(spark, scratch):
    folder = write_snapshot_folder(spark, f"{scratch}/input", base_tables())
    kept, report = retire_tables(read_tables(spark, folder), erp.TRACKING_TABLES)
    assert not set(kept) & set(erp.TRACKING_TABLES)
    assert sorted(tuple(r) for r in report.collect()) == [
        ("crm_tracking_campaign", True, 1), ("crm_tracking_medium", True, 1),
        ("crm_tracking_source", False, None)]


def test_drop_catalog_tables_with_declared_views(spark, scratch):
    from tablemend.sources.sinks import drop_tables
    spark.range(3).write.saveAsTable("tm_old_source")
    spark.sql("CREATE VIEW tm_old_view AS SELECT * FROM tm_old_source")
    report = drop_tables(spark, ["tm_old_source", "tm_missing"],
                         dependents={"tm_old_source": ["tm_old_view"]})
    assert sorted(tuple(r) for r in report.collect()) == [("tm_missing", False, None),
                                                        ("tm_old_source", True, 3)]
    assert not spark.catalog.tableExists("tm_old_source")
    assert not spark.catalog.tableExists("tm_old_view")


def test_dropping_a_table_takes_the_views_that_read_it(spark):
    from tablemend.sources.sinks import drop_and_report
    spark.sql("CREATE DATABASE tm_views")
    for name in ("going", "staying"):
        spark.range(3).write.saveAsTable(f"tm_views.{name}")
    for name, query in {
            "direct": "SELECT id FROM tm_views.going", "over_direct": "SELECT * FROM tm_views.direct AS staying",
            "in_condition": "SELECT * FROM tm_views.staying WHERE id IN (SELECT id FROM tm_views.over_direct)",
            "in_query": "WITH a AS (SELECT max(id) AS id FROM tm_views.going) SELECT * FROM a",
            "apart": "SELECT going.id FROM tm_views.staying AS going"}.items():
        spark.sql(f"CREATE VIEW tm_views.{name} AS {query}")
    report = {r.object_name: (r.kind, r.existed, r.rows, r.dropped)
              for r in drop_and_report(spark, ["going", "missing"], "tm_views").collect()}
    assert report == {
        "going": ("table", True, 3, True), "missing": ("table", False, None, False),
        "staying": ("table", True, 3, False), "apart": ("view", True, 3, False),
        "direct": ("view", True, 3, True), "over_direct": ("view", True, 3, True),
        "in_condition": ("view", True, 3, True), "in_query": ("view", True, 1, True)}
    assert spark.table("tm_views.apart").count() == 3


def test_target_inside_a_table_is_refused(spark, sf001, scratch):
    table = spark.range(3)
    table.write.parquet(table_path(scratch, "numbers"))
    with pytest.raises(TargetExistsError):
        write_snapshot(spark, {"numbers": table}, f"{table_path(scratch, 'numbers')}/new")

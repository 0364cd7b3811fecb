"""The migration phases on a hand-built snapshot: each step's rule and its NULL behaviour."""

from __future__ import annotations

import pytest
from fixtures import base_tables, write_snapshot_folder
from pyspark.sql import functions as F

from tablemend.plans import repairs, runs, steps
from tablemend.plans.snapshots import read_tables
from tablemend.sources import fs


@pytest.fixture(scope="module")
def snap(spark, tmp_path_factory):
    return write_snapshot_folder(spark, str(tmp_path_factory.mktemp("snap") / "input"),
                                 base_tables())


@pytest.fixture(scope="module")
def uninterrupted(spark, snap, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("whole") / "out")
    return sorted(tuple(r) for r in runs.migrate_database(spark, snap, target=target).collect())


def _migrated(spark, folder):
    return steps.migrate(read_tables(spark, folder, runs.ALL_TABLES))


def test_migrate_changes_each_table_as_the_steps_say(spark, snap):
    out = _migrated(spark, snap)
    modules = {r["name"]: (r["id"], r["state"]) for r in out["ir_module_module"].collect()}
    assert modules["database_cleanup"] == (3, "uninstalled")  # present, so not seeded
    assert modules["legacy_theme"][1] == "installed"
    assert modules["half_known"][1] is None
    assert modules["base_technical_features"] == (8, "installed")
    assert modules["account_financial_report"] == (9, "installed")
    assert len(modules) == 9

    registry_ids = sorted(r["id"] for r in out["ir_model_data"].collect())
    assert registry_ids == list(range(1, 11)) + [14]  # NULL model is kept

    arch = {r["id"]: r["arch_db"] for r in out["ir_ui_view"].collect()}
    assert arch == {10: "<form/>", 11: "<data/>", 12: "<data/>", 13: "<form/>", 14: "<form/>",
                    15: "<form/>", 16: "<form/>"}

    links = sorted(tuple(r) for r in out["res_groups_implied_rel"].collect())
    assert links == [(1, 2), (100, 101), (100, 102)]

    defaults = sorted((r["id"], r["field_id"], r["json_value"]) for r in out["ir_default"].collect())
    assert defaults == [(1, 6, '"months"'), (2, 1, '"days"'), (3, 2, "true"), (4, 3, "false"),
                        (5, 4, "false")]

    users = sorted((r["id"], r["chatter_position"]) for r in out["res_users"].collect())
    assert users == [(1, "sided"), (2, "sided"), (3, None)]
    assert sorted(tuple(r) for r in out["uom_uom"].select("id", "name").collect()) == [
        (1, "PCE"), (2, "Unit")]
    assert {r["request_unit"] for r in out["hr_leave_type"].collect()} == {"hour"}
    assert not any(t.startswith("crm_tracking") for t in out)


def test_preconditions_answer_for_the_snapshot(spark, snap, scratch):
    from tablemend.plans import inspect
    answers = inspect.migration_preconditions(spark, snap).first().asDict()
    assert answers.pop("statement_defaults_exist") is False and all(answers.values()) and len(answers) == 6
    tables = base_tables()
    tables["ir_module_module"] = [dict(id=i, name=name, state=state) for i, (name, state) in enumerate(
        [("database_cleanup", "installed"), ("base_technical_features", None), ("account_financial_report", "x")])]
    tables["ir_model_data"] = [dict(id=1, module="account", model=None, name="group_account_invoice")]
    tables["ir_default"].append(dict(id=2, field_id=5))
    folder = write_snapshot_folder(spark, f"{scratch}/input", tables)
    answers = inspect.migration_preconditions(spark, folder).first().asDict()
    assert answers.pop("statement_defaults_exist") is True and not any(answers.values())


def test_purges_store_their_reports(spark, snap, scratch):
    from tablemend.plans import registry
    repairs.purge_deprecated_tracking(spark, snap, f"{scratch}/tracking")
    report = spark.read.parquet(f"{scratch}/tracking/retired_tables.parquet")
    assert sorted(map(tuple, report.collect())) == [("crm_tracking_campaign", True, 1), ("crm_tracking_medium", True, 1),
                                                    ("crm_tracking_source", False, None)]
    assert not fs.exists(spark, f"{scratch}/tracking/crm_tracking_medium.parquet")
    registry.purge_orphan_model_data(spark, snap, f"{scratch}/orphans")
    assert spark.read.parquet(f"{scratch}/orphans/purged_rows.parquet").isEmpty()


def test_views_are_blanked_before_pending_modules_are_installed(spark, snap):
    tables = read_tables(spark, snap, runs.ALL_TABLES)
    right = {r["id"] for r in steps.blank_views(tables)["ir_ui_view"].collect()
             if r["arch_db"] == "<data/>"}
    swapped = steps.blank_views(steps.install_pending(tables))["ir_ui_view"]
    wrong = {r["id"] for r in swapped.collect() if r["arch_db"] == "<data/>"}
    assert right == {11, 12}
    assert wrong == {12}


def test_statement_defaults_update_without_seeding(spark, scratch):
    tables = base_tables()
    tables["ir_default"] = [dict(id=6, field_id=1, json_value='"months"'),
                            dict(id=7, field_id=6, json_value='"weeks"')]
    folder = write_snapshot_folder(spark, f"{scratch}/input", tables)
    t = read_tables(spark, folder, ["ir_default", "ir_model_fields"])
    rows = sorted((r["id"], r["field_id"], r["json_value"])
                  for r in steps.statement_defaults(t)["ir_default"].collect())
    assert rows == [(6, 1, '"days"'), (7, 6, '"weeks"')]
    literal = sorted((r["id"], r["field_id"], r["json_value"])
                     for r in steps.statement_defaults(t, match_on="id")["ir_default"].collect())
    assert literal == [(6, 1, '"months"'), (7, 6, '"days"')]


def test_unknown_statement_field_fails_naming_it(spark, scratch):
    tables = base_tables()
    tables["ir_default"] = [dict(id=1, field_id=5, json_value='"2020-01-01"')]
    folder = write_snapshot_folder(spark, f"{scratch}/input", tables)
    with pytest.raises(Exception, match="date_end"):
        repairs.configure_statement_defaults(spark, folder).collect()


@pytest.mark.parametrize("change", ["missing", "ambiguous"])
def test_group_key_must_resolve_to_one_id(spark, scratch, change):
    tables = base_tables()
    registry = [r for r in tables["ir_model_data"] if r["id"] != 9]
    if change == "ambiguous":
        registry += [dict(id=9, module="partner_statement", model="res.groups",
                          name="group_activity_statement", res_id=101),
                     dict(id=30, module="partner_statement", model="res.groups",
                          name="group_activity_statement", res_id=999)]
    tables["ir_model_data"] = registry
    folder = write_snapshot_folder(spark, f"{scratch}/input", tables)
    with pytest.raises(Exception, match="group_activity_statement"):
        repairs.configure_statement_groups(spark, folder).collect()


def test_failed_statement_step_publishes_nothing(spark, scratch):
    tables = base_tables()
    tables["ir_default"] = [dict(id=1, field_id=5, json_value='"2020-01-01"')]
    folder = write_snapshot_folder(spark, f"{scratch}/input", tables)
    target = f"{scratch}/statements"
    with pytest.raises(Exception):
        runs.configure_statements_rows(spark, folder, target=target).collect()
    assert not fs.exists(spark, target)


def _changes(df):
    return sorted(tuple(r) for r in df.collect())


def test_change_list_reports_net_changes(uninterrupted):
    rows = uninterrupted
    assert ("crm_tracking_campaign", None, None, "drop", None, None, 1) in rows
    assert ("ir_model_data", "13", None, "delete", None, None, 2) in rows
    assert ("ir_module_module", "base_technical_features", "state", "insert", None,
            "installed", 1) in rows
    assert ("ir_module_module", "base_technical_features", "latest_version", "insert", None,
            None, 1) in rows
    assert ("ir_ui_view", "11", "arch_db", "update", "<form/>", "<data/>", 1) in rows
    assert ("res_groups_implied_rel", "100,102", "hid", "insert", None, "102", 1) in rows
    assert ("ir_default", "3", "json_value", "insert", None, "false", 1) in rows
    assert not [r for r in rows if r[0] == "res_users" and r[1] == "3"]
    assert len([r for r in rows if r[0] == "ir_module_module" and r[3] == "insert"]) == 14


def test_rerun_only_appends_the_links_again(spark, snap, scratch):
    first = f"{scratch}/first"
    runs.migrate_database(spark, snap, target=first).collect()
    second = _changes(runs.migrate_database(spark, first, target=f"{scratch}/second"))
    assert second == [
        ("res_groups_implied_rel", "100,101", "gid", "insert", None, "100", 1),
        ("res_groups_implied_rel", "100,101", "hid", "insert", None, "101", 1),
        ("res_groups_implied_rel", "100,102", "gid", "insert", None, "100", 1),
        ("res_groups_implied_rel", "100,102", "hid", "insert", None, "102", 1),
    ]


@pytest.mark.parametrize("stop_after", [0, 4, 10])
def test_resumed_run_equals_uninterrupted_run(spark, snap, scratch, uninterrupted, stop_after):
    expected = uninterrupted
    run_dir = f"{scratch}/run"
    runs.run_resumable(spark, snap, run_dir, stop_after=stop_after)
    resumed = _changes(runs.resume_migration(spark, snap, run_dir=run_dir, stop_after=None))
    assert resumed == expected
    again = _changes(runs.resume_migration(spark, snap, run_dir=run_dir, stop_after=None))
    assert again == expected


def test_step_counts_follow_the_steps(spark, snap):
    rows = [(r["step"], r["rows"]) for r in runs.migration_step_counts(spark, snap).collect()]
    assert rows == [("seed_modules", 2), ("delete_tracking_records", 4),
                    ("drop_tracking_tables", 2), ("blank_views", 2), ("install_pending", 4),
                    ("link_groups", 2), ("statement_defaults", 4), ("chatter", 1),
                    ("rename_unit", 1), ("leave_unit", 2)]


def test_pre_phase_twice_equals_once(spark, snap, scratch):
    once = f"{scratch}/once"
    runs.pre_migration_changes(spark, snap, target=once).collect()
    again = _changes(runs.pre_migration_changes(spark, once, target=f"{scratch}/twice"))
    assert again == []


def test_undeclared_tables_and_columns_pass_through_and_phases_chain(spark, sf001, scratch):
    given = f"{scratch}/given"
    for name, table in read_tables(spark, sf001, runs.ALL_TABLES).items():
        if name == "res_users":
            table = table.withColumn("signature", F.concat(F.lit("s"), F.col("id").cast("string")))
        table.write.parquet(f"{given}/{name}.parquet")
    spark.range(5).write.parquet(f"{given}/res_partner.parquet")
    runs.pre_migration_changes(spark, given, f"{scratch}/pre")
    runs.post_migration_changes(spark, f"{scratch}/pre", f"{scratch}/post")
    runs.migrate_database(spark, given, target=f"{scratch}/whole")
    runs.resume_migration(spark, given, target=f"{scratch}/resumed")
    for folder in ("post", "whole", "resumed"):
        users = spark.read.parquet(f"{scratch}/{folder}/res_users.parquet")
        assert users.where("signature = concat('s', id)").count() == users.count() > 0
        assert spark.read.parquet(f"{scratch}/{folder}/res_partner.parquet").count() == 5
    for name in ("ir_ui_view", "ir_module_module", "ir_default"):
        one, two = (spark.read.parquet(f"{scratch}/{f}/{name}.parquet") for f in ("post", "whole"))
        assert one.exceptAll(two).isEmpty() and two.exceptAll(one).isEmpty()


def port_legacy_theme(tables):
    """Made-up upgrade: one module reaches the new version."""
    state = F.when(F.col("name") == "legacy_theme", "installed").otherwise(F.col("state"))
    return tables | {"ir_module_module": tables["ir_module_module"].withColumn("state", state)}


def count_ported(tables):
    """Made-up upgrade that needs the one before it."""
    if tables["ir_module_module"].where("name = 'legacy_theme' AND state = 'installed'").isEmpty():
        raise ValueError("legacy_theme is not ported")
    return tables


def test_phases_hand_over_snapshots_and_run_upgrades_in_order(spark, snap, scratch, monkeypatch, capsys):
    from tablemend import cli
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    upgrades = [f"--upgrade={__name__}:{name}" for name in ("port_legacy_theme", "count_ported")]
    cli.main(["phases", snap, f"{scratch}/phases", *upgrades])
    assert "ir_ui_view\t12\tarch_db\tupdate" in capsys.readouterr().out
    expected = steps.migrate(read_tables(spark, snap), [port_legacy_theme])
    found = read_tables(spark, f"{scratch}/phases/post")
    assert found.keys() == expected.keys()
    for name in found:
        assert sorted(map(str, found[name].collect())) == sorted(map(str, expected[name].collect())), name
    with pytest.raises(ValueError, match="not ported"):
        cli.main(["phases", snap, f"{scratch}/failed", *upgrades[::-1]])
    assert fs.exists(spark, f"{scratch}/failed/pre") and not fs.exists(spark, f"{scratch}/failed/upgraded")


def test_saved_tables_made_from_dropped_ones_are_dropped(spark, scratch):
    folder = write_snapshot_folder(spark, f"{scratch}/input", base_tables())
    for name in ("campaigns_by_month", "campaign_report", "user_report"):
        spark.range(4).write.parquet(f"{folder}/{name}.parquet")
    changes = _changes(runs.pre_migration_changes(spark, folder, f"{scratch}/pre", {
        "campaigns_by_month": ["crm_tracking_campaign"], "campaign_report": ["campaigns_by_month"],
        "user_report": ["res_users"]}))
    assert [r for r in changes if r[3] == "drop" and r[0].startswith("campaign")] == [
        ("campaign_report", None, None, "drop", None, None, 4), ("campaigns_by_month", None, None, "drop", None, None, 4)]
    assert not fs.exists(spark, f"{scratch}/pre/campaign_report.parquet")
    assert fs.exists(spark, f"{scratch}/pre/user_report.parquet")

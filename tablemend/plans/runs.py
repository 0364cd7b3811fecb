"""Migration jobs over a snapshot folder: runs that publish a new snapshot and report changes."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablemend.operators.diff import RowIdentity, change_list, change_summary
from tablemend.plans import erp, steps
from tablemend.plans.snapshots import Tables, read_other_tables, read_tables
from tablemend.session import new_scratch_path
from tablemend.sources import fs
from tablemend.sources.sinks import read_published, write_snapshot
from tablemend.sources.snapshot import table_path

IDENTITIES = {name: RowIdentity(key, insert_key, repeats=(name == "ir_model_data"))
              for name, (key, insert_key) in erp.ROW_IDENTITY.items()}

PRE_TABLES = ["ir_module_module", "ir_model_data", "crm_tracking_campaign", "crm_tracking_medium",
              "crm_tracking_source"]
POST_TABLES = ["ir_module_module", "ir_model_data", "ir_ui_view", "ir_model_fields", "ir_default",
               "res_groups_implied_rel", "res_users", "uom_uom", "hr_leave_type"]
ALL_TABLES = erp.SNAPSHOT_TABLES + ["crm_tracking_source"]


def changed_tables(before: Tables, after: Tables) -> list[str]:
    return [n for n in after if after[n] is not before.get(n)]


def publish(spark: SparkSession, tables: Tables, target: str | None, prefix: str) -> Tables:
    """Write ``tables`` as a new snapshot folder and return the tables read back from it."""
    target = target or new_scratch_path(spark, prefix)
    write_snapshot(spark, tables, target)
    return read_published(spark, target)


def _changes_after_publish(spark: SparkSession, folder: str, before: Tables, after: Tables,
                           target: str | None, prefix: str) -> DataFrame:
    """Publish a whole snapshot, with the tables of ``folder`` that the run doesn't touch, and
    list the changes."""
    written = publish(spark, read_other_tables(spark, folder, before) | after, target, prefix)
    return change_list(spark, before, {n: written[n] for n in after}, IDENTITIES,
                       changed_tables(before, after))


Reads = Mapping[str, Sequence[str]]


def read_with_readers(spark: SparkSession, folder: str, names: Sequence[str], reads: Reads | None) -> Tables:
    """The named tables, and saved tables that the pre phase drops together with what they read."""
    readers = set(steps.tracking_readers(reads))
    tables = read_tables(spark, folder, names)
    others = read_other_tables(spark, folder, tables) if readers else {}
    return tables | {name: table for name, table in others.items() if name in readers}


def pre_migration_changes(spark: SparkSession, folder: str, target: str | None = None,
                          reads: Reads | None = None) -> DataFrame:
    """Run the pre phase, publish the new snapshot, and list the changes against the input.

    ``reads`` declares saved tables that were made from others, by name. Those made from a table
    that the phase drops are dropped too.
    """
    before = read_with_readers(spark, folder, PRE_TABLES, reads)
    return _changes_after_publish(spark, folder, before, steps.pre_migration(before, reads), target,
                                  "pre-migration")


def upgrade_changes(spark: SparkSession, folder: str, upgrades: Sequence[steps.Upgrade],
                    target: str | None = None) -> DataFrame:
    """Run upgrades in the given order, publish the new snapshot, and list the changes."""
    before = read_tables(spark, folder, ALL_TABLES)
    return _changes_after_publish(spark, folder, before, steps.upgrade_modules(before, upgrades), target,
                                  "upgraded")


def post_migration_changes(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Run the six post-phase steps, publish the new snapshot, and list the changes."""
    before = read_tables(spark, folder, POST_TABLES)
    return _changes_after_publish(spark, folder, before, steps.post_migration(before), target,
                                  "post-migration")


def migrate_database(spark: SparkSession, folder: str, upgrades: Sequence[steps.Upgrade] = (),
                     target: str | None = None, reads: Reads | None = None) -> DataFrame:
    """Pre phase, upgrades, post phase; publish every table and list every change."""
    before = read_with_readers(spark, folder, ALL_TABLES, reads)
    return _changes_after_publish(spark, folder, before, steps.migrate(before, upgrades, reads), target,
                                  "migrated")


def migrate_in_phases(spark: SparkSession, folder: str, upgrades: Sequence[steps.Upgrade] = (),
                      target: str | None = None, reads: Reads | None = None) -> DataFrame:
    """Pre phase, upgrades and post phase as runs of their own, each on the snapshot before it.

    The snapshots ``pre``, ``upgraded`` and ``post`` are written below the new folder ``target``. A phase
    or upgrade that fails ends the run; the snapshots before it stay, to go on from by hand. Returns
    the net changes from ``folder`` to the last snapshot.
    """
    target = target or new_scratch_path(spark, "phases")
    pre_migration_changes(spark, folder, f"{target}/pre", reads)
    upgrade_changes(spark, f"{target}/pre", upgrades, f"{target}/upgraded")
    post_migration_changes(spark, f"{target}/upgraded", f"{target}/post")
    return change_list(spark, read_with_readers(spark, folder, ALL_TABLES, reads),
                       read_tables(spark, f"{target}/post", ALL_TABLES), IDENTITIES)


def migration_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per table: rows the full migration inserts, deletes and changes, and tables it drops."""
    present = read_tables(spark, folder, erp.SNAPSHOT_TABLES)
    return change_summary(spark, migrate_database(spark, folder), list(present))


def rerun_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate, then migrate the published result again and list what the second run changes."""
    first = new_scratch_path(spark, "migrated")
    migrate_database(spark, folder, target=first)
    return migrate_database(spark, first)


def configure_statements_rows(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Links and statement defaults changed as one unit, flattened with occurrence counts.

    Both tables are written to one new snapshot, published only when both
    succeeded; the rows are read back from it. A seeded default has no row key.
    """
    before = read_tables(spark, folder, ["ir_model_data", "res_groups_implied_rel", "ir_default",
                                         "ir_model_fields"])
    after = steps.configure_statements(before)
    written = publish(spark, {n: after[n] for n in ("res_groups_implied_rel", "ir_default")},
                      target, "statements")
    last_id = before["ir_default"].select(F.max("id")).scalar()
    links = written["res_groups_implied_rel"].select(
        F.lit("res_groups_implied_rel").alias("table_name"),
        F.concat_ws(",", F.col("gid").cast("string"), F.col("hid").cast("string")).alias("row_key"),
        F.lit(None).cast("string").alias("json_value"))
    defaults = written["ir_default"].select(
        F.lit("ir_default").alias("table_name"),
        F.when(F.col("id") > F.coalesce(last_id, F.lit(0)), F.lit(None).cast("string"))
        .otherwise(F.col("id").cast("string")).alias("row_key"),
        "json_value")
    return (links.unionByName(defaults).groupBy("table_name", "row_key", "json_value")
            .agg(F.count(F.lit(1)).alias("rows")))


def migration_step_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Dry run: rows each of the ten steps changes, in order, each on the previous result."""
    tables = read_tables(spark, folder, ALL_TABLES)
    entries = []
    for number, step in enumerate(steps.STEPS, start=1):
        if step.kind == "drop":
            count = F.lit(sum(1 for t in erp.TRACKING_TABLES if t in tables))
            tables = step.run(tables)
        elif step.kind == "delete":
            after = step.run(tables)
            count = (tables[step.table].select(F.count(F.lit(1))).scalar()
                     - after[step.table].select(F.count(F.lit(1))).scalar())
            tables = after
        else:
            marked = step.run(tables, mark="_changed")
            changed = marked[step.table]
            count = changed.select(F.count_if(F.col("_changed"))).scalar()
            tables = dict(marked)
            tables[step.table] = changed.drop("_changed")
        entries.append(F.struct(F.lit(number).alias("step_no"), F.lit(step.name).alias("step"),
                                F.lit(step.table).cast("string").alias("table_name"),
                                count.cast("long").alias("rows")))
    return spark.range(1).select(F.inline(F.array(*entries)))


# ---- resumable runs --------------------------------------------------------------------------

_STATE = re.compile(r"^state-(\d+)\.json$")


def _plan(upgrades: Sequence[steps.Upgrade]) -> list[steps.Step]:
    middle = [steps.Step(f"upgrade_{i + 1}", None, "upgrade", lambda t, mark=None, u=u: u(t))
              for i, u in enumerate(upgrades)]
    return steps.PRE_STEPS + middle + steps.POST_STEPS


def _latest_state(spark: SparkSession, run_dir: str) -> tuple[int, dict] | None:
    numbers = [int(m.group(1)) for m in map(_STATE.match, fs.list_names(spark, run_dir)) if m]
    if not numbers:
        return None
    last = max(numbers)
    return last, json.loads(fs.read_text(spark, f"{run_dir}/state-{last:03d}.json"))


def _read_state(spark: SparkSession, state: dict) -> Tables:
    return {name: spark.read.schema(StructType.fromJson(entry["schema"])).parquet(entry["path"])
            for name, entry in state["tables"].items()}


def _read_whole(spark: SparkSession, folder: str) -> Tables:
    """Every table of ``folder``, declared or not, with all its columns."""
    return read_tables(spark, folder, ALL_TABLES) | read_other_tables(spark, folder, ALL_TABLES)


def run_resumable(spark: SparkSession, folder: str, run_dir: str,
                  upgrades: Sequence[steps.Upgrade] = (), stop_after: int | None = None) -> Tables:
    """Run the migration step by step, recording each completed step durably.

    After each step the tables it changed are published as a new folder under
    ``run_dir`` and a numbered state file records where every table now lives. A
    restart reads the latest state and skips the recorded steps; output of a
    step that did not finish is never referenced. The input folder is only read.
    ``stop_after`` ends the run after that many steps (for staged runs).
    """
    plan = _plan(upgrades)
    latest = _latest_state(spark, run_dir)
    if latest is None:
        done = 0
        tables = _read_whole(spark, folder)
        state = {"tables": {n: {"path": table_path(folder, n), "schema": t.schema.jsonValue()}
                            for n, t in tables.items()}}
    else:
        done, state = latest
        tables = _read_state(spark, state)
    for number, step in enumerate(plan, start=1):
        if number <= done:
            continue
        if stop_after is not None and number > stop_after:
            break
        after = step.run(tables)
        changed = changed_tables(tables, after)
        out_dir = f"{run_dir}/step-{number:03d}-{uuid.uuid4().hex[:12]}"
        if changed:
            write_snapshot(spark, {n: after[n] for n in changed}, out_dir)
        entries = {}
        for name in after:
            if name in changed:
                entries[name] = {"path": table_path(out_dir, name),
                                 "schema": after[name].schema.jsonValue()}
            else:
                entries[name] = state["tables"][name]
        state = {"step": step.name, "tables": entries}
        pending = f"{run_dir}/_pending-{uuid.uuid4().hex}.json"
        fs.write_text(spark, pending, json.dumps(state))
        fs.rename(spark, pending, f"{run_dir}/state-{number:03d}.json")
        tables = _read_state(spark, state)
    return tables


def resume_migration(spark: SparkSession, folder: str, run_dir: str | None = None,
                     stop_after: int | None = 5, upgrades: Sequence[steps.Upgrade] = (),
                     target: str | None = None) -> DataFrame:
    """Finish a migration that may have stopped part-way, and list its net changes.

    With a fresh ``run_dir`` the run is first taken to ``stop_after`` steps and
    then resumed, the same path an interrupted run takes. With ``target`` the result is
    also published there as a snapshot of its own.
    """
    run_dir = run_dir or new_scratch_path(spark, "resumable")
    before = _read_whole(spark, folder)
    if stop_after is not None and _latest_state(spark, run_dir) is None:
        run_resumable(spark, folder, run_dir, upgrades, stop_after)
    final = run_resumable(spark, folder, run_dir, upgrades)
    if target:
        write_snapshot(spark, final, target)
    state = _latest_state(spark, run_dir)[1]
    changed = [n for n, e in state["tables"].items()
               if n not in before or e["path"] != table_path(folder, n)]
    return change_list(spark, before, final, IDENTITIES, changed)

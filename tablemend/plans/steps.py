"""The ten migration steps and the phases that chain them.

Each step takes a snapshot (``dict`` of DataFrames) and returns the next one;
tables a step does not name pass through as the very same DataFrames. With
``mark``, the table a step changes carries a boolean column of that name telling
which rows it changed, for dry runs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemend.functions.json import json_literal, strict_lookup
from tablemend.operators.changes import (append_links, delete_where, insert_missing,
                                         normalize_column, remap_values, set_column,
                                         update_by_key, update_matching, update_or_seed)
from tablemend.operators.lookups import resolve_ids
from tablemend.plans import erp
from tablemend.sources.dependents import readers_of
from tablemend.sources.sinks import retire_tables
from tablemend.operators.literals import literal_rows

Tables = dict[str, DataFrame]


def _replace(tables: Tables, name: str, df: DataFrame) -> Tables:
    out = dict(tables)
    out[name] = df
    return out


def _spark(tables: Tables):
    return next(iter(tables.values())).sparkSession


# ---- pre phase -------------------------------------------------------------------------------

def seed_modules(tables: Tables, mark: str | None = None) -> Tables:
    """Add the required modules as 'to install' unless a module of that exact name exists."""
    modules = tables["ir_module_module"]
    candidates = literal_rows(
        _spark(tables),
        [(name, erp.TO_INSTALL, pos) for pos, name in enumerate(erp.PRE_INSTALL_MODULES)],
        "name string, state string, _pos int")
    return _replace(tables, "ir_module_module",
                    insert_missing(modules, candidates, "name", id_col="id", order=["_pos"],
                                   mark=mark))


def tracking_record_filter():
    return F.col("model").isin(erp.TRACKING_MODELS)


def delete_tracking_records(tables: Tables, mark: str | None = None) -> Tables:
    """Delete registry rows of the obsolete tracking models; a NULL model is kept."""
    return _replace(tables, "ir_model_data",
                    delete_where(tables["ir_model_data"], tracking_record_filter()))


def drop_tracking_tables(tables: Tables, mark: str | None = None) -> Tables:
    """Leave the three tracking tables out of the snapshot; absent ones are no error."""
    return retire_tables(tables, erp.TRACKING_TABLES)[0]


# ---- post phase ------------------------------------------------------------------------------

def unported_owners(modules: DataFrame) -> DataFrame:
    """Names of modules whose state is set and is not exactly 'installed'."""
    return modules.where(F.col("state") != erp.INSTALLED).select(F.col("name").alias("module"))


def owned_view_ids(registry: DataFrame, owners: DataFrame) -> DataFrame:
    """``id`` of every view some registry row assigns to one of ``owners``."""
    return (registry.where((F.col("model") == erp.VIEW_MODEL) & F.col("res_id").isNotNull())
            .select("module", "res_id")
            .join(owners, "module", "left_semi")
            .select(F.col("res_id").alias("id")))


def views_to_blank_ids(tables: Tables) -> DataFrame:
    return owned_view_ids(tables["ir_model_data"], unported_owners(tables["ir_module_module"]))


def blank_views(tables: Tables, mark: str | None = None) -> Tables:
    """Empty the XML of every view owned by a module that is not installed."""
    return _replace(tables, "ir_ui_view",
                    update_matching(tables["ir_ui_view"], views_to_blank_ids(tables), "id",
                                    {"arch_db": erp.BLANK_ARCH}, mark))


def install_pending(tables: Tables, mark: str | None = None) -> Tables:
    """Turn 'to install' and 'to upgrade' into 'installed'; other states stay."""
    mapping = {state: erp.INSTALLED for state in erp.PENDING_STATES}
    return _replace(tables, "ir_module_module",
                    remap_values(tables["ir_module_module"], "state", mapping, mark))


def statement_group_pairs(registry: DataFrame) -> DataFrame:
    """The two links (invoicing group, statement group), resolved from external identifiers."""
    spark = registry.sparkSession
    roles = [("gid",) + tuple(erp.INVOICE_GROUP)] + [
        (f"hid{i}",) + tuple(key) for i, key in enumerate(erp.STATEMENT_GROUPS)]
    keys = literal_rows(spark, roles, "role string, module string, model string, name string")
    resolved = resolve_ids(registry, keys, ["module", "model", "name"])
    one = resolved.agg(*[F.max(F.when(F.col("role") == r[0], F.col("res_id"))).alias(r[0])
                         for r in roles])
    pairs = [F.struct(F.col("gid").alias("gid"), F.col(r[0]).alias("hid")) for r in roles[1:]]
    return one.select(F.inline(F.array(*pairs)))


def link_groups(tables: Tables, mark: str | None = None) -> Tables:
    """Append the two statement links; like the original step, existing pairs are not checked."""
    pairs = statement_group_pairs(tables["ir_model_data"])
    return _replace(tables, "res_groups_implied_rel",
                    append_links(tables["res_groups_implied_rel"], pairs, skip_existing=False,
                                 mark=mark))


def statement_values():
    """Per field name, the JSON text of its setting; an unknown name raises naming it."""
    texts = {name: json_literal(v) for name, v in erp.STATEMENT_SETTINGS.items()}
    return strict_lookup(F.col("name"), texts, what="statement setting")


def statement_scope():
    return F.col("model").isin(erp.STATEMENT_MODELS)


def statement_defaults(tables: Tables, mark: str | None = None, match_on: str = "field_id") -> Tables:
    """Update the statement defaults in scope, or seed all four when none exists."""
    return _replace(tables, "ir_default",
                    update_or_seed(tables["ir_default"], tables["ir_model_fields"],
                                   statement_scope(), statement_values(),
                                   list(erp.STATEMENT_SETTINGS), match_on=match_on, mark=mark))


def chatter(tables: Tables, mark: str | None = None) -> Tables:
    """Put the chatter at the side wherever another position is stored."""
    return _replace(tables, "res_users",
                    normalize_column(tables["res_users"], "chatter_position", erp.CHATTER_SIDED,
                                     mark))


def rename_unit(tables: Tables, mark: str | None = None) -> Tables:
    """Rename unit of measure 1 to 'PCE'."""
    return _replace(tables, "uom_uom",
                    update_by_key(tables["uom_uom"], {"id": erp.UNIT_UOM_ID},
                                  {"name": erp.UNIT_UOM_NAME}, mark))


def leave_unit(tables: Tables, mark: str | None = None) -> Tables:
    """Request every leave type in hours."""
    return _replace(tables, "hr_leave_type",
                    set_column(tables["hr_leave_type"], "request_unit", erp.LEAVE_UNIT_HOUR, mark))


@dataclass(frozen=True)
class Step:
    name: str
    table: str | None
    kind: str  # insert, delete, drop, update, upsert
    run: Callable[..., Tables]


PRE_STEPS = [
    Step("seed_modules", "ir_module_module", "insert", seed_modules),
    Step("delete_tracking_records", "ir_model_data", "delete", delete_tracking_records),
    Step("drop_tracking_tables", None, "drop", drop_tracking_tables),
]
POST_STEPS = [
    Step("blank_views", "ir_ui_view", "update", blank_views),
    Step("install_pending", "ir_module_module", "update", install_pending),
    Step("link_groups", "res_groups_implied_rel", "insert", link_groups),
    Step("statement_defaults", "ir_default", "upsert", statement_defaults),
    Step("chatter", "res_users", "update", chatter),
    Step("rename_unit", "uom_uom", "update", rename_unit),
    Step("leave_unit", "hr_leave_type", "update", leave_unit),
]
STEPS = PRE_STEPS + POST_STEPS


def run_steps(tables: Tables, steps: Sequence[Step]) -> Tables:
    for step in steps:
        tables = step.run(tables)
    return tables


def tracking_readers(reads: Mapping[str, Sequence[str]] | None) -> list[str]:
    """Saved tables that were made from a tracking table, directly or not; ``reads`` says from what."""
    return readers_of(erp.TRACKING_TABLES, reads or {})


def pre_migration(tables: Tables, reads: Mapping[str, Sequence[str]] | None = None) -> Tables:
    """Seed the required modules, then purge the obsolete tracking rows and tables.

    Tables that ``reads`` declares to be made from a tracking table are left out with it.
    """
    return retire_tables(run_steps(tables, PRE_STEPS), tracking_readers(reads))[0]


def post_migration(tables: Tables) -> Tables:
    """The six repair steps, in their fixed order (views are blanked before installing)."""
    return run_steps(tables, POST_STEPS)


def configure_statements(tables: Tables) -> Tables:
    """The statement links and the four wizard defaults, as one unit."""
    return statement_defaults(link_groups(tables))


Upgrade = Callable[[Tables], Tables]


def upgrade_modules(tables: Tables, upgrades: Sequence[Upgrade]) -> Tables:
    """Each caller-supplied upgrade in turn, on the result of the one before."""
    for upgrade in upgrades:
        tables = upgrade(tables)
    return tables


def migrate(tables: Tables, upgrades: Sequence[Upgrade] = (),
            reads: Mapping[str, Sequence[str]] | None = None) -> Tables:
    """Pre phase, each caller-supplied upgrade in turn, then the post phase."""
    return post_migration(upgrade_modules(pre_migration(tables, reads), upgrades))

"""Each migration step as a job over a snapshot folder, returning the whole changed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablemend.plans import erp, runs, steps
from tablemend.plans.snapshots import read_tables
from tablemend.sources.sinks import retire_tables


def blank_unported_views(spark: SparkSession, folder: str) -> DataFrame:
    """ir_ui_view with the XML of every view owned by a non-installed module replaced by '<data/>'."""
    tables = read_tables(spark, folder, ["ir_ui_view", "ir_model_data", "ir_module_module"])
    return steps.blank_views(tables)["ir_ui_view"]


def install_pending_modules(spark: SparkSession, folder: str) -> DataFrame:
    """ir_module_module with pending installs and upgrades marked installed."""
    return steps.install_pending(read_tables(spark, folder, ["ir_module_module"]))["ir_module_module"]


def seed_pre_install_modules(spark: SparkSession, folder: str) -> DataFrame:
    """ir_module_module with the required modules added as 'to install' where absent."""
    return steps.seed_modules(read_tables(spark, folder, ["ir_module_module"]))["ir_module_module"]


def purge_deprecated_tracking(spark: SparkSession, folder: str, target: str | None = None,
                              reads: runs.Reads | None = None) -> DataFrame:
    """Publish ir_model_data without the rows of the obsolete tracking models, and return it.

    The new snapshot lacks the tracking tables and those that ``reads`` declares to be made from them.
    Its table ``retired_tables`` tells which of them there were, and how many rows each had.
    """
    tables = runs.read_with_readers(spark, folder, ["ir_model_data"] + erp.TRACKING_TABLES, reads)
    kept, report = retire_tables(steps.delete_tracking_records(tables),
                                 [*steps.tracking_readers(reads), *erp.TRACKING_TABLES])
    return runs.publish(spark, kept | {"retired_tables": report}, target, "purged")["ir_model_data"]


def tracking_tables_retired(spark: SparkSession, folder: str) -> DataFrame:
    """``(table_name, existed, row_count)`` for the three tracking tables the pre phase retires."""
    return retire_tables(read_tables(spark, folder, erp.TRACKING_TABLES + ["ir_model_data"]),
                         erp.TRACKING_TABLES)[1]


def configure_statement_groups(spark: SparkSession, folder: str) -> DataFrame:
    """res_groups_implied_rel with the invoicing group linked to both statement groups."""
    tables = read_tables(spark, folder, ["ir_model_data", "res_groups_implied_rel"])
    return steps.link_groups(tables)["res_groups_implied_rel"]


def configure_statement_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """ir_default with the four statement settings updated, or seeded when none exists."""
    tables = read_tables(spark, folder, ["ir_default", "ir_model_fields"])
    return steps.statement_defaults(tables)["ir_default"]


def set_chatter_sided(spark: SparkSession, folder: str) -> DataFrame:
    """res_users with every set chatter position made 'sided'."""
    return steps.chatter(read_tables(spark, folder, ["res_users"]))["res_users"]


def rename_unit_uom(spark: SparkSession, folder: str) -> DataFrame:
    """uom_uom with unit 1 renamed to 'PCE'."""
    return steps.rename_unit(read_tables(spark, folder, ["uom_uom"]))["uom_uom"]


def set_request_unit_hours(spark: SparkSession, folder: str) -> DataFrame:
    """hr_leave_type with every type requesting hours."""
    return steps.leave_unit(read_tables(spark, folder, ["hr_leave_type"]))["hr_leave_type"]

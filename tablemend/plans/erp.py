"""Names, constants and declared schemas of the ERP database the migration repairs.

This is the only module that knows ERP table names; the operators are generic.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


B, S, TS, I, D, BOOL = LongType(), StringType(), TimestampType(), IntegerType(), DoubleType(), BooleanType()

# Declared schemas of the tables the migration reads (every column nullable).
SCHEMAS: dict[str, StructType] = {
    "ir_module_module": _schema(("id", B), ("name", S), ("state", S), ("latest_version", S),
                                ("author", S), ("summary", S), ("auto_install", BOOL),
                                ("write_date", TS)),
    "ir_model_data": _schema(("id", B), ("module", S), ("model", S), ("name", S), ("res_id", B),
                             ("noupdate", BOOL), ("date_init", TS), ("date_update", TS)),
    "ir_ui_view": _schema(("id", B), ("name", S), ("model", S), ("type", S), ("inherit_id", B),
                          ("priority", I), ("active", BOOL), ("arch_db", S), ("write_date", TS)),
    "ir_model_fields": _schema(("id", B), ("model", S), ("name", S), ("field_description", S),
                               ("ttype", S), ("relation", S), ("required", BOOL), ("store", BOOL),
                               ("state", S)),
    "ir_default": _schema(("id", B), ("field_id", B), ("user_id", B), ("company_id", B),
                          ("json_value", S)),
    "res_groups_implied_rel": _schema(("gid", B), ("hid", B)),
    "res_users": _schema(("id", B), ("login", S), ("active", BOOL), ("share", BOOL),
                         ("company_id", B), ("chatter_position", S), ("create_date", TS),
                         ("write_date", TS)),
    "uom_uom": _schema(("id", B), ("name", S), ("category_id", B), ("uom_type", S),
                       ("factor", D), ("rounding", D), ("active", BOOL)),
    "hr_leave_type": _schema(("id", B), ("name", S), ("request_unit", S),
                             ("allocation_type", S), ("active", BOOL)),
    "crm_tracking_campaign": _schema(("id", B), ("name", S), ("create_date", TS)),
    "crm_tracking_medium": _schema(("id", B), ("name", S), ("active", BOOL)),
    "crm_tracking_source": _schema(),
}

# The eleven tables a migration snapshot normally holds (crm_tracking_source is usually absent).
SNAPSHOT_TABLES = [name for name in SCHEMAS if name != "crm_tracking_source"]
EXPECTED_TABLES = list(SCHEMAS)

# Modules the pre phase makes sure exist, in the order they are seeded.
PRE_INSTALL_MODULES = ["database_cleanup", "base_technical_features", "account_financial_report"]
TO_INSTALL = "to install"
INSTALLED = "installed"
# States that the post phase turns into 'installed'.
PENDING_STATES = ["to install", "to upgrade"]

# Obsolete marketing-tracking models, and the tables that store them.
TRACKING_MODELS = ["crm.tracking.campaign", "crm.tracking.medium", "crm.tracking.source"]
TRACKING_TABLES = ["crm_tracking_campaign", "crm_tracking_medium", "crm_tracking_source"]

VIEW_MODEL = "ir.ui.view"
BLANK_ARCH = "<data/>"

# Group keys (module, model, name): the invoicing group and the two statement groups it implies.
INVOICE_GROUP = ("account", "res.groups", "group_account_invoice")
STATEMENT_GROUPS = [("partner_statement", "res.groups", "group_activity_statement"),
                    ("partner_statement", "res.groups", "group_outstanding_statement")]

# Wizard models whose defaults the statement settings step owns.
STATEMENT_MODELS = ["statement.common.wizard", "activity.statement.wizard",
                    "outstanding.statement.wizard"]
# Setting values, in their order, as Python values; they are stored as JSON text.
STATEMENT_SETTINGS = {
    "aging_type": "days",
    "show_aging_buckets": True,
    "filter_partners_non_due": False,
    "filter_negative_balances": False,
}

CHATTER_SIDED = "sided"
UNIT_UOM_ID = 1
UNIT_UOM_NAME = "PCE"
LEAVE_UNIT_HOUR = "hour"

# Target release series that installed modules must have reached.
TARGET_SERIES = "12.0."

# Models whose records live in a table of the snapshot, for orphan checks.
MODEL_TABLES = {
    "ir.ui.view": "ir_ui_view",
    "res.users": "res_users",
    "ir.model.fields": "ir_model_fields",
    "crm.tracking.campaign": "crm_tracking_campaign",
    "crm.tracking.medium": "crm_tracking_medium",
    "uom.uom": "uom_uom",
    "hr.leave.type": "hr_leave_type",
}

# How a change list names a row of each table: the id, or another column for inserted rows.
ROW_IDENTITY = {
    "ir_module_module": ("id", "name"),
    "ir_model_data": ("id", "id"),
    "ir_ui_view": ("id", "id"),
    "ir_model_fields": ("id", "id"),
    "ir_default": ("id", "field_id"),
    "res_users": ("id", "id"),
    "uom_uom": ("id", "id"),
    "hr_leave_type": ("id", "id"),
    "crm_tracking_campaign": ("id", "id"),
    "crm_tracking_medium": ("id", "id"),
}

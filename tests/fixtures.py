"""A tiny hand-built ERP snapshot with the rows that exercise the migration's edge cases.

All rows are made up for the tests. Columns not given are NULL.
"""

from __future__ import annotations

import datetime as dt

from tablemend.plans import erp
from tablemend.sources.snapshot import table_path

T0 = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc)


def _rows(name: str, rows: list[dict]) -> list[tuple]:
    cols = [f.name for f in erp.SCHEMAS[name].fields]
    return [tuple(r.get(c) for c in cols) for r in rows]


def base_tables() -> dict[str, list[dict]]:
    modules = [
        dict(id=1, name="account", state="installed"),
        dict(id=2, name="partner_statement", state="installed"),
        dict(id=3, name="database_cleanup", state="uninstalled"),
        dict(id=4, name="legacy_theme", state="to upgrade"),
        dict(id=5, name="old_reports", state="uninstalled"),
        dict(id=6, name="half_known", state=None),
        dict(id=7, name="new_addon", state="to install"),
    ]
    registry = [
        dict(id=1, module="account", model="ir.ui.view", name="v_a", res_id=10),
        dict(id=2, module="legacy_theme", model="ir.ui.view", name="v_b", res_id=11),
        dict(id=3, module="old_reports", model="ir.ui.view", name="v_c", res_id=12),
        dict(id=4, module="new_addon", model="ir.ui.view", name="v_d", res_id=12),
        dict(id=5, module="half_known", model="ir.ui.view", name="v_e", res_id=13),
        dict(id=6, module="unlisted", model="ir.ui.view", name="v_f", res_id=14),
        dict(id=7, module="old_reports", model="res.partner", name="p_a", res_id=15),
        dict(id=8, module="account", model="res.groups", name="group_account_invoice", res_id=100),
        dict(id=9, module="partner_statement", model="res.groups", name="group_activity_statement",
             res_id=101),
        dict(id=10, module="partner_statement", model="res.groups",
             name="group_outstanding_statement", res_id=102),
        dict(id=11, module="crm", model="crm.tracking.campaign", name="c_a", res_id=1),
        dict(id=12, module="crm", model="crm.tracking.medium", name="c_b", res_id=1),
        dict(id=13, module="crm", model="crm.tracking.source", name="c_c", res_id=1),
        dict(id=14, module="crm", model=None, name="c_d", res_id=1),
        # an exact repeat of a deleted row
        dict(id=13, module="crm", model="crm.tracking.source", name="c_c", res_id=1),
    ]
    for r in registry:
        r.update(date_init=T0, date_update=T0, noupdate=False)
    views = [dict(id=i, name=f"view_{i}", model="res.partner", type="form", priority=16,
                  active=True, arch_db="<form/>") for i in range(10, 17)]
    fields = [
        dict(id=1, model="statement.common.wizard", name="aging_type", ttype="selection"),
        dict(id=2, model="statement.common.wizard", name="show_aging_buckets", ttype="boolean"),
        dict(id=3, model="activity.statement.wizard", name="filter_partners_non_due", ttype="boolean"),
        dict(id=4, model="outstanding.statement.wizard", name="filter_negative_balances",
             ttype="boolean"),
        dict(id=5, model="activity.statement.wizard", name="date_end", ttype="date"),
        dict(id=6, model="res.partner", name="aging_type", ttype="selection"),
    ]
    return {
        "ir_module_module": modules,
        "ir_model_data": registry,
        "ir_ui_view": views,
        "ir_model_fields": fields,
        "ir_default": [dict(id=1, field_id=6, json_value='"months"')],
        "res_groups_implied_rel": [dict(gid=1, hid=2)],
        "res_users": [dict(id=1, login="a", company_id=1, chatter_position="normal"),
                      dict(id=2, login="b", company_id=1, chatter_position="sided"),
                      dict(id=3, login="c", company_id=1, chatter_position=None)],
        "uom_uom": [dict(id=1, name="Unit", factor=1.0, rounding=0.01),
                    dict(id=2, name="Unit", factor=1.0, rounding=0.01)],
        "hr_leave_type": [dict(id=1, name="x", request_unit="day"),
                          dict(id=2, name="y", request_unit="hour"),
                          dict(id=3, name="z", request_unit=None)],
        "crm_tracking_campaign": [dict(id=1, name="camp")],
        "crm_tracking_medium": [dict(id=1, name="med")],
    }


def write_snapshot_folder(spark, folder: str, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        df = spark.createDataFrame(_rows(name, rows), erp.SCHEMAS[name])
        df.coalesce(1).write.parquet(table_path(folder, name))
    return folder

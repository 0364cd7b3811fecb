"""Snapshot-level reports and profiles of the smaller ERP tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.operators.profile import key_profile, same_bag
from tablemend.plans import erp, steps
from tablemend.plans.runs import publish
from tablemend.plans.snapshots import read_table_of, read_tables
from tablemend.sources.snapshot import load_snapshot as load_folder
from tablemend.operators.literals import literal_rows


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Which expected tables a snapshot folder holds, their sizes and whether their schema conforms."""
    return load_folder(spark, folder, erp.SCHEMAS)[1]


def write_snapshot(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Copy a snapshot to a new folder and confirm each table reads back as the same bag of rows."""
    tables = read_tables(spark, folder, erp.SNAPSHOT_TABLES)
    written = publish(spark, tables, target, "snapshot-copy")
    return _union([written[name].agg(F.count(F.lit(1)).alias("rows_written")).select(
        F.lit(name).alias("table_name"), "rows_written",
        same_bag(tables[name], written[name]).alias("same_rows")) for name in tables])


def snapshot_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per table: rows, distinct and NULL first-column keys, and exact repeats."""
    tables = read_tables(spark, folder, erp.SNAPSHOT_TABLES)
    return _union([key_profile(df, df.columns[0]).select(F.lit(name).alias("table_name"), "*")
                   for name, df in tables.items()])


def users_chatter_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Users per stored chatter position, and the position the chatter step gives it."""
    return (read_table_of(spark, folder, "res_users").groupBy("chatter_position")
            .agg(F.count(F.lit(1)).alias("users"))
            .withColumn("after", F.when(F.col("chatter_position").isNotNull(),
                                        F.lit(erp.CHATTER_SIDED))))


def trim_blanks(col):
    """Remove leading and trailing white space (Unicode aware)."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def login_key() -> F.Column:
    """What is left of a login when case and surrounding blanks are ignored."""
    # Lower-casing whole strings turns these two letters into others than letter by letter.
    return F.lower(F.translate(trim_blanks(F.col("login")), "İΣ", "iσ"))


def duplicate_user_logins(spark: SparkSession, folder: str) -> DataFrame:
    """Logins that collide once case and surrounding blanks are ignored."""
    users = read_table_of(spark, folder, "res_users").withColumn("login_key", login_key())
    clashes = (users.groupBy("login_key").agg(F.count(F.lit(1)).alias("users"))
               .where(F.col("users") >= 2))
    # Ids and logins are gathered only for the colliding keys.
    detail = (users.join(clashes.select("login_key"), "login_key", "left_semi")
              .groupBy("login_key").agg(F.sort_array(F.collect_list("id")).alias("ids"),
                                        F.sort_array(F.collect_set("login")).alias("logins")))
    return clashes.join(detail, "login_key")


def leave_type_unit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Leave types per stored request unit."""
    return (read_table_of(spark, folder, "hr_leave_type").groupBy("request_unit")
            .agg(F.count(F.lit(1)).alias("leave_types"),
                 F.count_if(F.col("active")).alias("active_types")))


def uom_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Units of one category that share a name once unit 1 is renamed."""
    units = steps.rename_unit({"uom_uom": read_table_of(spark, folder, "uom_uom")})["uom_uom"]
    named = (units.where(F.col("name").isNotNull())
             .select("category_id", F.lower(trim_blanks(F.col("name"))).alias("name"), "id"))
    shared = named.groupBy("category_id", "name").agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2").select(
        F.col("category_id").alias("_category"), F.col("name").alias("_name"))
    # Ids are gathered only for the names that are shared.
    return (named.join(shared, F.expr("name = _name AND category_id <=> _category"), "left_semi")
            .groupBy("category_id", "name").agg(F.sort_array(F.collect_list("id")).alias("ids")))


def uom_reference_units(spark: SparkSession, folder: str) -> DataFrame:
    """Per unit category: active reference units, which must be exactly one."""
    return (read_table_of(spark, folder, "uom_uom").where(F.col("category_id").isNotNull())
            .groupBy("category_id")
            .agg(F.count_if((F.col("uom_type") == "reference") & F.col("active"))
                 .alias("reference_units"))
            .withColumn("ok", F.col("reference_units") == 1))


RELATIONAL = ["many2one", "one2many", "many2many"]


def fields_per_model(spark: SparkSession, folder: str) -> DataFrame:
    """Field definitions per model: stored, custom, relational, and with a stored default."""
    t = read_tables(spark, folder, ["ir_model_fields", "ir_default"])
    with_default = t["ir_default"].select(F.col("field_id").alias("id")).distinct() \
        .withColumn("_has", F.lit(True))
    return (t["ir_model_fields"].join(with_default, "id", "left").groupBy("model")
            .agg(F.count(F.lit(1)).alias("fields"), F.count_if(F.col("store")).alias("stored"),
                 F.count_if(F.col("state") == "manual").alias("custom"),
                 F.count_if(F.col("ttype").isin(RELATIONAL)).alias("relational"),
                 F.count_if(F.col("_has")).alias("with_defaults")))


def _registry_per_module(registry: DataFrame) -> DataFrame:
    """Registry rows and view rows per module, aggregated map-side before any join."""
    return (registry.where(F.col("module").isNotNull()).groupBy("module")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("model") == erp.VIEW_MODEL).alias("views")))


def module_state_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Modules per stored state, with the registry rows and view rows they own."""
    t = read_tables(spark, folder, ["ir_module_module", "ir_model_data"])
    modules = t["ir_module_module"]
    counts = modules.groupBy("state").agg(F.count(F.lit(1)).alias("modules"))
    owned = (modules.select(F.col("name").alias("module"), "state").distinct()
             .join(_registry_per_module(t["ir_model_data"]), "module")
             .groupBy("state").agg(F.sum("records").alias("records"), F.sum("views").alias("views")))
    return counts.join(owned, counts["state"].eqNullSafe(owned["state"]), "left").select(
        counts["state"], "modules", F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        F.coalesce("views", F.lit(0)).cast("long").alias("views"))


def unported_installed_modules(spark: SparkSession, folder: str) -> DataFrame:
    """Installed modules whose version is not of the target series, with what they own."""
    t = read_tables(spark, folder, ["ir_module_module", "ir_model_data", "ir_ui_view"])
    modules = t["ir_module_module"].where(
        (F.col("state") == erp.INSTALLED)
        & ~F.coalesce(F.col("latest_version").startswith(erp.TARGET_SERIES), F.lit(False)))
    registry = t["ir_model_data"]
    records = _registry_per_module(registry).select(F.col("module").alias("_rm"), "records")
    existing = t["ir_ui_view"].select(F.col("id").alias("res_id"))
    views = (registry.where((F.col("model") == erp.VIEW_MODEL) & F.col("module").isNotNull())
             .select("module", "res_id").distinct().join(existing, "res_id", "left_semi")
             .groupBy(F.col("module").alias("_vm")).agg(F.count(F.lit(1)).alias("views")))
    return (modules.select("id", "name", "latest_version")
            .join(records, F.col("name") == F.col("_rm"), "left")
            .join(views, F.col("name") == F.col("_vm"), "left")
            .select("id", "name", "latest_version",
                    F.coalesce("records", F.lit(0)).cast("long").alias("records"),
                    F.coalesce("views", F.lit(0)).cast("long").alias("views")))


def tracking_references(spark: SparkSession, folder: str) -> DataFrame:
    """What refers to each obsolete tracking table and what it holds, before retiring them."""
    t = read_tables(spark, folder, ["ir_model_data"] + erp.TRACKING_TABLES)
    registry = t["ir_model_data"].where(F.col("model").isin(erp.TRACKING_MODELS))
    parts = []
    for table, model in zip(erp.TRACKING_TABLES, erp.TRACKING_MODELS):
        refs = registry.where(F.col("model") == model)
        if table in t:
            ids = t[table].select(F.col("id").alias("res_id"), F.lit(True).alias("_hit")).distinct()
            marked = refs.join(ids, "res_id", "left")
            row = marked.agg(F.count(F.lit(1)).alias("records"),
                             F.count_if(F.col("_hit").isNull()).alias("dangling")).select(
                F.lit(table).alias("table_name"), F.lit(True).alias("present"),
                t[table].select(F.count(F.lit(1))).scalar().alias("table_rows"),
                "records", "dangling")
        else:
            row = refs.agg(F.count(F.lit(1)).alias("records")).select(
                F.lit(table).alias("table_name"), F.lit(False).alias("present"),
                F.lit(None).cast("long").alias("table_rows"), "records",
                F.col("records").alias("dangling"))
        parts.append(row)
    return _union(parts)


def pre_install_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the required modules exist (and in what state) and which the pre phase seeds."""
    modules = read_table_of(spark, folder, "ir_module_module")
    wanted = literal_rows(spark, [(n, i) for i, n in enumerate(erp.PRE_INSTALL_MODULES)],
                          "name string, _pos int")
    found = (modules.join(wanted.select("name"), "name", "left_semi").groupBy("name")
             .agg(F.min("state").alias("state")).withColumn("_present", F.lit(True)))
    return (wanted.join(found, "name", "left")
            .select("name", F.coalesce("_present", F.lit(False)).alias("present"), "state",
                    F.col("_present").isNull().alias("seeded")))

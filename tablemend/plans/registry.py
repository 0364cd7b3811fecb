"""Checks and clean-ups of the external-identifier registry (ir_model_data)."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.operators.merge import exact_duplicates, latest_per_key, upsert_by_key
from tablemend.plans import erp
from tablemend.plans.runs import publish
from tablemend.plans.snapshots import read_table_of, read_tables
from tablemend.operators.literals import literal_rows


def _registry(spark: SparkSession, folder: str) -> DataFrame:
    return read_table_of(spark, folder, "ir_model_data")


def _is_view():
    return F.col("model") == erp.VIEW_MODEL


def missing_owner_modules(spark: SparkSession, folder: str) -> DataFrame:
    """Module names used by the registry that have no module row (exact text)."""
    tables = read_tables(spark, folder, ["ir_model_data", "ir_module_module"])
    per_module = (tables["ir_model_data"].where(F.col("module").isNotNull())
                  .groupBy("module")
                  .agg(F.count(F.lit(1)).alias("records"), F.count_if(_is_view()).alias("views")))
    names = tables["ir_module_module"].select(F.col("name").alias("module"))
    return per_module.join(names, "module", "left_anti")


def registry_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Registry rows stored more than once with identical values, with their copy counts."""
    return exact_duplicates(_registry(spark, folder), "copies")


def dedupe_model_data(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Publish the registry with exact repeats removed; returns the table read back."""
    deduped = _registry(spark, folder).distinct()
    return publish(spark, {"ir_model_data": deduped}, target, "deduped")["ir_model_data"]


def conflicting_xmlids(spark: SparkSession, folder: str) -> DataFrame:
    """(module, name) pairs naming more than one distinct (model, res_id) target."""
    reg = _registry(spark, folder).where(F.col("module").isNotNull() & F.col("name").isNotNull())
    conflicts = (reg.groupBy("module", "name")
                 .agg(F.count_distinct(F.struct("model", "res_id")).alias("targets"))
                 .where(F.col("targets") > 1))
    # Ids are gathered only for the (few) conflicting keys.
    ids = (reg.join(conflicts.select("module", "name"), ["module", "name"], "left_semi")
           .groupBy("module", "name").agg(F.sort_array(F.collect_set("id")).alias("ids")))
    return conflicts.join(ids, ["module", "name"])


def _latest_order():
    return [F.col("date_update").isNotNull(), F.col("date_update"), F.col("id")]


def latest_model_data_per_xmlid(spark: SparkSession, folder: str) -> DataFrame:
    """The most recently updated row of each (module, name); ties go to the greater id."""
    reg = _registry(spark, folder).where(F.col("module").isNotNull() & F.col("name").isNotNull())
    return latest_per_key(reg, ["module", "name"], _latest_order())


def orphan_view_records(spark: SparkSession, folder: str) -> DataFrame:
    """View identifiers whose res_id is NULL or names no existing view."""
    tables = read_tables(spark, folder, ["ir_model_data", "ir_ui_view"])
    views = tables["ir_ui_view"].select(F.col("id").alias("res_id"))
    return (tables["ir_model_data"].where(_is_view()).select("id", "module", "name", "res_id")
            .join(views, "res_id", "left_anti").dropDuplicates(["id"])
            .select("id", "module", "name", "res_id"))


def _record_targets(tables: dict[str, DataFrame]) -> tuple[list[str], DataFrame | None]:
    """(checked models, distinct (model, res_id) pairs of existing records) for mapped tables."""
    models, parts = [], []
    for model, table in erp.MODEL_TABLES.items():
        if table in tables:
            models.append(model)
            parts.append(tables[table].select(F.lit(model).alias("model"),
                                              F.col("id").alias("res_id")))
    if not parts:
        return models, None
    targets = parts[0]
    for p in parts[1:]:
        targets = targets.unionByName(p)
    return models, targets.distinct()


def purge_orphans(tables: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """(registry without rows whose target record is missing, purged rows per model)."""
    reg = tables["ir_model_data"]
    models, targets = _record_targets(tables)
    if targets is None:
        empty = literal_rows(reg.sparkSession, [], "model string, purged bigint")
        return reg, empty
    checked = F.coalesce(F.col("model").isin(models), F.lit(False))
    marked = reg.join(targets.withColumn("_exists", F.lit(True)), ["model", "res_id"], "left")
    orphan = checked & F.col("_exists").isNull()
    kept = marked.where(~orphan).select(*reg.columns)
    report = marked.where(orphan).groupBy("model").agg(F.count(F.lit(1)).alias("purged"))
    return kept, report


ORPHAN_TABLES = ["ir_model_data"] + sorted(set(erp.MODEL_TABLES.values()))


def purge_orphan_model_data(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Publish the registry without identifiers whose target record is missing, and return it.

    The snapshot's table ``purged_rows`` tells how many rows of each model went.
    """
    kept, report = purge_orphans(read_tables(spark, folder, ORPHAN_TABLES))
    return publish(spark, {"ir_model_data": kept, "purged_rows": report}, target, "purged")["ir_model_data"]


def purged_orphans_per_model(spark: SparkSession, folder: str) -> DataFrame:
    """How many registry rows the orphan purge removes, per model."""
    return purge_orphans(read_tables(spark, folder, ORPHAN_TABLES))[1]


def registry_target_orphans_by_module(spark: SparkSession, folder: str) -> DataFrame:
    """Per module with orphans: registry rows of models kept in a table, those whose target record
    is missing, and the models of these."""
    tables = read_tables(spark, folder)
    kept = {name.replace("_", "."): table for name, table in tables.items() if "id" in table.columns}
    # Keys are counted before the join: a module's many rows for one record are one row in it.
    records = (tables["ir_model_data"].where(F.col("model").isin(list(kept)))
               .groupBy("module", "model", "res_id").agg(F.count(F.lit(1)).alias("rows")))
    targets = reduce(DataFrame.unionByName, [
        table.select(F.lit(model).alias("model"), F.col("id").alias("res_id")).distinct()
        for model, table in kept.items()]).withColumn("_exists", F.lit(True))
    orphan = F.col("_exists").isNull()
    return (records.join(targets, ["model", "res_id"], "left").groupBy("module")
            .agg(F.sum("rows").alias("checked"),
                 F.sum(F.when(orphan, F.col("rows")).otherwise(0)).alias("orphans"),
                 F.sort_array(F.collect_set(F.when(orphan, F.col("model")))).alias("models"))
            .where("orphans > 0"))


def records_per_module_model(spark: SparkSession, folder: str) -> DataFrame:
    """Registry rows per (module, model), with distinct ids and noupdate rows."""
    return (_registry(spark, folder).groupBy("module", "model")
            .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("id").alias("distinct_ids"),
                 F.count_if(F.col("noupdate")).alias("noupdate_records")))


def heavy_hitter_modules(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Modules owning at least ``min_share`` of all registry rows (the skewed join keys)."""
    reg = _registry(spark, folder)
    total = reg.select(F.count(F.lit(1))).scalar()
    return (reg.where(F.col("module").isNotNull()).groupBy("module")
            .agg(F.count(F.lit(1)).alias("records"))
            .withColumn("share", F.col("records") / total)
            .where(F.col("share") >= min_share))


def approx_distinct_targets_per_model(spark: SparkSession, folder: str) -> DataFrame:
    """Per model, a HyperLogLog++ estimate of distinct res_id values (1% error) and exact rows."""
    return (_registry(spark, folder).groupBy("model")
            .agg(F.approx_count_distinct("res_id", rsd=0.01).alias("distinct_targets"),
                 F.count(F.lit(1)).alias("records")))


def inconsistent_registry_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Identifiers with a missing date, or updated before they were created."""
    reg = _registry(spark, folder)
    missing = F.col("date_init").isNull() | F.col("date_update").isNull()
    return (reg.where(missing | (F.col("date_update") < F.col("date_init")))
            .select("id", "module", "name", "date_init", "date_update",
                    F.when(missing, "missing_date").otherwise("update_before_init").alias("problem"))
            .dropDuplicates(["id"]))


def utc_date(col) -> F.Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def registry_growth_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Identifiers created per UTC month, modules involved, and the running total."""
    from pyspark.sql import Window
    monthly = (_registry(spark, folder).where(F.col("date_init").isNotNull())
               .groupBy(F.trunc(utc_date(F.col("date_init")), "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("module").alias("modules")))
    # One row per month remains, so the running total is a window over a tiny table.
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("cumulative", F.sum("records").over(running))


UPSERT_CUTOFF = dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)


def upsert_model_data(spark: SparkSession, folder: str, cutoff: dt.datetime = UPSERT_CUTOFF,
                      target: str | None = None) -> DataFrame:
    """Merge the rows updated since ``cutoff`` into the older registry by (module, name).

    The registry is split at ``cutoff`` into an old snapshot and a batch of
    recent updates; the merged registry is published as a new version and
    returned as read back.
    """
    reg = _registry(spark, folder).where(F.col("module").isNotNull() & F.col("name").isNotNull())
    recent = F.col("date_update") >= F.lit(cutoff)
    merged = upsert_by_key(reg.where(~F.coalesce(recent, F.lit(False))),
                           reg.where(recent), ["module", "name"], _latest_order())
    return publish(spark, {"ir_model_data": merged}, target, "upserted")["ir_model_data"]


def resolve_external_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every (module, model, name) with its single target, or flagged missing / conflict."""
    reg = _registry(spark, folder).where(F.col("module").isNotNull() & F.col("name").isNotNull())
    return (reg.groupBy("module", "model", "name")
            .agg(F.count_distinct("res_id").alias("targets"), F.count(F.lit(1)).alias("entries"),
                 F.max("res_id").alias("_any"))
            .select("module", "model", "name",
                    F.when(F.col("targets") == 1, F.col("_any")).alias("res_id"),
                    "targets", "entries",
                    F.when(F.col("targets") == 1, "ok").when(F.col("targets") == 0, "missing")
                    .otherwise("conflict").alias("status")))

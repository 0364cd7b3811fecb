"""Writing tables and snapshots, always to new locations, and retiring tables."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from tablemend.sources import fs
from tablemend.sources.dependents import readers_of, view_reads
from tablemend.sources.snapshot import CatalogSource, Snapshot, table_path
from tablemend.operators.literals import literal_rows

MANIFEST = "_SNAPSHOT.json"


class TargetExistsError(RuntimeError):
    """Raised instead of writing over an existing table or folder."""


def refuse_used(spark: SparkSession, path: str) -> None:
    """Refuse a location that exists or lies inside a table's folder.

    Nothing can read from a location that doesn't exist, so the inputs needn't be listed.
    """
    if fs.exists(spark, path):
        raise TargetExistsError(f"{path} already exists")
    inside = [part for part in path.rstrip("/").split("/")[:-1] if part.endswith(".parquet")]
    if inside:
        raise TargetExistsError(f"{path} lies inside the table {inside[0]}")


def write_table(df: DataFrame, target, name: str) -> str:
    """Write one table to a new location and return where it went.

    ``target`` is a snapshot folder, a :class:`CatalogSource`, or a JDBC source.
    An existing table is never overwritten, because overwriting a location the
    plan reads from would empty it.
    """
    from tablemend.sources.jdbc import JdbcSource, write_jdbc

    spark = df.sparkSession
    if isinstance(target, CatalogSource):
        qualified = target.qualified(name)
        if spark.catalog.tableExists(qualified):
            raise TargetExistsError(f"table {qualified} already exists")
        df.write.mode("errorifexists").saveAsTable(qualified)
        return qualified
    if isinstance(target, JdbcSource):
        return write_jdbc(df, target, name)
    path = table_path(target, name)
    refuse_used(spark, path)
    df.write.mode("errorifexists").parquet(path)
    return path


def write_snapshot(spark: SparkSession, tables: Mapping[str, DataFrame], target: str) -> str:
    """Write every table of a snapshot into the new folder ``target``, all or nothing.

    Tables go to a staging folder beside the target; the folder is published
    under its final name only after the last table and the manifest are written,
    so readers never see half a snapshot. An existing target, or one inside a table's
    folder, is refused before anything is written.
    """
    target = target.rstrip("/")
    refuse_used(spark, target)
    staging = f"{target}._staging-{uuid.uuid4().hex}"
    try:
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(table_path(staging, name))
        manifest = {"tables": {name: df.schema.jsonValue() for name, df in tables.items()}}
        fs.write_text(spark, f"{staging}/{MANIFEST}", json.dumps(manifest))
        fs.rename(spark, staging, target)
    except BaseException:
        fs.remove_own(spark, staging)
        raise
    return target


def snapshot_tables(spark: SparkSession, folder: str) -> list[str]:
    """Names of the tables a published snapshot folder holds."""
    manifest = json.loads(fs.read_text(spark, f"{folder.rstrip('/')}/{MANIFEST}"))
    return list(manifest["tables"])


def read_published(spark: SparkSession, folder: str) -> Snapshot:
    """Read back a snapshot written by :func:`write_snapshot`, with its written schemas."""
    manifest = json.loads(fs.read_text(spark, f"{folder.rstrip('/')}/{MANIFEST}"))
    return {name: spark.read.schema(StructType.fromJson(schema)).parquet(table_path(folder, name))
            for name, schema in manifest["tables"].items()}


DROP_SCHEMA = StructType([StructField("table_name", StringType()),
                          StructField("existed", BooleanType()),
                          StructField("row_count", LongType())])


def retire_tables(tables: Snapshot, names: Sequence[str]) -> tuple[Snapshot, DataFrame | None]:
    """Leave ``names`` out of a snapshot; a missing name is not an error.

    Returns the smaller snapshot and a lazy report ``(table_name, existed,
    row_count)`` with one row per name (``None`` if there are no tables or names).
    """
    kept = {name: df for name, df in tables.items() if name not in names}
    if not tables or not names:
        return kept, None
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for name in names:
        if name in tables:
            parts.append(tables[name].agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), F.lit(True).alias("existed"), "row_count"))
        else:
            parts.append(literal_rows(spark, [(name, False, None)], DROP_SCHEMA))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return kept, report


DROPPED_SCHEMA = StructType([StructField("object_name", StringType()), StructField("kind", StringType()),
                             StructField("existed", BooleanType()), StructField("rows", LongType()),
                             StructField("dropped", BooleanType())])


def _drop(spark: SparkSession, names: Sequence[str], database: str) -> None:
    """Drop what exists of ``names`` after all views that read it, each before what it reads."""
    targets = [f"{database}.{name}" for name in names]
    for name in readers_of(targets, view_reads(spark, database)):
        spark.sql(f"DROP VIEW IF EXISTS {name}")
    for name in targets:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def drop_tables(spark: SparkSession, names: Sequence[str], dependents: Mapping[str, Sequence[str]] | None = None,
                database: str | None = None) -> DataFrame:
    """Drop catalog tables and every view of their database that reads one, directly or through others.

    Spark's ``DROP TABLE`` leaves such views behind, unreadable. They go first, so that a run that
    stops half-way leaves none. ``dependents`` may name further views by table, such as views of
    another database. Returns ``(table_name, existed, row_count)``.
    """
    database = database or spark.catalog.currentDatabase()
    rows = []
    for name in names:
        existed = spark.catalog.tableExists(f"{database}.{name}")
        rows.append((name, existed, spark.table(f"{database}.{name}").count() if existed else None))
        for view in (dependents or {}).get(name, ()):
            spark.sql(f"DROP VIEW IF EXISTS {CatalogSource(database).qualified(view)}")
    _drop(spark, names, database)
    return literal_rows(spark, rows, DROP_SCHEMA)


def drop_and_report(spark: SparkSession, names: Sequence[str], database: str) -> DataFrame:
    """Drop tables like :func:`drop_tables` and tell what went and what stayed.

    Returns ``(object_name, kind, existed, rows, dropped)`` for every table and view of ``database`` and
    for names that it lacks, with the rows from before.
    """
    def present() -> dict[str, str]:
        return {table.name: "view" if table.tableType == "VIEW" else "table"
                for table in spark.catalog.listTables(database) if not table.isTemporary}

    before = present()
    rows = {name: spark.table(f"{database}.{name}").count() for name in before}
    _drop(spark, names, database)
    after = present()
    return literal_rows(spark, [(name, before.get(name, "table"), name in before, rows.get(name),
                                 name in before and name not in after)
                                for name in sorted({*before, *names})], DROPPED_SCHEMA)

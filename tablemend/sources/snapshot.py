"""Reading tables and whole snapshots (a folder with one Parquet table per name)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, IntegerType, LongType, StringType, StructField,
                               StructType)

from tablemend.sources import fs
from tablemend.operators.literals import literal_rows

Snapshot = dict[str, DataFrame]


@dataclass(frozen=True)
class CatalogSource:
    """Tables of a database in the session catalog (``spark.table``)."""
    database: str | None = None

    def qualified(self, name: str) -> str:
        return f"{self.database}.{name}" if self.database else name


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source, name: str, columns: Sequence[str] | None = None,
               where: Column | None = None, schema: StructType | None = None) -> DataFrame:
    """Read the chosen rows and columns of table ``name``.

    ``source`` is a snapshot folder (Parquet), a :class:`CatalogSource`, or a
    :class:`tablemend.sources.jdbc.JdbcSource`. Filters and the column list are
    left to Catalyst, which pushes them into the scan.
    """
    from tablemend.sources.jdbc import JdbcSource, read_jdbc

    if isinstance(source, CatalogSource):
        df = spark.table(source.qualified(name))
    elif isinstance(source, JdbcSource):
        df = read_jdbc(spark, source, name)
    else:
        reader = spark.read
        if schema is not None and len(schema.fields):
            reader = reader.schema(schema)
        df = reader.parquet(table_path(source, name))
    if where is not None:
        df = df.where(where)
    if columns is not None:
        df = df.select(*columns)
    return df


def _merged_schema(declared: StructType, actual: StructType) -> StructType:
    """Declared fields first where present, in the file's column order, extras kept."""
    declared_by_name = {f.name: f for f in declared.fields}
    return StructType([declared_by_name.get(f.name, f) if f.name in declared_by_name
                       else f for f in actual.fields])


def schema_conforms(declared: StructType, actual: StructType) -> bool:
    actual_by_name = {f.name: f.dataType for f in actual.fields}
    return all(actual_by_name.get(f.name) == f.dataType for f in declared.fields)


REPORT_SCHEMA = StructType([
    StructField("table_name", StringType()), StructField("present", BooleanType()),
    StructField("row_count", LongType()), StructField("column_count", IntegerType()),
    StructField("schema_ok", BooleanType()),
])


def load_snapshot(spark: SparkSession, folder: str,
                  schemas: Mapping[str, StructType]) -> tuple[Snapshot, DataFrame]:
    """Read every expected table of ``folder`` with its declared schema.

    Returns the usable tables and a lazy report with one row per expected table:
    whether a file exists, its row and column counts, and whether every declared
    column exists with its declared type. Missing tables are reported, not raised;
    a table that does not conform is reported and left out of the snapshot.
    """
    tables: Snapshot = {}
    parts: list[DataFrame] = []
    for name, declared in schemas.items():
        path = table_path(folder, name)
        if not fs.exists(spark, path):
            parts.append(literal_rows(spark, [(name, False, None, None, None)], REPORT_SCHEMA))
            continue
        actual = spark.read.parquet(path).schema
        ok = schema_conforms(declared, actual)
        df = spark.read.schema(_merged_schema(declared, actual)).parquet(path)
        if ok:
            tables[name] = df
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(True).alias("present"), "row_count",
            F.lit(len(actual.fields)).cast("int").alias("column_count"),
            F.lit(ok).alias("schema_ok")))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return tables, report


def read_snapshot(spark: SparkSession, folder: str,
                  schemas: Mapping[str, StructType]) -> Snapshot:
    """The usable tables of a snapshot folder, without the report."""
    return load_snapshot(spark, folder, schemas)[0]

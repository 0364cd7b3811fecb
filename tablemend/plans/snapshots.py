"""Reading the ERP tables of a snapshot folder and checking their declared columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tablemend.plans import erp
from tablemend.sources import fs
from tablemend.sources.snapshot import table_path

Tables = dict[str, DataFrame]


def read_tables(spark: SparkSession, folder: str, names: Sequence[str] | None = None) -> Tables:
    """The named tables of ``folder`` that exist, with all their columns."""
    return {name: read_table_of(spark, folder, name) for name in names or erp.SNAPSHOT_TABLES
            if fs.exists(spark, table_path(folder, name))}


def read_table_of(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One declared table of ``folder``; columns that aren't declared are kept as they are.

    A declared column that is missing or has another type is an error, because a step that
    took it for NULL would lose its values.
    """
    table = spark.read.parquet(table_path(folder, name))
    found = {field.name: field.dataType for field in table.schema}
    wrong = [f"{field.name} {field.dataType.simpleString()}" for field in erp.SCHEMAS[name]
             if found.get(field.name) != field.dataType]
    if wrong:
        raise ValueError(f"{table_path(folder, name)} lacks the columns {', '.join(wrong)}")
    return table


def read_other_tables(spark: SparkSession, folder: str, known: Iterable[str]) -> Tables:
    """The tables of ``folder`` that aren't among the ``known`` ones."""
    names = [entry.removesuffix(".parquet") for entry in fs.list_names(spark, folder)
             if entry.endswith(".parquet")]
    return {name: spark.read.parquet(table_path(folder, name)) for name in sorted(set(names) - set(known))}

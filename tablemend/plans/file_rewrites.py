"""The post phase on snapshots of many files, of which it leaves alone those without a changed row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.plans import steps
from tablemend.plans.runs import POST_TABLES
from tablemend.plans.snapshots import Tables, read_other_tables, read_tables
from tablemend.session import new_scratch_path
from tablemend.sources.files import FILE, with_files, write_with_copies
from tablemend.sources.snapshot import table_path

CHANGED = "_changed"


def marked_post_phase(tables: Tables) -> Tables:
    """The post phase, with the rows that it changed marked in the column ``CHANGED``."""
    marks = []
    for step in steps.POST_STEPS:
        tables = step.run(tables, mark=CHANGED)
        marks.append(step.table)
    return {name: table if name in marks else table.withColumn(CHANGED, F.lit(False))
            for name, table in tables.items()}


def rewrite_touched_files(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Run the post phase and publish a snapshot in which only files with a changed row are new.

    All other files are copied as they are, and appended rows go to files of their own. Returns
    ``(table_name, file, rows, changed_rows, rewritten)`` for every file that holds a row, by its name.
    Each table's files have to lie in one folder. A second run on the result rewrites nothing.
    """
    target = target or new_scratch_path(spark, "rewritten")
    names = [*read_tables(spark, folder, POST_TABLES), *read_other_tables(spark, folder, POST_TABLES)]
    stored = {name: with_files(spark, table_path(folder, name)) for name in names}
    after = marked_post_phase({name: stored[name] for name in names if name in POST_TABLES})
    after |= {name: table.withColumn(CHANGED, F.lit(False)) for name, table in stored.items() if name not in after}
    files = reduce(DataFrame.unionByName, [
        table.where(F.col(FILE).isNotNull()).groupBy(F.lit(name).alias("table_name"), F.col(FILE).alias("file"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(CHANGED).alias("changed_rows"))
        for name, table in after.items()]).withColumn("rewritten", F.col("changed_rows") > 0).checkpoint()

    touched: dict[str, list[str]] = {name: [] for name in names}
    for row in files.where("rewritten").select("table_name", "file").collect():
        touched[row["table_name"]].append(row["file"])
    # The condition on the file reaches the scan, which then opens the touched files only.
    rows = {name: table.where(F.col(FILE).isNull() | F.col(FILE).isin(touched[name])).drop(FILE, CHANGED)
            for name, table in after.items()}
    write_with_copies(spark, rows, files.where("NOT rewritten"), target)
    return files.withColumn("file", F.substring_index("file", "/", -1))

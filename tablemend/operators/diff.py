"""Change lists between two versions of a snapshot.

A change list has one row per changed cell, inserted column value, deleted row or
dropped table, with every value as text:
``(table_name, row_key, column_name, change, old_value, new_value, rows)``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from tablemend.operators.literals import literal_rows

CHANGE_SCHEMA = StructType([
    StructField("table_name", StringType()), StructField("row_key", StringType()),
    StructField("column_name", StringType()), StructField("change", StringType()),
    StructField("old_value", StringType()), StructField("new_value", StringType()),
    StructField("rows", LongType()),
])


@dataclass(frozen=True)
class RowIdentity:
    """How rows of a table are matched between versions.

    ``key`` names the id column (rows equal in it are copies when ``repeats``);
    ``insert_key`` names the column that identifies an inserted row. With no
    ``key`` the table is compared as a bag of whole rows.
    """
    key: str | None = "id"
    insert_key: str | None = None
    repeats: bool = False


def as_text(c: Column) -> Column:
    return c.cast("string")


# The change entries are written as SQL text: the whole projection is parsed in
# the JVM at once instead of being assembled expression by expression.

def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _s(text: str | None) -> str:
    if text is None:
        return "NULL"
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _entry_sql(column: str | None, change: str, old: str, new: str, rows: str) -> str:
    return (f"named_struct('column_name', CAST({_s(column)} AS STRING), 'change', {_s(change)}, "
            f"'old_value', CAST({old} AS STRING), 'new_value', CAST({new} AS STRING), "
            f"'rows', CAST({rows} AS BIGINT))")


def _entries_sql(entries: list[str]) -> str:
    return f"inline(filter(array({', '.join(entries)}), e -> e IS NOT NULL))"


OUTPUT = ["table_name", "row_key", "column_name", "change", "old_value", "new_value", "rows"]


def _hash_sql(names: list[str]) -> str:
    nulls = ", ".join(f"isnull({_q(c)})" for c in names) or "false"
    return f"xxhash64(array({nulls}){''.join(f', {_q(c)}' for c in names)})"


#: Parts that rows are dealt to by a hash of their key. A set of parts is a bitmap of 64 parts in a row, at
#: most a million rows, so that it can be sent to every task.
KEY_PARTS = 1 << 26


def _key_part(key: str) -> Column:
    return F.expr(f"pmod(xxhash64(CAST({_q(key)} AS STRING)), {KEY_PARTS}L)").alias("_part")


def _bitmap(parts: DataFrame) -> DataFrame:
    return (parts.groupBy(F.shiftright("_part", 6).alias("_word"))
            .agg(F.expr("bit_or(shiftleft(1L, CAST(_part & 63 AS INT)))").alias("_bits")))


def differing_parts(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """A bitmap of the parts in which two versions of a table don't hold the same rows.

    Only sums of 64-bit row hashes are shuffled. They are taken of each half, so that they can't overflow.
    """
    row = _hash_sql([c for c in before.columns if c in after.columns])

    def hashes(df: DataFrame, sign: str) -> DataFrame:
        return df.select(_key_part(key), F.expr(row).alias("_row")).selectExpr(
            "_part", f"{sign}(_row & 4294967295L) AS _low", f"{sign}shiftrightunsigned(_row, 32) AS _high")

    return _bitmap(hashes(before, "+").unionAll(hashes(after, "-")).groupBy("_part")
                   .agg(F.sum("_low").alias("_low"), F.sum("_high").alias("_high"))
                   .where("_low <> 0 OR _high <> 0"))


def key_parts(rows: DataFrame, key: str) -> DataFrame:
    """A bitmap of the parts that have a key of ``rows``."""
    return _bitmap(rows.select(_key_part(key)))


def in_parts(rows: DataFrame, key: str, bitmap: DataFrame, inside: bool = True) -> DataFrame:
    """The rows whose key is in a part of ``bitmap``, or all others; no row is shuffled."""
    found = F.expr("coalesce(shiftright(_bits, CAST(_part & 63 AS INT)) & 1L, 0L) = 1L")
    return (rows.select("*", _key_part(key)).withColumn("_word", F.shiftright("_part", 6))
            .join(F.broadcast(bitmap), "_word", "left").where(found if inside else ~found)
            .select(*[F.col(_q(c)) for c in rows.columns]))


def _keyed_changes(name: str, before: DataFrame, after: DataFrame, ident: RowIdentity) -> DataFrame:
    """Changes between rows with the same key; a row without key is matched by its values."""
    key = ident.key
    parts = differing_parts(before, after, key)
    before, after = in_parts(before, key, parts), in_parts(after, key, parts)
    cols = [c for c in before.columns if c != key]
    after_cols = [c for c in after.columns if c != key]
    values = _hash_sql([c for c in cols if c in after_cols])

    def side(df: DataFrame, prefix: str, names: list[str]) -> DataFrame:
        # The matched columns are never NULL, so that a plain join finds equal rows.
        keyed = df.selectExpr(f"coalesce(CAST({_q(key)} AS STRING), '') AS _key",
                              f"CASE WHEN {_q(key)} IS NULL THEN {values} ELSE 0 END AS _values",
                              f"{_q(key)} AS {_q(prefix + key)}", "1L AS _one",
                              *[f"{_q(c)} AS {_q(prefix + c)}" for c in names])
        if ident.repeats:
            return keyed.groupBy("_key", "_values").agg(
                F.sum("_one").alias(f"{prefix}_n"),
                *[F.any_value(f"`{prefix}{c}`").alias(prefix + c) for c in [key, *names]])
        return keyed.withColumnRenamed("_one", f"{prefix}_n")

    j = side(before, "b_", cols).join(side(after, "a_", after_cols), ["_key", "_values"], "full_outer")
    in_both = "b__n IS NOT NULL AND a__n IS NOT NULL"
    more = "coalesce(a__n, 0) - coalesce(b__n, 0)"
    entries = []
    for c in cols:
        if c in after_cols:
            old, new = _q("b_" + c), _q("a_" + c)
            entries.append(f"CASE WHEN {in_both} AND NOT ({old} <=> {new}) THEN "
                           f"{_entry_sql(c, 'update', old, new, '1')} END")
    for c in after_cols:
        entries.append(f"CASE WHEN {more} > 0 THEN "
                       f"{_entry_sql(c, 'insert', 'NULL', _q('a_' + c), more)} END")
    entries.append(f"CASE WHEN {more} < 0 THEN "
                   f"{_entry_sql(None, 'delete', 'NULL', 'NULL', f'-({more})')} END")
    inserted = _q("a_" + (ident.insert_key or key))
    row_key = (f"CASE WHEN b__n IS NULL THEN CAST({inserted} AS STRING) "
               f"ELSE CAST({_q('b_' + key)} AS STRING) END AS row_key")
    return (j.selectExpr(row_key, _entries_sql(entries))
            .selectExpr(f"{_s(name)} AS table_name", *OUTPUT[1:]))


def _bag_changes(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    cols = before.columns
    # Each side gets its own column names, so versions sharing lineage join cleanly.
    b = before.groupBy(*cols).agg(F.count(F.lit(1)).alias("_bn")).selectExpr(
        *[f"{_q(c)} AS {_q('b_' + c)}" for c in cols], "_bn")
    a = after.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_an")).selectExpr(
        *[f"{_q(c)} AS {_q('a_' + c)}" for c in cols], "_an")
    cond = " AND ".join(f"{_q('b_' + c)} <=> {_q('a_' + c)}" for c in cols)
    j = b.join(a, F.expr(cond), "full_outer").selectExpr(
        *[f"coalesce({_q('b_' + c)}, {_q('a_' + c)}) AS {_q(c)}" for c in cols],
        "coalesce(_an, 0) - coalesce(_bn, 0) AS _delta")
    row_key = ("concat_ws(',', " + ", ".join(f"coalesce(CAST({_q(c)} AS STRING), '')"
                                             for c in cols) + ") AS row_key")
    entries = [f"CASE WHEN _delta > 0 THEN {_entry_sql(c, 'insert', 'NULL', _q(c), '_delta')} END"
               for c in cols]
    entries.append(f"CASE WHEN _delta < 0 THEN "
                   f"{_entry_sql(None, 'delete', 'NULL', 'NULL', '-_delta')} END")
    return (j.where("_delta <> 0").selectExpr(row_key, _entries_sql(entries))
            .selectExpr(f"{_s(name)} AS table_name", *OUTPUT[1:]))


def change_list(spark: SparkSession, before: Mapping[str, DataFrame], after: Mapping[str, DataFrame],
                identities: Mapping[str, RowIdentity], changed: Iterable[str] | None = None) -> DataFrame:
    """The net changes that turn ``before`` into ``after``.

    Only tables in ``changed`` are compared (by default, those whose DataFrame is
    not the very same object in both versions); a table present only in ``before``
    is reported as dropped with its row count.
    """
    names = list(changed) if changed is not None else [
        n for n in after if n not in before or after[n] is not before[n]]
    parts = []
    for name in before:
        if name not in after:
            parts.append(before[name].agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), F.lit(None).cast("string").alias("row_key"),
                F.lit(None).cast("string").alias("column_name"), F.lit("drop").alias("change"),
                F.lit(None).cast("string").alias("old_value"),
                F.lit(None).cast("string").alias("new_value"), "rows"))
    for name in names:
        if name not in after:
            continue
        old = before.get(name)
        if old is None:
            old = literal_rows(spark, [], after[name].schema)
        ident = identities.get(name, RowIdentity(key=None))
        if ident.key is None:
            parts.append(_bag_changes(name, old, after[name]))
        else:
            parts.append(_keyed_changes(name, old, after[name], ident))
    if not parts:
        return literal_rows(spark, [], CHANGE_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def change_summary(spark: SparkSession, changes: DataFrame, tables: Iterable[str]) -> DataFrame:
    """Per table: rows inserted, rows deleted (repeats counted), rows updated, and whether dropped."""
    per_row = (changes.groupBy("table_name", "row_key", "change")
               .agg(F.max("rows").alias("rows")))
    agg = per_row.groupBy("table_name").agg(
        F.sum(F.when(F.col("change") == "insert", F.col("rows")).otherwise(0)).alias("inserted"),
        F.sum(F.when(F.col("change").isin("delete", "drop"), F.col("rows")).otherwise(0))
        .alias("deleted"),
        F.sum(F.when(F.col("change") == "update", 1).otherwise(0)).alias("updated"),
        F.max(F.col("change") == "drop").alias("dropped"))
    names = literal_rows(spark, [(t,) for t in tables], "table_name string")
    return names.join(agg, "table_name", "left").select(
        "table_name",
        F.coalesce("inserted", F.lit(0)).cast("long").alias("inserted"),
        F.coalesce("deleted", F.lit(0)).cast("long").alias("deleted"),
        F.coalesce("updated", F.lit(0)).cast("long").alias("updated"),
        F.coalesce("dropped", F.lit(False)).alias("dropped"))

"""Projections, existence tests, key resolution and the equi-joins the migration uses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def _cols(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def filter_rows(df: DataFrame, where: Column | None = None,
                columns: Sequence[str] | None = None) -> DataFrame:
    """Rows passing ``where`` (NULL counts as false), projected to ``columns``."""
    if where is not None:
        df = df.where(where)
    return df.select(*columns) if columns is not None else df


def has_rows(df: DataFrame, where: Column | None = None) -> Column:
    """A lazy boolean Column: whether any row of ``df`` passes ``where``."""
    return filter_rows(df, where).exists()


def resolve_ids(registry: DataFrame, keys: DataFrame, on: Sequence[str],
                value: str = "res_id") -> DataFrame:
    """Resolve each key row of ``keys`` to the single ``value`` its registry rows carry.

    Returns ``keys`` with ``value`` added. Exact repeats are fine; a key with no
    registry row, with only NULL values, or with more than one distinct value makes
    the value column raise when it is computed, naming the key.
    """
    on = _cols(on)
    wanted = keys.select(*on).distinct()
    stats = (registry.select(*on, value).join(wanted, on, "left_semi")
             .groupBy(*on)
             .agg(F.count(F.lit(1)).alias("_entries"),
                  F.count_distinct(value).alias("_targets"),
                  F.max(value).alias("_value")))
    label = F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in on])
    resolved = (F.when(F.col("_entries").isNull(),
                       F.raise_error(F.concat(F.lit("external identifier not found: "), label)))
                .when(F.col("_targets") != 1,
                      F.raise_error(F.concat(F.lit("external identifier is ambiguous or empty: "),
                                             label)))
                .otherwise(F.col("_value")))
    return (keys.join(stats, on, "left").withColumn(value, resolved)
            .drop("_entries", "_targets", "_value"))


def join_lookup(df: DataFrame, lookup: DataFrame, on, where: Column | None = None,
                columns: Sequence[str] | None = None) -> DataFrame:
    """Inner join to the lookup rows passing ``where``."""
    right = lookup.where(where) if where is not None else lookup
    return filter_rows(df.join(right, on, "inner"), None, columns)


def join_owners(records: DataFrame, registry: DataFrame, owners: DataFrame,
                record_on: tuple[str, str], owner_on: tuple[str, str],
                kind: Column | None = None, owner_where: Column | None = None) -> DataFrame:
    """Three-way inner join record -> registry -> owner.

    ``record_on`` pairs a record column with a registry column, ``owner_on`` a
    registry column with an owner column. ``kind`` filters the registry (the
    polymorphic discriminator) and ``owner_where`` the owners; both are applied
    before joining so that the filtered sides are what gets shuffled.
    """
    reg = registry.where(kind) if kind is not None else registry
    own = owners.where(owner_where) if owner_where is not None else owners
    rec_col, reg_col = record_on
    link_col, own_col = owner_on
    joined = records.join(reg, records[rec_col] == reg[reg_col], "inner")
    return joined.join(own, joined[link_col] == own[own_col], "inner")


def keep_matching(df: DataFrame, keys: DataFrame, on) -> DataFrame:
    """Semi-join: rows of ``df`` whose key occurs in ``keys``; repeats in ``keys`` never repeat rows."""
    return df.join(keys, on, "left_semi")


def missing_keys(candidates: DataFrame, existing: DataFrame, on) -> DataFrame:
    """Anti-join: candidates whose key is absent from ``existing``."""
    return candidates.join(existing, on, "left_anti")

"""Deduplication, latest-row-per-key selection and upserts by natural key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_duplicates(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Each distinct row that occurs at least twice (NULL equal to NULL), with its count."""
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) > 1))


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (a list of sort keys).

    Planned as a hash aggregate of ``max(struct(order..., row))`` with map-side
    partial aggregation, so a hot key never gathers its rows in one task and no
    window sort is needed. Put NULL-handling into ``order`` (for example
    ``isnotnull(ts)`` before ``ts`` to rank NULL lowest).
    """
    cols = df.columns
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      F.struct(*[F.col(c) for c in cols]).alias("_row"))
    return df.groupBy(*key).agg(F.max(packed).alias("_best")).select("_best._row.*")


def upsert_by_key(base: DataFrame, batch: DataFrame, key: Sequence[str],
                  order: Sequence[Column]) -> DataFrame:
    """Merge ``batch`` into ``base``: a key in the batch takes the batch's latest row,
    other keys keep the base's latest row."""
    newest = latest_per_key(batch, key, order)
    kept = latest_per_key(base, key, order).join(newest.select(*key), list(key), "left_anti")
    return newest.unionByName(kept)

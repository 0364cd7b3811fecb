"""Checks of group implications (res_groups_implied_rel)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.operators.graph import transitive_closure
from tablemend.operators.merge import exact_duplicates
from tablemend.plans.snapshots import read_table_of


def _links(spark: SparkSession, folder: str) -> DataFrame:
    return read_table_of(spark, folder, "res_groups_implied_rel")


def implied_groups_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Every (gid, hid) joined by a chain of implications, with the shortest chain length."""
    return (transitive_closure(_links(spark, folder), "gid", "hid")
            .select("gid", "hid", F.col("hops").cast("int").alias("hops")))


def group_link_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Groups that imply themselves, with the length of the shortest such chain."""
    closure = transitive_closure(_links(spark, folder), "gid", "hid")
    return closure.where(F.col("gid") == F.col("hid")).select(
        F.col("gid").alias("group_id"), F.col("hops").cast("int").alias("cycle_length"))


def group_implication_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per group: groups implied directly, implied in total, and groups that imply it."""
    links = _links(spark, folder).select("gid", "hid").distinct()
    closure = transitive_closure(links, "gid", "hid").where(F.col("gid") != F.col("hid"))
    groups = (links.select(F.col("gid").alias("group_id"))
              .unionByName(links.select(F.col("hid").alias("group_id"))).distinct())
    direct = links.groupBy(F.col("gid").alias("group_id")).agg(F.count(F.lit(1)).alias("direct"))
    total = closure.groupBy(F.col("gid").alias("group_id")).agg(F.count(F.lit(1)).alias("total"))
    implied_by = closure.groupBy(F.col("hid").alias("group_id")).agg(
        F.count(F.lit(1)).alias("implied_by"))
    out = groups.join(direct, "group_id", "left").join(total, "group_id", "left") \
        .join(implied_by, "group_id", "left")
    return out.select("group_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                    for c in ("direct", "total", "implied_by")])


def duplicate_group_links(spark: SparkSession, folder: str) -> DataFrame:
    """Implication pairs stored more than once."""
    return exact_duplicates(_links(spark, folder).select("gid", "hid"), "copies")

"""Row-change operators against DuckDB's UPDATE, DELETE and INSERT on generated tables.

Tables are generated with NULLs and repeated keys; each operator must give the
same bag of rows as the SQL statement it stands for.
"""

from __future__ import annotations

import duckdb
import pytest
from helpers import bag
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablemend.operators.changes import (append_links, assign_ids, delete_where, insert_missing,
                                         normalize_column, number_rows, remap_values, set_column,
                                         update_by_key, update_from_lookup, update_matching)
from tablemend.operators.diff import RowIdentity, change_list, differing_parts, in_parts
from tablemend.operators.lookups import keep_matching, missing_keys, resolve_ids
from tablemend.plans.roll_back import roll_back_table

SCHEMA = "id bigint, k string, v string"
values = st.one_of(st.none(), st.sampled_from(["a", "b", "sided", "Sided", " a", ""]))
rows_strategy = st.lists(st.tuples(st.integers(1, 6), values, values), max_size=12)
SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def duck_apply(rows, statements: list[str]):
    con = duckdb.connect()
    con.execute("CREATE TABLE t (id BIGINT, k VARCHAR, v VARCHAR)")
    if rows:
        con.executemany("INSERT INTO t VALUES (?, ?, ?)", rows)
    for s in statements:
        con.execute(s)
    return con.execute("SELECT * FROM t").fetchall()


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@SETTINGS
@given(rows=rows_strategy)
def test_delete_keeps_rows_whose_predicate_is_null(spark, rows):
    got = delete_where(frame(spark, rows), F.col("k").isin("a", "b")).collect()
    assert bag(got) == bag(duck_apply(rows, ["DELETE FROM t WHERE k IN ('a', 'b')"]))


@SETTINGS
@given(rows=rows_strategy)
def test_normalize_skips_nulls(spark, rows):
    got = normalize_column(frame(spark, rows), "v", "sided").collect()
    assert bag(got) == bag(duck_apply(rows, ["UPDATE t SET v = 'sided' WHERE v <> 'sided'"]))


@SETTINGS
@given(rows=rows_strategy)
def test_set_column_overwrites_nulls(spark, rows):
    got = set_column(frame(spark, rows), "v", "hour").collect()
    assert bag(got) == bag(duck_apply(rows, ["UPDATE t SET v = 'hour'"]))


@SETTINGS
@given(rows=rows_strategy)
def test_remap_and_update_by_key(spark, rows):
    df = remap_values(frame(spark, rows), "k", {"a": "x", "b": "x"})
    df = update_by_key(df, {"id": 1}, {"v": "PCE"})
    expected = duck_apply(rows, ["UPDATE t SET k = 'x' WHERE k IN ('a', 'b')",
                                 "UPDATE t SET v = 'PCE' WHERE id = 1"])
    assert bag(df.collect()) == bag(expected)


@SETTINGS
@given(rows=rows_strategy, keys=st.lists(st.integers(1, 8), max_size=6))
def test_update_matching_never_repeats_rows(spark, rows, keys):
    key_df = spark.createDataFrame([(k,) for k in keys], "id bigint")
    got = update_matching(frame(spark, rows), key_df, "id", {"v": "<data/>"}).collect()
    in_list = ", ".join(str(k) for k in keys) or "NULL"
    expected = duck_apply(rows, [f"UPDATE t SET v = '<data/>' WHERE id IN ({in_list})"])
    assert bag(got) == bag(expected)
    composite = spark.createDataFrame([(k, "a") for k in keys] * 2, "id bigint, k string")
    got = update_matching(frame(spark, rows), composite, ["id", "k"], {"v": "z"}).collect()
    expected = duck_apply(rows, [f"UPDATE t SET v = 'z' WHERE k = 'a' AND id IN ({in_list})"])
    assert bag(got) == bag(expected)


@SETTINGS
@given(rows=rows_strategy, names=st.lists(st.sampled_from(["a", "b", "c", None]), max_size=5))
def test_insert_missing_adds_absent_keys_once(spark, rows, names):
    cands = spark.createDataFrame([(n, "new", i) for i, n in enumerate(names)],
                                  "k string, v string, _pos int")
    out = insert_missing(frame(spark, rows), cands, "k", id_col="id", order=["_pos"]).collect()
    present = {r[1] for r in rows}
    added = [r for r in out if r["v"] == "new" and r["id"] > max([r[0] for r in rows] or [0])]
    # one candidate per key (NULL keys group together) and NULL never matches a row
    expected = {n for n in names if n is None or n not in present}
    assert sorted(map(str, (r["k"] for r in added))) == sorted(map(str, expected))
    assert len(out) == len(rows) + len(added)
    ids = [r["id"] for r in added]
    assert len(set(ids)) == len(ids)


def test_number_rows_is_dense_and_ordered_across_partitions(spark):
    df = spark.range(0, 5000, 1, 7).select((F.col("id") * 3).alias("key")).repartition(5)
    out = number_rows(df, ["key"], F.lit(100), "n").collect()
    pairs = sorted((r["key"], r["n"]) for r in out)
    assert [n for _, n in pairs] == list(range(101, 5101))
    few = assign_ids(spark.createDataFrame([(5,), (2,)], "key bigint"),
                     spark.createDataFrame([(7,)], "id bigint"), "id", ["key"])
    assert sorted((r["key"], r["id"]) for r in few.collect()) == [(2, 8), (5, 9)]


def test_update_from_lookup_assigns_nulls_and_rejects_conflicts(spark):
    df = spark.createDataFrame([(1, "x"), (2, "y"), (3, "z")], "id bigint, v string")
    lookup = spark.createDataFrame([(1, None), (2, "b"), (2, "b")], "id bigint, w string")
    got = sorted(tuple(r) for r in update_from_lookup(df, lookup, "id", {"v": "w"}).collect())
    assert got == [(1, None), (2, "b"), (3, "z")]
    bad = spark.createDataFrame([(2, "b"), (2, "c")], "id bigint, w string")
    with pytest.raises(Exception, match="conflicting"):
        update_from_lookup(df, bad, "id", {"v": "w"}).collect()


def test_append_links_guarded_and_unguarded(spark):
    links = spark.createDataFrame([(1, 2), (1, 2)], "gid bigint, hid bigint")
    pairs = spark.createDataFrame([(1, 2), (3, 4), (3, 4)], "gid bigint, hid bigint")
    assert len(append_links(links, pairs).collect()) == 5
    assert sorted(tuple(r) for r in append_links(links, pairs, skip_existing=True).collect()) == [
        (1, 2), (1, 2), (3, 4)]


def test_semi_and_anti_joins_do_not_repeat_rows(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "id bigint, v string")
    keys = spark.createDataFrame([(1,), (1,), (None,)], "id bigint")
    assert sorted(r["v"] for r in keep_matching(df, keys, "id").collect()) == ["a"]
    assert sorted(r["v"] for r in missing_keys(df, keys, "id").collect()) == ["b", "c"]


def test_resolve_ids_accepts_repeats_and_rejects_missing(spark):
    reg = spark.createDataFrame([("m", "g", 5), ("m", "g", 5), ("m", "h", None)],
                                "module string, name string, res_id bigint")
    keys = spark.createDataFrame([("m", "g")], "module string, name string")
    assert resolve_ids(reg, keys, ["module", "name"]).first()["res_id"] == 5
    for name in ("h", "absent"):
        keys = spark.createDataFrame([("m", name)], "module string, name string")
        with pytest.raises(Exception, match=name):
            resolve_ids(reg, keys, ["module", "name"]).collect()


def test_change_list_of_a_bag_table(spark):
    before = {"links": spark.createDataFrame([(1, 2), (1, 2), (5, 6)], "gid bigint, hid bigint")}
    after = {"links": spark.createDataFrame([(1, 2), (7, 8)], "gid bigint, hid bigint")}
    rows = sorted(tuple(r) for r in change_list(spark, before, after, {}).collect())
    assert rows == [("links", "1,2", None, "delete", None, None, 1),
                    ("links", "5,6", None, "delete", None, None, 1),
                    ("links", "7,8", "gid", "insert", None, "7", 1),
                    ("links", "7,8", "hid", "insert", None, "8", 1)]
    ident = {"links": RowIdentity(key="gid")}
    keyed = sorted(tuple(r) for r in change_list(spark, {"links": before["links"].limit(1)},
                                                 after, ident).collect())
    assert ("links", "7", "hid", "insert", None, "8", 1) in keyed


def test_diff_counts_copies_and_matches_rows_without_key(spark):
    schema = "id bigint, v string, w bigint"
    before = {"t": spark.createDataFrame(
        [(1, "a", 1), (2, None, 2), (2, None, 2), (3, "c", 3), (5, "e", 5), (5, "e", 5), (None, "n", 6),
         (None, "m", 7)], schema)}
    after = {"t": spark.createDataFrame(
        [(1, "a", 1), (3, None, 3), (4, "d", 4), (5, "e", 5), (None, "n", 6)], schema)}
    found = change_list(spark, before, after, {"t": RowIdentity(key="id", repeats=True)}).collect()
    assert {tuple(r) for r in found} == {
        ("t", "2", None, "delete", None, None, 2), ("t", "3", "v", "update", "c", None, 1),
        ("t", "4", "v", "insert", None, "d", 1), ("t", "4", "w", "insert", None, "4", 1),
        ("t", "5", None, "delete", None, None, 1), ("t", None, None, "delete", None, None, 1)}
    assert len(found) == 6


def test_number_rows_keeps_every_row_of_many_partitions(spark, scratch):
    wide = F.repeat(F.sha2(F.col("id").cast("string"), 256), 8)
    spark.range(400_000).select(F.hash("id").alias("key"), "id", wide.alias("pad")).write.parquet(f"{scratch}/wide")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        out = number_rows(spark.read.parquet(f"{scratch}/wide"), ["key", "id"], F.lit(100), "n")
        found = out.agg(F.count("*"), F.countDistinct("id"), F.countDistinct("n"), F.min("n"), F.max("n")).first()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert tuple(found) == (400_000, 400_000, 400_000, 101, 400_100)


def test_only_differing_rows_are_compared(spark):
    kept = [(i, "k", f"v{i}") for i in range(1000)]
    before = frame(spark, [*kept, (2000, "k", "old"), (2001, "k", "gone"), (None, "k", "twice")])
    after = frame(spark, [*kept, (2000, "k", "new"), (None, "k", "twice"), (None, "k", "twice")])
    parts = differing_parts(before, after, "id")
    near = in_parts(before, "id", parts)
    assert bag(near.collect()) == bag([(2000, "k", "old"), (2001, "k", "gone"), (None, "k", "twice")])
    assert bag(in_parts(before, "id", parts, inside=False).collect()) == bag(kept)
    changes = change_list(spark, {"t": before}, {"t": after}, {"t": RowIdentity(key="id", repeats=True)})
    assert bag(changes.select("row_key", "column_name", "change", "new_value", "rows").collect()) == bag([
        ("2000", "v", "update", "new", 1), ("2001", None, "delete", None, 1),
        (None, "k", "insert", "k", 1), (None, "v", "insert", "twice", 1)])


def test_roll_back_leaves_other_rows_in_place(spark):
    def version(text: str, extra: int):
        ids = spark.range(0, 1000, 1, 1).union(spark.range(extra, extra + 1, 1, 1))
        return ids.selectExpr("id", f"CASE WHEN id IN (5, 6) THEN '{text}' ELSE 'same' END AS v")

    present = version("new", 3000).selectExpr("id", "CASE WHEN id = 6 THEN 'user' ELSE v END AS v")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = [tuple(r) for r in roll_back_table(version("old", 2000), version("new", 3000), present).collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    others = [(i, "same") for i in range(1000) if i not in (5, 6)]
    assert rows[:998] == others
    assert sorted(rows[998:]) == [(5, "old"), (6, "user"), (2000, "same")]


def plan_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()

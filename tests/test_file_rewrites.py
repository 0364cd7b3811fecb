"""Snapshots of many files: only those with a changed row are written anew."""

from __future__ import annotations

from pathlib import Path

import pytest
from fixtures import base_tables, write_snapshot_folder
from helpers import bag
from pyspark.sql import functions as F

from tablemend.plans import file_rewrites, steps
from tablemend.plans.snapshots import read_tables
from tablemend.sources.files import FILE, with_files


@pytest.fixture()
def many_files(spark, scratch):
    """A hand-built snapshot whose units, of which one is renamed, lie in twelve files."""
    tables = base_tables()
    tables["uom_uom"] = [dict(id=i, name=f"Unit {i}", factor=1.0, rounding=0.01) for i in range(1, 121)]
    tables["res_users"] = []
    folder = write_snapshot_folder(spark, f"{scratch}/once", tables)
    for name, table in read_tables(spark, folder).items():
        table.repartitionByRange(12 if name == "uom_uom" else 1, table.columns[0]).write.parquet(
            f"{scratch}/input/{name}.parquet")
    spark.range(7).coalesce(1).write.parquet(f"{scratch}/input/res_partner.parquet")
    return f"{scratch}/input"


def _parts(folder, name):
    return {p.name: p.read_bytes() for p in Path(folder, f"{name}.parquet").glob("*.parquet")}


def test_renaming_one_unit_rewrites_one_file(spark, many_files, scratch):
    report = file_rewrites.rewrite_touched_files(spark, many_files, f"{scratch}/out")
    units = report.where("table_name = 'uom_uom'")
    assert units.count() == 12 and [tuple(r)[2:] for r in units.where("rewritten").collect()] == [(10, 1, True)]
    before, after = _parts(many_files, "uom_uom"), _parts(f"{scratch}/out", "uom_uom")
    kept = set(before) & set(after)
    assert len(kept) == 11 and all(before[name] == after[name] for name in kept)
    assert _parts(many_files, "res_partner").items() <= _parts(f"{scratch}/out", "res_partner").items()

    expected, found = steps.post_migration(read_tables(spark, many_files)), read_tables(spark, f"{scratch}/out")
    assert found.keys() == expected.keys()
    for name in found:
        assert bag(found[name].collect()) == bag(expected[name].collect()), name
    again = file_rewrites.rewrite_touched_files(spark, f"{scratch}/out", f"{scratch}/again")
    assert again.where("rewritten").isEmpty()


def test_rewriting_opens_the_touched_files_only(spark, many_files):
    units = with_files(spark, f"{many_files}/uom_uom.parquet")
    file = units.where("id = 1").first()[FILE]
    picked = units.where(F.col(FILE).isNull() | F.col(FILE).isin([file]))
    plan = picked._jdf.queryExecution().executedPlan()
    assert picked.count() == 10
    picked.collect()
    scan = plan
    while scan.children().size():
        scan = scan.children().apply(0)
    scan.executeColumnar() if scan.supportsColumnar() else scan.execute()
    assert scan.metrics().apply("numFiles").value() == 1

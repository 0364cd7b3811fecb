"""Properties every migration run must have, whatever the data and its partitioning."""

from __future__ import annotations

import pytest
from helpers import bag

from tablemend.plans import runs, steps
from tablemend.plans.snapshots import read_tables


@pytest.fixture(scope="module")
def tables(spark, odd):
    return read_tables(spark, odd, runs.ALL_TABLES)


def test_results_do_not_depend_on_partitioning(tables):
    plain = steps.migrate(tables)
    for parts in (1, 7):
        shuffled = steps.migrate({n: df.repartition(parts) for n, df in tables.items()})
        assert set(shuffled) == set(plain)
        for name in plain:
            assert bag(shuffled[name].collect()) == bag(plain[name].collect()), name


@pytest.mark.parametrize("step", [s for s in steps.STEPS if s.kind == "update"],
                         ids=lambda s: s.name)
def test_updates_keep_rows_and_schema(tables, step):
    after = step.run(tables)[step.table]
    before = tables[step.table]
    assert after.schema == before.schema
    assert after.count() == before.count()


def test_post_phase_rerun_only_appends_links_again(spark, odd, tmp_path):
    first = str(tmp_path / "first")
    runs.post_migration_changes(spark, odd, target=first).collect()
    # the first run wrote only the changed tables; complete the snapshot for the rerun
    once = read_tables(spark, odd, runs.POST_TABLES)
    from tablemend.sources.sinks import read_published
    once.update(read_published(spark, first))
    again = steps.post_migration(once)
    changes = runs.change_list(spark, once, again, runs.IDENTITIES,
                               runs.changed_tables(once, again)).collect()
    assert {(r["table_name"], r["change"]) for r in changes} == {
        ("res_groups_implied_rel", "insert")}
    assert len(changes) == 4


PLAN_FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                  "BroadcastNestedLoopJoin"]


def _plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_migration_plans_stay_in_the_jvm(tables):
    out = steps.migrate(tables)
    for name, df in out.items():
        text = _plan_text(df)
        for node in PLAN_FORBIDDEN:
            assert node not in text, (name, node)

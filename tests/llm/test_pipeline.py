"""Each stage of the pipeline on small tables with odd rows."""

from __future__ import annotations

import pytest
from tablemend.llm.jaccard_join import jaccard_components

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(topic, count=80):
    """Made-up text of distinct words."""
    return " ".join(f"{topic}{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(count))


def test_tables_kept_while_near_copies_are_sought_take_one_python_step_each(spark, monkeypatch):
    rows = [(i, f"{prose('wood')} {prose(f'own{i}', 3)}") for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    plans, checkpoint = [], type(docs).checkpoint

    def noted(table, *args, **kwargs):
        plans.append(table._jdf.queryExecution().executedPlan().toString())
        return checkpoint(table, *args, **kwargs)

    monkeypatch.setattr(type(docs), "checkpoint", noted)
    found = jaccard_components(docs, region_shingles=100)
    assert {r.component_id for r in found.collect()} == {0}
    assert any("InArrow" in plan for plan in plans)
    for plan in plans:
        steps = 0
        for line in plan.splitlines():
            steps = 0 if "Exchange" in line or "+- :" in line or ":- " in line else steps + ("InArrow" in line)
            assert steps < 2, plan

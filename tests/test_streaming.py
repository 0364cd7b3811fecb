"""Streaming jobs fed file by file, stopped and restarted, end with the batch result."""

from __future__ import annotations

import shutil
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
from helpers import bag

from tablemend.plans import repairs
from tablemend.sources.snapshot import table_path
from tablemend.streaming.registry import (StreamPaths, streaming_daily_registry_updates,
                                          streaming_dedupe_registry, streaming_registry_counts)
from tablemend.streaming.views import streaming_view_blanking


def _split(source: str, target: str, name: str, parts: int) -> list[Path]:
    """Write ``name`` as ``parts`` files (in file order) into a folder table; keep them aside."""
    table = pq.read_table(table_path(source, name))
    staged = Path(target) / "staged" / name
    staged.mkdir(parents=True)
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = staged / f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return files


def _stream_folder(scratch: str, source: str, name: str, parts: int, extra=()):
    folder = Path(scratch) / "snapshot"
    (folder / f"{name}.parquet").mkdir(parents=True)
    for other in extra:
        shutil.copy(table_path(source, other), folder / f"{other}.parquet")
    return str(folder), _split(source, scratch, name, parts)


def _release(folder: str, name: str, files):
    for f in files:
        shutil.copy(f, Path(folder) / f"{name}.parquet" / f.name)


def test_registry_counts_survive_a_restart(spark, sf001, scratch):
    folder, files = _stream_folder(scratch, sf001, "ir_model_data", 5)
    paths = StreamPaths(f"{scratch}/ckpt", f"{scratch}/out")
    _release(folder, "ir_model_data", files[:2])
    streaming_registry_counts(spark, folder, paths).collect()
    _release(folder, "ir_model_data", files[2:])
    got = streaming_registry_counts(spark, folder, paths).collect()
    rows = pq.read_table(table_path(sf001, "ir_model_data")).to_pylist()
    expected = Counter((r["module"], r["model"]) for r in rows)
    assert {(r["module"], r["model"]): r["records"] for r in got} == dict(expected)


def test_daily_updates_count_late_rows(spark, sf001, scratch):
    folder, files = _stream_folder(scratch, sf001, "ir_model_data", 4)
    paths = StreamPaths(f"{scratch}/ckpt", f"{scratch}/out")
    _release(folder, "ir_model_data", files[:3])
    streaming_daily_registry_updates(spark, folder, paths).collect()
    _release(folder, "ir_model_data", files[3:])
    got = {r["day"]: r["updates"] for r in streaming_daily_registry_updates(spark, folder, paths)
           .collect()}
    rows = pq.read_table(table_path(sf001, "ir_model_data")).to_pylist()
    expected = Counter(r["date_update"].date() for r in rows if r["date_update"] is not None)
    assert got == dict(expected)


def test_dedupe_keeps_each_row_once_across_restarts(spark, sf001, scratch):
    folder, files = _stream_folder(scratch, sf001, "ir_model_data", 3)
    paths = StreamPaths(f"{scratch}/ckpt", f"{scratch}/out")
    _release(folder, "ir_model_data", files[:1])
    streaming_dedupe_registry(spark, folder, paths).collect()
    _release(folder, "ir_model_data", files[1:])
    got = streaming_dedupe_registry(spark, folder, paths).collect()
    rows = pq.read_table(table_path(sf001, "ir_model_data")).to_pylist()
    distinct = {tuple(r.values()) for r in rows}
    assert bag(got) == bag(distinct)


def test_view_blanking_stream_equals_batch(spark, sf001, scratch):
    folder, files = _stream_folder(scratch, sf001, "ir_ui_view", 3,
                                   extra=["ir_model_data", "ir_module_module"])
    paths = StreamPaths(f"{scratch}/ckpt", f"{scratch}/out")
    _release(folder, "ir_ui_view", files[:2])
    streaming_view_blanking(spark, folder, paths).collect()
    _release(folder, "ir_ui_view", files[2:])
    streamed = streaming_view_blanking(spark, folder, paths).collect()
    batch = repairs.blank_unported_views(spark, sf001).collect()
    assert bag(streamed) == bag(batch)

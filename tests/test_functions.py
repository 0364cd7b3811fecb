"""JSON, XML and text helpers, and the jobs built on them, against plain Python versions."""

from __future__ import annotations

import json
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq
import pytest
import regex
from pyspark.sql import functions as F

from tablemend.functions.json import inspect_json_text, json_scalar
from tablemend.plans import defaults
from tablemend.sources.snapshot import table_path


@pytest.mark.parametrize("text, expected", [
    (None, (False, "missing", None)),
    ("", (False, "invalid", None)),
    ("   ", (False, "invalid", None)),
    ("  true ", (True, "boolean", "true")),
    ('"Échéance"', (True, "string", '"Échéance"')),
    ("days", (False, "invalid", None)),
    ("'months'", (False, "invalid", None)),
    ("True", (False, "invalid", None)),
    ("NaN", (False, "invalid", None)),
    ('{"a": 1', (False, "invalid", None)),
    ("[1,2]", (True, "array", "[1, 2]")),
    ('{"b":1,"a":[true,null]}', (True, "object", '{"b": 1, "a": [true, null]}')),
    ("null", (True, "null", "null")),
    ("12", (True, "number", "12")),
    ("1 2", (False, "invalid", None)),
    ("1e400", (True, "number", "1e400")),
    ("9" * 5000, (True, "number", "9" * 5000)),
    ("0.12345678901234567890123", (True, "number", "0.12345678901234567890123")),
    ('["\\ud800","é","a,b: \\"c"]', (True, "array", '["\\ud800", "é", "a,b: \\"c"]')),
])
def test_inspect_json_text(text, expected):
    assert inspect_json_text(text) == expected


def test_json_scalar_matches_python_encoding(spark):
    values = ["days", "Échéance \"q\"", "tab\there"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(json_scalar(df.v)).collect()]
    assert got == [json.dumps(v, ensure_ascii=False) for v in values]
    flags = spark.range(1).select(json_scalar(F.lit(True)), json_scalar(F.lit(False))).first()
    assert tuple(flags) == ("true", "false")


def _read(folder, name):
    return pq.read_table(table_path(folder, name)).to_pylist()


def python_json(value):
    """An independent statement of the JSON checks with the standard library."""
    if value is None:
        return False, "missing", None
    text = value.strip()
    try:
        parsed = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return False, "invalid", None
    kind = {bool: "boolean", int: "number", float: "number", str: "string", list: "array",
            dict: "object", type(None): "null"}[type(parsed)]
    return True, kind, json.dumps(parsed, ensure_ascii=False)


def test_logins_collide_letter_by_letter(spark, scratch):
    from tablemend.plans import erp, profiles
    names = [f.name for f in erp.SCHEMAS["res_users"]]
    logins = ["İda", "ida", "ΟΔΟΣ", "οδοσ", "other"]
    rows = [tuple({"id": i, "login": login}.get(n) for n in names) for i, login in enumerate(logins)]
    spark.createDataFrame(rows, erp.SCHEMAS["res_users"]).write.parquet(table_path(scratch, "res_users"))
    assert {tuple(r["ids"]) for r in profiles.duplicate_user_logins(spark, scratch).collect()} == {(0, 1), (2, 3)}


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_default_json_jobs_match_python(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    rows = _read(folder, "ir_default")
    expected = {r["id"]: python_json(r["json_value"]) for r in rows}
    got = {r["id"]: (r["valid"], r["canonical"])
           for r in defaults.encode_default_json(spark, folder).collect()}
    assert got == {k: (v[0], v[2]) for k, v in expected.items()}
    quarantine = {r["id"]: (r["valid"], r["reason"])
                  for r in defaults.invalid_default_json(spark, folder).collect()}
    assert quarantine == {r["id"]: (expected[r["id"]][0],
                                    None if expected[r["id"]][0] else
                                    ("missing" if r["json_value"] is None else "not_json"))
                          for r in rows}
    kinds = {}
    for r in rows:
        key = (r["field_id"], expected[r["id"]][1])
        kinds[key] = kinds.get(key, 0) + 1
    got_kinds = {(r["field_id"], r["kind"]): r["defaults"]
                 for r in defaults.default_value_types(spark, folder).collect()}
    assert got_kinds == kinds


def python_well_formed(text):
    if text is None or not text.strip():
        return False
    try:
        ET.fromstring(text.strip())
    except ET.ParseError:
        return False
    return True

"""Small literal tables built inside the JVM plan.

``spark.createDataFrame(list)`` ships the rows through a Python RDD, which costs
a Python worker per use and hides the table's size from the planner. A literal
array of structs is a local relation with known statistics instead, so joins
against it are planned as broadcasts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def sql_literal(value) -> str:
    """A Python scalar as SQL literal text."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return f"CAST('{value!r}' AS DOUBLE)"
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def literal_rows(spark: SparkSession, rows: Sequence[Sequence[object]],
                 schema: StructType | str) -> DataFrame:
    """A DataFrame of ``rows`` (tuples in schema order) with the given schema.

    The rows are written as one SQL expression, so building the table costs a
    single call into the JVM however many values it holds.
    """
    if isinstance(schema, str):
        from pyspark.sql.types import _parse_datatype_string
        schema = _parse_datatype_string(schema)
    fields = schema.fields
    if not rows:
        return spark.range(0).selectExpr(
            *[f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields])
    structs = ", ".join(
        "named_struct(" + ", ".join(
            f"'{f.name}', CAST({sql_literal(v)} AS {f.dataType.simpleString()})"
            for v, f in zip(row, fields)) + ")"
        for row in rows)
    return spark.range(1).selectExpr(f"inline(array({structs}))")

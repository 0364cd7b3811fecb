"""JSON text as stored in settings tables: encoding, strict lookups, validation and re-encoding."""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Mapping
from decimal import Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

# The UDFs below travel to the Python workers with their helpers, so executors
# need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def json_scalar(col: Column) -> Column:
    """Encode a string, boolean or number as JSON text, non-ASCII characters unescaped."""
    return F.coalesce(F.to_json(col.cast("variant")), F.lit("null"))


def json_literal(value) -> str:
    """The JSON text of a Python value, as the settings store keeps it."""
    return json.dumps(value, ensure_ascii=False)


def strict_lookup(col: Column, mapping: Mapping[str, str], what: str = "value") -> Column:
    """``mapping[col]``, raising (with the key in the message) for a key it lacks."""
    if not mapping:
        return F.raise_error(F.concat(F.lit(f"no {what} for "), F.coalesce(col, F.lit("NULL"))))
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return (F.when(F.coalesce(F.map_contains_key(m, col), F.lit(False)), m[col])
            .otherwise(F.raise_error(F.concat(F.lit(f"no {what} for "),
                                              F.coalesce(col, F.lit("NULL"))))))


class _NotJson(ValueError):
    pass


def _reject_constant(name: str):
    raise _NotJson(name)


def _kind(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, (int, float)):
        return "number"
    if isinstance(value, str):
        return "string"
    if isinstance(value, list):
        return "array"
    return "object"


_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*"|-?\d[\d.eE+-]*|[a-z]+|[^\s"]')


def _number(token: str) -> str:
    """A number's shortest usual form, or its own digits where that would change its value."""
    if token.lstrip("-").isdigit():
        return "0" if token == "-0" else token
    try:
        short = repr(float(token))
        return short if Decimal(short) == Decimal(token) else token
    except ArithmeticError:  # an exponent beyond all limits
        return token


def _respaced(token: str) -> str:
    if token in ",:":
        return token + " "
    if token[0] in "-0123456789":
        return _number(token)
    if token[0] != '"':
        return token
    text = json.dumps(json.loads(token), ensure_ascii=False)
    # A lone surrogate can't be written as UTF-8, so it alone stays escaped.
    return re.sub("[\ud800-\udfff]", lambda m: f"\\u{ord(m[0]):04x}", text)


def inspect_json_text(text: str | None) -> tuple[bool, str, str | None]:
    """(valid, kind, canonical) of one stored value.

    Surrounding blanks are trimmed; the rest must be exactly one JSON value
    (RFC 8259: no NaN or Infinity, no single quotes, no trailing text). ``kind``
    is 'missing' for NULL, 'invalid' for anything else that is not JSON, and
    otherwise the JSON type. ``canonical`` writes a valid value with ', ' and
    ': ' separators, keys in input order, non-ASCII text unescaped and numbers
    of any size in their own digits.
    """
    if text is None:
        return False, "missing", None
    stripped = text.strip()
    try:
        # Numbers are checked but not converted, which would limit their size.
        value = json.loads(stripped, parse_constant=_reject_constant, parse_int=lambda _: 0,
                           parse_float=lambda _: 0)
    except (ValueError, RecursionError):
        return False, "invalid", None
    return True, _kind(value), "".join(map(_respaced, _TOKEN.findall(stripped)))


JSON_INFO = StructType([StructField("valid", BooleanType()), StructField("kind", StringType()),
                        StructField("canonical", StringType())])


@F.pandas_udf(JSON_INFO)
def json_info(texts: pd.Series) -> pd.DataFrame:
    """Arrow-batched :func:`inspect_json_text` over a string column."""
    rows = [inspect_json_text(None if t is None or (isinstance(t, float) and pd.isna(t)) else t)
            for t in texts]
    return pd.DataFrame(rows, columns=["valid", "kind", "canonical"])

"""Row changes as rewrites: insert, delete and update with SQL semantics.

Every operator returns the whole resulting table with the input's column order
and types. Assignments are simultaneous: the predicate and every new value are
computed from the old row in one projection. A predicate that is NULL counts as
false, as in SQL's ``WHERE``. Where ``mark`` names a column, the result also
carries a boolean column of that name telling which rows actually changed value
(NULL-aware), so a dry run can count changes without a second pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType



def _value(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def _cols(on) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _types(df: DataFrame) -> dict[str, object]:
    return {f.name: f.dataType for f in df.schema.fields}


def update_where(df: DataFrame, where: Column, assignments: Mapping[str, object],
                 mark: str | None = None) -> DataFrame:
    """``UPDATE df SET assignments WHERE where``."""
    types = _types(df)
    hit = F.coalesce(where, F.lit(False))
    new = {c: _value(v).cast(types[c]) for c, v in assignments.items()}
    out = {c: F.when(hit, v).otherwise(F.col(c)) for c, v in new.items()}
    if mark:
        differs = [~v.eqNullSafe(F.col(c)) for c, v in new.items()]
        any_diff = differs[0]
        for d in differs[1:]:
            any_diff = any_diff | d
        out[mark] = hit & any_diff
    return df.withColumns(out)


def remap_values(df: DataFrame, column: str, mapping: Mapping[object, object],
                 mark: str | None = None) -> DataFrame:
    """Replace each value found in ``mapping``; other values, NULL included, stay."""
    c = F.col(column)
    value = None
    for old, new in mapping.items():
        value = (F.when(c == old, F.lit(new)) if value is None
                 else value.when(c == old, F.lit(new)))
    return update_where(df, c.isin(list(mapping)), {column: value.otherwise(c)}, mark)


def normalize_column(df: DataFrame, column: str, value, mark: str | None = None) -> DataFrame:
    """Set ``column`` to ``value`` wherever it differs; NULL stays NULL (``<>`` is not true)."""
    return update_where(df, F.col(column) != _value(value), {column: value}, mark)


def update_by_key(df: DataFrame, key: Mapping[str, object], assignments: Mapping[str, object],
                  mark: str | None = None) -> DataFrame:
    """Update the rows whose key columns equal ``key``; no match changes nothing."""
    cond = None
    for c, v in key.items():
        term = F.col(c) == _value(v)
        cond = term if cond is None else cond & term
    return update_where(df, cond, assignments, mark)


def set_column(df: DataFrame, column: str, value, mark: str | None = None) -> DataFrame:
    """Set ``column`` on every row, NULLs included."""
    return update_where(df, F.lit(True), {column: value}, mark)


def delete_where(df: DataFrame, where: Column) -> DataFrame:
    """``DELETE FROM df WHERE where``: a row whose predicate is NULL is kept."""
    return df.where(~F.coalesce(where, F.lit(False)))


def update_matching(df: DataFrame, keys: DataFrame, on, assignments: Mapping[str, object],
                    mark: str | None = None) -> DataFrame:
    """Update rows whose key occurs in ``keys`` (``WHERE key IN (subquery)``).

    A single key column is planned as an existence join, which never repeats rows
    however often a key repeats in ``keys``. Composite keys use a left join to the
    distinct keys with a match marker.
    """
    on = _cols(on)
    if len(on) == 1:
        return update_where(df, F.col(on[0]).isin(keys.select(on[0])), assignments, mark)
    marked = keys.select(*on).distinct().withColumn("_matched", F.lit(True))
    joined = df.join(marked, on, "left")
    out = update_where(joined, F.col("_matched"), assignments, mark)
    return out.select(*df.columns, *([mark] if mark else []))


def update_from_lookup(df: DataFrame, lookup: DataFrame, on, columns: Mapping[str, str],
                       mark: str | None = None) -> DataFrame:
    """Set ``df[target] = lookup[source]`` for each row whose key has a lookup row.

    ``columns`` maps target columns of ``df`` to source columns of ``lookup``.
    A key with conflicting lookup values raises when the value is computed; a key
    with no lookup row leaves the row unchanged, and a NULL can be assigned.
    """
    on = _cols(on)
    sources = list(columns.values())
    agg = (lookup.groupBy(*on)
           .agg(F.count_distinct(F.struct(*[F.col(s) for s in sources])).alias("_versions"),
                *[F.first(s).alias(f"_new_{s}") for s in sources])
           .withColumn("_matched", F.lit(True)))
    joined = df.join(agg, on, "left")
    label = F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in on])
    guard = F.when(F.col("_versions") > 1,
                   F.raise_error(F.concat(F.lit("conflicting lookup values for key "), label)))
    assignments = {t: guard.otherwise(F.col(f"_new_{s}")) for t, s in columns.items()}
    out = update_where(joined, F.col("_matched"), assignments, mark)
    return out.select(*df.columns, *([mark] if mark else []))


def align(rows: DataFrame, schema: StructType, defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Project ``rows`` onto ``schema``: present columns cast, missing ones from ``defaults`` or NULL."""
    present = set(rows.columns)
    defaults = defaults or {}
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in defaults:
            cols.append(_value(defaults[f.name]).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return rows.select(*cols)


def number_rows(rows: DataFrame, order: Sequence[str], start: Column, column: str) -> DataFrame:
    """Add ``column`` = ``start`` + 1, 2, ... following ``order`` (which must be a key).

    Rows are range-partitioned and sorted on ``order``; each partition numbers its rows
    locally and adds the row counts of the partitions before it, so no single task sees
    all rows. The local numbers are checkpointed, because the counts only fit the
    partitions that they were taken from, and sampled ranges can differ in a second run.
    ``start`` is a scalar Column (for example a scalar subquery).
    """
    ordered = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_local", F.monotonically_increasing_id()
                           - F.shiftleft(F.col("_part").cast("long"), 33)).checkpoint())
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n"))
                            .alias("_offset"))
    return (ordered.join(F.broadcast(offsets), "_part")  # one row for each partition
            .withColumn(column, start + F.col("_offset") + F.col("_local") + F.lit(1))
            .drop("_part", "_local", "_offset"))


def next_id(df: DataFrame, id_col: str) -> Column:
    """Scalar Column: the largest ``id_col`` of ``df``, or 0 for an empty table."""
    return df.select(F.coalesce(F.max(id_col), F.lit(0)).cast("long")).scalar()


def assign_ids(new_rows: DataFrame, existing: DataFrame, id_col: str,
               order: Sequence[str]) -> DataFrame:
    """Give new rows ids above every id of ``existing``, numbered in ``order``."""
    return number_rows(new_rows.drop(id_col) if id_col in new_rows.columns else new_rows,
                       order, next_id(existing, id_col), id_col)


def _with_marks(base: DataFrame, added: DataFrame, mark: str | None) -> DataFrame:
    if not mark:
        return base.unionByName(added)
    return base.withColumn(mark, F.lit(False)).unionByName(added.withColumn(mark, F.lit(True)))


def insert_missing(df: DataFrame, rows: DataFrame, on, defaults: Mapping[str, object] | None = None,
                   id_col: str | None = None, order: Sequence[str] | None = None,
                   mark: str | None = None) -> DataFrame:
    """Append each candidate row whose key is absent from ``df``; present keys are left alone.

    One candidate is kept per key (the first in ``order`` when given). Columns the
    candidates lack come from ``defaults`` or are NULL; with ``id_col`` new rows
    get fresh ids above the existing ones, numbered in ``order``.
    """
    on = _cols(on)
    if order:
        first = Window.partitionBy(*on).orderBy(*order)
        rows = rows.withColumn("_pick", F.row_number().over(first)).where("_pick = 1").drop("_pick")
    else:
        rows = rows.dropDuplicates(on)
    # Only existing keys that are also candidates matter: a semi-join against the
    # candidate keys keeps the anti-join side as small as the candidate list.
    present = df.select(*on).join(rows.select(*on).distinct(), on, "left_semi")
    new = rows.join(present, on, "left_anti")
    if id_col:
        new = assign_ids(new, df, id_col, list(order or on))
    return _with_marks(df, align(new, df.schema, defaults), mark)


def append_links(links: DataFrame, pairs: DataFrame, skip_existing: bool = False,
                 mark: str | None = None) -> DataFrame:
    """Append link rows as a bag union; with ``skip_existing``, only pairs not yet stored."""
    new = align(pairs, links.schema)
    if skip_existing:
        new = new.distinct().join(links, links.columns, "left_anti")
    return _with_marks(links, new, mark)


def insert_from_select(df: DataFrame, source: DataFrame, where: Column | None,
                       assignments: Mapping[str, object], id_col: str | None = None,
                       order: Sequence[str] | None = None, mark: str | None = None) -> DataFrame:
    """``INSERT INTO df (...) SELECT assignments FROM source WHERE where``."""
    picked = source.where(where) if where is not None else source
    new = picked.select(*[_value(v).alias(c) for c, v in assignments.items()])
    if id_col:
        new = assign_ids(new, df, id_col, list(order or list(assignments)))
    return _with_marks(df, align(new, df.schema), mark)


def update_or_seed(defaults: DataFrame, fields: DataFrame, scope: Column,
                   values: Column, names: Sequence[str], match_on: str = "field_id",
                   id_col: str = "id", value_col: str = "json_value",
                   mark: str | None = None) -> DataFrame:
    """Update stored defaults of the fields in scope, or seed them when none exists.

    ``fields`` has ``id``, ``name`` (and whatever ``scope`` tests); ``values`` is a
    per-name value expression over the field's ``name`` column that raises for an
    unknown name. If any default points at a field in scope, every default of such
    a field gets its field's value and nothing is inserted; otherwise one default
    is appended per scope field whose name is in ``names``. With ``match_on="id"``
    the default's own id is compared with ``field_id``, reproducing a known
    mistake for comparison.
    """
    scoped = fields.where(scope).select(F.col("id").alias("_fid"), "name")
    in_scope = defaults.join(scoped, defaults["field_id"] == scoped["_fid"], "inner")
    key = "field_id" if match_on == "field_id" else id_col
    lookup = in_scope.select(F.col(key).alias("field_id"), values.alias("_value"))
    updated = update_from_lookup(defaults, lookup, "field_id", {value_col: "_value"}, mark)
    seeds = (scoped.where(F.col("name").isin(list(names)) & ~in_scope.exists())
             .select(F.col("_fid").alias("field_id"), values.alias(value_col)))
    # Seeds are bounded by the scope fields named in ``names``.
    seeds = assign_ids(seeds, defaults, id_col, ["field_id"])
    seeds = align(seeds, defaults.schema)
    if mark:
        seeds = seeds.withColumn(mark, F.lit(True))
    return updated.unionByName(seeds)

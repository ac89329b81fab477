"""Nesting child rows into their parents, for delivery as one document each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncelog.functions.codec import JSON_WRITE_OPTIONS
from oncelog.operators.placement import KEY, ROW


def value_columns(rows: DataFrame) -> list[Column]:
    """The columns under their names, with negative zero written as zero."""
    columns = []
    for field in rows.schema.fields:
        col = F.col(field.name)
        if field.dataType.typeName() in ("double", "float"):
            col = F.when(col == 0, F.lit(0.0).cast(field.dataType)).otherwise(col)
        columns.append(col.alias(field.name))
    return columns


def nest_rows(parents: DataFrame, children: DataFrame, key: str, parent_key: str, order: str, name: str) -> DataFrame:
    """``_key, _row``: every parent row with its children as the array ``name``.

    Children are ordered by ``order`` (nulls first), then by their JSON text,
    so their order in the input doesn't matter.  Children without a parent are
    left out; a parent without children has an empty array.
    """
    child = F.struct(*value_columns(children))
    nested = children.groupBy(F.col(parent_key).alias(key)).agg(F.collect_list(child).alias(name))
    # The text is made after the exchange, which carries every child once.
    entry = lambda r: F.struct(r[order].alias("o"), F.to_json(r, JSON_WRITE_OPTIONS).alias("j"), r.alias("row"))
    rows = F.coalesce(F.transform(F.sort_array(F.transform(name, entry)), lambda e: e["row"]), F.array())
    return parents.join(nested, key, "left").select(
        F.col(key).alias(KEY), F.struct(*value_columns(parents), rows.alias(name)).alias(ROW)
    )

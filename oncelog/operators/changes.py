"""What changed between two snapshots of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncelog.operators.documents import value_columns
from oncelog.operators.placement import KEY


def table_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """``_key, op, row`` for each key that was inserted, updated or deleted.

    ``row`` is the new row, or the old one of a deletion.  Rows are compared
    column by column; null equals null and NaN equals NaN.  Both snapshots have
    the same columns and one row per key, which is never null.
    """
    before, after = (
        rows.select(F.col(key).alias(KEY), F.struct(*value_columns(rows)).alias(name))
        for rows, name in ((old, "before"), (new, "after"))
    )
    op = (
        F.when(F.isnull("before"), "insert")
        .when(F.isnull("after"), "delete")
        .when(~F.col("before").eqNullSafe(F.col("after")), "update")
    )
    both = before.join(after, KEY, "full_outer")
    return both.select(KEY, op.alias("op"), F.coalesce("after", "before").alias("row")).where("op is not null")

"""States of records and accounts at any time, from the feed's changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oncelog.functions.codec import encode_columns

#: Rows of one account are looked at in slices of this many microseconds, an hour.
SLICE = 3_600_000_000


def _is(op: str) -> Column:
    return F.coalesce(F.lower(F.trim("op")) == op, F.lit(False))


def record_history(changes: DataFrame, exclude: tuple[str, ...] = ("file_id",)) -> DataFrame:
    """``record_id, valid_from, valid_to`` and the state's columns for each period of a record.

    ``changes`` has ``record_id, op, created_at`` and the columns of the state.
    Of a record's rows of the same time the one with the greatest JSON value
    counts.  A row holds until the record's next one; ``valid_to`` is null while it
    still holds.  Rows that change nothing don't begin a period, and deleted
    records have none.  Rows without a record_id take no part.
    """
    state = [c for c in changes.columns if c not in ("record_id", "op", "created_at", *exclude)]
    keyed = changes.where("record_id is not null").select(
        "record_id",
        "created_at",
        # Null for a deletion, which leaves no state.
        F.struct(
            encode_columns(changes, exclude).alias("value"), F.when(~_is("delete"), F.struct(*state)).alias("state")
        ).alias("own"),
    )
    # Copies of a row collapse before the shuffle.
    single = keyed.groupBy("record_id", "created_at").agg(F.max("own").alias("own"))
    in_order = Window.partitionBy("record_id").orderBy("created_at")
    before = F.lag("own.state").over(in_order)
    changed = single.select("record_id", "created_at", "own.state", (~F.col("own.state").eqNullSafe(before)).alias("new"))
    periods = changed.where("new").withColumn("valid_to", F.lead("created_at").over(in_order))
    return periods.where("state is not null").select(
        "record_id", F.col("created_at").alias("valid_from"), "valid_to", *[f"state.`{c}`" for c in state]
    )


def with_account_state(changes: DataFrame, exclude: tuple[str, ...] = ("file_id",)) -> DataFrame:
    """``changes`` with ``state``: the account's latest update before each row, or null.

    The state has ``record_id, created_at, amount, score`` of that update; of
    several at the same time it is the one with the greatest JSON value.

    An account's rows are dealt to slices of time.  Within a slice they are
    gone through in order; what an account brings into a slice comes from one row
    for each earlier slice.  So no account's rows meet in one task, however many.
    """
    micros = F.unix_micros("created_at")
    update = F.when(
        _is("update"),
        F.struct(
            micros.alias("at"), encode_columns(changes, exclude).alias("value"), "record_id", "created_at", "amount", "score"
        ),
    )
    rows = changes.select(
        F.struct(*[F.col(f"`{c}`") for c in changes.columns]).alias("row"),
        "account_id",
        micros.alias("at"),
        F.floor(micros / SLICE).alias("slice"),
        update.alias("update"),
    )
    latest = rows.groupBy("account_id", "slice").agg(F.max("update").alias("last"))
    earlier = Window.partitionBy("account_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    brought = latest.select("account_id", "slice", F.max("last").over(earlier).alias("brought"))
    # Rows of the same microsecond don't count as earlier.
    within = Window.partitionBy("account_id", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("own", F.max("update").over(within))
    joined = placed.join(brought, ["account_id", "slice"])
    state = F.coalesce("own", "brought").dropFields("at", "value")
    return joined.select("row.*", state.alias("state"))

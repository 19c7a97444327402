"""Running totals and as-of joins over ordered rows, where one key may hold any share of them.

A window over a key puts all its rows into one task.  Here rows are dealt into
pieces by ranges of key and order, so a large key fills several pieces.  Each
piece is worked by itself, and what a key has gathered in its earlier pieces is added.
That takes one row for each piece: only the key that a piece begins with can have begun before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nearmark.operators.materialize import materialize


def running(rows: DataFrame, by: list[str], order: list[str], totals: dict[str, Column] | None = None, latest: dict[str, Column] | None = None, inclusive: bool = True) -> DataFrame:
    """Add running values over the rows with the same ``by``, in ascending ``order``.

    ``totals`` names sums of an expression over all rows of the key up to this one, 0 if
    there is none; ``latest`` names its last non-null value, null if there is none.  Without ``inclusive`` the row itself
    doesn't count.  No column of ``by`` and ``order`` may be null, and ``order`` must tell the
    rows of a key apart where their sequence matters.
    """
    totals, latest = totals or {}, latest or {}
    values = {f"_{name}": value for name, value in (totals | latest).items()}
    pieces = materialize(rows.select("*", *(value.alias(name) for name, value in values.items())).repartitionByRange(*by, *order).withColumn("_piece", F.spark_partition_id()), "pieces")
    key = F.struct(*by)

    ends = pieces.groupBy("_piece").agg(F.min(key).alias("_start"), F.max(key).alias("_end"))
    in_order = lambda name: F.max(F.when(F.col(f"_{name}").isNotNull(), F.struct(*order, F.col(f"_{name}").alias("_value"))))["_value"]
    gathered = [F.sum(f"_{name}").alias(name) for name in totals] + [in_order(name).alias(name) for name in latest]
    tails = pieces.join(F.broadcast(ends), "_piece").where(key == F.col("_end")).groupBy("_piece", "_start", "_end").agg(*gathered)
    same_key = Window.partitionBy("_end").orderBy("_piece")
    summed = [F.sum(name).over(same_key).alias(name) for name in totals] + [F.last(name, True).over(same_key).alias(name) for name in latest]
    before = F.lag(F.struct("_end", *totals, *latest)).over(Window.orderBy("_piece"))
    carried = tails.select("_piece", "_start", "_end", *summed).select("_piece", "_start", before.alias("_before")).where("_before._end = _start")
    carried = materialize(carried, "carried")  # at most one row for each piece

    local = Window.partitionBy("_piece", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    joined = pieces.join(F.broadcast(carried), "_piece", "left")
    earlier = lambda name: F.when(key == F.col("_start"), F.col(f"_before.{name}"))
    return joined.select(
        *rows.columns,
        *((F.coalesce(F.sum(f"_{name}").over(local), F.lit(0)) + F.coalesce(earlier(name), F.lit(0))).alias(name) for name in totals),
        *(F.coalesce(F.last(f"_{name}", True).over(local), earlier(name)).alias(name) for name in latest),
    )


def as_of_join(rows: DataFrame, versions: DataFrame, by: str, at: str, since: str) -> DataFrame:
    """Add to each row the columns of the version of its ``by`` that was in force at its time ``at``.

    That is the one with the latest ``since`` not after ``at``; there may be one version
    for each ``by`` and ``since``.  The columns are null where there is none, and for rows without a key or time.
    """
    added = [c for c in versions.columns if c not in (by, since)]
    kept, found = F.struct(*rows.columns), F.struct(*added)
    usable = F.col(by).isNotNull() & F.col(at).isNotNull()
    nothing = lambda frame, columns: F.lit(None).cast(T.StructType([frame.schema[c] for c in columns]))
    events = versions.where(F.col(by).isNotNull() & F.col(since).isNotNull()).select(F.col(by).alias("key"), F.col(since).alias("time"), F.lit(0).alias("side"), F.lit(0).cast("long").alias("tie"), nothing(rows, rows.columns).alias("row"), found.alias("version"))
    asked = rows.where(usable).select(F.col(by).alias("key"), F.col(at).alias("time"), F.lit(1).alias("side"), F.monotonically_increasing_id().alias("tie"), kept.alias("row"), nothing(versions, added).alias("version"))
    known = running(events.unionAll(asked), ["key"], ["time", "side", "tie"], latest={"found": F.col("version")})
    unknown = rows.where(~usable).select("*", *(F.lit(None).cast(versions.schema[c].dataType).alias(c) for c in added))
    return known.where("side = 1").select("row.*", *(F.col("found")[c].alias(c) for c in added)).unionAll(unknown)

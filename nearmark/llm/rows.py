"""Rows of a corpus told apart by number, and values brought back to them without shuffling their texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearmark.operators.materialize import materialize

#: Keys that hold more than one row in so many are sent to every task when groups are joined back to their rows.
SHARE = 10_000


def numbered(docs: DataFrame) -> DataFrame:
    """A written table of ``docs``: each whole row as doc, and its number as row.

    Null and repeated keys don't matter to a number, and as the table is written, numbers stay the same when tasks run again.
    """
    return materialize(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered")


def with_value(table: DataFrame, values: DataFrame) -> DataFrame:
    """Add to a numbered table the column value of ``values`` (row, value: tinyint), 0 where it has none.

    The values travel as one array for each part of the table, a byte for a row.
    Spark sends them to every task while they are small and joins by part beyond that.
    """
    part = F.shiftright("row", 33)
    dense = table.select("row").join(values, "row", "left").groupBy(part.alias("part")).agg(F.sort_array(F.collect_list(F.struct("row", F.coalesce("value", F.lit(0).cast("tinyint")).alias("value")))).alias("values"))
    dense = materialize(dense.select("part", F.col("values.value").alias("values")), "values")
    place = F.col("row").bitwiseAND(F.lit((1 << 33) - 1)).cast("int")
    return table.join(dense, part == F.col("part")).select(*table.columns, F.get("values", place).alias("value"))


def flagged(rows: DataFrame) -> DataFrame:
    """The row numbers of ``rows`` with the value 1."""
    return rows.select("row", F.lit(1).cast("tinyint").alias("value"))


def join_groups(rows: DataFrame, groups: DataFrame, on: list[str], size: str = "size") -> DataFrame:
    """Join each row to the one row of ``groups`` with its ``on``; rows without any are left out.

    A group may hold any share of the rows.  The largest ones, at most 10,000, are sent to every task; only the others are shuffled.
    """
    large: Column = F.col(size) * SHARE > (rows.count())
    largest = F.broadcast(groups.where(large).drop(size))
    others = rows.join(largest.select(*on), on, "left_anti").join(groups.where(~large).drop(size), on)
    return rows.join(largest, on).unionByName(others)

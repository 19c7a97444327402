"""Per-key counting, flagging and attaching of proximity results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearmark.operators.radius import position_pairs, weighted_positions


def key_position_counts(points: DataFrame, keys: list[str] | tuple[str, ...], extra_aggs: dict | None = None) -> DataFrame:
    """Rows per (key, position); the position may be null.

    Collapses the many rows a key keeps at one point before any join.
    """
    aggs = [F.count(F.lit(1)).alias("_c")]
    for name, expr in (extra_aggs or {}).items():
        aggs.append(expr.alias(name))
    return points.groupBy(*keys, "lat", "lon").agg(*aggs)


def attach_position_hits(key_positions: DataFrame, position_hits: DataFrame) -> DataFrame:
    """Add each (key, position)'s neighbour weight ``n`` (0 when none).

    Rows without a position skip the join: they can have no neighbour, and
    sending them through it would put them all in one hash partition.
    """
    located = key_positions.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    unlocated = key_positions.where(F.col("lat").isNull() | F.col("lon").isNull())
    joined = located.join(position_hits, ["lat", "lon"], "left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)))
    return joined.unionByName(unlocated.withColumn("n", F.lit(0).cast("long")))


def neighbor_counts(
    points: DataFrame,
    keys: list[str] | tuple[str, ...],
    position_hits: DataFrame,
    count_col: str = "n_hits",
) -> DataFrame:
    """Hits per key: the sum, over the key's rows, of their neighbour weight.

    ``points`` has the key columns and ``lat, lon``; ``position_hits`` has
    ``lat, lon, n``.  Keys without hits get 0.  Counts pairs, not distinct
    anchors.
    """
    kp = attach_position_hits(key_position_counts(points, keys), position_hits)
    return kp.groupBy(*keys).agg(F.sum(F.col("_c") * F.col("n")).cast("long").alias(count_col))


def flag_counts(counts: DataFrame, count_col: str = "n_hits", flag_col: str = "flag", keep_count: bool = False) -> DataFrame:
    """``Y`` when the count is positive, else ``N``."""
    out = counts.withColumn(flag_col, F.when(F.col(count_col) > 0, F.lit("Y")).otherwise(F.lit("N")))
    return out if keep_count else out.drop(count_col)


def near_key_flags(points: DataFrame, anchors: DataFrame, keys: list[str] | tuple[str, ...], max_m: float = 200.0, min_m: float = 0.0) -> DataFrame:
    """``<keys>, flag`` for every key of ``points`` (keys, lat, lon): ``Y`` if one of its points has an anchor in the band."""
    pairs = position_pairs(weighted_positions(points), weighted_positions(anchors), max_m, min_m)
    near = points.join(pairs.select("lat", "lon").distinct(), ["lat", "lon"], "left_semi").select(*keys).distinct()
    return attach_flags(points.select(*keys).distinct(), near.withColumn("flag", F.lit("Y")), keys)


def attach_flags(records: DataFrame, flags: DataFrame, keys: list[str] | tuple[str, ...], flag_col: str = "flag") -> DataFrame:
    """Put each key's flag on every record of the key (``N`` when absent)."""
    return records.join(flags, list(keys), "left").withColumn(flag_col, F.coalesce(F.col(flag_col), F.lit("N")))


def count_keys(df: DataFrame, keys: list[str] | tuple[str, ...], col: str = "n_keys") -> DataFrame:
    """Number of distinct keys, as one row."""
    return df.select(*keys).distinct().agg(F.count(F.lit(1)).cast("long").alias(col))


def best_row_per_key(rows: DataFrame, keys: list[str] | tuple[str, ...], by: str, pick: str) -> DataFrame:
    """Each key's greatest ``by`` and the ``pick`` value of a row that has it.

    Ties are broken towards the greatest ``pick``, so the result is fixed.
    """
    return rows.groupBy(*keys).agg(
        F.max(by).alias(by),
        F.max_by(F.col(pick), F.struct(F.col(by), F.col(pick))).alias(pick),
    )


def join_large_keys(rows: DataFrame, found: DataFrame, by: list[str], parts: int = 32) -> DataFrame:
    """Inner join of ``rows`` to ``found``, where one key may hold any share of ``rows``.

    The rows of a key are dealt into ``parts``.  ``found`` is copied only to the parts that a
    key has, so keys with few rows cost no more than in a plain join.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*rows.columns), F.lit(parts)))
    return dealt.join(dealt.select(*by, "_part").distinct().join(found, by), [*by, "_part"]).drop("_part")

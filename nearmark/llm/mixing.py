"""Mixing sources to target weights by balanced sampling with the cube method.

Every source gets a target number of words.  Where the target is r times the
source's size, each of its documents is taken floor(r) times for certain and
once more with the remaining probability.  The cube method settles these
fractions: it moves the probabilities of three documents at a time along the
direction that changes neither their expected number nor their expected words,
until one of them becomes 0 or 1.  This runs in blocks of a source's documents,
then over what the blocks leave open.  The last dozen documents of a source are
settled together, by trying all choices.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearmark.operators.materialize import materialize, temporary_tables

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_ROWS = 2_000
MERGED_BLOCKS = 100
LANDING_ROWS = 13
#: Sources that are sent to every task; a longer list is joined by shuffling.
BROADCAST_SOURCES = 100_000
ROW = "key {key}, source_no long, size long, ticket long, block long, share double, extra int"


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sources: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """Add weight and target to one row per source, which has source and source_size.

    The sources in code-point order, null last, get ``weights`` in turn and
    share the sum of all sizes by them.  No target exceeds ``most`` times its
    source's size; the others share what is over.  So every target is the lesser
    of that limit and level * weight, with one level for all.  The sources
    are put in order by the limit reached at the lowest level, and the level
    is the one at which the first source stays below its limit.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(order) - 1) % len(weights) + 1)
    weighted = sources.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, everything = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    levelled = weighted.withColumn("reached", F.col("limit") / F.col("weight")).withColumn("level", left / weight_left)
    level = F.min(F.when(F.col("level") <= F.col("reached") * (1 + 1e-12), F.struct("reached", "level"))).over(everything)["level"]
    return levelled.withColumn("target", F.least("limit", level * F.col("weight"))).drop("limit", "reached", "level")


def _move(rows: list[list]) -> None:
    """Change the shares of three rows (or two of equal size) until at least one is 0 or 1."""
    a, b, c = (row[2] for row in rows)
    direction = (c - b, a - c, b - a)
    if not any(direction):
        direction = (1, -1, 0)
    forth = min((1 - r[5]) / d if d > 0 else r[5] / -d for r, d in zip(rows, direction) if d)
    back = min(r[5] / d if d > 0 else (1 - r[5]) / -d for r, d in zip(rows, direction) if d)
    draw = 0
    for row in rows:
        draw = (draw * 0x9E3779B97F4A7C15 + row[3] + 1) % 2**64
        draw = ((draw ^ draw >> 32) * 0xD6E8FEB86659FD93) % 2**64
    step = forth if (draw >> 11) / 2**53 * (forth + back) < back else -back
    for row, d in zip(rows, direction):
        row[5] += step * d
        if row[5] < 1e-9 or row[5] > 1 - 1e-9:
            row[5] = float(round(row[5]))


def _land(rows: list[list]) -> None:
    """Settle the last rows: of all choices within three documents of the expected number, the one nearest to the expected words."""
    taken = (np.arange(2 ** len(rows))[:, None] >> np.arange(len(rows))) & 1
    share, size = np.array([row[5] for row in rows]), np.array([row[2] for row in rows])
    off_words, off_number = np.abs((taken - share) @ size), np.abs((taken - share).sum(1))
    best = np.lexsort((off_number, off_words, off_number > 3))[0]
    for row, t in zip(rows, taken[best]):
        row[5] = float(t)


def _flight(last: bool):
    """Settle each block's rows as they stream by, but for the last few, which are settled at once or left to the next level."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moving: list[list] = []
        waiting: deque[list] = deque()
        block = schema = None

        def end() -> list[list]:
            rows = [*moving, *waiting]
            if last and rows:
                _land(rows)
            return rows

        for batch in batches:
            schema = batch.schema
            done: list[list] = []
            for row in map(list, zip(*(column.to_pylist() for column in batch.columns))):
                if (row[1], row[4]) != block:
                    done += end()
                    block, moving = (row[1], row[4]), []
                    waiting.clear()
                if row[5] in (0, 1):
                    done.append(row)
                    continue
                waiting.append(row)
                if len(waiting) > LANDING_ROWS:
                    moving.append(waiting.popleft())
                if len(moving) == 3:
                    _move(moving)
                    done += [r for r in moving if r[5] in (0, 1)]
                    moving = [r for r in moving if r[5] not in (0, 1)]
            yield _batch(done, schema)
        if moving or waiting:
            yield _batch(end(), schema)

    return run


def _batch(rows: list[list], schema: pa.Schema) -> pa.RecordBatch:
    for row in rows:
        row[6] = int(row[5]) if row[5] in (0, 1) else None
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, schema)], schema=schema)


def mix(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", weights: Sequence[float] = (5, 2, 1), most: int = 3, draw: str | None = None) -> DataFrame:
    """How often the mix takes each row of ``docs``: key, source, size, source_size, target, copies, taken.

    ``size`` counts words (0 for a null text), and ``taken`` is copies * size.
    A null source is a source of its own.  The outcome depends on the rows
    alone, not on how they are partitioned: chance comes from the column ``draw``, the key by default.
    Rows that repeat it are taken or left on their own.
    """
    with temporary_tables(docs.sparkSession):
        sized = materialize(docs.select(F.col(key).alias("key"), F.col(draw or key).alias("draw"), F.col(source).alias("source"), word_count(text).alias("size")), "sizes")
        sources = materialize(
            targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs")), weights, most)
            .withColumn("source_no", F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull()))
            .withColumn("ratio", F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(0.0)),
            "sources",
        )
        shape = sources.agg(F.count("*").alias("n"), F.max("n_docs").alias("largest")).first()
        sent = F.broadcast(sources) if shape["n"] <= BROADCAST_SOURCES else sources
        ratio = F.col("ratio")
        ticket = F.xxhash64("draw", "size", "source_no")
        rows = sized.join(sent.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
            "key", "source_no", "size", ticket.alias("ticket"),
            F.pmod(F.xxhash64("draw", "size", F.lit("block")), F.ceil(F.col("n_docs") / BLOCK_ROWS)).alias("block"),
            (ratio - F.floor(ratio)).alias("share"), F.lit(None).cast("int").alias("extra"),
        )
        schema = ROW.format(key=rows.schema["key"].dataType.simpleString())
        blocks, settled = -(-(shape["largest"] or 1) // BLOCK_ROWS), []
        while True:
            ordered = rows.repartition("source_no", "block").sortWithinPartitions("source_no", "block", "ticket", "size")
            level = materialize(ordered.mapInArrow(_flight(last=blocks == 1), schema), "flight")
            settled.append(level.where("extra is not null"))
            if blocks == 1:
                break
            rows = level.where("extra is null").withColumn("block", F.floor(F.col("block") / MERGED_BLOCKS))
            blocks = -(-blocks // MERGED_BLOCKS)
        copies = (F.floor("ratio") + F.col("extra")).cast("long")
        result = reduce(DataFrame.unionAll, settled).join(sent, "source_no").select(
            F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
        )
        return materialize(result, "mix", keep=True)

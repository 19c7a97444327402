"""Dealing documents into shards by jump consistent hashing.

A document's key and the number of shards alone decide its shard, without a
table of hash ranges.  With one more shard, only the documents that move into
the new one change their place, an equal share of every other shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearmark.llm.arrays import with_results
from nearmark.operators.materialize import materialize, temporary_tables


def jump_hash(hashes: np.ndarray, shards: int) -> np.ndarray:
    """The shard, 0 to ``shards`` - 1, of each 64-bit hash.

    Each hash seeds a random sequence of jumps to ever higher shards; the last one below ``shards`` counts.
    """
    state, shard = hashes.astype(np.uint64), np.zeros(len(hashes), np.int64)
    going, target = np.arange(len(hashes)), np.zeros(len(hashes), np.int64)
    while len(going):
        shard[going] = target
        state = state * np.uint64(2862933555777941757) + np.uint64(1)
        target = ((shard[going] + 1) * (float(1 << 31) / ((state >> np.uint64(33)) + np.uint64(1)).astype(float))).astype(np.int64)
        inside = target < shards
        going, state, target = going[inside], state[inside], target[inside]
    return shard


def _hash(key: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(key).cast("string"), F.lit("")))


def assign_shards(docs: DataFrame, shards: int, keep: list[str | Column], key: str = "doc_id") -> DataFrame:
    """``keep`` columns of ``docs`` with shard, grown_shard and slot.

    * shard: 0 to ``shards`` - 1
    * grown_shard: the shard if there were one more
    * slot: the row's place in its shard, from 0 without gaps

    Rows that repeat a key, and all rows without one, share a shard.  Slots
    follow the order in which the rows are stored.  Only the numbers of rows in each part of the input are
    exchanged, not the rows.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    rows = docs.select(F.struct(*keep).alias("kept"), _hash(key).alias("hash"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, filled = TaskContext.get().partitionId(), np.zeros(shards, np.int64)
        for batch in batches:
            hashes = batch["hash"].to_numpy().view(np.uint64)
            shard = jump_hash(hashes, shards)
            order = np.argsort(shard, kind="stable")
            counts = np.bincount(shard, minlength=shards)
            place = np.empty(len(shard), np.int64)
            place[order] = np.arange(len(shard)) + np.repeat(filled - (np.cumsum(counts) - counts), counts)
            filled += counts
            columns = [pa.array(shard, pa.int32()), pa.array(jump_hash(hashes, shards + 1), pa.int32()), pa.array(np.full(len(shard), part), pa.int32()), pa.array(place)]
            yield pa.RecordBatch.from_arrays([batch["kept"], *columns], ["kept", "shard", "grown_shard", "part", "place"])

    with temporary_tables(docs.sparkSession):
        placed = with_results(rows.select(F.struct("kept").alias("kept"), "hash"), run, shard="int", grown_shard="int", part="int", place="long")
        placed = materialize(placed, "placed")
        earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        offsets = placed.groupBy("part", "shard").count().select("part", "shard", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
        slotted = placed.join(materialize(offsets, "offsets"), ["part", "shard"]).select("kept.*", "shard", "grown_shard", (F.col("before") + F.col("place")).alias("slot"))
        return materialize(slotted, "sharded", keep=True)


def write_shards(docs: DataFrame, path: str, shards: int, key: str = "doc_id") -> None:
    """Write whole rows as parquet, each shard in a folder ``shard=<number>`` of its own.

    A column of ``docs`` that is named shard is left out.  An existing folder is an error.
    """
    shard_of = F.pandas_udf(lambda hashes: pd.Series(jump_hash(hashes.to_numpy().view(np.uint64), shards)), "int")
    docs.withColumn("shard", shard_of(_hash(key))).write.partitionBy("shard").parquet(path)

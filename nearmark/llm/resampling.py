"""Choosing the documents of a corpus that are most like a target, by importance resampling.

Words and short word sequences are hashed into buckets.  A bucket's gain is the
logarithm of how much more frequent it is in the target than in the corpus, and a
document's weight is the sum of its features' gains.  Gumbel noise from each
document's key turns the highest scores into a draw without replacement.

The ranking is a parallel sort by regular sampling.  Every task sorts its own
documents.  Every so many places of such a sorted run give a sample, and evenly spaced samples
split the order into segments.  Only segments that can hold a drawn document
are exchanged and merged.  The sizes of the segments before it, summed up, turn a place in a
segment into a rank.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nearmark.llm.arrays import table_sum, with_results
from nearmark.operators.materialize import materialize, temporary_tables

BUCKETS = 10_000
LONGEST = 3  # words in a feature
#: Letters and digits in lower case, and a space for every other ASCII character.
LETTERS = bytes(c if c >= 128 or 48 <= c < 58 or 97 <= c < 123 else c + 32 if 65 <= c < 91 else 32 for c in range(256))
SEGMENT_ROWS = 1_000_000
SAMPLES = 16  # for each segment


def feature_buckets(text: str | None) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every 1 to 3 words in a row: the CRC-32 of them joined by spaces, modulo 10,000.

    Words are made of ASCII letters and digits and of all characters beyond ASCII.
    """
    words = (text or "").encode().translate(LETTERS).split()
    sums = list(map(crc32, words))
    found = [np.array(sums, np.int64)]
    spaced = [b" " + word for word in words]
    for length in range(1, LONGEST):
        sums = list(map(crc32, spaced[length:], sums))  # goes on from the sum of the words before
        found.append(np.array(sums, np.int64))
    return len(words), np.concatenate(found) % BUCKETS


def bucket_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often each bucket occurs in all texts of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for value in batch.column(0):
                counts += np.bincount(feature_buckets(value.as_py())[1], minlength=BUCKETS)
        return counts

    counts = table_sum(docs.select(text), count)
    return np.zeros(BUCKETS, np.int64) if counts is None else counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of each bucket's share in the target over that in the corpus, rounded down."""
    s, t = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((b + 1.0) * s / ((a + 1.0) * t))) for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, keep: list[str | Column], text: str = "text") -> DataFrame:
    """``keep`` columns of ``docs`` with n_words, n_features and weight, the sum of the features' gains."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(words, len(buckets), int(shared.value[buckets].sum())) for words, buckets in (feature_buckets(value.as_py()) for value in batch["text"])]
            columns = zip(*found) if found else [()] * 3
            yield pa.RecordBatch.from_arrays([batch["kept"], *(pa.array(x, pa.int64()) for x in columns)], ["kept", "n_words", "n_features", "weight"])

    return with_results(docs.select(F.struct(*keep).alias("kept"), F.col(text).alias("text")), run, n_words="long", n_features="long", weight="long")


def _noise(key: str, seed: int) -> Column:
    """A thousand times a Gumbel variable that depends on the key alone, rounded down."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digits, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(share))).cast("long")


class _Order:
    """Segments of the descending order of scores, equal ones by ascending key, cut at ``splitters``."""

    def __init__(self, splitters: list[tuple]) -> None:
        self.falling = np.array([-score for score, _ in splitters], np.int64)
        self.keys = [key for _, key in splitters]

    def segments(self, scores: np.ndarray, keys: pa.Array) -> np.ndarray:
        lo, hi = (np.searchsorted(self.falling, -scores, side) for side in ("left", "right"))
        for i in np.flatnonzero(lo < hi):  # as high as a splitter's score
            key = keys[int(i)].as_py()
            lo[i] = hi[i] if key is None else bisect_left(self.keys, key, lo[i], hi[i])
        return lo


def _segmented(runs: DataFrame, segment_rows: int) -> DataFrame:
    """Add the segment of the whole order that each row of the sorted runs belongs to.

    The driver gets one row in every ``segment_rows`` / 16.  Where in a run its
    samples begin differs by run, so that short runs are sampled at all their places.
    """
    stride = max(1, segment_rows // SAMPLES)
    run, place = F.shiftright("place", 33), F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    sampled = (place + F.pmod(F.xxhash64(run), F.lit(stride))) % stride == 0
    samples = runs.where(sampled & F.col("key").isNotNull()).select("score", "key").collect()
    samples = sorted(map(tuple, samples), key=lambda row: (-row[0], row[1]))
    order = runs.sparkSession.sparkContext.broadcast(_Order(samples[SAMPLES - 1 :: SAMPLES]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segments = order.value.segments(batch["score"].to_numpy(), batch["key"])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(segments, pa.int64())], [*batch.schema.names, "segment"])

    return runs.mapInArrow(find, T.StructType([*runs.schema, T.StructField("segment", T.LongType())]))


def rank_highest(scored: DataFrame, eligible: Column, percent: int, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """Add rank to the rows of ``scored`` (key, score and more): 1, 2, 3... for the highest scores among the ``eligible`` ones.

    Of N eligible rows, N * percent / 100, rounded down, get a rank, equal scores by
    ascending key, null last.  All other rows have a null rank.  Writes a table of the sorted runs.
    """
    order = [F.desc("score"), F.asc_nulls_last("key")]
    eligible = F.coalesce(eligible, F.lit(False))
    runs = scored.withColumn("eligible", eligible).sortWithinPartitions(F.desc("eligible"), *order)
    runs = materialize(runs.withColumn("place", F.monotonically_increasing_id()), "sorted-runs")
    drawn = runs.where("eligible").count() * percent // 100
    segmented = _segmented(runs.where("eligible"), segment_rows)
    before = F.coalesce(F.sum("count").over(Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    first = segmented.groupBy("segment").count().select("segment", before.alias("before")).where(F.col("before") < drawn)
    first = materialize(first, "segments")  # one row for about a million documents
    merged = segmented.join(first, "segment").withColumn("rank", F.col("before") + F.row_number().over(Window.partitionBy("segment").orderBy(*order)))
    ranked = merged.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    others = segmented.join(first, "segment", "left_anti").unionByName(runs.where("not eligible"), allowMissingColumns=True)
    columns = scored.columns
    return ranked.select(*columns, "rank").unionAll(others.select(*columns, F.lit(None).cast("long")))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42, key: str = "doc_id", text: str = "text", target_text: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, those most like ``target`` first.

    One row for each row of ``docs``: key, n_words, n_features, weight, score, and rank for those drawn.
    A null text has no features and the weight 0, and so has every text without a word.  With an
    empty target rare features have higher gains.  Rows that repeat a key share its noise, not its rank.
    """
    with temporary_tables(docs.sparkSession):
        gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, target_text))
        weighed = weigh(docs, gains, [F.col(key).alias("key")], text)
        ranked = rank_highest(weighed.withColumn("score", F.col("weight") + _noise("key", seed)), F.col("n_words") >= least_words, percent)
        return materialize(ranked.withColumnRenamed("key", key), "drawn", keep=True)

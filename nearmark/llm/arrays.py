"""Numpy views of Arrow text columns, and fixed-size tables summed over a whole DataFrame.

Everything here works on bounded pieces: a text column is cut into runs of
whole texts of about a megabyte, and a table has the same size whatever the
input.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHUNK_BYTES = 1 << 20
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
WHITESPACE = b"\t\n\x0b\x0c\r "


def text_chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, row after the last, UTF-8 bytes, text offsets) for runs of whole texts.

    A null counts as an empty text.  A text longer than ``max_bytes`` is a run of its own.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(starts, starts[lo] + max_bytes, "right")) - 1)
        yield lo, hi, data[starts[lo] : starts[hi]], starts[lo : hi + 1] - starts[lo]
        lo = hi


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them serves as a hash."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class WordHasher:
    """64-bit hashes of the words in UTF-8 bytes, A-Z read as a-z.

    With ``stem`` only so many characters at a word's start count, so that its endings share a hash.
    """

    def __init__(self, separators: bytes = WHITESPACE, stem: int | None = None) -> None:
        self.stem = stem
        self.is_word = np.ones(256, bool)
        self.is_word[list(separators)] = False
        letters = np.arange(256, dtype=np.uint64)
        letters[65:91] += np.uint64(32)
        self.values = mixed((letters + np.uint64(1)) * MULTIPLIER)
        self.powers = np.ones(1, np.uint64)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words' hashes in order, and where each text's words begin among them (one more than texts)."""
        at = np.flatnonzero(self.is_word[data])
        if not len(at):
            return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
        begins = np.empty(len(at), bool)
        begins[0] = True
        np.not_equal(at[1:], at[:-1] + 1, out=begins[1:])
        firsts = np.searchsorted(at, offsets)
        begins[firsts[firsts < len(at)]] = True
        starts = np.flatnonzero(begins)
        lengths = np.diff(starts, append=len(at))
        if lengths.max() > len(self.powers):
            self.powers = np.cumprod(np.full(int(lengths.max()) * 2, MULTIPLIER))
        place = np.arange(len(at)) - np.repeat(starts, lengths)
        terms = self.values[data[at]] * self.powers[place]
        if self.stem:
            characters = np.cumsum((data[at] & 0xC0) != 0x80)  # bytes that continue a character don't count
            kept = characters - np.repeat(characters[starts], lengths) < self.stem
            terms[~kept] = 0
            lengths = np.add.reduceat(kept, starts, dtype=np.int64)
        sums = np.add.reduceat(terms, starts)
        return mixed(sums + lengths.astype(np.uint64)), np.searchsorted(at[starts], offsets)


def window_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` words in a row inside one text, and where each text's begin.

    A text with fewer words, but at least one, has a single hash: that of its whole word sequence.
    """
    counts = np.diff(offsets)
    hashes = np.zeros(len(words), np.uint64)
    for k in range(size):  # the last words of a text reach into the next one; these hashes are replaced or cut below
        hashes[: len(words) - k] = mixed(hashes[: len(words) - k] * MULTIPLIER + words[k:])
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        value = np.zeros(1, np.uint64)
        for word in words[offsets[i] : offsets[i + 1]]:
            value = mixed(value * MULTIPLIER + word)
        hashes[offsets[i]] = mixed(value + np.uint64(counts[i]))[0]
    kept = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    ends = np.concatenate(([0], np.cumsum(kept)))
    place = np.arange(ends[-1]) - np.repeat(ends[:-1], kept)
    return hashes[np.repeat(offsets[:-1], kept) + place], ends


def table_sum(frame: DataFrame, count: Callable[[Iterator[pa.RecordBatch]], np.ndarray], pieces: int = 32, in_steps: bool = False) -> np.ndarray | None:
    """The sum of the equally long one-dimensional tables that ``count`` makes of each partition.

    The tables are cut into pieces, and each piece is added up as its parts
    stream in, so no task holds more than one table.  ``in_steps`` adds up groups of
    partitions first, so that no task reads a part from each.  None for a frame without partitions.
    """
    schema = "piece int, kind string, part binary"

    def partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, part in enumerate(np.array_split(count(batches), pieces)):
            yield pa.RecordBatch.from_pydict({"piece": pa.array([i], pa.int32()), "kind": [part.dtype.str], "part": [part.tobytes()]})

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, kind, part in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                part = np.frombuffer(part, kind)
                part = part.astype(np.int64) if part.dtype.kind in "iu" else part
                sums[i] = sums[i] + part if i in sums else part
        for i, part in sums.items():
            yield pa.RecordBatch.from_pydict({"piece": pa.array([i], pa.int32()), "kind": [part.dtype.str], "part": [part.tobytes()]})

    parts = frame.mapInArrow(partials, schema)
    if in_steps:
        groups = math.isqrt(frame.rdd.getNumPartitions()) + 1
        parts = parts.repartition(pieces * groups, "piece", F.spark_partition_id() % groups).mapInArrow(totals, schema)
    rows = parts.repartition(pieces, "piece").mapInArrow(totals, schema).collect()
    parts = [np.frombuffer(row["part"], row["kind"]) for row in sorted(rows, key=lambda row: row["piece"])]
    return np.concatenate(parts) if parts else None


def with_results(rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], **results: str) -> DataFrame:
    """Run ``function`` over ``rows``, whose struct column ``kept`` it passes on, and append the named results to its fields."""
    schema = T.StructType([rows.schema["kept"]])
    for name, kind in results.items():
        schema = schema.add(name, T.DataType.fromDDL(kind))
    return rows.mapInArrow(function, schema).select("kept.*", *results)

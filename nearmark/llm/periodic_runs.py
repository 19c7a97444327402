"""Stretches of a text that repeat the same few words over and over, found by internal pattern matching.

A run with the period q holds a block of 2^k words, q / 2 < 2^k <= q, that
starts at a multiple of its length and occurs again q words on.  So every such
block looks for itself in the window of its own length that starts one length
on.  All occurrences of a block are neighbours in the suffix array, and a
wavelet tree over that array gives the next one behind any word.  One or two
occurrences are candidate periods as they stand.  More of them form a progression: the
block then repeats a shorter period of its own, and only the two distances
that bring the ends of these repetitions together can be q.  Comparing
words from the block outwards turns candidates into runs.

Texts are worked on a megabyte at a time, each ending in a word that occurs nowhere else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearmark.llm.arrays import text_chunks, with_results

#: A run has at least so many words and so many periods.
LEAST_WORDS = 24
LEAST_PERIODS = 3
SHORTEST_BLOCK = 8  # every run of 24 words holds a block of 8 that recurs


class Blocks:
    """The suffix array of a word sequence, and a number for the content of each block of 1, 2, 4... words.

    The last word must occur nowhere else.  A block's number is the place in
    the suffix array where its occurrences begin.  Numbers are kept for every
    length up to the first at which all blocks differ.
    """

    def __init__(self, words: np.ndarray) -> None:
        self.suffixes = np.argsort(words, kind="stable").astype(np.int32)
        ordered = words[self.suffixes]
        begins = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
        starts = np.repeat(begins, np.diff(begins, append=len(words))).astype(np.int32)
        number = np.empty(len(words), np.int32)
        number[self.suffixes] = starts
        self.numbers = [number]
        places = np.arange(len(words))
        while True:
            same = starts[places[1:]] == starts[places[:-1]]
            places = places[np.concatenate((same, [False])) | np.concatenate(([False], same))]
            if not len(places):
                return
            at = self.suffixes[places]
            content = starts[places].astype(np.int64) << 32 | number[at + (1 << len(self.numbers) - 1)]
            order = np.argsort(content, kind="stable")
            at, content = at[order], content[order]
            self.suffixes[places] = at
            begins = np.flatnonzero(np.concatenate(([True], content[1:] != content[:-1])))
            starts[places] = np.repeat(places[begins], np.diff(begins, append=len(places)))
            number = number.copy()
            number[at] = starts[places]
            self.numbers.append(number)

    def alike_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` and from ``b`` > ``a`` on are the same."""
        length = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.numbers))):
            length += (self.numbers[k][a + length] == self.numbers[k][b + length]).astype(np.int64) << k
        return length

    def alike_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words that end before ``a`` and before ``b`` > ``a`` are the same."""
        length = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.numbers))):
            x, y = a - length - (1 << k), b - length - (1 << k)
            same = (x >= 0) & (self.numbers[k][np.maximum(x, 0)] == self.numbers[k][np.maximum(y, 0)])
            length += same.astype(np.int64) << k
        return length


class WaveletTree:
    """Order statistics of any stretch of an array of numbers below its length."""

    def __init__(self, values: np.ndarray) -> None:
        self.levels = []
        for bit in reversed(range(len(values).bit_length())):
            low = (values >> bit & 1) == 0
            self.levels.append((bit, np.concatenate(([0], np.cumsum(low, dtype=np.int32)))))
            values = np.concatenate((values[low], values[~low]))

    def below(self, lo: np.ndarray, hi: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values from place ``lo`` up to ``hi`` are less than ``limit``."""
        found = np.zeros(len(lo), np.int64)
        limit = np.minimum(limit, len(self.levels[0][1]) - 1)
        for bit, lows in self.levels:
            low_lo, low_hi, high = lows[lo], lows[hi], (limit >> bit & 1) == 1
            found += np.where(high, low_hi - low_lo, 0)
            lo, hi = np.where(high, lows[-1] + lo - low_lo, low_lo), np.where(high, lows[-1] + hi - low_hi, low_hi)
        return found

    def smallest(self, lo: np.ndarray, hi: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value that ``rank`` others from place ``lo`` up to ``hi`` are less than."""
        value, rank = np.zeros(len(lo), np.int64), rank.copy()
        for bit, lows in self.levels:
            low_lo, low_hi = lows[lo], lows[hi]
            high = rank >= low_hi - low_lo
            rank -= np.where(high, low_hi - low_lo, 0)
            value |= high.astype(np.int64) << bit
            lo, hi = np.where(high, lows[-1] + lo - low_lo, low_lo), np.where(high, lows[-1] + hi - low_hi, low_hi)
        return value


def _candidates(blocks: Blocks) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(first word, distance) of blocks and their next occurrences, among them one for every run and its period."""
    tree = None
    for k in range(SHORTEST_BLOCK.bit_length() - 1, len(blocks.numbers)):
        length, numbers = 1 << k, blocks.numbers[k]
        sizes = np.bincount(numbers, minlength=len(numbers))
        first = np.arange(0, len(numbers), length)
        first = first[sizes[numbers[first]] > 1]
        if not len(first):
            continue
        tree = tree or WaveletTree(blocks.suffixes)
        lo = numbers[first]
        hi = lo + sizes[lo]
        if length == SHORTEST_BLOCK:  # for periods no longer than the shortest block
            passed = tree.below(lo, hi, first + 1)
            behind = np.flatnonzero(passed < hi - lo)
            yield first[behind], tree.smallest(lo[behind], hi[behind], passed[behind]) - first[behind]
        passed = tree.below(lo, hi, first + length)
        found = tree.below(lo, hi, first + 2 * length) - passed
        kept = found > 0
        first, lo, hi, passed, found = (x[kept] for x in (first, lo, hi, passed, found))
        next_one = tree.smallest(lo, hi, passed)
        single = found < 3
        yield first[single], (next_one - first)[single]
        kept = found > 1
        first, next_one, found = first[kept], next_one[kept], found[kept]
        second = tree.smallest(lo[kept], hi[kept], passed[kept] + 1)
        yield first[found == 2], (second - first)[found == 2]
        first, next_one, step = (x[found > 2] for x in (first, next_one, second - next_one))
        for align, side in ((blocks.alike_before, -1), (blocks.alike_after, 1)):
            yield first, next_one - first + side * (align(next_one, next_one + step) - align(first, first + step))


def find_runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The starts, ends and smallest periods of all runs, by start, then period.  The last word must occur nowhere else."""
    blocks = Blocks(words)
    found = [(np.zeros(0, np.int64),) * 3]
    for first, period in _candidates(blocks):
        real = (period > 0) & (first + period < len(words))
        first, period = first[real], period[real]
        start = first - blocks.alike_before(first, first + period)
        end = first + period + blocks.alike_after(first, first + period)
        run = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append((start[run], end[run], period[run]))
    start, end, period = map(np.concatenate, zip(*found))
    order = np.lexsort((period, end, start))  # a multiple of a run's period gives the same start and end
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _numbered(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """A number for each word, with a unique one behind each text, and where each text begins (one more than texts)."""
    known: dict[bytes, int] = {}
    begins = np.cumsum([0, *(len(words) + 1 for words in texts)])
    numbers = np.empty(begins[-1], np.int64)
    for begin, words in zip(begins, texts):
        numbers[begin : begin + len(words)] = [known.setdefault(word, len(known)) for word in words]
    numbers[begins[1:] - 1] = len(known) + np.arange(len(texts))
    return numbers, begins


def collapse_runs(docs: DataFrame, keep: list[str | Column], text: str = "text") -> DataFrame:
    """``keep`` columns of ``docs`` with n_words, runs and collapsed.

    Words are what ASCII white space separates, counted from 0.  ``runs`` lists
    (start, length, period) of every longest stretch of at least 24 words and
    three periods in which words a period apart are the same, by start, then
    period, which is the smallest there is.  Runs may overlap.  ``collapsed``
    joins, by single spaces, the words that no run holds behind its first
    period.  A null or empty text has no words, no runs and an empty ``collapsed``.
    """
    rows = docs.select(F.struct(*keep).alias("kept"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_chunks(batch["text"]):
                data = data.tobytes()
                texts = [data[a:b].split() for a, b in zip(offsets, offsets[1:])]
                numbers, begins = _numbered(texts)
                start, end, period = find_runs(numbers)
                change = np.zeros(len(numbers) + 1, np.int64)
                np.add.at(change, start + period, 1)
                np.add.at(change, end, -1)
                dropped = np.cumsum(change) > 0
                of = np.searchsorted(start, begins)
                for i in np.flatnonzero(np.diff(of)):
                    texts[i] = [word for word, gone in zip(texts[i], dropped[begins[i] : begins[i + 1]].tolist()) if not gone]
                fields = [start - np.repeat(begins[:-1], np.diff(of)), end - start, period]
                runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in fields], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch["kept"][lo:hi], pa.array(np.diff(begins) - 1), pa.ListArray.from_arrays(pa.array(of, pa.int32()), runs),
                     pa.array([b" ".join(words) for words in texts], pa.binary()).cast(pa.string())],
                    ["kept", "n_words", "runs", "collapsed"],
                )

    return with_results(rows, run, n_words="long", runs="array<struct<start: long, length: long, period: long>>", collapsed="string")

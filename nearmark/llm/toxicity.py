"""Toxicity from two Kneser-Ney language models, one of toxic and one of ordinary documents.

Each model mixes three levels: word pairs, single words, and below both how
many different words a word follows.  A class has counts of its own for
expressions that it clearly uses more or less than the other.  All others, the
rare ones above all, are smoothed through counts that the classes share and so
favour neither.

Words that by themselves show which class uses them are counted whole.  Others are
counted by their stem, so that inflected and compound forms add up.  Scripts
without spaces between words are read as overlapping pairs and triples of characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearmark.llm.arrays import MULTIPLIER, WordHasher, mixed, table_sum, text_chunks, with_results
from nearmark.llm.sampling import fold, sample_rows
from nearmark.operators.materialize import materialize

WORDS, PAIRS = 1 << 18, 1 << 20  # sizes of the count tables, whatever the vocabulary
STEM = 6  # characters that inflected and compound forms share
DISCOUNT = 0.75
RARE = 4  # an expression in fewer of the labelled documents tells nothing about a class
EVIDENCE = 4.0  # standard deviations from an even use at which a class gets counts of its own
MARK = 1  # the byte before each character of a script without spaces
SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum() and c != MARK)
BREAKS = r"[\x01\x{80}-\x{A0}\x{2000}-\x{200A}\x{2010}-\x{206F}\x{3000}-\x{3004}\x{3008}-\x{3020}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}]"
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\x{30FC}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"


class Expressions:
    """Hashes of the expressions in texts: the words in ``whole``, a sorted table, and the stems of all others."""

    def __init__(self, whole: np.ndarray) -> None:
        self.whole = whole
        self.words, self.stems = WordHasher(SEPARATORS), WordHasher(SEPARATORS, STEM)

    def both(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """(whole words, their stems, where each text's begin, which are of a script without spaces) for runs of texts.

        For a character of a script without spaces these are it and the next two, and it and the next.
        """
        column = pc.replace_substring_regex(column.cast(pa.large_string()), BREAKS, " ")
        for _, _, data, offsets in text_chunks(pc.replace_substring_regex(column, UNSPACED, f" {chr(MARK)}\\1 ")):
            words, starts = self.words(data, offsets)
            stems = self.stems(data, offsets)[0]
            single = np.zeros(len(words), bool)
            if (data == MARK).any():
                inside = self.words.is_word[data]
                begins = inside & ~np.concatenate(([False], inside[:-1]))
                first = offsets[:-1][offsets[:-1] < len(data)]
                begins[first] = inside[first]
                single = data[begins] == MARK
                ends = np.zeros(len(words) + 1, bool)
                ends[starts] = True
                two = np.flatnonzero(single[:-1] & single[1:] & ~ends[1:-1])
                stems[two] = mixed(words[two] * MULTIPLIER + words[two + 1])
                three = two[:-1][np.diff(two) == 1]
                pairs = stems.copy()
                pairs[three] = mixed(stems[three] * MULTIPLIER + words[three + 2])
                words = np.where(single, pairs, words)
            yield mixed(words + np.uint64(1)), stems, starts, single  # a short word differs from the stem that it equals

    def __call__(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for words, stems, starts, single in self.both(column):
            if len(self.whole):
                at = np.minimum(np.searchsorted(self.whole, words), len(self.whole) - 1)
                stems = np.where(self.whole[at] == words, words, stems)
            yield stems, starts, single


def _pairs(column: pa.Array, expressions: Expressions) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(words, the word before each or 0 at a text's start, where each text's begin) for runs of texts."""
    for words, starts, single in expressions(column):
        before = np.concatenate((np.zeros(1, np.uint64), words))[:-1] if len(words) else words
        before[single] = 1  # overlapping characters would nearly tell the next ones
        before[starts[:-1][starts[:-1] < len(words)]] = 0
        yield words, before, starts


def _bucket(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(46)).astype(np.int64)


def _pair_bucket(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return ((before * np.uint64(0x9E3779B97F4A7C15) + words) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(44)).astype(np.int64)


@dataclass
class ClassCounts:
    """Probabilities of one class: pairs and words of its own, and what it leaves to the level below."""

    pairs: np.ndarray
    pair_rest: np.ndarray
    words: np.ndarray
    word_rest: float


@dataclass
class ToxicityModel:
    toxic: ClassCounts
    ordinary: ClassCounts
    toxic_firsts: np.ndarray
    ordinary_firsts: np.ndarray
    both_pairs: np.ndarray
    both_firsts: np.ndarray
    shared: np.ndarray
    whole: np.ndarray
    width: float = 1.0
    slope: float = 1.0
    bias: float = 0.0

    def ratios(self, column: pa.Array, expressions: Expressions) -> np.ndarray:
        """For each text the log of its likelihood as toxic over that as ordinary, for each word; 0 without words.

        Below 0 it is reduced to a tenth.
        """
        out = [np.zeros(0)]
        for words, before, starts in _pairs(column, expressions):
            word, first, pair = _bucket(words), _bucket(before), _pair_bucket(before, words)
            both, lowest = self.both_pairs[pair] / self.both_firsts[first], self.shared[word]
            toxic, ordinary = (
                c.pairs[pair] / c_firsts[first] + both + c.pair_rest[first] * (c.words[word] + c.word_rest * lowest)
                for c, c_firsts in ((self.toxic, self.toxic_firsts), (self.ordinary, self.ordinary_firsts))
            )
            gain = np.log(toxic / ordinary)
            sums, filled = np.zeros(len(starts) - 1), np.flatnonzero(np.diff(starts))
            if len(filled):
                sums[filled] = np.add.reduceat(gain, starts[filled], dtype=np.float64) / np.diff(starts)[filled]
            out.append(np.where(sums < 0, sums / 10, sums))  # words that only ordinary texts use say little about toxicity
        return np.concatenate(out)


def _telling_words(examples: DataFrame) -> np.ndarray:
    """The sorted hashes of whole words that one class clearly uses more than the other, by the documents that hold them."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expressions = Expressions(np.zeros(0, np.uint64))
        for batch in batches:
            for label in (0, 1):
                for found, _, starts, _ in expressions.both(batch["text"].filter(pc.equal(batch["toxic"], label))):
                    once = [np.unique(found[lo:hi]) for lo, hi in zip(starts, starts[1:])]
                    found, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *once]), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), label, np.int32)), pa.array(found.view(np.int64)), pa.array(times)], ["toxic", "word", "n"])

    counted = examples.mapInArrow(words, "toxic int, word long, n long").groupBy("word").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("toxic"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("ordinary"),
    )
    counted = materialize(counted, "class-words")
    total = counted.agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")).first()
    often = counted.where(F.col("toxic") + F.col("ordinary") >= RARE).toArrow()
    n_toxic, n_ordinary = total["toxic"] or 1, total["ordinary"] or 1
    telling = _differs(often["toxic"].to_numpy(), often["ordinary"].to_numpy(), n_toxic / (n_toxic + n_ordinary))
    return np.sort(often["word"].to_numpy().view(np.uint64)[telling])


def _count(examples: DataFrame) -> ToxicityModel:
    """Count the documents with each word pair on Spark and add them up in tables of fixed size."""
    whole = _telling_words(examples)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expressions = Expressions(whole)
        for batch in batches:
            for label in (0, 1):
                for words, before, starts in _pairs(batch["text"].filter(pc.equal(batch["toxic"], label)), expressions):
                    once = [np.unique(np.stack((before, words), 1)[lo:hi].view("u8,u8")) for lo, hi in zip(starts, starts[1:]) if lo < hi]
                    found, times = np.unique(np.concatenate([np.zeros(0, "u8,u8"), *once]), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), label, np.int32)), pa.array(found["f0"].view(np.int64)), pa.array(found["f1"].view(np.int64)), pa.array(times)], ["toxic", "before", "word", "n"])

    counted = examples.mapInArrow(pairs, "toxic int, before long, word long, n long").groupBy("before", "word").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("toxic"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("ordinary"),
    )
    counted = materialize(counted, "word-pairs")
    total = counted.agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")).first()
    n_toxic, n_ordinary = total["toxic"] or 1, total["ordinary"] or 1
    share = n_toxic / (n_toxic + n_ordinary)
    sizes = [PAIRS] * 3 + [WORDS] * 8

    def tables(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = [np.zeros(size, np.float32) for size in sizes]
        for batch in batches:
            before, word, toxic, ordinary = (column.to_numpy() for column in batch.columns)
            before, word = before.view(np.uint64), word.view(np.uint64)
            pair, first, last = _pair_bucket(before, word), _bucket(before), _bucket(word)
            own = _differs(toxic, ordinary, share)
            own_toxic, own_ordinary = (np.where(own, np.maximum(n - DISCOUNT, 0), 0) for n in (toxic, ordinary))
            both = np.where(own, 0, np.maximum(toxic + ordinary - DISCOUNT, 0) * (toxic + ordinary > 1))
            for table, at, values in zip(sums, (pair,) * 3 + (first,) * 5 + (last,) * 3, (own_toxic, own_ordinary, both) * 2 + (toxic, ordinary) * 2 + (np.ones(len(word)),), strict=True):
                table += np.bincount(at, values, len(table)).astype(np.float32)
        return np.concatenate(sums)

    table = table_sum(counted.select("before", "word", "toxic", "ordinary").coalesce(4), tables)
    parts = np.split(np.zeros(sum(sizes)) if table is None else table.astype(np.float64), np.cumsum(sizes)[:-1])
    own_pairs, both_pairs, kept, both_kept = parts[:2], parts[2], parts[3:5], parts[5]
    firsts, words, follows = [np.maximum(x, 1) for x in parts[6:8]], parts[8:10], parts[10]
    both_firsts = parts[6] + parts[7]
    both_firsts = np.maximum(both_firsts, 1)
    own = _differs(*words, share)
    both_words = np.where(own, 0, np.maximum(sum(words) - DISCOUNT, 0)) / (n_toxic + n_ordinary)
    classes = []
    for k, n in enumerate((n_toxic, n_ordinary)):
        single = both_words + np.where(own, np.maximum(words[k] - DISCOUNT, 0), 0) / n
        rest = np.clip(1 - kept[k] / firsts[k] - both_kept / both_firsts, 0.01, 1)
        classes.append(ClassCounts(own_pairs[k].astype(np.float32), rest.astype(np.float32), single.astype(np.float32), max(1 - single.sum(), 0.01)))
    shared = (follows + 0.5) / (follows + 0.5).sum()
    return ToxicityModel(*classes, *firsts, both_pairs.astype(np.float32), both_firsts, shared.astype(np.float32), whole)


def _differs(toxic: np.ndarray, ordinary: np.ndarray, share: float) -> np.ndarray:
    """Whether an expression's counts show that the classes use it differently, by its distance from an even use."""
    expected = (toxic + ordinary) * share
    return (toxic + ordinary >= RARE) & (np.abs(toxic - expected) > EVIDENCE * np.sqrt(expected * (1 - share) + 1))


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "toxic", text: str = "text", max_rows: int = 16_000) -> ToxicityModel:
    """Learn from at most ``max_rows`` labelled documents, half of them toxic if there are enough.

    ``labels`` holds the key and the label, 1 or 0.  Three in four documents
    are counted; the rest set the scale of the score, weighted so that toxic
    documents have their share among all labels.
    """
    known = labels.select(F.col(key).alias("id"), F.col(label).cast("int").alias("toxic")).where("id is not null and toxic in (0, 1)").groupBy("id").agg(F.max("toxic").alias("toxic"))
    shares = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    drawn = sample_rows(known.where("toxic = 1"), "id", max_rows // 2).union(sample_rows(known.where("toxic = 0"), "id", max_rows // 2))
    examples = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(F.broadcast(drawn), "id")  # max_rows at most
    part = fold(F.concat(F.lit("scale"), F.col("id").cast("string")), 4)
    model = _count(examples.where(part != 0).select("toxic", "text"))
    rated = _rated(examples.where(part == 0).select(F.struct("toxic").alias("kept"), "text"), model).toArrow()
    x, y = rated["ratio"].to_numpy(), rated["toxic"].to_numpy()
    if 0 < y.sum() < len(y):
        model.width = max(5 * float(np.quantile(np.abs(x[y == 0]), 0.9)), 1e-4)
        x = np.tanh(x / model.width)  # far from ordinary texts it no longer matters how far
        weight = np.where(y == 1, shares[1] / y.sum(), shares[0] / (1 - y).sum())
        model.slope, model.bias = _scale(x, y, weight / weight.sum())
    else:
        model.slope, model.bias = 0.0, float(np.log((shares.get(1, 0) + 0.5) / (shares.get(0, 0) + 0.5)))
    return model


def _scale(x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and bias of the logistic curve through the labels, by Newton's method with a small penalty."""
    spread = x.std() or 1.0
    rows, w = np.column_stack((x / spread, np.ones(len(x)))), np.zeros(2)
    penalty = np.diag([1e-4, 1e-6])
    for _ in range(steps):
        p = 0.5 * (1 + np.tanh(0.5 * (rows @ w)))
        slope = rows.T @ (weight * (p - y)) + penalty @ w
        curve = (rows * (weight * p * (1 - p))[:, None]).T @ rows + penalty
        step = np.linalg.solve(curve, slope)
        w -= step / max(1.0, np.abs(step).max() / 2)
    return float(w[0] / spread), float(w[1])


def _rated(rows: DataFrame, model: ToxicityModel) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expressions = Expressions(shared.value.whole)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["kept"], pa.array(shared.value.ratios(batch["text"], expressions))], ["kept", "ratio"])

    return with_results(rows, run, ratio="double")


def score(docs: DataFrame, model: ToxicityModel, keep: list[str | Column], text: str = "text") -> DataFrame:
    """``keep`` columns of every document with score, 0 to 1, higher for likelier toxic."""
    rated = _rated(docs.select(F.struct(*keep).alias("kept"), F.col(text).alias("text")), model)
    odds = F.exp(-(F.tanh(F.col("ratio") / model.width) * model.slope + model.bias))
    return rated.withColumn("score", 1 / (1 + odds)).drop("ratio")

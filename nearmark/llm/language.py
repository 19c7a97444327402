"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearmark.llm.arrays import table_sum, text_chunks, with_results

ORDERS = (2, 3)
UNKNOWN = "und"


@cache
def _code_tables() -> tuple[np.ndarray, np.ndarray]:
    """For each code point: its small letter if that is one code point (a space for no letter), and if it is a letter."""
    letter = np.array([chr(c).isalpha() for c in range(0x110000)])
    small = np.where(letter, np.arange(0x110000), 32).astype(np.uint32)
    for c in np.flatnonzero(letter[:0x2000]):
        if len(lower := chr(c).lower()) == 1:
            small[c] = ord(lower)
    return small, letter


def _ngrams(data: np.ndarray, offsets: np.ndarray, buckets: int) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """For each order the n-grams' buckets and where each text's begin; and which texts have a letter."""
    small, letter = _code_tables()
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    starts = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
    letters = np.concatenate(([0], np.cumsum(letter[codes])))
    has_letter = letters[starts[1:]] > letters[starts[:-1]]
    n = len(starts) - 1
    codes = np.insert(small[codes], np.sort(np.concatenate((starts[:-1], starts[1:]))), 32)  # a space before and after each text
    starts = starts + 2 * np.arange(n + 1)
    grams = []
    for order in ORDERS:
        hashes = np.full(len(codes) - order + 1, order, np.uint32)
        for k in range(order):
            hashes = (hashes ^ codes[k : len(codes) - order + 1 + k]) * np.uint32(0x01000193)
            hashes ^= hashes >> np.uint32(15)
        inside = np.ones(len(codes), bool)
        for k in range(1, order):
            inside[starts[1:] - k] = False  # these reach into the next text
        counts = np.add.reduceat(inside, starts[:-1])
        grams.append((hashes[inside[: len(hashes)]] & np.uint32(buckets - 1), np.concatenate(([0], np.cumsum(counts)))))
    return grams, has_letter


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of the n-gram buckets (rows) in each language (columns)."""

    languages: list[str]
    weights: np.ndarray
    prior: np.ndarray


def fit(docs: DataFrame, text: str = "text", lang: str = "lang", buckets: int = 1 << 14, max_languages: int = 500) -> LanguageModel:
    """Count n-grams per language over all rows whose language isn't null.

    The model takes ``buckets`` numbers for each language.  More than
    ``max_languages`` distinct values are refused, as they are no languages.
    """
    known = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null and text is not null")
    counted = known.groupBy("lang").count().limit(max_languages + 1).collect()
    if len(counted) > max_languages:
        raise ValueError(f"column {lang} has more than {max_languages} distinct values")
    counted.sort(key=lambda row: row["lang"])
    languages = [row["lang"] for row in counted]
    if not languages:
        return LanguageModel([], np.zeros((buckets, 0), np.float32), np.zeros(0))
    place = pa.array(languages)

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        table = np.zeros(buckets * len(languages), np.int64)
        for batch in batches:
            of = pa.compute.index_in(batch["lang"], place).to_numpy(zero_copy_only=False)
            for lo, hi, data, offsets in text_chunks(batch["text"]):
                for grams, ends in _ngrams(data, offsets, buckets)[0]:
                    table += np.bincount(grams * np.uint32(len(languages)) + np.repeat(of[lo:hi], np.diff(ends)), minlength=len(table))
        return table

    table = table_sum(known, count)
    counts = (np.zeros(buckets * len(languages)) if table is None else table).reshape(buckets, -1) + 0.5
    prior = np.array([row["count"] for row in counted], float)
    return LanguageModel(languages, np.log(counts / counts.sum(0)).astype(np.float32), np.log(prior / prior.sum()))


def predict(docs: DataFrame, model: LanguageModel, keep: list[str | Column], text: str = "text") -> DataFrame:
    """``keep`` columns of ``docs`` with lang_pred and score, the language's share of the posterior.

    A text that is null or has no letter gets ``und`` and 0, as every text does
    when the model has learned no language.  Equal scores go to the language
    that sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.struct(*keep).alias("kept"), F.col(text).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = pa.array([*model.languages, UNKNOWN])
        for batch in batches:
            best, share = np.full(len(batch), len(names) - 1), np.zeros(len(batch))
            for lo, hi, data, offsets in text_chunks(batch["text"]) if model.languages else ():
                grams, has_letter = _ngrams(data, offsets, len(model.weights))
                sums = np.tile(model.prior, (hi - lo, 1))
                for buckets, ends in grams:
                    filled = np.flatnonzero(np.diff(ends))
                    if len(filled):
                        for k in range(len(model.languages)):
                            sums[filled, k] += np.add.reduceat(model.weights[:, k][buckets], ends[filled], dtype=np.float64)
                odds = np.exp(sums - sums.max(1, keepdims=True))
                best[lo:hi] = np.where(has_letter, odds.argmax(1), len(names) - 1)
                share[lo:hi] = np.where(has_letter, odds.max(1) / odds.sum(1), 0)
            yield pa.RecordBatch.from_arrays([batch["kept"], names.take(pa.array(best)), pa.array(share)], ["kept", "lang_pred", "score"])

    return with_results(rows, score, lang_pred="string", score="double")

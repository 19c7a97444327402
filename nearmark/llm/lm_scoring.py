"""Document scores from a masked language model: a small network that predicts each word from both sides.

The network sees the two words before and the two after a masked one and
predicts the word's class; the word's share of its class then gives its
probability.  Every word of the corpus is counted, and its share comes from its
own count.  Classes hold words of similar frequency, each about as large a part
of the corpus; the rarest words are one class.  The network's size grows with the vocabulary.  A document's
score is its pseudo-log-likelihood, the sum of the log-probabilities of all
its words, each one masked in turn.

Only the more frequent words travel with the model, a number that grows more
slowly than the vocabulary.  The counts of the others stay in a written table and are
joined to the words of the documents that are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearmark.llm.arrays import WordHasher, table_sum, text_chunks, with_results
from nearmark.operators.materialize import materialize, temporary_tables

HIDDEN = 16
LEAST_IDS, LEAST_CLASSES = 1 << 12, 64  # for small vocabularies; larger ones have more
SIDES = (-2, -1, 1, 2)
SLOT_SHIFT = np.uint64(47)
LISTED = 4  # words that the model lists, for each id
BATCH = 1024
UNIT = 1 << 24  # logarithms are added up as multiples of 1 / UNIT, so that their order doesn't matter


@dataclass(frozen=True)
class Vocabulary:
    """The more frequent words, sorted by hash, with the kind of each; any other word is of the last kind.

    Words of one kind have the same class and count, and so the same
    probability in a given place.  The ``own`` most frequent words are each a
    kind of their own, which is also their id in the network's input.  The rest
    are spread over the remaining ids.  Id ``ids`` stands for places outside a text.

    ``first_words`` and ``first_kinds`` have a slot for each start of a hash, with
    the most frequent word there, so that few words need a search.
    """

    words: np.ndarray
    kinds: np.ndarray
    first_words: np.ndarray
    first_kinds: np.ndarray
    classes: np.ndarray
    log_share: np.ndarray
    totals: np.ndarray
    own: int
    ids: int

    def __call__(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The kinds and the ids of hashed words."""
        slots = (words >> SLOT_SHIFT).astype(np.int64)
        kinds = self.first_kinds[slots]
        rest = np.flatnonzero(self.first_words[slots] != words)
        at = np.searchsorted(self.words, words[rest])
        kinds[rest] = np.where(self.words[at] == words[rest], self.kinds[at], len(self.classes) - 1)
        ids, shared = kinds.copy(), np.flatnonzero(kinds >= self.own)
        ids[shared] = self.own + (words[shared] % np.uint64(self.ids - self.own)).astype(np.int32)
        return kinds, ids


def _id_count(size: int) -> int:
    return max(LEAST_IDS, round(size ** (2 / 3)))


def _vocabulary(words: np.ndarray, counts: np.ndarray, others: int, times: int | None = None) -> Vocabulary:
    """From the more frequent words, how many others there are, and how often these occur together (once each by default)."""
    rest = max(others if times is None else times, 1)
    size, total = len(words) + others, counts.sum() + rest
    ids, n_classes = _id_count(size), max(LEAST_CLASSES, round(size ** (1 / 3)))
    own = min(ids // 2, len(words))
    order = np.lexsort((words, -counts))
    ranked = counts[order]
    classes = np.minimum((np.cumsum(ranked) - ranked / 2) / total * n_classes, n_classes - 1).astype(np.int64)
    new = np.ones(len(words), bool)
    new[own + 1 :] = (np.diff(ranked[own:]) != 0) | (np.diff(classes[own:]) != 0)
    kinds = np.empty(len(words), np.int32)
    kinds[order] = np.cumsum(new) - 1
    totals = np.append(np.bincount(classes, ranked, n_classes), rest)  # the other words are a class
    of_kind, shares = np.append(classes[new], n_classes), np.append(ranked[new], 1)
    other_kind = np.int32(new.sum())
    first_words, first_kinds = np.zeros(1 << 17, np.uint64), np.full(1 << 17, other_kind)
    slots = (words[order] >> SLOT_SHIFT).astype(np.int64)
    slots, at = np.unique(slots, return_index=True)  # the first of each slot is its most frequent word
    first_words[slots], first_kinds[slots] = words[order[at]], kinds[order[at]]
    by_hash = np.argsort(words)
    end = np.array([np.iinfo(np.uint64).max], np.uint64)  # so that a search for any hash ends inside the table
    return Vocabulary(
        np.append(words[by_hash], end), np.append(kinds[by_hash], other_kind), first_words, first_kinds,
        of_kind, np.log(shares / totals[of_kind]), totals / total, own, ids,
    )


def _band(count: str) -> Column:
    """Counts that differ by less than a tenth share a band; 0 for words that occur once."""
    return F.floor(8 * F.log2(count))


def count_words(texts: DataFrame) -> tuple[Vocabulary, DataFrame]:
    """Count every word of the only column on Spark, by its 64-bit hash.

    The second result is a written table of the words (word, n) that occur more than once and aren't in the vocabulary.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column(0), 1 << 22):
                found, times = np.unique(hasher(data, offsets)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], ["word", "n"])

    with temporary_tables(texts.sparkSession):
        counted = texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
        counted = materialize(counted.withColumn("band", _band("n")), "word-counts")
        bands = counted.groupBy("band").agg(F.count("*").alias("words"), F.sum("n").alias("times")).orderBy(F.desc("band")).collect()
        room, least = LISTED * _id_count(sum(b.words for b in bands)), 1 << 10
        for band in bands:  # at most a few hundred, whatever the corpus
            room -= band.words
            if room < 0 or band.band == 0:
                break
            least = band.band
        listed = counted.where(F.col("band") >= least).toArrow()
        others = [b for b in bands if b.band < least]
        rare = materialize(counted.where((F.col("band") < least) & (F.col("n") > 1)).select("word", "n"), "rare-words", keep=True)
    vocabulary = _vocabulary(listed["word"].to_numpy().view(np.uint64), listed["n"].to_numpy(), sum(b.words for b in others), sum(b.times for b in others))
    return vocabulary, rare


def _places(data: np.ndarray, offsets: np.ndarray, hasher: WordHasher, vocabulary: Vocabulary) -> tuple[np.ndarray, ...]:
    """Ids with two places outside around each text, the places of the words among them, the words' kinds, where each text's words begin, and the words."""
    words, starts = hasher(data, offsets)
    ids = np.full(len(words) + 4 * (len(starts) - 1), vocabulary.ids)
    at = np.arange(len(words)) + np.repeat(4 * np.arange(len(starts) - 1) + 2, np.diff(starts))
    kinds, ids[at] = vocabulary(words)
    return ids, at, kinds, starts, words


@dataclass(frozen=True)
class Network:
    """The vocabulary and the network's weights."""

    vocabulary: Vocabulary
    inputs: np.ndarray
    inputs_bias: np.ndarray
    outputs: np.ndarray
    outputs_bias: np.ndarray

    @property
    def weights(self) -> tuple[np.ndarray, ...]:
        return self.inputs, self.inputs_bias, self.outputs, self.outputs_bias

    def hidden(self, ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        rows = [ids[at + side] + k * (self.vocabulary.ids + 1) for k, side in enumerate(SIDES)]
        return np.tanh(sum(self.inputs.take(r, 0) for r in rows) + self.inputs_bias), rows

    def log_probabilities(self, ids: np.ndarray, at: np.ndarray, kinds: np.ndarray, step: int = 1 << 10) -> np.ndarray:
        out, words, ones = np.zeros(len(at)), self.vocabulary, np.ones(len(self.outputs_bias), np.float32)
        for lo in range(0, len(at), step):
            part = at[lo : lo + step]
            logits = self.hidden(ids, part)[0] @ self.outputs
            logits += self.outputs_bias
            kind = kinds[lo : lo + step]
            out[lo : lo + step] = logits[np.arange(len(part)), words.classes[kind]] + words.log_share[kind]
            out[lo : lo + step] -= np.log(np.exp(logits, out=logits) @ ones)
        return out


@dataclass(frozen=True)
class MaskedModel:
    """What every task needs, and a written table of rarer words and their counts."""

    network: Network
    rare: DataFrame


def _start(vocabulary: Vocabulary) -> Network:
    """Small weights that are the same in every run."""
    random, totals = np.random.default_rng(7), vocabulary.totals
    return Network(
        vocabulary,
        random.normal(0, 0.1, (len(SIDES) * (vocabulary.ids + 1), HIDDEN)).astype(np.float32), np.zeros(HIDDEN, np.float32),
        random.normal(0, 0.1, (HIDDEN, len(totals))).astype(np.float32), np.log(np.maximum(totals, 1e-6)).astype(np.float32),
    )


def _train(model: Network, texts: Iterator[pa.Array], turn: int, rounds: int, rate: float = 0.1) -> np.ndarray:
    """AdaGrad over a partition; the weights times the number of words predicted, then that number.

    Each round predicts other words: of every text, those at the places that leave the remainder ``turn``.
    """
    weights = [np.array(w) for w in model.weights]
    squares = [np.full(w.shape, 1e-3, np.float32) for w in weights]
    model = Network(model.vocabulary, *weights)  # shares the arrays that change below
    hasher, random, seen = WordHasher(), np.random.default_rng(11), 0
    ones = np.ones(len(model.outputs_bias), np.float32)
    for column in texts:
        for _, _, data, offsets in text_chunks(column):
            ids, at, kinds, starts, _ = _places(data, offsets, hasher, model.vocabulary)
            classes = model.vocabulary.classes[kinds]
            place = np.arange(len(at)) - np.repeat(starts[:-1], np.diff(starts))
            targets = random.permutation(np.flatnonzero(place % rounds == turn))
            seen += len(targets)
            for lo in range(0, len(targets), BATCH):
                part = targets[lo : lo + BATCH]
                hidden, rows = model.hidden(ids, at[part])
                error = hidden @ model.outputs
                error += model.outputs_bias
                np.exp(error, out=error)
                error /= (error @ ones)[:, None] * np.float32(len(part))
                error[np.arange(len(part)), classes[part]] -= np.float32(1 / len(part))
                back = (error @ model.outputs.T) * (1 - hidden**2)
                rows = np.concatenate(rows)
                order = np.argsort(rows, kind="stable")
                used, first = np.unique(rows[order], return_index=True)
                inputs = np.add.reduceat(back.take(order % len(part), 0), first, axis=0)
                square = squares[0].take(used, 0) + inputs**2
                squares[0][used] = square
                weights[0][used] -= rate * inputs / np.sqrt(square)
                for w, s, slope in zip(weights[1:], squares[1:], (back.sum(0), hidden.T @ error, error.sum(0)), strict=True):
                    s += slope**2
                    w -= rate * slope / np.sqrt(s)
    return np.concatenate([*(w.ravel() * np.float32(seen) for w in weights), np.array([seen], np.float32)]).astype(np.float32)


def fit(docs: DataFrame, text: str = "text", rounds: int = 2) -> MaskedModel:
    """Train on every word of every document, each in one of the rounds.

    In a round each partition trains a copy of the network; their weighted mean begins the next one.
    """
    texts = docs.select(text)
    vocabulary, rare = count_words(texts)
    model = _start(vocabulary)
    for turn in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast(model)
        train = lambda batches, shared=shared, turn=turn: _train(shared.value, (batch.column(0) for batch in batches), turn, rounds)
        table = table_sum(texts, train, in_steps=True)
        if table is None:
            break
        if table[-1]:  # else no text has a word at these places
            parts = np.split(table[:-1] / table[-1], np.cumsum([w.size for w in model.weights])[:-1])
            model = Network(vocabulary, *(p.reshape(w.shape).astype(np.float32) for p, w in zip(parts, model.weights, strict=True)))
    return MaskedModel(model, rare)


def score(docs: DataFrame, model: MaskedModel, keep: list[str | Column], text: str = "text") -> DataFrame:
    """``keep`` columns of every document with n_words, log_likelihood (0 without words) and its mean over words (then null).

    Rows are told apart by number, so null and repeated ids don't matter.  A null text has no words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.network)
    rows = docs.select(F.struct(F.struct(*keep).alias("kept"), F.monotonically_increasing_id().alias("row")).alias("kept"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, vocabulary = WordHasher(), shared.value.vocabulary
        for batch in batches:
            counts, sums, others = np.zeros(len(batch), np.int64), np.zeros(len(batch)), [np.zeros(0, np.uint64)]
            n_others = np.zeros(len(batch) + 1, np.int64)
            for lo, hi, data, offsets in text_chunks(batch["text"]):
                ids, at, kinds, starts, words = _places(data, offsets, hasher, vocabulary)
                counts[lo:hi] = np.diff(starts)
                other = np.flatnonzero(kinds == len(vocabulary.classes) - 1)
                others.append(words[other])
                n_others[lo + 1 : hi + 1] = np.diff(np.searchsorted(other, starts))
                filled = np.flatnonzero(np.diff(starts))
                if len(filled):
                    sums[lo + filled] = np.add.reduceat(shared.value.log_probabilities(ids, at, kinds), starts[filled])
            others = pa.LargeListArray.from_arrays(np.cumsum(n_others), np.concatenate(others).view(np.int64)).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["kept"], pa.array(counts), pa.array(sums), others], ["kept", "n_words", "network", "others"])

    with temporary_tables(docs.sparkSession):
        scored = materialize(with_results(rows, run, n_words="long", network="double", others="array<long>"), "scored")
        found = scored.select("row", F.explode("others").alias("word")).join(model.rare, "word")
        own = found.groupBy("row").agg((F.sum((F.ln("n") * UNIT).cast("long")) / UNIT).alias("own"))
        total = (F.col("network") + F.coalesce("own", F.lit(0.0))).alias("log_likelihood")
        summed = scored.drop("others").join(own, "row", "left").select("kept", "n_words", total)
        summed = materialize(summed, "likelihoods", keep=True)
    mean = F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))
    return summed.select("kept.*", "n_words", "log_likelihood", mean.alias("mean_log_likelihood"))

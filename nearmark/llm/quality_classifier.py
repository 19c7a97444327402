"""A quality classifier learned from trusted documents and unlabelled text only.

The classifier is linear in the text's profile: how often bytes of one class
follow bytes of another, and how much of the text repeats.  It minimises the
non-negative unbiased risk of positive-unlabelled learning.  With the class
prior p, the risk is p * E[loss(positive as 1)] plus
E[loss(unlabelled as 0)] - p * E[loss(positive as 0)], where the difference,
an estimate of the risk on negatives, isn't allowed below zero.

A bounded sample gives a first classifier.  The slope of the risk on unlabelled text is then
summed over all documents, and the classifier moves until it fits them as it did its sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearmark.llm.arrays import WordHasher, table_sum, text_chunks, window_hashes, with_results
from nearmark.llm.sampling import sample_rows

#: Bytes by class; all other ASCII bytes are the class before the last, bytes of other characters the last.
BYTE_CLASSES = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n\r\t", b".", b",", b"!?", b"|", b"#$%&*", b"<>")
N_CLASSES = len(BYTE_CLASSES) + 2
N_FEATURES = N_CLASSES**2 + 3


def _class_table() -> np.ndarray:
    table = np.full(256, N_CLASSES - 2)
    table[128:] = N_CLASSES - 1
    for i, members in enumerate(BYTE_CLASSES):
        table[list(members)] = i
    return table


def profiles(column: pa.Array, hasher: WordHasher, classes: np.ndarray) -> Iterator[np.ndarray]:
    """Feature rows of the texts in order, a run of texts at a time."""
    for lo, hi, data, offsets in text_chunks(column):
        n, sizes = hi - lo, np.diff(offsets)
        owner = np.repeat(np.arange(n), sizes)
        kinds = classes[data]
        same = owner[1:] == owner[:-1]
        pairs = (owner[1:] * N_CLASSES + kinds[:-1])[same] * N_CLASSES + kinds[1:][same]
        rows = np.zeros((n, N_FEATURES), np.float32)
        rows[:, :-3] = np.sqrt(np.bincount(pairs, minlength=n * N_CLASSES**2).reshape(n, -1) / np.maximum(sizes, 1)[:, None])
        words, starts = hasher(data, offsets)
        windows, ends = window_hashes(words, starts, 3)
        for i in np.flatnonzero(np.diff(ends)):
            rows[i, -3] = 1 - len(np.unique(windows[ends[i] : ends[i + 1]])) / (ends[i + 1] - ends[i])
        rows[:, -2] = np.log1p(np.diff(starts))
        rows[:, -1] = rows[:, -2] < np.log(50)
        yield rows


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def fit_profiles(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.03, decay: float = 1e-4) -> QualityModel:
    """Minimise the non-negative risk with the logistic loss, by Adam on all rows at each step."""
    everything = np.concatenate((positive, unlabelled)).astype(np.float64)
    if not len(positive) or not len(unlabelled):
        return QualityModel(np.zeros(N_FEATURES), float(np.log(prior / (1 - prior))))
    mean, scale = everything.mean(0), everything.std(0) + 1e-2
    p, u = (positive - mean) / scale, (unlabelled - mean) / scale
    w, first, second = (np.zeros(N_FEATURES + 1) for _ in range(3))
    w[-1] = np.log(prior / (1 - prior))
    p, u = (np.column_stack((x, np.ones(len(x)))) for x in (p, u))
    for step in range(1, steps + 1):
        at_p, at_u = p @ w, u @ w
        negative_risk = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        negative_slope = u.T @ _sigmoid(at_u) / len(u) - prior * (p.T @ _sigmoid(at_p)) / len(p)
        if negative_risk >= 0:
            slope = negative_slope - prior * (p.T @ _sigmoid(-at_p)) / len(p)
        else:
            slope = -negative_slope  # step back out of the overfitted region
        slope[:-1] += decay * w[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        w -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return QualityModel(w[:-1] / scale, float(w[-1] - (w[:-1] * mean / scale).sum()))


def unlabelled_slope(texts: DataFrame, weights: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slope and curvature, by weights of scaled features, of the mean loss of all ``texts`` (``text``) taken as bad."""
    size = N_FEATURES + 1

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        hasher, classes = WordHasher(), _class_table()
        total = np.zeros(1 + size + size**2)
        for batch in batches:
            for part in profiles(batch["text"], hasher, classes):
                x = np.column_stack(((part - mean) / scale, np.ones(len(part))))
                likely = _sigmoid(x @ weights)
                total += np.concatenate(([len(x)], likely @ x, ((x.T * (likely * (1 - likely))) @ x).ravel()))
        return total

    total = table_sum(texts.select("text"), count)
    means = total[1:] / max(total[0], 1)
    return means[:size], means[size:].reshape(size, size)


def refine(model: QualityModel, texts: DataFrame, unlabelled: np.ndarray, steps: int = 1, damping: float = 0.1) -> QualityModel:
    """Fit to all ``texts`` a model that was fitted to a sample of them.

    The fit to the sample ended at some slope of the unlabelled risk.  Damped Newton steps, each of
    which reads all texts once, lead to where the slope over all texts is the same.  If the
    sample holds all texts, nothing changes, so the care against overfitting carries over.
    """
    mean, scale = unlabelled.mean(0, np.float64), unlabelled.std(0, dtype=np.float64) + 1e-2
    w = np.append(model.weights * scale, model.bias + model.weights @ mean)
    u = np.column_stack(((unlabelled - mean) / scale, np.ones(len(unlabelled))))
    goal = _sigmoid(u @ w) @ u / len(u)
    for _ in range(steps):
        slope, curvature = unlabelled_slope(texts, w, mean, scale)
        w = np.round(w - np.linalg.solve(curvature + damping * np.eye(len(w)), slope - goal), 6)  # sums differ in their last digits with the order of their parts
    return QualityModel(w[:-1] / scale, float(w[-1] - (w[:-1] * mean / scale).sum()))


def fit(docs: DataFrame, trusted: DataFrame, prior: float, key: str = "doc_id", text: str = "text", max_rows: int = 12_000) -> QualityModel:
    """Learn from at most ``max_rows`` trusted documents and all of ``docs``, which count as unlabelled.

    ``trusted`` names the trusted documents in its first column.  ``prior`` is the estimated
    share of good documents in ``docs``, kept within 0.01 and 0.99.  The first classifier comes from as
    many unlabelled documents as trusted ones at most.  A null text counts as empty.
    """
    ids = sample_rows(trusted.select(F.col(trusted.columns[0]).alias("id")).where("id is not null").distinct(), "id", max_rows)
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    others = sample_rows(texts.select("id").where("id is not null").distinct(), "id", max_rows)
    roles = ids.withColumn("role", F.lit(1)).union(others.withColumn("role", F.lit(0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, classes = WordHasher(), _class_table()
        for batch in batches:
            rows = [row.tobytes() for part in profiles(batch["text"], hasher, classes) for row in part]
            yield pa.RecordBatch.from_arrays([batch["role"], pa.array(rows, pa.binary())], ["role", "profile"])

    drawn = texts.join(F.broadcast(roles), "id").select("role", "text").mapInArrow(run, "role int, profile binary").toArrow()  # both sides of max_rows at most
    role = drawn["role"].to_numpy()
    rows = np.frombuffer(b"".join(drawn["profile"].to_pylist()), np.float32).reshape(-1, N_FEATURES)
    order = np.lexsort((*rows[:, -3:].T, rows[:, 0], role))  # the same sums whatever order the rows came in
    role, rows = role[order], rows[order]
    positive, unlabelled, prior = rows[role == 1], rows[role == 0], float(np.clip(prior, 0.01, 0.99))
    first = fit_profiles(positive, unlabelled, prior)
    return refine(first, texts, unlabelled) if len(positive) and len(unlabelled) else first


def score(docs: DataFrame, model: QualityModel, keep: list[str | Column], text: str = "text") -> DataFrame:
    """``keep`` columns of every document with score, the estimated probability that it is good."""
    rows = docs.select(F.struct(*keep).alias("kept"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, classes = WordHasher(), _class_table()
        for batch in batches:
            scores = [_sigmoid(part @ model.weights + model.bias) for part in profiles(batch["text"], hasher, classes)]
            yield pa.RecordBatch.from_arrays([batch["kept"], pa.array(np.concatenate([np.zeros(0), *scores]))], ["kept", "score"])

    return with_results(rows, run, score="double")


def keep_good(docs: DataFrame, model: QualityModel, threshold: float, text: str = "text") -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns."""
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, classes = WordHasher(), _class_table()
        for batch in batches:
            scores = [part @ model.weights + model.bias for part in profiles(batch.column(at), hasher, classes)]
            yield batch.filter(pa.array(_sigmoid(np.concatenate([np.zeros(0), *scores])) >= threshold))

    return docs.mapInArrow(run, docs.schema)

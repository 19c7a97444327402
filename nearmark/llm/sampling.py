"""Bounded, repeatable samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: Column | str, folds: int) -> Column:
    """A row's fold, 0 to ``folds`` - 1, from the CRC-32 of its key as text.  Null for a null key."""
    return F.crc32(F.col(key).cast("string") if isinstance(key, str) else key.cast("string")) % folds


def sample_rows(rows: DataFrame, key: str, size: int) -> DataFrame:
    """At most ``size`` rows, those whose key has the smallest hash: the same ones in every run."""
    return rows.orderBy(F.xxhash64(key, F.lit("sample")), key).limit(size)

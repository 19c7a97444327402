"""Token counts of a corpus for every context limit at once, from an exact histogram of encoded lengths."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: How GPT-2 cuts text into pieces before merging byte pairs.  White space at the end is matched first, without going back over it.
PIECES = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"
#: Stretches of white space that are encoded by themselves, as the pattern would have to go back over all of one.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


@cache
def _encoding(vocabulary: bytes, pieces: str):
    import tiktoken  # only where tokens are counted

    ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in vocabulary.splitlines() if line.strip())}
    return tiktoken.Encoding("corpus", pat_str=pieces, mergeable_ranks=ranks, special_tokens={})


def token_count(encoding, text: str) -> int:
    """The length of the encoded text.  A long white space is a piece of its own, without its last character if a word follows."""
    total = at = 0
    for space in LONG_SPACE.finditer(text):
        end = space.end() - (space.end() < len(text))
        total += len(encoding.encode_ordinary(text[at : space.start()])) + len(encoding.encode_ordinary(text[space.start() : end]))
        at = end
    return total + len(encoding.encode_ordinary(text[at:]))


def length_histogram(docs: DataFrame, vocabulary: str, pieces: str = PIECES, text: str = "text") -> DataFrame:
    """Documents per encoded length: n_tokens, n_docs.  A null text has no token.

    ``vocabulary`` is a file on the driver with a base64 token and its rank on
    each line; its content travels with the tasks.  ``pieces`` must cut white space as the default does.
    """
    with open(vocabulary, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(shared.value, pieces)
        for batch in batches:
            lengths = [token_count(encoding, value.as_py() or "") for value in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64())], ["n_tokens"])

    return docs.select(text).mapInArrow(count, "n_tokens long").groupBy("n_tokens").agg(F.count("*").alias("n_docs"))


def limit_totals(histogram: DataFrame) -> DataFrame:
    """What every context limit keeps, one row for each encoded length that occurs, taken as the limit.

    * docs_from, tokens_from: documents at least this long, and their tokens
    * quantile: share of all documents that are no longer than this
    * tokens_kept: tokens left when every document is cut at this length
    * tokens_cut: tokens lost by that

    Between two such lengths tokens_kept grows by docs_from of the longer one
    with each token of the limit, so the rows answer any limit exactly.  The
    sums run over one row per distinct length, not over documents.
    """
    longer = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tokens = F.col("n_tokens") * F.col("n_docs")
    all_rows = longer.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    summed = histogram.select(
        "n_tokens", "n_docs",
        F.sum("n_docs").over(longer).alias("docs_from"), F.sum(tokens).over(longer).alias("tokens_from"),
        F.sum("n_docs").over(all_rows).alias("all_docs"), F.sum(tokens).over(all_rows).alias("all_tokens"),
    )
    cut = F.col("tokens_from") - F.col("n_tokens") * F.col("docs_from")
    return summed.select(
        "n_tokens", "n_docs", "docs_from", "tokens_from",
        ((F.col("all_docs") - F.col("docs_from") + F.col("n_docs")) / F.col("all_docs")).alias("quantile"),
        (F.col("all_tokens") - cut).alias("tokens_kept"), cut.alias("tokens_cut"),
    )

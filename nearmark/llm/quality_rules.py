"""Quality rules as a short-circuit cascade that runs the most rejecting rule for its cost first.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearmark.llm.arrays import with_results

SYMBOLS = b"#*$%&|<>"
WINDOW = 3


class Text:
    """The measures of one text, each worked out when first asked for.  A null is an empty text."""

    def __init__(self, text: str | None) -> None:
        self.text = text or ""

    @cached_property
    def raw(self) -> bytes:
        return self.text.encode("utf-8", "surrogatepass")

    @cached_property
    def words(self) -> list[bytes]:
        return self.raw.split()  # bytes split at just the six characters above

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, "\t\n\x0b\x0c\r "))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.raw) - len(self.raw.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        return [line for line in self.raw.split(b"\n") if line.strip()]

    @property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside a window of three that the text holds more than once."""
        windows = list(zip(*(self.words[k:] for k in range(WINDOW))))
        counts = Counter(windows)
        if len(counts) == len(windows):
            return 0
        covered = bytearray(len(self.words))
        for i, window in enumerate(windows):
            if counts[window] > 1:
                covered[i : i + WINDOW] = b"\1" * WINDOW
        return sum(covered)

    @cached_property
    def capitals_and_letters(self) -> tuple[int, int]:
        letters = [c for c in self.text if c.isalpha()]
        return sum(map(str.isupper, letters)), len(letters)


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Text], bool]


#: Too short, or more than half of it repeated.
BASE_RULES = (
    Rule("too_few_words", lambda t: t.n_words < 50),
    Rule("repeated_words", lambda t: 100 * t.n_repeat_words > 50 * t.n_words),
)
#: Shares that running prose in any language written with spaces stays well below.
PROSE_RULES = (
    Rule("many_symbols", lambda t: 10 * t.n_symbols > t.n_words),
    Rule("repeated_lines", lambda t: 10 * t.n_dup_lines > 4 * len(t.lines)),
    Rule("mostly_capitals", lambda t: 2 * t.capitals_and_letters[0] > t.capitals_and_letters[1]),
    Rule("few_letters", lambda t: 2 * t.capitals_and_letters[1] < t.word_chars),
    Rule("long_words", lambda t: t.word_chars > 30 * t.n_words),
)
RULES = BASE_RULES + PROSE_RULES


class Cascade:
    """Rules in the order of rejections per second, both estimated on a sample of the texts it sees.

    The first ``first`` texts and then one in ``every`` run through all rules, each timed by itself.
    The order changes only how soon a rejected text is given up, not which texts are rejected.
    """

    def __init__(self, rules: Sequence[Rule], first: int = 20, every: int = 64) -> None:
        self.rules, self.first, self.every = list(rules), first, every
        self.seen = 0
        self.seconds = dict.fromkeys((r.name for r in rules), 1e-9)
        self.rejections = dict.fromkeys((r.name for r in rules), 0)

    def keeps(self, text: Text) -> bool:
        self.seen += 1
        if self.seen > self.first and self.seen % self.every:
            return not any(rule.rejects(text) for rule in self.rules)
        kept = True
        for rule in self.rules:
            start = time.perf_counter()
            rejected = bool(rule.rejects(Text(text.text)))  # a new text, so that each rule pays for its own measures
            self.seconds[rule.name] += time.perf_counter() - start
            self.rejections[rule.name] += rejected
            kept &= not rejected
        self.rules.sort(key=lambda rule: -self.rejections[rule.name] / self.seconds[rule.name])
        return kept


def judge(docs: DataFrame, keep: list[str | Column], measures: Sequence[str] = (), rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """``keep`` columns of every document with the named measures of :class:`Text` and ``kept``, the verdict."""
    rows = docs.select(F.struct(*keep).alias("kept"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cascade = Cascade(rules)
        for batch in batches:
            verdicts, values = [], [[] for _ in measures]
            for value in batch["text"]:
                one = Text(value.as_py())
                verdicts.append(cascade.keeps(one))
                for found, name in zip(values, measures):
                    found.append(getattr(one, name))
            yield pa.RecordBatch.from_arrays([batch["kept"], *(pa.array(v, pa.int64()) for v in values), pa.array(verdicts, pa.bool_())], ["kept", *measures, "verdict"])

    judged = with_results(rows, run, **dict.fromkeys(measures, "long"), verdict="boolean")
    return judged.withColumnRenamed("verdict", "kept")


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """The documents that no rule rejects, with all their columns."""
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cascade = Cascade(rules)
        for batch in batches:
            yield batch.filter(pa.array([cascade.keeps(Text(value.as_py())) for value in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)

"""Documents that share most of their word n-grams, found by a Jaccard similarity join.

Each document is the set of its distinct n-grams, ordered from rare to frequent
over the whole corpus.  Two sets that are similar enough share one of their
first, rarest n-grams, so only these prefixes are joined.  Length, positional and
suffix filters drop most pairs, and the rest are verified on the whole sets.

How many documents hold an n-gram is counted exactly, in one exchange of 32 bits of
each n-gram's hash.  Those that only one document holds come first in the order
and can't be shared, so they only take up places in the prefix: most documents
then have no other n-gram in it and meet no partner at all.

Copies and near copies come in groups, where all pairs would be too many.
Documents with equal sets take part once.  Then, of the documents that share an
n-gram, each is first compared with the one that has it earliest in its order;
after that only documents that aren't connected yet are compared with one another.
No link between different components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearmark.llm.arrays import WordHasher, table_sum, text_chunks, window_hashes
from nearmark.llm.rows import flagged, join_groups, with_value
from nearmark.operators.components import components
from nearmark.operators.materialize import materialize, temporary_tables

SEGMENTS = 32
#: N-grams are counted roughly by the first 18 bits of their hash; those of counters this much above the average count as frequent without being counted exactly.
COUNTER_BITS = 18
FREQUENT = 10_000
#: N-grams that are counted in one group.  A task holds some for each group before it sends them, within these bounds.
GROUP_GRAMS = 8_000_000
HELD_FOR_GROUP = 2_000
HELD_GRAMS = (500_000, 4_000_000)


def gram_sets(column: pa.Array, size: int, hasher: WordHasher) -> Iterator[np.ndarray]:
    """The distinct hashes of each text's ``size``-word n-grams, in order."""
    for _, _, data, offsets in text_chunks(column):
        hashes, ends = window_hashes(*hasher(data, offsets), size)
        for lo, hi in zip(ends, ends[1:]):
            yield np.unique(hashes[lo:hi])


def rough_counts(texts: DataFrame, size: int) -> np.ndarray:
    """How many n-grams of the corpus share each beginning of a hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        hasher, counts = WordHasher(), np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column(0)):
                hashes = window_hashes(*hasher(data, offsets), size)[0]
                counts += np.bincount((hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), minlength=len(counts))
        return counts.astype(np.uint32) if counts.max() < 1 << 32 else counts

    counts = table_sum(texts.select("text"), count)
    return np.zeros(1 << COUNTER_BITS, np.int64) if counts is None else counts


def _profiles(texts: DataFrame, size: int) -> DataFrame:
    """(row, n, two hashes of the set, n-grams in each of 32 segments) of the numbered texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            n, one, other, segments = [], [], [], []
            for grams in gram_sets(batch["text"], size, hasher):
                grams = grams.view(np.int64)
                n.append(len(grams))
                one.append(int(np.sum(grams * np.int64(0x2545F4914F6CDD1D))))
                other.append(int(np.bitwise_xor.reduce(grams * (grams >> 7 | 1), initial=0)))
                segments.append(np.bincount(grams & (SEGMENTS - 1), minlength=SEGMENTS))
            yield pa.RecordBatch.from_arrays([batch["row"], *(pa.array(x, pa.int64()) for x in (n, one, other)), _lists(segments, pa.int32())], ["row", "n", "one", "other", "segments"])

    return texts.select("row", "text").mapInArrow(run, "row long, n long, one long, other long, segments array<int>")


def _lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.concatenate(([0], np.cumsum([len(a) for a in arrays]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *arrays]), kind))


def _sets(texts: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["row"], _lists([grams.view(np.int64) for grams in gram_sets(batch["text"], size, hasher)], pa.int64())], ["row", "grams"])

    return texts.select("row", "text").mapInArrow(run, "row long, grams array<long>")


def _group_bits(grams: int) -> int:
    return max(7, (grams // GROUP_GRAMS).bit_length())


def _packed(rows: np.ndarray, sets: list[np.ndarray], counts: np.ndarray, limit: float, bits: int) -> pa.RecordBatch:
    """The n-grams of some documents, dealt into groups by the first ``bits`` of their hash.

    A group holds the next 32 bits of each hash and its document's number less ``base``, in as few bytes as these need.
    Frequent n-grams are kept whole, in groups of their own that each come from few documents.
    """
    base = int(rows.min())
    kind = np.min_scalar_type(int(rows.max()) - base)
    grams, owners = np.concatenate(sets), np.repeat((rows - base).astype(kind), [len(s) for s in sets])
    order = np.argsort(grams)
    grams, owners = grams[order], owners[order]
    frequent = counts[(grams >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)] > limit
    rare, rare_owners = grams[~frequent], owners[~frequent]
    cuts = np.searchsorted(rare, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
    low = (rare >> np.uint64(32 - bits)).astype(np.uint32)
    found = [(i, a.tobytes(), b.tobytes()) for i, (a, b) in enumerate(zip(np.split(low, cuts), np.split(rare_owners, cuts))) if len(a)]
    if frequent.any():
        found.append((-1 - base % (1 << bits), grams[frequent].tobytes(), owners[frequent].tobytes()))
    groups, grams, owners = zip(*found) if found else [()] * 3
    return pa.RecordBatch.from_arrays(
        [pa.array(groups, pa.int32()), pa.array([base] * len(groups), pa.int64()), pa.array([kind.str] * len(groups), pa.string()), pa.array(grams, pa.binary()), pa.array(owners, pa.binary())],
        ["group", "base", "kind", "grams", "owners"],
    )


def shared_grams(texts: DataFrame, counts: np.ndarray, size: int) -> DataFrame:
    """(row, rank, gram) for each n-gram of the numbered texts that another one holds too; the rank grows with the number of them.

    Of different n-grams with the same beginning of their hash, of 32 bits and more, at most one in some hundred is taken for shared.
    That costs a comparison and changes no result.
    """
    bits = _group_bits(int(counts.sum()))
    limit = 4 * float(counts.mean()) + FREQUENT
    most = min(max(HELD_FOR_GROUP << bits, HELD_GRAMS[0]), HELD_GRAMS[1])
    shared = texts.sparkSession.sparkContext.broadcast(counts)

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, rows, sets, held = WordHasher(), [], [], 0
        for batch in batches:
            for row, grams in zip(batch["row"].to_pylist(), gram_sets(batch["text"], size, hasher)):
                if rows and (held > most or row >> 33 != rows[0] >> 33):
                    yield _packed(np.array(rows), sets, shared.value, limit, bits)
                    rows, sets, held = [], [], 0
                rows.append(row)
                sets.append(grams)
                held += len(grams)
        if rows:
            yield _packed(np.array(rows), sets, shared.value, limit, bits)

    def count(table: pa.Table) -> pa.Table:
        group = table["group"][0].as_py()
        parts = zip(*(table[name].to_pylist() for name in ("base", "kind", "grams", "owners")))
        grams, owners = zip(*((np.frombuffer(g, np.uint32 if group >= 0 else np.uint64), np.frombuffer(o, kind).astype(np.int64) + base) for base, kind, g, o in parts))
        grams, owners = np.concatenate(grams), np.concatenate(owners)
        if group >= 0:
            order = np.argsort(grams)
            grams, owners = grams[order], owners[order]
            begins = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
            sizes = np.diff(begins, append=len(grams))
            ranks = np.repeat(sizes, sizes)
            kept = ranks > 1
            grams, owners, ranks = grams[kept].astype(np.int64) | group << 32, owners[kept], ranks[kept]
        else:
            ranks = shared.value[(grams >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
            grams = (grams >> np.uint64(32 - bits)).astype(np.int64)
        return pa.table({"row": pa.array(owners, pa.int64()), "rank": pa.array(ranks, pa.int64()), "gram": pa.array(grams, pa.int64())})

    packed = texts.select("row", "text").mapInArrow(scatter, "group int, base long, kind string, grams binary, owners binary")
    return packed.groupBy("group").applyInArrow(count, "row long, rank long, gram long")


def _postings(shared: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """(gram, id, n, at) for the shared n-grams in the prefix of each set; ``at`` counts from 0 and includes those that aren't shared."""
    of_row = Window.partitionBy("row")
    placed = shared.withColumn("place", F.row_number().over(of_row.orderBy("rank", "gram"))).withColumn("found", F.count("*").over(of_row))
    placed = placed.join(members.select("row", "n"), "row").withColumn("at", F.col("n") - F.col("found") + F.col("place") - 1)
    return placed.where(F.col("at") <= F.col("n") - F.ceil(F.col("n") * percent / 100)).select("gram", F.col("row").alias("id"), "n", "at")


def _may_link(percent: int) -> Column:
    """Length filter, and positional filter: what is left of both sets from the shared n-gram on must suffice."""
    n, m = F.col("n"), F.col("m")
    left = F.least(n - F.col("at"), m - F.col("to"))
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * left >= percent * (n + m))


def _members(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("row")).union(pairs.select("b")).distinct()


def _beside(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """The pairs (a, b) with the columns of ``rows`` for both, named n_a and n_b and so on."""
    for side in "ab":
        pairs = pairs.join(rows.select(F.col("row").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in rows.columns if c != "row")), side)
    return pairs


def _verified(pairs: DataFrame, members: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough.

    The suffix filter comes first: it bounds the overlap by what each segment
    of the two sets can share.  Only documents in a pair that passes have their whole sets built.
    """
    enough = lambda shared, total: (100 + percent) * shared >= percent * total
    in_segments = F.aggregate(F.zip_with("segments_a", "segments_b", lambda x, y: F.least(x, y)), F.lit(0), lambda x, y: x + y)
    hopeful = _beside(pairs.distinct(), members.select("row", "n", "segments")).where(enough(in_segments, F.col("n_a") + F.col("n_b")))
    hopeful = materialize(hopeful.select("a", "b"), "pairs")
    sets = materialize(_sets(with_value(texts, flagged(_members(hopeful))).where("value = 1"), size), "sets")
    similar = enough(F.size(F.array_intersect("grams_a", "grams_b")), F.size("grams_a") + F.size("grams_b"))
    return materialize(_beside(hopeful, sets).where(similar).select("a", "b"), "links")


def _first_copies(profiles: DataFrame) -> DataFrame:
    """(row, original) for the rows whose set another row has too, the original being the first of them."""
    same_set = ["n", "one", "other"]
    usable = profiles.where("n > 0").select("row", *same_set)
    repeated = usable.groupBy(*same_set).agg(F.min("row").alias("original"), F.count("*").alias("size")).where("size > 1")
    return materialize(join_groups(usable, materialize(repeated, "repeated"), same_set).select("row", "original"), "copies")


def similar_rows(texts: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(row, n_shingles, first) for each row of a numbered table (row, key, text).

    ``first`` is the row with the smallest key among all that links lead to, as a
    struct of keyless, key and row; rows without a key come last, and of equal keys the
    first row counts.  Writes tables for :func:`temporary_tables` to remove.
    """
    counts = rough_counts(texts, size)
    profiles = materialize(_profiles(texts, size), "profiles")
    copies = _first_copies(profiles)
    later = copies.where("row <> original")
    members = materialize(profiles.where("n > 0").join(later, "row", "left_anti").select("row", "n", "segments"), "members")
    single = with_value(texts, flagged(later)).where("value = 0")
    postings = _postings(shared_grams(single, counts, size), members, percent)
    postings = materialize(postings, "postings")

    first = postings.groupBy("gram").agg(F.min(F.struct("at", "id", "n")).alias("first"), F.count("*").alias("size")).where("size > 1")
    first = materialize(first.select("gram", F.col("first.id").alias("b"), F.col("first.n").alias("m"), F.col("first.at").alias("to"), "size"), "first")
    nearest = join_groups(postings, first, ["gram"]).where((F.col("id") != F.col("b")) & _may_link(percent)).select(F.col("id").alias("a"), "b")
    groups = components(_verified(nearest, members, texts, size, percent))

    placed = postings.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    placed = materialize(placed, "placed")
    shares = placed.groupBy("gram", "component").agg(F.count("*").alias("size"))
    mixed = shares.groupBy("gram").agg(F.count("*").alias("parts"), F.sum("size").alias("size"), F.max(F.struct("size", "component"))["component"].alias("largest")).where("parts > 1").drop("parts")
    apart = materialize(join_groups(placed, materialize(mixed, "mixed"), ["gram"]), "apart")
    others = apart.where("component <> largest")
    everyone = apart.select("gram", F.col("id").alias("b"), F.col("n").alias("m"), F.col("at").alias("to"), F.col("component").alias("group"))
    differ = (F.col("component") != F.col("group")) & ((F.col("group") == F.col("largest")) | (F.col("id") < F.col("b")))
    more = _verified(others.join(everyone, "gram").where(differ & _may_link(percent)).select(F.col("id").alias("a"), "b"), members, texts, size, percent)
    groups = materialize(components(groups.toDF("a", "b").union(more)).toDF("row", "component"), "groups")

    # Copies take the component of their original.
    originals = copies.groupBy("original").agg(F.count("*").alias("size")).join(groups.withColumnRenamed("row", "original"), "original", "left")
    originals = materialize(originals.select("original", "size", F.coalesce("component", "original").alias("component")), "originals")
    linked = groups.join(copies, "row", "left_anti").unionByName(join_groups(copies, originals, ["original"]).select("row", "component"))
    node = F.struct(F.col("key").isNull().alias("keyless"), "key", "row")
    rows = texts.select("row", "key").join(profiles.select("row", F.col("n").alias("n_shingles")), "row")
    rows = materialize(rows.join(linked, "row", "left").withColumn("component", F.coalesce("component", "row")), "rows")
    names = materialize(rows.groupBy("component").agg(F.min(node).alias("first"), F.count("*").alias("size")).where("size > 1"), "names")
    named = join_groups(rows, names, ["component"]).select("row", "n_shingles", "first")
    return named.unionAll(rows.join(named.select("row"), "row", "left_anti").select("row", "n_shingles", node.alias("first")))


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of every row of ``docs``: key, n_shingles, component_id.

    Two documents are linked when their sets of ``size``-word n-grams have a
    Jaccard similarity of ``percent`` or more; a document with fewer words has
    its whole sequence as its only n-gram.  component_id is the smallest key
    that links lead to, null if none of these rows has a key.  A document without words
    is linked with nothing.  Rows that repeat a key are linked by their own texts.
    """
    with temporary_tables(docs.sparkSession):
        texts = materialize(docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("row")), "texts")
        groups = similar_rows(texts, size, percent).join(texts.select("row", "key"), "row")
        return materialize(groups.select(F.col("key").alias(key), "n_shingles", F.col("first.key").alias("component_id")), "groups", keep=True)

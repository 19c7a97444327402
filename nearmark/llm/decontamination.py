"""Finding benchmark items inside documents, with DataFrame functions only.

A window of a document, as long as an item, can only be similar to it if they
share a shingle of five words.  Such shared shingles place the windows.  Each window
and each item gets a SimHash fingerprint of its words.  The 64 bits are cut into one
block more than the largest number of bits that may differ, so two fingerprints
within that radius agree in a block, and a join on blocks finds them all.  The
similarity of the shingles, weighted by how often each occurs, then decides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearmark.operators.materialize import materialize, temporary_tables

SHINGLE = 5
RADIUS = 16
#: Rows that are sent to every task; larger tables are joined by shuffling.
BROADCAST_ROWS = 1_000_000
TWO_LANES = (1 << 32) + 1


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), "")


def _shingles(words: Column | str) -> Column:
    """Hashes of every five words in a row; empty for fewer words.

    The outer transform binds the words to a name.  Written out in place, their
    expression would be worked out again for every shingle.
    """

    def hashes(w: Column) -> Column:
        places = F.when(F.size(w) >= SHINGLE, F.sequence(F.lit(1), F.size(w) - (SHINGLE - 1))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.xxhash64(F.slice(w, i, SHINGLE)))

    return F.get(F.transform(F.array(words), hashes), F.lit(0))


def _sent(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and the SimHash of each row's words: a bit is 1 if it is in the hashes of more than half of them.

    Two counters share each sum, one in its upper and one in its lower 32 bits.
    """
    hashes = texts.select(*keys, F.explode("words").alias("word")).withColumn("hash", F.xxhash64("word"))
    sums = [F.sum(F.shiftrightunsigned("hash", k).bitwiseAND(F.lit(TWO_LANES))).alias(f"bits{k}") for k in range(32)]
    counted = hashes.groupBy(*keys).agg(F.count("*").alias("total"), *sums)
    bits = []
    for k in range(32):
        for count, place in ((F.col(f"bits{k}").bitwiseAND(F.lit((1 << 32) - 1)), k), (F.shiftrightunsigned(f"bits{k}", 32), k + 32)):
            bits.append(F.when(2 * count > F.col("total"), F.shiftleft(F.lit(1).cast("long"), place)).otherwise(F.lit(0).cast("long")))
    return counted.select(*keys, reduce(Column.bitwiseOR, bits).alias("fingerprint"))


def _blocks(fingerprint: str, radius: int) -> Column:
    """radius + 1 blocks of the 64 bits as (number, value), as even as possible."""
    wide, rest = divmod(64, radius + 1)
    blocks, place = [], 0
    for number in range(radius + 1):
        width = wide + (number < rest)
        value = F.shiftrightunsigned(fingerprint, place).bitwiseAND(F.lit((1 << width) - 1))
        blocks.append(F.struct(F.lit(number).alias("number"), value.alias("value")))
        place += width
    return F.array(*blocks)


def find_items(docs: DataFrame, items: DataFrame, least: float = 0.8, radius: int = RADIUS, key: str = "doc_id", item_key: str = "item_id", text: str = "text", item_text: str = "text") -> DataFrame:
    """The items that documents hold: key, item key, first_word, n_words, similarity.

    One row for each document and item id, with the most similar window.  Items that share an id are looked for one by one.  Items and
    documents with fewer than five words, without a text or without a key aren't matched.
    """
    with temporary_tables(docs.sparkSession):
        texts = docs.select(F.col(key).alias("doc"), F.col(text).alias("text")).where("doc is not null and text is not null")
        known = items.select(F.col(item_key).alias("item_id"), _words(item_text).alias("words")).where(f"item_id is not null and size(words) >= {SHINGLE}").distinct()
        known = known.withColumn("n", F.size("words")).withColumn("shingles", _shingles("words"))
        known = materialize(known.withColumn("item", F.monotonically_increasing_id()), "items")  # ids may repeat
        item_shingles = known.select("n", F.posexplode("shingles").alias("at", "shingle")).distinct()

        found = texts.select("doc", F.posexplode(_shingles(_words("text"))).alias("place", "shingle"))
        placed = found.join(_sent(item_shingles), "shingle").groupBy("doc", "n", (F.col("place") - F.col("at")).alias("start"))
        windows = materialize(placed.agg(F.collect_set(F.struct("at", "shingle")).alias("placed")), "windows")  # at most one for each shingle of an item

        holders = texts.join(_sent(windows.select("doc").distinct()), "doc", "left_semi").select("doc", _words("text").alias("all"))
        first = F.greatest(F.lit(0), F.least("start", F.size("all") - F.col("n")))
        cut = holders.join(_sent(windows), "doc").withColumn("first", first).select("doc", "n", "start", "first", "placed", F.slice("all", F.col("first") + 1, F.col("n")).alias("words"))
        cut = cut.withColumn("held", F.size("words"))  # fewer than the item's n in a shorter document
        cut = materialize(cut.withColumn("copy", F.xxhash64("words")).dropDuplicates(["doc", "n", "start", "copy"]), "cut")  # copy tells apart rows that repeat a key
        window = ["doc", "n", "start", "first", "copy", "held"]

        # An item can only be in a window that one of its own shingles has placed, so that shingle is part of the key.
        of_items = fingerprints(known, ["item", "n"]).withColumnRenamed("fingerprint", "other")
        block_of = lambda table, name: table.withColumn("block", F.explode(_blocks(name, radius)))
        owners = known.select("item", F.posexplode("shingles").alias("at", "shingle")).join(block_of(of_items, "other"), "item")
        placings = cut.select(*window, F.explode("placed").alias("by")).select(*window, "by.at", "by.shingle")
        near = placings.join(block_of(fingerprints(cut, window), "fingerprint"), window).join(owners, ["n", "at", "shingle", "block"])
        near = near.where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= radius).select(*window, "item").distinct()
        near = materialize(near, "compared")

        weigh = lambda table, keys, name: table.select(*keys, F.explode("shingles").alias("shingle")).groupBy(*keys, "shingle").agg(F.count("*").alias(name))
        window_weights = weigh(cut.select(*window, _shingles("words").alias("shingles")), window, "weight")
        both = near.join(window_weights, window).join(weigh(known, ["item"], "item_weight"), ["item", "shingle"])
        overlap = both.groupBy(*window, "item").agg(F.sum(F.least("weight", "item_weight")).alias("overlap"))
        rated = overlap.withColumn("similarity", F.col("overlap") / (F.col("held") + F.col("n") - 2 * (SHINGLE - 1) - F.col("overlap")))
        rated = rated.where(F.col("similarity") >= least).join(known.select("item", "item_id"), "item")
        best = rated.groupBy("doc", "item_id").agg(F.max(F.struct("similarity", (-F.col("first")).alias("back"), "held")).alias("best"))
        result = best.select(F.col("doc").alias(key), F.col("item_id").alias(item_key), (-F.col("best.back")).alias("first_word"), F.col("best.held").alias("n_words"), "best.similarity")
        return materialize(result, "leaks", keep=True)

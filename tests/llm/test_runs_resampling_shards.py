"""Periodic runs, importance resampling and sharding against plain versions.  All texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from nearmark.llm import periodic_runs, resampling, sharding

ODD = [None, "", " \n\t ", "x", "…", "a b c", "again " * 1500, "… " * 500]
SCHEMA = "doc_id long, text string, runs string, shard string, rank string, score string, key string"


def table(spark, texts, ids=None):
    """Documents with columns named like the operators' own results."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "r", "s", "k", "c", "y") for i, t in zip(ids, texts)], SCHEMA)


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(24, 3 * period):
                found.setdefault((at, end + period - at), period)
            at = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def looping_words(rnd):
    """Words from small vocabularies, with loops, loops of loops, and loops that a wrong word breaks."""
    words = []
    while len(words) < rnd.choice([20, 100, 300]):
        loop = [rnd.randrange(rnd.choice([1, 2, 3, 50])) for _ in range(rnd.choice([1, 2, 3, 5, 8, 9, 13, 16, 17, 31, 40]))]
        if rnd.random() < 0.3:
            loop = loop + loop[: rnd.randrange(len(loop))] + loop
        words += (loop * rnd.randint(1, 8))[: rnd.randint(1, 200)]
        if rnd.random() < 0.3:
            words[rnd.randrange(len(words))] = rnd.randrange(3)
    return [f"w{w}" for w in words]


def test_runs_are_those_of_a_search_with_every_period(spark):
    rnd = random.Random(1)
    texts = [" ".join(looping_words(rnd)) for _ in range(250)] + ODD
    rows = periodic_runs.collapse_runs(table(spark, texts), ["doc_id", "rank"]).orderBy("doc_id").collect()
    found = 0
    for text, row in zip(texts, rows, strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        expected = plain_runs(words)
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert [tuple(r) for r in row.runs] == expected and row.n_words == len(words)
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        found += len(expected)
    assert found > 200


def test_runs_do_not_join_neighbouring_texts(spark):
    rows = periodic_runs.collapse_runs(table(spark, ["a b " * 8] * 20).coalesce(1), ["doc_id"]).collect()
    assert [r.runs for r in rows] == [[]] * 20


def plain_draw(docs, target, percent, least):
    def features(text):
        words = re.findall(r"[0-9a-z\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [zlib.crc32(" ".join(words[i : i + k]).encode()) % 10_000 for k in (1, 2, 3) for i in range(len(words) - k + 1)]

    known = [(i, *features(text)) for i, text in docs]
    s, t = Counter(b for _, _, found in known for b in found), Counter(b for text in target for b in features(text)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    rows = []
    for i, n, found in known:
        share = (int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(map(gain, found))
        rows.append([i, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(share))), None])
    eligible = sorted((row for row in rows if row[1] >= least), key=lambda row: (-row[4], row[0] is None, row[0] or 0))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[5] = rank
    return sorted(map(tuple, rows), key=repr)


def test_the_draw_is_that_of_a_plain_sort(spark):
    rnd = random.Random(2)
    words = [f"{a}{b}" for a in "Lorem ipsum dolor sit über".split() for b in "abcdefgh"]
    texts = [" ".join(rnd.choices(words, k=rnd.randint(1, 60))) for _ in range(300)] + ODD
    ids = [*range(299), None, *range(900, 900 + len(ODD))]
    target = [" ".join(rnd.choices(words[:12], k=30)) for _ in range(20)] + [None]
    got = resampling.resample(table(spark, texts, ids).repartition(5), table(spark, target), percent=20, least_words=10)
    assert sorted(map(tuple, got.collect()), key=repr) == plain_draw(list(zip(ids, texts)), target, 20, 10)
    none = resampling.resample(table(spark, texts).limit(0), table(spark, target).limit(0))
    assert none.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"] and none.count() == 0


@pytest.mark.parametrize("kind", ["long", "string"])
def test_ranks_over_many_segments_and_equal_scores(spark, kind):
    rnd = random.Random(3)
    rows = [(rnd.choice([7, 7, 7, rnd.randrange(1000)]), i) for i in range(5000)]
    scored = spark.createDataFrame(rows, "score long, key long").withColumn("key", F.col("key").cast(kind)).repartition(7)
    ranked = resampling.rank_highest(scored, F.col("score") % 5 > 0, 60, segment_rows=160)
    keys = {i: i if kind == "long" else str(i) for _, i in rows}
    expected = sorted(((-score, keys[i]) for score, i in rows if score % 5), key=lambda r: r)
    got = {r.rank: (-r.score, r.key) for r in ranked.where("rank is not null").collect()}
    drawn = len(expected) * 60 // 100
    assert got == dict(enumerate(expected[:drawn], 1)) and ranked.count() == 5000


def test_shards_stay_when_one_is_added(spark):
    hashes = np.random.default_rng(1).integers(0, 2**64, 40_000, dtype=np.uint64)
    before = sharding.jump_hash(hashes, 1)
    assert not before.any()
    for shards in range(2, 30):
        now = sharding.jump_hash(hashes, shards)
        moved = now != before
        assert (now[moved] == shards - 1).all() and abs(moved.mean() - 1 / shards) < 0.01
        before = now
    assert np.bincount(before).min() > 0.85 * len(hashes) / 29


def test_slots_have_no_gaps_and_files_hold_whole_rows(spark, tmp_path):
    ids = [None, None, 5, 5, *range(100, 400)]
    docs = table(spark, ["t"] * len(ids), ids).repartition(6)
    rows = sharding.assign_shards(docs, 4, ["doc_id", "text"]).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in rows) == sorted((i is None, i or 0) for i in ids)
    for shard in range(4):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and slots
    assert all(r.grown_shard in (r.shard, 4) for r in rows)
    assert sharding.assign_shards(docs.limit(0), 4, ["doc_id"]).count() == 0
    sharding.write_shards(docs, str(tmp_path / "shards"), 4)
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert {(r.doc_id, r.shard) for r in written.collect()} == {(r.doc_id, r.shard) for r in rows} and set(written.columns) == set(docs.columns)
    with pytest.raises(ValueError):
        sharding.assign_shards(docs, 0, ["doc_id"])

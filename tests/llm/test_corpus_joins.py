"""Near copies, benchmark leaks and mixing against brute force.  All texts are made up for the tests."""

import random
from itertools import combinations

import pytest

from nearmark.operators.components import components
from nearmark.llm import decontamination
from nearmark.llm.decontamination import find_items
from nearmark.llm.mixing import mix, targets
from nearmark.llm.ngram_join import similar_groups


def words(rnd, n, vocabulary=4000):
    return [f"w{rnd.randrange(vocabulary)}" for _ in range(n)]


def edited(rnd, text, edits):
    text = list(text)
    for _ in range(edits):
        text[rnd.randrange(len(text))] = f"e{rnd.randrange(10**6)}"
    return text


def test_components_of_chains_stars_and_rings(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 120)] + [(203, 201), (201, 202), (202, 203)] + [(7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 120)} | {202: 201, 203: 201}


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, size, percent):
    rnd = random.Random(size)
    bases = [words(rnd, rnd.choice([20, 60, 150])) for _ in range(12)]
    texts = [" ".join(edited(rnd, base, rnd.choice([0, 0, 1, 1, 2, 3, 5]))) for base in bases for _ in range(25)]
    texts += [None, "", " \t", "one", "One", "one two", "ONE two", *texts[:10], " ".join(words(rnd, 5000))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(3, texts[3], 1), (None, "lost", 1)], "doc_id long, text string, n int")

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set())

    sets, parent = [shingles(t) for t in texts], list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            a, b = sorted((root(i), root(j)))
            parent[b] = a
    got = similar_groups(docs, size, percent).collect()
    assert len(got) == len(texts) + 2
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(i, len(s), root(i)) for i, s in enumerate(sets)} | {(None, 1, None)}
    assert similar_groups(docs.limit(0)).count() == 0


def test_leaks_are_found_and_clean_documents_left_alone(spark):
    rnd = random.Random(8)
    items = [words(rnd, n) for n in (12, 30, 45, 45, 60)]
    docs = {i: words(rnd, 200) for i in range(40)}
    for i in range(0, 20):
        item = items[i % 5]
        docs[i][50:50] = item if i < 15 else [*item[:-1], "changed"]
    docs[20] = items[1][:20]
    docs[21] = items[2]
    rows = [(i, " ".join(t).upper() if i % 2 else "\n ".join(t), "x") for i, t in docs.items()] + [(90, None, "x"), (91, "", "x"), (None, " ".join(items[0]), "x")]
    known = [(k, " ".join(t)) for k, t in enumerate(items)] + [(7, "too short"), (8, None), (None, "no key at all in here")]
    found = find_items(spark.createDataFrame(rows, "doc_id long, text string, item string"), spark.createDataFrame(known, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i % 5) for i in range(20) if i != 15 or (12 - 5) / (12 - 3) >= 0.8} | {(21, 2)}
    assert "Python" not in found._jdf.queryExecution().toString()


def test_only_items_that_placed_a_window_are_compared_with_it(spark, monkeypatch):
    """Thousands of items have the same length and the same first words; two texts share one id."""
    rnd, counts = random.Random(10), {}
    start = words(rnd, 7)
    items = [start + words(rnd, 38) for _ in range(3000)]
    docs = [words(rnd, 60) + items[i] + words(rnd, 60) for i in range(40)] + [words(rnd, 60) + start + words(rnd, 80) for _ in range(40)]
    write = decontamination.materialize
    monkeypatch.setattr(decontamination, "materialize", lambda df, name, **kw: counts.setdefault(name, write(df, name, **kw)) if name != "compared" else counted(df))

    def counted(df):
        table = write(df, "compared")
        counts["pairs"] = table.count()
        return table

    rows = [(i, " ".join(d)) for i, d in enumerate(docs)]
    known = [(0 if i == 1 else i, " ".join(item)) for i, item in enumerate(items)]
    found = find_items(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(known, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, 0 if i == 1 else i) for i in range(40)}
    assert counts["pairs"] < 0.05 * 80 * 3000


def test_a_document_shorter_than_the_item_is_rated_by_its_own_length(spark):
    item = words(random.Random(8), 59)
    docs = spark.createDataFrame([(1, " ".join(item[:52])), (2, " ".join(item[:40]))], "doc_id long, text string")
    found = find_items(docs, spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()
    assert [(r.doc_id, r.first_word, r.n_words, r.similarity) for r in found] == [(1, 0, 52, pytest.approx(48 / 55))]


def test_targets_stop_at_the_limit(spark):
    sizes = {"a": 10, "b": 500, "c": 300, "d": 0, None: 190}
    rows = {r.source: r for r in targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    assert [rows[s].weight for s in ("a", "b", "c", "d", None)] == [5, 2, 1, 5, 2]
    # a stops at 30 and d at 0; the other 970 are shared 2 : 1 : 2.
    assert {s: round(r.target, 6) for s, r in rows.items()} == {"a": 30, "b": 388, "c": 194, "d": 0, None: 388}


def test_a_mix_meets_its_targets_in_any_partitioning(spark):
    rnd = random.Random(9)
    rows = [(i, rnd.choice(["a", "a", "a", "b", "c", None]), " ".join(["w"] * int(rnd.expovariate(0.02))), 1) for i in range(6000)] + [(6000, "a", None, 1), (6001, "b", "", 1), (5, "a", "w w", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int")
    once = sorted(tuple(r) for r in mix(docs).select("doc_id", "size", "copies").collect())
    result = mix(docs.repartition(13))
    assert sorted(tuple(r) for r in result.select("doc_id", "size", "copies").collect()) == once and len(once) == len(rows)
    for source in result.groupBy("source").agg({"taken": "sum", "target": "max", "copies": "max"}).collect():
        assert source["sum(taken)"] == pytest.approx(source["max(target)"], rel=0.02) and source["max(copies)"] <= 3
    assert mix(docs.limit(0)).count() == 0

"""The stages of the corpus pipeline on small rows with null and repeated ids.  All texts are made up for the tests."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, value string"


def prose(rnd, n=80):
    return " ".join(f"word{rnd.randrange(5000)}" for _ in range(n))


def documents(spark, rows):
    """(doc_id, text) as documents with columns named like the pipeline's own."""
    return spark.createDataFrame([(i, t, "en", f"s{len(t or '') % 3}", len(t or ""), "r", "v") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rnd, path = random.Random(5), tmp_path_factory.mktemp("tables")
    docs = documents(spark, [(i, prose(rnd) if i % 4 else "$$$ " * 60 + prose(rnd, 30)) for i in range(120)])
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(80)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, prose(random.Random(99), 40))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


@pytest.mark.parametrize("number", range(len(pipeline.STAGES)))
def test_each_stage_takes_empty_tables_and_keeps_the_columns(spark, folder, number):
    docs = documents(spark, [])
    result = pipeline.STAGES[number][1](spark, docs, folder)
    assert result.count() == 0
    assert result.columns == docs.columns + ["mix_copies"] * (number == len(pipeline.STAGES) - 1)


def kept(stage, spark, folder, rows):
    return sorted(((r.doc_id, r.text) for r in stage(spark, documents(spark, rows), folder).collect()), key=repr)


def test_near_copies_go_by_row(spark, folder):
    a, b, c = (prose(random.Random(i)) for i in range(3))
    rows = [(1, a), (7, a), (7, b), (None, c), (None, c + " end"), (None, a), (8, None), (8, None), (9, "")]
    assert kept(pipeline.drop_near_copies, spark, folder, rows) == sorted([(1, a), (7, b), (None, c), (8, None), (8, None), (9, "")], key=repr)


def test_leaks_go_by_row(spark, folder):
    item, clean = prose(random.Random(99), 40), prose(random.Random(1))
    rows = [(1, clean), (1, clean + " " + item), (None, item), (None, clean), (2, None)]
    assert kept(pipeline.drop_benchmark_leaks, spark, folder, rows) == sorted([(1, clean), (None, clean), (2, None)], key=repr)


def test_the_classifier_and_the_rules_drop_bad_text_alone(spark, folder):
    good, bad = prose(random.Random(1)), "$$$ " * 60 + prose(random.Random(2), 30)
    rows = [(1, good), (None, good), (1, bad), (None, bad)]
    for stage in (pipeline.drop_low_quality, pipeline.drop_rule_breakers):
        assert kept(stage, spark, folder, rows) == sorted([(1, good), (None, good)], key=repr)


def test_the_mix_takes_rows_with_null_and_repeated_ids(spark, folder):
    rnd = random.Random(6)
    docs = documents(spark, [(rnd.choice([None, 1, 2, i]), prose(rnd, rnd.randint(5, 60))) for i in range(600)])
    mixed = pipeline.mix_sources(spark, docs, folder).collect()
    words = lambda rows: sum(len(r.text.split()) * getattr(r, "mix_copies", 1) for r in rows)
    assert words(mixed) == pytest.approx(words(docs.collect()), rel=0.02) and any(r.doc_id is None for r in mixed)
    assert len(mixed) == len({r.text for r in mixed})


def test_the_whole_pipeline(spark, folder):
    result = pipeline.run(spark, folder)
    assert 0 < result.count() <= 90 and result.where("text like '%$$$%'").count() == 0

"""Classifiers, rules, counts and archives on small rows.  All texts, labels and damage are made up for the tests."""

import gzip
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from nearmark.llm import language, lm_scoring, quality_classifier, quality_rules, token_counts, toxicity, warc
from nearmark.llm.arrays import WordHasher, window_hashes

ODD = [None, "", " \n\t ", "x", "…", "a b c", "word " * 3000]
SCHEMA = "doc_id long, text string, lang string, kept string, score string"


def table(spark, texts, langs=None):
    """Documents with columns named like the operators' own results."""
    return spark.createDataFrame([(i, t, langs[i] if langs else None, "k", "s") for i, t in enumerate(texts)], SCHEMA)


def prose(rnd, words, n):
    return " ".join(rnd.choice(words) for _ in range(n)).capitalize() + "."


def test_word_and_window_hashes_tell_texts_apart():
    texts = ["The cat  sat", "the CAT", "", "the cat sat on the cat sat", "é è"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *(len(t.encode()) for t in texts)])
    words, starts = WordHasher()(data, offsets)
    spelled = [w.lower() for t in texts for w in t.split()]
    assert np.diff(starts).tolist() == [3, 2, 0, 7, 2]
    assert all((a == b) == (x == y) for a, x in zip(words, spelled) for b, y in zip(words, spelled))
    windows, ends = window_hashes(words, starts, 3)
    assert np.diff(ends).tolist() == [1, 1, 0, 5, 1]
    assert windows[0] == windows[2] == windows[6] and len(set(windows.tolist())) == 6


def test_language_of_unseen_texts(spark):
    rnd = random.Random(1)
    vocabulary = {"en": "the of and water house with under thing".split(), "de": "der und nicht wasser haus über schön ich".split()}
    langs = [rnd.choice(["en", "de"]) for _ in range(80)]
    docs = table(spark, [prose(rnd, vocabulary[x], 12) for x in langs], langs)
    model = language.fit(docs.where("doc_id < 60"))
    got = {r.doc_id: r for r in language.predict(docs, model, ["doc_id"]).collect()}
    assert all(got[i].lang_pred == langs[i] and 0.5 < got[i].score <= 1 for i in range(60, 80))
    odd = language.predict(table(spark, ODD), model, ["doc_id", "kept"]).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in odd] == [True, True, True, False, True, False, False]
    assert {r.lang_pred for r in language.predict(docs, language.fit(docs.limit(0)), ["doc_id"]).collect()} == {"und"}
    with pytest.raises(ValueError):
        language.fit(docs, max_languages=1)


def test_rule_measures_and_order_free_verdicts(spark):
    text = quality_rules.Text("a b c a b c\nx #1\n\nx #1\n \n")
    assert (text.n_words, text.word_chars, text.n_symbols, text.n_dup_lines, text.n_repeat_words) == (10, 12, 2, 1, 6)
    rnd = random.Random(2)
    texts = [*ODD, *(prose(rnd, ["".join(rnd.choices("abcdefgh", k=5)) for _ in range(500)], rnd.randint(30, 90)) + rnd.choice(["", " #" * 40]) for _ in range(200))]
    expected = [not any(rule.rejects(quality_rules.Text(t)) for rule in quality_rules.RULES) for t in texts]
    docs = table(spark, texts)
    judged = quality_rules.judge(docs, ["doc_id"], ["n_words"]).orderBy("doc_id").collect()
    assert [r.kept for r in judged] == expected and any(expected) and not all(expected)
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [i for i, k in enumerate(expected) if k]


def test_quality_learned_without_bad_examples(spark):
    rnd = random.Random(3)
    words = [f"{a}{b}" for a in "lorem ipsum dolor sit".split() for b in "abcdefgh"]
    good = [rnd.random() < 0.7 for _ in range(400)]
    docs = table(spark, [prose(rnd, words, 70) if g else "$$$ ".join(prose(rnd, words, 70).split()) for g in good])
    trusted = spark.createDataFrame([(i,) for i in range(300) if good[i] and i % 2], "doc_id long")
    model = quality_classifier.fit(docs, trusted, 0.7)
    scores = {r.doc_id: r.score for r in quality_classifier.score(docs.drop("score"), model, ["doc_id"]).collect()}
    assert all((scores[i] >= 0.5) == good[i] for i in range(300, 400))
    assert all(0 <= r.score <= 1 for r in quality_classifier.score(table(spark, ODD).drop("score"), model, ["doc_id"]).collect())
    assert quality_classifier.keep_good(docs, model, 0.5).count() == sum(good)
    assert quality_classifier.fit(docs.limit(0), trusted.limit(0), 0.7).bias > 0


def test_quality_risk_is_that_of_all_documents(spark):
    rnd = random.Random(4)
    texts = [prose(rnd, ["lorem", "IPSUM", "4711", "a|b", "é"], rnd.randrange(1, 90)) for _ in range(60)] + ODD
    docs, hasher = table(spark, texts).select("text").repartition(5), WordHasher()
    x = np.concatenate(list(quality_classifier.profiles(pa.array(texts), hasher, quality_classifier._class_table())))
    mean, scale = x.mean(0, np.float64), x.std(0, dtype=np.float64) + 0.01
    scaled = np.column_stack(((x - mean) / scale, np.ones(len(x))))
    weights = np.random.default_rng(1).normal(size=scaled.shape[1]) / 10
    likely = 1 / (1 + np.exp(-scaled @ weights))
    slope, curvature = quality_classifier.unlabelled_slope(docs, weights, mean, scale)
    assert np.allclose(slope, (likely[:, None] * scaled).mean(0))
    assert np.allclose(curvature, np.einsum("n,ni,nj->ij", likely * (1 - likely), scaled, scaled) / len(x))

    first = quality_classifier.QualityModel(weights[:-1] / scale, 0.2)
    same = quality_classifier.refine(first, docs, x)
    assert np.allclose(same.weights * scale, first.weights * scale, atol=1e-5)
    moved = quality_classifier.refine(first, docs, x[:40], steps=30)
    share = lambda model, rows: (1 / (1 + np.exp(-rows @ model.weights - model.bias))).mean()
    assert share(moved, x) == pytest.approx(share(first, x[:40]), abs=1e-3)  # as many documents look good as in the sample


def test_toxic_words_in_held_out_texts(spark):
    rnd = random.Random(4)
    words = [f"{a}{b}" for a in "river stone cloud light paper".split() for b in "abcdefgh"]
    toxic = [int(rnd.random() < 0.3) for _ in range(600)]
    texts = [prose(rnd, words + ["nastyword", "vileword"] * (2 * t), 80) for t in toxic]
    docs = table(spark, texts).drop("score")
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic) if i < 450], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model, ["doc_id"]).collect()}
    assert np.mean([(scores[i] >= 0.7) == toxic[i] for i in range(450, 600)]) > 0.95
    assert all(0 <= r.score <= 1 for r in toxicity.score(table(spark, ODD).drop("score"), model, ["doc_id"]).collect())
    assert toxicity.score(docs, toxicity.fit(docs, labels.limit(0)), ["doc_id"]).count() == 600


def test_toxic_words_in_other_scripts_and_beside_words_that_begin_alike(spark):
    rnd = random.Random(7)
    han, join = [chr(c) for c in range(0x4E00, 0x4E28)], "".join
    plain = [f"{a}{b}" for a in "river stone cloud light paper".split() for b in "abcdefgh"]
    toxic = [int(rnd.random() < 0.3) for _ in range(900)]
    spaced = lambda t: prose(rnd, plain + (["bloodsucker"] * 3 if t else ["bloodstream"] * 3), 60)
    unspaced = lambda t: join(rnd.choice(han + ["\u6df7\u86cb" if t else "\u6df7\u4e00\u86cb"] * 3) for _ in range(60))
    docs = table(spark, [(spaced, unspaced)[i % 2](t) for i, t in enumerate(toxic)]).drop("score")
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic) if i < 700], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.fit(docs, labels), ["doc_id"]).collect()}
    for script in (0, 1):
        assert np.mean([(scores[i] >= 0.5) == toxic[i] for i in range(700 + script, 900, 2)]) > 0.9


def test_context_limits_against_each_length(spark, tmp_path):
    import base64

    (tmp_path / "bytes").write_bytes(b"".join(base64.b64encode(bytes([i])) + b" %d\n" % i for i in range(256)))
    texts = [*ODD, "ab", "ab", "é"]
    lengths = [len((t or "").encode()) for t in texts]  # each byte is a token of this vocabulary
    rows = token_counts.limit_totals(token_counts.length_histogram(table(spark, texts), str(tmp_path / "bytes"))).collect()
    assert sorted(r.n_tokens for r in rows) == sorted(set(lengths))
    for r in rows:
        assert r.tokens_kept == sum(min(n, r.n_tokens) for n in lengths) and r.docs_from == sum(n >= r.n_tokens for n in lengths)
        assert r.quantile == pytest.approx(np.mean([n <= r.n_tokens for n in lengths]))


def test_white_space_of_any_length_is_counted(spark, tmp_path, monkeypatch):
    import base64

    merges = [b"  ", b"    ", b" a", b"ab", b" ab", b"\n ", b"\xc2\xa0"]
    tokens = [bytes([i]) for i in range(256)] + merges
    vocabulary = b"".join(base64.b64encode(t) + b" %d\n" % i for i, t in enumerate(tokens))
    encoding = token_counts._encoding(vocabulary, token_counts.PIECES)
    usual = token_counts._encoding(vocabulary, token_counts.PIECES.replace(r"\s++$|", ""))
    assert token_counts.token_count(encoding, "ab" + " " * 3_000_000 + "ab") == 1 + 749_999 + 2 + 1
    monkeypatch.setattr(token_counts, "LONG_SPACE", re.compile(token_counts.LONG_SPACE.pattern.replace("1000", "3")))
    rnd = random.Random(11)
    for _ in range(5000):
        text = "".join(rnd.choices("ab1.  \n\t\xa0\x1c", k=rnd.randint(0, 25)))
        assert token_counts.token_count(encoding, text) == len(usual.encode_ordinary(text))


def test_fluent_texts_score_above_shuffled_ones(spark):
    rnd = random.Random(5)
    sentence = lambda: f"the {rnd.choice(['cat', 'dog', 'cow'])} sat on a {rnd.choice(['mat', 'log', 'box'])} and then it slept"
    texts = [" ".join(sentence() for _ in range(20)) for _ in range(150)]
    model = lm_scoring.fit(table(spark, texts))
    shuffled = [" ".join(rnd.sample(t.split(), len(t.split()))) for t in texts[:40]]
    scored = lm_scoring.score(table(spark, [*texts[:40], *shuffled, *ODD]), model, ["doc_id"]).orderBy("doc_id").collect()
    assert all(a.mean_log_likelihood > b.mean_log_likelihood for a, b in zip(scored[:40], scored[40:80]))
    assert [(r.n_words, r.log_likelihood, r.mean_log_likelihood) for r in scored[80:83]] == [(0, 0.0, None)] * 3


def test_a_word_is_as_likely_as_its_own_count_makes_it(spark):
    rare, frequent = [f"rare{i}" for i in range(6000)], ["often"] * 4000 + ["also"] * 2000
    model = lm_scoring.fit(table(spark, [" ".join(random.Random(6).sample(rare + frequent, 12_000))]))
    probe = ["often", "also", "never-seen", *rare]
    often, also, unseen, *others = [r.log_likelihood for r in lm_scoring.score(table(spark, probe), model, ["doc_id"]).orderBy("doc_id").collect()]
    assert often > also > max(others) and max(others) - min(others) < 1e-6 and unseen == pytest.approx(others[0])


def test_the_network_grows_with_the_vocabulary():
    small, large = (lm_scoring._vocabulary(np.arange(n, dtype=np.uint64), np.arange(n) + 2, n) for n in (1000, 1_000_000))
    assert large.ids > small.ids and len(large.totals) > len(small.totals)


def test_archives_give_back_every_page(spark, tmp_path):
    html = ["<p>é</p>", None, "", "<p>é</p>", "a\r\n\r\nWARC/1.1\r\nb", "x" * 100_000]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://example.org/ {i}\n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "archives"))
    rows = {r.fields["warc-record-id"]: r for r in warc.read_archives(spark, str(tmp_path / "archives")).collect()}
    first = {0: 0, 1: 1, 2: 1, 3: 0, 4: 4, 5: 5}
    for i, text in enumerate(html):
        row, data = rows[f"<urn:page:{i}>"], (text or "").encode()
        assert row.problem is None and row.fields["warc-payload-digest"] == f"sha1:{warc.digest(data)}"
        assert row.fields.get("warc-refers-to") == (None if first[i] == i else f"<urn:page:{first[i]}>")
        assert row.payload == (data if first[i] == i else b"")


@pytest.mark.parametrize("packed", [True, False])
def test_records_behind_damage_are_recovered(packed):
    members = [warc._record(i, "http://example.org", b"page %d " % i * 50, None, "2026-01-01T00:00:00Z") for i in range(6)]
    if not packed:
        members = [gzip.decompress(m) for m in members]
    broken = bytearray(members[2])
    broken[len(broken) // 2] ^= 0xFF
    data = b"junk" + members[0] + members[1] + bytes(broken) + members[3] + members[4][:90] + members[5]
    found = list(warc.salvage(data))
    assert [re.search(r"\d", row[3]["warc-record-id"])[0] for row in found if row[4] is not None] == ["0", "1", "3", "5"]
    gaps = [(row[0], row[1]) for row in found if row[4] is None]
    start = 4 + len(members[0]) + len(members[1])
    assert gaps == [(0, 4), (start, len(broken)), (start + len(broken) + len(members[3]), 90)]
    assert sum(row[1] for row in found) == len(data)


def test_archives_are_cut_by_size(spark, tmp_path):
    rnd = random.Random(8)
    texts = ["".join(rnd.choices("abcdefghijklmnop", k=size)) for size in [200_000] * 40 + [3_000_000, 0, 5]]
    pages = spark.createDataFrame([(i, None, t) for i, t in enumerate(texts)], "page_id long, url string, html string").coalesce(1)
    warc.write_archives(pages, str(tmp_path / "w"), file_bytes=500_000)
    sizes = [f.stat().st_size for f in (tmp_path / "w").glob("part-*")]
    assert len(sizes) >= 8 and sorted(sizes)[-2] < 700_000  # only the long page makes a larger file
    read = warc.read_archives(spark, str(tmp_path / "w"))
    found = read.select(read.fields["warc-record-id"].alias("id"), "payload", "problem").collect()
    assert {r.id: r.payload.decode() for r in found} == {f"<urn:page:{i}>": t for i, t in enumerate(texts)}
    assert len(found) == len(texts) and not any(r.problem for r in found)

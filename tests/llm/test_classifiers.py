"""Language, toxicity, URL and resampling models: held-out accuracy and defined results of odd rows."""

from __future__ import annotations

import random

import numpy as np

from fieldfill.llm import importance, language_id, toxicity, url_filter
from fieldfill.llm.text_features import word_hashes

WORDS = {"en": "the of and that with this from have which would there their about".split(),
         "de": "der die und nicht einen durch werden zwischen über schon wieder auch".split()}


def _text(rng, lang, n=40):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


def test_language_model_reads_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(i, _text(rng, lang), lang) for i in range(60) for lang in ("en", "de")]
    rows = [(2 * i + (lang == "de"), t, lang) for i, t, lang in rows]
    odd = [(900, None, "en"), (901, "some words", None), (902, "", "de"), (None, "the and", "en")]
    model = language_id.fit(spark.createDataFrame(rows + odd, "doc_id long, text string, lang string"))
    assert model.languages == ("de", "en")
    assert all(model.predict(_text(rng, lang))[0] == lang for lang in WORDS for _ in range(50))
    found = language_id.identify(spark.createDataFrame(
        [(1, None, "x"), (2, "", "x"), (3, "12 34 !?", "x"), (4, "the and of " * 50_000, "x")],
        "doc_id long, text string, language string"), model)
    got = {r.doc_id: r.language for r in found.collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4)] == ["und", "und", "und", "en"]
    assert [got[i].score for i in (1, 2, 3)] == [0, 0, 0] and 0.5 < got[4].score <= 1


def test_language_model_without_labels_answers_undetermined(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert language_id.fit(empty).predict("the and of") == ("und", 0.0)
    assert language_id.keep_identified(empty).columns == ["doc_id", "text", "lang"]


def test_regularisation_leaves_uninformative_weights_at_zero():
    rng = np.random.default_rng(0)
    examples = [(np.array([y, 2, 3]), np.array([1.0, 0.001, 0.001]), int(y)) for y in rng.integers(0, 2, 200)]
    weights = language_id.train_ftrl(examples, 4, 2)
    assert (weights[2:] == 0).all() and weights[0, 0] > 0 > weights[0, 1]


def test_temperature_undoes_overconfidence():
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 4000)
    right = rng.random(4000) < 0.8
    scores = np.where((labels == 1) == right, 1.0, -1.0)[:, None] * np.array([-5.0, 5.0])
    t = language_id.best_temperature(scores, labels)
    assert abs(1 / (1 + np.exp(-10 / t)) - 0.8) < 0.03


def test_pairs_of_terms_count_beyond_single_terms():
    # Toxic only where both words meet: no sum of single weights separates these texts.
    rng = random.Random(3)
    both, one, other, none = "blorb them today", "blorb it today", "like them today", "like it today"
    rows = [(*toxicity.terms_of(t), y) for t, y in ((both, 1), (one, 0), (other, 0), (none, 1)) for _ in range(100)]
    rng.shuffle(rows)
    model = toxicity.train(rows)
    assert model.score(both) > 0.5 > model.score(one)
    assert model.score(none) > 0.5 > model.score(other)


def test_every_part_of_a_text_without_spaces_counts():
    # Made-up sentences for the test; only the last two characters tell them apart.
    rng = random.Random(4)
    start = lambda: "".join(rng.choice("今天气很好我们起去公园散步然后回家吃饭") for _ in range(30))
    model = toxicity.train([(*toxicity.terms_of(start() + end), y) for end, y in (("坏蛋", 1), ("朋友", 0)) for _ in range(100)])
    assert all(model.score(start() + "坏蛋" + start()) > 0.5 > model.score(start() + "朋友" + start()) for _ in range(20))
    same = start()
    assert set(importance.ngram_buckets(same + "坏蛋")) - set(importance.ngram_buckets(same + "朋友"))
    long = "x" * 40
    assert word_hashes(long + "a")[0] != word_hashes(long + "b")[0]


def test_toxicity_of_odd_rows(spark):
    # Made-up insults for the test.
    docs = spark.createDataFrame(
        [(i, f"word{i % 9} plain text " + ("you blorbface" if i % 2 else "dear friend")) for i in range(80)]
        + [(100, None), (101, ""), (102, "blorbface " * 100_000), (None, "blorbface")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)] + [(100, 1), (101, None), (7, 7), (None, 1)],
                                   "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    got = {r.doc_id: r.toxicity for r in toxicity.with_toxicity(docs, model).collect()}
    assert all((got[i] >= 0.5) == bool(i % 2) for i in range(80))
    assert got[100] == got[101] < 1 and got[102] > 0.5 and got[None] > 0.5
    assert toxicity.fit(docs, labels.where("toxic = 0")).score("blorbface") < 0.5


def test_url_rules_and_model(spark):
    urls = [("http://A.Example.net/en/x?q#f", "a.example.net", "/en/x", "example.net/en/", "allow"),
            ("https://example.net/fr/", "example.net", "/fr/", "net/", "block"),
            ("http://notexample.com/de/1", "notexample.com", "/de/1", None, None),
            ("http://x.example.com/de/1", "x.example.com", "/de/1", "example.com/de/", "block"),
            ("ftp://w.org/fr/#/a", "w.org", "/fr/", "org/fr/", "allow"),
            ("http://w.net", "w.net", "", None, None), ("http://w.net?x=/", "w.net", "", None, None),
            ("a://b://c/d", "b:", "//c/d", None, None), ("no scheme", "", "", None, "allow"),
            ("", "", "", None, "allow"), (None, "", "", None, "allow")]
    df = spark.createDataFrame([(i, u[0], "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: r for r in url_filter.judge(df, "page_id").collect()}
    for i, (_, host, path, rule, verdict) in enumerate(urls):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict in ({verdict} if verdict else {"allow", "block"})
    assert url_filter.judge(df.limit(0), "page_id").count() == 0


def test_url_model_generalises_to_hosts_without_rules(spark):
    rules = (url_filter.Rule("net", "/", "block"), url_filter.Rule("org", "/", "allow"))
    rows = [(i, f"http://{'cheap-pills' if i % 2 else 'news-paper'}{i}.{'net' if i % 2 else 'org'}/a") for i in range(60)]
    rows += [(100, "http://cheap-pills7.com/a"), (101, "http://news-paper8.com/a")]
    got = {r.page_id: r.verdict for r in url_filter.judge(
        spark.createDataFrame(rows, "page_id long, url string"), "page_id", rules).collect()}
    assert (got[100], got[101]) == ("block", "allow")


def test_kth_largest_is_exact(spark):
    values = [1.5, 1.5, -2.0, 1e9, 3.25, 1.5, 3.2500001]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for k in range(1, len(values) + 1):
        assert importance.kth_largest(df, "v", k) == sorted(values, reverse=True)[k - 1]


def test_resampling_prefers_target_like_texts(spark):
    rng = random.Random(5)
    rows = [(i, _text(rng, "en" if i % 4 else "de", 60)) for i in range(200)] + [(500, None), (501, ""), (500, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    target = spark.createDataFrame([(i,) for i in range(100) if i % 4], "doc_id long")
    got = importance.resample(docs, target, keep=0.7).collect()
    assert len(got) == 203
    assert 140 <= sum(r.selected for r in got) <= 144
    kept = [r.doc_id for r in got if r.selected and r.doc_id < 500]
    assert np.mean([i % 4 > 0 for i in kept]) > 0.95
    assert importance.resample(docs.limit(0), target).count() == 0


def test_log_weight_is_the_log_ratio_of_both_models(spark):
    docs = spark.createDataFrame([(1, "a b a b a b"), (2, "c d"), (3, None)], "doc_id long, text string")
    target = docs.where("doc_id = 1").select("doc_id")
    ratios = importance.log_ratios(docs, target)
    got = {r.doc_id: r.log_weight for r in importance.resample(docs, target).collect()}
    expected = {r.doc_id: sum(ratios[b] for b in importance.ngram_buckets(r.text)) for r in docs.collect()}
    assert all(abs(got[i] - expected[i]) < 1e-9 for i in expected) and got[1] > 0 > got[2] and got[3] == 0

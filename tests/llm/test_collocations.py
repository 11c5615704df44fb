"""Phrase mining against a brute-force count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from fieldfill.llm import collocations


def brute_force(rows, least, limit):
    """Per language: (phrase, a, l, r, n, score) in order, counted phrase by phrase."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = {}
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = set()
        for longer, count in candidates.items():
            for size in range(2, len(longer)):
                inside |= {p for i in range(len(longer) - size + 1)
                           if candidates[p := longer[i:i + size]] <= count}
        rows = []
        for p in candidates.keys() - inside:
            score, k = min((1000 * f[p] * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((" ".join(p), f[p], f[p[:k]], f[p[k:]], totals[lang], score))
        rows.sort(key=lambda r: (-r[5], -r[1], r[0].encode()))
        found[lang] = rows[:limit]
    return {lang: rows for lang, rows in found.items() if rows}


def mined(spark, rows, least, limit):
    docs = spark.createDataFrame([(i, *row, "x") for i, row in enumerate(rows)],
                                 "doc_id long, lang string, text string, phrase string").repartition(5)
    found = defaultdict(list)
    best = collocations.best_collocations(collocations.mine_collocations(docs, least), limit)
    for r in best.orderBy("lang", "rank").collect():
        found[r.lang].append((r.phrase, r.a, r.l, r.r, r.n, r.score))
        assert r["rank"] == len(found[r.lang])
    return dict(found)


@pytest.fixture(scope="module")
def rows():
    """Random words with passages that repeat, separators of all kinds, and odd rows."""
    rng = random.Random(3)
    words = ["a", "B", "c", "Été", "long" * 9, "d'e", "中文", "x y", "g-h", "i", "j", "k"]
    passage = " ".join(rng.choice(words) for _ in range(30))
    rows = []
    for i in range(300):
        parts = [rng.choices(words, range(len(words), 0, -1))[0] + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n"])
                 for _ in range(rng.randrange(60))]
        rows.append((rng.choice(["en", "en", "de", None]), "".join(parts) + (passage if i % 7 == 0 else "")))
    return [*rows, ("en", None), (None, ""), ("fr", " .,"), ("es", "one"), ("en", "a a a a a a a " * 20), ("en", "a b " * 3000)]


@pytest.mark.parametrize("block", [1 << 23, 50])
def test_equals_a_count_of_all_phrases(spark, rows, block, monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK", block)
    for least, limit in ((5, 40), (20, 10_000)):
        assert mined(spark, rows, least, limit) == brute_force(rows, least, limit)


def test_full_filters_lose_nothing(spark, rows, monkeypatch):
    """With a filter of eight thousand bits hashes meet often; rare phrases are then counted in vain."""
    monkeypatch.setattr(collocations, "FILTER_BITS", 15)
    assert mined(spark, rows, 5, 1000) == brute_force(rows, 5, 1000)


def test_products_beyond_64_bits_stay_exact(spark, monkeypatch):
    count = 3_000_000_000_000
    entries = spark.createDataFrame(
        [("en", "", "", 9 * count), ("en", "", "a", 2 * count), ("en", "", "b", count + 7), ("en", "a", "", 2 * count),
         ("en", "b", "", count + 7), ("en", "a", "b", count)], "lang string, prefix string, next string, f long")
    monkeypatch.setattr(collocations, "phrase_counts", lambda docs, least: entries)
    row, = collocations.mine_collocations(None).collect()
    assert row.score == 1000 * count * 9 * count // (2 * count * (count + 7))


def test_empty_table_gives_no_phrases(spark):
    assert mined(spark, [], 1, 10) == {}

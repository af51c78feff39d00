"""Quality scores on held-out texts; ranked search and spelling variants against brute force."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tradewind.llm import lexical_search, quality, spelling


def test_quality_of_held_out_texts(spark):
    pick = random.Random(1)
    words = ["".join(pick.choice(["ba", "lo", "mi", "ne", "ru", "ta"]) for _ in range(pick.randrange(1, 5))) for _ in range(400)]
    prose = lambda n: ". ".join(" ".join(pick.choices(words, k=9)).capitalize() for _ in range(n))
    spoil = [str.upper, lambda t: t.replace(" ", " | "), lambda t: t.replace(" ", "### "), lambda t: "\n".join([t[:30]] * 12)]
    docs = [(i, prose(pick.randrange(2, 12)), 1) for i in range(600)]
    docs = [(i, pick.choice(spoil)(t), 0) if i % 4 == 0 else (i, t, q) for i, t, q in docs]
    table = spark.createDataFrame([(i, t, float("nan") if i % 3 else None) for i, t, _ in docs] + [(900, None, 1.0), (901, "", 2.0), (902, "x", None)], "doc_id long, text string, size double")
    labels = spark.createDataFrame([(i, q) for i, _, q in docs if i < 400] + [(901, None)], "doc_id long, quality int")
    for metadata in ((), ("size",)):
        got = {r.doc_id: r.s for r in table.select("doc_id", quality.score_quality(table, labels, metadata).alias("s")).collect()}
        assert len(got) == 603 and all(0 <= s.score <= 1 and s.predicted == (s.score >= 0.7) for s in got.values())
        assert np.mean([got[i].predicted == q for i, _, q in docs if i >= 400]) > 0.97
    none = table.select(quality.score_quality(table, labels.limit(0)).alias("s")).select("s.*").distinct().collect()
    assert [tuple(r) for r in none] == [(0.5, 0)]
    assert table.limit(0).select(quality.score_quality(table.limit(0), labels)).count() == 0


def test_pairs_of_features_equal_their_definition():
    random_ = np.random.default_rng(2)
    machine = quality.FactorisationMachine(50)
    machine.single, machine.constant = random_.standard_normal(50).astype(np.float32), 0.5
    features, x = np.array([3, 7, 20, 41]), np.array([0.5, 1, 2, -1], np.float32)
    pairs = sum(machine.vectors[a] @ machine.vectors[b] * x[i] * x[j] for i, a in enumerate(features) for j, b in enumerate(features) if i < j)
    assert math.isclose(machine.value(features, x), 0.5 + machine.single[features] @ x + pairs, rel_tol=1e-5)


def ranked(docs, queries, top):
    counted = [(i, Counter(re.findall("[0-9a-zé]+", (t or "").lower()))) for i, t in docs]
    counted = [(i, c, c.total()) for i, c in counted if c]
    n_texts, n_terms = len(counted), sum(n for *_, n in counted)
    for item, text in queries.items():
        scores = []
        for i, counts, n in counted:
            length = 25 + 75 * n * n_texts // n_terms
            score = 0
            for term in re.findall("[0-9a-zé]+", text.lower()):
                weight = math.floor(1000 * math.log((2 * n_texts + 2) / (2 * sum(term in c for _, c, _ in counted) + 1)))
                score += weight * (1_000_000_000 * counts[term] // (1000 * counts[term] + 8 * length))
            scores += [(-score, i)] if score else []
        yield from ((item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1))


@pytest.mark.parametrize("block, most_bytes", [(8192, 1 << 20), (7, 300)])
def test_search_equals_brute_force(spark, monkeypatch, block, most_bytes):
    monkeypatch.setattr(lexical_search, "BLOCK_TEXTS", block)
    pick = random.Random(3)
    text = lambda n: " ".join(f"w{int(pick.paretovariate(0.6))}" for _ in range(n))
    docs = [(i, text(pick.choice([1, 8, 60, 300]))) for i in range(200)]
    # Copies tie, and rank by id.
    docs += [(1000 - i, docs[i % 3][1]) for i in range(60)] + [(2000, None), (2001, ""), (2002, "!?"), (2003, "Wé9 wé9")]
    queries = [(str(i), text(pick.randrange(1, 30))) for i in range(25)] + [("a", "wé9, W1"), ("b", "nowhere"), ("c", ""), ("d", None), (None, "w1"), ("e", docs[0][1]), ("e", docs[1][1]), ("e", docs[1][1])]
    joined = {i: t for i, t in queries if i and t} | {"e": " ".join(sorted([docs[0][1], docs[1][1]]))}
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as query", "2 as rank").repartition(3)
    items = spark.createDataFrame(queries, "item_id string, text string")
    got = lexical_search.best_texts(table, items, top=5, most_bytes=most_bytes)
    assert sorted(tuple(r) for r in got.collect()) == sorted(ranked(docs, joined, 5))
    assert lexical_search.best_texts(table.limit(0), items).count() == lexical_search.best_texts(table, items.limit(0)).count() == 0


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "SLICE", 64)
    monkeypatch.setattr(spelling, "HELD_WORDS", 20)
    pick = random.Random(4)
    words = ["".join(pick.choice("aabé") for _ in range(pick.randrange(3, 7))) for _ in range(150)]
    docs = [(i, pick.choice([" ", ", ", "1", "-日"]).join(word.title() if i % 3 else word for word in pick.choices(words, weights=[1 / (k + 1) for k in range(150)], k=40))) for i in range(60)]
    docs += [(900, None), (901, ""), (902, "x" * 500), (903, "x" * 500 + " " + "x" * 500)]
    # "É" isn't an ASCII capital and stays.
    lower = {capital: capital + 32 for capital in range(65, 91)}
    counts = Counter(run.translate(lower) for _, t in docs for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {word: n for word, n in counts.items() if len(word) >= 4 and n >= 3}
    expected, forms = {}, {}
    for word, n in counts.items():
        others = [other for other in counts if near(word, other)]
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None
        expected[word] = [n, len(others), counts.get(forms[word])]
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        expected[word] = (forms[word], root, *expected[word])
    assert sum(root != form for form, root, *_ in expected.values() if form) > 5
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as word", "2 as n")
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(table, least_length=4).collect()}
    assert got == expected
    assert spelling.spelling_variants(table.limit(0)).count() == 0

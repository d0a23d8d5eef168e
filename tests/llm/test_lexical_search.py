"""Ranked search on small built rows, against brute force."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from chalkline.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return Counter(TERM.findall((text or "").translate(UPPER)))


def brute(docs, items, best):
    held = [(i, terms(t)) for i, t in docs]
    n_docs, n_terms = sum(bool(h) for _, h in held), sum(sum(h.values()) for _, h in held)
    found = Counter(t for _, h in held for t in h)
    out = []
    for item, text in items:
        scores = []
        for i, h in held:
            size = 10 + 90 * sum(h.values()) * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * found[t] + 1))) * (10 ** 9 * h[t] // (1000 * h[t] + 8 * size))
                        for t in terms(text) if t in h)
            scores.append((-score, i))
        out += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(s for s in scores if s[0])[:best])]
    return sorted(out)


def frames(spark, docs, items):
    """Rows with extra columns, some named like columns of the operator."""
    return (spark.createDataFrame([(i, t, "s", 1) for i, t in docs], "doc_id long, text string, score string, segment int"),
            spark.createDataFrame([(i, t, "s", 1) for i, t in items], "item_id long, text string, doc_id string, rank int"))


def made_up(seed, n):
    """Texts made up for the test: one word in every text, some frequent and many rare ones, copies and odd texts."""
    rng = random.Random(seed)
    docs = ["the " + " ".join(f"W{int(3000 * rng.random() ** 4)}{rng.choice(' ,.')}" for _ in range(rng.randint(1, 80))) for _ in range(n)]
    return docs + docs[:30] * 3 + [None, "", " .,", "the", "É é ü", "x" * 300_000, "w1 " * 50_000, "w5_w6-W7"]


def test_ranks_equal_brute_force(spark):
    docs = list(enumerate(made_up(1, 500)))
    items = list(enumerate(made_up(2, 70))) + [(900, "nowhere"), (901, "the"), (902, "É W7"), (903, docs[3][1])]
    got = lexical_search.rank_documents(*frames(spark, docs, items)).collect()
    assert sorted(tuple(r) for r in got) == brute(docs, items, 10)


def test_small_segments_and_bundles_give_the_same_ranks(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BUNDLE_ITEMS", 5)
    docs, items = list(enumerate(made_up(3, 200))), list(enumerate(made_up(4, 20)))
    rows, asked = frames(spark, docs, items)
    got = lexical_search.rank_documents(rows.repartition(13), asked, best=3).collect()
    assert sorted(tuple(r) for r in got) == brute(docs, items, 3)


def test_repeated_missing_and_no_rows(spark):
    docs, items = [(1, "a b"), (1, "a b"), (None, "a b"), (2, "c"), (3, "d"), (4, "e")], [(7, "a"), (7, "a"), (8, None)]
    got = lexical_search.rank_documents(*frames(spark, docs, items)).collect()
    assert sorted((r.item_id, r["rank"], r.doc_id) for r in got if r.doc_id) == [(7, 1, 1), (7, 1, 1), (7, 2, 1), (7, 2, 1)]
    assert [r["rank"] for r in got if r.doc_id is None] == [3, 3]
    assert lexical_search.rank_documents(*frames(spark, [], items)).collect() == []
    assert lexical_search.rank_documents(*frames(spark, docs, [])).collect() == []

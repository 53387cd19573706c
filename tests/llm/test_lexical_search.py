"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from stockwright.llm import lexical_search

WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, top):
    counted = [(i, Counter(words(t))) for i, t in docs]
    n_docs = sum(bool(c) for _, c in counted)
    n_words = sum(sum(c.values()) for _, c in counted)
    held = Counter(w for _, c in counted for w in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(words(text))
    found = []
    for item, terms in asked.items():
        scores = []
        for doc_id, c in counted:
            m = 50 + 50 * sum(c.values()) * n_docs // max(1, n_words)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m))
                        for w in terms if c[w])
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        found += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found)


def test_equals_scoring_every_document(spark, monkeypatch):
    rng = random.Random(9)
    # Invented words; the vocabulary is skewed so that many scores tie.
    vocabulary = ["tarun", "melok", "Pisar", "vodal7", "é", "ÉÉ", "漢字", "x"] + [f"w{i}" for i in range(60)]
    prose = [" .-_\n"[rng.randrange(5)].join(rng.choices(vocabulary, [1 / (i + 1) for i in range(68)], k=rng.randint(1, 80)))
             for _ in range(500)]
    docs = [(i * 13 % 997, t) for i, t in enumerate(prose)]
    docs += [(2000, None), (2001, ""), (2002, "..!"), (2003, "tarun " * 9000), (2004, prose[0]), (2004, prose[0]), (None, "w5 w6")]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 12)))) for i in range(20)]
    items += [(30, None), (31, ""), (32, "unheard"), (33, "tarun w3 w3 TARUN"), (33, "w4")]
    made = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, word int").repartition(5)
    asked = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, doc_id string")
    expected = brute(docs, items, 7)
    assert sorted(map(tuple, lexical_search.search(made, asked, 7).collect())) == expected
    monkeypatch.setattr(lexical_search, "PASS_WORDS", 60)
    assert sorted(map(tuple, lexical_search.search(made, asked, 7).collect())) == expected
    assert lexical_search.search(made.where("false"), asked).count() == 0
    assert lexical_search.search(made, asked.where("false")).count() == 0


def test_few_documents_are_scored_exactly():
    rng = random.Random(3)
    texts = [" ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(60)) for _ in range(3000)]
    batch = pa.record_batch({"doc_id": pa.array(range(3000)), "text": pa.array(texts)})
    known = np.unique(lexical_search.word_hashes(pa.array([texts[5]], pa.large_string()))[0])
    blocks = [{name: block.column(name)[0] for name in block.schema.names} for block in lexical_search._index(iter([batch]), known)]
    held = sum(np.bincount(block["word"].values, minlength=len(known)) for block in blocks)
    weights = np.floor(1000 * np.log(6002 / (2 * held + 1))).astype(int)
    ranking = lexical_search.Ranking([np.arange(len(known))], weights, 3000, 180000, 10)
    for block in blocks:
        ranking.add(block)
    assert ranking.best[0][0][0] == 5 and ranking.scored < 600

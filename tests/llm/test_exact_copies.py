"""Groups of equal texts against a plain dictionary."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from stockwright.llm import exact_copies


@pytest.mark.parametrize("fan_in", [2, 16])
def test_equals_dictionary_of_texts(spark, fan_in):
    rng = random.Random(7)
    texts = [None, "", " ", "\t\n", "a b", "a  b", "a b", "A b", "x" * 200000] + ["tarun melok"] * 9
    rows = [(i * 7 % 1009 - 500, rng.choice(texts) if i % 3 else f"own {i}") for i in range(400)]
    rows += [(-600, "tarun \r melok"), (5000, "twice"), (5000, "twice"), (None, "lone"), (None, "tarun melok")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, run string").repartition(9)
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub("[ \t-\r]+", " ", t or ""), []).append(i)
    expected = []
    for t, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        sha = hashlib.sha256(t.encode()).hexdigest()
        expected += [(i, keep, len(ids), sha) for i in ids]
    found = exact_copies.mark_copies(docs, fan_in).collect()

    def order(r):
        return (r[0] is None, r[0] or 0, r[3])

    assert sorted([(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found], key=order) == sorted(expected, key=order)
    kept = [r for r in found if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)


def test_empty_table(spark):
    assert exact_copies.mark_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0

"""Token alignment against a pair-by-pair count with the tokenizers' own libraries."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest

from stockwright.llm import token_alignment


def brute(rows, folder):
    """Tokens, groups, links and corpus counts, from byte ranges compared one by one."""
    import sentencepiece
    from tokenizers import Tokenizer
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = token_alignment._byte_letters()

    def ranges(tokens):
        at = 0
        for i, spelled in tokens:
            yield i, at, at + len(spelled)
            at += len(spelled)

    found, counts = [], Counter()
    for doc_id, text in rows:
        a = b = []
        if text:
            a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
            b = [(i, bytes([int(p[3:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
                 for i in second.encode(text) for p in [second.id_to_piece(i)]]
            if not b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
                a = b = []
        a, b = list(ranges(a)), list(ranges(b))
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [",".join(str(i) for i, s, _ in a if lo <= s < hi) + "|" + ",".join(str(j) for j, s, _ in b if lo <= s < hi)
                  for lo, hi in zip([0, *cuts], cuts)]
        counts.update(links)
        found.append((doc_id, len(a), len(b), len(groups), links, ";".join(groups)))
    most = {j: max(n for (_, k), n in counts.items() if k == j) for _, j in counts}
    return sorted((d, n_a, n_b, g, len(links), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links),
                   hashlib.sha256(s.encode()).hexdigest() if s else "") for d, n_a, n_b, g, links, s in found)


def test_equals_pairwise_overlaps(spark):
    rng = random.Random(4)
    # Invented words, with markup, control characters and letters of several scripts between them.
    odd = ["<|endoftext|>", "<s>", "\n\n  ", "\t", "naïve", "漢字", "🙂", "don't", "1234", "\x00", "thth" * 9, "   ", "%%==", "\r\n"]
    rows = [(i, "".join(rng.choice(odd + ["tarun", " melok", " the", " onen", " "]) for _ in range(rng.randint(1, 60))))
            for i in range(60)]
    rows += [(100, None), (101, ""), (102, " "), (103, "a▁b"), (104, rows[0][1]), (104, rows[0][1]), (105, "ab " * 3000)]
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, pair int").repartition(3)
    files = [os.path.join(folder, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    assert sorted(map(tuple, token_alignment.align_tokens(docs, *files).collect())) == brute(rows, folder)
    assert token_alignment.align_tokens(docs.where("false"), *files).count() == 0


def test_bitmaps_hold_documents_and_multiplicities():
    import numpy as np
    keys = np.array([5 * 4096 + 7, 5 * 4096 + 8, 5 * 4096 + 7, 9 * 4096 + 4095])
    made = token_alignment._bitmaps(keys, np.array([1, 3, 4, 1]))
    assert made["pair"].to_pylist() == [5, 9]
    assert made["n_docs"].to_pylist() == [2, 1] and made["n_links"].to_pylist() == [8, 1]


def test_unordered_merges_are_refused(tmp_path):
    import json
    made_up = {"model": {"vocab": {"a": 0, "b": 1, "ab": 3, "ba": 2}, "merges": ["a b", "b a"]}, "added_tokens": []}
    path = tmp_path / "vocabulary.json"
    path.write_text(json.dumps(made_up))
    with pytest.raises(ValueError):
        token_alignment.ByteLevel(str(path)).token_bytes

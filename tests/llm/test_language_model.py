"""The interpolated model against one that counts word pairs in dictionaries."""

import math
from collections import Counter, defaultdict
from random import Random

import pytest
from feedledger.llm import language_model

SCHEMA = "doc_id long, text string, held_out boolean, tuned boolean"


def _rows():
    """Made-up texts over a small vocabulary, with odd ones: null, empty, white space only, repeated and long."""
    rng = Random(5)
    words = [f"w{k}" for k in range(300)] + ["Ünder", "a b"]
    texts = [" ".join(words[min(int(rng.expovariate(0.02)), 301)] for _ in range(rng.randrange(1, 60))) for _ in range(300)]
    texts += [None, "", " \n\t ", texts[0], texts[0].upper(), " ".join(texts[:80]), "never seen anywhere else"]
    rows = [(k, text, k % 5 == 1, k % 4 == 0) for k, text in enumerate(texts)]
    return rows + [rows[3], (None, texts[4], None, None)]


def _brute_force(rows):
    tokens = [[None, *(text or "").encode().lower().split(), None] for _, text, _, _ in rows]
    pairs = [list(zip(t, t[1:], strict=False)) for t in tokens]
    count = lambda keep: (Counter(w for p, r in zip(pairs, rows, strict=True) if keep(r) for _, w in p),
                          Counter(x for p, r in zip(pairs, rows, strict=True) if keep(r) for x in p))
    every, every_pair = count(lambda r: not r[2])
    part, part_pair = count(lambda r: not r[2] and not r[3])
    types = len(every) + 1

    def estimates(a, b, one, two):
        return two[a, b] / max(one[a], 1), one[b] / max(one.total(), 1), 1 / types

    bucket = lambda n: math.ceil(math.log2(n + 1))
    held = [(bucket(part[a]), estimates(a, b, part, part_pair)) for p, r in zip(pairs, rows, strict=True) if r[3] and not r[2] for a, b in p]
    mixture = defaultdict(lambda: [1 / 3] * 3, {0: [0, 0.5, 0.5]})
    for _ in range(30):
        total = defaultdict(lambda: [0.1] * 3, {0: [0, 0.1, 0.1]})
        for g, each in held:
            share = [m * e for m, e in zip(mixture[g], each, strict=True)]
            total[g] = [t + s / sum(share) for t, s in zip(total[g], share, strict=True)]
        mixture.update({g: [x / sum(t) for x in t] for g, t in total.items()})
    score = lambda p: sum(
        math.log10(sum(m * e for m, e in zip(mixture[bucket(every[a])], estimates(a, b, every, every_pair), strict=True))) for a, b in p
    )
    return [(len(p), sum(every[b] > 0 for _, b in p), every.total(), score(p)) for p in pairs]


@pytest.mark.parametrize("partitions", [1, 7])
def test_scores_equal_those_of_a_model_in_dictionaries(spark, monkeypatch, partitions):
    monkeypatch.setattr(language_model, "RANGE_BYTES", 5000)
    rows = _rows()
    documents = spark.createDataFrame(rows, SCHEMA).repartition(partitions, "doc_id")
    found = sorted(((r.doc_id is None, r.doc_id), r.n_tokens, r.n_known, r.train_tokens, r.score) for r in language_model.score_documents(documents).collect())
    wanted = sorted(((r[0] is None, r[0]), *x) for r, x in zip(rows, _brute_force(rows), strict=True))
    assert [f[:4] for f in found] == [w[:4] for w in wanted]
    assert [f[4] for f in found] == pytest.approx([w[4] for w in wanted], rel=2e-3)


def test_without_training_documents_every_word_is_unknown(spark):
    documents = spark.createDataFrame([(1, "a b", True, False), (2, None, True, True)], SCHEMA)
    rows = language_model.score_documents(documents).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in rows) == [(1, 3, 0, 0), (2, 1, 0, 0)]
    assert all(math.isfinite(r.score) and math.isfinite(r.base_score) for r in rows)

"""Ranked search, periodic runs and quality rules against brute force on small tables made here."""

import hashlib
import math
import re
from collections import Counter
from fractions import Fraction
from random import Random

import numpy as np
import pytest

from feedledger.llm import quality_rules, ranked_search, word_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, source string, score double, host string, n_words string, numbers string"
#: Null, empty, blank, symbols only, one long word, many equal words, non-ASCII spaces and repeated lines.
ODD = [None, "", " \t\n ", "#*|<> $$$ 42", "É" * 5000, "word " * 3000, "a b c " * 9, "x y\n\nx y\n x y\nx y\r\n", "Ab aB AB ab\x0bab"]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts of few words, so that scores tie and stretches recur; one repeated row."""
    random = Random(11)
    words = "the of Sun moon ñu tide reef 42 x".split()
    out = []
    for k in range(160):
        text = random.choices(words, [40, 30, 5, 5, 3, 2, 1, 1, 1], k=random.choice([3, 25, 60, 200]))
        if k % 4 == 0:
            a, p = random.randrange(len(text)), random.randint(1, 9)
            text = [w if i < a + p else text[a + (i - a) % p] for i, w in enumerate(text)]
        out.append((k, random.choice([" ", "\n", "  "]).join(text), f"s{k % 3}"))
    out += [(1000 + k, text, None) for k, text in enumerate(ODD)]
    return [*out, out[7]]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([(*r, 1.0, "h", "n", "m") for r in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_search_ranks_like_scoring_every_document(spark, rows, documents):
    items = [(1, "the moon of the SUN"), (2, "tide tide reef"), (3, "42 ñu"), (4, None), (5, "absent"), (6, "of"), (2, "tide tide reef"), (None, "sun")]
    found = ranked_search.search(documents, spark.createDataFrame(items, "item_id long, text string"), 7).collect()
    counted = [(i, c) for i, text, _ in rows if (c := Counter(TERM.findall(_fold(text))))]
    n, length = len(counted), sum(c.total() for _, c in counted)
    want = []
    for item, text in dict(items[:6]).items():
        scores = []
        terms = TERM.findall(_fold(text))
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in c for _, c in counted) + 1))) for t in terms}
        for i, c in counted:
            m = 75 + 25 * c.total() * n // length
            scores.append((-sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms), i))
        want += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:7]) if s < 0]
    assert sorted(map(tuple, found)) == sorted(want)
    assert len(want) > 20


def test_search_keeps_its_least_score_over_many_runs(spark):
    random = Random(2)
    texts = [(k, " ".join(random.choices("a b c d e f g h".split(), range(1, 9), k=12))) for k in range(3000)]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c h h"), (2, "g h")], "item_id long, text string")
    whole = ranked_search.search(documents.coalesce(1), items, 5).collect()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        small = ranked_search.search(documents.repartition(4), items, 5).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, whole)) == sorted(map(tuple, small))


def test_search_of_nothing(spark, documents, nothing):
    items = spark.createDataFrame([(1, "the")], "item_id long, text string")
    assert ranked_search.search(nothing, items).isEmpty()
    assert ranked_search.search(documents, items.limit(0)).isEmpty()


def _runs(words: list) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for p in range(1, len(words) // 3 + 1):
        i = 0
        while i < len(words) - p:
            begin = i
            while i < len(words) - p and words[i] == words[i + p]:
                i += 1
            if i > begin and i + p - begin >= max(24, 3 * p):
                found.setdefault((begin, i + p), p)
            i += i == begin
    return sorted((a, b - a, p) for (a, b), p in found.items())


def test_periodic_runs_match_comparing_all_words(rows, documents, nothing):
    found = word_runs.periodic_runs(documents)
    texts = {i: WORD.findall(text or "") for i, text, _ in rows}
    got = found.collect()
    assert len(got) == len(rows)
    assert sum(bool(r.runs) for r in got) > 10
    digests = {r.doc_id: r for r in word_runs.summarize_runs(found).collect()}
    for r in got:
        words, runs = texts[r.doc_id], _runs(texts[r.doc_id])
        dropped = {k for a, n, p in runs for k in range(a + p, a + n)}
        collapsed = " ".join(w for k, w in enumerate(words) if k not in dropped)
        assert (r.n_words, [tuple(x) for x in r.runs], r.collapsed) == (len(words), runs, collapsed)
        best = max(runs, key=lambda x: (Fraction(x[1], x[2]), -x[0], -x[2]), default=(None,) * 3)
        milli = 1000 * best[1] // best[2] if runs else None
        lines = "".join(f"{a},{n},{p}\n" for a, n, p in runs)
        sha = [hashlib.sha256(x.encode()).hexdigest() for x in (lines, collapsed)]
        assert tuple(digests[r.doc_id]) == (r.doc_id, len(runs), *best, milli, *sha)
    assert word_runs.summarize_runs(word_runs.periodic_runs(nothing)).isEmpty()


def test_common_extensions_of_all_pairs_of_places():
    random = Random(4)
    for _ in range(60):
        text = random.choices(range(random.randint(1, 3)), k=random.randint(2, 40))
        symbols = np.array([-1, *text, -2])
        levels = word_runs.recompress(symbols)
        pairs = [(i, j) for i in range(1, len(text) + 1) for j in range(1, len(text) + 1) if i != j]
        for grammar, order in ((levels, symbols), (word_runs.mirrored(levels), symbols[::-1])):
            found = word_runs.common_extensions(grammar, *np.array(pairs).T)
            for (i, j), n in zip(pairs, found.tolist(), strict=True):
                assert (order[i : i + n] == order[j : j + n]).all()
                assert order[i + n] != order[j + n]


def test_measures_match_counting_by_hand(rows, documents, nothing):
    got = quality_rules.judge(documents).collect()
    assert len(got) == len(rows)
    texts = {i: text or "" for i, text, _ in rows}
    for r in got:
        text = texts[r.doc_id]
        words = WORD.findall(text)
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        times = Counter(windows)
        repeated = {k + d for k, w in enumerate(windows) if times[w] > 1 for d in range(8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        want = (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines), len(lines) - len(set(lines)), len(repeated))
        assert tuple(r[m] for m in quality_rules.MEASURES) == want
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.kept and r.base_failed)
    assert quality_rules.judge(nothing).isEmpty()


def test_hosts_are_judged_by_shrunk_rates(spark):
    """Made-up hosts: one good and one bad with many documents, and one with a single bad document."""
    random = Random(3)
    good = lambda: " ".join("".join(random.choices("abcdefgh", k=5)) for _ in range(40))
    rows = [(k, good(), "good") for k in range(400)] + [(1000 + k, "too short" if k % 10 else good(), "bad") for k in range(400)]
    rows += [(2000 + 10 * h + k, "too short" if h == k == 0 else good(), f"small{h}") for h in range(30) for k in range(1 + (h > 0))]
    rows += [(5000, good(), None)]
    found = {r.doc_id: r for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(found[k].kept for k in range(400))
    assert not any(found[1000 + k].kept for k in range(400))
    assert not found[1000].base_failed
    assert 0.05 < found[2000].host_failure < 0.95
    assert found[5000].kept
    assert found[5000].host_failure is None

"""The bounds and the block-wise search behind the benchmark leaks, against brute force. All texts are made up."""

from random import Random

import numpy as np

from feedledger.llm import benchmark_leaks


def test_no_common_subsequence_is_longer_than_the_shared_places():
    random = Random(1)
    items = [np.array(random.choices(range(1, 12), k=n)) for n in (3, 20, 70, 140)]
    places = benchmark_leaks.word_places(items, 12)
    words = np.array(random.choices(range(1, 13), k=400))
    item = np.array(random.choices(range(4), k=200))
    start = np.array(random.choices(range(300), k=200))
    end = start + np.array(random.choices(range(1, 100), k=200))
    shared = benchmark_leaks.shared_places(words, places, item, start, end, size=500)
    for k, a, b, n in zip(item, start, end, shared.tolist(), strict=True):
        part = set(words[a:b].tolist())
        assert n == sum(w in part for w in items[k].tolist())
        assert n >= benchmark_leaks.common_subsequence(benchmark_leaks._masks(items[k]), words[a:b])


def test_items_of_few_words_are_found_where_they_stand_together(spark):
    texts = [(1, "The moon is up."), (2, "up, moon is the"), (3, "moon is"), (4, "is up moon"), (5, None), (1, "The moon is up.")]
    benchmark = [(1, "moon is up"), (2, "Moon"), (3, "sun"), (4, ""), (5, "moon  IS up"), (None, "moon")]
    found = benchmark_leaks.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(benchmark, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.first_word) for r in found.collect()) == [(1, 1, 1), (1, 2, 1), (1, 5, 1), (2, 2, 1), (3, 2, 0), (4, 2, 2)]


def test_a_benchmark_in_blocks_gives_the_same_leaks(spark, monkeypatch):
    random = Random(6)
    word = lambda: "".join(random.choices("th er on an re in".split(), k=3))
    items = [(k, " ".join(word() for _ in range(random.randint(2, 70)))) for k in range(24)]
    texts = [(k, " ".join([word() for _ in range(60)] + [items[k][1]] * (k % 2) + [word() for _ in range(60)])) for k in range(24)]
    documents, benchmark = (spark.createDataFrame(rows, f"{name} long, text string") for rows, name in ((texts, "doc_id"), (items, "item_id")))
    expected = {(k, k) for k in range(1, 24, 2)}
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(documents, benchmark).collect()} == expected
    monkeypatch.setattr(benchmark_leaks, "BLOCK_CHARS", 4000)
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(documents, benchmark).collect()} == expected


def test_the_space_comes_from_all_documents(spark, monkeypatch):
    numbered = spark.range(9000).selectExpr("id doc_id", "element_at(array(x'0100', x'0200', x'0300'), cast(id % 3 as int) + 1) numbers")
    seen, add_up = [], benchmark_leaks._sum_matrices
    monkeypatch.setattr(benchmark_leaks, "_sum_matrices", lambda rows, *rest: seen.append(rows.count()) or add_up(rows, *rest))
    benchmark_leaks.latent_space(numbered, 3, np.uint16)
    assert seen == [9000, 9000]


def test_words_get_the_sums_of_the_passages_that_hold_them():
    random = np.random.default_rng(1)
    words, weighted = random.integers(0, 50, 3 * benchmark_leaks.RUN + 7), random.standard_normal((50, 4)).astype(np.float32)
    total, expected = np.zeros((50, 4)), np.zeros((50, 4))
    benchmark_leaks.add_image(words, weighted, total)
    for a in range(0, len(words), benchmark_leaks.PASSAGE):
        known = [w for w in words[a : a + benchmark_leaks.PASSAGE] if w]
        for w in known:
            expected[w] += weighted[known].sum(axis=0)
    assert np.allclose(total, expected, atol=1e-2)
    benchmark_leaks.add_image(np.zeros(5, int), weighted, total)
    assert np.allclose(total, expected, atol=1e-2)

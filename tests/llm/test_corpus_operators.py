"""Corpus operators on small tables made here, against brute force where results are exact.

All texts, names, numbers and tokens are made up for the tests.
"""

import hashlib
import math
import re
import zlib
from collections import Counter
from datetime import datetime
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedledger.llm import (
    archive_fixity, benchmark_leaks, language_id, language_model, mixing, near_duplicates, page_text, span_hashes, url_lists,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, label string"
SYLLABLES = {"en": "th er on an re in ed nd ou ea ti es".split(), "fr": "é è eau oi ment que ai ou eux çon vi pa".split()}


def _words(random: Random, lang: str, n: int) -> list[str]:
    return ["".join(random.choices(SYLLABLES[lang], k=random.randint(1, 3))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict[int, tuple]:
    random, out = Random(1), {}
    for k in range(60):
        lang = "en" if k % 3 else "fr"
        out[k] = (" ".join(_words(random, lang, random.randint(20, 150))), lang, f"s{k % 4}")
    for k in range(60, 70):  # copies of one text with one word changed, and an exact one
        words = out[1][0].split()
        words[k - 60] = "changed" if k < 69 else words[k - 60]
        out[k] = (" ".join(words), "en", "s0")
    odd = [None, "", "   ", "42 !!", "a", "word " * 3000, "É" * 5000]
    return out | {100 + k: (text, None, None) for k, text in enumerate(odd)}


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, lang, source, None, "x") for i, (t, lang, source) in texts.items()]
    return spark.createDataFrame([*rows, rows[5], (None, "no id here", "en", "s1", 1, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_all_pairs(documents, texts, nothing):
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_classes(documents).collect()}
    sets = {}
    for i, (text, _, _) in texts.items():
        words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
        sets[i] = Counter(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else Counter()
    least = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and (sets[a] & sets[b]).total() >= 0.8 * (sets[a] | sets[b]).total():
                old, new = max(least[a], least[b]), min(least[a], least[b])
                least = {i: new if c == old else c for i, c in least.items()}
    assert {i: r.class_id for i, r in found.items()} == least
    assert found[1].class_size == Counter(least.values())[1]
    assert near_duplicates.near_duplicate_classes(nothing).count() == 0


def test_large_bands_keep_links(documents, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LEADER_ROUNDS", 0)
    monkeypatch.setattr(near_duplicates, "SMALL_BAND", 1)
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    assert near_duplicates.near_duplicate_classes(documents).where("class_id = 1").count() == 11


def test_links_behind_many_closer_texts_are_kept(spark, monkeypatch):
    """Two texts are linked only to each other, and each is close to many more that aren't similar enough."""
    for name, value in {"LEADER_ROUNDS": 0, "SMALL_BAND": 1, "BLOCK": 8, "COLUMNS": 50}.items():
        monkeypatch.setattr(near_duplicates, name, value)
    words = _words(Random(6), "en", 400)
    edited = lambda places: " ".join("changed" if k in places else w for k, w in enumerate(words))
    texts = [edited(set(range(k, 400, 26))) for k in range(20)]
    texts.append(edited({*range(3, 400, 26), 200}))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(rows).collect()}
    sets = [{tuple(t.split()[k : k + 5]) for k in range(396)} for t in texts]
    linked = {(a, b) for a in range(21) for b in range(a) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    assert linked == {(20, 3)}
    assert found == {k: 3 if k == 20 else k for k in range(21)}


def test_common_shingles_are_counted_in_any_layout(spark):
    line = "this line stands below every text"
    rows = [(k, " ".join(_words(Random(k), "en", 30)) + (f" {line}" if k % 4 else "")) for k in range(40)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    found = [near_duplicates.common_shingles(texts.repartition(n)) for n in (1, 40)]
    shingles = lambda words: {tuple(words[k : k + 5]) for k in range(len(words) - 4)}
    counts = Counter(s for _, text in rows for s in shingles(text.lower().split()))
    expected = sorted(math.log(40 / n) / math.log(40) for n in counts.values() if n > 1)
    assert found[0] == found[1] and sorted(found[0].values()) == pytest.approx(expected)
    assert expected[:2] == pytest.approx([math.log(4 / 3) / math.log(40)] * 2)


def test_boilerplate_loses_weight_but_a_group_of_copies_keeps_it(spark):
    """Two texts that share a notice found in many others aren't near duplicates; copies with an edit are, however many."""
    notice = " ".join(_words(Random(-1), "en", 200))
    texts = [f"{' '.join(_words(Random(k), 'en', 20 if k < 2 else 400))} {notice}" for k in range(32)]
    texts += [" ".join(_words(Random(k), "en", 220)) for k in range(32, 60)]
    copied = _words(Random(60), "en", 200)
    texts += [" ".join("changed" if i == 5 * k else w for i, w in enumerate(copied)) for k in range(40)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    apart = near_duplicates.first_of_copies(near_duplicates.signatures(rows, {})).count()
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(rows).collect()}
    assert apart < 75
    assert {found[k] for k in range(60, 100)} == {60}
    assert (found[0], found[1]) == (0, 1)


def test_language_model_counts_and_beats_word_frequencies(documents, texts, nothing):
    named = documents.where("doc_id is not null").dropDuplicates(["doc_id"]).selectExpr(
        "doc_id", "text", "crc32(cast(doc_id as string)) % 5 = 1 held_out", "doc_id % 7 = 0 tuned"
    )
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, (t, _, _) in texts.items()}
    counts = Counter(w for i, ws in tokens.items() if zlib.crc32(str(i).encode()) % 5 != 1 for w in ws)
    total = counts.total()
    rows = language_model.score_documents(named).collect()
    for r in rows:
        words = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(base) and math.isfinite(r.score)
    assert len(rows) == len(texts)
    assert sum(r.score for r in rows if r.held_out) > sum(r.base_score for r in rows if r.held_out)
    assert language_model.score_documents(nothing.selectExpr("doc_id", "text", "false held_out", "false tuned")).count() == 0


def test_fingerprints_follow_the_edit(documents, texts, nothing):
    one = documents.where("doc_id is not null").dropDuplicates(["doc_id"])
    found = {r.doc_id: r for r in span_hashes.fingerprint_documents(one).collect()}
    ids = sorted(texts)
    for i, following in zip(ids, ids[1:] + ids[:1], strict=True):
        text, other = texts[i][0] or "", texts[following][0] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + other[:half]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (found[i].fingerprint == found[i].edited_fingerprint) == (text == edited)
    assert span_hashes.fingerprint_documents(documents).count() == len(texts) + 2
    assert span_hashes.fingerprint_documents(nothing).count() == 0


@pytest.mark.parametrize("length", [2, 3, 10, 30, 46, 47, 60, 95, 96, 200])
def test_a_shared_half_shows_at_any_length(length):
    random = Random(length)
    text, other = ("".join(random.choices(letters, k=length)) for letters in ("abcdefghijklm", "nopqrstuvwxyz"))
    prints = [span_hashes.fingerprint(t)[0] for t in (text, text[: length - length // 2] + other[: length // 2], other)]
    assert span_hashes.likeness(*prints[:2]) > 0 == span_hashes.likeness(prints[0], prints[2])


def test_common_extensions_match_plain_comparison():
    random = Random(2)
    a, b = ("".join(random.choices("ab", k=200)) for _ in range(2))
    x, y = (span_hashes.PrefixHashes(span_hashes.code_points(t)) for t in (a, b))
    for _ in range(200):
        i, j = random.randrange(200), random.randrange(200)
        n = next((k for k in range(200 - max(i, j)) if a[i + k] != b[j + k]), 200 - max(i, j))
        assert x.common_extension(i, y, j) == n


def test_leaks_are_found_word_for_word_and_changed(spark, documents, nothing):
    random = Random(3)
    items = [_words(random, "en", 40) for _ in range(5)]
    changed = [w if k % 8 else "other" for k, w in enumerate(items[1])]
    text = lambda words: " ".join(_words(random, "en", 50) + words + _words(random, "en", 50))
    leaky = spark.createDataFrame([(900, text(items[0])), (901, text(changed))], "doc_id long, text string")
    benchmark = spark.createDataFrame([*((k, " ".join(w)) for k, w in enumerate(items)), (8, None), (9, "a b")], "item_id long, text string")
    found = benchmark_leaks.find_leaks(documents.select("doc_id", "text").unionByName(leaky), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(900, 0), (901, 1)}
    assert benchmark_leaks.find_leaks(nothing, benchmark).count() == 0
    assert benchmark_leaks.find_leaks(documents, benchmark.limit(0)).count() == 0


def test_leaks_are_found_with_as_few_words_as_accepted(spark, documents):
    random = Random(8)
    items = [_words(random, "en", 40) for _ in range(20)]
    changed = [set(random.sample(range(35), 15)) for _ in items]
    text = lambda k: " ".join(_words(random, "en", 50) + [random.choice(_words(random, "en", 9)) if n in changed[k] else w for n, w in enumerate(items[k])] + _words(random, "en", 50))
    leaky = spark.createDataFrame([(900 + k, text(k)) for k in range(20)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id long, text string")
    found = benchmark_leaks.find_leaks(documents.select("doc_id", "text").unionByName(leaky), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} >= {(900 + k, k) for k in range(20)}


def test_languages_are_learned_and_unclear_texts_marked(documents, texts, nothing):
    model = language_id.learn(documents.where("doc_id % 4 != 2"))
    found = {r.doc_id: r for r in language_id.identify(documents, model, "doc_id").collect()}
    assert all(found[i].lang_pred == lang for i, (_, lang, _) in texts.items() if lang)
    assert [found[100 + k].lang_pred for k in range(4)] == ["und"] * 4
    assert {r.lang_pred for r in language_id.identify(documents, language_id.learn(nothing), "doc_id").collect()} == {"und"}
    assert language_id.codewords(12).shape[0] == 12


def test_raking_meets_the_targets(spark, documents, nothing):
    cells = spark.createDataFrame([(a, b, 1 + 7 * a + b * b) for a in range(3) for b in range(4)], "a int, b int, tokens long")
    targets = {c: cells.select(c).distinct().selectExpr(f"{c} value", f"1 / {n} share") for c, n in (("a", 3), ("b", 4))}
    rates = mixing.rake(cells, targets)
    for column, n in (("a", 3), ("b", 4)):
        sums = [r[1] for r in rates.groupBy(column).agg({"rate": "count"}).collect()]
        assert len(sums) == n
        weights = [r.w for r in rates.groupBy(column).agg({"tokens": "max"}).join(rates.selectExpr(column, "tokens * rate w").groupBy(column).sum("w").toDF(column, "w"), column).collect()]
        assert weights == pytest.approx([sum(weights) / n] * n, rel=2e-3)
    kept = mixing.sample(documents, keep_all=True)
    assert kept.count() == documents.count() and kept.where("copies < 1").isEmpty()
    assert mixing.sample(nothing).count() == 0


def test_main_text_leaves_out_what_surrounds_it(spark):
    shell = '<html><head><title>t</title></head><body><nav>menu</nav><div class="box">Follow us</div>{}<footer>f</footer><script>x="</p>"</script></body>'
    rows = [(k, f"http://h.example/{k}", shell.format(f"<div><h1>Head {k}</h1><p>One &amp;\n two<br>{k}</p></div>")) for k in range(12)]
    rows += [(50, None, None), (51, "x", ""), (52, "http://h.example/a", "<article><p>A<p>B <b>c</b></article><p>no"), (52, "http://h.example/a", "plain <")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = sorted((r.page_id, r.text, r.n_chars) for r in page_text.main_text(pages).collect())
    assert found[3] == (3, "Head 3\nOne & two 3", 18)
    assert found[12:] == [(50, "", 0), (51, "", 0), (52, "A\nB c", 5), (52, "plain <", 7)]


def test_main_text_leaves_out_templates_within_articles(spark):
    page = "<body><article><h1>Head {0}</h1><p>Text {0}</p><p>More {0}</p><p>Read our other papers</p></article></body>"
    rows = [(k, f"http://large.example/{k}", page.format(k)) for k in range(20)]
    rows += [(100 + k, f"http://small.example/{k}", page.format(k)) for k in range(3)]
    rows += [(200 + k, f"http://copies.example/{k}", page.format(0)) for k in range(20)]
    found = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[7] == "Head 7\nText 7\nMore 7"
    assert found[101] == "Head 1\nText 1\nMore 1\nRead our other papers"
    assert found[207] == "Head 0\nText 0\nMore 0\nRead our other papers"


@pytest.mark.parametrize("page", [
    "<body class='no-sidebar'><article>{}</article>", "<body class='sidebar'><article>{}</article>", "<article class='has-comments'>{}</article>",
    "<div style='overflow:hidden'><article>{}</article></div>", "<div class='sidebar'><main>{}</main></div>", "<form><article>{}</article></form>",
    "<article>{}<div class='comments'><article>x</article></div></article>", "<div class='related'><article>x</article></div><article>{}</article>",
    "<article>{}<p hidden>x</p><p style='display: none'>x</p><p class='wide ad'>x</p></article>",
])
def test_names_set_aside_only_what_is_beside_the_article(page):
    text = "<h2 id='related-work'>A</h2><p aria-hidden='false'>B</p><h2 id='social-impact'>C</h2>"
    assert [text for _, text in page_text._main_blocks(page.format(text))] == ["A", "B", "C"]


@pytest.mark.parametrize("page", [
    "<article><p>A</p><svg-icon>B</svg-icon><p>C</p></article>", "<article><p>A</p><title-bar>B</title-bar><p>C</p>", "<article>A<script-x><p>B</p></script-x><p>C",
    "<article><p>A</p><svg/><p>B</p><svg width='9' /><p>C</p>", "<article><p>A<p>B</p><select><option>x<option>y<p>C</p></article>",
    "<article><p>A</p><svg><title>x</title></svg><p>B</p><select name='x'><option>x</option></select><p>C</p>", "<article>A<p>B</p><template><p>C</p>",
    "<article><header><h1>A</h1><p>by x</p></header><p>B</p><p>C</p></article>", "<header><h1>x</h1></header><article><p>A<script src='x'/><p>B<p>C",
    "<article><p>A<p>B<p>C</p><script>x", "<article>" + "<div class='a'><span><section>" * 200 + "<p>A<p>B<p>C",
])
def test_tags_that_are_not_closed_or_only_begin_alike_lose_no_text(page):
    assert [text for _, text in page_text._main_blocks(page)] == ["A", "B", "C"]


def test_entries_hold_from_their_date(spark):
    day = lambda d: datetime(2024, 1, d)
    entries = [("bad.example", "block", day(5)), ("bad.example", "remove", day(10)), ("ok.bad.example", "allow", day(1)), (None, "block", day(1))]
    entries = spark.createDataFrame(entries, "domain string, action string, listed_at timestamp")
    captures = [(1, "http://www.bad.example/x", day(4)), (2, "http://www.bad.example/x", day(5)), (3, "http://BAD.example:80", day(10)),
                (4, "https://ok.bad.example/", day(6)), (5, None, day(6)), (6, "http://bad.example", None), (7, "http://notbad.example", day(6))]
    captures = spark.createDataFrame([*captures, captures[0]], "page_id long, url string, fetched_at timestamp")
    found = {r.page_id: r.action for r in url_lists.judge_captures(captures, entries).collect()}
    assert found == {1: None, 2: "block", 3: None, 4: "allow", 5: None, 6: None, 7: None}


def test_audit_finds_exactly_the_damaged_records(spark):
    pages = spark.createDataFrame([(k, f"http://h/{k}", "x" * (k * 37 % 5000)) for k in range(300)] + [(None, None, None)], "page_id long, url string, html string")
    left = archive_fixity.warc_records(pages, 100)
    assert archive_fixity.audit(left, left).isEmpty()
    right = left.where("page_id is null or page_id != 120").selectExpr("file", "offset", "if(page_id = 7, 'damaged', digest) digest")
    found = {(r.file, r.left_digest is None, r.right_digest) for r in archive_fixity.audit(left, right).collect()}
    assert found == {(0, False, "damaged"), (1, False, None)}


def test_pipeline_keeps_one_of_each_clean_document(spark, documents, scratch):
    documents.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, "nothing of this is in any of the documents")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = sorted(r.doc_id for r in corpus_pipeline.run(spark, scratch).where("doc_id is not null").collect())
    assert kept == [*range(60), 104, 105, 106]


def test_pipeline_keeps_texts_without_any_language(spark, documents, texts):
    unnamed = documents.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.identify_languages(spark, unnamed, "").where("doc_id is not null").distinct()
    assert sorted(r.doc_id for r in kept.collect()) == [*range(70), 104, 105, 106]


def test_pipeline_corrects_only_clearly_wrong_languages(spark, documents):
    wrong = documents.withColumn("lang", F.expr("case when doc_id = 1 then 'fr' when doc_id = 3 then null when doc_id = 104 then 'fr' else lang end"))
    found = {r.doc_id: r.lang for r in corpus_pipeline.identify_languages(spark, wrong, "").collect()}
    assert (found[1], found[3], found[104]) == ("en", "fr", "fr")

"""Quality rules for documents, with a verdict on whole hosts.

Each document is measured and checked against a few rules. The failures of each rule are then added
up by host, and each host's failure rates are shrunk towards the rate of all hosts by a beta prior
that is fitted to the hosts themselves. So a host with three documents isn't condemned by one bad
page, while a large host answers for its own rate. Every document gets its host's verdict back.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedledger.llm.tables import stored
from feedledger.llm.wordhash import mix
from feedledger.llm.wordlists import WordLists, word_lists

WINDOW = 8
SYMBOLS = b"#*$%&|<>"

#: What fails a document on its own.
BASE_RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
}
#: What counts against a document's host only.
HOST_RULES = {
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 12 * n_words",
}
#: A host is rejected if the shrunk rate of any rule is above this.
MOST_FAILING = 0.5
# The prior counts like so many documents at least, even where hosts are all good or all bad.
LEAST_PRIOR = 2.0

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def _repeated_words(lists: WordLists) -> np.ndarray:
    """How many words of each text lie in a window of ``WINDOW`` words that the text has twice or more."""
    n_texts, n = len(lists.texts), len(lists.numbers)
    text = np.repeat(np.arange(n_texts), np.diff(lists.offsets))
    begins = np.flatnonzero(np.arange(n) + WINDOW <= lists.offsets[text + 1])
    if len(begins) < 2:
        return np.zeros(n_texts, np.int64)
    factors = np.random.Generator(np.random.PCG64(WINDOW)).integers(0, 1 << 63, WINDOW + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    named = mix((lists.numbers + 1).astype(np.uint64) * factors[-1])
    window = mix((text[begins] + 1).astype(np.uint64) * factors[-1])
    for k in range(WINDOW):
        window += named[begins + k] * factors[k]
    ordered = np.sort(window)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(n_texts, np.int64)
    at = np.minimum(np.searchsorted(twice, window), len(twice) - 1)
    found = begins[twice[at] == window]
    edges = np.bincount(found, minlength=n + 1) - np.bincount(found + WINDOW, minlength=n + 1)
    return np.bincount(text, np.cumsum(edges[:n]) > 0, n_texts).astype(np.int64)


def _lines(text: bytes) -> tuple[int, int]:
    """Lines with a word, and those among them that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines), len(lines) - len(set(lines))


def measure(documents: DataFrame, host: str) -> DataFrame:
    """doc_id, host and ``MEASURES`` of every row; null texts have no words.

    Words are separated by ASCII white space. ``word_chars`` counts their code points, ``n_symbols``
    the characters ``SYMBOLS``, ``n_dup_lines`` the lines with a word that equal an earlier one, and
    ``n_repeat_words`` the words in runs of eight words that the text holds more than once.
    """

    def work(batches):
        for batch in batches:
            columns: list[list[int]] = [[] for _ in MEASURES]
            for lists in word_lists(batch.column(2)):
                lines = [_lines(text) for text in lists.texts]
                starts = np.frombuffer(b"".join(lists.words), np.uint8) & 0xC0 != 0x80
                at = np.concatenate([[0], np.cumsum(np.fromiter(map(len, lists.words), np.int64, len(lists.words)))])
                found = (
                    np.diff(lists.offsets).tolist(),
                    np.diff(np.concatenate([[0], np.cumsum(starts)])[at[lists.offsets]]).tolist(),
                    [len(text) - len(text.translate(None, SYMBOLS)) for text in lists.texts],
                    [n for n, _ in lines],
                    [n for _, n in lines],
                    _repeated_words(lists).tolist(),
                )
                for column, values in zip(columns, found, strict=True):
                    column += values
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *(pa.array(c, pa.int64()) for c in columns)], ["doc_id", "host", *MEASURES])

    chosen = documents.select(F.col("doc_id").cast("long"), F.col(host).cast("string").alias("host"), "text")
    return chosen.mapInArrow(work, ", ".join(["doc_id long", "host string", *(f"{m} long" for m in MEASURES)]))


def shrunk_rates(measured: DataFrame, rules: dict[str, str]) -> DataFrame:
    """host, n_docs and each rule's failure rate, shrunk by a beta prior fitted to all hosts.

    The prior's mean is the rate of all documents. Its weight follows from how much more the hosts'
    rates differ than chance would make them (the method of moments); if they don't, every host
    gets the common rate. Rows without a host belong to none.
    """
    counts = [F.count_if(F.expr(rule)).alias(name) for name, rule in rules.items()]
    hosts = stored(measured.where("host is not null").groupBy("host").agg(F.count("*").alias("n_docs"), *counts), "host-failures")
    n = F.col("n_docs").cast("double")
    sums = [F.count("*").alias("hosts"), F.sum(n).alias("n"), F.sum(n * n).alias("nn")]
    sums += [F.sum(r).alias(f"f_{r}") for r in rules] + [F.sum(F.col(r) * F.col(r) / n).alias(f"ff_{r}") for r in rules]
    total = hosts.agg(*sums).first()
    rates = []
    for r in rules:
        weight, failing = 0.0, 0.0
        if total["hosts"]:
            mean = total[f"f_{r}"] / total["n"]
            chance = mean * (1 - mean)
            spread = total[f"ff_{r}"] - total["n"] * mean**2 - (total["hosts"] - 1) * chance
            room = total["n"] - total["nn"] / total["n"]
            alike = spread / (room * chance) if room * chance > 0 else 0.0
            weight = max(min(1 / alike - 1, total["n"]) if alike > 0 else total["n"], LEAST_PRIOR)
            failing = weight * mean
        rates.append(((F.col(r) + failing) / (n + weight)).alias(r))
    return hosts.select("host", "n_docs", *rates)


def judge(documents: DataFrame, host: str = "source") -> DataFrame:
    """The measures of every row with ``base_failed``, ``host_failure`` and ``kept``.

    ``base_failed`` says that the document breaks a base rule itself. ``host_failure`` is the highest
    shrunk failure rate of its host over all rules. A document is kept if it breaks no base rule and
    that rate is ``MOST_FAILING`` at most. A row without a host is judged by itself. Repeated rows
    each count and are each returned; other columns of ``documents`` aren't read.
    """
    measured = stored(measure(documents, host), "document-measures")
    rules = BASE_RULES | HOST_RULES
    rates = shrunk_rates(measured, rules)
    verdicts = stored(rates.select("host", F.greatest(*rules).alias("host_failure")), "host-verdicts")
    failed = F.expr(" or ".join(f"({rule})" for rule in BASE_RULES.values()))
    rejected = F.coalesce(F.col("host_failure") > MOST_FAILING, F.lit(False))
    return measured.join(verdicts, "host", "left").select("doc_id", "host", *MEASURES, failed.alias("base_failed"), "host_failure", (~failed & ~rejected).alias("kept"))

"""Periodic runs of words: stretches in which the same few words come again and again.

A text is compressed into a grammar by recompression: rounds of block compression (a repeated symbol
becomes one) and pair compression (neighbours from two halves of the alphabet become one) until one
symbol is left. Equal stretches are compressed alike but for their ends, so the grammar tells how far
the text goes on alike from any two places in a few steps for each level. For each period, places a
little less than a shortest run apart are tried; two neighbouring runs can't hide between them.

Texts are compressed about a megabyte at a time, side by side, with separators that match nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedledger.llm.wordhash import mix
from feedledger.llm.wordlists import WordLists, word_lists

LEAST_WORDS, LEAST_PERIODS = 24, 3
# Places that are compared at once.
BLOCK = 1 << 20


@dataclass
class Level:
    """Symbols of one level of the grammar; unit k of the next level has symbols ``first[k]`` to ``first[k + 1]``."""

    symbols: np.ndarray
    first: np.ndarray
    unit: np.ndarray
    blocks: bool

    @classmethod
    def of(cls, symbols: np.ndarray, first: np.ndarray, blocks: bool) -> Level:
        return cls(symbols, first, np.repeat(np.arange(len(first) - 1), np.diff(first)), blocks)


def recompress(symbols: np.ndarray) -> list[Level]:
    """The grammar's levels. Negative symbols separate texts: each occurs once and is never compressed."""
    levels: list[Level] = []
    free = int(symbols.max(initial=0)) + 1
    round_ = 0
    while True:
        new = np.flatnonzero(np.diff(symbols, prepend=symbols[0] - 1))
        if len(new) < len(symbols):
            first = np.append(new, len(symbols))
            levels.append(Level.of(symbols, first, True))
            size, symbols = np.diff(first), symbols[new]
            long = np.flatnonzero(size > 1)
            names, number = np.unique(symbols[long] * (int(size.max()) + 1) + size[long], return_inverse=True)
            symbols[long] = free + number
            free += len(names)
        inside = symbols >= 0
        if not (inside[1:] & inside[:-1]).any():
            return levels
        round_ += 1
        side = (mix((symbols.astype(np.uint64) + np.uint64(round_ << 40)) * np.uint64(0x9E3779B97F4A7C15)) & np.uint64(1)).astype(bool)
        rising, falling = inside[:-1] & inside[1:] & ~side[:-1] & side[1:], inside[:-1] & inside[1:] & side[:-1] & ~side[1:]
        pairs = np.flatnonzero(rising if rising.sum() >= falling.sum() else falling)
        if len(pairs):
            names, number = np.unique(symbols[pairs] * free + symbols[pairs + 1], return_inverse=True)
            keep = np.ones(len(symbols), bool)
            keep[pairs + 1] = False
            begins = np.flatnonzero(keep)
            levels.append(Level.of(symbols, np.append(begins, len(symbols)), False))
            symbols = symbols.copy()
            symbols[pairs] = free + number
            symbols = symbols[begins]
            free += len(names)


def mirrored(levels: list[Level]) -> list[Level]:
    """The same grammar read from the end."""
    return [Level.of(x.symbols[::-1], len(x.symbols) - x.first[::-1], x.blocks) for x in levels]


def common_extensions(levels: list[Level], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """How many symbols from ``i`` on equal those from ``j`` on; i and j differ everywhere.

    Going up, the symbols before the next common unit border are compared, one unit's at most. From
    the first level with a difference, the way goes down again into the two units that differ.
    """
    start, query = i, np.arange(len(i))
    turned = []
    for x in levels:
        a, b = x.unit[i], x.unit[j]
        left, other = x.first[a + 1] - i, x.first[b + 1] - j
        inner = (x.first[a] != i) | (x.first[b] != j)
        same = x.symbols[i] == x.symbols[j]
        ends = inner & ~(same & (left == other))
        step = np.where(same, np.minimum(left, other), 0)[ends]
        turned.append((query[ends], i[ends] + step, j[ends] + step))
        on = ~ends
        query, i, j = query[on], (a + inner)[on], (b + inner)[on]
    # At the top each text is one symbol, and no two are the same place.
    for x, (q, a, b) in zip(reversed(levels), reversed(turned), strict=True):
        u, v = i, j
        i, j = x.first[u], x.first[v]
        step = np.minimum(x.first[u + 1] - i, x.first[v + 1] - j) if x.blocks else 1
        step = np.where(x.symbols[i] == x.symbols[j], step, 0)
        query, i, j = np.concatenate([query, q]), np.concatenate([i + step, a]), np.concatenate([j + step, b])
    out = np.empty(len(start), np.int64)
    out[query] = i
    return out - start


def find_runs(numbers: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of some texts: first word, end and period, by first word, then period.

    ``numbers`` has the texts' words one after the other, text k from ``offsets[k]`` to ``offsets[k + 1]``.
    """
    none = np.empty(0, np.int64)
    size = np.diff(offsets)
    long = np.flatnonzero(size >= LEAST_WORDS)
    if not len(long):
        return none, none, none
    # A separator stands before each long text and after the last; its words start at ``begin``.
    size = size[long]
    begin = np.cumsum(size + 1) - size
    symbols = np.full(int(size.sum()) + len(long) + 1, -1, np.int64)
    word = np.repeat(offsets[long] - begin, size) + (place := np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum()))
    symbols[place] = numbers[word]
    symbols[np.append(begin - 1, len(symbols) - 1)] = -1 - np.arange(len(long) + 1)
    forth = recompress(symbols)
    back = mirrored(forth)
    # One row for each text and period, with the places to try: a run matches itself a period later
    # in at least ``apart`` places on end.
    periods = size // LEAST_PERIODS
    text = np.repeat(np.arange(len(long)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    apart = np.maximum(LEAST_WORDS, LEAST_PERIODS * period) - period
    tries = -(-(size[text] - period) // apart)
    before = np.concatenate([[0], np.cumsum(tries)])
    found = []
    row = 0
    while row < len(text):
        last = max(row + 1, int(np.searchsorted(before, before[row] + BLOCK, "right")) - 1)
        of = np.repeat(np.arange(row, last), tries[row:last])
        i = begin[text[of]] + (np.arange(before[row], before[last]) - before[of]) * apart[of]
        j = i + period[of]
        same = np.flatnonzero(symbols[i] == symbols[j])
        i, j = i[same], j[same]
        ahead = common_extensions(forth, i, j)
        behind = common_extensions(back, len(symbols) - i, len(symbols) - j)
        enough = ahead + behind >= apart[of[same]]
        found.append(np.stack([i - behind, j + ahead, j - i])[:, enough])
        row = last
    start, end, period = np.concatenate(found, axis=1)
    # A run is also found at multiples of its period, with the same ends.
    order = np.lexsort([period, end, start])
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[new], end[new], period[new]
    shift = (offsets[long] - begin)[np.searchsorted(begin, start, "right") - 1]
    order = np.lexsort([period, start])
    return (start + shift)[order], (end + shift)[order], period[order]


def _collapsed(lists: WordLists, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> list[bytes]:
    """Each text's words without those that repeat a run's first period, joined by single spaces."""
    n = len(lists.words)
    edges = np.bincount(start + period, minlength=n + 1) - np.bincount(end, minlength=n + 1)
    kept = np.flatnonzero(np.cumsum(edges[:n]) == 0)
    at = np.searchsorted(kept, lists.offsets)
    words = lists.words if len(kept) == n else [lists.words[k] for k in kept.tolist()]
    return [b" ".join(words[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]


def periodic_runs(documents: DataFrame) -> DataFrame:
    """doc_id, n_words, runs and collapsed text of every row.

    A run is a stretch of at least ``LEAST_WORDS`` words and ``LEAST_PERIODS`` periods that can't be
    made longer; its period is the smallest. ``runs`` lists first word (from 0), length and period,
    in this order. ``collapsed`` is the text without the words that repeat a run's first period.
    Null and empty texts have no words and no runs. Repeated rows are each returned.
    """
    run = "struct<start: long, length: long, period: long>"

    def work(batches):
        for batch in batches:
            counts, texts, runs, ends = [], [], [], [0]
            for lists in word_lists(batch.column(1)):
                start, end, period = find_runs(lists.numbers, lists.offsets)
                counts += np.diff(lists.offsets).tolist()
                texts += _collapsed(lists, start, end, period)
                text = np.searchsorted(lists.offsets, start, "right") - 1
                runs.append(np.stack([start - lists.offsets[text], end - start, period]))
                ends += (ends[-1] + np.cumsum(np.bincount(text, minlength=len(lists.texts)))).tolist()
            rows = np.concatenate(runs, axis=1) if runs else np.empty((3, 0), np.int64)
            listed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([pa.array(x) for x in rows], ["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), listed, pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])

    chosen = documents.select(F.col("doc_id").cast("long"), "text")
    return chosen.mapInArrow(work, f"doc_id long, n_words long, runs array<{run}>, collapsed string")


def summarize_runs(found: DataFrame) -> DataFrame:
    """One row of figures and digests for each row of ``periodic_runs``.

    ``start``, ``length``, ``period`` and ``exponent_milli`` describe the run with the most periods,
    the first of equals; they are null without runs. The digests are SHA-256 of the list of runs, a
    line each, and of the collapsed text.
    """
    more = lambda best, r: best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"])
    nothing = F.lit(None).cast("struct<start: long, length: long, period: long>")
    best = F.aggregate("runs", nothing, lambda best, r: F.when(more(best, r), r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    figures = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), F.array_join(lines, "").alias("lines"), "collapsed")
    return figures.select(
        "doc_id",
        "n_runs",
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.col("lines").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )

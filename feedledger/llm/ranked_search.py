"""Ranked search: the documents that match each query best, by a BM25-like score in whole numbers.

The queries are searched in blocks of bounded size. For a block, each document is reduced once to the
query terms that it holds. Tasks then go through these documents in runs, each a small inverted index,
and search it for every query in a mixture of two ways. Short posting lists are merged term at a time
into summed accumulators. These then count as one more list, with its own bound, in a search document
at a time over the long lists: documents are taken only from lists without which the least score
in the result so far can't be reached, and are looked up in the others while they still can.

Only each task's best documents leave it. All arithmetic is exact, so the split into tasks changes nothing.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedledger.llm.tables import stored
from feedledger.llm.wordhash import LETTERS_DIGITS, chunks, hashed_words

# Queries that tasks hold at once.
QUERIES = 4096
# A posting list is short if it has at most this share of a run's documents.
SHORT = 1 / 16
SATURATION, LENGTH_SHARE = 12, 25


@dataclass
class Queries:
    """Queries as lists of term numbers, from 0, with how often each occurs; ``terms`` are the sorted hashes."""

    ids: list[int]
    numbers: list[np.ndarray]
    repeats: list[np.ndarray]
    terms: np.ndarray


def _term_hashes(texts: pa.Array) -> list[np.ndarray]:
    out = []
    for _, data, offsets in chunks(texts):
        words = hashed_words(data, offsets, LETTERS_DIGITS)
        out += np.split(words.hashes, np.searchsorted(words.rows, np.arange(1, len(offsets) - 1)))
    return out


def read_queries(items: DataFrame) -> Queries:
    """Hold some queries (item_id, text) in memory."""
    table = items.select(F.col("item_id").cast("long"), "text").toArrow().combine_chunks()
    hashes = _term_hashes(pa.concat_arrays(table.column(1).chunks)) if table.num_rows else []
    terms = np.unique(np.concatenate([np.empty(0, np.uint64), *hashes]))
    counted = [np.unique(np.searchsorted(terms, h), return_counts=True) for h in hashes]
    return Queries(table.column(0).to_pylist(), [n for n, _ in counted], [c for _, c in counted], terms)


def index_terms(documents: DataFrame, terms: np.ndarray) -> DataFrame:
    """doc_id, n_terms, and the query terms of every document with at least one term.

    ``n_terms`` counts all terms with repeats; ``numbers`` and ``times`` hold the distinct query terms
    and how often each occurs, as 32-bit integers.
    """

    def work(batches):
        for batch in batches:
            sizes, numbers, times = [], [], []
            for _, data, offsets in chunks(batch.column(1)):
                words, n = hashed_words(data, offsets, LETTERS_DIGITS), len(offsets) - 1
                sizes += np.bincount(words.rows, minlength=n).tolist()
                at = np.minimum(np.searchsorted(terms, words.hashes), max(len(terms) - 1, 0))
                known = np.flatnonzero(terms[at] == words.hashes) if len(terms) else at[:0]
                both, count = np.unique(words.rows[known] * max(len(terms), 1) + at[known], return_counts=True)
                ends = np.searchsorted(both, np.arange(n + 1) * max(len(terms), 1)).tolist()
                both, count = (both % max(len(terms), 1)).astype(np.int32), count.astype(np.int32)
                numbers += [both[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
                times += [count[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
            out = pa.table([batch.column(0), pa.array(sizes, pa.int64()), pa.array(numbers, pa.binary()), pa.array(times, pa.binary())], ["doc_id", "n_terms", "numbers", "times"])
            yield from out.filter(pc.greater(out["n_terms"], 0)).to_batches()

    chosen = documents.select(F.col("doc_id").cast("long"), "text")
    return chosen.mapInArrow(work, "doc_id long, n_terms long, numbers binary, times binary")


def _joined(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int32)


def term_weights(index: DataFrame, n_queried: int) -> tuple[int, int, np.ndarray]:
    """Documents, their terms in all, and the weight of each query term, which is larger the fewer documents hold it."""

    def count(batches):
        total = np.zeros(n_queried, np.int64)
        for batch in batches:
            total += np.bincount(_joined(batch.column(0)), minlength=n_queried)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(total[held])], ["term", "n"])

    n, length = index.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = np.zeros(n_queried, np.int64)
    found = index.select("numbers").mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n")).toArrow()
    holding[found.column(0).to_numpy()] = found.column(1).to_numpy()
    return n, length, np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)


@dataclass
class Run:
    """The inverted index of some documents: list t has places ``ends[t]`` to ``ends[t + 1]`` of ``rows`` and ``scores``."""

    rows: np.ndarray
    scores: np.ndarray
    ends: np.ndarray
    most: np.ndarray
    size: int


def invert(numbers: pa.Array, times: pa.Array, norms: np.ndarray, weights: np.ndarray) -> Run:
    """Turn documents' terms into posting lists with what each term adds to a score, and each list's most."""
    terms, tf = _joined(numbers), _joined(times).astype(np.int64)
    rows = np.repeat(np.arange(len(norms)), pc.binary_length(numbers).to_numpy() // 4)
    scores = weights[terms] * (1_000_000_000 * tf // (1000 * tf + SATURATION * norms[rows]))
    order = np.argsort(terms, kind="stable")
    ends = np.searchsorted(terms[order], np.arange(len(weights) + 1))
    most = np.zeros(len(weights), np.int64)
    held = np.flatnonzero(np.diff(ends))
    if len(held):
        most[held] = np.maximum.reduceat(scores[order], ends[held])
    return Run(rows[order], scores[order], ends, most, len(norms))


def best_of_run(run: Run, numbers: np.ndarray, repeats: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows with a score of ``least`` or more for one query, and their scores."""
    begin, end = run.ends[numbers], run.ends[numbers + 1]
    short = end - begin <= SHORT * run.size
    summed = np.zeros(run.size, np.int64)
    for a, b, times in zip(begin[short].tolist(), end[short].tolist(), repeats[short].tolist(), strict=True):
        summed[run.rows[a:b]] += run.scores[a:b] * times
    held = np.flatnonzero(summed)
    # Every list as (most that it adds, rows, what it adds); the accumulators are one of them.
    lists = [(int(summed.max(initial=0)), held, summed[held])]
    for t, a, b, times in zip(numbers[~short].tolist(), begin[~short].tolist(), end[~short].tolist(), repeats[~short].tolist(), strict=True):
        lists.append((int(run.most[t]) * times, run.rows[a:b], run.scores[a:b] * times))
    lists.sort(key=lambda x: -x[0])
    rest = sum(most for most, _, _ in lists)
    rows = score = np.empty(0, np.int64)
    for most, other, adds in lists:
        if rest >= least:
            # A document that is only in this list and later ones may still reach the result.
            total = np.zeros(run.size, np.int64)
            total[rows] = score
            total[other] += adds
            rows = np.flatnonzero(total)
            score = total[rows]
        elif len(rows) and len(other):
            at = np.minimum(np.searchsorted(other, rows), len(other) - 1)
            score = score + np.where(other[at] == rows, adds[at], 0)
        rest -= most
        able = score + rest >= least
        if rest < least and not able.all():
            rows, score = rows[able], score[able]
    enough = score >= least
    return rows[enough], score[enough]


def search_block(documents: DataFrame, queries: Queries, k: int) -> DataFrame:
    """item_id, doc_id and score of each task's ``k`` best documents for each query."""
    index = stored(index_terms(documents, queries.terms), "query-terms")
    n, length, weights = term_weights(index, len(queries.terms))

    def work(batches):
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries.ids)
        for batch in batches:
            ids = batch.column(0).to_numpy()
            sizes = batch.column(1).to_numpy()
            norms = 100 - LENGTH_SHARE + (LENGTH_SHARE * sizes * n) // length
            run = invert(batch.column(2), batch.column(3), norms, weights)
            for q, (docs, scores) in enumerate(best):
                least = max(int(scores[-1]), 1) if len(scores) == k else 1
                rows, found = best_of_run(run, queries.numbers[q], queries.repeats[q], least)
                if len(rows):
                    docs, scores = np.concatenate([docs, ids[rows]]), np.concatenate([scores, found])
                    order = np.lexsort([docs, -scores])[:k]
                    best[q] = docs[order], scores[order]
        items = np.repeat(np.array(queries.ids, np.int64), [len(docs) for docs, _ in best])
        docs, scores = ([np.empty(0, np.int64), *(pair[k] for pair in best)] for k in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(items), pa.array(np.concatenate(docs)), pa.array(np.concatenate(scores))], ["item_id", "doc_id", "score"])

    return index.mapInArrow(work, "item_id long, doc_id long, score long")


def search(documents: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """item_id, rank, doc_id and score of each query's ``k`` best documents with a score above 0.

    Terms are runs of letters, digits and non-ASCII characters; only A to Z lose their case. Equal
    scores rank by ascending doc_id. Repeated rows of ``documents`` are documents of their own. Texts
    under one item_id form one query, in which equal texts count once; rows without an id are left
    out on either side. Null texts have no terms, and queries without terms find nothing.
    """
    documents = documents.where("doc_id is not null")
    texts = F.concat_ws("\n", F.sort_array(F.collect_set("text"))).alias("text")
    items = stored(items.where("item_id is not null").groupBy("item_id").agg(texts), "queries")
    blocks = max(1, -(-items.count() // QUERIES))
    found = []
    for b in range(blocks):
        queries = read_queries(items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b))
        found.append(search_block(documents, queries, k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")

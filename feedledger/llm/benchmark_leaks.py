"""Benchmark items that leaked into documents, word for word or paraphrased.

Latent semantic retrieval finds candidates: words get TF-IDF weights, a randomised singular value
decomposition of all passages gives the main directions of meaning, and a passage is a candidate if
its cosine with an item in that space is high. A candidate is a leak if the longest common
subsequence of words covers most of the item; if it covers less, the item's answer must be there too.

The benchmark is the query set. It is searched in blocks of bounded size: a block is held whole in
every task, and the passages of all documents stream past it. Only words of the block take part.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedledger.llm.tables import stored
from feedledger.llm.wordhash import LETTERS_DIGITS, chunks, hashed_words, mix

PASSAGE = 32
RANK = 128
LEAST_COSINE = 0.5
# Windows begin so many times per length of an item.
STARTS = 4
# A candidate's words weigh at least this share of the lightest item of its length.
LEAST_WEIGHT = 0.5
COPIED, PARAPHRASED = 0.8, 0.6
ANSWER_WORDS = 5
# Characters of benchmark items that tasks hold at once.
BLOCK_CHARS = 1 << 16
# Known words whose places are summed at once, and in steps of how many.
RUN, STEP = 2048, 2


@dataclass
class Items:
    """Benchmark items as arrays of word numbers, from 1, and the hashes that the numbers stand for."""

    ids: list[int]
    words: list[np.ndarray]
    answers: list[np.ndarray]
    vocabulary: np.ndarray


def _word_lists(texts: pa.Array) -> list[np.ndarray]:
    out = []
    for _, data, offsets in chunks(pc.utf8_lower(pc.fill_null(texts, ""))):
        words = hashed_words(data, offsets, LETTERS_DIGITS)
        out += np.split(words.hashes, np.searchsorted(words.rows, np.arange(1, len(offsets) - 1)))
    return out


def read_items(benchmark: DataFrame, least_words: int) -> Items:
    """Hold the items with ``least_words`` words or more in memory; an ``answer`` column, if any, has their answers.

    Without one, the last ``ANSWER_WORDS`` words of an item count as its answer.
    """
    has_answer = "answer" in benchmark.columns
    table = benchmark.select("item_id", "text", *["answer"] * has_answer).toArrow().combine_chunks()
    column = lambda k: pa.concat_arrays(table.column(k).chunks) if table.num_rows else pa.array([], pa.string())
    words = _word_lists(column(1))
    answers = _word_lists(column(2)) if has_answer else [w[-ANSWER_WORDS:] for w in words]
    keep = [k for k, w in enumerate(words) if len(w) >= least_words]
    words, answers = [words[k] for k in keep], [answers[k] for k in keep]
    vocabulary = np.unique(np.concatenate([*words, np.empty(0, np.uint64)]))
    number = lambda w: _numbers(w, vocabulary)
    ids = table.column(0).to_pylist()
    return Items([ids[k] for k in keep], [number(w) for w in words], [number(a) for a in answers], vocabulary)


def _numbers(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Each word's number in the vocabulary, or 0."""
    if not len(vocabulary):
        return np.zeros(len(hashes), np.int32)
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == hashes, at + 1, 0).astype(np.int32)


def _numbered(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Each document's words as 16- or 32-bit numbers in one binary value."""
    kind = np.uint16 if len(vocabulary) < 65_535 else np.uint32

    def number(batches):
        for batch in batches:
            out = []
            for _, data, offsets in chunks(pc.utf8_lower(pc.fill_null(batch.column(1), ""))):
                words = hashed_words(data, offsets, LETTERS_DIGITS)
                numbers = _numbers(words.hashes, vocabulary).astype(kind)
                at = np.searchsorted(words.rows, np.arange(len(offsets)))
                out += [numbers[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())], ["doc_id", "numbers"])

    return documents.select("doc_id", "text").mapInArrow(number, "doc_id long, numbers binary")


def _groups(column: pa.Array, kind, size: int = 1 << 16):
    """Yield (first row, word numbers, offsets) of runs of about ``size`` words."""
    part, first, total = [], 0, 0
    for k, value in enumerate(column):
        part.append(np.frombuffer(value.as_buffer(), kind))
        total += len(part[-1])
        if total >= size or k == len(column) - 1:
            yield first, np.concatenate(part).astype(np.int64), np.concatenate([[0], np.cumsum([len(p) for p in part])])
            part, first, total = [], k + 1, 0


def _sum_matrices(numbered: DataFrame, make, shape: tuple[int, int]) -> np.ndarray:
    """Add up the matrices that ``make`` gives for the partitions, row by row in Spark."""

    def add(batches):
        total = np.zeros(shape)
        for batch in batches:
            make(batch.column(0), total)
        at = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(at, shape[1]).astype(np.int32)), pa.array(np.tile(np.arange(shape[1], dtype=np.int32), len(at))), pa.array(total[at].ravel())],
            ["i", "j", "x"],
        )

    found = numbered.select("numbers").mapInArrow(add, "i int, j int, x double").groupBy("i", "j").agg(F.sum("x")).toArrow()
    out = np.zeros(shape)
    out[found.column(0).to_numpy(), found.column(1).to_numpy()] = found.column(2).to_numpy()
    return out


def add_image(words: np.ndarray, weighted: np.ndarray, total: np.ndarray) -> None:
    """Add to each word's row of ``total`` the sums of ``weighted`` over the passages that hold it.

    About ``RUN`` words are taken at a time, so that their rows stay in the processor's cache.
    """
    place = np.flatnonzero(words)
    passage, known = place // PASSAGE, words[place]
    begin = np.flatnonzero(np.diff(passage, prepend=-1))
    edge = np.append(begin, len(known))
    sums = np.empty((len(begin), weighted.shape[1]), weighted.dtype)
    for a in range(0, len(begin), RUN // PASSAGE):
        b = min(a + RUN // PASSAGE, len(begin))
        np.add.reduceat(np.take(weighted, known[edge[a] : edge[b]], axis=0), begin[a:b] - begin[a], axis=0, out=sums[a:b])
    row = np.repeat(np.arange(len(begin)), np.diff(edge))
    order = np.argsort(known.astype(np.min_scalar_type(len(weighted))), kind="stable")
    first = np.flatnonzero(np.diff(known[order], prepend=-1))
    edge = np.append(first, len(order))
    a = 0
    while a < len(first):
        b = max(a + 1, int(np.searchsorted(first, first[a] + RUN)))
        each = np.take(sums, row[order[edge[a] : edge[b]]], axis=0)
        total[known[order[first[a:b]]]] += np.add.reduceat(each, first[a:b] - first[a], axis=0)
        a = b


def latent_space(numbered: DataFrame, n_words: int, kind) -> tuple[np.ndarray, np.ndarray]:
    """The idf of each word number, and that times its place in the main directions of passages.

    Both come from the passages of all documents. For their TF-IDF matrix A and a random matrix R,
    the tasks sum up A'AR; the leading right singular vectors of A follow from it alone.
    """

    def count(column, total):
        for _, words, _ in _groups(column, kind):
            seen = np.unique(np.arange(len(words)) // PASSAGE * (n_words + 1) + words) % (n_words + 1)
            total[:, 0] += np.bincount(seen, minlength=n_words + 1)
            total[0, 0] += -(-len(words) // PASSAGE) - (seen == 0).sum()

    frequency = _sum_matrices(numbered, count, (n_words + 1, 1))[:, 0]
    idf = np.log((1 + frequency[0]) / (1 + np.minimum(frequency, frequency[0]))) + 0.1
    idf[0] = 0
    rank = min(RANK + 8, n_words)
    random = np.random.Generator(np.random.PCG64(3)).standard_normal((n_words + 1, rank))
    random[0] = 0
    weighted = (idf[:, None] * random).astype(np.float32)

    def sketch(column, total):
        for _, words, _ in _groups(column, kind):
            add_image(words, weighted, total)

    image = _sum_matrices(numbered, sketch, (n_words + 1, rank)) * idf[:, None]
    shift = 1e-9 * np.linalg.norm(image) + 1e-12
    image += shift * random
    core = np.linalg.cholesky((random.T @ image + image.T @ random) / 2 + shift * np.eye(rank))
    vectors = np.linalg.svd(np.linalg.solve(core, image.T).T, full_matrices=False)[0][:, :RANK]
    return idf, (vectors * idf[:, None]).astype(np.float32)


def common_subsequence(masks: dict[int, int], words: np.ndarray) -> int:
    """Length of the longest common subsequence of ``words`` and an item, given by the places of its words."""
    free = -1
    for w in words.tolist():
        if m := masks.get(w):
            both = free & m
            free = (free + both) | (free - both)
    top = max(m.bit_length() for m in masks.values())
    return top - (free & ((1 << top) - 1)).bit_count()


def _masks(words: np.ndarray) -> dict[int, int]:
    out: dict[int, int] = {}
    for k, w in enumerate(words.tolist()):
        out[w] = out.get(w, 0) | 1 << k
    return out


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


@dataclass
class Group:
    """Items of similar length: their numbers, the length of windows for them, the least weight of one, and their places."""

    items: np.ndarray
    length: int
    least: float
    targets: np.ndarray


def group_items(words: list[np.ndarray], idf: np.ndarray, space: np.ndarray) -> list[Group]:
    lengths = np.array([len(w) for w in words])
    level = np.where(lengths < ANSWER_WORDS, -1, np.round(np.log(lengths) / np.log(1.4)))
    groups = []
    for g in np.unique(level[level >= 0]):
        members = np.flatnonzero(level == g)
        lightest = min(idf[words[k]].sum() for k in members)
        targets = _unit(np.stack([space[words[k]].sum(axis=0) for k in members]))
        groups.append(Group(members, int(np.median(lengths[members])), LEAST_WEIGHT * lightest, np.ascontiguousarray(targets.T)))
    return groups


def similar_windows(words: np.ndarray, idf: np.ndarray, space: np.ndarray, groups: list[Group]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Middle, item and cosine of all windows of ``words`` that are similar to an item."""
    weight, place = np.concatenate([[0], np.cumsum(idf[words])]), np.concatenate([[0], np.cumsum(words > 0)])
    known = words[words > 0]
    steps = -(-len(known) // STEP)
    padded = np.zeros(steps * STEP, known.dtype)
    padded[: len(known)] = known
    windows, longest = [], 0
    for group in groups:
        start = np.arange(0, max(len(words) - group.length // 2, 0), max(1, group.length // STARTS))
        end = np.minimum(start + group.length, len(words))
        heavy = weight[end] - weight[start] >= group.least
        start, end = start[heavy], end[heavy]
        first = place[start] // STEP
        last = np.maximum(-(-place[end] // STEP), first + 1)
        windows.append(((start + end) // 2, first, last))
        longest = max(longest, int((last - first).max(initial=0)))
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for begin in range(0, steps, RUN // STEP):
        part = np.take(space, padded[begin * STEP : (begin + RUN // STEP + longest) * STEP], axis=0)
        running = np.zeros((len(part) // STEP + 1, space.shape[1]), np.float32)
        np.cumsum(sum(part[k::STEP] for k in range(STEP)), axis=0, out=running[1:])
        for group, (middle, first, last) in zip(groups, windows, strict=True):
            a, b = np.searchsorted(first, [begin, begin + RUN // STEP])
            if a < b:
                sums = np.take(running, last[a:b] - begin, axis=0) - np.take(running, first[a:b] - begin, axis=0)
                size = np.sqrt(np.einsum("ij,ij->i", sums, sums))
                near = sums @ group.targets
                hits = np.flatnonzero(near >= np.maximum(LEAST_COSINE * size, 1e-9)[:, None])
                window, item = np.divmod(hits, len(group.items))
                found.append((middle[a + window], group.items[item], near.ravel()[hits] / size[window]))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def word_places(items: list[np.ndarray], n_words: int) -> np.ndarray:
    """For each 64 places, item and word number, the places of the item that have the word, as bits."""
    out = np.zeros((-(-max(map(len, items)) // 64), len(items), n_words + 1), np.uint64)
    for k, words in enumerate(items):
        place = np.arange(len(words))
        np.bitwise_or.at(out, (place // 64, k, words), np.uint64(1) << (place % 64).astype(np.uint64))
    return out


def shared_places(words: np.ndarray, places: np.ndarray, item: np.ndarray, start: np.ndarray, end: np.ndarray, size: int = 1 << 18) -> np.ndarray:
    """How many places of each item have a word of its stretch of ``words``: no common subsequence is longer."""
    out = np.zeros(len(item), np.int64)
    before = np.concatenate([[0], np.cumsum(end - start)])
    a = 0
    while a < len(item):
        b = max(a + 1, int(np.searchsorted(before, before[a] + size, "right")) - 1)
        length = (end - start)[a:b]
        at = np.take(words, np.repeat(start[a:b] - before[a:b], length) + np.arange(before[a], before[b])) + np.repeat(item[a:b] * places.shape[2], length)
        for part in places.reshape(len(places), -1):
            out[a:b] += np.bitwise_count(np.bitwise_or.reduceat(np.take(part, at), before[a:b] - before[a]))
        a = b
    return out


def exact_runs(words: np.ndarray, offsets: np.ndarray, items: list[np.ndarray], chosen: list[int]) -> list[tuple[int, int]]:
    """First word and item wherever all words of a chosen item follow each other in one text."""
    found = []
    factors = np.random.Generator(np.random.PCG64(5)).integers(0, 1 << 63, ANSWER_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    code = lambda parts: mix(sum((p.astype(np.uint64) * f for p, f in zip(parts, factors, strict=False)), np.uint64(0)))
    for n in {len(items[k]) for k in chosen}:
        of = [k for k in chosen if len(items[k]) == n]
        start = np.arange(max(len(words) - n + 1, 0))
        start = start[start + n <= offsets[np.searchsorted(offsets, start, "right")]]
        wanted = code(list(np.stack([items[k] for k in of]).T))
        order = np.argsort(wanted, kind="stable")
        have = code([words[start + d] for d in range(n)])
        low, high = np.searchsorted(wanted[order], have), np.searchsorted(wanted[order], have, "right")
        for at in np.flatnonzero(low < high).tolist():
            found += [(int(start[at]), of[k]) for k in order[low[at] : high[at]].tolist()]
    return found


SCHEMA = "doc_id long, item_id long, first_word long, cosine double, covered double, answered boolean"


def search_block(documents: DataFrame, items: Items) -> DataFrame:
    """The leaks of a block of items, one row for each document and item."""
    n_words = len(items.vocabulary)
    kind = np.uint16 if n_words < 65_535 else np.uint32
    numbered = stored(_numbered(documents, items.vocabulary), "word-numbers")
    idf, space = latent_space(numbered, n_words, kind)
    groups = group_items(items.words, idf, space)
    lengths = np.array([len(w) for w in items.words])
    short = np.flatnonzero(lengths < ANSWER_WORDS).tolist()
    masks, answer_masks = [_masks(w) for w in items.words], [_masks(a) if len(a) else {0: 0} for a in items.answers]

    def leaks(words: np.ndarray, offsets: np.ndarray, places: np.ndarray) -> dict[tuple[int, int], tuple]:
        """By text and item: covered, cosine, first word, answered."""
        best: dict[tuple[int, int], tuple] = {}
        for at, item in exact_runs(words, offsets, items.words, short):
            row = int(np.searchsorted(offsets, at, "right")) - 1
            best.setdefault((row, item), (1.0, 1.0, int(at - offsets[row]), True))
        middle, item, near = similar_windows(words, idf, space, groups)
        row = np.searchsorted(offsets, middle, "right") - 1
        start, end = np.maximum(offsets[row], middle - lengths[item]), np.minimum(offsets[row + 1], middle + lengths[item])
        able = np.flatnonzero(shared_places(words, places, item, start, end) >= PARAPHRASED * lengths[item])
        columns = (x[able].tolist() for x in (row, item, near, start, end, offsets[row]))
        for r, k, cosine, a, b, begin in zip(*columns, strict=True):
            covered = common_subsequence(masks[k], words[a:b]) / len(items.words[k])
            if covered >= PARAPHRASED and (covered, cosine) > best.get((r, k), (0, 0))[:2]:
                answer = items.answers[k]
                answered = bool(len(answer)) and common_subsequence(answer_masks[k], words[a:b]) >= 0.8 * len(answer)
                if covered >= COPIED or answered:
                    best[r, k] = (covered, cosine, a - begin, answered)
        return best

    def search(batches):
        places = word_places(items.words, n_words)
        for batch in batches:
            ids, out = batch.column(0), []
            for first, words, offsets in _groups(batch.column(1), kind):
                best = leaks(words, offsets, places)
                out += [(ids[first + r].as_py(), items.ids[k], a, near, covered, answered) for (r, k), (covered, near, a, answered) in best.items()]
            columns = list(zip(*out, strict=True)) or [()] * 6
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [f.split()[0] for f in SCHEMA.split(", ")])

    return numbered.mapInArrow(search, SCHEMA)


def find_leaks(documents: DataFrame, benchmark: DataFrame, least_words: int = 1) -> DataFrame:
    """One row per document and benchmark item that it holds: doc_id, item_id, and evidence.

    ``first_word`` is where the passage begins, ``cosine`` its similarity in the latent space,
    ``covered`` the share of the item's words in the longest common subsequence, and ``answered``
    whether the answer is in the passage. An item of fewer than ``ANSWER_WORDS`` words is held where
    all of them follow each other. Null texts hold nothing; repeated rows count once; items without
    an id or with fewer than ``least_words`` words are left out.
    """
    columns = ["item_id", "text", *["answer"] * ("answer" in benchmark.columns)]
    items = stored(benchmark.where("item_id is not null").select(*columns), "benchmark-items")
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS)
    found = []
    for b in range(blocks):
        block = read_items(items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b), least_words)
        if block.ids:
            found.append(search_block(documents, block))
    if not found:
        return documents.sparkSession.createDataFrame([], SCHEMA)
    return reduce(DataFrame.unionByName, found).dropDuplicates(["doc_id", "item_id"])

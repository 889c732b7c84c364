"""Scores texts with a word bigram model smoothed by deleted interpolation.

The probability of a word after another mixes three estimates: its relative frequency after that
word, its relative frequency anywhere, and an equal share for each of the known words and the
unknown one. How much each estimate counts depends on how often the word before was seen, in
buckets of doubling frequency; expectation-maximisation learns the mixture of every bucket on
training documents whose own counts are left out for it.

Every word and every pair of neighbouring words has its exact count. Both are 64-bit hashes, called
keys here. A task asks for the counts of a block of whole documents at once: it sends the block's
distinct keys, sorted, with their counts in the block, to the tasks that each add up one range of keys,
and gets back the sums in the same order. A frequent key is thus sent once a block, not once a
word, and no task gets more than its range.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedledger.llm.tables import stored
from feedledger.llm.wordhash import BETWEEN_SPACES, chunks, hashed_words, mix

#: Bytes of text in a block, or one longer text, and bytes of text for each range of keys.
BLOCK_BYTES = 1 << 22
RANGE_BYTES = 1 << 23
#: The end of a text, which is also what comes before the first word of one.
END = np.uint64(0x5851F42D4C957F2D)
COUNTED, TUNED, HELD_OUT = range(3)


def _pack(values: np.ndarray) -> bytes:
    """64-bit values as all their first bytes, then all their second ones: most are alike and compress well."""
    return np.ascontiguousarray(values.astype(np.uint64)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: pa.ChunkedArray) -> np.ndarray:
    parts = [np.frombuffer(one.as_buffer(), np.uint8).reshape(8, -1).T for one in packed]
    return np.ascontiguousarray(np.concatenate(parts or [np.empty((0, 8), np.uint8)])).view(np.uint64)[:, 0]


def _keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token of some texts: the text's row, the key of the token, and that of it after the one before."""
    rows, tokens = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for first, data, offsets in chunks(texts):
        words, size = hashed_words(data, offsets, BETWEEN_SPACES), len(offsets) - 1
        ends = np.searchsorted(words.rows, np.arange(size), "right")
        rows.append(np.insert(words.rows, ends, np.arange(size)) + first)
        tokens.append(np.insert(words.hashes, ends, END))
    token = np.concatenate(tokens)
    pair = mix(np.roll(token, 1) * np.uint64(0x9E3779B97F4A7C15) + token)
    # The last bit tells words from pairs.
    return np.concatenate(rows), token | np.uint64(1), pair & ~np.uint64(1)


def _blocks(batches):
    """Yield (number, part, rows) of blocks of the task's documents; a block has documents of one part."""
    number = TaskContext.get().partitionId() << 31
    waiting = {part: [] for part in (COUNTED, TUNED, HELD_OUT)}

    def block(part):
        nonlocal number
        number += 1
        rows, waiting[part] = pa.Table.from_batches(waiting[part]).combine_chunks(), []
        return number, part, rows

    for batch in batches:
        for part, rows in waiting.items():
            chosen = batch.filter(pc.equal(batch["part"], part))
            first = 0
            sizes = np.cumsum(pc.fill_null(pc.binary_length(chosen["text"]), 0).to_numpy(zero_copy_only=False))
            while first < len(sizes):
                before = sizes[first - 1] if first else 0
                room = BLOCK_BYTES - sum(one["text"].nbytes for one in rows)
                last = max(int(np.searchsorted(sizes, before + room, "right")), first + (not rows))
                if last > first:
                    rows.append(chosen.slice(first, last - first))
                if last < len(sizes):
                    yield block(part)
                    rows = waiting[part]
                first = last
    for part, rows in waiting.items():
        if rows:
            yield block(part)


def _ask(n_ranges: int):
    """Send each block's distinct keys and their counts in it to the ranges of keys."""

    def ask(batches):
        for number, part, rows in _blocks(batches):
            _, token, pair = _keys(rows["text"].combine_chunks())
            keys, n = np.unique(np.concatenate([token, pair]), return_counts=True)
            ranges = (keys >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)
            found, starts = np.unique(ranges, return_index=True)
            bounds = [*starts.tolist(), len(keys)]
            spans = [slice(a, b) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(found.astype(np.int64)), pa.array([number] * len(spans), pa.int64()), pa.array([part] * len(spans), pa.int32()),
                    pa.array([_pack(keys[s]) for s in spans], pa.binary()), pa.array([_pack(n[s]) for s in spans], pa.binary()),
                ],
                ["range", "block", "part", "keys", "n"],
            )

    return ask


def _answer(asked: pa.Table) -> pa.Table:
    """Add up one range of keys over all blocks and answer each block in the order of its keys.

    ``n`` counts all training documents, ``n_untuned`` those without the tuned ones, which only blocks
    of tuned documents need. The first row has the range's totals.
    """
    sizes = pc.binary_length(asked["keys"]).to_numpy() // 8
    parts = asked["part"].to_numpy()
    keys, at = np.unique(_unpack(asked["keys"]), return_inverse=True)
    times, part = _unpack(asked["n"]).astype(float), np.repeat(parts, sizes)
    untuned = np.bincount(at, times * (part == COUNTED), len(keys))
    n = untuned + np.bincount(at, times * (part == TUNED), len(keys))
    is_word = (keys & np.uint64(1)).astype(bool)
    totals = [n[is_word].sum(), untuned[is_word].sum(), (n[is_word] > 0).sum()]
    ends = np.cumsum(sizes)
    spans = [at[end - size : end] for end, size in zip(ends, sizes, strict=True)]
    only_first = lambda x: pa.array([int(x)] + [0] * (len(spans) - 1), pa.int64())
    return pa.table(
        {
            "range": asked["range"],
            "block": asked["block"],
            "part": asked["part"],
            "n": pa.array([_pack(n[s]) for s in spans], pa.binary()),
            "n_untuned": pa.array([_pack(untuned[s]) if p == TUNED else None for s, p in zip(spans, parts, strict=True)], pa.binary()),
            "tokens": only_first(totals[0]),
            "tokens_untuned": only_first(totals[1]),
            "words": only_first(totals[2]),
        }
    )


def _texts(wanted: tuple[int, ...]):
    """The documents of the wanted parts, with the number of the block they are in."""

    def texts(batches):
        for number, part, rows in _blocks(batches):
            if part in wanted:
                yield from rows.append_column("block", pa.array([number] * len(rows), pa.int64())).to_batches()

    return texts


def _counted(texts: pa.Table, answers: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each token of a block: its text's row, and how often it, the one before and both in turn were seen."""
    rows, token, pair = _keys(texts["text"].combine_chunks())
    keys, at = np.unique(np.concatenate([token, pair]), return_inverse=True)
    n = _unpack(answers.sort_by("range")[column]).astype(float)
    if len(n) != len(keys):
        raise ValueError("documents were dealt to other partitions when read again; write them to a table first")
    word, both = n[at[: len(token)]], n[at[len(token) :]]
    return rows, word, np.roll(word, 1), both


def context_bucket(before: np.ndarray) -> np.ndarray:
    """The bucket of a word before: 0 if never seen, else one more for each doubling of its count."""
    return np.ceil(np.log2(before + 1)).astype(np.int64)


def _estimates(word, before, both, total: int) -> tuple[np.ndarray, np.ndarray]:
    return both / np.maximum(before, 1), word / max(total, 1)


def _tuning_table(total: int):
    """Tokens of tuned documents by context bucket and by both estimates, in steps of half a doubling."""
    step = lambda share: np.where(share > 0, np.round(-2 * np.log2(np.maximum(share, 1e-30))), -1).astype(np.int64)

    def table(texts: pa.Table, answers: pa.Table) -> pa.Table:
        _, word, before, both = _counted(texts, answers, "n_untuned")
        after, anywhere = _estimates(word, before, both, total)
        code = (context_bucket(before) << 20) + (step(after) + 1 << 10) + step(anywhere) + 1
        codes, at = np.unique(code, return_inverse=True)
        return pa.table(
            {
                "code": codes,
                "weight": np.bincount(at).astype(float),
                "after": np.bincount(at, after),
                "anywhere": np.bincount(at, anywhere),
            }
        )

    return table


def learn_mixture(bucket: np.ndarray, weight: np.ndarray, estimates: np.ndarray, rounds: int = 30) -> np.ndarray:
    """The mixture of the three ``estimates`` (a row each) for 64 context buckets, by expectation-maximisation.

    Where no word came before, there is no estimate after it, so its share is 0. A bucket without any tokens
    has equal shares.
    """
    mixture = np.full((64, 3), 1 / 3)
    mixture[0] = [0, 0.5, 0.5]
    for _ in range(rounds):
        share = mixture[bucket] * estimates
        share *= (weight / share.sum(axis=1))[:, None]
        total = np.stack([np.bincount(bucket, share[:, k], 64) for k in range(3)], axis=1) + 0.1
        total[0, 0] = 0
        mixture = total / total.sum(axis=1, keepdims=True)
    return mixture


def score_documents(documents: DataFrame) -> DataFrame:
    """Score every row of ``documents`` (doc_id, text, held_out, tuned).

    The model learns from rows where ``held_out`` is false, and tunes its mixture on those of them
    where ``tuned`` is true. Tokens are the words between ASCII white space, A to Z in lower case,
    and one end. Null texts count as empty, null flags as false; repeated rows are scored each.
    ``documents`` is read several times and has to be dealt to the same partitions each time, as a stored
    table is; otherwise the job fails. The columns are:

    - ``n_tokens``, ``n_known``: tokens, and those that the training documents have;
    - ``train_tokens``: tokens of all training documents;
    - ``base_score``: log10 probability by word frequencies with 0.5 added to every count;
    - ``score``: log10 probability of the text by the interpolated model.
    """
    part = F.when(F.col("held_out"), HELD_OUT).when(F.col("tuned"), TUNED).otherwise(COUNTED)
    # In this order, a task makes the same blocks each time it runs.
    documents = documents.select("doc_id", "text", part.alias("part")).sortWithinPartitions("doc_id", "part", "text")
    n_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    asked = documents.mapInArrow(_ask(1 + n_bytes // RANGE_BYTES), "range long, block long, part int, keys binary, n binary")
    columns = "range long, block long, part int, n binary, n_untuned binary, tokens long, tokens_untuned long, words long"
    answers = stored(asked.groupBy("range").applyInArrow(_answer, columns), "word-counts")
    total, untuned, distinct = (x or 0 for x in answers.agg(F.sum("tokens"), F.sum("tokens_untuned"), F.sum("words")).first())

    def by_block(wanted, function, schema):
        texts = documents.mapInArrow(_texts(wanted), "doc_id long, text string, part int, block long")
        found = answers.where(F.col("part").isin(*wanted)).select("range", "block", "n", "n_untuned")
        return texts.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(function, schema)

    tuning = by_block((TUNED,), _tuning_table(untuned), "code long, weight double, after double, anywhere double")
    tuning = tuning.groupBy("code").agg(*(F.sum(c).alias(c) for c in ("weight", "after", "anywhere"))).orderBy("code").toPandas()
    weight = tuning.weight.to_numpy()
    estimates = np.stack([tuning.after / weight, tuning.anywhere / weight, np.full(len(weight), 1 / (distinct + 1))], axis=1)
    mixture = learn_mixture(tuning.code.to_numpy(np.int64) >> 20, weight, estimates)
    below = total + 0.5 * (distinct + 1)

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        rows, word, before, both = _counted(texts, answers, "n")
        after, anywhere = _estimates(word, before, both, total)
        share = mixture[context_bucket(before)]
        p = share[:, 0] * after + share[:, 1] * anywhere + share[:, 2] / (distinct + 1)
        add = lambda values: np.bincount(rows, values, len(texts))
        return pa.table(
            {
                "doc_id": texts["doc_id"],
                "held_out": pc.equal(texts["part"], HELD_OUT),
                "n_tokens": np.bincount(rows, minlength=len(texts)),
                "n_known": add(word > 0).astype(np.int64),
                "train_tokens": np.full(len(texts), int(total)),
                "base_score": add(np.log10((word + 0.5) / below)),
                "score": add(np.log10(p)),
            }
        )

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return by_block((COUNTED, TUNED, HELD_OUT), score, schema)

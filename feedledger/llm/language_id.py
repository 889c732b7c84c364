"""Language identification with error-correcting output codes.

Every language has a codeword of +1 and -1. One binary classifier per position of the codewords
weighs the byte trigrams of a text and predicts that position. The text gets the language whose
codeword has the least loss against all predictions, so single wrong predictions are corrected.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from feedledger.llm.wordhash import chunks

UNDETERMINED = "und"
FEATURES = 1 << 14
# Predictions are mean log odds of a trigram; this scale turns them into log odds of a position.
SCALE = 8.0
# A text is ambiguous when the best two codewords are about equally far.
AMBIGUOUS_BELOW = 0.6

_LETTER = np.full(256, 32, np.uint32)
_LETTER[128:] = np.arange(128, 256)
_LETTER[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 per language.

    Up to five languages get every possible split of them; more get random codewords, the draw
    with the largest least distance.
    """
    if languages <= 5:
        rest = range(1, languages)
        splits = [s for n in range(languages - 1) for s in combinations(rest, n)]
        out = np.full((languages, len(splits)), -1)
        for k, split in enumerate(splits):
            out[[0, *split], k] = 1
        return out
    rng = np.random.Generator(np.random.PCG64(languages))
    length = math.ceil(10 * math.log2(languages))
    draws = (rng.choice([-1, 1], (languages, length)) for _ in range(100))
    return max(draws, key=lambda m: (length - (m @ m.T) + 4 * length * np.eye(languages)).min())


def _trigrams(texts: pa.Array):
    """Yield (first row, features, offsets): a feature for each byte; 0 where there is no trigram."""
    for first, data, offsets in chunks(pc.utf8_lower(pc.fill_null(texts, "")), 1 << 18):
        c = np.concatenate([_LETTER[data], np.full(2, 32, np.uint32)])
        a, b, c = c[:-2], c[1:-1], c[2:]
        code = ((a << np.uint32(16)) | (b << np.uint32(8)) | c) * np.uint32(2654435761)
        code = (code >> np.uint32(18)).astype(np.int64)
        code[(b == 32) & ((a == 32) | (c == 32))] = 0
        for back in (1, 2):
            at = offsets[1:] - back
            code[at[at >= offsets[:-1]]] = 0
        yield first, code, offsets


def learn(documents: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Learn from every row of ``documents`` (text, lang): languages, codewords, feature weights.

    The weights follow from one count per language and feature; languages weigh the same.
    """

    def count(batches):
        totals = {}
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                total = totals.setdefault(lang, np.zeros(FEATURES, np.int64))
                for _, features, _ in _trigrams(batch.column(1).filter(pc.equal(langs.indices, code))):
                    total += np.bincount(features, minlength=FEATURES)
        for lang, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at), pa.string()), pa.array(at.astype(np.int32)), pa.array(total[at])], ["lang", "feature", "n"]
            )

    known = documents.where("lang is not null and text is not null").select("lang", "text")
    found = known.mapInArrow(count, "lang string, feature int, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(set(found.lang))
    counts = np.zeros((len(languages), FEATURES))
    counts[found.lang.map({x: k for k, x in enumerate(languages)}).to_numpy(int), found.feature.to_numpy(int)] = found.n
    counts[:, 0] = 0
    shares = (counts + 0.01) / (counts.sum(axis=1, keepdims=True) + 0.01 * FEATURES)
    codes = codewords(len(languages)) if languages else np.zeros((0, 0), int)
    weights = np.zeros((FEATURES, codes.shape[1]), np.float32)
    for k, side in enumerate(codes.T):
        weights[:, k] = np.log(shares[side > 0].mean(axis=0)) - np.log(shares[side < 0].mean(axis=0)) if len(set(side)) == 2 else 1
    weights[0] = 0
    return languages, codes, weights


def decode(predictions: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The language with the least logistic loss for each row of log odds, and its share of belief.

    The first language in the order of their names wins a tie.
    """
    loss = np.stack([np.logaddexp(0, -predictions * code).sum(axis=1) for code in codes], axis=1)
    # A position tells less about each language the more positions there are.
    belief = np.exp((loss.min(axis=1, keepdims=True) - loss) * 2 / max(1, codes.shape[1]))
    return loss.argmin(axis=1), 1 / belief.sum(axis=1)


def identify(documents: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray], *columns: str) -> DataFrame:
    """The ``columns`` of ``documents`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    Texts that are null or have no letter, and all texts if no language was learned, get ``und``
    with score 0. Predictions depend on ``text`` alone.
    """
    languages, codes, weights = model

    def predict(batches):
        for batch in batches:
            n = batch.num_rows
            sums, used = np.zeros((n, codes.shape[1])), np.zeros(n)
            for first, features, offsets in _trigrams(batch.column(0)):
                rows = np.flatnonzero(np.diff(offsets))
                if len(rows):
                    sums[first + rows] = np.add.reduceat(weights[features], offsets[rows], axis=0)
                    used[first + rows] = np.add.reduceat((features > 0).astype(float), offsets[rows])
            letters = pc.fill_null(pc.match_substring_regex(batch.column(0), r"\p{L}"), False).to_numpy(zero_copy_only=False)
            if languages:
                best, score = decode(SCALE * sums / np.maximum(used, 1)[:, None], codes)
                names = np.where(letters, np.array(languages, object)[best], UNDETERMINED)
            else:
                names, score = np.full(n, UNDETERMINED, object), np.zeros(n)
            score = np.where(names == UNDETERMINED, 0.0, score)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(names, pa.string()), pa.array(score), pa.array(score < AMBIGUOUS_BELOW)],
                [*columns, "lang_pred", "score", "ambiguous"],
            )

    carried = documents.select(*columns).schema.fields
    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("ambiguous", BooleanType())]
    return documents.select("text", *columns).mapInArrow(predict, StructType([*carried, *added]))

"""Mixing documents to target shares of sources, languages and topics.

Iterative proportional fitting rakes the token weights of all (source, language, topic) cells until
every source, language and topic has its target share. A cell's weight over its tokens is how often
its documents are to be taken; documents are then sampled with these probabilities.

Topics are clusters of documents by the words they use, apart from what their language uses on
average.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from feedledger.llm.tables import stored, whole_rows
from feedledger.llm.wordhash import LETTERS_DIGITS, chunks, hashed_words

DIMENSIONS = 32
MARGINS = ("source", "lang", "topic")


@dataclass
class Topics:
    """Mean word features of each language, and the topics' centres around them."""

    means: dict[str | None, np.ndarray]
    centres: np.ndarray

    def nearest(self, features: np.ndarray, langs: list) -> np.ndarray:
        none = np.zeros(DIMENSIONS)
        moved = features - np.stack([self.means.get(x, none) for x in langs]) if len(langs) else features
        return ((self.centres**2).sum(axis=1) - 2 * moved @ self.centres.T).argmin(axis=1)


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each text, its words added up in a few random directions, at length 1; and its tokens.

    An end counts as a token, so that every text has one.
    """
    sums, tokens = np.zeros((len(texts), DIMENSIONS)), np.ones(len(texts), np.int64)
    for first, data, offsets in chunks(texts):
        words, n = hashed_words(data, offsets, LETTERS_DIGITS), len(offsets) - 1
        tokens[first : first + n] += np.bincount(words.rows, minlength=n)
        place = words.rows * DIMENSIONS + (words.hashes & np.uint64(DIMENSIONS - 1)).astype(np.int64)
        sign = np.where(words.hashes >> np.uint64(63), 1.0, -1.0)
        sums[first : first + n] = np.bincount(place, sign, n * DIMENSIONS).reshape(n, DIMENSIONS)
    return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1), tokens


def find_topics(documents: DataFrame, topics: int = 8) -> Topics:
    """Cluster all ``documents`` (lang, text) into at most ``topics`` topics."""

    def describe(batches):
        for batch in batches:
            features = _features(batch.column(1))[0].astype(np.float32)
            lists = pa.ListArray.from_arrays(np.arange(len(features) + 1, dtype=np.int32) * DIMENSIONS, pa.array(features.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["lang", "features"])

    described = stored(documents.select("lang", "text").mapInArrow(describe, "lang string, features array<float>"), "word-features")
    vectors = described.select("lang", array_to_vector("features").alias("features"))
    means = vectors.groupBy("lang").agg(Summarizer.mean(F.col("features")).alias("mean")).collect()
    means = {r.lang: r["mean"].toArray() for r in means}
    if not means:
        return Topics({}, np.zeros((1, DIMENSIONS)))
    table = documents.sparkSession.createDataFrame([(k, v.tolist()) for k, v in means.items()], "name string, mean array<double>")
    moved = F.zip_with("features", "mean", lambda x, m: (x - m).cast("float"))
    moved = stored(described.join(table, F.col("lang").eqNullSafe(F.col("name"))).select(moved.alias("features")), "centred-features")
    centred = moved.select(array_to_vector("features").alias("features"))
    return Topics(means, np.array(KMeans(k=topics, maxIter=10, seed=1).fit(centred).clusterCenters()))


def with_topics(documents: DataFrame, topics: Topics, *columns: str) -> DataFrame:
    """The ``columns`` of ``documents`` (text, lang, ...) with ``topic`` and ``n_tokens``."""

    def assign(batches):
        for batch in batches:
            features, tokens = _features(batch.column(1))
            topic = topics.nearest(features, batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[2:], pa.array(topic.astype(np.int32)), pa.array(tokens)], [*columns, "topic", "n_tokens"]
            )

    added = [StructField("topic", IntegerType()), StructField("n_tokens", LongType())]
    return documents.select("lang", "text", *columns).mapInArrow(assign, StructType([*documents.select(*columns).schema.fields, *added]))


def tempered(cells: DataFrame, column: str, power: float) -> DataFrame:
    """Target shares for the values of ``column``: their token shares raised to ``power``, adding up to 1.

    A power under 1 moves weight from large classes to small ones.
    """
    sums = cells.groupBy(column).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("part"))
    total = sums.agg(F.sum("part")).first()[0] or 1.0
    return sums.select(F.col(column).alias("value"), (F.col("part") / total).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-3, most_sweeps: int = 60) -> DataFrame:
    """Add ``rate`` to ``cells`` (the target columns, tokens): how often to take a cell's tokens.

    ``targets`` has (value, share) for each column. A value without a target gets rate 0. Sweeps end
    when every margin is within ``tolerance`` of its target, or after ``most_sweeps`` where the
    targets contradict each other; the last margin then holds exactly.
    """
    for column, target in targets.items():
        named = target.select(F.col("value").alias("_value"), F.col("share").alias(f"_{column}"))
        cells = cells.join(named, F.col(column).eqNullSafe(F.col("_value")), "left").drop("_value").fillna(0.0, [f"_{column}"])
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    margin = lambda column: F.sum("weight").over(Window.partitionBy(column))
    cells = cells.withColumn("weight", F.col("tokens").cast("double"))
    for _ in range(0, most_sweeps, 5):
        for _ in range(5):
            for column in targets:
                wanted = F.col("weight") * F.col(f"_{column}") * total
                cells = cells.withColumn("weight", F.when(margin(column) > 0, wanted / margin(column)).otherwise(0.0))
        cells = stored(cells, "raked-cells")
        gaps = [
            cells.groupBy(column).agg(F.abs(F.sum("weight") - F.first(f"_{column}") * total).alias("gap"), F.first(f"_{column}").alias("share"))
            .agg(F.max(F.col("gap") / F.greatest(F.col("share") * total, F.lit(1e-9))).alias("gap"))
            for column in list(targets)[:-1]
        ]
        if all((g.first()[0] or 0) <= tolerance for g in gaps):
            break
    return cells.select(*targets, "tokens", (F.col("weight") / F.col("tokens")).alias("rate"))


def sample(documents: DataFrame, power: float = 0.7, keep_all: bool = False, seed: int = 0) -> DataFrame:
    """Add topic, n_tokens, ``expected`` and ``copies`` to ``documents`` (doc_id, text, lang, source, ...).

    ``expected`` is how often a document is to be taken so that the mixture has its tempered targets;
    ``copies`` is a whole number with that mean, drawn from a hash of the id. As many tokens are
    expected as there are; with ``keep_all`` so many more that each document is expected once at
    least, so none is lost. Nulls in lang and source are classes of their own.
    """
    topics = find_topics(documents)
    packed = documents.select("doc_id", "text", "lang", "source", whole_rows(documents))
    placed = with_topics(packed, topics, "doc_id", "source", "lang", "row")
    cells = stored(
        with_topics(documents, topics, "source", "lang").groupBy(*MARGINS).agg(F.sum("n_tokens").alias("tokens")), "cells"
    )
    cell_rates = stored(rake(cells, {c: tempered(cells, c, power) for c in MARGINS}), "rates")
    least = cell_rates.agg(F.min("rate")).first()[0] if keep_all else 1.0
    rates = cell_rates.select(*(F.col(c).alias(f"_{c}") for c in MARGINS), (F.col("rate") / (least or 1.0)).alias("expected"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in MARGINS]
    chance = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    rated = placed.join(rates, same, "left")
    copies = (F.floor("expected") + (chance < F.col("expected") % 1).cast("int")).cast("int").alias("copies")
    added = ("topic", "n_tokens", "expected", "copies")
    kept = [F.col("row").getField(c).alias(c) for c in documents.columns if c not in added]
    return rated.select(*kept, "topic", "n_tokens", "expected", copies)

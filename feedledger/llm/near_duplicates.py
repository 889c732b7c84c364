"""Near-duplicate documents by improved consistent weighted sampling of TF-IDF word shingles.

Every document becomes a weighted set of five-word shingles: weight = occurrences x idf. Equal
sets are one class at once. Consistent weighted samples of the others are banded; documents that
share a band are compared by their exact weighted Jaccard similarity, and linked documents form
classes.

The idf is 1 up to a share of ``FULL_WEIGHT_SHARE`` of the documents and falls from there, which
takes weight from boilerplate. A group of near copies counts as about one document: its text would
otherwise pass for boilerplate, and its members would be told apart by their few edits.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedledger.llm.components import connected
from feedledger.llm.tables import stored
from feedledger.llm.wordhash import LETTERS_DIGITS, chunks, hashed_words, mix, shingles

WIDTH = 5
BANDS, BAND_SAMPLES = 12, 4
FULL_WEIGHT_SHARE = 1 / 200
LEADER_ROUNDS = 2
BUCKETS = 1 << 18
# Larger bands are compared in blocks of documents, with so many shingles at a time.
SMALL_BAND, BLOCK, COLUMNS = 16, 512, 4096

# 65,536 quantiles each of the sampling method's Gamma(2, 1) variables r and ln c, in random order.
_rng = np.random.Generator(np.random.PCG64(5))
_uniform = (np.arange(1 << 16) + 0.5) / (1 << 16)
_grid = np.linspace(0, 30, 1 << 20)
_gamma = np.interp(_uniform, 1 - (1 + _grid) * np.exp(-_grid), _grid)
_R = _rng.permutation(_gamma)
_LN_C = np.log(_rng.permutation(_gamma))
_SALTS = _rng.integers(0, 1 << 63, BANDS * BAND_SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _weighted_sets(texts: pa.Array):
    """Yield (first row, shingles, occurrences, offsets): each text's distinct shingles, sorted."""
    for first, data, offsets in chunks(pc.utf8_lower(pc.fill_null(texts, ""))):
        n = len(offsets) - 1
        found, at = shingles(hashed_words(data, offsets, LETTERS_DIGITS), n, WIDTH)
        for a, b in zip(at[:-1], at[1:], strict=True):
            found[a:b].sort()
        new = np.ones(len(found), bool)
        new[1:] = found[1:] != found[:-1]
        new[at[:-1][at[:-1] < len(found)]] = True
        where = np.flatnonzero(new)
        yield first, found[where], np.diff(where, append=len(found)), np.searchsorted(where, at)


def common_shingles(texts: DataFrame) -> dict[int, float]:
    """The idf of the shingles that over ``FULL_WEIGHT_SHARE`` of the documents have, and two at least.

    At most (shingles of a mean document) / ``FULL_WEIGHT_SHARE`` shingles can be so common, which
    bounds the result. Shingles are first counted together in ``BUCKETS`` buckets. A bucket has at
    least the count of each of its shingles, so only those of full buckets are counted one by one.
    """

    def fill(batches):
        totals, docs = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            docs += batch.num_rows
            for _, values, _, _ in _weighted_sets(batch.column(0)):
                totals += np.bincount((values % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
        at = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1)), pa.array(np.append(totals[at], docs))], ["bucket", "n"])

    texts = texts.select("text")
    sums = texts.mapInArrow(fill, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    docs = int(sums.n[sums.bucket == -1].sum())
    least = max(1, FULL_WEIGHT_SHARE * docs)
    full = np.zeros(BUCKETS, bool)
    full[sums.bucket[(sums.bucket >= 0) & (sums.n > least)]] = True
    if not full.any():
        return {}

    def count(batches):
        for batch in batches:
            seen = [s[full[(s % np.uint64(BUCKETS)).astype(np.int64)]] for _, s, _, _ in _weighted_sets(batch.column(0))]
            values, n = np.unique(np.concatenate(seen or [np.empty(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n)], ["shingle", "n"])

    counts = texts.mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = math.log(docs / least)
    return {r.shingle: max(0.05, math.log(docs / r.n) / top) for r in counts.where(F.col("n") > least).collect()}


def _idf(values: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray | float:
    keys, weights = common
    if not len(keys):
        return 1.0
    at = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return np.where(keys[at] == values, weights[at], 1.0)


def _sample(values: np.ndarray, weights: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One key per band for each document; ``at``: where each begins.

    The smallest sampling value belongs to one shingle and one quantised weight, so it serves
    as the sample itself.
    """
    ln_w = np.log(weights)
    keys = np.empty((BANDS, len(at)), np.uint64)
    for k, salt in enumerate(_SALTS):
        z = values * salt
        z ^= z >> np.uint64(29)
        z *= np.uint64(0x9FB21C651E98DF25)
        r = _R[z & np.uint64(0xFFFF)]
        beta = (z >> np.uint64(32)) * 2.0**-32
        t = np.floor(ln_w / r + beta)
        ln_a = _LN_C[(z >> np.uint64(16)) & np.uint64(0xFFFF)] - r * (t - beta + 1)
        least = np.minimum.reduceat(ln_a, at).view(np.uint64)
        band, nth = divmod(k, BAND_SAMPLES)
        keys[band] = mix(least + np.uint64(band)) if not nth else mix(keys[band] * np.uint64(31) + least)
    return keys.T.view(np.int64)


def _lookup(common: dict[int, float]) -> tuple[np.ndarray, np.ndarray]:
    keys = np.array(sorted(common), np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], np.array([common[k] for k in sorted(common)])[order]


def signatures(documents: DataFrame, common: dict[int, float]) -> DataFrame:
    """Per document: a key of its whole weighted set, null without words, and its bands."""
    table = _lookup(common)

    def sign(batches):
        for batch in batches:
            n = batch.num_rows
            whole, bands, has = np.zeros(n, np.uint64), np.zeros((n, BANDS), np.int64), np.zeros(n, bool)
            for first, values, times, at in _weighted_sets(batch.column(1)):
                rows = np.flatnonzero(np.diff(at))
                if not len(rows):
                    continue
                begin = at[rows]
                has[first + rows] = True
                whole[first + rows] = mix(np.add.reduceat(mix(values * times.astype(np.uint64)), begin))
                bands[first + rows] = _sample(values, times * _idf(values, table), begin)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(bands.ravel()), BANDS)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(whole.view(np.int64), mask=~has), lists.cast(pa.list_(pa.int64()))],
                ["doc_id", "whole", "bands"],
            )

    return documents.select("doc_id", "text").mapInArrow(sign, "doc_id long, whole long, bands array<long>")


def first_of_copies(signed: DataFrame) -> DataFrame:
    """The ids of documents that share no band with one of a lesser id: about one of each group of near copies."""
    banded = signed.where("whole is not null").select("doc_id", F.posexplode("bands").alias("band", "key"))
    led = banded.groupBy("band", "key").agg(F.min("doc_id").alias("doc_id")).groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
    return led.where(F.col("n") >= BANDS).select("doc_id")


def _sets(documents: DataFrame, common: dict[int, float]) -> DataFrame:
    """Per document: 32-bit hashes of its shingles, one for each occurrence, and their weights.

    ``weights`` is empty if all are 1.
    """
    table = _lookup(common)

    def expand(batches):
        for batch in batches:
            items, weights = [], []
            for _, values, times, at in _weighted_sets(batch.column(1)):
                idf = _idf(values, table)
                idf = idf if isinstance(idf, np.ndarray) else np.ones(len(values))
                nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                each = mix(np.repeat(values, times) + nth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                each, idf = (each >> np.uint64(32)).astype(np.uint32), np.repeat(idf, times).astype(np.float32)
                edge = np.concatenate([[0], np.cumsum(times)])[at]
                for a, b in zip(edge[:-1], edge[1:], strict=True):
                    items.append(each[a:b].tobytes())
                    weights.append(idf[a:b].tobytes() if (idf[a:b] != 1).any() else b"")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(items, pa.binary()), pa.array(weights, pa.binary())],
                ["doc_id", "items", "weights"],
            )

    return documents.select("doc_id", "text").mapInArrow(expand, "doc_id long, items binary, weights binary")


def _similarity(a: bytes, wa: bytes, b: bytes, wb: bytes) -> float:
    x, y = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
    _, i, _ = np.intersect1d(x, y, return_indices=True)
    u = np.frombuffer(wa, np.float32) if wa else np.ones(len(x), np.float32)
    v = np.frombuffer(wb, np.float32) if wb else np.ones(len(y), np.float32)
    both = float(u[i].sum())
    return both / max(float(u.sum()) + float(v.sum()) - both, 1e-9)


def _verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose weighted Jaccard similarity reaches ``threshold``."""

    def compare(batches):
        for batch in batches:
            columns = [batch.column(k).to_pylist() for k in range(2, 6)]
            good = np.array([_similarity(*x) >= threshold for x in zip(*columns, strict=True)], bool)
            yield batch.select([0, 1]).filter(pa.array(good))

    side = lambda k: sets.select(F.col("doc_id").alias(k), F.col("items").alias(f"{k}1"), F.col("weights").alias(f"{k}2"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return both.select("a", "b", "a1", "a2", "b1", "b2").mapInArrow(compare, "a long, b long")


def _shared_weight(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The weight of the shingles that each document of ``a`` shares with each of ``b``, and their own weights."""
    items, weights, rows, own = [], [], [], []
    for side in (a, b):
        sets = [np.frombuffer(x, np.uint32) for x in side["items"]]
        each = [np.frombuffer(w, np.float32) if w else np.ones(len(x), np.float32) for w, x in zip(side["weights"], sets, strict=True)]
        items.append(np.concatenate(sets))
        weights.append(np.concatenate(each))
        rows.append(np.repeat(np.arange(len(sets)), [len(x) for x in sets]))
        own.append(np.array([w.sum() for w in each], float))
    common = np.intersect1d(*items)
    shared = np.zeros((len(a), len(b)))
    for first in range(0, len(common), COLUMNS):
        part, tables = common[first : first + COLUMNS], []
        for side, values in enumerate((weights[0], np.ones(len(items[1]), np.float32))):
            at = np.minimum(np.searchsorted(part, items[side]), len(part) - 1)
            found = part[at] == items[side]
            tables.append(np.zeros((len(own[side]), len(part)), np.float32))
            tables[-1][rows[side][found], at[found]] = values[found]
        shared += tables[0] @ tables[1].T
    return shared, *own


def _linked_in_blocks(rest: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of labels to merge, as documents that share a large band are similar enough.

    ``rest`` has band, key, size, label, doc_id, items and weights. A band's documents are dealt to
    blocks, and every two blocks meet in one task, which compares all their documents exactly. A task
    returns fewer pairs than it has labels, however many documents are linked.
    """

    def compare(table: pd.DataFrame) -> pd.DataFrame:
        a, b = table[table.block == table.i.iloc[0]], table[table.block == table.j.iloc[0]]
        merged: dict[int, int] = {}

        def root(x: int) -> int:
            while x in merged:
                x = merged[x]
            return x

        if len(a) and len(b) and table.label.nunique() > 1:
            shared, own_a, own_b = _shared_weight(a, b)
            left, right = a.label.to_numpy(), b.label.to_numpy()
            similar = shared >= threshold * np.maximum(own_a[:, None] + own_b - shared, 1e-9)
            u, v = np.nonzero(similar & (left[:, None] != right))
            for x, y in np.unique(np.stack([left[u], right[v]], axis=1), axis=0).tolist():
                x, y = sorted((root(x), root(y)))
                if x != y:
                    merged[y] = x
        return pd.DataFrame({"a": list(merged.values()), "b": list(merged)}, dtype="int64")

    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    dealt = rest.withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    dealt = dealt.select("band", "key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "label", "items", "weights")
    return dealt.groupBy("band", "key", "i", "j").applyInPandas(compare, "a long, b long")


def near_duplicate_classes(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row per document id: ``doc_id``, ``class_id`` (the least id of its class), ``class_size``.

    Documents without words are classes of their own. Repeated rows of an id count once; rows
    without an id are left out.

    In a band, each document is first compared with the one that meets most others, then with another
    leader, so a large group costs few comparisons for each member. Where different classes still
    meet, small bands are compared pair by pair and large ones in blocks.
    """
    documents = documents.where("doc_id is not null").select("doc_id", "text")
    signed = stored(signatures(documents, {}), "signatures")
    common = common_shingles(documents.join(first_of_copies(signed), "doc_id", "left_semi"))
    if common:
        signed = stored(signatures(documents, common), "signatures")
    wordless = signed.where("whole is null").select("doc_id", F.col("doc_id").alias("first_id"))
    exact = signed.where("whole is not null").groupBy("whole").agg(F.min("doc_id").alias("first_id"))
    firsts = signed.join(exact.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    banded = firsts.where("whole is not null").select("doc_id", F.posexplode("bands").alias("band", "key"))
    shared = banded.groupBy("band", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(banded.join(shared, ["band", "key"]), "band-members")
    reach = members.groupBy("doc_id").agg(F.sum("n").alias("reach"))
    sets = stored(_sets(documents, common).join(reach, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "shingle-sets")
    labels = stored(reach.select("doc_id", "reach", F.col("doc_id").alias("label")), "labels")

    for nth in range(LEADER_ROUNDS + 1):
        current = members.join(labels, "doc_id")
        rank = F.col("reach") if not nth else F.xxhash64("doc_id", F.lit(nth))
        split = stored(
            current.groupBy("band", "key").agg(
                F.min("label").alias("least"), F.max("label").alias("most"), F.count(F.lit(1)).alias("size"),
                F.max(F.struct(rank.alias("rank"), "doc_id", "label")).alias("lead"),
            ).where("least < most"),
            "split-bands",
        )
        if split.isEmpty():
            break
        if nth < LEADER_ROUNDS:
            met = current.join(split.select("band", "key", "lead"), ["band", "key"]).where("label != lead.label")
            met = met.select(F.col("lead.doc_id").alias("x"), F.col("doc_id").alias("y"))
        else:
            rest = stored(current.join(split.select("band", "key", "size"), ["band", "key"]).select("band", "key", "size", "doc_id", "label"), "rest")
            small = rest.where(F.col("size") <= SMALL_BAND)
            other = small.select("band", "key", F.col("doc_id").alias("y"), F.col("label").alias("other"))
            met = small.join(other, ["band", "key"]).where("label < other").select(F.col("doc_id").alias("x"), "y")
        pairs = met.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
        named = lambda k: labels.select(F.col("doc_id").alias(k), F.col("label").alias(f"label_{k}"))
        links = _verified(pairs, sets, threshold).join(named("a"), "a").join(named("b"), "b")
        links = links.select(F.col("label_a").alias("a"), F.col("label_b").alias("b"))
        if nth == LEADER_ROUNDS:
            links = links.unionByName(_linked_in_blocks(rest.where(F.col("size") > SMALL_BAND).join(sets, "doc_id"), threshold))
        merged = connected(links).toDF("label", "merged")
        labels = stored(
            labels.join(merged, "label", "left").select("doc_id", "reach", F.coalesce("merged", "label").alias("label")),
            "labels",
        )

    class_of = (
        exact.join(labels.select(F.col("doc_id").alias("first_id"), "label"), "first_id", "left")
        .select("whole", F.coalesce("label", "first_id").alias("class_id"))
    )
    found = (
        signed.where("whole is not null").join(class_of, "whole").select("doc_id", "class_id")
        .unionByName(wordless.withColumnRenamed("first_id", "class_id"))
        .groupBy("doc_id").agg(F.min("class_id").alias("class_id"))
    )
    sizes = found.groupBy("class_id").agg(F.count(F.lit(1)).alias("class_size"))
    return found.join(sizes, "class_id").select("doc_id", "class_id", "class_size")

"""Document fingerprints from prefix polynomial hashes.

The hash of a text's first i code points is a polynomial in a fixed base, modulo a prime. With all
these prefix hashes at hand, any two spans compare in one step, and the longest common extension
of two positions is a binary search. A fingerprint holds the text's length, its hash in two bases
and the least hashes of its spans of ``SPAN`` code points, from which the likeness of two texts follows.
Two short texts can share much without sharing such a span, so theirs also hold the least hashes of
spans of ``SHORT_SPAN`` code points, some of which reach over the text's start and end.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRIME = np.uint64(2**31 - 1)
BASES = (911_382_323, 972_663_749)
SPAN = 24
# Texts of fewer than SHORT_TEXT code points are short.
SHORT_SPAN, SHORT_TEXT = 4, 96
SKETCH = 32
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _mod(x: np.ndarray) -> np.ndarray:
    """Values below 2^62 modulo the prime 2^31 - 1."""
    x = (x & PRIME) + (x >> np.uint64(31))
    return np.where(x >= PRIME, x - PRIME, x)


def powers(n: int, base: int = 0) -> np.ndarray:
    """The base's powers 0 to ``n`` at least."""
    while len(_powers[base]) <= n:
        p = _powers[base]
        _powers[base] = np.concatenate([p, _mod(_mod(p * _mod(p[-1:] * np.uint64(BASES[base]))))])
    return _powers[base]


class PrefixHashes:
    """Hashes of all prefixes of a text, in one base."""

    def __init__(self, points: np.ndarray, base: int = 0):
        terms = _mod((points.astype(np.uint64) + np.uint64(1)) * powers(len(points), base)[: len(points)])
        self.base = base
        self.sums = np.zeros(len(points) + 1, np.uint64)
        self.sums[1:] = np.cumsum(terms) % PRIME

    def same(self, i: int, other: PrefixHashes, j: int, length: int) -> bool:
        """Whether ``length`` code points from i here equal those from j in ``other``."""
        p, prime = powers(max(i, j), self.base), int(PRIME)
        here = int(self.sums[i + length]) - int(self.sums[i])
        there = int(other.sums[j + length]) - int(other.sums[j])
        return (here * int(p[j]) - there * int(p[i])) % prime == 0

    def common_extension(self, i: int, other: PrefixHashes, j: int) -> int:
        """How many code points from i here and from j in ``other`` agree."""
        low, high = 0, min(len(self.sums) - 1 - i, len(other.sums) - 1 - j)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if self.same(i, other, j, middle) else (low, middle - 1)
        return low

    def spans(self, length: int) -> np.ndarray:
        """A hash of every span of ``length`` code points, wherever it stands; of the whole if shorter."""
        n = len(self.sums) - 1
        length = min(length, n)
        found = _mod(self.sums[length:] + PRIME - self.sums[: n + 1 - length])
        # Raise every span to the same power of the base, so that equal spans have equal hashes.
        return _mod(_mod(found * powers(n, self.base)[n - length :: -1][: len(found)]))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def fingerprint(text: str) -> tuple[str, np.ndarray, PrefixHashes]:
    """The fingerprint of a text as hexadecimal text, the sketch in it, and the prefix hashes."""
    points = code_points(text)
    first = PrefixHashes(points)
    n = len(points)
    second = int((_mod((points.astype(np.uint64) + np.uint64(1)) * powers(n, 1)[:n])).sum() % PRIME)
    sketch = _sketch(first, SPAN)
    parts = [f"{n:x}", f"{int(first.sums[-1]):08x}{second:08x}", _hex(sketch)]
    if 0 < n < SHORT_TEXT:
        # No character has this code point.
        parts.append(_hex(_sketch(PrefixHashes(np.pad(points, SHORT_SPAN - 1, constant_values=0x110000)), SHORT_SPAN)))
    return "-".join(parts), sketch, first


def _hex(sketch: np.ndarray) -> str:
    return sketch.astype(">u4").tobytes().hex()


def _sketch(prefixes: PrefixHashes, length: int) -> np.ndarray:
    """The least hashes of a text's spans of ``length`` code points."""
    n = len(prefixes.sums) - 1
    spans = prefixes.spans(length) if n else np.empty(0, np.uint64)
    # The scale between texts: spans are raised to the power of their own text's length.
    spans = _unscaled(spans, n - min(length, n))
    spans = spans * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    if len(spans) > 8 * SKETCH:
        least = np.unique(np.partition(spans, 4 * SKETCH)[: 4 * SKETCH])
        spans = least if len(least) >= SKETCH else spans
    return np.unique(spans)[:SKETCH]


def _unscaled(spans: np.ndarray, power: int) -> np.ndarray:
    factor = pow(BASES[0], -power, int(PRIME)) if power else 1
    return _mod(_mod(spans * np.uint64(factor)))


def likeness(a: str, b: str) -> float:
    """Estimated share of spans that two fingerprints' texts have in common, 0 to 1."""
    if a == b:
        return 1.0
    # The last sketch that both have: that of short spans for two short texts.
    x, y = [(np.frombuffer(bytes.fromhex(s), ">u4") for s in both) for both in zip(a.split("-")[2:], b.split("-")[2:])][-1]
    if not len(x) or not len(y):
        return 0.0
    least = np.union1d(x, y)[:SKETCH]
    both = np.isin(least, x) & np.isin(least, y)
    jaccard = float(both.mean())
    return 2 * jaccard / (1 + jaccard)


def _blocks(documents: DataFrame, per_partition: int = 8) -> DataFrame:
    """Cut the documents, by id, into blocks of about equal size: (block, guest, doc_id, text).

    Each block ends with a guest, the first document of the next block; the last block's guest is
    the first document of all. Only ids are read to find the blocks, and their number follows
    from the session's shuffle partitions.
    """
    spark = documents.sparkSession
    n = per_partition * int(spark.conf.get("spark.sql.shuffle.partitions"))
    at = F.coalesce("doc_id", F.lit(2**63 - 1))
    cuts = documents.agg(F.percentile_approx(at, [k / n for k in range(1, n)])).first()[0] or []
    cuts = F.lit(sorted(set(cuts))) if cuts else F.array().cast("array<long>")
    placed = documents.select(F.size(F.filter(cuts, lambda c: c < at)).alias("block"), at.alias("place"), "doc_id", "text")
    firsts = [tuple(r) for r in placed.groupBy("block").agg(F.min("place")).orderBy("block").collect()]
    guests = [(first, firsts[k - 1][0]) for k, (_, first) in enumerate(firsts)]
    guests = spark.createDataFrame(guests, "place long, host int")
    both = placed.join(F.broadcast(guests), "place", "left").withColumn(
        "seat", F.explode(F.array_compact(F.array(
            F.struct("block", F.lit(False).alias("guest")),
            F.when(F.col("host").isNotNull(), F.struct(F.col("host").alias("block"), F.lit(True).alias("guest"))),
        )))
    )
    return both.select("seat.block", "seat.guest", "place", "doc_id", "text")


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Fingerprint every text of ``documents`` (doc_id, text), and what it is after an edit.

    The edit replaces the last half of the code points, rounded down, by the first as many of the
    next document in order of id; the last document is followed by the first. Null texts count as
    empty. Repeated ids follow each other, and rows without an id come last. ``near_edited`` and
    ``near_next`` compare a text's fingerprint with the edited text's and with the next document's;
    ``same_start`` is how many code points the text and the edited text have in common at the start.
    """

    def compare(batches):
        held = None
        for batch in batches:
            rows = zip(*(batch.column(k).to_pylist() for k in range(4)), strict=True)
            out = []
            for block, guest, doc_id, text in rows:
                text = text or ""
                print_, _, prefixes = fingerprint(text)
                if held and held[0] == block:
                    out.append(edited(*held[1:], text, print_))
                held = None if guest else (block, doc_id, text, print_, prefixes)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], names)

    def edited(doc_id, text, print_, prefixes, following, next_print):
        half = len(text) // 2
        changed = text[: len(text) - half] + following[:half]
        changed_print, _, changed_prefixes = fingerprint(changed)
        return (
            doc_id, len(text), hashlib.sha256(changed.encode("utf-8", "surrogatepass")).hexdigest(), print_, changed_print,
            likeness(print_, changed_print), likeness(print_, next_print), prefixes.common_extension(0, changed_prefixes, 0),
        )

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "same_start"]
    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double, same_start long"
    )
    placed = _blocks(documents).repartition("block").sortWithinPartitions("block", "guest", "place", F.xxhash64("text"))
    return placed.select("block", "guest", "doc_id", "text").mapInArrow(compare, schema)

"""Words of whole Arrow text columns as 64-bit hashes, computed with numpy on the UTF-8 bytes.

No Python string is made per word. Two words have the same hash only if they are equal, up to
the chance of a 64-bit collision: a word's hash is the sum of a random value per byte times a
random weight per position in the word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_rng = np.random.Generator(np.random.PCG64(20240917))
_BYTE_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_weights = np.empty(0, np.uint64)

#: Bytes of words between ASCII white space (space, tab to carriage return).
BETWEEN_SPACES = np.ones(256, bool)
BETWEEN_SPACES[[9, 10, 11, 12, 13, 32]] = False
#: ASCII letters and digits, and every byte of other characters.
LETTERS_DIGITS = np.zeros(256, bool)
LETTERS_DIGITS[128:] = True
for _first, _last in ("09", "az", "AZ"):
    LETTERS_DIGITS[ord(_first) : ord(_last) + 1] = True


@dataclass
class Words:
    """The words of some texts: hash, row of the text, and byte position of each word."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, UTF-8 bytes, offsets) of runs of whole texts; null counts as empty.

    A run has about ``max_bytes`` bytes, or one longer text, so memory follows the longest text.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and offsets[-1] else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def _position_weights(longest: int) -> np.ndarray:
    global _weights
    if len(_weights) < longest:
        size = max(1024, 1 << int(longest - 1).bit_length())
        _weights = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 63, size, dtype=np.uint64)
        _weights = _weights * np.uint64(2) + np.uint64(1)
    return _weights


def hashed_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> Words:
    """Hash the maximal runs of ``is_word`` bytes in each text, ignoring the case of A to Z."""
    inside = is_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return Words(np.empty(0, np.uint64), np.empty(0, np.int64), starts)
    lengths = np.diff(starts, append=len(data))
    position = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    terms = np.where(is_word, _BYTE_VALUES, np.uint64(0))[data[starts[0] :]]
    # A word that ends at its text's end is followed by no separator but by the next text's bytes.
    terms *= _position_weights(int(lengths.max()))[position]
    hashes = mix(np.add.reduceat(terms, starts - starts[0]))
    return Words(hashes, np.searchsorted(offsets, starts, "right") - 1, starts)


def shingles(words: Words, n_rows: int, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``width`` words of a text; a shorter text has one run of all its words.

    Returns the hashes, text after text, and the offsets of the texts in them.
    """
    n_words = np.bincount(words.rows, minlength=n_rows)
    factors = np.random.Generator(np.random.PCG64(width)).integers(0, 1 << 63, width, dtype=np.uint64)
    factors = factors * np.uint64(2) + np.uint64(1)
    padded = np.concatenate([words.hashes, np.zeros(width, np.uint64)])
    rows = np.concatenate([words.rows, np.full(width, -1)])
    size = len(words.hashes)
    total = np.zeros(size, np.uint64)
    for k in range(width):
        same = rows[k : k + size] == words.rows
        total += np.where(same, padded[k : k + size] * factors[k], np.uint64(0))
    first = np.cumsum(n_words) - n_words
    place = np.arange(size) - first[words.rows]
    keep = place < np.maximum(n_words - width + 1, 1)[words.rows]
    counts = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    return mix(total[keep]), np.concatenate([[0], np.cumsum(counts)])

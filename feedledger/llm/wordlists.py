"""Words of whole Arrow text columns, numbered so that equal words, case included, have equal numbers."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from feedledger.llm.wordhash import chunks


@dataclass
class WordLists:
    """The words of some texts, one after the other. Text k has words ``offsets[k]`` to ``offsets[k + 1]``."""

    first_row: int
    texts: list[bytes]
    words: list[bytes]
    numbers: np.ndarray
    offsets: np.ndarray


def word_lists(texts: pa.Array) -> Iterator[WordLists]:
    """Split texts at ASCII white space, about a megabyte of whole texts at a time; null counts as empty."""
    for first, data, ends in chunks(texts):
        raw = data.tobytes()
        whole = [raw[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
        split = [text.split() for text in whole]
        words = [word for one in split for word in one]
        numbers = pa.array(words, pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
        yield WordLists(first, whole, words, numbers, np.concatenate([[0], np.cumsum([len(one) for one in split])]).astype(np.int64))

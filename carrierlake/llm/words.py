"""Splitting of texts into words inside Python tasks, as Arrow arrays and in blocks of bounded size."""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def blocks(batches: Iterable[pa.RecordBatch], max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``max_bytes`` of ``text``; a longer text is a run of its own."""
    for batch in batches:
        ends = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64).cumsum()
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words between ASCII white space, in order, and how many each text has; null and blank texts have none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, counts = lists.flatten(), pc.list_value_length(lists).to_numpy().astype(np.int64)
    filled = pc.not_equal(words, "")
    if pc.all(filled, min_count=0).as_py():
        return words, counts
    total = np.append(0, filled.to_numpy(zero_copy_only=False).cumsum())
    ends = counts.cumsum()
    return words.filter(filled), total[ends] - total[ends - counts]


def number_words(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """A code for every word, and the distinct words in the order of their codes."""
    coded = words.dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary


def release_memory() -> None:
    """Give freed memory back to the system after a large task, since Python workers stay for further ones."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)

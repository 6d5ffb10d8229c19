"""Splitting texts into words at ASCII white space, a column at a time."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass
class Words:
    """The words of a column of texts: ``ids`` point into ``distinct``; text i has ids[starts[i]:starts[i + 1]]."""

    ids: np.ndarray
    distinct: pa.Array
    starts: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.starts)


def split_words(texts: pa.Array) -> Words:
    """Words are runs of characters other than space, tab, line feed, vertical tab, form feed and return."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = lists.flatten()
    starts = lists.offsets.to_numpy().astype(np.int64) - lists.offsets[0].as_py()
    full = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    if not full.all():  # white space at either end of a text splits off an empty word
        starts = np.concatenate([[0], np.cumsum(full)])[starts]
        flat = flat.filter(pa.array(full))
    coded = flat.dictionary_encode()
    return Words(coded.indices.to_numpy(), coded.dictionary, starts)


def slices(batch: pa.RecordBatch, column: int, limit: int):
    """Parts of a batch with at most ``limit`` bytes in one column, or a single row where that is longer."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + limit, "right")))
        yield batch.slice(start, end - start)
        start = end

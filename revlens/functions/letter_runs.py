"""Words and their n-grams of many texts at once, on Arrow's flat buffers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def letter_runs(texts: pa.Array, least: int = 1) -> tuple[np.ndarray, pa.Array]:
    """The runs of ``a`` to ``z`` with at least ``least`` letters in each text, all in one array, and
    where each text's begin there.  A null text has none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    begin = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[begin[0]:begin[-1]]
    begin = begin - begin[0]
    letter = (data >= ord("a")) & (data <= ord("z"))
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    own = begin[:-1][begin[:-1] < len(data)]
    first[own] = letter[own]  # a run ends with its text
    starts = np.flatnonzero(first)
    at = np.append(np.cumsum(letter)[starts] - 1, np.count_nonzero(letter))
    runs = pa.StringArray.from_buffers(len(starts), pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data[letter]))
    rows = np.searchsorted(starts, begin)
    if least > 1:
        long = np.diff(at) >= least
        rows = np.append(0, np.cumsum(long))[rows]
        runs = runs.filter(pa.array(long))
    return rows, runs


def term_lists(texts: pa.Array, max_n: int) -> pa.Array:
    """For each text its words of two or more letters, then the runs of two adjacent ones, and so on
    up to ``max_n``; null for a null text."""
    begin, words = letter_runs(texts, 2)
    row = np.repeat(np.arange(len(texts)), np.diff(begin))
    found, rows = [words], [row]
    for n in range(2, max_n + 1):
        inside = np.flatnonzero(row[n - 1:] == row[:max(len(row) - n + 1, 0)])
        found.append(pc.binary_join_element_wise(*[words.take(pa.array(inside + k)) for k in range(n)], " "))
        rows.append(row[inside])
    rows = np.concatenate(rows)
    terms = pa.concat_arrays(found).take(pa.array(np.argsort(rows, kind="stable")))
    ends = np.append(0, np.cumsum(np.bincount(rows, minlength=len(texts))))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), terms, mask=texts.is_null())

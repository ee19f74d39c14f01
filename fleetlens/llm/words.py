"""Words of whole text columns as numpy arrays.

Python tasks get text in Arrow batches. :func:`split` finds the words of all
texts of a batch at once and gives each a 64-bit hash, so that callers work on
arrays instead of looping over words. A word is a run of bytes other than
space and the control characters from tab to carriage return; all other
characters, multi-byte ones included, belong to words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Text handled at a time, in bytes. Temporary arrays take about 30 times that.
SLICE_BYTES = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of them can be cut out."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def run_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of any runs of ``hashes``; equal runs have equal hashes."""
    powers, inverses = _power_tables(len(hashes) + 1)
    prefix = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers[:len(hashes)], out=prefix[1:])
    return mix((prefix[ends] - prefix[starts]) * inverses[starts])


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < size:
        room = max(size, SLICE_BYTES + 1)
        tables = []
        for factor in (_BASE, _INVERSE):
            steps = np.full(room, factor, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers, _inverses = tables
    return _powers, _inverses


@dataclass
class Words:
    """Words of a run of texts, in order.

    ``data`` is the UTF-8 text, ``bounds`` where each text starts in it;
    ``starts`` and ``ends`` delimit the words and ``docs`` says which words
    belong to which text: those from ``docs[i]`` up to ``docs[i + 1]``.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    docs: np.ndarray
    prefix: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """Words per text."""
        return np.diff(self.docs)

    def doc_index(self) -> np.ndarray:
        """For each word, the position of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word; equal words have equal hashes."""
        return self.span_hashes(self.starts, self.ends)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of any stretches of the text."""
        inverses = _power_tables(len(self.prefix))[1]
        return mix((self.prefix[ends] - self.prefix[starts]) * inverses[starts])

    def text(self, word: int) -> str:
        """One word, as text."""
        return self.data[self.starts[word]:self.ends[word]].tobytes().decode("utf-8", "replace")


def per_doc(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over the stretches that ``bounds`` delimits."""
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    total = np.zeros(len(values) + 1, kind)
    np.cumsum(values, out=total[1:])
    return np.diff(total[bounds])


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and where each text starts; null is empty."""
    texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


def split(texts: pa.Array, lower: bool = False) -> Words:
    """Find the words of every text; ``lower`` turns A-Z into a-z first."""
    data, bounds = text_buffer(texts)
    if lower:
        data = _LOWER[data]
    size = len(data)
    space = _SPACE[data]
    before, after = np.ones(size, bool), np.ones(size, bool)
    before[1:], after[:-1] = space[:-1], space[1:]
    before[bounds[:-1][bounds[:-1] < size]] = True
    after[bounds[1:][bounds[1:] > 0] - 1] = True
    starts = np.flatnonzero(~space & before)
    ends = np.flatnonzero(~space & after) + 1
    prefix = np.zeros(size + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_tables(size + 1)[0][:size],
              out=prefix[1:])
    return Words(data, bounds, starts, ends, np.searchsorted(starts, bounds), prefix)


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text each.

    A row is never cut: a longer text gets a run of its own.
    """
    _, bounds = text_buffer(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct hash stands first, and for each hash its number there."""
    numbers = pa.array(hashes).dictionary_encode().indices.to_numpy()
    first = np.zeros(int(numbers.max()) + 1 if len(numbers) else 0, np.int64)
    first[numbers[::-1]] = np.arange(len(numbers) - 1, -1, -1)
    return first, numbers

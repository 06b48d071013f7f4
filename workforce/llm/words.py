"""Words and word shingles of Arrow text batches, for use inside Python tasks.

Words are maximal runs of characters other than blank, tab, newline, vertical
tab, form feed and carriage return; letters A-Z count as a-z. The functions work
on whole batches: each distinct word of a batch is hashed once, and everything
after that is array arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Text bytes handled at once; the arrays made from them are some ten times larger.
SLICE_BYTES = 4 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)


class Ragged(NamedTuple):
    """Rows of varying length: row i is ``values[starts[i]:starts[i + 1]]``."""

    values: np.ndarray
    starts: np.ndarray

    def lengths(self) -> np.ndarray:
        return np.diff(self.starts)

    def row(self, i: int) -> np.ndarray:
        return self.values[self.starts[i] : self.starts[i + 1]]


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into pieces of about ``SLICE_BYTES`` of text, at least one row each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    piece = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), len(sizes)]
    for start, end in zip(cuts[:-1], cuts[1:], strict=True):
        if end > start:
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array, lower: bool = True) -> tuple[Ragged, pa.Array]:
    """Word codes of each text, and the distinct words that the codes stand for."""
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    words = lists.flatten().dictionary_encode()
    codes = words.indices.to_numpy(zero_copy_only=False)
    starts = lists.offsets.to_numpy().astype(np.int64)
    starts = starts - starts[0]
    blank = pc.index_in(pa.scalar("", words.dictionary.type), value_set=words.dictionary).as_py()
    if blank is not None:  # texts that begin or end with white space, or are empty
        real = codes != blank
        starts = np.concatenate([[0], np.cumsum(real)])[starts]
        codes = codes[real]
    return Ragged(codes, starts), words.dictionary


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of every word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words.to_pylist()), np.uint64, len(words))


def word_hashes(texts: pa.Array) -> Ragged:
    """The 64-bit hashes of each text's words, in order."""
    codes, words = split_words(texts)
    return Ragged(hash_words(words)[codes.values] if len(words) else np.zeros(0, np.uint64), codes.starts)


def shingle_sets(hashes: Ragged, size: int) -> Ragged:
    """The distinct ``size``-word shingles of each text, as sorted 64-bit hashes.

    A text with fewer words, but at least one, has its whole word sequence as
    its only shingle. A text without words has none.
    """
    lengths = hashes.lengths()
    h = np.zeros(max(len(hashes.values) - size + 1, 0), np.uint64)
    for k in range(size):
        h = h * _MIX + hashes.values[k : k + len(h)]
    h = mix(h)
    sets = []
    for start, n in zip(hashes.starts[:-1], lengths, strict=True):
        if n >= size:
            sets.append(np.unique(h[start : start + n - size + 1]))
        elif n:
            whole = xxhash.xxh3_64_intdigest(hashes.values[start : start + n].tobytes())
            sets.append(np.array([whole], np.uint64))
        else:
            sets.append(np.zeros(0, np.uint64))
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)]).astype(np.int64)
    return Ragged(np.concatenate(sets) if sets else np.zeros(0, np.uint64), starts)


def reduce_rows(ufunc: np.ufunc, rows: Ragged, empty: int = 0) -> np.ndarray:
    """Reduce each row with ``ufunc``; rows without values give ``empty``."""
    out = np.full(len(rows.starts) - 1, empty, rows.values.dtype)
    full = rows.lengths() > 0
    if full.any():
        out[full] = ufunc.reduceat(rows.values, rows.starts[:-1][full])
    return out

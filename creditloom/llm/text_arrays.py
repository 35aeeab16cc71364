"""The words of a batch of texts as numpy arrays, for use inside tasks.

A word is a run of characters other than ASCII white space, with A-Z lower-cased. It is represented
by a 64-bit hash, so two given words are confused with a chance of one in 2**64.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2**20

_ROW_BYTES = 256
_LONG_WORD_BYTES = 32
_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of some texts, laid end to end.

    ``data`` holds the lower-cased bytes with a line break after each text. Word ``i`` is
    ``data[starts[i]:ends[i]]``; text ``t`` begins at byte ``offsets[t]`` and word ``bounds[t]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every line: its text, its number in that text from 0, and its count of words."""
        breaks = np.flatnonzero(self.data == ord("\n"))
        per_text = np.diff(np.searchsorted(breaks, self.offsets))
        n_words = np.diff(np.searchsorted(self.starts, breaks), prepend=0)
        return group_indices(per_text), positions_in_group(per_text), n_words


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows in chunks that exceed ``max_bytes`` of ``text`` by one row at most."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
        for start, end in split_ranges_by_size(sizes, max_bytes):
            yield batch.slice(start, end - start)


def split_ranges_by_size(loads: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges whose loads add up to about ``limit``."""
    return pairwise([*run_starts((np.cumsum(loads) - loads) // limit), len(loads)])


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts, and the offset of each text and of the end."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array) -> TokenizedTexts:
    ended = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    data, offsets = utf8_bytes(pc.ascii_lower(ended))
    blank = (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)
    edges = np.flatnonzero(np.diff(blank, prepend=True))
    starts = edges[::2].copy()
    ends = edges[1::2].copy()
    hashes = hash_ranges(data, starts, ends)
    return TokenizedTexts(
        data, offsets, starts, ends, hashes, np.searchsorted(starts, offsets)
    )


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``data[start:end]``: all short ones at once, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data), "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = combine_hashes(
        lengths.astype(np.uint64), eights[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
    )
    longer = np.flatnonzero(lengths > 8)
    for read in range(8, _LONG_WORD_BYTES, 8):
        left = lengths[longer] - read
        following = eights[starts[longer] + read] & _BYTE_MASKS[np.minimum(left, 8)]
        hashes[longer] = combine_hashes(hashes[longer], following)
        longer = longer[left > 8]
    for word in longer:
        hashes[word] = xxhash.xxh3_64_intdigest(data[starts[word] : ends[word]])
    return hashes


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a fixed, random-looking permutation of 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine_hashes(earlier: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Extend hashes of sequences by one more item."""
    return splitmix64(earlier * _GOLDEN_RATIO + following)


def group_indices(sizes: np.ndarray) -> np.ndarray:
    """For groups of the given sizes laid end to end, each item's group."""
    return np.repeat(np.arange(len(sizes)), sizes)


def positions_in_group(sizes: np.ndarray) -> np.ndarray:
    """For groups of the given sizes laid end to end, each item's place in its group."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    return np.flatnonzero(begins)


def distinct_ranks(
    ranks: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each group's 32-bit ranks and drop repeats. Returns the ranks and the new sizes."""
    keys = np.sort(group_indices(sizes) << 32 | ranks)
    keys = keys[run_starts(keys)]
    return keys & 0xFFFFFFFF, np.bincount(keys >> 32, minlength=len(sizes))


def distinct_values(
    values: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each group's values and drop repeats. Returns the values and the new sizes."""
    vocabulary, ranks = np.unique(values, return_inverse=True)
    ranks, sizes = distinct_ranks(ranks, sizes)
    return vocabulary[ranks], sizes


def to_binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Each group's values as one binary field."""
    offsets = pa.array(np.append(0, np.cumsum(sizes)) * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)

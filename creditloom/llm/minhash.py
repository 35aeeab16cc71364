"""Shingle sets and their one-permutation MinHash signatures, for a batch of texts."""

import numpy as np

from creditloom.llm.text_arrays import (
    TokenizedTexts,
    combine_hashes,
    distinct_values,
    group_indices,
    positions_in_group,
    splitmix64,
)

_EMPTY_BIN = np.iinfo(np.uint64).max


def build_shingle_sets(
    words: TokenizedTexts, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of each text's distinct word shingles, and the size of each set.

    A text shorter than ``shingle_words`` words forms a single shingle; one without words has none.
    """
    sizes = np.where(
        words.counts > 0, np.maximum(words.counts - shingle_words + 1, 1), 0
    )
    starts = np.repeat(words.bounds[:-1], sizes) + positions_in_group(sizes)
    word_counts = np.repeat(words.counts, sizes)
    shingles = words.hashes[starts]
    for offset in range(1, shingle_words):
        extended = combine_hashes(
            shingles, words.hashes.take(starts + offset, mode="clip")
        )
        shingles = np.where(offset < word_counts, extended, shingles)
    return distinct_values(shingles, sizes)


def compute_signatures(
    shingles: np.ndarray, sizes: np.ndarray, n_bins: int
) -> np.ndarray:
    """Compute MinHash signatures by binning the hash range and taking each set's minimum per bin."""
    bins = ((shingles >> 32) * np.uint64(n_bins) >> 32).astype(np.int64)
    min_hashes = np.full(len(sizes) * n_bins, _EMPTY_BIN)
    np.minimum.at(min_hashes, group_indices(sizes) * n_bins + bins, shingles)
    return _densify(min_hashes.reshape(-1, n_bins))


def compute_band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Return one LSH bucket key per band.

    A band's bins are strided, so that few of them are densified from the same source bin.
    """
    keys = splitmix64(np.arange(1, bands + 1, dtype=np.uint64))
    for values in np.hsplit(signatures, signatures.shape[1] // bands):
        keys = combine_hashes(keys, values)
    return keys.view(np.int64)


def _densify(min_hashes: np.ndarray) -> np.ndarray:
    """Fill empty bins in place using optimal densification (Shrivastava, 2017).

    Each empty bin follows its own random probe sequence, which is the same for all sets, and
    copies the value of the first non-empty bin. Two sets then agree in any bin with a probability
    equal to their Jaccard similarity.
    """
    n_bins = min_hashes.shape[1]
    is_filled = min_hashes != _EMPTY_BIN
    rows, bins = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
    seeds = np.arange(1, n_bins + 1, dtype=np.uint64)[:, None]
    n_attempts = 0
    while len(rows):
        attempts = np.arange(
            n_attempts, n_attempts + min(n_attempts + 1, 16), dtype=np.uint64
        )
        probe_bins = (combine_hashes(seeds, attempts) % np.uint64(n_bins)).astype(
            np.int32
        )[bins]
        hits = is_filled[rows[:, None], probe_bins]
        found = hits.any(axis=1)
        source_bins = probe_bins[found, hits[found].argmax(axis=1)]
        min_hashes[rows[found], bins[found]] = min_hashes[rows[found], source_bins]
        rows = rows[~found]
        bins = bins[~found]
        n_attempts = n_attempts + len(attempts)
    return min_hashes

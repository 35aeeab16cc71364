"""Document-level features that separate prose from low-quality text in space-delimited languages."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from creditloom.llm.text_arrays import (
    combine_hashes,
    distinct_values,
    hash_ranges,
    group_indices,
    run_starts,
    split_words,
    utf8_bytes,
)

# Typical value of each rate in prose. Rates are smoothed towards these priors with a pseudocount
# of ``_PRIOR_WORDS`` words, so that short texts do not become outliers by chance.
PRIOR_RATES = {
    "capitals_per_word": 0.1,
    "digits_per_word": 0.02,
    "stops_per_word": 0.15,
    "symbols_per_word": 0.02,
    "bytes_per_word": 5.0,
    "lines_per_word": 0.03,
    "short_word_share": 0.35,
    "repeated_word_share": 0.2,
    "top_word_share": 0.06,
    "repeated_pair_share": 0.02,
    "repeated_lines_per_word": 0.002,
}

_PRIOR_WORDS = 20
_PUNCTUATION = b".,;:?'\"()-"
_SYMBOLS = b"!#$%&*+/<=>@[\\]^_`{|}~"
_DOC_BITS = 16


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row per text with the smoothed rates named in ``PRIOR_RATES``.

    A square-root transform is applied to stabilize the variance of the counts.
    """
    words = split_words(texts)
    n_words = words.counts
    docs = group_indices(words.counts)
    lengths = words.ends - words.starts
    raw, offsets = utf8_bytes(texts)
    byte_counts = np.array(
        [np.bincount(raw[a:b], minlength=256) for a, b in pairwise(offsets)]
    )

    def sum_per_text(
        doc_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(doc_indices, weights, len(texts))

    def count_hashes(
        doc_indices: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and occurrence count of each distinct (text, hash) pair."""
        keys = np.sort(
            doc_indices.astype(np.uint64) << (64 - _DOC_BITS) | hashes >> _DOC_BITS
        )
        starts = run_starts(keys)
        return (keys[starts] >> (64 - _DOC_BITS)).astype(int), np.diff(
            starts, append=len(keys)
        )

    word_docs, word_counts = count_hashes(docs, words.hashes)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, word_docs, word_counts)
    bigrams = combine_hashes(words.hashes[:-1], words.hashes[1:])
    same_doc = docs[1:] == docs[:-1]
    bigram_docs, bigram_counts = count_hashes(docs[1:][same_doc], bigrams[same_doc])

    line_docs, _, line_words = words.lines()
    line_docs = line_docs[line_words > 0]
    line_words = line_words[line_words > 0]
    last_words = np.cumsum(line_words) - 1
    line_starts = words.starts[last_words - line_words + 1]
    line_ends = words.ends[last_words]
    n_lines = sum_per_text(line_docs)
    _, n_distinct_lines = distinct_values(
        hash_ranges(words.data, line_starts, line_ends), n_lines
    )

    counts = {
        "capitals_per_word": byte_counts[:, ord("A") : ord("Z") + 1].sum(axis=1),
        "digits_per_word": byte_counts[:, ord("0") : ord("9") + 1].sum(axis=1),
        "stops_per_word": byte_counts[:, list(_PUNCTUATION)].sum(axis=1),
        "symbols_per_word": byte_counts[:, list(_SYMBOLS)].sum(axis=1),
        "bytes_per_word": sum_per_text(docs, lengths),
        "lines_per_word": n_lines,
        "short_word_share": sum_per_text(docs[lengths <= 3]),
        "repeated_word_share": n_words - sum_per_text(word_docs),
        "top_word_share": top_word_counts,
        "repeated_pair_share": sum_per_text(bigram_docs, bigram_counts - 1),
        "repeated_lines_per_word": n_lines - n_distinct_lines,
    }
    smoothed = [
        counts[name] + _PRIOR_WORDS * prior for name, prior in PRIOR_RATES.items()
    ]
    return np.sqrt(np.column_stack(smoothed) / (n_words + _PRIOR_WORDS)[:, None])

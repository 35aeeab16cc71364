"""Tokenize documents and split the token ids into pieces that fit the sequence length."""

import json
import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from creditloom.errors import InputError
from creditloom.llm.corpus import text_or_empty
from creditloom.llm.text_arrays import (
    to_binary_array,
    group_indices,
    positions_in_group,
    split_ranges_by_size,
    iter_text_chunks,
    utf8_bytes,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_CHUNK_BYTES = 2**24
_ENCODE_BYTES = 2**16
_WORDS_PER_BATCH = 200_000
_WORDS_PER_RUN = 64

# For consecutive texts: the first text's index, the flattened token ids, and each text's offset.
_EncodedBatch = tuple[int, np.ndarray, np.ndarray]


def tokenize_documents(
    docs: DataFrame,
    max_length: int = 1024,
    eos_id: int = 2,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split the result if it exceeds ``max_length``.

    A longer document is split into full-length pieces, except that the first may be shorter.
    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian
    unsigned 32-bit values). The tokenizer is a JSON file for the ``tokenizers`` library, by default
    ``DEFAULT_TOKENIZER`` in the directory set by ``TOKENIZER_DIR``. Special tokens that appear in a
    text are encoded as ordinary text.

    Every row is treated as a document, even if it is a duplicate or has a null id. Null or empty
    text yields only ``eos_id``, long text is not truncated, and other columns are ignored.
    """
    config_json = _read_tokenizer(tokenizer_path)
    encoder = (
        _encode_by_word
        if _is_plain_byte_level(json.loads(config_json))
        else _encode_full_texts
    )
    broadcast_config = docs.sparkSession.sparkContext.broadcast(config_json)

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            tokenizer = tokenizer or _load_single_threaded_tokenizer(
                broadcast_config.value
            )
            for start, ids, offsets in encoder(tokenizer, chunk["text"]):
                ids_with_eos = np.insert(ids, offsets[1:], eos_id)
                yield _split_into_pieces(
                    chunk["doc_id"][start:],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    max_length,
                )

    texts = docs.select(col("doc_id").cast("long"), text_or_empty())
    return texts.mapInArrow(
        encode_partition, "doc_id long, piece int, start long, length long, ids binary"
    )


def _read_tokenizer(path: str | None) -> str:
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise InputError("give the path of a tokenizer file, or set TOKENIZER_DIR")
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return file.read_text(encoding="utf-8")


def _load_single_threaded_tokenizer(config_json: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(config_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer preserves input bytes and uses the standard ByteLevel regex."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(symbol in model["vocab"] for symbol in ByteLevel.alphabet())
        and all(token["special"] for token in config.get("added_tokens", []))
    )


def _encode_full_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> Iterator[_EncodedBatch]:
    for start, end in split_ranges_by_size(
        np.diff(utf8_bytes(texts)[1]), _ENCODE_BYTES
    ):
        encodings = tokenizer.encode_batch_fast(
            texts[start:end].to_pylist(), add_special_tokens=False
        )
        ids = pa.array(
            [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
        )
        yield start, ids.values.to_numpy(), ids.offsets.to_numpy()


def _encode_by_word(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[_EncodedBatch]:
    """Yield the same ids as ``_encode_full_texts``, encoding each distinct word only once."""
    data, offsets = utf8_bytes(texts)
    is_boundary = _find_safe_token_boundaries(data)
    is_boundary[offsets] = True
    splits = np.flatnonzero(is_boundary)
    words = _to_string_array(data, splits).dictionary_encode()
    bounds = np.searchsorted(splits, offsets)
    ids_by_word = _encode_words(tokenizer, words.dictionary)
    for start, end in split_ranges_by_size(np.diff(bounds), _WORDS_PER_BATCH):
        ids = ids_by_word.take(words.indices[bounds[start] : bounds[end]])
        local_bounds = bounds[start : end + 1] - bounds[start]
        yield start, ids.values.to_numpy(), ids.offsets.to_numpy()[local_bounds]


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Return the token ids of each word.

    The overhead of a call is comparable to encoding a word, so words are encoded in concatenated
    runs and the ids are split back into words by byte length.
    """
    data, offsets = utf8_bytes(words)
    is_run_start = ~_find_safe_token_boundaries(data)[offsets]
    is_run_start[::_WORDS_PER_RUN] = True
    runs = _encode_full_texts(tokenizer, _to_string_array(data, offsets[is_run_start]))
    ids = np.concatenate([np.empty(0, np.uint32), *(run_ids for _, run_ids, _ in runs)])
    token_lengths = np.zeros(ids.max(initial=0) + 1, np.int64)
    for token_id in np.flatnonzero(np.bincount(ids)).tolist():
        token_lengths[token_id] = len(tokenizer.id_to_token(token_id))
    ends = np.cumsum(token_lengths[ids])
    return pa.LargeListArray.from_arrays(np.searchsorted(ends, offsets, "right"), ids)


def _find_safe_token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed token boundaries over all byte offsets, including the end.

    A boundary is guaranteed between an ASCII letter and a following ASCII non-letter, and before a
    space that follows visible ASCII or a character from U+00C0 to U+07FF. Missing other boundaries
    does not affect correctness.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    ends_visible_char = (data > 0x20) & (data < 0x7F)
    ends_visible_char[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    boundaries = np.zeros(len(data) + 1, bool)
    boundaries[1:-1] = ends_visible_char[:-1] & (data[1:] == 0x20)
    boundaries[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    return boundaries


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, max_length: int
) -> pa.RecordBatch:
    n_pieces = -(-sizes // max_length)
    doc_indices = group_indices(n_pieces)
    piece_indices = positions_in_group(n_pieces)
    ends = sizes[doc_indices] - (n_pieces[doc_indices] - 1 - piece_indices) * max_length
    lengths = np.minimum(ends, max_length)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": to_binary_array(ids.astype("<u4", copy=False), lengths),
        }
    )

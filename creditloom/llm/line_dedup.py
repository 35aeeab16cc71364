"""Corpus-wide removal of near-duplicate lines, using an exact set similarity join.

1. Count all tokens and sort each line's tokens by ascending frequency.
2. Group lines by their prefix tokens and apply ``prefix_filter`` to reduce each group to star
   graphs of candidates. Lines under a frequent token (a hot key) are hash-partitioned into blocks.
3. Verify the candidates against their full token sets.
4. Compare lines under hot keys that are still unmatched with the other blocks of those keys.
"""

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from creditloom.llm.blocks import link_across_blocks
from creditloom.llm.corpus import (
    deduplicate_by_id,
    text_or_empty,
    join_document_results,
)
from creditloom.llm.counting import count_keys
from creditloom.llm.prefix_filter import (
    find_candidate_stars,
    entry_dtype,
    build_prefix_entries,
)
from creditloom.llm.stars import BLOCK_SETS, Pairs, verify_candidate_stars
from creditloom.llm.storage import store
from creditloom.llm.text_arrays import (
    to_binary_array,
    combine_hashes,
    distinct_ranks,
    distinct_values,
    run_starts,
    split_words,
    iter_text_chunks,
    utf8_bytes,
)
from creditloom.llm.text_columns import let, lines, remove_lines

BLOCK_LINES = 4096

_SHARD_BITS = 16
_LEVELS_PER_DOUBLING = 6
_TOKENS_PER_BUCKET = 1_000_000
_INDEX_CHUNK_BYTES = 2**22

_LINE_ID_TYPE = pa.struct({"doc_id": pa.int64(), "line_no": pa.int32()})
_EDGES_SCHEMA = pa.schema(
    {"hub": _LINE_ID_TYPE, "id": _LINE_ID_TYPE, "size": pa.int32()}
)
# One table holds both the candidate edges and the individual index entries of hot keys.
_CANDIDATES_SCHEMA = pa.schema(
    [
        *_EDGES_SCHEMA,
        ("group", pa.int64()),
        ("width", pa.int64()),
        ("entries", pa.binary()),
    ]
)


def remove_similar_lines(
    docs: DataFrame,
    percent: int = 80,
    cell_bits: int = 23,
    block_lines: int = BLOCK_LINES,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return the documents with near-duplicates of earlier lines removed from ``text``.

    Lines are compared as sets of words, with A-Z lower-cased. A line is removed if its Jaccard
    similarity to any earlier line (by ``doc_id``, then line number) is at least ``percent``
    percent, even if that earlier line is also removed. Two columns are added, overwriting any of
    the same name: ``removed_lines`` (0-based line numbers) and ``matches``, which holds an earlier
    matching line (``doc_id``, ``line_no``) for each removed line.

    Tokens are counted in a hash table of ``2**cell_bits`` cells, broadcast as one byte per cell.
    The join is exact under any consistent token order, so hash collisions only affect performance;
    for a large corpus, allow about one cell per hundred words.

    Lines without words are kept, so null and empty texts are unchanged; long texts and lines are
    not truncated. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    if not _SHARD_BITS <= cell_bits <= 30:
        raise ValueError(f"cell_bits must be between {_SHARD_BITS} and 30")
    docs = deduplicate_by_id(docs)
    texts = docs.select(col("doc_id").cast("long"), text_or_empty())
    candidates = store(_find_initial_candidates(texts, percent, cell_bits, block_lines))
    token_sets = store(_build_token_sets(texts, candidates))

    def verify_edges(edges: DataFrame) -> DataFrame:
        return verify_candidate_stars(
            edges,
            token_sets,
            percent,
            _select_earliest_matches,
            _flag_unmatched_members,
            block_sets,
        )

    links = verify_edges(candidates.where("hub is not null"))
    hot_key_entries = candidates.where("hub is null").select(
        "group", "id", "width", "entries"
    )
    if not hot_key_entries.isEmpty():
        links = link_across_blocks(
            hot_key_entries.withColumn("load", lit(1 / block_lines)),
            links,
            lambda tiles: verify_edges(_find_tile_candidates(tiles, percent)),
            _flag_unmatched_members,
        )

    removals = (
        links.groupBy("id.doc_id", "id.line_no")
        .agg(F.min("partner").alias("match"))
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("line_no", "match"))).alias("found"))
        .selectExpr(
            "doc_id", "found.line_no as removed_lines", "found.match as matches"
        )
    )
    return join_document_results(docs, store(removals)).withColumns(
        {
            "text": remove_lines(col("text"), col("removed_lines")),
            "removed_lines": coalesce("removed_lines", array()),
            "matches": coalesce("matches", array()),
        }
    )


def _cell_indices(tokens: np.ndarray, n_cells: int) -> np.ndarray:
    return tokens.view(np.int64) & (n_cells - 1)


def _compute_frequency_levels(
    texts: DataFrame, cell_bits: int
) -> tuple[Broadcast, int]:
    """Return broadcast log-scaled cell counts (0 for a count of 1) and the total token count."""

    def extract_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for chunk in iter_text_chunks(batches):
            yield _cell_indices(split_words(chunk["text"]).hashes, 2**cell_bits)

    def summarise(counts: np.ndarray) -> dict:
        levels = np.ceil(_LEVELS_PER_DOUBLING * np.log2(np.maximum(counts, 1))).clip(
            max=255
        )
        return {
            "levels": levels.astype(np.uint8).tobytes(),
            "tokens": int(counts.sum()),
        }

    schema = "levels binary, tokens long"
    shards = count_keys(texts, extract_cells, _SHARD_BITS, summarise, schema).collect()
    levels = np.zeros((2 ** (cell_bits - _SHARD_BITS), 2**_SHARD_BITS), np.uint8)
    for shard in shards:
        levels[shard.shard] = np.frombuffer(shard.levels, np.uint8)
    return texts.sparkSession.sparkContext.broadcast(levels.ravel()), sum(
        s.tokens for s in shards
    )


def _find_initial_candidates(
    texts: DataFrame, percent: int, cell_bits: int, block_lines: int
) -> DataFrame:
    """Return within-block candidate edges and the index entries of tokens with multiple blocks.

    Entries are shuffled as packed arrays, one per key bucket, because shuffling them as rows would
    cost several times as much as the join itself.
    """
    levels_bc, n_tokens = _compute_frequency_levels(texts, cell_bits)
    n_buckets = max(1, ceil(n_tokens / _TOKENS_PER_BUCKET))

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, _INDEX_CHUNK_BYTES):
            for width, entries, tokens in _build_index_entries(
                chunk, levels_bc.value, percent
            ):
                counts = np.exp2(
                    levels_bc.value[_cell_indices(tokens, 2**cell_bits)]
                    / _LEVELS_PER_DOUBLING
                )
                n_blocks = np.ceil(counts / block_lines).astype(np.uint64)
                repeated = np.flatnonzero(counts > 1)
                yield _pack_entries(
                    width,
                    entries.take(repeated),
                    tokens[repeated],
                    n_blocks[repeated],
                    n_buckets,
                )

    def find_bucket_candidates(bucket: pa.Table) -> pa.Table:
        entries = _unpack_entries(bucket)
        width = bucket["width"][0]
        group_ids = _concat_binary_column(bucket["groups"], np.int64)
        hot_key_entries = entries[group_ids != 0]
        hot_key_columns = {
            "id": _line_ids(hot_key_entries),
            "group": group_ids[group_ids != 0],
            "width": pa.repeat(width, len(hot_key_entries)),
            "entries": to_binary_array(
                hot_key_entries, np.ones(len(hot_key_entries), int)
            ),
        }
        tables = [_build_candidate_edges(entries, percent), pa.table(hot_key_columns)]
        return pa.concat_tables(tables, promote_options="default")

    packed = texts.mapInArrow(
        index_partition, "bucket long, width long, entries binary, groups binary"
    )
    return packed.groupBy("bucket", "width").applyInArrow(
        find_bucket_candidates, from_arrow_schema(_CANDIDATES_SCHEMA)
    )


def _build_index_entries(
    chunk: pa.RecordBatch, levels: np.ndarray, percent: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    words = split_words(chunk["text"])
    doc_indices, line_nos, n_words = words.lines()
    encoded = pa.array(words.hashes).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy()
    order = np.argsort(vocabulary)
    order = order[
        np.argsort(levels[_cell_indices(vocabulary[order], len(levels))], kind="stable")
    ]
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    ranks, sizes = distinct_ranks(ranks[encoded.indices.to_numpy()], n_words)
    doc_ids = chunk["doc_id"].to_numpy()[doc_indices]
    return build_prefix_entries(
        vocabulary[order][ranks], sizes, doc_ids, line_nos, percent
    )


def _pack_entries(
    width: int,
    entries: np.ndarray,
    tokens: np.ndarray,
    n_blocks: np.ndarray,
    n_buckets: int,
) -> pa.RecordBatch:
    """Key entries by token and block and pack them by bucket. Multi-block tokens get a group id."""
    line_hashes = combine_hashes(
        entries["doc_id"].astype(np.uint64), entries["line_no"].astype(np.uint64)
    )
    salted_keys = combine_hashes(tokens, line_hashes % n_blocks)
    entries["key"] = salted_keys >> 32
    group_ids = np.where(n_blocks > 1, combine_hashes(tokens, np.uint64(width)) | 1, 0)
    buckets = (salted_keys % np.uint64(n_buckets)).astype(np.int64)
    order = np.argsort(buckets)
    bucket_starts = run_starts(buckets[order])
    bucket_sizes = np.diff(bucket_starts, append=len(order))
    return pa.record_batch(
        {
            "bucket": buckets[order[bucket_starts]],
            "width": np.full(len(bucket_starts), width),
            "entries": to_binary_array(entries.take(order), bucket_sizes),
            "groups": to_binary_array(group_ids[order], bucket_sizes),
        }
    )


def _concat_binary_column(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return np.concatenate([utf8_bytes(chunk)[0] for chunk in column.chunks]).view(dtype)


def _unpack_entries(table: pa.Table) -> np.ndarray:
    return _concat_binary_column(
        table["entries"], entry_dtype(table["width"][0].as_py())
    )


def _line_ids(entries: np.ndarray) -> pa.Array:
    fields = [pa.array(entries[field.name]) for field in _LINE_ID_TYPE]
    return pa.StructArray.from_arrays(fields, type=_LINE_ID_TYPE)


def _build_candidate_edges(entries: np.ndarray, percent: int) -> pa.Table:
    hubs, leaves = find_candidate_stars(entries, percent)
    return pa.table([_line_ids(hubs), _line_ids(leaves), leaves["size"]], _EDGES_SCHEMA)


def _find_tile_candidates(tiles: DataFrame, percent: int) -> DataFrame:
    def build_tile_edges(tile: pa.Table) -> pa.Table:
        entries = _unpack_entries(tile)
        entries["key"] = 0
        return _build_candidate_edges(entries, percent)

    members = tiles.select("tile", "width", "entries").repartition("tile").distinct()
    return members.groupBy("tile", "width").applyInArrow(
        build_tile_edges, from_arrow_schema(_EDGES_SCHEMA)
    )


def _build_token_sets(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Build the full token set of each line referenced in ``candidates``."""

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = split_words(chunk["text"])
            token_sets = to_binary_array(*distinct_values(words.hashes, words.counts))
            yield pa.record_batch({"id": chunk["id"], "elements": token_sets})

    line_nos_by_doc = (
        candidates.select(inline(array_compact(array("hub", "id"))))
        .distinct()
        .groupBy("doc_id")
        .agg(collect_list("line_no").alias("numbers"))
    )
    line_structs = let(
        lines(col("text")),
        lambda doc_lines: transform(
            "numbers", lambda line_no: struct(line_no, doc_lines[line_no])
        ),
    )
    candidate_texts = texts.join(line_nos_by_doc.hint("shuffle_hash"), "doc_id")
    candidate_texts = candidate_texts.select(
        "doc_id", inline(line_structs).alias("line_no", "text")
    )
    keyed_lines = candidate_texts.select(
        struct("doc_id", "line_no").alias("id"), "text"
    )
    return keyed_lines.mapInArrow(
        tokenize, "id struct<doc_id:long,line_no:int>, elements binary"
    )


def _select_earliest_matches(_: int, probes: np.ndarray, targets: np.ndarray) -> Pairs:
    first_indices = run_starts(probes)
    first_indices = first_indices[targets[first_indices] < probes[first_indices]]
    return probes[first_indices], targets[first_indices]


def _flag_unmatched_members(members: DataFrame, links: DataFrame) -> DataFrame:
    matched = links.select("id", lit(False).alias("open")).distinct()
    return members.join(matched, "id", "left").fillna({"open": True})

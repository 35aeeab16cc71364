import os
import random
import zlib
from math import ceil
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from creditloom.llm.bin_search import pack_best_fit, improve_packing
from creditloom.llm.packing import assemble_sequences, pack_pieces
from creditloom.llm.queries import packing_plan
from creditloom.llm.tokenizing import DEFAULT_TOKENIZER, tokenize_documents
from creditloom.sources.scratch import materialize
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_texts,
    with_dirty_data,
)


def tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_chunks(
    rows, capacity: int, tokenizer_name: str = DEFAULT_TOKENIZER
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    chunks = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for chunk_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(0, end - capacity)
            chunks.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    token_ids[start:end].tobytes(),
                )
            )
    return chunks


def assert_contiguous(packed_pdf: pd.DataFrame, capacity: int) -> None:
    sorted_pdf = packed_pdf.sort_values("offset")
    end_offsets = sorted_pdf.groupby("sequence_id")["length"].cumsum()
    assert (
        end_offsets == sorted_pdf["offset"] + sorted_pdf["length"]
    ).all() and end_offsets.max() <= capacity


def test_plan_packs_all_tokens_in_no_more_sequences_than_best_fit(spark, data_dir):
    plan_pdf = packing_plan(spark, data_dir).toPandas()
    expected = [
        (*c[:4], zlib.crc32(c[4]))
        for c in reference_chunks(read_texts(data_dir).items(), 1024)
    ]
    assert_same_rows(plan_pdf.iloc[:, :5].values.tolist(), expected)
    assert_contiguous(plan_pdf, 1024)
    assert plan_pdf["sequence_id"].nunique() <= len(
        pack_best_fit(list(plan_pdf["length"]), 1024)
    )


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_dirty_data_round_trips_through_packed_sequences(spark, name):
    rng = random.Random(1)
    parts = [" ", "  ", "\n", "a", "'s", "'", "Ll", ".", "é"]
    parts += ["\xa0", "\u2003", "\x85", "1", "!", "漢", "\x1f"]
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|> x", " a" * 63, " a" * 64]
    texts += ["".join(rng.choices(parts, k=25)) for _ in range(300)]
    docs_df = with_dirty_data(make_documents_df(spark, texts))
    packed_df = materialize(
        pack_pieces(tokenize_documents(docs_df, 64, 2, tokenizer_path(name)), 64)
    )
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    unpacked_chunks = [
        (
            *row[:4],
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in packed_df.collect()
    ]
    assert_same_rows(
        unpacked_chunks,
        reference_chunks(docs_df.select("doc_id", "text").collect(), 64, name),
    )


def test_sharded_packing_has_low_overhead_and_is_partition_invariant(spark, many_tasks):
    lengths = random.Random(1).choices(range(1, 101), k=3000)
    table = pa.table({"doc_id": range(3000), "piece": [0] * 3000, "length": lengths})
    chunks_df = spark.createDataFrame(table.append_column("offset", table["length"]))
    packed_df = materialize(pack_pieces(chunks_df, 100, shard_pieces=500))
    assert_contiguous(packed_df.toPandas(), 100)
    assert (
        packed_df.select("sequence_id").distinct().count()
        <= len(pack_best_fit(lengths, 100)) + 6
    )
    assert_same_rows(
        pack_pieces(chunks_df.repartition(5), 100, shard_pieces=500), packed_df
    )


def test_local_search_uses_fewer_bins_than_best_fit():
    lengths = [5, 4, 3, 3, 3, 2]
    assert (
        len(pack_best_fit(lengths, 10)),
        len(improve_packing(pack_best_fit(lengths, 10), lengths, 10)),
    ) == (3, 2)
    lengths = random.Random(1).choices(range(200, 500), k=2000)
    initial_bins = pack_best_fit(lengths, 1024)
    lower_bound = ceil(sum(lengths) / 1024)
    assert (
        len(improve_packing(initial_bins, lengths, 1024)) - lower_bound
        < (len(initial_bins) - lower_bound) / 2
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_local_search_preserves_chunks_and_never_lowers_sum_of_squared_loads(lengths):
    initial_bins = pack_best_fit(lengths, 30)
    improved_bins = improve_packing(initial_bins, lengths, 30)
    before, after = (
        [sum(lengths[i] for i in items) for items in bins]
        for bins in (initial_bins, improved_bins)
    )
    assert sorted(i for items in improved_bins for i in items) == list(
        range(len(lengths))
    )
    assert max(after, default=0) <= 30 and np.dot(after, after) >= np.dot(
        before, before
    )


def test_handles_empty_input_and_rejects_oversized_chunks(spark):
    assert pack_pieces(tokenize_documents(make_documents_df(spark, []))).isEmpty()
    with pytest.raises(Exception, match="1 to 2 tokens"):
        pack_pieces(
            tokenize_documents(make_documents_df(spark, ["too many tokens"])),
            capacity=2,
        ).collect()

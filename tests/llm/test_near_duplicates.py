import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.llm.components import connected_components
from creditloom.llm.minhash import build_shingle_sets, compute_signatures
from creditloom.llm.near_duplicates import group_near_duplicates
from creditloom.llm.queries import near_duplicate_groups
from creditloom.llm.statements import NEAR_DUPLICATE_GROUPS_SQL
from creditloom.llm.text_arrays import split_words
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    mutate_text,
    ascii_lower,
    generate_text,
    with_dirty_data,
    words_of,
)


def smallest_members(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(texts: list[str | None]) -> list[tuple]:
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}
        for words in (words_of(ascii_lower(text)) for text in texts)
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 80 * (len(a) + len(b) - len(a & b))
    ]
    roots = smallest_members(range(len(texts)), edges)
    return [(i, len(shingle_sets[i]), root, i == root) for i, root in roots.items()]


def test_report_matches_reference_sql(spark, data_dir):
    expected = run_sql(data_dir, NEAR_DUPLICATE_GROUPS_SQL)
    assert_same_rows(near_duplicate_groups(spark, data_dir), expected)


@pytest.mark.parametrize("block_sets", [512, 4])
def test_star_edges_and_blocking_preserve_near_threshold_matches(spark, block_sets):
    base_text = generate_text(1, 120)
    long_text = generate_text(2, 20_000)
    mutation_chain = [generate_text(3, 100)]
    for step in range(12):
        mutation_chain.append(mutate_text(mutation_chain[-1], step, 2))
    texts = [
        mutate_text(base_text, seed, 1 + seed % 4) for seed in range(60)
    ] + mutation_chain
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE two",
        long_text,
        mutate_text(long_text, 1, 200),
        base_text.upper(),
    ]
    texts += [
        generate_text(4, 12),
        generate_text(4, 14),
        generate_text(5, 11),
        generate_text(5, 13),
    ]
    random.Random(1).shuffle(texts)
    groups_df = group_near_duplicates(
        with_dirty_data(make_documents_df(spark, texts)), block_sets=block_sets
    )
    assert_same_rows(groups_df, brute_force_clusters(texts))


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_finds_connected_components_across_partitions(spark):
    nodes = random.Random(1).sample(range(-500, 500), 150)
    edges = [
        *pairwise(nodes[:60]),
        *((nodes[60], node) for node in nodes[60:140]),
        nodes[140:142],
    ]
    table = pa.table(list(zip(*edges)), ["id", "partner"])
    components_df = connected_components(
        spark.createDataFrame(table), links_per_task=50
    )
    roots = smallest_members(nodes, edges)
    assert_same_rows(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


@pytest.mark.parametrize("n_words", [4, 40, 2000])
def test_densified_signatures_estimate_jaccard_similarity(n_words):
    texts = [
        generate_text(seed, n, 10**9)
        for seed in range(60)
        for n in (n_words, n_words * 3 // 4)
    ]
    signatures = compute_signatures(
        *build_shingle_sets(split_words(pa.array(texts)), 1), n_bins=256
    )
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.75, abs=0.02)


@settings(deadline=None)
@given(
    st.lists(
        st.text("aAé \n\t\x00\x1c", max_size=90) | st.text("ab", min_size=30),
        min_size=1,
    )
)
def test_words_map_one_to_one_to_hashes(texts):
    tokenized = split_words(pa.array(["skipped", *texts])[1:])
    words_per_doc = [words_of(ascii_lower(text)) for text in texts]
    assert list(tokenized.counts) == [len(words) for words in words_per_doc]
    pairs = set(
        zip((word for words in words_per_doc for word in words), tokenized.hashes)
    )
    assert len(pairs) == len(dict(pairs)) == len(set(tokenized.hashes))

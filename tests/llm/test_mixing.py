import pandas as pd
import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from creditloom.llm.mixing import (
    cyclic_weights,
    mix_sources,
    build_mixed_corpus,
    named_weights,
)
from creditloom.llm.queries import source_mix
from tests.compare import assert_same_rows, get_query_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_texts,
    with_dirty_data,
    words_of,
)


def test_threshold_samples_match_hash_order_and_are_nested(spark, many_tasks):
    docs_df = make_documents_df(
        spark, ["w " * (i % 7) for i in range(9000)], ["hot", "hot", None]
    )
    weighting = named_weights({"hot": 1, None: 2})
    hashes_df = docs_df.select(
        "doc_id", shiftrightunsigned(xxhash64(lit(0), "doc_id"), 1)
    )
    mix_pdf = (
        mix_sources(docs_df, weighting)
        .join(hashes_df.toDF("doc_id", "hash"), "doc_id")
        .toPandas()
    )
    for _, group in mix_pdf.sort_values("hash").groupby("source", dropna=False):
        full_epochs, remaining_budget = divmod(
            group["target"].iloc[0], group["size"].sum()
        )
        is_sampled = group["size"].cumsum() - group["size"] / 2 <= remaining_budget
        assert (group["copies"] == full_epochs + is_sampled)[group["size"] > 0].all()
    smaller_mix_pdf = mix_sources(
        docs_df.repartition(3), weighting, budget_share=0.6
    ).toPandas()
    joined_pdf = mix_pdf.merge(smaller_mix_pdf, on="doc_id")
    assert (
        len(joined_pdf) == 9000
        and (joined_pdf["copies_y"] <= joined_pdf["copies_x"]).all()
    )


def test_redistributes_excess_budget_until_no_target_exceeds_cap(spark):
    sizes = {"B": 1000, "a": 10, "silent": 0, "é": 100, None: 140}
    docs_df = make_documents_df(
        spark, [generate_text(1, size) for size in sizes.values()], list(sizes)
    )
    mix_df = mix_sources(docs_df, cyclic_weights([1, 2, 3]))
    expected = [("B", 500.0), ("a", 30.0), ("silent", 0.0), ("é", 300.0), (None, 420.0)]
    assert_same_rows(mix_df.select("source", "target"), expected)


def test_each_source_is_within_tolerance_of_target(spark, data_dir):
    mix_pdf = source_mix(spark, data_dir).toPandas()
    texts = read_texts(data_dir)
    assert dict(zip(mix_pdf["doc_id"], mix_pdf["size"])) == {
        i: len(words_of(t)) for i, t in texts.items()
    }
    by_source = mix_pdf.groupby("source", dropna=False)
    targets = by_source["target"].first()
    weights = pd.Series([1 + i % 3 for i in range(len(targets))], targets.index)
    uncapped_ratios = (targets / weights)[targets < 3 * by_source["size"].sum()]
    assert targets.sum() == pytest.approx(mix_pdf["size"].sum())
    assert uncapped_ratios.min() == pytest.approx(uncapped_ratios.max())
    assert (
        (by_source["taken"].sum() - targets).abs() <= by_source["size"].max() / 2
    ).all()
    assert (mix_pdf["taken"] <= 3 * mix_pdf["size"]).all()


def test_upsampling_dirty_data_preserves_all_columns(spark):
    docs_df = with_dirty_data(
        make_documents_df(spark, [*EDGE_CASE_TEXTS, generate_text(1, 30_000)], [None])
    )
    mix_df = mix_sources(docs_df, named_weights({}, default=1), budget_share=2)
    assert_same_rows(
        mix_df.select("doc_id", "copies"), [(doc_id, 2) for doc_id in range(8)]
    )
    upsampled_df = build_mixed_corpus(
        docs_df, named_weights({}, default=1), budget_share=2
    )
    assert upsampled_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in upsampled_df.collect()) == sorted(
        [*range(8)] * 2
    )


def test_mixed_corpus_matches_report_without_shuffle(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs_df = make_documents_df(
        spark,
        [generate_text(i, i % 9) for i in range(600)],
        ["a", "a", "a", "null", None],
    )
    weighting = cyclic_weights([1, 2, 3])
    expected_df = (
        mix_sources(docs_df, weighting, seed=5)
        .where("copies > 0")
        .select("doc_id", "copies")
    )
    sampled_df = build_mixed_corpus(docs_df, weighting, seed=5)
    assert "hashpartitioning" not in get_query_plan(
        sampled_df
    ) and "BroadcastHashJoin" in get_query_plan(sampled_df)
    assert_same_rows(sampled_df.groupBy("doc_id").count(), expected_df)


def test_handles_empty_input_and_zero_weight_sources(spark):
    assert mix_sources(make_documents_df(spark, []), cyclic_weights([1])).isEmpty()
    assert build_mixed_corpus(
        make_documents_df(spark, ["some words"]), named_weights({})
    ).isEmpty()
    zero_weight_df = mix_sources(
        make_documents_df(spark, ["some words"]), named_weights({})
    )
    assert_same_rows(zero_weight_df.select("target", "copies"), [(0.0, 0)])

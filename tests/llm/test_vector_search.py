import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col

from creditloom.llm.approximation_file import ApproximationFile
from creditloom.llm.queries import nearest_embeddings
from creditloom.llm.statements import NEAREST_EMBEDDINGS_SQL
from creditloom.llm.vector_search import quantize_vector, top_inner_products
from tests.compare import assert_same_rows, get_query_plan, run_sql
from tests.llm.corpora import with_dirty_data


def make_vectors_df(spark, vectors: list):
    columns = [
        pa.array(range(len(vectors)), pa.int64()),
        pa.array(vectors, pa.list_(pa.float64())),
    ]
    df = spark.createDataFrame(pa.table(columns, ["vec_id", "vector"]))
    return df.withColumn("vector", quantize_vector(col("vector"), 1))


def brute_force_top_k(vectors: list[list[int]], k: int) -> list[tuple]:
    results = []
    for query_id, query in enumerate(vectors):
        scores = [
            (-sum(a * b for a, b in zip(query, v)), i) for i, v in enumerate(vectors)
        ]
        top_k = sorted(pair for pair in scores if pair[1] != query_id)[:k]
        results += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(top_k, 1)
        ]
    return results


def test_report_matches_reference_sql(spark, data_dir):
    report_df = nearest_embeddings(spark, data_dir)
    assert "Cartesian" not in get_query_plan(
        report_df
    ) and "NestedLoop" not in get_query_plan(report_df)
    assert_same_rows(report_df, run_sql(data_dir, NEAREST_EMBEDDINGS_SQL))


def test_handles_ties_duplicates_and_edge_case_vectors_across_blocks(spark):
    valid_vectors = (
        np.random.default_rng(1).integers(-3, 4, (120, 5)).tolist()
        + [[1, 2, 0, -1, 1]] * 60
    )
    valid_vectors += [
        [],
        [0] * 5,
        [2],
        [1] * 9,
        [2**31, 1],
        [2**31, 2],
        [2**31 - 1, 5],
        [-(2**31), 1],
    ]
    invalid_vectors = [None, [1, None], [float("nan")], [1, float("-inf")], [1e30]]
    vectors_df = with_dirty_data(
        make_vectors_df(spark, valid_vectors + invalid_vectors), "vec_id"
    )
    result_df = top_inner_products(
        vectors_df, vectors_df, k=7, bits=2, block_vectors=40, block_queries=70
    )
    assert_same_rows(result_df, brute_force_top_k(valid_vectors, 7))


def test_handles_fewer_than_k_candidates(spark):
    for vectors in ([], [[1]], [[1], [-2], [3]]):
        vectors_df = make_vectors_df(spark, vectors)
        assert_same_rows(
            top_inner_products(vectors_df, vectors_df), brute_force_top_k(vectors, 20)
        )


def test_bounds_prune_most_full_vector_reads():
    vectors = np.random.default_rng(1).normal(0, 8, (4000, 64)).astype(np.int64)
    ids = np.arange(4000)
    index = ApproximationFile.build(ids, vectors, bits=5)
    _, _, scores, n_read = index.search(
        index.corners(), -1 - ids[:50], vectors[:50], 20
    )
    assert (scores.reshape(50, 20) == -np.sort(-vectors[:50] @ vectors.T)[:, :20]).all()
    assert n_read < 0.05 * 50 * 4000

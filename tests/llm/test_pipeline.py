from collections import Counter

import pandas as pd
import pytest

import corpus_pipeline
from creditloom.llm.corpus import DOCUMENTS_SCHEMA
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    mutate_text,
    generate_text,
    with_dirty_data,
    words_of,
)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean_texts = {
        i: f"{generate_text(i, 60)}\n{generate_text(100 + i, 60)}" for i in range(40)
    }
    texts = {i: f"{text}\nShare this page" for i, text in clean_texts.items()}
    near_duplicate = mutate_text(" ".join(words_of(clean_texts[2])), 1, 1)
    texts |= {
        50: clean_texts[1],
        51: f"{generate_text(3, 60)}\n{generate_text(51, 70)}",
        52: near_duplicate,
        53: "spam " * 80,
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 60))
    with_dirty_data(make_documents_df(spark, texts, ["a", None])).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    packed_pdf = corpus_pipeline.run(
        spark, str(tmp_path), str(tmp_path / "out")
    ).toPandas()
    filtered_pdf, line_deduped_pdf, doc_deduped_pdf, mixed_pdf = (
        pd.read_parquet(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert all(
        list(pdf) == list(DOCUMENTS_SCHEMA)
        for pdf in (filtered_pdf, line_deduped_pdf, doc_deduped_pdf, mixed_pdf)
    )
    assert sorted(filtered_pdf["doc_id"]) == [*clean_texts, 50, 51, 52]
    assert dict(
        zip(line_deduped_pdf["doc_id"], line_deduped_pdf["text"])
    ) == clean_texts | {51: generate_text(51, 70), 52: near_duplicate}
    assert sorted(doc_deduped_pdf["doc_id"]) == [*clean_texts, 51]
    assert (doc_deduped_pdf["n_chars"] == doc_deduped_pdf["text"].str.len()).all()
    assert abs((mixed_pdf["source"] == "a").mean() - 1 / 3) < 0.05
    assert Counter(packed_pdf.query("piece == 0")["doc_id"]) == Counter(
        mixed_pdf["doc_id"]
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:-1])
def test_downstream_stages_handle_dirty_data(spark, tmp_path, name, stage):
    result_df = stage(
        spark,
        with_dirty_data(make_documents_df(spark, EDGE_CASE_TEXTS, [None])),
        str(tmp_path),
    )
    assert result_df.columns == list(DOCUMENTS_SCHEMA)
    assert sorted(row[:2] for row in result_df.collect()) == list(
        enumerate(EDGE_CASE_TEXTS)
    )

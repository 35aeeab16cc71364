from collections import Counter

from creditloom.llm.quality_rules import QualityThresholds, apply_quality_rules
from creditloom.llm.queries import quality_verdicts
from creditloom.llm.statements import QUALITY_VERDICTS_SQL
from tests.builders import collect_by_key
from tests.compare import assert_same_rows, get_query_plan, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_texts,
    with_dirty_data,
    words_of,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(text: str | None) -> tuple:
    words = words_of(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_computes_metrics_for_dirty_data(spark):
    half_repeated = (
        f"{generate_text(1, 25)} {generate_text(2, 50)} {generate_text(1, 25)}"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b\n \n \na b\na b ",
        "ab c d a bc d <#>",
        half_repeated,
    ]
    texts += [half_repeated + " x x x x", generate_text(3, 40_000, vocabulary=60)]
    result_df = apply_quality_rules(
        with_dirty_data(make_documents_df(spark, texts, [None, "site"]))
    )
    expected = [
        (i, t, *reference_metrics(t), not reference_metrics(t)[-1], "clash")
        for i, t in enumerate(texts)
    ]
    assert_same_rows(
        result_df.select("doc_id", "text", *METRIC_COLUMNS, "kept", "host"), expected
    )


def test_report_matches_brute_force_without_python_udfs(spark, data_dir):
    report_df = quality_verdicts(spark, data_dir)
    expected = [
        (doc_id, *reference_metrics(text))
        for doc_id, text in read_texts(data_dir).items()
    ]
    assert_same_rows(report_df.select("doc_id", *METRIC_COLUMNS), expected)
    assert not [
        name
        for name in ("Python", "Arrow", "Pandas")
        if name in get_query_plan(report_df)
    ]


def test_report_matches_reference_sql(spark, data_dir):
    expected = run_sql(data_dir, QUALITY_VERDICTS_SQL)
    assert any(expected["n_removed_lines"].to_pylist())
    assert_same_rows(quality_verdicts(spark, data_dir), expected)


def test_removes_boilerplate_per_host_and_rejects_mostly_boilerplate_documents(
    spark, many_tasks
):
    boilerplate = generate_text(99, 60)
    duplicate_text = generate_text(98, 80)
    high_freq_texts = {
        i: f"Page {i}  of MANY\n{generate_text(i, 80)}\n\n{boilerplate}"
        for i in range(11)
    }
    high_freq_texts |= {20: f"page 7 of many\n{boilerplate}\n{generate_text(20, 30)}"}
    high_freq_texts |= dict.fromkeys(range(30, 60), duplicate_text)
    low_freq_texts = {
        100 + i: generate_text(100 + i, 60) + f"\n{boilerplate}" * (i < 10)
        for i in range(40)
    }
    small_host_texts = {
        200 + i: generate_text(200 + i, 60) + "\nHome" * (i < 4) + "\nUp" * (i < 3)
        for i in range(5)
    }
    docs_df = make_documents_df(spark, high_freq_texts, [None]).union(
        make_documents_df(spark, low_freq_texts, ["quiet"])
    )
    rows_by_id = collect_by_key(
        apply_quality_rules(
            docs_df.union(make_documents_df(spark, small_host_texts, ["small"]))
        ),
        "doc_id",
    )

    assert (rows_by_id[3].text, rows_by_id[3].removed_lines) == (
        generate_text(3, 80) + "\n",
        [0, 3],
    )
    assert (rows_by_id[20].n_removed_words, rows_by_id[20].base_failed) == (64, False)
    assert rows_by_id[200].text == generate_text(200, 60) + "\nUp"
    assert {i for i, row in rows_by_id.items() if not row.kept} == {20}
    changed_ids = {i for i, row in rows_by_id.items() if row.removed_lines}
    assert changed_ids == {*range(11), 20, *range(200, 204)}


def test_handles_empty_input(spark):
    assert apply_quality_rules(
        make_documents_df(spark, []), limits=QualityThresholds(min_words=1)
    ).isEmpty()

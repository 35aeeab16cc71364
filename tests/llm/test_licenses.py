import re

import pytest

from creditloom.errors import InputError
from creditloom.llm.license_templates import CORE_PHRASES, TEMPLATES, LicenseTemplate
from creditloom.llm.licenses import scan_licenses
from creditloom.llm.queries import license_report
from tests.builders import collect_by_key
from tests.compare import assert_same_rows, get_query_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    ascii_lower,
    generate_text,
    read_texts,
    with_dirty_data,
)


def reference_findings(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (start, label)
        for label, phrase in ((t.label, t.passage.split()) for t in CORE_PHRASES)
        for start, word in enumerate(words)
        if word == phrase[0] and words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_core_phrases_match_brute_force_without_python_udfs(spark, data_dir, tmp_path):
    texts = [
        *read_texts(data_dir).values(),
        *EDGE_CASE_TEXTS,
        "cc by",
        "CC_BY-NC cc by nc\ncc by nc",
    ]
    texts += [
        "under the mit under the MIT license",
        "under the mit licenseé",
        "cc by nc " * 5000,
    ]
    texts += [generate_text(1, 30_000) + " Apache License,\nVersion 2.0"]
    with_dirty_data(make_documents_df(spark, texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report_df = license_report(spark, str(tmp_path))
    rows = report_df.collect()
    assert_same_rows(
        [r[:6] for r in rows],
        [(i, *reference_findings(t)) for i, t in enumerate(texts)],
    )
    for row in rows:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0.7 <= row.score <= 1 if row.labels else row.score == 0
    assert not [
        name
        for name in ("Python", "Arrow", "NestedLoop")
        if name in get_query_plan(report_df)
    ]


def test_detects_notices_with_inserted_and_deleted_words(spark):
    notices = {
        template.label: template.passage for template in TEMPLATES if template.essential
    }
    mit, gpl = notices["mit"], notices["gpl-3"]
    texts = [
        "Note: "
        + mit.replace("any person", "any natural or legal person").replace(
            " files", ""
        ),
        gpl,
        "Permission is hereby granted to enter. "
        + generate_text(1, 40)
        + " a copy of this software",
        mit.replace("Permission is hereby granted", "Nothing is given"),
    ]
    rows_by_id = collect_by_key(
        scan_licenses(with_dirty_data(make_documents_df(spark, texts))), "doc_id"
    )
    (span,) = rows_by_id[0].spans
    assert (span.label, span.verbatim, span.first_word, span.last_word) == (
        "mit",
        False,
        1,
        31,
    )
    assert span.score == pytest.approx(28 / 31)
    assert [(span.label, span.score) for span in rows_by_id[1].spans] == [
        ("gpl-3", 1.0)
    ]
    assert rows_by_id[2].spans == rows_by_id[3].spans == []


def test_handles_empty_input_and_rejects_invalid_templates(spark):
    empty_df = make_documents_df(spark, [])
    assert scan_licenses(empty_df).isEmpty()
    with pytest.raises(InputError, match="fewer than 3 words"):
        scan_licenses(empty_df, [LicenseTemplate("short", "public domain")])
    with pytest.raises(InputError, match="not part of"):
        scan_licenses(empty_df, [LicenseTemplate("odd", "free for all", "none")])

"""Tests for PII detection and masking. All addresses and numbers here are synthetic."""

import hashlib
import random
import re

from hypothesis import given
from hypothesis import strategies as st

from creditloom.llm.deobfuscation import OBFUSCATION_HINT_PATTERN, normalise
from creditloom.llm.personal_data import PII_KINDS, find_personal_data
from creditloom.llm.queries import personal_data_report
from tests.builders import collect_by_key
from tests.compare import assert_same_rows, get_query_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_texts,
    with_dirty_data,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, candidate: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
    luhn_sum = sum(
        int(c) for i, d in enumerate(reversed(digits)) for c in str(d * (1 + i % 2))
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in candidate.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def reference_spans(text: str | None) -> list[str]:
    matches = [
        (match.start(), kind_index, f"{kind}:{match.start()}:{match.end()}")
        for kind_index, kind in enumerate(PII_KINDS)
        for match in re.finditer(PATTERNS[kind], text or "")
        if is_valid(kind, match[0])
    ]
    return [span for *_, span in sorted(matches)]


def test_unobfuscated_spans_match_brute_force(spark, data_dir, tmp_path):
    rng = random.Random(1)
    parts = ["a", "@", ".", "b.c", "1", "255.", "256.", "0007.", " ", "-", "+1 "]
    parts += [
        "😀",
        "555",
        "_",
        "4111 1111 1111 1111",
        " one ",
        " dot ",
        "+1 (555) 010-0199",
    ]
    corpus_texts = list(read_texts(data_dir).values())
    texts = corpus_texts + ["".join(rng.choices(parts, k=30)) for _ in range(2000)]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    report_df = personal_data_report(spark, str(tmp_path))
    assert get_query_plan(report_df).count(
        ") ArrowEvalPython"
    ) == 1 and "Exchange" not in get_query_plan(report_df)
    for doc_id, row in collect_by_key(report_df, "doc_id").items():
        spans = reference_spans(texts[doc_id])
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in spans) for kind in PII_KINDS
        )
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))
        assert doc_id >= len(corpus_texts) or row.spans == ",".join(spans)


def test_obfuscated_pii_maps_to_source_offsets(spark):
    obfuscated_cases = [
        ("email", "jane [at] example [dot] org"),
        ("email", "jane dot roe at example DOT org"),
        ("email", "jаnе＠exa\u200bmple．org"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot one"),
        ("card", "four one one one 1111 １１１１ ١١١١"),
        ("phone", "plus one 555 zero-one-zero 0199"),
    ]
    non_pii_texts = [
        "one at a time, look at example.org",
        "seen at noon dot 5",
        "two plus two",
    ]
    texts = [
        f"ﬁrst\u200b 😀: {text}; end" for _, text in obfuscated_cases
    ] + non_pii_texts
    rows_by_id = collect_by_key(
        find_personal_data(make_documents_df(spark, texts)), "doc_id"
    )
    for doc_id, (kind, text) in enumerate(obfuscated_cases):
        (span,) = rows_by_id[doc_id].spans
        assert span.disguised and (span.kind, texts[doc_id][span.start : span.end]) == (
            kind,
            text,
        )
        assert rows_by_id[doc_id].masked_text == f"ﬁrst\u200b 😀: [{kind.upper()}]; end"
    assert [
        row.text for _, row in sorted(rows_by_id.items()) if not row.spans
    ] == non_pii_texts


def test_handles_dirty_data_and_empty_input(spark):
    texts = [*EDGE_CASE_TEXTS, "7" * 200_000 + ".1.1.1", "a" * 200_000 + "@example.org"]
    docs_df = with_dirty_data(make_documents_df(spark, texts))
    expected = [
        (r.doc_id, "[EMAIL]" if r.text == texts[-1] else r.text)
        for r in docs_df.collect()
    ]
    assert_same_rows(
        find_personal_data(docs_df).select("doc_id", "masked_text"), expected
    )
    assert find_personal_data(make_documents_df(spark, [])).isEmpty()


@given(
    st.lists(
        st.sampled_from(["Q", " ", "one", "\u200b", "ﬁ", " dot ", "[at]", "о", "😀"])
    )
)
def test_unchanged_characters_map_to_source_offsets(parts):
    text = "".join(parts)
    normalised = normalise(text)
    source_spans = [
        normalised.source_span(*match.span())
        for match in re.finditer("Q", normalised.text)
    ]
    assert source_spans == [match.span() for match in re.finditer("Q", text)]


@given(
    st.lists(
        st.sampled_from(["a", " ", "_", ".", "1", "é", "One", "at", "DOT", "plus", ")"])
    )
)
def test_obfuscation_hint_has_no_false_negatives(parts):
    text = "".join(parts)
    assert (
        re.search(OBFUSCATION_HINT_PATTERN, text.lower(), re.ASCII)
        or normalise(text).text == text
    )

import random
from collections.abc import Mapping

import pytest

from creditloom.llm.line_dedup import remove_similar_lines
from creditloom.llm.queries import deduplicated_lines
from tests.builders import collect_by_key
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    mutate_text,
    ascii_lower,
    generate_text,
    read_texts,
    with_dirty_data,
    words_of,
)


def assert_matches_all_pairs(
    deduped_df, texts: Mapping[int, str | None], threshold_pct: int = 80
) -> None:
    word_sets = {
        (doc_id, line_number): set(words_of(line))
        for doc_id, text in texts.items()
        for line_number, line in enumerate(ascii_lower(text).split("\n"))
    }

    def is_earlier_match(candidate: tuple, line_key: tuple) -> bool:
        overlap = candidate < line_key and len(
            word_sets[candidate] & word_sets[line_key]
        )
        return overlap and 100 * overlap >= threshold_pct * (
            len(word_sets[candidate]) + len(word_sets[line_key]) - overlap
        )

    rows_by_id = collect_by_key(deduped_df, "doc_id")
    assert set(rows_by_id) == set(texts)
    for doc_id, row in rows_by_id.items():
        lines = (texts[doc_id] or "").split("\n")
        removed = [
            n
            for n in range(len(lines))
            if any(is_earlier_match(x, (doc_id, n)) for x in word_sets)
        ]
        assert row.removed_lines == removed
        expected_text = "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
        assert row.text == (texts[doc_id] and expected_text)
        for line_number, match in zip(removed, row.matches, strict=True):
            assert is_earlier_match(tuple(match), (doc_id, line_number))


def test_report_matches_brute_force(spark, small_dir):
    assert_matches_all_pairs(
        deduplicated_lines(spark, small_dir), read_texts(small_dir)
    )


@pytest.mark.parametrize(
    "percent, blocks",
    [(80, {}), (55, {"cell_bits": 16}), (80, {"block_lines": 24, "block_sets": 8})],
)
def test_filtering_and_blocking_preserve_all_matches(spark, percent, blocks):
    rng = random.Random(percent)
    lines = [
        generate_text(seed, rng.randrange(1, 14), vocabulary=16) for seed in range(300)
    ]
    for size in (9, 60, 70, 140, 600, 1500):
        variants = (
            generate_text(size, size - rng.randrange(size // 4)) for _ in range(25)
        )
        lines += [
            mutate_text(line, seed, size * (seed % 4) // 25)
            for seed, line in enumerate(variants)
        ]
    lines += ["Share this page"] * 200 + ["", " "] * 5
    rng.shuffle(lines)
    texts = {(i - 40) * 2**40: "\n".join(lines[i::80]) for i in range(80)}
    texts |= dict(enumerate(EDGE_CASE_TEXTS * 2, 1))
    deduped_df = remove_similar_lines(
        with_dirty_data(make_documents_df(spark, texts)), percent, **blocks
    )
    assert_matches_all_pairs(deduped_df, texts, percent)


def test_handles_empty_input_and_blank_texts(spark):
    assert remove_similar_lines(make_documents_df(spark, [])).isEmpty()
    texts = {1: None, 2: "\n", 3: "alone"}
    assert_matches_all_pairs(
        remove_similar_lines(make_documents_df(spark, texts)), texts
    )

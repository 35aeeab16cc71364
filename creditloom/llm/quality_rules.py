"""Quality rules: remove per-host boilerplate lines and reject documents with too little content.

Boilerplate such as menus, footers and notices is detected by its document frequency within a host.
Only built-in Spark functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    count_distinct,
    flatten,
    get,
    inline,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from creditloom.llm.corpus import (
    deduplicate_by_id,
    text_or_empty,
    join_document_results,
)
from creditloom.llm.storage import store
from creditloom.llm.text_columns import (
    WORD_PATTERN,
    let,
    lines,
    remove_lines,
    word_ngrams,
    words,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for detecting boilerplate lines and rejecting documents.

    A line is removed if it appears in more than ``max_line_documents`` documents of its host. On a
    small host it is also removed if it appears in more than ``max_line_percent`` of the documents,
    and in at least ``min_line_documents``.
    """

    max_line_documents: int = 10
    max_line_percent: int = 30
    min_line_documents: int = 4
    max_removed_percent: int = 50
    min_words: int = 50
    max_repeat_percent: int = 50


def apply_quality_rules(
    docs: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Remove boilerplate lines from ``text``, and add quality metrics and a ``kept`` flag.

    The added columns overwrite any of the same name and describe the original text:

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines that contain a word and
      duplicate an earlier line) and ``n_repeat_words`` (words in repeated trigrams);
    - ``base_failed``: too few words, or too many repeated words;
    - ``removed_lines`` (zero-based line numbers) and ``n_removed_words``;
    - ``kept``: passed the base checks and did not lose too many words to boilerplate removal.

    Lines are compared ignoring case, spacing and numeric values. Identical texts count as one
    document, so duplicated pages are not mistaken for boilerplate. Null is treated as its own host.
    Null and empty texts are left unchanged, have no words and fail; long ones are not truncated.
    Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    docs = deduplicate_by_id(docs)
    removals = _find_boilerplate(
        docs.select("doc_id", text_or_empty(), docs[host_col].alias("host")), limits
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_repeat_words",
        "n_symbols",
        "n_dup_lines",
    ]
    docs_with_metrics = docs.drop(*metric_cols).select(
        "*", inline(array(_quality_metrics(text_or_empty())))
    )

    n_words = col("n_words")
    n_removed_words = coalesce("n_removed_words", lit(0))
    is_repetitive = 100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    base_failed = (n_words < limits.min_words) | is_repetitive
    exceeds_removal_limit = 100 * n_removed_words > limits.max_removed_percent * n_words
    return join_document_results(docs_with_metrics, removals).withColumns(
        {
            "text": remove_lines(col("text"), col("removed_lines")),
            "removed_lines": coalesce("removed_lines", array().cast("array<int>")),
            "n_removed_words": n_removed_words,
            "base_failed": base_failed,
            "kept": ~(base_failed | exceeds_removal_limit),
        }
    )


def _find_boilerplate(docs: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return ``removed_lines`` and ``n_removed_words`` for each document containing boilerplate."""
    hashed = store(
        docs.select(
            "doc_id",
            xxhash64("host").alias("host"),
            xxhash64("text").alias("content"),
            transform(lines(col("text")), _line_summary).alias("lines"),
        )
    )
    occurrences = (
        hashed.select(
            "doc_id", "host", "content", posexplode("lines").alias("line_no", "line")
        )
        .select("doc_id", "host", "content", "line_no", "line.*")
        .filter("n_words > 0")
    )
    host_sizes = hashed.groupBy("host").agg(
        count_distinct("content").alias("host_documents")
    )
    repeated_lines = (
        occurrences.groupBy("host", "line_hash")
        .agg(count_distinct("content").alias("documents"))
        .filter(
            col("documents")
            >= min(limits.min_line_documents, limits.max_line_documents + 1)
        )
    )
    # Spark can split a skewed join key only if neither side is an aggregate in the same plan.
    boilerplate_lines = store(
        repeated_lines.join(store(host_sizes), "host")
        .filter(
            (col("documents") > limits.max_line_documents)
            | (100 * col("documents") > limits.max_line_percent * col("host_documents"))
        )
        .select("host", "line_hash")
    )
    return store(
        occurrences.join(boilerplate_lines, ["host", "line_hash"], "left_semi")
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list("line_no")).alias("removed_lines"),
            F.sum("n_words").alias("n_removed_words"),
        )
    )


def _line_summary(line: Column) -> Column:
    normalised = words(regexp_replace(lower(line), "[0-9]+", "0"))
    return let(
        normalised,
        lambda tokens: struct(
            xxhash64(array_join(tokens, " ")).alias("line_hash"),
            size(tokens).alias("n_words"),
        ),
    )


def _quality_metrics(text: Column) -> Column:
    lines_with_words = F.filter(lines(text), lambda line: line.rlike(WORD_PATTERN))
    n_dup_lines = let(
        lines_with_words, lambda arr: size(arr) - size(array_distinct(arr))
    )
    return let(
        words(text),
        lambda tokens: struct(
            size(tokens).cast("long").alias("n_words"),
            length(array_join(tokens, "")).cast("long").alias("word_chars"),
            regexp_count(text, lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
            n_dup_lines.cast("long").alias("n_dup_lines"),
            _repeated_word_count(tokens).cast("long").alias("n_repeat_words"),
        ),
    )


def _repeated_word_count(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting by hash to make duplicates adjacent."""
    ngrams = transform(
        word_ngrams(tokens, REPEAT_WINDOW),
        lambda ngram, start: struct(
            xxhash64(ngram).alias("hash"), start.alias("start")
        ),
    )

    def count_covered_words(sorted_ngrams: Column) -> Column:
        repeated_ngrams = F.filter(
            sorted_ngrams,
            lambda ngram, i: (ngram["hash"] == get(sorted_ngrams, i - 1)["hash"])
            | (ngram["hash"] == get(sorted_ngrams, i + 1)["hash"]),
        )
        positions = transform(
            repeated_ngrams,
            lambda ngram: sequence(ngram["start"], ngram["start"] + REPEAT_WINDOW - 1),
        )
        return size(array_distinct(flatten(positions)))

    return let(sort_array(ngrams), count_covered_words)

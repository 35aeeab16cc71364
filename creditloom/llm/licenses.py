"""License detection by n-gram diagonal voting, using only built-in Spark functions.

Each word n-gram shared by a document and a template votes for a *diagonal*: its position in the
document minus its position in the template. A verbatim match puts all its votes on one diagonal.
Insertions and deletions shift later votes slightly, so nearby diagonals are merged.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    greatest,
    lag,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from creditloom.errors import InputError
from creditloom.llm.corpus import deduplicate_by_id, text_or_empty
from creditloom.llm.license_templates import TEMPLATES, LicenseTemplate
from creditloom.llm.text_columns import ascii_lower, word_count, word_ngrams, words
from creditloom.operators.joins import MAX_BROADCAST_ROWS
from creditloom.sources.schemas import create_literal_df

# Matches runs of ASCII letters, digits and non-ASCII characters.
LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = 3,
    max_shift: int = 4,
    min_score: float = 0.7,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words`` and license ``spans`` in text order.

    A span has ``first_word`` and ``last_word`` (0-based), ``template`` (an index into
    ``templates``), ``label``, ``verbatim`` and ``score``: the number of matched template words
    divided by the greater of the template and span lengths. Each verbatim occurrence gets its own
    span, even if it overlaps another. Matching ignores ASCII case and punctuation.

    Null and empty texts have no words and no spans; long texts are not truncated. Rows with a null
    id are dropped, the rest are deduplicated by id, and other columns are ignored.
    """
    docs = deduplicate_by_id(docs.select("doc_id", text_or_empty()))
    template_ngrams, metadata = _build_template_tables(
        docs.sparkSession, templates, ngram_size
    )
    diagonals = _count_diagonal_matches(docs, template_ngrams, ngram_size).join(
        metadata, "template"
    )
    spans = _verify_candidates(_merge_diagonals(diagonals, max_shift), min_score)
    return (
        docs.select(
            "doc_id", word_count(col("text"), LICENSE_WORD_PATTERN).alias("n_words")
        )
        .join(spans, "doc_id", "left")
        .withColumn("spans", coalesce("spans", array()))
    )


def _count_diagonal_matches(
    docs: DataFrame, template_ngrams: DataFrame, ngram_size: int
) -> DataFrame:
    tokenized = docs.select(
        "doc_id", words(ascii_lower(col("text")), LICENSE_WORD_PATTERN).alias("words")
    )
    doc_ngrams = tokenized.select(
        "doc_id",
        posexplode(word_ngrams(col("words"), ngram_size)).alias("place", "window"),
    )
    same_hash = xxhash64("window") == xxhash64("gram")
    # Keep this predicate out of the join key so that words are compared only when hashes match.
    same_words = array_contains(array("gram"), col("window"))
    covered_positions = sequence("gram_place", col("gram_place") + (ngram_size - 1))
    return (
        doc_ngrams.join(template_ngrams, same_hash & same_words)
        .groupBy(
            "doc_id", "template", (col("place") - col("gram_place")).alias("diagonal")
        )
        .agg(
            count("*").alias("votes"),
            F.min("place").alias("first_word"),
            (F.max("place") + (ngram_size - 1)).alias("last_word"),
            sort_array(array_distinct(flatten(collect_list(covered_positions)))).alias(
                "covered"
            ),
        )
    )


def _merge_diagonals(diagonals: DataFrame, max_shift: int) -> DataFrame:
    """Merge consecutive non-verbatim diagonals that are at most ``max_shift`` apart."""
    window_spec = Window.partitionBy("doc_id", "template", "verbatim").orderBy(
        "diagonal"
    )
    shift = col("diagonal") - lag("diagonal").over(window_spec)
    is_run_start = col("verbatim") | coalesce(shift > max_shift, lit(True))
    return (
        diagonals.withColumn("verbatim", col("votes") == col("n_grams"))
        .withColumn("begins", is_run_start.cast("int"))
        .withColumn("run", F.sum("begins").over(window_spec))
        .groupBy(
            "doc_id", "template", "verbatim", "run", "label", "length", "essential"
        )
        .agg(
            F.min("first_word").cast("long").alias("first_word"),
            F.max("last_word").cast("long").alias("last_word"),
            array_distinct(flatten(collect_set("covered"))).alias("covered"),
        )
    )


def _verify_candidates(candidates: DataFrame, min_score: float) -> DataFrame:
    span_length = col("last_word") - col("first_word") + 1
    span = struct("first_word", "last_word", "template", "label", "verbatim", "score")
    return (
        candidates.withColumn(
            "score", size("covered") / greatest("length", span_length)
        )
        .filter(col("score") >= min_score)
        .filter(size(array_except("essential", "covered")) == 0)
        .groupBy("doc_id")
        .agg(sort_array(collect_list(span)).alias("spans"))
    )


def _build_template_tables(
    spark: SparkSession, templates: Sequence[LicenseTemplate], ngram_size: int
) -> tuple[DataFrame, DataFrame]:
    """Build a table of template n-grams with their positions and a per-template metadata table."""
    fields = [f"w{i}" for i in range(ngram_size)]
    ngram_rows, metadata_rows = [], []
    for template_id, template in enumerate(templates):
        tokens = _tokenize_template(template.passage)
        ngram_count = len(tokens) - ngram_size + 1
        if ngram_count < 1:
            raise InputError(
                f"template {template.passage!r} has fewer than {ngram_size} words"
            )
        for start in range(ngram_count):
            ngram_rows.append(
                (
                    template_id,
                    start,
                    dict(zip(fields, tokens[start : start + ngram_size])),
                )
            )
        metadata_rows.append(
            (
                template_id,
                template.label,
                len(tokens),
                ngram_count,
                _find_essential_positions(template),
            )
        )

    ngram_type = f"struct<{','.join(f'{field}:string' for field in fields)}>"
    ngram_schema = {"template": "int", "gram_place": "int", "gram": ngram_type}
    metadata_schema = {
        "template": "int",
        "label": "string",
        "length": "int",
        "n_grams": "int",
        "essential": "array<int>",
    }
    join_strategy = "broadcast" if len(ngram_rows) <= MAX_BROADCAST_ROWS else "merge"
    return (
        create_literal_df(spark, ngram_rows, ngram_schema).hint(join_strategy),
        create_literal_df(spark, metadata_rows, metadata_schema).hint(join_strategy),
    )


def _tokenize_template(passage: str) -> list[str]:
    return re.findall(LICENSE_WORD_PATTERN, passage.encode().lower().decode())


def _find_essential_positions(template: LicenseTemplate) -> list[int]:
    tokens = _tokenize_template(template.passage)
    essential_tokens = _tokenize_template(template.essential or template.passage)
    for start in range(len(tokens)):
        if tokens[start : start + len(essential_tokens)] == essential_tokens:
            return list(range(start, start + len(essential_tokens)))
    raise InputError(f"{template.essential!r} is not part of its template")

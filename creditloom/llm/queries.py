"""Predefined reports, each applying one operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from creditloom.llm.class_model import score_documents, train_class_model
from creditloom.llm.corpus import in_fold, deduplicate_by_id, read_corpus_table
from creditloom.llm.license_templates import CORE_PHRASES
from creditloom.llm.licenses import scan_licenses
from creditloom.llm.line_dedup import remove_similar_lines
from creditloom.llm.mixing import cyclic_weights, mix_sources
from creditloom.llm.near_duplicates import group_near_duplicates
from creditloom.llm.packing import pack_pieces
from creditloom.llm.personal_data import PII_KINDS, find_personal_data
from creditloom.llm.quality_model import compute_document_statistics, fit_discriminant
from creditloom.llm.quality_rules import apply_quality_rules
from creditloom.llm.storage import store
from creditloom.llm.tokenizing import tokenize_documents
from creditloom.llm.vector_search import quantize_vector, top_inner_products

SOURCE_WEIGHTS = (1, 2, 3)
QUALITY_THRESHOLD = 0.3


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every twentieth embedding.

    Components are quantized in steps of 1/64 before scoring.
    """
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize_vector(col("embedding"), 64).alias("vector")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses. The ``base`` columns cover only verbatim core phrases."""

    def format_labels(span_array: Column) -> Column:
        return array_join(sort_array(array_distinct(span_array["label"])), ",")

    spans = col("spans")
    core_spans = F.filter(
        spans, lambda s: s["verbatim"] & (s["template"] < len(CORE_PHRASES))
    )
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(core_spans).cast("long").alias("n_base"),
        array_min(core_spans["first_word"]).alias("first_word"),
        array_max(core_spans["first_word"]).alias("last_word"),
        format_labels(core_spans).alias("base_labels"),
        format_labels(spans).alias("labels"),
        coalesce(array_max(spans["score"]), lit(0.0)).alias("score"),
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's position in 1024-token sequences, with a checksum of its token ids."""
    pieces = tokenize_documents(_read_documents(spark, data_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out one of five folds."""
    held_out = in_fold(5, 0)
    features = store(compute_document_statistics(_read_documents(spark, data_dir)))
    labels = deduplicate_by_id(read_corpus_table(spark, data_dir, "labels")).filter(
        ~held_out
    )
    model = fit_discriminant(
        features.join(labels.withColumnRenamed("quality", "label"), "doc_id")
    )
    scored = features.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by at least 85% Jaccard similarity of their three-word shingles."""
    return group_near_duplicates(
        _read_documents(spark, data_dir), shingle_words=3, percent=85
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log probability under a class model, holding out one of seven folds."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(7, 2)
    model = train_class_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines from each document and report what they matched."""
    cleaned = remove_similar_lines(_read_documents(spark, data_dir))
    n_removed = size("removed_lines").cast("long").alias("n_removed")
    return cleaned.select("doc_id", "text", n_removed, "removed_lines", "matches")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, with source weights cycling through 1, 2, 3."""
    mix = mix_sources(_read_documents(spark, data_dir), cyclic_weights(SOURCE_WEIGHTS))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, removed boilerplate and whether it is kept."""
    return apply_quality_rules(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        size("removed_lines").cast("long").alias("n_removed_lines"),
        "n_removed_words",
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans. The counts and digest exclude obfuscated spans."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(unobfuscated_spans, lambda span: span["kind"] == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    unobfuscated_spans = F.filter("spans", lambda span: ~span["disguised"])
    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, PII_KINDS),
        sha2(format_spans(unobfuscated_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")

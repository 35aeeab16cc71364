"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

    python corpus_pipeline.py DATA OUT

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but
the last return the ``documents`` schema; other columns are dropped. Rows with a null id are dropped
and rows are deduplicated by id, except in packing, which must preserve the upsampled copies.
The first stage filters out null and empty texts. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, when

from creditloom.llm.corpus import DOCUMENTS_SCHEMA, deduplicate_by_id, read_corpus_table
from creditloom.llm.line_dedup import remove_similar_lines
from creditloom.llm.mixing import cyclic_weights, build_mixed_corpus
from creditloom.llm.near_duplicates import group_near_duplicates
from creditloom.llm.packing import pack_pieces
from creditloom.llm.quality_rules import apply_quality_rules
from creditloom.llm.queries import SOURCE_WEIGHTS
from creditloom.llm.text_columns import WORD_PATTERN
from creditloom.llm.tokenizing import tokenize_documents
from creditloom.session import build_session
from creditloom.sources.files import join_path
from creditloom.sources.schemas import conform_to_schema
from creditloom.sources.scratch import new_scratch_path


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate and drop short, repetitive or boilerplate-heavy documents."""
    return _conform_edited_documents(
        apply_quality_rules(_conform_documents(docs)).filter("kept")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents that lose all their words."""
    cleaned = remove_similar_lines(_conform_documents(docs))
    return _conform_edited_documents(
        cleaned.filter((size("removed_lines") == 0) | col("text").rlike(WORD_PATTERN))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first of each group of documents that share 80% of their five-word shingles."""
    docs = deduplicate_by_id(_conform_documents(docs))
    return docs.join(group_near_duplicates(docs).filter("not kept"), "doc_id", "anti")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cyclic weights 1, 2 and 3, emitting one row per sampled copy."""
    return build_mixed_corpus(_conform_documents(docs), cyclic_weights(SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and position in a 1024-token sequence."""
    return pack_pieces(tokenize_documents(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_rules", filter_by_rules),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final output.

    Each stage's output is written under its name, in ``out_dir`` or else in a new directory under
    ``spark.checkpoint.dir``, and read back from there. Existing output is never overwritten.
    """
    base_dir = out_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(join_path(base_dir, name))
        docs = spark.read.parquet(join_path(base_dir, name))
    return docs


def _conform_documents(docs: DataFrame) -> DataFrame:
    return conform_to_schema(docs, DOCUMENTS_SCHEMA, "documents")


def _conform_edited_documents(docs: DataFrame) -> DataFrame:
    n_chars = when(size("removed_lines") > 0, length("text")).otherwise(col("n_chars"))
    return _conform_documents(docs.withColumn("n_chars", n_chars))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("out", help="folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.out)

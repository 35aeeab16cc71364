"""Corpus table schemas, and the id and column handling shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, crc32, lit, md5, struct, to_json

from creditloom.operators.ranking import first_per_key
from creditloom.sources.schemas import Schema, conform_to_schema
from creditloom.sources.tables import table_path

DOCUMENTS_SCHEMA: Schema = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
CORPUS_TABLES = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": {"doc_id": "bigint", "quality": "int"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<double>"},
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return conform_to_schema(
        spark.read.parquet(table_path(data_dir, name)), CORPUS_TABLES[name], name
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def in_fold(n_folds: int, fold: int) -> Column:
    """Test fold membership by the CRC32 of ``doc_id``, so other tools can reproduce the split."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null id and keep one row per id.

    Ties are broken by content hash, so the result is deterministic. Checking for duplicate ids
    first avoids shuffling the text when the ids are already unique.
    """
    df = df.filter(col(key).isNotNull())
    if df.groupBy(key).agg(count("*").alias("n")).filter("n > 1").isEmpty():
        return df
    packed = df.select(key, struct("*").alias("row"))
    return first_per_key(packed, [key], [md5(to_json("row"))]).select("row.*")


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join ``results`` on ``doc_id``, overwriting document columns of the same name."""
    result_columns = [name for name in results.columns if name != "doc_id"]
    return docs.drop(*result_columns).join(results, "doc_id", "left")

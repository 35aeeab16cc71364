"""Helpers for building small test corpora. All texts here are synthetic."""

import random
import re
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that collide with the operators' output and intermediate columns.
CLASHING_NAMES = (
    "id",
    "row",
    "size",
    "hash",
    "key",
    "host",
    "kept",
    "score",
    "spans",
    "n_words",
    "length",
    "offset",
    "removed_lines",
    "matches",
    "copies",
    "count",
    "label",
    "words",
    "columns",
    "a.b",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\n",
    "one",
    "One  two",
    "É é K\x0bk 😀\x00",
    "x" * 70_000,
)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed: int, n_words: int, vocabulary: int = 100_000) -> str:
    rng = random.Random(seed)
    to_letters = str.maketrans("0123456789", "aeioulmnrs")
    return " ".join(
        str(rng.randrange(vocabulary)).translate(to_letters) for _ in range(n_words)
    )


def mutate_text(text: str, seed: int, n_changes: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def make_documents_df(
    spark: SparkSession,
    texts: Iterable[str | None] | Mapping[int, str | None],
    sources: Sequence[str | None] = ("site",),
) -> DataFrame:
    """Build a documents DataFrame, assigning sources round-robin.

    IDs are the keys of `texts` if it is a mapping, otherwise zero-based indices.
    """
    indexed_texts = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    rows = [
        {"doc_id": doc_id, "text": text, "source": sources[index % len(sources)]}
        for index, (doc_id, text) in enumerate(indexed_texts)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _DOCUMENT_SCHEMA))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("clash").alias(name) for name in CLASHING_NAMES))


def with_dirty_data(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Add duplicate rows, rows with null IDs, and extra columns with clashing names."""
    subset_df = df.filter(col(id_col) % 3 == 0)
    return with_clashing_columns(
        df.union(subset_df).union(subset_df.withColumn(id_col, lit(None)))
    )


def read_texts(data_dir: str) -> dict[int, str | None]:
    table = pq.read_table(Path(data_dir, "documents.parquet"))
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))

"""Read the lender's Parquet source tables."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.errors import InputError
from creditloom.sources.files import join_path, exists
from creditloom.sources.schemas import SOURCE_SCHEMAS, conform_to_schema


def table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, name: str, **extra: str
) -> DataFrame:
    """Read the required and ``extra`` columns of ``<data_dir>/<name>.parquet`` (file or directory).

    The schema is validated rather than passed to the reader: an explicit read schema would fill a
    missing column with nulls, and the cleaning rules would then silently drop every row.
    """
    path = table_path(data_dir, name)
    if not exists(spark, path):
        raise InputError(f"table {name} not found at {path}")
    return conform_to_schema(
        spark.read.parquet(path), {**SOURCE_SCHEMAS[name], **extra}, name
    )

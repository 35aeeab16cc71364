"""Named output datasets with declared schemas, used to pass data between jobs."""

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from creditloom.errors import InputError
from creditloom.sources.files import SUCCESS_MARKER, join_path, exists
from creditloom.sources.schemas import Schema, conform_to_schema, to_ddl

_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark config key and value for the maximum number of concurrent file writers per task.
_OPEN_FILES_OPTION = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 4


@contextmanager
def _disable_write_sort(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent writers so tasks can write a few partitions without buffering and sorting."""
    if int(spark.conf.get(_OPEN_FILES_OPTION)):
        yield
        return
    spark.conf.set(_OPEN_FILES_OPTION, _OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.unset(_OPEN_FILES_OPTION)


@dataclass(frozen=True)
class OutputDataset:
    """A dataset stored in the ``name`` subdirectory of a job's output directory."""

    name: str
    schema: Schema
    format: Literal["parquet", "csv"] = "parquet"
    partition_by: str | None = None

    def path(self, output_dir: str) -> str:
        return join_path(output_dir, self.name)

    def write(self, rows: DataFrame, output_dir: str) -> None:
        """Write the declared columns of ``rows``, overwriting any existing output."""
        writer = conform_to_schema(rows, self.schema, self.name).write.options(
            **_WRITE_OPTIONS
        )
        with (
            _disable_write_sort(rows.sparkSession)
            if self.partition_by
            else nullcontext()
        ):
            writer.save(
                self.path(output_dir), self.format, "overwrite", self.partition_by
            )

    def is_finished(self, spark: SparkSession, output_dir: str) -> bool:
        return exists(spark, join_path(self.path(output_dir), SUCCESS_MARKER))

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the dataset, raising ``InputError`` if it is missing or partially written."""
        if not self.is_finished(spark, output_dir):
            raise InputError(
                f"{self.name} is absent or unfinished in {output_dir}; run the job that writes it"
            )
        schema_ddl = to_ddl(self.schema) or None
        df = spark.read.load(
            self.path(output_dir), self.format, schema_ddl, header=True
        )
        return df.select(*self.schema) if self.partition_by else df

"""Ingest CSV exports as an alternative to the load stage.

Every line is accounted for, and existing data is overwritten only once the whole batch is validated.
"""

import logging
from collections.abc import Callable, Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    expr,
    lit,
    size,
    when,
)

from creditloom.errors import InputError
from creditloom.features.ledger import parse_ledger
from creditloom.features.loans import parse_loans
from creditloom.functions.numbers import MONEY, money_sum, zero_if_null
from creditloom.plans.load import LEDGER_CLEAN, LOANS_CLEAN
from creditloom.session import run_concurrently
from creditloom.sources.csv_files import CsvBatch, read_csv_batch
from creditloom.sources.outputs import OutputDataset
from creditloom.sources.schemas import (
    LEDGER_FILE_SCHEMA,
    LOAN_FILE_SCHEMA,
    SOURCE_SCHEMAS,
    Schema,
)
from creditloom.sources.scratch import materialize

log = logging.getLogger(__name__)

_LINE_COUNT_COLUMNS = (
    "empty_lines",
    "malformed_lines",
    "filtered_lines",
    "clean_lines",
)

INTAKE_REPORT = OutputDataset(
    "intake_report",
    {
        "source": "string",
        "file_path": "string",
        "missing_columns": "string",
        **dict.fromkeys(("data_lines", *_LINE_COUNT_COLUMNS), "bigint"),
        "published": "boolean",
        "source_rows": "bigint",
        "source_amount": MONEY,
    },
)


class _SourceConfig(NamedTuple):
    layout: Schema
    needed: Schema
    parse: Callable[..., DataFrame]
    output: OutputDataset
    amount: str


SOURCES = {
    "ledger": _SourceConfig(
        LEDGER_FILE_SCHEMA,
        SOURCE_SCHEMAS["ledger_entries"],
        parse_ledger,
        LEDGER_CLEAN,
        "amount",
    ),
    "loans": _SourceConfig(
        LOAN_FILE_SCHEMA,
        SOURCE_SCHEMAS["loan_book"],
        parse_loans,
        LOANS_CLEAN,
        "loan_amnt",
    ),
}


def quarantine_output(source: str) -> OutputDataset:
    """Return the quarantine dataset for a source's malformed lines (those with too many fields)."""
    return OutputDataset(
        f"{source}_malformed_lines", {"file_path": "string", "line_text": "string"}
    )


def ingest_csv(
    spark: SparkSession, source: str, csv_path: str, out_dir: str
) -> DataFrame:
    """Write and return the clean rows from one source's CSV files. Headers are optional.

    Raise ``InputError`` without overwriting anything if a required column is missing, or if
    skipping malformed lines would replace existing output with an empty dataset.
    """
    output = SOURCES[source].output
    batch = _read_source(spark, source, csv_path, require_header=False)
    if schema_error := _describe_missing_columns(batch):
        raise InputError(schema_error)
    if malformed_count := batch.lines.filter("is_malformed").count():
        if (
            output.is_finished(spark, out_dir)
            and _parse_clean_rows(source, batch).isEmpty()
        ):
            raise InputError(
                f"{csv_path} has no usable line; {malformed_count} have too many fields"
            )
        log.warning(
            "skipped %d line(s) of %s that have too many fields",
            malformed_count,
            csv_path,
        )
    _publish(source, batch, out_dir)
    return output.read(spark, out_dir)


def ingest_exports(
    spark: SparkSession, folders: Mapping[str, str], out_dir: str
) -> DataFrame:
    """Ingest each source's folder of CSVs with headers, then write and return ``INTAKE_REPORT``.

    If any file is missing a required column, its source is not published and keeps its existing
    rows. Other sources are unaffected.
    """
    jobs = [
        partial(_ingest_source, spark, source, folders[source], out_dir)
        for source in folders
    ]
    INTAKE_REPORT.write(
        reduce(DataFrame.unionByName, run_concurrently(spark, *jobs)), out_dir
    )
    return INTAKE_REPORT.read(spark, out_dir)


def _ingest_source(
    spark: SparkSession, source: str, folder: str, out_dir: str
) -> DataFrame:
    batch = _read_source(spark, source, folder, require_header=True)
    row_count = total_amount = None
    if schema_error := _describe_missing_columns(batch):
        log.error("%s was not published: %s", source, schema_error)
    else:
        _publish(source, batch, out_dir)
        published_df = SOURCES[source].output.read(spark, out_dir)
        row_count, total_amount = published_df.agg(
            count("*"), money_sum(SOURCES[source].amount)
        ).first()
    summary = dict(
        source=source,
        published=not schema_error,
        source_rows=row_count,
        source_amount=total_amount,
    )
    return _line_counts(source, batch).withColumns(
        {n: lit(v) for n, v in summary.items()}
    )


def _read_source(
    spark: SparkSession, source: str, path: str, require_header: bool
) -> CsvBatch:
    """Parse the files once and materialize them, keeping raw text only for malformed lines."""
    file_schema, required_schema, *_ = SOURCES[source]
    files, lines = read_csv_batch(
        spark, path, file_schema, required_schema, require_header
    )
    text = col("line_text")
    line_cols = {"is_empty": text == "", "line_text": when(col("is_malformed"), text)}
    return CsvBatch(files, materialize(lines.withColumns(line_cols)))


def _describe_missing_columns(batch: CsvBatch) -> str | None:
    invalid_file = (
        batch.files.filter(size("missing_columns") > 0).orderBy("file_path").first()
    )
    return (
        invalid_file
        and f"{invalid_file[0]} lacks the needed column(s): {', '.join(invalid_file[1])}"
    )


def _parse_clean_rows(source: str, batch: CsvBatch) -> DataFrame:
    return SOURCES[source].parse(batch.lines.filter("not is_malformed"), "file_path")


def _publish(source: str, batch: CsvBatch, out_dir: str) -> None:
    """Write the clean rows and quarantine the malformed lines.

    Lines with the same ID may differ, so only exact duplicates are removed.
    """
    clean_df = _parse_clean_rows(source, batch).drop("file_path").distinct()
    run_concurrently(
        clean_df.sparkSession,
        lambda: SOURCES[source].output.write(clean_df, out_dir),
        lambda: quarantine_output(source).write(
            batch.lines.filter("is_malformed"), out_dir
        ),
    )


def _line_counts(source: str, batch: CsvBatch) -> DataFrame:
    counts = batch.lines.groupBy("file_path").agg(
        (count("*") - 1).alias("data_lines"),
        count_if("is_empty").alias("empty_lines"),
        count_if("is_malformed").alias("malformed_lines"),
    )
    clean_counts = _parse_clean_rows(source, batch).groupBy("file_path").count()
    filtered_count = expr("data_lines - empty_lines - malformed_lines") - zero_if_null(
        "count"
    )
    has_required_cols = size("missing_columns") == 0
    return (
        counts.join(clean_counts, "file_path", "left")
        .join(batch.files, "file_path")
        .withColumns(
            {"filtered_lines": filtered_count, "clean_lines": zero_if_null("count")}
        )
        .withColumns(
            {name: when(has_required_cols, col(name)) for name in _LINE_COUNT_COLUMNS}
        )
        .withColumn("missing_columns", array_join("missing_columns", ","))
    )

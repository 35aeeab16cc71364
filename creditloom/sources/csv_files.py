"""Read incoming CSV files, plain or compressed, tolerating common export defects.

Each file in a batch may have a different column layout. Headers are therefore read as data and
joined to the lines, so the number of Spark jobs does not grow with the number of files or layouts.
"""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    arrays_overlap,
    broadcast,
    col,
    count,
    from_csv,
    get,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    transform,
    trim,
    when,
)

from creditloom.functions.text import parse_number
from creditloom.operators.joins import MAX_BROADCAST_ROWS
from creditloom.operators.ranking import first_per_key
from creditloom.sources.schemas import Schema, to_ddl
from creditloom.sources.scratch import materialize


class CsvBatch(NamedTuple):
    """A parsed batch: each ``file_path`` with its sorted ``missing_columns``, and all input lines.

    Each line has ``file_path``, ``line_text``, ``is_malformed`` (more fields than its header) and
    the typed fields. Empty fields, missing trailing fields and unparseable numbers are null. Header
    and footer lines are included; their numeric fields are null, so cleaning drops them.
    """

    files: DataFrame
    lines: DataFrame


def read_csv_batch(
    spark: SparkSession,
    path: str,
    schema: Schema,
    required_columns: Collection[str],
    require_header: bool = True,
) -> CsvBatch:
    """Read CSV files, resolving ``required_columns`` by name from each file's header.

    Duplicate header names resolve to their first occurrence. If ``require_header`` is false, a file
    whose first line contains no ``schema`` column name is read positionally in ``schema`` order.
    """
    raw_df = spark.read.text(path, recursiveFileLookup=True).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        col("value").alias("line_text"),
    )
    numbered = raw_df.filter("file_block_start = 0").withColumn(
        "no", monotonically_increasing_id()
    )
    headers = materialize(first_per_key(numbered, ["file_path"], ["no"]))
    n_files, max_fields = headers.agg(count("*"), F.max(_field_count())).first()
    fields = _parse_fields(max(max_fields or 0, len(schema)))

    header_names = F.slice(fields, 1, _field_count())
    if not require_header:
        schema_names = lit(list(schema))
        header_names = when(
            arrays_overlap(header_names, schema_names), header_names
        ).otherwise(schema_names)
    layouts = headers.select("file_path", header_names.alias("names")).select(
        "file_path",
        sort_array(array_except(lit(list(required_columns)), "names")).alias(
            "missing_columns"
        ),
        size("names").alias("width"),
        array(
            *(array_position("names", name).cast("int") for name in required_columns)
        ).alias("places"),
    )

    layout_lookup = broadcast(layouts) if n_files <= MAX_BROADCAST_ROWS else layouts
    joined_df = raw_df.join(layout_lookup, "file_path")
    values = {
        name: get("fields", col("places")[i] - 1)
        for i, name in enumerate(required_columns)
    }
    lines = joined_df.withColumn("fields", fields).select(
        "file_path",
        "line_text",
        (_field_count() > col("width")).alias("is_malformed"),
        *(
            _cast_field(value, schema[name]).alias(name)
            for name, value in values.items()
        ),
    )
    return CsvBatch(layouts.select("file_path", "missing_columns"), lines)


def _field_count() -> Column:
    return regexp_count(regexp_replace("line_text", '"[^"]*"', ""), lit(",")) + 1


def _parse_fields(n_fields: int) -> Column:
    """Parse ``line_text`` into an array of ``n_fields`` strings."""
    names = [f"field{i}" for i in range(n_fields)]
    record = from_csv(
        "line_text", to_ddl(dict.fromkeys(names, "string")), {"escape": '"'}
    )
    return transform(array(record), lambda row: array(*(row[name] for name in names)))[
        0
    ]


def _cast_field(raw_value: Column, data_type: str) -> Column:
    if data_type == "string":
        return nullif(raw_value, lit(""))
    if data_type == "double":
        return parse_number(trim(raw_value))
    return raw_value.try_cast(data_type)

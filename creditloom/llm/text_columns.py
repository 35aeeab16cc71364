"""Word and line operations implemented as built-in Spark column expressions."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrays_zip,
    greatest,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark would otherwise re-evaluate it for every element processed by a lambda in ``body``.
    """
    return transform(array(value), lambda x: body(x))[0]


def words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def word_count(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def word_ngrams(tokens: Column, n: int) -> Column:
    """Return all n-grams of ``tokens`` as structs with the fields ``w0``, ``w1`` and so on."""
    ngram_count = greatest(size(tokens) - (n - 1), lit(0))
    return arrays_zip(
        *(F.slice(tokens, i + 1, ngram_count).alias(f"w{i}") for i in range(n))
    )


def lines(text: Column) -> Column:
    return split(text, "\n")


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at the zero-based ``line_numbers``, leaving the text unchanged if none."""

    def filter_and_join(all_lines: Column) -> Column:
        retained = array_except(sequence(lit(0), size(all_lines) - 1), line_numbers)
        return array_join(transform(retained, lambda i: all_lines[i]), "\n")

    return when(size(line_numbers) > 0, let(lines(text), filter_and_join)).otherwise(
        text
    )

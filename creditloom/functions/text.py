"""Parse numbers and dates from manually entered text, and format currency for display.

Unparseable text returns null; none of these expressions raises on an invalid value.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    make_date,
    regexp_substr,
    replace,
    substring,
    trim,
    try_element_at,
    upper,
    when,
)

from creditloom.functions.numbers import ColumnOrName, as_column, finite_or_null

# Spark's cast alone would also accept "NaN", "5d" and hexadecimal floats.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
MONTH_YEAR_PATTERN = r"\A[A-Za-z]{3}-[0-9]{4}\z"

MONTH_NAMES = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)


def position_in(value: ColumnOrName, choices: tuple[str, ...]) -> Column:
    """Return the 1-based index of the value in ``choices``, or null if it is not found."""
    map_entries = ", ".join(
        f"'{choice}', {index}" for index, choice in enumerate(choices, 1)
    )
    return try_element_at(expr(f"map({map_entries})"), value)


def parse_number(text: ColumnOrName, pattern: str = DECIMAL_PATTERN) -> Column:
    """Parse text as a double. Out-of-range values overflow to infinity."""
    text = as_column(text)
    return when(text.rlike(pattern), text.try_cast("double"))


def parse_percent(text: ColumnOrName) -> Column:
    """Parse a percentage, e.g. ``' 13.5%'`` as 13.5."""
    return finite_or_null(parse_number(trim(replace(text, lit("%")))))


def parse_month(text: ColumnOrName) -> Column:
    """Parse text such as ``'Dec-2015'`` (case-insensitive) as the first day of that month."""
    month = position_in(upper(substring(text, 1, 3)), MONTH_NAMES)
    year = substring(text, 5, 4).try_cast("int")
    return when(
        as_column(text).rlike(MONTH_YEAR_PATTERN), make_date(year, month, lit(1))
    )


def first_integer(text: ColumnOrName) -> Column:
    """Extract the first integer, e.g. 36 from ``' 36 months'``."""
    return regexp_substr(text, lit("[0-9]+")).try_cast("int")


def currency_text(amount: ColumnOrName) -> Column:
    """Format a decimal amount compactly: ``$-1.25M``, ``$48.0K``, ``$730``, or ``N/A`` for null."""
    amount = as_column(amount)

    def format_scaled(divisor: int, decimals: int, suffix: str) -> Column:
        scaled = F.round(amount * lit(Decimal(1) / divisor), decimals)
        return concat(lit("$"), scaled.cast("string"), lit(suffix))

    return (
        when(amount.isNull(), "N/A")
        .when(F.abs(amount) >= 1_000_000, format_scaled(1_000_000, 2, "M"))
        .when(F.abs(amount) >= 1_000, format_scaled(1_000, 1, "K"))
        .otherwise(format_scaled(1, 0, ""))
    )

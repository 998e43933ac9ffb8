"""Missing-value helpers and string casts that return null instead of failing under ANSI mode."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_extract, when

from vitalsieve.rules import MISSING_VALUE_TOKENS

# Spark's casts also accept "1d", "0x1p3", "Infinity" or a bare year, so validate the format first.
_NUMBER_PATTERN = r"^ *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_TIME_PATTERN = (
    r"(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?(?:Z|[+-]\d\d:?\d\d)?"
)
_DATE_PATTERN = rf"^ *+((?!0000)\d{{4}}-\d\d-\d\d)(?:[ T]{_TIME_PATTERN})? *+\z"


def finite_or_null(number: Column) -> Column:
    """Return the number, or null if it is NaN or infinite (Spark sorts NaN above infinity)."""
    return when(F.abs(number) < float("inf"), number)


def present_text(text: Column, missing: Sequence[str] = MISSING_VALUE_TOKENS) -> Column:
    """Return the text unchanged, or null if it is a missing-value token."""
    return when(~text.isin(*missing), text) if missing else text


def parse_number(text: Column) -> Column:
    """Parse ASCII decimal or scientific notation as a finite double, or return null."""
    return when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def parse_int(text: Column) -> Column:
    """Parse numeric text as a 32-bit integer, truncating any fraction, or return null."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double").try_cast("int"))


def parse_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, ignoring a trailing time of day, or return null."""
    return regexp_extract(text, _DATE_PATTERN, 1).try_cast("date")


PARSERS = {
    "double": parse_number,
    "int": parse_int,
    "date": parse_date,
    "string": present_text,
}


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row, treating null as false."""
    return reduce(
        operator.add, (when(condition, 1).otherwise(0) for condition in conditions)
    )


def all_not_null(values: Iterable[Column]) -> Column:
    """Return whether all values are non-null."""
    return reduce(operator.and_, (value.isNotNull() for value in values), lit(True))

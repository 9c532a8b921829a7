"""Column expressions shared by the corpus operators. All of them run inside the JVM."""

import string
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    element_at,
    inline,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_count,
    sequence,
    size,
    transform,
    translate,
    when,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Appending to an array copies it, so long arrays are built in chunks of this many elements.
_CHUNK_SIZE = 256


def text_or_empty() -> Column:
    """Return the ``text`` column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit(""))


def word_count(text: Column) -> Column:
    """Return the word count as a bigint."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("bigint")


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a prefix scan of an int array from 0: element i aggregates the first i values."""

    def append_value(acc: Column, value: Column) -> Column:
        return concat(acc, F.array(combine(element_at(acc, -1), value)))

    def scan(array: Column) -> Column:
        def append_chunk(acc: Column, start: Column) -> Column:
            carry = F.slice(acc, -1, 1)
            chunk = aggregate(
                F.slice(array, start + 1, _CHUNK_SIZE), carry, append_value
            )
            return concat(acc, F.slice(chunk, 2, _CHUNK_SIZE))

        chunk_starts = sequence(lit(0), size(array), lit(_CHUNK_SIZE))
        return aggregate(chunk_starts, F.array(lit(0)), append_chunk)

    return let(values, scan)


def with_fields(df: DataFrame, struct: Column, field_names: Iterable[str]) -> DataFrame:
    """Expand ``struct`` into columns, replacing any existing columns with its ``field_names``.

    The struct is evaluated once per row, however many downstream filters and projections use it.
    """
    return df.drop(*field_names).select("*", inline(F.array(struct)))

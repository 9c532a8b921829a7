"""Expressions over the 64 pixel columns of a row.

They are built as SQL strings, which takes one JVM call instead of several per column.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, size

from glyphtide.schemas import NUM_CLASSES, MESSAGE_SCHEMA, PIXEL_COLUMNS

# The two halves of a 128-bit hash. Grouping by them shuffles 16 bytes instead of over 500, and
# even with 10^12 distinct values, the probability of any collision is about 10^-15.
FINGERPRINT_COLUMNS = ["hash_high", "hash_low"]

_MEASURE_COLUMNS = (*PIXEL_COLUMNS, "produce_timestamp", "latency_ms")


def _join_balanced(terms: Sequence[str], operator: str) -> str:
    """Join SQL terms as a balanced tree, which keeps Catalyst's recursion shallow."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return f"({_join_balanced(terms[:middle], operator)} {operator} {_join_balanced(terms[middle:], operator)})"


def all_finite(columns: Sequence[str]) -> Column:
    """Check that none of the columns is null, NaN or infinite. Never returns null.

    ``x * 0`` is zero only for finite ``x``, so a single branch-free sum checks every column.
    """
    return expr(f"{_join_balanced([f'{name} * 0' for name in columns], '+')} <=> 0")


def has_image() -> Column:
    """Check that a row has 64 finite pixels."""
    return all_finite(PIXEL_COLUMNS)


def has_digit_label() -> Column:
    """Check that a row's label is a digit. Never returns null."""
    return col("label").isNotNull() & col("label").between(0, NUM_CLASSES - 1)


def is_usable() -> Column:
    """Check that a row is valid for training: a digit label and no null, NaN or infinite values."""
    return has_digit_label() & all_finite(_MEASURE_COLUMNS)


def is_complete() -> Column:
    """Check that a row has no null or NaN. Infinities and out-of-range labels are allowed."""
    abs_sum = _join_balanced(
        [f"abs({name})" for name in (*_MEASURE_COLUMNS, "double(label)")], "+"
    )
    return expr(f"({abs_sum} <= double('Infinity')) <=> true")


def is_unparsed() -> Column:
    """Check whether all message fields are null, as happens when parsing fails."""
    return expr(f"coalesce({', '.join(MESSAGE_SCHEMA)}) IS NULL")


def finite_pixel_sum() -> Column:
    """Return the sum of a row's finite pixels, or 0 if there are none."""
    return expr(
        _join_balanced(
            [f"nvl(nanvl({name} * 0 + {name}, 0), 0)" for name in PIXEL_COLUMNS], "+"
        )
    )


def pack_pixels(element_type: str | None = None) -> Column:
    """Pack the pixel columns into a row-major array, casting to ``element_type`` if given."""
    elements = (
        [f"{element_type}({name})" for name in PIXEL_COLUMNS]
        if element_type
        else PIXEL_COLUMNS
    )
    return expr(f"array({', '.join(elements)})")


def is_image_array(array_col: str) -> Column:
    """Check that an array column contains exactly 64 finite pixels."""
    non_finite = "array(double('NaN'), double('Infinity'), double('-Infinity'))"
    # arrays_overlap returns null instead of false when the array has a null element.
    all_are_finite = expr(f"arrays_overlap({array_col}, {non_finite}) <=> false")
    return (size(array_col) == len(PIXEL_COLUMNS)) & all_are_finite


def unpack_pixels(array_col: str) -> list[str]:
    """Return SQL projections that unpack an array column into the pixel columns."""
    return [
        f"get({array_col}, {index}) AS {name}"
        for index, name in enumerate(PIXEL_COLUMNS)
    ]


def image_fingerprint(array_col: str | None = None) -> list[Column]:
    """Hash 64 finite pixels, from ``array_col`` or the pixel columns, into ``FINGERPRINT_COLUMNS``."""
    values = array_col or ", ".join(PIXEL_COLUMNS)
    return [
        expr(f"xxhash64('{hash_col}', {values})").alias(hash_col)
        for hash_col in FINGERPRINT_COLUMNS
    ]


def message_fingerprint() -> list[Column]:
    """Hash all message fields into ``FINGERPRINT_COLUMNS``. Null equals null and NaN equals NaN.

    Spark's hash functions skip nulls. Each hash column replaces them with a different sentinel, so
    no real value can collide with null in both.
    """
    hash_exprs = []
    for null_sentinel, hash_col in enumerate(FINGERPRINT_COLUMNS, start=-99):
        values = ", ".join(
            f"coalesce({name}, {null_sentinel})" for name in MESSAGE_SCHEMA
        )
        hash_exprs.append(expr(f"xxhash64('{hash_col}', {values})").alias(hash_col))
    return hash_exprs

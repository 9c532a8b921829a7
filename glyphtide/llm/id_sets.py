"""Filter documents by a set of ids, avoiding a shuffle of their text where possible.

The set is packed into a sparse bitmap, with one row per non-empty range of 64 consecutive ids. With
sequential ids, the bitmap for any subset of 32 million documents is small enough to broadcast.
Larger bitmaps fall back to a shuffle join; a bitmap never has more rows than the set has ids.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, call_function, lit, shiftright

from glyphtide.sources.scratch import broadcast_if_small


def with_ids(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Semi-join ``rows`` with ``ids`` on the bigint ``column``. Nulls never match."""
    return _join_bitmap(rows, ids, column, "semi")


def without_ids(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Anti-join ``rows`` with ``ids``, returning the rows that ``with_ids`` filters out."""
    return _join_bitmap(rows, ids, column, "anti")


def _join_bitmap(rows: DataFrame, ids: DataFrame, column: str, how: str) -> DataFrame:
    word_index, bit_mask = _bitmap_position(ids[column])
    words_df = ids.groupBy(word_index.alias("word_no")).agg(
        bit_or(bit_mask).alias("bits")
    )
    bitmap_df = broadcast_if_small(words_df)

    word_index, bit_mask = _bitmap_position(rows[column])
    is_member = (bitmap_df["word_no"] == word_index) & (
        bitmap_df["bits"].bitwiseAND(bit_mask) != 0
    )
    return rows.join(bitmap_df, is_member, how)


def _bitmap_position(id_col: Column) -> tuple[Column, Column]:
    """Return an id's word index in the bitmap and its bit mask within that word."""
    bigint_id = id_col.cast("bigint")
    bit_offset = bigint_id.bitwiseAND(63).cast("int")
    return shiftright(bigint_id, 6), call_function(
        "shiftleft", lit(1).cast("bigint"), bit_offset
    )

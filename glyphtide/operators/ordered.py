"""Running totals, row numbers and lags over sequences too large for a single task.

A plain window sends a whole group, or the whole table if there is no key, to a single task.
``with_running_aggregates`` instead splits each group into contiguous blocks and runs three steps:

1. Aggregate each block into one summary row.
2. Use a window over the summaries to compute each block's carry: the aggregate of earlier blocks.
3. Prepend the carry row to its block and compute the results with a window within the block.

Only step 2 moves a whole group into one partition, and it processes one row per block.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    desc,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)

from glyphtide.functions.draws import draw
from glyphtide.functions.numeric import ColumnOrName, as_column
from glyphtide.sources.scratch import materialize

# A range block holds at most 2**RANGE_BLOCK_BITS rows.
RANGE_BLOCK_BITS = 16

_BLOCK = "_block"
_IS_CARRY = "_is_carry"
_DRAW = "_draw"
_BITS_PER_PASS = 12


@dataclass(frozen=True)
class RunningAggregate:
    """An associative ``aggregate`` applied cumulatively to ``value``. Nulls are ignored."""

    value: ColumnOrName
    aggregate: Callable[[Column], Column]
    includes_row: bool = True

    def summarise(self, value: Column, order: Column) -> Column:
        """Aggregate a whole block without assuming that its rows are sorted."""
        return self.aggregate(value)


class _LastNonNull(RunningAggregate):
    def summarise(self, value: Column, order: Column) -> Column:
        return max_by(value, when(value.isNotNull(), order))


def total(value: ColumnOrName) -> RunningAggregate:
    """Return the running sum, including the current row."""
    return RunningAggregate(value, F.sum)


def row_number() -> RunningAggregate:
    """Return the 1-based row number within the group, as a bigint."""
    return total(lit(1))


def preceding_max(value: ColumnOrName) -> RunningAggregate:
    """Return the running maximum, excluding the current row."""
    return RunningAggregate(value, F.max, includes_row=False)


def previous(value: ColumnOrName) -> RunningAggregate:
    """Return the last non-null value before the current row."""
    return _LastNonNull(
        value, lambda column: last(column, ignorenulls=True), includes_row=False
    )


def with_running_aggregates(
    df: DataFrame,
    columns: Mapping[str, RunningAggregate],
    *,
    order: Sequence[str],
    keys: Sequence[str] = (),
    block: ColumnOrName | None = None,
) -> DataFrame:
    """Add running aggregate ``columns``, partitioned by ``keys`` and sorted by ascending ``order``.

    ``block`` must be non-decreasing in ``order`` within each group. Derive it from the sort key
    when that bounds the block size, for example by truncating minutes to days. Otherwise omit it,
    and ``with_range_blocks`` assigns the blocks at the cost of an extra shuffle.
    """
    if block is None:
        blocked = with_range_blocks(df, *keys, *order)
        return with_running_aggregates(
            blocked, columns, order=order, keys=keys, block="block"
        ).drop("block")

    values = {name: as_column(agg.value) for name, agg in columns.items()}
    inputs = df.withColumns({_BLOCK: as_column(block), **values})
    sort_key = col(order[0]) if len(order) == 1 else struct(*order)

    # Keep every column in the summaries. Both branches that read ``df`` then need the same columns,
    # which lets Spark reuse the upstream shuffle instead of scanning the source twice.
    summaries = inputs.groupBy(*keys, _BLOCK).agg(
        *[
            agg.summarise(col(name), sort_key).alias(name)
            for name, agg in columns.items()
        ],
        *[
            any_value(name).alias(name)
            for name in df.columns
            if name not in {*keys, *columns}
        ],
    )
    carry_window = (
        Window.partitionBy(*keys)
        .orderBy(_BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_columns = {
        name: agg.aggregate(col(name)).over(carry_window)
        for name, agg in columns.items()
    }
    has_predecessor = count("*").over(carry_window) > 0
    carry_rows = summaries.withColumns(
        {**carry_columns, _IS_CARRY: has_predecessor}
    ).filter(_IS_CARRY)

    block_window = Window.partitionBy(*keys, _BLOCK).orderBy(desc(_IS_CARRY), *order)
    result_columns = {
        name: agg.aggregate(col(name)).over(
            block_window.rowsBetween(
                Window.unboundedPreceding, 0 if agg.includes_row else -1
            )
        )
        for name, agg in columns.items()
    }
    return (
        inputs.withColumn(_IS_CARRY, lit(False))
        .unionByName(carry_rows)
        .withColumns(result_columns)
        .filter(~col(_IS_CARRY))
        .drop(_BLOCK, _IS_CARRY)
    )


def with_range_blocks(df: DataFrame, *sort_columns: str) -> DataFrame:
    """Add a ``block`` column that splits the sorted rows into blocks of bounded size.

    A skewed group is spread across many blocks. Range partitioning samples its boundaries, so the
    result is checkpointed to keep them stable.
    """
    block = shiftright(monotonically_increasing_id(), RANGE_BLOCK_BITS)
    sorted_df = df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
    return materialize(sorted_df.withColumn("block", block))


def with_random_slots(
    df: DataFrame, id_column: str, row_count: int, seed: int
) -> DataFrame:
    """Add ``slot``, a 0-based row index in a pseudorandom order derived from the row ids.

    ``row_count`` may be approximate. The random keys are uniform, so their leading bits give about
    sqrt(``row_count``) evenly sized blocks.
    """
    numbered = with_running_aggregates(
        df.withColumn(_DRAW, draw("slot", seed, id_column)),
        {"slot": row_number()},
        order=[_DRAW, id_column],
        block=shiftright(_DRAW, 64 - max(1, row_count.bit_length() // 2)),
    )
    return numbered.withColumn("slot", col("slot") - 1).drop(_DRAW)


def select_by_rank(
    df: DataFrame, column: str, rank_fn: Callable[[int], int]
) -> int | None:
    """Return the bigint at 0-based ascending rank ``rank_fn(row count)``, or None if there is none.

    Uses radix selection: each pass counts the remaining values into a few thousand bins by their
    next bits and keeps the bin containing the rank. Uniform values take two passes for millions of
    rows and four for trillions; the worst case is six.
    """
    rank = None
    for shift in (*range(64 - _BITS_PER_PASS, 0, -_BITS_PER_PASS), 0):
        histogram = df.groupBy(shiftright(column, shift))
        bins = sorted(histogram.agg(F.min(column), F.max(column), count("*")).collect())
        if rank is None:
            rank = rank_fn(sum(size for *_, size in bins))
        for _, bin_min, bin_max, size in bins:
            if rank < size:
                break
            rank -= size
        else:
            return None
        if rank == 0 or bin_min == bin_max:
            break
        df = df.filter(col(column).between(bin_min, bin_max))
    return bin_min

"""Split the ingest timeline into ranges that each contain enough new rows for training.

Row counts accumulate across micro-batches. When the count reaches the threshold, a trigger fires
and the count resets to 0, so every trigger depends on all earlier ones. However, the only state
carried into a block of micro-batches is a pending count below the threshold. Blocks are therefore
summarised in parallel for every possible initial count. A sequential pass over the summaries, one
per block, resolves the actual initial counts, and the blocks then emit their triggers in parallel.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_micros, unix_micros, when

from glyphtide.operators import ordered
from glyphtide.operators.incremental import MIN_NEW_SAMPLES

_BLOCK_SUMMARY_SCHEMA = (
    "block long, pending array<long>, fired array<long>, last_fired array<long>"
)
_BLOCK_START_SCHEMA = "block long, trigger_no long, resume_from long, pending long"
_RANGE_SCHEMA = "trigger_no long, resume_from long, last_timestamp long, new_samples long, fired boolean"

# Sentinel block ID for the latest ingest timestamp. It sorts after all other blocks.
_OPEN_BLOCK = 2**63 - 1


class TriggerProgress(NamedTuple):
    """The next trigger's number, range start (epoch microseconds) and pending row count."""

    trigger_no: int = 1
    resume_from: int = 0
    pending: int = 0


def compute_training_ranges(
    batch_sizes: DataFrame,
    start: TriggerProgress = TriggerProgress(),
    threshold: int = MIN_NEW_SAMPLES,
) -> DataFrame:
    """Compute training ranges from the ``row_count`` per ``ingest_timestamp`` in ``batch_sizes``.

    The latest ingest timestamp never fires a trigger, because more rows may still arrive with it.
    It ends the only range with ``fired`` set to false, which contains all pending rows.
    """
    sizes_by_time = batch_sizes.select(
        unix_micros("ingest_timestamp").alias("at"), "row_count"
    )
    batches = ordered.with_range_blocks(sizes_by_time, "at")
    (latest_time,) = batches.agg(F.max("at")).first()
    block = when(col("at") == latest_time, _OPEN_BLOCK).otherwise(col("block"))

    def group_by_block() -> GroupedData:
        return (
            batches.select(block, "at", "row_count")
            .toDF("block", "at", "size")
            .groupBy("block")
        )

    summaries = group_by_block().applyInPandas(
        lambda pdf: _summarise_block(pdf, threshold), _BLOCK_SUMMARY_SCHEMA
    )
    # Each summary covers tens of thousands of micro-batches, so a single task can scan them all.
    sorted_summaries = summaries.repartition(1).sortWithinPartitions("block")
    block_starts = sorted_summaries.mapInPandas(
        lambda pdfs: _propagate_progress(pdfs, start), _BLOCK_START_SCHEMA
    )
    ranges = (
        group_by_block()
        .cogroup(block_starts.groupBy("block"))
        .applyInPandas(
            lambda pdf, block_start: _list_ranges(pdf, block_start, threshold),
            _RANGE_SCHEMA,
        )
    )
    return ranges.withColumns(
        {name: timestamp_micros(name) for name in ("resume_from", "last_timestamp")}
    )


def _get_times_and_running_totals(
    batches: pd.DataFrame,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's sorted ingest times and the cumulative row count at each."""
    sorted_batches = batches.sort_values("at")
    return sorted_batches["at"].to_numpy(), sorted_batches["size"].cumsum().to_numpy()


def _iter_trigger_indices(
    totals: np.ndarray, pending: np.ndarray, threshold: int
) -> Iterator[np.ndarray]:
    """Yield the next trigger's batch index per initial count, or ``len(totals)`` if none is left."""
    next_indices = np.append(np.searchsorted(totals, totals + threshold), len(totals))
    indices = np.searchsorted(totals, threshold - pending)
    while (indices < len(totals)).any():
        yield indices
        indices = next_indices[indices]


def _summarise_block(batches: pd.DataFrame, threshold: int) -> pd.DataFrame:
    """Compute a block's leftover rows, trigger count and last trigger time per initial count."""
    times, totals = _get_times_and_running_totals(batches)
    initial_counts = np.arange(threshold)
    pending = initial_counts + totals[-1]
    trigger_counts = np.zeros_like(initial_counts)
    last_trigger_times = np.zeros_like(initial_counts)
    for indices in _iter_trigger_indices(totals, initial_counts, threshold):
        fired_mask = indices < len(totals)
        trigger_counts += fired_mask
        last_trigger_times[fired_mask] = times[indices[fired_mask]]
        pending[fired_mask] = totals[-1] - totals[indices[fired_mask]]
    summary = {
        "pending": [pending],
        "fired": [trigger_counts],
        "last_fired": [last_trigger_times],
    }
    return pd.DataFrame({"block": batches["block"].iloc[0], **summary})


def _propagate_progress(
    pdfs: Iterator[pd.DataFrame], progress: TriggerProgress
) -> Iterator[pd.DataFrame]:
    """Yield the progress at the start of each block, given block summaries in time order."""
    for summaries in pdfs:
        block_starts = []
        for summary in summaries.itertuples():
            block_starts.append((summary.block, *progress))
            trigger_count = summary.fired[progress.pending]
            progress = TriggerProgress(
                progress.trigger_no + trigger_count,
                (
                    summary.last_fired[progress.pending]
                    if trigger_count
                    else progress.resume_from
                ),
                summary.pending[progress.pending],
            )
        yield pd.DataFrame(block_starts, columns=["block", *TriggerProgress._fields])


def _list_ranges(
    batches: pd.DataFrame, block_start: pd.DataFrame, threshold: int
) -> pd.DataFrame:
    """Return the ranges that end in a block, given the progress at its start."""
    block, trigger_no, resume_from, pending = block_start.iloc[0]
    times, totals = _get_times_and_running_totals(batches)
    is_open = block == _OPEN_BLOCK
    indices = (
        [0]
        if is_open
        else list(_iter_trigger_indices(totals, np.array(pending), threshold))
    )
    end_indices = np.array(indices, dtype=np.int64)
    return pd.DataFrame(
        {
            "trigger_no": trigger_no + np.arange(len(end_indices)),
            "resume_from": np.append(resume_from, times[end_indices])[:-1],
            "last_timestamp": times[end_indices],
            "new_samples": np.diff(totals[end_indices], prepend=-pending),
            "fired": not is_open,
        }
    )

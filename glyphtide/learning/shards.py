"""Serialize examples once into size-bounded shards for reuse across training passes.

Each shard is a single Arrow block, which avoids per-row conversion. A pass returns only aggregates
to the driver, never rows. Hash-partitioned shards are kept in shared storage while in use, so they
survive executor loss and a pass can read only the partitions it needs.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, pmod

from glyphtide.functions.draws import DEFAULT_SEED, draw
from glyphtide.functions.pixels import pack_pixels
from glyphtide.learning.examples import (
    EXAMPLES_SCHEMA,
    IMAGE_SCHEMA,
    encode_images,
    decode_pixels,
)
from glyphtide.session import default_settings
from glyphtide.sources import files
from glyphtide.sources.parquet import from_tuples, get_writer_options
from glyphtide.sources.scratch import cached, get_checkpoint_dir

# Upper bound on the average rows per shard, regardless of table or cluster size. This determines
# how many local steps a worker takes: up to 256 between rounds of model averaging.
SHARD_ROWS = 8_192
# Maximum shards per wave, the set of shards trained in parallel between rounds of model averaging.
WAVE_SHARDS = 16_384

# Maximum number of partial sums merged by a single task or the driver.
FAN_IN = 64

# About 40 MB of blocks.
_SHARDS_PER_TASK = 64
_PIECE_ROWS = 3_000

# Spark checks an Arrow batch's byte size after every row, which doubles the serialization cost.
# Examples are small enough to rely on the row limit alone.
_UNMEASURED_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}

_BLOCKS = "shard_no long, block binary"
_PARTIAL_SUMS = "shard_no long, sums array<binary>"


class Shard(NamedTuple):
    """One shard of examples. The ``trains`` column flags the training rows."""

    number: int
    rows: pa.RecordBatch

    def side(self, held_out: bool) -> np.ndarray:
        """Return the row indices of the test split if ``held_out``, else of the training split."""
        return np.flatnonzero(
            self.rows["trains"].to_numpy(zero_copy_only=False) != held_out
        )

    def take(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pixels and labels at the given row indices."""
        batch = self.rows.take(places)
        return decode_pixels(batch), batch["label"].to_numpy()

    def pieces(self, held_out: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Iterate over one split's pixels and labels in chunks that fit in the CPU cache."""
        indices = self.side(held_out)
        return map(self.take, np.array_split(indices, len(indices) // _PIECE_ROWS + 1))


ShardFunction = Callable[[Shard], np.ndarray]
_ShardResult = tuple[int, list[np.ndarray]]


@dataclass(frozen=True)
class Shards:
    """Serialized shards, read by at most ``tasks`` tasks in ``n_waves`` equally sized waves."""

    blocks: DataFrame
    tasks: int
    n_waves: int = 1

    def waves(self) -> list["Shards"]:
        """Split the shards by wave."""
        if self.n_waves == 1:
            return [self]
        tasks_per_wave = math.ceil(self.tasks / self.n_waves)
        return [
            Shards(self.blocks.filter(col("wave") == n), tasks_per_wave)
            for n in range(self.n_waves)
        ]

    def sum(self, *functions: ShardFunction) -> list[np.ndarray]:
        """Sum each function's output vector across all shards in a single pass.

        Partial sums are tree-aggregated in shard number order, so the result doesn't depend on
        task completion order. Return an empty list if there are no shards.
        """

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            results = [
                (shard.number, [function(shard) for function in functions])
                for batch in batches
                for shard in map(_unpack, batch["shard_no"], batch["block"])
            ]
            if results:
                yield from _partial_sums(results).to_batches()

        partials = self.blocks.mapInArrow(sum_partition, _PARTIAL_SUMS)
        n_partials = self.tasks
        while n_partials > FAN_IN:
            n_partials = math.ceil(n_partials / FAN_IN)
            group_key = pmod(draw("sum", n_partials, "shard_no"), lit(n_partials))
            partials = partials.groupBy(group_key).applyInArrow(
                _merge_partial_sums, _PARTIAL_SUMS
            )
        return _sum_results(_read_sums(partials.collect()))


def shard_count(row_count: int, shard_rows: int = SHARD_ROWS) -> int:
    """Return the number of shards needed for ``row_count`` rows."""
    return max(1, math.ceil(row_count / shard_rows))


def _assign_shard(count: Column) -> Column:
    """Assign each row a shard number from 0 to ``count`` - 1.

    Hashing the sample ID makes every shard a representative sample of the data and prevents skew
    from any one image, label or micro-batch.
    """
    return pmod(draw("shard", DEFAULT_SEED, "sample_id"), count)


@contextmanager
def dealt(
    examples: DataFrame,
    row_count: int,
    trains: Column,
    shard_rows: int = SHARD_ROWS,
    wave_shards: int = WAVE_SHARDS,
) -> Iterator[Shards]:
    """Hash-partition about ``row_count`` examples into shards, holding out non-``trains`` rows.

    ``examples`` is not read again once the ``with`` block has been entered.
    """
    n_shards = shard_count(row_count, shard_rows)
    n_waves = math.ceil(n_shards / wave_shards)
    sharded_examples = examples.withColumns(
        {"shard_no": _assign_shard(lit(n_shards)), "trains": trains}
    ).withColumns(
        {"place": col("shard_no"), "wave": expr(f"shard_no * {n_waves} DIV {n_shards}")}
    )
    with _stored(sharded_examples, n_shards) as blocks:
        yield Shards(blocks, n_shards, n_waves)


@contextmanager
def dealt_apart(
    examples: DataFrame, group: str, sizes: Mapping[int, int]
) -> Iterator[dict[int, Shards]]:
    """Shard each ``group`` of training examples, of known size, as its own wave in one shuffle."""
    shard_counts = {key: shard_count(size) for key, size in sizes.items()}
    layout = zip(
        shard_counts,
        accumulate(shard_counts.values(), initial=0),
        shard_counts.values(),
    )
    layout_schema = dict.fromkeys([group, "first_place", "shard_count"], "bigint")
    sharded_examples = (
        examples.join(from_tuples(examples.sparkSession, layout_schema, layout), group)
        .withColumns(
            {"shard_no": _assign_shard(col("shard_count")), "trains": lit(True)}
        )
        .withColumns(
            {"place": col("first_place") + col("shard_no"), "wave": col(group)}
        )
    )
    with _stored(sharded_examples, sum(shard_counts.values())) as blocks:
        yield {
            key: Shards(blocks.filter(col("wave") == key), n)
            for key, n in shard_counts.items()
        }


@contextmanager
def _stored(placed: DataFrame, count: int) -> Iterator[DataFrame]:
    """Serialize ``count`` shards, one block each, to temporary Parquet partitioned by wave."""
    spark = placed.sparkSession
    shards_per_task = min(
        _SHARDS_PER_TASK, math.ceil(count / spark.sparkContext.defaultParallelism)
    )
    partition_id = expr(f"int(place DIV {shards_per_task}) AS task")
    schema = f"{_BLOCKS}, wave long"
    blocks = (
        placed.select(partition_id, "wave", "shard_no", "trains", *EXAMPLES_SCHEMA)
        # Hash partitioning a few shards into as many partitions would leave some empty.
        .repartitionById(math.ceil(count / shards_per_task), "task")
        .groupBy("task", "wave", "shard_no")
        .applyInArrow(_pack_shard_group, schema)
    )
    with files.temporary_folder(spark, get_checkpoint_dir(spark), "shards") as temp_dir:
        with default_settings(spark, _UNMEASURED_BATCHES):
            writer = blocks.write.options(
                **get_writer_options(blocks), compression="none"
            )
            writer.partitionBy("wave").mode("append").parquet(temp_dir)
        yield spark.read.schema(schema).parquet(temp_dir)


@contextmanager
def in_place(rows: DataFrame) -> Iterator[Shards]:
    """Serialize valid rows as training shards within their input partitions, without a shuffle.

    These shards follow the file layout and aren't representative, so use them only for exact sums.
    """
    columns = [
        "sample_id",
        "label",
        lit(True).alias("trains"),
        pack_pixels().alias("pixels"),
    ]
    with cached(rows.select(*columns).mapInArrow(_pack_batches, _BLOCKS)) as blocks:
        yield Shards(blocks, rows.select().rdd.getNumPartitions())


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        table = pa.table(
            [*batch.columns, *encode_images(batch)],
            [*batch.column_names, *IMAGE_SCHEMA],
        )
        yield from _pack(batch["sample_id"][0].as_py(), table).to_batches()


def _pack_shard_group(rows: pa.Table) -> pa.Table:
    block = _pack(rows["shard_no"][0].as_py(), rows.sort_by("sample_id"))
    return block.append_column("wave", rows["wave"][:1])


def _pack(number: int, rows: pa.Table) -> pa.Table:
    payload = rows.select([*IMAGE_SCHEMA, "label", "trains"]).combine_chunks()
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, payload.schema) as writer:
        writer.write_table(payload)
    return pa.table({"shard_no": [number], "block": [sink.getvalue().to_pybytes()]})


def _unpack(number: pa.Int64Scalar, block: pa.BinaryScalar) -> Shard:
    return Shard(
        number.as_py(), pa.ipc.open_stream(block.as_buffer()).read_next_batch()
    )


def _sum_results(results: Iterable[_ShardResult]) -> list[np.ndarray]:
    """Sum the corresponding vectors across results, in shard number order."""
    sorted_vectors = [
        vectors for _, vectors in sorted(results, key=lambda result: result[0])
    ]
    return [
        np.sum(vectors, axis=0, dtype=np.float64) for vectors in zip(*sorted_vectors)
    ]


def _partial_sums(results: list[_ShardResult]) -> pa.Table:
    sums = [vector.tobytes() for vector in _sum_results(results)]
    return pa.table(
        {"shard_no": [min(shard_no for shard_no, _ in results)], "sums": [sums]}
    )


def _read_sums(rows: Iterable[tuple[int, list[bytes]]]) -> list[_ShardResult]:
    return [
        (shard_no, [np.frombuffer(vector) for vector in sums])
        for shard_no, sums in rows
    ]


def _merge_partial_sums(partials: pa.Table) -> pa.Table:
    return _partial_sums(_read_sums(zip(*partials.to_pydict().values())))

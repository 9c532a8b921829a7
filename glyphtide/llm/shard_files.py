"""Read-only structures that are split over files, and looking things up in them from tasks.

While the files are small enough for every machine and lie on a mounted file system, each
task maps them into memory and nothing is shuffled. Otherwise the questions travel to tasks that
each open only their own shards, and the answers travel back. Both ways give the same result.
"""

import io
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from glyphtide.llm.arrays import (
    Batches,
    as_lists,
    from_lists,
    groups,
    lists_by_key,
    batch_by_size,
    lengths_to_offsets,
    runs,
    stable_argsort,
)
from glyphtide.schemas import to_ddl
from glyphtide.sources.scratch import materialize

Arrays = dict[str, np.ndarray]
BlockFinalizer = Callable[[Arrays], pa.RecordBatch]

# Beyond this, a block's questions are spread so thinly over the shards that it pays to send them.
MAPPED_BYTES = 2 << 30

_LOOKUP_BATCH_SIZE = 1 << 19
_BLOCK_SCHEMA = "block binary"


def write_shard(folder: str, shard: int, arrays: Arrays) -> int:
    """Write flat arrays as one shard of an existing folder, and return its size in bytes.

    The file appears by a rename, so a task that dies or runs twice leaves no partial shard.
    """
    file_system, path = fs.FileSystem.from_uri(_shard_uri(folder, shard))
    unfinished = f"{path}.{uuid.uuid4().hex}"
    lists = {
        name: pa.LargeListArray.from_arrays([0, len(a)], a)
        for name, a in arrays.items()
    }
    content = pa.record_batch(lists)
    with (
        file_system.open_output_stream(unfinished) as sink,
        pa.ipc.new_file(sink, content.schema) as writer,
    ):
        writer.write_batch(content)
    if not file_system.get_file_info(path).is_file:
        file_system.move(unfinished, path)
    return content.nbytes


def _shard_uri(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard}.arrow"


@dataclass(frozen=True)
class Shards:
    """The shards in ``folder``. Only those that are ``filled`` have a file."""

    folder: str
    filled: np.ndarray
    n_bytes: int

    @classmethod
    def of(cls, folder: str, count: int, written: pa.Table) -> "Shards":
        """From the ``shard`` and ``n_bytes`` of each file."""
        filled = np.isin(np.arange(count), written["shard"].to_numpy())
        return cls(folder, filled, int(written["n_bytes"].to_numpy().sum()))

    @classmethod
    def from_description(cls, folder: str, description: dict) -> "Shards":
        """The shards that gave this ``description``, now in ``folder``."""
        return cls(
            folder, np.array(description["filled"], bool), description["n_bytes"]
        )

    def description(self) -> dict:
        """All but the folder, as plain values."""
        return {"filled": self.filled.tolist(), "n_bytes": self.n_bytes}

    @property
    def count(self) -> int:
        """The number of shards, empty ones included."""
        return len(self.filled)

    @property
    def is_mounted(self) -> bool:
        """Whether the files can be mapped into memory."""
        return urlparse(self.folder).scheme in ("", "file")

    def open(self, shard: int) -> Arrays | None:
        """The arrays of a shard, mapped where that is possible and read otherwise."""
        if not self.filled[shard]:
            return None
        file_system, path = fs.FileSystem.from_uri(_shard_uri(self.folder, shard))
        opened = pa.memory_map if self.is_mounted else file_system.open_input_file
        with opened(path) as source:
            content = pa.ipc.open_file(source).get_batch(0)
        return {name: content[name].values.to_numpy() for name in content.schema.names}


@dataclass(frozen=True)
class Lookup:
    """A step that stores answers in a block of arrays, under ``name``.

    ``ask`` gives the block's questions, as columns of ``question_width`` bigints, and their shards.
    ``answer`` gives ``width`` bigints for each question to one shard; an empty shard gives zeros.
    In a shuffle, these numbers have the SQL types ``question_type`` and ``answer_type``.
    """

    name: str
    shards: Shards
    ask: Callable[[Arrays], tuple[np.ndarray, np.ndarray]]
    answer: Callable[[Arrays, np.ndarray], np.ndarray]
    question_width: int
    width: int
    question_type: str = "bigint"
    answer_type: str = "bigint"

    def questions_by_shard(
        self, block: Arrays
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each shard with the places of its questions, and those questions."""
        questions, shards = self.ask(block)
        order = stable_argsort(shards)
        for shard, place in runs(shards[order]):
            yield shard, order[place], questions.take(order[place], axis=1)

    def answers(self, arrays: Arrays | None, questions: np.ndarray) -> np.ndarray:
        """What an opened shard answers."""
        if arrays is None:
            return np.zeros((self.width, questions.shape[1]), np.int64)
        return self.answer(arrays, questions)

    def completed(
        self, block: Arrays, replies: list[tuple[np.ndarray, np.ndarray]]
    ) -> Arrays:
        """The block with the answers to all its questions, given by their places."""
        answers = np.empty(
            (self.width, sum(len(places) for places, _ in replies)), np.int64
        )
        for places, reply in replies:
            answers[:, places] = reply
        return block | {self.name: answers}


def can_memory_map(lookups: Sequence[Lookup], mapped_bytes: int) -> bool:
    """Whether every task can map all shards of these lookups."""
    is_mounted = all(lookup.shards.is_mounted for lookup in lookups)
    return (
        is_mounted and sum(lookup.shards.n_bytes for lookup in lookups) <= mapped_bytes
    )


def map_with_lookups(
    rows: DataFrame,
    start: Callable[[Batches], Iterator[Arrays]],
    lookups: Sequence[Lookup],
    finish: BlockFinalizer,
    schema: str,
    mapped_bytes: int = MAPPED_BYTES,
) -> DataFrame:
    """Apply ``lookups`` in turn to the blocks that ``start`` makes of ``rows``.

    ``finish`` turns each block into rows of ``schema``, in the task that gets its last answers.
    The first lookups are mapped, for as long as their shards have at most ``mapped_bytes`` in all.
    """
    n_mapped = sum(
        can_memory_map(lookups[: last + 1], mapped_bytes)
        for last in range(len(lookups))
    )

    def look_up(batches: Batches) -> Iterator[Arrays]:
        mapped = [(lookup, cache(lookup.shards.open)) for lookup in lookups[:n_mapped]]
        for block in start(batches):
            for lookup, opened in mapped:
                replies = [
                    (places, lookup.answers(opened(shard), questions))
                    for shard, places, questions in lookup.questions_by_shard(block)
                ]
                block = lookup.completed(block, replies)
            yield block

    if n_mapped == len(lookups):
        return rows.mapInArrow(lambda batches: map(finish, look_up(batches)), schema)

    blocks = rows.mapInArrow(
        lambda batches: map(_serialize_block, look_up(batches)), _BLOCK_SCHEMA
    )
    for lookup in lookups[n_mapped:-1]:
        blocks = _lookup_by_shuffle(blocks, lookup, _serialize_block, _BLOCK_SCHEMA)
    return _lookup_by_shuffle(blocks, lookups[-1], finish, schema)


def _serialize_block(block: Arrays) -> pa.RecordBatch:
    content = io.BytesIO()
    np.savez(content, **block)
    return pa.record_batch(
        {"block": [zstandard.compress(content.getbuffer(), level=1)]}
    )


def _deserialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Arrays]:
    for batch in batches:
        for block in batch["block"]:
            yield dict(np.load(io.BytesIO(zstandard.decompress(block.as_py()))))


def _lookup_by_shuffle(
    blocks: DataFrame, lookup: Lookup, finish: BlockFinalizer, schema: str
) -> DataFrame:
    """Group the questions by shard, and cogroup their answers with the blocks.

    A row holds all that one block asks one shard. Answers keep that order, so no place travels.
    """
    numbered = materialize(blocks.withColumn("block_no", monotonically_increasing_id()))
    labels = {"block_no": "bigint", "shard": "int"}
    question_type = f"array<{lookup.question_type}>"
    answer_type = f"array<{lookup.answer_type}>"
    asked = labels | {
        f"question_{n}": question_type for n in range(lookup.question_width)
    }
    answered = labels | {f"answer_{n}": answer_type for n in range(lookup.width)}

    def ask(batches: Batches) -> Batches:
        for batch in batches:
            for number, block in zip(
                batch["block_no"].to_pylist(), _deserialize_blocks([batch]), strict=True
            ):
                questions, shards = lookup.ask(block)
                columns = lists_by_key(shards, questions, lookup.question_type)
                yield pa.record_batch(
                    [np.full(len(columns[0]), number), *columns], list(asked)
                )

    def n_questions(batch: pa.RecordBatch) -> int:
        return len(batch["question_0"].flatten())

    def answer(batches: Batches) -> Batches:
        for shard, parts in groups(batches, "shard"):
            arrays = lookup.shards.open(shard)
            for lot in map(
                pa.Table.from_batches,
                batch_by_size(parts, n_questions, _LOOKUP_BATCH_SIZE),
            ):
                found = lookup.answers(
                    arrays, from_lists(lot.drop_columns(list(labels)))
                )
                offsets = lengths_to_offsets(
                    pc.list_value_length(lot["question_0"]).to_numpy()
                )
                lists = as_lists(found, offsets, lookup.answer_type)
                columns = [*lot.columns[: len(labels)], *lists]
                yield from pa.table(
                    columns, list(answered)
                ).combine_chunks().to_batches()

    def complete(stored: pa.Table, answers: pa.Table) -> pa.Table:
        (block,) = _deserialize_blocks(stored.to_batches())
        _, shards = lookup.ask(block)
        found = from_lists(answers.sort_by("shard").drop_columns(list(labels)))
        block = lookup.completed(block, [(stable_argsort(shards), found)])
        return pa.Table.from_batches([finish(block)])

    questions = numbered.mapInArrow(ask, to_ddl(asked))
    # Rebalancing splits a shard that is asked very often over several tasks.
    by_shard = questions.hint("rebalance", "shard").sortWithinPartitions("shard")
    answers = by_shard.mapInArrow(answer, to_ddl(answered))
    by_block = numbered.groupBy("block_no").cogroup(answers.groupBy("block_no"))
    return by_block.applyInArrow(complete, schema)

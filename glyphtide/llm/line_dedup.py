"""Deduplicate lines across documents to remove boilerplate such as menus, footers and notices.

Only hashes and line numbers are compared; text is read once to hash its lines and once to rewrite
it. Uses only DataFrame operations.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    isnull,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from glyphtide.llm.columns import WHITE_SPACE, let, lower_ascii, text_or_empty
from glyphtide.llm.line_runs import LineRuns
from glyphtide.sources import scratch
from glyphtide.sources.parquet import get_writer_options

_MAX_ID = 2**63 - 1
# At four bytes per line number, this limit adds at most 16 MB to a broadcast.
_BROADCAST_LINE_NUMBERS = 4_000_000


def drop_repeated_lines(
    docs: DataFrame,
    runs: LineRuns | None = None,
    *,
    batches: int = 4,
    first_batch: int | None = None,
    min_chars: int = 10,
) -> DataFrame:
    """Remove lines from ``text`` that already appear in an earlier document.

    The deduplication key is a 128-bit hash of the trimmed, ASCII-lowercased line. A line with at
    least ``min_chars`` code points after trimming is kept only in the lowest ``doc_id`` containing
    it, which retains all its occurrences. Adds ``n_lines`` and ``n_dropped``.

    Documents are added to ``runs`` in ``batches`` ascending id ranges; the batch count doesn't
    affect the result. Reuse ``runs`` to deduplicate incrementally against earlier calls. To retry
    a failed call, pass the ``first_batch`` it started from.

    Null or empty text counts as one empty line and is left unchanged. Rows sharing a ``doc_id``
    count as one document and aren't deduplicated against each other. Null ids sort last. Text is
    never truncated.
    """
    spark = docs.sparkSession
    runs = runs or LineRuns(spark, scratch.new_workspace(spark, "line-runs"))
    first_batch = runs.next_batch() if first_batch is None else first_batch
    lines = _materialize_line_hashes(docs, batches, min_chars)

    def add_batch(batch: int) -> DataFrame:
        batch_lines = lines.filter(col("batch") == batch)
        min_doc_ids = batch_lines.groupBy("line_hash").agg(
            F.min("doc_id").alias("doc_id")
        )
        return runs.add(min_doc_ids, first_batch + batch)

    first_seen = reduce(DataFrame.unionByName, map(add_batch, range(batches)))
    # A single composite join key avoids skew when a line appears in every document.
    join_key = struct("line_hash", "doc_id").alias("claim")
    duplicates = lines.select(join_key, "row_key", "line_no").join(
        first_seen.select(join_key), "claim", "anti"
    )
    return _remove_lines(docs, duplicates.select("claim.doc_id", "row_key", "line_no"))


def _row_identity() -> list[Column]:
    """Return key columns that also distinguish rows with the same id but different text."""
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(_MAX_ID))
    return [doc_id.alias("doc_id"), xxhash64("text").alias("row_key")]


def _materialize_line_hashes(
    docs: DataFrame, batches: int, min_chars: int
) -> DataFrame:
    """Materialize hashes of lines with at least ``min_chars`` characters, partitioned by batch."""
    spark = docs.sparkSession
    quantiles = [i / batches for i in range(1, batches + 1)]
    boundaries = docs.select("doc_id").approxQuantile(
        "doc_id", quantiles, 0.1 / batches
    )[:-1]
    batch = sum(
        ((col("doc_id") > boundary).cast("int") for boundary in boundaries), lit(0)
    )

    exploded_lines = posexplode(split(text_or_empty(), "\n")).alias("line_no", "line")
    stripped = btrim("line", lit(WHITE_SPACE))
    line_hash = unhex(substring(sha2(lower_ascii(stripped), 256), 1, 32))
    lines = (
        docs.select(*_row_identity(), "text")
        .select("doc_id", "row_key", exploded_lines)
        .filter(length(stripped) >= min_chars)
        .select(
            "doc_id",
            "row_key",
            "line_no",
            line_hash.alias("line_hash"),
            batch.alias("batch"),
        )
    )
    path = scratch.new_workspace(spark, "lines")
    lines.write.options(**get_writer_options(lines)).partitionBy("batch").parquet(path)
    return spark.read.schema(lines.schema).parquet(path)


def _remove_lines(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    duplicates_by_row = scratch.materialize(
        duplicates.groupBy("doc_id", "row_key").agg(
            collect_set("line_no").alias("dropped")
        )
    )
    n_rows, n_duplicates = duplicates_by_row.agg(
        count("*"), F.sum(size("dropped"))
    ).first()
    if (
        n_rows <= scratch.BROADCAST_ROWS
        and (n_duplicates or 0) <= _BROADCAST_LINE_NUMBERS
    ):
        duplicates_by_row = broadcast(duplicates_by_row)
    else:
        duplicates_by_row = duplicates_by_row.hint("shuffle_hash")

    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(sequence(lit(0), size(lines) - 1), "dropped")
        return array_join(transform(retained_indices, lambda index: lines[index]), "\n")

    docs = docs.drop("n_lines", "n_dropped")
    keyed_docs = docs.select(struct("*").alias("doc"), *_row_identity())
    joined = keyed_docs.join(duplicates_by_row, ["doc_id", "row_key"], "left").select(
        "*", "doc.text"
    )
    lines = split(text_or_empty(), "\n")
    columns = {name: col("doc")[name] for name in docs.columns} | {
        "text": when(isnull("dropped"), col("text")).otherwise(
            let(lines, rebuild_text)
        ),
        "n_lines": size(lines).cast("bigint"),
        "n_dropped": coalesce(array_size("dropped"), lit(0)).cast("bigint"),
    }
    return joined.select([column.alias(name) for name, column in columns.items()])

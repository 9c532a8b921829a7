"""Replay stored rows as a stream to run streaming jobs on historical data."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx, when

from glyphtide.sources import files
from glyphtide.sources.parquet import get_writer_options
from glyphtide.sources.scratch import new_workspace

DEFAULT_SLICES = 3
_SLICE_COLUMN = "slice_no"


def compute_slice_boundaries(
    df: DataFrame, order_col: Column, num_slices: int = DEFAULT_SLICES
) -> list[int]:
    """Return quantiles of the integer ``order_col`` that split ``df`` into roughly equal slices."""
    percentiles = [index / num_slices for index in range(1, num_slices + 1)]
    (quantiles,) = df.agg(percentile_approx(order_col, percentiles, 100)).first()
    return (quantiles or [0] * num_slices)[:-1]


class Replay:
    """Replay all rows of ``df`` unchanged as a stream, in slices ordered by ``order_col``.

    ``boundaries`` are inclusive upper bounds. The data is written once, without a shuffle. Each
    slice is a directory with at least one file per task, each limited to ``rows_per_file`` rows
    if set. A slice is published by moving its directory into ``inbox``, so a micro-batch is read
    in parallel regardless of its size.
    """

    def __init__(
        self,
        df: DataFrame,
        order_col: Column,
        boundaries: Sequence[int] | None = None,
        rows_per_file: int | None = None,
    ):
        boundaries = (
            compute_slice_boundaries(df, order_col)
            if boundaries is None
            else boundaries
        )
        self._spark = df.sparkSession
        self._schema = df.schema
        self._slices = len(boundaries) + 1
        workspace = new_workspace(self._spark, "replay")
        self._waiting = f"{workspace}/waiting"
        self.inbox = f"{workspace}/inbox"

        slice_no = sum(
            (when(order_col > boundary, 1).otherwise(0) for boundary in boundaries),
            lit(0),
        )
        writer = df.withColumn(_SLICE_COLUMN, slice_no).write.partitionBy(_SLICE_COLUMN)
        writer.options(**get_writer_options(df), maxRecordsPerFile=rows_per_file or 0)
        writer.parquet(self._waiting)
        files.make_folder(self._spark, self.inbox)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over existing and future slices in ``inbox``."""
        reader = self._spark.readStream.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self.inbox)

    def arrivals(self) -> Iterator[int]:
        """Publish one slice per iteration and yield its number."""
        for slice_no in range(self._slices):
            slice_dir = f"{self._waiting}/{_SLICE_COLUMN}={slice_no}"
            if files.exists(self._spark, slice_dir):
                files.move_folder(
                    self._spark, slice_dir, f"{self.inbox}/slice-{slice_no}"
                )
            yield slice_no

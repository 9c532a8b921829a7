"""The SQL entry point."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.errors import ParseException
from pyspark.sql import DataFrame

from glyphtide.sources.sample_table import SampleTable
from glyphtide.sql.reports import NAMED_QUERIES, Tables

DEFAULT_LIMIT = 20
DEFAULT_VIEW = "digit_samples"


@dataclass(frozen=True)
class SqlConsole:
    """Runs named and ad hoc queries on the sample table, registered as the temp view ``view``.

    The source dataset ``images``, if provided, is registered as ``digit_images``.
    """

    table: SampleTable
    images: DataFrame | None = None
    view: str = DEFAULT_VIEW

    def run(
        self,
        query: str = "summary",
        parameters: Mapping[str, Any] | None = None,
        limit: int | None = DEFAULT_LIMIT,
    ) -> DataFrame:
        """Run ``query``, either a key in ``reports.NAMED_QUERIES`` or a single SQL query string.

        ``parameters`` are bound to ``:name`` markers in the SQL. The query runs against the full
        current table and returns the first ``limit`` rows, or all rows if ``limit`` is None.
        """
        if not self.table.exists():
            raise FileNotFoundError(f"there is no stored table at {self.table.path}")
        samples = self.table.read()
        samples.createOrReplaceTempView(self.view)
        if self.images is not None:
            self.images.createOrReplaceTempView("digit_images")

        if query in NAMED_QUERIES:
            result_df = NAMED_QUERIES[query](Tables(samples, self.images))
        else:
            result_df = self._free_query(query, dict(parameters or {}))
        return result_df if limit is None else result_df.limit(limit)

    def _free_query(self, query: str, parameters: dict[str, Any]) -> DataFrame:
        """Validate that ``query`` is a single SQL query, then run it.

        Spark executes commands eagerly, so validation must come first. Wrapping the SQL in
        parentheses makes the parser reject anything but a query. This guards against mistakes
        but is not a sandbox, since queries can call any function available in the session.
        """
        spark = self.table.spark
        query = query.rstrip("; \t\r\n")
        try:
            spark.sql(f"({query}\n)", parameters)
        except ParseException as error:
            error.add_note("Only a single query is accepted. Nothing was run.")
            raise
        return spark.sql(query, parameters)
